"""A hierarchical index for Hamming distance search, based on Tang, Yu, Aref, Malluhi and Ouzzani (EDBT 2015).

Fingerprints that are adjacent in Gray code order share most of their leading bits. Each node groups a few adjacent
child nodes and stores the bits common to all fingerprints in its subtree, except those already stored in an ancestor.
A search accumulates the Hamming distance to these bits as it descends, and prunes a subtree once it exceeds the limit.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_FAN_OUT = 4
_VISITS_PER_BATCH = 2**16


class _Level(NamedTuple):
    width: int
    masks: np.ndarray
    patterns: np.ndarray


def _build_levels(fingerprints: np.ndarray) -> list[_Level]:
    """Build the index levels from leaves to root. Node ``n`` of a level covers ``width`` leaves from ``n * width``."""
    levels, width = [], 1
    and_bits = or_bits = fingerprints
    while len(and_bits) > 1:
        group_starts = np.arange(0, len(and_bits), _FAN_OUT)
        parent_and = np.bitwise_and.reduceat(and_bits, group_starts)
        parent_or = np.bitwise_or.reduceat(or_bits, group_starts)
        masks = (
            ~(and_bits ^ or_bits)
            & np.repeat(parent_and ^ parent_or, _FAN_OUT)[: len(and_bits)]
        )
        levels.append(_Level(width, masks, and_bits & masks))
        and_bits = parent_and
        or_bits = parent_or
        width = width * _FAN_OUT
    return [*levels, _Level(width, ~(and_bits ^ or_bits), and_bits)]


def find_connected_components(
    fingerprints: np.ndarray, starts: np.ndarray, ends: np.ndarray, max_distance: int
) -> np.ndarray:
    """Label each fingerprint with the lowest index in its connected component.

    Fingerprint ``i`` is matched against the candidates in ``starts[i]:ends[i]``, which should be in Gray code
    order. The search also prunes subtrees that are already entirely in the query's component, so a large cluster
    of near-duplicates does not require an all-pairs comparison.
    """
    levels = _build_levels(fingerprints)
    components = _UnionFind(len(fingerprints))
    queries = np.flatnonzero(starts < ends)
    stack = [
        (
            len(levels) - 1,
            queries,
            np.zeros_like(queries),
            np.zeros(len(queries), np.uint8),
        )
    ]
    while stack:
        height, queries, nodes, distances = stack.pop()
        if len(queries) > _VISITS_PER_BATCH:
            halves = (
                np.array_split(column, 2) for column in (queries, nodes, distances)
            )
            stack += reversed([(height, *half) for half in zip(*halves, strict=True)])
            continue
        width, masks, patterns = levels[height]
        distances = distances + np.bitwise_count(
            (fingerprints[queries] & masks[nodes]) ^ patterns[nodes]
        )
        candidates = np.flatnonzero(
            (distances <= max_distance) & components.apart(queries, height, nodes)
        )
        queries, nodes, distances = (
            queries[candidates],
            nodes[candidates],
            distances[candidates],
        )
        if height == 0:
            components.link(queries, nodes)
        elif len(candidates):
            children = nodes[:, None] * _FAN_OUT + np.arange(_FAN_OUT)
            width = width // _FAN_OUT
            in_range = ((children + 1) * width > starts[queries, None]) & (
                children * width < ends[queries, None]
            )
            indices = np.flatnonzero(in_range)
            stack.append(
                (
                    height - 1,
                    queries[indices // _FAN_OUT],
                    children.ravel()[indices],
                    distances[indices // _FAN_OUT],
                )
            )
    return components.settle()


class _UnionFind:
    """Disjoint sets of leaves. Unions are buffered and applied in bulk to amortise the cost of a full pass."""

    def __init__(self, size: int) -> None:
        self._first = np.arange(size)
        self._links: list[np.ndarray] = []
        self._waiting = 0
        self._of_node: list[np.ndarray] = []
        self.settle()

    def apart(self, leaves: np.ndarray, height: int, nodes: np.ndarray) -> np.ndarray:
        """Return whether each node may cover a leaf outside the corresponding leaf's component."""
        return self._of_node[height][nodes] != self._first[leaves]

    def link(self, leaves: np.ndarray, other_leaves: np.ndarray) -> None:
        self._links.append(np.stack([leaves, other_leaves]))
        self._waiting += len(leaves)
        if self._waiting * _FAN_OUT >= len(self._first):
            self.settle()

    def settle(self) -> np.ndarray:
        roots = self._first
        edges = np.hstack([np.empty((2, 0), np.int64), *self._links])
        while (edges := edges[:, roots[edges[0]] != roots[edges[1]]]).size:
            np.minimum.at(roots, roots[edges].max(axis=0), roots[edges].min(axis=0))
            while (roots != roots[roots]).any():
                roots = roots[roots]
        self._first, self._links, self._waiting, self._of_node = roots, [], 0, [roots]
        while len(child_roots := self._of_node[-1]) > 1:
            group_starts = np.arange(0, len(child_roots), _FAN_OUT)
            min_roots = np.minimum.reduceat(child_roots, group_starts)
            self._of_node.append(
                np.where(
                    min_roots == np.maximum.reduceat(child_roots, group_starts),
                    min_roots,
                    -1,
                )
            )
        return roots
