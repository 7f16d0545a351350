"""Lattices of all possible segmentations of a batch of texts under a SentencePiece vocabulary.

A segmentation's probability is proportional to the product of its pieces' probabilities. Texts are split at every
boundary that no piece can span, which gives short units that are segmented independently, with one lattice per
distinct unit. Vectorised operations process all units together. They are inefficient for the occasional very long
unit, such as a run of spaces, so those are finished with scalar loops.
"""

from __future__ import annotations

import math
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from tillbook.llm.ragged import (
    binary_array,
    get_utf8_buffers,
    lengths_to_offsets,
    parent_indices,
    places,
    is_code_point_start,
)
from tillbook.llm.words import splitmix64_mix

UNIT_END = 0

_MAX_CHARACTER_BYTES = 4
_SHORT_UNIT_BYTES = 256
_FEW_UNITS = 64
_NODES_PER_BATCH = 2**14
_SPACE_MARK = "▁"
# Double space, tab, ligature and capital letter: a model that normalises text would change at least one of them.
_NORMALISATION_PROBE = "a  \tﬁB"
# Multiplier and increment of Knuth's 64-bit linear congruential generator.
_MULTIPLIER = 6364136223846793005
_INCREMENT = 1442695040888963407


class PieceTrie:
    """A SentencePiece model stored as a trie over UTF-8 bytes, with a log-probability for each piece.

    A unigram model's scores are log-probabilities. A BPE model only ranks its pieces, so their probabilities are
    assigned by Zipf's law. The model must be lossless: it must use byte fallback and must not normalise text.
    ``joins`` flags every pair of bytes that are adjacent in some piece.
    """

    def __init__(self, model: bytes) -> None:
        processor = SentencePieceProcessor(model_proto=model)
        self.byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        probe = processor.normalize(_NORMALISATION_PROBE).replace(_SPACE_MARK, " ")
        if probe.removeprefix(" ") != _NORMALISATION_PROBE or not all(
            map(processor.is_byte, self.byte_ids.tolist())
        ):
            raise ValueError(
                "The SentencePiece model must have byte fallback and must not normalise text."
            )
        self.prefix = probe.removesuffix(_NORMALISATION_PROBE).encode()

        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        texts = [
            (
                ""
                if any(check(piece) for check in special_checks)
                else processor.id_to_piece(piece).replace(_SPACE_MARK, " ")
            )
            for piece in range(len(processor))
        ]
        self.is_character = np.array([len(text) == 1 for text in texts])
        encoded_pieces = [text.encode() for text in texts]
        self.children, self.piece_at = _build_trie(encoded_pieces)
        self.joins = np.zeros(2**16, bool)
        self.joins[
            [
                left << 8 | right
                for piece_bytes in encoded_pieces
                for left, right in pairwise(piece_bytes)
            ]
        ] = True
        for byte, piece in enumerate(self.byte_ids):
            encoded_pieces[piece] = bytes([byte])
        self._spellings = pa.array(encoded_pieces, pa.large_binary())

        scores = np.array(
            [processor.get_score(piece) for piece in range(len(processor))]
        )
        zipf = 1 / np.arange(1, len(scores) + 1)
        self.log_probabilities = (
            np.log(zipf / zipf.sum()) if (scores == scores.round()).all() else scores
        )

    def decode(self, offsets: np.ndarray, ids: np.ndarray) -> pa.Array:
        """Decode lists of piece ids to UTF-8 bytes. Control ids produce no output."""
        byte_offsets, data = get_utf8_buffers(self._spellings.take(ids))
        texts = binary_array(byte_offsets[offsets], data)
        without_prefix = pc.binary_replace_slice(texts, 0, len(self.prefix), b"")
        return pc.if_else(pc.starts_with(texts, self.prefix), without_prefix, texts)


def _build_trie(encoded_pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the state-by-byte transition table (0 if there is no child) and each state's piece id (-1 if none)."""
    states = {b"": 0}
    for piece_bytes in encoded_pieces:
        for length in range(1, len(piece_bytes) + 1):
            states.setdefault(piece_bytes[:length], len(states))
    children = np.zeros((len(states), 256), np.min_scalar_type(len(states)))
    for prefix, state in states.items():
        if prefix:
            children[states[prefix[:-1]], prefix[-1]] = state
    piece_at = np.full(len(states), -1, np.int32)
    piece_at[[states[piece_bytes] for piece_bytes in encoded_pieces]] = np.arange(
        len(encoded_pieces)
    )
    piece_at[0] = -1
    return children, piece_at


class SampledPath(NamedTuple):
    """A sampled path through all texts: its edges, and the offset of each unit's first edge."""

    edges: np.ndarray
    unit_offsets: np.ndarray


class Lattice:
    """A segmentation lattice whose nodes are byte positions in distinct units and whose edges are pieces.

    A node's outgoing edges are ``first_edge[node]`` up to ``first_edge[node + 1]``. Each edge has a ``piece``,
    a ``source``, a ``target`` (``UNIT_END`` after a unit's last byte), and a ``log_probability`` conditional on
    its source and marginalised over all continuations. Text ``t`` consists of the units from
    ``first_unit[t]`` up to ``first_unit[t + 1]``.
    """

    def __init__(self, trie: PieceTrie, texts: pa.Array, alpha: float) -> None:
        texts = binary_array(*get_utf8_buffers(texts))
        is_empty = pc.equal(pc.binary_length(texts), 0)
        offsets, data = get_utf8_buffers(
            pc.if_else(
                is_empty, texts, pc.binary_replace_slice(texts, 0, 0, trie.prefix)
            )
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = ~trie.joins.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ) & is_code_point_start(data[1:])
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        self.first_unit = np.searchsorted(boundaries, offsets)
        units = binary_array(boundaries, data).dictionary_encode()
        unit_offsets, data = get_utf8_buffers(units.dictionary)

        # Order nodes by the bytes left in their unit, so that the backward pass works on contiguous slices.
        bytes_left = np.repeat(unit_offsets[1:], np.diff(unit_offsets)) - np.arange(
            len(data)
        )
        node_positions = np.argsort(
            bytes_left.astype(np.min_scalar_type(bytes_left.max(initial=0))),
            kind="stable",
        )
        node_at = np.zeros(len(data) + 1, np.int64)
        node_at[node_positions] = np.arange(1, len(data) + 1)
        self._unit_nodes = node_at.take(unit_offsets[:-1]).take(
            units.indices.to_numpy()
        )
        self._unit_places = places(self.first_unit).view(np.uint64)
        # An edge that ends at the start of the next unit terminates its own unit.
        node_at[unit_offsets] = UNIT_END
        self._add_edges(trie, data, node_positions, bytes_left, node_at)
        self._weigh_edges(
            alpha * trie.log_probabilities,
            lengths_to_offsets(np.bincount(bytes_left)[1:]) + 1,
        )

    def _add_edges(
        self,
        trie: PieceTrie,
        data: np.ndarray,
        node_positions: np.ndarray,
        bytes_left: np.ndarray,
        node_at: np.ndarray,
    ) -> None:
        matches = []
        has_char_piece = np.zeros(len(data), bool)
        starts, states = np.arange(len(data)), trie.children[0].take(data).astype(
            np.int64
        )
        for length in count(1):
            piece_ids = trie.piece_at.take(states)
            hits = np.flatnonzero(piece_ids >= 0)
            match_starts = starts.take(hits)
            piece_ids = piece_ids.take(hits)
            matches.append((length, match_starts, piece_ids))
            if length <= _MAX_CHARACTER_BYTES:
                has_char_piece[match_starts[trie.is_character.take(piece_ids)]] = True
            active = np.flatnonzero((states > 0) & (bytes_left.take(starts) > length))
            if not len(active):
                break
            starts = starts.take(active)
            states = trie.children.take(
                states.take(active) * 256 + data[length:].take(starts)
            ).astype(np.int64)
        fallback_starts = np.flatnonzero(~has_char_piece)
        matches.insert(
            0, (1, fallback_starts, trie.byte_ids.take(data[fallback_starts]))
        )

        out_degrees = np.bincount(
            np.concatenate([starts for _, starts, _ in matches]), minlength=len(data)
        )
        self.first_edge = np.append(
            0, lengths_to_offsets(out_degrees.take(node_positions))
        )
        self.source = parent_indices(self.first_edge)
        self.piece, self.target = np.empty(len(self.source), np.int32), np.empty_like(
            self.source
        )
        next_edge = np.empty(len(data), np.int64)
        next_edge[node_positions] = self.first_edge[1:-1]
        # Longer pieces are more likely, so storing them first shortens the linear search during sampling.
        for length, starts, piece_ids in reversed(matches):
            edges = next_edge.take(starts)
            next_edge[starts] = edges + 1
            self.piece[edges], self.target[edges] = piece_ids, node_at[length:].take(
                starts
            )

    def _weigh_edges(self, scores: np.ndarray, level_offsets: np.ndarray) -> None:
        backward_scores = np.zeros(len(self.first_edge) - 1)
        self.log_probability = np.empty(len(self.piece))
        short_offsets = level_offsets[: _SHORT_UNIT_BYTES + 1].tolist()
        for low, high in pairwise(short_offsets):
            backward_scores[low:high] = self._weigh_nodes(
                low, high, scores, backward_scores
            )
        self._sum_node_by_node(short_offsets[-1], scores, backward_scores)
        for low, high in pairwise(
            [
                *range(short_offsets[-1], len(backward_scores), _NODES_PER_BATCH),
                len(backward_scores),
            ]
        ):
            self._weigh_nodes(low, high, scores, backward_scores)
        self._share = np.exp(self.log_probability)
        self._share[self.first_edge[2:] - 1] = np.inf

    def _weigh_nodes(
        self, low: int, high: int, scores: np.ndarray, backward_scores: np.ndarray
    ) -> np.ndarray:
        """Set the log-probabilities of the edges leaving nodes ``low:high``, and return those nodes' backward scores.

        ``backward_scores`` must already be filled in for the edges' targets.
        """
        edges = slice(self.first_edge[low], self.first_edge[high])
        starts = self.first_edge[low:high] - edges.start
        sources = self.source[edges] - low
        weights = scores.take(self.piece[edges]) + backward_scores.take(
            self.target[edges]
        )
        max_weights = weights.take(starts)
        np.maximum.at(max_weights, sources, weights)
        shifted = weights - max_weights.take(sources)
        # Log-sum-exp with the best edge left out of the sum, so even a tiny alternative keeps its probability below 1.
        log_norm = np.log1p(
            np.bincount(sources, np.exp(shifted) * (shifted < 0))
            + (np.bincount(sources, shifted == 0) - 1)
        )
        self.log_probability[edges] = shifted - log_norm[sources]
        return max_weights + log_norm

    def _sum_node_by_node(
        self, first_node: int, scores: np.ndarray, backward_scores: np.ndarray
    ) -> None:
        backward = backward_scores.data
        score = scores.data
        piece = self.piece.data
        target = self.target.data
        for node, edge_range in enumerate(
            pairwise(self.first_edge[first_node:].data), first_node
        ):
            weights = [
                score[piece[edge]] + backward[target[edge]]
                for edge in range(*edge_range)
            ]
            max_weight = max(weights)
            backward[node] = max_weight + math.log(
                sum([math.exp(weight - max_weight) for weight in weights])
            )

    def draw(self, seeds: np.ndarray) -> SampledPath:
        """Sample a segmentation for each text. The result depends only on the text and its unsigned 64-bit seed."""
        rng_states = splitmix64_mix(
            np.repeat(splitmix64_mix(seeds), np.diff(self.first_unit))
            + self._unit_places
        )
        units = np.arange(len(self._unit_nodes))
        nodes = self._unit_nodes
        steps = []
        lengths = np.zeros(len(units), np.int32)
        while len(units) > _FEW_UNITS:
            edges = self.first_edge.take(nodes)
            residual = (rng_states >> 11).view(
                np.int64
            ) * 2.0**-53 - self._share.take(edges)
            pending = np.flatnonzero(residual >= 0)
            candidates = edges.take(pending)
            residual = residual.take(pending)
            while len(pending):
                candidates += 1
                edges[pending] = candidates
                residual -= self._share.take(candidates)
                remaining = np.flatnonzero(residual >= 0)
                pending = pending.take(remaining)
                candidates = candidates.take(remaining)
                residual = residual.take(remaining)
            steps.append((units, edges))
            lengths[units] = len(steps)
            nodes = self.target.take(edges)
            active = np.flatnonzero(nodes != UNIT_END)
            units = units.take(active)
            nodes = nodes.take(active)
            rng_states = rng_states.take(active) * _MULTIPLIER + _INCREMENT
        tails = list(map(self._rest_of_unit, nodes.tolist(), rng_states.tolist()))
        lengths[units] = [len(steps) + len(tail) for tail in tails]
        unit_offsets = lengths_to_offsets(lengths)
        path = np.empty(unit_offsets[-1], np.int64)
        for end, tail in zip(unit_offsets.take(units + 1), tails, strict=True):
            path[end - len(tail) : end] = tail
        for step, (units, edges) in enumerate(steps):
            path[step:][unit_offsets.take(units)] = edges
        return SampledPath(path, unit_offsets)

    def _rest_of_unit(self, node: int, rng_state: int) -> list[int]:
        """Sample the rest of a unit with a scalar loop, choosing the same edges as the vectorised loop in ``draw``."""
        first_edge = self.first_edge.data
        probabilities = self._share.data
        target = self.target.data
        edges = []
        while node != UNIT_END:
            edge = first_edge[node]
            residual = (rng_state >> 11) * 2.0**-53
            while (residual := residual - probabilities[edge]) >= 0:
                edge += 1
            edges.append(edge)
            node = target[edge]
            rng_state = (rng_state * _MULTIPLIER + _INCREMENT) % 2**64
        return edges
