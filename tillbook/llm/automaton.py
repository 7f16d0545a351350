"""An Aho-Corasick automaton over word ids, stored in flat arrays.

Each state uses 16 bytes and represents a whole word, regardless of its length. States are numbered breadth-first, and
within a level by parent and word id, so a transition is a binary search in the sorted ``edges`` array.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

ROOT_STATE = 0
# The id of any word that does not occur in a pattern.
UNKNOWN_WORD_ID = 0

_LANE_WORDS = 64


@dataclass(frozen=True)
class Automaton:
    """The incoming edge, failure link and output link of each state.

    The failure link is the longest proper suffix that is a state; the output link is the longest suffix that is a
    pattern. ``finals`` holds the final state of each pattern, and ``firsts`` the first state of each level.
    """

    edges: np.ndarray
    failures: np.ndarray
    outputs: np.ndarray
    finals: np.ndarray
    firsts: np.ndarray

    @classmethod
    def of(
        cls, words: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> Automaton:
        """Build an automaton for the patterns ``words[start : start + length]``. Duplicates share a final state."""
        # Allocate for the maximum number of states. The unused part is never touched, so it takes no physical memory.
        edges = np.zeros(lengths.sum() + 1, np.int64)
        finals = np.zeros(len(starts), np.int32)
        offsets = [ROOT_STATE, ROOT_STATE + 1]
        for level in range(lengths.max(initial=0)):
            active = np.flatnonzero(lengths > level)
            keys, inverse = np.unique(
                _pack_edge_keys(finals[active], words[starts[active] + level]),
                return_inverse=True,
            )
            edges[offsets[-1] :][: len(keys)], finals[active] = (
                keys,
                offsets[-1] + inverse,
            )
            offsets.append(offsets[-1] + len(keys))
        automaton = cls(
            edges[: offsets[-1]],
            *np.zeros((2, offsets[-1]), np.int32),
            finals,
            np.array(offsets),
        )
        automaton._link()
        return automaton

    def _link(self) -> None:
        self.outputs[self.finals] = self.finals
        for level in map(slice, self.firsts[2:], self.firsts[3:]):
            parents = self.edges[level] >> 32
            words = self.edges[level].astype(np.int32)
            self.failures[level] = self._step(self.failures[parents], words)
            self.outputs[level] = np.maximum(
                self.outputs[level], self.outputs[self.failures[level]]
            )

    def width_of(self, states: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.firsts, states, "right") - 1

    def matches(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position of the last word and the final state of every pattern match."""
        positions = np.arange(len(words))
        states = self.outputs[self._states_after(words)]
        results = [(positions[:0], states[:0])]
        while len(matched := np.flatnonzero(states)):
            results.append((positions[matched], states[matched]))
            positions = positions[matched]
            states = self.outputs[self.failures[states[matched]]]
        return tuple(map(np.concatenate, zip(*results, strict=True)))

    def _states_after(self, words: np.ndarray) -> np.ndarray:
        """Return the state after each word, scanning in vectorized lanes that overlap by the maximum pattern length."""
        overlap = len(self.firsts) - 2
        n_lanes = -(-len(words) // _LANE_WORDS)
        padded = np.pad(
            words,
            (overlap, n_lanes * _LANE_WORDS - len(words)),
            constant_values=UNKNOWN_WORD_ID,
        )
        states = np.full(n_lanes, ROOT_STATE, np.int32)
        visited = []
        for offset in range(overlap + _LANE_WORDS):
            states = self._step(states, padded[offset::_LANE_WORDS][:n_lanes])
            visited.append(states)
        return np.column_stack(visited[overlap:]).ravel()[: len(words)]

    def _step(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Advance each state by its word, following failure links when there is no matching transition."""
        next_states = np.full(len(states), ROOT_STATE, np.int32)
        pending = np.flatnonzero(words != UNKNOWN_WORD_ID)
        states = states[pending]
        while len(pending):
            keys = _pack_edge_keys(states, words[pending])
            targets = np.searchsorted(self.edges[:-1], keys)
            has_edge = self.edges[targets] == keys
            next_states[pending[has_edge]] = targets[has_edge]
            needs_fallback = ~has_edge & (states != ROOT_STATE)
            pending = pending[needs_fallback]
            states = self.failures[states[needs_fallback]]
        return next_states


def _pack_edge_keys(states: np.ndarray, words: np.ndarray) -> np.ndarray:
    return states.astype(np.int64) << 32 | words
