"""A hashed maximum-entropy sequence model with a class-factored softmax (Mikolov et al., 2011).

A symbol's probability is the product of the branch probabilities along its path through a class tree. Each factor
is a small softmax whose logits are the sum of a log prior and one weight row per feature. A feature is a tuple of
preceding words, hashed together with the class to a row of a fixed-size table. Each update therefore touches only
a few short rows, regardless of corpus and vocabulary size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

import numpy as np

from tillbook.llm.ragged import lengths_to_offsets, places
from tillbook.llm.words import splitmix64_mix

NUM_CLASSES = 16

# Context lags for each feature: a bigram, a trigram, and two skip-grams that skip one and two words.
FEATURES = ((1,), (1, 2), (2,), (3,))
# Number of tree levels that use all features. Deeper classes occur too rarely in any given long context to
# learn from it, so they use only the bigram feature.
WIDE_LEVELS = 3

_BATCH_SIZE = 2000
_ROW_CELL_INDICES = np.tile(np.arange(NUM_CLASSES // 2), _BATCH_SIZE)
_DAMPING = 8
_LOGIT_LIMIT = 60
# Fibonacci hashing multiplier.
_GOLDEN_RATIO = np.uint32(0x9E3779B9)


@dataclass(frozen=True)
class ClassTree:
    """A class hierarchy with one leaf for each symbol that has a nonzero count.

    Classes are numbered in level order, and ``firsts`` holds the first class ID of each level. Child ``p`` of class
    ``c`` occupies *slot* ``c * NUM_CLASSES + p``. ``symbol_slots`` and ``class_slots`` map symbols and classes to their
    slots; zero-count symbols map to -1. ``priors`` holds the natural log of each child's share of its parent's count.
    """

    firsts: np.ndarray
    symbol_slots: np.ndarray
    class_slots: np.ndarray
    priors: np.ndarray

    @classmethod
    def of(cls, counts: np.ndarray) -> ClassTree:
        """Build a tree from integer counts. Children are balanced by count, so frequent symbols get short paths."""
        order = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        cum_counts = lengths_to_offsets(counts[order])
        symbol_slots = np.full(len(counts), -1, np.int32)
        starts = np.array([0])
        ends = np.array([len(order)])
        class_slots = [np.array([-1])]
        priors = []
        while len(starts):
            edges = _compute_class_boundaries(cum_counts, starts, ends)
            slots = sum(map(len, priors)) * NUM_CLASSES + np.arange(
                len(starts) * NUM_CLASSES
            ).reshape(-1, NUM_CLASSES)
            sizes = np.diff(edges)
            totals = np.maximum(cum_counts[ends] - cum_counts[starts], 1)
            probs = np.diff(cum_counts[edges]) / totals[:, None]
            priors.append(
                np.log(probs, np.full(probs.shape, -np.inf), where=probs > 0).astype(
                    np.float32
                )
            )
            symbol_slots[order[edges[:, :-1][sizes == 1]]] = slots[sizes == 1]
            starts = edges[:, :-1][sizes > 1]
            ends = edges[:, 1:][sizes > 1]
            class_slots.append(slots[sizes > 1])
        level_offsets = lengths_to_offsets(list(map(len, priors)))[:-1]
        return cls(
            level_offsets,
            symbol_slots,
            np.concatenate(class_slots, dtype=np.int32),
            np.vstack(priors),
        )

    def levels(
        self, symbols: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each level, deepest first, with the indices of the symbols that reach it and their slots there."""
        slots = self.symbol_slots.take(symbols)
        for level, level_offset in reversed(list(enumerate(self.firsts))):
            indices = np.flatnonzero(slots >= level_offset * NUM_CLASSES)
            level_slots = slots.take(indices)
            yield level, indices, level_slots
            slots[indices] = self.class_slots.take(level_slots // NUM_CLASSES)


def _compute_class_boundaries(
    cum_counts: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return each class's child boundaries. Non-leaf children get at least ``NUM_CLASSES`` symbols where possible."""
    edges = [starts]
    for remaining_children in range(NUM_CLASSES, 0, -1):
        start = edges[-1]
        end = np.searchsorted(
            cum_counts,
            cum_counts[start]
            - (cum_counts[start] - cum_counts[ends]) // remaining_children,
        )
        edges.append(
            np.minimum(
                np.where(end > start + 1, np.maximum(end, start + NUM_CLASSES), end),
                ends,
            )
        )
    return np.column_stack(edges)


class _ChoiceBatch(NamedTuple):
    """A batch of branch predictions: symbol indices, target slots, weight rows per feature, and child probabilities."""

    at: np.ndarray
    slots: np.ndarray
    rows: np.ndarray
    chances: np.ndarray

    @property
    def chosen_cells(self) -> np.ndarray:
        return np.arange(len(self.slots)) * NUM_CLASSES + self.slots % NUM_CLASSES


@dataclass(frozen=True)
class MaxentModel:
    """A maximum-entropy model that reduces to the priors of its ``tree`` when all weights are zero.

    Each (level, feature) pair has its own rows, so sparse features of deep classes cannot collide with the others.
    """

    tree: ClassTree
    rows_per_feature: int
    weights: np.ndarray

    @classmethod
    def untrained(
        cls, tree: ClassTree, rows_per_feature: int, dtype: type = np.float32
    ) -> MaxentModel:
        """Create a zero-weight model, which predicts the unigram distribution regardless of context."""
        n_rows = _level_table_offset(len(tree.firsts)) * rows_per_feature
        return cls(tree, rows_per_feature, np.zeros((n_rows, NUM_CLASSES), dtype))

    def log10_gains(self, contexts: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return the log10 ratio of each symbol's probability in context to its prior, or 0 for zero-count symbols."""
        gains = np.zeros(len(symbols))
        for batch in self._choices(contexts, symbols):
            log_probs = np.log(batch.chances.take(batch.chosen_cells))
            gains[batch.at] += log_probs - self.tree.priors.take(batch.slots)
        return gains / np.log(10)

    def learn(self, contexts: np.ndarray, symbols: np.ndarray, rate: float) -> None:
        """Run one epoch of gradient ascent on the log-likelihood over shuffled mini-batches, updating in place.

        A row's gradient is observed minus expected outcomes, summed over all its occurrences in the batch. The step
        size shrinks with the occurrence count, so frequent features do not overshoot.
        """
        order = np.random.default_rng(len(symbols)).permutation(len(symbols))
        # View each pair of weights as one complex number to halve the cost of the scatter-add.
        packed_weights = self.weights.view(np.complex64).ravel()
        row_counts = np.zeros(len(self.weights), np.int16)
        for batch in self._choices(contexts.take(order, axis=0), symbols.take(order)):
            np.add.at(row_counts, batch.rows.ravel(), np.int16(1))
            step_sizes = np.float32(-rate) / (
                row_counts.take(batch.rows) + np.float32(_DAMPING)
            )
            row_counts.put(batch.rows, 0)
            logit_grads = batch.chances
            logit_grads.ravel()[batch.chosen_cells] -= 1
            for rows, step_size in zip(batch.rows, step_sizes, strict=True):
                indices = np.repeat(rows * (NUM_CLASSES // 2), NUM_CLASSES // 2)
                indices += _ROW_CELL_INDICES[: len(indices)]
                np.add.at(
                    packed_weights,
                    indices,
                    np.einsum("ij,i->ij", logit_grads, step_size)
                    .view(np.complex64)
                    .ravel(),
                )

    def _choices(
        self, contexts: np.ndarray, symbols: np.ndarray
    ) -> Iterator[_ChoiceBatch]:
        for level, level_indices, level_slots in self.tree.levels(symbols):
            row_offsets = (
                np.arange(_level_table_offset(level), _level_table_offset(level + 1))[
                    :, None
                ]
                * self.rows_per_feature
            )
            for start in range(0, len(level_indices), _BATCH_SIZE):
                indices = level_indices[start : start + _BATCH_SIZE]
                slots = level_slots[start : start + _BATCH_SIZE]
                classes = slots // NUM_CLASSES
                features = contexts.take(indices, axis=0).T[: len(row_offsets)].copy()
                hashes = (features + classes.view(np.uint32)) * _GOLDEN_RATIO
                rows = (
                    hashes.astype(np.int64) * self.rows_per_feature >> 32
                ) + row_offsets
                logits = self.tree.priors.take(classes, axis=0)
                for row in rows:
                    logits += self.weights.take(row, axis=0)
                exp_logits = np.exp(
                    logits.clip(-_LOGIT_LIMIT, _LOGIT_LIMIT, out=logits), out=logits
                )
                yield _ChoiceBatch(
                    indices,
                    slots,
                    rows,
                    np.einsum(
                        "ij,i->ij", exp_logits, 1 / np.einsum("ij->i", exp_logits)
                    ),
                )


def _level_table_offset(level: int) -> int:
    """Return the total number of features in all preceding levels."""
    return level + min(level, WIDE_LEVELS) * (len(FEATURES) - 1)


def hash_contexts(offsets: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Compute a context hash per word and feature from the preceding 64-bit ``hashes``, zero-padding each sequence."""
    hashes, positions = hashes.view(np.uint64), places(offsets)
    lagged_hashes = {
        lag: np.where(positions >= lag, np.roll(hashes, lag), 0)
        for lag in set(chain(*FEATURES))
    }
    contexts = np.empty((len(hashes), len(FEATURES)), np.uint32)
    for feature, lags in enumerate(FEATURES):
        combined_hash = lagged_hashes[lags[0]]
        for lag in lags[1:]:
            combined_hash = splitmix64_mix(combined_hash) + lagged_hashes[lag]
        contexts[:, feature] = combined_hash ^ (combined_hash >> 32)
    return contexts
