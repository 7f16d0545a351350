"""Word vectors by random indexing (Kanerva, Kristoferson and Holst, 2000), and pooled document embeddings.

Every word has a fixed, sparse random index vector with entries of +1 and -1. Its context vector is the sum of the
index vectors in its context window, over the whole corpus. Words are hashed into a fixed number of buckets,
so the model size is independent of the vocabulary and there are no out-of-vocabulary words.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillbook.llm.ragged import get_utf8_buffers, parent_indices
from tillbook.llm.tasks import sum_over_partitions
from tillbook.llm.words import CASE_PRESERVING_TABLE, Words, hash_words

_INDEX_SIGNS = (1, -1, 1, -1)
_WORDS_PER_BATCH = 2**14

# Word shape flags, one bit each for uppercase letters, digits and uncommon punctuation.
_NUM_SHAPES = 8
_SHAPE_BITS = np.zeros(256, np.uint8)
_SHAPE_BITS[list(string.ascii_uppercase.encode())] = 1
_SHAPE_BITS[list(string.digits.encode())] = 2
_SHAPE_BITS[[ord(char) for char in string.punctuation if char not in ".,'-"]] = 4


def learn_word_vectors(
    docs: DataFrame,
    n_buckets: int = 2**15,
    dimensions: int = 64,
    window: int = 2,
    seed: int = 0,
) -> np.ndarray:
    """Learn a table of unit-length word vectors from the ``text`` column, with ``window`` context words per side.

    Each vector is an equal mix of the context vector, which captures similarity, and the word's own index vector,
    which distinguishes similar words.
    """
    positions = _random_index_positions(n_buckets, dimensions, seed)
    _, contexts = sum_over_partitions(
        docs,
        partial(_accumulate_context_vectors, positions, dimensions, window),
        (dimensions, n_buckets),
    )
    index_vectors = np.zeros((n_buckets, dimensions), np.float32)
    np.put_along_axis(index_vectors, positions.T, np.float32(_INDEX_SIGNS), axis=1)
    return _l2_normalise(
        index_vectors / np.linalg.norm(np.float32(_INDEX_SIGNS))
        + _l2_normalise(contexts.T.astype(np.float32, order="C"))
    )


def pool_word_vectors(vectors: np.ndarray, texts: pa.Array) -> np.ndarray:
    """Mean-pool the word vectors of each text and append three summary statistics.

    These are the squared norm of the mean, which is high for texts with few distinct words, the mean similarity
    of adjacent words, and ``log1p`` of the word count. A text with no words produces a zero vector.
    """
    words = Words.of(texts, CASE_PRESERVING_TABLE)
    buckets = _hash_words_to_rows(words, len(vectors))
    sums = np.zeros((len(texts), vectors.shape[1]))
    similarity = np.zeros(len(texts))
    for text_index, (text_start, text_end) in enumerate(pairwise(words.first.tolist())):
        for start in range(text_start, text_end, _WORDS_PER_BATCH):
            batch = vectors.take(
                buckets[start : min(start + _WORDS_PER_BATCH + 1, text_end)], axis=0
            )
            sums[text_index] += batch[:_WORDS_PER_BATCH].sum(axis=0)
            similarity[text_index] += np.einsum("ij,ij", batch[1:], batch[:-1])
    means = sums / np.maximum(words.counts, 1)[:, None]
    stats = (
        np.square(means).sum(axis=1),
        similarity / np.maximum(words.counts - 1, 1),
        np.log1p(words.counts),
    )
    return np.column_stack([means, *stats]).astype(np.float32)


def _random_index_positions(n_buckets: int, dimensions: int, seed: int) -> np.ndarray:
    """Return the non-zero positions of the index vectors, with one row per sign and one column per bucket."""
    dim_indices = np.tile(np.arange(dimensions, dtype=np.int16), (n_buckets, 1))
    return (
        np.random.default_rng(seed)
        .permuted(dim_indices, axis=1)[:, : len(_INDEX_SIGNS)]
        .T.copy()
    )


def _hash_words_to_rows(words: Words, n_buckets: int) -> np.ndarray:
    """Hash each word to a row of the vector table, confining the unavoidable collisions to words of the same shape.

    Half of the table is reserved for words with no shape flags. An initial capital does not affect the shape.
    """
    indices, distinct_words = words.dictionary()
    offsets, data = get_utf8_buffers(distinct_words)
    bits = _SHAPE_BITS.take(data)
    bits[offsets[:-1]] &= ~np.uint8(1)
    shapes = np.bitwise_or.reduceat(bits, offsets[:-1]).astype(np.int64)
    hashes = (hash_words(distinct_words) >> 1).astype(np.int64)
    half = n_buckets // 2
    per_shape = half // (_NUM_SHAPES - 1)
    return np.where(
        shapes == 0, hashes % half, half + (shapes - 1) * per_shape + hashes % per_shape
    )[indices]


def _accumulate_context_vectors(
    positions: np.ndarray, dimensions: int, window: int, slices: Iterator[pa.Array]
) -> tuple[int, np.ndarray]:
    n_buckets = positions.shape[1]
    contexts = np.zeros(dimensions * n_buckets, np.int64)
    for texts in slices:
        words = Words.of(texts, CASE_PRESERVING_TABLE)
        buckets = _hash_words_to_rows(words, n_buckets)
        text_indices = parent_indices(words.first)
        for sign, sign_positions in zip(_INDEX_SIGNS, positions, strict=True):
            dim_offsets = sign_positions[buckets].astype(np.int64) * n_buckets
            for distance in range(1, window + 1):
                increments = sign * (
                    text_indices[distance:] == text_indices[:-distance]
                )
                np.add.at(
                    contexts, dim_offsets[distance:] + buckets[:-distance], increments
                )
                np.add.at(
                    contexts, dim_offsets[:-distance] + buckets[distance:], increments
                )
    return int(contexts.any()), contexts


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), np.float32(1e-9)
    )
