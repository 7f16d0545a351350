"""Split a batch of texts into words without allocating a Python object per word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from tillbook.llm.ragged import binary_array, get_utf8_buffers

SPACE = 0x20
WHITE_SPACE = b" \t\n\v\f\r"


def make_translation_table(separators: bytes, lower_case: bool) -> bytes:
    """Build a translation table that maps ASCII ``separators`` to spaces and optionally lowercases A-Z."""
    table = bytes.maketrans(separators, b" " * len(separators))
    return table.lower() if lower_case else table


CASE_PRESERVING_TABLE = make_translation_table(WHITE_SPACE, lower_case=False)
LOWER_CASE_TABLE = make_translation_table(WHITE_SPACE, lower_case=True)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, stored in order in a flat buffer with offsets.

    ``joined`` holds each word followed by one space, and word ``i`` with its trailing space is
    ``joined[bounds[i]:bounds[i + 1]]``. Text ``t`` contains words ``first[t]`` to ``first[t + 1]`` (exclusive).
    """

    joined: np.ndarray
    bounds: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, table: bytes) -> Words:
        offsets, data = get_utf8_buffers(texts)
        normalised = np.frombuffer(
            b" ".join([*np.split(data, offsets[1:-1]), b""]).translate(table), np.uint8
        )
        in_word = normalised != SPACE
        prev_in_word = np.roll(in_word, 1)
        joined = normalised[in_word | prev_in_word]
        first_word_indices = np.searchsorted(
            np.flatnonzero(in_word > prev_in_word), offsets + np.arange(len(offsets))
        )
        return cls(
            joined,
            np.append(0, np.flatnonzero(joined == SPACE) + 1),
            first_word_indices,
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def dictionary(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words. Return the indices and the distinct words, each with its trailing space."""
        encoded = binary_array(self.bounds, self.joined).dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary


def hash_words(words: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each word."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(words),
    )


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit integers with the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
