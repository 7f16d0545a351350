"""Encode the same bytes with a byte-level BPE tokenizer (A) and a SentencePiece model (B)."""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor

from tillbook.llm.bpe import Encoder, broadcast_encoder
from tillbook.llm.ragged import binary_array, get_utf8_buffers, list_array
from tillbook.llm.words import SPACE

_CACHED_WORDS = 2**19
_MAX_CACHE_BYTES = 16 * 2**20
_SPACE_MARK = "▁"
_EMPTY_IDS = pa.scalar([], pa.list_(pa.uint32()))
# Bytes that map to themselves in a byte-level vocabulary. The rest map to consecutive code points starting at 256.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


class Tokens(NamedTuple):
    """The token ``ids`` of each text, and the ``vocabulary`` that maps each id to its bytes."""

    ids: pa.ListArray
    vocabulary: pa.BinaryArray

    def spelled_out(self) -> pa.BinaryArray:
        return pc.binary_join(
            pa.ListArray.from_arrays(
                self.ids.offsets, self.vocabulary.take(self.ids.values)
            ),
            b"",
        )


class PieceEncoder:
    """A SentencePiece encoder with a word cache. Produces the same ids as encoding whole texts, several times faster.

    No piece spans a word and the spaces after it, so only cache misses need to go through the model.
    """

    def __init__(self, model: bytes) -> None:
        self._processor = SentencePieceProcessor(model_proto=model)
        pieces = [
            (
                bytes.fromhex(piece[3:5])
                if self._processor.is_byte(piece_id)
                else piece.replace(_SPACE_MARK, " ").encode()
            )
            for piece_id, piece in enumerate(
                self._processor.id_to_piece(list(range(len(self._processor))))
            )
        ]
        if any(b" " in piece.lstrip(b" ") for piece in pieces):
            raise ValueError(
                "The SentencePiece model has pieces that span several words."
            )
        self.vocabulary = pa.array(pieces, pa.binary())
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], _EMPTY_IDS.type)

    def encode(self, prefixed_texts: pa.Array) -> pa.ListArray:
        """Encode texts that already include the leading space that SentencePiece adds as a dummy prefix."""
        offsets, data = get_utf8_buffers(prefixed_texts)
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[1:-1] = (data[1:] == SPACE) & (data[:-1] != SPACE)
        # SentencePiece adds no dummy prefix to an empty string, so keep a trailing space with the preceding word.
        is_word_start[offsets - 1] = False
        is_word_start[offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        words = binary_array(word_offsets, data).dictionary_encode()
        encoded = self._ids_of(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            encoded.offsets.take(np.searchsorted(word_offsets, offsets)), encoded.values
        )

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        indices = pc.inverse_permutation(
            pc.index_in(self._words, words), max_index=len(words)
        )[:-1]
        cache_misses = words.filter(indices.is_null())
        inputs = (
            pc.binary_replace_slice(cache_misses, 0, 1, b"")
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        ids = pa.concat_arrays(
            [
                self._ids,
                pa.array(
                    self._processor.encode(inputs, num_threads=1), _EMPTY_IDS.type
                ),
            ]
        )
        indices = pc.replace_with_mask(
            indices,
            indices.is_null(),
            pa.arange(len(self._ids), len(ids)).cast(indices.type),
        )
        # Frequent words tend to appear early, so stop adding to a full cache instead of evicting entries.
        if (
            len(self._words) < _CACHED_WORDS
            and self._words.nbytes + cache_misses.nbytes < _MAX_CACHE_BYTES
        ):
            self._words, self._ids = pa.concat_arrays([self._words, cache_misses]), ids
        return ids.take(indices)


class TokenizerPair(NamedTuple):
    """Accessors for two broadcast tokenizers, for use in Spark tasks. Create an instance with ``share``."""

    byte_level: Callable[[], tuple[Encoder, pa.BinaryArray]]
    piece_level: Callable[[], PieceEncoder]

    @classmethod
    def share(
        cls, spark: SparkSession, tokenizer_file: str, model_file: str
    ) -> TokenizerPair:
        """Send both tokenizers to the executors. Names of special tokens inside a text are ordinary text.

        A tokenizer that cannot be applied word by word is refused here, before any task runs.
        """
        model = Path(model_file).read_bytes()
        PieceEncoder(model)
        get_encoder = broadcast_encoder(spark, tokenizer_file, special_as_text=True)
        vocab, model = map(
            spark.sparkContext.broadcast,
            (_load_byte_level_vocabulary(tokenizer_file), model),
        )
        return cls(
            lambda: (get_encoder(), vocab.value),
            lambda: _get_cached_piece_encoder(model.value),
        )

    def encode(self, texts: pa.Array) -> tuple[Tokens, Tokens]:
        """Encode each text with a leading space. Both id lists are empty unless both encodings round-trip exactly."""
        texts = texts.cast(pa.binary()).fill_null(b"")
        prefixed = pc.if_else(
            pc.equal(texts, b""), b"", pc.binary_join_element_wise(b" ", texts, b"")
        )
        (bpe, bpe_vocab), spm = self.byte_level(), self.piece_level()
        a, b = Tokens(list_array(*bpe.encode(prefixed)), bpe_vocab), Tokens(
            spm.encode(prefixed), spm.vocabulary
        )
        is_lossless = pc.and_(
            pc.equal(a.spelled_out(), prefixed), pc.equal(b.spelled_out(), prefixed)
        )
        if is_lossless.false_count:
            a, b = (
                tokens._replace(ids=pc.if_else(is_lossless, tokens.ids, _EMPTY_IDS))
                for tokens in (a, b)
            )
        return a, b


def _load_byte_level_vocabulary(tokenizer_file: str) -> pa.BinaryArray:
    non_printable_bytes = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
    to_latin = dict(enumerate(non_printable_bytes, 256))
    vocab = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))["model"][
        "vocab"
    ]
    id_to_bytes = {
        idx: token.translate(to_latin).encode("latin-1", "replace")
        for token, idx in vocab.items()
    }
    return pa.array(
        [id_to_bytes.get(idx, b"") for idx in range(max(id_to_bytes) + 1)], pa.binary()
    )


@lru_cache(maxsize=1)
def _get_cached_piece_encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)
