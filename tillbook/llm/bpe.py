"""Byte-level BPE encoding of whole texts, with a cache so that each distinct word is encoded only once."""

from __future__ import annotations

import json
import os
import re
import string
from array import array
from collections.abc import Callable
from functools import lru_cache
from itertools import batched, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillbook.llm.ragged import binary_array, get_utf8_buffers, is_code_point_start
from tillbook.llm.words import WHITE_SPACE

_CACHED_WORDS = 2**20
_MAX_CACHED_WORD_LENGTH = 32
_WORDS_PER_CALL = 4096

# Character classes, ordered so that an increase of two or more always marks a word boundary.
_ALPHANUMERIC, _OTHER, _PUNCTUATION, _MAYBE_SPACE, _SPACE = range(5)
_BYTE_CLASSES = np.full(256, _OTHER, np.int8)
_BYTE_CLASSES[list((string.ascii_letters + string.digits).encode())] = _ALPHANUMERIC
_BYTE_CLASSES[list(string.punctuation.encode())] = _PUNCTUATION
# The ASCII separator control characters, and the UTF-8 lead bytes of all non-ASCII whitespace.
_BYTE_CLASSES[[0x1C, 0x1D, 0x1E, 0x1F, 0xC2, 0xE1, 0xE2, 0xE3]] = _MAYBE_SPACE
_BYTE_CLASSES[list(WHITE_SPACE)] = _SPACE


class Encoder:
    """A caching encoder that produces the same ids as ``Tokenizer.encode`` on a whole text, several times faster.

    A byte-level tokenizer never merges across the word boundaries found by its pre-tokenizer regex. Texts are split
    only where that regex is guaranteed to end a word, and only cache misses are sent to the tokenizer.
    """

    def __init__(self, tokenizer_json: str, special_as_text: bool = False) -> None:
        # Each Spark task has a single core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = special_as_text
        added = {
            idx: token.content.encode()
            for idx, token in self._tokenizer.get_added_tokens_decoder().items()
        }
        self._added = [re.compile(re.escape(content)) for content in added.values()]
        lengths = {
            idx: len(added.get(idx, token))
            for token, idx in self._tokenizer.get_vocab().items()
        }
        self.token_bytes = np.array(
            [lengths.get(idx, 0) for idx in range(max(lengths) + 1)], np.int32
        )
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-text offsets and the flattened token ids."""
        offsets, data = get_utf8_buffers(texts)
        boundaries = self._cuts(offsets, data)
        words = binary_array(boundaries, data).dictionary_encode()
        encoded = pa.array(
            self._ids_of(words.dictionary.to_numpy(zero_copy_only=False)),
            pa.large_binary(),
        )
        id_offsets, ids = get_utf8_buffers(encoded.take(words.indices))
        return id_offsets[np.searchsorted(boundaries, offsets)] // 4, ids.view(
            np.uint32
        )

    def _cuts(self, offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
        classes = _BYTE_CLASSES.take(data)
        continuation_idx = np.flatnonzero(~is_code_point_start(data))
        for _ in range(3):
            classes[continuation_idx] = classes[continuation_idx - 1]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (np.diff(classes) >= 2) & (classes[1:] != _MAYBE_SPACE)
        for pattern in self._added:
            for match in pattern.finditer(data.data):
                is_boundary[match.start() + 1 : match.end()] = False
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _ids_of(self, words: np.ndarray) -> list[bytes]:
        if len(self._known) > _CACHED_WORDS:
            # Frequent words tend to be cached early, so keep the older half and evict the rest.
            self._known = dict(islice(self._known.items(), _CACHED_WORDS // 2))
        ids = list(map(self._known.get, words))
        for misses in batched(
            [idx for idx, cached in enumerate(ids) if cached is None], _WORDS_PER_CALL
        ):
            uncached = words[list(misses)]
            encodings = self._tokenizer.encode_batch_fast(
                list(map(_decode_lossy, uncached)), add_special_tokens=False
            )
            for idx, word, encoding in zip(misses, uncached, encodings, strict=True):
                ids[idx] = array("I", encoding.ids).tobytes()
                if len(word) <= _MAX_CACHED_WORD_LENGTH:
                    self._known[word] = ids[idx]
        return ids


def _decode_lossy(word: bytes) -> str:
    """Decode UTF-8, replacing each invalid byte with a question mark to preserve byte offsets."""
    try:
        return word.decode()
    except UnicodeDecodeError:
        return word.decode(errors="surrogateescape").encode(errors="replace").decode()


@lru_cache(maxsize=1)
def _get_worker_encoder(tokenizer_json: str, special_as_text: bool) -> Encoder:
    return Encoder(tokenizer_json, special_as_text)


def broadcast_encoder(
    spark: SparkSession, tokenizer_file: str, special_as_text: bool
) -> Callable[[], Encoder]:
    """Broadcast a tokenizer to the executors and return a function that tasks call to get their encoder.

    If ``special_as_text`` is set, special tokens that appear in the input are encoded as ordinary text.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    if not _is_plain_byte_level(json.loads(tokenizer_json)):
        raise ValueError(
            f"{tokenizer_file} is not a byte-level BPE tokenizer that leaves its input unchanged."
        )
    broadcast_json = spark.sparkContext.broadcast(tokenizer_json)
    return lambda: _get_worker_encoder(broadcast_json.value, special_as_text)


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        (
            pre_tokenizer.get("type"),
            pre_tokenizer.get("add_prefix_space"),
            pre_tokenizer.get("use_regex", True),
        )
        == ("ByteLevel", False, True)
        and not any(
            config.get(step) for step in ("normalizer", "truncation", "padding")
        )
        and not config["model"].get("dropout")
        and not any(
            token[flag]
            for token in config["added_tokens"]
            for flag in ("lstrip", "rstrip", "single_word")
        )
    )
