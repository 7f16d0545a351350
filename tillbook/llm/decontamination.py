"""Detect benchmark contamination in documents with an Aho-Corasick automaton.

Benchmark items and documents are normalised the same way: A-Z is lower-cased, and every non-alphanumeric ASCII
character is a word separator. The automaton contains every window of consecutive item words (word n-gram), so a
single scan of a document finds all matches. Items are broadcast as word ids, each worker builds the automaton once,
and the documents are not shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_distinct,
    explode,
    flatten,
    lit,
    octet_length,
    pmod,
    sha2,
    struct,
    to_json,
    xxhash64,
)

from tillbook.llm.automaton import UNKNOWN_WORD_ID, Automaton
from tillbook.llm.frames import unique_column_name, with_struct_fields
from tillbook.llm.ragged import (
    get_utf8_buffers,
    lengths_to_offsets,
    parent_indices,
    places,
    is_code_point_start,
    struct_array,
)
from tillbook.llm.tasks import make_text_udf
from tillbook.llm.words import SPACE, Words, make_translation_table
from tillbook.operators.skew import join_dimension
from tillbook.session import materialize

WINDOW_WORDS = 10
# An automaton uses up to 170 bytes of memory per item word, or about 25 bytes per byte of prose.
MAX_ITEM_BYTES = 12 * 2**20

_MAX_BROADCAST_BYTES = 32 * 2**20
_NORMALIZATION_TABLE = make_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum()), lower_case=True
)
_SPAN_FIELDS = ("first_word", "n_words", "start", "end")
_SPANS_TYPE = pa.list_(pa.struct([(field, pa.int64()) for field in _SPAN_FIELDS]))
_HITS_SCHEMA = """n_words bigint, n_hit bigint, contaminated boolean, item_ids array<string>,
    spans array<struct<first_word bigint, n_words bigint, start bigint, end bigint>>"""


def with_benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window_words: int = WINDOW_WORDS,
    max_item_bytes: int = MAX_ITEM_BYTES,
) -> DataFrame:
    """Add columns locating where ``text`` matches ``window_words`` consecutive item words, or a whole shorter item.

    ``benchmark`` has an ``item_id`` and the text columns in ``fields``, such as a question and an answer. The added
    columns are ``n_words``, ``n_hit`` (words inside a matched window), ``contaminated``, the sorted ``item_ids`` as
    strings, and ``spans``: each run of matched words, with start and end offsets in code points of the original text.

    Null and empty texts, on either side, have no words and match nothing. An item with a null id still matches but
    is left out of ``item_ids``; rows with the same id count as one item. Long texts are not truncated, so memory use
    grows with text length. Empty ``docs`` give an empty result, and an empty benchmark matches nothing.

    Items totalling more than ``max_item_bytes`` would not fit in a task's memory. As a fallback they are split across
    several automata, with the same result. Each additional automaton rereads the texts and materializes only its hits.
    """
    batches = _iter_item_batches(benchmark, fields, max_item_bytes)
    scan_udfs = (
        _make_scan_udf(docs.sparkSession, _EncodedItems.of(batch, window_words))
        for batch in batches
    )
    scan_udf = next(scan_udfs)
    if not (
        hit_dfs := [_find_hits_by_digest(docs, extra_udf) for extra_udf in scan_udfs]
    ):
        return with_struct_fields(docs, scan_udf("text"))
    earlier_col = unique_column_name(docs, "earlier")
    merged_hits = scan_udf("text", f"{earlier_col}.item_ids", f"{earlier_col}.spans")
    return with_struct_fields(
        _with_earlier_hits(docs, hit_dfs, earlier_col), merged_hits
    ).drop(earlier_col)


def _text_digest() -> Column:
    return sha2(coalesce("text", lit("")), 256)


def _find_hits_by_digest(docs: DataFrame, scan_udf: Callable[..., Column]) -> DataFrame:
    """Return one automaton's hits per distinct text, keyed by digest because ids may be null or duplicated."""
    hits = with_struct_fields(docs.select("text"), scan_udf("text")).filter(
        "contaminated"
    )
    return materialize(
        hits.select(_text_digest().alias("digest"), "item_ids", "spans").distinct()
    )


def _with_earlier_hits(
    docs: DataFrame, hit_dfs: list[DataFrame], output_col: str
) -> DataFrame:
    """Add all earlier hits as a struct, null if none. Texts are shuffled only if the hits are too large to broadcast."""
    merged_fields = (
        flatten(collect_list(field)).alias(field) for field in ("item_ids", "spans")
    )
    digest_col = unique_column_name(docs, "digest")
    all_hits = reduce(DataFrame.union, hit_dfs)
    hits = materialize(
        all_hits.groupBy("digest")
        .agg(struct(*merged_fields))
        .toDF(digest_col, output_col)
    )
    n_bytes = hits.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    docs = docs.withColumn(digest_col, _text_digest())
    if n_bytes <= _MAX_BROADCAST_BYTES:
        return docs.join(broadcast(hits), digest_col, "left").drop(digest_col)
    return join_dimension(docs, hits, digest_col).drop(digest_col)


def _iter_item_batches(
    benchmark: DataFrame, fields: Sequence[str], max_item_bytes: int
) -> Iterator[pa.Table]:
    """Yield distinct (id, text) pairs in one or more batches, halving each until it fits or holds a single text."""
    texts = explode(array(*(col(field).cast("binary") for field in fields)))
    items = materialize(
        benchmark.select(col("item_id").cast("string"), texts.alias("text")).distinct()
    )
    total_bytes = F.sum(
        octet_length("text") + coalesce(octet_length("item_id"), lit(0))
    )
    pending = [(1, 0)]
    while pending:
        n_buckets, bucket = pending.pop()
        batch = items.filter(pmod(xxhash64("item_id", "text"), n_buckets) == bucket)
        n_bytes, n_texts = batch.agg(
            total_bytes, count_distinct(xxhash64("item_id", "text"))
        ).first()
        if n_texts > 1 and (n_bytes or 0) > max_item_bytes:
            pending += [(2 * n_buckets, bucket), (2 * n_buckets, bucket + n_buckets)]
        elif n_texts or n_buckets == 1:
            yield batch.toArrow()


class _EncodedItems(NamedTuple):
    """Item texts encoded as ``words``, 1-based indices into ``vocabulary``. Text ``t`` starts at ``first[t]``."""

    ids: pa.Array
    vocabulary: pa.Array
    words: np.ndarray
    first: np.ndarray
    window_words: int

    @classmethod
    def of(cls, batch: pa.Table, window_words: int) -> _EncodedItems:
        words = Words.of(batch["text"].combine_chunks(), _NORMALIZATION_TABLE)
        indices, vocabulary = words.dictionary()
        return cls(
            batch["item_id"].combine_chunks(),
            vocabulary,
            indices + 1,
            words.first,
            window_words,
        )


class _BenchmarkMatcher:
    """An automaton over item windows, with lookups from words to word ids and from states to item ids."""

    def __init__(self, items: _EncodedItems) -> None:
        lengths = np.diff(items.first)
        widths = np.minimum(lengths, items.window_words)
        window_offsets = lengths_to_offsets((lengths - widths + 1) * (lengths > 0))
        text_idx = parent_indices(window_offsets)
        self.automaton = Automaton.of(
            items.words,
            items.first[text_idx] + places(window_offsets),
            widths[text_idx],
        )
        state_order = np.argsort(self.automaton.finals)
        self._items = items
        self._states = self.automaton.finals[state_order]
        self._texts = text_idx[state_order].astype(np.int32)

    def numbers_of(self, words: Words) -> np.ndarray:
        indices, doc_vocabulary = words.dictionary()
        doc_vocabulary_idx = (
            pc.index_in(self._items.vocabulary, doc_vocabulary)
            .fill_null(len(doc_vocabulary))
            .to_numpy()
        )
        word_ids = np.full(len(doc_vocabulary) + 1, UNKNOWN_WORD_ID, np.int32)
        word_ids[doc_vocabulary_idx] = np.arange(len(doc_vocabulary_idx)) + 1
        return word_ids[indices]

    def ids_of(self, states: np.ndarray) -> list[str]:
        """Return the ids of items with a window that ends in one of ``states``."""
        starts, ends = (
            np.searchsorted(self._states, np.unique(states), side)
            for side in ("left", "right")
        )
        offsets = lengths_to_offsets(ends - starts)
        text_idx = np.unique(
            self._texts[starts[parent_indices(offsets)] + places(offsets)]
        )
        return self._items.ids.take(text_idx).drop_null().to_pylist()


@lru_cache(maxsize=1)
def _get_worker_matcher(items: Broadcast[_EncodedItems]) -> _BenchmarkMatcher:
    # Evict the cached automaton before building the next, so that a worker never holds two in memory.
    _get_worker_matcher.cache_clear()
    return _BenchmarkMatcher(items.value)


def _make_scan_udf(spark: SparkSession, items: _EncodedItems) -> Callable[..., Column]:
    """Build a UDF that scans a text and optionally merges in the item ids and spans from earlier passes."""
    items_bc = spark.sparkContext.broadcast(items)
    return make_text_udf(
        spark,
        lambda *columns: _scan(_get_worker_matcher(items_bc), *columns),
        _HITS_SCHEMA,
    )


def _scan(
    matcher: _BenchmarkMatcher,
    texts: pa.Array,
    earlier_ids: pa.Array | None = None,
    earlier_spans: pa.Array | None = None,
) -> pa.StructArray:
    words = Words.of(texts, _NORMALIZATION_TABLE)
    item_ids, spans = (
        [
            values or []
            for values in (
                [None] * len(texts) if earlier is None else earlier.to_pylist()
            )
        ]
        for earlier in (earlier_ids, earlier_spans)
    )
    # Insert an unknown word after each text so that matches cannot cross text boundaries.
    last_words, states = matcher.automaton.matches(
        np.insert(matcher.numbers_of(words), words.first[1:], UNKNOWN_WORD_ID)
    )
    match_order = np.argsort(last_words)
    text_starts = words.first + np.arange(len(words.first))
    match_offsets = np.searchsorted(last_words[match_order], text_starts)
    for row in np.flatnonzero(np.diff(match_offsets) + list(map(len, spans))).tolist():
        row_matches = match_order[match_offsets[row] : match_offsets[row + 1]]
        widths = matcher.automaton.width_of(states[row_matches])
        runs = np.column_stack(
            [last_words[row_matches] - text_starts[row] + 1 - widths, widths]
        )
        runs = np.vstack(
            [runs, *((span["first_word"], span["n_words"]) for span in spans[row])]
        )
        spans[row] = _merge_spans(get_utf8_buffers(texts[row : row + 1])[1], *runs.T)
        item_ids[row] = sorted({*item_ids[row], *matcher.ids_of(states[row_matches])})
    n_hit = np.array(
        [sum(span["n_words"] for span in text_spans) for text_spans in spans], np.int64
    )
    return struct_array(
        n_words=words.counts,
        n_hit=n_hit,
        contaminated=n_hit > 0,
        item_ids=pa.array(item_ids, pa.list_(pa.string())),
        spans=pa.array(spans, _SPANS_TYPE),
    )


def _merge_spans(
    text: np.ndarray, first_words: np.ndarray, widths: np.ndarray
) -> list[dict[str, int]]:
    """Merge overlapping or adjacent word spans and compute their character offsets in the original text."""
    word_starts, word_ends = _find_true_runs(
        np.frombuffer(text.tobytes().translate(_NORMALIZATION_TABLE), np.uint8) != SPACE
    )
    n_starts, n_ends = (
        np.bincount(bounds, minlength=len(word_starts) + 1)
        for bounds in (first_words, first_words + widths)
    )
    starts, ends = _find_true_runs(np.cumsum(n_starts - n_ends) > 0)
    char_offsets = lengths_to_offsets(is_code_point_start(text))
    spans = (
        starts,
        ends - starts,
        char_offsets[word_starts[starts]],
        char_offsets[word_ends[ends - 1]],
    )
    return [
        dict(zip(_SPAN_FIELDS, span, strict=True))
        for span in np.stack(spans, axis=1).tolist()
    ]


def _find_true_runs(mask: np.ndarray) -> np.ndarray:
    """Return the start and exclusive end indices of each run of true values."""
    return np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2).T
