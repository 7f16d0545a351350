"""Align the output of two tokenizers, A and B, on the same texts, to transfer a model from one to the other.

Token boundaries shared by both tokenizers split a text into *groups*. Two tokens with overlapping byte ranges form a
*link*. Link counts across the corpus show which A token is the best substitute for each B token.

All task-side processing uses Arrow columns. The id lists are flattened, token end offsets are computed as a cumulative
sum per document, and the two sides are hash joined on document and end offset. Texts are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    shiftleft,
    shiftright,
    struct,
)

from tillbook.llm.frames import with_struct_fields
from tillbook.llm.ragged import struct_array
from tillbook.llm.tasks import make_text_udf, ship_package, text_slices
from tillbook.llm.tokenizer_pair import TokenizerPair, Tokens
from tillbook.operators.skew import join_dimension
from tillbook.session import materialize

# Each pair uses 16 bytes of task memory.
MAX_BROADCAST_PAIRS = 2**20

_ID_BITS = 32
_TOKEN_LINKS_SCHEMA = "a_ids array<int>, b_ids array<int>, links array<struct<a int, b int, end int, closes_group boolean>>"
_SUMMARY_SCHEMA = """n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups string,
    unlisted array<struct<pair bigint, times bigint>>"""


def with_token_links(docs: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Tokenize each ``text`` with a leading space, and add ``a_ids``, ``b_ids`` and their ordered ``links``.

    A link holds the zero-based token indices ``a`` and ``b``, the end byte offset of their overlap, and whether it
    closes a group. All arrays are empty if the text is null, empty, or does not round-trip byte for byte through both
    tokenizers. Long texts are not chunked, so memory use grows with text length. Duplicate rows get identical
    results, and empty input gives empty output.
    """
    return with_struct_fields(
        docs,
        make_text_udf(
            docs.sparkSession,
            partial(_compute_token_links, tokenizers),
            _TOKEN_LINKS_SCHEMA,
        )("text"),
    )


def count_links(docs: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Return one row per (``a_id``, ``b_id``) pair linked in any ``text``, with its link ``count``.

    ``is_best`` flags the highest count per B id, including ties. Texts without tokens contribute nothing, duplicate
    rows are counted each time, and empty input gives empty output. The result is materialized in the shared directory.
    """
    ship_package(docs.sparkSession)
    partial_counts = docs.select("text").mapInArrow(
        partial(_compute_partial_counts, tokenizers), "pair bigint, count bigint"
    )
    a_id = shiftright("pair", _ID_BITS).cast("int")
    b_id = (col("pair") % 2**_ID_BITS).cast("int")
    counts = partial_counts.groupBy(a_id.alias("a_id"), b_id.alias("b_id")).agg(
        F.sum("count").alias("count")
    )
    # Each window partition is bounded by the size of A's vocabulary.
    return materialize(
        counts.withColumn(
            "is_best", col("count") == F.max("count").over(Window.partitionBy("b_id"))
        )
    )


def summarize_alignments(
    docs: DataFrame,
    tokenizers: TokenizerPair,
    counts: DataFrame,
    max_broadcast_pairs: int = MAX_BROADCAST_PAIRS,
) -> DataFrame:
    """Return each document's ``doc_id``, alignment and link frequency statistics, given the ``count_links`` output.

    ``groups`` serializes the alignment as token ids, e.g. ``a1,a2|b1;a3|b2,b3``. ``n_a``, ``n_b``, ``n_groups`` and
    ``n_links`` count its tokens, groups and links. ``n_best`` counts the links that are best for their B id, and
    ``count_sum`` sums the counts of all links; pairs missing from ``counts`` contribute zero. Texts without tokens (see
    ``with_token_links``) get zeros and an empty string. Document ids may be null or duplicated, other columns are
    ignored, and empty input gives empty output.

    At most ``max_broadcast_pairs`` of the most frequent pairs are broadcast. Counts for the remaining pairs are
    looked up with a join, so the limit does not affect the result.
    """
    counts = counts.withColumn(
        "pair", shiftleft(col("a_id").cast("bigint"), _ID_BITS) + col("b_id")
    )
    counts = counts.select("pair", "count", "is_best")
    bit_length = length(F.bin("count"))
    histogram = dict(counts.groupBy(bit_length).agg(count("*")).collect())
    min_bits = next(
        k
        for k in range(65)
        if sum(n for bits, n in histogram.items() if bits >= k) <= max_broadcast_pairs
    )
    top_pairs = docs.sparkSession.sparkContext.broadcast(
        counts.filter(bit_length >= min_bits).toArrow().sort_by("pair")
    )

    summary_udf = make_text_udf(
        docs.sparkSession,
        partial(_compute_summaries, tokenizers, top_pairs),
        _SUMMARY_SCHEMA,
    )
    summaries = with_struct_fields(
        docs.select("doc_id", "text"), summary_udf("text")
    ).drop("text")
    if min_bits:
        summaries = _add_non_broadcast_counts(
            summaries, counts.filter(bit_length < min_bits)
        )
    return summaries.drop("unlisted")


def _add_non_broadcast_counts(summaries: DataFrame, counts: DataFrame) -> DataFrame:
    # Document ids may be null or duplicated, so join on a surrogate key. Materializing keeps that key stable.
    keyed = materialize(summaries.withColumn("row", monotonically_increasing_id()))
    terms = {"n_best": col("is_best").cast("int"), "count_sum": col("count")}
    extra_counts = (
        join_dimension(keyed.select("row", inline("unlisted")), counts, "pair", "inner")
        .groupBy("row")
        .agg(
            struct(
                *(
                    F.sum(col("times") * term).alias(name)
                    for name, term in terms.items()
                )
            ).alias("further")
        )
    )
    totals = {name: col(name) + coalesce(f"further.{name}", lit(0)) for name in terms}
    return (
        keyed.join(extra_counts, "row", "left")
        .withColumns(totals)
        .select(summaries.columns)
    )


def _prefix_sums(values: pa.Array) -> pa.Array:
    """Return the exclusive prefix sums, followed by the total."""
    return pc.cumulative_sum_checked(
        pa.concat_arrays([pa.array([0], pa.int32()), values.cast(pa.int32())])
    )


def _token_ends(tokens: Tokens, id_col: str) -> tuple[pa.Table, pa.Array]:
    """Return token ids in ``id_col`` with a packed (document, end offset) ``key``, and each document's start offset."""
    ids = pc.list_flatten(tokens.ids)
    doc_idx = pc.list_parent_indices(tokens.ids)
    offsets = _prefix_sums(pc.binary_length(tokens.vocabulary).take(ids))
    starts = offsets.take(tokens.ids.offsets)
    return (
        pa.table(
            {
                "key": _pack_ids(
                    doc_idx, pc.subtract(offsets[1:], starts.take(doc_idx))
                ),
                id_col: ids,
            }
        ),
        starts,
    )


def _pack_ids(high: pa.Array, low: pa.Array) -> pa.Array:
    return pc.add(pc.shift_left(high.cast(pa.int64()), _ID_BITS), low.cast(pa.int64()))


def _unpack_ids(packed: pa.Array) -> tuple[pa.Array, pa.Array]:
    return pc.shift_right(packed, _ID_BITS).cast(pa.int32()), packed.cast(
        pa.int32(), safe=False
    )


def _links(a: Tokens, b: Tokens) -> pa.RecordBatch:
    """Return all links in order, with their ``document``, ``end``, id ``pair`` and flags for which tokens end there.

    The same two tokens overlap between any two consecutive end offsets, from either side. A full outer join on the end
    offset therefore gives one row per link, and a missing token id is backfilled from that side's next token to end.
    """
    (a_ends, doc_starts), (b_ends, _) = _token_ends(a, "a_id"), _token_ends(b, "b_id")
    joined = a_ends.join(b_ends, "key", join_type="full outer", use_threads=False)
    ends = pa.record_batch(
        [column.combine_chunks() for column in joined.columns], joined.column_names
    )
    # Absolute end offsets are unique, so scattering the rows by offset sorts them.
    doc_idx, end = _unpack_ids(ends["key"])
    row_by_offset = pc.inverse_permutation(
        pc.add(doc_starts.take(doc_idx), end), max_index=doc_starts[-1].as_py()
    )
    ends = ends.take(row_by_offset.drop_null())
    (doc_idx, end), closes_a, closes_b = (
        _unpack_ids(ends["key"]),
        ends["a_id"].is_valid(),
        ends["b_id"].is_valid(),
    )
    return pa.record_batch(
        {
            "document": doc_idx,
            "end": end,
            "pair": _pack_ids(
                pc.fill_null_backward(ends["a_id"]), pc.fill_null_backward(ends["b_id"])
            ),
            "closes_a": closes_a,
            "closes_b": closes_b,
            "closes_group": pc.and_(closes_a, closes_b),
        }
    )


def _document_offsets(
    doc_idx: pa.Array | pa.ChunkedArray, n_documents: int
) -> pa.Array:
    """Return each document's starting row offset, followed by the final end offset. ``doc_idx`` must be sorted."""
    return pa.array(
        np.searchsorted(doc_idx.to_numpy(), np.arange(n_documents + 1, dtype=np.int32)),
        pa.int32(),
    )


def _compute_token_links(tokenizers: TokenizerPair, texts: pa.Array) -> pa.StructArray:
    a, b = tokenizers.encode(texts)
    links = _links(a, b)
    token_indices = {
        name: pc.subtract(
            _prefix_sums(links[f"closes_{name}"])[:-1],
            tokens.ids.offsets.take(links["document"]),
        )
        for name, tokens in (("a", a), ("b", b))
    }
    flat = struct_array(
        **token_indices, end=links["end"], closes_group=links["closes_group"]
    )
    return struct_array(
        a_ids=a.ids.cast(pa.list_(pa.int32())),
        b_ids=b.ids.cast(pa.list_(pa.int32())),
        links=pa.ListArray.from_arrays(
            _document_offsets(links["document"], len(texts)), flat
        ),
    )


def _compute_partial_counts(
    tokenizers: TokenizerPair, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in text_slices(batch["text"]):
            pairs = pa.table(
                _links(*tokenizers.encode(batch["text"][row_slice]))
            ).group_by("pair", use_threads=False)
            yield from pairs.aggregate([([], "count_all")]).rename_columns(
                ["pair", "count"]
            ).to_batches()


def _compute_summaries(
    tokenizers: TokenizerPair, top_pairs: Broadcast[pa.Table], texts: pa.Array
) -> pa.StructArray:
    a, b = tokenizers.encode(texts)
    links = _links(a, b)
    link_offsets = _document_offsets(links["document"], len(texts))
    group_offsets = _prefix_sums(links["closes_group"]).take(link_offsets)

    def sum_per_document(values: pa.ChunkedArray) -> np.ndarray:
        return np.diff(
            np.append(0, np.cumsum(values.cast(pa.int64()).fill_null(0).to_numpy()))[
                link_offsets
            ]
        )

    def format_groups(tokens: Tokens, is_token_end: pa.Array) -> pa.Array:
        id_strings = (
            pa.arange(0, len(tokens.vocabulary))
            .cast(pa.string())
            .take(pc.list_flatten(tokens.ids))
        )
        offsets = _prefix_sums(is_token_end).filter(
            pa.concat_arrays([pa.array([True]), links["closes_group"]])
        )
        return pc.binary_join(pa.ListArray.from_arrays(offsets, id_strings), ",")

    stats = top_pairs.value.select(["count", "is_best"]).take(
        _find_pair_indices(top_pairs.value["pair"].to_numpy(), links["pair"])
    )
    groups = pc.binary_join_element_wise(
        format_groups(a, links["closes_a"]), format_groups(b, links["closes_b"]), "|"
    )
    return struct_array(
        n_a=pc.list_value_length(a.ids).cast(pa.int64()),
        n_b=pc.list_value_length(b.ids).cast(pa.int64()),
        n_groups=np.diff(group_offsets).astype(np.int64),
        n_links=np.diff(link_offsets).astype(np.int64),
        n_best=sum_per_document(stats["is_best"]),
        count_sum=sum_per_document(stats["count"]),
        groups=pc.binary_join(pa.ListArray.from_arrays(group_offsets, groups), ";"),
        unlisted=_group_pairs_by_document(
            pa.table(links).filter(stats["count"].is_null()), len(texts)
        ),
    )


def _find_pair_indices(sorted_pairs: np.ndarray, pairs: pa.Array) -> pa.Array:
    """Return the index of each pair in ``sorted_pairs``, or null if it is missing."""
    encoded = pairs.dictionary_encode()
    left, right = (
        np.searchsorted(sorted_pairs, encoded.dictionary.to_numpy(), side)
        for side in ("left", "right")
    )
    return pa.array(left, mask=left == right).take(encoded.indices)


def _group_pairs_by_document(links: pa.Table, n_documents: int) -> pa.ListArray:
    pairs = (
        links.group_by(["document", "pair"], use_threads=False)
        .aggregate([([], "count_all")])
        .sort_by("document")
    )
    flat = struct_array(
        pair=pairs["pair"].combine_chunks(), times=pairs["count_all"].combine_chunks()
    )
    return pa.ListArray.from_arrays(
        _document_offsets(pairs["document"], n_documents), flat
    )
