"""Near-duplicate detection with 64-bit SimHash fingerprints and a Gray-order index.

Fingerprints are deduplicated first, so exact duplicates add no search cost. They are then bucketed so that any two
within the maximum Hamming distance share a bucket. Each bucket is sorted by Gray rank and split into cells of bounded
size. Cells form the top level of the index: Spark prunes cell pairs whose common bits rule out a match, and tasks
search the lower levels. Tasks return a spanning forest instead of all pairs, with no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_and,
    bitwise_not,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    row_number,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    xxhash64,
)

from tillbook.llm.frames import in_parts, broadcast_or_rebalance, unique_column_name
from tillbook.llm.gray_index import find_connected_components
from tillbook.llm.ragged import lengths_to_offsets, parent_indices, places
from tillbook.llm.tasks import make_text_udf, ship_package, slices_by_size
from tillbook.llm.words import LOWER_CASE_TABLE, Words
from tillbook.operators.components import connected_components
from tillbook.operators.skew import join_dimension
from tillbook.session import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
CELL_SIZE = 2**16

_BITS = 64
_HASH_SEED = 42
_FINGERPRINT_BATCH_SIZE = 2**16
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


def fingerprint(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the SimHash of ``text`` as a bigint, with the bits set in more than half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, lowercased (A-Z only) and joined with spaces to form shingles. A text shorter
    than a shingle is treated as one shingle. Null texts and texts with no words have fingerprint zero.
    """
    return make_text_udf(
        docs.sparkSession, partial(_compute_fingerprints, shingle_words), "bigint"
    )("text")


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the lowest ID in its connected component.

    Two documents are connected if their fingerprints differ in at most ``max_distance`` bits, so all texts with no
    words form one group. Rows with null IDs are matched normally; a group of only such rows has a null component ID.
    Long texts are hashed in full, using memory linear in their length. Empty input returns an empty DataFrame.
    """
    fingerprints_df = docs.select(
        "doc_id", fingerprint(docs, shingle_words).alias("fingerprint")
    )
    return with_components(fingerprints_df, "doc_id", max_distance)


def without_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate to exactly one row per near-duplicate group, preserving all columns.

    Keeps the row with the lowest ``doc_id`` (nulls last), breaking ties by content hash and keeping one copy of
    identical rows. Null texts and texts with no words form one group. Empty input returns an empty DataFrame.

    Duplicates are identified on a narrow projection. The text is shuffled only if there are too many duplicate keys
    to broadcast.
    """
    row_key = struct(
        isnull("doc_id").alias("no_id"), "doc_id", xxhash64("text").alias("text_hash")
    )
    key_col = unique_column_name(docs, "identity")
    rank_col = unique_column_name(docs, "rank")
    fingerprints_df = docs.select(
        row_key.alias(key_col), fingerprint(docs, shingle_words).alias("fingerprint")
    )
    is_canonical = (col(key_col) == col("component_id")).alias("stays")
    key_counts_df = (
        with_components(fingerprints_df, key_col, max_distance)
        .groupBy(key_col, is_canonical)
        .count()
    )
    duplicate_keys_df = materialize(key_counts_df.filter("count > 1 OR NOT stays"))
    n_tied_keys, n_dropped_keys = duplicate_keys_df.agg(
        count_if("stays"), count_if(~col("stays"))
    ).first()
    keyed_df = docs.withColumn(key_col, row_key)
    deduped_df = keyed_df.join(
        broadcast_or_rebalance(
            duplicate_keys_df.select(key_col), n_tied_keys + n_dropped_keys
        ),
        key_col,
        "anti",
    )
    if n_tied_keys:
        tied_df = keyed_df.join(
            broadcast_or_rebalance(
                duplicate_keys_df.filter("stays").select(key_col), n_tied_keys
            ),
            key_col,
            "semi",
        )
        tiebreak_window = Window.partitionBy(key_col).orderBy(rank_col)
        hashed_df = tied_df.withColumn(
            rank_col, xxhash64(to_json(struct("*").dropFields("text", key_col)))
        )
        deduped_df = deduped_df.union(
            hashed_df.withColumn(rank_col, row_number().over(tiebreak_window))
            .filter(col(rank_col) == 1)
            .drop(rank_col)
        )
    return deduped_df.drop(key_col)


def with_components(
    df: DataFrame,
    label_col: str,
    max_distance: int = MAX_DISTANCE,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Return each row's ``label_col``, ``fingerprint`` and ``component_id``, the lowest label in its component."""
    df = materialize(df.select(label_col, "fingerprint"))
    components_df = _find_fingerprint_components(df, label_col, max_distance, cell_size)
    return join_dimension(df, components_df, "fingerprint").select(
        label_col, "fingerprint", "component_id"
    )


def gray_rank(bits: Column) -> Column:
    """Return the index of a 64-bit value in the Gray code sequence, where consecutive values differ by one bit."""
    shifts = lit([1, 2, 4, 8, 16, 32])
    return aggregate(
        shifts,
        bits,
        lambda rank, shift: rank.bitwiseXOR(
            call_function("shiftrightunsigned", rank, shift)
        ),
    )


def bucket_masks(n_fingerprints: int, max_distance: int, cell_size: int) -> list[int]:
    """Return bit masks such that any two fingerprints within ``max_distance`` match under at least one.

    The bits are split into blocks, at most ``max_distance`` of which can differ. Each mask covers one combination of
    the remaining blocks. Larger corpora use more blocks so that a typical bucket stays well within one cell.
    """
    for n_matching_blocks in range(1, 5):
        n_blocks = max_distance + n_matching_blocks
        if n_fingerprints >> (_BITS // n_blocks * n_matching_blocks) <= cell_size // 4:
            break
    block_masks = [
        sum(1 << bit for bit in range(block, _BITS, n_blocks))
        for block in range(n_blocks)
    ]
    return (
        np.array(
            list(map(sum, combinations(block_masks, n_matching_blocks))), np.uint64
        )
        .view(np.int64)
        .tolist()
    )


def _find_fingerprint_components(
    df: DataFrame, label_col: str, max_distance: int, cell_size: int
) -> DataFrame:
    """Return each distinct fingerprint with its own lowest label (``least``) and its component's (``component_id``)."""
    distinct_df = materialize(
        df.groupBy("fingerprint").agg(F.min(label_col).alias("least"))
    )
    edges_df = _find_spanning_edges(
        distinct_df.select("fingerprint"), max_distance, cell_size
    )
    components_df = connected_components(edges_df).toDF("fingerprint", "component")
    min_labels_df = (
        components_df.join(distinct_df, "fingerprint")
        .groupBy("component")
        .agg(F.min("least").alias("component_id"))
    )
    return distinct_df.join(
        join_dimension(components_df, min_labels_df, "component"), "fingerprint", "left"
    ).select(
        "fingerprint", "least", coalesce("component_id", "least").alias("component_id")
    )


def _find_spanning_edges(
    distinct_df: DataFrame, max_distance: int, cell_size: int
) -> DataFrame:
    ship_package(distinct_df.sparkSession)
    masks = array(
        *(
            lit(mask).cast("bigint")
            for mask in bucket_masks(distinct_df.count(), max_distance, cell_size)
        )
    )
    # Hash collisions only merge buckets, so no matches are lost.
    buckets = transform(
        masks, lambda mask: xxhash64(mask, mask.bitwiseAND(col("fingerprint")))
    )
    ranked_df = distinct_df.withColumn("rank", gray_rank(col("fingerprint")))
    entries_df = in_parts(
        ranked_df.select(explode(buckets).alias("bucket"), "rank"),
        ["bucket"],
        ["rank"],
        cell_size,
    )
    bits = col("rank").bitwiseXOR(shiftrightunsigned("rank", 1))
    cells_df = entries_df.groupBy("bucket", "part").agg(
        sort_array(collect_list("rank")).alias("ranks"),
        bit_and(bits).alias("ones"),
        bit_and(bitwise_not(bits)).alias("zeros"),
    )
    intra_cell_df = cells_df.filter(size("ranks") > 1).select(
        "ranks", lit(0).alias("n_seekers")
    )
    searches_df = intra_cell_df.unionByName(
        _candidate_cell_pairs(cells_df, max_distance)
    )
    return searches_df.mapInArrow(
        partial(_search_neighbours, max_distance), "node bigint, other bigint"
    )


def _candidate_cell_pairs(cells_df: DataFrame, max_distance: int) -> DataFrame:
    """Pair each cell with the later cells in its bucket, pruning pairs whose common bits already rule out a match."""
    later_cells_df = (
        cells_df.filter("part > 0")
        .select("bucket", "part", "ones", "zeros")
        .toDF("bucket", "later", "one", "zero")
    )
    pairs_df = (
        later_cells_df.withColumn("part", explode(sequence(lit(0), col("later") - 1)))
        .join(cells_df.drop("ranks"), ["bucket", "part"])
        .filter(expr("bit_count((ones & zero) | (zeros & one))") <= max_distance)
    )
    cell_ranks_df = cells_df.select("bucket", "part", "ranks")
    return (
        pairs_df.join(
            cell_ranks_df.toDF("bucket", "part", "seekers"), ["bucket", "part"]
        )
        .join(cell_ranks_df.toDF("bucket", "later", "sought"), ["bucket", "later"])
        .repartition("bucket", "part", "later")
        .select(
            concat("seekers", "sought").alias("ranks"),
            size("seekers").alias("n_seekers"),
        )
    )


def _search_neighbours(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield spanning forest edges for the near-duplicate fingerprints in each row.

    The first ``n_seekers`` ranks are queried against the rest. If it is 0, each rank is queried against those after it.
    """
    for batch in batches:
        for row_slice in slices_by_size(
            batch["ranks"].value_lengths().to_numpy(), _FINGERPRINT_BATCH_SIZE
        ):
            cells = batch[row_slice]
            offsets = lengths_to_offsets(cells["ranks"].value_lengths().to_numpy())
            ranks = cells["ranks"].flatten().to_numpy()
            fingerprints = ranks.view(np.uint64) ^ (ranks.view(np.uint64) >> 1)
            cell_idx = parent_indices(offsets)
            positions = places(offsets)
            n_queries = cells["n_seekers"].to_numpy()[cell_idx]
            starts = offsets[cell_idx] + np.maximum(n_queries, positions + 1)
            ends = np.where(
                (n_queries == 0) | (positions < n_queries),
                offsets[cell_idx + 1],
                starts,
            )
            nodes = fingerprints.view(np.int64)
            roots = nodes[
                find_connected_components(fingerprints, starts, ends, max_distance)
            ]
            yield pa.record_batch(
                {"node": nodes[nodes != roots], "other": roots[nodes != roots]}
            )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    words = Words.of(texts, LOWER_CASE_TABLE)
    widths = np.minimum(words.counts, shingle_words)
    n_shingles = np.where(widths > 0, words.counts - widths + 1, 0)
    offsets = lengths_to_offsets(n_shingles)
    doc_idx = parent_indices(offsets)
    first_word = words.first[doc_idx] + places(offsets)
    spans = map(
        slice,
        words.bounds[first_word].data,
        (words.bounds[first_word + widths[doc_idx]] - 1).data,
    )
    shingles = map(words.joined.tobytes().__getitem__, spans)
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8", len(doc_idx)
    )
    # One histogram per byte takes 8 passes, whereas counting each bit would take 64.
    bit_counts = [
        np.bincount(doc_idx * 256 + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority_bits = np.hstack(bit_counts) * 2 > n_shingles[:, None]
    return pa.array(
        np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()
    )
