"""Tests for SimHash fingerprints and near-duplicate groups against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col, expr

from tests.builders import make_df
from tests.compare import collect_sorted_rows
from tests.llm.texts import (
    documents,
    lowercase_ascii,
    make_edge_case_rows,
    make_prose,
    with_conflicting_columns,
    split_on_whitespace,
)
from tillbook.llm import simhash
from tillbook.llm.gray_index import find_connected_components


def reference_fingerprint(text: str | None) -> int:
    words = split_on_whitespace(lowercase_ascii(text))
    shingles = (
        [" ".join(words[n : n + 4]) for n in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def make_clustered_fingerprints(seed: int, size: int) -> np.ndarray:
    """Generate fingerprints: a third cluster around one value and the rest form chains of up to 6 bit flips per step."""
    rng = random.Random(seed)
    fingerprints = [rng.getrandbits(64), 0, 2**64 - 1]
    while len(fingerprints) < size:
        base = rng.choice(
            [
                fingerprints[0],
                fingerprints[0],
                rng.choice(fingerprints),
                fingerprints[-1],
                fingerprints[-1],
                rng.getrandbits(64),
            ]
        )
        fingerprints.append(
            base ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 6)))
        )
    return np.array(fingerprints, np.uint64)


def reference_groups(fingerprints: np.ndarray, max_distance: int) -> list[int]:
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    labels = np.arange(len(fingerprints))
    while (
        (min_labels := np.where(adjacency, labels, len(labels)).min(axis=1)) != labels
    ).any():
        labels = min_labels
    return labels.tolist()


def test_fingerprints_match_reference_on_edge_cases(spark):
    docs_df = with_conflicting_columns(
        documents(spark, make_edge_case_rows(20_000)),
        "fingerprint",
        "component_id",
        "least",
    )
    actual = collect_sorted_rows(simhash.find_near_duplicate_groups(docs_df))
    expected = [
        (doc_id, reference_fingerprint(text))
        for doc_id, text in make_edge_case_rows(20_000)
    ]
    assert sorted(
        ((doc_id, fingerprint % 2**64) for doc_id, fingerprint, _ in actual), key=repr
    ) == sorted(expected, key=repr)
    assert all(
        component_id == (doc_id if fingerprint else 0)
        for doc_id, fingerprint, component_id in actual
    )


def test_gray_rank_inverts_gray_code(spark):
    codes_df = spark.range(-500, 500).withColumn(
        "code", expr("id ^ shiftrightunsigned(id, 1)")
    )
    assert codes_df.filter(simhash.gray_rank(col("code")) != col("id")).isEmpty()


@pytest.mark.parametrize(
    ("size", "max_distance"), [(3, 4), (17, 0), (1500, 2), (1500, 4), (1500, 7)]
)
def test_connected_components_match_pairwise_reference(size, max_distance):
    fingerprints = np.sort(make_clustered_fingerprints(size, size))
    groups = find_connected_components(
        fingerprints, np.arange(size) + 1, np.full(size, size), max_distance
    )
    assert groups.tolist() == reference_groups(fingerprints, max_distance)


@pytest.mark.parametrize(
    ("n_fingerprints", "n_masks"), [(10**6, 5), (10**10, 15), (10**12, 35)]
)
def test_fingerprints_four_bits_apart_share_a_bucket_at_every_scale(
    n_fingerprints, n_masks
):
    masks = simhash.bucket_masks(n_fingerprints, 4, simhash.CELL_SIZE)
    assert len(masks) == n_masks
    for flipped_bits in combinations([*range(10), 63], 4):
        assert any(not mask & sum(1 << bit for bit in flipped_bits) for mask in masks)


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize("cell_size", [8, simhash.CELL_SIZE])
def test_components_are_merged_across_cell_boundaries(spark, cell_size):
    fingerprints = make_clustered_fingerprints(7, 1200)
    fingerprints_df = make_df(
        spark,
        "doc_id bigint, fingerprint bigint",
        list(enumerate(fingerprints.view(np.int64).tolist())),
    )
    actual = collect_sorted_rows(
        simhash.with_components(fingerprints_df, "doc_id", cell_size=cell_size),
        "doc_id",
        "component_id",
    )
    assert actual == list(enumerate(reference_groups(fingerprints, 4)))


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    long_text = make_prose(1, 5000)
    other_text = make_prose(2, 100)
    rows = [
        (5, long_text),
        (3, f"{long_text} more"),
        (3, f"{long_text} more"),
        (None, long_text),
        (7, other_text),
        (7, make_prose(3, 100)),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*rows, (None, "alone"), (9, None), (8, " ")]), "identity"
    )
    deduplicated_df = simhash.without_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "rank") == [
        (doc_id, "mine") for doc_id in (None, 3, 7, 7, 8)
    ]


def test_handles_empty_input(spark):
    assert simhash.find_near_duplicate_groups(documents(spark, [])).collect() == []
    assert simhash.without_near_duplicates(documents(spark, [])).collect() == []
