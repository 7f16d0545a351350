"""Tests for importance resampling against a reference implementation that sorts all scores."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from tests.builders import make_df
from tests.compare import collect_sorted_rows
from tests.llm.texts import (
    documents,
    lowercase_ascii,
    make_edge_case_rows,
    make_prose,
    uses_python_udf,
    with_conflicting_columns,
)
from tests.work import measured
from tillbook.llm import queries, resampling
from tillbook.llm.corpus import read_table
from tillbook.llm.resampling import (
    HashedNgramFeatures,
    select_sampled_documents,
    compute_feature_log_ratios,
    importance_sample,
    with_importance_weights,
)

TARGET_TEXTS = [make_prose(7, 200), "Which river is the longest?", None, ""]


def reference_sample(
    rows, target_texts, percent=10, min_words=20, longest=1, buckets=10_000
) -> Counter:
    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))

    def extract_features(text):
        words = tokenize(text)
        ngrams = (
            words[start : start + n]
            for n in range(1, longest + 1)
            for start in range(len(words) - n + 1)
        )
        return [zlib.crc32(" ".join(ngram).encode()) % buckets for ngram in ngrams]

    source_counts, target_counts = (
        Counter(b for text in texts for b in extract_features(text))
        for texts in ([text for _, text in rows], target_texts)
    )
    source_total = source_counts.total() + buckets
    target_total = target_counts.total() + buckets
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1)
                * source_total
                / ((source_counts[b] + 1) * target_total)
            )
        )
        for b in source_counts
    }
    scored_rows = []
    for doc_id, text in rows:
        weight = sum(map(log_ratios.get, extract_features(text)))
        digest = hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8]
        score = weight + math.floor(
            -1000 * math.log(-math.log((int(digest, 16) + 0.5) / 2**32))
        )
        scored_rows.append(
            [
                doc_id,
                len(tokenize(text)),
                len(extract_features(text)),
                weight,
                None if doc_id is None else score,
                None,
            ]
        )
    eligible_rows = [
        row for row in scored_rows if row[0] is not None and row[1] >= min_words
    ]
    for rank, row in enumerate(
        sorted(eligible_rows, key=lambda r: (-r[4], *r[:2]))[
            : percent * len(eligible_rows) // 100
        ],
        1,
    ):
        row[5] = rank
    return Counter(map(tuple, scored_rows))


@pytest.fixture
def target(spark):
    return make_df(spark, "text string", [(text,) for text in TARGET_TEXTS])


@pytest.mark.parametrize(
    ("percent", "longest", "buckets"),
    [(10, 1, 10_000), (60, 3, 97), (100, 2, 1), (0, 1, 50)],
)
def test_sample_matches_reference_on_edge_cases(
    spark, target, many_tasks, percent, longest, buckets
):
    rows = [
        *make_edge_case_rows(),
        *((n, make_prose(n, n % 50)) for n in range(100, 300)),
        (2**63 - 1, make_prose(9, 20)),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "weight", "score", "n_words"
    )
    sample_df = importance_sample(
        docs_df, target, percent, features=HashedNgramFeatures(longest, buckets)
    )
    assert Counter(collect_sorted_rows(sample_df)) == reference_sample(
        rows, TARGET_TEXTS, percent, longest=longest, buckets=buckets
    )


def test_breaks_ties_by_lowest_doc_id(spark, target, many_tasks, monkeypatch):
    monkeypatch.setattr(resampling, "_gumbel_noise", lambda seed: lit(0))
    ids = [-(2**63), *range(-5, 93), 2**63 - 1]
    sample_df = importance_sample(
        documents(spark, [(doc_id, make_prose(1, 30)) for doc_id in ids]), target
    )
    assert collect_sorted_rows(sample_df.dropna(), "rank", "doc_id") == list(
        enumerate(ids[:10], 1)
    )


def test_duplicate_rows_are_ranked_up_to_sample_size(spark, target, many_tasks):
    sample_df = importance_sample(
        documents(spark, [(1, make_prose(1, 30))] * 1000), target, percent=2.9
    )
    assert collect_sorted_rows(sample_df, "rank") == [(None,)] * 971 + [
        (rank,) for rank in range(1, 30)
    ]


def test_documents_similar_to_target_are_sampled_first(spark):
    similar_text = "which river is the longest and which mountain is the highest " * 3
    docs_df = documents(
        spark,
        [(n, similar_text if n % 20 == 0 else make_prose(n, 33)) for n in range(100)],
    )
    sample_df = importance_sample(
        docs_df, make_df(spark, "text string", [(similar_text * 50,)]), percent=5
    )
    assert collect_sorted_rows(sample_df.dropna(), "doc_id") == [
        (n,) for n in range(0, 100, 20)
    ]


def test_selection_preserves_columns_and_avoids_shuffle(spark, target, tmp_path):
    rows = [
        *make_edge_case_rows(),
        *((n, make_prose(n, n % 50)) for n in range(100, 300)),
    ]
    with_conflicting_columns(
        documents(spark, rows), "score", "n_words", "document"
    ).write.parquet(str(tmp_path / "docs"))
    docs_df = spark.read.parquet(str(tmp_path / "docs"))
    sample_df = select_sampled_documents(docs_df, target, percent=30)
    with measured(spark) as metrics:
        actual = sample_df.collect()
    expected = [
        doc_id for doc_id, *_, rank in reference_sample(rows, TARGET_TEXTS, 30) if rank
    ]
    assert expected and sorted(row.doc_id for row in actual) == sorted(expected)
    assert sample_df.columns == docs_df.columns and set(actual) <= set(
        docs_df.collect()
    )
    assert metrics.rows_shuffled == 0


def test_selection_keeps_duplicates_at_cutoff_and_handles_empty_input(spark, target):
    assert (
        select_sampled_documents(
            documents(spark, [(1, make_prose(1, 30))] * 20), target
        ).count()
        == 20
    )
    assert select_sampled_documents(documents(spark, []), target).collect() == []


def test_weighting_preserves_other_columns_and_avoids_python_udfs(spark, target):
    docs_df = with_conflicting_columns(
        documents(spark, [(1, None), (2, "River, RIVER!")]), "weight"
    )
    log_ratios = compute_feature_log_ratios(docs_df, target)
    weighted_df = with_importance_weights(docs_df, log_ratios)
    river_log_ratio = log_ratios[zlib.crc32(b"river") % 10_000]
    assert collect_sorted_rows(weighted_df, "doc_id", "result", "weight") == [
        (1, "mine", 0),
        (2, "mine", 2 * river_log_ratio),
    ]
    assert not uses_python_udf(weighted_df)


def test_handles_empty_source_or_target(spark, target):
    rows = [(n, make_prose(n, 25)) for n in range(20)]
    assert importance_sample(documents(spark, []), target).collect() == []
    assert Counter(
        collect_sorted_rows(importance_sample(documents(spark, rows), target.limit(0)))
    ) == reference_sample(rows, [])


def test_query_uses_benchmark_as_target_distribution(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    rows = collect_sorted_rows(
        read_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    expected = reference_sample(
        rows,
        [
            text
            for (text,) in collect_sorted_rows(
                read_table(spark, data_dir, "benchmark"), "text"
            )
        ],
    )
    assert collect_sorted_rows(
        queries.benchmark_like_sample(spark, data_dir)
    ) == sorted((row[0], *row[2:]) for row in expected)
