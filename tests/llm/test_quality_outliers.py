"""Tests for text statistics against a Python reference, and robust estimates against NumPy and injected outliers."""

from __future__ import annotations

import random
import re
import unicodedata
from collections import Counter
from itertools import batched

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from tests.builders import make_df
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.texts import (
    documents,
    make_edge_case_rows,
    make_prose,
    uses_python_udf,
    with_conflicting_columns,
    split_on_whitespace,
)
from tillbook.llm import frames, queries
from tillbook.llm.corpus import read_table
from tillbook.llm.quality_outliers import detect_quality_outliers
from tillbook.llm.robust_covariance import (
    chi_square_quantile,
    chi_square_cdf,
    minimum_covariance_determinant,
)
from tillbook.llm.text_statistics import with_text_statistics


def reference_statistics(text: str) -> dict[str, int]:
    words = split_on_whitespace(text)
    lines = [line for line in text.split("\n") if split_on_whitespace(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + n
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_capitals": len(re.findall("[A-Z]", text)),
        "n_marks": sum(
            unicodedata.category(char)[0] not in "LM" for char in "".join(words)
        ),
        "n_varied_words": sum(len(set(segment)) for segment in batched(words, 50)),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


def test_statistics_match_reference_for_edge_case_and_repetitive_texts(spark):
    rng = random.Random(3)
    repetitive_texts = [
        "".join(rng.choices(["a ", "A ", "b\n", "\n", "#\r\n", "\t"], k=n // 3))
        for n in range(200)
    ]
    docs = documents(spark, [*make_edge_case_rows(), *enumerate(repetitive_texts)])
    for row in with_text_statistics(
        with_conflicting_columns(docs, "n_words")
    ).collect():
        assert (
            row.asDict().items()
            >= {**reference_statistics(row.text or ""), "result": "mine"}.items()
        )


def test_chi_square_values_match_published_tables():
    assert chi_square_quantile(0.999, 5) == pytest.approx(20.515, abs=1e-3)
    assert chi_square_cdf(3.841, 1) == pytest.approx(0.95, abs=1e-4)


@pytest.mark.usefixtures("many_tasks")
def test_mcd_estimate_matches_exact_c_steps_with_random_restarts(spark):
    rng = np.random.default_rng(0)
    ridge_scales = np.array([0.01, 0.01, 0.01])
    inliers = rng.normal(size=(1600, 3)) @ np.array(
        [[1, 0.8, 0], [0, 0.6, 0], [0, 0, 2]]
    ) + [5, -3, 0]
    samples = np.vstack([inliers, rng.normal([8, -7, 0], 0.5, (400, 3))])
    consistency_factor = 0.75 / chi_square_cdf(chi_square_quantile(0.75, 3), 5)

    def run_c_steps(subset: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        for _ in range(30):
            centre = subset.mean(axis=0)
            covariance = consistency_factor * np.cov(subset.T, bias=True) + np.diag(
                ridge_scales**2
            )
            distances = np.einsum(
                "ij,jk,ik->i",
                samples - centre,
                np.linalg.inv(covariance),
                samples - centre,
            )
            subset = samples[np.argsort(distances)[:1500]]
        return np.log(np.linalg.det(covariance)), centre, covariance

    candidates = [run_c_steps(rng.choice(samples, 4)) for _ in range(30)]
    log_determinant, centre, covariance = min(
        candidates, key=lambda candidate: candidate[0]
    )
    rows = [(sign, (sign * point).tolist()) for point in samples for sign in (1, -1)]
    points = make_df(
        spark, "population bigint, point array<double>", [*rows, (7, [1.0, 2.0, 3.0])]
    )
    estimates = {
        row.population: row
        for row in minimum_covariance_determinant(
            points, ridge_scales.tolist()
        ).collect()
    }
    assert estimates[7].centre == [1, 2, 3]
    for sign in (1, -1):
        assert estimates[sign].log_determinant == pytest.approx(
            log_determinant, abs=0.01
        )
        assert estimates[sign].centre == pytest.approx(sign * centre, abs=0.03)
        assert np.linalg.inv(estimates[sign].precision) == pytest.approx(
            covariance, abs=0.08
        )
    assert centre == pytest.approx([5, -3, 0], abs=0.15)


@pytest.fixture(scope="module")
def corpus(spark):
    """Build a corpus with three sources: prose with 10% tables, tables only, and one too small for its own estimate."""
    sources = ["web"] * 300 + [None] * 60 + ["tiny"] * 3
    table_flags = [n % 10 == 0 or 300 <= n < 362 for n in range(len(sources))]
    texts = [
        make_prose(n, 150).replace(" ", " | " if is_table else " ")
        for n, is_table in enumerate(table_flags)
    ]
    texts[1] = (
        f"{make_prose(1, 60)}\n"
        + "This short text has one line that it says twice.\n" * 2
    )
    rows = [
        (n, text, "en", source)
        for n, (text, source) in enumerate(zip(texts, sources, strict=True))
    ]
    return make_df(
        spark, "doc_id bigint, text string, lang string, source string", rows
    )


def test_outliers_depend_on_source_but_not_on_query_plan(corpus, monkeypatch):
    results = detect_quality_outliers(corpus)
    assert not uses_python_udf(results)
    assert results.filter("base_failed").isEmpty()
    assert collect_sorted_rows(results.filter("NOT kept"), "doc_id") == [
        (n,) for n in [*range(0, 300, 10), 360, 361]
    ]
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 0)
    assert_same_rows(detect_quality_outliers(corpus.repartition(5)), results)


def make_styled_text(
    seed: int, n_commas: int, n_capitals: int, n_words: int = 300
) -> str:
    """Generate text whose first `n_commas` words end with a comma and first `n_capitals` words are capitalized."""
    words = [
        f"k{word}"
        for word in split_on_whitespace(
            make_prose(seed, n_words).lower().replace(".", "")
        )
    ]
    words = [
        word.capitalize() if pos < n_capitals else word
        for pos, word in enumerate(words)
    ]
    return " ".join(word + "," * (pos < n_commas) for pos, word in enumerate(words))


def reference_feature_vector(text: str) -> list[float]:
    stats = reference_statistics(text)
    ratio_columns = [
        ("n_marks", "word_chars"),
        ("n_capitals", "word_chars"),
        ("n_varied_words", "n_words"),
    ]
    odds = (
        (stats[count_col] + 0.5) / (stats[total_col] - stats[count_col] + 0.5)
        for count_col, total_col in ratio_columns
    )
    return np.log([stats["word_chars"] / stats["n_words"], *odds]).tolist()


def reference_distances(points: np.ndarray, groups: np.ndarray) -> np.ndarray:
    ridge = np.diag((0.05 * points.std(axis=0)) ** 2)
    rng = np.random.default_rng(0)

    def squared_mahalanobis(
        samples: np.ndarray, centre: np.ndarray, covariance: np.ndarray
    ) -> np.ndarray:
        return np.einsum(
            "ij,jk,ik->i", samples - centre, np.linalg.inv(covariance), samples - centre
        )

    def run_c_steps(samples: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        subset = rng.choice(samples, 6)
        for _ in range(20):
            estimate = (
                subset.mean(axis=0),
                0.75 / 0.5046 * np.cov(subset.T, bias=True) + ridge,
            )
            subset = samples[
                np.argsort(squared_mahalanobis(samples, *estimate))[
                    : -(len(samples) // 4)
                ]
            ]
        return estimate

    def fit_mcd(samples: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return min(
            (run_c_steps(samples) for _ in range(20)),
            key=lambda estimate: np.linalg.det(estimate[1]),
        )

    (prior_centre, prior_covariance), distances = fit_mcd(points), np.zeros(len(points))
    for group in np.unique(groups):
        samples = points[groups == group]
        (centre, covariance), group_weight = fit_mcd(samples), len(samples) / (
            len(samples) + 100
        )
        shift = centre - prior_centre
        pooled_covariance = group_weight * covariance + (1 - group_weight) * (
            prior_covariance + group_weight * np.outer(shift, shift)
        )
        distances[groups == group] = np.sqrt(
            squared_mahalanobis(
                samples, prior_centre + group_weight * shift, pooled_covariance
            )
        )
    return distances


def test_outliers_use_per_source_covariance_and_match_numpy_reference(spark):
    """All sources share a centre. Each one's first document is offset on two axes by 1.7 sigma of the wider sources."""
    rng, rows = np.random.default_rng(1), []
    for source, (stddev, correlation) in {
        "wide": (0.3, 0),
        "linked": (0.3, 0.98),
        "narrow": (0.06, 0),
    }.items():
        counts = 40 * np.exp(
            stddev
            * rng.multivariate_normal([0, 0], [[1, correlation], [correlation, 1]], 600)
        )
        texts = [
            make_styled_text(n, *doc_counts, int(300 * rng.lognormal(0, 0.1)))
            for n, doc_counts in enumerate(counts.tolist(), 1)
        ]
        rows += [
            (len(rows) + n, text, "en", source)
            for n, text in enumerate([make_styled_text(0, 67, 24), *texts])
        ]
    results = detect_quality_outliers(
        make_df(spark, "doc_id bigint, text string, lang string, source string", rows)
    )
    _, kept, distances = np.array(
        collect_sorted_rows(results, "doc_id", "kept", "distance")
    ).T
    assert kept[::601].tolist() == [True, False, False]
    assert kept.mean() > 0.98
    expected = reference_distances(
        np.array([reference_feature_vector(row[1]) for row in rows]),
        np.array([row[3] for row in rows]),
    )
    lengths = np.array([len(split_on_whitespace(row[1])) for row in rows])
    expected *= np.sqrt(lengths / np.exp(np.log(lengths).mean())).clip(max=1)
    far_from_threshold = abs(expected - 4.3) > 0.5
    assert (kept == (expected <= 4.3))[far_from_threshold].all()
    assert np.median(abs(distances - expected)) < 0.1


def test_classifies_every_edge_case_row(spark):
    rows = [*make_edge_case_rows(), (60, make_prose(1, 49)), (61, make_prose(1, 50))]
    docs = with_conflicting_columns(
        documents(spark, rows), "kept", "point", "population"
    )
    results = detect_quality_outliers(docs).collect()
    assert Counter(row.doc_id for row in results) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in results:
        assert (
            row.base_failed
            == (row.n_words < 50 or 2 * row.n_repeat_words > row.n_words)
            == (row.distance is None)
        )
        assert row.kept in ([False] if row.base_failed else [True, False])


@pytest.mark.parametrize(
    ("rows", "kept"),
    [([], []), ([(1, None)], [(False,)]), ([(1, make_prose(1, 99))], [(True,)])],
)
def test_handles_empty_and_single_row_input(spark, rows, kept):
    assert (
        collect_sorted_rows(detect_quality_outliers(documents(spark, rows)), "kept")
        == kept
    )


def test_rejects_low_quality_and_keeps_high_quality_sample_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labelled_results = queries.outlier_verdicts(spark, data_dir).join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    retention_rates = (
        labelled_results.filter("NOT base_failed")
        .groupBy("quality")
        .agg(avg(col("kept").cast("int")))
    )
    (_, low_quality_rate), (_, high_quality_rate) = collect_sorted_rows(retention_rates)
    assert low_quality_rate < 0.1 < 0.95 < high_quality_rate
