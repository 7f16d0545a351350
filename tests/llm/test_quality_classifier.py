"""Tests for the quality classifier: word vectors, calibration, and held-out accuracy."""

from __future__ import annotations

import math
import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql.functions import count_distinct

from tests.builders import make_df
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.texts import (
    documents,
    make_edge_case_rows,
    make_prose,
    with_conflicting_columns,
)
from tillbook.llm import queries
from tillbook.llm.corpus import read_table
from tillbook.llm.network import fit_temperature, fit_network
from tillbook.llm.quality_classifier import fit_quality_classifier, with_quality_scores
from tillbook.llm.word_vectors import learn_word_vectors, pool_word_vectors

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_words_in_the_same_contexts_get_similar_vectors(spark):
    rng = random.Random(0)
    templates = {
        "the furry {} purrs softly": ["cat", "kitten"],
        "a rusty {} drives past": ["car", "truck"],
    }
    texts = [
        template.format(rng.choice(nouns))
        for template, nouns in list(templates.items()) * 50
    ]
    vectors = learn_word_vectors(
        documents(spark, list(enumerate(texts))), dimensions=256
    )
    cat, kitten, car, truck = pool_word_vectors(
        vectors, pa.array(["cat", "kitten", "car", "truck"])
    )[:, :256]
    assert min(cat @ kitten, car @ truck) > 0.4 > 0.2 > max(cat @ car, kitten @ truck)


def test_pooling_does_not_truncate_long_text(spark):
    vectors = learn_word_vectors(documents(spark, [(1, "one two")]))
    one, two, both = pool_word_vectors(
        vectors, pa.array(["one", "two", "one " * 30_000 + "two " * 10_000])
    )[:, :64]
    assert both == pytest.approx(0.75 * one + 0.25 * two, abs=1e-3)


def test_vectors_pooling_and_scores_match_reference(spark):
    texts = [make_prose(n, 20 + n) + " again" * (n % 2 * 30) for n in range(30)]
    docs = documents(spark, list(enumerate(texts)))
    classifier = fit_quality_classifier(
        docs, make_df(spark, LABELS_SCHEMA, [(n, 1 - n % 2) for n in range(30)])
    )
    nonzero_dims = np.random.default_rng(0).permuted(
        np.tile(np.arange(64), (2**15, 1)), axis=1
    )[:, :4]
    doc_buckets = [
        [
            (xxhash.xxh3_64_intdigest(f"{word} ".encode()) >> 1) % 2**14
            for word in text.split()
        ]
        for text in texts
    ]
    index_vectors = {
        bucket: np.bincount(nonzero_dims[bucket], [1, -1, 1, -1], 64)
        for buckets in doc_buckets
        for bucket in buckets
    }
    context_vectors = {bucket: np.zeros(64) for bucket in index_vectors}
    for buckets in doc_buckets:
        for pos, bucket in enumerate(buckets):
            context_vectors[bucket] += sum(
                index_vectors[neighbor]
                for neighbor in buckets[max(pos - 2, 0) : pos]
                + buckets[pos + 1 : pos + 3]
            )

    def normalize(vector: np.ndarray) -> np.ndarray:
        return vector / np.linalg.norm(vector)

    def reference_score(buckets: list[int]) -> float:
        vectors = [
            normalize(
                normalize(index_vectors[bucket]) + normalize(context_vectors[bucket])
            )
            for bucket in buckets
        ]
        network = classifier.network
        mean = np.mean(vectors, axis=0)
        similarity = np.mean([left @ right for left, right in pairwise(vectors)])
        inputs = (
            [*mean, mean @ mean, similarity, math.log(1 + len(buckets))] - network.mean
        ) / network.spread
        hidden_units = zip(
            network.hidden_weights.T,
            network.hidden_bias,
            network.output_weights,
            strict=True,
        )
        logit = network.output_bias[0] + sum(
            max(inputs @ weights + bias, 0) * output_weight
            for weights, bias, output_weight in hidden_units
        )
        return 1 / (1 + math.exp(-logit / network.temperature))

    scores = collect_sorted_rows(
        with_quality_scores(docs, classifier), "doc_id", "score"
    )
    assert scores == [
        (doc_id, pytest.approx(reference_score(buckets), abs=1e-4))
        for doc_id, buckets in enumerate(doc_buckets)
    ]


def test_network_learns_nonlinear_decision_boundary():
    points = np.random.default_rng(0).normal(size=(3000, 2))
    labels = (points[:, 0] * points[:, 1] > 0).astype(float)
    predicted = (
        fit_network(points[:2000], labels[:2000]).probabilities(points[2000:]) > 0.5
    )
    assert (predicted == labels[2000:]).mean() > 0.95


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(len(logits)) < 1 / (1 + np.exp(-logits))).astype(float)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.06)


def test_predicts_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored = (
        queries.quality_scores(spark, data_dir)
        .where("held_out")
        .join(read_table(spark, data_dir, "labels"), "doc_id")
    )
    rows = scored.toArrow().to_pandas()
    assert rows.predicted[rows.quality == 1].mean() > 0.98
    assert rows.predicted[rows.quality == 0].mean() < 0.1
    assert rows.score.mean() == pytest.approx(rows.quality.mean(), abs=0.02)


def test_detects_most_low_quality_documents_with_100_labels(spark, data_root):
    docs, labels = (
        read_table(spark, str(data_root / "sf0.01"), name)
        for name in ("documents", "labels")
    )
    classifier = fit_quality_classifier(
        docs, labels.where("doc_id % 3 = 0"), max_labelled=100
    )
    rows = (
        with_quality_scores(docs, classifier)
        .join(labels.where("doc_id % 3 > 0"), "doc_id")
        .toArrow()
        .to_pandas()
    )
    assert rows.predicted[rows.quality == 1].mean() > 0.98
    assert rows.predicted[rows.quality == 0].mean() < 0.15


def test_scores_depend_only_on_text_for_edge_case_rows_and_labels(spark):
    rows = [
        *make_edge_case_rows(),
        *(
            (n, make_prose(n, 90).replace(" ", "$$$ " if n % 2 else " "))
            for n in range(100, 300)
        ),
    ]
    edge_case_labels = [(None, 1), (0, None), (11, 0), (11, 1), (10, 1), (999, 0)]
    labels = make_df(
        spark,
        LABELS_SCHEMA,
        [*edge_case_labels, *((n, 1 - n % 2) for n in range(100, 200))],
    )
    docs = with_conflicting_columns(
        documents(spark, rows), "score", "label", "features", "lot"
    )
    scored, scored_after_repartition = (
        with_quality_scores(docs, fit_quality_classifier(train_df, labels))
        for train_df in (docs, docs.repartition(5))
    )
    assert_same_rows(scored, scored_after_repartition)
    assert scored.where(
        "score BETWEEN 0 AND 1 AND predicted = int(score >= 0.3) AND lot = 'mine'"
    ).count() == len(rows)
    assert scored.where("doc_id >= 200 AND predicted = doc_id % 2").isEmpty()
    assert (
        scored.where("doc_id IN (0, 1, 2)").agg(count_distinct("score")).first()[0] == 1
    )


@pytest.mark.parametrize("rows", [[], [(1, "text"), (2, None)]])
def test_keeps_all_documents_when_trained_without_labels(spark, rows):
    docs = documents(spark, rows)
    scored = with_quality_scores(
        docs, fit_quality_classifier(docs, make_df(spark, LABELS_SCHEMA, []))
    )
    assert collect_sorted_rows(scored, "score", "predicted") == [(0.5, 1)] * len(rows)
