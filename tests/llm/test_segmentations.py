"""Tests for segmentation sampling against exhaustive enumeration and the SentencePiece decoder."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, to_json
from sentencepiece import SentencePieceProcessor

from tests.builders import make_df
from tests.compare import assert_same_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tillbook.llm.segmentations import decode_piece_ids, with_sampled_segmentations

TEXT, ALPHA = "the cat, 🦩", 0.15


@pytest.fixture(scope="module")
def processor(model_file):
    return SentencePieceProcessor(model_file=model_file)


@pytest.fixture(scope="module")
def probabilities(processor) -> dict[tuple[int, ...], float]:
    """Map every segmentation of ``TEXT`` to its probability."""

    def enumerate_segmentations(text: str) -> list[tuple[int, ...]]:
        if not text:
            return [()]
        prefixes = {
            n: (piece_id,)
            for n in range(1, len(text) + 1)
            if (piece_id := processor.piece_to_id(text[:n]))
        }
        prefixes.setdefault(
            1,
            tuple(
                processor.piece_to_id(f"<0x{byte:02X}>") for byte in text[0].encode()
            ),
        )
        return [
            prefix + suffix
            for n, prefix in prefixes.items()
            for suffix in enumerate_segmentations(text[n:])
        ]

    harmonic_sum = sum(1 / rank for rank in range(1, len(processor) + 1))
    weights = {
        ids: math.prod(1 / (piece_id + 1) / harmonic_sum for piece_id in ids) ** ALPHA
        for ids in enumerate_segmentations(processor.normalize(TEXT))
    }
    return {ids: weight / sum(weights.values()) for ids, weight in weights.items()}


def test_returns_each_segmentation_once_when_sample_size_exceeds_total(
    spark, model_file, probabilities
):
    [row] = with_sampled_segmentations(
        documents(spark, [(1, TEXT)]), model_file, samples=200, alpha=ALPHA
    ).collect()
    assert len(row.segmentations) == len(probabilities) > 50
    actual = {
        tuple(seg.piece_ids): math.exp(seg.log_probability) for seg in row.segmentations
    }
    assert actual == pytest.approx(probabilities)
    assert {seg.log_inclusion for seg in row.segmentations} == {0}


def test_samples_without_replacement_and_inclusion_weights_are_unbiased(
    spark, model_file, probabilities
):
    n_rows = 20_000
    docs_df = spark.range(n_rows).select(
        col("id").alias("doc_id"), lit(TEXT).alias("text")
    )
    samples = (
        with_sampled_segmentations(docs_df, model_file, alpha=ALPHA)
        .toArrow()["segmentations"]
        .to_pylist()
    )
    first_draw_counts, second_draw_counts = (
        Counter(tuple(sample[i]["piece_ids"]) for sample in samples) for i in (0, 1)
    )
    estimates = Counter()
    for seg in (seg for sample in samples for seg in sample):
        estimates[tuple(seg["piece_ids"])] += math.exp(
            seg["log_probability"] - seg["log_inclusion"]
        )
    for ids, probability in probabilities.items():
        second_draw_probability = sum(
            p * probability / (1 - p)
            for other_ids, p in probabilities.items()
            if other_ids != ids
        )
        for actual, expected in (
            (first_draw_counts, probability),
            (second_draw_counts, second_draw_probability),
            (estimates, probability),
        ):
            assert actual[ids] == pytest.approx(
                n_rows * expected, abs=5 * (n_rows * expected) ** 0.5 + 2
            )


def test_edge_case_samples_are_distinct_sorted_and_round_trip(
    spark, model_file, processor
):
    docs_df = with_conflicting_columns(
        documents(spark, make_edge_case_rows()), "segmentations"
    )
    rows = with_sampled_segmentations(docs_df, model_file).collect()
    assert len(rows) == len(make_edge_case_rows(1))
    for row in rows:
        # These edge-case texts have fewer than three possible segmentations.
        expected_count = {None: 1, "": 1, "x": 2, " \t\r\n\v\f ": 2}.get(row.text, 3)
        assert (
            len({tuple(seg.piece_ids) for seg in row.segmentations})
            == len(row.segmentations)
            == expected_count
        )
        assert row.segmentations == sorted(
            row.segmentations, key=lambda seg: -seg.perturbed
        )
        for seg in row.segmentations:
            assert seg.round_trip
            assert processor.decode(seg.piece_ids) == (row.text or "")
            assert -math.inf < seg.log_inclusion <= 0


def test_sampling_depends_on_seed_but_not_partitioning(spark, model_file):
    def sample_as_json(df, seed=0):
        sample_df = with_sampled_segmentations(df, model_file, seed=seed)
        return sample_df.select("doc_id", to_json("segmentations").alias("sample"))

    docs_df = documents(spark, make_edge_case_rows(long_words=500))
    assert_same_rows(
        sample_as_json(docs_df.repartition(7)), sample_as_json(docs_df.coalesce(1))
    )
    assert (
        sample_as_json(docs_df.filter("doc_id = 9")).first()
        != sample_as_json(docs_df.filter("doc_id = 9"), seed=1).first()
    )


@pytest.mark.parametrize("character", "a -")
def test_probabilities_are_exact_for_long_single_character_run(
    spark, model_file, processor, character
):
    text = character * 20_000
    harmonic_sum = sum(1 / rank for rank in range(1, len(processor) + 1))

    def score_piece(piece_id: int) -> float:
        return -math.log((piece_id + 1) * harmonic_sum)

    normalized = processor.normalize(text)
    forward_scores = [0.0]
    for end in range(1, len(normalized) + 1):
        last_pieces = (
            (start, processor.piece_to_id(normalized[start:end]))
            for start in range(max(end - 16, 0), end)
        )
        forward_scores.append(
            np.logaddexp.reduce(
                [
                    forward_scores[start] + score_piece(piece_id)
                    for start, piece_id in last_pieces
                    if piece_id
                ]
            )
        )

    [row] = with_sampled_segmentations(
        documents(spark, [(1, text)]), model_file
    ).collect()
    assert len({tuple(seg.piece_ids) for seg in row.segmentations}) == 3
    for seg in row.segmentations:
        assert processor.decode(seg.piece_ids) == text
        assert seg.log_probability == pytest.approx(
            sum(map(score_piece, seg.piece_ids)) - forward_scores[-1]
        )


def test_decoding_matches_sentencepiece(spark, model_file, processor):
    encoded = [
        processor.encode(text or "", add_bos=True, add_eos=True)
        for text in EDGE_CASE_TEXTS
    ]
    ids_df = make_df(
        spark, "ids array<int>", [(ids,) for ids in [*encoded, None, [None, 272]]]
    )
    texts = [
        row[0]
        for row in ids_df.select(
            decode_piece_ids(spark, col("ids"), model_file)
        ).collect()
    ]
    assert texts == [*processor.decode(encoded), None, "the"]


def test_handles_empty_input_and_empty_text(spark, model_file):
    assert with_sampled_segmentations(documents(spark, []), model_file).collect() == []
    [row] = with_sampled_segmentations(
        documents(spark, [(1, "")]), model_file
    ).collect()
    assert [
        (seg.piece_ids, seg.log_probability, seg.log_inclusion)
        for seg in row.segmentations
    ] == [([], 0, 0)]
