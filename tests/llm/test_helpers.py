"""Test shared operator helpers: word splitting, batch slicing, array summation, skewed group splitting, encoding."""

from __future__ import annotations

from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr
from tokenizers import Tokenizer

from tests.compare import collect_sorted_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    lowercase_ascii,
    make_prose,
    split_on_whitespace,
)
from tillbook.llm import bpe, frames
from tillbook.llm.corpus import get_tokenizer_path
from tillbook.llm.tasks import make_text_udf, slices_by_size, sum_over_partitions
from tillbook.llm.words import LOWER_CASE_TABLE, Words

_FRAGMENTS = [
    *" \t\n\r\x1c\x85\xa0 　aZé×東👩09.,'<|-\x00",
    "  ",
    "'s",
    "'ll",
    "<|endoftext|>",
    "the",
]
TEXTS = st.lists(
    st.none() | st.text() | st.lists(st.sampled_from(_FRAGMENTS)).map("".join),
    min_size=1,
    max_size=6,
)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_word_splitting_matches_regex_reference(texts):
    words = Words.of(
        pa.array(["sliced off", *texts], pa.string())[1:], LOWER_CASE_TABLE
    )
    indices, vocabulary = words.dictionary()
    actual = [word[:-1].decode() for word in vocabulary.take(indices).to_pylist()]
    assert [actual[start:end] for start, end in pairwise(words.first)] == [
        split_on_whitespace(lowercase_ascii(text)) for text in texts
    ]


@pytest.fixture(
    scope="module", params=[False, True], ids=["special tokens", "special as text"]
)
def encoders(request, tokenizer_file):
    reference_tokenizer = Tokenizer.from_file(tokenizer_file)
    reference_tokenizer.encode_special_tokens = request.param
    return (
        bpe.Encoder(Path(tokenizer_file).read_text(encoding="utf-8"), request.param),
        reference_tokenizer,
    )


def assert_same_ids(encoders, texts) -> None:
    encoder, reference_tokenizer = encoders
    offsets, ids = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


@settings(deadline=None, database=None, max_examples=1000)
@given(texts=TEXTS)
def test_cached_word_encoding_matches_full_text_encoding(encoders, texts):
    assert_same_ids(encoders, texts)


def test_cache_eviction_does_not_change_token_ids(encoders, monkeypatch):
    monkeypatch.setattr(bpe, "_CACHED_WORDS", 10)
    for seed in range(3):
        assert_same_ids(encoders, [*EDGE_CASE_TEXTS, make_prose(seed, 500)])


def test_encoding_invalid_utf8_preserves_byte_length(encoders):
    encoder, _ = encoders
    # The input is deliberately invalid UTF-8.
    _, ids = encoder.encode(pa.array([b"ab\xff\xfe cd\xc3", b"\x80 e"]))
    assert encoder.token_bytes[ids].sum() == 11


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.broadcast_encoder(
            spark, get_tokenizer_path("word_bpe_49k.json"), special_as_text=False
        )


def test_slices_cover_all_rows_and_split_at_size_limit():
    assert slices_by_size(np.array([4, 4, 4, 50, 0, 1]), 10) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 6),
    ]
    assert slices_by_size(np.array([], np.int64), 10) == []


def test_text_udf_preserves_row_alignment_across_slices(spark):
    docs = documents(spark, [(n, make_prose(n, 20)) for n in range(40)])
    assert docs.filter(
        make_text_udf(spark, lambda texts: texts, "string", slice_bytes=300)("text")
        != docs.text
    ).isEmpty()


def test_sum_over_partitions_returns_weighted_sum(spark):
    def aggregate_partition(slices):
        return sum(map(len, slices)), (np.arange(10_000) - 128) ** 3

    docs = documents(spark, [(n, "text") for n in range(7)])
    weight, total = sum_over_partitions(docs, aggregate_partition, (2, 5000))
    assert weight == 7
    assert (total.ravel() == 7 * (np.arange(10_000) - 128) ** 3).all()


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize("max_broadcast_rows", [0, 100])
def test_skewed_group_is_split_into_ordered_parts(
    spark, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    skewed_df = spark.range(300).withColumn("key", expr("if(id < 205, 0, id div 10)"))
    parts = collect_sorted_rows(
        frames.in_parts(skewed_df, ["key"], ["id"], 10), "id", "part"
    )
    assert parts == [(n, n // 10 if n < 205 else 0) for n in range(300)]
