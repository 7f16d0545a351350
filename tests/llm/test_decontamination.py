"""Test benchmark contamination detection against a brute-force n-gram search at every word position."""

from __future__ import annotations

import random
import re
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import make_df
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.texts import (
    documents,
    lowercase_ascii,
    make_edge_case_rows,
    make_prose,
    with_conflicting_columns,
)
from tillbook.llm.automaton import Automaton
from tillbook.llm.decontamination import with_benchmark_hits
from tillbook.session import shared_folder

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Synthetic benchmark covering long, short, duplicate and overlapping items, texts with no words, and a null id.
BENCHMARK_ITEMS = [
    (10, make_prose(50, 30)),
    (9, make_prose(50, 30)),
    (2, make_prose(51, 12)),
    (2, "Straße İ"),
    (3, "same line same"),
    (4, " ... "),
    (5, None),
    (None, "lowest ID"),
]


def make_contaminated_rows() -> list[tuple]:
    rng = random.Random(1)
    rows = make_edge_case_rows(long_words=20_000)
    for doc_id in range(100, 130):
        words = rng.choice(BENCHMARK_ITEMS[1:3])[1].split()
        start = rng.randrange(4)
        passage = rng.choice([" ", " -- ", "\n"]).join(
            words[start : start + rng.randint(8, 14)]
        )
        rows.append(
            (
                doc_id,
                f"👩 {make_prose(doc_id, 5)} {passage.replace('k', 'K')} {make_prose(doc_id, 9)} {passage}",
            )
        )
    return rows


@pytest.fixture(scope="module")
def benchmark(spark):
    return make_df(spark, "item_id bigint, text string", BENCHMARK_ITEMS)


def reference_benchmark_hits(text: str | None) -> tuple:
    matches = list(re.finditer(WORD_PATTERN, lowercase_ascii(text)))
    words, hit_positions, item_ids = [match[0] for match in matches], set(), set()
    for item_id, item_text in BENCHMARK_ITEMS:
        item_words = re.findall(WORD_PATTERN, lowercase_ascii(item_text))
        ngram_size = min(10, len(item_words))
        ngrams = [
            item_words[i : i + ngram_size]
            for i in range(len(item_words) - ngram_size + 1)
            if ngram_size
        ]
        for start in (
            i for i in range(len(words)) if words[i : i + ngram_size] in ngrams
        ):
            hit_positions |= set(range(start, start + ngram_size))
            item_ids |= {str(item_id)} - {"None"}
    starts, ends = (
        sorted(i for i in hit_positions if i + step not in hit_positions)
        for step in (-1, 1)
    )
    spans = [
        (a, b - a + 1, matches[a].start(), matches[b].end())
        for a, b in zip(starts, ends, strict=True)
    ]
    return len(words), len(hit_positions), bool(hit_positions), sorted(item_ids), spans


def test_hits_item_ids_and_original_offsets_match_reference(spark, benchmark):
    docs = with_conflicting_columns(
        documents(spark, make_contaminated_rows()), "spans", "item_ids"
    )
    rows = with_benchmark_hits(docs, benchmark).collect()
    assert [row.result for row in rows] == ["mine"] * len(make_contaminated_rows())
    assert 10 < sum(row.contaminated for row in rows) < 30
    for row in rows:
        actual = (
            row.n_words,
            row.n_hit,
            row.contaminated,
            row.item_ids,
            list(map(tuple, row.spans)),
        )
        assert actual == reference_benchmark_hits(row.text)


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_multi_pass_result_matches_single_pass(
    spark, benchmark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(
        "tillbook.llm.decontamination._MAX_BROADCAST_BYTES", broadcast_bytes
    )
    docs = documents(spark, make_contaminated_rows())
    single_pass_df, multi_pass_df = (
        with_benchmark_hits(docs, benchmark, max_item_bytes=limit).selectExpr(
            "to_json(struct(*)) AS row"
        )
        for limit in (10**6, 300)
    )
    assert_same_rows(multi_pass_df, single_pass_df)


def test_multi_pass_writes_intermediate_hits_without_document_text(spark, benchmark):
    def list_part_files() -> set[Path]:
        return set(Path(shared_folder(spark)).rglob("part-*"))

    existing_files = list_part_files()
    passage = "words that only this document has"
    docs = documents(
        spark,
        [(1, f"{passage} {BENCHMARK_ITEMS[0][1]}"), (2, passage), (None, None)] * 2,
    )
    hits_df = with_benchmark_hits(
        with_conflicting_columns(docs, "digest", "earlier"),
        benchmark,
        max_item_bytes=400,
    )
    rows = hits_df.collect()
    assert sorted((row.n_hit, row.digest, row.earlier) for row in rows) == [
        (n_hit, "mine", "mine") for n_hit in (0, 0, 0, 0, 30, 30)
    ]
    assert list_part_files() - existing_files
    assert not any(
        passage.encode() in path.read_bytes()
        for path in list_part_files() - existing_files
    )


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.lists(st.integers(1, 3), min_size=1, max_size=7), max_size=12),
    st.randoms(use_true_random=True),
)
def test_automaton_finds_all_nested_and_overlapping_matches(patterns, rng):
    text = rng.choices([0, 1, 1, 1, 2, 2, 3], k=rng.randrange(300))
    lengths = np.array(list(map(len, patterns)), int)
    automaton = Automaton.of(
        np.array(sum(patterns, []), np.int32), np.cumsum(lengths) - lengths, lengths
    )
    assert sorted(
        zip(*automaton.matches(np.array(text, np.int32)), strict=True)
    ) == sorted(
        {
            (start + len(pattern) - 1, state)
            for pattern, state in zip(patterns, automaton.finals, strict=True)
            for start in range(len(text))
            if text[start : start + len(pattern)] == pattern
        }
    )


def test_ten_megabyte_benchmark_uses_single_scan(spark):
    words = np.random.default_rng(0).zipf(1.1, (30_000, 56)) % 90_000 + 10_000
    items = [
        (item_id, " ".join(map(str, item_words)))
        for item_id, item_words in enumerate(words.tolist())
    ]
    assert sum(len(text) for _, text in items) > 10**7
    rows = [
        (n, f"{make_prose(n, 30)} {items[n * 100][1][60 : 60 + 6 * (n % 20)]}end")
        for n in range(300)
    ]
    docs = make_df(spark, "doc_id bigint, text string", rows)
    benchmark = make_df(spark, "item_id int, text string", items)
    hits_df = with_benchmark_hits(docs.coalesce(1), benchmark)
    assert "Join" not in hits_df._jdf.queryExecution().executedPlan().toString()
    assert collect_sorted_rows(hits_df, "doc_id", "n_hit", "item_ids") == [
        (n, n % 20, (str(n * 100),)) if n % 20 >= 10 else (n, 0, ()) for n in range(300)
    ]


def test_question_and_answer_fields_match_independently_on_word_boundaries(spark):
    items = make_df(
        spark,
        "item_id string, question string, answer string",
        [("q", "Who ran?", "The cat")],
    )
    docs = documents(
        spark,
        list(
            enumerate(["so WHO, ran", "the cat!", "the cats", "ran the", "who", "ran"])
        ),
    )
    hits_df = (
        with_benchmark_hits(docs, items, fields=["question", "answer"])
        .filter("contaminated")
        .orderBy("doc_id")
    )
    assert [
        row.text[row.spans[0].start : row.spans[0].end] for row in hits_df.collect()
    ] == ["WHO, ran", "the cat"]


def test_handles_empty_corpus_and_empty_benchmark(spark, benchmark):
    assert with_benchmark_hits(documents(spark, []), benchmark).collect() == []
    [row] = with_benchmark_hits(
        documents(spark, [(1, "two words")]), benchmark.limit(0)
    ).collect()
    assert (row.n_words, row.contaminated) == (2, False)
