"""Tests for per-section token counts against the offsets reported by the tokenizer."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import col

from tests.builders import make_df
from tests.llm.texts import documents, make_edge_case_rows, with_conflicting_columns
from tillbook.llm.token_attribution import (
    LINES,
    SENTENCES,
    with_concatenated_fields,
    with_token_counts,
)


def reference_attribution(
    tokenizer, text: str, spans: list[tuple[int, int]], rule: str
) -> tuple:
    tokens = [range(*span) for span in tokenizer.encode(text).offsets]
    anchor_offsets = [
        token[{"first": 0, "middle": (len(token) - 1) // 2, "last": -1}[rule]]
        for token in tokens
    ]
    sections = [range(*span) for span in spans]
    crossing_by_section = [
        {
            n
            for n, token in enumerate(tokens)
            if 0 < sum(offset in section for offset in token) < len(token)
        }
        for section in sections
    ]
    return (
        len(tokens),
        len(set().union(*crossing_by_section)),
        sum(
            not any(offset in section for section in sections)
            for offset in anchor_offsets
        ),
        [
            (
                section.start,
                section.stop,
                sum(offset in section for offset in anchor_offsets),
                len(crossing_tokens),
            )
            for section, crossing_tokens in zip(
                sections, crossing_by_section, strict=True
            )
        ],
    )


def figures(row) -> tuple:
    return (
        row.n_tokens,
        row.n_crossing,
        row.n_unassigned,
        [tuple(section)[1:] for section in row.sections],
    )


@pytest.mark.parametrize(
    ("pattern", "rule"),
    [
        (SENTENCES, "middle"),
        (LINES, "last"),
        (r"(?s).{3}", "first"),
        (r"\w{1,2}\b", "middle"),
    ],
)
def test_counts_match_full_document_token_offsets(
    spark, tokenizer, tokenizer_file, pattern, rule
):
    docs_df = with_conflicting_columns(
        documents(spark, make_edge_case_rows(long_words=300)), "sections", "n_tokens"
    )
    rows = with_token_counts(docs_df, tokenizer_file, pattern, rule).collect()
    assert [row.result for row in rows] == ["mine"] * len(make_edge_case_rows(1))
    for row in rows:
        spans = [match.span() for match in re.finditer(pattern, row.text or "")]
        assert figures(row) == reference_attribution(
            tokenizer, row.text or "", spans, rule
        )


def test_sentence_counts_sum_to_document_total_at_any_length(
    spark, tokenizer, tokenizer_file
):
    for row in with_token_counts(
        documents(spark, make_edge_case_rows()), tokenizer_file
    ).collect():
        assert sum(section.n_tokens for section in row.sections) == len(
            tokenizer.encode(row.text or "")
        )
        assert row.n_unassigned == 0


@pytest.mark.parametrize(
    ("rule", "counts"),
    [("first", [1, 0, 0]), ("middle", [0, 0, 1]), ("last", [0, 0, 1])],
)
def test_token_spanning_fields_is_attributed_by_rule(
    spark, tokenizer_file, rule, counts
):
    fields_df = make_df(
        spark, "title string, note string, text string", [("in", None, "formation")]
    )
    concatenated_df = with_concatenated_fields(
        fields_df, fields_df.columns, separator=""
    )
    [row] = with_token_counts(
        concatenated_df, tokenizer_file, col("sections"), rule
    ).collect()
    assert [(section.name, section.n_tokens) for section in row.sections] == list(
        zip(fields_df.columns, counts)
    )
    assert (row.n_tokens, row.n_crossing) == (1, 1)


def test_invalid_spans_are_clipped_or_empty_and_overlaps_count_twice(
    spark, tokenizer_file
):
    spans = [("all", -5, 99), ("two", 3, 7), (None, None, 3), ("reversed", 6, 2), None]
    schema = "text string, spans array<struct<name string, start int, end int>>"
    docs_df = make_df(
        spark, schema, [("one two three", spans), ("one two", None), (None, spans[:1])]
    )
    assert list(
        map(figures, with_token_counts(docs_df, tokenizer_file, col("spans")).collect())
    ) == [
        (
            3,
            0,
            0,
            [(0, 13, 3, 0), (3, 7, 1, 0), (0, 0, 0, 0), (6, 6, 0, 0), (0, 0, 0, 0)],
        ),
        (2, 0, 2, []),
        (0, 0, 0, [(0, 0, 0, 0)]),
    ]


def test_handles_empty_input_and_rejects_unknown_rule(spark, tokenizer_file):
    assert with_token_counts(documents(spark, []), tokenizer_file).collect() == []
    with pytest.raises(ValueError, match="first, middle, last"):
        with_token_counts(documents(spark, []), tokenizer_file, rule="both")
