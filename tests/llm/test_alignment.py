"""Test tokenizer alignment against a reference that encodes full texts and compares tokens byte by byte."""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from itertools import accumulate, groupby

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tests.compare import collect_sorted_rows
from tests.llm.texts import (
    documents,
    make_edge_case_rows,
    make_prose,
    with_conflicting_columns,
)
from tillbook.llm import queries
from tillbook.llm.alignment import summarize_alignments, count_links, with_token_links
from tillbook.llm.corpus import read_table
from tillbook.llm.tokenizer_pair import TokenizerPair

ROWS = [
    *make_edge_case_rows(20_000),
    (50, " "),
    (51, "a space "),
    (52, "<s> <unk> <0x41> {\r\n}"),
    (53, "東京 👩‍👩‍👧  é"),
]


class ReferenceAligner:
    def __init__(self, tokenizer_file: str, model_file: str) -> None:
        self.a = Tokenizer.from_file(tokenizer_file)
        self.b = SentencePieceProcessor(model_file=model_file)
        self.a.encode_special_tokens = True
        alphabet = sorted(ByteLevel.alphabet())
        remapped_chars = iter(char for char in alphabet if ord(char) > 255)
        self.byte_of = {
            chr(byte) if chr(byte) in alphabet else next(remapped_chars): byte
            for byte in range(256)
        }

    def tokens(self, text: str | None) -> list[list[tuple[int, bytes]]]:
        encoding = self.a.encode(f" {text or ''}", add_special_tokens=False)
        b_ids = self.b.encode(text or "")
        a_bytes = [bytes(map(self.byte_of.get, token)) for token in encoding.tokens]
        b_bytes = [
            (
                bytes.fromhex(piece[3:5])
                if re.fullmatch("<0x..>", piece)
                else piece.replace("▁", " ").encode()
            )
            for piece in map(self.b.id_to_piece, b_ids)
        ]
        if (
            not text
            or not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode()
        ):
            return [[], []]
        return [
            list(zip(encoding.ids, a_bytes, strict=True)),
            list(zip(b_ids, b_bytes, strict=True)),
        ]

    def links(self, text: str | None) -> list[tuple[int, int]]:
        """Return the distinct index pairs of tokens that cover the same byte in the two tokenizations."""
        token_indices = (
            [i for i, (_, data) in enumerate(tokens) for _ in data]
            for tokens in self.tokens(text)
        )
        return list(dict.fromkeys(zip(*token_indices, strict=True)))

    def pairs(self, text: str | None) -> list[tuple[int, int]]:
        a_tokens, b_tokens = self.tokens(text)
        return [
            (a_tokens[a_index][0], b_tokens[b_index][0])
            for a_index, b_index in self.links(text)
        ]

    def groups(self, text: str | None) -> list[str]:
        tokenizations = self.tokens(text)
        offsets = [
            list(accumulate((len(data) for _, data in tokens), initial=0))
            for tokens in tokenizations
        ]
        shared_offsets = set(offsets[0]) & set(offsets[1])
        serialised = []
        for tokens, starts in zip(tokenizations, offsets, strict=True):
            labelled = zip(
                accumulate(start in shared_offsets for start in starts),
                tokens,
                strict=False,
            )
            serialised.append(
                [
                    ",".join(str(t[0]) for _, t in group)
                    for _, group in groupby(labelled, lambda x: x[0])
                ]
            )
        return ["|".join(group) for group in zip(*serialised, strict=True)]

    def summaries(
        self, rows: list[tuple], corpus_rows: list[tuple] | None = None
    ) -> Counter:
        counts = Counter(
            pair for _, text in corpus_rows or rows for pair in self.pairs(text)
        )
        max_counts = Counter()
        for (_, b_id), count in counts.items():
            max_counts[b_id] = max(max_counts[b_id], count)
        result = Counter()
        for doc_id, text in rows:
            pairs, groups = self.pairs(text), self.groups(text)
            stats = sum(0 < counts[pair] == max_counts[pair[1]] for pair in pairs), sum(
                counts[pair] for pair in pairs
            )
            result[
                doc_id,
                *map(len, self.tokens(text)),
                len(groups),
                len(pairs),
                *stats,
                ";".join(groups),
            ] += 1
        return result


@pytest.fixture(scope="module")
def plain(tokenizer_file, model_file):
    return ReferenceAligner(tokenizer_file, model_file)


@pytest.fixture(scope="module")
def tokenizers(spark, tokenizer_file, model_file):
    return TokenizerPair.share(spark, tokenizer_file, model_file)


@settings(deadline=None, max_examples=200)
@given(
    texts=st.lists(
        st.text(st.sampled_from("    \n\r\t;ab1é東▁\xa0'")) | st.text() | st.none(),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(tokenizers, plain, texts):
    actual = zip(
        *(
            encoded.ids.to_pylist()
            for encoded in tokenizers.encode(pa.array(texts, pa.string()))
        ),
        strict=True,
    )
    assert list(map(list, actual)) == [
        [[n for n, _ in tokens] for tokens in plain.tokens(text)] for text in texts
    ]


@pytest.mark.parametrize("max_broadcast_pairs", [2**20, 40, 0])
def test_summaries_match_reference_for_any_broadcast_limit(
    spark, tokenizers, plain, max_broadcast_pairs
):
    docs = with_conflicting_columns(
        documents(spark, ROWS), "groups", "n_a", "pair", "unlisted"
    )
    summaries = summarize_alignments(
        docs, tokenizers, count_links(docs, tokenizers), max_broadcast_pairs
    )
    assert Counter(collect_sorted_rows(summaries)) == plain.summaries(ROWS)


def test_summaries_accept_link_counts_from_another_corpus(spark, tokenizers, plain):
    corpus_rows = [(1, make_prose(1, 300))]
    rows = [(2, make_prose(2, 50)), (3, "Entirely unrelated vocabulary")]
    counts = count_links(documents(spark, corpus_rows), tokenizers)
    summaries = summarize_alignments(
        documents(spark, rows), tokenizers, counts, max_broadcast_pairs=20
    )
    assert Counter(collect_sorted_rows(summaries)) == plain.summaries(rows, corpus_rows)


def test_all_pairs_tied_for_max_count_are_flagged_as_best(spark, tokenizers, plain):
    counts = count_links(documents(spark, [(1, "京")]), tokenizers)
    assert len(plain.pairs("京")) == 3
    assert collect_sorted_rows(counts) == sorted(
        (*pair, 1, True) for pair in plain.pairs("京")
    )


def test_links_overlapping_tokens_and_preserves_other_columns(spark, tokenizers, plain):
    rows = with_token_links(
        with_conflicting_columns(documents(spark, ROWS), "links"), tokenizers
    ).collect()
    assert len(rows) == len(ROWS)
    for row in rows:
        assert [row.a_ids, row.b_ids] == [
            [token_id for token_id, _ in tokens] for tokens in plain.tokens(row.text)
        ]
        assert [(link.a, link.b) for link in row.links] == plain.links(row.text)
        assert sum(link.closes_group for link in row.links) == len(
            plain.groups(row.text)
        )
        assert not row.links or row.links[-1].end == len(row.text.encode()) + 1
        assert row.result == "mine"


def test_invalid_utf8_produces_no_tokens(spark, tokenizers):
    docs = spark.sql("SELECT 1L AS doc_id, CAST(X'61FF62' AS string) AS text")
    assert collect_sorted_rows(
        summarize_alignments(docs, tokenizers, count_links(docs, tokenizers))
    ) == [(1, 0, 0, 0, 0, 0, 0, "")]


def test_empty_input_returns_no_rows(spark, tokenizers):
    docs = documents(spark, [])
    assert (
        summarize_alignments(docs, tokenizers, count_links(docs, tokenizers)).collect()
        == []
    )


def test_query_returns_sha256_of_alignment_groups(spark, data_root, plain):
    sf_dir = str(data_root / "sf0.001")
    expected = plain.summaries(
        collect_sorted_rows(read_table(spark, sf_dir, "documents"), "doc_id", "text")
    )
    assert collect_sorted_rows(queries.tokenizer_alignments(spark, sf_dir)) == sorted(
        (*values, groups and hashlib.sha256(groups.encode()).hexdigest())
        for *values, groups in expected
    )
