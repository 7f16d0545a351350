"""Tests for the predefined queries and the corpus pipeline, using synthetic data with injected test cases."""

from __future__ import annotations

import struct
import zlib
from itertools import accumulate

import duckdb
import pytest

import corpus_pipeline
from tests.builders import make_df
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.texts import (
    documents,
    make_edge_case_rows,
    make_prose,
    with_conflicting_columns,
)
from tillbook.llm import queries
from tillbook.llm.corpus import PSEUDONYM_KEY_CONF, read_table
from tillbook.llm.segmentations import decode_piece_ids

BENCHMARK_ITEM = make_prose(900, 25)
CARD_NUMBER = "4111 1111 1111 1111"
CLEAN_DOCS = {n: make_prose(n, 100 + n) for n in range(100, 220)}
JUNK_DOCS = {n: make_prose(n, 120).replace(" ", "### ") for n in range(300, 360)}
INJECTED_DOCS = {
    400: CLEAN_DOCS[100],
    401: CLEAN_DOCS[101].replace(". ", ".\t"),
    402: f"{make_prose(402, 200)} {BENCHMARK_ITEM}",
    403: f"{make_prose(403, 300)} {CARD_NUMBER} on May 1, 2020",
}


def write_data_dir(spark, data_dir, rows) -> str:
    tables = {
        "documents": with_conflicting_columns(
            documents(spark, rows), "score", "predicted", "contaminated", "document"
        ),
        "labels": make_df(
            spark,
            "doc_id bigint, quality int",
            [(n, int(n in CLEAN_DOCS)) for n in CLEAN_DOCS | JUNK_DOCS if n % 4],
        ),
        "benchmark": make_df(
            spark,
            "item_id bigint, text string",
            [(10, BENCHMARK_ITEM), (9, BENCHMARK_ITEM), (None, "x"), (1, None)],
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_data_dir(
        spark,
        tmp_path_factory.mktemp("corpus"),
        [*make_edge_case_rows(3000), *(CLEAN_DOCS | JUNK_DOCS | INJECTED_DOCS).items()],
    )


def test_record_digests(spark, data_root, tokenizer):
    data_dir = str(data_root / "sf0.001")
    docs = collect_sorted_rows(
        read_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    encoded = [[*tokenizer.encode(text).ids, 2] for _, text in docs]
    starts = accumulate(map(len, encoded), initial=0)
    assert collect_sorted_rows(queries.token_record_digests(spark, data_dir)) == [
        (doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        for (doc_id, _), ids, start in zip(docs, encoded, starts, strict=False)
    ]


@pytest.mark.parametrize("source", ["planted", "sample"])
def test_contamination_matches_reference_sql(spark, folder, data_root, source):
    folder, file_glob = (
        (folder, "/*.parquet")
        if source == "planted"
        else (str(data_root / "sf0.001"), "")
    )
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.sql(
                f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet{file_glob}'"
            )
        expected = connection.sql(queries.BENCHMARK_CONTAMINATION_SQL).to_arrow_table()
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(queries.benchmark_contamination(spark, folder), expected)


def test_fingerprints_are_sixteen_hex_digits(spark, folder):
    groups_df = queries.near_duplicates(spark, folder)
    assert groups_df.filter("NOT fingerprint RLIKE '^[0-9a-f]{16}$'").isEmpty()
    assert collect_sorted_rows(groups_df.filter("doc_id >= 400"), "component_id") == [
        (100,),
        (101,),
        (402,),
        (403,),
    ]


def test_held_out_labels_do_not_affect_scores(spark, folder, tmp_path):
    read_table(spark, folder, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped_label_expr = (
        "if(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality) AS quality"
    )
    read_table(spark, folder, "labels").selectExpr(
        "doc_id", flipped_label_expr
    ).write.parquet(f"{tmp_path}/labels.parquet")
    assert_same_rows(
        queries.quality_scores(spark, str(tmp_path)),
        queries.quality_scores(spark, folder),
    )


def test_reads_pseudonym_key_from_session_conf_and_warns_if_unset(
    spark, folder, caplog
):
    default_key_row = (
        queries.pseudonymised_texts(spark, folder).filter("n_replaced > 0").first()
    )
    assert PSEUDONYM_KEY_CONF in caplog.text
    configured_session = spark.newSession()
    configured_session.conf.set(PSEUDONYM_KEY_CONF, "a key made up for the test")
    custom_key_row = (
        queries.pseudonymised_texts(configured_session, folder)
        .filter("n_replaced > 0")
        .first()
    )
    assert (
        custom_key_row.replaced_kinds
        == default_key_row.replaced_kinds
        == ["card", "date"]
    )
    assert custom_key_row.text != default_key_row.text


def test_pipeline_drops_bad_documents_and_pseudonymises_pii(spark, folder, model_file):
    result_df = corpus_pipeline.run(spark, folder).filter("doc_id >= 100")
    decoded_text = decode_piece_ids(
        spark, result_df.segmentations[0].piece_ids, model_file
    )
    rows_by_id = {
        row.doc_id: row
        for row in result_df.withColumn("text", decoded_text)
        .drop("segmentations")
        .collect()
    }
    pii_row = rows_by_id.pop(403)
    assert {doc_id: row.text for doc_id, row in rows_by_id.items()} == CLEAN_DOCS
    assert CARD_NUMBER not in pii_row.text
    assert pii_row.text.startswith(make_prose(403, 300))
    assert (pii_row.n_chars, pii_row.score, pii_row.document) == (
        len(pii_row.text),
        "mine",
        "mine",
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_stage_handles_edge_cases_and_preserves_schema(spark, folder, name, stage):
    docs_df = read_table(spark, folder, "documents")
    result_df = stage(spark, docs_df, folder)
    assert result_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(result_df.exceptAll(docs_df), "doc_id") == (
        [(403,)] if name == "pii_pseudonyms" else []
    )


def test_pipeline_handles_empty_input(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_data_dir(spark, tmp_path, [])).collect() == []
    )


def test_encode_stage_round_trips_edge_cases_and_preserves_other_columns(
    spark, folder, model_file
):
    docs_df = with_conflicting_columns(
        documents(spark, make_edge_case_rows(3000)), "segmentations"
    )
    encoded_df = corpus_pipeline.encode(spark, docs_df, folder)
    assert encoded_df.columns == docs_df.drop("text").columns
    decoded_df = encoded_df.withColumn(
        "text",
        decode_piece_ids(spark, encoded_df.segmentations[0].piece_ids, model_file),
    )
    assert collect_sorted_rows(
        decoded_df, "doc_id", "text", "result"
    ) == collect_sorted_rows(docs_df.fillna("", "text"), "doc_id", "text", "result")


def test_rerun_skips_completed_stages(spark, folder, tmp_path, monkeypatch):
    def make_filter_stage(condition: str):
        return lambda _spark, docs_df, _data_dir: docs_df.filter(condition)

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [
            ("a", make_filter_stage("doc_id >= 400")),
            ("b", make_filter_stage("doc_id / 0 > 1")),
        ],
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        corpus_pipeline.run(spark, folder, str(tmp_path))
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("a", None), ("b", make_filter_stage("doc_id < 402"))],
    )
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, folder, str(tmp_path)), "doc_id"
    ) == [(400,), (401,)]
