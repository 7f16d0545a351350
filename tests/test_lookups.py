"""Tests for data skipping: a batch with late-arriving updates reads only the Parquet pages that hold its keys."""

from __future__ import annotations

import random
from dataclasses import replace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    date_from_unix_date,
    format_string,
    lit,
    md5,
)

from tests.builders import make_df, utc
from tests.compare import collect_row_strings
from tests.work import measured
from tillbook.jobs.history import CustomerHistory
from tillbook.sinks import layout, wanted
from tillbook.sinks.tables import TableSpec
from tillbook.sinks.warehouse import Warehouse


@pytest.fixture(autouse=True)
def large_tables(monkeypatch):
    """Enable data skipping for every table, regardless of size."""
    monkeypatch.setattr(wanted, "MIN_SKIPPING_BYTES", 0)


def make_new_and_late_ids(spark, n_existing: int) -> DataFrame:
    """Return the next 1,000 ``id`` values plus ten existing ones spread across the history."""
    return spark.range(n_existing + 1, n_existing + 1001).union(
        spark.range(7, n_existing, n_existing // 10)
    )


def places(ids: DataFrame, fetch_seq: int, day: str) -> DataFrame:
    """Build an ``ORDER_LOCATIONS`` row per ID, for an order placed at noon on ``day`` by the customer with that ID."""
    version_cols = lit(False), lit(fetch_seq).cast("bigint"), lit(0)
    records = ids.select(
        "id", *version_cols, "id", lit(utc(f"{day} 12:00")), lit(day).cast("date")
    )
    return records.toDF(*layout.ORDER_LOCATIONS.schema.names)


def test_rows_read_for_late_updates_stay_stable_with_10x_history(spark):
    rows_read = []
    for n_existing in (100_000, 1_000_000):
        history = CustomerHistory(replace(Warehouse.empty(spark), bucket_count=2))
        batch_ids = make_new_and_late_ids(spark, n_existing)
        history.update(places(spark.range(1, n_existing + 1), 1, "2025-01-10"))
        with measured(spark) as metrics:
            history.update(places(batch_ids, 2, "2025-08-06"))
            first_order_counts = (
                history.first_orders(batch_ids.toDF("customer_id"))
                .groupBy("business_date")
                .count()
            )
            assert collect_row_strings(
                first_order_counts, "business_date", "count"
            ) == ["2025-08-06 1010"]
        rows_read.append(metrics.rows_read)
    assert 0 < rows_read[1] < 1.2 * rows_read[0]


@pytest.mark.parametrize("id_format", ["67%06xc41e", "9%010d"])
def test_fact_load_uses_data_skipping_for_string_ids(spark, monkeypatch, id_format):
    def make_facts(ids: DataFrame) -> DataFrame:
        day = date_from_unix_date((20_000 + col("id") / 20_000).cast("int"))
        return ids.select(format_string(id_format, "id").alias("id"), day.alias("day"))

    n_existing, rows_read = 900_000, []
    table = Warehouse.empty(spark).insert_only(
        TableSpec("facts", "id string, day date", ("id",), dated_by="day")
    )
    table.load(make_facts(spark.range(1, n_existing + 1)), "history")
    batch = make_facts(make_new_and_late_ids(spark, n_existing))
    for min_bytes in (0, 2**40):
        monkeypatch.setattr(wanted, "MIN_SKIPPING_BYTES", min_bytes)
        with measured(spark) as metrics:
            counts = table.narrowed_to(batch.select("id")).load(batch, "tonight")
        assert (counts.successful, counts.skipped) == (1000, 10)
        rows_read.append(metrics.rows_read)
    assert 0 < 3 * rows_read[0] < n_existing < rows_read[1]


@pytest.mark.parametrize(
    ("key_type", "values"),
    [
        ("bigint", [None, -(2**63), -5, *range(1000, 1200), 2**63 - 1]),
        ("bigint", [7] * 200),
        ("bigint", [None]),
        ("int", random.Random(5).sample(range(-5000, 5000), 150)),
        ("bigint", [10_000 * cluster + n for cluster in range(100) for n in range(3)]),
        (
            "string",
            [
                None,
                "",
                "-1",
                "0",
                "9",
                "10",
                "A0",
                "a0",
                "fff",
                "z",
                "é",
                "\uffff",
                "👩",
            ],
        ),
        ("string", ["👩", "👩0", "👩0z", "👩00f", "👩ff", "👩é"]),
    ],
)
def test_lookup_ranges_cover_all_non_null_keys(spark, key_type, values):
    expected_keys = set(values) - {None}
    other_keys = map(str if key_type == "string" else int, range(-2000, 2000))
    keys_df, stored_df = (
        make_df(spark, f"id {key_type}", list(zip(ids)))
        for ids in (values, {*expected_keys, *other_keys})
    )
    lookup = wanted.LookupKeys(keys_df)
    assert sorted(
        value for (value,) in lookup.among(stored_df, file_bytes=1).collect()
    ) == sorted(expected_keys)
    assert 0 < len(lookup.ranges) <= wanted.MAX_RANGES


def test_hashed_keys_produce_single_range(spark):
    hashes = spark.range(2000).select(
        concat(lit("session_"), md5(col("id").cast("string"))).alias("id")
    )
    assert len(wanted.LookupKeys(hashes).ranges) == 1
