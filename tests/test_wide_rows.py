"""Tests that multi-day loads select records using narrow projections and shuffle wide fields at most once."""

from __future__ import annotations

import random
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import col, greatest, lit, nullif, spark_partition_id

from tests.builders import order, print_order, response
from tests.compare import assert_same_rows, collect_row_strings
from tests.work import measured
from tillbook.jobs import facts, ingest, kpis
from tillbook.jobs.run import Run
from tillbook.operators import selection
from tillbook.operators.production import PRODUCTION, CostRule
from tillbook.operators.selection import RowSelection, with_row_address
from tillbook.operators.skew import join_range_partitioned
from tillbook.plans import loads
from tillbook.sinks import layout
from tillbook.sinks.tables import LoadCounts

NUM_RECORDS = 200
FIELD_WIDTH = 20_000
TOTAL_WIDE_BYTES = NUM_RECORDS * FIELD_WIDTH


@pytest.fixture(scope="module")
def wide(make_raw):
    """Build orders and print orders with a long, incompressible random string in the address."""
    random_strings = [
        random.Random(n).randbytes(FIELD_WIDTH // 2).hex() for n in range(NUM_RECORDS)
    ]
    return make_raw(
        store_orders=[
            order(n, shipping_address={"city": text})
            for n, text in enumerate(random_strings)
        ],
        fulfilment_orders=[
            print_order(str(n), address_to={"region": text})
            for n, text in enumerate(random_strings)
        ],
        saved_responses=[
            response(
                "orders", {"orders": [order(1, total="99.00"), order(NUM_RECORDS)]}
            )
        ]
        * 100,
    )


@pytest.mark.parametrize("max_bitmaps", [0, 100])
def test_row_selection_returns_exactly_the_selected_rows(
    spark, tmp_path, monkeypatch, set_conf, max_bitmaps
):
    monkeypatch.setattr(selection, "MAX_BROADCAST_BITMAPS", max_bitmaps)
    set_conf("spark.sql.autoBroadcastJoinThreshold", 1)
    spark.range(140_000, numPartitions=2).write.option(
        "parquet.block.size", 2**16
    ).parquet(f"{tmp_path}/rows")
    df = with_row_address(spark.read.parquet(f"{tmp_path}/rows"))
    for selected_df in (
        df.filter("id % 7 = 0 OR id BETWEEN 32760 AND 32775"),
        df.filter("id > 139000"),
        df.limit(0),
    ):
        assert_same_rows(RowSelection.of(selected_df).among(df), selected_df)


@pytest.mark.parametrize("max_files, rows_read", [(1, 3000), (2, 2000)])
def test_row_selection_prunes_files_when_within_file_limit(
    spark, tmp_path, monkeypatch, max_files, rows_read
):
    monkeypatch.setattr(selection, "_MAX_LISTED_FILES", max_files)
    spark.range(3000, numPartitions=3).write.parquet(
        data_dir := f"{tmp_path}/a name to escape, 100%"
    )
    df = with_row_address(spark.read.parquet(data_dir))
    row_selection = RowSelection.of(df.filter("id IN (5, 2500)"))
    with measured(spark) as metrics:
        assert collect_row_strings(row_selection.among(df), "id") == ["5", "2500"]
    assert metrics.rows_read == rows_read


def test_range_partitioned_join_matches_inner_join_and_splits_skewed_day(
    spark, many_tasks
):
    skewed_df = spark.range(4000).withColumn("day", greatest(col("id") % 100, lit(50)))
    left_df = skewed_df.filter("id % 3 > 0").withColumn("own", -col("id"))
    right_df = skewed_df.filter("id % 7 > 0").withColumn(
        "detail", nullif(col("id") % 5, lit(0))
    )
    joined_df = join_range_partitioned(left_df, right_df, ["day", "id"])
    assert_same_rows(joined_df, left_df.join(right_df, ["id", "day"]))
    day_partitions_df = joined_df.select("day", spark_partition_id()).distinct()
    assert day_partitions_df.count() < 51 + 8
    assert day_partitions_df.filter("day = 50").count() > 2


def test_load_after_ingest_shuffles_only_new_records(wide):
    run = Run.backfill(wide.spark, wide.folder)
    assert facts.load_order_facts(run) == LoadCounts(NUM_RECORDS)
    second_run = replace(run, run_id="again")
    ingest.ingest_all(
        second_run, ingest.archived(second_run, "all", wide.table("saved_responses"))
    )
    assert (
        sum(
            path.stat().st_size
            for path in Path(run.warehouse.path("responses", "all")).glob("part-*")
        )
        < 5000
    )
    with measured(wide.spark) as metrics:
        assert facts.load_order_facts(second_run) == LoadCounts(
            successful=1, skipped=NUM_RECORDS
        )
    assert 0 < metrics.bytes_shuffled < TOTAL_WIDE_BYTES / 10
    assert facts.load_order_facts(second_run) == LoadCounts(
        successful=1, skipped=NUM_RECORDS
    )
    assert collect_row_strings(
        run.warehouse.read(layout.ORDER_FACTS), "total_revenue"
    ) == ["10.00"] * (NUM_RECORDS + 1)


def test_new_facts_need_one_scan_and_skip_raw_table_after_ingest(wide):
    run = Run.backfill(wide.spark, wide.folder)
    with measured(wide.spark) as initial_metrics:
        assert (
            facts.load_order_facts(run)
            == facts.load_fulfilment_facts(run)
            == LoadCounts(NUM_RECORDS)
        )
    # Each table is scanned three times: for its narrow projection, its invalid records and its new facts.
    assert 2 * NUM_RECORDS < initial_metrics.rows_read < 2 * 3.5 * NUM_RECORDS
    ingest.ingest_all(run, wide.table("saved_responses").filter("fetch_seq = 1"))
    with measured(wide.spark) as incremental_metrics:
        assert facts.load_order_facts(replace(run, run_id="again")) == LoadCounts(
            successful=1, skipped=NUM_RECORDS
        )
    # After the ingest, the third scan reads the stored keys instead.
    assert NUM_RECORDS < incremental_metrics.rows_read < 3.5 * NUM_RECORDS


def test_facts_built_by_day_match_direct_build_with_edge_case_lines_and_duplicate_ids(
    make_raw,
):
    def make_edge_case_lines(product_id):
        return [
            None,
            [],
            [None],
            [{"product_id": None}],
            [{"product_id": product_id}, None, {"product_id": product_id}],
        ]

    raw = make_raw(
        store_orders=[
            order(None),
            *(
                order(n, line_items=lines)
                for n, lines in [*enumerate(make_edge_case_lines(7))] * 2
            ),
        ],
        store_products=[{"id": 7, "product_type": "Mug", "tags": None}],
        fulfilment_orders=[
            print_order(str(n), line_items=lines)
            for n, lines in [*enumerate(make_edge_case_lines("p"))] * 2
        ],
    )
    run = Run.backfill(raw.spark, raw.folder)
    for fact_type in (facts.ORDER_FACTS, facts.FULFILMENT_FACTS):
        assert fact_type.load(run).successful == 5
        table = run.warehouse.insert_only(fact_type.table)
        assert_same_rows(
            table.read(), fact_type.build(run).select(table.read().columns)
        )


def test_daily_run_sequence_shuffles_each_wide_field_once(wide):
    with measured(wide.spark) as metrics:
        counts = collect_row_strings(
            loads.daily_run_sequence(wide.spark, wide.folder), "job_name", "row_count"
        )
    assert {
        f"{name}_facts {NUM_RECORDS}" for name in ("order", "session", "fulfilment")
    } <= set(counts)
    assert 0 < metrics.bytes_shuffled < 2.5 * TOTAL_WIDE_BYTES


def test_backfill_shuffles_each_wide_field_once(wide):
    with measured(wide.spark) as metrics:
        counts = collect_row_strings(
            loads.nightly_run(wide.spark, wide.folder), "job_name", "row_count"
        )
    assert {
        f"{name}_facts {NUM_RECORDS}" for name in ("order", "session", "fulfilment")
    } <= set(counts)
    assert 0 < metrics.bytes_shuffled < 2.5 * TOTAL_WIDE_BYTES


@pytest.mark.parametrize(
    "costs",
    [CostRule(), CostRule(False, True, PRODUCTION)],
    ids=["created", "production"],
)
def test_backfill_computes_daily_costs_from_shared_projections(awkward, costs):
    standalone_run = replace(Run.backfill(awkward.spark, awkward.folder), costs=costs)
    shared_df = kpis.build_validated_days(replace(standalone_run, shares_orders=True))
    assert not any("fulfilment_orders" in path for path in shared_df.inputFiles())
    assert_same_rows(shared_df, kpis.build_validated_days(standalone_run))
