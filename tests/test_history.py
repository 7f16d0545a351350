"""Tests for customer history: out-of-order updates, failure recovery and lookup cost."""

from __future__ import annotations

import random
import shutil
from collections import defaultdict
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest

from tests.builders import make_df, in_parts, order, response, utc
from tests.compare import assert_same_rows, collect_sorted_rows, collect_row_strings
from tests.work import measured, corrupt_files
from tillbook.days import DayRange
from tillbook.jobs import exports, facts, ingest, kpis, nightly
from tillbook.jobs.history import CustomerHistory
from tillbook.jobs.run import Run
from tillbook.sinks import layout, reports
from tillbook.sinks.tables import UpsertTable
from tillbook.sinks.warehouse import Warehouse

DAY = DayRange.parse("2025-08-06")
ORDER_JOBS = ["daily_kpis", "order_facts", "session_facts"]


def make_random_order_versions(count: int) -> list[tuple]:
    """Generate versions of a small set of orders with varying customers and timestamps."""
    rng = random.Random(3)
    timestamps = [
        utc("2025-08-01") + timedelta(hours=7 * rng.randrange(12)) for _ in range(count)
    ]
    return [
        (
            rng.randrange(count // 3),
            rng.random() < 0.2,
            seq,
            0,
            rng.choice([None, *range(1, 13)]),
            ts,
            ts.date(),
        )
        for seq, ts in enumerate(timestamps)
    ]


def reference_customer_days(versions: list[tuple]) -> list[tuple]:
    timestamps = defaultdict(list)
    for *_, customer_id, ts, day in {
        row[0]: row for row in sorted(versions, key=lambda row: row[1:3])
    }.values():
        timestamps[customer_id, day].append(ts)
    return sorted(
        (*key, len(times), min(times)) for key, times in timestamps.items() if key[0]
    )


def test_out_of_order_and_interrupted_updates_match_full_recomputation(
    spark, monkeypatch
):
    history = CustomerHistory(Warehouse.empty(spark))
    versions = random.Random(4).sample(make_random_order_versions(450), 450)

    def update_history(rows: list[tuple]) -> None:
        history.update(make_df(spark, layout.ORDER_LOCATIONS.columns, rows))

    def merge_then_fail(
        table, rows, remove=None, revision=None, original_merge=UpsertTable.merge
    ):
        original_merge(table, rows, remove, revision)
        if table.spec == layout.CUSTOMER_DAYS:
            raise OSError("stopped")

    update_history(versions[:150])
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(UpsertTable, "merge", merge_then_fail)
        update_history(versions[150:300])
    assert collect_sorted_rows(history.read()) == reference_customer_days(
        versions[:150]
    )
    update_history(versions[300:] + versions[:50])
    assert collect_sorted_rows(history.read()) == reference_customer_days(versions)
    history.compact()
    assert collect_sorted_rows(history.read()) == reference_customer_days(versions)
    assert history.order_span() == DayRange.parse("2025-08-01", "2025-08-04")


def test_nightly_run_matches_backfill_when_order_customer_or_timestamp_changes(
    make_raw,
):
    early = "2025-07-01T08:00:00Z"
    later = "2025-07-01T09:00:00Z"
    initial = [order(n, early, customer_id=n) for n in (1, 2, 3, 4)] + [
        order(5, later, customer_id=4),
        order(6, early),
    ]
    updates = [
        order(1, early, customer_id=7),
        order(2, "2025-09-01T08:00:00Z", customer_id=2),
        order(4, early),
    ]
    saved_response = response(
        "orders", {"orders": [order(3, early), order(6, early, customer_id=6)]}
    )
    new_orders = [order(10 + n, customer_id=n) for n in (1, 2, 3, 4, 6, 7)]
    raw = make_raw(
        store_orders=[*initial, *updates, *new_orders], saved_responses=[saved_response]
    )
    nightly_run = Run(make_raw(store_orders=initial), Warehouse.empty(raw.spark), DAY)
    nightly_run.history()
    nightly_run = replace(nightly_run, raw=raw)
    ingest.ingest_all(nightly_run, raw.table("saved_responses"))

    facts_df = facts.ORDER_FACTS.build(nightly_run)
    assert [
        label[0]
        for _, label in collect_sorted_rows(facts_df, "order_id", "customer_type")
    ] == list("NNNRRR")
    backfill = replace(nightly_run, days=DayRange())
    assert_same_rows(
        facts_df, facts.ORDER_FACTS.build(backfill).filter(DAY.covers("business_date"))
    )
    assert_same_rows(
        kpis.build_validated_days(nightly_run),
        kpis.build_validated_days(backfill).filter(DAY.covers("date")),
    )
    assert collect_sorted_rows(
        nightly_run.history().read().filter("customer_id = 4"), "first_at"
    )[0] == (utc("2025-07-01 09:00"),)


def test_late_arriving_file_is_loaded_without_rereading_other_files(make_raw):
    raw = in_parts(make_raw(store_orders=[order(2, customer_id=7, fetch_seq=9)]))
    run = Run.backfill(raw.spark, raw.folder)
    run.history()
    late_raw = make_raw(
        store_orders=[order(1, "2025-07-01T08:00:00Z", customer_id=7, fetch_seq=1)]
    )
    shutil.copy(
        late_raw.path("store_orders"), Path(raw.path("store_orders"), "late.parquet")
    )
    assert corrupt_files(raw.path("store_orders"), "first.parquet")
    assert collect_row_strings(replace(run).history().read(), "date") == [
        "2025-07-01",
        "2025-08-06",
    ]


def test_nightly_run_shuffles_only_new_rows_and_exports_only_current_month(
    spark, make_raw, set_conf
):
    old_fields = {"created_at": "2025-01-10T12:00:00Z", "fetched_at": utc("2025-01-11")}
    n_old = 60_000
    raw = in_parts(
        make_raw(
            store_orders=[
                order(2 * n, customer_id=n + 1, **old_fields) for n in range(n_old)
            ]
        )
    )
    backfill = Run(raw, replace(Warehouse.empty(spark), bucket_count=4), DayRange())
    facts.load_session_facts(backfill)
    exports.export_table(backfill, layout.SESSION_FACTS, reports.SESSION_REPORT)
    backfill.history()
    assert (
        corrupt_files(backfill.warehouse.folder, "**/month=2025-01-01/*.parquet") >= 2
    )

    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    new_orders = [
        order(120 * n + 1, customer_id=100 * n + 1, fetch_seq=n_old + n + 1)
        for n in range(1000)
    ]
    shutil.copy(
        make_raw(store_orders=new_orders).path("store_orders"),
        Path(raw.path("store_orders"), "tonight.parquet"),
    )
    nightly_run = Run(raw, Warehouse(spark, backfill.warehouse.folder), DAY)
    with measured(nightly_run.spark) as metrics:
        assert set(nightly.run_nightly(nightly_run, ORDER_JOBS).values()) == {
            nightly.SUCCEEDED
        }
    assert 0 < metrics.rows_shuffled < n_old * 2 / 3
    assert collect_sorted_rows(
        nightly_run.warehouse.read(layout.DAILY_KPIS),
        "new_customers",
        "returning_customers",
    ) == [(400, 600)]
    assert (
        facts.load_session_facts(replace(nightly_run, run_id="again")).skipped == 1000
    )
    assert (
        nightly_run.warehouse.insert_only(layout.SESSION_FACTS).index.buckets.count == 4
    )

    assert (
        exports.export_table(
            nightly_run, layout.SESSION_FACTS, reports.SESSION_REPORT
        ).successful
        == 1000
    )
    rerun_counts = exports.export_table(
        replace(nightly_run, run_id="again"),
        layout.SESSION_FACTS,
        reports.SESSION_REPORT,
    )
    assert rerun_counts.skipped == 1000
