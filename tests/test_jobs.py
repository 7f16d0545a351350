"""Tests for batch jobs: reruns, date ranges, failure handling and audit logs."""

from __future__ import annotations

from dataclasses import replace

import pytest

from tests.builders import kpi_page, order, payout, print_order, response
from tests.compare import (
    assert_same_rows,
    collect_sorted_rows,
    run_reference_sql,
    collect_row_strings,
)
from tillbook.days import ALL_DAYS, DayRange
from tillbook.jobs import facts, ingest, kpis, nightly, screening
from tillbook.jobs.run import Run
from tillbook.sinks import layout
from tillbook.sinks.tables import LoadCounts
from tillbook.sinks.warehouse import Warehouse


def make_run(raw, days=ALL_DAYS, **settings) -> Run:
    return Run(raw, Warehouse.empty(raw.spark), days, **settings)


@pytest.fixture(scope="module")
def small(make_raw):
    """Build a dataset with Monday and Wednesday orders, one invalid record and two KPI pages with zero sales."""
    return make_raw(
        store_orders=[
            order(1, "2025-08-04T12:00:00Z", customer_id=7),
            order(2, customer_id=7),
            order(3, total="N/A"),
        ],
        fulfilment_orders=[print_order("a"), print_order("b", shop_id=2)],
        store_payouts=[payout("1")],
        kpi_pages=[
            kpi_page(day, {"Shopify Sales": 0}) for day in ("2025-07-01", "2025-08-04")
        ],
        saved_responses=[
            response(
                "orders",
                {"orders": [order(1, total="25.00"), order(2, total=""), order(4)]},
            )
        ],
    )


def test_nightly_run_resumes_after_failure_and_is_idempotent(small, monkeypatch):
    run = make_run(small)
    log_load = Warehouse.log_load

    def fail_after_write(warehouse, job_name, *args):
        if job_name == "daily_kpis":
            raise OSError("stopped")
        return log_load(warehouse, job_name, *args)

    with monkeypatch.context() as patch:
        patch.setattr(Warehouse, "log_load", fail_after_write)
        statuses = nightly.run_nightly(run)
    all_succeeded = dict.fromkeys(nightly.JOB_NAMES, "succeeded")
    assert statuses == all_succeeded | {
        "daily_kpis": "failed",
        "platform_metrics": "blocked",
    }
    assert collect_row_strings(
        run.warehouse.journal(layout.JOB_LOG, "daily_kpis").read(), "detail"
    ) == ["OSError: stopped"]

    assert (
        nightly.run_nightly(run)
        == nightly.run_nightly(replace(run, run_id="later"))
        == all_succeeded
    )
    assert collect_row_strings(
        nightly.summarize_tables(run.warehouse), "job_name", "row_count", "key_count"
    ) == [
        "daily_kpis 1 1",
        "fulfilment_facts 1 1",
        "order_facts 2 2",
        "payout_facts 1 1",
        "platform_metrics 4 4",
        "session_facts 2 2",
    ]
    order_loads = run.warehouse.journal(layout.LOAD_LOG, "order_facts").files.read()
    assert collect_sorted_rows(
        order_loads, "successful", "skipped", "failed", "total"
    ) == [(0, 2, 1, 3), (2, 0, 1, 3)]
    assert collect_row_strings(
        run.warehouse.quarantine("store_orders").read(), "record_id", "reason"
    ) == ["3 bad_number"]
    assert collect_row_strings(run.warehouse.insert_only(layout.DAY_ALERTS).read()) == [
        "2025-08-05 weekday_zero 0 0.00 0.00"
    ]
    assert collect_sorted_rows(
        run.warehouse.revised(layout.DAILY_ORDER_SUMMARY).read(), "order_count"
    ) == [(1,), (1,)]
    loaded_totals = run.warehouse.revised(layout.LOADED_PAYOUT_TOTALS).read()
    assert collect_sorted_rows(loaded_totals, "run_id", "currency", "total_gross") == [
        (run.run_id, "EUR", 100)
    ]


def test_adjacent_ranges_loaded_out_of_order_match_backfill(awkward):
    later_run = make_run(awkward, DayRange.parse("2025-09-29", "2025-12-31"))
    earlier_run = replace(
        later_run, days=DayRange.parse("2025-08-01", "2025-09-28"), run_id="earlier"
    )
    fact_tables = [layout.ORDER_FACTS, layout.SESSION_FACTS, layout.FULFILMENT_FACTS]
    for run in (later_run, earlier_run):
        nightly.run_nightly(run, ["daily_kpis", *(table.name for table in fact_tables)])
    for table in fact_tables:
        expected = run_reference_sql(table.name, awkward.folder)
        assert_same_rows(
            later_run.warehouse.insert_only(table).read().select(expected.column_names),
            expected,
        )

    # Unlike a backfill, a date-range run also stores zero-order weekends outside the orders' date span.
    span = collect_sorted_rows(run_reference_sql("order_span", awkward.folder))
    in_span = DayRange(*span[0], *span[-1]).covers("date")
    daily_kpis = later_run.warehouse.read(layout.DAILY_KPIS).drop("origin")
    assert_same_rows(
        daily_kpis.filter(in_span), run_reference_sql("daily_kpis", awkward.folder)
    )
    assert {
        day.strftime("%a")
        for (day,) in collect_sorted_rows(daily_kpis.filter(~in_span), "date")
    } == {"Sat", "Sun"}


def test_overlapping_ranges_store_each_key_once(small):
    wednesday_run = make_run(small, DayRange.parse("2025-08-06"))
    week_run = replace(
        wednesday_run, days=DayRange.parse("2025-08-04", "2025-08-10"), run_id="week"
    )
    assert facts.load_session_facts(wednesday_run) == LoadCounts(successful=1, failed=1)
    assert facts.load_session_facts(week_run) == LoadCounts(
        successful=1, skipped=1, failed=1
    )


def test_failure_counts_are_scoped_to_date_range_and_shop_regardless_of_job_order(
    make_raw,
):
    raw = make_raw(
        store_orders=[
            order(1, total="N/A"),
            order(2, "never"),
            order(3, "2025-08-05T12:00:00Z", "N/A"),
        ],
        fulfilment_orders=[print_order(""), print_order("", shop_id=2)],
    )
    run = make_run(raw, DayRange.parse("2025-08-06"))
    assert (
        facts.load_order_facts(run)
        == facts.load_session_facts(replace(run, run_id="b"))
        == LoadCounts(failed=2)
    )
    assert facts.load_fulfilment_facts(run) == LoadCounts(failed=1)


def test_day_without_data_raises_alert_and_loads_no_rows(small):
    run = make_run(small, DayRange.parse("2026-03-02"))
    assert kpis.load_daily_kpis(run) == LoadCounts(failed=1)
    assert kpis.load_platform_metrics(run) == LoadCounts()
    assert collect_row_strings(
        run.warehouse.insert_only(layout.DAY_ALERTS).read(), "date", "reason"
    ) == ["2026-03-02 weekday_zero"]


def test_run_filters_by_configured_shop_id(small):
    assert collect_sorted_rows(
        facts.FULFILMENT_FACTS.build(make_run(small, shop_id=2)),
        "order_id",
        "shop_name",
    ) == [("b", "Unknown Shop")]


def test_repeated_upserts_move_order_and_clear_sales_for_its_old_date(small):
    run = make_run(small)
    orders = run.warehouse.revised(layout.CURRENT_ORDERS)
    daily_sales = run.warehouse.revised(layout.DAILY_SALES)
    for last_change in ("inserted", "updated"):
        ingest.update_orders_and_sales(run, small.table("saved_responses"))
        assert orders.is_seeded and daily_sales.is_seeded
        assert collect_row_strings(
            daily_sales.read(), "date", "order_count", "gross_sales"
        ) == ["2025-08-06 3 45.00"]
        assert collect_row_strings(orders.read(), "id", "total_price", "change") == [
            "1 25.00 updated",
            "2 10.00 kept",
            f"4 10.00 {last_change}",
        ]
    assert collect_row_strings(
        run.warehouse.quarantine("orders_responses").read(), "record_id", "reason"
    ) == ["2 bad_number"]


def test_valid_and_quarantined_records_cover_each_fetch_exactly_once(awkward):
    run = make_run(awkward)
    screening.split_valid_and_quarantined(run)
    for kind in screening.REPORT_SOURCES.values():
        valid_df = run.spark.read.parquet(run.warehouse.path(f"usable_{kind.table}"))
        assert dict(valid_df.dtypes)[kind.time_field] == "timestamp"
        combined_df = valid_df.select("fetch_seq").union(
            run.warehouse.quarantine(kind.table).read().select("fetch_seq")
        )
        assert_same_rows(
            combined_df, awkward.copies(kind).select("fetch_seq").distinct()
        )
