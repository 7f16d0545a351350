"""Tests that restatements propagate to daily KPIs (including profit), platform metrics and report pages."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

import pytest

from tests.builders import kpi_page, order, print_order, shipping
from tests.compare import collect_sorted_rows, collect_row_strings
from tillbook.jobs import exports, kpis, restatement
from tillbook.jobs.run import Run
from tillbook.plans.kpis import restate_reports
from tillbook.sinks import layout, reports
from tillbook.sinks.pages import PageFiles

FRIDAY, SATURDAY, SUNDAY = (date(2025, 8, day) for day in (8, 9, 10))


def on(day: date, order_id: int, total: str = "10.00", **fields) -> dict:
    return order(order_id, f"{day}T12:00:00Z", total, **fields)


INITIAL_ORDERS = [on(FRIDAY, 1, shipping_lines=shipping("2.00")), on(SUNDAY, 2)]


@pytest.fixture
def filled(make_raw):
    """Return a run with KPIs and metrics loaded and exported for Friday, Saturday (no orders) and Sunday."""
    raw = make_raw(store_orders=INITIAL_ORDERS)
    run = Run.backfill(raw.spark, raw.folder)
    kpis.load_daily_kpis(run)
    kpis.load_platform_metrics(run)
    exports.export_table(run, layout.DAILY_KPIS, reports.KPI_REPORT)
    exports.export_table(run, layout.PLATFORM_METRICS, reports.PLATFORM_METRIC_REPORT)
    return run


def test_restatement_updates_all_outputs_when_retried_after_failure(
    filled, make_raw, monkeypatch
):
    updated_raw = make_raw(
        store_orders=[
            *INITIAL_ORDERS,
            on(FRIDAY, 1),
            on(SATURDAY, 3, "50.00"),
            on(SUNDAY, 2, "5000.00"),
        ],
        fulfilment_orders=[
            print_order("a", f"{SATURDAY}T13:00:00Z", lines=[{"cost": "2000"}])
        ],
    )
    run = replace(filled, raw=updated_raw, run_id="restating")

    def simulate_failure(*_):
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(PageFiles, "revise", simulate_failure)
        restatement.restate_days(run, [FRIDAY, SATURDAY, SUNDAY])
    restatement.restate_days(run, [FRIDAY, SATURDAY, SUNDAY])
    kpis.load_platform_metrics(replace(run, run_id="next night"))
    assert (
        exports.export_table(
            replace(run, run_id="next night"), layout.DAILY_KPIS, reports.KPI_REPORT
        ).skipped
        == 3
    )

    reconciled = {
        (day, measure): values
        for day, measure, *values in collect_sorted_rows(
            restatement.reconcile_measures(run)
        )
    }
    assert reconciled[SATURDAY, "gross_sales"] == [50, 50, 50, 50]
    assert reconciled[SATURDAY, "profit_usd"] == [30, None, None, None]
    assert reconciled[FRIDAY, "shipping"] == [0, None, 0, None]
    assert reconciled[SUNDAY, "gross_sales"] == [10, 10, 10, 10]
    assert collect_row_strings(run.warehouse.read(layout.RESTATEMENTS), "outcome") == [
        "restated",
        "restated",
        "retry_failed",
    ]
    assert collect_sorted_rows(
        run.warehouse.read(layout.DAY_ALERTS), "date", "reason"
    ) == [(SUNDAY, "suspicious_aov")]

    pages = exports.get_page_files(run, reports.PLATFORM_METRIC_REPORT).files
    count_before = pages.read().count()
    restatement.restate_days(replace(run, run_id="once more"), [FRIDAY, SATURDAY])
    assert pages.read().count() == count_before


def test_day_is_stale_when_only_shipping_changes(filled, make_raw):
    updated_raw = make_raw(
        store_orders=[*INITIAL_ORDERS, on(FRIDAY, 1, shipping_lines=shipping("7.00"))]
    )
    assert collect_row_strings(
        restatement.find_stale_measures(replace(filled, raw=updated_raw))
    ) == ["2025-08-08 shipping 2.00 7.00"]


def test_page_restatement_updates_only_requested_existing_dates(make_raw):
    before_any_order = date(2025, 7, 5)
    pages = [
        kpi_page(str(day), {"Shopify Sales": 0})
        for day in (before_any_order, FRIDAY, SUNDAY)
    ]
    raw = make_raw(store_orders=INITIAL_ORDERS, kpi_pages=pages)
    run = Run.backfill(raw.spark, raw.folder)

    def collect_effective_kpis() -> list[str]:
        return collect_row_strings(
            restatement.with_outcomes(run, kpis.get_effective_kpis(run)),
            "date",
            "gross_sales",
            "outcome",
        )

    restatement.restate_days(run, [before_any_order, FRIDAY, SATURDAY])
    assert collect_effective_kpis() == [
        "2025-07-05 0.00 retry_failed",
        "2025-08-08 10.00 restated",
        "2025-08-10 0.00 kept",
    ]
    assert (
        exports.export_table(run, layout.DAILY_KPIS, reports.KPI_REPORT).successful == 1
    )
    restatement.restate_days(run)
    assert collect_effective_kpis() == [
        "2025-07-05 0.00 retry_failed",
        "2025-08-08 10.00 restated",
        "2025-08-10 10.00 restated",
    ]
    assert collect_sorted_rows(
        run.warehouse.read(layout.DAY_ALERTS), "date", "reason"
    ) == [(before_any_order, "missing_data")]


def test_restating_empty_dataset_returns_no_rows(make_raw):
    raw = make_raw()
    assert collect_sorted_rows(restate_reports(raw.spark, raw.folder)) == []
