"""Tests for exported report page files."""

from __future__ import annotations

import json
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from tests.builders import order, print_order
from tests.compare import assert_same_rows, collect_sorted_rows
from tillbook.jobs import exports, facts, kpis
from tillbook.jobs.run import Run
from tillbook.session import materialize
from tillbook.sinks import reports
from tillbook.sinks.tables import ParquetDataset, LoadCounts
from tillbook.sources import pages


def read_output_lines(folder: str) -> list[str]:
    return [
        line
        for path in Path(folder).rglob("part-*")
        for line in path.read_text(encoding="utf-8").splitlines()
    ]


def test_fulfilment_export_keeps_nulls_omits_customer_name_and_is_idempotent(make_raw):
    raw = make_raw(
        fulfilment_orders=[
            print_order("a|b", address_to={"first_name": "Zebedee"}, total_price="1999")
        ]
    )
    run = Run.backfill(raw.spark, raw.folder)
    report = reports.FULFILMENT_REPORT
    facts_df = facts.FULFILMENT_FACTS.build(run)
    page_files = exports.get_page_files(run, report)
    assert exports.export(run, report, facts_df) == LoadCounts(successful=1)
    assert exports.export(replace(run, run_id="again"), report, facts_df) == LoadCounts(
        skipped=1
    )

    [line], [definition] = read_output_lines(page_files.files.path), read_output_lines(
        page_files.definition.path
    )
    properties = json.loads(line)["properties"]
    assert "Zebedee" not in line
    assert properties["Order ID"] == {"title": [{"text": {"content": "a|b"}}]}
    assert properties["Total Revenue"] == {"number": 19.99}
    assert properties["Sent to Production"] == {"date": None}
    assert properties["Lead Time Hours"] == {"number": None}
    assert properties["Product Titles"] == {"multi_select": []}
    assert json.loads(definition)["properties"] == {
        label: dict.fromkeys(value, {}) for label, value in properties.items()
    }
    assert collect_sorted_rows(page_files.properties(), "order_id") == [("a|b",)] * 34


def test_exported_kpi_pages_round_trip(awkward):
    run = Run.backfill(awkward.spark, awkward.folder)
    kpis_df = materialize(kpis.build_accepted_kpis(run, kpis.build_validated_days(run)))
    assert exports.export(run, reports.KPI_REPORT, kpis_df).successful > 0
    decoded_df = pages.decode_kpi_pages(
        exports.get_page_files(run, reports.KPI_REPORT).as_stored_pages()
    )
    assert_same_rows(
        decoded_df.select("date", *pages.KPI_LABELS),
        kpis_df.select("date", *pages.KPI_LABELS),
    )


def test_exported_payout_pages_round_trip(awkward):
    run = Run.backfill(awkward.spark, awkward.folder)
    report = reports.build_payout_report(date(2026, 1, 1))
    payouts_df = facts.PAYOUT_FACTS.build(run)
    assert exports.export(run, report, payouts_df).successful > 0
    decoded_df = pages.decode_payout_pages(
        exports.get_page_files(run, report).as_stored_pages()
    )
    common_cols = ["payout_id", "gross_sales", "net_amount", "currency"]
    assert collect_sorted_rows(
        decoded_df, *common_cols, "settlement_date"
    ) == collect_sorted_rows(payouts_df, *common_cols, "settlement_date_formatted")


def test_export_retry_after_index_write_failure_does_not_duplicate_pages(
    make_raw, monkeypatch
):
    raw = make_raw(store_orders=[order(1), order(2), order(3)])
    run = Run.backfill(raw.spark, raw.folder)
    report = reports.ORDER_REPORT
    original_append = ParquetDataset.append
    facts_df = facts.ORDER_FACTS.build(run)
    page_files = exports.get_page_files(run, report)

    def fail_on_index_write(dataset, df):
        if dataset.path.startswith(page_files.index.path):
            raise OSError("stopped")
        original_append(dataset, df)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(ParquetDataset, "append", fail_on_index_write)
        exports.export(run, report, facts_df.filter("order_id < '3'"))
    assert exports.export(run, report, facts_df) == LoadCounts(successful=3)
    assert len(read_output_lines(page_files.files.path)) == 3
