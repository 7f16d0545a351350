"""Tests for the command-line interface."""

from __future__ import annotations

import pytest

from tests.builders import NOON, kpi_page, order, print_order, response
from tests.compare import collect_sorted_rows
from tillbook.cli import main
from tillbook.jobs.closing import read_postings
from tillbook.sinks import layout
from tillbook.sinks.warehouse import Warehouse
from tillbook.sources.records import ORDERS
from tillbook.sources.responses import write_response_files


@pytest.fixture(scope="module")
def raw(make_raw):
    return make_raw(
        store_orders=[order(1), order(2, "2025-08-07T12:00:00Z")],
        fulfilment_orders=[
            print_order(
                "new", lines=[{"cost": "100", "shipping_cost": "200"}], total_tax="400"
            ),
            print_order(
                "old",
                "2025-07-01T12:00:00Z",
                lines=[{"cost": "7000"}],
                sent_to_production_at=NOON,
            ),
        ],
        kpi_pages=[kpi_page("2025-08-07", {})],
        saved_responses=[response("orders", {"orders": [order(3)]})],
    )


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def command(raw, warehouse):
    return lambda *args: main(
        [*args, "--raw", raw.folder, "--warehouse", warehouse.folder], raw.spark
    )


def test_loads_and_exports_single_day(command, warehouse):
    assert (
        command("run", "--jobs", "order_facts", "--days", "2025-08-06")
        == command("export", "--all-days")
        == 0
    )
    assert collect_sorted_rows(
        warehouse.spark.read.json(warehouse.path("reports/orders/pages")), "page_id"
    ) == [("1",)]


def test_restate_recomputes_daily_kpis(command, warehouse):
    assert command("restate", "2025-08-07") == command("compact") == 0
    assert collect_sorted_rows(
        warehouse.read(layout.DAILY_KPIS), "gross_sales", "origin"
    ) == [(10, "restatement")]


def test_close_writes_postings(command, warehouse):
    assert command("close", "--through", "2025-08-31") == 0
    assert collect_sorted_rows(
        read_postings(warehouse), "is_adjustment", "order_count", "cogs"
    ) == [(False, 2, 7), (True, 0, 70)]


def test_ingest_loads_response_files(command, raw, warehouse, tmp_path):
    write_response_files(raw.table("saved_responses"), str(tmp_path / "responses"))
    assert command("ingest", str(tmp_path / "responses")) == 0
    assert collect_sorted_rows(
        warehouse.read(layout.build_ingested_spec(ORDERS)), "id"
    ) == [(3,)]
    assert command("run", "--jobs", "order_facts", "--days", "2025-08-06") == 0
    assert collect_sorted_rows(warehouse.read(layout.ORDER_FACTS), "order_id") == [
        ("1",),
        ("3",),
    ]


@pytest.mark.parametrize(
    ("options", "costs"),
    [
        (["run", "--jobs", "daily_kpis", "--no-cost-shipping"], 1),
        (["run", "--jobs", "daily_kpis", "--cost-date", "production"], 70),
        (["nights", "--no-cost-shipping", "--cost-tax"], 5),
    ],
)
def test_cogs_respects_cost_options(command, warehouse, options, costs):
    assert command(*options, "--days", "2025-08-06") == 0
    assert collect_sorted_rows(warehouse.read(layout.DAILY_KPIS), "cogs") == [(costs,)]


def test_update_refreshes_daily_sales_from_responses(command, raw, warehouse, tmp_path):
    write_response_files(raw.table("saved_responses"), str(tmp_path / "responses"))
    assert command("update", str(tmp_path / "responses")) == 0
    assert collect_sorted_rows(
        warehouse.revised(layout.DAILY_SALES).read(), "order_count", "refreshed"
    ) == [(1, False), (2, True)]


def test_stream_processes_available_data_and_stops(command, raw, warehouse, tmp_path):
    raw.table("store_orders").write.parquet(str(tmp_path / "inbox" / "store_orders"))
    assert command("stream", "session_stream", "--inbox", str(tmp_path / "inbox")) == 0
    assert warehouse.insert_only(layout.SESSION_FACTS).read().count() == 2


def test_query_writes_result_to_parquet(raw, tmp_path):
    assert (
        main(
            [
                "query",
                "daily_sales",
                "--raw",
                raw.folder,
                "--out",
                str(tmp_path / "out"),
            ],
            raw.spark,
        )
        == 0
    )
    assert raw.spark.read.parquet(str(tmp_path / "out")).count() == 2


def test_failed_job_returns_nonzero_exit_code(warehouse, tmp_path):
    args = [
        "run",
        "--jobs",
        "payout_facts",
        "--raw",
        str(tmp_path / "missing"),
        "--warehouse",
        warehouse.folder,
    ]
    assert main(args, warehouse.spark) == 1


@pytest.mark.parametrize(
    "days", [["06.08.2025"], ["2025-08-06", "2025-08-07", "2025-08-08"]]
)
def test_rejects_invalid_days_before_writing(command, tmp_path, days):
    with pytest.raises(SystemExit, match="2"):
        command("run", "--days", *days)
    assert not (tmp_path / "warehouse").exists()
