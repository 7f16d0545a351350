"""Tests that ingestion is lossless and feeds the downstream jobs. The malformed responses are synthetic."""

from __future__ import annotations

import json
import re
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql.functions import col, expr

from tests.builders import order, payout, print_order, response, utc, write_raw_tables
from tests.compare import collect_sorted_rows, run_reference_sql, collect_row_strings
from tillbook.days import DayRange
from tillbook.jobs import facts, ingest, kpis
from tillbook.jobs.run import Run
from tillbook.plans.kpis import restate_reports
from tillbook.plans.loads import ingest_and_run
from tillbook.sinks import layout
from tillbook.sources.responses import (
    ENDPOINTS,
    ORDER_ENDPOINT,
    extract_records,
    read_response_files,
    explode_documents,
)
from tillbook.sources.schemas import RAW_TABLES


def body(endpoint: str, record_id: int, number_json: str) -> str:
    """Build a single-record response body with ``number_json`` inserted as raw JSON and a duplicate unknown key."""
    node = json.loads(
        re.sub(
            r"_([a-z])",
            lambda match: match[1].upper(),
            json.dumps(payout(record_id, gross="?")),
        )
    )
    documents = {
        "orders": {"orders": [order(record_id, total="?")]},
        "products": {"product": {"id": record_id, "tags": "?"}},
        "fulfilment": [print_order(record_id, total_price="?")],
        "payouts": {
            "data": {"shopifyPaymentsAccount": {"payouts": {"edges": [{"node": node}]}}}
        },
    }
    return json.dumps(documents[endpoint]).replace(
        '"?"', f'{number_json}, "note": "a \\"1\\" -2", "note": 2'
    )


def line(endpoint: str, fetch_seq: int, record_id: int, number_json: str) -> str:
    metadata = {
        "fetch_seq": fetch_seq,
        "fetched_at": "2025-08-07T06:00:00Z",
        "endpoint": endpoint,
        "shop_id": 1,
    }
    return json.dumps({**metadata, "body": body(endpoint, record_id, number_json)})


NUMBER_FIELDS = {
    "orders": "total_price",
    "products": "tags",
    "fulfilment": "total_price",
    "payouts": "summary.charges_gross.amount",
}


@pytest.mark.parametrize("name", ENDPOINTS)
def test_handles_duplicate_keys_unquoted_numbers_truncated_lines_and_out_of_order_batches(
    awkward, tmp_path, name
):
    endpoint = ENDPOINTS[name]
    run = Run.backfill(awkward.spark, awkward.folder)
    literals = ['"1.500"', "1.500", '"1e2"', "1e2"]
    batches = {
        "newer": [
            line(name, 2, 1, "99"),
            line(name, 3, 2, "5")[:-20],
            '{"fetch_se',
            "",
        ],
        "older": [
            line(name, 1, 1, '"10"'),
            *(line(name, n, n, text) for n, text in enumerate(literals, 4)),
        ],
    }
    for run_id, batch_name in enumerate(["newer", "older", "older"]):
        (tmp_path / batch_name).write_text("\n".join(batches[batch_name]))
        responses = read_response_files(run.spark, str(tmp_path / batch_name))
        ingested = ingest.ingest(replace(run, run_id=str(run_id)), responses, endpoint)

    records = collect_row_strings(
        ingested.read().select(
            endpoint.kind.id_field, NUMBER_FIELDS[name], "copy_count"
        )
    )
    reasons = collect_row_strings(
        run.warehouse.quarantine(f"{name}_responses").read(), "reason"
    )
    if name == "products":
        assert (records, reasons) == (
            ["1 99 2", "4 1.500 1", "5 1.500 1", "6 1e2 1", "7 1e2 1"],
            ["unreadable"] * 2,
        )
    else:
        assert (records, reasons) == (
            ["1 99 2"],
            ["bad_number"] * 4 + ["unreadable"] * 2,
        )


def test_ignores_update_from_older_response(make_raw):
    responses = [
        response("orders", {"orders": [order(1, total=total)]})
        for total in ("10.00", "99.00")
    ]
    raw = make_raw(saved_responses=responses)
    run = Run.backfill(raw.spark, raw.folder)
    for fetch_seq in (2, 1):
        ingest.update_orders_and_sales(
            run, raw.table("saved_responses").where(col("fetch_seq") == fetch_seq)
        )
    assert collect_row_strings(
        run.warehouse.read(layout.DAILY_SALES), "gross_sales"
    ) == ["99.00"]


def test_nightly_run_loads_ingested_orders_and_rejects_weekend_day_with_failed_fetch(
    make_raw,
):
    friday = "2025-08-08T12:00:00Z"
    earlier = "2025-01-01T12:00:00Z"
    incoming = [
        order(1, earlier, customer_id=8),
        order(2, friday, customer_id=7),
        order(3, friday, customer_id=8),
    ]
    raw = make_raw(
        store_orders=[
            order(1, earlier, customer_id=7, fetch_seq=900),
            order(3, friday, "77.00", fetch_seq=901),
        ],
        saved_responses=[
            response("orders", "<html>", fetched_at=utc("2025-08-09 05:00")),
            response(
                "orders", {"orders": incoming}, fetched_at=utc("2025-08-09 06:00")
            ),
            response("orders", {"errors": "down"}, fetched_at=utc("2025-08-09 22:00")),
            response("orders", {"orders": []}, fetched_at=utc("2025-08-11 06:00")),
        ],
    )
    run = replace(
        Run.backfill(raw.spark, raw.folder),
        days=DayRange.parse("2025-08-08", "2025-08-10"),
    )
    assert run.records(ORDER_ENDPOINT.kind).count() == 1
    ingest.ingest(run, raw.table("saved_responses"), ORDER_ENDPOINT)
    facts.load_order_facts(run)
    kpis.load_daily_kpis(run)
    assert collect_row_strings(
        run.warehouse.read(layout.ORDER_FACTS),
        "order_id",
        "total_revenue",
        "customer_type",
    ) == [
        "2 10.00 New Customer",
        "3 10.00 Returning Customer",
    ]
    assert collect_row_strings(
        run.warehouse.read(layout.DAILY_KPIS), "date", "order_count"
    ) == ["2025-08-08 2", "2025-08-10 0"]
    assert collect_sorted_rows(
        run.warehouse.read(layout.DAY_ALERTS), "date", "reason"
    ) == [(date(2025, 8, 9), "missing_data")]


@pytest.fixture(scope="module")
def merged(awkward, tmp_path_factory) -> str:
    """Write the edge-case dataset with its response records appended to the raw tables as the latest fetches."""
    tables = {name: awkward.table(name).toArrow().to_pylist() for name in RAW_TABLES}
    for endpoint in ENDPOINTS.values():
        records = extract_records(
            explode_documents(awkward.table("saved_responses"), endpoint)
        )
        resequenced = records.withColumn(
            "fetch_seq", expr("1000000 + fetch_seq * 100 + position")
        )
        tables[endpoint.kind.table] += resequenced.toArrow().to_pylist()
    return write_raw_tables(tmp_path_factory.mktemp("merged"), tables)


def test_second_run_inserts_new_keys_without_updating_existing_rows(awkward, merged):
    totals = (
        ingest_and_run(awkward.spark, awkward.folder)
        .toArrow()
        .to_pandas()
        .set_index(["job_name", "date"])
    )
    for job, query_name, key_col, amount_col in [
        ("order_facts", "order_facts", "order_id", "total_revenue"),
        ("session_facts", "session_facts", "session_id", "order_value"),
        ("fulfilment_facts", "fulfilment_facts", "order_id", "total_cogs"),
        ("payout_facts", "untimed_payout_facts", "payout_id", "net_amount"),
    ]:
        first_rows, second_rows = (
            {
                row[key_col]: row
                for row in run_reference_sql(query_name, folder).to_pylist()
            }
            for folder in (awkward.folder, merged)
        )
        expected = {}
        for key, row in (second_rows | first_rows).items():
            is_returning = row.get("customer_type") == "Returning Customer"
            measures = (
                1,
                key not in first_rows,
                row[amount_col],
                is_returning,
                len(row.get("product_categories", [])),
            )
            running_totals = expected.get(row["business_date"], [0] * 5)
            expected[row["business_date"]] = [
                a + b for a, b in zip(running_totals, measures, strict=True)
            ]
        assert second_rows.keys() - first_rows.keys()
        assert {day: list(row) for day, row in totals.loc[job].iterrows()} == expected


def test_restated_reports_match_merged_kpis_in_all_outputs(awkward, merged):
    before, after = (
        {
            row["date"]: row
            for row in run_reference_sql("daily_kpis", folder).to_pylist()
        }
        for folder in (awkward.folder, merged)
    )
    rows = restate_reports(awkward.spark, awkward.folder).collect()
    assert len(rows) == 19 * len(before)
    assert {"kept", "restated"} <= {row.outcome for row in rows}
    for day, measure, outcome, old_value, value, metric, page, metric_page in rows:
        old, new = before[day], after.get(day)
        assert outcome == (
            "retry_failed" if new is None else "kept" if new == old else "restated"
        )
        assert (old_value, value) == (old[measure], (new or old)[measure])
        is_on_page = measure not in (
            "discounts",
            "refunds",
            "fees",
            "profit_usd",
            "profit_eur",
        )
        assert page == (value if is_on_page else None)
        assert (
            metric
            == metric_page
            == (
                value
                if is_on_page and measure != "exchange_rate" and value > 0
                else None
            )
        )
