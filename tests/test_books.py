"""Tests for the month-end close, warehouse reports and response schema profiling."""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict
from contextlib import suppress
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from tests.builders import order, payout, print_order, make_refund, response, utc
from tests.compare import (
    assert_same_rows,
    collect_sorted_rows,
    run_reference_sql,
    collect_row_strings,
)
from tests.work import measured
from tillbook.cli import main
from tillbook.jobs import closing, ingest, kpis, restatement
from tillbook.jobs.run import Run
from tillbook.plans.books import reports_after_ingest
from tillbook.plans.ingest import response_schema_drift
from tillbook.sources.raw import RawData

JULY = "2025-07-10T12:00:00Z"
JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    type(None): "null",
}


def test_close_is_idempotent_and_later_closes_post_adjustments(make_raw):
    in_july, in_august = (
        {"fetched_at": utc(ts)} for ts in ("2025-07-31 21:59:59", "2025-07-31 22:00")
    )
    orders = [
        order(1, JULY, **in_july),
        order(2, JULY, "5.00", **in_july),
        order(2, total="5.00", **in_august),
    ]
    print_orders = [print_order("a", JULY, lines=[{"cost": "300"}], **in_august)]
    raw = make_raw(store_orders=orders, fulfilment_orders=print_orders)
    run = Run.backfill(raw.spark, raw.folder)
    closing.close_books(run, date(2025, 7, 31))
    late_order = order(3, JULY, "1.00", refunds=[make_refund("0.50")], **in_july)
    run = replace(
        run,
        raw=make_raw(
            store_orders=[*orders, late_order], fulfilment_orders=print_orders
        ),
    )
    for cutoff in (date(2025, 7, 31), None, None):
        closing.close_books(run, cutoff)
    assert collect_row_strings(closing.read_postings(run.warehouse)) == [
        "2025-07-01 2025-07-01 2 15.00 0.00 0.00 False",
        "2025-08-01 2025-07-01 0 -4.00 0.50 3.00 True",
        "2025-08-01 2025-08-01 1 5.00 0.00 0.00 False",
    ]


def test_incremental_close_matches_reference_postings(awkward):
    run = Run.backfill(awkward.spark, awkward.folder)
    expected = run_reference_sql("month_end_close", awkward.folder)
    for cutoff in (*sorted(set(expected["close_month"].to_pylist()))[:2], None):
        closing.close_books(run, cutoff)
    assert_same_rows(closing.read_postings(run.warehouse), expected)


@pytest.fixture(scope="module")
def with_late_records(make_raw):
    node = {"legacyResourceId": "9", "issuedAt": JULY, "net": {"amount": "1"}}
    node["summary"] = {"chargesGross": {"amount": "7"}, "chargesFee": {"amount": "6"}}
    return make_raw(
        store_orders=[order(1, customer_id=7, products=[5])],
        store_products=[{"id": 5, "product_type": "Mug"}],
        store_payouts=[payout("9")],
        saved_responses=[
            response(
                "orders",
                {
                    "orders": [
                        order(1, total="12.00", customer_id=7, products=[5]),
                        order(2),
                    ]
                },
            ),
            response("products", {"product": {"id": 5, "product_type": "Cup"}}),
            response(
                "fulfilment",
                [print_order("a", link="1", lines=[{"cost": "300"}])],
                shop_id=1,
            ),
            response(
                "payouts",
                {
                    "data": {
                        "shopifyPaymentsAccount": {
                            "payouts": {"edges": [{"node": node}]}
                        }
                    }
                },
            ),
        ],
    )


def test_reports_include_ingested_orders_products_costs_and_payouts(with_late_records):
    metrics_df = reports_after_ingest(with_late_records.spark, with_late_records.folder)
    assert collect_row_strings(
        metrics_df.filter(
            "measure IN ('gross_sales', 'profit_usd', 'total_gross', 'revenue', 'cogs')"
        )
    ) == [
        "category_refund_rates Cup revenue None 12.00",
        "category_refund_rates Mug revenue 10.00 None",
        "customer_lifetime_value 7 cogs 0.00 3.00",
        "customer_lifetime_value 7 revenue 10.00 12.00",
        "daily_payout_summary 2025-07-10 EUR total_gross None 7.00",
        "daily_payout_summary 2025-08-06 EUR total_gross 100.00 None",
        "daily_profit 2025-08-06 cogs 0.00 3.00",
        "daily_profit 2025-08-06 gross_sales 10.00 22.00",
        "daily_profit 2025-08-06 profit_usd 10.00 19.00",
        "daily_sales 2025-08-06 gross_sales 10.00 22.00",
    ]


def test_cli_stale_days_query_is_read_only_and_restate_refreshes_them(
    with_late_records, tmp_path
):
    run = Run.backfill(with_late_records.spark, with_late_records.folder)
    kpis.load_daily_kpis(run)
    ingest.ingest_all(run, run.raw.table("saved_responses"))
    path_args = ["--raw", run.raw.folder, "--warehouse", run.warehouse.folder]
    paths_before = set(Path(run.warehouse.folder).rglob("*"))
    assert (
        main(
            ["query", "stale_kpi_days", "--out", f"{tmp_path}/stale", *path_args],
            run.spark,
        )
        == 0
    )
    assert "2025-08-06 gross_sales 10.00 22.00" in collect_row_strings(
        run.spark.read.parquet(f"{tmp_path}/stale")
    )
    assert set(Path(run.warehouse.folder).rglob("*")) == paths_before
    assert main(["restate", "--stale", *path_args], run.spark) == 0
    assert restatement.find_days_to_restate(run) == []


def reference_profile(responses: list[tuple]) -> list[tuple]:
    occurrences = defaultdict(list)
    objects = defaultdict(list)

    def walk(endpoint: str, path: str, value: object, origin: tuple) -> None:
        occurrences[endpoint, path, JSON_TYPES.get(type(value), "number")].append(
            origin
        )
        children = (
            [(f"{path}[]", element) for element in value]
            if isinstance(value, list)
            else []
        )
        if isinstance(value, dict):
            children = [
                (path + "." + re.sub(r"[.\[\\]", r"\\\g<0>", key), member)
                for key, member in value.items()
            ]
            objects[endpoint, path].append((dict(children), origin))
        for child in children:
            walk(endpoint, *child, origin)

    for endpoint, body, *origin in set(responses):
        with suppress(ValueError):
            walk(
                endpoint, "$", json.loads(body or "", parse_constant=int), tuple(origin)
            )
    for (endpoint, _), instances in objects.items():
        for path in {path for members, _ in instances for path in members}:
            occurrences[endpoint, path, "missing"] = [
                origin for members, origin in instances if path not in members
            ]
    n_types = Counter(
        key[:2] for key in occurrences if key[2] not in ("null", "missing")
    )
    return sorted(
        (
            *key,
            len(origins),
            len(set(origins)),
            min(origins)[0],
            max(origins)[0],
            n_types[key[:2]] > 1,
        )
        for key, origins in occurrences.items()
        if origins
    )


@pytest.mark.parametrize("source", ["sample", "odd", "empty"])
def test_schema_profile_matches_recursive_reference(spark, make_raw, data_root, source):
    bodies = [
        None,
        "",
        "null",
        "7",
        '"x"',
        "[]",
        "{}",
        '{"a":1} junk',
        '{"a":1,"a":"2"}',
        "[" * 40 + "]" * 40,
    ]
    bodies += [
        {"a": n, "b.[\\": [{"": None}, {"é": True}, [1.5]], f"only{n}": {}}
        for n in (1, "1", None)
    ]
    bodies += [{"a": 0}]
    edge_cases = [
        response("orders", body, fetched_at=utc(f"2025-08-{n * 7 % 19 + 1:02}"))
        for n, body in enumerate(bodies)
    ]
    datasets = {
        "odd": [
            *edge_cases,
            {**edge_cases[-2], "fetch_seq": len(edge_cases) - 1},
            response("unknown", {"a": [0]}),
        ],
        "empty": [],
    }
    raw = (
        make_raw(saved_responses=datasets[source])
        if source in datasets
        else RawData(spark, str(data_root / "sf0.001"))
    )
    responses = collect_sorted_rows(
        raw.table("saved_responses"), "endpoint", "body", "fetched_at", "fetch_seq"
    )
    assert collect_sorted_rows(
        response_schema_drift(spark, raw.folder)
    ) == reference_profile(responses)


def test_reports_before_and_after_ingest_share_one_validation_pass(make_raw):
    n_copies = 5000
    raw = make_raw(
        store_orders=[order(1, customer_id=7)] * n_copies,
        fulfilment_orders=[print_order("a", link="1")] * n_copies,
        saved_responses=[
            response("orders", {"orders": [order(1, total="25.00", customer_id=7)]})
        ],
    )
    with measured(raw.spark) as metrics:
        report_rows = collect_row_strings(reports_after_ingest(raw.spark, raw.folder))
    assert "customer_lifetime_value 7 revenue 10.00 25.00" in report_rows
    # Both tables are read once for their current records, and once for the quarantine.
    assert 2 * n_copies <= metrics.rows_read < 5 * n_copies
