"""Tests for record validation and response and page parsing, using synthetic and deliberately malformed data."""

from __future__ import annotations

import json
from datetime import date

from tests.builders import (
    make_daily_response,
    kpi_page,
    order,
    page,
    payout,
    print_order,
    make_refund,
    response,
    title,
    utc,
)
from tests.compare import assert_same_rows, collect_sorted_rows, collect_row_strings
from tillbook.days import DayRange
from tillbook.sources import ads, pages, responses
from tillbook.sources.records import ORDERS, PAYOUTS, PRINT_ORDERS


def test_rejected_record_has_first_matching_reason_and_original_content(make_raw):
    raw = make_raw(
        store_orders=[
            order(None, "never", None),
            order(2, "never", None),
            order(3, total=None, total_tax="N/A"),
            order(4, refunds=[None, {}, make_refund("1.00", "")]),
            order(
                5,
                total_tax=None,
                fulfillments=[{"status": "success", "created_at": "never"}],
            ),
        ],
        fulfilment_orders=[print_order(""), print_order("a", lines=[{"cost": "1.5"}])],
        store_payouts=[payout("1", fee=None), payout("2", gross="1e3")],
    )
    rejects = {
        source: source.rejects(raw.copies(source))
        for source in (ORDERS, PRINT_ORDERS, PAYOUTS)
    }
    assert {
        source.table: collect_row_strings(df, "record_id", "reason")
        for source, df in rejects.items()
    } == {
        "store_orders": [
            "None missing_id",
            "2 bad_time",
            "3 missing_amount",
            "4 bad_number",
        ],
        "fulfilment_orders": ["None missing_id", "a bad_number"],
        "store_payouts": ["1 missing_amount", "2 bad_number"],
    }
    assert (
        json.loads(rejects[ORDERS].filter("record_id = '3'").first().content)[
            "total_tax"
        ]
        == "N/A"
    )


def test_deduplication_runs_before_date_filter(make_raw):
    raw = make_raw(
        store_orders=[
            order(1),
            order(1, "2025-09-01T12:00:00Z"),
            order(2, "2025-01-01T12:00:00Z"),
            order(2, "2025-08-05T11:00:00-11:00"),
            order(2, "2025-09-01T12:00:00Z", total="broken"),
        ]
    )
    assert collect_sorted_rows(
        raw.orders(DayRange.parse("2025-08-06")), "order_id", "fetch_seq"
    ) == [(2, 4)]


def test_business_date_uses_configured_time_zone(make_raw):
    raw_orders_df = make_raw(store_orders=[order(1, "2025-01-05T22:30:00Z")]).copies(
        ORDERS
    )
    assert collect_sorted_rows(
        ORDERS.in_zone("Europe/Berlin").current(raw_orders_df), "business_date"
    ) == [(date(2025, 1, 5),)]


def test_fetch_health_distinguishes_failed_from_empty_responses(make_raw):
    payouts_body = {
        "data": {"shopifyPaymentsAccount": {"payouts": {"edges": [{"node": {}}]}}}
    }
    raw = make_raw(
        saved_responses=[
            response("orders", {"orders": []}),
            response("orders", '{"orders": [{"id": 1}'),
            response("orders", {"orders": "[]"}),
            response("fulfilment", ' [{"id": "a"}, 5]'),
            response("fulfilment", {"id": "a", "status": "error"}),
            response("payouts", {**payouts_body, "errors": []}),
            response("payouts", {**payouts_body, "errors": [{"message": "throttled"}]}),
            response("products", None),
        ]
    )
    assert collect_row_strings(
        responses.summarize_fetch_health(raw.table("saved_responses")),
        "endpoint",
        "outcome",
        "document_count",
    ) == [
        "fulfilment failed 0",
        "fulfilment ok 2",
        "orders empty 0",
        "orders failed 0",
        "orders unreadable 0",
        "payouts failed 0",
        "payouts ok 1",
        "products unreadable 0",
    ]


def test_malformed_document_does_not_invalidate_rest_of_response(make_raw):
    documents = [
        order("7", total=12345678.9),
        "text",
        order(8, shipping_address="none"),
    ]
    raw = make_raw(saved_responses=[response("orders", {"orders": documents})])
    exploded_df = responses.explode_documents(
        raw.table("saved_responses"), responses.ORDER_ENDPOINT
    )
    assert collect_row_strings(
        ORDERS.usable(responses.extract_records(exploded_df)), "order_id", "total_price"
    ) == ["7 12345678.90", "8 10.00"]
    assert collect_sorted_rows(
        responses.extract_rejects(exploded_df, responses.ORDER_ENDPOINT),
        "position",
        "reason",
    ) == [(1, "missing_id")]


def test_response_files_round_trip(awkward, tmp_path):
    responses_df = awkward.table("saved_responses")
    responses.write_response_files(responses_df, str(tmp_path))
    assert_same_rows(
        responses.read_response_files(awkward.spark, str(tmp_path)), responses_df
    )


def test_ad_metrics_use_latest_valid_response_and_first_purchase_action(make_raw):
    actions = [
        {"action_type": action_type, "value": value}
        for action_type, value in [("click", "x"), ("purchase", 100), ("purchase", 9)]
    ]
    raw = make_raw(
        ad_responses=[
            make_daily_response("2025-08-06", {"data": [{"spend": "1"}]}),
            make_daily_response(
                "2025-08-06",
                {
                    "data": [
                        {"spend": 40, "ctr": "1.005", "actions": actions},
                        {"spend": "x"},
                    ]
                },
            ),
            make_daily_response("2025-08-06", {"data": [{"cpc": "N/A"}]}),
            make_daily_response("2025-08-06", {"data": [{"clicks": 1.5}]}),
            make_daily_response("2025-08-07", {"data": []}),
            make_daily_response("2025-08-07", '{"data": ['),
        ]
    )
    assert collect_row_strings(raw.ad_days()) == [
        "2025-08-06 40.00 0 0 1.01 0.00 100.00 2.50"
    ]
    assert collect_row_strings(
        ads.get_rejected_ad_responses(raw.table("ad_responses")), "fetch_seq", "reason"
    ) == [
        "3 bad_number",
        "4 fractional_count",
        "5 no_results",
        "6 unreadable",
    ]


def test_stored_kpis_use_most_recently_created_page(make_raw):
    raw = make_raw(
        kpi_pages=[
            kpi_page(
                "2025-08-06T23:30:00-05:00",
                {"Shopify Orders": 2.5},
                created_time=utc("2025-08-09"),
            ),
            kpi_page("2025-08-06", {"Shopify Orders": 1, "Shopify Sales": 5}),
            page("not an object"),
        ]
    )
    assert collect_row_strings(
        raw.stored_kpis(), "date", "order_count", "gross_sales"
    ) == ["2025-08-06 3 0.00"]


def test_stored_kpi_dates_require_exact_title_match(make_raw):
    malformed_dates = [
        "August 6, 2025",
        "august 07, 2025",
        "August 08, 2025 ",
        "February 30, 2025",
        "0000",
    ]
    kpi_pages = [
        page({"ID": title(f"KPIs for {day}")})
        for day in ["December 31, 2024", *malformed_dates]
    ]
    assert collect_row_strings(make_raw(kpi_pages=kpi_pages).stored_kpi_dates()) == [
        "2024-12-31"
    ]


def test_payout_pages_use_defaults_for_missing_properties(make_raw):
    raw = make_raw(
        fact_pages=[
            page({}, report="payouts"),
            page({"Payout ID": title("9")}, report="orders"),
        ]
    )
    decoded_df = pages.decode_payout_pages(raw.table("fact_pages"))
    assert collect_sorted_rows(decoded_df) == [
        ("page-0001", "", "", 0, 0, "EUR", "Unknown", "Unknown")
    ]
    assert raw.stored_keys("payouts").isEmpty()
