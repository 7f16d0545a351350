"""Tests for order facts and attribution, with hand-calculated expected values."""

from __future__ import annotations

import pytest

from tests.builders import order
from tests.compare import collect_sorted_rows, collect_row_strings
from tillbook.operators import changes, marketing, orders
from tillbook.operators.attribution import Channel, ReferrerRule, with_channel
from tillbook.operators.products import order_categories
from tillbook.operators.sessions import session_id


@pytest.fixture
def check(make_raw):
    """Return a helper that checks a transformation against (order fields, expected values) cases."""

    def assert_transform(transform, cases: list[tuple[dict, tuple]]) -> None:
        raw = make_raw(
            store_orders=[
                order(order_id, **fields) for order_id, (fields, _) in enumerate(cases)
            ]
        )
        assert [row[1:] for row in collect_sorted_rows(transform(raw.orders()))] == [
            expected for _, expected in cases
        ]

    return assert_transform


def test_medium_value_band_includes_both_boundaries(check):
    bands = {"29.99": "Low", "30": "Medium", "80": "Medium", "80.01": "High"}
    check(
        lambda df: df.select("order_id", orders.value_band()),
        [({"total": total}, (band,)) for total, band in bands.items()],
    )


def test_processing_days_counts_whole_days_to_first_listed_successful_fulfilment(check):
    def make_fulfilments(*timestamps: str, status: str = "success") -> dict:
        return {
            "fulfillments": [
                {"status": status, "created_at": timestamp} for timestamp in timestamps
            ]
        }

    cases = [
        (make_fulfilments("2025-08-07T11:00:00+02:00"), (0,)),
        (make_fulfilments("", "2025-08-07T10:00:00Z", "2025-08-06T10:00:00Z"), (1,)),
        (make_fulfilments("2025-08-06T11:00:00+02:00"), (-1,)),
        (make_fulfilments("later", "2025-08-09T10:00:00Z"), (0,)),
        (make_fulfilments("2025-08-09T10:00:00Z", status="error"), (0,)),
    ]
    check(lambda df: df.select("order_id", orders.processing_days()), cases)


def test_buyer_uses_first_non_empty_source(check):
    address = {"name": " On Parcel ", "last_name": "Last"}
    cases = [
        (
            {
                "customer": {"first_name": "Ada", "email": ""},
                "contact_email": " ",
                "email": "a@mail.example",
            },
            (" ", "Ada"),
        ),
        ({"shipping_address": address}, ("", " On Parcel ")),
        ({"shipping_address": {**address, "name": ""}}, ("", "Last")),
        (
            {
                "customer": {"first_name": "\t"},
                "shipping_address": address,
                "order_number": 7,
            },
            ("", "Guest Customer #7"),
        ),
        ({}, ("", "Guest Customer #Unknown")),
    ]
    check(lambda df: df.select("order_id", *orders.buyer()), cases)


def test_attribution_precedence_of_tracking_params_referrer_and_sales_channel(check):
    cases = [
        (
            {"referring_site": "https://www.google.com/search?q=x"},
            ("organic", "organic", "google"),
        ),
        (
            {"referring_site": "https://www.google.com/"},
            ("paid_search", "cpc", "google"),
        ),
        (
            {"referring_site": "https://surfboards.example/"},
            ("social", "social", "facebook"),
        ),
        (
            {"referring_site": "https://Blog.example"},
            ("referral", "referral", "https://blog.example"),
        ),
        (
            {
                "referring_site": "https://youtube.example",
                "landing_site": "?utm_source=X",
            },
            ("X", "unknown", "X"),
        ),
        ({"landing_site": "/?fbclid=1"}, ("facebook", "social", "facebook")),
        (
            {"landing_site": "/?fbclid=", "source_name": "web_pos"},
            ("web", "direct", "direct"),
        ),
        (
            {"landing_site": "?utm_source=x", "source_name": "POS"},
            ("pos", "offline", "point_of_sale"),
        ),
    ]
    check(lambda df: with_channel(df).select("order_id", *Channel._fields), cases)


def test_referrer_rules_can_be_overridden(check):
    rules = [ReferrerRule(("surf",), Channel("partner", "affiliate", "surf"))]
    cases = [({"referring_site": "https://surfboards.example/"}, ("partner",))]
    check(
        lambda df: with_channel(df, rules).select("order_id", "traffic_source"), cases
    )


def test_session_ids_are_stable(make_raw):
    orders_df = make_raw(
        store_orders=[order(1001, customer_id=7), order(1003)]
    ).orders()
    assert collect_row_strings(orders_df.select("order_id", session_id())) == [
        "1001 session_8a3b36d16e98",
        "1003 session_9f0ffe52319d",
    ]


def test_categories_use_latest_product_records(make_raw):
    raw = make_raw(
        store_orders=[order(1, products=[5, 5, 6, None]), order(2)],
        store_products=[
            {"id": 5, "tags": "old"},
            {"id": 5, "product_type": "Mug ", "tags": "b,a, \tMug, , Z"},
        ],
    )
    categorised = order_categories(raw.orders(), raw.products())
    assert collect_sorted_rows(
        categorised, "order_id", "product_categories", "unmatched_lines"
    ) == [
        (1, ("Mug", "Mug ", "Z", "b,a"), 2),
        (2, (), 0),
    ]


def test_suspected_duplicates_link_consecutive_orders_within_ten_minutes(make_raw):
    times = ["11:55:00", "11:55:00", "12:05:00", "12:15:00.001"]
    rows = [
        order(order_id, f"2025-08-06T{time}Z", customer_id=7)
        for order_id, time in enumerate(times)
    ]
    raw = make_raw(store_orders=[*rows, order(9, "2025-08-06T12:00:00Z", "11.00", 7)])
    duplicates = changes.find_suspected_duplicates(raw.orders())
    assert collect_sorted_rows(
        duplicates, "order_id", "previous_order_id", "gap_seconds"
    ) == [(1, 0, 0), (2, 1, 600)]


def test_attribution_lookback_window_is_exactly_720_hours(make_raw):
    visits = {
        "a": "2025-08-01T12:30:00Z",
        "b": "2025-08-31T12:30:00Z",
        "c": "2025-08-31T12:30:00.000001Z",
    }
    rows = [
        order(ord(source), time, "60", 7, landing_site=f"?utm_source={source}")
        for source, time in visits.items()
    ]
    attribution = marketing.multi_touch_attribution(
        make_raw(store_orders=rows).orders()
    )
    assert collect_sorted_rows(attribution) == [
        ("a", 120, 60, 90),
        ("b", 60, 60, 60),
        ("c", 0, 60, 30),
    ]
