"""Tests for daily sales, sales validation and profit, using hand-calculated expected values."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from tests.builders import (
    make_daily_response,
    make_df,
    kpi_page,
    order,
    print_order,
    make_refund,
    shipping,
)
from tests.compare import collect_sorted_rows, collect_row_strings
from tillbook.days import DayRange
from tillbook.functions.money import FeeSchedule
from tillbook.operators import kpis, sales
from tillbook.operators.customers import with_customer_type
from tillbook.plans.kpis import daily_profit

WEDNESDAY = DayRange.parse("2025-08-06")


@pytest.fixture(scope="module")
def orders(make_raw):
    extra_fields = {
        "total_discounts": "5.00",
        "shipping_lines": shipping("4.00", "6.00"),
        "refunds": [make_refund("10.00", "2.50")],
    }
    return make_raw(
        store_orders=[
            order(1000, "2025-08-01T12:00:00+02:00", "10.00", 7),
            order(
                1001,
                "2025-08-05T22:30:00Z",
                "30.00",
                7,
                subtotal_price="25.00",
                shipping_lines=shipping("5.00"),
            ),
            order(
                1002,
                "2025-08-06T09:00:00+02:00",
                "80.00",
                8,
                subtotal_price="70.00",
                **extra_fields,
            ),
            order(
                1003,
                "2025-08-06T12:00:00+02:00",
                "90.00",
                0,
                subtotal_price="85.00",
                shipping_lines=shipping("5"),
            ),
            order(1004, "2025-08-06T23:59:59+02:00", "20.00", 8),
            order(1005, "2025-08-07T00:00:00+02:00", "40.00", 9),
        ]
    ).orders()


def test_aggregates_daily_sales_and_customers(orders):
    daily_df = sales.aggregate_daily_sales_and_customers(orders, WEDNESDAY)
    assert collect_row_strings(daily_df) == [
        "2025-08-06 4 200.00 50.00 20.00 -5.00 -12.50 7.58 1 1 1"
    ]


def test_order_summary_uses_total_price(orders):
    assert collect_row_strings(
        sales.daily_order_summary(orders).filter(WEDNESDAY.covers("date"))
    ) == ["2025-08-06 4 220.00 55.00"]


def test_daily_sales_applies_custom_fee_schedule(orders):
    daily_df = sales.daily_sales(
        orders, WEDNESDAY, FeeSchedule(Decimal("0.01"), Decimal("1"))
    )
    assert collect_row_strings(daily_df, "fees") == ["6.20"]


def test_second_order_on_first_day_is_classified_as_returning(orders):
    classified_df = with_customer_type(orders).filter(WEDNESDAY.covers("business_date"))
    assert collect_row_strings(classified_df, "order_id", "customer_type") == [
        "1001 Returning Customer",
        "1002 New Customer",
        "1003 Guest",
        "1004 Returning Customer",
    ]


def test_validation_assigns_status_and_reason_per_day(make_raw):
    totals = {4: "1000.00", 5: "1000.01", 6: "0", 7: "-1"}
    raw = make_raw(
        store_orders=[
            order(day, f"2025-08-0{day}T12:00:00Z", total)
            for day, total in totals.items()
        ]
    )
    daily_df = sales.daily_sales(
        raw.orders(), DayRange.parse("2025-08-04", "2025-08-09")
    )
    assert collect_row_strings(
        sales.with_validation_status(daily_df), "date", "is_valid", "reason"
    ) == [
        "2025-08-04 True ok",
        "2025-08-05 False suspicious_aov",
        "2025-08-06 False suspicious_aov",
        "2025-08-07 False negative_sales",
        "2025-08-08 False weekday_zero",
        "2025-08-09 True weekend_zero",
    ]


def test_validation_distinguishes_missing_data_from_zero_weekend_sales(spark, orders):
    weekend_df = sales.daily_sales(orders, DayRange.parse("2025-08-09", "2025-08-10"))
    validated_df = sales.with_validation_status(
        weekend_df, failed_days=make_df(spark, "date date", [(date(2025, 8, 10),)] * 2)
    )
    assert collect_row_strings(validated_df, "date", "reason") == [
        "2025-08-09 weekend_zero",
        "2025-08-10 missing_data",
    ]


def test_profit_uses_as_of_exchange_rate(make_raw):
    days = [f"2025-08-0{day}" for day in (4, 5, 6, 7, 8)]
    raw = make_raw(
        store_orders=[
            order(order_id, f"{day}T12:00:00Z", "200.00")
            for order_id, day in enumerate(days)
        ],
        fulfilment_orders=[
            print_order(day, f"{day}T23:00:00Z", lines=[{"cost": "3400"}])
            for day in days
        ],
        ad_responses=[
            make_daily_response(day, {"data": [{"spend": "40.00"}]}) for day in days
        ],
        fx_responses=[
            make_daily_response(days[1], {"rates": {"EUR": 0.8}}),
            make_daily_response(days[3], {"rates": {}}),
        ],
    )
    days = daily_profit(raw.spark, raw.folder)
    assert collect_row_strings(
        days, "date", "exchange_rate", "fx_fallback", "profit_usd", "profit_eur"
    ) == [
        "2025-08-04 1.000000 True 126.00 126.00",
        "2025-08-05 0.800000 False 116.00 92.80",
        "2025-08-06 0.800000 False 116.00 92.80",
        "2025-08-07 0.000000 False 126.00 126.00",
        "2025-08-08 0.000000 False 126.00 126.00",
    ]


def test_platform_metrics_include_only_positive_measures(make_raw):
    measures = {
        "Shopify Sales": 1500,
        "Meta Ad Spend": 300,
        "Printify COGS": 450,
        "Meta Clicks": 0,
        "Meta CPC": -1,
    }
    kpis_df = make_raw(kpi_pages=[kpi_page("2025-08-06", measures)]).stored_kpis()
    assert collect_sorted_rows(
        kpis.platform_metrics(kpis_df), "amount", "metric_type", "category"
    ) == [
        (300, "Ad Spend", "Expense"),
        (450, "COGS", "Expense"),
        (1500, "Revenue", "Income"),
    ]
