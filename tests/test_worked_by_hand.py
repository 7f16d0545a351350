"""Test reports on small edge-case datasets against hand-calculated results."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from tests.builders import (
    make_daily_response,
    kpi_page,
    order,
    page,
    payout,
    print_order,
    make_refund,
    shipping,
    title,
    utc,
)
from tests.compare import collect_sorted_rows, collect_row_strings
from tillbook.plans import all_queries


@pytest.fixture
def report(make_raw):
    def run_report(name: str, **tables):
        raw = make_raw(**tables)
        return all_queries()[name](raw.spark, raw.folder)

    return run_report


def noon(day: str) -> str:
    return f"2025-{day}T12:00:00+02:00"


def make_shipping_address(country, province=None, city=None) -> dict:
    return {
        "shipping_address": {"country": country, "province": province, "city": city}
    }


def make_items_with_cost(cents: int, **fields) -> list[dict]:
    return [{"product_id": "p", "cost": str(cents), **fields}]


def test_cohorts_use_business_date_and_include_months_without_orders(report):
    orders = [
        order(1, "2025-01-31T21:59:59Z", customer_id=1),
        order(2, noon("01-05"), "20.00", customer_id=2),
        order(3, noon("01-06"), "30.00", customer_id=3),
        order(4, noon("03-01"), "5.00", customer_id=1),
        order(5, noon("03-02"), "6.00", customer_id=1),
        order(6, "2025-01-31T22:00:00Z", "7.00", customer_id=4),
        order(7, noon("02-10"), "999.00"),
    ]
    assert collect_row_strings(report("cohort_retention", store_orders=orders)) == [
        "2025-01-01 0 3 3 100.0 60.00 60.00",
        "2025-01-01 1 3 0 0.0 0.00 60.00",
        "2025-01-01 2 3 1 33.3 11.00 71.00",
        "2025-02-01 0 1 1 100.0 7.00 7.00",
        "2025-02-01 1 1 0 0.0 0.00 7.00",
    ]


def test_lifetime_value_counts_reprinted_order_once_and_sums_both_costs(report):
    orders = [
        order(2, total="50.00", customer_id=7, landing_site="/?utm_source=second"),
        order(
            1,
            total="40.00",
            customer_id=7,
            landing_site="/?utm_source=first",
            refunds=[make_refund("4.00", "1.00")],
        ),
        order(3, noon("09-01"), customer_id=7),
        order(4, customer_id=0),
    ]
    print_orders = [
        print_order("a", link="1", lines=make_items_with_cost(1000)),
        print_order("b", link="1", lines=make_items_with_cost(250), shop_id=2),
    ]
    assert collect_row_strings(
        report(
            "customer_lifetime_value",
            store_orders=orders,
            fulfilment_orders=print_orders,
        )
    ) == ["7 3 2025-08-06 2025-09-01 first 100.00 5.00 12.50 82.50 2"]


def test_rfm_assigns_equal_scores_to_ties(report):
    purchases = [
        (1, "08-01", "10"),
        (2, "08-01", "20"),
        (3, "08-03", "20"),
        (4, "08-02", "1"),
        (4, "08-04", "99"),
    ]
    orders = [
        order(n, noon(day), total, customer_id)
        for n, (customer_id, day, total) in enumerate(purchases)
    ]
    assert collect_row_strings(
        report("customer_rfm_scores", store_orders=[*orders, order(9, noon("08-05"))])
    ) == [
        "1 4 1 10.00 1 1 1",
        "2 4 1 20.00 1 1 2",
        "3 2 1 20.00 3 1 2",
        "4 1 2 100.00 4 4 4",
    ]


def test_top_products_are_ranked_by_order_count_and_limited_to_ten(report):
    orders = [
        order(1, products=[*range(1, 13), 1, 1, None, 99]),
        order(2, products=[12]),
    ]
    products = [{"id": n, "product_type": "Mug"} for n in range(1, 13)]
    assert collect_row_strings(
        report(
            "top_products_by_type", store_orders=orders, store_products=products
        ).drop("month")
    ) == [
        "Mug 1 12 2 2",
        "Mug 2 1 1 3",
        *(f"Mug {n + 1} {n} 1 1" for n in range(2, 10)),
        "Unknown 1 99 1 1",
    ]


def test_top_landing_pages_include_page_at_frequency_threshold(report):
    sites = ["/a?x=1", "/a#top", "/a", "/a?", "/A", "", None, *["?only=query"] * 1995]
    orders = [order(n, landing_site=site) for n, site in enumerate(sites)]
    assert collect_sorted_rows(
        report("approx_top_landing_pages", store_orders=orders)
    ) == [("", 1995, 2000), ("/a", 4, 2000)]


def test_trends_use_calendar_day_windows_and_reset_month_to_date(report):
    sales = {"07-05": "8", "07-26": "30", "08-01": "10", "08-02": "10"}
    trends_df = report(
        "kpi_trends",
        store_orders=[order(n, noon(day), sales[day]) for n, day in enumerate(sales)],
    )
    assert trends_df.count() == 29
    assert collect_row_strings(
        trends_df.filter(
            "date IN ('2025-07-11', '2025-07-12') OR date >= '2025-08-01'"
        ).drop("country")
    ) == [
        "2025-07-11 0.00 8.00 8.00 8.00 None",
        "2025-07-12 0.00 0.00 8.00 8.00 -100.0",
        "2025-08-01 10.00 40.00 48.00 10.00 None",
        "2025-08-02 10.00 20.00 50.00 20.00 -33.3",
    ]


def test_order_volume_is_anomalous_only_beyond_five_deviations(report):
    counts = [*[6, 8] * 14, 12, 14, 0, 7]
    days = [
        date(2025, 7, 1) + timedelta(days=n)
        for n, count in enumerate(counts)
        for _ in range(count)
    ]
    anomalies_df = report(
        "order_volume_anomalies",
        store_orders=[order(n, f"{day}T12:00:00Z") for n, day in enumerate(days)],
    )
    assert collect_row_strings(anomalies_df.drop("country")) == [
        "2025-07-29 12 7.00 1.00 normal",
        "2025-07-30 14 8.00 1.00 high",
        "2025-07-31 0 8.00 2.00 normal",
        "2025-08-01 7 8.00 2.00 normal",
    ]


def test_geo_rollup_counts_distinct_customers_at_each_level(report):
    orders = [
        order(
            1, total="1.00", customer_id=7, **make_shipping_address("DE", "BY", "Hof")
        ),
        order(
            2, total="1.01", customer_id=7, **make_shipping_address("DE", "BY", "hof")
        ),
        order(3, total="5.00", **make_shipping_address("")),
    ]
    assert collect_row_strings(report("geo_sales_rollup", store_orders=orders)) == [
        "all    3 1 7.01 2.34",
        "city DE BY Hof 1 1 1.00 1.00",
        "city DE BY hof 1 1 1.01 1.01",
        "city Unknown Unknown Unknown 1 0 5.00 5.00",
        "country DE   2 1 2.01 1.01",
        "country Unknown   1 0 5.00 5.00",
        "province DE BY  2 1 2.01 1.01",
        "province Unknown Unknown  1 0 5.00 5.00",
    ]


def test_morning_run_excludes_records_fetched_at_or_after_cutoff(report):
    before_cutoff = utc("2025-08-07 05:59:59")
    at_cutoff = utc("2025-08-07 06:00")
    orders = [
        order(1, total="30.00", fetched_at=before_cutoff),
        order(1, total="5.00", fetched_at=at_cutoff),
        order(2, fetched_at=at_cutoff),
    ]
    assert collect_row_strings(report("late_arrival_impact", store_orders=orders)) == [
        "2025-08-06 1 2 1 30.00 15.00 -15.00"
    ]


def test_missing_kpi_ranges_extend_to_first_and_last_order_dates(report):
    orders = [
        order(n, noon(day))
        for n, day in enumerate(["08-01", "08-02", "08-07", "08-07"])
    ]
    pages = [
        kpi_page("2025-08-02", {}),
        kpi_page("2025-08-05T23:00:00-05:00", {}),
        page({}),
    ]
    assert collect_row_strings(
        report("missing_kpi_days", store_orders=orders, kpi_pages=pages)
    ) == [
        "2025-08-01 2025-08-01 1 1",
        "2025-08-03 2025-08-04 2 0",
        "2025-08-06 2025-08-07 2 2",
    ]


def test_profit_and_loss_excludes_rejected_days_and_rolls_up_totals(report):
    statement_df = report(
        "profit_and_loss_rollup",
        store_orders=[
            order(
                1,
                noon("03-31"),
                "100",
                shipping_lines=shipping("5"),
                refunds=[make_refund("20")],
                total_discounts="2",
            ),
            order(2, noon("04-01"), "200.00"),
            order(3, noon("04-02"), "1000.01"),
        ],
        fulfilment_orders=[
            print_order("a", noon("03-31"), lines=make_items_with_cost(3000))
        ],
        ad_responses=[
            make_daily_response(f"2025-04-0{day}", {"data": [{"spend": 20}]})
            for day in (1, 2)
        ],
        fx_responses=[make_daily_response("2025-03-01", {"rates": {"EUR": 0.8}})],
    )
    assert collect_row_strings(
        statement_df.filter("period IN ('2025-03', '2025-Q2', 'all')")
    ) == [
        "2025-03 1 1 100.00 5.00 -2.00 -20.00 3.20 30.00 0.00 70.00 51.80 70.0",
        "2025-Q2 1 1 200.00 0.00 0.00 0.00 6.10 0.00 25.00 175.00 168.90 87.5",
        "all 2 2 300.00 5.00 -2.00 -20.00 9.30 30.00 25.00 245.00 220.70 81.7",
    ]


def test_acquisition_cost_uses_days_with_ad_spend_and_rounds_daily(report):
    customer_by_day = {"08-02": 1, "08-03": 1, "08-04": 2, "08-05": 3}
    weekly_df = report(
        "weekly_acquisition_cost",
        store_orders=[
            order(n, noon(day), customer_id=customer_by_day[day])
            for n, day in enumerate(customer_by_day)
        ],
        ad_responses=[
            make_daily_response(f"2025-08-0{day}", {"data": [{"spend": 1}]})
            for day in (3, 4, 5)
        ],
        fx_responses=[make_daily_response("2025-08-04", {"rates": {"EUR": 0.3}})],
    )
    assert collect_row_strings(weekly_df) == [
        "2025-07-28 1 0 1.00 10.00 None 10.00",
        "2025-08-04 2 2 6.66 20.00 3.33 3.00",
    ]


def test_provider_scorecard_buckets_lead_times_at_one_and_three_days(report):
    production_times = [
        noon("08-07"),
        "2025-08-07T12:00:01+02:00",
        noon("08-09"),
        noon("08-10"),
        None,
    ]
    lines = make_items_with_cost(200, print_provider_id="39")
    print_orders = [
        print_order(str(ts), lines=lines, total_price="300", sent_to_production_at=ts)
        for ts in production_times
    ]
    assert collect_row_strings(
        report("provider_scorecard", fulfilment_orders=print_orders)
    ) == ["39 2025-08-01 5 1 2 1 1 24.0 96.0 15.00 10.00 33.3"]


def test_order_without_print_order_has_null_contribution(report):
    orders = [
        order(1, total="105.00", total_tax="5.00", refunds=[make_refund("10.00")]),
        order(2),
    ]
    print_orders = [
        print_order(f"p{n}", link=link, lines=make_items_with_cost(2000))
        for n, link in enumerate(["1", "1", "02"])
    ]
    assert collect_row_strings(
        report(
            "order_profitability", store_orders=orders, fulfilment_orders=print_orders
        )
    ) == [
        "1 2025-08-06 2 105.00 10.00 3.35 40.00 46.65",
        "2 2025-08-06 0 10.00 0.00 0.59 None None",
    ]


def test_fulfilment_reconciliation_reports_each_mismatch_type(report):
    print_orders = [
        print_order("a", noon("08-07"), link="1"),
        print_order("b", link="1"),
        print_order("c", link="1"),
        print_order("d", link=" 2"),
        print_order("e", link=""),
    ]
    mismatches_df = report(
        "fulfilment_reconciliation",
        store_orders=[order(1), order(2)],
        fulfilment_orders=print_orders,
    )
    assert collect_row_strings(mismatches_df) == [
        "not_fulfilled 2 2 2025-08-06",
        "repeated a 1 2025-08-07",
        "repeated c 1 2025-08-06",
        "unknown_order d  2 2025-08-06",
        "unlinked e None 2025-08-06",
    ]


def test_payout_reconciliation_groups_only_paid_usd_and_eur_payouts_by_utc_month(
    report,
):
    month_end = "2025-08-31T23:00:00Z"
    monthly_df = report(
        "payout_reconciliation",
        store_orders=[order(1, total="300.00"), order(2, month_end)],
        store_payouts=[
            payout("1", month_end, status="PAID"),
            payout("2", currency="USD", status="PAID"),
            payout("3", currency="GBP", status="PAID"),
            payout("4", status="paid"),
        ],
        fx_responses=[make_daily_response("2025-08-29", {"rates": {"EUR": 0.8}})],
    )
    assert collect_row_strings(monthly_df) == [
        "2025-08-01 300.00 9.00 225.00 11.25 75.00 -2.25 2 1",
        "2025-09-01 10.00 0.59 0.00 0.00 10.00 0.59 0 0",
    ]


def test_status_history_adds_version_when_status_or_amount_changes(report):
    snapshots = [
        ("paid", "10"),
        ("paid", "10.00"),
        ("paid", "N/A"),
        (None, "10"),
        ("", "10"),
        ("paid", "10"),
    ]
    orders = [
        order(1, total=total, financial_status=status, fetched_at=utc(f"2025-08-1{n}"))
        for n, (status, total) in enumerate(snapshots)
    ]
    history_df = report("order_status_history", store_orders=orders)
    assert collect_sorted_rows(
        history_df, "version", "financial_status", "valid_to", "copy_count"
    ) == [
        (1, "paid", utc("2025-08-13"), 2),
        (2, None, utc("2025-08-14"), 1),
        (3, "", utc("2025-08-15"), 1),
        (4, "paid", None, 1),
    ]


def test_drift_uses_latest_page_per_order(report):
    def make_order_page(order_id, status, revenue) -> dict:
        properties = {
            "Order Status": {"select": {"name": status}},
            "Total Revenue": {"number": revenue},
        }
        return page({"Order ID": title(order_id), **properties}, report="orders")

    pages = [
        make_order_page("1", "open", 10),
        make_order_page("1", "paid", 9.995),
        make_order_page("2", "Paid", 10),
        make_order_page("3", "paid", 11),
        make_order_page("4", None, None),
        make_order_page("9", "x", 1),
    ]
    orders = [order(n, financial_status="paid") for n in range(1, 6)]
    assert collect_row_strings(
        report("stored_order_drift", store_orders=orders, fact_pages=pages)
    ) == [
        "2 status Paid paid 10.00 10.00 1",
        "3 revenue paid paid 11.00 10.00 1",
        "4 both None paid None 10.00 1",
        "9 unknown_order x None 1.00 None 1",
    ]


def test_recent_payouts_use_seven_day_lookback_with_no_upper_bound(report):
    settlement_dates = {
        "1": "2025-12-23",
        "9": "2025-12-24T23:00:00-05:00",
        "10": "2025-12-24",
        "3": "2026-02-01",
        "4": "2025-12-32",
    }
    pages = [
        page(
            {
                "Payout ID": title(payout_id),
                "Settlement Date": {"date": {"start": day}},
            },
            report="payouts",
        )
        for payout_id, day in settlement_dates.items()
    ]
    assert collect_row_strings(
        report("recent_payouts", fact_pages=pages), "position", "payout_id"
    ) == ["1 3", "2 10", "3 9"]


def test_shipping_is_subsidised_only_when_cost_exceeds_amount_paid(report):
    lines = make_items_with_cost(0, shipping_cost="200", quantity="2")
    domestic_address = {"country": "US"}
    print_orders = [
        print_order(paid, lines=lines, total_shipping=paid, address_to=domestic_address)
        for paid in ("400", "399", "1")
    ]
    recovery_df = report("shipping_recovery", fulfilment_orders=print_orders)
    assert collect_row_strings(recovery_df) == [
        "2025-08-01 domestic 3 2 8.00 12.00 66.7"
    ]


def test_payout_with_one_cent_difference_is_unbalanced(report):
    payouts = [
        payout(payout_id, net={"amount": net})
        for payout_id, net in [("1", "85.00"), ("2", "85.01")]
    ]
    for record in payouts:
        record["summary"] |= {
            "refunds_fee_gross": {"amount": "-9.00"},
            "refunds_fee": {"amount": "1.00"},
        }
    assert collect_row_strings(report("unbalanced_payouts", store_payouts=payouts)) == [
        "2 2025-08-06 EUR 85.01 85.00 0.01"
    ]


def test_order_amounts_are_allocated_to_products_without_rounding_loss(report):
    equal_cost_lines = [
        {"product_id": product_id, "cost": "10"} for product_id in ("a", "b", None)
    ]
    zero_cost_lines = [
        {"product_id": "a", "cost": "-5", "quantity": "2"},
        {"product_id": "a", "shipping_cost": "7"},
    ]
    margins_df = report(
        "product_margins",
        fulfilment_orders=[
            print_order("1", lines=equal_cost_lines, total_price="100", total_tax="1"),
            print_order("2", lines=zero_cost_lines, total_price="5"),
        ],
        fulfilment_catalogue=[{"product_id": "a", "title": "Mug"}],
    )
    assert collect_row_strings(margins_df.drop("month")) == [
        " None 1 1 0.33 0.00 0.10 0.00 0.10 0.23 0.23 69.7 69.7",
        "a Mug 2 4 0.38 0.00 0.00 0.07 0.07 0.38 0.31 100.0 81.6",
        "b None 1 1 0.34 0.01 0.10 0.00 0.11 0.24 0.23 70.6 67.6",
    ]
