"""Test print order operators against hand-calculated results."""

from __future__ import annotations

from tests.builders import print_order
from tests.compare import collect_sorted_rows, collect_row_strings
from tillbook.operators import fulfilment, production
from tillbook.operators.fulfilment import Shop


def test_costs_and_margins(make_raw):
    lines = [
        {"quantity": "2", "cost": "1000", "shipping_cost": "300"},
        {"cost": "500", "shipping_cost": "100"},
    ]
    row = print_order(
        "a", lines=lines, total_price="5000", total_shipping="500", total_tax="200"
    )
    orders_df = make_raw(fulfilment_orders=[row]).print_orders()
    assert collect_row_strings(orders_df.select(fulfilment.financial_columns())) == [
        "50.00 5.00 2.00 25.00 7.00 34.00 25.00 16.00 12.50 50.0 32.0 2"
    ]
    assert collect_row_strings(production.compute_daily_cogs(orders_df)) == [
        "created 2025-08-06 1 34.00 25.00 27.00 34.00 34.00"
    ]


def test_rating_uses_unrounded_lead_time(make_raw):
    cases = {
        "": "None unknown pending",
        "2025-08-06T09:57:00Z": "-0.1 fast complete",
        "2025-08-06T10:00:00Z": "0.0 fast complete",
        "2025-08-07T10:00:00Z": "24.0 fast complete",
        "2025-08-07T10:02:00Z": "24.0 average complete",
        "2025-08-09T10:00:00Z": "72.0 average complete",
        "2025-08-09T11:00:00Z": "73.0 slow complete",
        "soon": "None unknown complete",
    }
    raw = make_raw(
        fulfilment_orders=[
            print_order(str(n), sent_to_production_at=ts) for n, ts in enumerate(cases)
        ]
    )
    lead_times_df = raw.print_orders().select("order_id", *fulfilment.lead_time())
    assert collect_row_strings(lead_times_df) == [
        f"{n} {expected}" for n, expected in enumerate(cases.values())
    ]


def test_category_keywords_match_substrings_and_unknown_products_get_placeholder_title(
    make_raw,
):
    titles = {"a": "Cozy Sweatshirt", "b": "Steel Mug", "c": "Tote", "0123456789": ""}
    raw = make_raw(
        fulfilment_orders=[
            print_order(key, lines=[{"product_id": ""}, {"product_id": key}])
            for key in titles
        ],
        fulfilment_catalogue=[
            {"product_id": key, "title": title} for key, title in titles.items()
        ],
    )
    enriched_df = fulfilment.catalogue_details(
        raw.print_orders(), raw.table("fulfilment_catalogue")
    )
    assert collect_sorted_rows(enriched_df, "product_titles", "primary_category") == [
        (("Cozy Sweatshirt",), "shirt"),
        (("Product 01234567",), "other"),
        (("Steel Mug",), "shirt"),
        (("Tote",), "bag"),
    ]


def test_provider_names_and_shipping_zones(make_raw):
    def make_order(provider_id: str, country: str) -> dict:
        lines = [
            {"print_provider_id": "1"},
            {"product_id": "x", "print_provider_id": provider_id},
        ]
        return print_order(
            f"to {country}", lines=lines, address_to={"country": country}
        )

    orders_df = make_raw(
        fulfilment_orders=[
            make_order("39", "US"),
            make_order("7", "us"),
            make_order(None, ""),
        ]
    ).print_orders()
    assert collect_sorted_rows(
        orders_df.select(fulfilment.provider_name(), fulfilment.shipping_zone())
    ) == [
        ("Printful", "domestic"),
        ("Provider ", "unknown"),
        ("Provider 7", "international"),
    ]


def test_configured_shop_takes_precedence_over_first_listed(awkward):
    assert [awkward.shop(), awkward.shop(1), awkward.shop(9)] == [
        Shop(2, "Unknown Shop"),
        Shop(1, "Outlet"),
        Shop(9, "Unknown Shop"),
    ]


def test_backlog_ends_on_last_order_date_even_if_canceled(make_raw):
    raw = make_raw(
        fulfilment_orders=[
            print_order(
                "a",
                "2025-08-01T12:00:00Z",
                sent_to_production_at="2025-08-04T22:00:00Z",
            ),
            print_order("b", "2025-08-03T12:00:00Z"),
            print_order("c", "2025-08-06T12:00:00Z", status="canceled"),
        ]
    )
    assert collect_row_strings(
        production.compute_production_backlog(raw.print_orders()).drop("print_provider")
    ) == [
        "2025-08-01 1 0 0",
        "2025-08-02 1 0 1",
        "2025-08-03 2 0 2",
        "2025-08-04 2 1 3",
        "2025-08-05 1 0 2",
        "2025-08-06 1 1 3",
    ]
