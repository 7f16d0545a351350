"""Test graph, itemset and sketch operators against brute-force Python implementations."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal
from itertools import combinations, pairwise

import numpy as np
import pytest

from tests.builders import make_daily_response, make_df, order
from tests.compare import collect_sorted_rows, run_reference_sql
from tillbook.models.ad_response import fit_ad_spend_response
from tillbook.operators.baskets import find_frequent_itemsets
from tillbook.operators.components import connected_components
from tillbook.operators.customers import active_customers
from tillbook.operators.identity import resolve_buyer_identities
from tillbook.operators.markets import compute_order_value_quantiles
from tillbook.sources.raw import RawData


@pytest.fixture(params=["sample", "awkward"])
def raw(request, spark, data_root, awkward):
    return (
        awkward
        if request.param == "awkward"
        else RawData(spark, str(data_root / "sf0.01"))
    )


def group_by_key(pairs) -> dict[object, list]:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def find_connected_components(edges: list[tuple]) -> set[frozenset]:
    neighbours = group_by_key([*edges, *((b, a) for a, b in edges)])
    unvisited, components = set(neighbours), set()
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            new_nodes = unvisited.intersection(neighbours[node])
            unvisited -= new_nodes
            component += new_nodes
        components.add(frozenset(component))
    return components


@pytest.mark.usefixtures("many_tasks")
def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    edges = [
        *pairwise(range(1500)),
        *((-1, -leaf) for leaf in range(2, 700)),
        *(tuple(rng.sample(range(2000, 2900), 2)) for _ in range(500)),
    ]
    labels = collect_sorted_rows(
        connected_components(
            make_df(spark, "node bigint, other bigint", [*edges, (5, 5)])
        ),
        "component",
        "node",
    )
    assert len(labels) == len({node for edge in edges for node in edge})
    assert {
        frozenset(nodes) for nodes in group_by_key(labels).values()
    } == find_connected_components(edges)


def test_buyer_identity_resolution_matches_brute_force(raw):
    orders = run_reference_sql("current_orders", raw.folder).to_pylist()
    edges = []
    for row in orders:
        emails = [
            (row["customer"] or {}).get("email"),
            row["contact_email"],
            row["email"],
        ]
        identifiers = [
            email.strip().lower() for email in emails if email and "@" in email
        ]
        if row["customer_id"]:
            identifiers.append(f"customer {row['customer_id']}")
        edges += [(row["id"], other) for other in [row["id"], *identifiers]]
    created_at = {row["id"]: row["instant"] for row in orders}
    clusters = [
        component & created_at.keys() for component in find_connected_components(edges)
    ]
    summaries = [(ids, min(ids), min(map(created_at.get, ids))) for ids in clusters]
    expected = [
        (n, min_id, len(ids), created_at[n] > first_at)
        for ids, min_id, first_at in summaries
        for n in ids
    ]
    assert collect_sorted_rows(resolve_buyer_identities(raw.orders())) == sorted(
        expected
    )


def test_frequent_itemsets_are_capped_at_four_items_for_large_repeated_baskets(
    make_raw,
):
    rng = random.Random(4)
    baskets = [list(range(100, 126))] * 3 + [
        rng.choices([*range(9), None], k=rng.randrange(7)) for _ in range(60)
    ]
    raw = make_raw(
        store_orders=[
            order(order_id, products=basket) for order_id, basket in enumerate(baskets)
        ]
    )
    counts = Counter(
        s
        for basket in baskets
        for size in (2, 3, 4)
        for s in combinations(sorted(set(basket) - {None}), size)
    )
    expected = sorted(
        (",".join(map(str, itemset)), count)
        for itemset, count in counts.items()
        if count >= 3
    )
    assert (
        collect_sorted_rows(
            find_frequent_itemsets(raw.orders()), "product_set", "order_count"
        )
        == expected
    )


def test_active_customer_estimates_are_close_to_exact_counts(raw):
    by_day = group_by_key(
        collect_sorted_rows(
            run_reference_sql("current_orders", raw.folder),
            "business_date",
            "customer_id",
        )
    )
    result = collect_sorted_rows(active_customers(raw.orders()))
    assert len(result) == 3 * ((max(by_day) - min(by_day)).days + 1)
    for day, window_days, order_count, estimate in result:
        customers = [
            customer
            for lag in range(window_days)
            for customer in by_day[day - timedelta(lag)]
            if customer
        ]
        assert order_count == len(customers)
        assert estimate == pytest.approx(len(set(customers)), rel=0.03)


def test_order_value_quantiles_are_within_rank_error(raw):
    orders = collect_sorted_rows(
        run_reference_sql("current_orders", raw.folder), "month", "country", "total"
    )
    groups = group_by_key(((month, country), total) for month, country, total in orders)
    result = collect_sorted_rows(compute_order_value_quantiles(raw.orders()))
    assert len(result) == len(groups)
    for month, country, count, *estimates in result:
        totals = groups[month, country]
        assert count == len(totals)
        for percentile, estimate in zip((50, 90, 99), estimates, strict=True):
            assert estimate in totals
            assert (
                100 * sum(total <= estimate for total in totals)
                >= (percentile - 1) * count
            )
            assert (
                100 * sum(total < estimate for total in totals)
                <= (percentile + 1) * count
            )


def test_ad_response_matches_least_squares_fit(raw):
    spend = dict(
        collect_sorted_rows(
            run_reference_sql("daily_ad_metrics", raw.folder), "date", "ad_spend"
        )
    )
    validation_results = collect_sorted_rows(
        run_reference_sql("validate_daily_sales", raw.folder), "date", "reason"
    )
    days = [
        day
        for day, reason in validation_results
        if reason == "ok" and spend.get(day, 0) > 0
    ]
    order_counts = Counter(
        collect_sorted_rows(
            run_reference_sql("attributed_orders", raw.folder),
            "traffic_source",
            "business_date",
        )
    )
    design_matrix = np.array(
        [
            [spend[day], (day - days[0]).days, *(day.weekday() == w for w in range(7))]
            for day in days
        ],
        float,
    )
    result = collect_sorted_rows(fit_ad_spend_response(raw.orders(), raw.ad_days()))
    assert {row[0] for row in result} == {
        source for source, day in order_counts if day in days
    }
    for source, *metrics in result:
        counts = np.array([order_counts[source, day] for day in days])
        coefs = np.linalg.lstsq(design_matrix, counts)[0]
        r_squared = 1 - np.mean((counts - design_matrix @ coefs) ** 2) / counts.var()
        assert metrics == pytest.approx(
            [len(days), counts.sum(), coefs[0], coefs[1], r_squared],
            rel=1e-7,
            abs=1e-10,
        )


@pytest.mark.parametrize("daily_rise", [Decimal(0), Decimal("0.1")])
def test_ad_response_is_null_when_spend_is_collinear_with_other_features(
    make_raw, daily_rise
):
    days = range(1, 29)
    raw = make_raw(
        store_orders=[
            order(100 * day + n, f"2025-08-{day:02}T12:00:00Z")
            for day in days
            for n in range(1 + day % 3)
        ],
        ad_responses=[
            make_daily_response(
                f"2025-08-{day:02}", {"data": [{"spend": str(7 + day * daily_rise)}]}
            )
            for day in days
        ],
    )
    assert collect_sorted_rows(fit_ad_spend_response(raw.orders(), raw.ad_days())) == [
        ("direct", 28, 56, None, None, None)
    ]
