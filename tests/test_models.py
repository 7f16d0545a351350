"""Tests that models beat their baselines on held-out data and are free of data leakage."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import islice, pairwise

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import array, col, explode, expr, lit, sqrt

from tests.builders import order
from tests.compare import assert_same_rows, collect_sorted_rows
from tillbook.models.fitting import (
    features,
    fit_log_linear_regression,
    fit_logistic_regression,
    hash_feature,
)
from tillbook.models.forecast import forecast_orders
from tillbook.models.lead_times import predict_lead_times
from tillbook.models.recommendations import recommend_products
from tillbook.models.refunds import refund_risk
from tillbook.models.repeat_purchase import predict_repeat_purchases
from tillbook.models.segments import segment_customers
from tillbook.operators.customers import compute_rfm_metrics
from tillbook.operators.orders import country
from tillbook.plans import predictions
from tillbook.plans.predictions import CUTOFF_DATE
from tillbook.session import run_concurrently, materialize
from tillbook.sources.raw import RawData


@pytest.fixture(scope="module")
def store(spark, data_root):
    return RawData(spark, str(data_root / "sf0.1"))


@pytest.fixture(scope="module")
def orders(store):
    return materialize(store.orders())


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def assert_ranks_well(
    scored, label_col: str, probability_col: str, min_auc: float
) -> None:
    pdf = to_pandas(scored.rows)
    positives = pdf[label_col].sum()
    auc = (pdf[probability_col].rank()[pdf[label_col]].mean() - (positives + 1) / 2) / (
        len(pdf) - positives
    )
    assert pdf[probability_col].between(0, 1).all()
    assert auc >= min_auc
    assert 0.5 <= pdf[probability_col].mean() / pdf[label_col].mean() <= 2
    metrics = dict(collect_sorted_rows(scored.quality, "metric", "value"))
    assert metrics == pytest.approx(
        {"area_under_roc": auc, "mean_probability": pdf[probability_col].mean()},
        abs=1e-9,
    )


def test_refund_risk_ranks_refunds_higher_without_target_leakage(store, orders):
    scored = refund_risk(orders, store.products(), CUTOFF_DATE)
    assert_ranks_well(scored, "has_refund", "refund_probability", 0.65)
    masked_df = orders.withColumn(
        "has_refund", col("has_refund") & (col("business_date") < CUTOFF_DATE)
    )
    checkout_df = masked_df.drop(
        "refunds",
        "refund_total",
        "fulfillments",
        "financial_status",
        "fulfillment_status",
        "tags",
    )
    assert_same_rows(
        refund_risk(checkout_df, store.products(), CUTOFF_DATE).rows.drop("has_refund"),
        scored.rows.drop("has_refund"),
    )


def test_repeat_purchase_predictions_use_only_pre_cutoff_data(orders):
    scored = predict_repeat_purchases(orders, CUTOFF_DATE)
    assert_ranks_well(scored, "ordered_again", "return_probability", 0.8)
    scored_pre_cutoff = predict_repeat_purchases(
        orders.where(col("business_date") < CUTOFF_DATE), CUTOFF_DATE
    )
    assert_same_rows(
        scored_pre_cutoff.rows.drop("ordered_again"), scored.rows.drop("ordered_again")
    )


def test_lead_time_model_beats_median_baseline(store):
    scored = predict_lead_times(
        store.print_orders(), store.table("fulfilment_catalogue"), CUTOFF_DATE
    )
    pdf = to_pandas(scored.rows)
    mae = (pdf.predicted_hours - pdf.actual_hours).abs().mean()
    assert pdf.predicted_hours.between(0, 1000).all()
    assert mae <= 0.8 * (pdf.actual_hours - pdf.actual_hours.median()).abs().mean()
    assert scored.quality.first().value == pytest.approx(mae)


def test_forecast_beats_mean_baseline_without_test_set_leakage(store, orders):
    scored = forecast_orders(orders, store.ad_days())
    pdf = to_pandas(scored.rows)
    train_df = orders.where(col("business_date") < pdf.date.min())
    train_pdf = to_pandas(train_df.select(country(), "business_date"))
    means = (
        train_pdf.country.value_counts()
        / (pdf.date.min() - train_pdf.business_date.min()).days
    )
    errors = [
        (predicted - pdf.actual_orders).abs().mean()
        for predicted in (pdf.forecast_orders, pdf.country.map(means))
    ]
    assert len(pdf) == 28 * len(means)
    assert errors[0] <= 0.9 * errors[1]
    assert collect_sorted_rows(scored.quality, "value", "baseline") == [
        pytest.approx(errors)
    ]
    train_with_last_test_day = train_df.union(
        orders.where(col("business_date") == pdf.date.max())
    )
    rescored = forecast_orders(train_with_last_test_day, store.ad_days())
    assert_same_rows(
        rescored.rows.drop("actual_orders"), scored.rows.drop("actual_orders")
    )


def test_segments_explain_most_of_the_variance(orders):
    segmentation = segment_customers(compute_rfm_metrics(orders))
    customers = to_pandas(segmentation.customers)
    log_rfm = np.log1p(
        customers[["recency_days", "order_count", "revenue"]]
        .astype(float)
        .clip(lower=0)
    )
    scaled_rfm = (log_rfm - log_rfm.mean()) / log_rfm.std(ddof=0)
    by_segment = scaled_rfm.groupby(customers.segment)
    assert ((scaled_rfm - by_segment.transform("mean")) ** 2).to_numpy().mean() <= 0.4
    centroids = collect_sorted_rows(
        segmentation.centres, "segment", "customers", "centre"
    )
    assert centroids == [
        (n, by_segment.size()[n], pytest.approx(list(by_segment.mean().loc[n])))
        for n in range(5)
    ]
    assert by_segment.mean().revenue.is_monotonic_increasing


def test_recommendations_exclude_past_purchases_and_beat_best_seller_baseline(orders):
    purchased = defaultdict(set)
    held_out = defaultdict(set)
    recommended = defaultdict(set)
    line_items = orders.select(
        "customer_id", "business_date", explode("line_items.product_id")
    ).dropna()
    for customer, day, product in collect_sorted_rows(line_items):
        (purchased if day < CUTOFF_DATE else held_out)[customer].add(product)
    scored = recommend_products(orders, CUTOFF_DATE)
    for customer, _, product in collect_sorted_rows(scored.rows):
        recommended[customer].add(product)
    buyer_counts = Counter(
        product for products in purchased.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    assert recommended.keys() == purchased.keys()
    assert all(
        len(buyer_counts.keys() & recommended[customer] - products) == 5
        for customer, products in purchased.items()
    )

    hits = sum(
        bool(held_out[customer] & recommended[customer]) for customer in purchased
    )
    baseline = sum(
        not held_out[customer].isdisjoint(
            islice((product for product in best_sellers if product not in products), 5)
        )
        for customer, products in purchased.items()
    )
    assert hits > baseline
    assert collect_sorted_rows(scored.quality, "value", "baseline") == [
        (hits, baseline)
    ]


def test_recommends_all_unpurchased_products_when_fewer_than_five_remain(make_raw):
    raw = make_raw(
        store_orders=[
            order(1, customer_id=1, products=range(20)),
            order(2, customer_id=2, products=range(22)),
        ]
    )
    assert collect_sorted_rows(
        recommend_products(raw.orders(), CUTOFF_DATE).rows, "customer_id", "product_id"
    ) == [(1, 20), (1, 21)]


def test_products_ordered_only_by_guests_rank_last(make_raw):
    records = [
        order(1, customer_id=1, products=[7]),
        order(2, customer_id=2, products=[8]),
        order(3, products=range(6)),
    ]
    recommended = recommend_products(
        make_raw(store_orders=records).orders(), CUTOFF_DATE
    ).rows
    assert [product for *_, product in collect_sorted_rows(recommended)] == [
        8,
        0,
        1,
        2,
        3,
        7,
        0,
        1,
        2,
        3,
    ]


@pytest.mark.usefixtures("many_tasks")
def test_recommendations_match_brute_force_scoring(make_raw):
    rng = random.Random(2)
    purchased = {
        customer: rng.sample(range(90), rng.choice([1, 3, 30, 84]))
        for customer in range(1, 60)
    }
    buyer_counts = Counter(
        product for products in purchased.values() for product in products
    )
    transitions = defaultdict(Counter)
    for products in purchased.values():
        for source, target in pairwise(
            sorted(products, key=lambda product: (-buyer_counts[product], product))
        ):
            transitions[source][target] += 1
            transitions[target][source] += 1

    def get_top_five(products: list[int]) -> list[int]:
        def score(product: int) -> float:
            transition_probs = (
                transitions[seed][product] / (transitions[seed].total() + 20)
                for seed in products
            )
            return max(buyer_counts[product] / buyer_counts.total(), *transition_probs)

        return sorted(
            buyer_counts.keys() - products,
            key=lambda product: (-score(product), product),
        )[:5]

    raw = make_raw(
        store_orders=[
            order(n, customer_id=n, products=products)
            for n, products in purchased.items()
        ]
    )
    assert collect_sorted_rows(recommend_products(raw.orders(), CUTOFF_DATE).rows) == [
        (customer, *ranked_product)
        for customer, products in purchased.items()
        for ranked_product in enumerate(get_top_five(products), 1)
    ]


def test_rarest_category_of_high_cardinality_feature_affects_score(spark):
    df = spark.range(30_002).selectExpr(
        "least(id div 10, 3000) AS kind", "id % 2 = 0 OR id >= 30000 AS label"
    )
    train_df = df.select("*", *features([lit(0)], array(hash_feature("kind", "kind"))))
    scores = dict(
        train_df.select("kind", fit_logistic_regression(train_df, "label"))
        .distinct()
        .collect()
    )
    assert scores[3000] > scores[0] + 0.02


def test_robust_regression_is_insensitive_to_outliers(spark):
    daily_orders = spark.range(100).selectExpr(
        "id", "if(id % 25 = 0, 1e7, 100 + id % 3) AS orders"
    )
    train_df = daily_orders.select("orders", *features([sqrt("id")]))
    assert train_df.select(
        fit_log_linear_regression(train_df, "orders", robust=True)
    ).first()[0] == pytest.approx(101, abs=3)


@pytest.mark.parametrize(
    ("days", "orders", "usual"),
    [(1, "5", 5), (40, "5", 5), (40, "if(id = 0, 1, 0)", 0)],
)
def test_robust_regression_handles_near_constant_target(spark, days, orders, usual):
    train_df = spark.range(days).select(
        expr(orders).alias("orders"), *features([sqrt("id"), lit(0)])
    )
    prediction = fit_log_linear_regression(train_df, "orders", robust=True)
    assert train_df.select(prediction).first()[0] == pytest.approx(usual, abs=0.2)


@pytest.mark.parametrize("store_name", ["awkward", "one order", "empty"])
def test_all_models_handle_edge_case_datasets(spark, awkward, make_raw, store_name):
    raw = (
        awkward
        if store_name == "awkward"
        else make_raw(store_orders=[order(1, customer_id=1)] * (store_name != "empty"))
    )
    output_cols = {
        predictions.order_volume_forecast: "forecast_orders",
        predictions.refund_risk_model: "refund_probability",
        predictions.lead_time_model: "predicted_hours",
        predictions.repeat_purchase_model: "return_probability",
        predictions.product_recommendations: "position",
        predictions.customer_segments: "segment",
    }
    results = run_concurrently(
        spark,
        *(
            lambda query=query: to_pandas(query(spark, raw.folder))
            for query in output_cols
        ),
    )
    for result, column in zip(results, output_cols.values(), strict=True):
        assert result[column].between(0, 1e6).all()
        assert len(result) > 0 or store_name != "awkward"
