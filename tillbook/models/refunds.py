"""Predict the probability that an order will be refunded."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    concat,
    explode_outer,
    greatest,
    lit,
    log1p,
    lower,
    trim,
)

from tillbook.models.fitting import (
    ModelResult,
    features,
    fit_logistic_regression,
    evaluate_classifier,
    hash_feature,
)
from tillbook.operators.attribution import with_channel
from tillbook.operators.orders import country
from tillbook.operators.products import distinct_product_ids
from tillbook.operators.skew import join_dimension
from tillbook.session import materialize


def refund_risk(orders: DataFrame, products: DataFrame, cut_off: date) -> ModelResult:
    """Train on orders before ``cut_off`` and score the rest, using only features known at checkout."""
    numeric = [
        log1p(greatest("total_price", lit(0))),
        col("total_discounts") > 0,
        log1p("line_count"),
    ]
    product_types = collect_set(hash_feature("type", lower(trim("product_type"))))
    categorical = concat(
        array(hash_feature("country", "country"), hash_feature("medium", "medium")),
        product_types,
    )
    order_cols = [
        "order_id",
        "has_refund",
        "is_past",
        "total_price",
        "total_discounts",
        "line_count",
        "country",
        "medium",
    ]
    order_lines = (
        with_channel(orders)
        .withColumns({"is_past": col("business_date") < cut_off, "country": country()})
        .select(*order_cols, explode_outer(distinct_product_ids()).alias("product_id"))
    )
    enriched_lines = join_dimension(
        order_lines, products, "product_id", spread_by="order_id"
    )
    order_features = materialize(
        enriched_lines.groupBy(order_cols).agg(*features(numeric, categorical))
    )
    probability = fit_logistic_regression(
        order_features.filter("is_past"), "has_refund"
    ).alias("refund_probability")
    scored_df = order_features.filter("NOT is_past").select(
        "order_id", "has_refund", probability
    )
    return ModelResult(
        scored_df, evaluate_classifier(scored_df, "has_refund", "refund_probability")
    )
