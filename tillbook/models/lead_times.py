"""Predict production lead times for print orders."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    lit,
    log1p,
    percentile_approx,
    weekday,
    when,
)

from tillbook.functions.times import MICROS_PER_HOUR, micros_between
from tillbook.models.fitting import (
    ModelResult,
    evaluate_regression,
    features,
    fit_log_linear_regression,
    hash_feature,
)
from tillbook.operators.fulfilment import catalogue_details
from tillbook.session import materialize


def predict_lead_times(
    print_orders: DataFrame, catalogue: DataFrame, cut_off: date
) -> ModelResult:
    """Train on orders before ``cut_off`` and predict lead times for the rest, using features known at creation.

    A negative lead time is a data error and is treated as null. The baseline is the median lead time
    of the training set.
    """
    lead_time_hours = micros_between("created_at", "produced_at") / MICROS_PER_HOUR
    categorical = array(
        hash_feature("provider", "print_provider"),
        hash_feature("shipping", "shipping_method"),
        hash_feature("category", "primary_category"),
        hash_feature("weekday", weekday("business_date")),
    )
    order_cols = [
        "created_at",
        "produced_at",
        "business_date",
        "print_provider",
        "shipping_method",
        "line_count",
    ]
    order_features = materialize(
        catalogue_details(print_orders, catalogue, order_cols).select(
            "order_id",
            when(lead_time_hours >= 0, lead_time_hours).alias("actual_hours"),
            (col("business_date") < cut_off).alias("is_past"),
            *features([log1p("line_count")], categorical),
        )
    )
    train_df = order_features.filter("is_past AND actual_hours IS NOT NULL")
    prediction = fit_log_linear_regression(train_df, "actual_hours").alias(
        "predicted_hours"
    )
    scored_df = order_features.filter("NOT is_past").select(
        "order_id", "actual_hours", prediction
    )
    median_hours = train_df.agg(percentile_approx("actual_hours", 0.5)).first()[0]
    return ModelResult(
        scored_df,
        evaluate_regression(
            scored_df, "actual_hours", "predicted_hours", lit(median_hours)
        ),
    )
