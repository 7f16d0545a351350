"""Predict which customers will make a repeat purchase."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    datediff,
    explode,
    lit,
    log1p,
    when,
)

from tillbook.models.fitting import (
    ModelResult,
    features,
    fit_logistic_regression,
    evaluate_classifier,
)
from tillbook.session import materialize


def predict_repeat_purchases(
    orders: DataFrame, cut_off: date, horizon_days: int = 90
) -> ModelResult:
    """Predict each existing customer's probability of ordering in the ``horizon_days`` starting at ``cut_off``.

    The model is trained on a snapshot taken one horizon earlier, so its labels are fully observed by the
    cut-off. Later orders are used only for evaluation.
    """
    days_ago = datediff("as_of", "business_date")
    past_days_ago = when(days_ago > 0, days_ago)
    history_aggregates = [
        count(past_days_ago),
        count_if(past_days_ago <= horizon_days),
        F.min(past_days_ago),
        F.max(past_days_ago),
    ]
    snapshots = materialize(
        orders.filter("customer_id IS NOT NULL")
        .withColumn(
            "as_of", explode(lit([cut_off - timedelta(days=horizon_days), cut_off]))
        )
        .groupBy("customer_id", "as_of")
        .agg(
            count(past_days_ago).alias("past_orders"),
            bool_or((-days_ago).between(0, horizon_days - 1)).alias("ordered_again"),
            *features([log1p(aggregate) for aggregate in history_aggregates]),
        )
        .filter("past_orders > 0")
    )
    is_current = col("as_of") == cut_off
    probability = fit_logistic_regression(
        snapshots.filter(~is_current), "ordered_again"
    ).alias("return_probability")
    scored_df = snapshots.filter(is_current).select(
        "customer_id", "past_orders", "ordered_again", probability
    )
    return ModelResult(
        scored_df, evaluate_classifier(scored_df, "ordered_again", "return_probability")
    )
