"""Forecast daily orders per country several weeks ahead."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, datediff, lit, sqrt, try_divide

from tillbook.models.fitting import (
    ModelResult,
    evaluate_regression,
    features,
    fit_log_linear_regression,
)
from tillbook.operators.calendar import broadcast_join_daily
from tillbook.operators.markets import daily_sales_by_country
from tillbook.session import materialize


def forecast_orders(
    orders: DataFrame, daily_ads: DataFrame, horizon: int = 28
) -> ModelResult:
    """Hold out the last ``horizon`` days, forecast them from the earlier days, and return forecasts with actuals.

    The store total is regressed on weekday, a square-root trend and ad spend, which is treated as a planned
    budget. It is then allocated to countries by historical share, as small markets are too noisy to model alone.
    A robust loss limits the influence of outages and flash sales. The baseline is each country's mean daily orders.
    """
    country_sales = daily_sales_by_country(orders)
    daily_features = materialize(
        _build_daily_features(country_sales, daily_ads, horizon)
    )
    total_forecast = fit_log_linear_regression(
        daily_features.filter("NOT is_test"), "orders", robust=True
    ).alias("expected")
    country_shares = (
        broadcast_join_daily(
            country_sales,
            daily_features.filter("NOT is_test").select("date", "orders"),
            "inner",
        )
        .groupBy("country")
        .agg(
            try_divide(F.sum("order_count"), F.sum("orders")).alias("share"),
            avg("order_count").alias("mean"),
        )
        .filter("mean > 0")
    )
    forecast = materialize(
        broadcast_join_daily(
            country_sales,
            daily_features.filter("is_test").select("date", total_forecast),
            "inner",
        )
        .join(country_shares, "country")
        .withColumns(
            {
                "actual_orders": col("order_count"),
                "forecast_orders": col("expected") * col("share"),
            }
        )
    )
    return ModelResult(
        forecast.select("country", "date", "actual_orders", "forecast_orders"),
        evaluate_regression(forecast, "actual_orders", "forecast_orders", col("mean")),
    )


def _build_daily_features(
    country_sales: DataFrame, daily_ads: DataFrame, horizon: int
) -> DataFrame:
    """Return one row per calendar day with the store's total orders, a test set flag and the model features."""
    global_window = Window.partitionBy()
    spend = coalesce("ad_spend", avg("ad_spend").over(global_window), lit(0))
    trend = sqrt(datediff("date", F.min("date").over(global_window)))
    weekday_dummies = [F.weekday("date") == weekday for weekday in range(1, 7)]
    return (
        broadcast_join_daily(
            country_sales.groupBy("date").agg(F.sum("order_count").alias("orders")),
            daily_ads,
        )
        .withColumn(
            "is_test", datediff(F.max("date").over(global_window), "date") < horizon
        )
        .select(
            "date", "orders", "is_test", *features([spend, trend, *weekday_dummies])
        )
    )
