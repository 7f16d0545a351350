"""Estimate incremental orders per euro of ad spend for each traffic source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    try_divide,
    unix_date,
    weekday,
    when,
)

from tillbook.functions.money import money_sum, ratio
from tillbook.operators.attribution import with_channel
from tillbook.operators.calendar import broadcast_join_daily
from tillbook.operators.sales import with_validation_status
from tillbook.session import materialize

# Spend and time are treated as collinear if their squared correlation is within this tolerance of 1.
_COLLINEARITY_TOLERANCE = 1e-12


def fit_ad_spend_response(orders: DataFrame, daily_ads: DataFrame) -> DataFrame:
    """Fit an OLS regression of daily orders on ad spend, a trend and weekday fixed effects for each traffic source.

    Only days that have orders, pass validation and have positive spend are used. All sources share the same
    regressors, so by the Frisch-Waugh-Lovell theorem spend and time only need to be demeaned by weekday once.
    Each fit then reduces to two normal equations over a few sums, to which zero-order days contribute nothing.
    This avoids a cross join of sources and days, and solves all sources in one aggregation.
    """
    daily_counts = materialize(
        with_channel(orders)
        .groupBy("traffic_source", col("business_date").alias("date"))
        .agg(count("*").alias("orders"), F.sum("subtotal_price").alias("sales"))
    )
    n_orders = col("orders").cast("double")
    design_cols = ["day_count", "spend_spend", "spend_time", "time_time"]
    sufficient_stats = (
        broadcast_join_daily(
            daily_counts, _build_design_matrix(daily_counts, daily_ads), "inner"
        )
        .groupBy("traffic_source", "weekday", "weekday_days", *design_cols)
        .agg(
            F.sum("orders").alias("orders"),
            F.sum(n_orders * n_orders).alias("squares"),
            F.sum(n_orders * col("spend")).alias("by_spend"),
            F.sum(n_orders * col("time")).alias("by_time"),
        )
        .groupBy("traffic_source", *design_cols)
        .agg(
            F.sum("orders").alias("order_count"),
            *(F.sum(name).alias(name) for name in ("squares", "by_spend", "by_time")),
            F.sum(n_orders * n_orders / col("weekday_days")).alias(
                "explained_by_weekday"
            ),
        )
    )
    determinant = expr("spend_spend * time_time - spend_time * spend_time")
    safe_determinant = when(
        determinant > expr("spend_spend * time_time") * _COLLINEARITY_TOLERANCE,
        determinant,
    )
    spend_coef = expr("by_spend * time_time - by_time * spend_time") / safe_determinant
    trend_coef = (
        expr("by_time * spend_spend - by_spend * spend_time") / safe_determinant
    )
    ss_res = (
        expr("squares - explained_by_weekday")
        - spend_coef * col("by_spend")
        - trend_coef * col("by_time")
    )
    ss_tot = expr("squares - pow(order_count, 2) / day_count")
    return sufficient_stats.select(
        "traffic_source",
        "day_count",
        "order_count",
        spend_coef.alias("orders_per_euro"),
        trend_coef.alias("trend_per_day"),
        (1 - try_divide(ss_res, ss_tot)).alias("r_squared"),
    )


def _build_design_matrix(daily_counts: DataFrame, daily_ads: DataFrame) -> DataFrame:
    """Return one row per valid day with weekday-demeaned spend and time, plus sums of squares and cross products."""
    daily_sales = (
        daily_counts.groupBy("date")
        .agg(
            F.sum("orders").alias("order_count"),
            money_sum("sales").alias("gross_sales"),
        )
        .withColumn("aov", ratio("gross_sales", "order_count"))
    )
    weekday_window = Window.partitionBy("weekday")
    global_window = Window.partitionBy()
    weekday_days = count("*").over(weekday_window)

    def demean(value: Column) -> Column:
        # Subtract in exact arithmetic before casting to double, so a constant column demeans to exactly 0.
        return (value * weekday_days - F.sum(value).over(weekday_window)).cast(
            "double"
        ) / weekday_days

    spend, time = col("spend"), col("time")
    cross_products = {
        "spend_spend": spend * spend,
        "spend_time": spend * time,
        "time_time": time * time,
        "day_count": lit(1),
    }
    return (
        broadcast_join_daily(
            with_validation_status(daily_sales).filter("reason = 'ok'"),
            daily_ads.filter("ad_spend > 0"),
            "inner",
        )
        .withColumn("weekday", weekday("date"))
        .withColumns(
            {
                "spend": demean(col("ad_spend")),
                "time": demean(unix_date("date")),
                "weekday_days": weekday_days,
            }
        )
        .select("date", "weekday", "weekday_days", "spend", "time")
        .withColumns(
            {
                name: F.sum(product).over(global_window)
                for name, product in cross_products.items()
            }
        )
    )
