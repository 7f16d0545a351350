"""Sales by country and location: totals, trends, order values and volume anomalies.

Window functions run over each country's daily totals rather than individual orders, so large markets
do not cause partition skew.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    collect_list,
    count_distinct,
    get,
    greatest,
    grouping_id,
    lag,
    lit,
    percentile_approx,
    size,
    sort_array,
    transform,
    when,
)

from tillbook.functions.money import to_money, money_sum, percent, ratio
from tillbook.functions.text import default_if_null
from tillbook.functions.times import month_start
from tillbook.operators.calendar import fill_missing_dates_by_group
from tillbook.operators.orders import country, place

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def daily_sales_by_country(orders: DataFrame) -> DataFrame:
    """Aggregate order count and gross sales by country and day, filling missing dates with zeros."""
    totals = orders.groupBy(country(), col("business_date").alias("date")).agg(
        F.count("*").alias("order_count"),
        money_sum("subtotal_price").alias("gross_sales"),
    )
    return fill_missing_dates_by_group(totals, "country")


def sales_trends(orders: DataFrame) -> DataFrame:
    """Return daily sales per country with rolling sums, month-to-date totals and week-over-week change."""
    country_window = Window.partitionBy("country").orderBy("date")
    month_window = Window.partitionBy("country", month_start("date")).orderBy("date")
    sales = F.sum("gross_sales")
    prev_week_sales = lag("sales_7d", 7).over(country_window)
    return (
        daily_sales_by_country(orders)
        .select(
            "country",
            "date",
            "gross_sales",
            to_money(sales.over(country_window.rowsBetween(-6, 0))).alias("sales_7d"),
            to_money(sales.over(country_window.rowsBetween(-27, 0))).alias("sales_28d"),
        )
        .withColumn("month_to_date", to_money(sales.over(month_window)))
        .withColumn(
            "week_change_percent",
            percent(
                col("sales_7d") - prev_week_sales, prev_week_sales, 1, otherwise=None
            ),
        )
    )


def detect_volume_anomalies(
    orders: DataFrame, baseline_days: int = 28, tolerance: int = 5
) -> DataFrame:
    """Flag days whose order count is an outlier against the country's median over the preceding ``baseline_days``.

    An outlier differs by more than ``tolerance`` times the median absolute deviation, which is floored at one order.
    """

    def median(values: Column | str) -> Column:
        sorted_values = sort_array(values)
        return to_money(
            (
                get(sorted_values, (baseline_days - 1) // 2)
                + get(sorted_values, baseline_days // 2)
            )
            * Decimal("0.5")
        )

    baseline_window = (
        Window.partitionBy("country").orderBy("date").rowsBetween(-baseline_days, -1)
    )
    deviation = col("order_count") - col("usual_count")
    threshold = greatest("usual_deviation", lit(1)) * tolerance
    return (
        daily_sales_by_country(orders)
        .select(
            "country",
            "date",
            "order_count",
            collect_list("order_count").over(baseline_window).alias("baseline"),
        )
        .filter(size("baseline") == baseline_days)
        .withColumn("usual_count", median("baseline"))
        .withColumn(
            "baseline",
            transform("baseline", lambda count: F.abs(count - col("usual_count"))),
        )
        .withColumn("usual_deviation", median("baseline"))
        .withColumn(
            "flag",
            when(deviation > threshold, "high")
            .when(-deviation > threshold, "low")
            .otherwise("normal"),
        )
        .drop("baseline")
    )


def rollup_sales_by_location(orders: DataFrame) -> DataFrame:
    """Roll up orders, distinct customers and revenue by city, province and country, with a grand total."""
    location_cols = ["country", "state_province", "city"]
    level = get(lit(["city", "province", "country", "all"]), bit_count(grouping_id()))
    return (
        orders.select(*place(), "customer_id", "total_price")
        .rollup(*location_cols)
        .agg(
            level.alias("level"),
            F.count("*").alias("order_count"),
            count_distinct("customer_id").alias("customer_count"),
            money_sum("total_price").alias("revenue"),
        )
        .select(
            "level",
            *(default_if_null(name, "").alias(name) for name in location_cols),
            "order_count",
            "customer_count",
            "revenue",
        )
        .withColumn("average_order", ratio("revenue", "order_count"))
    )


def compute_order_value_quantiles(orders: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate p50, p90 and p99 order totals by month and country, with relative rank error at most ``1 / accuracy``."""
    quantiles = percentile_approx("total_price", list(_QUANTILES.values()), accuracy)
    return orders.groupBy(month_start("business_date").alias("month"), country()).agg(
        F.count("*").alias("order_count"),
        *(get(quantiles, i).alias(name) for i, name in enumerate(_QUANTILES)),
    )
