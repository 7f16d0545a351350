"""Sales aggregates per business day, and the validation that excludes implausible days from the KPIs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    weekday,
    when,
)

from tillbook.days import ALL_DAYS, DayRange
from tillbook.functions.money import CARD_FEES, FeeSchedule, to_money, money_sum, ratio
from tillbook.functions.text import first_match
from tillbook.operators.calendar import fill_missing_dates, broadcast_join_daily

# All sales measures are derived from the order count and the daily sums of these columns.
ORDER_AMOUNTS = (
    "subtotal_price",
    "total_price",
    "shipping_total",
    "total_discounts",
    "refund_total",
)

SALES_MEASURES = (
    "order_count",
    "gross_sales",
    "aov",
    "shipping",
    "discounts",
    "refunds",
    "fees",
)
CUSTOMER_MEASURES = ("new_customers", "returning_customers")

_SATURDAY = 5


def sum_columns(*names: str) -> list[Column]:
    """Return a sum expression for each column, aliased to the original column name."""
    return [F.sum(name).alias(name) for name in names]


def sales_measures(fees: FeeSchedule = CARD_FEES) -> list[Column]:
    """Derive daily sales measures from ``order_count`` and the summed ``ORDER_AMOUNTS``.

    Discounts and refunds are reported as negative amounts. Refunds are attributed to the order date.
    """

    def to_deduction(name: str) -> Column:
        return to_money(-greatest(name, lit(0)))

    return [
        col("order_count"),
        to_money("subtotal_price").alias("gross_sales"),
        ratio("subtotal_price", "order_count").alias("aov"),
        to_money("shipping_total").alias("shipping"),
        to_deduction("total_discounts").alias("discounts"),
        to_deduction("refund_total").alias("refunds"),
        fees.fee("total_price", "order_count").alias("fees"),
    ]


def aggregate_sales_by_day(
    orders: DataFrame, fees: FeeSchedule = CARD_FEES
) -> DataFrame:
    """Compute sales measures for each day that has orders."""
    return (
        orders.groupBy(col("business_date").alias("date"))
        .agg(count("*").alias("order_count"), *sum_columns(*ORDER_AMOUNTS))
        .select("date", *sales_measures(fees))
    )


def daily_sales(
    orders: DataFrame, days: DayRange = ALL_DAYS, fees: FeeSchedule = CARD_FEES
) -> DataFrame:
    """Compute sales measures for every day in ``days``, zero-filling days without orders."""
    return fill_missing_dates(aggregate_sales_by_day(orders, fees), days)


def aggregate_daily_sales_and_customers(
    order_history: DataFrame, days: DayRange = ALL_DAYS, fees: FeeSchedule = CARD_FEES
) -> DataFrame:
    """Compute ``daily_sales`` plus distinct new and returning customer counts and guest orders in a single pass.

    A customer is new on their first order date, so ``order_history`` must include both the orders in ``days`` and
    those customers' earlier orders. It is pre-aggregated by customer and day before being partitioned by customer.
    """
    is_guest = isnull("customer_id")
    is_first_day = col("date") == col("first_date")
    totals = (
        order_history.groupBy("customer_id", col("business_date").alias("date"))
        .agg(count("*").alias("order_count"), *sum_columns(*ORDER_AMOUNTS))
        .withColumn("first_date", F.min("date").over(Window.partitionBy("customer_id")))
        .groupBy("date")
        .agg(
            *sum_columns("order_count", *ORDER_AMOUNTS),
            count_if(~is_guest & is_first_day).alias("new_customers"),
            count_if(~is_guest & ~is_first_day).alias("returning_customers"),
            F.sum(when(is_guest, col("order_count")).otherwise(0)).alias(
                "guest_orders"
            ),
        )
    )
    return fill_missing_dates(
        totals.select(
            "date", *sales_measures(fees), *CUSTOMER_MEASURES, "guest_orders"
        ),
        days,
    )


def daily_order_summary(orders: DataFrame) -> DataFrame:
    """Compute daily order count, revenue and average order value, using the total price rather than the subtotal."""
    return (
        orders.groupBy(col("business_date").alias("date"))
        .agg(
            count("*").alias("order_count"),
            money_sum("total_price").alias("total_revenue"),
        )
        .withColumn("average_order", ratio("total_revenue", "order_count"))
    )


def with_validation_status(
    sales_by_day: DataFrame, max_aov: int = 1000, failed_days: DataFrame | None = None
) -> DataFrame:
    """Validate daily sales, adding ``is_valid`` and ``reason`` columns.

    A weekday without orders is treated as a failed fetch, while a weekend day without orders is valid.
    Dates in ``failed_days`` are known fetch failures and are rejected as ``missing_data``.
    """
    order_count = col("order_count")
    gross_sales = col("gross_sales")
    aov = col("aov")
    is_missing = order_count.isNull() | gross_sales.isNull()
    if failed_days is not None:
        sales_by_day = broadcast_join_daily(
            sales_by_day,
            failed_days.select("date", lit(True).alias("_failed")).distinct(),
        )
        is_missing |= isnotnull("_failed")
    is_empty = (order_count <= 0) & (gross_sales <= 0)
    reason = first_match(
        [
            (is_missing, "missing_data"),
            (is_empty & (weekday("date") >= _SATURDAY), "weekend_zero"),
            (is_empty, "weekday_zero"),
            (gross_sales < 0, "negative_sales"),
            (order_count < 0, "negative_orders"),
            ((order_count > 0) & ((aov <= 0) | (aov > max_aov)), "suspicious_aov"),
        ],
        otherwise="ok",
    )
    return sales_by_day.withColumns(
        {"is_valid": reason.isin("ok", "weekend_zero"), "reason": reason}
    ).drop("_failed")


def filter_valid_days(sales_by_day: DataFrame) -> DataFrame:
    """Return the days that pass validation."""
    return with_validation_status(sales_by_day).filter("is_valid")
