"""Join and reconcile store orders with the print orders that reference them."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, lit, struct, when

from tillbook.functions.money import CARD_FEES, FeeSchedule, from_cents, to_money
from tillbook.functions.text import first_match, null_if_empty, default_if_null
from tillbook.functions.times import (
    MICROS_PER_SECOND,
    floor_div,
    to_micros,
    micros_between,
)
from tillbook.operators.fulfilment import cost_cents
from tillbook.operators.skew import min_aggregate, join_dimension, with_group_aggregates
from tillbook.session import materialize


def linked_order_id() -> Column:
    """Parse a print order's ``store_order_id`` as a bigint, returning null unless it round-trips exactly.

    Using a numeric join key rather than a string preserves the store orders' partitioning.
    """
    parsed_id = col("store_order_id").try_cast("bigint")
    return when(parsed_id.cast("string") == col("store_order_id"), parsed_id)


def with_print_costs(orders: DataFrame, print_orders: DataFrame) -> DataFrame:
    """Add ``fulfilment_count`` and ``cogs`` to each order. ``cogs`` is null if there is no print order."""
    costs = print_orders.groupBy(linked_order_id().alias("order_id")).agg(
        count("*").alias("fulfilment_count"),
        from_cents(F.sum(cost_cents())).alias("cogs"),
    )
    return orders.join(costs, "order_id", "left").withColumn(
        "fulfilment_count", default_if_null("fulfilment_count", 0)
    )


def order_profitability(
    orders: DataFrame, print_orders: DataFrame, fees: FeeSchedule = CARD_FEES
) -> DataFrame:
    """Compute each order's contribution after tax, refunds, the payment fee and the cost of all its print orders."""
    return (
        with_print_costs(orders, print_orders)
        .withColumn("payment_fee", fees.fee("total_price", lit(1)))
        .select(
            "order_id",
            "business_date",
            "fulfilment_count",
            "total_price",
            "refund_total",
            "payment_fee",
            "cogs",
            to_money(
                expr("total_price - total_tax - refund_total - payment_fee - cogs")
            ).alias("contribution"),
        )
    )


def reconcile_print_orders(orders: DataFrame, print_orders: DataFrame) -> DataFrame:
    """Find store orders with no print order, and print orders that are unlinked, orphaned or duplicated."""

    def to_common_schema(
        df: DataFrame, store_order_id: Column, is_print: bool
    ) -> DataFrame:
        return df.select(
            col("order_id").cast("string").alias("record_id"),
            store_order_id.cast("string").alias("store_order_id"),
            lit(is_print).alias("is_print"),
            "created_at",
            "business_date",
        )

    store_records = to_common_schema(orders, col("order_id"), is_print=False)
    records = materialize(
        store_records.union(
            to_common_schema(
                print_orders, null_if_empty("store_order_id"), is_print=True
            )
        )
    )
    is_print = col("is_print")
    grouped = with_group_aggregates(
        records,
        "store_order_id",
        "record_id",
        only_prints=min_aggregate(is_print),
        first_print=min_aggregate(when(is_print, struct("created_at", "record_id"))),
    )
    issue = first_match(
        [
            (~is_print, when(isnull("first_print"), "not_fulfilled")),
            (isnull("store_order_id"), "unlinked"),
            (col("only_prints"), "unknown_order"),
            (col("first_print.record_id") != col("record_id"), "repeated"),
        ]
    )
    findings = grouped.select(
        issue.alias("issue"), "record_id", "store_order_id", "business_date"
    )
    return findings.filter("issue IS NOT NULL")


def with_first_print_order(
    orders: DataFrame, print_orders: DataFrame, max_delay: timedelta
) -> DataFrame:
    """Add each order's earliest print order within ``max_delay`` of its creation, and the delay in seconds.

    ``print_orders`` must contain the store's ``order_id``, a ``fulfilment_id`` and a ``printed_at`` timestamp.
    """
    matches = (
        join_dimension(print_orders, orders, "order_id", "inner")
        .withColumn("wait", micros_between("created_at", "printed_at"))
        .filter(col("wait").between(0, to_micros(max_delay)))
        .groupBy("order_id")
        .agg(
            F.min(struct("wait", "fulfilment_id"))["fulfilment_id"].alias(
                "fulfilment_id"
            ),
            floor_div(F.min("wait"), MICROS_PER_SECOND).alias("wait_seconds"),
        )
    )
    return orders.join(matches, "order_id", "left")
