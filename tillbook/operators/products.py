"""Product analytics: categories derived from product types and tags, best sellers and refund rates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    flatten,
    lit,
    posexplode_outer,
    row_number,
    sort_array,
    split,
    struct,
    transform,
)

from tillbook.functions.money import money_sum, percent
from tillbook.functions.text import (
    is_present,
    default_if_null,
    default_if_empty,
    trimmed,
)
from tillbook.functions.times import month_start
from tillbook.operators.skew import join_dimension


def distinct_product_ids() -> Column:
    """Return the distinct non-null product IDs in an order's line items."""
    return array_except("line_items.product_id", array(lit(None).cast("bigint")))


def prune_line_items(orders: DataFrame) -> DataFrame:
    """Prune the ``line_items`` of orders or print orders to just the ``product_id`` field."""
    line_items = transform(
        "line_items.product_id",
        lambda product_id: struct(product_id.alias("product_id")),
    )
    return orders.withColumn("line_items", line_items)


def product_categories(products: DataFrame) -> DataFrame:
    """Add a ``categories`` array containing each product's type and trimmed tags."""
    tags = transform(split(default_if_null("tags", ""), ", "), trimmed)
    categories = array_distinct(
        F.filter(concat(array("product_type"), tags), is_present)
    )
    return products.withColumn("categories", categories)


def order_categories(
    orders: DataFrame, products: DataFrame, carried: Sequence[str] = ()
) -> DataFrame:
    """Return each order's sorted ``product_categories`` and its ``unmatched_lines`` count.

    Only keys and the ``carried`` passthrough columns go through the join and aggregation. Join wide rows
    to the result instead of passing them through. If ``products`` has one row per product and
    ``business_date``, the order's business date is part of the join key.
    """
    date_key = ["business_date"] if "business_date" in products.columns else []
    categories = product_categories(products).select(
        "product_id", *date_key, "categories"
    )
    product_ids = posexplode_outer("line_items.product_id").alias("line", "product_id")
    line_items = orders.select(
        "order_id", *dict.fromkeys([*carried, *date_key]), product_ids
    )
    if date_key:
        joined = join_dimension(line_items, categories, ["product_id", *date_key])
    else:
        joined = join_dimension(
            line_items, categories, "product_id", spread_by="order_id"
        )
    return joined.groupBy("order_id", *carried).agg(
        sort_array(array_distinct(flatten(collect_list("categories")))).alias(
            "product_categories"
        ),
        (count("line") - count("categories")).alias("unmatched_lines"),
    )


def category_refund_rates(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate orders, revenue and refunds by category. An order counts in full under each of its categories."""
    return (
        order_categories(
            orders, products, carried=["total_price", "has_refund", "refund_total"]
        )
        .withColumn("category", explode("product_categories"))
        .groupBy("category")
        .agg(
            count("*").alias("order_count"),
            count_if("has_refund").alias("refunded_orders"),
            money_sum("total_price").alias("revenue"),
            money_sum("refund_total").alias("refund_total"),
        )
        .withColumn("refund_rate_percent", percent("refunded_orders", "order_count", 2))
    )


def top_products_by_type(
    orders: DataFrame, products: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` products by order count per month and product type, breaking ties by lowest product ID."""
    line_items = orders.select(
        "order_id",
        month_start("business_date").alias("month"),
        explode("line_items.product_id").alias("product_id"),
    )
    product_counts = (
        line_items.filter("product_id IS NOT NULL")
        .groupBy("month", "product_id")
        .agg(
            count_distinct("order_id").alias("order_count"),
            count("*").alias("line_count"),
        )
    )
    rank_window = Window.partitionBy("month", "product_type").orderBy(
        desc("order_count"), "product_id"
    )
    return (
        product_counts.join(products, "product_id", "left")
        .withColumn("product_type", default_if_empty("product_type", "Unknown"))
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= top_n)
        .select(
            "month",
            "product_type",
            "position",
            "product_id",
            "order_count",
            "line_count",
        )
    )
