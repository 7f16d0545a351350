"""Sessions inferred from orders: one converted session per order."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    isnull,
    lit,
    lower,
    md5,
    struct,
    substring,
    transform,
    when,
)

from tillbook.functions.text import contains_any, default_if_null
from tillbook.operators.attribution import with_channel
from tillbook.operators.copies import first_per_key
from tillbook.operators.orders import buyer_timezone, place

DEFAULT_SHOP_DOMAIN = "shop.example.com"

MAX_LISTED_PRODUCTS = 5


def session_id(shop_domain: str = DEFAULT_SHOP_DOMAIN) -> Column:
    """Build a deterministic session ID by hashing the order ID, customer ID and shop domain."""
    visitor_id = default_if_null(col("customer_id").cast("string"), "guest")
    digest = md5(
        concat_ws("_", col("order_id").cast("string"), visitor_id, lit(shop_domain))
    )
    return concat(lit("session_"), substring(digest, 1, 12)).alias("session_id")


@cache
def _session_columns() -> list[Column | str]:
    titles = transform(
        F.slice("line_items.title", 1, MAX_LISTED_PRODUCTS),
        lambda t: default_if_null(t, "Unknown Product"),
    )
    is_mobile = contains_any(lower("source_name"), ("mobile", "app"))
    is_search_traffic = col("traffic_source").isin("organic", "paid_search")
    constant_columns = {
        "exit_page": "/thank-you",
        "converted": True,
        "bounce_rate": False,
        "cart_added": True,
        "checkout_started": True,
    }
    return [
        "business_date",
        col("written_at").alias("date"),
        default_if_null("order_number", 0).alias("order_number"),
        when(isnull("customer_id"), "new_visitor")
        .otherwise("returning_visitor")
        .alias("visitor_type"),
        "traffic_source",
        "medium",
        "utm_campaign",
        "source_details",
        "referral_website",
        concat(
            lit("utm_source="), "source_details", lit("&utm_medium="), "medium"
        ).alias("utm_parameters"),
        when(is_mobile, "mobile").otherwise("unknown").alias("device_type"),
        *place(),
        buyer_timezone(),
        when(is_search_traffic, "/products").otherwise("/").alias("entry_page"),
        col("total_price").alias("order_value"),
        coalesce(titles, array()).alias("products_viewed"),
        *(lit(value).alias(name) for name, value in constant_columns.items()),
    ]


def deduplicate_orders_by_session(
    orders: DataFrame,
    shop_domain: str = DEFAULT_SHOP_DOMAIN,
    keep_lowest: Sequence[str] = ("order_id",),
) -> DataFrame:
    """Deduplicate orders by ``session_id``, keeping the order that sorts first by ``keep_lowest``."""
    return first_per_key(
        orders.select("*", session_id(shop_domain)), ["session_id"], keep_lowest
    )


def session_facts(
    orders: DataFrame,
    shop_domain: str = DEFAULT_SHOP_DOMAIN,
    keep_lowest: Sequence[str] = ("order_id",),
) -> DataFrame:
    """Return one row per session ID, built from the order that sorts first by ``keep_lowest``.

    If the orders come from ``deduplicate_orders_by_session``, pass an empty ``keep_lowest`` to avoid a shuffle.
    """
    if not keep_lowest:
        key = (
            col("session_id")
            if "session_id" in orders.columns
            else session_id(shop_domain)
        )
        return with_channel(orders).select(key, *_session_columns())
    precedence = struct(*keep_lowest).alias("precedence")
    sessions = with_channel(orders).select(
        session_id(shop_domain), precedence, *_session_columns()
    )
    return first_per_key(sessions, ["session_id"], ["precedence"]).drop("precedence")
