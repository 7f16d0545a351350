"""Store order facts: buyer, products, shipping location and processing time."""

from __future__ import annotations

from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    lit,
    split,
    when,
)

from tillbook.functions.money import to_money
from tillbook.functions.text import (
    first_match,
    full_name,
    null_if_empty,
    is_present,
    map_lookup,
    default_if_null,
    default_if_empty,
)
from tillbook.functions.times import (
    MICROS_PER_DAY,
    floor_div,
    micros_between,
    parse_timestamp,
)
from tillbook.operators.products import order_categories
from tillbook.operators.skew import join_range_partitioned

UNKNOWN = "Unknown"

# The time zone assumed for buyers in each of the main markets.
COUNTRY_TIMEZONES = {
    "United States": "America/New_York",
    "Canada": "America/Toronto",
    "United Kingdom": "Europe/London",
    "Germany": "Europe/Berlin",
    "France": "Europe/Paris",
    "Australia": "Australia/Sydney",
    "Japan": "Asia/Tokyo",
}


def financial_columns() -> list[Column]:
    """Return order amounts aliased to their reporting names. Net revenue is the total minus discounts."""
    return [
        col("total_price").alias("total_revenue"),
        col("subtotal_price").alias("subtotal"),
        col("total_tax").alias("tax_amount"),
        col("shipping_total").alias("shipping_cost"),
        col("total_discounts").alias("discount_amount"),
        to_money(col("total_price") - col("total_discounts")).alias("net_revenue"),
    ]


def value_band(low_threshold: int = 30, high_threshold: int = 80) -> Column:
    """Bucket the order total into ``Low``, ``Medium`` or ``High``."""
    total = col("total_price")
    return (
        when(total < low_threshold, "Low")
        .when(total > high_threshold, "High")
        .otherwise("Medium")
        .alias("aov_category")
    )


def buyer() -> list[Column]:
    """Return the buyer's email and name from the first populated checkout fields."""

    def has_name(struct_col: str) -> Column:
        return is_present(
            concat_ws("", f"{struct_col}.first_name", f"{struct_col}.last_name")
        )

    email = coalesce(
        null_if_empty("customer.email"),
        null_if_empty("contact_email"),
        "email",
        lit(""),
    )
    name = first_match(
        [
            (has_name("customer"), full_name("customer")),
            (is_present("shipping_address.name"), col("shipping_address.name")),
        ],
        otherwise=full_name("shipping_address"),
    )
    placeholder = concat(
        lit("Guest Customer #"),
        default_if_null(col("order_number").cast("string"), UNKNOWN),
    )
    return [
        email.alias("customer_email"),
        default_if_empty(name, placeholder).alias("customer_name"),
    ]


def country() -> Column:
    return default_if_empty("shipping_address.country", UNKNOWN).alias("country")


def place() -> list[Column]:
    """Return the shipping country, province and city columns."""
    return [
        country(),
        default_if_empty("shipping_address.province", UNKNOWN).alias("state_province"),
        default_if_empty("shipping_address.city", UNKNOWN).alias("city"),
    ]


def buyer_timezone(timezones: Mapping[str, str] = COUNTRY_TIMEZONES) -> Column:
    return default_if_null(
        map_lookup("shipping_address.country", timezones), "UTC"
    ).alias("timezone")


def shipped_at() -> Column:
    """Return the timestamp of the first successful shipment listed on the order, or null if unknown."""
    shipments = F.filter(
        "fulfillments",
        lambda attempt: (attempt.status == "success") & is_present(attempt.created_at),
    )
    return parse_timestamp(get(shipments, 0).created_at)


def processing_days() -> Column:
    """Return the number of full 24-hour periods from order to shipment, or 0 if the order has not shipped."""
    elapsed = micros_between("created_at", coalesce(shipped_at(), "created_at"))
    return floor_div(elapsed, MICROS_PER_DAY).alias("processing_days")


def flags() -> list[Column]:
    """Return status, tag and count columns. Payment method and traffic source are hardcoded as the store omits them."""
    return [
        default_if_null("financial_status", "unknown").alias("order_status"),
        default_if_null("fulfillment_status", "unfulfilled").alias(
            "fulfillment_status"
        ),
        col("line_count").alias("items_count"),
        coalesce(split(null_if_empty("tags"), ", "), array()).alias("tags"),
        col("has_refund"),
        lit("credit_card").alias("payment_method"),
        lit("web").alias("traffic_source"),
    ]


@cache
def _fact_columns() -> list[Column | str]:
    return [
        col("order_id").cast("string"),
        "business_date",
        default_if_null("order_number", 0).alias("order_number"),
        col("written_at").alias("date_created"),
        "created_at",
        "customer_id",
        "customer_type",
        "product_categories",
        *financial_columns(),
        *buyer(),
        *place(),
        *flags(),
        processing_days(),
        value_band(),
    ]


def order_facts(
    orders: DataFrame,
    products: DataFrame,
    customer_types: DataFrame,
    by_day: bool = False,
) -> DataFrame:
    """Build one fact row per order that has a ``customer_type``.

    ``customer_types`` is passed in because it depends on history beyond ``orders``. ``by_day`` range-partitions the
    result by date for writing, in which case ``customer_types`` must include each order's ``business_date``.
    """
    join_keys = ["business_date", "order_id"] if by_day else ["order_id"]
    details = order_categories(orders, products).join(
        customer_types.select(*join_keys, "customer_type"), "order_id"
    )
    return (
        join_range_partitioned(orders, details, join_keys)
        if by_day
        else orders.join(details, join_keys)
    ).select(_fact_columns())
