"""Print order facts: cost, margin, lead time, category and routing."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    isnotnull,
    lit,
    lower,
    posexplode_outer,
    sort_array,
    struct,
    substring,
    when,
)

from tillbook.functions.money import from_cents, percent, ratio
from tillbook.functions.text import (
    contains_any,
    first_match,
    full_name,
    null_if_empty,
    is_present,
    map_lookup,
    default_if_null,
    default_if_empty,
)
from tillbook.functions.times import MICROS_PER_HOUR, micros_between
from tillbook.operators.skew import join_range_partitioned, join_dimension

# Print provider names, keyed by the fulfilment service's provider id.
PROVIDER_NAMES = {
    "39": "Printful",
    "110": "SPOD",
    "329": "Printify Express",
    "1": "Gooten",
    "3": "T-Shirt and Sons",
    "5": "DJ (EU)",
    "99": "Awkward Styles",
}

# Product title keywords for each category. The first matching category takes precedence.
CATEGORY_KEYWORDS = {
    "shirt": ("shirt", "tee"),
    "hoodie": ("hoodie", "sweatshirt"),
    "mug": ("mug", "cup"),
    "poster": ("poster", "print"),
    "bag": ("bag", "tote"),
    "phone_case": ("case", "phone"),
    "sticker": ("sticker", "decal"),
}

# Country name variants treated as domestic.
DOMESTIC_COUNTRIES = ("United States", "US", "USA")

RATINGS = ("fast", "average", "slow", "unknown")


class Shop(NamedTuple):
    """A shop at the fulfilment service. ``id`` is None if the service lists no shops."""

    id: int | None
    name: str

    def only(self, df: DataFrame) -> DataFrame:
        """Filter print orders or responses to this shop."""
        return df.filter(col("shop_id") == self.id)


def choose_shop(shops: DataFrame, shop_id: int | None = None) -> Shop:
    """Return the shop with the given id, or the first listed shop if no id is given."""
    candidates = shops if shop_id is None else shops.filter(col("id") == shop_id)
    found_id, title = candidates.orderBy("list_position", "id").select(
        "id", "title"
    ).first() or (shop_id, None)
    return Shop(found_id, "Unknown Shop" if title is None else title)


def cost_cents(include_shipping: bool = True, include_tax: bool = False) -> Column:
    """Return an order's production cost in cents. Including shipping always includes tax as well."""
    cents = col("cost_cents")
    if include_shipping:
        cents += col("shipping_cost_cents")
    return cents + col("tax_cents") if include_shipping or include_tax else cents


def costs() -> list[Column]:
    """Return an order's cost of goods sold (COGS) columns in dollars."""
    return [
        from_cents("tax_cents").alias("tax_amount"),
        from_cents("cost_cents").alias("product_cogs"),
        from_cents("shipping_cost_cents").alias("shipping_cogs"),
        from_cents(cost_cents()).alias("total_cogs"),
    ]


def _profit_cents() -> dict[str, Column]:
    return {
        "gross": col("price_cents") - col("cost_cents"),
        "net": col("price_cents") - cost_cents(),
    }


def profit_columns() -> list[Column]:
    """Return gross profit (revenue minus product cost) and net profit (revenue minus total cost)."""
    return [
        from_cents(cents).alias(f"{name}_profit")
        for name, cents in _profit_cents().items()
    ]


def profit_margin_columns() -> list[Column]:
    """Return gross and net margin as a percentage of revenue, or 0 if there is no revenue."""
    return [
        percent(cents, "price_cents", 1).alias(f"{name}_margin")
        for name, cents in _profit_cents().items()
    ]


def financial_columns() -> list[Column]:
    """Return revenue, cost and profit columns. Buyer-paid shipping is reported but excluded from total revenue."""
    return [
        from_cents("price_cents").alias("total_revenue"),
        from_cents("shipping_price_cents").alias("shipping_revenue"),
        *costs(),
        *profit_columns(),
        ratio("cost_cents", col("line_count") * 100).alias("average_item_cost"),
        *profit_margin_columns(),
        col("line_count").alias("items_count"),
    ]


def lead_time(fast_hours: int = 24, average_hours: int = 72) -> list[Column]:
    """Return hours until production, a rating based on the unrounded lead time, and the processing status."""
    lead_time_micros = micros_between("created_at", "produced_at")
    fast, average, slow, unknown = RATINGS
    rating = first_match(
        [
            (lead_time_micros.isNull(), unknown),
            (lead_time_micros <= fast_hours * MICROS_PER_HOUR, fast),
            (lead_time_micros <= average_hours * MICROS_PER_HOUR, average),
        ],
        otherwise=slow,
    )
    return [
        ratio(lead_time_micros.cast("decimal(20,0)"), lit(MICROS_PER_HOUR), 1).alias(
            "lead_time_hours"
        ),
        rating.alias("provider_performance"),
        when(is_present("sent_to_production_at"), "complete")
        .otherwise("pending")
        .alias("processing_status"),
    ]


def provider_name(names: Mapping[str, str] = PROVIDER_NAMES) -> Column:
    fallback_name = concat(lit("Provider "), "print_provider")
    return coalesce(map_lookup("print_provider", names), fallback_name).alias(
        "provider_name"
    )


def shipping_zone(domestic_countries: Sequence[str] = DOMESTIC_COUNTRIES) -> Column:
    country = col("address_to.country")
    zone_rules = [
        (~is_present(country), "unknown"),
        (country.isin(*domestic_countries), "domestic"),
    ]
    return first_match(zone_rules, otherwise="international").alias("shipping_zone")


def routing_columns() -> list[Column]:
    """Return the print provider, recipient and shipping zone columns."""
    return [
        col("print_provider"),
        provider_name(),
        default_if_empty(full_name("address_to"), "Unknown").alias("customer_name"),
        default_if_null("address_to.country", "Unknown").alias("customer_country"),
        default_if_null("address_to.region", "").alias("customer_state"),
        shipping_zone(),
    ]


def catalogue_details(
    print_orders: DataFrame,
    catalogue: DataFrame,
    passthrough_cols: Sequence[str] = (),
    keywords: Mapping[str, Sequence[str]] = CATEGORY_KEYWORDS,
) -> DataFrame:
    """Return each order's ``product_titles`` (in line item order), ``blueprint_ids`` and ``primary_category``.

    Products without a catalogue title get a placeholder built from their id prefix. Only ``order_id``
    and ``passthrough_cols`` are retained from the input orders.
    """
    product_ids = posexplode_outer(F.filter("line_items.product_id", is_present)).alias(
        "line", "product_id"
    )
    title = default_if_empty(
        "title", concat(lit("Product "), substring("product_id", 1, 8))
    ).alias("title")
    line_titles = collect_list(when(isnotnull("line"), struct("line", title)))
    category_rules = (
        (contains_any(col("wording"), words), category)
        for category, words in keywords.items()
    )
    return (
        join_dimension(
            print_orders.select("order_id", *passthrough_cols, product_ids),
            catalogue,
            "product_id",
            spread_by="order_id",
        )
        .groupBy("order_id", *passthrough_cols)
        .agg(
            sort_array(line_titles)["title"].alias("product_titles"),
            array_join(
                sort_array(collect_set(null_if_empty("blueprint_id"))), ", "
            ).alias("blueprint_ids"),
        )
        .withColumn("wording", lower(array_join("product_titles", " ")))
        .withColumn("primary_category", first_match(category_rules, otherwise="other"))
        .drop("wording")
    )


@cache
def _fact_columns() -> list[Column | str]:
    return [
        "order_id",
        "business_date",
        col("written_at").alias("date"),
        col("written_at").alias("created_at"),
        default_if_null("sent_to_production_at", "").alias("sent_to_production"),
        default_if_null("store_order_id", "").alias("store_order_id"),
        default_if_null("status", "unknown").alias("status"),
        default_if_null("fulfilment_type", "ordinary").alias("fulfillment_type"),
        default_if_null("metadata.order_type", "regular").alias("order_type"),
        default_if_null("shipping_method", "standard").alias("shipping_method"),
        *financial_columns(),
        col("line_count").alias("variant_count"),
        *lead_time(),
        "product_titles",
        "blueprint_ids",
        "primary_category",
        *routing_columns(),
    ]


def fulfilment_facts(
    print_orders: DataFrame, catalogue: DataFrame, shop: Shop, by_day: bool = False
) -> DataFrame:
    """Build one fact row per print order in the shop. ``by_day`` range-partitions the result by date for writing."""
    shop_orders = shop.only(print_orders)
    partition_cols = ["business_date"] if by_day else []
    details = catalogue_details(shop_orders, catalogue, partition_cols)
    join_keys = [*partition_cols, "order_id"]
    enriched = (
        join_range_partitioned(shop_orders, details, join_keys)
        if by_day
        else shop_orders.join(details, join_keys)
    )
    return enriched.select(*_fact_columns(), lit(shop.name).alias("shop_name"))
