"""Decode report pages stored by earlier runs. Each page is a JSON object mapping labels to typed properties."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    date_add,
    date_format,
    explode,
    get,
    lit,
    regexp_extract,
    sequence,
)

from tillbook.functions.documents import evaluate_once, extract, parse_document
from tillbook.functions.money import MONEY_TYPE, parse_number
from tillbook.functions.text import is_present, default_if_null
from tillbook.functions.times import parse_date_prefix
from tillbook.operators.copies import last_per_key
from tillbook.sources.records import DEFAULT_PAYOUT_CURRENCY

# Schema for each property type. Numbers are read as strings to preserve precision.
PROPERTY_TYPES = {
    "title": "array<struct<text struct<content string>>>",
    "rich_text": "array<struct<text struct<content string>>>",
    "number": "string",
    "date": "struct<start string>",
    "select": "struct<name string>",
    "multi_select": "array<struct<name string>>",
    "checkbox": "boolean",
    "email": "string",
}

# Maps each metric column to its label on a KPI page.
KPI_LABELS = {
    "gross_sales": "Shopify Sales",
    "shipping": "Shopify Shipping",
    "order_count": "Shopify Orders",
    "aov": "Shopify AOV",
    "new_customers": "New Customers",
    "returning_customers": "Returning Customers",
    "ad_spend": "Meta Ad Spend",
    "impressions": "Meta Impressions",
    "ad_clicks": "Meta Clicks",
    "ctr": "Meta CTR",
    "cpc": "Meta CPC",
    "roas": "Meta ROAS",
    "cogs": "Printify COGS",
}
KPI_COUNTS = (
    "order_count",
    "new_customers",
    "returning_customers",
    "impressions",
    "ad_clicks",
)

# Maps each report to its key column and the label of the title property that holds the key.
REPORT_KEYS = {
    "orders": ("order_id", "Order ID"),
    "fulfilment": ("order_id", "Order ID"),
    "payouts": ("payout_id", "Payout ID"),
}


def property_value(prop: Column, prop_type: str) -> Column:
    """Extract a property's value, or null if it is empty or of a different type."""
    content = prop[prop_type]
    if prop_type in ("title", "rich_text"):
        return get(content, 0)["text"]["content"]
    if prop_type in ("select", "multi_select"):
        return content["name"]
    return content["start"] if prop_type == "date" else content


def read_properties(
    pages: DataFrame, column_specs: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Select ``page_id``, ``created_time`` and one column per ``column: (label, prop_type)`` entry in ``column_specs``."""
    fields_ddl = ", ".join(
        f"`{label}` struct<`{prop_type}` {PROPERTY_TYPES[prop_type]}>"
        for label, prop_type in column_specs.values()
    )
    properties = col("properties")
    value_cols = (
        property_value(properties[label], prop_type).alias(name)
        for name, (label, prop_type) in column_specs.items()
    )
    return (
        pages.withColumn("parsed", parse_document("properties_json"))
        .withColumn(
            "properties", evaluate_once(extract("parsed", "", f"struct<{fields_ddl}>"))
        )
        .select("page_id", "created_time", *value_cols)
    )


def _report_pages(
    pages: DataFrame, report: str, **column_specs: tuple[str, str]
) -> DataFrame:
    key, label = REPORT_KEYS[report]
    return read_properties(
        pages.filter(col("report") == report), {key: (label, "title"), **column_specs}
    )


def stored_keys(pages: DataFrame, report: str) -> DataFrame:
    """Return the distinct keys that have a page in the report, using the report's key column name."""
    key, _ = REPORT_KEYS[report]
    return _report_pages(pages, report).filter(is_present(key)).select(key).distinct()


def decode_order_pages(pages: DataFrame) -> DataFrame:
    """Return the stored status and revenue of each order page that has an order ID."""
    decoded_df = _report_pages(
        pages,
        "orders",
        stored_status=("Order Status", "select"),
        stored_revenue=("Total Revenue", "number"),
    )
    return decoded_df.filter(is_present("order_id")).withColumn(
        "stored_revenue", parse_number("stored_revenue", MONEY_TYPE)
    )


def decode_payout_pages(pages: DataFrame) -> DataFrame:
    """Return one typed row per payout page, filling missing properties with defaults."""
    decoded_df = _report_pages(
        pages,
        "payouts",
        settlement_date=("Settlement Date", "date"),
        gross_sales=("Gross Sales", "number"),
        net_amount=("Net Amount", "number"),
        currency=("Currency", "select"),
        payout_status=("Payout Status", "select"),
        transaction_type=("Transaction Type", "select"),
    )
    amounts = {
        name: default_if_null(parse_number(name, MONEY_TYPE), 0)
        for name in ("gross_sales", "net_amount")
    }
    defaults = {
        "payout_id": "",
        "settlement_date": "",
        "currency": DEFAULT_PAYOUT_CURRENCY,
        "payout_status": "Unknown",
        "transaction_type": "Unknown",
    }
    return decoded_df.withColumns(amounts).fillna(defaults).drop("created_time")


def kpi_title(day: Column | str) -> Column:
    """Format the title of a day's KPI page, e.g. ``KPIs for August 06, 2025``."""
    return date_format(day, "'KPIs for 'MMMM dd, yyyy")


def stored_kpi_dates(pages: DataFrame) -> DataFrame:
    """Return the dates that have a KPI page with an exactly matching title, ignoring other page properties.

    Each title is compared with the expected titles for every day of its year. Parsing it instead would raise
    an error on slightly malformed titles, such as one with a single-digit day.
    """
    return (
        read_properties(pages, {"title": ("ID", "title")})
        .withColumn("new_year", regexp_extract("title", r"\d{4}$", 0).try_cast("date"))
        .withColumn("date", explode(sequence("new_year", date_add("new_year", 365))))
        .filter(kpi_title("date") == col("title"))
        .select("date")
    )


def decode_kpi_pages(pages: DataFrame) -> DataFrame:
    """Return one typed row per KPI page. Unparseable dates become null and unparseable metrics become 0."""

    def parse_metric(name: str) -> Column:
        if name in KPI_COUNTS:
            return default_if_null(parse_number(name, "decimal(18,0)"), 0).cast(
                "bigint"
            )
        return default_if_null(parse_number(name, MONEY_TYPE), 0)

    column_specs = {
        "date": ("Date", "date"),
        **{name: (label, "number") for name, label in KPI_LABELS.items()},
    }
    typed_cols = {
        "date": parse_date_prefix("date"),
        **{name: parse_metric(name) for name in KPI_LABELS},
    }
    return read_properties(pages, column_specs).withColumns(typed_cols)


def get_latest_kpis(decoded_df: DataFrame) -> DataFrame:
    """Return the most recently created decoded KPI page for each date."""
    return last_per_key(
        decoded_df.filter("date IS NOT NULL"), ["date"], ["created_time", "page_id"]
    )


def with_latest_flag(decoded_df: DataFrame) -> DataFrame:
    """Add an ``is_latest`` column that flags the most recently created KPI page for each date."""
    latest_df = get_latest_kpis(decoded_df).select(
        "page_id", lit(True).alias("is_latest")
    )
    return decoded_df.join(latest_df, "page_id", "left").fillna({"is_latest": False})
