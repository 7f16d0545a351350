"""Queries on individual store orders."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.days import DayRange
from tillbook.functions.times import parse_date_prefix
from tillbook.operators import changes, exchange, orders, products
from tillbook.operators.customers import with_customer_type
from tillbook.sources.pages import decode_order_pages
from tillbook.sources.raw import DataDir, RawData
from tillbook.sources.records import ORDERS


def orders_in_range(
    spark: SparkSession,
    data_dir: DataDir,
    date_range: DayRange = DayRange.half_open(date(2025, 10, 1), date(2025, 12, 1)),
) -> DataFrame:
    """Return orders within a business date range, regardless of the UTC offset in their source timestamps."""
    orders_df = (
        RawData(spark, data_dir)
        .orders(date_range)
        .withColumn("written_date", parse_date_prefix("written_at"))
    )
    return orders_df.select(
        "order_id", "created_at", "business_date", "written_date", "total_price"
    )


def order_financials(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each order's total, subtotal, tax, shipping, discount and net revenue."""
    return (
        RawData(spark, data_dir)
        .orders()
        .select("order_id", *orders.financial_columns())
    )


def order_value_band(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Classify each order's total as low, medium or high."""
    return (
        RawData(spark, data_dir)
        .orders()
        .select("order_id", "total_price", orders.value_band())
    )


def order_flags(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each order's statuses, tags, line item count and refund flag."""
    return RawData(spark, data_dir).orders().select("order_id", *orders.flags())


def order_geography(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each order's shipping destination."""
    return RawData(spark, data_dir).orders().select("order_id", *orders.place())


def country_timezones(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Infer the buyer's time zone from each order's country."""
    return (
        RawData(spark, data_dir)
        .orders()
        .select("order_id", orders.country(), orders.buyer_timezone())
    )


def customer_identity(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each order's buyer email, name, location and time zone, coalesced from the available fields."""
    identity_cols = [*orders.buyer(), *orders.place(), orders.buyer_timezone()]
    return RawData(spark, data_dir).orders().select("order_id", *identity_cols)


def order_processing_days(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute the number of whole days from each order to its first successful shipment."""
    shipped_at = orders.shipped_at().alias("shipped_at")
    return (
        RawData(spark, data_dir)
        .orders()
        .select("order_id", shipped_at, orders.processing_days())
    )


def order_categories(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Derive each order's product categories from product types and tags."""
    raw = RawData(spark, data_dir)
    return products.order_categories(raw.orders(), raw.products())


def order_customer_type(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Classify each order's customer as guest, new or returning."""
    classified_df = with_customer_type(RawData(spark, data_dir).orders())
    return classified_df.select(
        "order_id", "customer_id", "first_order_at", "customer_type"
    )


def attach_fx_rate(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the EUR exchange rate as of each order's date and the order total in EUR."""
    raw = RawData(spark, data_dir)
    return exchange.order_totals_in_eur(raw.orders(), raw.quotes())


def order_status_history(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Build the change history of each order's payment status, shipping status and total."""
    return changes.build_status_history(
        ORDERS.usable(RawData(spark, data_dir).copies(ORDERS))
    )


def duplicate_order_suspects(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find likely duplicate checkouts submitted under different order IDs."""
    return changes.find_suspected_duplicates(RawData(spark, data_dir).orders())


def stored_order_drift(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find stored order pages that no longer match the source."""
    raw = RawData(spark, data_dir)
    return changes.stored_order_drift(
        decode_order_pages(raw.table("fact_pages")), raw.orders()
    )
