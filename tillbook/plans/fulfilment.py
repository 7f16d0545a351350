"""Queries for print order fulfilment and cost of goods sold (COGS)."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.days import ALL_DAYS, DayRange
from tillbook.operators import fulfilment, linkage, production
from tillbook.sources.raw import DataDir, RawData


def _read_shop_orders(
    raw: RawData, shop_id: int | None, date_range: DayRange = ALL_DAYS
) -> DataFrame:
    return raw.shop(shop_id).only(raw.print_orders(date_range))


def primary_shop_orders(
    spark: SparkSession, data_dir: DataDir, shop_id: int | None = None
) -> DataFrame:
    """Return print orders for the given shop, defaulting to the first shop listed."""
    return _read_shop_orders(RawData(spark, data_dir), shop_id).select(
        "order_id", "shop_id", "business_date"
    )


def fulfilment_in_range(
    spark: SparkSession,
    data_dir: DataDir,
    date_range: DayRange = DayRange(date(2025, 11, 1), date(2025, 11, 30)),
    shop_id: int | None = None,
) -> DataFrame:
    """Return a shop's print orders within a business date range."""
    orders_df = _read_shop_orders(RawData(spark, data_dir), shop_id, date_range)
    return orders_df.select(
        "order_id", "shop_id", "created_at", "business_date", "status"
    )


def fulfilment_on_day(
    spark: SparkSession, data_dir: DataDir, date_range: DayRange = ALL_DAYS
) -> DataFrame:
    """Return each print order's cost date for each date basis (creation and production)."""
    cost_dates_df = production.filter_by_cost_date(
        RawData(spark, data_dir).print_orders(), date_range
    )
    return cost_dates_df.select("order_id", "date_basis", "date")


def fulfilment_cogs(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each print order's product cost, shipping cost and tax, in dollars."""
    return (
        RawData(spark, data_dir).print_orders().select("order_id", *fulfilment.costs())
    )


def fulfilment_margins(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute COGS, profit and margins for each print order."""
    return (
        RawData(spark, data_dir)
        .print_orders()
        .select("order_id", *fulfilment.financial_columns())
    )


def fulfilment_lead_time(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute each print order's lead time in hours from creation to production, with a speed rating."""
    return (
        RawData(spark, data_dir)
        .print_orders()
        .select("order_id", *fulfilment.lead_time())
    )


def fulfilment_category(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each print order's product titles, blueprints and keyword-based category."""
    raw = RawData(spark, data_dir)
    return fulfilment.catalogue_details(
        raw.print_orders(), raw.table("fulfilment_catalogue")
    )


def fulfilment_routing(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each print order's provider, recipient and shipping zone."""
    return (
        RawData(spark, data_dir)
        .print_orders()
        .select("order_id", *fulfilment.routing_columns())
    )


def provider_names(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each print order's provider ID and name."""
    return (
        RawData(spark, data_dir)
        .print_orders()
        .select("order_id", "print_provider", fulfilment.provider_name())
    )


def shipping_zone(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Classify each print order as domestic or international."""
    return (
        RawData(spark, data_dir)
        .print_orders()
        .select("order_id", fulfilment.shipping_zone())
    )


def daily_cogs(
    spark: SparkSession, data_dir: DataDir, shop_id: int | None = None
) -> DataFrame:
    """Compute a shop's COGS by creation date and by production date, with and without shipping and tax."""
    return production.compute_daily_cogs(
        _read_shop_orders(RawData(spark, data_dir), shop_id)
    )


def daily_cogs_range(
    spark: SparkSession, data_dir: DataDir, shop_id: int | None = None
) -> DataFrame:
    """Return a shop's minimum and maximum print order COGS per creation date."""
    cogs_df = production.compute_daily_cogs(
        _read_shop_orders(RawData(spark, data_dir), shop_id), [production.CREATED]
    )
    return cogs_df.select("date", "min_order_cogs", "max_order_cogs")


def product_margins(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute monthly units, revenue, cost and margin for each printed product."""
    raw = RawData(spark, data_dir)
    return production.product_margins(
        raw.print_orders(), raw.table("fulfilment_catalogue")
    )


def shipping_recovery(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute the share of shipping costs recovered from buyers, per month and zone."""
    return production.shipping_recovery(RawData(spark, data_dir).print_orders())


def provider_scorecard(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Summarize lead time, cost and margin per print provider and month."""
    return production.provider_scorecard(RawData(spark, data_dir).print_orders())


def production_backlog(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute each provider's end-of-day backlog of print orders awaiting production."""
    return production.compute_production_backlog(
        RawData(spark, data_dir).print_orders()
    )


def order_profitability(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute each store order's profit after tax, refunds, fees and COGS."""
    raw = RawData(spark, data_dir)
    return linkage.order_profitability(raw.orders(), raw.print_orders())


def fulfilment_reconciliation(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find store orders with no print order, and print orders that are unlinked, orphaned or duplicated."""
    raw = RawData(spark, data_dir)
    return linkage.reconcile_print_orders(raw.orders(), raw.print_orders())
