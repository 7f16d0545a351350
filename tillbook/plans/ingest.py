"""Queries that parse saved API responses and stored pages, and apply incremental updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillbook.jobs import ingest
from tillbook.jobs.kpis import quarantine_ad_responses
from tillbook.jobs.run import Run
from tillbook.operators.copies import split_by_fetch_seq
from tillbook.operators.history import diff_history, with_order_history
from tillbook.session import run_concurrently
from tillbook.sources import drift, pages, responses
from tillbook.sources.raw import DataDir, RawData
from tillbook.sources.records import ORDERS
from tillbook.sources.responses import (
    FULFILMENT_ENDPOINT,
    ORDER_ENDPOINT,
    PAYOUT_ENDPOINT,
    PRODUCT_ENDPOINT,
    Endpoint,
)


def _archive_responses(run: Run, endpoint: Endpoint) -> DataFrame:
    responses_df = run.raw.table("saved_responses").filter(
        col("endpoint") == endpoint.name
    )
    return ingest.archived(run, endpoint.name, responses_df)


def _ingested(spark: SparkSession, data_dir: DataDir, endpoint: Endpoint) -> DataFrame:
    run = Run.backfill(spark, data_dir)
    return endpoint.kind.typed(
        ingest.ingest(run, _archive_responses(run, endpoint), endpoint).read()
    )


def _read_incoming_orders(run: Run) -> DataFrame:
    return ingest.ingest_and_get_latest(
        run, run.raw.table("saved_responses"), ORDER_ENDPOINT
    )


def scan_store_orders(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the latest version of each order in the saved responses."""
    return _ingested(spark, data_dir, ORDER_ENDPOINT).select(
        "order_id",
        "fetch_seq",
        "created_at",
        "customer_id",
        "financial_status",
        "landing_site",
        "shipping_address.country",
        "subtotal_price",
        "total_price",
        "shipping_total",
        "refund_total",
        "line_count",
        "copy_count",
    )


def scan_products(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Merge the saved product responses into the product table and return its contents."""
    run = Run.backfill(spark, data_dir)
    return ingest.merge_products(run, _archive_responses(run, PRODUCT_ENDPOINT)).read()


def scan_fulfilment_orders(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the latest version of each print order from saved responses, with or without a response envelope."""
    return _ingested(spark, data_dir, FULFILMENT_ENDPOINT).select(
        "order_id",
        "fetch_seq",
        "shop_id",
        "created_at",
        col("produced_at").alias("sent_to_production_at"),
        "status",
        "store_order_id",
        "price_cents",
        "cost_cents",
        "line_count",
    )


def scan_payouts(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the latest version of each payout, skipping saved responses that contain errors."""
    return _ingested(spark, data_dir, PAYOUT_ENDPOINT).select(
        "payout_id",
        "fetch_seq",
        "issued_at",
        "status",
        "transaction_type",
        "currency",
        "gross_sales",
        "processing_fee",
        "refunds_gross",
        "net_amount",
    )


def scan_ad_insights(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the latest reported ad spend, reach and clicks for each day."""
    return RawData(spark, data_dir).ad_days().drop("purchase_value", "roas")


def daily_ad_metrics(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Quarantine invalid responses and return daily ad metrics, including return on ad spend (ROAS)."""
    run = Run.backfill(spark, data_dir)
    quarantine_ad_responses(run)
    return run.raw.ad_days()


def scan_fx_rates(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the EUR exchange rate for each date that has a quote."""
    return RawData(spark, data_dir).quotes()


def scan_kpi_pages(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Parse each stored KPI page into a date and 13 measures, flagging the latest page per date."""
    decoded_df = pages.decode_kpi_pages(RawData(spark, data_dir).table("kpi_pages"))
    return pages.with_latest_flag(decoded_df).drop("created_time")


def scan_payout_pages(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Parse each stored payout page into a typed row."""
    return pages.decode_payout_pages(RawData(spark, data_dir).table("fact_pages"))


def fetch_health(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Summarize fetches per endpoint and day, distinguishing failures from valid empty responses."""
    return responses.summarize_fetch_health(
        RawData(spark, data_dir).table("saved_responses")
    )


def response_schema_drift(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report each saved response field's observed types and when it was present or missing."""
    return drift.profile_fields(RawData(spark, data_dir).table("saved_responses"))


def upsert_store_orders(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Upsert orders from the saved responses and return each stored order with its change type."""
    run = Run.backfill(spark, data_dir)
    table, updates_df = run_concurrently(
        spark, lambda: ingest.seed_orders(run), lambda: _read_incoming_orders(run)
    )
    ingest.upsert_orders(table, updates_df)
    return ORDERS.typed(table.read()).select(
        "order_id",
        "fetch_seq",
        "business_date",
        "financial_status",
        "total_price",
        "refund_total",
        "change",
    )


def refresh_changed_days(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Recompute only the dates affected by the saved responses and return the daily sales table."""
    run = Run.backfill(spark, data_dir)
    sales_table, orders_table, updates_df = run_concurrently(
        spark,
        lambda: ingest.seed_daily_sales(run),
        lambda: ingest.seed_orders(run),
        lambda: _read_incoming_orders(run),
    )
    ingest.refresh_changed_days(sales_table, orders_table, updates_df)
    return sales_table.read()


def maintain_customer_history(
    spark: SparkSession, data_dir: DataDir, batch_count: int = 3
) -> DataFrame:
    """Ingest saved responses in batches and return the history per customer and order date, with change types."""
    run = Run.backfill(spark, data_dir)
    responses_df = run.raw.table("saved_responses").filter(
        col("endpoint") == ORDER_ENDPOINT.name
    )
    history, batches = run_concurrently(
        spark, run.history, lambda: split_by_fetch_seq(responses_df, batch_count)
    )
    before_df = with_order_history(history.read())
    for batch_df in batches:
        ingest.ingest(run, batch_df, ORDER_ENDPOINT)
        run.history()
    return diff_history(before_df, with_order_history(history.read()))
