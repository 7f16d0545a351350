"""Sales queries by day and by market."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.days import DayRange
from tillbook.jobs.kpis import record_alerts
from tillbook.jobs.run import Run
from tillbook.operators import changes, markets, sales
from tillbook.session import materialize
from tillbook.sources.raw import DataDir, RawData
from tillbook.sources.records import ORDERS


def daily_sales(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute daily gross sales, order count, average order value, shipping, discounts, refunds and estimated fees."""
    return sales.daily_sales(RawData(spark, data_dir).orders())


def daily_shipping(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return daily shipping charges paid by buyers."""
    return daily_sales(spark, data_dir).select("date", "shipping")


def daily_deductions(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return daily discounts and refunds as negative amounts."""
    return daily_sales(spark, data_dir).select("date", "discounts", "refunds")


def daily_payment_fees(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return estimated payment fees per day."""
    return daily_sales(spark, data_dir).select("date", "order_count", "fees")


def fill_empty_days(
    spark: SparkSession,
    data_dir: DataDir,
    date_range: DayRange = DayRange(date(2024, 12, 1), date(2026, 1, 31)),
) -> DataFrame:
    """Return zero-filled daily sales for the date range, including dates before the first order and after the last."""
    return sales.daily_sales(RawData(spark, data_dir).orders(), date_range)


def daily_new_returning(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count distinct new customers, distinct returning customers and guest orders per day."""
    daily_df = sales.aggregate_daily_sales_and_customers(
        RawData(spark, data_dir).orders()
    )
    return daily_df.select("date", *sales.CUSTOMER_MEASURES, "guest_orders")


def validate_daily_sales(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return daily sales with a validation status, and write an alert for each rejected day."""
    run = Run.backfill(spark, data_dir)
    daily_df = sales.daily_sales(run.raw.orders()).select(
        "date", "order_count", "gross_sales", "aov"
    )
    validated_df = materialize(sales.with_validation_status(daily_df))
    record_alerts(run, validated_df)
    return validated_df


def daily_order_summary(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute daily order count, revenue and average order value based on the total charged."""
    return sales.daily_order_summary(RawData(spark, data_dir).orders())


def late_arrival_impact(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Measure the daily impact of late-arriving orders and updates missed by the next morning's run."""
    return changes.late_arrival_impact(
        ORDERS.usable(RawData(spark, data_dir).copies(ORDERS))
    )


def kpi_trends(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute rolling, month-to-date and week-over-week sales per country."""
    return markets.sales_trends(RawData(spark, data_dir).orders())


def order_volume_anomalies(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Detect days when a country's order count deviates from its recent baseline."""
    return markets.detect_volume_anomalies(RawData(spark, data_dir).orders())


def geo_sales_rollup(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Roll up orders, customers and revenue by city, province and country, with a grand total."""
    return markets.rollup_sales_by_location(RawData(spark, data_dir).orders())


def approx_order_value_quantiles(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute the approximate median and upper quantiles of order value per month and country."""
    return markets.compute_order_value_quantiles(RawData(spark, data_dir).orders())
