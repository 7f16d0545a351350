"""Jobs that load the daily KPIs and their long-format platform metrics."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, lit

from tillbook.jobs.run import Run
from tillbook.operators.copies import first_per_key
from tillbook.operators.kpis import platform_metrics, with_ads_and_costs, with_profit
from tillbook.operators.sales import (
    aggregate_daily_sales_and_customers,
    with_validation_status,
)
from tillbook.session import run_concurrently, materialize
from tillbook.sinks import layout
from tillbook.sinks.tables import LoadCounts
from tillbook.sources.ads import get_rejected_ad_responses
from tillbook.sources.pages import KPI_LABELS
from tillbook.sources.records import ORDERS, PRINT_ORDERS
from tillbook.sources.responses import find_failed_fetch_days


def build_validated_days(run: Run, failed_days: DataFrame | None = None) -> DataFrame:
    """Return sales, customers, ads, cost of goods and sales validation status for each day of the run."""

    def build_daily_costs() -> DataFrame:
        if run.shares_orders and not run.days.bounded:
            return run.costs.daily_costs(run.shop.only(run.outlines(PRINT_ORDERS)))
        # Costs use the date reported by the service, which can differ from the business date.
        date_filter = (
            PRINT_ORDERS.written_near(run.days, run.costs.time_field)
            if run.days.bounded
            else None
        )
        daily_costs = run.costs.daily_costs(
            run.shop.only(run.current(PRINT_ORDERS, date_filter))
        )
        # A bounded run has to wait for the customer history, so materialize the costs in the meantime.
        return materialize(daily_costs) if run.days.bounded else daily_costs

    orders, *ads_and_costs = run_concurrently(
        run.spark, run.order_history, run.raw.ad_days, build_daily_costs
    )
    daily_sales = with_validation_status(
        aggregate_daily_sales_and_customers(orders, run.days), failed_days=failed_days
    )
    return with_ads_and_costs(daily_sales, *ads_and_costs)


def build_accepted_kpis(
    run: Run, validated_days: DataFrame, quotes: DataFrame | None = None
) -> DataFrame:
    """Return the days that passed validation, with their exchange rate and profit."""
    return with_profit(
        validated_days.filter("is_valid"),
        run.raw.quotes() if quotes is None else quotes,
    )


def record_alerts(run: Run, validated_days: DataFrame) -> int:
    """Record an alert once per rejected day, with its reason and metrics, and return the number of rejected days."""
    return (
        run.warehouse.insert_only(layout.DAY_ALERTS)
        .load(validated_days.filter("NOT is_valid"), run.run_id)
        .total
    )


def quarantine_ad_responses(run: Run) -> None:
    """Quarantine the invalid ad responses in the run's date range."""
    responses = run.raw.table("ad_responses").filter(run.days.covers("request_date"))
    run.warehouse.quarantine("ad_responses").load(
        get_rejected_ad_responses(responses), run.run_id
    )


def store_validated_days(
    run: Run, validated_days: DataFrame, quotes: DataFrame | None = None
) -> LoadCounts:
    """Insert the valid days that are not loaded yet. Each rejected day counts as failed and gets an alert."""
    validated_days = materialize(validated_days)
    accepted = build_accepted_kpis(run, validated_days, quotes).withColumn(
        "origin", lit(layout.FROM_JOB)
    )
    counts, rejected_count = run_concurrently(
        run.spark,
        lambda: run.warehouse.insert_only(layout.DAILY_KPIS).load(
            accepted, run.run_id, run.raw.stored_kpi_dates()
        ),
        lambda: record_alerts(run, validated_days),
    )
    return run.warehouse.log_load(
        layout.DAILY_KPIS.name, run.run_id, replace(counts, failed=rejected_count)
    )


def load_daily_kpis(run: Run) -> LoadCounts:
    """Load the KPIs for the run's date range. If order responses were ingested, reject days whose fetch failed."""
    fetch_log = run.warehouse.insert_only(layout.build_fetch_log_spec(ORDERS))
    failed_days = (
        find_failed_fetch_days(fetch_log.read()) if fetch_log.files.exists() else None
    )
    counts, *_ = run_concurrently(
        run.spark,
        lambda: store_validated_days(run, build_validated_days(run, failed_days)),
        lambda: run.quarantine(ORDERS),
        lambda: run.quarantine(PRINT_ORDERS),
        lambda: quarantine_ad_responses(run),
    )
    return counts


def get_effective_kpis(run: Run) -> DataFrame:
    """Return one KPI row per stored day, by source precedence: restatement, then report page, then job output."""
    page_kpis = run.raw.stored_kpis().withColumn("origin", lit(layout.FROM_PAGE))
    computed_kpis = run.warehouse.read(layout.DAILY_KPIS).filter(
        col("origin") != layout.FROM_PAGE
    )
    precedence = array_position(
        lit([layout.FROM_RESTATEMENT, layout.FROM_PAGE, layout.FROM_JOB]), col("origin")
    )
    all_kpis = computed_kpis.unionByName(
        page_kpis, allowMissingColumns=True
    ).withColumn("precedence", precedence)
    return first_per_key(all_kpis, ["date"], ["precedence"]).select("date", *KPI_LABELS)


def load_platform_metrics(run: Run, daily_kpis: DataFrame | None = None) -> LoadCounts:
    """Load the run's daily KPIs in long format, each labelled metric once. Defaults to the effective KPIs."""
    metrics = platform_metrics(
        (get_effective_kpis(run) if daily_kpis is None else daily_kpis).filter(
            run.days.covers("date")
        )
    )
    counts = run.warehouse.insert_only(layout.PLATFORM_METRICS).load(
        metrics, run.run_id
    )
    return run.warehouse.log_load(layout.PLATFORM_METRICS.name, run.run_id, counts)
