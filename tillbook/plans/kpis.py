"""Daily KPI and profit queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.days import DayRange
from tillbook.jobs import kpis as kpi_jobs
from tillbook.jobs import restatement
from tillbook.jobs.exports import export_table
from tillbook.jobs.ingest import ingest_all
from tillbook.jobs.run import Run
from tillbook.operators import kpis
from tillbook.operators.production import FULL_COST
from tillbook.operators.sales import filter_valid_days, daily_sales
from tillbook.session import run_concurrently, materialize
from tillbook.sinks import layout, reports
from tillbook.sources.pages import KPI_LABELS, decode_kpi_pages
from tillbook.sources.raw import DataDir, RawData
from tillbook.sources.responses import FULFILMENT_ENDPOINT, ORDER_ENDPOINT


def daily_kpis(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Idempotently load and return sales, customer, ad, COGS and profit KPIs for each valid day."""
    run = Run.backfill(spark, data_dir)
    kpi_jobs.load_daily_kpis(run)
    return run.warehouse.read(layout.DAILY_KPIS).drop("origin")


def platform_metrics(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Unpivot the stored daily KPIs into labelled metrics, load them idempotently and return the table."""
    run = Run.backfill(spark, data_dir)
    kpi_jobs.load_platform_metrics(run)
    return run.warehouse.read(layout.PLATFORM_METRICS)


def restate_days(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Recompute days that were stored without sales and return the KPIs with their restatement outcomes."""
    run = Run.backfill(spark, data_dir)
    restatement.restate_days(run)
    return restatement.with_outcomes(
        run, run.warehouse.read(layout.DAILY_KPIS).select("date", *KPI_LABELS)
    )


def restate_reports(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Ingest the saved responses and compare each KPI's prior value with its restated value in every table and page."""
    run = Run.backfill(spark, data_dir)
    kpi_jobs.load_daily_kpis(run)
    stored_kpis_df = run.warehouse.read(layout.DAILY_KPIS)
    kpi_jobs.load_platform_metrics(run, stored_kpis_df)
    before_df, date_rows, *_ = run_concurrently(
        spark,
        lambda: materialize(restatement.unpivot_kpis(run, "old_value")),
        stored_kpis_df.select("date").collect,
        lambda: export_table(run, layout.DAILY_KPIS, reports.KPI_REPORT),
        lambda: export_table(
            run, layout.PLATFORM_METRICS, reports.PLATFORM_METRIC_REPORT
        ),
        lambda: ingest_all(
            run, run.raw.table("saved_responses"), [ORDER_ENDPOINT, FULFILMENT_ENDPOINT]
        ),
    )
    restatement.restate_days(run, [row.date for row in date_rows])
    joined_df = restatement.with_outcomes(run, before_df).join(
        restatement.reconcile_measures(run), ["date", "measure"]
    )
    return joined_df.select(
        "date", "measure", "outcome", joined_df.colRegex("`.*_value`")
    )


def kpis_in_range(
    spark: SparkSession,
    data_dir: DataDir,
    date_range: DayRange = DayRange(date(2023, 1, 1), date(2024, 12, 31)),
) -> DataFrame:
    """Return the stored KPIs within a date range."""
    return kpi_jobs.get_effective_kpis(Run.reading(spark, data_dir)).filter(
        date_range.covers("date")
    )


def _compute_daily_profit(raw: RawData) -> DataFrame:
    daily_costs_df = FULL_COST.daily_costs(raw.shop().only(raw.print_orders()))
    daily_df = kpis.with_ads_and_costs(
        filter_valid_days(daily_sales(raw.orders())), raw.ad_days(), daily_costs_df
    )
    return kpis.with_profit(daily_df, raw.quotes())


def daily_profit(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute each valid day's profit in USD and EUR from sales, currency-converted ad spend and COGS."""
    cols = ["gross_sales", "ad_spend", "cogs", "exchange_rate", "fx_fallback"]
    return _compute_daily_profit(RawData(spark, data_dir)).select(
        "date", *cols, "ad_spend_usd", "profit_usd", "profit_eur"
    )


def profit_and_loss_rollup(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Roll up profit and loss by month, quarter and year, with a grand total."""
    return kpis.profit_and_loss(_compute_daily_profit(RawData(spark, data_dir)))


def stale_kpi_days(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find the stored KPI dates and measures that a restatement would change."""
    return restatement.find_stale_measures(Run.reading(spark, data_dir))


def missing_kpi_days(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find date gaps in the stored KPI pages and summarize the orders in each gap."""
    raw = RawData(spark, data_dir)
    return kpis.find_kpi_gaps(decode_kpi_pages(raw.table("kpi_pages")), raw.orders())
