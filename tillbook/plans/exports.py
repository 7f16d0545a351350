"""Report page exports. Each query reads back its output files and returns one row per page and property."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.jobs import exports, facts, kpis
from tillbook.jobs.run import Run
from tillbook.operators.kpis import platform_metrics
from tillbook.sinks import reports
from tillbook.sinks.pages import Report
from tillbook.sources.raw import DataDir


def _export_report(run: Run, report: Report, df: DataFrame) -> DataFrame:
    exports.export(run, report, df)
    return exports.get_page_files(run, report).properties()


def export_orders(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Export order facts that have no report page yet."""
    run = Run.backfill(spark, data_dir)
    return _export_report(
        run, reports.ORDER_REPORT, facts.ORDER_FACTS.without_pages(run)
    )


def export_sessions(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Export session facts as report pages."""
    run = Run.backfill(spark, data_dir)
    return _export_report(
        run, reports.SESSION_REPORT, facts.SESSION_FACTS.without_pages(run)
    )


def export_fulfilment(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Export fulfilment facts that have no report page yet, omitting the customer name."""
    run = Run.backfill(spark, data_dir)
    return _export_report(
        run, reports.FULFILMENT_REPORT, facts.FULFILMENT_FACTS.without_pages(run)
    )


def export_payouts(
    spark: SparkSession, data_dir: DataDir, run_date: date = date(2026, 1, 1)
) -> DataFrame:
    """Export payout facts that have no report page yet, including total fees."""
    run = Run.backfill(spark, data_dir)
    return _export_report(
        run,
        reports.build_payout_report(run_date),
        facts.PAYOUT_FACTS.without_pages(run),
    )


def export_daily_kpis(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Export a titled KPI page for each valid day that does not have one yet."""
    run = Run.backfill(spark, data_dir)
    kpis_df = kpis.build_accepted_kpis(run, kpis.build_validated_days(run))
    return _export_report(
        run,
        reports.KPI_REPORT,
        kpis_df.join(run.raw.stored_kpi_dates(), "date", "left_anti"),
    )


def export_platform_metrics(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Export long-format platform metrics as report pages."""
    run = Run.backfill(spark, data_dir)
    return _export_report(
        run,
        reports.PLATFORM_METRIC_REPORT,
        platform_metrics(kpis.get_effective_kpis(run)),
    )
