"""Export warehouse tables as report pages."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillbook.jobs.run import Run
from tillbook.session import run_concurrently
from tillbook.sinks import layout, reports
from tillbook.sinks.pages import PageFiles, Report
from tillbook.sinks.tables import LoadCounts, TableSpec


def get_page_files(run: Run, report: Report) -> PageFiles:
    return PageFiles(run.spark, run.warehouse.path("reports", report.name), report)


def export(run: Run, report: Report, df: DataFrame) -> LoadCounts:
    """Write a page for each row in the run's date range that has not been exported yet, and log the counts."""
    page_files = get_page_files(run, report)
    counts, _ = run_concurrently(
        run.spark, lambda: page_files.write(df, run.run_id, run.days), page_files.define
    )
    return run.warehouse.log_load(f"export_{report.name}", run.run_id, counts)


def export_tables(run: Run) -> dict[str, LoadCounts]:
    """Export the six warehouse tables for the run's date range."""
    table_reports = {
        layout.DAILY_KPIS: reports.KPI_REPORT,
        layout.PLATFORM_METRICS: reports.PLATFORM_METRIC_REPORT,
        layout.ORDER_FACTS: reports.ORDER_REPORT,
        layout.SESSION_FACTS: reports.SESSION_REPORT,
        layout.FULFILMENT_FACTS: reports.FULFILMENT_REPORT,
        layout.PAYOUT_FACTS: reports.build_payout_report(run.started_at.date()),
    }
    tasks = {
        report.name: partial(export_table, run, table, report)
        for table, report in table_reports.items()
    }
    return dict(zip(tasks, run_concurrently(run.spark, *tasks.values()), strict=True))


def export_table(run: Run, table: TableSpec, report: Report) -> LoadCounts:
    """Export a table's current rows for the run's date range, skipping KPI rows that were imported from pages."""
    df = run.warehouse.read(table, run.days)
    if table == layout.DAILY_KPIS:
        df = df.filter(col("origin") != layout.FROM_PAGE)
    return export(run, report, df)
