"""Queries about how figures move after they were first reported."""

from __future__ import annotations

import logging
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillbook.jobs import closing, restatement
from tillbook.jobs.ingest import ingest_all
from tillbook.jobs.kpis import load_daily_kpis
from tillbook.jobs.run import Run
from tillbook.operators.changes import unpivot_report
from tillbook.operators.production import FULL_COST
from tillbook.operators.sales import ORDER_AMOUNTS
from tillbook.plans import Query, customers, kpis, payouts, sales
from tillbook.session import run_concurrently, materialize
from tillbook.sources.raw import DataDir, RawData, WithWarehouse
from tillbook.sources.records import ORDERS, PRINT_ORDERS

logger = logging.getLogger(__name__)

# The reports that are compared before and after an ingest, with their keys.
_COMPARED_REPORTS = {
    sales.daily_sales: ["date"],
    kpis.daily_profit: ["date"],
    payouts.daily_payout_summary: ["date", "currency"],
    customers.category_refund_rates: ["category"],
    customers.customer_lifetime_value: ["customer_id"],
}

# What those reports and the KPI job read of the two large tables.
_ATTRIBUTION_COLUMNS = ("landing_site", "referring_site", "source_name")
_REPORTED_COLUMNS = {
    ORDERS: (
        "business_date",
        "customer_id",
        "created_at",
        *ORDER_AMOUNTS,
        "has_refund",
        "line_items",
        *_ATTRIBUTION_COLUMNS,
    ),
    PRINT_ORDERS: ("business_date", "shop_id", "store_order_id", *FULL_COST.inputs),
}


def month_end_close(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """The postings of every month's close: its own figures, and adjustments for what came late or changed."""
    run = Run.backfill(spark, data_dir)
    closing.close_books(run)
    return closing.read_postings(run.warehouse)


def reports_after_ingest(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Every figure of five reports on a filled warehouse, before and after the saved responses were ingested."""
    run = Run.backfill(spark, data_dir)
    folders = WithWarehouse(
        run.raw.raw_folder, run.warehouse.folder, run.raw.screened(_REPORTED_COLUMNS)
    )
    run = replace(run, raw=RawData(spark, folders))
    before, _ = run_concurrently(
        spark,
        lambda: _snapshot_report_metrics(spark, folders, "value_before"),
        lambda: load_daily_kpis(run),
    )
    ingest_all(run, run.raw.table("saved_responses"))
    after, stale = run_concurrently(
        spark,
        lambda: _snapshot_report_metrics(spark, folders, "value_after"),
        lambda: restatement.find_days_to_restate(run),
    )
    logger.info(
        "%d KPI days are to be restated: %s", len(stale), " ".join(map(str, stale))
    )
    return before.join(after, ["report", "row_key", "measure"], "full")


def _snapshot_report_metrics(
    spark: SparkSession, data_dir: DataDir, value: str
) -> DataFrame:
    def as_it_stands(report: Query) -> DataFrame:
        figures = unpivot_report(
            report(spark, data_dir), _COMPARED_REPORTS[report], value
        )
        return materialize(figures.select(lit(report.__name__).alias("report"), "*"))

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, *(partial(as_it_stands, each) for each in _COMPARED_REPORTS)
        ),
    )
