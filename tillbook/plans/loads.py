"""Fact table loads, the nightly run and load audit queries."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from tillbook.days import ONE_DAY, DayRange
from tillbook.jobs import facts, ingest, nightly, nights, screening
from tillbook.jobs.run import Run
from tillbook.operators import audit
from tillbook.sinks import layout
from tillbook.sources.raw import DataDir, RawData
from tillbook.sources.records import ORDERS

_ORDER_SUMMARY_COLUMNS = (
    "order_id",
    "fetch_seq",
    "business_date",
    "financial_status",
    "total_price",
)


def order_facts(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Idempotently load and return each order's customer, location, categories and timing."""
    run = Run.backfill(spark, data_dir)
    facts.load_order_facts(run)
    return (
        run.warehouse.insert_only(layout.ORDER_FACTS)
        .read()
        .drop(*layout.CUSTOMER_HISTORY)
    )


def session_facts(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Idempotently load and return one converted session per order, with channel, campaign and location."""
    run = Run.backfill(spark, data_dir)
    facts.load_session_facts(run)
    return run.warehouse.insert_only(layout.SESSION_FACTS).read()


def fulfilment_facts(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Idempotently load and return each print order's cost, margin, lead time, provider and shipping zone."""
    run = Run.backfill(spark, data_dir)
    facts.load_fulfilment_facts(run)
    return run.warehouse.insert_only(layout.FULFILMENT_FACTS).read()


def payout_facts(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Idempotently load and return each payout's gross amount, fees, refunds, adjustments and net amount."""
    run = Run.backfill(spark, data_dir)
    facts.load_payout_facts(run)
    return run.warehouse.insert_only(layout.PAYOUT_FACTS).read()


def nightly_run(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Backfill all six jobs, stopping before the last and then resuming, and return a summary of each table."""
    run = Run.backfill(spark, data_dir)
    nightly.run_nightly(run, set(nightly.JOB_NAMES) - {layout.PLATFORM_METRICS.name})
    _run_all_jobs(run)
    return nightly.summarize_tables(run.warehouse)


def ingest_and_run(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Run all jobs before and after ingesting saved responses, and return daily control totals for the six tables."""
    initial_run = Run.backfill(spark, data_dir)
    _run_all_jobs(initial_run)
    rerun = replace(initial_run, run_id=f"{initial_run.run_id}-again")
    ingest.ingest_all(
        rerun, ingest.archived(rerun, "all", rerun.raw.table("saved_responses"))
    )
    _run_all_jobs(rerun)
    return nightly.compute_control_totals(rerun)


def daily_run_sequence(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Replay nightly runs on point-in-time data, restarting once, and return control totals for each run's inserts."""
    run = Run.backfill(spark, data_dir)
    if date_range := nights.order_span(run.raw):
        midpoint = date_range.first + (date_range.last - date_range.first) // 2
        for start, end in (
            (date_range.first, midpoint),
            (midpoint + ONE_DAY, date_range.last),
        ):
            if start <= end:
                nights.replay_nightly_runs(
                    replace(
                        run, days=DayRange(start, end), run_id=f"nights-from-{start}"
                    )
                )
    run_dates_df = run.warehouse.read(layout.NIGHT_AUDIT).select("date").distinct()
    return (
        run_dates_df.withColumn("job_name", explode(lit(list(nightly.JOB_NAMES))))
        .join(
            nightly.compute_control_totals(run).drop("added_count", "category_count"),
            ["date", "job_name"],
            "left",
        )
        .fillna(0)
    )


def _run_all_jobs(run: Run) -> None:
    statuses = nightly.run_nightly(run)
    if set(statuses.values()) != {nightly.SUCCEEDED}:
        raise RuntimeError(f"The nightly run did not complete: {statuses}")


def quarantine_rows(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Quarantine invalid orders, print orders and payouts, and return them with their rejection reasons."""
    run = Run.backfill(spark, data_dir)
    screening.split_valid_and_quarantined(run)
    quarantined_dfs = (
        run.warehouse.quarantine(source.table).read()
        for source in screening.REPORT_SOURCES.values()
    )
    return reduce(DataFrame.union, quarantined_dfs).select(
        "source_table", "fetch_seq", "record_id", "reason"
    )


def append_new_rows(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Load orders into an insert-only table, keeping the first version per key, and return its contents."""
    return screening.load_first_seen_orders(Run.backfill(spark, data_dir)).read()


def load_audit(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Audit each daily load, accounting for every row as inserted, skipped or failed."""
    return screening.audit_daily_loads(Run.backfill(spark, data_dir)).read()


def first_row_per_key(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Deduplicate orders, keeping the first version received."""
    return ORDERS.first(RawData(spark, data_dir).copies(ORDERS)).select(
        *_ORDER_SUMMARY_COLUMNS
    )


def rows_not_stored(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the current orders that have no stored page yet."""
    raw = RawData(spark, data_dir)
    return audit.find_missing_rows(
        raw.orders(), raw.stored_keys("orders"), ORDERS.key
    ).select(*_ORDER_SUMMARY_COLUMNS)
