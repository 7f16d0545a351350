"""Orchestrate all six jobs as a single nightly run or backfill."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection
from dataclasses import replace
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    size,
)

from tillbook.functions.money import money_sum
from tillbook.jobs import facts, kpis
from tillbook.jobs.run import Run
from tillbook.operators.customers import RETURNING_CUSTOMER
from tillbook.session import run_concurrently
from tillbook.sinks import layout
from tillbook.sinks.tables import LOAD_ID, LoadCounts, TableSpec
from tillbook.sinks.warehouse import Warehouse

logger = logging.getLogger(__name__)

SUCCEEDED = "succeeded"
FAILED = "failed"
BLOCKED = "blocked"


class Job(NamedTuple):
    table: TableSpec
    load: Callable[[Run], LoadCounts]

    @property
    def name(self) -> str:
        return self.table.name


# Chains run concurrently. Within a chain, each job reads the table written by the previous job.
CHAINS = (
    (
        Job(layout.DAILY_KPIS, kpis.load_daily_kpis),
        Job(layout.PLATFORM_METRICS, kpis.load_platform_metrics),
    ),
    (Job(layout.ORDER_FACTS, facts.load_order_facts),),
    (Job(layout.SESSION_FACTS, facts.load_session_facts),),
    (Job(layout.FULFILMENT_FACTS, facts.load_fulfilment_facts),),
    (Job(layout.PAYOUT_FACTS, facts.load_payout_facts),),
)
JOB_NAMES = tuple(job.name for chain in CHAINS for job in chain)

_JOBS_READING_ORDERS = {
    layout.DAILY_KPIS.name,
    layout.ORDER_FACTS.name,
    layout.SESSION_FACTS.name,
}

# The amount column of each table whose daily sum is used to reconcile two loads.
_CONTROL_TOTAL_COLUMNS = {
    layout.DAILY_KPIS: "profit_usd",
    layout.PLATFORM_METRICS: "amount",
    layout.ORDER_FACTS: "total_revenue",
    layout.SESSION_FACTS: "order_value",
    layout.FULFILMENT_FACTS: "total_cogs",
    layout.PAYOUT_FACTS: "net_amount",
}


def run_nightly(run: Run, job_names: Collection[str] = JOB_NAMES) -> dict[str, str]:
    """Run the named jobs and return the final status of each.

    A failed job blocks only its downstream jobs. Jobs that have already succeeded for the same run id
    and date range are skipped, so calling this again resumes an interrupted run.
    """
    if unknown := set(job_names) - set(JOB_NAMES):
        raise ValueError(
            f"Unknown jobs {sorted(unknown)}; choose from {list(JOB_NAMES)}."
        )
    run = replace(run, shares_orders=len(_JOBS_READING_ORDERS & set(job_names)) > 1)
    chains = [
        partial(_run_chain, run, [job for job in chain if job.name in job_names])
        for chain in CHAINS
    ]
    _, *chain_statuses = run_concurrently(
        run.spark, partial(_backfill_customer_history, run), *chains
    )
    return {
        name: status for statuses in chain_statuses for name, status in statuses.items()
    }


def _backfill_customer_history(run: Run) -> None:
    """Populate the customer history to speed up the next nightly run. The backfill itself does not need it."""
    if run.shares_orders and not run.days.bounded:
        try:
            run.history()
        except Exception:
            logger.exception(
                "The customer history is not up to date; the next run over some days will see to it"
            )


def _run_chain(run: Run, chain: list[Job]) -> dict[str, str]:
    statuses: dict[str, str] = {}
    for job in chain:
        job_log = run.warehouse.journal(layout.JOB_LOG, job.name)
        entry = {"run_id": run.run_id, "days": str(run.days), "job_name": job.name}
        if job_log.has(**entry, status=SUCCEEDED):
            logger.info("%s has already succeeded in run %s", job.name, run.run_id)
            statuses[job.name] = SUCCEEDED
            continue
        status, detail = (
            (BLOCKED, "An earlier job failed.")
            if FAILED in statuses.values()
            else _try_run_job(run, job)
        )
        job_log.record(**entry, status=status, detail=detail)
        logger.info("%s %s for %s", job.name, status, run.days)
        statuses[job.name] = status
    return statuses


def _try_run_job(run: Run, job: Job) -> tuple[str, str]:
    try:
        return SUCCEEDED, str(job.load(run))
    except Exception as error:
        logger.exception("%s failed", job.name)
        return FAILED, f"{type(error).__name__}: {error}"


def summarize_tables(warehouse: Warehouse) -> DataFrame:
    """Return the row count, distinct key count and first and last date of each job's table."""

    def read_keys(table: TableSpec) -> DataFrame:
        return warehouse.read(table).select(
            lit(table.name).alias("job_name"),
            concat_ws("|", *table.key).alias("key"),
            col(table.day_column).alias("date"),
        )

    all_jobs = warehouse.spark.range(1, numPartitions=1).select(
        explode(lit(list(JOB_NAMES))).alias("job_name")
    )
    stored_keys = reduce(
        DataFrame.union, (read_keys(job.table) for chain in CHAINS for job in chain)
    )
    return (
        stored_keys.unionByName(all_jobs, allowMissingColumns=True)
        .groupBy("job_name")
        .agg(
            count("key").alias("row_count"),
            count_distinct("key").alias("key_count"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )


def compute_control_totals(run: Run) -> DataFrame:
    """Per table and day, sum the amount and count current rows, this run's inserts, returning buyers and categories."""
    returning_exprs = {
        layout.DAILY_KPIS: col("returning_customers"),
        layout.ORDER_FACTS: col("customer_type") == RETURNING_CUSTOMER,
    }

    def read_control_columns(table: TableSpec, amount_column: str) -> DataFrame:
        insert_only_table = run.warehouse.insert_only(table)
        df = insert_only_table.files.read()
        if table in layout.UPSERT_TABLES:
            df = run.warehouse.read(table).join(
                insert_only_table.keys(), insert_only_table.key, "left"
            )
        return df.select(
            lit(table.name).alias("job_name"),
            col(table.day_column).alias("date"),
            LOAD_ID,
            col(amount_column).alias("amount"),
            returning_exprs.get(table, lit(0)).cast("bigint").alias("returning"),
            (
                size("product_categories") if table == layout.ORDER_FACTS else lit(0)
            ).alias("categories"),
        )

    return (
        reduce(
            DataFrame.union,
            (
                read_control_columns(table, column)
                for table, column in _CONTROL_TOTAL_COLUMNS.items()
            ),
        )
        .groupBy("job_name", "date")
        .agg(
            count("*").alias("row_count"),
            count_if(col(LOAD_ID) == run.run_id).alias("added_count"),
            money_sum("amount").alias("control_total"),
            F.sum("returning").alias("returning_count"),
            F.sum("categories").alias("category_count"),
        )
    )
