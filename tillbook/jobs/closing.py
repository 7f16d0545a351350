"""Month-end close. Each month is closed once; late-arriving data is posted as an adjustment in a later close."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, lit

from tillbook.days import ALL_DAYS
from tillbook.jobs.run import Run
from tillbook.operators import books
from tillbook.session import run_concurrently
from tillbook.sinks import layout
from tillbook.sinks.tables import LOAD_ID
from tillbook.sinks.warehouse import Warehouse
from tillbook.sources.records import ORDERS, PRINT_ORDERS, RecordKind

_SOURCES = (ORDERS, PRINT_ORDERS)


def read_postings(warehouse: Warehouse) -> DataFrame:
    """Read the postings from all completed closes."""
    return warehouse.read(layout.POSTINGS).filter("month IS NOT NULL")


def close_books(run: Run, through_date: date | None = None) -> None:
    """Close all open months through the month of ``through_date``, defaulting to the month of the latest fetch.

    Closing months individually or together produces the same postings. Each call writes one small file that also
    records the last closed month, so the close is atomic even if interrupted. Each call posts the delta between the
    source data and existing postings, so the next close picks up even files that land long after they were fetched.
    """
    table = run.warehouse.insert_only(layout.POSTINGS)
    last_month = (
        through_date.replace(day=1) if through_date else _get_latest_fetch_month(run)
    )
    first_month = table.read().agg(add_months(F.max("close_month"), 1)).first()[0]
    if last_month is None or (first_month and first_month > last_month):
        return

    def build_bookings(
        kind: RecordKind, build_entries: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        entry_dfs = (
            build_entries(kind.usable(folder.read()))
            for folder in run.raw.folders(kind, run.warehouse)
        )
        return books.compute_bookings(
            reduce(DataFrame.union, entry_dfs), first_month, last_month
        )

    sales_df = build_bookings(ORDERS, books.sales_entries)
    costs_df = build_bookings(
        PRINT_ORDERS, partial(books.cost_entries, shop=run.shop, costs=run.costs)
    )
    close_marker_df = run.spark.range(1, numPartitions=1).select(
        lit(last_month).alias("close_month")
    )
    postings_df = books.postings(
        sales_df.union(costs_df), read_postings(run.warehouse), first_month
    )
    postings_df = postings_df.unionByName(
        close_marker_df, allowMissingColumns=True
    ).withColumn(LOAD_ID, lit(run.run_id))
    run_concurrently(
        run.spark,
        *(partial(replace(run, days=ALL_DAYS).quarantine, kind) for kind in _SOURCES),
    )
    table.files.append(postings_df.repartition(1))


def _get_latest_fetch_month(run: Run) -> date | None:
    folders = (
        folder for kind in _SOURCES for folder in run.raw.folders(kind, run.warehouse)
    )
    fetch_times_df = reduce(
        DataFrame.union, (folder.read().select("fetched_at") for folder in folders)
    )
    return fetch_times_df.agg(F.max(books.first_close_month())).first()[0]
