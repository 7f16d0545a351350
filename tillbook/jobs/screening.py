"""Jobs that validate raw records, load them and audit the loads."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillbook.jobs.run import Run
from tillbook.operators.audit import daily_load_audit
from tillbook.operators.copies import split_by_fetch_seq, first_per_key
from tillbook.session import run_concurrently
from tillbook.sinks import layout
from tillbook.sinks.tables import InsertOnlyTable, UpsertTable, TableSpec
from tillbook.sources.records import ORDERS, PAYOUTS, PRINT_ORDERS, RecordKind

# The source record kind for each report.
REPORT_SOURCES = {"orders": ORDERS, "fulfilment": PRINT_ORDERS, "payouts": PAYOUTS}


def split_valid_and_quarantined(run: Run) -> None:
    """Write each raw order, print order and payout once: typed to ``usable_<table>`` if valid, else to quarantine."""
    steps = (
        partial(step, run, kind)
        for kind in REPORT_SOURCES.values()
        for step in (_store_valid_records, Run.quarantine)
    )
    run_concurrently(run.spark, *steps)


def _store_valid_records(run: Run, kind: RecordKind) -> None:
    valid = kind.usable(run.raw.copies(kind)).filter(run.days.covers("business_date"))
    spec = TableSpec(
        f"usable_{kind.table}",
        valid.schema.toNullable().toDDL(),
        ("fetch_seq",),
        "business_date",
    )
    run.warehouse.insert_only(spec).load(
        first_per_key(valid, spec.key, ["fetched_at"]), run.run_id
    )


def audit_daily_loads(run: Run) -> UpsertTable:
    """Write the inserted, skipped and failed row counts of an insert-only load, per report and fetch date."""
    audits = (
        daily_load_audit(
            kind, run.raw.copies(kind), run.raw.stored_keys(report)
        ).withColumn("report", lit(report))
        for report, kind in REPORT_SOURCES.items()
    )
    table = run.warehouse.revised(layout.DAILY_LOAD_AUDIT)
    table.merge(
        reduce(DataFrame.unionByName, audits).filter(run.days.covers("run_date"))
    )
    return table


def load_first_seen_orders(run: Run, batch_count: int = 2) -> InsertOnlyTable:
    """Load raw orders in consecutive batches, keeping the first-seen version of each order.

    The table is seeded with the keys that already have a page, so those orders are never inserted.
    """
    table = run.warehouse.insert_only(layout.FIRST_SEEN_ORDERS)
    raw_orders = run.raw.copies(ORDERS)
    null_columns = dict.fromkeys(
        ("fetch_seq", "business_date", "financial_status", "total_price"), lit(None)
    )
    seed = run.raw.stored_keys("orders").withColumns(
        {"origin": lit("stored"), **null_columns}
    )
    batches, _ = run_concurrently(
        run.spark,
        lambda: split_by_fetch_seq(raw_orders, batch_count),
        lambda: table.load(seed, f"{run.run_id}-pages"),
    )
    for batch_index, batch in enumerate(batches):
        load_id = f"{run.run_id}-{batch_index}"
        load_columns = {
            "order_id": col("order_id").cast("string"),
            "origin": lit("inserted"),
        }
        counts = table.load(ORDERS.first(batch).withColumns(load_columns), load_id)
        run.warehouse.log_load(layout.FIRST_SEEN_ORDERS.name, load_id, counts)
    return table
