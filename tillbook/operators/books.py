"""Monthly ledger: incremental postings between consecutive month-end closes.

A month closes at midnight at the end of its last day and includes the snapshots fetched up to that cutoff. When a
record has a newer snapshot, the close books the new values and reverses the previous ones. This allows any number
of closes to be computed in a single pass.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    create_map,
    explode,
    expr,
    greatest,
    lit,
    struct,
    when,
)

from tillbook.functions.money import MONEY_TYPE, from_cents
from tillbook.functions.times import to_local_date, month_start
from tillbook.operators.fulfilment import Shop, cost_cents
from tillbook.operators.production import FULL_COST, CostRule
from tillbook.operators.sales import sum_columns

MEASURE_TYPES = {
    "order_count": "bigint",
    "gross_sales": MONEY_TYPE,
    "refund_total": MONEY_TYPE,
    "cogs": MONEY_TYPE,
}


def first_close_month() -> Column:
    """Return the month of the first close that includes a fetched row."""
    return month_start(to_local_date("fetched_at"))


def sales_entries(order_snapshots: DataFrame) -> DataFrame:
    """Build a ledger entry for each typed store order snapshot."""
    measures = {
        "order_count": lit(1),
        "gross_sales": col("subtotal_price"),
        "refund_total": col("refund_total"),
    }
    return _build_ledger_entries(order_snapshots, col("business_date"), measures)


def cost_entries(
    print_snapshots: DataFrame, shop: Shop, costs: CostRule = FULL_COST
) -> DataFrame:
    """Build a ledger entry for each print order snapshot.

    Snapshots from other shops are kept at zero cost because they can supersede one that had a cost.
    """
    cents = when(
        col("shop_id") == shop.id, cost_cents(costs.include_shipping, costs.include_tax)
    ).otherwise(0)
    return _build_ledger_entries(
        print_snapshots, costs.date(), {"cogs": from_cents(cents)}
    )


def _build_ledger_entries(
    snapshots: DataFrame, entry_date: Column, measures: Mapping[str, Column]
) -> DataFrame:
    is_ingested = "position" in snapshots.columns
    entry = struct(
        lit(is_ingested).alias("is_ingested"),
        "fetch_seq",
        (col("position") if is_ingested else lit(0)).alias("position"),
        month_start(entry_date).alias("month"),
        *(
            measures.get(name, lit(0)).cast(data_type).alias(name)
            for name, data_type in MEASURE_TYPES.items()
        ),
    )
    return snapshots.select(
        "order_id", first_close_month().alias("close_month"), entry.alias("entry")
    )


def compute_bookings(
    entries: DataFrame, first_month: date | None, last_month: date
) -> DataFrame:
    """Return each record's bookings and reversals per close in the range. The first close covers all prior history."""
    by_close_month = Window.partitionBy("order_id").orderBy("close_month")
    eligible_entries = entries.filter(col("close_month") <= last_month)
    grouped = eligible_entries.groupBy(
        "order_id", greatest("close_month", lit(first_month)).alias("close_month")
    )
    current, previous = (
        F.max("entry").over(by_close_month.rowsBetween(Window.unboundedPreceding, end))
        for end in (0, -1)
    )
    return (
        grouped.agg(F.max("entry").alias("entry"))
        .select(
            "close_month",
            create_map(lit(1), current, lit(-1), previous).alias("signed"),
        )
        .select("close_month", explode("signed").alias("sign", "entry"))
        .filter("entry.month IS NOT NULL")
        .select(
            "close_month",
            "entry.month",
            *(expr(f"sign * entry.{name} AS {name}") for name in MEASURE_TYPES),
        )
    )


def postings(
    bookings: DataFrame, prior_postings: DataFrame, first_month: date | None
) -> DataFrame:
    """Return non-zero ``bookings`` totals per close and month, deducting ``prior_postings`` from the first close."""
    reversals = prior_postings.select(
        lit(first_month).cast("date"), "month", *(-col(name) for name in MEASURE_TYPES)
    )
    totals = (
        bookings.union(reversals)
        .groupBy("close_month", "month")
        .agg(*sum_columns(*MEASURE_TYPES))
    )
    deltas = totals.filter(" OR ".join(f"{name} != 0" for name in MEASURE_TYPES))
    return deltas.withColumn("is_adjustment", col("month") < col("close_month"))
