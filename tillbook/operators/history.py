"""Daily order history per customer, updated incrementally from incoming order versions.

Each order has an *index entry*: its customer, timestamp and date. A newer version retracts the previous entry and adds
its own. Only these deltas are applied, so the cost of an update scales with the number of changes. Each customer has at
most one row per day, regardless of order volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    inline,
    isnull,
    lag,
    least,
    lit,
    struct,
    when,
)

from tillbook.functions.text import first_match, default_if_null
from tillbook.operators.copies import last_per_key

# Sentinel customer id for rows that hold the store-wide daily order count, including guest orders.
STORE_TOTAL_ID = 0

CUSTOMER_DAY_KEY = ["customer_id", "date"]

_ORDER_INDEX_COLUMNS = ("customer_id", "created_at", "date")
# A version ingested from a saved response takes precedence over any version from the raw table.
_VERSION_COLUMNS = ("is_ingested", "fetch_seq", "position")
_MEASURE_COLUMNS = ("order_count", "first_order_at", "previous_date")


def build_order_index(orders: DataFrame) -> DataFrame:
    """Return the index entry and version of each typed order record. A response ``position`` marks it as ingested."""
    is_ingested = "position" in orders.columns
    ingestion_cols = {
        "is_ingested": lit(is_ingested),
        "position": col("position") if is_ingested else lit(0),
    }
    return orders.withColumns({**ingestion_cols, "date": col("business_date")}).select(
        "order_id", *_VERSION_COLUMNS, *_ORDER_INDEX_COLUMNS
    )


def detect_order_changes(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return each order's latest incoming version if newer than any stored one. ``left`` holds its previous entry."""
    existing = stored.select(
        "order_id",
        struct(*_VERSION_COLUMNS).alias("known"),
        struct(*_ORDER_INDEX_COLUMNS).alias("left"),
    )
    latest = last_per_key(incoming, ["order_id"], _VERSION_COLUMNS).join(
        existing, "order_id", "left"
    )
    return latest.filter(
        isnull("known") | (col("known") < struct(*_VERSION_COLUMNS))
    ).drop("known")


def aggregate_daily_deltas(changes: DataFrame) -> DataFrame:
    """Count added and removed orders per customer and day, with the earliest timestamp of each group."""

    def to_delta(entry: Column, is_addition: bool) -> Column:
        return entry.withField("comes", lit(is_addition))

    entry = struct(*_ORDER_INDEX_COLUMNS)
    is_addition = col("comes")
    order_timestamp = when(col("customer_id") != STORE_TOTAL_ID, col("created_at"))
    return (
        changes.filter(~entry.eqNullSafe(col("left")))
        .select(inline(array(to_delta(entry, True), to_delta(col("left"), False))))
        .withColumn("customer_id", explode(array("customer_id", lit(STORE_TOTAL_ID))))
        .dropna(subset=CUSTOMER_DAY_KEY)
        .groupBy(CUSTOMER_DAY_KEY)
        .agg(
            count_if(is_addition).alias("came"),
            count_if(~is_addition).alias("went"),
            F.min(when(is_addition, order_timestamp)).alias("first_came"),
            F.min(when(~is_addition, order_timestamp)).alias("first_went"),
        )
    )


def apply_daily_deltas(deltas: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the updated ``order_count`` and ``first_at`` for each customer and day in ``deltas``.

    ``lost_first`` flags days whose earliest order was removed while others remain. Their ``first_at`` must be recomputed.
    """
    remaining_count = default_if_null("order_count", 0) - default_if_null("went", 0)
    is_first_removed = (col("first_went") <= col("first_at")).eqNullSafe(True)
    return deltas.join(stored, CUSTOMER_DAY_KEY, "left").select(
        *CUSTOMER_DAY_KEY,
        (remaining_count + default_if_null("came", 0)).alias("order_count"),
        least("first_came", when(~is_first_removed, col("first_at"))).alias("first_at"),
        (is_first_removed & (remaining_count > 0)).alias("lost_first"),
    )


def recompute_first_timestamps(
    customer_days: DataFrame, order_index: DataFrame
) -> DataFrame:
    """Recompute ``first_at`` from ``order_index`` for the ``apply_daily_deltas`` rows flagged ``lost_first``."""
    earliest = order_index.groupBy(CUSTOMER_DAY_KEY).agg(
        F.min("created_at").alias("first_at")
    )
    return (
        customer_days.filter("lost_first")
        .drop("first_at")
        .join(earliest, CUSTOMER_DAY_KEY)
        .unionByName(customer_days.filter("!lost_first"))
    )


def with_order_history(customer_days: DataFrame) -> DataFrame:
    """Add each customer's overall ``first_order_at`` and the ``previous_date`` on which they ordered."""
    customer_window = Window.partitionBy("customer_id")
    return customer_days.select(
        *CUSTOMER_DAY_KEY,
        "order_count",
        F.min("first_at").over(customer_window).alias("first_order_at"),
        lag("date").over(customer_window.orderBy("date")).alias("previous_date"),
    )


def diff_history(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two ``with_order_history`` results, returning every key with its ``after`` values and ``change`` type."""
    old, new = (
        df.select(*CUSTOMER_DAY_KEY, struct(*_MEASURE_COLUMNS).alias(name))
        for df, name in ((before, "old"), (after, "new"))
    )
    rules = [
        (isnull("old"), "added"),
        (isnull("new"), "removed"),
        (col("old") == col("new"), "kept"),
    ]
    compared = old.join(new, CUSTOMER_DAY_KEY, "full").withColumn(
        "change", first_match(rules, otherwise="changed")
    )
    return compared.select(*CUSTOMER_DAY_KEY, "new.*", "change").fillna(
        {"order_count": 0}
    )
