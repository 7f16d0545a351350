"""Order change history, and the drift and late-arriving data that insert-only loads miss."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    equal_null,
    explode,
    isnull,
    lag,
    lead,
    max_by,
    min_by,
    struct,
    when,
)
from pyspark.sql.types import NumericType

from tillbook.functions.money import to_money, money_sum
from tillbook.functions.text import first_match
from tillbook.functions.times import (
    MICROS_PER_SECOND,
    floor_div,
    to_micros,
    micros_between,
    oldest_open_day,
)
from tillbook.operators.skew import BLOCK_ID, assign_range_blocks, with_previous_row


def build_status_history(snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history from valid order snapshots.

    A version is a run of consecutive snapshots with the same financial status, fulfilment status and total.
    Runs are detected within range blocks and then merged across block boundaries, so an order with
    a very large number of snapshots is distributed over many tasks.
    """
    state = struct("financial_status", "fulfillment_status", "total_price").alias(
        "state"
    )
    fetches = snapshots.select("order_id", "fetch_seq", "fetched_at", state).distinct()
    block_key = ["order_id", BLOCK_ID]
    by_arrival = Window.partitionBy(*block_key).orderBy("fetch_seq")
    runs = (
        assign_range_blocks(fetches, ["order_id", "fetch_seq"])
        .withColumn("opens", ~col("state").eqNullSafe(lag("state").over(by_arrival)))
        .withColumn("run", count_if("opens").over(by_arrival))
        .groupBy(*block_key, "run", "state")
        .agg(
            min_by("fetched_at", "fetch_seq").alias("valid_from"),
            count("*").alias("copy_count"),
        )
    )

    by_block = Window.partitionBy("order_id").orderBy(BLOCK_ID)
    continues_previous_run = col("first_state").eqNullSafe(
        lag("last_state").over(by_block)
    )
    block_boundaries = (
        runs.groupBy(*block_key)
        .agg(
            min_by("state", "run").alias("first_state"),
            max_by("state", "run").alias("last_state"),
            min_by("valid_from", "run").alias("starts_at"),
            F.max("run").alias("runs"),
        )
        .withColumn("new_versions", col("runs") - continues_previous_run.cast("int"))
        .select(
            *block_key,
            (F.sum("new_versions").over(by_block) - col("runs")).alias(
                "versions_before"
            ),
            lead("starts_at").over(by_block).alias("next_block_at"),
        )
    )

    next_run_at = lead("valid_from").over(Window.partitionBy(*block_key).orderBy("run"))
    return (
        runs.join(block_boundaries, block_key)
        .withColumn("valid_to", coalesce(next_run_at, "next_block_at"))
        .groupBy(
            "order_id",
            (col("versions_before") + col("run")).cast("int").alias("version"),
            "state",
        )
        .agg(
            min_by("valid_from", BLOCK_ID).alias("valid_from"),
            max_by("valid_to", BLOCK_ID).alias("valid_to"),
            F.sum("copy_count").alias("copy_count"),
        )
        .select(
            "order_id", "version", "state.*", "valid_from", "valid_to", "copy_count"
        )
    )


def find_suspected_duplicates(
    orders: DataFrame, max_gap: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Return orders placed within ``max_gap`` of the same customer's previous order with the same total."""
    sort_cols = ["customer_id", "total_price", "created_at", "order_id"]
    gap_micros = micros_between("previous.created_at", "created_at")
    return (
        with_previous_row(
            orders.filter("customer_id IS NOT NULL").select(sort_cols), sort_cols
        )
        .filter(
            "previous.customer_id = customer_id AND previous.total_price = total_price"
        )
        .filter(gap_micros <= to_micros(max_gap))
        .select(
            "order_id",
            col("previous.order_id").alias("previous_order_id"),
            "customer_id",
            "total_price",
            floor_div(gap_micros, MICROS_PER_SECOND).alias("gap_seconds"),
        )
    )


def stored_order_drift(order_pages: DataFrame, orders: DataFrame) -> DataFrame:
    """Return stored orders that are missing from the source or whose latest page differs from it."""
    latest_page = max_by(
        struct("stored_status", "stored_revenue"), struct("created_time", "page_id")
    )
    stored = order_pages.groupBy("order_id").agg(
        latest_page.alias("page"), count("*").alias("page_count")
    )
    current = orders.select(
        col("order_id").cast("string"),
        col("financial_status").alias("current_status"),
        col("total_price").alias("current_revenue"),
    )
    status_differs = ~equal_null("page.stored_status", "current_status")
    revenue_differs = ~equal_null("page.stored_revenue", "current_revenue")
    drift = first_match(
        [
            (isnull("current_revenue"), "unknown_order"),
            (status_differs & revenue_differs, "both"),
            (status_differs, "status"),
            (revenue_differs, "revenue"),
        ]
    )
    comparison_cols = [
        "page.stored_status",
        "current_status",
        "page.stored_revenue",
        "current_revenue",
    ]
    return (
        stored.join(current, "order_id", "left")
        .select("order_id", drift.alias("drift"), *comparison_cols, "page_count")
        .filter("drift IS NOT NULL")
    )


def late_arrival_impact(
    snapshots: DataFrame, run_delay: timedelta = timedelta(hours=8)
) -> DataFrame:
    """Compare daily order counts and sales as of ``run_delay`` after midnight with their final values."""
    fetch_seq = col("fetch_seq")
    on_time_fetch_seq = when(
        col("business_date") >= oldest_open_day("fetched_at", run_delay), fetch_seq
    )
    per_order = snapshots.groupBy("order_id").agg(
        max_by("business_date", on_time_fetch_seq).alias("seen_date"),
        max_by("subtotal_price", on_time_fetch_seq).alias("seen_sales"),
        max_by("business_date", fetch_seq).alias("final_date"),
        max_by("subtotal_price", fetch_seq).alias("final_sales"),
    )
    is_seen = col("date") == col("seen_date")
    is_final = col("date") == col("final_date")
    dates = array_distinct(array("final_date", coalesce("seen_date", "final_date")))
    return (
        per_order.withColumn("date", explode(dates))
        .groupBy("date")
        .agg(
            count_if(is_seen).alias("seen_orders"),
            count_if(is_final).alias("final_orders"),
            count_if(isnull("seen_date")).alias("late_orders"),
            money_sum(when(is_seen, col("seen_sales"))).alias("seen_sales"),
            money_sum(when(is_final, col("final_sales"))).alias("final_sales"),
        )
        .withColumn("missed_sales", to_money(col("final_sales") - col("seen_sales")))
    )


def unpivot_report(report: DataFrame, key_cols: list[str], value_col: str) -> DataFrame:
    """Unpivot numeric columns into ``row_key``, ``measure`` and ``value_col`` so report versions can be compared."""
    numeric_cols = [
        field.name
        for field in report.drop(*key_cols).schema
        if isinstance(field.dataType, NumericType)
    ]
    wide = report.select(
        concat_ws(" ", *key_cols).alias("row_key"),
        *(to_money(name).alias(name) for name in numeric_cols),
    )
    return wide.unpivot("row_key", None, "measure", value_col)
