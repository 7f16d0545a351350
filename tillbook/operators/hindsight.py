"""Point-in-time views of the data available to each nightly run, computed for all run dates at once.

A run date is the business date being processed. The run starts the next morning and sees rows fetched before then.
Each record version has a validity interval of run dates, from ``seen_from`` (inclusive) to ``seen_until`` (exclusive).
A record has at most one interval per run date, so frequently refetched records cannot cause task skew.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_sub,
    desc,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    sequence,
    struct,
)

from tillbook.functions.times import to_local_date, month_start, oldest_open_day
from tillbook.operators.copies import last_per_key
from tillbook.operators.products import distinct_product_ids

# Delay between the end of a business day and the start of its nightly run.
RUN_DELAY = timedelta(hours=9)


def first_visible_run_date() -> Column:
    """Return the first run date on which a fetched row is visible."""
    return oldest_open_day("fetched_at", RUN_DELAY)


def with_validity_intervals(versions: DataFrame, key: str) -> DataFrame:
    """Keep the latest version per key and run date and add its validity interval. ``seen_until`` is null for the last."""
    latest_per_run = last_per_key(
        versions.withColumn("seen_from", first_visible_run_date()),
        [key, "seen_from"],
        ["fetch_seq"],
    )
    later_versions_window = (
        Window.partitionBy(key)
        .orderBy(desc("fetch_seq"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return latest_per_run.withColumn(
        "seen_until", F.min("seen_from").over(later_versions_window)
    )


def is_current_on(run_date: Column) -> Column:
    return (col("seen_from") <= run_date) & (
        isnull("seen_until") | (run_date < col("seen_until"))
    )


def current_as_of_business_date(versions: DataFrame) -> DataFrame:
    """Filter to the versions that were current as of the run for their own business date."""
    return versions.filter(is_current_on(col("business_date")))


def first_orders_as_of_run(orders: DataFrame, order_versions: DataFrame) -> DataFrame:
    """Return ``first_order_at`` for each customer and business date in ``orders``, as of that date's run.

    Open-ended intervals use a running minimum ordered by start date. Bounded intervals are binned by month,
    so they only join to run dates in the months they span.
    """
    keys = ["customer_id", "business_date"]
    customer_days = orders.filter("customer_id IS NOT NULL").select(keys).distinct()
    earliest = order_versions.groupBy("customer_id", "seen_from", "seen_until").agg(
        F.min("created_at").alias("created_at")
    )
    months = sequence(
        month_start("seen_from"),
        month_start(date_sub("seen_until", 1)),
        expr("INTERVAL 1 MONTH"),
    )
    bounded = earliest.filter("seen_from < seen_until").withColumn(
        "month", explode(months)
    )
    matched = current_as_of_business_date(
        customer_days.withColumn("month", month_start("business_date")).join(
            bounded, ["customer_id", "month"]
        )
    )
    events = (
        earliest.filter("customer_id IS NOT NULL AND seen_until IS NULL")
        .selectExpr(
            "customer_id", "seen_from AS business_date", "created_at AS lasting"
        )
        .unionByName(
            matched.selectExpr(*keys, "created_at AS passing"), allowMissingColumns=True
        )
        .unionByName(
            customer_days.withColumn("is_visit", lit(True)), allowMissingColumns=True
        )
        .groupBy(keys)
        .agg(*(F.min(name).alias(name) for name in ("lasting", "passing", "is_visit")))
    )
    running_min = F.min("lasting").over(
        Window.partitionBy("customer_id").orderBy("business_date")
    )
    first_orders = events.withColumn("first_order_at", least(running_min, "passing"))
    return first_orders.filter("is_visit").select(*keys, "first_order_at")


def customer_counts_as_of_run(first_orders: DataFrame) -> DataFrame:
    """Count new and returning customers per day from the output of ``first_orders_as_of_run``."""
    is_new = to_local_date("first_order_at") == col("business_date")
    return first_orders.groupBy(col("business_date").alias("date")).agg(
        count_if(is_new).alias("new_customers"),
        count_if(~is_new).alias("returning_customers"),
    )


def products_as_of_run(orders: DataFrame, product_versions: DataFrame) -> DataFrame:
    """Return each product's version as of the run for each ``business_date`` on which it was ordered.

    A product's validity intervals are contiguous, so the current one is the latest to start on or before the run date.
    """
    ordered_products = orders.select(
        "business_date", explode(distinct_product_ids()).alias("product_id")
    ).distinct()
    effective_versions = product_versions.filter(is_current_on(col("seen_from")))
    interval_starts = effective_versions.selectExpr(
        "product_id", "seen_from AS business_date", "seen_from AS start"
    )
    latest_start = F.max("start").over(
        Window.partitionBy("product_id").orderBy("business_date")
    )
    timeline = ordered_products.unionByName(
        interval_starts, allowMissingColumns=True
    ).withColumn("seen_from", latest_start)
    return (
        timeline.filter("start IS NULL")
        .drop("start")
        .join(effective_versions, ["product_id", "seen_from"])
    )


def quotes_as_of_run(quotes: DataFrame) -> DataFrame:
    """Return the rate that runs use from each ``quote_date`` onward: the latest quote dated and fetched by then."""
    quote = struct("quote_date", "fetch_seq", "exchange_rate")
    return (
        quotes.groupBy(greatest("quote_date", first_visible_run_date()).alias("night"))
        .agg(F.max(quote).alias("quote"))
        .select("night", F.max("quote").over(Window.orderBy("night")).exchange_rate)
        .toDF("quote_date", "exchange_rate")
    )
