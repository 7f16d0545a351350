"""Customer analytics over the full order history: new vs. returning, lifetime value, retention and RFM scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    first,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    min_by,
    months_between,
    sequence,
    struct,
    when,
)

from tillbook.functions.money import to_money, money_sum, percent
from tillbook.functions.text import first_match, default_if_null
from tillbook.functions.times import month_start
from tillbook.operators.attribution import with_channel
from tillbook.operators.linkage import with_print_costs
from tillbook.operators.skew import (
    min_aggregate,
    join_dimension,
    sum_aggregate,
    with_running_aggregates,
)
from tillbook.session import materialize

GUEST = "Guest"
NEW_CUSTOMER = "New Customer"
RETURNING_CUSTOMER = "Returning Customer"

# 2^14 HyperLogLog registers give a relative error of about 1% on distinct counts.
_SKETCH_LOG_SIZE = 14


def customer_type() -> Column:
    """Classify an order as guest, new or returning based on its customer's ``first_order_at``."""
    return first_match(
        [
            (isnull("customer_id"), GUEST),
            (col("created_at") > col("first_order_at"), RETURNING_CUSTOMER),
        ],
        otherwise=NEW_CUSTOMER,
    )


def with_customer_type(orders: DataFrame) -> DataFrame:
    """Add ``first_order_at`` and ``customer_type``.

    Requires the full order history; otherwise returning customers are misclassified as new.
    """
    by_customer = orders.filter("customer_id IS NOT NULL").groupBy("customer_id")
    first_orders = by_customer.agg(F.min("created_at").alias("first_order_at"))
    enriched_orders = join_dimension(
        orders, first_orders, "customer_id", spread_by="order_id"
    )
    return enriched_orders.withColumn("customer_type", customer_type())


def classify_customers_on_arrival(
    incoming_orders: DataFrame, prior_orders: DataFrame
) -> DataFrame:
    """Return the point-in-time ``customer_type`` of each incoming order, based only on earlier arrivals.

    ``prior_orders`` holds the ``customer_id`` and ``created_at`` of the same customers' orders
    that arrived before ``incoming_orders``.
    """
    incoming_orders = incoming_orders.select(
        "order_id", "fetch_seq", "customer_id", "created_at"
    )
    history = prior_orders.groupBy("customer_id").agg(
        F.min("created_at").alias("created_at")
    )
    # History rows have a null fetch_seq, so they sort before the customer's incoming orders.
    enriched_orders = with_running_aggregates(
        incoming_orders.unionByName(history, allowMissingColumns=True).filter(
            "customer_id IS NOT NULL"
        ),
        ["customer_id"],
        ["fetch_seq"],
        first_order_at=min_aggregate(col("created_at")),
    )
    return (
        enriched_orders.filter("order_id IS NOT NULL")
        .unionByName(
            incoming_orders.filter("customer_id IS NULL"), allowMissingColumns=True
        )
        .select("order_id", customer_type().alias("customer_type"))
    )


def lifetime_value(orders: DataFrame, print_orders: DataFrame) -> DataFrame:
    """Return each customer's lifetime value, net of refunds and cost of goods sold, and their acquisition channel."""
    customer_orders = with_channel(orders.filter("customer_id IS NOT NULL"))
    return (
        with_print_costs(customer_orders, print_orders)
        .groupBy("customer_id")
        .agg(
            count("*").alias("order_count"),
            F.min("business_date").alias("first_date"),
            F.max("business_date").alias("last_date"),
            min_by("traffic_source", struct("created_at", "order_id")).alias(
                "first_source"
            ),
            money_sum("total_price").alias("revenue"),
            money_sum("refund_total").alias("refund_total"),
            money_sum("cogs").alias("cogs"),
            to_money(
                F.sum("total_price") - F.sum("refund_total") - money_sum("cogs")
            ).alias("lifetime_value"),
            count_if(isnull("cogs")).alias("uncosted_orders"),
        )
    )


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for customer cohorts defined by first order month."""
    # Keep guests as a null cohort until last_month is computed, so that it reflects all orders.
    cohort = when(
        isnotnull("customer_id"), F.min("month").over(Window.partitionBy("customer_id"))
    )
    monthly_activity = (
        orders.groupBy("customer_id", month_start("business_date").alias("month"))
        .agg(F.sum("total_price").alias("revenue"))
        .withColumn("cohort_month", cohort)
        .groupBy("cohort_month", "month")
        .agg(count("*").alias("customers"), money_sum("revenue").alias("revenue"))
        .withColumn("last_month", F.max("month").over(Window.partitionBy()))
        .filter("cohort_month IS NOT NULL")
    )

    def cohort_age(month: Column | str) -> Column:
        return months_between(month, "cohort_month").cast("int")

    by_month = Window.partitionBy("cohort_month").orderBy("month")
    intervals = monthly_activity.withColumns(
        {
            "cohort_size": first("customers").over(by_month),
            "cumulative_revenue": to_money(F.sum("revenue").over(by_month)),
            "quiet_until": coalesce(
                cohort_age(lead("month").over(by_month)) - 1, cohort_age("last_month")
            ),
        }
    )
    has_orders = col("months_since") == cohort_age("month")
    active_count = when(has_orders, col("customers")).otherwise(0)
    return intervals.withColumn(
        "months_since", explode(sequence(cohort_age("month"), "quiet_until"))
    ).select(
        "cohort_month",
        "months_since",
        "cohort_size",
        active_count.alias("active_customers"),
        percent(active_count, "cohort_size", 1).alias("retention_percent"),
        when(has_orders, col("revenue")).otherwise(0).alias("revenue"),
        "cumulative_revenue",
    )


def compute_rfm_metrics(orders: DataFrame) -> DataFrame:
    """Return each customer's recency in days (as of the latest order overall), order count and revenue."""
    totals = materialize(
        orders.groupBy("customer_id").agg(
            F.max("business_date").alias("last_date"),
            count("*").alias("order_count"),
            money_sum("total_price").alias("revenue"),
        )
    )
    as_of_date = totals.agg(F.max("last_date")).first()[0]
    recency = datediff(lit(as_of_date), "last_date").alias("recency_days")
    return totals.filter("customer_id IS NOT NULL").select(
        "customer_id", recency, "order_count", "revenue"
    )


def compute_rfm_scores(customers: DataFrame, num_buckets: int = 5) -> DataFrame:
    """Score each RFM metric from 1 to ``num_buckets`` by the exact fraction of customers with a worse value.

    Ranks are computed over each metric's distinct values and reduced to the minimum value for each
    score, so customers only need to be compared with a few thresholds.
    """
    measures = {
        "recency_score": to_money(-col("recency_days")),
        "frequency_score": to_money("order_count"),
        "monetary_score": col("revenue"),
    }
    unpivoted = customers.withColumns(measures).unpivot(
        [], list(measures), "measure", "value"
    )
    ranked = with_running_aggregates(
        unpivoted.groupBy("measure", "value").count(),
        ["measure"],
        ["value"],
        up_to=sum_aggregate(col("count")),
    )
    bucket = call_function(
        "div", (col("up_to") - col("count")) * num_buckets, lit(customers.count())
    )
    thresholds = (
        ranked.groupBy("measure", (bucket + 1).alias("score"))
        .agg(F.min("value").alias("lowest"))
        .collect()
    )

    def score_measure(name: str) -> Column:
        eligible_scores = (
            when(measures[name] >= row.lowest, row.score)
            for row in thresholds
            if row.measure == name
        )
        return array_max(array(lit(1), *eligible_scores))

    return customers.withColumns({name: score_measure(name) for name in measures})


def active_customers(
    orders: DataFrame, window_lengths: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Return order counts and approximate distinct customer counts for the trailing windows ending on each day.

    Orders are scanned once to build one HyperLogLog sketch per day. The sketches are then merged for each window.
    """
    daily_sketches = (
        orders.groupBy("business_date")
        .agg(
            count("customer_id").alias("orders"),
            hll_sketch_agg("customer_id", _SKETCH_LOG_SIZE).alias("sketch"),
        )
        .withColumn(
            "next_date", lead("business_date").over(Window.orderBy("business_date"))
        )
        .withColumn("last_date", F.max("business_date").over(Window.partitionBy()))
    )
    window_end = date_add("business_date", col("window_days") - 1)
    # Extend each day over the empty dates after it so they get a row. It only contributes up to window_end.
    fill_end = least(greatest(window_end, "next_date"), "last_date")
    is_in_window = col("date") <= window_end
    return (
        daily_sketches.withColumn("window_days", explode(lit(list(window_lengths))))
        .withColumn("date", explode(sequence("business_date", fill_end)))
        .groupBy("date", "window_days")
        .agg(
            default_if_null(F.sum(when(is_in_window, col("orders"))), 0).alias(
                "order_count"
            ),
            hll_sketch_estimate(hll_union_agg(when(is_in_window, col("sketch")))).alias(
                "customers_estimate"
            ),
        )
    )
