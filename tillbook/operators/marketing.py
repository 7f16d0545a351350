"""Marketing performance metrics for channels, campaigns, landing pages and ad spend."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    explode,
    isnotnull,
    lit,
    struct,
    unix_micros,
    weekday,
    when,
)

from tillbook.functions.money import conversion_rate, money_sum, ratio
from tillbook.functions.text import is_present
from tillbook.functions.times import MICROS_PER_HOUR, month_start
from tillbook.functions.urls import strip_query_and_fragment
from tillbook.operators.attribution import with_channel
from tillbook.operators.calendar import broadcast_join_daily
from tillbook.operators.customers import NEW_CUSTOMER, with_customer_type
from tillbook.operators.exchange import with_exchange_rate
from tillbook.operators.skew import (
    min_aggregate,
    sum_aggregate,
    with_rolling_aggregates,
)
from tillbook.session import materialize


def channel_performance(orders: DataFrame) -> DataFrame:
    """Aggregate orders, customers, revenue and refunds by month, channel and campaign."""
    channel_cols = ["traffic_source", "medium", "utm_campaign"]
    attributed = with_channel(orders).select(
        "order_id",
        "customer_id",
        "created_at",
        "business_date",
        "total_price",
        "refund_total",
        *channel_cols,
    )
    return (
        with_customer_type(materialize(attributed))
        .groupBy(month_start("business_date").alias("month"), *channel_cols)
        .agg(
            count("*").alias("order_count"),
            count_distinct("customer_id").alias("customer_count"),
            count_if(col("customer_type") == NEW_CUSTOMER).alias("new_customer_orders"),
            money_sum("total_price").alias("revenue"),
            ratio(F.sum("total_price"), count("*")).alias("average_order"),
            money_sum("refund_total").alias("refund_total"),
        )
    )


def multi_touch_attribution(orders: DataFrame, lookback_hours: int = 720) -> DataFrame:
    """Compute revenue per traffic source under first-touch, last-touch and linear attribution.

    An order's touchpoints are its customer's orders within the lookback window, including itself. They are
    never enumerated: a backward window counts them and finds the first, and a forward window sums the
    credit each touchpoint receives from subsequent orders. Orders are pre-aggregated by customer,
    timestamp and traffic source.
    """
    event_time = when(isnotnull("customer_id"), unix_micros("created_at")).alias("at")
    touchpoints = materialize(
        with_channel(orders)
        .groupBy("customer_id", event_time, "traffic_source")
        .agg(
            count("*").alias("orders"),
            F.min("order_id").alias("lowest_id"),
            F.sum("total_price").alias("price"),
        )
    )
    traffic_source = col("traffic_source")
    price = col("price")
    window_kwargs = {
        "key": "customer_id",
        "step": MICROS_PER_HOUR,
        "steps": lookback_hours,
    }
    with_lookback = with_rolling_aggregates(
        touchpoints.filter("customer_id IS NOT NULL"),
        clock=col("at"),
        touches=sum_aggregate(col("orders")),
        first_touch=min_aggregate(struct("at", "lowest_id", "traffic_source")),
        **window_kwargs,
    )
    with_lookahead = with_rolling_aggregates(
        materialize(
            with_lookback.withColumn("first_touch", col("first_touch.traffic_source"))
        ),
        clock=-col("at"),
        share=sum_aggregate(price.cast("double") / col("touches")),
        **window_kwargs,
    )
    customers = with_lookahead.withColumn("earned", col("share") * col("orders")).drop(
        "touches", "share"
    )
    guests = touchpoints.filter("customer_id IS NULL").withColumns(
        {"first_touch": traffic_source, "earned": price}
    )
    is_first_touch_credit = col("to_first_touch")
    return (
        customers.unionByName(guests)
        .withColumn("to_first_touch", explode(lit([True, False])))
        .groupBy(
            when(is_first_touch_credit, col("first_touch"))
            .otherwise(traffic_source)
            .alias("traffic_source")
        )
        .agg(
            money_sum(when(is_first_touch_credit, price)).alias("first_touch_revenue"),
            money_sum(when(~is_first_touch_credit, price)).alias("last_touch_revenue"),
            F.sum(when(~is_first_touch_credit, col("earned"))).alias("linear_revenue"),
        )
    )


def weekly_acquisition_cost(
    daily_sales: DataFrame, daily_ads: DataFrame, quotes: DataFrame
) -> DataFrame:
    """Compute weekly ad cost per new customer and blended ROAS, using only days that have ad results."""
    daily_metrics = with_exchange_rate(
        broadcast_join_daily(daily_sales, daily_ads, "inner"), quotes, "date"
    )
    return (
        daily_metrics.groupBy(date_sub("date", weekday("date")).alias("week"))
        .agg(
            count("*").alias("day_count"),
            F.sum("new_customers").alias("new_customers"),
            money_sum(ratio("ad_spend", conversion_rate("exchange_rate"))).alias(
                "ad_spend_usd"
            ),
            money_sum("gross_sales").alias("gross_sales"),
        )
        .withColumns(
            {
                "cost_per_new_customer": ratio(
                    "ad_spend_usd", "new_customers", otherwise=None
                ),
                "blended_roas": ratio("gross_sales", "ad_spend_usd", otherwise=None),
            }
        )
    )


def top_landing_pages(
    orders: DataFrame, min_share: Decimal = Decimal("0.002")
) -> DataFrame:
    """Return the landing pages that account for at least ``min_share`` of orders with a landing page.

    An exact count shuffles at most one narrow row per order, which is less than deduplicating the orders
    does, so an approximate sketch would lose accuracy for no real saving.
    """
    page_counts = materialize(
        orders.filter(is_present("landing_site"))
        .groupBy(strip_query_and_fragment("landing_site").alias("landing_page"))
        .agg(count("*").alias("orders_estimate"))
    )
    total_orders = page_counts.agg(F.sum("orders_estimate")).scalar()
    return page_counts.withColumn("total_orders", total_orders).filter(
        col("orders_estimate") >= col("total_orders") * min_share
    )
