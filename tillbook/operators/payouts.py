"""Bank payout reports. Payout dates are in UTC, and amounts in different currencies are never summed together."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta
from functools import reduce
from itertools import pairwise
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    isnotnull,
    lit,
    substr,
    substring,
    when,
)

from tillbook.days import ONE_DAY
from tillbook.functions.money import (
    CARD_FEES,
    FeeSchedule,
    conversion_rate,
    to_money,
    money_sum,
    percent,
    ratio,
)
from tillbook.functions.text import first_match, default_if_null
from tillbook.functions.times import month_start, parse_date_prefix
from tillbook.operators.copies import last_per_key
from tillbook.operators.exchange import with_exchange_rate
from tillbook.operators.skew import sum_aggregate, with_running_aggregates

# Shopify prepends this to a numeric payout ID to form its GraphQL global ID.
GLOBAL_ID_PREFIX = "gid://shopify/ShopifyPaymentsPayout/"

_AMOUNTS = (
    "gross_sales",
    "processing_fee",
    "net_amount",
    "refunds_gross",
    "refunds_fee",
    "adjustments_gross",
    "adjustments_fee",
    "reserved_funds_gross",
    "reserved_funds_fee",
    "retried_payouts_gross",
    "retried_payouts_fee",
)

_TOTALS = {
    "total_gross": "gross_sales",
    "total_fees": "processing_fee",
    "total_net": "net_amount",
    "total_refunds": "refunds_gross",
    "total_adjustments": "adjustments_gross",
}


def payout_facts(payouts: DataFrame, extracted_at: datetime | None = None) -> DataFrame:
    """Return one flat row per payout, including its processing fee as a percentage of gross sales."""
    return payouts.select(
        "payout_id",
        "business_date",
        col("issued_at").alias("settlement_date"),
        substring("written_at", 1, 10).alias("settlement_date_formatted"),
        col("status").alias("payout_status"),
        "transaction_type",
        "currency",
        *_AMOUNTS,
        percent("processing_fee", "gross_sales", 2).alias("fee_rate_percent"),
        col("id").alias("payout_graphql_id"),
        lit("graphql_payout").alias("data_source"),
        lit(extracted_at).cast("timestamp").alias("extraction_timestamp"),
    )


def filter_payouts_by_time_range(
    payouts: DataFrame,
    start: datetime,
    end: datetime | None = None,
    inclusive_end: bool = True,
) -> DataFrame:
    """Return payouts issued between ``start`` and ``end``, which defaults to one day after ``start``.

    ``at_end`` flags payouts issued exactly at ``end``.
    """
    end = end or start + ONE_DAY
    if start.tzinfo is None or end.tzinfo is None:
        raise ValueError("The ends of a payout range need a time zone.")
    issued_at = col("issued_at")
    return payouts.filter(
        (issued_at >= start) & (issued_at <= end if inclusive_end else issued_at < end)
    ).select(
        "payout_id",
        "issued_at",
        (issued_at == end).alias("at_end"),
        "currency",
        "gross_sales",
        "net_amount",
    )


def lookup_payouts_by_id(
    valid_versions: DataFrame, requested_ids: DataFrame
) -> DataFrame:
    """Look up the latest version of each requested ``payout_id`` by global ID suffix. ``found`` flags matches."""
    detail_columns = [
        "settlement_date",
        "payout_status",
        "currency",
        "gross_sales",
        "processing_fee",
        "net_amount",
        "fee_rate_percent",
    ]
    with_payout_id = valid_versions.filter(
        col("id").startswith(GLOBAL_ID_PREFIX)
    ).withColumn("payout_id", substr("id", lit(len(GLOBAL_ID_PREFIX) + 1)))
    latest = payout_facts(last_per_key(with_payout_id, ["payout_id"], ["fetch_seq"]))
    found = isnotnull("payout_graphql_id").alias("found")
    return requested_ids.join(latest, "payout_id", "left").select(
        "payout_id", found, *detail_columns
    )


def aggregate_payouts(payouts: DataFrame, *group_keys: Column | str) -> DataFrame:
    """Count and sum payouts by ``group_keys`` and currency. The fee rate is a ratio of sums, not a mean of rates."""
    return (
        payouts.groupBy(*group_keys, "currency")
        .agg(
            count("*").alias("payout_count"),
            *(money_sum(amount).alias(name) for name, amount in _TOTALS.items()),
        )
        .withColumn("average_fee_rate", percent("total_fees", "total_gross", 2))
    )


def daily_payout_summary(payouts: DataFrame) -> DataFrame:
    """Return the payout count and gross, fee and net totals per day and currency."""
    return aggregate_payouts(payouts, col("business_date").alias("date")).select(
        "date", "currency", "payout_count", "total_gross", "total_fees", "total_net"
    )


def summarize_payouts_by_period(
    payouts: DataFrame, boundaries: Sequence[date]
) -> DataFrame:
    """Return totals per currency between consecutive ``boundaries``. Empty periods get a single row of zeros."""
    day = col("business_date")
    periods = [
        ((day >= start) & (day < end), f"{start} to {end}")
        for start, end in pairwise(boundaries)
    ]
    all_periods = payouts.sparkSession.range(1, numPartitions=1).select(
        explode(lit([label for _, label in periods])).alias("date_range")
    )
    totals = aggregate_payouts(payouts, first_match(periods).alias("date_range"))
    zero_filled = {
        name: default_if_null(name, 0)
        for name in ("payout_count", *_TOTALS, "average_fee_rate")
    }
    return (
        all_periods.join(totals, "date_range", "left")
        .withColumns({"currency": default_if_null("currency", ""), **zero_filled})
        .withColumnsRenamed(
            {
                "payout_count": "total_payouts",
                "total_gross": "total_gross_sales",
                "total_fees": "total_processing_fees",
                "total_net": "total_net_amount",
            }
        )
    )


def unbalanced_payouts(payouts: DataFrame) -> DataFrame:
    """Return payouts whose net amount does not equal gross amounts minus fees, along with the difference."""
    gross = reduce(add, (col(name) for name in _AMOUNTS if "gross" in name))
    fees = reduce(add, (col(name) for name in _AMOUNTS if name.endswith("_fee")))
    return payouts.select(
        "payout_id",
        "business_date",
        "currency",
        "net_amount",
        to_money(gross - fees).alias("expected_net"),
        to_money(col("net_amount") - gross + fees).alias("difference"),
    ).filter("difference != 0")


def recent_payouts(
    payout_pages: DataFrame, today: date, days_back: int = 7
) -> DataFrame:
    """Return stored payouts settled on or after ``today`` minus ``days_back`` days, ranked newest first."""
    recent = payout_pages.withColumn(
        "settlement_day", parse_date_prefix("settlement_date")
    ).filter(col("settlement_day") >= today - timedelta(days=days_back))
    newest_first = [desc("settlement_day"), "payout_id", "page_id"]
    detail_columns = [
        "gross_sales",
        "net_amount",
        "currency",
        "payout_status",
        "transaction_type",
    ]
    return with_running_aggregates(
        recent, [], newest_first, position=sum_aggregate(lit(1))
    ).select("page_id", "position", "payout_id", "settlement_day", *detail_columns)


def reconcile_payouts(
    orders: DataFrame,
    payouts: DataFrame,
    quotes: DataFrame,
    fees: FeeSchedule = CARD_FEES,
) -> DataFrame:
    """Reconcile monthly order revenue and estimated fees against actual payouts and fees, in USD."""
    currency = col("currency")
    is_convertible = currency.isin("USD", "EUR")

    def sum_in_usd(amount: str) -> Column:
        amount_usd = when(
            currency == "EUR", ratio(amount, conversion_rate("exchange_rate"))
        ).otherwise(col(amount))
        return money_sum(when(is_convertible, amount_usd))

    month = month_start("business_date").alias("month")
    monthly_orders = orders.groupBy(month).agg(
        money_sum("total_price").alias("order_revenue"),
        fees.fee(F.sum("total_price"), count("*")).alias("estimated_fees"),
    )
    monthly_payouts = (
        with_exchange_rate(payouts.filter("status = 'PAID'"), quotes, "business_date")
        .groupBy(month)
        .agg(
            sum_in_usd("gross_sales").alias("paid_gross_usd"),
            sum_in_usd("processing_fee").alias("paid_fees_usd"),
            count_if(is_convertible).alias("payout_count"),
            count_if(~is_convertible).alias("unconverted_count"),
        )
    )
    amount_columns = [
        "order_revenue",
        "estimated_fees",
        "paid_gross_usd",
        "paid_fees_usd",
    ]
    count_columns = ["payout_count", "unconverted_count"]
    return (
        monthly_orders.join(monthly_payouts, "month", "full")
        .withColumns(
            {name: default_if_null(name, 0) for name in amount_columns + count_columns}
        )
        .select(
            "month",
            *amount_columns,
            to_money(col("order_revenue") - col("paid_gross_usd")).alias("gross_gap"),
            to_money(col("estimated_fees") - col("paid_fees_usd")).alias("fee_gap"),
            *count_columns,
        )
    )
