"""Account-level ad metrics, in EUR. Each day is fetched several times until its metrics are final."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    exists,
    expr,
    get,
    greatest,
    inline,
    isnull,
    lit,
    struct,
)

from tillbook.functions.documents import (
    evaluate_once,
    extract,
    is_complete,
    parse_document,
)
from tillbook.functions.money import to_money, parse_number, ratio
from tillbook.functions.text import first_match, default_if_null
from tillbook.operators.copies import last_per_key
from tillbook.sources.responses import to_quarantine_rows

_RESULTS_SCHEMA = """array<struct<
    spend string, impressions string, clicks string, ctr string, cpc string,
    actions array<struct<action_type string, value string>>>>"""

_HIGH_PRECISION_DECIMAL = "decimal(30,15)"


@cache
def _parse_metrics() -> Column:
    """Parse the metrics of a response's first result. Missing values become 0 and non-numeric values become null."""
    result = get("results", 0)
    purchase = get(
        F.filter(result.actions, lambda action: action.action_type == "purchase"), 0
    )
    raw_metrics = {
        name: result[name] for name in ("spend", "impressions", "clicks", "ctr", "cpc")
    }
    raw_metrics["purchase_value"] = purchase.value
    return struct(
        *(
            parse_number(default_if_null(value, "0"), _HIGH_PRECISION_DECIMAL).alias(
                name
            )
            for name, value in raw_metrics.items()
        )
    )


@cache
def _reject_reason() -> Column:
    metrics = array("spend", "impressions", "clicks", "ctr", "cpc", "purchase_value")
    return first_match(
        [
            (~is_complete("document"), "unreadable"),
            (default_if_null(array_size("results"), 0) == 0, "no_results"),
            (exists(metrics, isnull), "bad_number"),
            (expr("impressions % 1 != 0 OR clicks % 1 != 0"), "fractional_count"),
        ]
    )


def _decode_responses(responses: DataFrame) -> DataFrame:
    return (
        responses.withColumn("document", evaluate_once(parse_document("body")))
        .withColumn("results", extract("document", ".data", _RESULTS_SCHEMA))
        .select("*", inline(array(_parse_metrics())))
        .withColumn("reason", _reject_reason())
    )


def get_rejected_ad_responses(responses: DataFrame) -> DataFrame:
    """Return the responses that fail validation, in the quarantine schema."""
    return to_quarantine_rows(
        _decode_responses(responses).filter("reason IS NOT NULL"),
        "ad_responses",
        "reason",
    )


def daily_ad_metrics(responses: DataFrame) -> DataFrame:
    """Return daily spend, impressions, clicks and return on ad spend from each day's latest valid response.

    Click-through rate and cost per click are taken from the API rather than recomputed.
    """
    latest_df = last_per_key(
        _decode_responses(responses).filter("reason IS NULL"),
        ["request_date"],
        ["fetch_seq"],
    )
    return latest_df.select(
        col("request_date").alias("date"),
        to_money("spend").alias("ad_spend"),
        col("impressions").cast("bigint"),
        col("clicks").cast("bigint").alias("ad_clicks"),
        *(to_money(name).alias(name) for name in ("ctr", "cpc", "purchase_value")),
        ratio(greatest("purchase_value", lit(0)), "spend").alias("roas"),
    )
