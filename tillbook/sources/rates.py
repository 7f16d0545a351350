"""Exchange rate quotes, in currency units per US dollar."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, try_element_at

from tillbook.functions.documents import evaluate_once, extract, parse_document
from tillbook.functions.money import RATE_TYPE, parse_number
from tillbook.functions.text import default_if_null
from tillbook.operators.copies import last_per_key


def parse_quotes(responses: DataFrame, currency: str = "EUR") -> DataFrame:
    """Parse each response containing rates into a quote with its ``quote_date``. The rate is 0 if the currency is missing."""
    return (
        responses.withColumn("document", parse_document("body"))
        .withColumn(
            "rates", evaluate_once(extract("document", ".rates", "map<string, string>"))
        )
        .filter("rates IS NOT NULL")
        .select(
            "fetch_seq",
            "fetched_at",
            col("request_date").alias("quote_date"),
            default_if_null(
                parse_number(try_element_at("rates", lit(currency)), RATE_TYPE), 0
            ).alias("exchange_rate"),
        )
    )


def get_latest_daily_quotes(responses: DataFrame, currency: str = "EUR") -> DataFrame:
    """Return the most recently fetched quote for each ``quote_date``."""
    return last_per_key(
        parse_quotes(responses, currency), ["quote_date"], ["fetch_seq"]
    ).drop("fetch_seq", "fetched_at")
