"""As-of exchange rate lookup and currency conversion."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnull, least

from tillbook.functions.money import conversion_rate, to_money
from tillbook.functions.text import default_if_null
from tillbook.operators.calendar import forward_fill_daily


def with_exchange_rate(df: DataFrame, quotes: DataFrame, date_col: str) -> DataFrame:
    """Add ``quote_date`` and ``exchange_rate`` from the latest quote on or before each row's date.

    Before the first quote, the rate defaults to 1 and ``fx_fallback`` is set. Quotes are forward-filled to one row
    per calendar day, which turns this as-of join into a broadcast lookup.
    """
    rates = forward_fill_daily(quotes, "quote_date").withColumnRenamed(
        "date", "_rate_day"
    )
    last_quote_date = quotes.agg(F.max("quote_date")).scalar()
    return (
        df.withColumn("_rate_day", least(date_col, last_quote_date))
        .join(broadcast(rates), "_rate_day", "left")
        .withColumns(
            {
                "exchange_rate": default_if_null("exchange_rate", 1),
                "fx_fallback": isnull("quote_date"),
            }
        )
        .drop("_rate_day")
    )


def order_totals_in_eur(orders: DataFrame, quotes: DataFrame) -> DataFrame:
    """Convert each order's total to EUR at the exchange rate for its business date."""
    total_eur = to_money(col("total_price") * conversion_rate("exchange_rate"))
    return with_exchange_rate(orders, quotes, "business_date").select(
        "order_id",
        "business_date",
        "quote_date",
        "exchange_rate",
        "fx_fallback",
        total_eur.alias("total_eur"),
    )
