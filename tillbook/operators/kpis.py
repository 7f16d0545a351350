"""Daily KPIs derived by joining sales, ad results, cost of goods sold (COGS) and exchange rates."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_format,
    explode,
    expr,
    isnotnull,
    lit,
    posexplode,
)

from tillbook.functions.money import (
    conversion_rate,
    to_money,
    money_sum,
    percent,
    ratio,
)
from tillbook.functions.text import default_if_null
from tillbook.operators.calendar import fill_missing_dates, broadcast_join_daily
from tillbook.operators.exchange import with_exchange_rate
from tillbook.operators.sales import sum_columns


class Metric(NamedTuple):
    platform: str
    metric_type: str
    category: str
    subcategory: str
    description: str


# Labels for each KPI measure in the long-format table.
PLATFORM_METRICS = {
    "gross_sales": Metric(
        "Shopify", "Revenue", "Income", "Sales", "Gross sales from Shopify orders"
    ),
    "shipping": Metric(
        "Shopify",
        "Shipping",
        "Income",
        "Shipping",
        "Shipping revenue from Shopify orders",
    ),
    "order_count": Metric(
        "Shopify", "Orders", "Volume", "Orders", "Number of Shopify orders"
    ),
    "aov": Metric("Shopify", "AOV", "Performance", "Average", "Average order value"),
    "new_customers": Metric(
        "Shopify", "New Customers", "Customers", "New", "Number of new customers"
    ),
    "returning_customers": Metric(
        "Shopify",
        "Returning Customers",
        "Customers",
        "Returning",
        "Number of returning customers",
    ),
    "ad_spend": Metric(
        "Meta", "Ad Spend", "Expense", "Advertising", "Meta ads spending"
    ),
    "impressions": Metric(
        "Meta", "Impressions", "Performance", "Reach", "Meta ads impressions"
    ),
    "ad_clicks": Metric(
        "Meta", "Clicks", "Performance", "Engagement", "Meta ads clicks"
    ),
    "ctr": Metric("Meta", "CTR", "Performance", "Rate", "Click-through rate"),
    "cpc": Metric("Meta", "CPC", "Performance", "Cost", "Cost per click"),
    "roas": Metric("Meta", "ROAS", "Performance", "ROI", "Return on ad spend"),
    "cogs": Metric(
        "Printify",
        "COGS",
        "Expense",
        "Cost of Goods",
        "Cost of goods sold from Printify",
    ),
}

_AD_MEASURES = ("ad_spend", "impressions", "ad_clicks", "ctr", "cpc", "roas")


def with_ads_and_costs(
    daily_sales: DataFrame, daily_ads: DataFrame, daily_costs: DataFrame
) -> DataFrame:
    """Join daily ad results and COGS onto daily sales.

    Missing values default to 0, which overstates profit. ``has_ads`` and ``has_cogs`` indicate whether data was present.
    """
    return broadcast_join_daily(
        broadcast_join_daily(daily_sales, daily_ads.select("date", *_AD_MEASURES)),
        daily_costs,
    ).withColumns(
        {
            "has_ads": isnotnull("ad_spend"),
            "has_cogs": isnotnull("cogs"),
            **{name: default_if_null(name, 0) for name in (*_AD_MEASURES, "cogs")},
        }
    )


def with_profit(daily_kpis: DataFrame, quotes: DataFrame) -> DataFrame:
    """Add the daily exchange rate, ad spend in USD, and profit (sales minus ad spend and COGS).

    Ads are paid in EUR, so EUR profit needs no division and is exact. USD profit is derived from it.
    """
    rate = conversion_rate("exchange_rate")
    profit_eur = (
        to_money(col("gross_sales") - col("cogs")) * rate - col("ad_spend")
    ).cast("decimal(32,8)")
    return with_exchange_rate(daily_kpis, quotes, "date").withColumns(
        {
            "ad_spend_usd": ratio("ad_spend", rate),
            "profit_usd": ratio(profit_eur, rate),
            "profit_eur": to_money(profit_eur),
        }
    )


def profit_and_loss(daily_profit: DataFrame) -> DataFrame:
    """Aggregate daily figures by month, quarter and year, with a grand total labelled ``all``."""
    periods = array(
        *(date_format("date", fmt) for fmt in ("yyyy-MM", "yyyy-'Q'Q", "yyyy")),
        lit("all"),
    )
    amount_cols = (
        "gross_sales",
        "shipping",
        "discounts",
        "refunds",
        "fees",
        "cogs",
        "ad_spend_usd",
        "profit_usd",
    )
    return (
        daily_profit.withColumn("period", explode(periods))
        .groupBy("period")
        .agg(
            count("*").alias("day_count"),
            *sum_columns("order_count"),
            *(money_sum(name).alias(name) for name in amount_cols),
        )
        .withColumn(
            "profit_after_fees",
            to_money(expr("profit_usd + shipping + refunds - fees")),
        )
        .withColumn("margin_percent", percent("profit_usd", "gross_sales", 1))
    )


def platform_metrics(daily_kpis: DataFrame) -> DataFrame:
    """Unpivot the KPIs to one labelled row per day and measure, keeping only positive values."""
    labels = lit([list(metric) for metric in PLATFORM_METRICS.values()])[col("measure")]
    amounts = array(*(to_money(name) for name in PLATFORM_METRICS))
    return (
        daily_kpis.select("date", posexplode(amounts).alias("measure", "amount"))
        .filter("amount > 0")
        .select(
            "date",
            "amount",
            *(labels[i].alias(name) for i, name in enumerate(Metric._fields)),
        )
    )


def stale_measures(stored_kpis: DataFrame, recomputed_kpis: DataFrame) -> DataFrame:
    """Return one row per day and reported measure whose stored value differs from the recomputed value."""

    def unpivot_measures(df: DataFrame, value_col: str) -> DataFrame:
        return df.select(
            "date", *(to_money(name).alias(name) for name in PLATFORM_METRICS)
        ).unpivot("date", None, "measure", value_col)

    stored = unpivot_measures(stored_kpis, "stored_value")
    current = unpivot_measures(recomputed_kpis, "current_value")
    return stored.join(current, ["date", "measure"]).filter(
        "stored_value != current_value"
    )


def find_kpi_gaps(kpi_pages: DataFrame, orders: DataFrame) -> DataFrame:
    """Find contiguous date ranges with no KPI page and count the orders in each."""
    daily_counts = (
        kpi_pages.filter("date IS NOT NULL")
        .select("date", lit(1).alias("pages"), lit(0).alias("order_count"))
        .union(orders.select("business_date", lit(0), lit(1)))
        .groupBy("date")
        .agg(*sum_columns("pages", "order_count"))
    )
    return (
        fill_missing_dates(daily_counts)
        .withColumn("pages_so_far", F.sum("pages").over(Window.orderBy("date")))
        .filter("pages = 0")
        .groupBy("pages_so_far")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            count("*").alias("day_count"),
            *sum_columns("order_count"),
        )
        .drop("pages_so_far")
    )
