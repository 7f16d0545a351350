"""Channel, campaign and ad performance queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import marketing
from tillbook.operators.attribution import (
    CAMPAIGN_TAGS,
    Channel,
    with_campaign_tags,
    with_channel,
)
from tillbook.operators.sales import (
    filter_valid_days,
    aggregate_daily_sales_and_customers,
)
from tillbook.operators.sessions import session_id
from tillbook.sources.raw import DataDir, RawData


def session_keys(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Derive a session ID for each order."""
    return RawData(spark, data_dir).orders().select("order_id", session_id())


def campaign_tags(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Extract and decode the UTM parameters from each order's landing URL, tolerating malformed URLs."""
    return with_campaign_tags(RawData(spark, data_dir).orders()).select(
        "order_id", *CAMPAIGN_TAGS
    )


def channel_attribution(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Attribute each order to a traffic source and medium."""
    attributed_df = with_channel(RawData(spark, data_dir).orders())
    return attributed_df.select(
        "order_id", *Channel._fields, "utm_campaign", "referral_website"
    )


def channel_performance(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Aggregate orders, revenue, new customers and refunds by month, channel and campaign."""
    return marketing.channel_performance(RawData(spark, data_dir).orders())


def multi_touch_attribution(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute revenue per traffic source using first-touch, last-touch and linear attribution."""
    return marketing.multi_touch_attribution(RawData(spark, data_dir).orders())


def weekly_acquisition_cost(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute weekly customer acquisition cost and sales per dollar of ad spend."""
    raw = RawData(spark, data_dir)
    daily_sales_df = filter_valid_days(
        aggregate_daily_sales_and_customers(raw.orders())
    )
    return marketing.weekly_acquisition_cost(
        daily_sales_df, raw.ad_days(), raw.quotes()
    )


def approx_top_landing_pages(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the landing pages that account for at least 0.2% of orders."""
    return marketing.top_landing_pages(RawData(spark, data_dir).orders())
