"""Customer and product analytics queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import baskets, customers, identity, products
from tillbook.sources.raw import DataDir, RawData


def customer_lifetime_value(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each customer's acquisition channel and lifetime value, net of refunds and COGS."""
    raw = RawData(spark, data_dir)
    return customers.lifetime_value(raw.orders(), raw.print_orders())


def cohort_retention(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute retention and spend over time for each monthly acquisition cohort."""
    return customers.cohort_retention(RawData(spark, data_dir).orders())


def customer_rfm_scores(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.compute_rfm_scores(
        customers.compute_rfm_metrics(RawData(spark, data_dir).orders())
    )


def approx_active_customers(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return approximate distinct customer counts per day and over trailing 7-day and 30-day windows."""
    return customers.active_customers(RawData(spark, data_dir).orders())


def customer_identity_clusters(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Resolve each order's buyer identity by linking shared customer IDs and emails."""
    return identity.resolve_buyer_identities(RawData(spark, data_dir).orders())


def top_products_by_type(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the ten most ordered products per product type and month."""
    raw = RawData(spark, data_dir)
    return products.top_products_by_type(raw.orders(), raw.products())


def category_refund_rates(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute order count, revenue and refund rate per product category."""
    raw = RawData(spark, data_dir)
    return products.category_refund_rates(raw.orders(), raw.products())


def frequent_product_sets(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find frequent itemsets of two to four products ordered together."""
    return baskets.find_frequent_itemsets(RawData(spark, data_dir).orders())
