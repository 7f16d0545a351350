"""Queries that fit a model. Each also writes and logs its evaluation metrics."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.jobs.run import Run
from tillbook.jobs.scoring import record_centroids, record_model_metrics
from tillbook.models import ad_response
from tillbook.models.forecast import forecast_orders
from tillbook.models.lead_times import predict_lead_times
from tillbook.models.recommendations import recommend_products
from tillbook.models.refunds import refund_risk
from tillbook.models.repeat_purchase import predict_repeat_purchases
from tillbook.models.segments import segment_customers
from tillbook.operators.customers import compute_rfm_metrics
from tillbook.sources.raw import DataDir, RawData

# Train/test split: models are trained on data before this date and evaluated on data on or after it.
CUTOFF_DATE = date(2025, 10, 1)


def order_volume_forecast(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Forecast daily orders per country four weeks ahead, backtesting on the last four weeks."""
    run = Run.backfill(spark, data_dir)
    return record_model_metrics(
        run, "order_volume", forecast_orders(run.raw.orders(), run.raw.ad_days())
    )


def refund_risk_model(
    spark: SparkSession, data_dir: DataDir, cutoff_date: date = CUTOFF_DATE
) -> DataFrame:
    """Predict each recent order's refund probability from features available at checkout."""
    run = Run.backfill(spark, data_dir)
    return record_model_metrics(
        run,
        "refund_risk",
        refund_risk(run.raw.orders(), run.raw.products(), cutoff_date),
    )


def lead_time_model(
    spark: SparkSession, data_dir: DataDir, cutoff_date: date = CUTOFF_DATE
) -> DataFrame:
    """Predict the hours until each recent print order enters production."""
    run = Run.backfill(spark, data_dir)
    model_result = predict_lead_times(
        run.raw.print_orders(), run.raw.table("fulfilment_catalogue"), cutoff_date
    )
    return record_model_metrics(run, "lead_time", model_result)


def repeat_purchase_model(
    spark: SparkSession, data_dir: DataDir, cutoff_date: date = CUTOFF_DATE
) -> DataFrame:
    """Predict each customer's probability of a repeat purchase within 90 days."""
    run = Run.backfill(spark, data_dir)
    return record_model_metrics(
        run, "repeat_purchase", predict_repeat_purchases(run.raw.orders(), cutoff_date)
    )


def product_recommendations(
    spark: SparkSession, data_dir: DataDir, cutoff_date: date = CUTOFF_DATE
) -> DataFrame:
    """Recommend five products per customer, excluding those they have already ordered."""
    run = Run.backfill(spark, data_dir)
    return record_model_metrics(
        run, "recommendations", recommend_products(run.raw.orders(), cutoff_date)
    )


def customer_segments(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    run = Run.backfill(spark, data_dir)
    return record_centroids(
        run, segment_customers(compute_rfm_metrics(run.raw.orders()))
    )


def ad_spend_response(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Estimate incremental daily orders per euro of ad spend for each traffic source."""
    raw = RawData(spark, data_dir)
    return ad_response.fit_ad_spend_response(raw.orders(), raw.ad_days())
