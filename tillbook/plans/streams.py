"""Queries that replay the raw tables through the streaming jobs, restarting each job between batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.jobs.run import Run
from tillbook.sinks import layout
from tillbook.sources.raw import DataDir
from tillbook.streaming.facts import (
    FulfilmentStream,
    OrderStream,
    PayoutStream,
    SessionStream,
)
from tillbook.streaming.health import FetchAlertStream
from tillbook.streaming.job import StreamJob
from tillbook.streaming.replay import replay
from tillbook.streaming.sales import ClosedDayStream, LiveSalesStream
from tillbook.streaming.watch import FulfilmentMonitor


def _run_replay(
    job_cls: type[StreamJob], spark: SparkSession, data_dir: DataDir
) -> DataFrame:
    job = job_cls(Run.backfill(spark, data_dir))
    replay(job)
    return job.result()


def stream_order_load(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Stream deduplicated order facts, classifying customers using the history available on arrival."""
    return _run_replay(OrderStream, spark, data_dir).drop(*layout.CUSTOMER_HISTORY)


def stream_session_load(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Stream deduplicated, attributed sessions from incoming orders."""
    return _run_replay(SessionStream, spark, data_dir)


def stream_fulfilment_load(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Stream fulfilment facts from incoming responses, deduplicated by print order."""
    return _run_replay(FulfilmentStream, spark, data_dir)


def stream_payout_load(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Stream payout facts from incoming responses, deduplicated by payout."""
    return _run_replay(PayoutStream, spark, data_dir)


def stream_daily_sales(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Write each day's sales once when the day closes, tracking late-arriving orders separately."""
    return _run_replay(ClosedDayStream, spark, data_dir)


def stream_corrected_sales(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Update live daily sales and customer counts as late orders, edits and refunds arrive."""
    return _run_replay(LiveSalesStream, spark, data_dir)


def stream_fulfilment_watch(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Monitor whether each incoming store order is sent to print within one day."""
    return _run_replay(FulfilmentMonitor, spark, data_dir)


def stream_fetch_alerts(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count incoming responses per endpoint and hour, alerting when most are failures."""
    return _run_replay(FetchAlertStream, spark, data_dir)
