"""Payout lookup, summary and reconciliation queries."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import payouts
from tillbook.operators.audit import find_missing_rows
from tillbook.sources.pages import decode_payout_pages
from tillbook.sources.raw import DataDir, RawData
from tillbook.sources.records import PAYOUTS

QUARTER_STARTS = (
    date(2024, 10, 1),
    *(date(2025, month, 1) for month in (1, 4, 7, 10)),
    date(2026, 1, 1),
)


def payouts_in_range(
    spark: SparkSession,
    data_dir: DataDir,
    start: datetime = datetime(2025, 7, 1, tzinfo=UTC),
    end: datetime | None = datetime(2025, 10, 1, tzinfo=UTC),
) -> DataFrame:
    """Return payouts issued between ``start`` and ``end``, inclusive. If ``end`` is None, use a one-day range."""
    return payouts.filter_payouts_by_time_range(
        RawData(spark, data_dir).payouts(), start, end
    )


def payout_by_id(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Look up the latest status and amounts of each payout that has a stored page."""
    raw = RawData(spark, data_dir)
    return payouts.lookup_payouts_by_id(
        PAYOUTS.usable(raw.copies(PAYOUTS)), raw.stored_keys("payouts")
    )


def payout_period_summary(
    spark: SparkSession,
    data_dir: DataDir,
    period_boundaries: Sequence[date] = QUARTER_STARTS,
) -> DataFrame:
    """Summarize payouts, fees, refunds and adjustments per period and currency."""
    return payouts.summarize_payouts_by_period(
        RawData(spark, data_dir).payouts(), period_boundaries
    )


def daily_payout_summary(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Summarize gross amounts, fees and net payouts per day and currency."""
    return payouts.daily_payout_summary(RawData(spark, data_dir).payouts())


def loaded_payout_totals(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute totals per currency for only the new payouts that a load would insert."""
    raw = RawData(spark, data_dir)
    return payouts.aggregate_payouts(
        find_missing_rows(raw.payouts(), raw.stored_keys("payouts"), PAYOUTS.key)
    )


def recent_payouts(
    spark: SparkSession,
    data_dir: DataDir,
    as_of: date = date(2025, 12, 31),
    days_back: int = 7,
) -> DataFrame:
    """Return recently settled payouts from the stored pages, newest first."""
    return payouts.recent_payouts(
        decode_payout_pages(RawData(spark, data_dir).table("fact_pages")),
        as_of,
        days_back,
    )


def unbalanced_payouts(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find payouts whose components do not sum to the net amount."""
    return payouts.unbalanced_payouts(RawData(spark, data_dir).payouts())


def payout_reconciliation(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Reconcile monthly order revenue and estimated fees against settled payouts and actual fees."""
    raw = RawData(spark, data_dir)
    return payouts.reconcile_payouts(raw.orders(), raw.payouts(), raw.quotes())
