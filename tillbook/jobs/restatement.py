"""Restate stored daily KPIs and propagate the new values to all downstream tables and pages."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit, struct
from pyspark.sql.types import NumericType

from tillbook.days import DaySet
from tillbook.functions.text import first_match, map_lookup, default_if_null
from tillbook.jobs.exports import get_page_files
from tillbook.jobs.kpis import (
    build_accepted_kpis,
    build_validated_days,
    get_effective_kpis,
    record_alerts,
)
from tillbook.jobs.run import Run
from tillbook.operators.calendar import collect_distinct_dates, broadcast_join_daily
from tillbook.operators.kpis import (
    PLATFORM_METRICS,
    platform_metrics,
    stale_measures,
    with_profit,
)
from tillbook.session import run_concurrently, materialize
from tillbook.sinks import layout, reports
from tillbook.sources.pages import KPI_LABELS

KEPT = "kept"
RESTATED = "restated"
RETRY_FAILED = "retry_failed"

_MEASURE_TYPE = "decimal(24,6)"


def restate_days(run: Run, dates: Collection[date] | None = None) -> None:
    """Recompute stored days. Days that now pass validation are replaced; the rest are unchanged and raise an alert.

    If ``dates`` is omitted, every stored day with no sales is retried, since a failed fetch results in zero sales.
    Dates that are not already stored are not inserted. Days that exist only as pages are first seeded into the KPI
    table. Metrics and pages are compared against the new values, so a rerun completes an interrupted run.

    The target dates are collected first so that only their records are read, even if they are not contiguous.
    """
    table = run.warehouse.revised(layout.DAILY_KPIS)
    should_retry = (
        col("gross_sales") <= 0 if dates is None else col("date").isin(list(dates))
    )
    if not (
        retry_dates := collect_distinct_dates(
            get_effective_kpis(run).filter(should_retry)
        )
    ):
        _seed_kpis_from_pages(run)
        return
    run = replace(run, days=DaySet.of(retry_dates))

    def load_stored_kpis() -> DataFrame:
        _seed_kpis_from_pages(run)
        days = table.read().filter(run.days.covers("date"))
        return materialize(
            days.select("date", "origin", _measures_struct().alias("stored"))
        )

    stored, recomputed = run_concurrently(
        run.spark, load_stored_kpis, lambda: _recompute_kpis(run)
    )
    outcome = first_match(
        [(~col("is_valid"), RETRY_FAILED), (_measures_struct() == col("stored"), KEPT)],
        RESTATED,
    )
    retried = materialize(
        broadcast_join_daily(stored, recomputed)
        .fillna({"is_valid": False, "reason": "missing_data"})
        .withColumns({"outcome": outcome, "run_id": lit(run.run_id)})
    )
    accepted = retried.filter("is_valid")
    days = accepted.select("date")
    metrics = platform_metrics(accepted)

    def upsert_kpis() -> None:
        run.warehouse.insert_only(layout.RESTATEMENTS).load(retried, run.run_id)
        # Update the origin of unchanged days too, as they now take precedence over any page for the same date.
        changes = accepted.filter(
            (col("outcome") == RESTATED) | (col("origin") != layout.FROM_RESTATEMENT)
        )
        table.merge(changes.withColumn("origin", lit(layout.FROM_RESTATEMENT)))

    run_concurrently(
        run.spark,
        upsert_kpis,
        lambda: record_alerts(run, retried),
        lambda: _replace_metrics(run, days, metrics),
        lambda: get_page_files(run, reports.KPI_REPORT).revise(
            days, accepted, run.run_id
        ),
        lambda: get_page_files(run, reports.PLATFORM_METRIC_REPORT).revise(
            days, metrics, run.run_id
        ),
    )


def with_outcomes(run: Run, days: DataFrame) -> DataFrame:
    """Add this run's restatement outcome for each ``date``. Days that were not retried default to ``KEPT``."""
    outcomes = (
        run.warehouse.insert_only(layout.RESTATEMENTS)
        .written_by(run.run_id)
        .drop("run_id")
    )
    return broadcast_join_daily(days, outcomes).withColumn(
        "outcome", default_if_null("outcome", KEPT)
    )


def find_stale_measures(run: Run) -> DataFrame:
    """Return the reported measures that a restatement of the run's stored days would change."""
    return stale_measures(
        get_effective_kpis(run), build_accepted_kpis(run, build_validated_days(run))
    )


def find_days_to_restate(run: Run) -> list[date]:
    """Return the run's dates in the KPI table for which a restatement would change any value, without restating."""
    stored = run.warehouse.read(layout.DAILY_KPIS, run.days).select(
        "date", _measures_struct().alias("stored")
    )
    joined = broadcast_join_daily(
        build_accepted_kpis(run, build_validated_days(run)), stored, "inner"
    )
    return collect_distinct_dates(joined.filter(_measures_struct() != col("stored")))


def unpivot_kpis(run: Run, value_col: str) -> DataFrame:
    """Unpivot the KPI table's numeric columns into rows of ``date``, ``measure`` and ``value_col``."""
    numeric = (
        column.name
        for column in layout.DAILY_KPIS.schema
        if isinstance(column.dataType, NumericType)
    )
    kpis = run.warehouse.read(layout.DAILY_KPIS).select(
        "date", *(col(name).cast(_MEASURE_TYPE) for name in numeric)
    )
    return kpis.unpivot("date", None, "measure", value_col)


def reconcile_measures(run: Run) -> DataFrame:
    """Join each KPI value to its counterparts in the metrics table, KPI pages and metric pages (null if missing)."""
    by_type = map_lookup(
        "metric_type",
        {metric.metric_type: name for name, metric in PLATFORM_METRICS.items()},
    )
    labels = {label: name for name, label in KPI_LABELS.items()} | {
        "Exchange Rate": "exchange_rate"
    }
    kpi_pages, metric_pages = (
        get_page_files(run, report)
        for report in (reports.KPI_REPORT, reports.PLATFORM_METRIC_REPORT)
    )
    sources = {
        "metric_value": (
            run.warehouse.read(layout.PLATFORM_METRICS),
            by_type,
            "amount",
        ),
        "kpi_page_value": (
            kpi_pages.properties(),
            map_lookup("property", labels),
            "number_value",
        ),
        "metric_page_value": (metric_pages.properties(), by_type, "number_value"),
    }
    reconciled = unpivot_kpis(run, "kpi_value")
    for name, (df, measure, value_col) in sources.items():
        source_values = df.select(
            "date",
            measure.alias("measure"),
            col(value_col).cast(_MEASURE_TYPE).alias(name),
        )
        reconciled = reconciled.join(
            source_values.dropna(), ["date", "measure"], "left"
        )
    return reconciled


def _measures_struct() -> Column:
    columns = (
        column
        for column in layout.DAILY_KPIS.schema
        if column.name not in ("date", "origin")
    )
    return struct(
        *(
            col(column.name).cast(column.dataType).alias(column.name)
            for column in columns
        )
    )


def _seed_kpis_from_pages(run: Run) -> None:
    page_kpis = run.raw.stored_kpis().withColumn("origin", lit(layout.FROM_PAGE))
    null_columns = {
        name: lit(None)
        for name in layout.DAILY_KPIS.schema.names
        if name not in page_kpis.columns
    }
    run.warehouse.revised(layout.DAILY_KPIS).seed(page_kpis.withColumns(null_columns))


def _recompute_kpis(run: Run) -> DataFrame:
    """Return the run's days with validation result and profit. Days outside the order date range are dropped."""
    days, order_range = run_concurrently(
        run.spark,
        lambda: materialize(with_profit(build_validated_days(run), run.raw.quotes())),
        lambda: run.history().order_span(),
    )
    return days.filter(order_range.covers("date")) if order_range else days.limit(0)


def _replace_metrics(run: Run, days: DataFrame, metrics: DataFrame) -> None:
    table = run.warehouse.revised(layout.PLATFORM_METRICS)
    stored = broadcast_join_daily(table.read(), days, "left_semi")
    upserts = metrics.join(stored, [*table.key, "amount"], "left_anti")
    deletes = stored.join(metrics, table.key, "left_anti").withColumn(
        "amount", lit(None)
    )
    table.merge(upserts.unionByName(deletes), remove=isnull("amount"))
