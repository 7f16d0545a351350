"""Operators for daily tables, which have one row per ``date``.

Their size is bounded by the date range regardless of order volume, so they are safe to broadcast
and to sort in a single window partition.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    date_add,
    date_sub,
    explode,
    lead,
    lit,
    sequence,
    when,
)

from tillbook.days import ALL_DAYS, DayRange
from tillbook.functions.text import default_if_null
from tillbook.session import materialize


def broadcast_join_daily(
    df: DataFrame, daily: DataFrame, how: str = "left"
) -> DataFrame:
    """Broadcast join a daily table on ``date``, avoiding a shuffle of ``df`` and skew from high-volume dates."""
    return df.join(broadcast(daily), "date", how)


def collect_distinct_dates(df: DataFrame) -> list[date]:
    """Collect the distinct non-null values of ``date`` in ascending order."""
    return sorted(day for (day,) in df.select("date").dropna().distinct().collect())


def forward_fill_daily(daily: DataFrame, date_col: str) -> DataFrame:
    """Forward-fill each row through the day before the next row's date, adding a ``date`` column."""
    last_day = coalesce(
        date_sub(lead(date_col).over(Window.orderBy(date_col)), 1), date_col
    )
    return daily.withColumn("date", last_day).withColumn(
        "date", explode(sequence(date_col, "date"))
    )


def fill_missing_dates(daily: DataFrame, days: DayRange = ALL_DAYS) -> DataFrame:
    """Return one row per date in ``days``, filling missing dates with zeros.

    If the range is unbounded, use the table's first and last dates.
    """
    measures = [name for name in daily.columns if name != "date"]
    if days.bounded:
        offsets = daily.sparkSession.range(
            (days.last - days.first).days + 1, numPartitions=1
        )
        date_spine = offsets.select(
            date_add(lit(days.first), col("id").cast("int")).alias("date")
        )
        zero_filled = {name: default_if_null(name, 0) for name in measures}
        return broadcast_join_daily(
            date_spine.filter(days.covers("date")), daily
        ).withColumns(zero_filled)
    is_gap = col("date") != col("known_date")
    return forward_fill_daily(
        daily.withColumnRenamed("date", "known_date"), "known_date"
    ).select(
        "date", *(when(is_gap, 0).otherwise(col(name)).alias(name) for name in measures)
    )


def fill_missing_dates_by_group(df: DataFrame, group_col: str) -> DataFrame:
    """Return one row per group and date across the overall date range, filling gaps with zeros."""
    df = materialize(df)
    all_dates = df.agg(sequence(F.min("date"), F.max("date"))).scalar()
    date_spine = (
        df.select(group_col)
        .distinct()
        .withColumn("date", all_dates)
        .withColumn("date", explode("date"))
    )
    zero_filled = {
        name: default_if_null(name, 0)
        for name in df.columns
        if name not in (group_col, "date")
    }
    return date_spine.join(df, [group_col, "date"], "left").withColumns(zero_filled)
