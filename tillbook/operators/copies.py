"""Deduplicate record snapshots by key and split them into batches in arrival order.

Spark plans the deduplication as a window group limit that runs both before and after the shuffle. Each task
therefore shuffles at most one row per key, regardless of the number of duplicates, and unused columns are pruned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, percentile_approx


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], sort_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the lowest ``sort_cols`` values for each key."""
    return _deduplicate_by_key(df, key_cols, [asc(name) for name in sort_cols])


def last_per_key(
    df: DataFrame, key_cols: Sequence[str], sort_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``sort_cols`` values for each key."""
    return _deduplicate_by_key(df, key_cols, [desc(name) for name in sort_cols])


def _deduplicate_by_key(
    df: DataFrame, key_cols: Sequence[str], sort_cols: Sequence[Column]
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*key_cols).orderBy(*sort_cols))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def split_by_fetch_seq(snapshots: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split all rows into ``num_batches`` consecutive ``fetch_seq`` ranges of roughly equal size."""
    if num_batches < 1:
        raise ValueError("There must be at least one batch.")
    quantiles = [index / num_batches for index in range(num_batches)]
    _, *boundaries = (
        snapshots.agg(percentile_approx("fetch_seq", quantiles, 100)).first()[0]
        or [0] * num_batches
    )
    batches, remaining = [], snapshots
    for boundary in boundaries:
        batches.append(remaining.filter(col("fetch_seq") <= boundary))
        remaining = snapshots.filter(col("fetch_seq") > boundary)
    return [*batches, remaining]
