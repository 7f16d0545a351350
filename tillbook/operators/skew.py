"""Skew-tolerant joins and window aggregates.

A standard window processes all rows for a key in a single task. These functions split each key's rows
into blocks, process the blocks in parallel, and merge only one partial aggregate row per block.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    max_by,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tillbook.session import materialize

BLOCK_ID = "_block"

_MATCH = "_match"
_SALT = "_salt"
_SALT_COUNT = 4096


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate over ``value`` that can be computed as partial results and then merged."""

    value: Column
    aggregate: Callable[[Column | str], Column]
    merge: Callable[..., Column]


def sum_aggregate(value: Column) -> MergeableAggregate:
    return MergeableAggregate(
        value,
        F.sum,
        lambda *partials: reduce(
            add, (coalesce(partial, lit(0)) for partial in partials)
        ),
    )


def min_aggregate(value: Column) -> MergeableAggregate:
    return MergeableAggregate(value, F.min, least)


def join_dimension(
    df: DataFrame,
    dimension: DataFrame,
    key: str | list[str],
    how: str = "left",
    spread_by: str | None = None,
) -> DataFrame:
    """Join a DataFrame with potentially skewed keys to a dimension table of any size that has one row per key.

    Spark broadcasts the dimension if it is small enough. Otherwise adaptive query execution (AQE) splits
    the skewed partitions, but only when both sides are read directly from a shuffle. That is not the case
    for a dimension just aggregated by the join key, so it is rebalanced first.

    Null keys never match. For a single-column key, set ``spread_by`` to distribute null-key rows by a hash
    of that column instead.
    """
    if spread_by is None:
        return df.join(dimension.hint("rebalance"), key, how)
    join_key = coalesce(key, xxhash64(spread_by).cast(df.schema[key].dataType))
    dimension = dimension.withColumnRenamed(key, _MATCH).hint("rebalance")
    return df.join(dimension, (join_key == col(_MATCH)) & isnotnull(key), how).drop(
        _MATCH
    )


def join_range_partitioned(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join two tables that are unique on ``keys``, producing similarly sized range partitions on those keys.

    A single shuffle serves both the join and a subsequent write partitioned by the first key. Range boundaries are
    sampled, which requires an extra scan of both inputs.
    """
    packed = right.select(*keys, struct(*right.drop(*keys).columns).alias(_MATCH))
    unioned = left.unionByName(packed, allowMissingColumns=True).repartitionByRange(
        *keys
    )
    paired = unioned.withColumn(
        _MATCH, lead(_MATCH).over(Window.partitionBy(*keys).orderBy(isnotnull(_MATCH)))
    )
    return paired.filter(isnotnull(_MATCH)).select(*left.columns, f"{_MATCH}.*")


def with_group_aggregates(
    df: DataFrame, key: str, spread_by: str, **aggregates: MergeableAggregate
) -> DataFrame:
    """Add aggregates over all rows with the same key; rows with a null key get nulls.

    Rows are salted by ``spread_by``. Only salts present in the data are joined, so no rows are replicated.
    """
    salted = df.withColumn(_SALT, pmod(xxhash64(spread_by), _SALT_COUNT))
    key_window = Window.partitionBy(key)
    merged = {
        name: agg.aggregate(name).over(key_window) for name, agg in aggregates.items()
    }
    totals = _compute_partial_aggregates(salted, [key, _SALT], aggregates).withColumns(
        merged
    )
    return salted.join(totals, [key, _SALT], "left").drop(_SALT)


def assign_range_blocks(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition rows by ``order`` into similarly sized blocks and add a ``BLOCK_ID`` column.

    Range boundaries are sampled, so the result is materialized to ensure that all consumers and
    retried tasks see the same block assignments.
    """
    return materialize(
        df.repartitionByRange(*order).withColumn(BLOCK_ID, spark_partition_id())
    )


def with_previous_row(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add a ``previous`` struct containing the preceding row by ``order``, which must be a unique sort key."""
    blocks = assign_range_blocks(df, order)
    row = struct(*df.columns)
    boundary_rows = (
        blocks.groupBy(BLOCK_ID)
        .agg(max_by(row, struct(*order)).alias("last_row"))
        .select(
            BLOCK_ID, lag("last_row").over(Window.orderBy(BLOCK_ID)).alias("previous")
        )
    )
    previous = coalesce(
        lag(row).over(Window.partitionBy(BLOCK_ID).orderBy(*order)), "previous"
    )
    return (
        blocks.join(broadcast(boundary_rows), BLOCK_ID)
        .withColumn("previous", previous)
        .drop(BLOCK_ID)
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **aggregates: MergeableAggregate,
) -> DataFrame:
    """Add running aggregates up to and including the current row, per key or globally if ``keys`` is empty.

    Keys must not be null, and ``order`` must be unique within a key.
    """
    blocks = assign_range_blocks(df, [*keys, *order])
    block_keys = [*keys, BLOCK_ID]
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(BLOCK_ID)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_window = (
        Window.partitionBy(*block_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    preceding_totals = _compute_partial_aggregates(
        blocks, block_keys, aggregates
    ).withColumns(
        {
            name: agg.aggregate(name).over(preceding_window)
            for name, agg in aggregates.items()
        }
    )
    totals = {
        name: agg.merge(name, agg.aggregate(agg.value).over(running_window))
        for name, agg in aggregates.items()
    }
    return blocks.join(preceding_totals, block_keys).withColumns(totals).drop(BLOCK_ID)


def with_rolling_aggregates(
    df: DataFrame,
    key: str,
    clock: Column,
    step: int,
    steps: int,
    **aggregates: MergeableAggregate,
) -> DataFrame:
    """Add rolling aggregates per key over the inclusive time range ``[clock - steps * step, clock]``.

    Time is bucketed into blocks of size ``step``, so a row's window consists of a suffix of the block
    ``steps`` back, the full blocks in between, and a prefix of its own block. Full blocks use per-block
    partial aggregates. To compute the two edges, each row is duplicated ``steps`` blocks ahead.
    """
    window_size = step * steps
    bucketed = df.withColumn("_offset", pmod(clock, step)).withColumn(
        BLOCK_ID, clock - col("_offset")
    )
    interior_window = (
        Window.partitionBy(key)
        .orderBy(BLOCK_ID)
        .rangeBetween(step - window_size, -step)
    )
    interior_totals = _compute_partial_aggregates(
        bucketed, [key, BLOCK_ID], aggregates
    ).withColumns(
        {
            name: agg.aggregate(name).over(interior_window)
            for name, agg in aggregates.items()
        }
    )

    is_shifted_copy = col("_shift") > 0
    block_window = Window.partitionBy(key, BLOCK_ID).rangeBetween(
        Window.unboundedPreceding, 0
    )
    totals = {
        name: agg.merge(
            agg.aggregate(when(is_shifted_copy, agg.value)).over(
                block_window.orderBy(desc("_offset"))
            ),
            name,
            agg.aggregate(when(~is_shifted_copy, agg.value)).over(
                block_window.orderBy("_offset")
            ),
        )
        for name, agg in aggregates.items()
    }
    return (
        bucketed.withColumn("_shift", explode(lit([0, window_size])))
        .withColumn(BLOCK_ID, col(BLOCK_ID) + col("_shift"))
        .join(interior_totals, [key, BLOCK_ID])
        .withColumns(totals)
        .filter(~is_shifted_copy)
        .drop(BLOCK_ID, "_offset", "_shift")
    )


def _compute_partial_aggregates(
    df: DataFrame, group_keys: Sequence[str], aggregates: dict[str, MergeableAggregate]
) -> DataFrame:
    return df.groupBy(*group_keys).agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
    )
