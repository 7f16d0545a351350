"""DataFrame helpers shared by several operators. None of them runs Python on the executors."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    call_function,
    coalesce,
    col,
    crc32,
    explode,
    expr,
    get,
    length,
    lit,
    sequence,
    size,
    spark_partition_id,
    split,
    transform,
)

from tillbook.operators.skew import sum_aggregate, with_running_aggregates
from tillbook.session import materialize

MAX_BROADCAST_ROWS = 100_000


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise re-evaluate it at each use in a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def array_cumsum(numbers: Column) -> Column:
    """Return the cumulative sums of an array. The stride doubles on each pass, so long arrays need few passes."""

    def add_shifted(sums: Column, exponent: Column) -> Column:
        stride = call_function("shiftleft", lit(1), exponent)
        return transform(sums, lambda x, i: x + coalesce(get(sums, i - stride), lit(0)))

    def compute_prefix_sums(values: Column) -> Column:
        return aggregate(
            sequence(lit(0), length(F.bin(size(values))) - 1), values, add_shifted
        )

    return let(numbers, compute_prefix_sums)


def array_literal(numbers: Iterable[float], element_type: str) -> Column:
    """Build an array literal from a single string, avoiding the JVM call that ``lit`` makes for each element."""
    return split(lit(",".join(map(repr, numbers))), ",").cast(f"array<{element_type}>")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, result: Column) -> DataFrame:
    """Add the fields of an expensive struct expression as top-level columns.

    The struct goes through ``explode`` so that a downstream filter on one of its fields does not evaluate it again.
    """
    struct_col = unique_column_name(df, "result")
    df = df.withColumn(struct_col, explode(array(result)))
    return df.withColumns(
        {
            field: col(struct_col)[field]
            for field in df.schema[struct_col].dataType.names
        }
    ).drop(struct_col)


def broadcast_or_rebalance(df: DataFrame, n_rows: int) -> DataFrame:
    """Prepare a narrow DataFrame of ``n_rows`` rows for a join whose other side may be skewed.

    A small DataFrame is broadcast. A larger one is rebalanced, which lets AQE split the skewed partitions.
    """
    return broadcast(df) if n_rows <= MAX_BROADCAST_ROWS else df.hint("rebalance")


def in_parts(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    rows_per_part: int,
) -> DataFrame:
    """Add a 0-based ``part`` column that splits each group, sorted by ``order``, into chunks of ``rows_per_part`` rows.

    Keys must not be null. Only groups with multiple parts are sorted, and none is collected into a single task.
    """
    large_keys = materialize(
        df.groupBy(*keys).count().filter(col("count") > rows_per_part).select(*keys)
    )
    if not (n_large_keys := large_keys.count()):
        return df.withColumn("part", lit(0).cast("bigint"))
    large_keys = broadcast_or_rebalance(large_keys, n_large_keys)
    partition_id_col = unique_column_name(df, "origin")
    # Use the source partition id as a tiebreaker, so that even identical rows are spread across tasks.
    large_df = df.withColumn(partition_id_col, spark_partition_id()).join(
        large_keys, list(keys), "semi"
    )
    numbered_df = with_running_aggregates(
        large_df, keys, [*order, partition_id_col], part=sum_aggregate(lit(1))
    ).drop(partition_id_col)
    return numbered_df.withColumn(
        "part", expr(f"(part - 1) div {rows_per_part}")
    ).unionByName(df.join(large_keys, list(keys), "anti").withColumn("part", lit(0)))


def is_held_out(n_folds: int) -> Column:
    """Return whether a document is in the one fold of ``n_folds`` held out from training; null if ``doc_id`` is null."""
    return crc32(col("doc_id").cast("string")) % n_folds == 0
