"""Row count reconciliation for insert-only loads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, min_by

from tillbook.functions.text import default_if_null
from tillbook.functions.times import to_local_date
from tillbook.sources.records import RecordKind


def find_missing_rows(
    df: DataFrame, existing_keys: DataFrame, key_col: str
) -> DataFrame:
    """Return the rows whose key, cast to string, is not in ``existing_keys``."""
    return df.withColumn(key_col, col(key_col).cast("string")).join(
        existing_keys, key_col, "left_anti"
    )


def daily_load_audit(
    kind: RecordKind, raw_records: DataFrame, existing_keys: DataFrame
) -> DataFrame:
    """Count the outcomes of loading ``raw_records`` in arrival order, per UTC fetch date.

    Rows with a null key fail. A key not in ``existing_keys`` succeeds once, on the day it first
    arrives, and all other rows are skipped. Counting this way avoids ranking the duplicates of each key.
    """
    fetches = raw_records.select(
        kind.record_id.alias(kind.key),
        "fetch_seq",
        to_local_date("fetched_at", "UTC").alias("run_date"),
    )
    input_counts = fetches.groupBy("run_date").agg(
        count_if(isnull(kind.key)).alias("failed"), count("*").alias("total")
    )
    first_arrivals = (
        fetches.filter(isnotnull(kind.key))
        .groupBy(kind.key)
        .agg(min_by("run_date", "fetch_seq").alias("run_date"))
    )
    insert_counts = (
        find_missing_rows(first_arrivals, existing_keys, kind.key)
        .groupBy("run_date")
        .count()
    )
    successful = default_if_null("count", 0)
    return input_counts.join(insert_counts, "run_date", "left").select(
        "run_date",
        successful.alias("successful"),
        (col("total") - col("failed") - successful).alias("skipped"),
        "failed",
        "total",
        (col("failed") == 0).alias("run_ok"),
    )
