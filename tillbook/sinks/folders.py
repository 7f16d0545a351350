"""Append-only file datasets whose reads can be filtered by date range or lookup keys."""

from __future__ import annotations

import secrets
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tillbook.days import ALL_DAYS, DayRange
from tillbook.files import exists, scanned_bytes
from tillbook.functions.times import month_start
from tillbook.sinks.buckets import BucketLayout
from tillbook.sinks.wanted import LookupKeys

MONTH = "month"

# Determines a write's staging directory. By default all writes share one, so a rerun
# would commit the leftover files of a killed run along with its own.
_STAGING_ID = "mapreduce.job.application.attempt.id"


@dataclass(frozen=True)
class ParquetDataset:
    """Files with one schema, optionally bucketed or partitioned by month of ``dated_by``.

    Reads are filtered to the ``wanted`` keys and, if ``dated_by`` is set, to ``days``. A missing path reads as empty.
    """

    spark: SparkSession
    path: str
    schema: StructType
    dated_by: str | None = None
    buckets: BucketLayout | None = None
    file_format: str = "parquet"
    write_options: Mapping[str, object] = field(default_factory=dict)
    wanted: LookupKeys | None = None
    days: DayRange = ALL_DAYS

    def exists(self) -> bool:
        return exists(self.spark, self.path)

    def read(self) -> DataFrame:
        if not self.exists():
            return (
                self.spark.range(0)
                .select(lit(None).cast(self.schema).alias("row"))
                .select("row.*")
                .limit(0)
            )
        if self.buckets:
            df = self.buckets.read(self.path, self.schema)
        else:
            df = self.spark.read.load(self.path, self.file_format, self.schema)
        file_bytes = scanned_bytes(df) if self.wanted else 0
        if self.dated_by and self.days.bounded:
            partition_filter = (
                col(MONTH).isin(self.days.months())
                if MONTH in df.columns
                else lit(True)
            )
            df = df.filter(partition_filter & self.days.covers(self.dated_by))
        df = self._own_columns(df)
        return self.wanted.among(df, self.buckets, file_bytes) if self.wanted else df

    def arranged(self, df: DataFrame) -> DataFrame:
        """Conform ``df`` and repartition it by bucket or month to avoid small files. Skewed months are split."""
        df = self.conformed(df)
        partition_cols = self._split()
        if self.buckets:
            return self.buckets.aligned(df)
        return (
            df.withColumns(partition_cols).hint("rebalance", *partition_cols)
            if partition_cols
            else df
        )

    def append(self, df: DataFrame) -> None:
        df = self.conformed(df)
        partition_cols = self._split()
        options = {**self.write_options, _STAGING_ID: secrets.randbits(31)}
        if self.buckets:
            self.buckets.append(df, self.path, options)
            return
        if partition_cols:
            df = df.withColumns(partition_cols).sortWithinPartitions(
                *partition_cols, self.dated_by
            )
        df.write.save(
            self.path,
            self.file_format,
            "append",
            list(partition_cols) or None,
            **options,
        )

    def _split(self) -> dict[str, Column]:
        """Return the partition column's name and expression, or an empty dict if the dataset is unpartitioned."""
        return (
            {MONTH: month_start(self.dated_by)}
            if self.dated_by and not self.buckets
            else {}
        )

    def conformed(self, df: DataFrame) -> DataFrame:
        """Select the schema's columns, casting only mismatched types. ``DataFrame.to`` would rebuild every struct."""
        df = self._own_columns(df)
        casts = {
            column.name: col(column.name).cast(column.dataType)
            for column, (_, actual_type) in zip(self.schema, df.dtypes, strict=True)
            if actual_type != column.dataType.simpleString()
        }
        return df.withColumns(casts) if casts else df

    def _own_columns(self, df: DataFrame) -> DataFrame:
        return df if df.columns == self.schema.names else df.select(self.schema.names)
