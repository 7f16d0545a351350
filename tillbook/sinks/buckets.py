"""Directories in Spark's bucketed layout, which can be joined and grouped on the bucket key without a shuffle.

Spark reads bucketing metadata from its catalog. To avoid needing a persistent catalog, the bucket count is stored
next to the data, and the directory is registered as an external table only while a read or a write is planned.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillbook import files

MIN_BUCKETS = 8

_MAX_BUCKETS = 2**16
# Bucketed tables are narrow, so this much raw data yields at most a few hundred megabytes per bucket.
_RAW_BYTES_PER_BUCKET = 2**31
# Keep pages small: a lookup reads at least the whole Parquet page containing its key (20,000 rows by default).
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": 1024}


def estimate_bucket_count(raw_bytes: int) -> int:
    """Return a power-of-two bucket count sized for ``raw_bytes`` of raw data."""
    return min(
        max(2 ** (raw_bytes // _RAW_BYTES_PER_BUCKET).bit_length(), MIN_BUCKETS),
        _MAX_BUCKETS,
    )


@dataclass(frozen=True)
class BucketLayout:
    """Bucketing and sort order of the table at ``table_path``. The bucket count is fixed on the first write."""

    spark: SparkSession
    table_path: str
    column: str
    count_if_new: int

    @property
    def count(self) -> int:
        return next(
            map(int, files.list_dir(self.spark, self._record)), self.count_if_new
        )

    @property
    def _record(self) -> str:
        return f"{self.table_path}/_buckets"

    def of_generation(self, path: str) -> BucketLayout:
        """Return the layout of the table generation at ``path``, which may have its own stored bucket count."""
        return (
            self
            if path == self.table_path
            else replace(self, table_path=path, count_if_new=self.count)
        )

    def succeeding(self, previous: BucketLayout, path: str) -> BucketLayout:
        """Return the layout for a new generation, sized like a new table but with no fewer buckets than before."""
        return replace(
            self, table_path=path, count_if_new=max(previous.count, self.count_if_new)
        )

    def aligned(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` into one partition per bucket."""
        return df.repartition(self.count, self.column)

    def read(self, path: str, schema: StructType) -> DataFrame:
        with self._declared(path, schema, {}) as table:
            return self.spark.table(table)

    def append(self, df: DataFrame, path: str, options: Mapping[str, object]) -> None:
        """Append ``df`` as sorted bucket files. Writes one file per non-empty bucket if ``df`` is ``aligned``."""
        if not files.list_dir(self.spark, self._record):
            files.write_new_file(self.spark, f"{self._record}/{self.count_if_new}", b"")
        with self._declared(
            path, df.schema, {**_SMALL_PAGE_OPTIONS, **options}
        ) as table:
            df.write.bucketBy(self.count, self.column).sortBy(self.column).saveAsTable(
                table, "parquet", "append"
            )

    @contextmanager
    def _declared(
        self, path: str, schema: StructType, options: Mapping[str, object]
    ) -> Iterator[str]:
        """Register an external table over ``path`` and yield its name. Dropping it on exit keeps the files."""
        table = f"tillbook_{uuid.uuid4().hex}"
        table_options = {**options, "path": files.to_absolute_path(self.spark, path)}
        self.spark.sql(
            f"""CREATE TABLE {table} ({schema.toNullable().toDDL()}) USING parquet
            OPTIONS ({", ".join(f"{_quote_sql_literal(key)} {_quote_sql_literal(value)}" for key, value in table_options.items())})
            CLUSTERED BY ({self.column}) SORTED BY ({self.column}) INTO {self.count} BUCKETS"""
        )
        try:
            yield table
        finally:
            self.spark.sql(f"DROP TABLE {table}")


def _quote_sql_literal(value: object) -> str:
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"
