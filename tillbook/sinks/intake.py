"""Incremental loading of a derived table from source files it has not processed yet."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tillbook.sinks.folders import ParquetDataset

_FILE_METADATA_SCHEMA = "path string, length bigint, modificationTime timestamp"


@contextmanager
def new_rows(source: ParquetDataset, log_path: str) -> Iterator[DataFrame | None]:
    """Yield the rows of unprocessed files, or None, and log the files as processed once the block succeeds.

    Files may arrive late or out of order. Rewritten files and those from an interrupted block count as new, so
    processing must be idempotent. Only new files are opened.
    """
    spark = source.spark
    log = ParquetDataset(
        source.spark, log_path, StructType.fromDDL(_FILE_METADATA_SCHEMA)
    )
    if not source.exists():
        yield None
        return
    source_files = spark.read.load(source.path, "binaryFile").select(log.schema.names)
    if not log.exists():
        yield source.read()
        log.append(source_files.coalesce(1))
        return
    new_files = source_files.join(log.read(), log.schema.names, "left_anti").toArrow()
    paths = new_files["path"].to_pylist()
    yield spark.read.load(paths, source.file_format, source.schema) if paths else None
    if paths:
        log.append(spark.createDataFrame(new_files).coalesce(1))
