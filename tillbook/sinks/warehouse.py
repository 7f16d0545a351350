"""The warehouse directory that jobs write to."""

from __future__ import annotations

import logging
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from tillbook.days import ALL_DAYS, DayRange
from tillbook.session import new_work_dir
from tillbook.sinks import layout
from tillbook.sinks.buckets import MIN_BUCKETS
from tillbook.sinks.tables import (
    InsertOnlyTable,
    Journal,
    LoadCounts,
    UpsertTable,
    TableSpec,
)

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Warehouse:
    """A directory with one subdirectory per table in ``tillbook.sinks.layout``.

    New bucketed tables get ``bucket_count`` buckets. Existing tables keep their stored bucket count until
    a compaction raises it to ``bucket_count``.
    """

    spark: SparkSession
    folder: str
    bucket_count: int = MIN_BUCKETS

    @classmethod
    def empty(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the cluster's shared directory."""
        return cls(spark, new_work_dir(spark, "warehouse"))

    def path(self, *parts: str) -> str:
        return "/".join((self.folder, *parts))

    def read(self, spec: TableSpec, days: DayRange = ALL_DAYS) -> DataFrame:
        """Read the current rows of a ``layout`` table, optionally filtered to a date range."""
        table = (
            self.revised(spec)
            if spec in layout.UPSERT_TABLES
            else self.insert_only(spec)
        )
        if not days.bounded:
            return table.read()
        return (
            table.on_days(days)
            if spec.dated_by
            else table.read().filter(days.covers(spec.day_column))
        )

    def insert_only(self, spec: TableSpec) -> InsertOnlyTable:
        """Return the table that loads append to. For an upsert table, this is its base."""
        if spec in layout.UPSERT_TABLES:
            return self.revised(spec).base
        return InsertOnlyTable.at(
            self.spark, self.path(spec.name), spec, self.bucket_count
        )

    def revised(self, spec: TableSpec) -> UpsertTable:
        path = self.path(spec.name)
        return UpsertTable(
            self.spark, path, spec, spec.buckets(self.spark, path, self.bucket_count)
        )

    def journal(self, spec: TableSpec, writer: str) -> Journal:
        """Return one writer's part of a journal. Jobs run concurrently, so each has its own directory."""
        return Journal.at(self.spark, self.path(spec.name, writer), spec)

    def quarantine(self, source: str) -> InsertOnlyTable:
        """Return the quarantine table for a source's rejected records."""
        return InsertOnlyTable.at(
            self.spark, self.path(layout.QUARANTINE.name, source), layout.QUARANTINE
        )

    def log_load(self, job_name: str, load_id: str, counts: LoadCounts) -> LoadCounts:
        """Write a load's counts to the load log and return them."""
        entry = {
            "job_name": job_name,
            "load_id": load_id,
            **asdict(counts),
            "total": counts.total,
        }
        self.journal(layout.LOAD_LOG, job_name).record(**entry)
        logger.info("%s, load %s: %s", job_name, load_id, counts)
        return counts
