"""Keyed tables backed by plain Parquet files.

Writes are append-only: nothing is overwritten or deleted. A job that fails partway therefore
leaves no partially written rows, and rerunning it writes the missing ones. This also holds on
object stores. Concurrent writers to the same table are not supported.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from functools import cached_property, reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit
from pyspark.sql.types import StructType

from tillbook.days import DayRange
from tillbook.functions.text import is_present
from tillbook.operators.copies import last_per_key
from tillbook.operators.selection import ROW_ADDRESS_COLUMNS, RowSelection
from tillbook.session import materialize
from tillbook.sinks.buckets import MIN_BUCKETS, BucketLayout
from tillbook.sinks.folders import ParquetDataset
from tillbook.sinks.generations import GENERATION_PREFIX, TableGenerations
from tillbook.sinks.index import KeyIndex
from tillbook.sinks.wanted import LookupKeys

LOAD_ID = "load_id"
REVISION = "revision"
REMOVED = "removed"


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema and primary key.

    Tables that grow with order volume are partitioned by the month of ``dated_by``. Lookup tables are
    ``bucketed_by`` their lookup column instead. Tables that are read by date, but whose keys do not increase over time,
    set ``has_key_index`` to maintain a bucketed copy of just their keys.
    """

    name: str
    columns: str
    key: tuple[str, ...]
    dated_by: str | None = None
    bucketed_by: str | None = None
    has_key_index: bool = False

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)

    @property
    def day_column(self) -> str:
        """The column used for date range filters."""
        return self.dated_by or "date"

    def folder(
        self,
        spark: SparkSession,
        path: str,
        metadata_ddl: str,
        buckets: BucketLayout | None = None,
    ) -> ParquetDataset:
        """Return the table's Parquet dataset, with the ``metadata_ddl`` columns appended to its schema."""
        return ParquetDataset(
            spark,
            path,
            StructType([*self.schema, *StructType.fromDDL(metadata_ddl)]),
            self.dated_by,
            buckets,
        )

    def buckets(
        self, spark: SparkSession, path: str, initial_count: int
    ) -> BucketLayout | None:
        return (
            BucketLayout(spark, path, self.bucketed_by, initial_count)
            if self.bucketed_by
            else None
        )


@dataclass(frozen=True)
class LoadCounts:
    """Row counts for a load, by outcome."""

    successful: int = 0
    skipped: int = 0
    failed: int = 0

    @property
    def total(self) -> int:
        return self.successful + self.skipped + self.failed


@dataclass(frozen=True)
class InsertOnlyTable:
    """A table of immutable rows with unique keys. Each row is tagged with the ID of the load that wrote it."""

    files: ParquetDataset
    key: list[str]
    index: KeyIndex | None = None

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        path: str,
        spec: TableSpec,
        bucket_count: int = MIN_BUCKETS,
    ) -> InsertOnlyTable:
        dataset = spec.folder(
            spark, path, f"{LOAD_ID} string", spec.buckets(spark, path, bucket_count)
        )
        index = None
        if spec.has_key_index:
            index = KeyIndex(
                dataset,
                (*spec.key, LOAD_ID),
                BucketLayout(spark, f"{path}_index", spec.key[0], bucket_count),
            )
        return cls(dataset, list(spec.key), index)

    def narrowed_to(self, keys: DataFrame) -> InsertOnlyTable:
        """Return a view filtered to the given values of a key column, for batches much smaller than the table."""
        return replace(self, files=replace(self.files, wanted=LookupKeys(keys)))

    def read(self) -> DataFrame:
        return self.files.read().drop(LOAD_ID)

    def on_days(self, days: DayRange) -> DataFrame:
        """Read a date range from a date-partitioned table, pruning the partitions of other months."""
        return replace(self.files, days=days).read().drop(LOAD_ID)

    def keys(self) -> DataFrame:
        """Return the key and load ID of each row, using the index if there is one."""
        return (
            self.index.read(self.files.wanted)
            if self.index
            else self.files.read().select(*self.key, LOAD_ID)
        )

    def written_by(self, load_id: str) -> DataFrame:
        return self.files.read().filter(col(LOAD_ID) == load_id).drop(LOAD_ID)

    def not_written_by(self, load_id: str) -> DataFrame:
        return self.files.read().filter(col(LOAD_ID) != load_id).drop(LOAD_ID)

    def load(
        self,
        df: DataFrame,
        load_id: str,
        stored_elsewhere: DataFrame | None = None,
        skip_stored: bool = True,
    ) -> LoadCounts:
        """Append the rows whose key is in neither the table nor ``stored_elsewhere``.

        Keys in ``df`` must be unique, and rows with a missing key count as failed. Loads are idempotent:
        a retry with the same ``load_id`` writes only the remaining rows and reports the same counts as an
        uninterrupted run. If ``skip_stored`` is false, the table's existing keys are not checked.
        """
        tagged_df = self._marked(df, self._stored_keys(stored_elsewhere, skip_stored))
        return self._append_new(self.files.arranged(tagged_df), load_id)

    def load_missing(
        self,
        candidate_keys: DataFrame,
        build_rows: Callable[[RowSelection], DataFrame],
        load_id: str,
        stored_elsewhere: DataFrame | None = None,
    ) -> LoadCounts:
        """Like ``load``, but build only the rows that are missing from the table.

        ``candidate_keys`` holds unique keys with the ``ROW_ADDRESS_COLUMNS`` of their source rows. ``build_rows``
        returns one row per selected source row. Its output is not shuffled again, so each Spark partition writes
        one file per month it contains.
        """
        existing_load_id = col(LOAD_ID)
        tagged_df = materialize(
            self._marked(
                candidate_keys, self._stored_keys(stored_elsewhere, True)
            ).select(*ROW_ADDRESS_COLUMNS, LOAD_ID)
        )
        resumed, skipped = tagged_df.agg(
            count_if(existing_load_id == load_id), count_if(existing_load_id != load_id)
        ).first()
        new_df = build_rows(
            RowSelection.of(tagged_df.filter(existing_load_id.isNull()))
        )
        counts = self._append_new(self._marked(new_df, None), load_id)
        return LoadCounts(counts.successful + resumed, skipped, counts.failed)

    def _marked(self, df: DataFrame, existing_keys: DataFrame | None) -> DataFrame:
        """Tag each row with the ID of the load that stored its key, or null if the key is new."""
        if existing_keys is None:
            return df.withColumn(LOAD_ID, lit(None).cast("string"))
        return df.join(existing_keys, self.key, "left")

    def _append_new(self, tagged_df: DataFrame, load_id: str) -> LoadCounts:
        has_key = reduce(
            and_, (is_present(col(name).cast("string")) for name in self.key)
        )
        # Collect metrics in the write stage so the counts stay exact when upstream stages are recomputed.
        observation = Observation()
        observed_df = tagged_df.observe(
            observation,
            count("*").alias("total"),
            count_if(has_key & (col(LOAD_ID) != load_id)).alias("skipped"),
            count_if(~has_key).alias("failed"),
        )
        self.files.append(
            observed_df.filter(has_key & isnull(LOAD_ID)).withColumn(
                LOAD_ID, lit(load_id)
            )
        )
        counts = observation.get
        return LoadCounts(
            counts["total"] - counts["skipped"] - counts["failed"],
            counts["skipped"],
            counts["failed"],
        )

    def _stored_keys(
        self, external_keys: DataFrame | None, include_table_keys: bool
    ) -> DataFrame | None:
        """Return the distinct stored keys with their load IDs, using an empty string for unknown loads."""
        key_dfs = [self.keys()] if include_table_keys and self.files.exists() else []
        if external_keys is not None:
            load_id = col(LOAD_ID) if LOAD_ID in external_keys.columns else lit("")
            filtered_keys = (
                self.files.wanted.among(external_keys)
                if self.files.wanted
                else external_keys
            )
            key_dfs.append(filtered_keys.select(*self.key, load_id.alias(LOAD_ID)))
        if not key_dfs:
            return None
        return (
            reduce(DataFrame.union, key_dfs)
            .groupBy(self.key)
            .agg(F.min(LOAD_ID).alias(LOAD_ID))
        )


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table that supports upserts and deletes.

    It consists of a write-once ``base`` and a ``changes`` log with increasing revision numbers. A merge writes
    only the changed rows, and previous versions are retained. ``compact`` merges the changes
    into the base of a new generation, which readers switch to as soon as it is complete.
    """

    spark: SparkSession
    path: str
    spec: TableSpec
    buckets: BucketLayout | None = None

    @property
    def key(self) -> list[str]:
        return list(self.spec.key)

    @property
    def base(self) -> InsertOnlyTable:
        return InsertOnlyTable(self._files("base", f"{LOAD_ID} string"), self.key)

    @property
    def changes(self) -> ParquetDataset:
        return self._files("changes", f"{REVISION} bigint, {REMOVED} boolean")

    @property
    def is_seeded(self) -> bool:
        """Whether the initial load has completed."""
        return self._generations.is_complete(self._generations.in_force())

    def seed(self, df: DataFrame) -> LoadCounts:
        """Load the initial rows, skipping keys that are already in the base."""
        return self.base.load(df, "seed")

    def merge(
        self, df: DataFrame, remove: Column | None = None, revision: int | None = None
    ) -> None:
        """Upsert rows by key, deleting those that match the ``remove`` condition.

        ``revision`` defaults to the next available number. Streaming jobs pass their own, so that a replayed
        batch can ``read`` the table as it was before that batch.
        """
        if revision is None:
            last_revision = self._last_revision()
            revision = 0 if last_revision is None else last_revision + 1
        metadata_cols = {
            REVISION: lit(revision),
            REMOVED: lit(False) if remove is None else remove.eqNullSafe(True),
        }
        change_log = self.changes
        change_log.append(change_log.arranged(df.withColumns(metadata_cols)))

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the current snapshot, or the one ``before`` a revision, optionally filtered to ``matching`` key column values."""
        lookup_keys = None if matching is None else LookupKeys(matching)
        base_df = replace(self.base.files, wanted=lookup_keys).read()
        change_log = replace(self.changes, wanted=lookup_keys)
        if not change_log.exists():
            return base_df.drop(LOAD_ID)
        changes_df = change_log.read()
        return self._in_force(
            base_df,
            changes_df if before is None else changes_df.filter(col(REVISION) < before),
        )

    def on_days(self, days: DayRange) -> DataFrame:
        """Read the current rows in a date range from a date-partitioned table.

        An update may have moved a row out of the range, so the keys and revisions of changes outside it are also read.
        """
        base_df, changes_df = (
            replace(dataset, days=days).read()
            for dataset in (self.base.files, self.changes)
        )
        lookup_keys = LookupKeys(
            base_df.select(self.key[0]).union(changes_df.select(self.key[0]))
        )
        is_out_of_range = ~days.covers(self.spec.dated_by).eqNullSafe(True)
        moved_keys = (
            replace(self.changes, wanted=lookup_keys)
            .read()
            .filter(is_out_of_range)
            .select(*self.key, REVISION)
        )
        tombstones = moved_keys.withColumn(REMOVED, lit(True))
        return self._in_force(
            base_df, changes_df.unionByName(tombstones, allowMissingColumns=True)
        )

    def changed_since(self, revision: int) -> DataFrame:
        """Return the rows upserted or deleted at or after ``revision``."""
        return (
            self.changes.read()
            .filter(col(REVISION) >= revision)
            .drop(REVISION, REMOVED)
        )

    def followed(self) -> DataFrame:
        """Stream the change logs of all generations. Changes carried over by a compaction are emitted twice."""
        reader = self.spark.readStream.schema(self.changes.schema)
        return reader.parquet(f"{self.path}/{{changes,{GENERATION_PREFIX}*/changes}}")

    def _in_force(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        upserts_df = (
            last_per_key(changes_df, self.key, [REVISION])
            .filter(~col(REMOVED))
            .drop(REVISION, REMOVED)
        )
        return upserts_df.unionByName(
            base_df.drop(LOAD_ID).join(
                changes_df.select(self.key), self.key, "left_anti"
            )
        )

    def compact(self, before: int | None = None) -> None:
        """Compact revisions earlier than ``before`` into the base of a new generation.

        ``before`` is the earliest revision that a stream may still replay. The latest revision always stays in the
        change log so that numbering continues. Earlier generations are left untouched and can be archived.
        A bucketed table's bucket count is increased if a new table would get more buckets.
        """
        if (last_revision := self._last_revision()) is None:
            return
        before = last_revision if before is None else min(before, last_revision)
        path = self._generations.unused()
        buckets = (
            self.buckets.succeeding(self.changes.buckets, path)
            if self.buckets
            else None
        )
        new_table = replace(self, path=path, buckets=buckets)
        new_table.changes.append(
            new_table.changes.arranged(
                self.changes.read().filter(col(REVISION) >= before)
            )
        )
        new_table.seed(self.read(before))

    def _last_revision(self) -> int | None:
        change_log = self.changes
        return (
            change_log.read().agg(F.max(REVISION)).first()[0]
            if change_log.exists()
            else None
        )

    @property
    def _generations(self) -> TableGenerations:
        return TableGenerations(self.spark, self.path, "base")

    def _files(self, name: str, metadata_ddl: str) -> ParquetDataset:
        generation_path = self._generations.in_force()
        buckets = self.buckets.of_generation(generation_path) if self.buckets else None
        return self.spec.folder(
            self.spark, f"{generation_path}/{name}", metadata_ddl, buckets
        )


@dataclass(frozen=True)
class Journal:
    """An audit log with one row per job event. Reads return the latest entry for each key."""

    files: ParquetDataset
    key: list[str]

    @classmethod
    def at(cls, spark: SparkSession, path: str, spec: TableSpec) -> Journal:
        return cls(spec.folder(spark, path, "recorded_at timestamp"), list(spec.key))

    def record(self, **values: object) -> None:
        entry = {
            name: lit(value)
            for name, value in {**values, "recorded_at": datetime.now(UTC)}.items()
        }
        self.files.append(self.files.spark.range(1, numPartitions=1).withColumns(entry))

    def read(self) -> DataFrame:
        return last_per_key(self.files.read(), self.key, ["recorded_at"])

    def has(self, **values: object) -> bool:
        """Return whether an entry with these values was ever recorded."""
        conditions = (col(name) == value for name, value in values.items())
        return (
            self.files.exists()
            and not self.files.read().filter(reduce(and_, conditions)).isEmpty()
        )
