"""State store lookups for a micro-batch's keys, which avoid scanning an ever-growing table.

A stream reads its own output table as a second source, so each stored row enters the state once: in the micro-batch
after the one that wrote it, or in the first one if another job wrote it. A micro-batch's own keys enter the same
aggregation with a null value, so the result for those keys is what the table held before that micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, isnull, lit, max_by, stack, struct
from pyspark.sql.streaming import StreamingQuery

from tillbook.session import defaults_set, materialize
from tillbook.sinks.tables import REVISION
from tillbook.streaming.job import StreamJob

STORED_STATE = "recalled"

# Keep state on executor disks rather than on the heap, and upload only the changelog on each commit.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress metrics costs a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)


class StatefulStreamJob(StreamJob):
    """A job that looks up existing rows in the state store, so batch cost does not grow with table size.

    Writes reach the state store in the next micro-batch. When the state may be stale, the job reads the tables instead,
    with the same result: after the first batch of a backlog, and in the two micro-batches following a crash.
    """

    # The current micro-batch with its state lookup results, set only while these are in sync with the tables.
    memory: DataFrame | None = None
    _repeated: int | None = None
    # Each micro-batch is already materialized, so caching would store it twice.
    caches_batches = False

    def start(
        self, every: str | None = None, alongside: Callable[[int], None] | None = None
    ) -> StreamingQuery:
        """Start the job. Without ``every``, block until the input is processed, then return a query that syncs the state."""
        self._repeated = self.unfinished_micro_batch()
        with defaults_set(self.run.spark, STATE_SETTINGS):
            if every is None:
                super().start(None, alongside).awaitTermination()
            return super().start(every, alongside)

    def work_off(self, df: DataFrame, micro_batch_id: int) -> None:
        df = materialize(df)
        is_recovering = self._repeated in (micro_batch_id, micro_batch_id - 1)
        self.memory = None if is_recovering else df
        records = df.filter(isnull(STORED_STATE)).drop(STORED_STATE)
        if not records.isEmpty():
            super().work_off(records, micro_batch_id)


def with_stored_state(
    df: DataFrame,
    lookups: DataFrame,
    stored: DataFrame,
    state_values: Mapping[str, Column],
) -> DataFrame:
    """Union the stream ``df`` with a row holding only ``STORED_STATE`` for each key of ``lookups`` found in ``stored``.

    ``state_values`` maps each key column, present in both streams, to the numeric expression whose minimum is kept.
    The query must run in update mode.
    """

    def to_state_entries(stream: DataFrame, values: Mapping[str, Column]) -> DataFrame:
        triples = (
            (lit(name), col(name).cast("string"), value.cast("bigint"))
            for name, value in values.items()
        )
        stacked = stack(
            lit(len(values)), *(column for triple in triples for column in triple)
        )
        return stream.select(stacked.alias("subject", "key", "value")).filter(
            "key IS NOT NULL"
        )

    lookup_entries = to_state_entries(lookups, dict.fromkeys(state_values, lit(None)))
    return _union_state_lookups(
        df, to_state_entries(stored, state_values).union(lookup_entries), F.min("value")
    )


def recalled(micro_batch: DataFrame, key_name: str) -> DataFrame:
    """Return the state entries for one key column: the key as a string column named ``key_name``, and its ``value``."""
    entries = micro_batch.select(f"{STORED_STATE}.*").filter(col("subject") == key_name)
    return entries.select(col("key").alias(key_name), "value")


def with_latest_changes(
    df: DataFrame, lookups: DataFrame, changes: Mapping[tuple[str, ...], DataFrame]
) -> DataFrame:
    """Like ``with_stored_state``, but for upserted tables: the state keeps the row with the highest revision per key.

    ``changes`` maps a table's lookup key columns, which must be numbers or dates, to its change stream.
    """

    def to_state_entries(key_columns: tuple[str, ...]) -> DataFrame:
        state_key = {
            "subject": lit(",".join(key_columns)),
            "key": concat_ws(",", *key_columns),
        }
        return _union_by_name(
            changes[key_columns], lookups.select(*key_columns).dropna()
        ).withColumns(state_key)

    entries = reduce(_union_by_name, map(to_state_entries, changes))
    return _union_state_lookups(
        df,
        entries,
        max_by(struct(*entries.drop("subject", "key", REVISION).columns), REVISION),
    )


def get_latest_changes(
    micro_batch: DataFrame, key_columns: tuple[str, ...]
) -> DataFrame:
    """Return the state rows keyed by ``key_columns``, including deleted rows. Other tables' columns are null."""
    return recalled(micro_batch, ",".join(key_columns)).select("value.*")


def _union_state_lookups(
    df: DataFrame, entries: DataFrame, aggregate: Column
) -> DataFrame:
    lookup_results = entries.groupBy("subject", "key").agg(aggregate.alias("value"))
    return _union_by_name(
        df, lookup_results.dropna().select(struct("*").alias(STORED_STATE))
    )
