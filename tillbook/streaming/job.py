"""Base class for streaming jobs, providing a file source, checkpointing and a persisted logical clock."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, count, lit, unix_micros
from pyspark.sql.streaming import StreamingQuery

from tillbook.files import list_dir, size_in_bytes
from tillbook.jobs.run import Run
from tillbook.session import (
    run_concurrently,
    materialize,
    new_work_dir,
    scale_shuffle_partitions,
)
from tillbook.sinks.tables import LoadCounts, TableSpec
from tillbook.sources.schemas import RAW_TABLES

_CLOCK = TableSpec(
    "stream_clock", "batch_id bigint, clock timestamp", key=("batch_id",)
)

# Micro-batch n is split into batches whose ids start at n * _IDS_PER_MICRO_BATCH.
_IDS_PER_MICRO_BATCH = 1_000_000


def collect_utc_timestamp(df: DataFrame, aggregate: Column) -> datetime | None:
    """Collect a timestamp aggregate as a UTC datetime, regardless of the driver's time zone."""
    micros = df.agg(unix_micros(aggregate)).first()[0]
    return (
        None
        if micros is None
        else datetime.fromtimestamp(0, UTC) + timedelta(microseconds=micros)
    )


class StreamJob(ABC):
    """A job that streams raw tables from Parquet files landing in ``<inbox>/<table>``, in arrival order.

    A new version of a record can arrive at any time, so no watermark could safely evict per-record state.
    Jobs keep that state in warehouse tables, tagged with the batch that wrote it; the state store at
    most mirrors them. A batch replayed after a crash sees the same data as its first attempt.

    A backlog is processed in batches of at most ``max_batch_rows`` rows, in arrival order. Spark's own
    rate limits split by file, which would reorder the rows of a multi-file delivery. Every ``compact_every``
    micro-batches, the job compacts its ``revised_tables``.
    """

    name: str
    tables: tuple[str, ...]
    revised_tables: tuple[TableSpec, ...] = ()
    compact_every = 100
    caches_batches = True

    def __init__(self, run: Run, inbox: str | None = None) -> None:
        self.run = run
        self.warehouse = run.warehouse
        self.inbox = inbox or run.warehouse.path("streams", self.name, "inbox")
        self.progress = run.warehouse.path("streams", self.name, "progress")
        # A saved response holds up to a few hundred records. Don't change the limit while a micro-batch is uncommitted.
        self.max_batch_rows = (
            500_000 if "saved_responses" in self.tables else 50_000_000
        )

    def read(self, table: str) -> DataFrame:
        return self.run.spark.readStream.schema(RAW_TABLES[table]).parquet(
            f"{self.inbox}/{table}"
        )

    def arrivals(self) -> DataFrame:
        """Return the input stream whose batches are passed to ``process``."""
        return self.read(self.tables[0])

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Process one batch. Implementations must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's output table."""

    def start(
        self, every: str | None = None, alongside: Callable[[int], None] | None = None
    ) -> StreamingQuery:
        """Resume from the checkpoint, running at an interval such as ``"1 minute"`` or until all input is processed.

        ``alongside`` is called with each micro-batch's id and runs concurrently with that micro-batch. The job
        does not poll for new files until the callback returns.
        """

        def on_batch(df: DataFrame, micro_batch_id: int) -> None:
            self._compact_if_due(micro_batch_id)
            callbacks = [partial(alongside, micro_batch_id)] if alongside else []
            run_concurrently(
                self.run.spark, partial(self.work_off, df, micro_batch_id), *callbacks
            )

        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self.arrivals().writeStream.outputMode("update").foreachBatch(on_batch)
        with scale_shuffle_partitions(
            self.run.spark, size_in_bytes(self.run.spark, self.inbox)
        ):
            return writer.trigger(**trigger).start(checkpointLocation=self.progress)

    def unfinished_micro_batch(self) -> int | None:
        """Return the id of the planned but uncommitted micro-batch that the next start will replay, if any."""
        planned, committed = (
            max(
                map(
                    int,
                    filter(
                        str.isdigit, list_dir(self.run.spark, f"{self.progress}/{log}")
                    ),
                ),
                default=-1,
            )
            for log in ("offsets", "commits")
        )
        return planned if planned > committed else None

    def _compact_if_due(self, micro_batch_id: int) -> None:
        if micro_batch_id and micro_batch_id % self.compact_every == 0:
            for spec in self.revised_tables:
                self.warehouse.revised(spec).compact(
                    before=micro_batch_id * _IDS_PER_MICRO_BATCH
                )

    def work_off(self, df: DataFrame, micro_batch_id: int) -> None:
        """Process one micro-batch."""
        for batch_id, batch in enumerate(
            self._in_batches(df), micro_batch_id * _IDS_PER_MICRO_BATCH
        ):
            try:
                self.process(
                    batch.persist() if self.caches_batches else batch, batch_id
                )
            finally:
                batch.unpersist()

    def _in_batches(self, df: DataFrame) -> Iterator[DataFrame]:
        """Split into consecutive ``fetch_seq`` ranges. They depend only on the data, so replays are deterministic."""
        row_count, min_seq, max_seq = df.agg(
            count("*"), F.min("fetch_seq"), F.max("fetch_seq")
        ).first()
        if row_count <= self.max_batch_rows or min_seq == max_seq:
            yield df
            return
        range_width = (max_seq - min_seq) // (2 * row_count // self.max_batch_rows) + 1
        staging_dir = new_work_dir(self.run.spark, "backlog")
        binned = df.withColumn(
            "piece", call_function("div", col("fetch_seq") - min_seq, lit(range_width))
        )
        binned.hint("rebalance", "piece").write.parquet(
            staging_dir, partitionBy="piece"
        )
        partitions = [
            name
            for name in list_dir(self.run.spark, staging_dir)
            if name.startswith("piece=")
        ]
        for partition in sorted(
            partitions, key=lambda name: int(name.removeprefix("piece="))
        ):
            yield from self._in_batches(
                self.run.spark.read.schema(df.schema).parquet(
                    f"{staging_dir}/{partition}"
                )
            )

    def load_id(self, batch_id: int) -> str:
        return f"{self.name}-{batch_id}"

    def quarantine(self, rejects: DataFrame, batch_id: int) -> LoadCounts:
        """Quarantine a batch's rejects. Earlier batches have lower ``fetch_seq``, so the scan skips their rows."""
        table = self.warehouse.quarantine(self.name)
        if table.files.exists():
            # Materialize the rejects, or the lookup would validate the whole batch two more times.
            rejects = materialize(rejects)
        return table.narrowed_to(rejects.select("fetch_seq")).load(
            rejects, self.load_id(batch_id)
        )

    def clock_before(self, batch_id: int) -> datetime | None:
        """Return the job's clock value before the given batch, or None if it had not been set."""
        if batch_id == 0:
            return None
        clock_history = self.warehouse.journal(_CLOCK, self.name).files.read()
        return collect_utc_timestamp(
            clock_history.filter(col("batch_id") < batch_id), F.max("clock")
        )

    def advance_clock(
        self, batch_id: int, previous: datetime | None, observed: datetime | None
    ) -> datetime | None:
        """Advance the job's clock to ``observed`` and return the new value. The clock never moves backwards."""
        updated = max(
            (timestamp for timestamp in (previous, observed) if timestamp), default=None
        )
        self.warehouse.journal(_CLOCK, self.name).record(
            batch_id=batch_id, clock=updated
        )
        return updated
