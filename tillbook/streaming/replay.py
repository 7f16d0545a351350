"""Replay of historical data through a streaming job, to backfill its tables before it goes live."""

from __future__ import annotations

from tillbook.operators.copies import split_by_fetch_seq
from tillbook.session import defaults_set
from tillbook.streaming.job import StreamJob

# A row group is read by a single task. Small row groups let all cores read a batch, however few tasks wrote it.
_SMALL_ROW_GROUP_OPTIONS = {"parquet.block.size": 4 * 2**20}


def replay(job: StreamJob, batch_count: int = 3) -> None:
    """Replay the run's raw tables through an unused inbox in arrival order, one micro-batch at a time.

    Each batch is written while the job processes the previous one, so the job never reads a partially written
    batch. The job is restarted after the first batch to verify that it resumes from its checkpoint.
    """
    batches_by_table = {
        name: split_by_fetch_seq(job.run.raw.table(name), batch_count)
        for name in job.tables
    }

    def write_batch(batch_index: int) -> None:
        if batch_index < batch_count:
            for name, batches in batches_by_table.items():
                writer = batches[batch_index].write.options(**_SMALL_ROW_GROUP_OPTIONS)
                writer.parquet(
                    f"{job.inbox}/{name}", "append" if batch_index else "errorifexists"
                )

    # A batch may span only a fraction of a table's input partitions, and that fraction must still use all cores.
    scan_settings = {
        "spark.sql.files.minPartitionNum": batch_count
        * job.run.spark.sparkContext.defaultParallelism
    }
    with defaults_set(job.run.spark, scan_settings):
        write_batch(0)
        job.start(
            alongside=lambda batch_id: write_batch(batch_id + 1)
        ).awaitTermination()
        query = job.start(
            every="0 seconds", alongside=lambda batch_id: write_batch(batch_id + 1)
        )
        try:
            query.processAllAvailable()
        finally:
            query.stop()
