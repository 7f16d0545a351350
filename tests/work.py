"""Measure Spark input and shuffle volume using task metrics."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass
class WorkMetrics:
    rows_read: int = 0
    bytes_read: int = 0
    rows_shuffled: int = 0
    bytes_shuffled: int = 0


@contextmanager
def measured(spark: SparkSession) -> Iterator[WorkMetrics]:
    """Collect metrics for all jobs started in the block. The totals are populated on exit."""
    metrics = WorkMetrics()
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    # In a long-running session, Spark evicts skipped stages from the status store.
    stage_ids = filter(
        sc.statusTracker().getStageInfo,
        {stage_id for job in jobs for stage_id in job.stageIds},
    )
    for stage in map(jvm_sc.statusStore().lastStageAttempt, stage_ids):
        metrics.rows_read += stage.inputRecords()
        metrics.bytes_read += stage.inputBytes()
        metrics.rows_shuffled += stage.shuffleWriteRecords()
        metrics.bytes_shuffled += stage.shuffleWriteBytes()


def corrupt_files(directory: str, pattern: str) -> int:
    """Corrupt matching files, preserving their size and timestamps, and return the file count."""
    paths = list(Path(directory).glob(pattern))
    for path in paths:
        file_stat = path.stat()
        path.write_bytes(b"\xff" * file_stat.st_size)
        os.utime(path, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))
    return len(paths)
