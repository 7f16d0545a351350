"""Spark session setup and the shared checkpoint directory, where intermediate results survive executor loss."""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A nightly run has more distinct stages than the default 100 cache entries, causing repeated recompilation.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every Column makes building a plan four times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_INPUT_BYTES_PER_PARTITION = 64 * 2**20
_MAX_SHUFFLE_PARTITIONS = 200_000

_checkpoint_dir_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's default config. Results do not depend on these defaults."""
    builder = SparkSession.builder.appName("tillbook").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def defaults_set(spark: SparkSession, defaults: Mapping[str, object]) -> Iterator[None]:
    """Temporarily apply ``defaults`` to the config keys that are not already set."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def scale_shuffle_partitions(
    spark: SparkSession, input_bytes: int
) -> AbstractContextManager[None]:
    """Temporarily scale the shuffle partition count to the input size, unless it is set explicitly.

    Spark's default of 200 is far too few for a large store, and far too many for a small stream's state.
    """
    partitions = min(input_bytes // _INPUT_BYTES_PER_PARTITION, _MAX_SHUFFLE_PARTITIONS)
    return defaults_set(
        spark,
        {
            _SHUFFLE_PARTITIONS_SETTING: max(
                partitions, spark.sparkContext.defaultParallelism
            )
        },
    )


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder, which is removed when
    the process ends.
    """
    sc = spark.sparkContext
    with _checkpoint_dir_lock:
        checkpoint_dir = (
            spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
        )
        if not checkpoint_dir:
            if not re.fullmatch(r"local(\[.*\])?", sc.master):
                raise RuntimeError(
                    f"Set {CHECKPOINT_DIR_SETTING} to a folder that every executor can reach."
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="tillbook-")
            atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory. Use this for results that are read repeatedly."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    Waits for all actions before raising the first failure, so no write is left in progress.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
