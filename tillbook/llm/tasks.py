"""Helpers for running NumPy code inside Spark tasks on slices of bounded size."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from tillbook import files
from tillbook.llm.ragged import lengths_to_offsets
from tillbook.session import new_work_dir

SLICE_BYTES = 2 * 2**20

_BLOCK_LENGTH = 4096
_BLOCK_SCHEMA = "block bigint, weight bigint, numbers binary"

_PartitionAggregator = Callable[[Iterator[pa.Array]], tuple[int, np.ndarray]]

_shipping_lock = threading.Lock()
_shipped_contexts: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors without installing it there."""
    package_dir = Path(__file__).parents[1]
    sc = spark.sparkContext
    with _shipping_lock:
        if sc.applicationId in _shipped_contexts or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
            for module in package_dir.rglob("*.py"):
                archive.write(module, module.relative_to(package_dir.parent))
        path = f"{new_work_dir(spark, package_dir.name)}.zip"
        files.write_new_file(spark, path, zip_buffer.getvalue())
        sc.addPyFile(files.to_qualified_uri(spark, path))
        _shipped_contexts.add(sc.applicationId)


def slices_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split rows into contiguous slices whose total size, excluding the last row of each, is less than ``limit``."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // limit, prepend=-1)
    )
    return [
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    ]


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> list[slice]:
    """Split ``texts`` at row boundaries into slices of about ``limit`` bytes. Spark's own batches can be far larger."""
    return slices_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), limit)


def make_text_udf(
    spark: SparkSession,
    func: Callable[..., pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to slices of its input columns. The first column must be text."""
    ship_package(spark)

    def apply(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in text_slices(columns[0], slice_bytes):
                yield func(*(column[row_slice] for column in columns))

    return arrow_udf(apply, return_type)


def sum_over_partitions(
    docs: DataFrame, aggregator: _PartitionAggregator, shape: tuple[int, ...]
) -> tuple[int, np.ndarray]:
    """Aggregate each partition's text slices into a weight and an integer array, then sum across partitions.

    Returns the total weight and the weighted sum of the arrays. Arrays are shuffled and summed in blocks, so only the
    final sum is collected to the driver. Integer arithmetic makes the result independent of merge order.
    """
    size = int(np.prod(shape))
    total_weight = 0
    total = np.zeros((-(-size // _BLOCK_LENGTH), _BLOCK_LENGTH), np.int64)
    for row in _merge_blocks(
        docs, aggregator, size, _pack_block, _unpack_block, lambda _, values: values
    ).collect():
        total_weight, total[row.block] = row.weight, _unpack_block(row.numbers)
    return total_weight, total.ravel()[:size].reshape(shape)


def average_over_partitions(
    docs: DataFrame, aggregator: _PartitionAggregator, size: int
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield the rounded weighted mean of the per-partition arrays as (slice, values) blocks.

    Like ``sum_over_partitions``, but for large arrays. Blocks are compressed for transfer, so zero entries cost almost
    nothing. Division runs on the executors, and the driver decompresses one block at a time.
    """

    def compute_mean(weight: int, weighted_sum: np.ndarray) -> np.ndarray:
        return (2 * weighted_sum + weight) // (2 * weight)

    means = _merge_blocks(
        docs, aggregator, size, _compress_block, _decompress_block, compute_mean
    ).toArrow()
    for block_id, compressed in zip(
        means["block"].to_pylist(), means["numbers"], strict=True
    ):
        start = block_id * _BLOCK_LENGTH
        yield slice(start, start + _BLOCK_LENGTH), _decompress_block(
            compressed.as_py()
        )[: size - start]


def _merge_blocks(
    docs: DataFrame,
    aggregator: _PartitionAggregator,
    size: int,
    serialize: Callable[[np.ndarray], bytes],
    deserialize: Callable[[bytes], np.ndarray],
    finalize: Callable[[int, np.ndarray], np.ndarray],
) -> DataFrame:
    ship_package(docs.sparkSession)

    def to_record_batch(blocks: dict[int, tuple[int, np.ndarray]]) -> pa.RecordBatch:
        weights, values = zip(*blocks.values(), strict=True)
        return pa.record_batch(
            {
                "block": list(blocks),
                "weight": weights,
                "numbers": list(map(serialize, values)),
            }
        )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        weight, values = aggregator(
            batch["text"][row_slice]
            for batch in batches
            for row_slice in text_slices(batch["text"])
        )
        blocks = np.pad(values.ravel(), (0, -size % _BLOCK_LENGTH)).reshape(
            -1, _BLOCK_LENGTH
        )
        if weight:
            yield to_record_batch(
                {block_id: (weight, block) for block_id, block in enumerate(blocks)}
            )

    def reduce_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, tuple[int, np.ndarray]] = {}
        for row in (row for batch in batches for row in batch.to_pylist()):
            weight, block = totals.get(row["block"], (0, 0))
            totals[row["block"]] = weight + row["weight"], block + row[
                "weight"
            ] * deserialize(row["numbers"])
        for block_id, (weight, block) in totals.items():
            totals[block_id] = weight, finalize(weight, block)
        if totals:
            yield to_record_batch(totals)

    return (
        docs.select("text")
        .mapInArrow(aggregate_partition, _BLOCK_SCHEMA)
        .repartition("block")
        .mapInArrow(reduce_blocks, _BLOCK_SCHEMA)
    )


def _pack_block(block: np.ndarray) -> bytes:
    """Serialize the block using the narrowest signed integer type that fits its values."""
    return block.astype(np.min_scalar_type(-int(np.abs(block).max()) - 1)).tobytes()


def _unpack_block(block: bytes) -> np.ndarray:
    return np.frombuffer(block, f"i{len(block) // _BLOCK_LENGTH}").astype(np.int64)


def _compress_block(block: np.ndarray) -> bytes:
    """Compress the block and prefix it with its integer width. Splitting into byte planes improves compression."""
    byte_planes = (
        np.frombuffer(_pack_block(block), np.uint8).reshape(_BLOCK_LENGTH, -1).T
    )
    return bytes([len(byte_planes)]) + pa.compress(
        byte_planes.copy(), "zstd", asbytes=True
    )


def _decompress_block(block: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(
        pa.decompress(block[1:], block[0] * _BLOCK_LENGTH, "zstd"), np.uint8
    )
    return _unpack_block(
        np.stack(byte_planes.reshape(-1, _BLOCK_LENGTH), axis=1).tobytes()
    )
