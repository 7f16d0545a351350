"""Store token ids as length-delimited binary records, with an offset index for random access.

Directory layout:

- ``records/``: shard files. A record is the payload's length (8 bytes), the masked CRC-32C of that length
  (4 bytes), the payload, and the masked CRC-32C of the payload (4 bytes), all little-endian, as in TFRecord files.
  The payload is a document's token ids, 2 bytes each if the vocabulary fits and 4 bytes otherwise.
- ``index/``: Parquet, one row per record, with its shard, byte offset and token count.
- ``shards/``: Parquet, one row per shard, with its file name and global token offset. It is written last.

Each task attempt writes its own file, and only attempts that Spark commits are indexed. A lost executor can
therefore leave an orphaned file, but readers never see it.
"""

from __future__ import annotations

import re
import struct
import uuid
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id, xxhash64

from tillbook import files
from tillbook.llm.bpe import Encoder, broadcast_encoder
from tillbook.llm.checksums import crc32c
from tillbook.llm.ragged import binary_array, list_array, lengths_to_offsets
from tillbook.llm.tasks import ship_package, slices_by_size, text_slices

_LENGTH = struct.Struct("<Q")
_CHECKSUM = struct.Struct("<I")
_HEADER_BYTES = _LENGTH.size + _CHECKSUM.size
_FRAME_BYTES = _HEADER_BYTES + _CHECKSUM.size
# The standard TFRecord constant for masking a checksum that is stored alongside its data.
_MASK_DELTA = 0xA282EAD8

_TEXT_BYTES_PER_BATCH = 4 * 2**20
_IDS_PER_BATCH = 2**21
_INDEX_SCHEMA = "doc_id bigint, shard int, file string, id_bytes int, offset bigint, start_in_shard bigint, n_tokens bigint"


class CorruptRecordError(ValueError):
    """Raised when a record's length or checksums do not match its content."""


def masked_checksums(messages: Sequence[bytes]) -> list[bytes]:
    """Return each message's CRC-32C, masked (rotated and offset) to stay reliable on data with embedded checksums."""
    checksums = crc32c(messages)
    return list(
        map(
            _CHECKSUM.pack, ((checksums >> 15 | checksums << 17) + _MASK_DELTA).tolist()
        )
    )


def frame_records(payloads: Sequence[bytes]) -> list[bytes]:
    lengths = [_LENGTH.pack(len(payload)) for payload in payloads]
    parts = zip(
        lengths,
        masked_checksums(lengths),
        payloads,
        masked_checksums(payloads),
        strict=True,
    )
    return list(map(b"".join, parts))


def resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark URI to an Arrow file system and path, rewriting Hadoop S3 schemes that Arrow does not support."""
    return FileSystem.from_uri(re.sub("^s3[an]://", "s3://", uri))


def write_token_records(
    docs: DataFrame,
    output_dir: str,
    tokenizer_file: str,
    end_id: int,
    special_as_text: bool = False,
) -> None:
    """Tokenize each ``text``, append ``end_id``, and write the records to a new directory, sorted by ``doc_id``.

    A null or empty text produces a record containing only ``end_id``. Null document ids sort first; rows with
    duplicate ids each get a record, ordered by text hash. Empty input produces a directory with no records. Other
    columns are ignored. There is one shard per shuffle partition, and even identical rows are spread across shards.
    """
    spark = docs.sparkSession
    ship_package(spark)
    get_encoder = broadcast_encoder(spark, tokenizer_file, special_as_text)
    write_partition = partial(
        _write_shard,
        files.to_qualified_uri(spark, f"{output_dir}/records"),
        get_encoder,
        end_id,
    )
    (
        docs.select(col("doc_id").cast("bigint"), "text")
        .withColumns({"text_hash": xxhash64("text"), "origin": spark_partition_id()})
        .repartitionByRange("doc_id", "text_hash", "origin")
        .sortWithinPartitions("doc_id", "text_hash")
        .mapInArrow(write_partition, _INDEX_SCHEMA)
        .write.parquet(f"{output_dir}/index")
    )
    (
        spark.read.schema(_INDEX_SCHEMA)
        .parquet(f"{output_dir}/index")
        .groupBy("shard", "file")
        .agg(count("*").alias("n_records"), F.sum("n_tokens").alias("n_tokens"))
        .withColumn(
            "start", F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
        )
        .write.parquet(f"{output_dir}/shards")
    )


def read_token_records(
    spark: SparkSession,
    input_dir: str,
    shuffle_seed: int | None = None,
    packed: bool = False,
) -> DataFrame:
    """Read the records as ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``token_ids``.

    Rows are returned in write order, or in a random order seeded by ``shuffle_seed``; either way only the index
    is shuffled. ``token_ids`` is an array, or little-endian 32-bit integers in a binary column if ``packed``.
    A corrupt record raises ``CorruptRecordError``.
    """
    ship_package(spark)
    shards = spark.read.parquet(f"{input_dir}/shards").select("shard", "start")
    write_order = [col("shard"), col("offset")]
    sort_keys = (
        write_order
        if shuffle_seed is None
        else [xxhash64("start", lit(shuffle_seed)), *write_order]
    )
    read_partition = partial(
        _read_records, files.to_qualified_uri(spark, f"{input_dir}/records"), packed
    )
    ids_type = "binary" if packed else "array<int>"
    return (
        spark.read.schema(_INDEX_SCHEMA)
        .parquet(f"{input_dir}/index")
        .join(shards, "shard")
        .withColumn("start", col("start") + col("start_in_shard"))
        .repartitionByRange(max(shards.count(), 1), *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            read_partition,
            f"doc_id bigint, start bigint, n_tokens bigint, token_ids {ids_type}",
        )
    )


def _write_shard(
    records_uri: str,
    get_encoder: Callable[[], Encoder],
    end_id: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    slices = (
        batch[rows]
        for batch in batches
        for rows in text_slices(batch["text"], _TEXT_BYTES_PER_BATCH)
    )
    if (first_slice := next(slices, None)) is None:
        return
    id_bytes = 2 if max(len(get_encoder().token_bytes) - 1, end_id) < 2**16 else 4
    shard_id = TaskContext.get().partitionId()
    file_name = f"{shard_id:06}-{uuid.uuid4().hex}.records"
    file_system, path = resolve_file_system(records_uri)
    file_system.create_dir(path)
    tokens_written = 0
    with file_system.open_output_stream(f"{path}/{file_name}") as file:
        for docs in chain([first_slice], slices):
            offsets, ids = get_encoder().encode(docs["text"])
            ids, end_bytes = ids.astype(f"<u{id_bytes}"), end_id.to_bytes(
                id_bytes, "little"
            )
            records = frame_records(
                [
                    ids[start:stop].tobytes() + end_bytes
                    for start, stop in pairwise(offsets)
                ]
            )
            n_tokens = np.diff(offsets) + 1
            index = {
                "doc_id": docs["doc_id"],
                "shard": np.full(len(docs), shard_id, np.int32),
                "file": pa.repeat(file_name, len(docs)),
                "id_bytes": np.full(len(docs), id_bytes, np.int32),
                "offset": file.tell()
                + lengths_to_offsets(list(map(len, records)))[:-1],
                "start_in_shard": tokens_written + lengths_to_offsets(n_tokens)[:-1],
                "n_tokens": n_tokens,
            }
            file.write(b"".join(records))
            tokens_written += n_tokens.sum()
            yield pa.record_batch(index)


def _read_records(
    records_uri: str, packed: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slices_by_size(batch["n_tokens"].to_numpy(), _IDS_PER_BATCH):
            index = batch[rows]
            records = _fetch_records(records_uri, index)
            offsets = lengths_to_offsets(list(map(len, records)))
            ids = np.concatenate(records).astype("<i4")
            token_ids = (
                binary_array(offsets * 4, ids).cast(pa.binary())
                if packed
                else list_array(offsets, ids)
            )
            columns = {
                "doc_id": index["doc_id"],
                "start": index["start"],
                "n_tokens": np.diff(offsets),
            }
            yield pa.record_batch({**columns, "token_ids": token_ids})


def _fetch_records(records_uri: str, index: pa.RecordBatch) -> list[np.ndarray]:
    """Read and validate the indexed records and return their token ids, opening each shard file only once."""
    file_system, path = resolve_file_system(records_uri)
    entries = index.select(["file", "offset", "id_bytes", "n_tokens"]).to_pylist()
    entries_by_file: dict[str, list[dict]] = {}
    for entry in entries:
        entries_by_file.setdefault(entry["file"], []).append(entry)
    for file_name, file_entries in entries_by_file.items():
        with file_system.open_input_file(f"{path}/{file_name}") as file:
            for entry in file_entries:
                entry["record"] = file.read_at(
                    _FRAME_BYTES + entry["n_tokens"] * entry["id_bytes"],
                    entry["offset"],
                )
    payloads = [entry["record"][_HEADER_BYTES : -_CHECKSUM.size] for entry in entries]
    for entry, expected_record in zip(entries, frame_records(payloads), strict=True):
        if entry["record"] != expected_record:
            raise CorruptRecordError(
                f"The record at byte {entry['offset']} of {entry['file']} is damaged."
            )
    return [
        np.frombuffer(payload, f"<u{entry['id_bytes']}")
        for entry, payload in zip(entries, payloads, strict=True)
    ]
