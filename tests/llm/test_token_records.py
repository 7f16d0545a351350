"""Tests for the binary format, index and write/read round trip of token records."""

from __future__ import annotations

import shutil
import struct
from itertools import accumulate
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.texts import (
    bitwise_crc32c,
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tillbook.llm.token_records import (
    resolve_file_system,
    read_token_records,
    write_token_records,
)

pytestmark = pytest.mark.usefixtures("many_tasks")


@pytest.fixture
def folder(spark, tokenizer_file, tmp_path):
    path = str(tmp_path / "token records")
    docs_df = with_conflicting_columns(
        documents(spark, make_edge_case_rows()), "start", "shard", "origin"
    )
    write_token_records(docs_df, path, tokenizer_file, end_id=2)
    return path


def read_shard_payloads(path: Path) -> list[bytes]:
    """Read all payloads in a shard sequentially, without using the index."""

    def compute_masked_crc(data: bytes) -> int:
        checksum = bitwise_crc32c(data)
        return (checksum // 2**15 + checksum % 2**15 * 2**17 + 0xA282EAD8) % 2**32

    content, payloads = path.read_bytes(), []
    while content:
        length, length_checksum = struct.unpack_from("<QI", content)
        payloads.append(content[12 : 12 + length])
        assert length_checksum == compute_masked_crc(content[:8])
        assert struct.unpack_from("<I", content, 12 + length) == (
            compute_masked_crc(payloads[-1]),
        )
        content = content[16 + length :]
    return payloads


def test_records_round_trip_in_order_and_shards_are_readable_without_index(
    spark, folder, tokenizer
):
    records = read_token_records(spark, folder).collect()
    expected = [
        (doc_id, [*tokenizer.encode(text or "").ids, 2])
        for doc_id, text in make_edge_case_rows()
    ]
    assert sorted(((row.doc_id, row.token_ids) for row in records), key=repr) == sorted(
        expected, key=repr
    )
    doc_ids = [row.doc_id for row in records]
    assert doc_ids == [None, None, *sorted(doc_ids[2:])]
    assert [row.start for row in records] == [
        0,
        *accumulate(len(row.token_ids) for row in records[:-1]),
    ]

    shards = sorted(Path(folder, "records").iterdir())
    assert len(shards) > 1
    assert [payload for shard in shards for payload in read_shard_payloads(shard)] == [
        struct.pack(f"<{row.n_tokens}H", *row.token_ids) for row in records
    ]


def test_seeded_shuffle_is_deterministic_and_preserves_records(spark, folder):
    unshuffled, shuffled, same_seed, other_seed = (
        read_token_records(spark, folder, seed).collect() for seed in (None, 1, 1, 2)
    )
    assert shuffled == same_seed
    assert unshuffled != shuffled != other_seed
    assert sorted(shuffled, key=lambda row: row.start) == unshuffled


def test_ignores_orphaned_shard_and_detects_corruption(spark, folder):
    expected = read_token_records(spark, folder).toArrow()
    shard = min(Path(folder, "records").iterdir())
    shutil.copy(shard, shard.with_name("000000-lost-attempt.records"))
    assert_same_rows(read_token_records(spark, folder), expected)
    corrupted = bytearray(shard.read_bytes())
    corrupted[12] ^= 1
    shard.write_bytes(corrupted)
    with pytest.raises(PythonException, match="CorruptRecordError"):
        read_token_records(spark, folder).collect()


def test_detects_truncated_shard(spark, folder):
    shard = max(Path(folder, "records").iterdir())
    shard.write_bytes(shard.read_bytes()[:-1])
    with pytest.raises(PythonException, match="CorruptRecordError"):
        read_token_records(spark, folder).collect()


def test_large_end_id_widens_token_ids_to_uint32(spark, tokenizer_file, tmp_path):
    write_token_records(
        documents(spark, [(1, "a")]),
        str(tmp_path / "wide"),
        tokenizer_file,
        end_id=70_000,
    )
    records_df = read_token_records(spark, str(tmp_path / "wide"), packed=True)
    assert collect_sorted_rows(records_df, "token_ids") == [
        (struct.pack("<2I", 64, 70_000),)
    ]


def test_duplicate_rows_are_distributed_across_shards(spark, tokenizer_file, tmp_path):
    write_token_records(
        documents(spark, [(1, "a")] * 600),
        str(tmp_path / "hot"),
        tokenizer_file,
        end_id=2,
    )
    assert len(list((tmp_path / "hot" / "records").iterdir())) > 1
    assert collect_sorted_rows(
        read_token_records(spark, str(tmp_path / "hot")), "start"
    ) == [(2 * n,) for n in range(600)]


@pytest.mark.parametrize("scheme", ["s3", "s3a", "s3n"])
def test_resolves_hadoop_s3_uri_schemes(scheme):
    # The bucket is fake. Specifying its region avoids any network calls.
    file_system, path = resolve_file_system(
        f"{scheme}://example-bucket/records?region=eu-west-1"
    )
    assert (file_system.type_name, path) == ("s3", "example-bucket/records")


def test_empty_input_produces_no_records(spark, tokenizer_file, tmp_path):
    write_token_records(
        documents(spark, []), str(tmp_path / "empty"), tokenizer_file, end_id=2
    )
    assert read_token_records(spark, str(tmp_path / "empty")).collect() == []
