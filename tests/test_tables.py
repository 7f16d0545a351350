"""Tests for insert-only and versioned tables, including interrupted and retried loads."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import isnull

from tests.builders import make_df
from tests.compare import collect_sorted_rows
from tests.work import corrupt_files
from tillbook.days import DaySet
from tillbook.sinks.folders import ParquetDataset
from tillbook.sinks.tables import LoadCounts, TableSpec
from tillbook.sinks.warehouse import Warehouse

ITEMS_SPEC = TableSpec("items", "key string, value int", key=("key",))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path))


@pytest.fixture
def items(spark):
    return lambda **values: make_df(spark, ITEMS_SPEC.columns, list(values.items()))


def test_load_counts_every_row_and_never_updates_existing_keys(spark, warehouse, items):
    table = warehouse.insert_only(ITEMS_SPEC)
    table.load(items(a=1), "first")
    batch_df = make_df(
        spark, ITEMS_SPEC.columns, [("a", 2), ("b", 2), ("c", 2), ("", 2), (None, 2)]
    )
    assert table.load(
        batch_df, "second", stored_elsewhere=items(a=0, c=0)
    ) == LoadCounts(successful=1, skipped=2, failed=2)
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 2)]


def test_retry_completes_interrupted_load(warehouse, items):
    table = warehouse.insert_only(ITEMS_SPEC)
    table.load(items(a=1), "interrupted")
    assert table.load(items(a=1, b=1), "interrupted") == LoadCounts(successful=2)
    assert table.load(items(a=1, b=1), "next") == LoadCounts(skipped=2)
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 1)]


def test_staged_files_from_killed_load_are_not_committed(warehouse, items, tmp_path):
    items(a=1).write.parquet(
        str(tmp_path / "items" / "_temporary" / "0" / "task_of_the_killed_load")
    )
    table = warehouse.insert_only(ITEMS_SPEC)
    table.load(items(a=1), "rerun")
    assert collect_sorted_rows(table.read()) == [("a", 1)]


def test_load_appends_duplicate_keys_when_skip_stored_is_false(warehouse, items):
    table = warehouse.insert_only(ITEMS_SPEC)
    table.load(items(a=1), "first")
    assert table.load(items(a=2), "second", skip_stored=False) == LoadCounts(
        successful=1
    )
    assert table.load(items(a=3), "third") == LoadCounts(skipped=1)
    assert collect_sorted_rows(table.read()) == [("a", 1), ("a", 2)]


def test_load_raises_on_missing_column(warehouse, items):
    with pytest.raises(AnalysisException, match="value"):
        warehouse.insert_only(ITEMS_SPEC).load(items(a=1).drop("value"), "first")


def test_dated_table_is_partitioned_by_month(spark, warehouse, tmp_path):
    spec = TableSpec("dated", "key int, day date", key=("key",), dated_by="day")
    rows = [(1, date(2025, 1, 31)), (2, date(2025, 2, 1)), (3, None)]
    warehouse.insert_only(spec).load(make_df(spark, spec.columns, rows), "first")
    assert collect_sorted_rows(warehouse.insert_only(spec).read()) == rows
    assert (tmp_path / "dated" / "month=2025-02-01").is_dir()


def test_merge_upserts_and_deletes_without_rewriting_files(warehouse, items, tmp_path):
    table = warehouse.revised(ITEMS_SPEC)
    table.seed(items(a=1, b=1, c=1))
    seed_files = {path: path.read_bytes() for path in tmp_path.rglob("*.parquet")}
    table.merge(items(a=2, b=None, d=2), remove=isnull("value"))
    assert collect_sorted_rows(table.read()) == [("a", 2), ("c", 1), ("d", 2)]
    table.merge(items(a=3, b=3))
    table.seed(items(a=1, b=1, c=1))
    assert collect_sorted_rows(table.read()) == [("a", 3), ("b", 3), ("c", 1), ("d", 2)]
    assert collect_sorted_rows(
        table.read(before=1, matching=items(a=0, b=0).select("key"))
    ) == [("a", 2)]
    assert all(path.read_bytes() == content for path, content in seed_files.items())


def test_merging_same_revision_twice_creates_no_duplicates(warehouse, items):
    table = warehouse.revised(ITEMS_SPEC)
    table.merge(items(a=1), revision=0)
    table.merge(items(a=1, b=1), revision=0)
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 1)]


def test_compaction_preserves_rows_and_latest_revision_and_supersedes_old_files(
    warehouse, items, tmp_path
):
    table = warehouse.revised(ITEMS_SPEC)
    table.seed(items(a=1, b=1, c=1))
    for changes_df in (items(a=2, b=None), items(a=3, d=3), items(c=4)):
        table.merge(changes_df, remove=isnull("value"))
    old_files = list(tmp_path.rglob("*.parquet"))
    items(a=99).write.parquet(str(tmp_path / "items" / "generation-000001" / "changes"))
    assert collect_sorted_rows(table.read()) == [("a", 3), ("c", 4), ("d", 3)]

    table.compact()
    for path in old_files:
        path.write_bytes(b"no longer readable")
    assert collect_sorted_rows(table.read(before=2)) == [("a", 3), ("c", 1), ("d", 3)]
    table.merge(items(c=5))
    assert collect_sorted_rows(table.read()) == [("a", 3), ("c", 5), ("d", 3)]


def test_key_lookup_prunes_buckets(warehouse, items, tmp_path):
    table = warehouse.insert_only(replace(ITEMS_SPEC, bucketed_by="key"))
    table.load(items(**{f"key{n}": n for n in range(200)}), "first")
    other_bucket_files = [
        path
        for path in tmp_path.rglob("*.parquet")
        if "key7" not in pq.read_table(path)["key"].to_pylist()
    ]
    assert len(other_bucket_files) == warehouse.bucket_count - 1
    for path in other_bucket_files:
        path.write_bytes(b"no longer readable")
    assert table.narrowed_to(items(key7=0).select("key")).load(
        items(key7=0), "second"
    ) == LoadCounts(skipped=1)


def test_staged_files_from_killed_bucketed_load_are_not_committed(
    spark, items, tmp_path
):
    warehouse_dir = tmp_path / "it's 100% odd"
    items(a=1).write.parquet(
        str(warehouse_dir / "items" / "_temporary" / "0" / "task_of_the_killed_load")
    )
    table = Warehouse(spark, str(warehouse_dir)).insert_only(
        replace(ITEMS_SPEC, bucketed_by="key")
    )
    table.load(items(a=1), "rerun")
    assert collect_sorted_rows(table.read()) == [("a", 1)]
    assert len(list((warehouse_dir / "items").glob("*.parquet"))) == 1


def test_key_index_catches_up_on_unindexed_loads(warehouse, items):
    table = warehouse.insert_only(replace(ITEMS_SPEC, has_key_index=True))
    for n, key in enumerate("abc"):
        table.load(items(**{key: 1}), f"load {n}")
    assert table.load(items(a=2, c=2, d=2), "last") == LoadCounts(
        successful=1, skipped=2
    )


def test_index_compaction_writes_one_file_per_bucket_and_supersedes_old_index(
    warehouse, items, monkeypatch
):
    spec = replace(ITEMS_SPEC, has_key_index=True)
    initial_items = {f"k{n}": 1 for n in range(200)}
    original_table, resized_table = (
        replace(warehouse, bucket_count=count).insert_only(spec) for count in (2, 4)
    )
    resized_table.index.compact()
    for n, batch_items in enumerate([initial_items, {"a": 1}, {"b": 1}]):
        original_table.load(items(**batch_items), f"load {n}")

    def fail_after_partial_append(dataset, df, original_append=ParquetDataset.append):
        original_append(dataset, df.limit(1))
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(ParquetDataset, "append", fail_after_partial_append)
        resized_table.index.compact()
    assert (resized_table.index.buckets.count, resized_table.keys().count()) == (2, 202)

    resized_table.index.compact()
    assert (
        original_table.index.buckets.count
        == len(original_table.keys().inputFiles())
        == 4
    )
    assert corrupt_files(
        f"{original_table.files.path}_index", "keys/*.parquet"
    ) and corrupt_files(original_table.files.path, "*.parquet")
    batch_df = items(k7=2, b=2, c=2)
    assert original_table.narrowed_to(batch_df.select(original_table.key)).load(
        batch_df, "last"
    ) == LoadCounts(successful=1, skipped=2)
    assert original_table.keys().count() == 203


def test_compaction_increases_but_never_decreases_bucket_count(warehouse, items):
    spec = replace(ITEMS_SPEC, bucketed_by=ITEMS_SPEC.key[0])
    original_table, resized_table = (
        replace(warehouse, bucket_count=count).revised(spec) for count in (2, 16)
    )
    original_table.seed(items(a=1, b=1, c=1))
    original_table.merge(items(a=2))
    for table, value in ((resized_table, 3), (original_table, 4)):
        table.compact()
        original_table.merge(items(b=value))
        assert (
            original_table.base.files.buckets.count
            == original_table.changes.buckets.count
            == 16
        )
        matched_df = original_table.read(
            matching=items(a=0, b=0, c=0).select(original_table.key)
        )
        assert collect_sorted_rows(matched_df) == [("a", 2), ("b", value), ("c", 1)]


def test_date_lookup_prunes_month_partitions_and_reflects_date_updates(
    spark, warehouse
):
    spec = TableSpec("dated", "key int, day date", key=("key",), dated_by="day")
    table, (march, june, october) = warehouse.revised(spec), (
        date(2025, month, 9) for month in (3, 6, 10)
    )
    table.seed(
        make_df(
            spark,
            spec.columns,
            [(1, march), (2, march), (3, june), (4, october), (5, date(2025, 3, 10))],
        )
    )
    table.merge(make_df(spark, spec.columns, [(2, june), (3, march), (6, october)]))
    table.merge(make_df(spark, spec.columns, [(6, None)]))
    assert corrupt_files(table.path, "base/month=2025-06-01/*.parquet")
    assert collect_sorted_rows(table.on_days(DaySet.of([march, october]))) == [
        (1, march),
        (3, march),
        (4, october),
    ]
