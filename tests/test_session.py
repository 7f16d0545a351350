"""Tests for the shared checkpoint directory, shuffle partition sizing and concurrent actions."""

from __future__ import annotations

import subprocess
import sys
from pathlib import Path
from types import SimpleNamespace

import pytest

from tillbook.files import size_in_bytes
from tillbook.session import (
    run_concurrently,
    materialize,
    shared_folder,
    scale_shuffle_partitions,
)
from tillbook.sinks.warehouse import Warehouse


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    df = materialize(spark.range(10))
    assert set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
    assert df.count() == 10


def test_empty_warehouse_is_created_under_checkpoint_dir(spark):
    assert Warehouse.empty(spark).folder.startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_shared_folder_raises_on_cluster_without_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)


def test_only_temporary_checkpoint_dir_is_removed_on_exit(tmp_path):
    script = """
import sys
from pathlib import Path
from types import SimpleNamespace
from tillbook.session import shared_folder

context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None, setCheckpointDir=print)
for conf in ({}, {"spark.checkpoint.dir": sys.argv[1]}):
    Path(shared_folder(SimpleNamespace(conf=conf, sparkContext=context)), "rows").touch()
"""
    command = [sys.executable, "-c", script, tmp_path]
    stdout = subprocess.check_output(command, cwd=Path(__file__).parents[1], text=True)
    temp_dir, configured_dir = map(Path, stdout.splitlines())
    assert not temp_dir.exists()
    assert (configured_dir / "rows").exists()


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(10).count())
        )
    assert results == [10]


def test_shuffle_partitions_scale_with_input_size_unless_configured(spark):
    session = spark.newSession()
    conf_key = "spark.sql.shuffle.partitions"
    with scale_shuffle_partitions(session, 2**40):
        assert session.conf.get(conf_key) == "8"
    session.conf.unset(conf_key)
    with scale_shuffle_partitions(session, 2**40):
        assert session.conf.get(conf_key) == "16384"
    assert session.conf.get(conf_key, None) is None


def test_size_in_bytes_handles_existing_and_missing_directories(spark, tmp_path):
    (tmp_path / "file").write_text("12345")
    assert [
        size_in_bytes(spark, str(path)) for path in (tmp_path, tmp_path / "missing")
    ] == [5, 0]
