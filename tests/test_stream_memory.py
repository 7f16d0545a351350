"""Tests that the order, session and live sales streams look up keys in the state store, not their output tables."""

from __future__ import annotations

import random
import shutil
from dataclasses import replace
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.builders import order
from tests.compare import (
    assert_same_rows,
    collect_sorted_rows,
    run_reference_sql,
    collect_row_strings,
)
from tests.work import measured, corrupt_files
from tillbook.jobs import facts
from tillbook.jobs.run import Run
from tillbook.sinks import layout
from tillbook.streaming.facts import OrderStream, SessionStream
from tillbook.streaming.replay import replay
from tillbook.streaming.sales import LIVE_ORDERS, LIVE_CUSTOMER_DAYS, LiveSalesStream

JANUARY = "2025-01-10T12:00:00Z"


@pytest.fixture
def deliver(make_raw, set_conf):
    """Return a function that writes orders to a job's input directory."""
    set_conf("spark.sql.shuffle.partitions", 2)
    sequence = count()

    def write_orders(job, orders):
        raw = make_raw(
            store_orders=[{**row, "fetch_seq": next(sequence)} for row in orders]
        )
        (input_dir := Path(job.inbox, "store_orders")).mkdir(
            parents=True, exist_ok=True
        )
        shutil.copy(raw.path("store_orders"), input_dir / f"{next(sequence)}.parquet")

    return write_orders


@pytest.mark.parametrize("job_type", [OrderStream, SessionStream])
def test_batch_io_stays_constant_with_10x_history(awkward, deliver, job_type):
    job = job_type(Run.backfill(awkward.spark, awkward.folder))
    batch_metrics = []
    for start, stop in ((0, 3000), (3000, 30_000)):
        deliver(
            job, [order(2 * n, JANUARY, customer_id=n + 1) for n in range(start, stop)]
        )
        job.start().awaitTermination()
        assert corrupt_files(job.table.files.path, "month=2025-01-01/*.parquet")
        sample_indices = range(start, stop, (stop - start) // 500)
        deliver(
            job,
            [
                order(2 * n + is_new, customer_id=n + 1)
                for n in sample_indices
                for is_new in (0, 1)
            ],
        )
        with measured(awkward.spark) as metrics:
            job.start().awaitTermination()
        batch_metrics.append(metrics)
    assert 0 < batch_metrics[1].bytes_read < 1.2 * batch_metrics[0].bytes_read
    assert 0 < batch_metrics[1].rows_shuffled < 1.2 * batch_metrics[0].rows_shuffled
    audit_rows = collect_sorted_rows(
        job.warehouse.journal(layout.LOAD_LOG, job.name).read(), "successful", "skipped"
    )
    assert audit_rows == [(500, 500), (500, 500), (3000, 0), (27_000, 0)]
    assert list(Path(job.progress, "state").rglob("*.changelog"))
    if job_type is OrderStream:
        stored_df = awkward.spark.read.parquet(
            f"{job.table.files.path}/month=2025-08-01"
        )
        assert collect_sorted_rows(stored_df.groupBy("customer_type").count()) == [
            ("Returning Customer", 1000)
        ]


def test_state_includes_rows_loaded_by_another_job(make_raw, deliver):
    raw = make_raw(store_orders=[order(1, JANUARY, customer_id=7)])
    job = OrderStream(Run.backfill(raw.spark, raw.folder))
    facts.load_order_facts(replace(job.run))
    deliver(
        job,
        [
            order(1, total="99.00", customer_id=8),
            order(2, customer_id=7),
            order(3, customer_id=8),
        ],
    )
    job.start().awaitTermination()
    stored_rows = collect_sorted_rows(
        job.result(), "order_id", "total_revenue", "customer_type"
    )
    assert stored_rows == [
        ("1", 10, "New Customer"),
        ("2", 10, "Returning Customer"),
        ("3", 10, "New Customer"),
    ]


def test_next_batch_sees_rows_written_by_retried_batch(awkward, deliver, monkeypatch):
    job = OrderStream(Run.backfill(awkward.spark, awkward.folder))
    deliver(job, [order(1, JANUARY, customer_id=7)])
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="division by zero"
    ):
        patch.setattr(job, "store", lambda *_: 1 / 0)
        job.start().awaitTermination()
    deliver(job, [order(1, customer_id=7), order(2, customer_id=7)])
    OrderStream(job.run).start().awaitTermination()
    assert collect_sorted_rows(job.result(), "order_id", "customer_type") == [
        ("1", "New Customer"),
        ("2", "Returning Customer"),
    ]


def test_state_carries_across_backlog_chunks(awkward):
    job = OrderStream(Run.backfill(awkward.spark, awkward.folder))
    job.max_batch_rows = awkward.table("store_orders").count() - 1
    awkward.table("store_orders").write.parquet(f"{job.inbox}/store_orders")
    job.start().awaitTermination()
    assert_same_rows(
        job.result().drop(*layout.CUSTOMER_HISTORY),
        run_reference_sql("stream_order_load", awkward.folder),
    )


def test_correction_io_stays_constant_with_10x_history(awkward, deliver):
    job = LiveSalesStream(Run.backfill(awkward.spark, awkward.folder))
    batch_metrics = []
    for start, stop in ((0, 3000), (3000, 30_000)):
        invalid_orders = [order(-n, total="N/A") for n in range(start, stop, 3)]
        deliver(
            job,
            [order(2 * n, customer_id=n + 1) for n in range(start, stop)]
            + invalid_orders,
        )
        job.start().awaitTermination()
        assert all(
            corrupt_files(job.warehouse.path(spec.name), "changes/*.parquet")
            for spec in (LIVE_ORDERS, LIVE_CUSTOMER_DAYS)
        )
        sample_indices = range(start, stop, (stop - start) // 500)
        updated_orders = [
            order(2 * n, total="11.00", customer_id=n + 1) for n in sample_indices
        ]
        deliver(
            job,
            updated_orders
            + [order(2 * n + 1, JANUARY, customer_id=n + 1) for n in sample_indices]
            + invalid_orders[:5],
        )
        with measured(awkward.spark) as metrics:
            job.start().awaitTermination()
        batch_metrics.append(metrics)
    assert 0 < batch_metrics[1].rows_read < 1.2 * batch_metrics[0].rows_read
    assert 0 < batch_metrics[1].rows_shuffled < 1.2 * batch_metrics[0].rows_shuffled
    daily_rows = collect_row_strings(
        job.result(), "date", "gross_sales", "new_customers", "returning_customers"
    )
    assert daily_rows == [
        "2025-01-10 10000.00 1000 0",
        "2025-08-06 301000.00 29000 1000",
    ]
    assert job.warehouse.quarantine(job.name).read().count() == 10_010


@pytest.mark.parametrize(("batch_count", "max_batch_rows"), [(7, 1000), (2, 139)])
def test_live_sales_match_reference_when_orders_change_customer_or_date(
    make_raw, batch_count, max_batch_rows
):
    rng = random.Random(batch_count)
    customer_ids = [None, *range(1, 40)]
    order_versions = [
        order(
            rng.randrange(150),
            f"2025-03-0{rng.randint(1, 6)}T12:00:00Z",
            customer_id=rng.choice(customer_ids),
        )
        for _ in range(280)
    ]
    raw = make_raw(store_orders=order_versions)
    job = LiveSalesStream(Run.backfill(raw.spark, raw.folder))
    job.max_batch_rows, job.compact_every = max_batch_rows, 4
    replay(job, batch_count)
    assert_same_rows(
        job.result(), run_reference_sql("stream_corrected_sales", raw.folder)
    )


def test_replay_partitions_batches_across_cores_without_caching_them(
    make_raw, set_conf, monkeypatch
):
    raw = make_raw(
        store_orders=[
            order(n, tags=random.Random(n).randbytes(100).hex()) for n in range(9000)
        ]
    )
    num_cores = raw.spark.sparkContext.defaultParallelism
    path = raw.path("store_orders")
    pq.write_table(pq.read_table(path), path, row_group_size=9000 // (3 * num_cores))
    set_conf("spark.sql.files.openCostInBytes", 1)
    job = SessionStream(Run.backfill(raw.spark, raw.folder))
    cached_flags = []
    original_process = job.process
    monkeypatch.setattr(
        job,
        "process",
        lambda batch_df, batch_id: (
            cached_flags.append(batch_df.is_cached),
            original_process(batch_df, batch_id),
        ),
    )
    replay(job)
    assert len(list(Path(job.inbox).glob("store_orders/*.parquet"))) >= 2 * num_cores
    assert cached_flags == [False] * 3
    assert job.result().count() == 9000
