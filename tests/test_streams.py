"""Tests that streaming jobs produce the same output regardless of batch boundaries or where they fail."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import order, response, utc
from tests.compare import (
    assert_same_rows,
    collect_sorted_rows,
    run_reference_sql,
    collect_row_strings,
)
from tests.work import measured
from tillbook.jobs.run import Run
from tillbook.operators.copies import split_by_fetch_seq
from tillbook.sinks import layout
from tillbook.streaming.facts import (
    FulfilmentStream,
    OrderStream,
    PayoutStream,
    SessionStream,
)
from tillbook.streaming.health import FetchAlertStream
from tillbook.streaming.memory import StatefulStreamJob
from tillbook.streaming.replay import replay
from tillbook.streaming.sales import LATE_RECORDS, ClosedDayStream, LiveSalesStream
from tillbook.streaming.watch import FulfilmentMonitor

REFERENCE_QUERY_BY_STREAM = {
    OrderStream: "stream_order_load",
    SessionStream: "stream_session_load",
    FulfilmentStream: "stream_fulfilment_load",
    PayoutStream: "untimed_stream_payout_load",
    ClosedDayStream: "stream_daily_sales",
    LiveSalesStream: "stream_corrected_sales",
    FulfilmentMonitor: "stream_fulfilment_watch",
    FetchAlertStream: "stream_fetch_alerts",
}


def crash(batch_id: int) -> None:
    raise OSError(f"lost before batch {batch_id} was committed")


def run_with_a_crash(job_type, raw):
    """Run two batches, fail the second between its writes and its commit, then retry it in a new job instance."""
    run = Run.backfill(raw.spark, raw.folder)
    batches_by_table = {
        name: split_by_fetch_seq(raw.table(name), 2) for name in job_type.tables
    }
    initial_job = job_type(run)
    restarted_job = job_type(run)
    initial_job.compact_every = restarted_job.compact_every = 1

    def write_batch(batch_index: int) -> None:
        for name, batches in batches_by_table.items():
            batches[batch_index].write.parquet(f"{initial_job.inbox}/{name}", "append")

    write_batch(0)
    initial_job.start().awaitTermination()
    write_batch(1)
    # A stateful stream has already used one micro-batch to sync its state.
    failed_batch_id = 2 if issubclass(job_type, StatefulStreamJob) else 1
    with pytest.raises(
        StreamingQueryException, match=f"lost before batch {failed_batch_id}"
    ):
        initial_job.start(alongside=crash).awaitTermination()
    restarted_job.start().awaitTermination()
    return restarted_job


@pytest.fixture(scope="module")
def recovered(awkward):
    with ThreadPoolExecutor(len(REFERENCE_QUERY_BY_STREAM)) as pool:
        return {
            job_type: pool.submit(run_with_a_crash, job_type, awkward)
            for job_type in REFERENCE_QUERY_BY_STREAM
        }


@pytest.mark.parametrize("job_type", REFERENCE_QUERY_BY_STREAM)
def test_batch_retry_does_not_lose_or_duplicate_rows(recovered, awkward, job_type):
    expected = run_reference_sql(REFERENCE_QUERY_BY_STREAM[job_type], awkward.folder)
    assert_same_rows(
        recovered[job_type].result().result().select(expected.column_names), expected
    )


def test_audit_counts_reconcile_after_batch_retry(recovered, awkward):
    job = recovered[OrderStream].result()
    audit_rows = collect_sorted_rows(
        job.warehouse.journal(layout.LOAD_LOG, job.name).read(),
        "successful",
        "failed",
        "total",
    )
    tables = (
        job.result(),
        job.warehouse.quarantine(job.name).read(),
        awkward.table("store_orders"),
    )
    assert len(audit_rows) == 2
    assert [sum(column) for column in zip(*audit_rows, strict=True)] == [
        table.count() for table in tables
    ]


@pytest.fixture
def feed(make_raw):
    """Return a function that runs a job on one batch of orders and returns its output table."""
    sequence = count()

    def run_batch(job, *orders):
        batch_df = make_raw(
            store_orders=[{**row, "fetch_seq": next(sequence)} for row in orders]
        ).table("store_orders")
        batch_df.write.parquet(f"{job.inbox}/store_orders", "append")
        job.start().awaitTermination()
        return job.result()

    return run_batch


def test_late_records_do_not_change_closed_day(awkward, feed):
    job = ClosedDayStream(Run.backfill(awkward.spark, awkward.folder))
    before_cutoff = utc("2025-08-08 21:59:59")
    cutoff = utc("2025-08-08 22:00")
    assert feed(
        job, order(1), order(1, total="99"), order(2, fetched_at=before_cutoff)
    ).isEmpty()
    assert collect_row_strings(
        feed(job, order(3, fetched_at=cutoff)), "date", "gross_sales"
    ) == ["2025-08-06 20.00"]
    assert collect_row_strings(
        feed(job, order(4, fetched_at=before_cutoff)), "date", "gross_sales"
    ) == ["2025-08-06 20.00"]
    assert collect_sorted_rows(
        job.warehouse.insert_only(LATE_RECORDS).read(), "id"
    ) == [(3,), (4,)]


@pytest.mark.parametrize("batch_count", [1, 3])
def test_out_of_order_fetch_time_does_not_reopen_closed_day(make_raw, batch_count):
    raw = make_raw(
        store_orders=[
            order(1),
            order(2, total="N/A", fetched_at=utc("2025-08-09")),
            order(3),
        ]
    )
    job = ClosedDayStream(Run.backfill(raw.spark, raw.folder))
    replay(job, batch_count)
    assert collect_row_strings(job.result(), "date", "order_count") == ["2025-08-06 1"]


def test_fetch_alerts_include_responses_arriving_twenty_days_late(make_raw):
    fetch_times = [
        "2025-08-01 10:05",
        "2025-08-21 10:00",
        "2025-08-21 10:30",
        "2025-08-01 10:59",
        "2025-08-01 10:00",
    ]
    responses = [
        response("orders", None if n else {"orders": []}, fetched_at=utc(ts))
        for n, ts in enumerate(fetch_times)
    ]
    raw = make_raw(saved_responses=responses)
    job = FetchAlertStream(Run.backfill(raw.spark, raw.folder))
    replay(job, batch_count=4)
    assert collect_sorted_rows(
        job.result(), "response_count", "bad_responses", "is_alert"
    ) == [(2, 2, True), (3, 2, True)]


def test_backlog_is_processed_in_bounded_batches_in_arrival_order(awkward, monkeypatch):
    job = ClosedDayStream(Run.backfill(awkward.spark, awkward.folder))
    batch_sizes = []
    job.max_batch_rows, original_process = 700, job.process

    def count_and_process(batch_df, batch_id):
        batch_sizes.append(batch_df.count())
        original_process(batch_df, batch_id)

    monkeypatch.setattr(job, "process", count_and_process)
    awkward.table("store_orders").repartition(3).write.parquet(
        f"{job.inbox}/store_orders"
    )
    job.start().awaitTermination()
    assert (
        max(batch_sizes)
        <= 700
        < sum(batch_sizes)
        == awkward.table("store_orders").count()
    )
    assert_same_rows(
        job.result(), run_reference_sql("stream_daily_sales", awkward.folder)
    )


def test_closed_day_stream_scans_input_once_with_invalid_duplicate_and_late_rows(
    make_raw,
):
    # The malformed records are synthetic.
    malformed = [
        order(None),
        order(1, None),
        order(2, total=None),
        order(3, fetched_at=None),
    ]
    duplicates = [
        order(
            4, "2025-08-01T12:00:00Z", fetch_seq=0, fetched_at=utc("2025-08-01 13:00")
        )
    ] * 2
    raw = make_raw(
        store_orders=[
            *malformed,
            *duplicates,
            order(5, "2025-08-01T12:00:00Z"),
            *map(order, range(10, 2010)),
        ]
    )
    job = ClosedDayStream(Run.backfill(raw.spark, raw.folder))
    raw.table("store_orders").write.parquet(f"{job.inbox}/store_orders")
    with measured(raw.spark) as metrics:
        job.start().awaitTermination()
    assert collect_row_strings(job.result(), "date", "order_count") == ["2025-08-01 1"]
    assert collect_sorted_rows(
        job.warehouse.insert_only(LATE_RECORDS).read(), "id"
    ) == [(5,)]
    reasons = collect_row_strings(job.warehouse.quarantine(job.name).read(), "reason")
    assert reasons == ["bad_time", "missing_amount", "missing_id"]
    # Reading the accepted orders back to aggregate the closed day adds a second scan of 2,000 rows.
    assert 2000 < metrics.rows_read < 2.5 * 2000


@pytest.mark.parametrize("row_count", [0, 4])
def test_closed_day_stream_caches_only_current_batch(make_raw, monkeypatch, row_count):
    raw = make_raw(store_orders=[order(n) for n in range(row_count)])
    job = ClosedDayStream(Run.backfill(raw.spark, raw.folder))
    orders_df = raw.table("store_orders")
    seen_batches = []
    job.max_batch_rows = 2

    def assert_only_batch_cached(batch_df, batch_id):
        seen_batches.append(batch_df)
        assert {
            df for df in (orders_df, *seen_batches) if df.storageLevel.useMemory
        } == {batch_df}

    monkeypatch.setattr(job, "process", assert_only_batch_cached)
    job.work_off(orders_df, 0)
    assert seen_batches
    assert not any(df.storageLevel.useMemory for df in (orders_df, *seen_batches))


def test_live_sales_reflect_late_and_updated_orders(awkward, feed):
    job = LiveSalesStream(Run.backfill(awkward.spark, awkward.folder))
    columns = ("date", "gross_sales", "new_customers", "returning_customers")
    assert collect_row_strings(feed(job, order(2, customer_id=7)), *columns) == [
        "2025-08-06 10.00 1 0"
    ]
    late_first_order = order(1, "2025-08-01T12:00:00Z", customer_id=7)
    assert collect_row_strings(feed(job, late_first_order), *columns) == [
        "2025-08-01 10.00 1 0",
        "2025-08-06 10.00 0 1",
    ]
    assert collect_row_strings(
        feed(job, order(1, total="5", customer_id=8)), *columns
    ) == ["2025-08-06 15.00 2 0"]
