"""Streaming daily sales aggregations: final totals for closed days and incrementally updated live totals."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    date_sub,
    desc,
    inline,
    lit,
    struct,
    when,
)

from tillbook.functions.times import to_local_date, oldest_open_day, parse_timestamp
from tillbook.operators.calendar import broadcast_join_daily
from tillbook.operators.copies import first_per_key
from tillbook.operators.sales import (
    CUSTOMER_MEASURES,
    ORDER_AMOUNTS,
    SALES_MEASURES,
    aggregate_sales_by_day,
    sales_measures,
    sum_columns,
)
from tillbook.session import run_concurrently, materialize
from tillbook.sinks.layout import ORDER_AMOUNT_COLUMNS, SALES_COLUMNS
from tillbook.sinks.tables import TableSpec
from tillbook.sources.records import ORDERS
from tillbook.sources.schemas import RAW_TABLES
from tillbook.streaming.job import StreamJob, collect_utc_timestamp
from tillbook.streaming.memory import (
    StatefulStreamJob,
    get_latest_changes,
    with_latest_changes,
)

CLOSED_DAYS = TableSpec("closed_days", f"date date, {SALES_COLUMNS}", key=("date",))
COUNTED_ORDERS = TableSpec(
    "counted_orders",
    f"order_id bigint, business_date date, {ORDER_AMOUNT_COLUMNS}",
    key=("order_id",),
    dated_by="business_date",
)
LATE_RECORDS = TableSpec(
    "late_copies", f"{RAW_TABLES[ORDERS.table]}, business_date date", key=("fetch_seq",)
)

LIVE_DAYS = TableSpec(
    "live_days",
    f"date date, {SALES_COLUMNS}, new_customers bigint, returning_customers bigint, {ORDER_AMOUNT_COLUMNS}",
    key=("date",),
)
LIVE_ORDERS = TableSpec(
    "live_orders",
    f"order_id bigint, fetch_seq bigint, customer_id bigint, date date, {ORDER_AMOUNT_COLUMNS}",
    key=("order_id",),
)
# first_date is the customer's first order date as of write time, so read it from their most recently written row.
LIVE_CUSTOMER_DAYS = TableSpec(
    "live_visits",
    "customer_id bigint, date date, order_count bigint, first_date date",
    key=("customer_id", "date"),
    bucketed_by="customer_id",
)

_CUSTOMER_KEY = ("customer_id",)


class ClosedDayStream(StreamJob):
    """Writes each day's sales once, when the high-water mark is ``grace`` past the end of that day.

    The high-water mark is the maximum fetch time seen so far. Orders are deduplicated to the first record
    received before their day closed. Late-arriving records are written to ``late_copies`` for restatement.
    """

    name = "closed_day_stream"
    tables = (ORDERS.table,)
    grace = timedelta(hours=48)
    # Batches are already cached in _in_batches, before they are counted.
    caches_batches = False

    def result(self) -> DataFrame:
        return self.warehouse.insert_only(CLOSED_DAYS).read()

    def _in_batches(self, df: DataFrame) -> Iterator[DataFrame]:
        """Cache the micro-batch and yield it, split into smaller batches if needed.

        Counting decodes every column anyway, so that pass populates the cache. A backlog is unpersisted once split.
        """
        try:
            for batch_df in super()._in_batches(df.persist()):
                if batch_df is not df:
                    df.unpersist()
                yield batch_df
        finally:
            df.unpersist()

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        load_id = self.load_id(batch_id)
        previous_high_water_mark, cutoffs_df = run_concurrently(
            self.run.spark,
            lambda: self.clock_before(batch_id),
            lambda: materialize(self._closings(batch_df)),
        )
        is_late = (col("fetch_seq") >= col("closed_by")).eqNullSafe(
            True
        ) | self._closed_at(previous_high_water_mark)
        valid_df = ORDERS.accepted(batch_df).withColumn("date", ORDERS.business_date)
        records_df = broadcast_join_daily(
            valid_df, cutoffs_df.drop("clock")
        ).withColumnRenamed("date", "business_date")
        on_time_df = first_per_key(
            ORDERS.typed(records_df.filter(~is_late)), ["order_id"], ["fetch_seq"]
        )
        orders_table = self.warehouse.insert_only(COUNTED_ORDERS)
        late_table = self.warehouse.insert_only(LATE_RECORDS).narrowed_to(
            batch_df.select("fetch_seq")
        )

        def close_days() -> None:
            high_water_mark, _ = run_concurrently(
                self.run.spark,
                lambda: self.advance_clock(
                    batch_id,
                    previous_high_water_mark,
                    collect_utc_timestamp(cutoffs_df, F.max("clock")),
                ),
                lambda: orders_table.narrowed_to(_select_order_ids(batch_df)).load(
                    on_time_df, load_id
                ),
            )
            newly_closed_df = orders_table.read().filter(
                self._closed_at(high_water_mark)
                & ~self._closed_at(previous_high_water_mark)
            )
            self.warehouse.insert_only(CLOSED_DAYS).load(
                aggregate_sales_by_day(newly_closed_df), load_id
            )

        run_concurrently(
            self.run.spark,
            close_days,
            lambda: late_table.load(
                first_per_key(
                    records_df.filter(is_late), late_table.key, ["fetched_at"]
                ),
                load_id,
            ),
            lambda: self.quarantine(ORDERS.rejects(batch_df), batch_id),
        )

    def _closings(self, batch_df: DataFrame) -> DataFrame:
        """Return ``closed_by`` for each date in the batch: the lowest ``fetch_seq`` that closes the date, if any.

        A fetch closes every date up to a cutoff, so there is no need to compute a per-row high-water mark.
        """
        last_closed_date = date_sub(oldest_open_day("fetched_at", self.grace), 1)
        return (
            batch_df.select(last_closed_date.alias("date"), "fetch_seq", "fetched_at")
            .unionByName(
                batch_df.select(
                    to_local_date(parse_timestamp("created_at")).alias("date")
                ),
                allowMissingColumns=True,
            )
            .groupBy("date")
            .agg(
                F.min("fetch_seq").alias("closed_by"),
                F.max("fetched_at").alias("clock"),
            )
            .withColumn(
                "closed_by", F.min("closed_by").over(Window.orderBy(desc("date")))
            )
        )

    def _closed_at(self, high_water_mark: datetime | None) -> Column:
        return (
            col("business_date") < oldest_open_day(lit(high_water_mark), self.grace)
            if high_water_mark
            else lit(False)
        )


class LiveSalesStream(StatefulStreamJob):
    """Incrementally updates daily sales and customer counts to match a full recomputation after every batch.

    A new version of an order retracts the previous values and adds the new ones. Only these deltas are applied to
    the stored daily totals, so the cost of a correction does not depend on the day's order volume.

    For each incoming record, the state store provides the previous version of the order, the customer's order count
    on that date, and the customer's first order date.
    """

    name = "live_sales_stream"
    tables = (ORDERS.table,)
    revised_tables = (LIVE_ORDERS, LIVE_CUSTOMER_DAYS, LIVE_DAYS)

    def result(self) -> DataFrame:
        return (
            self.warehouse.revised(LIVE_DAYS)
            .read()
            .select("date", *SALES_MEASURES, *CUSTOMER_MEASURES)
        )

    def arrivals(self) -> DataFrame:
        records_df = super().arrivals()
        lookup_keys_df = ORDERS.typed(records_df).withColumnRenamed(
            "business_date", "date"
        )
        orders_df, customer_days_df = (
            self.warehouse.revised(spec).followed()
            for spec in (LIVE_ORDERS, LIVE_CUSTOMER_DAYS)
        )
        return with_latest_changes(
            records_df,
            lookup_keys_df,
            {
                LIVE_ORDERS.key: orders_df,
                LIVE_CUSTOMER_DAYS.key: customer_days_df,
                _CUSTOMER_KEY: customer_days_df,
            },
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            self.run.spark,
            lambda: self._book(batch_df, batch_id),
            lambda: self.quarantine(ORDERS.rejects(batch_df), batch_id),
        )

    def _book(self, batch_df: DataFrame, revision: int) -> None:
        orders_table, customer_days_table, days_table = map(
            self.warehouse.revised, self.revised_tables
        )
        incoming_df = ORDERS.current(batch_df).withColumnRenamed(
            "business_date", "date"
        )
        order_deltas_df = materialize(
            _compute_order_deltas(incoming_df, self._earlier_orders(batch_df, revision))
        )
        customer_order_deltas_df = order_deltas_df.filter("customer_id IS NOT NULL")
        customer_day_deltas_df = materialize(
            _compute_customer_day_deltas(
                self._earlier_visits(customer_order_deltas_df, revision),
                customer_order_deltas_df,
            )
        )
        self.memory = None
        has_no_orders = col("order_count") == 0
        run_concurrently(
            self.run.spark,
            lambda: orders_table.merge(
                order_deltas_df.filter("order_count = 1"), revision=revision
            ),
            lambda: customer_days_table.merge(
                customer_day_deltas_df.filter("order_count != earlier_count"),
                has_no_orders,
                revision,
            ),
            lambda: days_table.merge(
                _compute_updated_days(
                    days_table.read(before=revision),
                    order_deltas_df,
                    customer_day_deltas_df,
                ),
                has_no_orders,
                revision,
            ),
        )

    def _earlier_orders(self, batch_df: DataFrame, revision: int) -> DataFrame:
        if self.memory is None:
            return self.warehouse.revised(LIVE_ORDERS).read(
                before=revision, matching=_select_order_ids(batch_df)
            )
        return get_latest_changes(self.memory, LIVE_ORDERS.key)

    def _earlier_visits(self, order_deltas_df: DataFrame, revision: int) -> DataFrame:
        """Return the existing customer-day rows whose new or returning status the deltas could change.

        If none of a customer's daily order counts decrease, only the dates with deltas and the first order date are
        needed. Otherwise any date could become the first, so the customer's full history is read from the table.
        """
        table = self.warehouse.revised(LIVE_CUSTOMER_DAYS)
        join_keys = list(LIVE_CUSTOMER_DAYS.key)
        if self.memory is None:
            return table.read(
                before=revision, matching=order_deltas_df.select("customer_id")
            )
        affected_days_df = get_latest_changes(
            self.memory, LIVE_CUSTOMER_DAYS.key
        ).select(*join_keys, "order_count")
        first_dates_df = (
            get_latest_changes(self.memory, _CUSTOMER_KEY)
            .select("customer_id", col("first_date").alias("date"))
            .dropna()
        )
        # A first order date with no deltas is not rewritten, so any positive count works as a placeholder.
        state_df = affected_days_df.join(first_dates_df, join_keys, "full").fillna(
            {"order_count": 1}
        )
        decreased_days_df = (
            order_deltas_df.groupBy(join_keys)
            .agg(*sum_columns("order_count"))
            .filter("order_count < 0")
        )
        if decreased_days_df.isEmpty():
            return state_df
        customers_to_reload_df = materialize(
            decreased_days_df.select("customer_id").distinct()
        )
        history_df = table.read(
            before=revision, matching=customers_to_reload_df
        ).select(state_df.columns)
        return state_df.join(
            customers_to_reload_df, "customer_id", "left_anti"
        ).unionByName(history_df)


def _select_order_ids(records_df: DataFrame) -> DataFrame:
    return records_df.select(col(ORDERS.id_field).alias(ORDERS.key))


def _compute_order_deltas(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return each new or updated order with ``order_count`` 1, plus a negated row for any version it replaces."""

    def build_delta(sign: int) -> Column:
        amounts = (
            (col(name) * lit(sign).cast("decimal(1,0)")).alias(name)
            for name in ORDER_AMOUNTS
        )
        return struct(
            "fetch_seq", "customer_id", "date", lit(sign).alias("order_count"), *amounts
        )

    return (
        incoming_df.select("order_id", build_delta(1).alias("new"))
        .join(
            existing_df.select("order_id", build_delta(-1).alias("old")),
            "order_id",
            "left",
        )
        .filter("old IS NULL OR old.fetch_seq < new.fetch_seq")
        .select("order_id", inline(array("new", "old")))
        .filter("order_count IS NOT NULL")
    )


def _compute_customer_day_deltas(
    existing_df: DataFrame, order_deltas_df: DataFrame
) -> DataFrame:
    """Return previous and updated order counts per customer and date, with new and returning customer deltas."""

    def get_first_order_date(count_col: str) -> Column:
        return F.min(when(col(count_col) > 0, col("date"))).over(
            Window.partitionBy("customer_id")
        )

    def build_customer_flags(count_col: str) -> tuple[Column, Column]:
        is_first_date = col("date").eqNullSafe(get_first_order_date(count_col))
        return is_first_date.cast("int"), ((col(count_col) > 0) & ~is_first_date).cast(
            "int"
        )

    measure_changes = zip(
        CUSTOMER_MEASURES,
        build_customer_flags("earlier_count"),
        build_customer_flags("order_count"),
        strict=True,
    )
    return (
        existing_df.select(
            "customer_id",
            "date",
            "order_count",
            col("order_count").alias("earlier_count"),
        )
        .union(order_deltas_df.select("customer_id", "date", "order_count", lit(0)))
        .groupBy("customer_id", "date")
        .agg(*sum_columns("order_count", "earlier_count"))
        .withColumns({name: after - before for name, before, after in measure_changes})
        .withColumn("first_date", get_first_order_date("order_count"))
    )


def _compute_updated_days(
    existing_df: DataFrame,
    order_deltas_df: DataFrame,
    customer_day_deltas_df: DataFrame,
) -> DataFrame:
    """Apply order and customer deltas to the existing daily totals and return only the affected dates."""
    total_cols = ("order_count", *ORDER_AMOUNTS, *CUSTOMER_MEASURES)
    customer_changes_df = customer_day_deltas_df.filter(
        "new_customers != 0 OR returning_customers != 0"
    )
    return (
        order_deltas_df.select("date", "order_count", *ORDER_AMOUNTS)
        .unionByName(
            customer_changes_df.select("date", *CUSTOMER_MEASURES),
            allowMissingColumns=True,
        )
        .withColumn("has_moved", lit(True))
        .unionByName(existing_df.select("date", *total_cols), allowMissingColumns=True)
        .groupBy("date")
        .agg(*sum_columns(*total_cols), bool_or("has_moved").alias("has_moved"))
        .filter("has_moved")
        .fillna(0, CUSTOMER_MEASURES)
        .select("date", *sales_measures(), *CUSTOMER_MEASURES, *ORDER_AMOUNTS)
    )
