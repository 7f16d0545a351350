"""Fulfilment SLA monitoring: checks that every store order is sent to print on time."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, when

from tillbook.operators.copies import first_per_key
from tillbook.operators.linkage import with_first_print_order, linked_order_id
from tillbook.session import run_concurrently, materialize
from tillbook.sinks.tables import InsertOnlyTable, TableSpec
from tillbook.sources.records import ORDERS, PRINT_ORDERS, RecordKind
from tillbook.streaming.job import StreamJob, collect_utc_timestamp

MONITORED_ORDERS = TableSpec(
    "watched_orders", "order_id bigint, created_at timestamp", key=("order_id",)
)
MONITORED_PRINT_ORDERS = TableSpec(
    "watched_prints",
    "fulfilment_id string, order_id bigint, printed_at timestamp",
    key=("fulfilment_id",),
    bucketed_by="fulfilment_id",
)
ORDER_STATES = TableSpec(
    "order_states",
    "order_id bigint, fulfilment_id string, wait_seconds bigint, state string",
    key=("order_id",),
)


class FulfilmentMonitor(StreamJob):
    """Tracks each store order's fulfilment state from the store order and print order streams.

    An order is ``matched`` once a print order created within ``match_within`` of it is received, regardless of
    which arrives first. Until then it is ``waiting``, or ``overdue`` if the latest print order fetch time is more
    than ``overdue_after`` past its creation. Both streams are deduplicated to the first valid record per key.
    """

    name = "fulfilment_watch"
    tables = (ORDERS.table, PRINT_ORDERS.table)
    revised_tables = (ORDER_STATES,)
    match_within = timedelta(hours=24)
    overdue_after = timedelta(hours=72)

    def result(self) -> DataFrame:
        return self.warehouse.revised(ORDER_STATES).read()

    def arrivals(self) -> DataFrame:
        def read_with_validity_flag(kind: RecordKind) -> DataFrame:
            return kind.typed(
                self.read(kind.table).withColumn("is_usable", kind.is_usable)
            )

        orders_df = read_with_validity_flag(ORDERS).select(
            "fetch_seq", "is_usable", "order_id", "created_at"
        )
        print_orders_df = read_with_validity_flag(PRINT_ORDERS).select(
            "fetch_seq",
            "is_usable",
            linked_order_id().alias("order_id"),
            col("order_id").alias("fulfilment_id"),
            col("created_at").alias("printed_at"),
            col("fetched_at").alias("print_fetched_at"),
        )
        return orders_df.unionByName(print_orders_df, allowMissingColumns=True)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        load_id = self.load_id(batch_id)
        orders_table = self.warehouse.insert_only(MONITORED_ORDERS)
        print_orders_table = self.warehouse.insert_only(MONITORED_PRINT_ORDERS)
        valid_df = batch_df.filter("is_usable")
        is_print_order = isnotnull("print_fetched_at")
        previous_high_water_mark = self.clock_before(batch_id)

        def deduplicate_and_load(table: InsertOnlyTable, records_df: DataFrame) -> None:
            table.narrowed_to(records_df.select(table.key)).load(
                first_per_key(records_df, table.key, ["fetch_seq"]), load_id
            )

        high_water_mark, *_ = run_concurrently(
            self.run.spark,
            lambda: self.advance_clock(
                batch_id,
                previous_high_water_mark,
                collect_utc_timestamp(batch_df, F.max("print_fetched_at")),
            ),
            lambda: deduplicate_and_load(
                orders_table, valid_df.filter(~is_print_order)
            ),
            lambda: deduplicate_and_load(
                print_orders_table, valid_df.filter(is_print_order)
            ),
        )
        referenced_orders_df = orders_table.narrowed_to(
            valid_df.select("order_id")
        ).read()
        newly_overdue_df = orders_table.read().filter(
            self._overdue_at(high_water_mark)
            & ~self._overdue_at(previous_high_water_mark)
        )
        affected_orders_df = materialize(
            referenced_orders_df.union(newly_overdue_df).distinct()
        )
        print_orders_df = print_orders_table.narrowed_to(
            affected_orders_df.select("order_id")
        ).read()
        is_matched = isnotnull("fulfilment_id")
        state = (
            when(is_matched, "matched")
            .when(self._overdue_at(high_water_mark), "overdue")
            .otherwise("waiting")
        )
        states_df = with_first_print_order(
            affected_orders_df, print_orders_df, self.match_within
        ).withColumn("state", state)
        self.warehouse.revised(ORDER_STATES).merge(states_df, revision=batch_id)

    def _overdue_at(self, high_water_mark: datetime | None) -> Column:
        return (
            col("created_at") < high_water_mark - self.overdue_after
            if high_water_mark
            else lit(False)
        )
