"""Daily order history per customer, maintained incrementally so a run looks up only its own customers and orders."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillbook import files
from tillbook.days import DayRange, DaySet
from tillbook.operators import history
from tillbook.operators.calendar import collect_distinct_dates
from tillbook.operators.history import CUSTOMER_DAY_KEY, STORE_TOTAL_ID
from tillbook.session import run_concurrently, materialize
from tillbook.sinks import layout
from tillbook.sinks.folders import ParquetDataset
from tillbook.sinks.intake import new_rows
from tillbook.sinks.tables import UpsertTable
from tillbook.sinks.warehouse import Warehouse
from tillbook.sources.records import ORDERS

_BEGUN, _FINISHED = "begun", "finished"


@dataclass(frozen=True)
class CustomerHistory:
    """A customer-day table, bucketed by customer, and an index of current orders, bucketed by order.

    Neither table is ever shuffled. An update writes one revision of both, which becomes visible once committed.
    If it is interrupted, the next update starts from the same state and rewrites every key it had touched.
    """

    warehouse: Warehouse

    @property
    def days(self) -> UpsertTable:
        return self.warehouse.revised(layout.CUSTOMER_DAYS)

    @property
    def places(self) -> UpsertTable:
        return self.warehouse.revised(layout.ORDER_LOCATIONS)

    def catch_up(self, sources: Sequence[ParquetDataset]) -> CustomerHistory:
        """Process the order files that have landed in ``sources`` since the last checkpoint."""
        with ExitStack() as stack:
            batches = [
                stack.enter_context(new_rows(source, self._log("entered")))
                for source in sources
            ]
            if index_batches := [
                history.build_order_index(ORDERS.usable(df))
                for df in batches
                if df is not None
            ]:
                self.update(reduce(DataFrame.unionByName, index_batches))
        return self

    def update(self, incoming: DataFrame) -> None:
        """Apply rows from ``build_order_index``. Order versions may arrive out of order or more than once."""
        spark = self.warehouse.spark
        first_uncommitted = self._next(_FINISHED)
        revision = self._next(_BEGUN)
        self._mark(_BEGUN, revision)
        if revision > first_uncommitted:
            incoming = incoming.unionByName(
                self.places.changed_since(first_uncommitted)
            )
        if first_uncommitted:
            incoming = materialize(incoming)
        changes = materialize(
            history.detect_order_changes(
                incoming,
                self.places.read(first_uncommitted, incoming.select("order_id")),
            )
        )
        deltas = history.aggregate_daily_deltas(changes)
        if revision > first_uncommitted:
            deltas = deltas.join(
                self.days.changed_since(first_uncommitted)[CUSTOMER_DAY_KEY].distinct(),
                CUSTOMER_DAY_KEY,
                "full",
            )

        def apply_deltas() -> DataFrame:
            return materialize(
                history.apply_daily_deltas(
                    deltas,
                    self.days.read(first_uncommitted, deltas.select("customer_id")),
                )
            )

        updated_days, _ = run_concurrently(
            spark, apply_deltas, lambda: self.places.merge(changes, revision=revision)
        )
        if first_uncommitted and (
            dates := collect_distinct_dates(updated_days.filter("lost_first"))
        ):
            updated_days = history.recompute_first_timestamps(
                updated_days, self.places.on_days(DaySet.of(dates))
            )
        self.days.merge(updated_days, remove=col("order_count") == 0, revision=revision)
        self._mark(_FINISHED, revision)

    def read(self, customer_ids: DataFrame | None = None) -> DataFrame:
        """Return ``order_count`` and ``first_at`` per customer and day, optionally filtered by ``customer_id``."""
        return self.days.read(self._next(_FINISHED), customer_ids).filter(
            col("customer_id") != STORE_TOTAL_ID
        )

    def first_orders(self, customer_ids: DataFrame) -> DataFrame:
        """Return the ``created_at`` and ``business_date`` of each given customer's first order, if they have one."""
        aggregations = F.min("first_at").alias("created_at"), F.min("date").alias(
            "business_date"
        )
        return self.read(customer_ids).groupBy("customer_id").agg(*aggregations)

    def order_span(self) -> DayRange | None:
        """Return the date range spanned by the current orders, or None if there are none."""
        store_total_key = self.warehouse.spark.range(
            STORE_TOTAL_ID, STORE_TOTAL_ID + 1, numPartitions=1
        ).toDF("customer_id")
        first, last = (
            self.days.read(self._next(_FINISHED), store_total_key)
            .agg(F.min("date"), F.max("date"))
            .first()
        )
        return DayRange(first, last) if first else None

    def compact(self) -> None:
        """Compact the committed revisions into one sorted file per bucket."""
        for table in (self.places, self.days):
            table.compact(before=self._next(_FINISHED))

    def _log(self, name: str) -> str:
        return self.warehouse.path("customer_history_log", name)

    def _next(self, stage: str) -> int:
        """Return the revision after the last one that reached ``stage``, or 0 if none has."""
        return (
            max(
                map(int, files.list_dir(self.warehouse.spark, self._log(stage))),
                default=-1,
            )
            + 1
        )

    def _mark(self, stage: str, revision: int) -> None:
        files.write_new_file(
            self.warehouse.spark, f"{self._log(stage)}/{revision}", b""
        )
