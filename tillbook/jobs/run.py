"""Context shared by all jobs in a run."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import UTC, datetime, time
from functools import partial, reduce
from operator import or_
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillbook.days import ALL_DAYS, DayRange
from tillbook.jobs.history import CustomerHistory
from tillbook.operators.fulfilment import Shop
from tillbook.operators.production import FULL_COST, CostRule
from tillbook.operators.sales import ORDER_AMOUNTS
from tillbook.operators.selection import ROW_ADDRESS_COLUMNS, RowSelection
from tillbook.operators.sessions import DEFAULT_SHOP_DOMAIN
from tillbook.session import run_concurrently, materialize
from tillbook.sinks.warehouse import Warehouse
from tillbook.sources.raw import DataDir, RawData
from tillbook.sources.records import MAX_DAY_SHIFT, ORDERS, PRINT_ORDERS, RecordKind


@dataclass(frozen=True)
class Run:
    """The raw source, warehouse and date range of a run. The date range defaults to yesterday.

    ``shop_id`` selects the fulfilment shop and defaults to the first one listed. Reusing a ``run_id``
    resumes an interrupted run. Set ``shares_orders`` to share one read of the orders across multiple jobs.
    """

    raw: RawData
    warehouse: Warehouse
    days: DayRange = field(default_factory=DayRange.yesterday)
    shop_id: int | None = None
    shop_domain: str = DEFAULT_SHOP_DOMAIN
    costs: CostRule = FULL_COST
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    started_at: datetime = field(default_factory=lambda: datetime.now(UTC))
    shares_orders: bool = False
    _locks: dict[str, threading.Lock] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )
    _results: dict[str, Any] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    @classmethod
    def backfill(cls, spark: SparkSession, data_dir: DataDir) -> Run:
        """Create a run over all days in a raw data directory that writes to a new, empty warehouse."""
        return cls(RawData(spark, data_dir), Warehouse.empty(spark), ALL_DAYS)

    @classmethod
    def reading(cls, spark: SparkSession, data_dir: DataDir) -> Run:
        """Create a run over all days for read-only use, backed by the directory's warehouse if it has one."""
        raw = RawData(spark, data_dir)
        return cls(raw, raw.warehouse or Warehouse.empty(spark), ALL_DAYS)

    @property
    def spark(self) -> SparkSession:
        return self.raw.spark

    @property
    def shop(self) -> Shop:
        return self._once("shop", lambda: self.raw.shop(self.shop_id))

    def current(self, kind: RecordKind, is_near: Column | None = None) -> DataFrame:
        """Return the current raw or ingested records for all days, optionally filtered on raw fields by ``is_near``."""
        return self.raw.current(kind, is_near, self.warehouse)

    def records(self, kind: RecordKind, reread: bool = False) -> DataFrame:
        """Return the current records for the run's days, cached if ``reread`` is set or the date range is bounded."""
        read_records = partial(self.raw.on_days, kind, self.days, self.warehouse)
        if reread or self.days.bounded:
            return self._once(kind.table, lambda: materialize(read_records()))
        return read_records()

    def outline_columns(self, kind: RecordKind) -> list[str]:
        """Return the columns needed to aggregate orders or print orders by day, filter them and look up full rows."""
        extra = {
            ORDERS: ("customer_id", "created_at", *ORDER_AMOUNTS),
            PRINT_ORDERS: ("shop_id", *self.costs.inputs),
        }
        return [kind.key, "business_date", *extra[kind], *ROW_ADDRESS_COLUMNS]

    def outlines(self, kind: RecordKind) -> DataFrame:
        """Return the ``outline_columns`` of the current records for all days, cached so validation runs once."""

        def load_outlines() -> DataFrame:
            return materialize(
                self.raw.addressed(kind, self.warehouse).select(
                    self.outline_columns(kind)
                )
            )

        return self._once(f"outlines of {kind.table}", load_outlines)

    def in_full(self, kind: RecordKind, selection: RowSelection) -> DataFrame:
        """Return the full records for the selected ``outlines``, pruning rows written far outside the run's days."""
        is_near = (
            kind.written_near(self.days, "written_at")
            if self.days.bounded
            else lit(True)
        )
        return self.raw.chosen(kind, selection, self.warehouse).filter(is_near)

    def history(self) -> CustomerHistory:
        """Bring the warehouse's customer history up to date and return it."""
        history = CustomerHistory(self.warehouse)
        return self._once(
            "history",
            lambda: history.catch_up(self.raw.folders(ORDERS, self.warehouse)),
        )

    def order_history(self, reread: bool = False) -> DataFrame:
        """Return customer, time and amounts of the run's orders, plus those customers' first orders without amounts."""
        columns = (
            "order_id",
            "customer_id",
            "created_at",
            "business_date",
            *ORDER_AMOUNTS,
        )
        if not self.days.bounded:
            return (
                self.outlines(ORDERS)
                if self.shares_orders
                else self.records(ORDERS, reread)
            ).select(*columns)
        orders, history = run_concurrently(
            self.spark, lambda: self.records(ORDERS).select(*columns), self.history
        )

        def load_first_orders_outside_range() -> DataFrame:
            first_orders = history.first_orders(orders.select("customer_id"))
            return materialize(first_orders.filter(~self.days.covers("business_date")))

        return orders.unionByName(
            self._once("first orders", load_first_orders_outside_range),
            allowMissingColumns=True,
        )

    def quarantine(self, kind: RecordKind) -> DataFrame:
        """Quarantine a table's invalid records and return those attributed to the run's days."""
        return (
            self.unusable(kind)
            .withColumn("date", kind.reject_date)
            .filter(self.days.covers("date"))
        )

    def unusable(self, kind: RecordKind) -> DataFrame:
        """Quarantine a table's invalid records and return all of them.

        Jobs that share a source validate it once. An invalid record may have no parseable date, so a
        bounded run quarantines every invalid record written or fetched near its date range.
        """

        def quarantine_invalid() -> DataFrame:
            raw_records = self.raw.copies(kind)
            table = self.warehouse.quarantine(kind.table)
            if self.days.bounded:
                fetched_near = (
                    col("fetched_at").between(
                        *(datetime.combine(day, time(), UTC) for day in bounds)
                    )
                    for bounds in self.days.stretches(MAX_DAY_SHIFT)
                )
                raw_records = raw_records.filter(
                    reduce(or_, fetched_near, kind.written_near(self.days))
                )
            invalid = materialize(raw_records.filter(~kind.is_usable))
            table.narrowed_to(invalid.select("fetch_seq")).load(
                kind.rejects(invalid), self.run_id
            )
            return invalid

        return self._once(f"unusable {kind.table}", quarantine_invalid)

    def forget_records(self) -> None:
        """Clear cached results so that later reads pick up newly ingested data."""
        self._results.clear()

    def _once[T](self, key: str, compute: Callable[[], T]) -> T:
        """Memoize ``compute`` under ``key``. A per-key lock ensures that only the first caller runs it."""
        with self._locks.setdefault(key, threading.Lock()):
            if key not in self._results:
                self._results[key] = compute()
            return self._results[key]
