"""Streaming loads for the four fact tables. Only the first valid record for each key is stored."""

from __future__ import annotations

from abc import abstractmethod
from datetime import UTC, datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from tillbook.jobs.facts import (
    FULFILMENT_FACTS,
    ORDER_FACTS,
    PAYOUT_FACTS,
    SESSION_FACTS,
    FactSpec,
)
from tillbook.operators.customers import classify_customers_on_arrival
from tillbook.operators.fulfilment import fulfilment_facts
from tillbook.operators.orders import order_facts
from tillbook.operators.payouts import payout_facts
from tillbook.operators.sessions import session_facts, deduplicate_orders_by_session
from tillbook.session import run_concurrently, materialize
from tillbook.sinks.folders import MONTH
from tillbook.sinks.tables import InsertOnlyTable, LoadCounts
from tillbook.sources.records import ORDERS, PAYOUTS, PRINT_ORDERS, PRODUCTS
from tillbook.sources.responses import (
    FULFILMENT_ENDPOINT,
    PAYOUT_ENDPOINT,
    Endpoint,
    extract_records,
    extract_rejects,
    explode_documents,
)
from tillbook.streaming.job import StreamJob
from tillbook.streaming.memory import StatefulStreamJob, recalled, with_stored_state


class FactStream(StreamJob):
    """Appends each batch's new facts, quarantines invalid input, and logs load counts covering every record.

    If ``endpoint`` is set, the input stream contains saved responses; otherwise it contains raw records.
    """

    facts: FactSpec
    endpoint: Endpoint | None = None

    @property
    def table(self) -> InsertOnlyTable:
        return self.warehouse.insert_only(self.facts.table)

    @abstractmethod
    def build(self, records: DataFrame, batch_id: int) -> DataFrame:
        """Build one fact row per key from a batch of raw records."""

    def result(self) -> DataFrame:
        return self.table.read()

    @cached_property
    def stored_elsewhere(self) -> DataFrame | None:
        """The keys already stored as pages, cached to avoid decoding the pages for every batch."""
        keys = self.facts.stored_as_pages(self.run)
        return None if keys is None else materialize(keys)

    def store(self, records: DataFrame, batch_id: int) -> LoadCounts:
        """Append the batch's facts, skipping keys that already exist."""
        table = self.facts.table_for(self.run, self.facts.source.typed(records))
        return table.load(
            self.build(records, batch_id), self.load_id(batch_id), self.stored_elsewhere
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        load_id = self.load_id(batch_id)
        if self.endpoint is None:
            input_rows, records, rejects = (
                batch,
                batch,
                self.facts.source.rejects(batch),
            )
        else:
            input_rows = materialize(explode_documents(batch, self.endpoint)).filter(
                "outcome != 'empty'"
            )
            records, rejects = extract_records(input_rows), extract_rejects(
                input_rows, self.endpoint
            )
        loaded, rejected, total = run_concurrently(
            self.run.spark,
            lambda: self.store(records, batch_id),
            lambda: self.quarantine(rejects, batch_id),
            input_rows.count,
        )
        counts = LoadCounts(
            loaded.successful,
            total - loaded.successful - rejected.total,
            rejected.total,
        )
        self.warehouse.log_load(self.name, load_id, counts)


class StatefulFactStream(StatefulStreamJob, FactStream):
    """A fact stream that looks up its table's existing keys in the state store."""

    # Orders that already have a page are still written, because the stream's state is built from the table.
    stored_elsewhere = None

    @property
    def key(self) -> str:
        return self.facts.table.key[0]

    def remembered(self) -> dict[str, Column]:
        """Map each lookup key column to the numeric expression whose minimum is kept in the state store."""
        return {self.key: lit(0)}

    def arrivals(self) -> DataFrame:
        records = super().arrivals()
        files = self.table.files
        lookups = self.facts.source.typed(records).withColumn(
            self.key, self.facts.key_of_copy(self.run)
        )
        stored = self.run.spark.readStream.schema(files.schema).parquet(
            f"{files.path}/{MONTH}=*"
        )
        return with_stored_state(records, lookups, stored, self.remembered())

    def store(self, records: DataFrame, batch_id: int) -> LoadCounts:
        if self.memory is None:
            return super().store(records, batch_id)
        facts = self.build(records, batch_id)
        existing_keys = recalled(self.memory, self.key)
        self.memory = None
        return self.table.load(
            facts, self.load_id(batch_id), existing_keys, skip_stored=False
        )


class OrderStream(StatefulFactStream):
    """Streams order facts. Customers are classified from the orders received so far, and labels are never updated."""

    name = "order_stream"
    tables = (ORDERS.table,)
    facts = ORDER_FACTS

    @cached_property
    def products(self) -> DataFrame:
        """A snapshot of the products at the start of the job."""
        return materialize(self.run.current(PRODUCTS))

    def remembered(self) -> dict[str, Column]:
        return {**super().remembered(), "customer_id": unix_micros("created_at")}

    def build(self, records: DataFrame, batch_id: int) -> DataFrame:
        existing_orders, customer_history = (
            self._stored_before(name, ORDERS.typed(records), batch_id)
            for name in self.remembered()
        )
        new_orders = materialize(
            ORDERS.first(records).join(existing_orders, "order_id", "left_anti")
        )
        return order_facts(
            new_orders,
            self.products,
            classify_customers_on_arrival(new_orders, customer_history),
        )

    def _stored_before(
        self, key_name: str, records: DataFrame, batch_id: int
    ) -> DataFrame:
        """Look up the records' ``key_name`` values in earlier loads, including the first ``created_at`` for customers."""
        key_column = col(key_name)
        if self.memory is None:
            lookup_keys = records.select(
                key_column.cast(self.facts.table.schema[key_name].dataType)
            )
            rows = self.table.narrowed_to(lookup_keys).not_written_by(
                self.load_id(batch_id)
            )
        else:
            rows = recalled(self.memory, key_name).withColumn(
                "created_at", timestamp_micros("value")
            )
        return rows.select(key_column.cast("bigint"), "created_at")


class SessionStream(StatefulFactStream):
    """Streams session facts. An order whose customer changes between versions produces one session per customer."""

    name = "session_stream"
    tables = (ORDERS.table,)
    facts = SESSION_FACTS

    def build(self, records: DataFrame, batch_id: int) -> DataFrame:
        # Attribution is expensive, so first drop the records that will not produce a session.
        orders = deduplicate_orders_by_session(
            ORDERS.usable(records), self.run.shop_domain, keep_lowest=["fetch_seq"]
        )
        return session_facts(orders, self.run.shop_domain, keep_lowest=())


class FulfilmentStream(FactStream):
    """Streams fulfilment facts from the responses for the run's shop."""

    name = "fulfilment_stream"
    tables = ("saved_responses",)
    facts = FULFILMENT_FACTS
    endpoint = FULFILMENT_ENDPOINT

    def arrivals(self) -> DataFrame:
        return self.run.shop.only(super().arrivals())

    def build(self, records: DataFrame, batch_id: int) -> DataFrame:
        return fulfilment_facts(
            PRINT_ORDERS.first(records),
            self.run.raw.table("fulfilment_catalogue"),
            self.run.shop,
        )


class PayoutStream(FactStream):
    """Streams payout facts from payout responses."""

    name = "payout_stream"
    tables = ("saved_responses",)
    facts = PAYOUT_FACTS
    endpoint = PAYOUT_ENDPOINT

    def build(self, records: DataFrame, batch_id: int) -> DataFrame:
        return payout_facts(PAYOUTS.first(records), datetime.now(UTC))
