"""The four fact jobs. Loads are insert-only: each record is written once, as of load time, and never updated."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tillbook.jobs.run import Run
from tillbook.operators.customers import with_customer_type
from tillbook.operators.fulfilment import fulfilment_facts
from tillbook.operators.orders import order_facts
from tillbook.operators.payouts import payout_facts, aggregate_payouts
from tillbook.operators.products import prune_line_items
from tillbook.operators.sales import daily_order_summary
from tillbook.operators.selection import ROW_ADDRESS_COLUMNS, RowSelection
from tillbook.operators.sessions import (
    session_facts,
    session_id,
    deduplicate_orders_by_session,
)
from tillbook.session import run_concurrently, materialize
from tillbook.sinks import layout
from tillbook.sinks.tables import InsertOnlyTable, LoadCounts, TableSpec
from tillbook.sources.records import ORDERS, PAYOUTS, PRINT_ORDERS, PRODUCTS, RecordKind


@dataclass(frozen=True)
class FactSpec:
    """A fact table, its source records, and the report whose pages count as already loaded rows.

    ``key`` derives the table key from a typed record version, if the key is not simply the record id.

    If ``build_chosen`` is set, a backfill finds new keys using a narrow projection of the records and builds facts only
    for those. If records can share a key, ``one_per_key`` deduplicates the projection by key and adds the key column.
    """

    table: TableSpec
    source: RecordKind
    build: Callable[[Run], DataFrame]
    report: str | None = None
    key: Callable[[Run], Column] | None = None
    build_chosen: Callable[[Run, RowSelection], DataFrame] | None = None
    one_per_key: Callable[[Run, DataFrame], DataFrame] | None = None

    def own(self, run: Run, df: DataFrame) -> DataFrame:
        """Filter rows to the run's shop if they have a ``shop_id`` column."""
        return run.shop.only(df) if "shop_id" in df.columns else df

    def key_of_copy(self, run: Run) -> Column:
        """Return the expression that derives the table key from a typed record version."""
        return self.key(run) if self.key else col(self.source.key).cast("string")

    def table_for(self, run: Run, records: DataFrame) -> InsertOnlyTable:
        """Return the fact table, restricted to the keys that the given typed records can produce."""
        return run.warehouse.insert_only(self.table).narrowed_to(
            records.select(self.key_of_copy(run))
        )

    def stored_as_pages(self, run: Run) -> DataFrame | None:
        return run.raw.stored_keys(self.report) if self.report else None

    def without_pages(self, run: Run) -> DataFrame:
        """Return the facts in the run's date range that have no existing report page."""
        facts = self.build(run)
        page_keys = self.stored_as_pages(run)
        return (
            facts
            if page_keys is None
            else facts.join(page_keys, page_keys.columns, "left_anti")
        )

    def load(self, run: Run) -> LoadCounts:
        """Build the facts for the run's date range and insert the new ones."""

        def insert_new_facts() -> LoadCounts:
            if run.days.bounded or self.build_chosen is None:
                return self.store(
                    run,
                    self.build(run),
                    run.records(self.source) if run.days.bounded else None,
                )
            narrow_records = self.own(run, run.outlines(self.source))
            candidates = (
                self.one_per_key(run, narrow_records)
                if self.one_per_key
                else narrow_records
            )
            return self.store_missing(
                run, candidates, partial(self.build_chosen, run), None
            )

        counts, _ = run_concurrently(
            run.spark, insert_new_facts, lambda: run.quarantine(self.source)
        )
        return counts

    def store(
        self, run: Run, facts: DataFrame, records: DataFrame | None
    ) -> LoadCounts:
        """Append the new facts and log the load.

        Invalid record versions in the date range count as failed, regardless of which job quarantined them.
        If the source ``records`` are given, only their keys are looked up.
        """
        return self._logged(
            run,
            records,
            lambda table: table.load(facts, run.run_id, self.stored_as_pages(run)),
        )

    def store_missing(
        self,
        run: Run,
        candidates: DataFrame,
        build: Callable[[RowSelection], DataFrame],
        records: DataFrame | None,
    ) -> LoadCounts:
        """Like ``store``, but take one narrow candidate row per key and build facts only for new keys."""
        keys = candidates.select(
            *(col(name).cast("string") for name in self.table.key), *ROW_ADDRESS_COLUMNS
        )
        page_keys = self.stored_as_pages(run)
        return self._logged(
            run,
            records,
            lambda table: table.load_missing(keys, build, run.run_id, page_keys),
        )

    def _logged(
        self,
        run: Run,
        records: DataFrame | None,
        load: Callable[[InsertOnlyTable], LoadCounts],
    ) -> LoadCounts:
        table = (
            run.warehouse.insert_only(self.table)
            if records is None
            else self.table_for(run, records)
        )
        counts, rejected_count = run_concurrently(
            run.spark,
            lambda: load(table),
            lambda: self.own(run, run.quarantine(self.source))
            .select("fetch_seq")
            .distinct()
            .count(),
        )
        return run.warehouse.log_load(
            self.table.name,
            run.run_id,
            replace(counts, failed=counts.failed + rejected_count),
        )


def _build_order_facts(run: Run) -> DataFrame:
    orders, products = run_concurrently(
        run.spark,
        lambda: run.records(ORDERS, reread=True),
        lambda: materialize(run.current(PRODUCTS)),
    )
    customer_types = with_customer_type(run.order_history(reread=True)).filter(
        run.days.covers("business_date")
    )
    return order_facts(orders, products, customer_types)


def _build_session_facts(run: Run) -> DataFrame:
    return session_facts(run.records(ORDERS), run.shop_domain)


def _build_fulfilment_facts(run: Run) -> DataFrame:
    return fulfilment_facts(
        run.records(PRINT_ORDERS, reread=True),
        run.raw.table("fulfilment_catalogue"),
        run.shop,
    )


def _build_payout_facts(run: Run) -> DataFrame:
    return payout_facts(run.records(PAYOUTS), run.started_at)


def read_selected_orders(run: Run, selection: RowSelection) -> DataFrame:
    """Read and materialize the selected orders, dropping the columns that order facts do not use."""
    unused_columns = (
        "landing_site",
        "referring_site",
        "source_name",
        "shipping_lines",
        "refunds",
        "refund_total",
    )
    return _materialize(run.in_full(ORDERS, selection).drop(*unused_columns))


def _materialize(records: DataFrame) -> DataFrame:
    """Prune and materialize records, since a by-day build scans them for products, day boundaries and the join."""
    return materialize(prune_line_items(records).drop("fetch_seq", "fetched_at"))


def _build_selected_order_facts(run: Run, selection: RowSelection) -> DataFrame:
    customer_types = selection.among(with_customer_type(run.outlines(ORDERS)))
    return order_facts(
        read_selected_orders(run, selection),
        run.current(PRODUCTS),
        customer_types,
        by_day=True,
    )


def _build_selected_session_facts(run: Run, selection: RowSelection) -> DataFrame:
    return session_facts(
        run.in_full(ORDERS, selection), run.shop_domain, keep_lowest=()
    )


def _build_selected_fulfilment_facts(run: Run, selection: RowSelection) -> DataFrame:
    print_orders = run.shop.only(run.in_full(PRINT_ORDERS, selection)).drop(
        "total_price", "total_shipping", "total_tax"
    )
    return fulfilment_facts(
        _materialize(print_orders),
        run.raw.table("fulfilment_catalogue"),
        run.shop,
        by_day=True,
    )


ORDER_FACTS = FactSpec(
    layout.ORDER_FACTS,
    ORDERS,
    _build_order_facts,
    report="orders",
    build_chosen=_build_selected_order_facts,
)
SESSION_FACTS = FactSpec(
    layout.SESSION_FACTS,
    ORDERS,
    _build_session_facts,
    key=lambda run: session_id(run.shop_domain),
    build_chosen=_build_selected_session_facts,
    one_per_key=lambda run, orders: deduplicate_orders_by_session(
        orders, run.shop_domain
    ),
)
FULFILMENT_FACTS = FactSpec(
    layout.FULFILMENT_FACTS,
    PRINT_ORDERS,
    _build_fulfilment_facts,
    report="fulfilment",
    build_chosen=_build_selected_fulfilment_facts,
)
PAYOUT_FACTS = FactSpec(
    layout.PAYOUT_FACTS, PAYOUTS, _build_payout_facts, report="payouts"
)


def load_order_facts(run: Run) -> LoadCounts:
    """Insert new order facts for the run's date range and upsert each day's order count, revenue and average."""
    summary_table = run.warehouse.revised(layout.DAILY_ORDER_SUMMARY)
    daily_summary = daily_order_summary(
        run.records(ORDERS) if run.days.bounded else run.outlines(ORDERS)
    )
    counts, _ = run_concurrently(
        run.spark,
        lambda: ORDER_FACTS.load(run),
        lambda: summary_table.merge(daily_summary),
    )
    return counts


def load_session_facts(run: Run) -> LoadCounts:
    """Load one attributed session per order in the run's date range and add the new keys to the key index."""
    counts = SESSION_FACTS.load(run)
    run.warehouse.insert_only(layout.SESSION_FACTS).index.update()
    return counts


def load_fulfilment_facts(run: Run) -> LoadCounts:
    """Load cost, margin and lead time for new print orders in the run's shop and date range."""
    return FULFILMENT_FACTS.load(run)


def load_payout_facts(run: Run) -> LoadCounts:
    """Insert new payouts for the run's date range and upsert their totals per currency."""
    counts = PAYOUT_FACTS.load(run)
    inserted_payouts = run.warehouse.insert_only(layout.PAYOUT_FACTS).written_by(
        run.run_id
    )
    totals = aggregate_payouts(inserted_payouts).withColumn("run_id", lit(run.run_id))
    run.warehouse.revised(layout.LOADED_PAYOUT_TOTALS).merge(totals)
    return counts
