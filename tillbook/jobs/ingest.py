"""Ingest saved API responses and merge the resulting changes into warehouse tables."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnull, lit

from tillbook.days import DaySet
from tillbook.jobs.run import Run
from tillbook.operators.calendar import collect_distinct_dates, broadcast_join_daily
from tillbook.operators.copies import first_per_key, last_per_key
from tillbook.operators.sales import ORDER_AMOUNTS, aggregate_sales_by_day
from tillbook.session import run_concurrently, materialize
from tillbook.sinks import layout
from tillbook.sinks.tables import InsertOnlyTable, UpsertTable
from tillbook.sources.records import ORDERS, PRODUCTS, RecordKind
from tillbook.sources.responses import (
    ENDPOINTS,
    ORDER_ENDPOINT,
    PRODUCT_ENDPOINT,
    Endpoint,
    extract_records,
    read_response_files,
    extract_rejects,
    explode_documents,
    write_response_files,
)


@dataclass(frozen=True)
class IngestResult:
    """All valid versions ever ingested for a record kind, and the ids seen in the latest batch."""

    kind: RecordKind
    copies: InsertOnlyTable
    ids: DataFrame

    def read(self, only_met: bool = False) -> DataFrame:
        """Return the latest raw version of each record, with its ``copy_count``."""
        versions = (
            self.copies.narrowed_to(self.ids) if only_met else self.copies
        ).read()
        version_counts = versions.groupBy(self.kind.id_field).agg(
            count("*").alias("copy_count")
        )
        return last_per_key(versions, [self.kind.id_field], self.copies.key).join(
            version_counts, self.kind.id_field, "left"
        )


def ingest(run: Run, responses: DataFrame, endpoint: Endpoint) -> IngestResult:
    """Load the records in the responses for downstream jobs to read, and log the outcome of each fetch.

    Each record version is stored once, keyed by its position in the arrival sequence, so ingestion is idempotent
    and order-independent. Response bodies are parsed once, and invalid data is quarantined.
    """
    kind, warehouse = endpoint.kind, run.warehouse
    documents = materialize(explode_documents(responses, endpoint))
    table = warehouse.insert_only(layout.build_ingested_spec(kind))
    valid_records = kind.accepted(extract_records(documents))
    fetches = documents.select("fetch_seq", "fetched_at", "outcome").distinct()

    def insert_new_rows(target: InsertOnlyTable, df: DataFrame) -> None:
        target.narrowed_to(fetches.select("fetch_seq")).load(df, run.run_id)

    run_concurrently(
        run.spark,
        lambda: insert_new_rows(
            table, first_per_key(valid_records, table.key, ["fetched_at"])
        ),
        lambda: insert_new_rows(
            warehouse.insert_only(layout.build_fetch_log_spec(kind)), fetches
        ),
        lambda: insert_new_rows(
            warehouse.quarantine(f"{endpoint.name}_responses"),
            extract_rejects(documents, endpoint),
        ),
    )
    run.forget_records()
    return IngestResult(kind, table, valid_records.select(kind.id_field))


def ingest_all(
    run: Run, responses: DataFrame, endpoints: Iterable[Endpoint] = ENDPOINTS.values()
) -> None:
    """Ingest the responses of several endpoints concurrently."""
    run_concurrently(
        run.spark,
        *(partial(ingest, run, responses, endpoint) for endpoint in endpoints),
    )


def archived(run: Run, name: str, responses: DataFrame) -> DataFrame:
    """Archive the responses as JSON Lines in the warehouse and read them back."""
    archive_path = run.warehouse.path("responses", name)
    write_response_files(responses, archive_path)
    return read_response_files(run.spark, archive_path)


def ingest_and_get_latest(
    run: Run, responses: DataFrame, endpoint: Endpoint
) -> DataFrame:
    """Ingest the responses and return the latest known version of each record in them."""
    return ingest(run, responses, endpoint).read(only_met=True)


def merge_products(run: Run, responses: DataFrame) -> UpsertTable:
    """Seed the product table from the raw products, then upsert the responses, replacing whole rows."""
    table = run.warehouse.revised(layout.CURRENT_PRODUCTS)
    incoming, _ = run_concurrently(
        run.spark,
        lambda: PRODUCTS.typed(ingest_and_get_latest(run, responses, PRODUCT_ENDPOINT)),
        lambda: table.seed(run.raw.products().withColumn("origin", lit("table"))),
    )
    incoming = incoming.withColumn("origin", lit("response")).select(
        table.spec.schema.names
    )
    table.merge(incoming.subtract(table.read()))
    return table


def seed_orders(run: Run) -> UpsertTable:
    """Return the table of current orders with all their fields, seeding it from the raw orders if needed."""
    table = run.warehouse.revised(layout.CURRENT_ORDERS)
    if not table.is_seeded:
        latest_orders = last_per_key(
            ORDERS.accepted(run.raw.copies(ORDERS)), table.key, ["fetch_seq"]
        )
        table.seed(
            latest_orders.withColumns(
                {"business_date": ORDERS.business_date, "change": lit("kept")}
            )
        )
    return table


def upsert_orders(table: UpsertTable, incoming: DataFrame) -> None:
    """Insert new orders and fully replace existing ones. ``incoming`` comes from ``ingest_and_get_latest``."""
    existing = table.read(matching=incoming.select(table.key)).select(
        *table.key, lit("updated").alias("change")
    )
    changes = incoming.join(existing, table.key, "left").fillna({"change": "inserted"})
    table.merge(changes.withColumn("business_date", ORDERS.business_date))


def seed_daily_sales(run: Run) -> UpsertTable:
    """Return the daily sales table, seeding it from the raw orders if needed."""
    table = run.warehouse.revised(layout.DAILY_SALES)
    if not table.is_seeded:
        table.seed(
            aggregate_sales_by_day(run.raw.orders()).withColumn("refreshed", lit(False))
        )
    return table


def refresh_changed_days(
    daily_sales: UpsertTable, orders: UpsertTable, incoming: DataFrame
) -> None:
    """Recompute daily sales for the dates of the raw ``incoming`` orders and of the stored ``orders`` they replace.

    Replaced orders are looked up by id, and amounts are read only from the months containing affected dates.
    Call this before merging ``incoming`` into ``orders``, since the merge overwrites each order's previous
    date. Days with no remaining orders are deleted.
    """
    columns = ("order_id", "business_date", *ORDER_AMOUNTS)
    date = col("business_date").alias("date")
    incoming = materialize(ORDERS.typed(incoming).select(*columns))
    replaced = orders.read(
        matching=incoming.select(col("order_id").alias(ORDERS.id_field))
    )
    affected_days = materialize(
        incoming.select(date).union(replaced.select(date)).distinct()
    )
    if not (dates := collect_distinct_dates(affected_days)):
        return
    unchanged = (
        ORDERS.typed(orders.on_days(DaySet.of(dates)))
        .select(*columns)
        .join(incoming, "order_id", "left_anti")
    )
    changes = broadcast_join_daily(
        affected_days, aggregate_sales_by_day(unchanged.unionByName(incoming))
    ).withColumn("refreshed", lit(True))
    daily_sales.merge(changes, remove=isnull("order_count"))


def update_orders_and_sales(run: Run, responses: DataFrame) -> None:
    """Merge the order responses into the current orders and daily sales tables."""
    orders, daily_sales, incoming = run_concurrently(
        run.spark,
        lambda: seed_orders(run),
        lambda: seed_daily_sales(run),
        lambda: materialize(ingest_and_get_latest(run, responses, ORDER_ENDPOINT)),
    )
    refresh_changed_days(daily_sales, orders, incoming)
    upsert_orders(orders, incoming)
