"""Access to the raw tables that all downstream data is derived from."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit
from pyspark.sql.types import StructType

from tillbook.days import ALL_DAYS, DayRange
from tillbook.functions.documents import allow_duplicate_json_keys
from tillbook.operators.copies import last_per_key
from tillbook.operators.fulfilment import Shop, choose_shop
from tillbook.operators.selection import (
    ROW_ADDRESS_COLUMNS,
    RowSelection,
    with_row_address,
)
from tillbook.session import run_concurrently, materialize
from tillbook.sinks import layout
from tillbook.sinks.folders import ParquetDataset
from tillbook.sinks.tables import InsertOnlyTable
from tillbook.sinks.wanted import LookupKeys
from tillbook.sinks.warehouse import Warehouse
from tillbook.sources import ads, pages, rates
from tillbook.sources.records import (
    ORDERS,
    PAYOUTS,
    POSITION,
    PRINT_ORDERS,
    PRODUCTS,
    RecordKind,
)
from tillbook.sources.schemas import RAW_TABLES


class WithWarehouse(NamedTuple):
    """A raw table directory combined with a warehouse, whose ingested records and stored KPIs are also read.

    Queries given the same ``RawData.screened`` result reuse it instead of each validating and deduplicating the raw tables.
    """

    raw: str
    warehouse: str
    screened: Mapping[RecordKind, DataFrame] | None = None


type DataDir = str | WithWarehouse


@dataclass(frozen=True)
class RawData:
    """Read-only access to a directory with one Parquet file or subdirectory, ``<table>.parquet``, per raw table."""

    spark: SparkSession
    folder: DataDir

    def __post_init__(self) -> None:
        allow_duplicate_json_keys(self.spark)

    @property
    def warehouse(self) -> Warehouse | None:
        return (
            Warehouse(self.spark, self.folder.warehouse)
            if isinstance(self.folder, WithWarehouse)
            else None
        )

    @property
    def raw_folder(self) -> str:
        return (
            self.folder.raw if isinstance(self.folder, WithWarehouse) else self.folder
        )

    def path(self, name: str) -> str:
        return f"{self.raw_folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a raw table as is, using its declared schema."""
        return self.spark.read.schema(RAW_TABLES[name]).parquet(self.path(name))

    def copies(self, kind: RecordKind) -> DataFrame:
        """Return all record versions in the raw table for ``kind``, including invalid ones."""
        return self.table(kind.table)

    def folders(
        self, kind: RecordKind, extra_warehouse: Warehouse | None = None
    ) -> list[ParquetDataset]:
        """Return all datasets that ``current`` reads record versions from."""
        raw_dataset = ParquetDataset(
            self.spark,
            self.path(kind.table),
            StructType.fromDDL(RAW_TABLES[kind.table]),
        )
        return [
            raw_dataset,
            *(table.files for table in self._ingested(kind, extra_warehouse)),
        ]

    def current(
        self,
        kind: RecordKind,
        is_near: Column | None = None,
        extra_warehouse: Warehouse | None = None,
    ) -> DataFrame:
        """Return the current records for all dates, or only those whose raw fields match ``is_near``.

        A record ingested from saved responses, into either this source's warehouse or ``extra_warehouse``,
        overrides the raw table record with the same ID.
        """
        raw_df = self.copies(kind)
        ingested_tables = self._ingested(kind, extra_warehouse)
        get_current = (
            kind.current
            if is_near is None
            else partial(kind.current_among, is_near=is_near)
        )
        precomputed = (
            self.folder.screened
            if isinstance(self.folder, WithWarehouse) and is_near is None
            else None
        )
        current_raw_df = (
            precomputed[kind]
            if precomputed and kind in precomputed
            else get_current(raw_df)
        )
        if not ingested_tables:
            return current_raw_df
        overrides_df = ingested_df = reduce(
            DataFrame.union, (table.read() for table in ingested_tables)
        )
        if is_near is not None:
            overrides_df = LookupKeys(
                raw_df.filter(is_near).select(kind.id_field)
            ).among(ingested_df)
        raw_only_df = current_raw_df.join(
            overrides_df.select(col(kind.id_field).alias(kind.key)),
            kind.key,
            "left_anti",
        )
        return raw_only_df.unionByName(
            get_current(ingested_df).select(raw_only_df.columns)
        )

    def screened(
        self, columns: Mapping[RecordKind, Sequence[str]]
    ) -> dict[RecordKind, DataFrame]:
        """Materialize the key and given columns of each raw table's current records.

        Ingested records are excluded, so later ingestion cannot make the result stale.
        """
        current_dfs = (
            kind.current(self.copies(kind)).select(kind.key, *names)
            for kind, names in columns.items()
        )
        materialized_dfs = run_concurrently(
            self.spark, *(partial(materialize, df) for df in current_dfs)
        )
        return dict(zip(columns, materialized_dfs, strict=True))

    def addressed(
        self, kind: RecordKind, extra_warehouse: Warehouse | None = None
    ) -> DataFrame:
        """Return the ``current`` records for all dates, each with the ``ROW_ADDRESS_COLUMNS`` of its source row."""
        valid_df = kind.usable(
            self._addressed_copies(kind, extra_warehouse)
        ).withColumn("is_ingested", isnotnull(POSITION))
        return last_per_key(
            valid_df, [kind.key], ["is_ingested", "fetch_seq", POSITION]
        ).drop("is_ingested", POSITION)

    def chosen(
        self,
        kind: RecordKind,
        selection: RowSelection,
        extra_warehouse: Warehouse | None = None,
    ) -> DataFrame:
        """Return the typed records at the selected row addresses. They must be valid, as they are not revalidated."""
        return kind.typed(
            selection.among(self._addressed_copies(kind, extra_warehouse)).drop(
                POSITION, *ROW_ADDRESS_COLUMNS
            )
        )

    def _addressed_copies(
        self, kind: RecordKind, extra_warehouse: Warehouse | None
    ) -> DataFrame:
        raw_df = with_row_address(self.copies(kind)).withColumn(
            POSITION, lit(None).cast("int")
        )
        ingested_dfs = (
            with_row_address(table.read())
            for table in self._ingested(kind, extra_warehouse)
        )
        return reduce(DataFrame.unionByName, ingested_dfs, raw_df)

    def on_days(
        self, kind: RecordKind, days: DayRange, extra_warehouse: Warehouse | None = None
    ) -> DataFrame:
        """Return the current records whose business date is in the given range."""
        is_near = kind.written_near(days) if days.bounded else None
        return self.current(kind, is_near, extra_warehouse).filter(
            days.covers("business_date")
        )

    def _ingested(
        self, kind: RecordKind, extra_warehouse: Warehouse | None
    ) -> list[InsertOnlyTable]:
        warehouses = {
            warehouse.folder: warehouse
            for warehouse in (self.warehouse, extra_warehouse)
            if warehouse
        }
        tables = (
            warehouse.insert_only(layout.build_ingested_spec(kind))
            for warehouse in warehouses.values()
        )
        return [table for table in tables if table.files.exists()]

    def orders(self, days: DayRange = ALL_DAYS) -> DataFrame:
        """Return the current store orders."""
        return self.on_days(ORDERS, days)

    def products(self) -> DataFrame:
        """Return the current products."""
        return self.current(PRODUCTS)

    def print_orders(self, days: DayRange = ALL_DAYS) -> DataFrame:
        """Return the current print orders for all shops."""
        return self.on_days(PRINT_ORDERS, days)

    def shop(self, shop_id: int | None = None) -> Shop:
        """Return the fulfilment shop with the given ID, defaulting to the first one listed."""
        return choose_shop(self.table("fulfilment_shops"), shop_id)

    def payouts(self, days: DayRange = ALL_DAYS) -> DataFrame:
        """Return the current payouts."""
        return self.on_days(PAYOUTS, days)

    def ad_days(self) -> DataFrame:
        """Return the latest valid ad metrics for each day."""
        return ads.daily_ad_metrics(self.table("ad_responses"))

    def quotes(self) -> DataFrame:
        """Return the EUR exchange rate for each day that has a quote."""
        return rates.get_latest_daily_quotes(self.table("fx_responses"))

    def stored_kpis(self) -> DataFrame:
        """Return the latest KPI page for each date stored by earlier runs."""
        return pages.get_latest_kpis(pages.decode_kpi_pages(self.table("kpi_pages")))

    def stored_kpi_dates(self) -> DataFrame:
        """Return the dates treated as already stored because a KPI page has a matching title."""
        return pages.stored_kpi_dates(self.table("kpi_pages"))

    def stored_keys(self, report: str) -> DataFrame:
        """Return the keys of the report pages stored by earlier runs."""
        return pages.stored_keys(self.table("fact_pages"), report)
