"""Export tables as report pages: JSON Lines with one page of labelled, typed properties per line."""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    current_timestamp,
    explode,
    get,
    isnotnull,
    lit,
    split,
    struct,
    substring,
    when,
)
from pyspark.sql.types import StructType

from tillbook.days import ALL_DAYS, DayRange
from tillbook.files import exists, list_dir
from tillbook.functions.money import MONEY_TYPE
from tillbook.functions.text import first_match, map_lookup
from tillbook.operators.calendar import broadcast_join_daily
from tillbook.operators.copies import last_per_key
from tillbook.session import materialize
from tillbook.sinks.folders import ParquetDataset
from tillbook.sinks.tables import LOAD_ID, InsertOnlyTable, LoadCounts
from tillbook.sources.pages import PROPERTY_TYPES, property_value

_KEY_SEPARATOR = "|"
_EXPORT = "export"
_DAY = "business_date"


@dataclass(frozen=True)
class Property:
    """A labelled page property. Its ``value`` is a column name or a function that builds a column."""

    label: str
    kind: str
    value: str | Callable[[], Column]
    number_type: str = MONEY_TYPE

    @property
    def field(self) -> str:
        content_type = (
            self.number_type if self.kind == "number" else PROPERTY_TYPES[self.kind]
        )
        return f"`{self.label}` struct<`{self.kind}` {content_type}>"

    def encoded(self, explicit_null: bool) -> Column:
        value = col(self.value) if isinstance(self.value, str) else self.value()
        has_value = isnotnull(value)
        content = self._content(value)
        if explicit_null:
            return _wrap_in_struct(self.kind, when(has_value, content)).alias(
                self.label
            )
        return when(has_value, _wrap_in_struct(self.kind, content)).alias(self.label)

    def _content(self, value: Column) -> Column:
        match self.kind:
            case "title" | "rich_text":
                return array(
                    _wrap_in_struct(
                        "text", _wrap_in_struct("content", value.cast("string"))
                    )
                )
            case "select":
                return _wrap_in_struct("name", value)
            case "multi_select":
                return arrays_zip(value).cast(PROPERTY_TYPES["multi_select"])
            case "date":
                return _wrap_in_struct("start", value.cast("string"))
        return value


def _wrap_in_struct(name: str, value: Column) -> Column:
    return struct(value.alias(name))


@dataclass(frozen=True)
class Report:
    """Mapping from table rows to report pages.

    ``key`` maps the table's key columns to their types; their values are concatenated to form ``page_id``. Null
    properties are omitted unless ``explicit_nulls`` is set. A report whose key starts with ``date`` has a few pages
    per day and is revisable. Rows of all other reports have an immutable ``business_date``.
    """

    name: str
    key: dict[str, str]
    properties: tuple[Property, ...]
    explicit_nulls: bool = False
    number_type: str = MONEY_TYPE

    @property
    def is_revisable(self) -> bool:
        return next(iter(self.key)) == "date"


class PageFiles:
    """Reads and writes the exported pages of one report.

    Each export writes a numbered directory under ``pages``, to be uploaded in order. Its page ids are then added to
    a Parquet ``index``, so later exports need not read any pages; the next export recovers from a crash between the
    two steps. For reports that grow with order volume, the index is partitioned by month like the source table. A
    page is re-exported only when revised, and is marked ``archived`` if its row was removed.
    """

    def __init__(self, spark: SparkSession, path: str, report: Report) -> None:
        self.spark = spark
        self.report = report
        fields = ", ".join(prop.field for prop in report.properties)
        self._columns = f"page_id string, report string, created_time timestamp, properties struct<{fields}>"
        metadata_ddl = f"{LOAD_ID} string, " + (
            "archived boolean" if report.is_revisable else f"{_DAY} date"
        )
        self.files = ParquetDataset(
            spark,
            f"{path}/pages",
            StructType.fromDDL(f"{self._columns}, {metadata_ddl}"),
            file_format="json",
            write_options={"ignoreNullFields": not report.explicit_nulls},
        )
        index_schema = StructType.fromDDL(
            f"page_id string, {LOAD_ID} string, {_DAY} date"
        )
        self.index = ParquetDataset(
            spark,
            f"{path}/index",
            index_schema,
            dated_by=None if report.is_revisable else _DAY,
        )
        self.definition = ParquetDataset(
            spark,
            f"{path}/definition",
            StructType.fromDDL("value string"),
            file_format="text",
        )

    def define(self) -> None:
        """Write the report's property labels and kinds if missing. The page store creates its table from them."""
        if not self.definition.exists() or self.definition.read().isEmpty():
            kinds = {prop.label: {prop.kind: {}} for prop in self.report.properties}
            definition_json = json.dumps(
                {"report": self.report.name, "properties": kinds}
            )
            self.definition.append(
                self.spark.range(1, numPartitions=1).select(
                    lit(definition_json).alias("value")
                )
            )

    def write(
        self, df: DataFrame, load_id: str, days: DayRange = ALL_DAYS
    ) -> LoadCounts:
        """Write a page for each row not yet exported. Only pages in ``days``, which must cover ``df``, are checked."""
        target = InsertOnlyTable(self._next_export(), ["page_id"])
        pages = self._pages(df)
        exported = (
            replace(self.index, days=days).read() if self.index.exists() else None
        )
        counts = target.narrowed_to(pages.select("page_id")).load(
            pages, load_id, exported
        )
        self._index_last_export()
        return counts

    def revise(self, days: DataFrame, df: DataFrame, load_id: str) -> None:
        """Upsert or archive the pages for ``days`` to match ``df``. Does nothing if the report was never exported."""
        if not self.files.exists():
            return
        dated_pages = self._read(self._columns).withColumn(
            "date", substring("page_id", 1, 10).cast("date")
        )
        current = broadcast_join_daily(dated_pages, days, "left_semi").drop("date")
        incoming = self._pages(df).withColumn(
            "properties", col("properties").cast(current.schema[-1].dataType)
        )
        archived = current.join(incoming, "page_id", "left_anti").withColumn(
            "archived", lit(True)
        )
        upserts = incoming.join(current, ["page_id", "properties"], "left_anti")
        metadata_cols = {"created_time": current_timestamp(), LOAD_ID: lit(load_id)}
        revisions = materialize(
            upserts.unionByName(archived).withColumns(metadata_cols)
        )
        if not revisions.isEmpty():
            self._next_export().append(revisions)
            self._index_last_export()

    def as_stored_pages(self) -> DataFrame:
        """Return the pages in the format that ``tillbook.sources.pages`` decodes."""
        pages = self._read(
            "page_id string, report string, created_time timestamp, properties string"
        )
        return pages.withColumnRenamed("properties", "properties_json")

    def properties(self) -> DataFrame:
        """Return one row per page and property, with the property's kind and its text, number or list value."""
        kind_by_label = {prop.label: prop.kind for prop in self.report.properties}
        kinds = list(dict.fromkeys(kind_by_label.values()))
        type_by_kind = {**PROPERTY_TYPES, "number": self.report.number_type}
        kind_fields_ddl = ", ".join(f"`{kind}` {type_by_kind[kind]}" for kind in kinds)
        pages = self._read(
            f"page_id string, properties map<string, struct<{kind_fields_ddl}>>"
        )

        key_parts = split("page_id", f"[{_KEY_SEPARATOR}]", len(self.report.key))
        keys = [
            get(key_parts, i).cast(dtype).alias(name)
            for i, (name, dtype) in enumerate(self.report.key.items())
        ]
        content = col("content")
        values = {kind: property_value(content, kind) for kind in kinds}
        detected_kind = first_match((content[kind].isNotNull(), kind) for kind in kinds)
        number_value = values.pop("number")
        list_value = values.pop("multi_select", None)
        return (
            pages.select(*keys, "properties")
            .select(
                *self.report.key, explode("properties").alias("property", "content")
            )
            .select(
                *self.report.key,
                "property",
                coalesce(detected_kind, map_lookup("property", kind_by_label)).alias(
                    "kind"
                ),
                coalesce(*(value.cast("string") for value in values.values())).alias(
                    "text_value"
                ),
                number_value.alias("number_value"),
                *([] if list_value is None else [list_value.alias("list_value")]),
            )
        )

    def _pages(self, df: DataFrame) -> DataFrame:
        properties = (
            prop.encoded(self.report.explicit_nulls) for prop in self.report.properties
        )
        return df.select(
            concat_ws(_KEY_SEPARATOR, *self.report.key).alias("page_id"),
            lit(self.report.name).alias("report"),
            current_timestamp().alias("created_time"),
            struct(*properties).alias("properties"),
            lit(None).alias("archived") if self.report.is_revisable else _DAY,
        )

    def _read(self, ddl: str) -> DataFrame:
        """Read the latest version of each page, excluding archived pages."""
        if not self.report.is_revisable:
            return replace(self.files, schema=StructType.fromDDL(ddl)).read()
        versions = replace(
            self.files,
            schema=StructType.fromDDL(f"{ddl}, archived boolean, {_EXPORT} int"),
        ).read()
        return (
            last_per_key(versions, ["page_id"], [_EXPORT])
            .filter("archived IS NULL")
            .drop("archived", _EXPORT)
        )

    def _next_export(self) -> ParquetDataset:
        return replace(
            self.files,
            path=f"{self.files.path}/{_EXPORT}={self._index_last_export() + 1:06}",
        )

    def _index_last_export(self) -> int:
        """Index the latest export if it is not yet indexed and return its number, or 0 if there are no exports."""
        exports = [
            name
            for name in list_dir(self.spark, self.files.path)
            if name.startswith(_EXPORT)
        ]
        if not exports:
            return 0
        export_index = replace(self.index, path=f"{self.index.path}/{exports[-1]}")
        if not exists(self.spark, f"{export_index.path}/_SUCCESS"):
            pages = replace(
                self.files,
                path=f"{self.files.path}/{exports[-1]}",
                schema=export_index.schema,
            )
            export_index.append(export_index.arranged(pages.read()))
        return int(exports[-1].partition("=")[2])
