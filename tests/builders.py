"""Builders for raw test records. All people, addresses and ids in the tests are fictitious."""

from __future__ import annotations

import json
import shutil
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.operators.payouts import GLOBAL_ID_PREFIX
from tillbook.sources.raw import RawData
from tillbook.sources.schemas import RAW_TABLES

NOON = "2025-08-06T12:00:00+02:00"
SHOP = {"id": 1, "title": "Main", "list_position": 0}


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_df(spark: SparkSession, schema_ddl: str, rows: list[tuple]) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_raw_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write all raw tables as Parquet. ``fetch_seq`` follows input order unless a row sets it explicitly."""
    for name, schema_ddl in RAW_TABLES.items():
        timestamps = {
            "fetched_at": utc("2025-08-06 12:00"),
            "created_time": utc("2025-08-06 12:00"),
        }
        input_rows = tables.get(name, [SHOP] if name == "fulfilment_shops" else [])
        rows = [
            {"fetch_seq": n, "page_id": f"page-{n:04}", **timestamps, **row}
            for n, row in enumerate(input_rows, 1)
        ]
        schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def in_parts(raw: RawData) -> RawData:
    """A copy in which each table is a folder with the file ``first.parquet``, to which more can be added."""
    for name in RAW_TABLES:
        (table_dir := Path(raw.folder, "in_parts", f"{name}.parquet")).mkdir(
            parents=True
        )
        shutil.copy(raw.path(name), table_dir / "first.parquet")
    return RawData(raw.spark, f"{raw.folder}/in_parts")


def order(
    order_id, created_at=NOON, total="10.00", customer_id=None, products=(), **fields
) -> dict:
    return {
        "id": order_id,
        "created_at": created_at,
        "total_price": total,
        "subtotal_price": total,
        "customer": None if customer_id is None else {"id": customer_id},
        "line_items": [{"product_id": product_id} for product_id in products],
        **fields,
    }


def shipping(*prices) -> list[dict]:
    return [{"price": price} for price in prices]


def make_refund(*subtotals) -> dict:
    return {"refund_line_items": [{"subtotal": subtotal} for subtotal in subtotals]}


def print_order(order_id, created_at=NOON, link=None, lines=(), **fields) -> dict:
    return {
        "shop_id": SHOP["id"],
        "id": order_id,
        "created_at": created_at,
        "metadata": {"shop_order_id": link},
        "line_items": list(lines),
        **fields,
    }


def payout(
    payout_id, issued_at=NOON, gross="100.00", fee="5.00", currency="EUR", **fields
) -> dict:
    return {
        "id": f"{GLOBAL_ID_PREFIX}{payout_id}",
        "legacy_resource_id": payout_id,
        "issued_at": issued_at,
        "net": {"amount": "0"},
        "summary": {
            "charges_gross": {"amount": gross, "currency_code": currency},
            "charges_fee": {"amount": fee},
        },
        **fields,
    }


def response(endpoint: str, body: object, **fields) -> dict:
    """Build a saved API response. A string or None body is used as is; any other value is serialised as JSON."""
    return {"endpoint": endpoint, "body": _text(body), **fields}


def make_daily_response(request_date: str, body: object) -> dict:
    return {"request_date": date.fromisoformat(request_date), "body": _text(body)}


def title(text: object) -> dict:
    return {"title": [{"text": {"content": text}}]}


def page(properties: object, **fields) -> dict:
    return {"properties_json": _text(properties), **fields}


def kpi_page(day: str, metrics: dict[str, object], **fields) -> dict:
    page_title = title(date.fromisoformat(day[:10]).strftime("KPIs for %B %d, %Y"))
    metric_properties = {label: {"number": value} for label, value in metrics.items()}
    return page(
        {"ID": page_title, "Date": {"date": {"start": day}}, **metric_properties},
        **fields,
    )


def _text(body: object) -> str | None:
    return body if body is None or isinstance(body, str) else json.dumps(body)
