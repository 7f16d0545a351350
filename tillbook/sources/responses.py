"""Saved API responses: classifying fetch outcomes and extracting documents from response bodies."""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    count,
    date_sub,
    expr,
    from_json,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    struct,
    substring_index,
    when,
    xxhash64,
)

from tillbook.functions.documents import (
    evaluate_once,
    extract,
    is_complete,
    quote_json_numbers,
    parse_document,
    allow_duplicate_json_keys,
)
from tillbook.functions.text import first_match, default_if_null
from tillbook.functions.times import to_local_date
from tillbook.sources import schemas
from tillbook.sources.records import (
    ORDERS,
    PAYOUTS,
    POSITION,
    PRINT_ORDERS,
    PRODUCTS,
    RecordKind,
)

# Sentinel position used when an entire response is quarantined.
WHOLE_RESPONSE_POSITION = -1

BAD_OUTCOMES = ("unreadable", "failed")

_FILE_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"}


@dataclass(frozen=True)
class Endpoint:
    """An API endpoint: the kind of record it returns and how to locate documents in its response body.

    ``locate`` takes the parsed body column and the schema of one document. It returns the documents as an
    array, or null if the fetch failed.
    """

    name: str
    kind: RecordKind
    fields: str
    locate: Callable[[str, str], Column]
    camel_case: bool = False
    request_columns: tuple[str, ...] = ()

    def documents(self, body: str) -> Column:
        """Extract the body's documents using the raw table's schema, accepting quoted and unquoted numbers."""
        source_fields = self.fields.replace("bigint", "string")
        if self.camel_case:
            source_fields = re.sub(
                r"_([a-z])", lambda match: match[1].upper(), source_fields
            )
        return self.locate(body, f"struct<{source_fields}>").try_cast(
            f"array<struct<{self.fields}>>"
        )


def _extract_orders(body: str, document: str) -> Column:
    return extract(body, ".orders", f"array<{document}>")


def _extract_product(body: str, document: str) -> Column:
    product = extract(body, ".product", document)
    return when(product.isNotNull(), array(product))


def _extract_print_orders(body: str, document: str) -> Column:
    return coalesce(
        extract(body, ".data", f"array<{document}>"),
        extract(body, "", f"array<{document}>"),
    )


def _extract_payouts(body: str, document: str) -> Column:
    edges = extract(
        body,
        ".data.shopifyPaymentsAccount.payouts.edges",
        f"array<struct<node {document}>>",
    )
    error_count = default_if_null(
        array_size(extract(body, ".errors", "array<string>")), 0
    )
    return when(error_count == 0, edges["node"])


ORDER_ENDPOINT = Endpoint("orders", ORDERS, schemas.STORE_ORDER_SCHEMA, _extract_orders)
PRODUCT_ENDPOINT = Endpoint(
    "products", PRODUCTS, schemas.PRODUCT_SCHEMA, _extract_product
)
FULFILMENT_ENDPOINT = Endpoint(
    "fulfilment",
    PRINT_ORDERS,
    schemas.PRINT_ORDER_SCHEMA,
    _extract_print_orders,
    request_columns=("shop_id",),
)
PAYOUT_ENDPOINT = Endpoint(
    "payouts", PAYOUTS, schemas.PAYOUT_SCHEMA, _extract_payouts, camel_case=True
)

ENDPOINTS = {
    endpoint.name: endpoint
    for endpoint in (
        ORDER_ENDPOINT,
        PRODUCT_ENDPOINT,
        FULFILMENT_ENDPOINT,
        PAYOUT_ENDPOINT,
    )
}


def write_response_files(responses: DataFrame, path: str) -> None:
    """Archive responses as gzipped JSON Lines. Bodies stay strings, so a malformed one still occupies one line."""
    responses.write.mode("append").options(**_FILE_OPTIONS).json(
        path, compression="gzip"
    )


def read_response_files(spark: SparkSession, path: str) -> DataFrame:
    """Read responses from a directory of JSON Lines files.

    A truncated or invalid line becomes a response with an unreadable body that contains the raw line.
    Intact fields preceding the body are recovered. A missing ``fetch_seq`` is replaced with a negative hash of the
    line, and a response without an ``endpoint`` is attributed to every endpoint.
    """
    allow_duplicate_json_keys(spark)
    schema = schemas.RAW_TABLES["saved_responses"]
    line = col("value")
    options = {**_FILE_OPTIONS, "columnNameOfCorruptRecord": "corrupt"}
    parsed = from_json(line, f"{schema}, corrupt string", options)
    header = from_json(
        concat(substring_index(line, '"body"', 1), lit('"body":null}')),
        schema,
        _FILE_OPTIONS,
    )
    recovered = header.withField("body", concat(lit("Broken line: "), line)).withField(
        "fetch_seq", coalesce(header.fetch_seq, xxhash64(line).bitwiseOR(-(2**63)))
    )
    is_valid = expr(
        "parsed.corrupt IS NULL AND parsed.fetch_seq IS NOT NULL AND parsed.endpoint IS NOT NULL"
    )
    response = when(is_valid, col("parsed").dropFields("corrupt")).otherwise(recovered)
    lines = spark.read.text(path).filter(line.rlike(r"\S"))
    return lines.withColumn("parsed", evaluate_once(parsed)).select(
        inline(array(response))
    )


def _classify_outcome(body: str, document_count: Column) -> Column:
    return first_match(
        [
            (~is_complete(body), "unreadable"),
            (document_count.isNull(), "failed"),
            (document_count == 0, "empty"),
        ],
        otherwise="ok",
    )


def explode_documents(responses: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Explode the endpoint's responses into one row per document, keeping one row for each response with none.

    This is the only step that parses bodies; ``extract_records`` and ``extract_rejects`` split its output.
    """
    parsed = (
        responses.filter((col("endpoint") == endpoint.name) | isnull("endpoint"))
        .withColumn("parsed", parse_document(quote_json_numbers("body")))
        .withColumn("documents", endpoint.documents("parsed"))
        .withColumn("outcome", _classify_outcome("parsed", array_size("documents")))
        .withColumn("body", when(isnull("documents"), col("body")))
    )
    documents = posexplode_outer("documents").alias(POSITION, "document")
    return parsed.select(
        "fetch_seq",
        "fetched_at",
        *endpoint.request_columns,
        "outcome",
        "body",
        documents,
    )


def extract_records(exploded: DataFrame) -> DataFrame:
    """Flatten documents into unvalidated raw records, each with its position in the response."""
    return (
        exploded.filter(isnotnull(POSITION))
        .select("*", "document.*")
        .drop("outcome", "body", "document")
    )


def extract_rejects(exploded: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Return failed responses, unreadable responses and invalid documents as quarantine rows."""
    failed = to_quarantine_rows(
        exploded.filter(col("outcome").isin(*BAD_OUTCOMES)),
        "saved_responses",
        "outcome",
    )
    return failed.unionByName(endpoint.kind.rejects(extract_records(exploded)))


def to_quarantine_rows(
    responses: DataFrame, source_table: str, reason_column: str
) -> DataFrame:
    """Convert entire responses to quarantine rows, taking the reject reason from ``reason_column``."""
    return responses.select(
        lit(source_table).alias("source_table"),
        "fetch_seq",
        lit(WHOLE_RESPONSE_POSITION).alias(POSITION),
        lit(None).cast("string").alias("record_id"),
        col(reason_column).alias("reason"),
        col("body").alias("content"),
    ).distinct()


def classify_responses(responses: DataFrame) -> DataFrame:
    """Return each response's ``documents`` count and ``outcome``: ok, empty, failed or unreadable."""
    document_count = first_match(
        (
            col("endpoint") == name,
            array_size(endpoint.locate("parsed", "struct<id string>")),
        )
        for name, endpoint in ENDPOINTS.items()
    )
    return (
        responses.withColumn("parsed", parse_document("body"))
        .withColumn("documents", document_count)
        .withColumns(
            {
                "outcome": _classify_outcome("parsed", col("documents")),
                "documents": default_if_null("documents", 0),
            }
        )
        .select("fetch_seq", "fetched_at", "endpoint", "outcome", "documents")
    )


def summarize_fetch_health(responses: DataFrame) -> DataFrame:
    """Count responses and documents per endpoint, UTC date and outcome, ignoring duplicate deliveries."""
    return (
        classify_responses(responses)
        .distinct()
        .groupBy(
            "endpoint",
            to_local_date("fetched_at", "UTC").alias("fetch_date"),
            "outcome",
        )
        .agg(
            count("*").alias("response_count"),
            F.sum("documents").alias("document_count"),
        )
    )


def find_failed_fetch_days(fetches: DataFrame) -> DataFrame:
    """Return the business dates for which the last fetch on the following day failed or was unreadable.

    ``fetches`` holds the ``outcome`` of one endpoint's responses. Among duplicate deliveries, success takes precedence.
    """
    is_successful = ~col("outcome").isin(*BAD_OUTCOMES)
    return (
        fetches.groupBy(date_sub(to_local_date("fetched_at"), 1).alias("date"))
        .agg(F.max(struct("fetch_seq", is_successful.alias("is_good"))).alias("last"))
        .filter("NOT last.is_good")
        .select("date")
    )
