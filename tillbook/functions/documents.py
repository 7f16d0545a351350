"""Strict JSON parsing against declared schemas.

JSON is parsed to a variant and then cast. Unlike ``from_json``, this distinguishes malformed JSON from a
missing key, preserves the digits of unquoted numbers, and nulls only the field that does not match the schema.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array,
    concat,
    explode_outer,
    lit,
    regexp_replace,
    try_parse_json,
    try_variant_get,
    when,
)

_END_SENTINEL = "end of text"

# Resume at the end of the previous match, skip string literals, and capture the next number that is not a key.
_UNQUOTED_NUMBER_PATTERN = (
    r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"((?>-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?))(?!\s*:)"
)


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Configure the session to keep the last value of a duplicate JSON key instead of rejecting the document."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", True)


def quote_json_numbers(text: Column | str) -> Column:
    """Quote JSON numbers so that their original text is validated the same way as numeric strings."""
    return regexp_replace(text, _UNQUOTED_NUMBER_PATTERN, '$1"$2"')


def parse_document(text: Column | str) -> Column:
    """Parse JSON text for use with ``is_complete`` and ``extract``.

    The parser stops after the first value, so a sentinel is appended to detect trailing content.
    """
    return try_parse_json(concat(lit("["), text, lit(f',"{_END_SENTINEL}"]')))


def is_complete(document: Column | str) -> Column:
    """Check whether the parsed text contained exactly one JSON value."""
    return try_variant_get(document, "$[1]", "string").eqNullSafe(_END_SENTINEL)


def extract(document: Column | str, path: str, schema: str) -> Column:
    """Extract the value at a path such as ``.data[0]``, or null if it is missing or does not match the schema."""
    return when(is_complete(document), try_variant_get(document, f"$[0]{path}", schema))


def evaluate_once(value: Column) -> Column:
    """Wrap the value in a single-row generator so that downstream filters reuse it instead of re-parsing."""
    return explode_outer(array(value))
