"""String and missing-value helpers. A value is *present* if it is neither null nor the empty string."""

from __future__ import annotations

import string
from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat_ws,
    lit,
    map_from_arrays,
    nullif,
    octet_length,
    try_element_at,
    when,
)

# The characters with the Unicode White_Space property.
WHITESPACE = string.whitespace + "".join(
    chr(code)
    for code in (
        0x85,
        0xA0,
        0x1680,
        *range(0x2000, 0x200B),
        0x2028,
        0x2029,
        0x202F,
        0x205F,
        0x3000,
    )
)


def is_present(text: Column | str) -> Column:
    """Check whether the string is non-null and non-empty. The result is never null."""
    return coalesce(octet_length(text) > 0, lit(False))


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def default_if_null(value: Column | str, default: object) -> Column:
    """Replace nulls with ``default``, preserving empty strings."""
    return coalesce(value, lit(default))


def default_if_empty(text: Column | str, default: Column | str) -> Column:
    """Replace nulls and empty strings with ``default``."""
    return default_if_null(null_if_empty(text), default)


def trimmed(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's ``trim`` only removes spaces."""
    return btrim(text, lit(WHITESPACE))


def full_name(person_col: str) -> Column:
    """Concatenate ``first_name`` and ``last_name`` from the ``person_col`` struct and trim the result."""
    return trimmed(
        concat_ws(" ", f"{person_col}.first_name", f"{person_col}.last_name")
    )


def contains_any(text: Column, substrings: Iterable[str]) -> Column:
    """Check whether the text contains any of the substrings, regardless of word boundaries."""
    return reduce(or_, (text.contains(substring) for substring in substrings))


def map_lookup(key: Column | str, mapping: Mapping[str, str]) -> Column:
    """Look up the key in a map literal embedded in the query plan, returning null if it is missing."""
    return try_element_at(
        map_from_arrays(lit(list(mapping)), lit(list(mapping.values()))), key
    )


def first_match(
    rules: Iterable[tuple[Column, object]], otherwise: object = None
) -> Column:
    """Build a ``CASE WHEN`` expression returning the result of the first matching ``(condition, result)`` rule."""
    first, *rest = rules
    return reduce(lambda acc, rule: acc.when(*rule), rest, when(*first)).otherwise(
        otherwise
    )
