"""Lenient parsing of browser URLs, tolerating spaces and unescaped ``%`` signs that ``parse_url`` rejects."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    contains,
    lit,
    regexp_extract,
    regexp_replace,
    substring_index,
    url_decode,
    when,
)


def strip_query_and_fragment(url: Column | str) -> Column:
    """Remove the query string and fragment from a URL."""
    return substring_index(substring_index(url, "#", 1), "?", 1)


def extract_query_string(url: Column | str) -> Column:
    """Extract the query string between the first ``?`` and the fragment, or an empty string if absent."""
    return coalesce(regexp_extract(url, r"^[^?#]*+\?([^#]*)", 1), lit(""))


def extract_query_param(query: Column | str, name: str) -> Column:
    """Return the parameter's first non-empty value, URL-decoded, or an empty string if there is none.

    ``name`` must be ASCII. It is matched in every percent-encoded form, so only the value needs decoding.
    """
    name_pattern = "".join(
        f"(?:{re.escape(char)}|%(?i:{ord(char):02x}))" for char in name
    )
    value = regexp_extract(concat(lit("&"), query), f"&{name_pattern}=([^&]+)", 1)
    return when(
        contains(query, lit(name)) | contains(query, lit("%")), _url_decode(value)
    ).otherwise("")


def _url_decode(value: Column) -> Column:
    escaped = regexp_replace(value, "%(?![0-9A-Fa-f]{2})", "%25")
    # Unicode recommends one U+FFFD per byte of an encoded surrogate; Java would emit one for all three bytes.
    sanitized = regexp_replace(escaped, "%[Ee][Dd](?=%[ABab])", "%FF")
    return url_decode(sanitized)
