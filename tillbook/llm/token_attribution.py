"""Count tokens per field or section from a single encoding of each document.

Encoding sections separately produces different tokens at their boundaries, so the counts would not add up to what a
model sees. Instead, each token is mapped to a character span, and a boundary rule picks an anchor character in it.
Tokens are attributed to the section containing their anchor, so counts add up exactly when sections partition the text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, concat_ws, length, lit, struct

from tillbook.llm.bpe import Encoder, broadcast_encoder
from tillbook.llm.frames import with_struct_fields
from tillbook.llm.ragged import (
    get_utf8_buffers,
    list_array,
    lengths_to_offsets,
    parent_indices,
    is_code_point_start,
    struct_array,
)
from tillbook.llm.tasks import make_text_udf

LINES = r"(?P<line>[^\n]*\n|[^\n]+)"
SENTENCES = r"(?P<sentence>[^.!?\n]*+[.!?\n]+\s*|[^.!?\n]+)"

# Each rule maps a token's first and last character positions to its anchor. If a token spans two sections,
# "middle" assigns it to the one containing more of its characters, with ties going to the earlier section.
BOUNDARY_RULES: dict[str, Callable[[np.ndarray, np.ndarray], np.ndarray]] = {
    "first": lambda first, last: first,
    "middle": lambda first, last: first + (last - first) // 2,
    "last": lambda first, last: last,
}

_SECTIONS_SCHEMA = "array<struct<name string, start bigint, end bigint>>"
_COUNTS_SCHEMA = """n_tokens bigint, n_crossing bigint, n_unassigned bigint,
    sections array<struct<name string, start bigint, end bigint, n_tokens bigint, n_crossing bigint>>"""


class _Sections(NamedTuple):
    offsets: np.ndarray
    names: pa.Array
    starts: np.ndarray
    ends: np.ndarray


def with_concatenated_fields(
    df: DataFrame, fields: Sequence[str], separator: str = "\n"
) -> DataFrame:
    """Concatenate ``fields`` into ``text`` and add their spans as ``sections``. Nulls are treated as empty strings."""
    values = [coalesce(col(field).cast("string"), lit("")) for field in fields]
    spans, start = [], lit(0)
    for field, value in zip(fields, values, strict=True):
        end = start + length(value)
        spans.append(
            struct(lit(field).alias("name"), start.alias("start"), end.alias("end"))
        )
        start = end + len(separator)
    return df.withColumns(
        {"text": concat_ws(separator, *values), "sections": array(*spans)}
    )


def with_token_counts(
    docs: DataFrame,
    tokenizer_file: str,
    sections: Column | str = SENTENCES,
    rule: str = "middle",
    special_as_text: bool = False,
) -> DataFrame:
    """Add ``n_tokens`` for the full ``text``, and ``sections`` with the token count that ``rule`` attributes to each.

    ``sections`` is either an array column of (name, start, end) structs with zero-based, end-exclusive code point
    offsets, or a regex whose matches define the sections and whose named groups name them. ``n_crossing`` counts
    tokens that cross a section boundary, and ``n_unassigned`` counts tokens not attributed to any section.

    Spans are clipped to the text, and those with null or reversed bounds are empty. Overlapping sections each count
    their shared tokens. A null array means no sections, and a null or empty text has no tokens.
    Long texts are encoded in full, using memory linear in their length. Empty input returns an empty DataFrame.
    """
    if rule not in BOUNDARY_RULES:
        raise ValueError(f"The rule must be one of {', '.join(BOUNDARY_RULES)}.")
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_file, special_as_text)
    pattern, section_cols = (
        (re.compile(sections), [])
        if isinstance(sections, str)
        else (None, [sections.cast(_SECTIONS_SCHEMA)])
    )

    def count_tokens(texts: pa.Array, spans: pa.ListArray | None = None) -> pa.Array:
        return _attribute_tokens(
            get_encoder(),
            texts,
            _match_sections(texts, pattern) if pattern else _listed(spans),
            rule,
        )

    return with_struct_fields(
        docs,
        make_text_udf(docs.sparkSession, count_tokens, _COUNTS_SCHEMA)(
            "text", *section_cols
        ),
    )


def _match_sections(texts: pa.Array, pattern: re.Pattern) -> _Sections:
    offsets, data = get_utf8_buffers(texts)
    matches_by_doc = [
        list(pattern.finditer(str(text.data, errors="replace")))
        for text in np.split(data, offsets[1:-1])
    ]
    matches = [match for doc_matches in matches_by_doc for match in doc_matches]
    return _Sections(
        lengths_to_offsets(list(map(len, matches_by_doc))),
        pa.array([match.lastgroup for match in matches], pa.string()),
        *(
            np.fromiter(map(get_bound, matches), np.int64, len(matches))
            for get_bound in (re.Match.start, re.Match.end)
        ),
    )


def _listed(spans: pa.ListArray) -> _Sections:
    names, starts, ends = spans.flatten().flatten()
    ends = pc.if_else(starts.is_valid(), ends, None)
    offsets = lengths_to_offsets(spans.value_lengths().fill_null(0).to_numpy())
    return _Sections(
        offsets, names, starts.fill_null(0).to_numpy(), ends.fill_null(0).to_numpy()
    )


def _attribute_tokens(
    encoder: Encoder, texts: pa.Array, sections: _Sections, rule: str
) -> pa.StructArray:
    """Range-join sorted token spans to section spans, using character offsets into the concatenated texts."""
    byte_offsets, data = get_utf8_buffers(texts)
    byte_to_char_offset = lengths_to_offsets(is_code_point_start(data))
    token_offsets, ids = encoder.encode(texts)
    token_bounds = lengths_to_offsets(encoder.token_bytes[ids])
    first_char = byte_to_char_offset[token_bounds[:-1] + 1] - 1
    last_char = byte_to_char_offset[token_bounds[1:]] - 1

    text_bounds = byte_to_char_offset[byte_offsets]
    doc_idx = parent_indices(sections.offsets)
    text_lengths = np.diff(text_bounds)[doc_idx]
    starts = np.clip(sections.starts, 0, text_lengths)
    ends = np.clip(sections.ends, starts, text_lengths)
    section_bounds = np.stack([starts, ends]) + text_bounds[doc_idx]

    start_token, end_token = np.searchsorted(
        BOUNDARY_RULES[rule](first_char, last_char), section_bounds
    )
    sections_per_token = np.cumsum(
        np.bincount(start_token, minlength=len(ids) + 1)
        - np.bincount(end_token, minlength=len(ids) + 1)
    )
    boundary_tokens = np.searchsorted(last_char, section_bounds)
    is_crossing = (np.searchsorted(first_char, section_bounds) > boundary_tokens) & (
        ends > starts
    )
    crosses_both_bounds = is_crossing.all(axis=0) & (
        boundary_tokens[0] == boundary_tokens[1]
    )

    def count_per_document(token_indices: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(token_indices, token_offsets))

    section_counts = struct_array(
        name=sections.names,
        start=starts,
        end=ends,
        n_tokens=end_token - start_token,
        n_crossing=is_crossing.sum(axis=0) - crosses_both_bounds,
    )
    return struct_array(
        n_tokens=np.diff(token_offsets),
        n_crossing=count_per_document(np.unique(boundary_tokens[is_crossing])),
        n_unassigned=count_per_document(np.flatnonzero(sections_per_token[:-1] == 0)),
        sections=list_array(sections.offsets, section_counts),
    )
