"""Test documents and helpers for the text operators. All document content is synthetic."""

from __future__ import annotations

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import make_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

_SYLLABLES = ("ka", "lo", "mi", "ten", "sur", "é", "bü", "ran", "the", "ing")
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_prose(seed: int, n_words: int) -> str:
    """Generate sentences of synthetic words, with short words recurring most often."""
    rng, sentences = random.Random(seed), []
    while n_words:
        length = min(rng.randint(4, 12), n_words)
        words = (
            "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(length)
        )
        sentences.append(" ".join(words).capitalize() + rng.choice([". ", ". ", ".\n"]))
        n_words -= length
    return "".join(sentences).rstrip()


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "x",
    "  Two  spaces,\n\nblank lines \n and it's a no-break space ",
    "ÉCOLE Straße İ 東京 👩‍👩‍👧 é \x00 \x1c \u0085 ▁ \U0010fffd",
    "Before <|endoftext|> and after<|endoftext|>",
    "a" * 3000,
    "same line\n" * 70,
]


def make_edge_case_rows(
    long_words: int = 40_000,
) -> list[tuple[int | None, str | None]]:
    """Return (doc_id, text) rows: edge-case texts, a very long text, a duplicate row, an ID with two texts, and null IDs."""
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                make_prose(1, long_words),
                make_prose(2, 80),
                make_prose(3, 120),
            ]
        )
    )
    return [
        *rows,
        rows[-1],
        (rows[-2][0], make_prose(4, 60)),
        (None, make_prose(5, 70)),
        (None, None),
        (-(2**63), "lowest id"),
    ]


def documents(
    spark: SparkSession, rows: list[tuple[int | None, str | None]]
) -> DataFrame:
    document_rows = [
        (doc_id, text, None if not text else "en", "web", text and len(text) or 0)
        for doc_id, text in rows
    ]
    return make_df(spark, DOCUMENT_SCHEMA, document_rows).repartition(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with output and intermediate columns, plus one with a dot in its name."""
    default_names = ("result", "_result", "row", "part", "rank", "count", "text.hash")
    return df.withColumns(dict.fromkeys((*default_names, *names), lit("mine")))


def lowercase_ascii(text: str | None) -> str:
    return (text or "").translate(_LOWER_CASE)


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def bitwise_crc32c(message: bytes) -> int:
    crc = 0xFFFFFFFF
    for byte in message:
        crc ^= byte
        for _ in range(8):
            crc = crc >> 1 ^ (0x82F63B78 if crc & 1 else 0)
    return crc ^ 0xFFFFFFFF


def uses_python_udf(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
