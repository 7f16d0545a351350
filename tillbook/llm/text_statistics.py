"""Counts of words, symbols and repetition in whole texts, with built-in functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    coalesce,
    concat_ws,
    get,
    least,
    length,
    lit,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tillbook.llm.frames import let, with_struct_fields

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 3
SEGMENT_WORDS = 50

_WORD_CHAR = r"[^\x20\x09-\x0D]"
_LOW_32_BITS_MASK = 2**32 - 1


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add these counts of ``text``, all of which are 0 for a null or empty one.

    - ``n_words``, separated by ASCII white space, and ``word_chars``, the code points in them
    - ``n_symbols``: characters among ``SYMBOLS``; ``n_capitals``: the letters A-Z
    - ``n_marks``: characters of words that are no letters
    - ``n_varied_words``: the distinct words of each ``SEGMENT_WORDS`` in turn, whose share does not fall with length
    - ``n_lines``: lines with a word; ``n_dup_lines``: those of them that equal an earlier one
    - ``n_repeat_words``: words inside any occurrence of three consecutive words that occur more than once
    """
    text = coalesce("text", lit(""))

    def matches(pattern: str) -> Column:
        return regexp_extract_all(text, lit(pattern), 0)

    def length_of(pieces: Column) -> Column:
        return length(array_join(pieces, ""))

    def statistics(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length_of(words),
            "n_symbols": length_of(matches(f"[{SYMBOLS}]+")),
            "n_capitals": length_of(matches("[A-Z]+")),
            "n_marks": length_of(matches(r"[^\p{L}\p{M}\x20\x09-\x0D]+")),
            "n_varied_words": _count_segment_distinct_words(words),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    all_words = matches(f"{_WORD_CHAR}+")
    all_lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_CHAR))
    return with_struct_fields(
        docs,
        let(
            all_words,
            lambda words: let(all_lines, lambda lines: statistics(words, lines)),
        ),
    )


def _count_segment_distinct_words(words: Column) -> Column:
    def with_segment(total: Column, start: Column) -> Column:
        return total + size(array_distinct(F.slice(words, start + 1, SEGMENT_WORDS)))

    return aggregate(
        sequence(lit(0), size(words), lit(SEGMENT_WORDS)), lit(0), with_segment
    )


def _count_repeated_words(words: Column) -> Column:
    """Sorting numbers is much cheaper than sorting texts, so only windows with equal hashes are compared as text."""

    def window(start: Column) -> list[Column]:
        return [words[start + step] for step in range(REPEAT_WINDOW)]

    def hash_and_start(start: Column) -> Column:
        return shiftleft(xxhash64(*window(start)), 32) + start

    def text_and_start(packed: Column) -> Column:
        start = packed.bitwiseAND(_LOW_32_BITS_MASK).cast("int")
        return struct(
            concat_ws(" ", *window(start)).alias("text"), start.alias("start")
        )

    hashed = transform(sequence(lit(0), size(words) - REPEAT_WINDOW), hash_and_start)
    suspects = _filter_duplicates(hashed, lambda packed: shiftright(packed, 32))
    starts = _filter_duplicates(
        transform(suspects, text_and_start), lambda suspect: suspect["text"]
    )["start"]

    def covered(ordered: Column) -> Column:
        gains = transform(
            ordered,
            lambda start, n: least(start - get(ordered, n - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(gains, lit(0), lambda total, gain: total + gain)

    return when(
        size(words) > REPEAT_WINDOW, let(sort_array(starts), covered)
    ).otherwise(0)


def _filter_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """The items that share their key with another. Sorting the items must bring equal keys together."""

    def with_twin(ordered: Column) -> Column:
        def has_twin(item: Column, n: Column) -> Column:
            return (key(item) == key(get(ordered, n - 1))) | (
                key(item) == key(get(ordered, n + 1))
            )

        return F.filter(ordered, has_twin)

    return let(sort_array(items), with_twin)
