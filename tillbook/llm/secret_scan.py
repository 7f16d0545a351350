"""Finding passwords, keys and tokens in texts, by their patterns and by their randomness.

Every long run of letters, digits and base64's signs is put to the tests of ``randomness``. A corpus has so many such
runs that some ordinary ones would pass any fixed level, so the level comes from the procedure of Benjamini and
Hochberg (1995) over all of them. It is set apart for each encoding and each doubling of the length: a mass of
middling words does not make it strict for long keys, and many true keys do not make it lax for words. Plainly ordinary
runs are left out of the count, and the others' p-values are scaled up to pay for that (Zhao, Small and Su, 2019).

Only built-in functions are used, and texts are not shuffled.
"""

from __future__ import annotations

from codecs import BOM_UTF32_BE
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    concat,
    concat_ws,
    decode,
    encode,
    explode,
    flatten,
    isnotnull,
    length,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tillbook.functions.text import map_lookup
from tillbook.llm.frames import let, array_cumsum, with_struct_fields
from tillbook.llm.randomness import run_randomness_tests

RANDOM_KIND = "random"
MIN_RANDOM_LENGTH = 20


class SecretRule(NamedTuple):
    """A secret is the ``group`` with which a match of ``pattern`` ends, if that has ``min_length`` characters.

    With ``whole_match`` its span also covers what leads up to the group, such as the name that it is assigned to.
    """

    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False


# A value that is assigned to a telling name, a cloud access key id, and a long hexadecimal number.
RULES = {
    "assign": SecretRule(
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": SecretRule("AKIA[A-Z0-9]{16,}"),
    "hex": SecretRule("[0-9a-f]{24,}"),
}

_NON_RANDOM_THRESHOLD = 0.8
_CODE_POINT_BYTES = 4
_CANDIDATE_RULE = SecretRule(f"[A-Za-z0-9+/_-]{{{MIN_RANDOM_LENGTH},}}")
_CANDIDATE_PART_RULE = SecretRule(f"[A-Za-z0-9]{{{MIN_RANDOM_LENGTH},}}")


def compute_fdr_thresholds(
    docs: DataFrame, false_discovery_rate: float = 0.05
) -> dict[str, float]:
    """For each encoding and class of length, the highest p-value at which a run of any ``text`` counts as random.

    Of the distinct runs that do, an expected share of at most ``false_discovery_rate`` are ordinary. Copies of a run,
    and so repeated rows, count once; runs with equal p-values pass or fail together. A class in which nothing is
    discovered has no level, and an empty table has none at all.
    """
    candidates = transform(
        _find_rule_matches(col("text"), _CANDIDATE_RULE),
        lambda run: concat(array(run), _split_candidate(run)),
    )
    runs = docs.select(explode(flatten(candidates)["value"]).alias("value"))
    tested = (
        with_struct_fields(runs, _score_candidate(col("value")))
        .select("stratum", "p_value", xxhash64("value"))
        .distinct()
    )
    # There are a few hundred strata at the most, each with a few hundred p-values.
    stratum = Window.partitionBy("stratum")
    share = F.sum("count").over(stratum.orderBy("p_value")) / F.sum("count").over(
        stratum
    )
    counted = (
        tested.filter(col("p_value") <= _NON_RANDOM_THRESHOLD)
        .groupBy("stratum", "p_value")
        .count()
    )
    passing = counted.withColumn(
        "limit", false_discovery_rate * _NON_RANDOM_THRESHOLD * share
    ).filter("p_value <= limit")
    return dict(passing.groupBy("stratum").max("p_value").collect())


def with_secrets(
    docs: DataFrame,
    levels: Mapping[str, float],
    rules: Mapping[str, SecretRule] = RULES,
) -> DataFrame:
    """Add ``secrets``: the ``kind``, ``start`` and ``end`` in code points of each secret in ``text``.

    A rule's matches are leftmost and do not overlap; a match that is too short is dropped, and hides what lies in it.
    Runs that reach their one of the ``discovery_levels`` have the kind ``random`` and a ``p_value``. Where a run with
    signs does not, as in a path that holds a key, its long alphanumeric parts are judged alone. Spans of different
    kinds may overlap. They are ordered by start, then as the rules are, with random ones last.

    Null and empty texts have no secrets, and a very long one is scanned whole. Repeated rows get equal results,
    and an empty table stays empty.
    """
    text = coalesce("text", lit(""))

    def labelled(spans: Column, order: int, kind: str) -> Column:
        def label(span: Column) -> Column:
            p_value = (
                span["p_value"] if kind == RANDOM_KIND else lit(None).cast("double")
            )
            fields = {
                "kind": lit(kind),
                "start": span["start"],
                "end": span["end"],
                "p_value": p_value,
            }
            return _struct(
                start=span["start"], order=lit(order), secret=_struct(**fields)
            )

        return transform(spans, label)

    found = {kind: _find_rule_matches(text, rule) for kind, rule in rules.items()} | {
        RANDOM_KIND: _find_random_strings(text, levels)
    }
    ordered = sort_array(
        concat(
            *(labelled(found[kind], order, kind) for order, kind in enumerate(found))
        )
    )
    return with_struct_fields(docs, _struct(secrets=ordered["secret"]))


def mask_secrets(scanned: DataFrame, marker: str = "[SECRET]") -> DataFrame:
    """Put the ``marker`` in place of the ``secrets`` of each ``text``, once for spans that overlap or touch.

    Nothing else changes, so the spans go on referring to the original text; filter them first to spare some kinds.
    Null and empty texts stay as they are, as do those whose spans are null. The time for a very long text follows its
    length, however many secrets it has. Repeated rows get equal results, and an empty table stays empty.
    """
    text, secrets = col("text"), col("secrets")
    # With starts and ends sorted apart, no span covers what lies between the n-th end and the start after the n-th.
    gaps = zip_with(
        array_prepend(sort_array(secrets["end"]), 0),
        array_append(sort_array(secrets["start"]), length(text)),
        lambda start, end: _struct(start=start, length=end - start),
    )
    kept = F.filter(
        gaps,
        lambda gap, place: (gap["length"] > 0)
        | (place == 0)
        | (place == size(secrets)),
    )

    def pieces(code_points: Column) -> Column:
        def piece(gap: Column) -> Column:
            cut = code_points.substr(
                gap["start"] * _CODE_POINT_BYTES + 1, gap["length"] * _CODE_POINT_BYTES
            )
            # The decoder drops a leading byte order mark, which must not be one of the text's own.
            return decode(concat(lit(BOM_UTF32_BE), cut), "UTF-32")

        return transform(kept, piece)

    # In UTF-8, each cut would have to count its way from the start of the text.
    masked = array_join(let(encode(text, "UTF-32"), pieces), marker)
    return scanned.withColumn("text", when(size(secrets) > 0, masked).otherwise(text))


def _struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))


def _find_rule_matches(
    text: Column, rule: SecretRule, offset: Column | int = 0
) -> Column:
    """The ``value``, ``start`` and ``end`` of a rule's secrets. A match ends after all matches and gaps up to it."""

    def span(value: Column, end: Column) -> Column:
        return _struct(
            value=value, start=offset + end - length(value), end=offset + end
        )

    def placed(matches: Column) -> Column:
        gaps = F.slice(split(text, rule.pattern), 1, size(matches))
        ends = array_cumsum(
            zip_with(gaps, matches, lambda gap, match: length(gap) + length(match))
        )
        values = (
            regexp_extract_all(text, lit(rule.pattern), rule.group)
            if rule.group
            else matches
        )
        spans = zip_with(matches if rule.whole_match else values, ends, span)
        long_enough = zip_with(
            values,
            spans,
            lambda value, one: when(length(value) >= rule.min_length, one),
        )
        return when(size(matches) > 0, F.filter(long_enough, isnotnull)).otherwise(
            array()
        )

    return let(regexp_extract_all(text, lit(rule.pattern), 0), placed)


def _split_candidate(run: Column) -> Column:
    """The long parts between a run's signs; none if it has no sign."""
    return F.filter(
        _find_rule_matches(run["value"], _CANDIDATE_PART_RULE, run["start"]),
        lambda part: part["value"] != run["value"],
    )


def _score_candidate(value: Column) -> Column:
    """A run's ``p_value``, and the ``stratum`` in which it is judged, such as ``base62 from 32``."""
    shortest = F.pow(2, length(F.bin(length(value))) - 1).cast("bigint")

    def placed(result: Column) -> Column:
        return _struct(
            stratum=concat_ws(" from ", result["encoding"], shortest),
            p_value=result["p_value"],
        )

    return let(run_randomness_tests(value), placed)


def _find_random_strings(text: Column, levels: Mapping[str, float]) -> Column:
    def if_random(span: Column) -> Column:
        def judged(test: Column) -> Column:
            level = map_lookup(test["stratum"], levels) if levels else lit(None)
            return when(
                test["p_value"] <= level,
                array(span.withField("p_value", test["p_value"])),
            )

        return let(_score_candidate(span["value"]), judged)

    def widest(run: Column) -> Column:
        random_parts = F.filter(transform(_split_candidate(run), if_random), isnotnull)
        return coalesce(if_random(run), flatten(random_parts))

    return flatten(transform(_find_rule_matches(text, _CANDIDATE_RULE), widest))
