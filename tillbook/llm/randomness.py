"""Statistical tests that distinguish random strings from ordinary text, using only built-in functions.

A string is interpreted as digits of the narrowest matching encoding. Three statistics measure its deviation from
independent, uniform digits: chi-squared over the alphabet, the number of runs above and below the middle digit, and
the serial correlation of adjacent digits (Knuth, The Art of Computer Programming, 3.3.2). For a random string each is
approximately standard normal at any length, whereas for words, names and paths they grow with the length.

The null hypothesis is that a string is *non-random*: either it deviates from randomness at least as much as a baseline
string drawn from half its alphabet or from ``BASELINE_ALPHABET_SIZE`` symbols, or its adjacent digits are correlated as
in a sorted or alternating sequence. A small p-value rejects all of these and therefore suggests a secret. The tests
have little power on short strings, which cannot reach a small p-value.
"""

from __future__ import annotations

import re
from statistics import NormalDist
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    greatest,
    least,
    lit,
    octet_length,
    position,
    regexp_extract_all,
    replace,
    split,
    sqrt,
    struct,
    transform,
    translate,
    when,
)

from tillbook.functions.text import first_match, map_lookup
from tillbook.llm.frames import array_literal, let

# Alphabets in matching order. URL-safe Base64 is normalized by replacing - and _ with + and /.
ENCODINGS = {
    "decimal": digits,
    "hex": digits + "abcdef",
    "upper hex": digits + "ABCDEF",
    "lower case": ascii_lowercase,
    "upper case": ascii_uppercase,
    "base32": "234567" + ascii_uppercase,
    "base36": digits + ascii_lowercase,
    "upper base36": digits + ascii_uppercase,
    "letters": ascii_uppercase + ascii_lowercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": "+/" + digits + ascii_uppercase + ascii_lowercase,
}

# Letters in mixed-case words have at least the collision probability of a uniform alphabet of this size.
BASELINE_ALPHABET_SIZE = 20
# Minimum correlation between adjacent centred digits, or their signs, for a sequence to count as a pattern.
PATTERN_CORRELATION = 0.8

# Standard deviation of the normal distribution that bounds the lower tail of simulated baseline strings' distances.
_BASELINE_STDDEV = 1.15
_MAX_Z_SCORE = 8
_STEPS_PER_Z = 32
# Chunks overlap by one symbol, so every adjacent pair appears in exactly one chunk.
_CHUNK_PATTERN = "(?=(.{2,1025})).{1,1024}"


def run_randomness_tests(value: Column) -> Column:
    """Return the ``encoding``, the three test z-scores and the ``p_value`` for a string of two or more symbols.

    The result is null if no encoding matches the string. Long strings, such as embedded files, are tested in full but
    are split into symbols one chunk at a time.
    """

    def build_result(symbols: Column, alphabet: Column) -> Column:
        encoding = map_lookup(
            alphabet, {chars: name for name, chars in ENCODINGS.items()}
        )
        scores = _compute_test_statistics(symbols, alphabet)
        result = let(
            scores,
            lambda z: z.withField(
                "p_value", _p_value(z, F.length(symbols), F.length(alphabet))
            ),
        )
        return when(alphabet.isNotNull(), result.withField("encoding", encoding))

    def run_tests(symbols: Column) -> Column:
        cases = (
            (symbols.rlike(rf"^[{re.escape(alphabet)}]++\z"), alphabet)
            for alphabet in ENCODINGS.values()
        )
        return let(first_match(cases), lambda alphabet: build_result(symbols, alphabet))

    return let(translate(value, "-_", "+/"), run_tests)


def _array_sum(numbers: Column) -> Column:
    return aggregate(numbers, lit(0.0), lambda acc, x: acc + x)


def _chi_squared_score(chi_squared: Column, base: Column) -> Column:
    """Apply Fisher's variance-stabilizing transformation to a chi-squared statistic."""
    return sqrt(2 * F.abs(chi_squared)) - sqrt(2 * base - 3)


def _compute_test_statistics(symbols: Column, alphabet: Column) -> Column:
    length = octet_length(symbols).cast("double")
    base = octet_length(alphabet)
    counts = transform(
        split(alphabet, ""),
        lambda symbol: length - octet_length(replace(symbols, symbol)),
    )
    chi_squared = (
        base / length * _array_sum(transform(counts, lambda count: count * count))
        - length
    )

    def accumulate(acc: Column, digit: Column) -> Column:
        product = acc["last"] * digit
        changes = acc["changes"] + (product < 0.0).cast("double")
        return struct(
            digit.alias("last"),
            changes.alias("changes"),
            (acc["products"] + product).alias("products"),
        )

    def aggregate_chunk(chunk: Column) -> Column:
        centred = transform(
            split(chunk, ""), lambda symbol: position(symbol, alphabet) - (base + 1) / 2
        )
        return aggregate(
            centred,
            struct(*map(lit(0.0).alias, ("last", "changes", "products"))),
            accumulate,
        )

    def compute_z_scores(totals: Column) -> Column:
        # Each sign change starts a new run and occurs with probability 0.5.
        return struct(
            _chi_squared_score(chi_squared, base).alias("uniformity"),
            (
                (2 * _array_sum(totals["changes"]) - (length - 1)) / sqrt(length - 1)
            ).alias("runs"),
            (
                _array_sum(totals["products"])
                * 12
                / (base * base - 1)
                / sqrt(length - 1)
            ).alias("serial_correlation"),
        )

    return let(
        transform(regexp_extract_all(symbols, lit(_CHUNK_PATTERN), 1), aggregate_chunk),
        compute_z_scores,
    )


def _p_value(z: Column, length: Column, base: Column) -> Column:
    """Return the probability that a non-random string looks at least this random, rounded up via a lookup table."""
    # The runs and serial correlation statistics are negatively correlated, so they contribute jointly to the distance.
    rho = 0.75 * base * base / (base * base - 1)
    runs, serial = z["runs"], z["serial_correlation"]
    order_distance_sq = (runs * runs + serial * serial + 2 * rho * runs * serial) / (
        1 - rho * rho
    )
    excess = (length - 1) * (base / least(base / 2, lit(BASELINE_ALPHABET_SIZE)) - 1)
    # The runs and serial correlation tests add at least 2 to a baseline string's squared distance.
    baseline_distance = sqrt(_chi_squared_score(base - 1 + excess, base) ** 2 + 2)
    baseline_z = (
        sqrt(z["uniformity"] ** 2 + order_distance_sq) - baseline_distance
    ) / _BASELINE_STDDEV
    pattern_z = greatest(F.abs(runs), F.abs(serial)) - PATTERN_CORRELATION * sqrt(
        length - 1
    )
    z_score = greatest(baseline_z, pattern_z)
    bound = _MAX_Z_SCORE * _STEPS_PER_Z
    cdf = array_literal(
        (NormalDist().cdf(step / _STEPS_PER_Z) for step in range(-bound, bound + 1)),
        "double",
    )
    return cdf[
        least(greatest(ceil(z_score * _STEPS_PER_Z), lit(-bound)), lit(bound)).cast(
            "int"
        )
        + bound
    ]
