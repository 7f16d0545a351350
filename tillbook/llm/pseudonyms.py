"""Format-preserving pseudonyms for personal numbers, dates and mailbox names, with built-in functions only.

A candidate that passes its format's validation is read as a list of digits, each with its own radix. A keyed
Feistel network permutes all such lists, and the result is written back in the candidate's layout. A pseudonym is
therefore a valid value of the same kind, equal values get equal pseudonyms in every document and every layout,
different values never collide, and whoever has the key can restore them. There is no table and no shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array,
    array_compact,
    array_contains,
    array_join,
    array_max,
    array_position,
    array_repeat,
    char,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    datediff,
    dayofmonth,
    element_at,
    explode,
    flatten,
    floor,
    format_string,
    get,
    greatest,
    isnotnull,
    lit,
    map_from_arrays,
    octet_length,
    overlay,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sha2,
    size,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    try_element_at,
    when,
    zip_with,
)

from tillbook.functions.text import first_match
from tillbook.llm.frames import (
    let,
    array_cumsum,
    unique_column_name,
    with_struct_fields,
)

FEISTEL_ROUNDS = 10

# The length of an international bank account number, by country.
IBAN_LENGTHS = {
    "AT": 20,
    "BE": 16,
    "CH": 21,
    "CZ": 24,
    "DE": 22,
    "DK": 18,
    "ES": 24,
    "FI": 18,
    "FR": 27,
    "GB": 22,
    "IE": 22,
    "IT": 27,
    "LU": 20,
    "NL": 18,
    "NO": 15,
    "PL": 28,
    "PT": 25,
    "SE": 24,
}

# The most digits that follow a country's calling code. Numbers of other countries may have fifteen with their code.
PHONE_LENGTHS = {
    7: 10,
    31: 9,
    32: 9,
    33: 9,
    34: 9,
    39: 11,
    41: 9,
    44: 10,
    45: 8,
    46: 9,
    47: 8,
    48: 9,
    49: 11,
    52: 10,
    55: 11,
    61: 9,
    81: 10,
    86: 11,
    91: 10,
    351: 9,
    353: 9,
}

_MONTHS = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)
_FIRST_DATE = date(1900, 1, 1)
# A day up to the 12th could be read as a month. Such early days are permuted apart from the late ones, so that a
# pseudonym can be read in just the orders in which its date can. The radices multiply to the number of each kind
# up to 29 December 2099.
_EARLY_DAYS = 12
_EARLY_RADICES = [160, 180]
_LATE_RADICES = [147, 301]
_LATE_DAYS_PER_MONTH = 365.25 / 12 - _EARLY_DAYS
_DIGIT, _LETTER_OR_DIGIT = "[0-9]", "[0-9A-Za-z]"
_NUMBER_START = r"(?<![0-9A-Za-z])(?<![0-9]\.)"
_NUMBER_END = r"(?![0-9A-Za-z]|\.[0-9])"
_SEGMENTS_SCHEMA = "array<struct<text string, format int>>"
_SPANS_SCHEMA = "array<struct<start int, end int, reach int>>"


@dataclass(frozen=True)
class PiiFormat:
    """A kind of value in one layout.

    ``read`` turns a match of ``pattern`` into a struct of ``digits`` and ``radices``, or null if it is not valid.
    ``write`` takes the match and other digits of these radices, and gives the text that they stand for.
    """

    kind: str
    pattern: str
    read: Callable[[Column], Column]
    write: Callable[[Column, Column], Column]


def _make_numeral(digits: Column, radices: Column | None = None) -> Column:
    radices = array_repeat(lit(10), size(digits)) if radices is None else radices
    return struct(
        digits.cast("array<int>").alias("digits"),
        radices.cast("array<int>").alias("radices"),
    )


def _extract_matches(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def _extract_numbers(text: Column, pattern: str = _DIGIT) -> Column:
    return _extract_matches(text, pattern).cast("array<int>")


def _replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """The text with its n-th match of ``pattern`` replaced by the n-th replacement."""
    pieces = zip_with(
        split(text, pattern),
        replacements.cast("array<string>"),
        lambda a, b: concat_ws("", a, b),
    )
    return array_join(pieces, "")


def _replace_last_digits(text: Column, digits: Column) -> Column:
    kept = let(
        _extract_numbers(text), lambda old: F.slice(old, 1, size(old) - size(digits))
    )
    return _replace_matches(text, _DIGIT, concat(kept, digits))


def _luhn_check_digit(payload: Column) -> Column:
    weighted = transform(reverse(payload), lambda digit, place: digit * (2 - place % 2))
    return pmod(
        -aggregate(
            weighted, lit(0), lambda total, n: total + when(n > 9, n - 9).otherwise(n)
        ),
        10,
    )


def _read_card(text: Column) -> Column:
    """The first digit, which tells the card's network, stays. The last is the Luhn check digit."""
    digits = _extract_numbers(text)
    is_valid = _luhn_check_digit(F.slice(digits, 1, size(digits) - 1)) == element_at(
        digits, -1
    )
    return when(is_valid, _make_numeral(F.slice(digits, 2, size(digits) - 2)))


def _write_card(text: Column, digits: Column) -> Column:
    check = _luhn_check_digit(concat(F.slice(_extract_numbers(text), 1, 1), digits))
    return _replace_last_digits(text, concat(digits, array(check)))


def _iban_check_digits(text: Column) -> Column:
    """The two check digits that ISO 7064 asks for after the country code."""
    symbols = _extract_matches(
        concat(substr(text, lit(5)), substring(text, 1, 2), lit("00")), _LETTER_OR_DIGIT
    )
    values = transform(symbols, lambda symbol: conv(symbol, 36, 10).cast("int"))
    remainder = aggregate(
        values, lit(0), lambda rest, n: (rest * when(n > 9, 100).otherwise(10) + n) % 97
    )
    return format_string("%02d", 98 - remainder)


def _read_iban(text: Column) -> Column:
    return when(
        _iban_check_digits(text) == substring(text, 3, 2),
        _make_numeral(_extract_numbers(substr(text, lit(5)))),
    )


def _write_iban(text: Column, digits: Column) -> Column:
    return let(
        _replace_last_digits(text, digits),
        lambda account: overlay(account, _iban_check_digits(account), 3),
    )


def _read_social_security(text: Column) -> Column:
    """Areas run from 001 to 899 without 666; groups and serial numbers start at 1."""
    area, group, serial = (
        _extract_numbers(text, "[0-9]+")[place] for place in range(3)
    )
    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    digits = array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)
    return when(is_valid, _make_numeral(digits, lit([898, 99, 9999])))


def _write_social_security(_: Column, digits: Column) -> Column:
    area = digits[0] + 1 + (digits[0] >= 665).cast("int")
    return format_string("%03d-%02d-%04d", area, digits[1] + 1, digits[2] + 1)


def _nanp_digit_ranges(text: Column) -> Column:
    """The ten digits of a North American number, each with the ``lowest`` value and ``radix`` of its range.

    In a number that can be assigned, the area code and the exchange start with 2 to 9. A pseudonym can be
    assigned exactly if its number can.
    """

    def with_range(digit: Column, place: Column) -> Column:
        is_leading = place.isin(0, 3)
        lowest = when(is_leading & (digit >= 2), 2).otherwise(0)
        radix = when(~is_leading, 10).when(digit >= 2, 8).otherwise(2)
        return struct(
            digit.alias("digit"), lowest.alias("lowest"), radix.alias("radix")
        )

    return transform(F.slice(_extract_numbers(text), -10, 10), with_range)


def _read_nanp_phone(text: Column) -> Column:
    """A country code or brackets show that a number is dialled. Without them, it must be one that can be assigned."""
    dialled = _nanp_digit_ranges(text)
    is_valid = text.rlike("[+(]") | ~array_contains(dialled["radix"], 2)
    return when(
        is_valid,
        _make_numeral(
            transform(dialled, lambda each: each.digit - each.lowest), dialled["radix"]
        ),
    )


def _write_nanp_phone(text: Column, digits: Column) -> Column:
    return _replace_last_digits(
        text,
        zip_with(
            _nanp_digit_ranges(text), digits, lambda old, digit: old.lowest + digit
        ),
    )


def _read_international_phone(text: Column) -> Column:
    """The first three digits, which hold the country code, stay."""
    return _make_numeral(F.filter(_extract_numbers(text), lambda _, place: place >= 3))


def _octet_lower_bound(octet: Column) -> Column:
    return when(octet >= 100, 100).when(octet >= 10, 10).otherwise(0)


def _read_ipv4_address(text: Column) -> Column:
    """Each octet keeps its number of digits."""
    octets = _extract_numbers(text, "[0-9]+")
    radices = transform(
        octets,
        lambda octet: when(octet >= 100, 156).when(octet >= 10, 90).otherwise(10),
    )
    digits = transform(octets, lambda octet: octet - _octet_lower_bound(octet))
    return when(array_max(octets) <= 255, _make_numeral(digits, radices))


def _write_ipv4_address(text: Column, digits: Column) -> Column:
    octets = zip_with(
        _extract_numbers(text, "[0-9]+"),
        digits,
        lambda octet, digit: _octet_lower_bound(octet) + digit,
    )
    return _replace_matches(text, "[0-9]+", octets)


def _is_early_day(day: Column) -> Column:
    return dayofmonth(day) <= _EARLY_DAYS


def _month_start(month: Column) -> Column:
    return add_months(lit(_FIRST_DATE), month.cast("int"))


def _late_days_before(month: Column) -> Column:
    return datediff(_month_start(month), lit(_FIRST_DATE)) - month * _EARLY_DAYS


def _encode_date(day: Column) -> Column:
    def two_digits(number: Column, radices: list[int]) -> Column:
        high = floor(number / radices[1])
        low = number % radices[1]
        return when(
            high.between(0, radices[0] - 1),
            _make_numeral(array(high, low), lit(radices)),
        )

    month = (F.year(day) - _FIRST_DATE.year) * 12 + F.month(day) - 1
    place = dayofmonth(day) - 1
    early = month * _EARLY_DAYS + place
    late = _late_days_before(month) + place - _EARLY_DAYS
    return when(_is_early_day(day), two_digits(early, _EARLY_RADICES)).otherwise(
        two_digits(late, _LATE_RADICES)
    )


def _decode_early_day(number: Column) -> Column:
    return date_add(_month_start(floor(number / _EARLY_DAYS)), number % _EARLY_DAYS)


def _decode_late_day(number: Column) -> Column:
    nearest = F.round(number / _LATE_DAYS_PER_MONTH).cast("int")
    months_begun = nearest + (_late_days_before(nearest) <= number).cast("int")
    return date_add(lit(_FIRST_DATE), number + months_begun * _EARLY_DAYS)


def _decode_date(original: Column, digits: Column) -> Column:
    """The early or late day, as the original is, that the digits stand for."""
    early, late = (
        digits[0] * radices[1] + digits[1]
        for radices in (_EARLY_RADICES, _LATE_RADICES)
    )
    return when(_is_early_day(original), _decode_early_day(early)).otherwise(
        _decode_late_day(late)
    )


def _date_or_null(year: Column, month: Column, day: Column) -> Column:
    return format_string("%d-%d-%d", year, month, day).try_cast("date")


def _zero_pad_if(is_padded: Column, number: Column) -> Column:
    return when(is_padded, format_string("%02d", number)).otherwise(
        number.cast("string")
    )


def _date_field_order(text: Column) -> Column:
    """What the three numbers of a date mean. The month comes first where it can, except between dots."""
    first = _extract_numbers(text, "[0-9]+")[0]
    return (
        when(first >= _FIRST_DATE.year, lit(["year", "month", "day"]))
        .when((first > _EARLY_DAYS) | text.contains("."), lit(["day", "month", "year"]))
        .otherwise(lit(["month", "day", "year"]))
    )


def _parse_numeric_date(text: Column) -> Column:
    fields = map_from_arrays(_date_field_order(text), _extract_numbers(text, "[0-9]+"))
    return let(
        fields, lambda field: _date_or_null(field["year"], field["month"], field["day"])
    )


def _render_numeric_date(text: Column, day: Column) -> Column:
    """Day and month have two digits each, unless the original has a lone digit."""
    fields = map_from_arrays(
        lit(["year", "month", "day"]), array(F.year(day), F.month(day), dayofmonth(day))
    )
    is_padded = ~text.rlike(r"\b\d\b")
    return _replace_matches(
        text,
        "[0-9]+",
        transform(
            _date_field_order(text), lambda name: _zero_pad_if(is_padded, fields[name])
        ),
    )


def _parse_named_date(text: Column) -> Column:
    month = array_position(
        lit([name[:3] for name in _MONTHS]), regexp_extract(text, "[A-Z][a-z]{2}", 0)
    )
    return let(
        _extract_numbers(text, "[0-9]+"),
        lambda numbers: _date_or_null(numbers[1], month, numbers[0]),
    )


def _render_named_date(text: Column, day: Column) -> Column:
    """An abbreviation, a leading zero and an ordinal's ending carry over from the original."""
    name = element_at(lit(list(_MONTHS)), F.month(day))
    number = dayofmonth(day)
    is_abbreviated = text.contains(".") | ~text.rlike("|".join(_MONTHS))
    ending = (
        when(number.isin(1, 21, 31), "st")
        .when(number.isin(2, 22), "nd")
        .when(number.isin(3, 23), "rd")
    )
    numbers = array(
        _zero_pad_if(text.rlike(r"\b0"), number), F.year(day).cast("string")
    )
    renamed = regexp_replace(
        text, "[A-Z][a-z]+", when(is_abbreviated, substring(name, 1, 3)).otherwise(name)
    )
    return _replace_matches(
        regexp_replace(renamed, r"(?<=\d)[a-z]{2}", ending.otherwise("th")),
        "[0-9]+",
        numbers,
    )


def _local_part_char_codes(text: Column) -> Column:
    return transform(
        _extract_matches(substring_index(text, "@", 1), _LETTER_OR_DIGIT),
        lambda symbol: F.ascii(symbol),
    )


def _alphabet_start_code(code: Column) -> Column:
    return (
        when(code >= ord("a"), ord("a"))
        .when(code >= ord("A"), ord("A"))
        .otherwise(ord("0"))
    )


def _read_email(text: Column) -> Column:
    """Before the @, letters stay letters of their case and digits stay digits. The domain stays as it is."""
    codes = _local_part_char_codes(text)
    radices = transform(codes, lambda code: when(code >= ord("A"), 26).otherwise(10))
    digits = transform(codes, lambda code: code - _alphabet_start_code(code))
    return when(size(codes) > 0, _make_numeral(digits, radices))


def _write_email(text: Column, digits: Column) -> Column:
    symbols = zip_with(
        _local_part_char_codes(text),
        digits,
        lambda code, digit: char(_alphabet_start_code(code) + digit),
    )
    name = _replace_matches(substring_index(text, "@", 1), _LETTER_OR_DIGIT, symbols)
    return concat_ws("@", name, substring_index(text, "@", -1))


def _build_number_pattern(*layouts: str) -> str:
    return f"{_NUMBER_START}(?:{'|'.join(layouts)}){_NUMBER_END}"


def _build_iban_pattern(country: str, length: int) -> str:
    groups, rest = divmod(length - 4, 4)
    return rf"{country}\d\d(?: ?[0-9A-Z]{{4}}){{{groups}}}" + (
        rf" ?[0-9A-Z]{{{rest}}}" if rest else ""
    )


def make_date_format(
    layouts: Sequence[str],
    parse: Callable[[Column], Column],
    render: Callable[[Column, Column], Column],
) -> PiiFormat:
    """Dates from 1900 to 29 December 2099 that match one of the regular expressions ``layouts``.

    ``parse`` gives a match's date, or null if there is none; ``render`` writes another date in the match's style.
    """

    def read(text: Column) -> Column:
        return let(parse(text), _encode_date)

    def write(text: Column, digits: Column) -> Column:
        return let(_decode_date(parse(text), digits), partial(render, text))

    return PiiFormat(
        "date",
        rf"{_NUMBER_START}(?:{'|'.join(layouts)})(?:(?=T\d\d:)|{_NUMBER_END})",
        read,
        write,
    )


_YEAR = r"(?:19|20)\d\d"
_DAY = r"\d\d?(?:st|nd|rd|th)?"
_MONTH = rf"(?=[A-Z])(?:{'|'.join(_MONTHS)}|(?:Sept|{'|'.join(name[:3] for name in _MONTHS)})\.?)"
_YEAR_FIRST_PATTERNS = [rf"{_YEAR}{mark}\d\d?{mark}\d\d?" for mark in "-/"]
_YEAR_LAST_PATTERNS = [rf"\d\d?[{mark}]\d\d?[{mark}]{_YEAR}" for mark in "-/."]
_NAMED_DATE_PATTERNS = [
    rf"{_MONTH} {_DAY},? {_YEAR}",
    rf"{_DAY}(?: of)?[ -]{_MONTH},?[ -]{_YEAR}",
]

NUMERIC_DATE = make_date_format(
    _YEAR_FIRST_PATTERNS + _YEAR_LAST_PATTERNS,
    _parse_numeric_date,
    _render_numeric_date,
)
NAMED_DATE = make_date_format(
    _NAMED_DATE_PATTERNS, _parse_named_date, _render_named_date
)

# The ranges beyond ASCII are the Latin letters with accents.
_IN_MAILBOX = r"[\wÀ-ÖØ-öø-ɏ.%+-]"
_IN_DOMAIN = r"[\wÀ-ÖØ-öø-ɏ-]"
_EMAIL = rf"(?<!{_IN_MAILBOX}){_IN_MAILBOX}{{1,254}}+@(?:{_IN_DOMAIN}{{1,63}}\.){{1,8}}[A-Za-z]{{2,}}"
_OCTET = r"(?:0|[1-9]\d{0,2})"
_CARD = _build_number_pattern(
    r"\d{16}",
    r"[2-6]\d{12,18}",
    r"\d{4}(?:[ -]\d{4}){3}",
    r"3\d{3}[ -]\d{6}[ -]\d{4,5}",
)
_EXPLICIT_NANP_PHONE = _build_number_pattern(
    r"\+1[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}",
    r"\(\d{3}\) ?\d{3}[ .-]\d{4}",
    r"(?=\d)(?<!\+[2-9]\d{0,2}[ -])(?:1[.-])?\d{3}[ .-]\d{3}[.-]\d{4}",
)
_NANP_PHONE = _build_number_pattern(r"(?:1[.-])?\d{3}[ .-]\d{3}[ .-]\d{4}")
_NATIONAL_NUMBERS = [
    rf"{code}(?:[ -]?\d){{7,{length}}}" for code, length in PHONE_LENGTHS.items()
]
_INTERNATIONAL_PHONE = _build_number_pattern(
    rf"\+(?:{'|'.join(_NATIONAL_NUMBERS)}|[2-9](?:[ -]?\d){{7,14}})"
)
_IBAN = r"(?=[A-Z]{2}\d)" + _build_number_pattern(
    *(_build_iban_pattern(*country) for country in IBAN_LENGTHS.items())
)

# In the order in which they claim text: values that punctuation delimits, then cards, and last the phone numbers
# that have neither punctuation nor a checksum, and would otherwise take in the start of what follows them.
FORMATS = (
    PiiFormat("email", _EMAIL, _read_email, _write_email),
    PiiFormat("iban", _IBAN, _read_iban, _write_iban),
    PiiFormat(
        "ip",
        _build_number_pattern(rf"{_OCTET}(?:\.{_OCTET}){{3}}"),
        _read_ipv4_address,
        _write_ipv4_address,
    ),
    PiiFormat(
        "ssn",
        _build_number_pattern(r"\d{3}-\d\d-\d{4}"),
        _read_social_security,
        _write_social_security,
    ),
    NUMERIC_DATE,
    NAMED_DATE,
    PiiFormat("phone", _EXPLICIT_NANP_PHONE, _read_nanp_phone, _write_nanp_phone),
    PiiFormat("card", _CARD, _read_card, _write_card),
    PiiFormat(
        "phone", _INTERNATIONAL_PHONE, _read_international_phone, _replace_last_digits
    ),
    PiiFormat("phone", _NANP_PHONE, _read_nanp_phone, _write_nanp_phone),
)

# What is left of a valid value whose start belongs to another one.
_RESIDUAL_DIGIT_FORMAT = PiiFormat(
    "remnant",
    _DIGIT,
    lambda text: _make_numeral(_extract_numbers(text)),
    _replace_last_digits,
)


def permuted(
    digits: Column, radices: Column, tweak: Column, key: str, restore: bool = False
) -> Column:
    """A keyed permutation of the lists of digits with these radices, or with ``restore`` its inverse.

    The two halves of the Feistel network are the even and the odd places. In turn, each digit of one half is
    shifted, modulo its radix, by a SHA-256 of the key and the other half. Every result is again a valid list.
    """
    secret = hashlib.sha256(key.encode()).hexdigest()
    steps, sign = (
        (range(FEISTEL_ROUNDS)[::-1], -1) if restore else (range(FEISTEL_ROUNDS), 1)
    )

    def mix(state: Column, step: Column) -> Column:
        other_half = F.filter(state, lambda _, place: place % 2 != step % 2)

        def shifted(digit: Column, place: Column) -> Column:
            parts = (
                part.cast("string")
                for part in (tweak, radices, step, place, other_half)
            )
            digest = sha2(concat_ws("|", lit(secret), *parts), 256)
            shift = conv(substring(digest, 1, 15), 16, 10).cast("bigint")
            moved = pmod(digit + sign * shift, radices[place]).cast("int")
            return when(place % 2 == step % 2, moved).otherwise(digit)

        return transform(state, shifted)

    return aggregate(lit(list(steps)), digits, mix)


def with_pseudonyms(
    docs: DataFrame,
    key: str,
    formats: Sequence[PiiFormat] = FORMATS,
    restore: bool = False,
) -> DataFrame:
    """Replace each valid value in ``text`` by its pseudonym, or with ``restore`` each pseudonym by its value.

    Adds ``replaced_kinds``, the kind of each replacement in the order of the text. Each format in turn is tried at
    every place of the text that earlier ones have left, so a candidate that fails its validation hides nothing. It
    stays as it is, like all other text. Every format must hold a digit or an @, since texts without either are not
    searched. A null text stays null, with no replacements, and a very long one is searched whole. Repeated rows get
    equal results, and an empty table stays empty.

    A pseudonym depends on its value and the key alone. Where valid values of one format overlap, as cards can in a run
    of groups of four digits, the first is replaced, and the others' remaining digits are permuted as a ``remnant``.
    Such a run, which can be read in several ways before or after, may not be restored. A restored date is the same
    day, but has the usual style where its pseudonym does not show one: 11/12/1950 hides a lack of zeros.

    A digest of the key, which suffices to restore the values, is part of the query plan. Guard plans and event
    logs as you guard the key.
    """
    if not key:
        raise ValueError("Pseudonyms need a key.")

    def by_format(piece: Column, value: Callable[[PiiFormat], Column]) -> Column:
        return first_match(
            (piece["format"] == place, value(each))
            for place, each in enumerate([*formats, _RESIDUAL_DIGIT_FORMAT])
        )

    def replaced(piece: Column) -> Column:
        kind = by_format(piece, lambda each: lit(each.kind))

        def rewritten(numeral: Column) -> Column:
            new_digits = permuted(
                numeral["digits"], numeral["radices"], kind, key, restore
            )
            return let(
                new_digits,
                lambda digits: by_format(
                    piece, lambda each: each.write(piece["text"], digits)
                ),
            )

        pseudonym = let(
            by_format(piece, lambda each: each.read(piece["text"])), rewritten
        )
        return struct(
            kind.alias("kind"),
            when(kind.isNull(), piece["text"]).otherwise(pseudonym).alias("text"),
        )

    def result(pieces: Column) -> Column:
        text = when(size(pieces) > 0, array_join(pieces["text"], "")).otherwise(
            col("text")
        )
        return struct(
            text.alias("text"), array_compact(pieces["kind"]).alias("replaced_kinds")
        )

    name = unique_column_name(docs, "pieces")
    pieces = when(
        col("text").rlike("[0-9@]"), array(_make_segment(col("text"), None))
    ).otherwise(array())
    for number, each in enumerate(formats):
        # A generator keeps each search from being repeated wherever the next one uses its result.
        docs = docs.withColumn(
            name,
            explode(
                array(_split_segments_by_format(pieces, each, number, len(formats)))
            ),
        )
        pieces = col(name)
    return with_struct_fields(docs, let(transform(pieces, replaced), result)).drop(name)


def _make_segment(text: Column, number: int | None) -> Column:
    return struct(text.alias("text"), lit(number).cast("int").alias("format"))


def _split_segments_by_format(
    pieces: Column, wanted: PiiFormat, number: int, remnant_number: int
) -> Column:
    """The pieces of a text, in which each unclaimed one is cut around the valid values of one more format."""

    def cut(data: Column, spans: Column) -> Column:
        def between(start: Column, end: Column, claimed_by: int | None) -> Column:
            return _make_segment(
                substr(data, start + 1, end - start).cast("string"), claimed_by
            )

        def from_here_to_next(span: Column, place: Column) -> Column:
            following = coalesce(get(spans, place + 1)["start"], F.length(data))
            # At least one separator stands before the following value.
            reach = when(span["reach"] <= following, span["reach"]).otherwise(
                greatest(span["end"], following - 1)
            )
            stretches = (span["start"], span["end"], number), (
                span["end"],
                reach,
                remnant_number,
            )
            return array(
                *(between(*stretch) for stretch in stretches),
                between(reach, following, None),
            )

        opening = array(between(lit(0), spans[0]["start"], None))
        return F.filter(
            concat(opening, flatten(transform(spans, from_here_to_next))),
            lambda p: p["text"] != "",
        )

    def searched(piece: Column) -> Column:
        def around(spans: Column) -> Column:
            # Bytes can be reached directly, whereas each search for a character would start from the beginning.
            return when(
                size(spans) > 0,
                let(piece["text"].cast("binary"), lambda data: cut(data, spans)),
            )

        found = when(
            piece["format"].isNull(),
            let(_find_valid_spans(piece["text"], wanted), around),
        )
        return coalesce(found, array(piece))

    return flatten(transform(pieces, searched)).cast(_SEGMENTS_SCHEMA)


def _find_valid_spans(text: Column, wanted: PiiFormat) -> Column:
    """Where a format's valid values ``start`` and ``end``, in bytes. Those that overlap one extend its ``reach``."""

    def if_valid(match: Column, start: Column) -> Column:
        end = start + octet_length(match)
        return when(wanted.read(match).isNotNull(), struct(start, end, end))

    def placed(matches: Column) -> Column:
        # No cut is made before the first character, so the text gets one more.
        gaps = F.slice(
            split(concat(lit("\n"), text), f"(?={wanted.pattern})"), 1, size(matches)
        )
        starts = transform(
            array_cumsum(transform(gaps, lambda gap: octet_length(gap))),
            lambda start: start - 1,
        )
        return when(
            size(matches) > 0,
            F.filter(zip_with(matches, starts, if_valid), isnotnull).cast(
                _SPANS_SCHEMA
            ),
        )

    return let(
        let(regexp_extract_all(text, lit(f"(?=({wanted.pattern}))"), 1), placed),
        _resolve_overlapping_spans,
    )


def _resolve_overlapping_spans(spans: Column) -> Column:
    def take_in(kept: Column, span: Column) -> Column:
        last = try_element_at(kept, lit(-1))
        extended = array(last.withField("reach", greatest(last["reach"], span["end"])))
        merged = concat(F.slice(kept, 1, size(kept) - 1), extended)
        return when(span["start"] < last["end"], merged).otherwise(
            concat(kept, array(span))
        )

    overlapping = F.filter(
        spans, lambda span, place: span["start"] < get(spans, place - 1)["end"]
    )
    return when(
        size(overlapping) > 0, aggregate(spans, array().cast(_SPANS_SCHEMA), take_in)
    ).otherwise(spans)
