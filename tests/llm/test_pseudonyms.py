"""Tests that pseudonyms preserve format, validity and equality. All values are synthetic or published examples."""

from __future__ import annotations

import hashlib
import ipaddress
import random
import re
from datetime import date, datetime, timedelta
from itertools import batched, pairwise, product

import pytest
from pyspark.sql.functions import array, col, expr, inline, lit

from tests.builders import make_df
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.texts import (
    documents,
    make_edge_case_rows,
    make_prose,
    uses_python_udf,
    with_conflicting_columns,
)
from tillbook.llm.pseudonyms import NUMERIC_DATE, permuted, with_pseudonyms

KEY = "a key made up for the tests"


def passes_luhn(text: str) -> bool:
    digits = [int(digit) for digit in re.findall(r"\d", text)][::-1]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def passes_mod_97(text: str) -> bool:
    return (
        int(
            "".join(
                str(int(char, 36)) for char in (text[4:] + text[:4]).replace(" ", "")
            )
        )
        % 97
        == 1
    )


def matches(pattern: str):
    return re.compile(pattern).fullmatch


VALUES = {
    "4111111111111111": ("card", passes_luhn),
    "4111-1111-1111-1111": ("card", passes_luhn),
    "3782 822463 10005": ("card", passes_luhn),
    "DE89 3704 0044 0532 0130 00": ("iban", passes_mod_97),
    "GB82WEST12345698765432": ("iban", passes_mod_97),
    "078-05-1120": ("ssn", matches(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}")),
    "+1 (212) 555-0142": ("phone", matches(r"\+1 \([2-9]\d\d\) [2-9]\d\d-\d{4}")),
    "+1 (012) 555-0142": ("phone", matches(r"\+1 \([01]\d\d\) [2-9]\d\d-\d{4}")),
    "212.555.0142": ("phone", matches(r"[2-9]\d\d\.[2-9]\d\d\.\d{4}")),
    "415 555 0100": ("phone", matches(r"[2-9]\d\d [2-9]\d\d \d{4}")),
    "+44 20 7946 0958": ("phone", matches(r"\+44 2\d \d{4} \d{4}")),
    "192.0.2.44": ("ip", ipaddress.IPv4Address),
    "2024-02-29": ("date", date.fromisoformat),
    "02/29/2024": ("date", lambda text: datetime.strptime(text, "%m/%d/%Y")),
    "29.02.2024": ("date", lambda text: datetime.strptime(text, "%d.%m.%Y")),
    "Ada.Lee+7@mail.example.com": ("email", matches(r".*@mail\.example\.com")),
}
INVALID_PII_TEXT = "4111111111111112 DE88370400440532013000 666-05-1120 112-555-0142 192.0.2.256 1.2.3.4.5 2023-02-29 v2.0 12345"

# German phone numbers vary in length, so the match for a short one can include the digit group that follows it.
AMBIGUOUS_PAIRS = [("+49 30 123456", "415 555 0100")]


def shape(text: str) -> str:
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "0", text)))


@pytest.fixture(scope="module")
def replace(spark):
    def pseudonymize(texts, key=KEY):
        docs = make_df(
            spark, "original string", [(text,) for text in texts]
        ).withColumn("text", col("original"))
        return {row.original: row for row in with_pseudonyms(docs, key).collect()}

    return pseudonymize


@pytest.fixture(scope="module")
def replaced(replace):
    return replace(
        [
            *VALUES,
            INVALID_PII_TEXT,
            " ".join(VALUES),
            "February 29, 2024",
            "29 February 2024",
            "2024-02-29T10:00",
        ]
    )


@pytest.mark.parametrize("value", VALUES)
def test_pseudonym_is_different_valid_value_with_same_format(replaced, value):
    (kind, is_valid), row = VALUES[value], replaced[value]
    assert row.replaced_kinds == [kind]
    assert row.text != value
    assert shape(row.text) == shape(value)
    assert is_valid(row.text)


def test_pseudonyms_are_consistent_across_documents_and_formats(replaced):
    def get_pseudonym_digits(value: str) -> str:
        return re.sub(r"\D", "", replaced[value].text)

    assert replaced[" ".join(VALUES)].text == " ".join(
        replaced[value].text for value in VALUES
    )
    assert get_pseudonym_digits("4111111111111111") == get_pseudonym_digits(
        "4111-1111-1111-1111"
    )
    assert get_pseudonym_digits("+1 (212) 555-0142") == "1" + get_pseudonym_digits(
        "212.555.0142"
    )
    pseudonym = date.fromisoformat(replaced["2024-02-29"].text)
    assert [
        replaced[text].text
        for text in ("02/29/2024", "February 29, 2024", "29 February 2024")
    ] == [
        f"{pseudonym:%m/%d/%Y}",
        f"{pseudonym:%B} {pseudonym.day}, {pseudonym.year}",
        f"{pseudonym.day} {pseudonym:%B %Y}",
    ]
    assert replaced["2024-02-29T10:00"].text == f"{pseudonym}T10:00"


def test_slash_separated_dates_preserve_day_month_order(replace):
    rows = replace(
        [
            "1980-12-25",
            "25/12/1980",
            "12/25/1980",
            "1980/12/25",
            "03/04/1980",
            "31/02/1980",
        ]
    )
    pseudonym = date.fromisoformat(rows["1980-12-25"].text)
    assert pseudonym != date(1980, 12, 25)
    assert pseudonym.day > 12
    actual = [rows[text].text for text in ("25/12/1980", "12/25/1980", "1980/12/25")]
    assert actual == [
        f"{pseudonym:%d/%m/%Y}",
        f"{pseudonym:%m/%d/%Y}",
        f"{pseudonym:%Y/%m/%d}",
    ]
    assert all(
        datetime.strptime(rows["03/04/1980"].text, date_format)
        for date_format in ("%d/%m/%Y", "%m/%d/%Y")
    )
    assert rows["31/02/1980"].replaced_kinds == []


def format_date_variants(day: date) -> list[str]:
    ordinal = f"{day.day}{'th' if 10 < day.day < 14 else {1: 'st', 2: 'nd', 3: 'rd'}.get(day.day % 10, 'th')}"
    return [
        f"{day}",
        f"{day.year}/{day.month}/{day.day}",
        f"{day.month}/{day.day}/{day.year}",
        f"{day.day}.{day.month}.{day.year}",
        f"{day:%m-%d-%Y}",
        f"{day:%b} {day.day}, {day.year}",
        f"{day:%b}. {ordinal} {day.year}",
        f"{ordinal} of {day:%B, %Y}",
        f"{day.day}-{day:%b-%Y}",
    ]


def test_date_has_same_pseudonym_in_every_format(replace):
    days = [date(1987, 3, day) for day in range(1, 32)]
    rows = replace(
        [text for day in days for text in format_date_variants(day)]
        + ["05 Sept 1987", "1987-09-05"]
    )
    for day in days:
        pseudonym = date.fromisoformat(rows[str(day)].text)
        assert pseudonym != day
        assert [
            rows[text].text for text in format_date_variants(day)
        ] == format_date_variants(pseudonym)
    assert (
        rows["05 Sept 1987"].text
        == f"{date.fromisoformat(rows['1987-09-05'].text):%d %b %Y}"
    )


def test_invalid_and_unsupported_dates_are_unchanged(replace):
    texts = [
        "13/13/2020",
        "0/5/2020",
        "2020.1.2",
        "3/4-2020",
        "1.1.2.2020",
        "Feb 30th 2020",
        "Mayor 5 2020",
        "3/4/20",
    ]
    assert all(
        (row.text, row.replaced_kinds) == (text, [])
        for text, row in replace(texts).items()
    )


def test_pseudonymizes_emails_with_accented_characters(replace):
    rows = replace(
        ["benoît.roux@example.org", "zoë@example.org", "maria@bücher.example"]
    )
    for text, row in rows.items():
        assert (shape(row.text), row.text.partition("@")[2]) == (
            shape(text),
            text.partition("@")[2],
        )
        assert row.text[:4] != text[:4]


def test_mixed_radix_date_encoding_is_bijective(spark):
    date_format = NUMERIC_DATE
    n_days = (date(2099, 12, 30) - date(1900, 1, 1)).days
    texts = spark.range(-40, n_days + 40).select(
        expr("string(date_add('1900-01-01', int(id))) AS text")
    )
    parsed = texts.select("text", inline(array(date_format.read(col("text"))))).dropna()
    rows = parsed.withColumn(
        "again", date_format.write(col("text"), col("digits"))
    ).collect()
    assert len(rows) == n_days
    assert all(row.again == row.text for row in rows)
    encodings = {(tuple(row.radices), tuple(row.digits)) for row in rows}
    assert encodings == {
        (radices, digits)
        for radices in dict(encodings)
        for digits in product(*map(range, radices))
    }


def test_invalid_values_are_unchanged(replaced):
    assert (
        replaced[INVALID_PII_TEXT].text,
        replaced[INVALID_PII_TEXT].replaced_kinds,
    ) == (INVALID_PII_TEXT, [])


def test_detects_card_anywhere_in_consecutive_digit_groups(replace):
    # A published test card number surrounded by synthetic digit groups and values.
    card = "4111 1111 1111 1111"
    trailing_values = ["2024-02-29", "3782 822463 10005", "2024@example.org"]
    templates = [
        "2024 {0}",
        "{0} 2025",
        "2024-{0}-2025.",
        "2024 {0} {0} 2025 {0}",
        "2024 " * 5000 + "{0}",
    ]
    no_card = "2024 2024 2024 2024 2024"
    texts = [
        *(template.format(card) for template in templates),
        *(f"{card} {value}" for value in trailing_values),
    ]
    rows = replace([card, no_card, f"{card} 2024", *trailing_values, *texts])
    for template in templates:
        row = rows[template.format(card)]
        assert row.replaced_kinds == ["card"] * template.count("{0}")
        assert row.text == template.format(rows[card].text)
    assert all(
        rows[f"{card} {value}"].text == f"{rows[card].text} {rows[value].text}"
        for value in trailing_values
    )
    assert (rows[no_card].text, rows[no_card].replaced_kinds) == (no_card, [])
    # The last four groups also form a valid card number.
    assert rows[f"{card} 2024"].replaced_kinds == ["card", "remnant"]
    assert re.fullmatch(
        rf"{rows[card].text} (?!2024)\d{{4}}", rows[f"{card} 2024"].text
    )


def reference_permute_digits(digits: list[int], tweak: str) -> list[int]:
    key_digest = hashlib.sha256(KEY.encode()).hexdigest()
    digits = list(digits)
    for round_index in range(10):
        for pos in range(round_index % 2, len(digits), 2):
            message = "|".join(
                map(
                    str,
                    [
                        key_digest,
                        tweak,
                        [10] * len(digits),
                        round_index,
                        pos,
                        digits[1 - round_index % 2 :: 2],
                    ],
                )
            )
            digits[pos] = (
                digits[pos] + int(hashlib.sha256(message.encode()).hexdigest()[:15], 16)
            ) % 10
    return digits


def reference_replace_card_run(groups: list[str]) -> str:
    """Pseudonymize card numbers in four-digit groups from left to right, plus any remnants of overlapping matches."""
    digits = list(map(int, "".join(groups)))
    starts = []
    valid_starts = [
        4 * pos
        for pos in range(len(groups) - 3)
        if passes_luhn("".join(groups[pos : pos + 4]))
    ]
    for pos in valid_starts:
        starts += [pos] if not starts or pos >= starts[-1] + 16 else []
    for pos, next_start in pairwise([*starts, len(digits)]):
        payload = [
            digits[pos],
            *reference_permute_digits(digits[pos + 1 : pos + 15], "card"),
        ]
        digits[pos : pos + 16] = next(
            [*payload, check_digit]
            for check_digit in range(10)
            if passes_luhn(str([*payload, check_digit]))
        )
        remnant = slice(
            pos + 16,
            min(
                next_start,
                max(start for start in valid_starts if start < pos + 16) + 16,
            ),
        )
        digits[remnant] = reference_permute_digits(digits[remnant], "remnant")
    return " ".join("".join(map(str, group)) for group in batched(digits, 4))


def test_digit_groups_match_reference_and_leave_no_valid_card_in_plaintext(replace):
    # The digits are random, so about one window in ten passes the Luhn check by chance.
    rng = random.Random(0)
    rows = replace(
        [
            " ".join(f"{rng.randrange(10_000):04}" for _ in range(4 + n % 12))
            for n in range(400)
        ]
    )
    assert sum("remnant" in row.replaced_kinds for row in rows.values()) > 20
    for text, row in rows.items():
        before, after = text.split(), row.text.split()
        assert row.text == reference_replace_card_run(before)
        card_positions = {
            pos + n
            for pos in range(len(before) - 3)
            if passes_luhn(str(before[pos : pos + 4]))
            for n in range(4)
        }
        assert {
            pos for pos in range(len(before)) if before[pos] != after[pos]
        } == card_positions


def test_pseudonym_is_unaffected_by_adjacent_values_and_partial_matches(replace):
    templates = ["room 101 200 {}", "ref 100 200 {}", "é 東 {} 24 hours", "{0}, {0}"]
    values = [*VALUES, "4111 1111 1111 1111", "+49 30 123456", "February 29, 2024"]
    pairs = [pair for pair in product(values, repeat=2) if pair not in AMBIGUOUS_PAIRS]
    template_cases = [
        pair
        for pair in product(templates, values)
        if pair != ("é 東 {} 24 hours", "+49 30 123456")
    ]
    rows = replace(
        [
            *values,
            *map(" ".join, pairs),
            *(template.format(value) for template, value in template_cases),
        ]
    )
    mismatched_pairs = [
        pair
        for pair in pairs
        if rows[" ".join(pair)].text != " ".join(rows[value].text for value in pair)
    ]
    assert mismatched_pairs == []
    assert all(
        rows[template.format(value)].text == template.format(rows[value].text)
        for template, value in template_cases
    )


def test_different_key_produces_different_pseudonyms(replace, replaced):
    assert all(
        row.text != replaced[value].text
        for value, row in replace(VALUES, "another made-up key").items()
    )


@pytest.mark.parametrize("radices", [[7], [17, 30], [3, 10, 2, 5]])
def test_feistel_network_permutes_entire_domain(spark, radices):
    domain = list(product(*map(range, radices)))
    digits_df = make_df(spark, "digits array<int>", [(digits,) for digits in domain])
    pairs = collect_sorted_rows(
        digits_df.withColumn(
            "image", permuted(col("digits"), lit(radices), lit("test"), KEY)
        )
    )
    assert sorted(image for _, image in pairs) == domain
    assert sum(digits == image for digits, image in pairs) < 6


def test_restore_with_same_key_recovers_original_text(spark):
    dates = " ".join(
        str(date(1900, 1, 1) + timedelta(days=n))
        for n in [*range(0, 73_049, 97), 73_048]
    )
    ssns_and_ips = " ".join(
        f"{area:03}-01-9999 10.{area % 256}.0.255" for area in range(660, 900)
    )
    rows = [
        *make_edge_case_rows(),
        (50, dates),
        (51, ssns_and_ips),
        (52, f"{make_prose(1, 30_000)} {', '.join(VALUES)}."),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "replaced_kinds")
    pseudonymized = with_pseudonyms(docs, KEY)
    assert not uses_python_udf(pseudonymized)
    assert {
        doc_id
        for doc_id, _ in set(collect_sorted_rows(pseudonymized, "doc_id", "text"))
        - set(rows)
    } == {50, 51, 52}
    assert_same_rows(
        with_pseudonyms(pseudonymized, KEY, restore=True).drop("replaced_kinds"),
        docs.drop("replaced_kinds"),
    )


def test_handles_null_text_and_empty_input_and_rejects_empty_key(spark, replace):
    assert [tuple(row) for row in replace([None]).values()] == [(None, None, [])]
    assert replace([]) == {}
    with pytest.raises(ValueError, match="key"):
        with_pseudonyms(documents(spark, []), "")
