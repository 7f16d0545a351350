"""Tests for secret scanning against a pure Python reference. All passwords, keys and tokens here are fake."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict
from itertools import groupby, pairwise
from statistics import NormalDist, fmean, pstdev

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.builders import make_df
from tests.compare import collect_sorted_rows
from tests.llm.texts import (
    documents,
    make_edge_case_rows,
    make_prose,
    uses_python_udf,
    with_conflicting_columns,
)
from tillbook.llm import queries
from tillbook.llm.corpus import read_table
from tillbook.llm.randomness import ENCODINGS, run_randomness_tests
from tillbook.llm.secret_scan import compute_fdr_thresholds, with_secrets, mask_secrets

ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.I | re.A,
)
WORDS = """account address buffer change column config default delete element factory filter handler header index item
    length manager message number option parse query reader request result server session stream table value""".split()


def key(seed: int, encoding: str, length: int) -> str:
    return "".join(random.Random(seed).choices(ENCODINGS[encoding], k=length))


def name(seed: int) -> str:
    rng = random.Random(seed)
    words = rng.sample(WORDS, rng.randint(4, 8))
    separator = rng.choice(["", "", "_", "/", "-"])
    return separator.join(
        map(rng.choice([str.lower, str.title, str.upper]), words)
    ) + rng.choice(["", "", "2", "V16"])


def reference_randomness_tests(value: str) -> tuple:
    value = value.replace("-", "+").replace("_", "/")
    encoding, alphabet = next(
        (name, symbols)
        for name, symbols in ENCODINGS.items()
        if set(value) <= set(symbols)
    )
    n = len(value)
    base = len(alphabet)
    digits = [alphabet.index(symbol) for symbol in value]
    chi_squared = sum(
        (value.count(symbol) - n / base) ** 2 / (n / base) for symbol in alphabet
    )
    n_runs = len(list(groupby(digit >= base / 2 for digit in digits)))
    mean = fmean(range(base))
    stddev = pstdev(range(base))
    z = np.array(
        [
            math.sqrt(2 * chi_squared) - math.sqrt(2 * base - 3),
            (n_runs - (n + 1) / 2) / math.sqrt((n - 1) / 4),
            sum((x - mean) * (y - mean) for x, y in pairwise(digits))
            / stddev**2
            / math.sqrt(n - 1),
        ]
    )
    correlation = -((fmean(abs(digit - mean) for digit in range(base)) / stddev) ** 2)
    distance = math.sqrt(
        z @ np.linalg.solve([[1, 0, 0], [0, 1, correlation], [0, correlation, 1]], z)
    )
    null_hypothesis_z = math.sqrt(
        2 * (base - 1 + (n - 1) * (base / min(base / 2, 20) - 1))
    ) - math.sqrt(2 * base - 3)
    margins = (distance - math.sqrt(null_hypothesis_z**2 + 2)) / 1.15, *(
        abs(z[1:]) - 0.8 * math.sqrt(n - 1)
    )
    margin = math.ceil(max(margins) * 32) / 32
    return *z, NormalDist().cdf(max(-8, min(8, margin))), encoding


def reference_base_spans(
    text: str, assign_group: int = 2
) -> list[tuple[str, int, int]]:
    return [
        *(
            ("assign", *match.span(assign_group))
            for match in ASSIGNMENT_PATTERN.finditer(text)
            if len(match[2]) >= 6
        ),
        *(
            ("access", *match.span())
            for match in re.finditer("AKIA[A-Z0-9]+", text)
            if len(match[0]) >= 20
        ),
        *(
            ("hex", *match.span())
            for match in re.finditer("[0-9a-f]+", text)
            if len(match[0]) >= 24
        ),
    ]


def reference_spans(
    texts: list[str], assign_group: int = 2
) -> dict[str, list[tuple[str, int, int]]]:
    candidate_pattern = re.compile("[A-Za-z0-9+/_-]{20,}")
    alnum_pattern = re.compile("[A-Za-z0-9]{20,}")
    strata = defaultdict(list)
    discoveries = set()
    spans_by_text = {}
    for value in {
        value
        for text in texts
        for pattern in (candidate_pattern, alnum_pattern)
        for value in pattern.findall(text)
    }:
        *_, p_value, encoding = reference_randomness_tests(value)
        if p_value <= 0.8:
            strata[encoding, len(value).bit_length()].append((p_value / 0.8, value))
    for results in map(sorted, strata.values()):
        cutoff_rank = max(
            (
                rank
                for rank, (p_value, _) in enumerate(results, 1)
                if p_value <= 0.05 * rank / len(results)
            ),
            default=0,
        )
        discoveries.update(value for _, value in results[:cutoff_rank])
    for text in texts:
        spans = reference_base_spans(text, assign_group)
        for full_match in candidate_pattern.finditer(text):
            candidates = (
                [full_match]
                if full_match[0] in discoveries
                else alnum_pattern.finditer(text, *full_match.span())
            )
            spans += [
                ("random", *match.span())
                for match in candidates
                if match[0] in discoveries
            ]
        spans_by_text[text] = sorted(spans, key=lambda span: span[1])
    return spans_by_text


def reference_mask_text(
    text: str | None, spans: list[tuple[int, int]] | None, marker: str
) -> str | None:
    masked_offsets = {
        offset for start, end in spans or [] for offset in range(start, end)
    }
    runs = groupby(enumerate(text or ""), lambda item: item[0] in masked_offsets)
    return text and "".join(
        marker if is_masked else "".join(char for _, char in run)
        for is_masked, run in runs
    )


def find_random_secrets(spark, texts: list[str]) -> set[str]:
    docs_df = documents(spark, list(enumerate(texts)))
    rows = with_secrets(docs_df, compute_fdr_thresholds(docs_df)).collect()
    return {
        row.text[secret.start : secret.end]
        for row in rows
        for secret in row.secrets
        if secret.kind == "random"
    }


def test_randomness_statistics_match_reference(spark):
    keys = [
        key(length, encoding, length)
        for encoding in ENCODINGS
        for length in (20, 33, 500)
    ]
    values = sorted(
        {
            *keys,
            *map(name, range(30)),
            "a" * 20,
            "09" * 20,
            ENCODINGS["base62"],
            "aB-_" * 9,
        }
    )
    result_df = make_df(
        spark, "value string", [(value,) for value in values]
    ).withColumn("test", run_randomness_tests(col("value")))
    assert collect_sorted_rows(result_df.select("value", "test.*")) == [
        pytest.approx((value, *reference_randomness_tests(value)), abs=1e-6)
        for value in values
    ]
    assert (
        spark.range(1)
        .select(run_randomness_tests(lit("no encoding has spaces")))
        .first()[0]
        is None
    )


@pytest.mark.parametrize(
    ("encoding", "length"),
    [("base62", 24), ("base64", 44), ("hex", 40), ("base32", 100)],
)
def test_p_values_are_valid_under_worst_case_null_hypothesis(encoding, length):
    rng = random.Random(1)
    alphabet = ENCODINGS[encoding]
    values = (
        "".join(
            rng.choices(rng.sample(alphabet, min(len(alphabet) // 2, 20)), k=length)
        )
        for _ in range(1000)
    )
    p_values = np.array([reference_randomness_tests(value)[-2] for value in values])
    for alpha in (0.01, 0.05):
        assert (p_values <= alpha).mean() <= alpha + 2 * math.sqrt(alpha / 1000)


def test_adjacent_pairs_are_counted_once_across_chunk_boundaries(spark):
    values = [
        key(length, "base64", length)
        for length in (2, 1023, 1024, 1025, 1026, 2048, 2049, 2050, 50_000)
    ]
    values_df = make_df(spark, "value string", [(value,) for value in values])
    for value, result in values_df.select(
        "value", run_randomness_tests(col("value"))
    ).collect():
        assert tuple(result) == pytest.approx(reference_randomness_tests(value))


def test_spans_match_reference_on_edge_cases(spark):
    injected_texts = [
        f"👩‍👩‍👧 é TOKEN' = \"{key(1, 'hex', 40)}\" and Api_Key:AKIA{key(2, 'base32', 16)}.",
        "secret: token = abcdefgh; passwd=short password=sixsix to\u212aen=kelvin ſecret=longess AKIASHORT",
        f"https://host.example/application/settings/reader/manager/handler/{key(3, 'base62', 36)}{'/session' * 6}",
        f"{key(4, 'base64', 3000)}==\n{key(5, 'base64', 44).replace('+', '-')}",
        " é".join(f"apikey={key(n, 'hex', 24)}" for n in range(3000)),
        *(
            f"{name(n)} {key(n, encoding, 20 + n)}"
            for n in range(0, 60, 3)
            for encoding in ENCODINGS
        ),
    ]
    rows = [*make_edge_case_rows(), *enumerate(injected_texts, 100)]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "secrets", "value", "stratum"
    )
    scanned_df = with_secrets(docs_df, compute_fdr_thresholds(docs_df))
    expected = reference_spans([text or "" for _, text in rows])
    actual = [
        (row.doc_id, row.result, *(tuple(secret)[:3] for secret in row.secrets))
        for row in scanned_df.collect()
    ]
    assert Counter(actual) == Counter(
        (doc_id, "mine", *expected[text or ""]) for doc_id, text in rows
    )
    assert expected[injected_texts[1]] == [("assign", 48, 54)]
    assert expected[injected_texts[2]] == [("random", 65, 101)]
    assert not uses_python_udf(scanned_df)


def test_detects_keys_among_identifiers_with_low_false_discovery_rate(spark):
    key_formats = [
        ("base62", 32),
        ("base64", 44),
        ("upper hex", 40),
        ("base32", 52),
        ("base36", 50),
        ("letters", 40),
    ]
    keys = {key(seed, *key_format) for seed in range(50) for key_format in key_formats}
    detected = find_random_secrets(
        spark,
        [
            f"{make_prose(1, 5)} {value} {make_prose(2, 5)}"
            for value in (*keys, *map(name, range(3000)))
        ],
    )
    assert len(detected & keys) >= 0.9 * len(keys)
    assert len(detected - keys) <= 0.05 * len(detected)


def test_each_randomness_test_filters_out_patterns_the_others_miss(spark):
    shuffled_alphabet = "".join(random.Random(1).sample(ENCODINGS["base62"], 62))
    few_symbols = "".join(random.Random(2).choices("0AZcmz", k=64))
    sorted_symbols = "".join(sorted(key(3, "base62", 64)))
    alphabet_halves = ENCODINGS["base62"][:31], ENCODINGS["base62"][31:]
    alternating = "".join(map(random.Random(5).choice, alphabet_halves * 32))
    random_key = key(4, "base62", 64)
    assert find_random_secrets(
        spark, [shuffled_alphabet, few_symbols, sorted_symbols, alternating, random_key]
    ) == {random_key}


def test_detection_depends_on_distinct_candidates_in_stratum(spark):
    keys = [
        value
        for seed in range(200)
        if reference_randomness_tests(value := key(seed, "base62", 26))[-1] == "base62"
    ]
    borderline_key = next(
        value for value in keys if 0.01 < reference_randomness_tests(value)[-2] < 0.02
    )
    partially_random = [
        value
        for random_key in keys
        if 0.2
        < reference_randomness_tests(value := f"{random_key[:20]}Aaaa11")[-2]
        < 0.8
    ]
    assert borderline_key in find_random_secrets(spark, keys + partially_random[:20])
    assert borderline_key not in find_random_secrets(
        spark, [borderline_key] * 500 + partially_random[:20]
    )


def test_masking_merges_overlapping_spans_and_preserves_other_text(spark):
    rng = random.Random(1)
    cases = [(None, []), ("", []), ("no spans", None), ("whole", [(0, 5)])]
    for length in [*range(1, 40), 300_000]:
        starts = rng.choices(range(length), k=1 + length // 6)
        spans = [(start, min(start + rng.randint(1, 8), length)) for start in starts]
        cases.append(("".join(rng.choices("aé東👩\ufeff\ufffe\x00 ", k=length)), spans))
    schema = "doc_id int, text string, secrets array<struct<start int, end int>>"
    scanned_df = spark.createDataFrame(
        [(doc_id, *case) for doc_id, case in enumerate(cases)], schema
    )
    masked_rows = collect_sorted_rows(mask_secrets(scanned_df, "$1"), "doc_id", "text")
    assert dict(masked_rows) == {
        doc_id: reference_mask_text(*case, "$1") for doc_id, case in enumerate(cases)
    }
    assert mask_secrets(scanned_df.limit(0)).collect() == []


def test_masks_detected_secrets_and_leaves_clean_texts_unchanged(spark):
    text_with_secrets = f"é token={key(1, 'hex', 40)} and {key(2, 'base62', 64)}."
    clean_rows = [
        (doc_id, text)
        for doc_id, text in make_edge_case_rows()
        if not reference_base_spans(text or "")
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*clean_rows, (100, text_with_secrets)]), "start", "length"
    )
    masked_df = mask_secrets(with_secrets(docs_df, compute_fdr_thresholds(docs_df)))
    expected = [*clean_rows, (100, "é token=[SECRET] and [SECRET].")]
    assert Counter(
        collect_sorted_rows(masked_df, "doc_id", "text", "length")
    ) == Counter((*row, "mine") for row in expected)
    assert not uses_python_udf(masked_df)


def test_nested_expressions_resolve_below_default_analyzer_iteration_limit(
    spark, set_conf
):
    set_conf("spark.sql.analyzer.maxIterations", 90)
    assert (
        "secrets"
        in with_secrets(
            make_df(spark, "text string", []), {"hex from 32": 0.01}
        ).columns
    )


def test_handles_empty_input_and_empty_thresholds(spark):
    assert compute_fdr_thresholds(documents(spark, [])) == {}
    assert with_secrets(documents(spark, []), {}).collect() == []
    assert (
        with_secrets(documents(spark, [(1, key(1, "base62", 64))]), {}).first().secrets
        == []
    )


def test_query_returns_spans_with_counts_and_digest(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    docs = collect_sorted_rows(
        read_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    spans_by_text = reference_spans([text for _, text in docs], assign_group=0)

    def make_expected_row(doc_id: int, spans: list[tuple]) -> tuple:
        formatted_spans = [":".join(map(str, span)) for span in spans]
        kind_counts = Counter(kind for kind, *_ in spans)
        base_digest = hashlib.sha256(
            ",".join(span for span in formatted_spans if "random" not in span).encode()
        ).hexdigest()
        return (
            doc_id,
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
            base_digest,
            ",".join(formatted_spans),
        )

    assert any(spans_by_text.values())
    assert collect_sorted_rows(queries.secret_findings(spark, data_dir)) == [
        make_expected_row(doc_id, spans_by_text[text]) for doc_id, text in docs
    ]


def test_query_includes_name_in_assignment_span_but_filters_on_value_length(
    spark, tmp_path
):
    text = f"👩 Token = '{'a' * 24}' password=short passwd:sixsix"
    documents(spark, [(1, text)]).write.parquet(str(tmp_path / "documents.parquet"))
    spans = "assign:2:35,hex:11:35,assign:52:65"
    digest = hashlib.sha256(spans.encode()).hexdigest()
    assert collect_sorted_rows(queries.secret_findings(spark, str(tmp_path))) == [
        (1, 2, 0, 1, digest, spans)
    ]
