"""Tests for the language model: exact counts, probability normalization, and held-out likelihood gains."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from tests.builders import make_df
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.texts import (
    documents,
    lowercase_ascii,
    make_edge_case_rows,
    make_prose,
    with_conflicting_columns,
    split_on_whitespace,
)
from tillbook.llm import queries
from tillbook.llm.language_model import (
    WEIGHT_UNIT,
    fit_language_model,
    score_with_language_model,
)
from tillbook.llm.maxent import NUM_CLASSES, ClassTree, MaxentModel, hash_contexts


def reference_tokenize(text: str | None) -> list[str | None]:
    return [*split_on_whitespace(lowercase_ascii(text)), None]


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize("head_tokens", [0, 300, 10**6])
def test_counts_are_exact_for_any_broadcast_size(spark, head_tokens):
    train_rows = make_edge_case_rows()
    unseen_rows = [(70, "never seen WORDS, and X"), (71, make_prose(9, 300))]
    model = fit_language_model(documents(spark, train_rows), updates=1)
    counts = Counter(
        token for _, text in train_rows for token in reference_tokenize(text)
    )
    assert (model.n_tokens, model.n_distinct) == (counts.total(), len(counts))

    def reference_metrics(text: str | None) -> tuple:
        token_counts = [counts[token] for token in reference_tokenize(text)]
        total = counts.total() + 0.1 * (len(counts) + 1)
        return (
            len(token_counts),
            sum(map(bool, token_counts)),
            sum(math.log10((count + 0.1) / total) for count in token_counts),
        )

    docs = with_conflicting_columns(
        documents(spark, train_rows + unseen_rows), "score", "rare", "partial"
    )
    scores = score_with_language_model(docs, model, head_tokens)
    expected = [
        (doc_id, *reference_metrics(text)) for doc_id, text in train_rows + unseen_rows
    ]
    schema = "doc_id bigint, n_tokens bigint, n_known bigint, base_score double"
    assert_same_rows(scores.drop("score"), make_df(spark, schema, expected))
    assert all(
        -math.inf < score < 0 for (score,) in collect_sorted_rows(scores, "score")
    )


def reference_choices(
    model: MaxentModel, contexts: list[int], symbol: int, weight_unit: float = 1
) -> list[tuple]:
    """Return (weight row indices, branch probabilities, chosen branch) for each node from the root to a symbol."""
    path, choices, table_offset = [int(model.tree.symbol_slots[symbol])], [], 0
    while path[0] >= NUM_CLASSES:
        path.insert(0, int(model.tree.class_slots[path[0] // NUM_CLASSES]))
    for level, (node, branch) in enumerate(divmod(slot, NUM_CLASSES) for slot in path):
        hashes = [
            (context + node) * 0x9E3779B9 % 2**32
            for context in contexts[: 4 if level < 3 else 1]
        ]
        rows = [
            ((table_offset + n << 32) + feature_hash) * model.rows_per_feature >> 32
            for n, feature_hash in enumerate(hashes)
        ]
        exp_logits = np.exp(
            model.tree.priors[node]
            + weight_unit * model.weights[rows].sum(axis=0, dtype=float)
        )
        choices.append((rows, exp_logits / exp_logits.sum(), branch))
        table_offset += len(rows)
    return choices


def reference_context_hashes(hashes: list[int]) -> list[int]:
    third_last, second_last, last = [0, 0, 0, *hashes][-3:]
    mixed = (last ^ last >> 30) * 0xBF58476D1CE4E5B9 % 2**64
    mixed = (mixed ^ mixed >> 27) * 0x94D049BB133111EB % 2**64
    return [
        (hash64 ^ hash64 >> 32) % 2**32
        for hash64 in (
            last,
            ((mixed ^ mixed >> 31) + second_last) % 2**64,
            second_last,
            third_last,
        )
    ]


@pytest.mark.usefixtures("many_tasks")
def test_trained_scores_match_reference_for_joined_and_broadcast_counts(spark):
    train_rows = [
        *make_edge_case_rows(3000),
        *((n, make_prose(n, 200)) for n in range(100, 130)),
    ]
    n_leaves = 1024
    model = fit_language_model(
        documents(spark, train_rows), rows_per_feature=512, leaves=n_leaves
    )

    def hash_tokens(text: str | None) -> list[int]:
        return [
            xxhash.xxh3_64_intdigest(f"{token or ' '} ".encode())
            for token in reference_tokenize(text)
        ]

    counts = Counter(token for _, text in train_rows for token in hash_tokens(text))
    leaf_masses = Counter()
    for token, count in counts.items():
        leaf_masses[token % n_leaves] += count + 0.1
    oov_prob = 0.1 / (leaf_masses.total() + 0.1)

    def reference_probability(history: list[int], token: int) -> float:
        if token not in counts:
            return oov_prob
        choices = reference_choices(
            model.maxent.value,
            reference_context_hashes(history),
            token % n_leaves,
            WEIGHT_UNIT,
        )
        prob_in_leaf = (counts[token] + 0.1) / leaf_masses[token % n_leaves]
        return (
            (1 - oov_prob)
            * prob_in_leaf
            * math.prod(probs[branch] for _, probs, branch in choices)
        )

    def reference_score(tokens: list[int]) -> float:
        return sum(
            math.log10(reference_probability(tokens[:pos], token))
            for pos, token in enumerate(tokens)
        )

    history = hash_tokens(make_prose(100, 200))[:5]
    assert sum(
        reference_probability(history, token) for token in [*counts, 0]
    ) == pytest.approx(1, abs=1e-6)
    texts = [None, "never seen WORDS, and X", make_prose(9, 300), make_prose(100, 200)]
    docs = documents(spark, list(enumerate(texts)))
    joined, hybrid, broadcast = (
        score_with_language_model(docs, model, head_tokens).toArrow()
        for head_tokens in (0, 300, 10**6)
    )
    assert collect_sorted_rows(joined, "doc_id", "score") == [
        (n, pytest.approx(reference_score(hash_tokens(t)))) for n, t in enumerate(texts)
    ]
    assert_same_rows(hybrid, joined)
    assert_same_rows(broadcast, joined)


@pytest.mark.parametrize("n_symbols", [1, 1024, 70_001])
def test_conditional_probabilities_sum_to_one(n_symbols):
    rng = np.random.default_rng(0)
    masses = rng.integers(1, 1000, n_symbols)
    model = MaxentModel.untrained(ClassTree.of(masses), rows_per_feature=64)
    symbols = rng.zipf(1.5, 50_000) % n_symbols
    model.learn(hash_contexts(np.arange(0, 50_001, 100), symbols), symbols, rate=1.0)
    continuations = np.column_stack(
        [np.tile([3, 1, 2], (n_symbols, 1)), np.arange(n_symbols)]
    ).ravel()
    contexts = hash_contexts(np.arange(n_symbols + 1) * 4, continuations)[3::4]
    assert masses @ 10 ** model.log10_gains(
        contexts, np.arange(n_symbols)
    ) / masses.sum() == pytest.approx(1, abs=1e-5)


def test_training_step_accumulates_gradients_per_weight_row():
    rng = np.random.default_rng(0)
    model = MaxentModel.untrained(
        ClassTree.of(np.ones(NUM_CLASSES, int)), rows_per_feature=64
    )
    model.weights[:] = rng.normal(size=model.weights.shape)
    contexts = rng.zipf(1.5, (500, 4)).astype(np.uint32)
    symbols = rng.integers(NUM_CLASSES, size=500)
    gradient_sums = np.zeros(model.weights.shape)
    occurrences = np.zeros((len(model.weights), 1))
    for context_hashes, symbol in zip(contexts.tolist(), symbols, strict=True):
        [(rows, probs, branch)] = reference_choices(model, context_hashes, symbol)
        gradient_sums[rows] += np.eye(NUM_CLASSES)[branch] - probs
        occurrences[rows] += 1
    expected = model.weights + gradient_sums / (occurrences + 8)
    model.learn(contexts, symbols, rate=1.0)
    np.testing.assert_allclose(model.weights, expected, atol=1e-4)


def test_class_tree_is_compact_preserves_masses_and_keeps_frequent_symbols_shallow():
    masses = np.random.default_rng(0).permutation(
        10**13 // np.arange(1, 300_001) ** 2 // 200
    )
    tree = ClassTree.of(masses)
    log_probs = np.zeros(len(masses))
    depths = np.zeros(len(masses))
    for _, indices, slots in tree.levels(np.arange(len(masses))):
        log_probs[indices] += tree.priors.take(slots)
        depths[indices] += 1
    np.testing.assert_allclose(
        np.exp(log_probs) * (depths > 0), masses / masses.sum(), rtol=1e-5
    )
    assert len(tree.priors) < len(masses) / 8
    assert depths[masses.argmax()] == 1


@pytest.mark.usefixtures("many_tasks")
def test_distinguishes_similarly_spelled_rare_words_as_context_and_target(spark):
    frequent_words = " ".join(f"w{n}" for n in range(1100))
    texts = [frequent_words] * 80 + [
        f"a{n}a b{n}b w{copy}" for n in range(40) for copy in range(60)
    ]
    model = fit_language_model(documents(spark, list(enumerate(texts))))
    pairs = [
        (40 * first + second, f"a{first}a b{second}b")
        for first in range(40)
        for second in range(40)
    ]
    scored = collect_sorted_rows(
        score_with_language_model(documents(spark, pairs), model, head_tokens=10),
        "doc_id",
        "score",
    )
    scores = np.reshape([score for _, score in sorted(scored)], (40, 40))
    assert (scores.diagonal() > np.median(scores, axis=0) + 0.05).all()
    assert (scores.diagonal() > np.median(scores, axis=1) + 0.05).all()


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize("head_tokens", [30, 2**19])
def test_untrained_model_matches_unigram_baseline(spark, head_tokens):
    docs = documents(spark, [(n, make_prose(n, 2000)) for n in range(20)])
    model = fit_language_model(docs, updates=0)
    scores = score_with_language_model(
        docs.union(documents(spark, [(20, "never-seen words")])), model, head_tokens
    )
    for n_tokens, base_score, score in collect_sorted_rows(
        scores, "n_tokens", "base_score", "score"
    ):
        assert abs(base_score - score) < 1e-6 * n_tokens


def test_skip_gram_feature_predicts_across_random_words(spark):
    rng = random.Random(0)

    def make_sentence(open_id: int, close_id: int) -> str:
        return (
            f"open{open_id} w{rng.randrange(30)} w{rng.randrange(30)} close{close_id}"
        )

    model = fit_language_model(
        documents(spark, [(n, make_sentence(n % 8, n % 8)) for n in range(60_000)])
    )
    scores = score_with_language_model(
        documents(spark, [(0, make_sentence(1, 1)), (1, make_sentence(1, 2))]), model
    )
    (_, matched_score), (_, mismatched_score) = collect_sorted_rows(
        scores, "doc_id", "score"
    )
    assert matched_score > mismatched_score + 1


def test_held_out_likelihood_exceeds_unigram_baseline(spark, data_root):
    scores = queries.text_likelihoods(spark, str(data_root / "sf0.01")).filter(
        "held_out"
    )
    gain_per_token, improved_fraction = scores.selectExpr(
        "sum(score - base_score) / sum(n_tokens)", "avg(int(score > base_score))"
    ).first()
    assert gain_per_token > 0.1
    assert improved_fraction > 0.9


def test_handles_empty_training_and_scoring_input(spark):
    model = fit_language_model(documents(spark, []))
    [(n_tokens, n_known, base_score, score)] = collect_sorted_rows(
        score_with_language_model(documents(spark, [(1, "two words")]), model).drop(
            "doc_id"
        )
    )
    assert (n_tokens, n_known, base_score) == (3, 0, pytest.approx(0))
    assert math.isfinite(score)
    assert score_with_language_model(documents(spark, []), model).collect() == []
