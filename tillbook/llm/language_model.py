"""Score documents with a maximum-entropy language model trained on the corpus itself.

Texts are split on ASCII whitespace, with A-Z lower-cased and one end token appended. Each token is identified by a
64-bit hash, which is used to build the features and to assign the token to a leaf of a single class tree. The model
predicts the leaf from the context, and tokens that share a leaf split its probability according to their counts. Some
probability mass is reserved for an unknown word, and the probabilities sum to one.

Training therefore needs no vocabulary, and its memory use is independent of corpus size. The token counts table does
grow with the corpus. Scoring broadcasts a bounded number of the highest counts (the head), which keeps hot keys out of
the shuffle, and joins the rest.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    inline,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    rint,
    struct,
    xxhash64,
)

from tillbook.llm.maxent import ClassTree, MaxentModel, hash_contexts
from tillbook.llm.ragged import list_array, struct_array
from tillbook.llm.tasks import (
    average_over_partitions,
    make_text_udf,
    ship_package,
    text_slices,
)
from tillbook.llm.words import LOWER_CASE_TABLE, Words, hash_words
from tillbook.operators.skew import join_dimension
from tillbook.session import materialize, new_work_dir

SMOOTHING = 0.1
# Quantization step: weights are transferred as 16-bit integer multiples of this value.
WEIGHT_UNIT = 2**-9

# Words are stored with their trailing space, so this cannot collide with a real word.
_END_TOKEN = pa.array([b"  "], pa.large_binary())
_COUNT_BATCH_BYTES = 4 * 2**20
# Each task returns a table of weight deltas, so it needs enough tokens to justify that cost. Tasks are only made
# smaller to use idle cores.
_TOKENS_PER_TASK = 2**23
_LEAST_TOKENS_PER_TASK = 2**18
# Logarithms are summed in fixed point at this resolution, so scores do not depend on summation order or location.
_LOG_UNIT = 2**-32
_SUM_COLUMNS = ("n_known", "by_counts", "by_context")
_PARTIAL_SCORES_SCHEMA = """n_tokens bigint, n_known bigint, by_counts bigint, by_context bigint,
    rare array<struct<token bigint, by_context bigint>>"""


class _Tokens(NamedTuple):
    """Dictionary-encoded tokens for a batch of texts. ``positions`` indexes the ``hashes`` of the distinct tokens."""

    offsets: np.ndarray
    positions: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _Tokens:
        words = Words.of(texts, LOWER_CASE_TABLE)
        indices, vocabulary = words.dictionary()
        indices = np.insert(indices, words.first[1:], len(vocabulary))
        vocabulary = pa.concat_arrays([vocabulary, _END_TOKEN])
        return cls(
            words.first + np.arange(len(words.first)),
            indices,
            hash_words(vocabulary).view(np.int64),
        )

    def events(self, model: MaxentModel) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashed context and class tree leaf of each token."""
        leaves = self.hashes % len(model.tree.symbol_slots)
        return hash_contexts(
            self.offsets, self.hashes.take(self.positions)
        ), leaves.take(self.positions)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``counts`` has the count ``n`` of each ``token``; ``spectrum`` has the number of tokens per count."""

    counts: DataFrame
    spectrum: dict[int, int]
    maxent: Broadcast[MaxentModel]

    @property
    def n_tokens(self) -> int:
        return sum(count * n_distinct for count, n_distinct in self.spectrum.items())

    @property
    def n_distinct(self) -> int:
        return sum(self.spectrum.values())


def fit_language_model(
    docs: DataFrame,
    updates: int = 3,
    rate: float = 1.0,
    rows_per_feature: int = 2**15,
    leaves: int = 2**20,
) -> LanguageModel:
    """Count the tokens in the ``text`` column and train on them for one epoch.

    The texts are written to the shared work directory in ``updates`` batches. For each batch, every task starts from
    the current weights and takes gradient steps on its own texts. The weights are then updated by the mean delta across
    tasks, weighted by token count. Counts are exact; the weights depend somewhat on how the texts are partitioned.

    A null text is treated as empty and has only the end token. Long texts are not truncated, and duplicate rows are
    not removed. An empty input gives a model with no known tokens.
    """
    spark = docs.sparkSession
    texts = docs.select("text")
    ship_package(spark)
    counts = materialize(
        texts.mapInArrow(_count_tokens, "token bigint, n bigint")
        .groupBy("token")
        .agg(F.sum("n").alias("n"))
    )
    # Safe to collect: k distinct counts require at least k * k / 2 tokens.
    spectrum = dict(counts.groupBy("n").count().collect())
    maxent = MaxentModel.untrained(
        ClassTree.of(_compute_leaf_masses(counts, leaves)), rows_per_feature, np.int16
    )
    if spectrum and updates:
        batch_tokens = (
            sum(count * n_distinct for count, n_distinct in spectrum.items()) // updates
        )
        min_tasks = min(
            batch_tokens // _LEAST_TOKENS_PER_TASK,
            spark.sparkContext.defaultParallelism,
        )
        for step, batch in enumerate(_split_into_batches(texts, updates), 1):
            _update_weights(
                maxent,
                batch.coalesce(max(batch_tokens // _TOKENS_PER_TASK, min_tasks, 1)),
                rate / math.sqrt(step),
            )
    return LanguageModel(counts, spectrum, spark.sparkContext.broadcast(maxent))


def score_with_language_model(
    docs: DataFrame, model: LanguageModel, head_tokens: int = 2**19
) -> DataFrame:
    """Return one row per document, with its ``doc_id`` and the following metrics for its ``text``.

    ``n_tokens`` includes the end token, and ``n_known`` counts the tokens seen in training. ``score`` is the text's
    log10 probability, and ``base_score`` is a baseline that uses only the smoothed unigram counts. At most
    ``head_tokens`` counts are broadcast and the rest are joined; this does not affect the results.

    A null text is scored as empty, and long texts are not truncated. Ids may be null or duplicated, and an empty input
    gives an empty result. A model trained on an empty corpus has no known tokens and gives scores of 0.
    """
    head_sizes = {
        2**exponent: sum(k for n, k in model.spectrum.items() if n >= 2**exponent)
        for exponent in range(63)
    }
    is_frequent = col("n") >= min(
        min_count
        for min_count, head_size in head_sizes.items()
        if head_size <= head_tokens
    )
    head_bc = docs.sparkSession.sparkContext.broadcast(
        model.counts.filter(is_frequent).toArrow().sort_by("token")
    )
    score_udf = make_text_udf(
        docs.sparkSession,
        partial(_compute_partial_scores, head_bc, model.maxent),
        _PARTIAL_SCORES_SCHEMA,
    )
    scored_df = docs.select("doc_id", score_udf("text").alias("partial")).select(
        "doc_id", "partial.*"
    )
    # Ids may be null or duplicated, so add a surrogate key and materialize it to keep it stable.
    scored_df = materialize(scored_df.withColumn("row", monotonically_increasing_id()))

    count_gain = rint(log10(col("n") / SMOOTHING + 1) / _LOG_UNIT).cast("bigint")
    rare_sums_df = (
        join_dimension(
            scored_df.select("row", inline("rare")),
            model.counts.filter(~is_frequent),
            "token",
            "inner",
        )
        .withColumns({"n_known": lit(1), "by_counts": count_gain})
        .groupBy("row")
        .agg(
            struct(*(F.sum(name).alias(name) for name in _SUM_COLUMNS)).alias("of_rare")
        )
    )
    sums = {
        name: col(name) + coalesce(f"of_rare.{name}", lit(0)) for name in _SUM_COLUMNS
    }
    all_unknown_score = col("n_tokens") * math.log10(
        SMOOTHING / (model.n_tokens + SMOOTHING * (model.n_distinct + 1))
    )
    return scored_df.join(rare_sums_df, "row", "left").select(
        "doc_id",
        "n_tokens",
        sums["n_known"].alias("n_known"),
        (all_unknown_score + sums["by_counts"] * _LOG_UNIT).alias("base_score"),
        (
            all_unknown_score + (sums["by_counts"] + sums["by_context"]) * _LOG_UNIT
        ).alias("score"),
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in text_slices(batch["text"], _COUNT_BATCH_BYTES):
            tokens = _Tokens.of(batch["text"][row_slice])
            yield pa.record_batch(
                {"token": tokens.hashes, "n": np.bincount(tokens.positions)}
            )


def _compute_leaf_masses(counts: DataFrame, leaves: int) -> np.ndarray:
    """Sum the smoothed token counts per leaf, in units of ``SMOOTHING``."""
    sums = counts.groupBy(pmod("token", leaves).cast("int")).agg(
        F.sum(col("n") * round(1 / SMOOTHING) + 1)
    )
    (leaf, mass), masses = sums.toArrow().columns, np.zeros(leaves, np.int64)
    masses[leaf.to_numpy()] = mass.to_numpy()
    return masses


def _split_into_batches(texts: DataFrame, n_batches: int) -> list[DataFrame]:
    work_dir = new_work_dir(texts.sparkSession, "lots")
    texts.withColumn("lot", pmod(xxhash64("text"), n_batches)).write.parquet(
        work_dir, partitionBy="lot"
    )
    partitioned_df = texts.sparkSession.read.schema("text string, lot int").parquet(
        work_dir
    )
    return [
        partitioned_df.filter(col("lot") == batch_id) for batch_id in range(n_batches)
    ]


def _update_weights(model: MaxentModel, batch: DataFrame, rate: float) -> None:
    """Train on one batch and apply the tasks' averaged weight deltas to the model in place."""
    model_bc = batch.sparkSession.sparkContext.broadcast(model)
    max_weight = np.iinfo(model.weights.dtype).max
    weights = model.weights.ravel()
    for indices, deltas in average_over_partitions(
        batch, partial(_compute_weight_deltas, model_bc, rate), len(weights)
    ):
        weights[indices] = np.clip(weights[indices] + deltas, -max_weight, max_weight)
    model_bc.destroy()


def _dequantize(model: MaxentModel) -> MaxentModel:
    return replace(model, weights=model.weights * np.float32(WEIGHT_UNIT))


@lru_cache(maxsize=1)
def _get_worker_model(model_bc: Broadcast[MaxentModel]) -> MaxentModel:
    return _dequantize(model_bc.value)


def _compute_weight_deltas(
    start: Broadcast[MaxentModel], rate: float, slices: Iterator[pa.Array]
) -> tuple[int, np.ndarray]:
    model, n_tokens = _dequantize(start.value), 0
    for tokens in map(_Tokens.of, slices):
        model.learn(*tokens.events(model), rate)
        n_tokens += len(tokens.positions)
    deltas = np.rint(
        np.divide(model.weights, WEIGHT_UNIT, out=model.weights), out=model.weights
    ).astype(np.int32)
    deltas -= start.value.weights
    return n_tokens, deltas


def _compute_partial_scores(
    head_bc: Broadcast[pa.Table], model_bc: Broadcast[MaxentModel], texts: pa.Array
) -> pa.StructArray:
    """Sum the count and context log gains of each text's frequent tokens, and list the remaining tokens in ``rare``.

    Gains are relative to the probability of an unknown token.
    """
    tokens = _Tokens.of(texts)
    model = _get_worker_model(model_bc)
    counts = _lookup_head_counts(head_bc.value, tokens.hashes)
    count_gains = (
        np.rint(np.log10(counts / SMOOTHING + 1) / _LOG_UNIT)
        .astype(np.int64)
        .take(tokens.positions)
    )
    context_gains = np.rint(
        model.log10_gains(*tokens.events(model)) / _LOG_UNIT
    ).astype(np.int64)
    rare_idx = np.flatnonzero(count_gains == 0)
    rare_offsets = np.searchsorted(rare_idx, tokens.offsets)
    rare_tokens = struct_array(
        token=tokens.hashes[tokens.positions[rare_idx]],
        by_context=context_gains[rare_idx],
    )
    context_gains[rare_idx] = 0
    return struct_array(
        n_tokens=np.diff(tokens.offsets),
        n_known=np.diff(tokens.offsets - rare_offsets),
        by_counts=np.add.reduceat(count_gains, tokens.offsets[:-1]),
        by_context=np.add.reduceat(context_gains, tokens.offsets[:-1]),
        rare=list_array(rare_offsets, rare_tokens),
    )


def _lookup_head_counts(head: pa.Table, hashes: np.ndarray) -> np.ndarray:
    """Return each token's count in ``head``, or 0 if absent. Lookups run in sorted order for CPU cache locality."""
    head_hashes = head["token"].to_numpy()
    counts = np.zeros(len(hashes), np.int64)
    order = np.argsort(hashes)
    if len(head_hashes):
        indices = np.searchsorted(head_hashes[:-1], hashes[order])
        counts[order] = np.where(
            head_hashes[indices] == hashes[order], head["n"].to_numpy()[indices], 0
        )
    return counts
