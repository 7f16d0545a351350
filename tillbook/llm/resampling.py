"""Sample documents that resemble a target dataset, by importance resampling on hashed n-grams (Xie et al., 2023).

A document's weight is its log-likelihood ratio under bag-of-n-grams models of the target and the corpus. Adding Gumbel
noise and taking the top k scores samples without replacement in proportion to that ratio. Weights and scores are
fixed-point integers, in thousandths, so results do not depend on summation order.

The corpus is never sorted. Count jobs over the materialized scores find the cutoff, and only the rows that meet it
are ranked. Only built-in functions are used, and texts are not shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    bitwise_not,
    coalesce,
    col,
    concat,
    conv,
    count_if,
    crc32,
    desc,
    explode_outer,
    floor,
    greatest,
    isnotnull,
    lit,
    log,
    monotonically_increasing_id,
    regexp_extract_all,
    sha2,
    size,
    struct,
    substring,
    transform,
    translate,
    when,
)

from tillbook.llm.frames import array_literal, let, with_struct_fields
from tillbook.operators.skew import sum_aggregate, with_running_aggregates
from tillbook.session import materialize

FIXED_POINT_SCALE = 1000

_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class HashedNgramFeatures:
    """Word n-grams of length 1 to ``longest``, hashed into buckets with CRC-32.

    A-Z is lower-cased, and every non-alphanumeric ASCII character is a word separator.
    """

    longest: int = 1
    buckets: int = 10_000

    def words(self) -> Column:
        lowercased = translate(
            coalesce("text", lit("")), ascii_uppercase, ascii_lowercase
        )
        return regexp_extract_all(lowercased, lit(_WORD), 0)

    def buckets_of(self, words: Column) -> Column:
        def build_ngrams(length: int) -> Column:
            windows = transform(
                words, lambda _, i: array_join(F.slice(words, i + 1, length), " ")
            )
            return F.slice(windows, 1, greatest(size(words) - length + 1, lit(0)))

        features = concat(words, *map(build_ngrams, range(2, self.longest + 1)))
        return transform(
            features, lambda feature: (crc32(feature) % self.buckets).cast("int")
        )

    def counts_in(self, docs: DataFrame) -> list[int]:
        """Count the features in each bucket across all texts."""
        features = docs.select(
            explode_outer(let(self.words(), self.buckets_of)).alias("bucket")
        )
        counts = dict(features.groupBy("bucket").count().collect())
        return [counts.get(bucket, 0) for bucket in range(self.buckets)]


def compute_feature_log_ratios(
    docs: DataFrame,
    target: DataFrame,
    features: HashedNgramFeatures = HashedNgramFeatures(),
) -> list[int]:
    """Return the floored fixed-point log-ratio of each bucket's relative frequency in ``target`` versus ``docs``.

    Counts use add-one smoothing, so a table without features has a uniform distribution. Null and empty texts have no
    features, and duplicate rows are all counted.
    """
    corpus_counts, target_counts = (
        [count + 1.0 for count in features.counts_in(df)] for df in (docs, target)
    )
    corpus_total = math.fsum(corpus_counts)
    target_total = math.fsum(target_counts)
    ratios = (
        t * corpus_total / (c * target_total)
        for c, t in zip(corpus_counts, target_counts, strict=True)
    )
    return [math.floor(FIXED_POINT_SCALE * math.log(ratio)) for ratio in ratios]


def with_importance_weights(
    docs: DataFrame,
    log_ratios: Sequence[int],
    features: HashedNgramFeatures = HashedNgramFeatures(),
) -> DataFrame:
    """Add ``n_words``, ``n_features`` and ``weight`` (sum of feature log-ratios); all 0 for null or empty ``text``."""
    lookup = array_literal(log_ratios, "bigint")

    def build_result(words: Column, buckets: Column) -> Column:
        return struct(
            size(words).cast("bigint").alias("n_words"),
            size(buckets).cast("bigint").alias("n_features"),
            aggregate(
                buckets, lit(0).cast("bigint"), lambda acc, bucket: acc + lookup[bucket]
            ).alias("weight"),
        )

    def compute_weight(words: Column) -> Column:
        return let(
            features.buckets_of(words), lambda buckets: build_result(words, buckets)
        )

    return with_struct_fields(docs, let(features.words(), compute_weight))


def importance_sample(
    docs: DataFrame,
    target: DataFrame,
    percent: float = 10,
    min_words: int = 20,
    seed: int = 2024,
    features: HashedNgramFeatures = HashedNgramFeatures(),
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_words``, ``n_features``, ``weight``, ``score`` and, if sampled, ``rank``.

    The sample size is ``percent`` of the documents with at least ``min_words`` words, rounded down. Ranks start at 1 in
    descending score order, with ties broken by the smaller id. A score's noise depends only on ``seed`` and the id.

    Null and empty texts have weight 0, and long texts are not truncated. Rows with a null id have a null score and are
    excluded from sampling. Duplicate rows are separate candidates with equal scores, and are selected until the sample
    size is reached. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    scored = _score_documents(
        docs.select("doc_id", "text"),
        compute_feature_log_ratios(docs, target, features),
        seed,
        features,
    )
    # A unique row id lets even duplicate rows be distributed across tasks. Materializing keeps it stable.
    indexed = materialize(scored.withColumn("row", monotonically_increasing_id()))

    sample_size, meets_cutoff = _build_sample_filter(indexed, percent, min_words)
    order = [desc("score"), "doc_id", "n_words", "row"]
    ranked = with_running_aggregates(
        indexed.filter(meets_cutoff), [], order, rank=sum_aggregate(lit(1))
    )
    return ranked.unionByName(
        indexed.filter(~meets_cutoff), allowMissingColumns=True
    ).select(
        *scored.columns, when(col("rank") <= sample_size, col("rank")).alias("rank")
    )


def select_sampled_documents(
    docs: DataFrame,
    target: DataFrame,
    percent: float = 10,
    min_words: int = 20,
    seed: int = 2024,
    features: HashedNgramFeatures = HashedNgramFeatures(),
) -> DataFrame:
    """Return the documents that ``importance_sample`` selects, with their text and all other columns unchanged.

    Documents are rescored and filtered by the cutoff, which avoids a join, ranking or shuffle. Edge cases match
    ``importance_sample``, except that all rows with the same id and score as the last sampled row are kept.
    """
    packed = docs.select("doc_id", "text", struct("*").alias("document"))
    scored = _score_documents(
        packed, compute_feature_log_ratios(docs, target, features), seed, features
    )
    _, meets_cutoff = _build_sample_filter(
        materialize(scored.select("doc_id", "n_words", "score")), percent, min_words
    )
    return scored.filter(meets_cutoff).select("document.*")


def _score_documents(
    docs: DataFrame, log_ratios: Sequence[int], seed: int, features: HashedNgramFeatures
) -> DataFrame:
    weighted = with_importance_weights(docs, log_ratios, features)
    return weighted.drop("text").withColumn(
        "score", col("weight") + _gumbel_noise(seed)
    )


def _build_sample_filter(
    scores: DataFrame, percent: float, min_words: int
) -> tuple[int, Column]:
    """Return the sample size and a predicate for the rows that meet the cutoff."""
    is_eligible = (col("n_words") >= min_words) & isnotnull("score")
    candidates = scores.filter(is_eligible)
    sample_size = math.floor(Fraction(str(percent)) * candidates.count() / 100)
    return sample_size, is_eligible & _top_k_filter(candidates, sample_size)


def _gumbel_noise(seed: int) -> Column:
    digest = sha2(concat(lit(f"{seed}:"), col("doc_id").cast("string")), 256)
    uniform = (conv(substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2**32
    return floor(-FIXED_POINT_SCALE * log(-log(uniform)))


def _top_k_filter(candidates: DataFrame, k: int) -> Column:
    """Build a predicate for the top ``k`` rows by score, then smallest id, including duplicates of the last row."""
    if not k:
        return lit(False)
    score = col("score")
    inverted_id = bitwise_not(col("doc_id").cast("bigint"))
    score_cutoff, n_above = _find_cutoff(candidates, score, k)
    id_cutoff, _ = _find_cutoff(
        candidates.filter(score == score_cutoff), inverted_id, k - n_above
    )
    return (score > score_cutoff) | (
        (score == score_cutoff) & (inverted_id >= id_cutoff)
    )


def _find_cutoff(df: DataFrame, value: Column, k: int) -> tuple[int, int]:
    """Return the ``k``-th largest integer ``value`` and the number of rows above it, using binary search.

    Each job counts the rows in the upper half of the remaining range. It also finds the nearest values on either side
    of the midpoint and narrows the range to them, which skips gaps. At most 64 jobs run, regardless of the row count.
    """
    (low, high), n_above = df.agg(F.min(value), F.max(value)).first(), 0
    while low < high:
        is_upper = value > (low + high) // 2
        aggregates = (
            count_if(is_upper),
            F.min(when(is_upper, value)),
            F.max(when(~is_upper, value)),
        )
        n_upper, upper_min, lower_max = (
            df.filter(value.between(low, high)).agg(*aggregates).first()
        )
        if n_above + n_upper >= k:
            low = upper_min
        else:
            high, n_above = lower_max, n_above + n_upper
    return low, n_above
