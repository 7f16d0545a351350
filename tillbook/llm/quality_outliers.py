"""Quality rules that reject documents whose text statistics are outliers for their language and source.

The baseline is a robust estimate, so low-quality documents cannot skew it as long as they make up less than a
quarter of a source. Only built-in functions are used, and texts are read once and never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    exp,
    explode,
    expr,
    least,
    lit,
    ln,
    sqrt,
    stddev_pop,
    struct,
    to_json,
    when,
    xxhash64,
)

from tillbook.llm.frames import broadcast_or_rebalance
from tillbook.llm.robust_covariance import (
    chi_square_quantile,
    minimum_covariance_determinant,
    shrink_towards_prior,
    squared_mahalanobis_distance,
)
from tillbook.llm.text_statistics import with_text_statistics
from tillbook.session import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Statistics that vary among typical texts, made approximately normal by log and smoothed log-odds transforms.
FEATURES = (
    "ln(word_chars / n_words)",
    "ln((n_marks + 0.5D) / (word_chars - n_marks + 0.5D))",
    "ln((n_capitals + 0.5D) / (word_chars - n_capitals + 0.5D))",
    "ln((n_varied_words + 0.5D) / (n_words - n_varied_words + 0.5D))",
)

# Duplicates can leave a group with zero variance, so regularize with this fraction of the corpus standard deviation.
RIDGE = 0.05
_MIN_STDDEV = 1e-4
_CONCENTRATION_STEPS = 8
_GLOBAL_POPULATION_ID = 0


def detect_quality_outliers(
    docs: DataFrame,
    by: Sequence[str] = ("lang", "source"),
    confidence: float = 0.999,
    support: float = 0.75,
    prior_documents: float = 100,
) -> DataFrame:
    """Return one row per document: ``doc_id``, its text statistics, ``base_failed``, ``distance`` and ``kept``.

    A document fails the base rules if it has fewer than ``MIN_WORDS`` words (including null and empty texts) or more
    than ``MAX_REPEAT_PERCENT`` repeated words. It is then rejected, has a null distance and is excluded from fitting.
    Other documents are kept if their Mahalanobis distance from their group's minimum covariance determinant estimate
    is within the ``confidence`` quantile for normal data. Ratios are noisier in texts shorter than the corpus's
    geometric mean word count, so their squared distance is scaled down proportionally.

    Each group's estimate is shrunk towards the global estimate, with ``prior_documents`` as the pseudo-count. The
    global estimate therefore dominates in small groups and has little effect on groups with thousands of documents.

    Nulls in the ``by`` columns are treated as regular group values. Long texts are not truncated, duplicate rows are
    all counted, and other columns are ignored. Empty input returns an empty DataFrame.
    """
    group_key = xxhash64(to_json(struct(*by))).bitwiseOR(1)
    stats = with_text_statistics(
        docs.select("doc_id", "text", group_key.alias("population"))
    ).drop("text")
    columns = [*stats.drop("population").columns, "base_failed"]
    stats = materialize(stats).withColumn("base_failed", _fails_base_rules())
    stats = stats.withColumn(
        "point", when(~col("base_failed"), array(*map(expr, FEATURES)))
    )

    points = stats.filter("NOT base_failed")
    features = (col("point")[i] for i in range(len(FEATURES)))
    mean_words, *stddevs = points.agg(
        F.round(exp(avg(ln("n_words")))), *map(stddev_pop, features)
    ).first()
    min_stddevs = [
        max(round(RIDGE * (stddev or 0), 6), _MIN_STDDEV) for stddev in stddevs
    ]
    points = points.select(
        explode(array("population", lit(_GLOBAL_POPULATION_ID))).alias("population"),
        "point",
    )
    estimates = materialize(
        minimum_covariance_determinant(
            points, min_stddevs, support, _CONCENTRATION_STEPS
        )
    )
    if global_estimate := estimates.filter(
        col("population") == _GLOBAL_POPULATION_ID
    ).first():
        estimates = shrink_towards_prior(estimates, global_estimate, prior_documents)
    joined = stats.join(
        broadcast_or_rebalance(estimates, estimates.count()), "population", "left"
    )

    max_distance = chi_square_quantile(confidence, len(FEATURES)) ** 0.5
    distance_sq = squared_mahalanobis_distance(len(FEATURES)) * least(
        col("n_words") / lit(mean_words), lit(1)
    )
    return joined.select(
        *columns, F.round(sqrt(distance_sq), 6).alias("distance")
    ).withColumn("kept", ~col("base_failed") & (col("distance") <= max_distance))


def _fails_base_rules() -> Column:
    return (col("n_words") < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    )
