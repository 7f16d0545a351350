"""Linear models over numeric and categorical features, and their evaluation metrics."""

from __future__ import annotations

import json
from typing import NamedTuple

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    count,
    count_if,
    exp,
    explode,
    expm1,
    expr,
    from_json,
    greatest,
    inline,
    least,
    lit,
    log1p,
    pmod,
    struct,
    transform,
    try_divide,
    xxhash64,
    zip_with,
)

from tillbook.functions.money import array_sum
from tillbook.functions.text import default_if_null
from tillbook.operators.skew import sum_aggregate, with_running_aggregates

# Hashing categorical features into this many buckets bounds the model size without dropping any category.
_NUM_HASH_BUCKETS = 2**16

# L2 regularisation strength in pseudo-observations. It shrinks rare categories' weights but barely affects common ones.
_PRIOR_ROWS = 5

# Cap on the log-scale prediction, which keeps it finite for inputs far outside the training range.
_MAX_LOGARITHM = 30.0


class ModelResult(NamedTuple):
    """A model's output and its evaluation metrics, as rows of ``metric``, ``value``, ``baseline`` and ``row_count``."""

    rows: DataFrame
    quality: DataFrame


def hash_feature(name: str, value: Column | str) -> Column:
    """Hash a categorical feature's name and value to a bucket index. Null is treated as its own category."""
    return pmod(xxhash64(lit(name), value), _NUM_HASH_BUCKETS).cast("int")


def features(numeric: list[Column], categorical: Column | None = None) -> list[Column]:
    """Build a model's input columns from non-null numeric features and an array of distinct hashed categories."""
    return [
        array(*(column.cast("double") for column in numeric)).alias("numbers"),
        *([] if categorical is None else [categorical.alias("traits")]),
    ]


def fit_logistic_regression(train_df: DataFrame, label_col: str) -> Column:
    """Fit a logistic regression and return an expression for the probability that ``label_col`` is true."""
    log_odds = _fit_linear_predictor(
        LogisticRegression(tol=1e-5), train_df, col(label_col).cast("double")
    )
    return 1 / (1 + exp(-log_odds))


def fit_log_linear_regression(
    train_df: DataFrame, label_col: str, robust: bool = False
) -> Column:
    """Fit a linear regression on ``log1p`` of a non-negative label and return an expression that predicts the label.

    Effects are multiplicative, and the prediction targets the median, which minimises absolute error. If ``robust``,
    Huber loss replaces squared error to limit the influence of outliers.
    """
    estimator = LinearRegression(loss="huber" if robust else "squaredError")
    log_prediction = _fit_linear_predictor(estimator, train_df, log1p(label_col))
    return expm1(greatest(least(log_prediction, lit(_MAX_LOGARITHM)), lit(0.0)))


def _fit_linear_predictor(
    estimator: Estimator, train_df: DataFrame, label: Column
) -> Column:
    """Return the fitted linear predictor as an expression over the ``features`` columns, or 0 if ``train_df`` is empty.

    The fitted model itself is not shipped to tasks. It holds a reference to the session, which in Spark 4.1 can
    no longer be serialized once any query has observed a metric.
    """
    if not (row_count := train_df.count()):
        return lit(0.0)
    examples = train_df.withColumns(
        {"label": label, "features": array_to_vector("numbers")}
    )
    buckets: list[int] = []
    if "traits" in train_df.columns:
        buckets = sorted(
            bucket
            for (bucket,) in train_df.select(explode("traits")).distinct().collect()
        )
    if buckets:
        vectorizer = CountVectorizerModel.from_vocabulary(
            list(map(str, buckets)), "traits", "flags"
        )
        vectorizer_input = examples.withColumn(
            "traits", col("traits").cast("array<string>")
        )
        assembler = VectorAssembler(
            inputCols=["flags", "measures"], outputCol="features"
        )
        examples = assembler.transform(
            vectorizer.transform(
                vectorizer_input.withColumnRenamed("features", "measures")
            )
        )
    model = estimator.fit(
        examples,
        {estimator.regParam: _PRIOR_ROWS / row_count, estimator.standardization: False},
    )
    weights = model.coefficients.toArray().tolist()
    terms = zip_with(
        "numbers", lit(weights[len(buckets) :]), lambda value, weight: value * weight
    )
    if buckets:
        bucket_weights = dict(zip(buckets, weights, strict=False))
        weight_lookup = from_json(
            lit(
                json.dumps(
                    [
                        bucket_weights.get(bucket, 0)
                        for bucket in range(_NUM_HASH_BUCKETS)
                    ]
                )
            ),
            "array<double>",
        )
        terms = concat(terms, transform("traits", lambda bucket: weight_lookup[bucket]))
    return array_sum(terms, "double") + model.intercept


def metric(
    name: str, value: Column, baseline: Column, row_count: Column
) -> list[Column]:
    """Return the aggregate expressions for one row of an evaluation report."""
    return [
        lit(name).alias("metric"),
        value.cast("double").alias("value"),
        baseline.cast("double").alias("baseline"),
        default_if_null(row_count, 0).alias("row_count"),
    ]


def evaluate_regression(
    df: DataFrame, label_col: str, prediction_col: str, baseline: Column
) -> DataFrame:
    """Compute the mean absolute error of the predictions and of a baseline, over rows with a non-null label."""
    mae, baseline_mae = (
        avg(F.abs(col(label_col) - estimate))
        for estimate in (col(prediction_col), baseline)
    )
    return df.agg(*metric("mean_absolute_error", mae, baseline_mae, count(label_col)))


def evaluate_classifier(
    df: DataFrame, label_col: str, probability_col: str
) -> DataFrame:
    """Compare ROC AUC with a random baseline, and the mean predicted probability with the observed positive rate."""
    score_counts = df.groupBy(probability_col).agg(
        count_if(label_col).alias("positives"),
        count_if(~col(label_col)).alias("negatives"),
        F.sum(probability_col).alias("expected"),
    )
    cumulative_counts = with_running_aggregates(
        score_counts,
        [],
        [probability_col],
        negatives_so_far=sum_aggregate(col("negatives")),
    ).withColumn(
        "pairs_in_order", expr("positives * (negatives_so_far - negatives / 2)")
    )
    positives = F.sum("positives")
    negatives = F.sum("negatives")
    total = positives + negatives
    auc = try_divide(F.sum("pairs_in_order"), positives.cast("double") * negatives)
    report = array(
        struct(*metric("area_under_roc", auc, lit(0.5), total)),
        struct(
            *metric(
                "mean_probability", F.sum("expected") / total, positives / total, total
            )
        ),
    )
    return cumulative_counts.agg(report.alias("report")).select(inline("report"))
