"""Minimum covariance determinant (MCD) estimation for many populations at once, using only built-in functions.

The estimate is the mean and covariance of the subset, a given fraction of the population, whose covariance has the
smallest determinant. It is found by concentration steps (Rousseeuw and Van Driessen, 1999): select the points nearest
to the current estimate and refit on them. Each step is one aggregation over all points, in which each task partially
aggregates its points by population and narrow distance bin, so large populations do not cause skew.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    expr,
    floor,
    least,
    lit,
    log2,
    min_by,
    posexplode,
    rint,
    sort_array,
    struct,
    when,
)

from tillbook.llm.frames import broadcast_or_rebalance, with_struct_fields
from tillbook.session import materialize

_BINS_PER_DOUBLING = 16
_MEDIAN_STEPS_PER_STDDEV = 2
_CONVERGENCE_TOLERANCE = 1e-3
_POINTS_PER_MERGE_TASK = 50_000
_CANDIDATE_KEY = ["population", "start"]


def chi_square_cdf(value: float, dof: int) -> float:
    """Compute the chi-square CDF using the series expansion of the incomplete gamma function."""
    shape, x = dof / 2, value / 2
    return sum(
        math.exp((shape + n) * math.log(x) - x - math.lgamma(shape + n + 1))
        for n in range(500)
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 400.0
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def squared_mahalanobis_distance(dimensions: int) -> Column:
    """Return the squared Mahalanobis distance of ``point``, given an estimate's ``centre`` and ``precision``."""
    terms = (
        f"{1 + (i != j)} * precision[{i}][{j}] * (point[{i}] - centre[{i}]) * (point[{j}] - centre[{j}])"
        for i, j in combinations_with_replacement(range(dimensions), 2)
    )
    return F.abs(expr(" + ".join(terms)))


def minimum_covariance_determinant(
    points: DataFrame,
    min_stddevs: Sequence[float],
    support: float = 0.75,
    max_steps: int = 20,
) -> DataFrame:
    """Fit one MCD estimate per population from rows with a bigint ``population`` and a ``point`` array.

    The output columns are ``population``, ``n_points``, ``centre``, ``covariance``, its inverse ``precision``, and
    ``log_determinant``. Covariances are scaled to be consistent for normal data. The squares of ``min_stddevs``
    are added to the diagonal, which keeps them invertible when most points have the same value in a dimension.

    Iteration starts from two initial estimates, based on all points and on those nearest to the median, and the result
    with the lower determinant is returned. It stops when all determinants have converged, or after ``max_steps``.
    """
    dimensions = len(min_stddevs)
    consistency_factor = support / chi_square_cdf(
        chi_square_quantile(support, dimensions), dimensions + 2
    )
    # Partial aggregation leaves few rows, so only a few partitions are needed to merge them.
    n_partitions = points.count() // _POINTS_PER_MERGE_TASK + 1
    estimates = materialize(_initial_estimates(points, min_stddevs, n_partitions))
    n_estimates = estimates.count()
    for step in range(max_steps):
        joined = points.join(
            broadcast_or_rebalance(estimates, n_estimates), "population"
        )
        sums = _sum_support_moments(joined, dimensions, support, n_partitions)
        estimates = materialize(
            _estimate_from_moments(sums, min_stddevs, consistency_factor)
        )
        if (
            step
            and estimates.filter(
                col("previous") - col("log_determinant") > _CONVERGENCE_TOLERANCE
            ).isEmpty()
        ):
            break
    estimate = struct(
        "n_points", "centre", "covariance", "precision", "log_determinant"
    )
    best = min_by(estimate, struct("log_determinant", "start"))
    return (
        estimates.groupBy("population")
        .agg(best.alias("best"))
        .select("population", "best.*")
    )


def shrink_towards_prior(
    estimates: DataFrame, prior: Row, prior_points: float
) -> DataFrame:
    """Shrink the estimate of each ``population`` towards ``prior``, using ``prior_points`` as the pseudo-count."""
    axes = range(len(prior.centre))
    weight = f"(n_points / (n_points + {prior_points}D))"
    delta = [f"(centre[{i}] - {prior.centre[i]}D)" for i in axes]

    def pool_covariance(i: int, j: int) -> str:
        within = f"{weight} * covariance[{i}][{j}] + (1 - {weight}) * {prior.covariance[i][j]}D"
        return f"{within} + {weight} * (1 - {weight}) * {delta[i]} * {delta[j]}"

    centre = array(*(expr(f"centre[{i}] - (1 - {weight}) * {delta[i]}") for i in axes))
    shrunk = _with_precision(
        estimates,
        [[pool_covariance(i, j) for j in axes] for i in axes],
        [0] * len(axes),
    )
    return shrunk.select(
        "population", centre.alias("centre"), "covariance", "precision"
    )


def _moment_terms(dimensions: int) -> dict[str, str]:
    """Return the SQL expressions to sum for a mean and covariance, keyed by output column name."""
    pairs = combinations_with_replacement(range(dimensions), 2)
    return {
        "n": "1",
        **{f"sum_{i}": f"point[{i}]" for i in range(dimensions)},
        **{f"sum_{i}_{j}": f"point[{i}] * point[{j}]" for i, j in pairs},
    }


def _moment_aggregates(dimensions: int) -> list[Column]:
    return [
        expr(f"sum({term}) AS {name}")
        for name, term in _moment_terms(dimensions).items()
    ]


def _initial_estimates(
    points: DataFrame, min_stddevs: Sequence[float], n_partitions: int
) -> DataFrame:
    sums = (
        points.groupBy("population")
        .agg(*_moment_aggregates(len(min_stddevs)))
        .coalesce(n_partitions)
    )
    mean_init = _estimate_from_moments(sums, min_stddevs, 1.0)

    bin_width = lit([stddev / _MEDIAN_STEPS_PER_STDDEV for stddev in min_stddevs])[
        col("axis")
    ]
    axis_window = Window.partitionBy("population", "axis")
    q1, median, q3 = (
        F.min(when(col("share") >= quantile, col("value")))
        for quantile in (0.25, 0.5, 0.75)
    )
    median_init = (
        points.select("population", posexplode("point").alias("axis", "value"))
        .groupBy(
            "population",
            "axis",
            (rint(col("value") / bin_width) * bin_width).alias("value"),
        )
        .count()
        .coalesce(n_partitions)
        .withColumn(
            "share",
            F.sum("count").over(axis_window.orderBy("value"))
            / F.sum("count").over(axis_window),
        )
        .groupBy("population", "axis")
        .agg(
            struct(
                "axis",
                median.alias("median"),
                least(median - q1, q3 - median).alias("spread"),
            ).alias("of")
        )
        .groupBy("population")
        .agg(sort_array(collect_list("of")).alias("axes"))
        .withColumn("centre", col("axes.median"))
    )
    axes = range(len(min_stddevs))
    diagonal = [
        [f"pow(axes[{i}].spread, 2)" if i == j else "0D" for j in axes] for i in axes
    ]
    median_init = _with_precision(median_init, diagonal, min_stddevs).drop("axes")
    return mean_init.withColumn("start", lit("mean")).unionByName(
        median_init.withColumn("start", lit("median"))
    )


def _sum_support_moments(
    joined: DataFrame, dimensions: int, support: float, n_partitions: int
) -> DataFrame:
    """Sum the moments of the ``support`` fraction nearest to each estimate, giving the boundary bin partial weight."""
    distance_bin = floor(
        log2(squared_mahalanobis_distance(dimensions) + 1e-3) * _BINS_PER_DOUBLING
    )
    window = Window.partitionBy(*_CANDIDATE_KEY)
    n_remaining = ceil(support * col("n_points")) - (
        F.sum("n").over(window.orderBy("band")) - col("n")
    )
    return (
        joined.groupBy(
            *_CANDIDATE_KEY,
            col("log_determinant").alias("previous"),
            distance_bin.alias("band"),
        )
        .agg(*_moment_aggregates(dimensions))
        .coalesce(n_partitions)
        .withColumn("n_points", F.sum("n").over(window))
        .withColumn("weight", least(n_remaining / col("n"), lit(1)))
        .filter("weight > 0")
        .groupBy(*_CANDIDATE_KEY, "n_points", "previous")
        .agg(
            *(
                expr(f"sum(weight * {name}) AS {name}")
                for name in _moment_terms(dimensions)
            )
        )
    )


def _estimate_from_moments(
    sums: DataFrame, min_stddevs: Sequence[float], scale: float
) -> DataFrame:
    axes = range(len(min_stddevs))
    covariance = [
        [
            f"{scale}D * (sum_{min(i, j)}_{max(i, j)} - sum_{i} * sum_{j} / n) / n"
            for j in axes
        ]
        for i in axes
    ]
    with_centre = sums.withColumn(
        "centre", expr(f"array({', '.join(f'sum_{i} / n' for i in axes)})")
    )
    return _with_precision(with_centre, covariance, min_stddevs).drop(
        *_moment_terms(len(axes))
    )


def _with_precision(
    df: DataFrame, covariance: list[list[str]], min_stddevs: Sequence[float]
) -> DataFrame:
    """Add the regularized ``covariance``, its inverse ``precision`` and its ``log_determinant``.

    The matrix of SQL expressions is inverted by in-place Gauss-Jordan elimination. Its determinant is the product of
    the pivots.
    """
    regularized_rows = (
        ", ".join(
            f"{cell} + {min_stddevs[i] ** 2}D" if i == j else cell
            for j, cell in enumerate(row)
        )
        for i, row in enumerate(covariance)
    )
    matrix = ", ".join(f"array({row})" for row in regularized_rows)
    inverse_sql = f"""aggregate(
        sequence(0, {len(covariance) - 1}),
        CAST(struct(covariance, 0) AS struct<m: array<array<double>>, logs: double>),
        (s, k) -> named_struct(
            'm', transform(s.m, (cells, i) -> transform(cells, (cell, j) -> CASE
                WHEN i = k AND j = k THEN 1 / cell
                WHEN i = k THEN cell / s.m[k][k]
                WHEN j = k THEN -cell / s.m[k][k]
                ELSE cell - cells[k] * s.m[k][j] / s.m[k][k] END)),
            'logs', s.logs + ln(s.m[k][k])),
        s -> named_struct('precision', s.m, 'log_determinant', s.logs))"""
    return with_struct_fields(
        df.withColumn("covariance", expr(f"array({matrix})")), expr(inverse_sql)
    )
