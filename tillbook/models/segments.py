"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    count,
    get,
    greatest,
    lit,
    log1p,
    stddev_pop,
)

from tillbook.session import materialize

_MEASURES = ("recency_days", "order_count", "revenue")


class Segmentation(NamedTuple):
    """Customers labelled with their ``segment``, and each segment's size, centroid and average RFM metrics."""

    customers: DataFrame
    centres: DataFrame


def segment_customers(
    customers: DataFrame, segment_count: int = 5, seed: int = 1
) -> Segmentation:
    """Cluster customers with k-means on log-transformed, standardised RFM metrics.

    The log transform keeps an outlier, such as a reseller, from forming its own segment.
    Segments are numbered in ascending order of spend.
    """
    log_features = [log1p(greatest(name, lit(0))) for name in _MEASURES]
    means, stddevs = customers.agg(
        array(*map(avg, log_features)), array(*map(stddev_pop, log_features))
    ).first()
    feature_stats = zip(log_features, means, stddevs, strict=True)
    scaled = array(
        *(
            (feature - mean) / stddev if stddev else lit(0.0)
            for feature, mean, stddev in feature_stats
        )
    )
    points = materialize(customers.withColumn("point", scaled)).withColumn(
        "features", array_to_vector("point")
    )
    if any(stddevs):
        model = KMeans(k=segment_count, seed=seed, tol=0.01).fit(points)
        cluster_spend = [
            (centroid[-1], cluster)
            for cluster, centroid in enumerate(model.clusterCenters())
        ]
        segment_ids = [sorted(cluster_spend).index(entry) for entry in cluster_spend]
        points = model.transform(points).withColumn(
            "segment", get(lit(segment_ids), "prediction")
        )
    else:
        points = points.withColumn("segment", lit(0))
    centroids = points.groupBy("segment").agg(
        count("*").alias("customers"),
        array(*(avg(get("point", axis)) for axis in range(len(_MEASURES)))).alias(
            "centre"
        ),
        *(avg(name).alias(name) for name in _MEASURES),
    )
    return Segmentation(points.select(*customers.columns, "segment"), centroids)
