"""Quality classifier built from random-indexing word vectors, pooled per document, and a small calibrated network.

The word vectors are trained unsupervised on all texts, and the network is trained on a bounded sample of labelled
documents. Both have a fixed size and are broadcast, so texts are never shuffled. Scores depend only on the text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, lit, xxhash64

from tillbook.llm.frames import with_struct_fields
from tillbook.llm.network import Network, fit_network
from tillbook.llm.ragged import list_array, struct_array
from tillbook.llm.tasks import make_text_udf
from tillbook.llm.word_vectors import learn_word_vectors, pool_word_vectors

THRESHOLD = 0.3
MAX_LABELLED = 40_000


@dataclass(frozen=True)
class QualityClassifier:
    word_vectors: Broadcast[np.ndarray]
    network: Network


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_labelled: int = MAX_LABELLED,
    seed: int = 0,
) -> QualityClassifier:
    """Train a classifier on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id`` and a 0/1 ``label_col``).

    The network is trained on the ``max_labelled`` labelled ids with the lowest hashes. Null labels, and labels with
    no id or no matching document, are dropped. Duplicate ids are reduced to one example, using the mean label and
    one deterministically chosen text. If no labels remain, every score is 0.5.
    """
    vectors = docs.sparkSession.sparkContext.broadcast(
        learn_word_vectors(docs, seed=seed)
    )

    def featurize(texts: pa.Array) -> pa.Array:
        matrix = pool_word_vectors(vectors.value, texts)
        return list_array(np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel())

    sample = (
        labels.select("doc_id", col(label_col).cast("double").alias("label"))
        .dropna()
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .withColumn("lot", xxhash64("doc_id", lit(seed)))
        .orderBy("lot")
        .limit(max_labelled)
    )
    examples = (
        docs.select("doc_id", "text")
        .join(broadcast(sample), "doc_id")
        .select(
            "lot",
            "label",
            make_text_udf(docs.sparkSession, featurize, "array<float>")("text").alias(
                "features"
            ),
        )
        .groupBy("lot", "label")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("lot")
    )
    n_features = pool_word_vectors(vectors.value, pa.array([""])).shape[1]
    matrix = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, n_features)
        .astype(np.float64)
    )
    return QualityClassifier(
        vectors, fit_network(matrix, examples["label"].to_numpy(), seed=seed)
    )


def with_quality_scores(
    docs: DataFrame, classifier: QualityClassifier, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score``, the probability of label 1 for the full ``text``, and ``predicted`` (1 if ``score >= threshold``).

    All texts without words, including nulls, get the same score, as do duplicate rows. Long texts are not truncated,
    so memory use grows with text length. Empty input returns an empty DataFrame.
    """

    def predict(texts: pa.Array) -> pa.Array:
        # Round off floating-point differences that depend on the batch size of the matrix multiplication.
        scores = classifier.network.probabilities(
            pool_word_vectors(classifier.word_vectors.value, texts)
        ).round(9)
        return struct_array(
            score=scores, predicted=(scores >= threshold).astype(np.int32)
        )

    return with_struct_fields(
        docs,
        make_text_udf(docs.sparkSession, predict, "score double, predicted int")(
            "text"
        ),
    )
