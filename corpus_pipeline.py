"""Turn raw documents into training token ids: filter, deduplicate, decontaminate, pseudonymise, encode.

Each stage takes the Spark session, the previous stage's output, and the data directory containing the labels
and the benchmark. All stages except the last preserve their input columns.

Every stage processes very long texts without truncation and returns empty output for empty input. Duplicate rows
are processed identically, except that deduplication keeps only one of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, struct

from tillbook.files import exists, list_dir
from tillbook.llm.corpus import (
    SENTENCEPIECE_MODEL,
    get_pseudonym_key,
    read_table,
    read_training_labels,
    get_tokenizer_path,
)
from tillbook.llm.decontamination import with_benchmark_hits
from tillbook.llm.pseudonyms import with_pseudonyms
from tillbook.llm.quality_classifier import fit_quality_classifier, with_quality_scores
from tillbook.llm.segmentations import with_sampled_segmentations
from tillbook.llm.simhash import without_near_duplicates
from tillbook.session import new_work_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Null text is scored as an empty string.

    All documents are kept if there are no training labels.
    """
    classifier = fit_quality_classifier(docs, read_training_labels(spark, sf_dir))
    return (
        with_quality_scores(_nest_input_columns(docs), classifier)
        .filter("predicted = 1")
        .select("document.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster. Texts with no words form one cluster."""
    return without_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    hits_df = with_benchmark_hits(
        _nest_input_columns(docs), read_table(spark, sf_dir, "benchmark")
    )
    return hits_df.filter("NOT contaminated").select("document.*")


def pseudonymise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with pseudonyms and adjust ``n_chars``, if present, by the change in text length.

    Null and empty texts are unchanged.
    """
    document = col("document").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length_delta = coalesce(length("text") - length("document.text"), lit(0))
        document = document.withField("n_chars", col("document.n_chars") + length_delta)
    pseudonymised_df = with_pseudonyms(
        _nest_input_columns(docs), get_pseudonym_key(spark)
    )
    return pseudonymised_df.select(document.alias("document")).select("document.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with sampled SentencePiece ``segmentations``, overwriting any existing column of that name.

    Null text is encoded as an empty string.
    """
    return with_sampled_segmentations(
        docs, get_tokenizer_path(SENTENCEPIECE_MODEL)
    ).drop("text")


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("pii_pseudonyms", pseudonymise),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents, checkpointing each stage's output as Parquet under ``work_dir``.

    ``work_dir`` defaults to a new directory in the shared folder. Pass the directory of an interrupted run to
    resume it: completed stages are skipped and partial output is ignored.
    """
    work_dir = work_dir or new_work_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        attempt = len(list_dir(spark, f"{work_dir}/{name}"))
        if not exists(spark, f"{work_dir}/{name}/attempt-{attempt}/_SUCCESS"):
            attempt += 1
            stage(spark, docs, sf_dir).write.parquet(
                f"{work_dir}/{name}/attempt-{attempt}"
            )
        docs = spark.read.parquet(f"{work_dir}/{name}/attempt-{attempt}")
    return docs


def _nest_input_columns(docs: DataFrame) -> DataFrame:
    """Select ``text`` and a ``document`` struct of the full row, so operators cannot overwrite input columns."""
    return docs.select("text", struct("*").alias("document"))
