"""Queries that apply each operator to a full table in a data directory. Each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    format_string,
    lit,
    sha2,
    size,
    transform,
    when,
)

from tillbook.llm.alignment import summarize_alignments, count_links
from tillbook.llm.corpus import (
    BYTE_BPE,
    QUALITY_FOLDS,
    SENTENCEPIECE_MODEL,
    get_pseudonym_key,
    read_table,
    read_training_labels,
    get_tokenizer_path,
)
from tillbook.llm.decontamination import with_benchmark_hits
from tillbook.llm.frames import is_held_out
from tillbook.llm.language_model import fit_language_model, score_with_language_model
from tillbook.llm.perspectives import render_conversation_perspectives
from tillbook.llm.pseudonyms import with_pseudonyms
from tillbook.llm.quality_classifier import fit_quality_classifier, with_quality_scores
from tillbook.llm.quality_outliers import detect_quality_outliers
from tillbook.llm.resampling import importance_sample
from tillbook.llm.secret_scan import RULES, compute_fdr_thresholds, with_secrets
from tillbook.llm.segmentations import with_sampled_segmentations
from tillbook.llm.simhash import find_near_duplicate_groups
from tillbook.llm.token_attribution import with_token_counts
from tillbook.llm.token_records import read_token_records, write_token_records
from tillbook.llm.tokenizer_pair import TokenizerPair
from tillbook.session import new_work_dir

END_ID = 2
LANGUAGE_MODEL_FOLDS = 10

# DuckDB equivalent of ``benchmark_contamination``, implemented by joining all n-grams of both tables.
BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT row_number() OVER () AS row, * EXCLUDE (text), regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT true AS is_document, doc_id, NULL AS item, text FROM documents
        UNION ALL SELECT false, NULL, item_id::VARCHAR, text FROM benchmark)
), numbered AS MATERIALIZED (
    SELECT *, least(len(words), 10) AS width FROM texts
), item_windows AS (
    SELECT item, width, unnest([words[i:i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS passage
    FROM numbered WHERE NOT is_document AND width > 0
), document_windows AS (
    SELECT row, unnest(range(1, len(words) - w.width + 2)) AS start,
        unnest([words[i:i + w.width - 1] FOR i IN range(1, len(words) - w.width + 2)]) AS passage
    FROM numbered JOIN (SELECT DISTINCT width FROM item_windows) w ON w.width <= len(words) WHERE is_document
), hits AS (
    SELECT row, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (
        SELECT row, item, unnest(range(start, start + width)) AS word
        FROM document_windows JOIN item_windows USING (passage))
    GROUP BY row
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, hits.row IS NOT NULL AS contaminated
FROM numbered LEFT JOIN hits USING (row) WHERE is_document
"""


def token_record_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token records into the shared folder, and digest what is read back from the files."""
    output_dir = new_work_dir(spark, "token-records")
    write_token_records(
        read_table(spark, data_dir, "documents"),
        output_dir,
        get_tokenizer_path(BYTE_BPE),
        END_ID,
    )
    records = read_token_records(spark, output_dir, packed=True)
    return records.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def outlier_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that fail the base rules or are outliers for their language and source."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    results = detect_quality_outliers(read_table(spark, data_dir, "documents"))
    return results.select("doc_id", *count_cols, "base_failed", "kept", "distance")


def pseudonymised_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace personal numbers, dates and email usernames in each document with pseudonyms."""
    docs = with_pseudonyms(
        read_table(spark, data_dir, "documents"), get_pseudonym_key(spark)
    )
    return docs.select(
        "doc_id",
        "text",
        size("replaced_kinds").cast("bigint").alias("n_replaced"),
        "replaced_kinds",
    )


def sampled_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return three distinct SentencePiece segmentations of each document, with their sampling probabilities."""
    docs = with_sampled_segmentations(
        read_table(spark, data_dir, "documents"),
        get_tokenizer_path(SENTENCEPIECE_MODEL),
    )
    return docs.select("doc_id", "segmentations")


def conversation_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation once with each participant as the assistant, along with the spans to train on."""
    return render_conversation_perspectives(
        read_table(spark, data_dir, "conversations")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality. One of five folds of labels is held out."""
    docs = read_table(spark, data_dir, "documents")
    scored = with_quality_scores(
        docs, fit_quality_classifier(docs, read_training_labels(spark, data_dir))
    )
    return scored.select(
        "doc_id", is_held_out(QUALITY_FOLDS).alias("held_out"), "score", "predicted"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that overlap benchmark items, and hash the matched item ids."""
    docs = with_benchmark_hits(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return docs.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def sentence_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document, in total and per sentence."""
    docs = with_token_counts(
        read_table(spark, data_dir, "documents"), get_tokenizer_path(BYTE_BPE)
    )
    return docs.select("doc_id", "n_tokens", "n_crossing", "n_unassigned", "sections")


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a language model trained on nine of ten folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = is_held_out(LANGUAGE_MODEL_FOLDS)
    model = fit_language_model(docs.filter(~held_out))
    train_tokens = lit(model.n_tokens).cast("bigint").alias("train_tokens")
    return score_with_language_model(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def tokenizer_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and score the links by their corpus frequency."""
    docs = read_table(spark, data_dir, "documents")
    tokenizers = TokenizerPair.share(
        spark, get_tokenizer_path(BYTE_BPE), get_tokenizer_path(SENTENCEPIECE_MODEL)
    )
    summaries = summarize_alignments(docs, tokenizers, count_links(docs, tokenizers))
    digest = when(col("n_groups") > 0, sha2("groups", 256)).otherwise("")
    return summaries.withColumn("groups_sha256", digest).drop("groups")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate password assignments, access keys, long hexadecimal numbers and other random strings in each document.

    A rule's span covers its whole match, so the span of an assignment starts at the variable name.
    """

    def filter_secrets(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column | str) -> Column:
        return array_join(
            transform(
                secrets, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    docs = read_table(spark, data_dir, "documents")
    rules = {kind: rule._replace(whole_match=True) for kind, rule in RULES.items()}
    return with_secrets(docs, compute_fdr_thresholds(docs), rules).select(
        "doc_id",
        *(
            size(filter_secrets(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in RULES
        ),
        sha2(format_spans(filter_secrets(*RULES)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def benchmark_like_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight with the benchmark as target, and its rank if in the 10% sample."""
    sample = importance_sample(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return sample.drop("n_words")
