"""Resolve the tables, tokenizer files and pseudonymization key used by the predefined queries and the pipeline."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession

from tillbook.llm.frames import is_held_out

BYTE_BPE = "byte_bpe_50k.json"
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
QUALITY_FOLDS = 5

# Spark redacts configs with "secret" in their key wherever it displays them.
PSEUDONYM_KEY_CONF = "spark.tillbook.pseudonym.secret"
INSECURE_DEMO_KEY = "public key for trial runs"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the quality classifier's held-out test fold."""
    return read_table(spark, data_dir, "labels").filter(~is_held_out(QUALITY_FOLDS))


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    if not (tokenizer_dir := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return os.path.join(tokenizer_dir, name)


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the session's pseudonymization key. If it is unset, log a warning and return the insecure demo key."""
    if key := spark.conf.get(PSEUDONYM_KEY_CONF, None):
        return key
    logging.getLogger(__name__).warning(
        "%s is not set: anyone can undo these pseudonyms.", PSEUDONYM_KEY_CONF
    )
    return INSECURE_DEMO_KEY
