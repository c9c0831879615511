"""Corpus tables, tokenizer files, and the deterministic assignment of documents to folds."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from landfall.llm.quality import QualityModel, train_quality_model

BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"
WORD_LEVEL_TOKENIZER = "word_bpe_49k.json"
NUM_FOLDS = 5
QUALITY_FOLD = 0
LANGUAGE_MODEL_FOLD = 1


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``benchmark``, ``pages`` or ``embeddings``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file. The directory defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def in_fold(fold: int) -> Column:
    """Return whether ``doc_id`` belongs to ``fold``, based on the CRC-32 of its string form. False for a null id."""
    return (crc32(col("doc_id").cast("string")) % NUM_FOLDS).eqNullSafe(fold)


def train_corpus_quality_model(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> QualityModel:
    """Train a quality model on the labels outside the held-out fold.

    The recorded length is the only metadata feature: using language or source would reject entire groups of documents.
    """
    labels = read_corpus_table(spark, data_dir, "labels").filter(~in_fold(QUALITY_FOLD))
    return train_quality_model(documents, labels, metadata=["n_chars"])
