"""Corpus preprocessing pipeline: quality filtering, near-deduplication, benchmark decontamination and BPE encoding.

spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py TABLES OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sha2, size

from landfall.llm import bpe
from landfall.llm.corpus import (
    BYTE_LEVEL_TOKENIZER,
    train_corpus_quality_model,
    read_corpus_table,
    get_tokenizer_path,
)
from landfall.llm.decontamination import decontaminate
from landfall.llm.quality import drop_low_quality
from landfall.llm.rows import store, text_or_empty
from landfall.llm.simhash import drop_near_duplicates
from landfall.session import build_session


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on their labels. Keep all of them if there are no labels."""
    return drop_low_quality(docs, train_corpus_quality_model(spark, docs, sf_dir))


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster. Exact duplicates share a cluster, as do all null and blank texts."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from a benchmark item. Null and empty documents are kept."""
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode_and_verify(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and return ``doc_id``, ``n_tokens``, ``ids`` and a round-trip flag. Null text has no tokens."""
    tokenizer_path = get_tokenizer_path(BYTE_LEVEL_TOKENIZER)
    texts = docs.select(
        "doc_id", "text", sha2(text_or_empty("text"), 256).alias("digest")
    )
    decoded = bpe.round_trip(texts, tokenizer_path, keep_text=False)
    round_trips = (sha2("decoded", 256) == col("digest")).alias("round_trips")
    return decoded.select(
        "doc_id", size("ids").cast("long").alias("n_tokens"), "ids", round_trips
    )


PIPELINE_STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("benchmark_decontamination", keep_uncontaminated),
    ("bpe_encoding", encode_and_verify),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Each stage's output is written to Parquet and read by the next.

    Filter stages pass rows through unchanged, including any extra columns. Empty input produces empty output.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        docs = store(stage(spark, docs, sf_dir)).rows
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Turn raw documents into token ids.")
    parser.add_argument(
        "tables",
        help="the folder that holds documents, labels and benchmark as Parquet",
    )
    parser.add_argument("output", help="a new folder for the encoded documents")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables).write.parquet(arguments.output)
