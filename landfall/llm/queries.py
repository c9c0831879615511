"""Queries that run each operator on its full corpus table. Texts, ids and files are reported as digests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha1,
    sha2,
    size,
)

from landfall.llm import bpe
from landfall.llm.corpus import (
    BYTE_LEVEL_TOKENIZER,
    LANGUAGE_MODEL_FOLD,
    QUALITY_FOLD,
    WORD_LEVEL_TOKENIZER,
    train_corpus_quality_model,
    in_fold,
    read_corpus_table,
    get_tokenizer_path,
)
from landfall.llm.decontamination import find_contamination
from landfall.llm.language_model import score_texts, train_language_model
from landfall.llm.licenses import scan_licenses, train_license_model
from landfall.llm.neighbours import build_index
from landfall.llm.quality import score_quality
from landfall.llm.rows import document_key, store, utf8_of
from landfall.llm.sharding import write_shards
from landfall.llm.simhash import find_near_duplicate_groups
from landfall.llm.subwords import Vocabulary, with_subwords
from landfall.llm.token_store import TokenStore
from landfall.llm.warc import read_warc, resolve_revisits, write_warc
from landfall.llm.word_counts import compute_unigram_scores
from landfall.workspace import create_scratch_dir

END_OF_DOCUMENT_ID = 2
NUM_SHARDS = 16
NUM_NEIGHBOURS = 20
QUERY_STRIDE = 20


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that are covered by a benchmark 10-gram, and report the matching items."""
    contamination = find_contamination(
        _read_texts(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )
    n_items = size("item_ids").cast("long").alias("n_items")
    items_sha256 = sha2(array_join("item_ids", ","), 256).alias("items_sha256")
    return contamination.select(
        "doc_id", "n_words", "n_hit", n_items, items_sha256, "contaminated"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licence families detected in each document, along with the matching paragraphs."""
    documents = _read_texts(spark, data_dir)
    return scan_licenses(documents, train_license_model(spark, documents))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under attention and unigram models trained on four of five folds."""
    documents = _read_texts(spark, data_dir).withColumn(
        "held_out", in_fold(LANGUAGE_MODEL_FOLD)
    )
    key = document_key("doc_id", "text")
    vocabulary = Vocabulary(spark, get_tokenizer_path(WORD_LEVEL_TOKENIZER))
    baseline = compute_unigram_scores(
        documents, documents.filter(~col("held_out")), key
    )
    encoded = store(
        with_subwords(documents, vocabulary).withColumn("key", key).drop("text")
    ).rows
    scored = score_texts(
        encoded, train_language_model(encoded.filter(~col("held_out")), vocabulary)
    )
    metric_columns = [
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "n_subwords",
        "perplexity",
    ]
    return (
        scored.drop("subwords")
        .join(baseline, "key")
        .select("doc_id", "held_out", *metric_columns)
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document with byte-level BPE, then decode it."""
    tokenizer_path = get_tokenizer_path(BYTE_LEVEL_TOKENIZER)
    return bpe.round_trip(
        _read_texts(spark, data_dir), tokenizer_path, keep_text=False, as_bytes=True
    ).select(
        "doc_id",
        (length("ids") / 4).cast("long").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC archives with payload deduplication, then read them back."""
    path = _create_output_folder(spark, "archives")
    write_warc(read_corpus_table(spark, data_dir, "pages"), path)
    payload_columns = {
        "payload_bytes": length("payload").cast("long"),
        "payload_digest": sha1("payload"),
    }
    records = read_warc(spark, path).withColumns(payload_columns)
    materialized = store(
        records.select(
            "page_id", "record_id", "record_type", "refers_to_id", *payload_columns
        )
    ).rows
    return resolve_revisits(materialized, *payload_columns).select(
        "page_id", *payload_columns, "record_type", "refers_to"
    )


def token_store_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each document's token ids to binary shards, then read them back through the perfect hash index."""
    token_store = TokenStore(spark, _create_output_folder(spark, "tokens"))
    token_store.write(
        _read_texts(spark, data_dir),
        get_tokenizer_path(WORD_LEVEL_TOKENIZER),
        END_OF_DOCUMENT_ID,
    )
    n_tokens = (length("ids") / 4).cast("long").alias("n_tokens")
    return token_store.read().select(
        col("key").alias("doc_id"), "start", n_tokens, crc32("ids").alias("ids_crc32")
    )


def hilbert_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in 16 shards, balanced by row count and clustered by language, source and length."""
    dimensions = ["lang", "source", "n_chars"]
    documents = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", *dimensions
    )
    path = _create_output_folder(spark, "shards")
    return write_shards(documents, path, dimensions, NUM_SHARDS).select(
        "doc_id",
        (length(utf8_of("text")).cast("long") + 1).alias("size"),
        crc32(utf8_of("text")).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, using a model trained on four of five folds."""
    documents = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", "n_chars"
    )
    scored = score_quality(
        documents, train_corpus_quality_model(spark, documents, data_dir)
    )
    return scored.select(
        "doc_id", in_fold(QUALITY_FOLD).alias("held_out"), "score", "predicted"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its connected component (edges: Hamming distance <= 4)."""
    groups = find_near_duplicate_groups(_read_texts(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 approximate nearest neighbours by inner product for every 20th embedding, excluding self-matches."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(col("vec_id") % QUERY_STRIDE == 0)
    index = build_index(embeddings)
    return index.search(
        queries, NUM_NEIGHBOURS, index.depth_for_recall(queries, NUM_NEIGHBOURS)
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _create_output_folder(spark: SparkSession, purpose: str) -> str:
    """Return an output path in a new shared scratch directory that is removed when the application exits."""
    scratch_dir = create_scratch_dir(spark, purpose)
    (scratch_dir / ".in-use").write_text("")
    scratch_dir.remove_own_at_exit()
    return (scratch_dir / "output").path
