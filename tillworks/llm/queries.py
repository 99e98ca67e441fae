"""Corpus jobs that each apply one operator to a full table in a source directory.

The directory contains ``documents.parquet`` (doc_id, text, source), ``labels.parquet`` (doc_id,
toxic) and ``pages.parquet`` (page_id, url, html). Each job requires only the tables it reads.
"""

import os
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit, size

from tillworks.llm.exact_dedup import find_exact_duplicates
from tillworks.llm.fingerprints import fingerprint_documents
from tillworks.llm.frames import read_table
from tillworks.llm.licenses import scan_licenses
from tillworks.llm.mixing import pfair_mix
from tillworks.llm.near_dedup import SimilaritySettings, find_near_duplicates
from tillworks.llm.pieces import UnigramTokenizer, read_pieces
from tillworks.llm.sharding import assign_shards, write_shards
from tillworks.llm.suffix_tree import score_texts, train_suffix_tree
from tillworks.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from tillworks.llm.warc import read_archive, write_archive
from tillworks.sources.scratch import new_scratch_path

CAPTURED_AT = datetime(2025, 2, 28)
MODEL_FILE = "piece_bpe_32k.model"
TOXICITY_FOLDS = 3
LANGUAGE_MODEL_FOLDS = 5


def held_out(num_folds: int) -> Column:
    """Flag documents in the holdout fold, one of ``num_folds`` folds hashed on ``doc_id``."""
    return (crc32(col("doc_id").cast("string")) % num_folds == 1).alias("held_out")


def train_toxicity_from_source(docs_df: DataFrame, source: str) -> ToxicityModel:
    """Train a toxicity model on the source's labels for these documents, excluding the holdout."""
    labels_df = read_table(docs_df.sparkSession, source, "labels")
    return train_toxicity(docs_df, labels_df.where(~held_out(TOXICITY_FOLDS)))


def load_tokenizer(model_file: str | None = None) -> UnigramTokenizer:
    """Load a tokenizer from ``model_file``, defaulting to ``MODEL_FILE`` in ``$TOKENIZER_DIR``."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    return UnigramTokenizer.of(read_pieces(model_file))


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score every document for toxicity and locate its toxic sentences.

    The ``held_out`` third is excluded from training, so its labels can be used for evaluation.
    """
    docs_df = read_table(spark, source, "documents")
    texts_df = docs_df.select("doc_id", held_out(TOXICITY_FOLDS), "text")
    return score_toxicity(texts_df, train_toxicity_from_source(docs_df, source)).drop(
        "text"
    )


def archive_pages(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    captured_at: datetime = CAPTURED_AT,
) -> DataFrame:
    """Write all pages to a WARC archive, then read it back and return its verified records."""
    output_dir = target or new_scratch_path(spark, "archive")
    write_archive(read_table(spark, source, "pages"), output_dir, captured_at)
    records_df = read_archive(spark, output_dir, payloads=False)
    return records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def tokenize_documents(
    spark: SparkSession, source: str, model_file: str | None = None
) -> DataFrame:
    """Encode every document as SentencePiece ids and check that they decode to the original text."""
    encoded_df = load_tokenizer(model_file).encode_verified(
        read_table(spark, source, "documents")
    )
    n_tokens = size("token_ids").cast("long").alias("n_tokens")
    return encoded_df.select("doc_id", "token_ids", n_tokens, "round_trip")


def mix_sources(
    spark: SparkSession, source: str, weights: dict | None = None
) -> DataFrame:
    """Assign each document its position, if any, in a mix with a target weight per source."""
    return pfair_mix(
        read_table(spark, source, "documents").select("doc_id", "source"), weights
    )


def shard_documents(
    spark: SparkSession, source: str, target: str | None = None, shards: int = 64
) -> DataFrame:
    """Write all documents to balanced, stable shards and return the shard assignments."""
    assigned_df = assign_shards(read_table(spark, source, "documents"), shards)
    written_df = write_shards(assigned_df, target or new_scratch_path(spark, "shards"))
    return written_df.select("doc_id", "slot", "shard")


def language_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score every document with a suffix tree trained on all but the ``held_out`` fifth."""
    docs_df = read_table(spark, source, "documents")
    tree = train_suffix_tree(docs_df.where(~held_out(LANGUAGE_MODEL_FOLDS)))
    return score_texts(docs_df, tree).select(
        "doc_id",
        held_out(LANGUAGE_MODEL_FOLDS),
        "n_tokens",
        "n_known",
        lit(tree.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def near_duplicate_documents(
    spark: SparkSession, source: str, shingle_words: int = 4
) -> DataFrame:
    """Cluster near-duplicates at 80% word-shingle similarity and pick one to keep per cluster."""
    return find_near_duplicates(
        read_table(spark, source, "documents"), SimilaritySettings(shingle_words)
    )


def document_fingerprints(spark: SparkSession, source: str) -> DataFrame:
    """Fingerprint every document so that later comparisons do not need the full text."""
    docs_df = read_table(spark, source, "documents")
    return fingerprint_documents(docs_df).select("doc_id", "fingerprint")


def document_licenses(spark: SparkSession, source: str) -> DataFrame:
    """Detect license notices in every document and return their match positions."""
    docs_df = read_table(spark, source, "documents")
    return scan_licenses(docs_df).select("doc_id", "licenses", "matches")


def exact_duplicate_documents(spark: SparkSession, source: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace differences, and pick one to keep per group."""
    return find_exact_duplicates(read_table(spark, source, "documents"))
