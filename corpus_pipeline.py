"""Five-stage pipeline that turns raw documents into a mixed, tokenized training corpus.

Each stage consumes the previous stage's output. All but the last keep the ``documents`` schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size, struct

from tillworks.llm.exact_dedup import find_exact_duplicates
from tillworks.llm.frames import filter_by_decisions, read_table
from tillworks.llm.mixing import pfair_mix
from tillworks.llm.near_dedup import find_near_duplicates
from tillworks.llm.queries import load_tokenizer, train_toxicity_from_source
from tillworks.llm.toxicity import drop_toxic
from tillworks.sources.scratch import materialize, rolling_table, scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a model trained on ``sf_dir`` labels; keep null and empty texts."""
    return drop_toxic(docs, train_toxicity_from_source(docs, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the lowest ID. Null text counts as empty.

    Rows with a null ID are dropped, and only one row is kept per ID.
    """
    return filter_by_decisions(docs, find_exact_duplicates(docs))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster (five-word shingles, similarity >= 0.8).

    Texts with no words are kept. Rows with a null ID are dropped, and only one row is kept per ID.
    """
    return filter_by_decisions(docs, find_near_duplicates(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample sources larger than the mean, then interleave all sources proportionally.

    Null counts as a separate source. Rows with a null ID are dropped, and one row is kept per ID.
    """
    mixed = pfair_mix(docs.select("doc_id", "source", struct("*").alias("row")))
    return mixed.where(col("position").isNotNull()).orderBy("position").select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``. Null text produces no tokens."""
    encoded = docs.withColumn("token_ids", load_tokenizer().encode("text")).drop("text")
    return encoded.withColumn("n_tokens", size("token_ids").cast("long"))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix_sources),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing results to Parquet between stages.

    A stage's input and intermediate tables are dropped as soon as its output is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, mix_stage, tokenize_stage = (stage for _, stage in STAGES)
    with rolling_table(spark, "documents") as write:
        for stage in filter_stages:
            with scratch_scope(spark):
                docs = write(stage(spark, docs, sf_dir))
        docs = materialize(mix_stage(spark, docs, sf_dir), "mix")
    return tokenize_stage(spark, docs, sf_dir)
