"""Near-duplicate detection for catalogue products."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit, size, sort_array

from tillworks.functions.text import distinct_words
from tillworks.operators.joins import tiled_join
from tillworks.operators.similarity import find_similar_sets
from tillworks.sources.scratch import materialize
from tillworks.sources.shop import Shop


def near_duplicate_products(
    spark: SparkSession, source: str, threshold: float = 0.8
) -> DataFrame:
    """Find all product pairs whose names have a word-set similarity of at least ``threshold``.

    Case, word order and extra spaces are ignored. Identical word sets are deduplicated before the
    similarity search, and the matches are then expanded back into product pairs.
    """
    words = sort_array(distinct_words("product_name")).alias("words")
    catalogue = Shop(spark, source)["products"]
    products = catalogue.select("product_id", words).where(size("words") > 0)
    word_sets = products.groupBy("words").agg(
        F.min("product_id").alias("set_id"), count("*").alias("listings")
    )
    word_sets = materialize(word_sets, "word_sets")
    exact_matches = word_sets.where(col("listings") > 1).select(
        "set_id", "set_id", lit(1.0)
    )
    similar_sets = materialize(
        find_similar_sets(word_sets, threshold).union(exact_matches), "alike_sets"
    )

    members = products.join(word_sets, "words").select(
        "set_id", "product_id", "listings"
    )
    left_products = similar_sets.join(
        members.drop("listings").toDF("set_a", "first"), "set_a"
    )
    left_products = left_products.join(
        word_sets.select(col("set_id").alias("set_b"), "listings"), "set_b"
    )
    pairs = tiled_join(
        left_products, members.toDF("set_b", "second", "listings"), "set_b", "listings"
    )
    is_canonical_pair = (col("set_a") != col("set_b")) | (col("first") < col("second"))
    return pairs.where(is_canonical_pair).select(
        least("first", "second").alias("product_a"),
        greatest("first", "second").alias("product_b"),
        "similarity",
    )
