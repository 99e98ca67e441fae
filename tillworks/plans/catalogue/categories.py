"""Product category classification from names and descriptions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    col,
    explode_outer,
    lit,
    log,
    log1p,
    nullifzero,
    posexplode,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tillworks.functions.text import tokens
from tillworks.operators.joins import repartition_for_fanout
from tillworks.sources.scratch import materialize
from tillworks.sources.shop import Shop

# Smoothing pseudo-count of products per word, distributed according to the category priors.
PRIOR_PRODUCTS = 5.0
# Sum evidence in fixed-point millionths so that the result does not depend on word order.
EVIDENCE_UNIT = 1e-6


def _category_indicator(category: str) -> Column:
    return col("category_name").eqNullSafe(category).cast("int")


def _category_prior(category: str, category_counts: dict[str, int]) -> Column:
    """Return the category's leave-one-out prior, or null if no other product has that label."""
    other_labelled_count = sum(category_counts.values()) - col(
        "category_name"
    ).isNotNull().cast("int")
    return try_divide(
        nullifzero(category_counts[category] - _category_indicator(category)),
        other_labelled_count,
    )


def _with_evidence(products: DataFrame, category_counts: dict[str, int]) -> DataFrame:
    """Compute each product's ``evidence`` array: its summed word log-weights per category."""
    text_fields = posexplode(array("product_name", "description")).alias(
        "field", "text"
    )
    word = explode_outer(array_distinct(tokens("text"))).alias("word")
    product_fields = repartition_for_fanout(products).select(
        "product_id", "category_name", text_fields
    )
    words = materialize(product_fields.select("*", word).drop("text"), "product_words")
    doc_freqs = array(
        *[F.sum(_category_indicator(category)) for category in category_counts]
    ).alias("holders")
    word_counts = materialize(
        words.groupBy("field", "word").agg(doc_freqs), "word_counts"
    )

    def sum_evidence(index: int, category: str) -> Column:
        other_doc_freq = col("holders")[index] - _category_indicator(category)
        weight = log1p(
            other_doc_freq
            / (PRIOR_PRODUCTS * _category_prior(category, category_counts))
        )
        return (
            zeroifnull(F.sum((weight / EVIDENCE_UNIT).cast("bigint"))) * EVIDENCE_UNIT
        )

    return (
        words.join(word_counts, ["field", "word"], "left")
        .groupBy("product_id", "category_name")
        .agg(
            array(
                *[sum_evidence(*category) for category in enumerate(category_counts)]
            ).alias("evidence")
        )
    )


def suggest_product_category(spark: SparkSession, source: str) -> DataFrame:
    """Predict each product's category from its text, to fill missing labels and flag suspect ones.

    Uses a count-based naive Bayes model over the words in the name and description. Each labelled
    product is subtracted from all counts before it is scored, which prevents label leakage and
    gives leave-one-out predictions in a single pass.
    """
    shop = Shop(spark, source)
    products = shop["products"].withColumn(
        "category_name", shop.codes.name_of("category_id")
    )
    # Safe to collect: at most one row per category name in the lookup table.
    category_counts_df = (
        products.dropna(subset="category_name").groupBy("category_name").count()
    )
    category_counts = dict(sorted(category_counts_df.collect()))

    def score_category(index: int, category: str) -> Column:
        score = log(_category_prior(category, category_counts)) + col("evidence")[index]
        return when(score.isNotNull(), struct(score, lit(category).alias("name")))

    prediction = lit(None).cast("string")
    if category_counts:
        products = _with_evidence(products, category_counts)
        prediction = array_max(
            array(
                *[score_category(*category) for category in enumerate(category_counts)]
            )
        )["name"]
    return products.select(
        "product_id", "category_name", prediction.alias("suggested_category")
    )
