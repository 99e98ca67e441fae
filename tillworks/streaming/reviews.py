"""Streaming validation of review submissions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from tillworks.functions.money import safe_divide
from tillworks.operators.constraints import split
from tillworks.operators.joins import lookup_join, salted_join, union_all
from tillworks.rules.reviews import (
    PURCHASE_KEY,
    REJECTED_REVIEWS,
    REVIEWS,
    filter_new_reviews,
    validate_submissions,
)
from tillworks.sources.keyed import KeyedTable, append
from tillworks.sources.pruning import pruned
from tillworks.sources.scratch import materialize
from tillworks.sources.shop import Shop
from tillworks.sources.store import DraftRelease
from tillworks.streaming.runner import AVAILABLE_NOW, StreamRunner, Pace

PRODUCT_RATINGS = KeyedTable("product_ratings", ["product_id"])
DELIVERED_PURCHASES = "delivered_purchases"


def _get_delivered_purchases(shop: Shop) -> DataFrame:
    """Return distinct (customer, product) pairs from delivered orders, sorted by customer."""
    delivered_orders = (
        shop["customer_orders"]
        .where(shop.codes.is_delivered())
        .dropna(subset="customer_id")
    )
    lines = shop["order_items"].select("order_id", "line_no", "product_id")
    return (
        salted_join(lines, delivered_orders, "order_id")
        .select(*PURCHASE_KEY)
        .distinct()
        .orderBy(*PURCHASE_KEY)
    )


def _get_matching_purchases(submissions: DataFrame, purchases: DataFrame) -> DataFrame:
    """Return purchases matching the submissions. Small key sets are broadcast to avoid a shuffle."""
    pruned_df = pruned(purchases, submissions, "customer_id")
    keys_df = submissions.select(*PURCHASE_KEY)
    return lookup_join(
        pruned_df, keys_df.distinct(), PURCHASE_KEY, "left_semi", keys_df.count()
    )


def stream_admit_reviews(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Validate incoming reviews, publish the accepted ones and update product ratings.

    Each review is written once, to ``reviews`` or ``rejected_reviews``. Ids are deduplicated
    against those two tables, so review text is never held in streaming state. Orders and order
    lines are read once, when the stream first starts, to build ``delivered_purchases``.
    """
    runner = StreamRunner(spark, source, target, pace)
    shop = runner.shop
    is_accepted = col("reason").isNull()

    def process_batch(release: DraftRelease, submissions: DataFrame) -> None:
        if DELIVERED_PURCHASES not in release:
            release.write(DELIVERED_PURCHASES, _get_delivered_purchases(shop))
        purchases = _get_matching_purchases(submissions, release[DELIVERED_PURCHASES])
        if processed_dfs := [
            release[name] for name in (REVIEWS, REJECTED_REVIEWS) if name in release
        ]:
            submissions = filter_new_reviews(submissions, union_all(processed_dfs))
        validated_df = materialize(
            validate_submissions(submissions, purchases).drop("copies"), "vetted"
        )
        accepted_df, rejected_df = split(validated_df)
        append(release, REVIEWS, accepted_df)
        append(release, REJECTED_REVIEWS, rejected_df)
        by_product = validated_df.dropna(subset="product_id").groupBy("product_id")
        rating_stats = by_product.agg(
            count_if(is_accepted).alias("admitted_count"),
            count_if(~is_accepted).alias("rejected_count"),
            F.sum(when(is_accepted, col("rating"))).alias("stars"),
            F.max(when(is_accepted, col("review_ts"))).alias("last_review_ts"),
        )
        PRODUCT_RATINGS.accumulate(release, rating_stats, last_review_ts=F.max)

    release = runner.follow(runner.feed("review_submissions"), process_batch)
    return PRODUCT_RATINGS.read(release).select(
        "product_id",
        "admitted_count",
        "rejected_count",
        safe_divide("stars", "admitted_count").alias("mean_rating"),
        "last_review_ts",
    )
