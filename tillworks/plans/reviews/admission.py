"""Review eligibility, validation and publishing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    when,
)

from tillworks.functions.money import coalesce_to_zero
from tillworks.operators.constraints import split
from tillworks.operators.joins import repeat_rows
from tillworks.rules.lines import line_partitioner
from tillworks.rules.reviews import (
    MAX_RATING,
    MIN_RATING,
    PURCHASE_KEY,
    REJECTED_REVIEWS,
    REVIEWS,
    delivered_lines,
    has_valid_rating,
    filter_new_reviews,
    rated_reviews,
    stored_deliveries,
    validate_submissions,
    with_eligibility,
)
from tillworks.sources.keyed import append
from tillworks.sources.scratch import materialize
from tillworks.sources.shop import Shop
from tillworks.sources.store import DraftRelease


def review_eligibility(spark: SparkSession, source: str) -> DataFrame:
    """Flag whether each submission's customer has a Delivered order for the reviewed product."""
    shop = Shop(spark, source)
    submissions = shop["review_submissions"].select("review_id", *PURCHASE_KEY)
    return with_eligibility(submissions, stored_deliveries(shop))


def write_reviews(release: DraftRelease, validated: DataFrame) -> DataFrame:
    """Append accepted submissions to ``reviews`` and return them; quarantine the rejected rows.

    Existing reviews are left unchanged. Every occurrence of a submission after the first is written
    to ``rejected_reviews`` with reason 'duplicate_id'.
    """
    new_reviews = (
        filter_new_reviews(validated, release[REVIEWS])
        if REVIEWS in release
        else validated
    )
    accepted, rejected = split(new_reviews)
    duplicates = repeat_rows(validated, col("copies") - 1, "copy").drop("copy")
    quarantined = rejected.unionByName(
        duplicates.withColumn("reason", lit("duplicate_id"))
    )
    release.write(REJECTED_REVIEWS, quarantined.drop("copies"))
    return append(release, REVIEWS, accepted.drop("copies"))


def admit_reviews(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish the reviews that have a valid rating and a matching delivery.

    They are appended to ``reviews`` idempotently, and all other rows go to ``rejected_reviews``.
    Returns the outcome of each submission and the number of times it was received.
    """
    shop = Shop(spark, source)
    shop.require("review_submissions")
    validated = validate_submissions(
        shop["review_submissions"], stored_deliveries(shop)
    )
    validated = materialize(validated, "submissions")
    with shop.revise(target) as release:
        write_reviews(release, validated)
    outcome = coalesce("reason", lit("admitted")).alias("outcome")
    return validated.select("review_id", *PURCHASE_KEY, "rating", "copies", outcome)


def verified_product_ratings(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate each product's ratings separately for verified and unverified reviews.

    ``star_counts`` is a histogram of verified ratings from one to five stars.
    """
    shop = Shop(spark, source)
    verified_rating = when(col("is_eligible"), col("rating"))
    unverified_rating = when(~col("is_eligible"), col("rating"))
    rating_scale = range(MIN_RATING, MAX_RATING + 1)
    ratings = (
        rated_reviews(shop)
        .groupBy("product_id")
        .agg(
            count(verified_rating).alias("verified_count"),
            avg(verified_rating).alias("verified_mean"),
            array(
                *[count_if(verified_rating == stars) for stars in rating_scale]
            ).alias("star_counts"),
            count(unverified_rating).alias("unverified_count"),
            avg(unverified_rating).alias("unverified_mean"),
        )
    )
    product_ratings = shop["products"].join(ratings, "product_id", "left")
    return product_ratings.select(
        "product_id",
        *coalesce_to_zero("verified_count"),
        "verified_mean",
        coalesce("star_counts", lit([0] * len(rating_scale))).alias("star_counts"),
        *coalesce_to_zero("unverified_count"),
        "unverified_mean",
    )


def review_invitations(spark: SparkSession, source: str) -> DataFrame:
    """List the catalog products that active customers have received but not yet rated.

    Submissions without a valid rating are ignored. Each row includes the latest delivered order.
    """
    shop = Shop(spark, source)
    active_customers = shop["customers"].where("is_active")
    orders = shop["customer_orders"].join(active_customers, "customer_id", "left_semi")
    partitioner = line_partitioner(shop["order_items"])
    delivered = delivered_lines(orders, shop["order_items"], shop.codes, partitioner)
    # An order's lines are already in one partition, unless the order is a hot key.
    is_skewed = partitioner.tasks and partitioner.hot("order_id")
    partition_keys, group_keys = (PURCHASE_KEY, []) if is_skewed else ([], PURCHASE_KEY)
    deduplicated = partitioner.aggregate(
        delivered, ["order_id", *partition_keys], ["order_ts", *group_keys]
    ).select(
        *PURCHASE_KEY,
        lit(1).alias("delivered_orders"),
        struct("order_ts", "order_id").alias("last"),
    )
    purchases = partitioner.aggregate(
        deduplicated,
        PURCHASE_KEY,
        delivered_orders=F.sum("delivered_orders"),
        last=F.max("last"),
    )
    reviewed = (
        shop["review_submissions"]
        .where(has_valid_rating())
        .select(*PURCHASE_KEY)
        .distinct()
    )
    unrated = purchases.join(
        partitioner.deal(reviewed, *PURCHASE_KEY), PURCHASE_KEY, "left_anti"
    )
    catalog_products = shop["products"].select("product_id").distinct()
    return partitioner.join(unrated, catalog_products, "product_id").select(
        *PURCHASE_KEY,
        "delivered_orders",
        col("last.order_id").alias("last_order_id"),
        col("last.order_ts").alias("last_order_ts"),
    )
