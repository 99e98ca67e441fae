"""Review validation rules: a review requires a delivered purchase and a rating from 1 to 5."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count

from tillworks.operators.constraints import with_rejection_reason
from tillworks.operators.dealing import DEFAULT_PARTITIONER, Partitioner
from tillworks.operators.joins import lookup_join, with_match_flag
from tillworks.rules.lines import line_partitioner
from tillworks.sources.codes import LookupCodes
from tillworks.sources.pruning import pruned_join
from tillworks.sources.shop import Shop

MIN_RATING = 1
MAX_RATING = 5
PURCHASE_KEY = ["customer_id", "product_id"]
REVIEWS = "reviews"
REJECTED_REVIEWS = "rejected_reviews"


def has_valid_rating() -> Column:
    """Check whether the rating is in the allowed range. Evaluates to null for a null rating."""
    return col("rating").between(MIN_RATING, MAX_RATING)


def delivered_lines(
    orders: DataFrame,
    lines: DataFrame,
    codes: LookupCodes,
    partitioner: Partitioner = DEFAULT_PARTITIONER,
) -> DataFrame:
    """Join order lines to Delivered orders that have a non-null ``customer_id``."""
    delivered = orders.where(codes.is_delivered()).dropna(subset="customer_id")
    return partitioner.join(lines, delivered, "order_id")


def delivered_purchases(
    orders: DataFrame, partitioner: Partitioner, codes: LookupCodes
) -> DataFrame:
    """Return distinct customer-product pairs from the delivered lines in ``partitioner.table``."""
    return partitioner.aggregate(
        delivered_lines(orders, partitioner.table, codes, partitioner), PURCHASE_KEY
    )


def stored_deliveries(shop: Shop) -> DataFrame:
    """Return ``delivered_lines`` based on the stored order statuses."""
    lines = shop["order_items"]
    return delivered_lines(
        shop["customer_orders"], lines, shop.codes, line_partitioner(lines)
    )


def with_eligibility(reviews: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Add a non-null ``is_eligible`` flag, preserving the row count."""
    return with_match_flag(reviews, deliveries, PURCHASE_KEY, "is_eligible")


def rated_reviews(shop: Shop, partitioner: Partitioner | None = None) -> DataFrame:
    """Return distinct submissions with valid ratings, adding ``is_eligible`` and omitting text."""
    rated = shop["review_submissions"].where(has_valid_rating())
    deduplicated = rated.select("review_id", *PURCHASE_KEY, "rating").distinct()
    partitioner = partitioner or line_partitioner(shop["order_items"])
    return with_eligibility(
        deduplicated,
        delivered_purchases(shop["customer_orders"], partitioner, shop.codes),
    )


def validate_submissions(submissions: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Deduplicate submissions, adding a ``copies`` count and any rejection ``reason``."""
    deduplicated = submissions.groupBy(*submissions.columns).agg(
        count("*").alias("copies")
    )
    rejection_rules = {
        "missing_rating": col("rating").isNull(),
        "rating_out_of_range": ~has_valid_rating(),
        "not_eligible": ~col("is_eligible"),
    }
    return with_rejection_reason(
        with_eligibility(deduplicated, deliveries), rejection_rules
    ).drop("is_eligible")


def filter_new_reviews(reviews: DataFrame, existing: DataFrame) -> DataFrame:
    """Return reviews whose ID is not in ``existing``, which is not shuffled for small batches."""
    incoming_ids = reviews.select("review_id").distinct()
    matched_ids = pruned_join(
        existing.select("review_id"), incoming_ids, "review_id", "left_semi"
    )
    return lookup_join(reviews, matched_ids, ["review_id"], "left_anti")
