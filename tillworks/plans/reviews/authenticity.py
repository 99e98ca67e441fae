"""Signals and scoring for fake review detection."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, count_distinct, lit, when

from tillworks.functions.dates import cast_to_date, timestamp_literal
from tillworks.functions.hashing import text_key
from tillworks.functions.text import normalize_case_and_whitespace
from tillworks.operators.asof import asof_join
from tillworks.operators.constraints import first_true
from tillworks.operators.graph import connected_components
from tillworks.operators.joins import lookup_join
from tillworks.operators.learning import fit_logistic_regression, logistic
from tillworks.operators.ordered import OrderedRows, total
from tillworks.operators.sessions import count_nearby, with_session_start
from tillworks.rules.reviews import (
    MAX_RATING,
    MIN_RATING,
    PURCHASE_KEY,
    stored_deliveries,
)
from tillworks.sources.scratch import materialize
from tillworks.sources.shop import Shop

# Baseline log odds and the weight each signal adds. Hand-tuned for shops without moderator labels,
# so that copied text is the only signal that on its own makes a review likely to be fake.
BASE_LOG_ODDS = -4.5
SIGNAL_WEIGHTS = {
    "copied_text": 4.5,
    "repeat_copier": 2.0,
    "no_purchase": 2.0,
    "unverified_crowd": 1.5,
    "no_open_account": 1.0,
    "extreme_rating": 0.5,
}


def reviews_before_delivery(spark: SparkSession, source: str) -> DataFrame:
    """Match each review to its latest prior delivery and flag those written before any delivery.

    For an order stored as Delivered, the delivery time is that of its first Delivered change,
    falling back to the order time if the feed has none.
    """
    shop = Shop(spark, source)
    reviews = (
        shop["review_submissions"]
        .select("review_id", *PURCHASE_KEY, "review_ts")
        .distinct()
    )
    reviews = materialize(reviews, "reviews")
    delivery_events = shop["status_changes"].where(
        shop.codes.is_delivered("new_status_id")
    )
    delivery_events = delivery_events.groupBy("order_id").agg(
        F.min("change_ts").alias("change_ts")
    )
    reviewed_keys = reviews.select(*PURCHASE_KEY).distinct()
    deliveries = (
        lookup_join(stored_deliveries(shop), reviewed_keys, PURCHASE_KEY, "left_semi")
        .select(*PURCHASE_KEY, "order_id", "order_ts")
        .distinct()
    )
    deliveries = lookup_join(deliveries, delivery_events, ["order_id"]).select(
        *PURCHASE_KEY,
        "order_id",
        coalesce("change_ts", "order_ts").alias("delivered_ts"),
    )
    deliveries = materialize(deliveries, "deliveries")

    joined = asof_join(
        reviews, deliveries, PURCHASE_KEY, "review_ts", "delivered_ts", "order_id"
    )
    delivered_keys = deliveries.select(
        *PURCHASE_KEY, lit(True).alias("ever_delivered")
    ).distinct()
    timing_conditions = {
        "after_delivery": col("order_id").isNotNull(),
        "before_delivery": col("ever_delivered"),
    }
    return lookup_join(joined, delivered_keys, PURCHASE_KEY).select(
        "review_id",
        "order_id",
        "delivered_ts",
        first_true(timing_conditions, "no_delivery").alias("timing"),
    )


def _find_bursts(
    reviews: DataFrame, group_keys: list[str], min_accounts: int, time_window: timedelta
) -> DataFrame:
    """Return reviews whose group has at least ``min_accounts`` authors within ``time_window``."""
    account_counts = reviews.groupBy(*group_keys).agg(
        count_distinct("customer_id").alias("accounts")
    )
    candidate_groups = account_counts.where(col("accounts") >= min_accounts)
    candidates = materialize(
        lookup_join(reviews, candidate_groups, group_keys, "left_semi"), "suspects"
    )
    window_counts = count_nearby(
        candidates, group_keys, "review_ts", "customer_id", time_window
    )
    return window_counts.where(col("nearby_members") >= min_accounts)


def _reviews_with_text_key(shop: Shop) -> DataFrame:
    """Deduplicate reviews, replacing text with a case- and whitespace-insensitive ``text_key``."""
    key = text_key(normalize_case_and_whitespace("review_text")).alias("text_key")
    reviews = shop["review_submissions"].select(
        "review_id", *PURCHASE_KEY, "rating", "review_ts", key
    )
    return materialize(reviews.distinct(), "reviews")


def _find_copied_reviews(
    reviews: DataFrame, min_accounts: int, time_window: timedelta
) -> DataFrame:
    complete_reviews = reviews.dropna(subset=[*PURCHASE_KEY, "text_key"])
    return _find_bursts(
        complete_reviews, ["product_id", "text_key"], min_accounts, time_window
    )


def copied_review_bursts(
    spark: SparkSession, source: str, min_accounts: int = 3, within_hours: int = 24
) -> DataFrame:
    """Find reviews whose text several accounts posted for the same product within a time window.

    ``echo_count`` is the number of reviews with the same product and text up to ``within_hours``
    before or after a review, including itself. Text matching ignores case and whitespace.
    """
    reviews = _reviews_with_text_key(Shop(spark, source))
    return _find_copied_reviews(
        reviews, min_accounts, timedelta(hours=within_hours)
    ).select(
        "review_id",
        "product_id",
        "customer_id",
        col("nearby_events").alias("echo_count"),
        col("nearby_members").alias("account_count"),
    )


def review_rings(
    spark: SparkSession, source: str, min_accounts: int = 3, within_hours: int = 24
) -> DataFrame:
    """Group accounts that post copied reviews together, so each ring can be moderated as a unit.

    A burst is a session of ``copied_review_bursts`` rows with the same product and text and gaps of
    at most ``within_hours``. A ring is a connected component of accounts linked by shared bursts,
    identified by its lowest customer id.
    """
    time_window = timedelta(hours=within_hours)
    group_keys = ["product_id", "text_key"]
    reviews = _reviews_with_text_key(Shop(spark, source))
    copied_reviews = materialize(
        _find_copied_reviews(reviews, min_accounts, time_window), "copies"
    )
    burst_keys = [*group_keys, "session_start"]
    members = with_session_start(
        copied_reviews, group_keys, "review_ts", time_window
    ).select(*burst_keys, "customer_id")
    first_members = members.groupBy(*burst_keys).agg(
        F.min("customer_id").alias("first_member")
    )
    edges = lookup_join(members, first_members, burst_keys, "inner").select(
        "customer_id", "first_member"
    )
    nodes = copied_reviews.groupBy(col("customer_id").alias("node")).count()
    return connected_components(nodes, edges.toDF("src", "dst")).select(
        col("node").alias("customer_id"),
        col("count").alias("copied_reviews"),
        col("group_id").alias("ring_id"),
        col("group_size").alias("ring_size"),
    )


def _with_individual_signals(reviews: DataFrame, shop: Shop) -> DataFrame:
    """Add per-review signals based on the rating and the author's account and orders."""
    purchases = (
        stored_deliveries(shop)
        .groupBy(*PURCHASE_KEY)
        .agg(F.min("order_ts").alias("bought_ts"))
    )
    purchases = purchases.join(
        reviews.select(*PURCHASE_KEY).distinct(), PURCHASE_KEY, "left_semi"
    )
    day = cast_to_date("review_ts")
    was_account_open = (day >= col("registered_on")) & (
        day <= coalesce("deactivated_on", day)
    )
    signals = {
        "no_purchase": ~coalesce(col("bought_ts") <= col("review_ts"), lit(False)),
        "no_open_account": ~coalesce(was_account_open, lit(False)),
        "extreme_rating": col("rating").isin(MIN_RATING, MAX_RATING),
    }
    with_signals = (
        lookup_join(reviews, purchases, PURCHASE_KEY)
        .join(shop["customers"], "customer_id", "left")
        .withColumns(signals)
    )
    return materialize(with_signals.select(*reviews.columns, *signals), "signs")


def _with_group_signals(
    reviews: DataFrame, min_accounts: int, time_window: timedelta
) -> DataFrame:
    """Add signals of coordinated activity across accounts; they are null where not applicable."""
    copied_reviews = materialize(
        _find_copied_reviews(reviews, min_accounts, time_window), "copies"
    )
    unverified = reviews.where("no_purchase").dropna(subset=[*PURCHASE_KEY, "rating"])
    unverified_bursts = _find_bursts(
        unverified, ["product_id", "rating"], min_accounts, time_window
    )
    for signal, matches in {
        "copied_text": copied_reviews,
        "unverified_crowd": unverified_bursts,
    }.items():
        flags = matches.select("review_id", lit(True).alias(signal))
        reviews = reviews.join(flags, "review_id", "left")
    has_multiple_products = F.min("product_id") < F.max("product_id")
    author_flags = copied_reviews.groupBy("customer_id").agg(
        has_multiple_products.alias("repeat_copier")
    )
    return lookup_join(reviews, author_flags, ["customer_id"])


def score_fake_reviews(
    spark: SparkSession, source: str, min_accounts: int = 3, within_hours: int = 24
) -> DataFrame:
    """Rank reviews by likelihood of being fake and list their signals in ``signs`` for moderators.

    - copied_text: the review is part of a burst of identical text from several accounts.
    - repeat_copier: the author took part in such bursts for several products.
    - no_purchase: the author has no Delivered order of the product placed before the review.
    - unverified_crowd: several such accounts gave the product this rating within the time window.
    - no_open_account: the account is unknown or was not open on the review date.
    - extreme_rating: the rating is one or five stars.
    """
    shop = Shop(spark, source)
    with_signals = _with_individual_signals(_reviews_with_text_key(shop), shop)
    with_signals = _with_group_signals(
        with_signals, min_accounts, timedelta(hours=within_hours)
    )
    weights = [
        when(col(signal), weight).otherwise(0.0)
        for signal, weight in SIGNAL_WEIGHTS.items()
    ]
    scored = with_signals.select(
        "review_id",
        *PURCHASE_KEY,
        logistic(sum(weights, lit(BASE_LOG_ODDS))).alias("fake_score"),
        concat_ws(",", *[when(col(signal), signal) for signal in SIGNAL_WEIGHTS]).alias(
            "signs"
        ),
    )
    with_sort_key = materialize(scored, "scores").withColumn(
        "trust", -col("fake_score")
    )
    ranked = OrderedRows.of(with_sort_key, [], ["trust", "review_id"]).through(
        place=total(lit(1))
    )
    return ranked.rows.select("place", *scored.columns)


def predict_fake_reviews(
    spark: SparkSession,
    source: str,
    day: date = date(2024, 9, 1),
    min_accounts: int = 3,
    within_hours: int = 24,
) -> DataFrame:
    """Predict fake reviews with a logistic regression on the signals of ``score_fake_reviews``.

    The model is trained on moderator verdicts reached before ``day``. Every other review gets the
    probability that a moderator would label it fake, alongside any later verdict. Moderators check
    suspicious reviews more often, so the probabilities are calibrated only to the extent that these
    signals explain that selection bias.
    """
    shop = Shop(spark, source)
    with_signals = _with_individual_signals(_reviews_with_text_key(shop), shop)
    with_signals = _with_group_signals(
        with_signals, min_accounts, timedelta(hours=within_hours)
    )
    with_labels = materialize(
        with_signals.join(shop["review_verdicts"], "review_id", "left"), "judged"
    )
    is_training = col("is_fake").isNotNull() & (
        col("decided_ts") < timestamp_literal(day)
    )
    features = [coalesce(signal, lit(False)) for signal in SIGNAL_WEIGHTS]
    probability = fit_logistic_regression(
        with_labels.where(is_training), col("is_fake"), features
    )
    return with_labels.where(~is_training).select(
        "review_id", probability.alias("fake_probability"), "is_fake"
    )
