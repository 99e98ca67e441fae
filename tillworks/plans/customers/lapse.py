"""Customer churn (lapse) prediction."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, lit, when

from tillworks.functions.dates import cast_to_date
from tillworks.operators.learning import fit_logistic_regression, log1p_clipped
from tillworks.sources.shop import Shop

LOOKBACK_DAYS = (30, 90, 180, 365)
# Smoothing term added to a customer's active days so that a first order does not inflate the rate.
SETTLING_DAYS = 30


def _summarize_order_history(
    orders: DataFrame, day: date, horizon_days: int
) -> DataFrame:
    """Compute order statistics and the ``lapsed`` label for customers with an order before ``day``."""
    days_ago = datediff(lit(day), cast_to_date("order_ts"))
    past_order_age = when(days_ago > 0, days_ago)
    order_stats = orders.groupBy("customer_id").agg(
        count(past_order_age).alias("past_orders"),
        F.min(past_order_age).alias("idle_days"),
        F.max(past_order_age).alias("known_days"),
        *[
            count_if(past_order_age <= days).alias(f"orders_in_{days}")
            for days in LOOKBACK_DAYS
        ],
        (count_if(days_ago.between(1 - horizon_days, 0)) == 0).alias("lapsed"),
    )
    return order_stats.where(col("past_orders") > 0)


def _build_features(horizon_days: int) -> list[Column]:
    active_days = col("known_days") - col("idle_days") + SETTLING_DAYS
    order_rate = col("past_orders") / active_days
    log_missed_orders = log1p_clipped(order_rate * col("idle_days"))
    return [
        log1p_clipped("past_orders"),
        log1p_clipped("idle_days"),
        log1p_clipped("known_days"),
        log1p_clipped(order_rate * horizon_days),
        log_missed_orders,
        log_missed_orders * log_missed_orders,
        col("past_orders") == 1,
        *[log1p_clipped(f"orders_in_{days}") for days in LOOKBACK_DAYS],
    ]


def predict_customer_lapse(
    spark: SparkSession,
    source: str,
    day: date = date(2024, 12, 1),
    horizon_days: int = 90,
) -> DataFrame:
    """Predict each customer's probability of not ordering in the ``horizon_days`` starting on ``day``.

    A logistic regression is trained on a snapshot from one horizon earlier, where labels are known,
    using recency, frequency and orders missed at the customer's usual rate. Data from ``day``
    onwards is excluded to prevent leakage; ``lapsed`` is returned for evaluation only.
    """
    orders = Shop(spark, source)["customer_orders"].dropna(subset="customer_id")
    training_data = _summarize_order_history(
        orders, day - timedelta(days=horizon_days), horizon_days
    )
    probability = fit_logistic_regression(
        training_data, col("lapsed"), _build_features(horizon_days)
    )
    return _summarize_order_history(orders, day, horizon_days).select(
        "customer_id", "past_orders", "lapsed", probability.alias("lapse_probability")
    )
