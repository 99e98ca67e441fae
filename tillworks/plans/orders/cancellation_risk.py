"""Predict the cancellation probability of new orders."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    greatest,
    hour,
    least,
    lit,
    log,
    when,
)

from tillworks.functions.dates import timestamp_literal
from tillworks.operators.learning import fit_logistic_regression, log1p_clipped
from tillworks.rules.sales import with_totals
from tillworks.sources.codes import LookupCodes
from tillworks.sources.scratch import materialize
from tillworks.sources.shop import Shop

HOURS_PER_BLOCK = 3
# Smoothing: customer and shop-wide cancellation rates have equal weight at this many closed orders.
PRIOR_ORDERS = 10


def _build_features(codes: LookupCodes, shop_rate: float) -> list[Column]:
    smoothed_rate = (col("cancelled") + PRIOR_ORDERS * shop_rate) / (
        col("closed") + PRIOR_ORDERS
    )
    hour_bucket = floor(hour("order_ts") / HOURS_PER_BLOCK)
    return [
        log(smoothed_rate / (1 - smoothed_rate)),
        log1p_clipped("line_count"),
        least("line_count", lit(10)),
        log1p_clipped("order_total"),
        col("customer_id").isNull(),
        *[col("payment_method_id").eqNullSafe(code) for code in codes.names],
        *[hour_bucket == bucket for bucket in range(24 // HOURS_PER_BLOCK)],
    ]


def predict_cancellation(
    spark: SparkSession, source: str, day: date = date(2024, 9, 1)
) -> DataFrame:
    """Predict the cancellation probability of each order placed on or after ``day``.

    Trains a logistic regression on closed orders placed before that day, using order size, payment
    method, time of day and the customer's cancellation history. Statuses of later orders do not
    leak into the model; ``was_cancelled`` is returned for evaluation only.
    """
    shop = Shop(spark, source)
    was_cancelled = when(shop.codes.is_closed(), shop.codes.is_cancelled())
    orders = with_totals(shop["customer_orders"], shop["order_items"])
    orders = materialize(orders.withColumn("was_cancelled", was_cancelled), "orders")
    is_before_cutoff = col("order_ts") < timestamp_literal(day)
    labelled_orders = orders.where(is_before_cutoff).dropna(subset="was_cancelled")

    history_aggs = [
        count("*").alias("closed"),
        count_if("was_cancelled").alias("cancelled"),
    ]
    closed_count, cancelled_count = labelled_orders.agg(*history_aggs).first()
    customer_history = materialize(
        labelled_orders.groupBy("customer_id").agg(*history_aggs), "customer_records"
    )

    def with_customer_history(df: DataFrame) -> DataFrame:
        return df.join(customer_history, "customer_id", "left").fillna(
            0, ["closed", "cancelled"]
        )

    label = col("was_cancelled")
    # Leave each training order out of its customer's history to prevent target leakage.
    training_data = with_customer_history(labelled_orders).withColumns(
        {
            "closed": greatest(col("closed") - 1, lit(0)),
            "cancelled": greatest(col("cancelled") - label.cast("int"), lit(0)),
        }
    )
    features = _build_features(
        shop.codes, shop_rate=(cancelled_count + 1) / (closed_count + 2)
    )
    probability = fit_logistic_regression(training_data, label, features)
    return with_customer_history(orders.where(~is_before_cutoff)).select(
        "order_id", "was_cancelled", probability.alias("cancel_probability")
    )
