"""Weekly product demand forecasting."""

from datetime import date
from statistics import median

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    explode,
    floor,
    greatest,
    lit,
    when,
    zeroifnull,
)

from tillworks.functions.dates import cast_to_date
from tillworks.operators.learning import DECIMALS
from tillworks.rules.sales import sale_lines
from tillworks.sources.scratch import materialize
from tillworks.sources.shop import Shop

LEVEL_WEEKS = 5
SHARE_HALF_LIFE_WEEKS = 26


def forecast_product_demand(
    spark: SparkSession,
    source: str,
    first_day: date = date(2025, 1, 27),
    weeks: int = 4,
) -> DataFrame:
    """Return forecast and actual weekly units per product, starting from ``first_day``.

    Most products have sales too sparse to model individually, so the forecast is top-down. The
    shop-wide level is the median of recent weekly totals, which tracks seasonality but is robust
    to a single bulk order. It is allocated to products by their share of historical units,
    exponentially weighted toward recent weeks.
    """
    week = floor(datediff(cast_to_date("order_ts"), lit(first_day)) / 7).cast("int")
    sales = sale_lines(Shop(spark, source)).where(week < weeks)
    weekly = sales.groupBy("product_id", week.alias("week")).agg(
        F.sum("quantity").alias("units")
    )
    weekly = materialize(weekly, "weekly_units")
    history = weekly.where(col("week") < 0)

    demand = greatest("units", lit(0))
    weight = F.sum(demand * F.pow(2.0, col("week") / SHARE_HALF_LIFE_WEEKS)).alias(
        "weight"
    )
    recent_week_aggs = [
        F.sum(when(col("week") == -lag, demand)) for lag in range(1, LEVEL_WEEKS + 1)
    ]
    first_week, total_weight, *recent_totals = history.agg(
        F.min("week"), weight, *recent_week_aggs
    ).first()
    units_per_weight = 0.0
    if total_weight:
        history_weeks = -first_week
        units_per_weight = (
            median(units or 0 for units in recent_totals[:history_weeks]) / total_weight
        )

    product_weights = history.groupBy("product_id").agg(weight)
    forecast_grid = product_weights.withColumn("week", explode(lit(list(range(weeks)))))
    return forecast_grid.join(weekly, ["product_id", "week"], "left").select(
        "product_id",
        date_add(lit(first_day), col("week") * 7).alias("week_start"),
        zeroifnull("units").alias("actual_units"),
        F.round(col("weight") * units_per_weight, DECIMALS).alias("forecast_units"),
    )
