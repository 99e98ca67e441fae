"""Customer scoring and segmentation by recency, frequency and monetary value (RFM)."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col

from tillworks.defaults import BUSINESS_DAY
from tillworks.operators.constraints import count_true
from tillworks.operators.learning import fit_kmeans, log1p_clipped, standardize_features
from tillworks.operators.quantiles import exact_percentiles
from tillworks.rules.sales import compute_rfm_metrics
from tillworks.sources.scratch import materialize
from tillworks.sources.shop import Shop

QUINTILES = {f"p{percent}": percent for percent in (20, 40, 60, 80)}


def customer_value_scores(
    spark: SparkSession, source: str, day: date = BUSINESS_DAY
) -> DataFrame:
    """Score every buyer from 1 to 5 on recency, frequency and monetary value.

    A score is 1 plus the number of full quintiles of buyers ranked strictly lower, so ties get the
    same score. This equals 1 plus the number of quintile boundaries the value exceeds, so only the
    boundaries are computed, which avoids joining ranks back.
    """
    buyers = materialize(compute_rfm_metrics(Shop(spark, source), day), "buyers")
    metrics = {
        "recency_score": -col("recency_days"),
        "frequency_score": col("order_count"),
        "value_score": col("revenue"),
    }
    unpivoted = buyers.withColumns(metrics).unpivot([], list(metrics), "score", "merit")
    quintiles = exact_percentiles(unpivoted, ["score"], "merit", QUINTILES)
    bounds = dict(quintiles.select("score", array(*QUINTILES)).collect())
    return buyers.withColumns(
        {
            score_name: 1
            + count_true([metric > bound for bound in bounds.get(score_name, [])])
            for score_name, metric in metrics.items()
        }
    )


def segment_customers(
    spark: SparkSession,
    source: str,
    day: date = BUSINESS_DAY,
    segments: int = 5,
    starts: int = 4,
) -> DataFrame:
    """Cluster buyers into segments by recency, frequency and monetary value.

    The three features are log-transformed and standardised, and the best of ``starts`` k-means runs
    is kept. Segment 1 contains the most recent buyers.
    """
    buyers = materialize(compute_rfm_metrics(Shop(spark, source), day), "buyers")
    features = [
        log1p_clipped(column) for column in ("recency_days", "order_count", "revenue")
    ]
    segment = fit_kmeans(
        buyers, standardize_features(buyers, features), segments, starts
    )
    return buyers.withColumn("segment", segment)
