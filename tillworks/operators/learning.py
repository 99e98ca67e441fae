"""Thin MLlib wrappers with fallbacks for insufficient training data."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_if,
    exp,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from tillworks.session import run_concurrently
from tillworks.sources.scratch import materialize

# Round fitted parameters to mask floating-point noise caused by task completion order.
DECIMALS = 5


def log1p_clipped(amount: Column | str) -> Column:
    """Return ln(1 + x), treating negative and null amounts as 0."""
    return log1p(greatest(amount, lit(0)).cast("double"))


def _as_array(features: Sequence[Column]) -> Column:
    return array(*[feature.cast("double") for feature in features]).alias("features")


def fit_logistic_regression(
    examples: DataFrame,
    label: Column,
    features: Sequence[Column],
    max_iterations: int = 100,
) -> Column:
    """Fit a logistic regression and return it as an expression over the same non-null features.

    Scoring is then plain column arithmetic. If either class is missing from the training data,
    return the Laplace-smoothed positive rate instead.
    """
    training_df = examples.select(
        label.cast("double").alias("label"), _as_array(features)
    )
    training_df = materialize(training_df, "examples")
    row_count, positive_count = training_df.agg(
        count("*"), count_if(col("label") > 0)
    ).first()
    if positive_count in (0, row_count):
        return lit((positive_count + 1) / (row_count + 2))
    estimator = LogisticRegression(regParam=1 / row_count, maxIter=max_iterations)
    model = estimator.fit(
        training_df.withColumn("features", array_to_vector("features"))
    )
    weights = [*model.coefficients.toArray().tolist(), model.intercept]
    terms = zip([*features, lit(1)], weights, strict=True)
    return logistic(
        sum(value.cast("double") * round(weight, DECIMALS) for value, weight in terms)
    )


def logistic(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def standardize_features(df: DataFrame, features: Sequence[Column]) -> list[Column]:
    """Scale features to zero mean and unit variance over ``df``. Constant features become 0."""
    moments = [struct(avg(feature), stddev_pop(feature)) for feature in features]
    return [
        (feature - mean) / stddev if stddev else lit(0.0)
        for feature, (mean, stddev) in zip(
            features, df.agg(*moments).first(), strict=True
        )
    ]


def fit_kmeans(
    df: DataFrame,
    features: Sequence[Column],
    num_clusters: int,
    num_runs: int,
    max_iterations: int = 50,
) -> Column:
    """Return each row's 1-based cluster id from the lowest-cost of ``num_runs`` k-means fits."""
    if num_clusters == 1 or df.isEmpty():
        return lit(1)
    points = df.select(array_to_vector(_as_array(features)).alias("features"))
    estimators = [
        KMeans(k=num_clusters, seed=seed, maxIter=max_iterations, tol=0.01)
        for seed in range(num_runs)
    ]
    models = run_concurrently(
        df.sparkSession, *[partial(estimator.fit, points) for estimator in estimators]
    )
    centroids = min(
        models, key=lambda model: model.summary.trainingCost
    ).clusterCenters()

    def squared_distance(centroid: list[float]) -> Column:
        offsets = [
            feature - coordinate
            for feature, coordinate in zip(features, centroid, strict=True)
        ]
        return sum(offset * offset for offset in offsets)

    distances = array(
        *map(squared_distance, sorted(centroid.tolist() for centroid in centroids))
    )
    return array_position(distances, array_min(distances)).cast("int")
