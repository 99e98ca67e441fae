"""Rating prediction from review text."""

from datetime import date

from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit

from tillworks.functions.dates import timestamp_literal
from tillworks.functions.text import is_blank, tokens
from tillworks.operators.learning import DECIMALS
from tillworks.rules.reviews import MAX_RATING, MIN_RATING, has_valid_rating
from tillworks.sources.scratch import materialize
from tillworks.sources.shop import Shop


def _with_term_frequencies(reviews: DataFrame, num_features: int) -> DataFrame:
    """Add term frequencies as ``features``, L1-normalized so length does not affect the rating."""
    hashing_tf = HashingTF(
        inputCol="words", outputCol="counts", numFeatures=num_features
    )
    normalizer = Normalizer(inputCol="counts", outputCol="features", p=1.0)
    return normalizer.transform(
        hashing_tf.transform(reviews.withColumn("words", tokens("review_text")))
    )


def predict_review_rating(
    spark: SparkSession,
    source: str,
    day: date = date(2024, 9, 1),
    num_features: int = 2**16,
    max_iterations: int = 30,
) -> DataFrame:
    """Predict a rating from the text of each review that is new or has no valid rating.

    A ridge regression on term frequencies is trained on validly rated reviews before ``day``.
    Reviews without text are skipped. With no training data, the scale's midpoint is predicted.
    Words are hashed into ``num_features`` buckets, so model size does not grow with the vocabulary.
    """
    text_reviews = Shop(spark, source)["review_submissions"].where(
        ~is_blank("review_text")
    )
    is_training = coalesce(
        has_valid_rating() & (col("review_ts") < timestamp_literal(day)), lit(False)
    )
    reviews = text_reviews.select(
        "review_id", "rating", "review_text", is_training.alias("teaches")
    )
    featurized = _with_term_frequencies(
        materialize(reviews.distinct(), "reviews"), num_features
    )
    training_set = featurized.where("teaches")
    scoring_set = featurized.where(~col("teaches"))

    if training_set.isEmpty():
        scored = scoring_set.withColumn(
            "prediction", lit((MIN_RATING + MAX_RATING) / 2)
        )
    else:
        regression = LinearRegression(
            labelCol="rating", regParam=0.02, maxIter=max_iterations, tol=1e-4
        )
        scored = regression.fit(training_set).transform(scoring_set)
    clamped = least(greatest("prediction", lit(MIN_RATING)), lit(MAX_RATING))
    predicted_rating = F.round(clamped, DECIMALS).alias("predicted_rating")
    return scored.select("review_id", "rating", predicted_rating)
