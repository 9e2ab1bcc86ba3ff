"""Predict ratings for unrated titles from their metadata using ridge regression."""

import math

from pyspark.ml import Pipeline
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelfeed.functions.numbers import MAX_RATING, MIN_RATING
from reelfeed.functions.text import genre_list
from reelfeed.models.features import (
    category_token,
    is_held_out_key,
    log_minutes,
    plausible_year,
)
from reelfeed.operators.titles import join_titles_with_ratings
from reelfeed.schemas import KEY_COLUMN
from reelfeed.scratch import materialize

# Use the maximum vocabulary size so that CountVectorizer does not drop rare categories.
ALL_CATEGORIES = 2**31 - 1

# L2 regularisation strength, expressed as a pseudo-count of average titles.
RIDGE_TITLES = 5

TYPICAL_YEAR, YEAR_SPREAD = 2000, 25
TYPICAL_MINUTES = 60

# Runtimes above this threshold get a separate slope, so a few outliers do not distort the main one.
LONG_MINUTES = 600


def predict_ratings(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return a ``predicted_rating`` for each title that is unrated or in the holdout set.

    The model is linear in type, genres, adult flag, year and log runtime. Every category gets a
    coefficient; sparse features and an iterative solver keep the cost linear in their number.
    """
    features = materialize(_build_features(titles, ratings))
    is_training = F.col("actual_rating").isNotNull() & ~is_held_out_key()
    train_set = materialize(
        features.filter(is_training)
        .repartition(KEY_COLUMN)
        .sortWithinPartitions(KEY_COLUMN)
    )
    scoring_set = features.filter(~is_training)

    if train_count := train_set.count():
        stages = [
            CountVectorizer(
                inputCol="categories", outputCol="flags", vocabSize=ALL_CATEGORIES
            ),
            VectorAssembler(
                inputCols=["flags", "year", "length", "excess"], outputCol="features"
            ),
            LinearRegression(
                labelCol="actual_rating",
                solver="l-bfgs",
                maxIter=200,
                regParam=RIDGE_TITLES / train_count,
                standardization=False,
            ),
        ]
        predictions = Pipeline(stages=stages).fit(train_set).transform(scoring_set)
    else:
        predictions = scoring_set.withColumn(
            "prediction", F.lit((MIN_RATING + MAX_RATING) / 2)
        )
    clipped_rating = F.least(
        F.greatest("prediction", F.lit(MIN_RATING)), F.lit(MAX_RATING)
    )
    # Round because the last digits depend on the summation order across partitions.
    return predictions.select(
        KEY_COLUMN,
        "actual_rating",
        F.round(clipped_rating, 4).alias("predicted_rating"),
    )


def _build_features(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    scaled_year = (plausible_year() - TYPICAL_YEAR) / YEAR_SPREAD
    log_runtime = log_minutes() - math.log(TYPICAL_MINUTES)
    excess_log_runtime = F.greatest(log_minutes() - math.log(LONG_MINUTES), F.lit(0.0))
    categories = F.array(
        category_token("type", "titleType"),
        category_token("adult", F.col("isAdult").eqNullSafe("1")),
        category_token("has_year", scaled_year.isNotNull()),
        category_token("has_length", log_runtime.isNotNull()),
        category_token("is_long", excess_log_runtime > 0),
    )
    fields = ("titleType", "isAdult", "startYear", "runtimeMinutes", "genres")
    return join_titles_with_ratings(titles, ratings, *fields).select(
        KEY_COLUMN,
        F.col("averageRating").alias("actual_rating"),
        F.concat(categories, genre_list()).alias("categories"),
        F.coalesce(scaled_year, F.lit(0.0)).alias("year"),
        F.coalesce(log_runtime, F.lit(0.0)).alias("length"),
        excess_log_runtime.alias("excess"),
    )
