"""Segment rated titles by rating, popularity, year and runtime using k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelfeed.models.features import log_minutes, plausible_year
from reelfeed.operators.titles import get_rated_titles
from reelfeed.schemas import KEY_COLUMN
from reelfeed.scratch import materialize

SEGMENTS = 8
FEATURE_COLUMNS = ("rating", "popularity", "year", "length")


def segment_titles(
    titles: DataFrame, ratings: DataFrame, segment_count: int = SEGMENTS
) -> DataFrame:
    """Return each rated title's ``segment`` and its ``distance`` from the segment centroid.

    Titles with missing features are dropped. All four features are standardised to zero mean and
    unit variance, so that none dominates the distance.
    """
    features = materialize(
        get_rated_titles(titles, ratings, "startYear", "runtimeMinutes")
        .select(
            KEY_COLUMN,
            "averageRating",
            F.ln("numVotes"),
            plausible_year(),
            log_minutes(),
        )
        .toDF(KEY_COLUMN, *FEATURE_COLUMNS)
        .dropna()
    )
    feature_stats = features.agg(
        *[
            F.array(F.avg(name), F.stddev_pop(name)).alias(name)
            for name in FEATURE_COLUMNS
        ]
    ).first()
    if not any(stddev for _, stddev in feature_stats):
        return features.select(
            KEY_COLUMN, F.lit(0).alias("segment"), F.lit(0.0).alias("distance")
        )

    for name in FEATURE_COLUMNS:
        mean, stddev = feature_stats[name]
        features = features.withColumn(
            name, (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        )
    features = features.withColumn(
        "features", array_to_vector(F.array(*FEATURE_COLUMNS))
    )
    model = KMeans(
        k=segment_count, predictionCol="segment", seed=1, tol=0.01, maxIter=40
    ).fit(features)
    clustered = model.transform(features)

    centroids = clustered.groupBy("segment").agg(
        *[F.avg(name).alias(f"mean_{name}") for name in FEATURE_COLUMNS]
    )
    distance = F.sqrt(
        sum((F.col(name) - F.col(f"mean_{name}")) ** 2 for name in FEATURE_COLUMNS)
    )
    # The centroids have one row per segment, so they are safe to broadcast.
    return clustered.join(F.broadcast(centroids), "segment").select(
        KEY_COLUMN, "segment", distance.alias("distance")
    )
