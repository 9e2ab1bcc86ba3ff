"""Entry points that fit each model to the recorded tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from reelfeed.models.effects import compute_adjusted_ratings
from reelfeed.models.forecast import forecast_votes
from reelfeed.models.genres import suggest_genres
from reelfeed.models.manipulation import compute_manipulation_scores
from reelfeed.models.ratings import predict_ratings
from reelfeed.models.segments import segment_titles
from reelfeed.sources.dataset import load_table, load_tables

FORECAST_WEEK = date(2025, 3, 24)


def rating_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effects of title type, decade and genre combination on rating."""
    return compute_adjusted_ratings(*load_tables(spark, data_dir, "titles", "ratings"))


def predict_missing_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict ratings for unrated titles and, for evaluation, the holdout set."""
    return predict_ratings(*load_tables(spark, data_dir, "titles", "ratings"))


def predict_missing_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a genre for titles that have none and, for evaluation, the holdout set."""
    return suggest_genres(load_table(spark, data_dir, "titles"))


def title_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster rated titles into eight segments by rating, popularity, year and runtime."""
    return segment_titles(*load_tables(spark, data_dir, "titles", "ratings"))


def vote_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each active title's vote total at the end of the log's last week from earlier weeks."""
    return forecast_votes(load_table(spark, data_dir, "rating_updates"), FORECAST_WEEK)


def rating_manipulation_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each title for coordinated vote manipulation relative to its peer group."""
    return compute_manipulation_scores(
        *load_tables(spark, data_dir, "rating_updates", "titles", "ratings")
    )
