"""Deduplicate the dumps to get the latest title and rating for each key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelfeed.functions.numbers import valid_rating, whole_number
from reelfeed.operators.per_key import get_last_per_key
from reelfeed.schemas import KEY_COLUMN, RATING_VALUES, SOURCE_COLUMN

EPISODE_TYPE = "tvEpisode"
TITLE_FILE_SUFFIX = "basics.tsv"


def is_episode() -> Column:
    """Return whether a title is a TV episode.

    Episodes share names such as "Episode 1.1", so comparisons by name exclude them.
    """
    return F.col("titleType").eqNullSafe(EPISODE_TYPE)


def is_from_title_file() -> Column:
    """Return whether a record on the mixed bulk topic comes from a title file."""
    return F.col(SOURCE_COLUMN).endswith(TITLE_FILE_SUFFIX)


def get_latest_records(df: DataFrame, *fields: str) -> DataFrame:
    """Return one row per non-null key, with ``fields`` from the row with the highest ``row_no``."""
    keyed_df = df.filter(F.col(KEY_COLUMN).isNotNull()).select(
        KEY_COLUMN, "row_no", *fields
    )
    return get_last_per_key(keyed_df, [KEY_COLUMN], ["row_no"]).drop("row_no")


def get_latest_votes(ratings: DataFrame) -> DataFrame:
    """Return the latest vote count for each key, regardless of its rating."""
    return get_latest_records(
        ratings.withColumn("numVotes", whole_number("numVotes")), "numVotes"
    )


def usable_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest ratings as numbers, keeping those in range and with at least one vote."""
    typed_ratings = ratings.withColumns(
        {"averageRating": valid_rating(), "numVotes": whole_number("numVotes")}
    )
    return get_latest_records(typed_ratings, *RATING_VALUES).filter(
        F.col("averageRating").isNotNull() & (F.col("numVotes") > 0)
    )


def get_rated_titles(titles: DataFrame, ratings: DataFrame, *fields: str) -> DataFrame:
    """Return the latest titles that have a usable rating, with ``fields``, rating and votes."""
    return get_latest_records(titles, *fields).join(usable_ratings(ratings), KEY_COLUMN)


def join_titles_with_ratings(
    titles: DataFrame, ratings: DataFrame, *fields: str
) -> DataFrame:
    """Left join the latest titles to usable ratings. Rating and votes are null if unmatched."""
    return get_latest_records(titles, *fields).join(
        usable_ratings(ratings), KEY_COLUMN, "left"
    )
