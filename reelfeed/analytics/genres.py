"""Catalog aggregates by genre, year and type. A title is counted once in each of its genres."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelfeed.functions.numbers import decade, parse_start_year
from reelfeed.functions.text import genre_list
from reelfeed.operators.ordered import BLOCK, with_sum_before
from reelfeed.operators.titles import join_titles_with_ratings
from reelfeed.scratch import materialize

SMOOTHING_YEARS = 5

RATING_AGG_COLUMNS = ("title_count", "rated_count", "rating_sum")


def _rating_agg_exprs() -> list[Column]:
    return [
        F.count("*").alias("title_count"),
        F.count("averageRating").alias("rated_count"),
        F.sum("averageRating").alias("rating_sum"),
    ]


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def summarize_genres(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Compute title counts, total votes, and mean, vote-weighted and exact median rating per genre.

    All metrics are derived from a per-genre rating histogram, which avoids sorting the titles.
    """
    rating = F.col("averageRating")
    count = F.col("count")
    histogram = materialize(
        join_titles_with_ratings(titles, ratings, "genres")
        .withColumn("genre", F.explode(genre_list()))
        .groupBy("genre", "averageRating")
        .agg(F.count("*").alias("count"), F.sum("numVotes").alias("votes"))
    )
    rated_count = F.sum(F.when(rating.isNotNull(), count))
    genre_totals = histogram.groupBy("genre").agg(
        F.sum(count).alias("title_count"),
        F.coalesce(rated_count, F.lit(0)).alias("rated_count"),
        F.coalesce(F.sum("votes"), F.lit(0)).alias("total_votes"),
        (F.sum(rating * count) / rated_count).alias("mean_rating"),
        (F.sum(rating * F.col("votes")) / F.sum("votes")).alias("weighted_rating"),
    )

    bins = histogram.filter(rating.isNotNull()).withColumn(
        BLOCK, F.floor(rating * 1000)
    )
    bins = with_sum_before(bins, "below", count, ["genre"], ["averageRating"])
    count_below = F.col("below")
    midpoint = F.col("rated_count") / 2
    # The midpoint falls either inside one bin or on the boundary between two.
    is_median_bin = (count_below <= midpoint) & (midpoint <= count_below + count)
    return (
        genre_totals.join(bins, "genre", "left")
        .groupBy(*genre_totals.columns)
        .agg(F.avg(F.when(is_median_bin, rating)).alias("median_rating"))
    )


def compute_yearly_trend(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Compute each genre's yearly title count, share, growth and five-year rolling mean rating."""
    genre = F.col("genre")
    # Append a null genre to every title so the same aggregation also produces the yearly totals.
    yearly_stats = materialize(
        join_titles_with_ratings(titles, ratings, "genres", "startYear")
        .withColumn("startYear", parse_start_year())
        .dropna(subset=["startYear"])
        .withColumn(
            "genre", F.explode(F.array_append(genre_list(), F.lit(None).cast("string")))
        )
        .groupBy("genre", "startYear")
        .agg(*_rating_agg_exprs())
    )
    year_totals = yearly_stats.filter(genre.isNull()).select(
        "startYear", F.col("title_count").alias("year_total")
    )
    genre_window = Window.partitionBy("genre").orderBy("startYear")
    prev_year_count = F.coalesce(
        F.sum("title_count").over(genre_window.rangeBetween(-1, -1)), F.lit(0)
    )
    rolling_window = genre_window.rangeBetween(1 - SMOOTHING_YEARS, 0)
    return (
        yearly_stats.filter(genre.isNotNull())
        .join(year_totals, "startYear")
        .select(
            "genre",
            "startYear",
            "title_count",
            (F.col("title_count") / F.col("year_total")).alias("year_share"),
            (F.col("title_count") - prev_year_count).alias("growth"),
            F.try_divide(
                F.sum("rating_sum").over(rolling_window),
                F.sum("rated_count").over(rolling_window),
            ).alias("rating_5y"),
        )
    )


def compute_genre_affinity(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Compute the title count, lift and mean rating for each pair of co-occurring genres.

    Titles are pre-aggregated by genre set, so pairs are generated once per set instead of per title.
    """
    genre_sets = materialize(
        join_titles_with_ratings(titles, ratings, "genres")
        .groupBy(genre_list().alias("genres"))
        .agg(*_rating_agg_exprs())
        .filter(F.size("genres") > 0)
    )
    num_titles_with_genre = genre_sets.agg(F.sum("title_count").cast("double")).scalar()
    exploded = genre_sets.select("*", F.posexplode("genres").alias("index", "genre_a"))
    genre_counts = exploded.groupBy("genre_a").agg(
        F.sum("title_count").cast("double").alias("size_a")
    )
    remaining_genres = F.slice("genres", F.col("index") + 2, F.size("genres"))
    lift = (
        F.col("title_count")
        * num_titles_with_genre
        / (F.col("size_a") * F.col("size_b"))
    )
    return (
        exploded.withColumn("genre_b", F.explode(remaining_genres))
        .groupBy("genre_a", "genre_b")
        .agg(*_sum_columns(*RATING_AGG_COLUMNS))
        .join(genre_counts, "genre_a")
        .join(genre_counts.toDF("genre_b", "size_b"), "genre_b")
        .select(
            "genre_a",
            "genre_b",
            "title_count",
            lift.alias("lift"),
            F.try_divide("rating_sum", "rated_count").alias("mean_rating"),
        )
    )


def build_coverage_cube(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Build a cube of rating coverage by title type, decade and adult flag, with all subtotals.

    ``rolled_up`` is a bitmask with one bit set per omitted dimension. Titles are pre-aggregated to
    the finest grain, so the cube's eightfold row expansion applies only to the aggregates.
    """
    dimensions = ("titleType", "decade", "isAdult")
    return (
        join_titles_with_ratings(titles, ratings, "titleType", "startYear", "isAdult")
        .withColumn("decade", decade(parse_start_year()))
        .groupBy(*dimensions)
        .agg(
            *_rating_agg_exprs(),
            F.coalesce(F.sum("numVotes"), F.lit(0)).alias("total_votes"),
        )
        .cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            *_sum_columns(*RATING_AGG_COLUMNS, "total_votes"),
        )
        .select(
            "rolled_up",
            *dimensions,
            "title_count",
            "rated_count",
            "total_votes",
            F.try_divide("rating_sum", "rated_count").alias("mean_rating"),
        )
    )
