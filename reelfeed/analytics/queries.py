"""Report queries over the tables stored in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from reelfeed.analytics import feed, genres, rankings, search
from reelfeed.sources.dataset import load_table, load_tables


def genre_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return title counts, vote totals and rating statistics for each genre."""
    return genres.summarize_genres(*load_tables(spark, data_dir, "titles", "ratings"))


def genre_year_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre's title count, share and rolling mean rating by year."""
    return genres.compute_yearly_trend(
        *load_tables(spark, data_dir, "titles", "ratings")
    )


def genre_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-occurrence statistics and the mean rating for each genre pair."""
    return genres.compute_genre_affinity(
        *load_tables(spark, data_dir, "titles", "ratings")
    )


def catalog_coverage_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rating coverage by title type, decade and adult flag, with subtotals."""
    return genres.build_coverage_cube(
        *load_tables(spark, data_dir, "titles", "ratings")
    )


def top_weighted_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 250 titles of each type by Bayesian average rating."""
    return rankings.rank_top_rated_by_type(
        *load_tables(spark, data_dir, "titles", "ratings")
    )


def top_titles_by_genre_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 titles by vote count for each genre and decade."""
    return rankings.rank_most_voted(*load_tables(spark, data_dir, "titles", "ratings"))


def title_standing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rated title's popularity rank and its rating percentile within its type."""
    return rankings.compute_title_rankings(
        *load_tables(spark, data_dir, "titles", "ratings")
    )


def rating_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the titles with the 100 largest rating increases and 100 largest decreases in the feed."""
    tables = load_tables(spark, data_dir, "titles", "ratings", "rating_updates")
    return rankings.find_biggest_movers(*tables)


def daily_vote_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's daily closing vote total and vote gain."""
    return feed.compute_daily_vote_gains(load_table(spark, data_dir, "rating_updates"))


def approx_active_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate number of distinct titles updated per day and trailing week."""
    return feed.active_titles(load_table(spark, data_dir, "rating_updates"))


def approx_feed_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum and approximate quantiles of delivery delay per source and day."""
    return feed.compute_delay_quantiles(load_table(spark, data_dir, "rating_updates"))


def title_word_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an inverted index mapping each name word to the most popular titles containing it."""
    return search.build_inverted_index(
        *load_tables(spark, data_dir, "titles", "ratings")
    )


def similar_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbors of each non-episode title, by name words and genres."""
    return search.find_nearest_titles(load_table(spark, data_dir, "titles"))
