"""Predict a title's genre from its names and type using naive Bayes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelfeed.functions.text import genre_list, name_words
from reelfeed.models.features import category_token, is_held_out_key
from reelfeed.operators.joins import join_lookup
from reelfeed.operators.titles import get_latest_records
from reelfeed.schemas import KEY_COLUMN
from reelfeed.scratch import materialize

# Pseudo-count of titles used to smooth each token's genre counts towards the genre priors.
SMOOTHING_TITLES = 20

# Added to every title, so its counts are the genre frequencies and its weights are the log priors.
BIAS_TOKEN = "#any"


def suggest_genres(titles: DataFrame) -> DataFrame:
    """Predict the most likely genre for each title that has none or is in the holdout set.

    The model is a table with one row per token, so the vocabulary does not have to fit in memory.
    """
    words = F.array_union(name_words("primaryTitle"), name_words("originalTitle"))
    tokens = F.concat(
        words, F.array(category_token("type", "titleType"), F.lit(BIAS_TOKEN))
    )
    features = materialize(
        get_latest_records(
            titles, "titleType", "primaryTitle", "originalTitle", "genres"
        ).select(KEY_COLUMN, genre_list().alias("genres"), tokens.alias("tokens"))
    )
    has_genres = F.size("genres") > 0
    is_training = has_genres & ~is_held_out_key()

    scoring_tokens = features.filter(~is_training).select(
        KEY_COLUMN, has_genres.alias("held_out"), F.explode("tokens").alias("token")
    )
    sort_key = F.struct(F.col("genre").isNull(), -F.round("score", 9), "genre")
    return (
        join_lookup(
            scoring_tokens,
            _fit_token_weights(features.filter(is_training)),
            "token",
            "left",
        )
        # Repartition by title before exploding the weights, to shuffle far fewer rows.
        .repartition(KEY_COLUMN)
        .select(KEY_COLUMN, "held_out", F.inline_outer("weights"))
        .groupBy(KEY_COLUMN, "held_out", "genre")
        .agg(F.sum("weight").alias("score"))
        .groupBy(KEY_COLUMN, "held_out")
        .agg(F.min_by("genre", sort_key).alias("predicted_genre"))
    )


def _fit_token_weights(train_set: DataFrame) -> DataFrame:
    """Fit log weights per token and genre, which sum over a title's tokens to its genre scores.

    Unseen (token, genre) pairs have an implicit weight of zero.
    """
    counts = materialize(
        train_set.select("genres", F.explode("tokens").alias("token"))
        .select("token", F.explode("genres").alias("genre"))
        .groupBy("token", "genre")
        .count()
    )
    is_bias_token = F.col("token") == BIAS_TOKEN
    prior = F.col("count") / train_set.agg(F.count("*")).scalar()
    priors = counts.filter(is_bias_token).select("genre", prior.alias("prior"))
    token_weight = F.log1p(F.col("count") / (SMOOTHING_TITLES * F.col("prior")))
    weight = F.when(is_bias_token, F.ln("prior")).otherwise(token_weight)
    return (
        join_lookup(counts, priors, "genre")
        .groupBy("token")
        .agg(F.collect_list(F.struct("genre", weight.alias("weight"))).alias("weights"))
    )
