"""Estimate the effects of type, decade and genre combination on rating, each adjusted for the others.

The additive model is fitted by backfitting: one factor at a time, each level's effect is set to
the shrunken mean of its partial residuals. Fitting only needs the title count and rating sum per
cell, where a cell is one combination of levels of the three factors.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelfeed.functions.numbers import decade, parse_start_year
from reelfeed.operators.joins import fits_broadcast, join_lookup
from reelfeed.operators.titles import get_rated_titles
from reelfeed.scratch import as_table, cached

FACTORS = ("titleType", "decade", "genres")
BACKFIT_ITERATIONS = 10

# Pseudo-count of zero-residual titles added to each level to shrink its effect towards zero.
SHRINKAGE = 10


def compute_adjusted_ratings(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return the title count and adjusted rating (global mean plus effect) of each factor level.

    The cell aggregates are materialised once. Only the effects are carried between steps, and each
    step is one join and one aggregation.
    """
    cells = as_table(
        get_rated_titles(titles, ratings, "titleType", "startYear", "genres")
        .withColumn("decade", decade(parse_start_year()).cast("string"))
        .groupBy(F.array(*map(_factor_level_key, FACTORS)).alias("levels"))
        .agg(F.count("*").alias("titles"), F.sum("averageRating").alias("rating_sum"))
    )
    global_mean = F.lit(
        cells.agg(F.sum("rating_sum") / F.sum("titles")).first()[0]
    ).cast("double")
    levels = (
        cells.select("*", F.posexplode("levels").alias("factor", "level"))
        .groupBy("factor", "level")
        .agg(
            F.sum("titles").alias("title_count"),
            (F.sum("rating_sum") - global_mean * F.sum("titles")).alias("residual"),
        )
    )
    key_parts = F.from_json("level", "array<string>")
    return levels.join(_backfit(cells, levels), "level").select(
        key_parts[0].alias("factor"),
        key_parts[1].alias("factor_level"),
        "title_count",
        (global_mean + F.col("effect")).alias("adjusted_rating"),
    )


def _factor_level_key(factor: str) -> Column:
    return F.to_json(F.array(F.lit(factor), factor))


def _backfit(cells: DataFrame, levels: DataFrame) -> DataFrame:
    effects = as_table(levels.select("level", F.lit(0.0).alias("effect")))
    # The set of levels never changes, so one broadcast size check covers all steps.
    can_broadcast = fits_broadcast(effects)
    with cached(as_table(_build_backfit_terms(cells, levels))) as terms:
        for _ in range(BACKFIT_ITERATIONS):
            for step in range(len(FACTORS)):
                effects = _apply_backfit_step(
                    terms.filter(F.col("step") == step), effects, can_broadcast
                )
            effects = as_table(effects)
    return effects


def _apply_backfit_step(
    terms: DataFrame, effects: DataFrame, can_broadcast: bool
) -> DataFrame:
    inputs = effects.toDF("input", "effect")
    joined = (
        terms.join(F.broadcast(inputs), "input")
        if can_broadcast
        else join_lookup(terms, inputs, "input")
    )
    effect = F.sum(F.col("constant") + F.col("weight") * F.col("effect")) / F.sum(
        "divisor"
    )
    return joined.groupBy("level").agg(effect.alias("effect"))


def _build_backfit_terms(cells: DataFrame, levels: DataFrame) -> DataFrame:
    """Express each ``step`` as a sparse linear map from ``input`` effects to ``level`` effects.

    A level's updated effect is ``sum(constant + weight * effect) / sum(divisor)`` over its terms.
    Each level of the factor being refitted has a self term, plus a cross term for every level it
    co-occurs with. All other levels have a single identity term.
    """
    zero = F.lit(0.0)
    cross_terms = (
        cells.select("*", F.posexplode("levels").alias("step", "level"))
        .withColumn("input", F.explode(F.array_remove("levels", F.col("level"))))
        .groupBy("step", "level", "input")
        .agg(zero, -F.sum("titles"), zero)
    )
    is_refitted = F.col("step") == F.col("factor")
    self_terms = levels.withColumn(
        "step", F.explode(F.lit(list(range(len(FACTORS)))))
    ).select(
        *("step", "level", "level"),
        F.when(is_refitted, F.col("residual")).otherwise(zero),
        (~is_refitted).cast("bigint"),
        F.when(is_refitted, F.col("title_count") + SHRINKAGE).otherwise(1),
    )
    columns = ("step", "level", "input", "constant", "weight", "divisor")
    return cross_terms.toDF(*columns).union(self_terms.toDF(*columns))
