"""Audits of the catalog's join keys. Tables are aggregated per key before they are joined."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelfeed.operators.per_key import sum_per_key
from reelfeed.schemas import KEY_COLUMN
from reelfeed.scratch import materialize


def find_orphan_keys(
    updates: DataFrame, titles: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Find update keys with no matching title, and any match after trimming and lowercasing."""
    title_keys = titles.select(KEY_COLUMN).distinct()
    baseline_keys = (
        ratings.select(KEY_COLUMN).distinct().withColumn("has_baseline", F.lit(True))
    )
    repair_candidates = title_keys.select(F.col(KEY_COLUMN).alias("repaired_tconst"))
    return (
        updates.groupBy(KEY_COLUMN)
        .agg(
            F.count("*").alias("updates"),
            F.min("sent_at").alias("first_sent_at"),
            F.max("sent_at").alias("last_sent_at"),
        )
        .join(title_keys, KEY_COLUMN, "left_anti")
        .join(baseline_keys, KEY_COLUMN, "left")
        .fillna(False, ["has_baseline"])
        .join(
            repair_candidates,
            F.lower(F.trim(KEY_COLUMN)) == F.col("repaired_tconst"),
            "left",
        )
    )


def find_fanout_keys(
    titles: DataFrame, ratings: DataFrame, updates: DataFrame
) -> DataFrame:
    """Find keys that fan out to multiple rows in a full replay, with their share of the catalog."""
    tables = {"title_rows": titles, "baseline_rows": ratings, "update_rows": updates}
    tagged_dfs = [
        df.select(
            KEY_COLUMN, *[F.lit(int(name == table)).alias(name) for name in tables]
        )
        for table, df in tables.items()
    ]
    is_updated = F.col(KEY_COLUMN).isNotNull() & (F.col("update_rows") > 0)
    fanout_factor = F.col("update_rows") * F.greatest("baseline_rows", F.lit(1))
    key_counts = materialize(
        sum_per_key(reduce(DataFrame.union, tagged_dfs), [KEY_COLUMN], list(tables))
        .filter(F.col("title_rows") > 0)
        .withColumn(
            "catalog_rows",
            F.col("title_rows") * F.when(is_updated, fanout_factor).otherwise(1),
        )
    )
    catalog_size = key_counts.agg(F.sum("catalog_rows")).scalar()
    return key_counts.filter(
        F.col(KEY_COLUMN).isNotNull() & (F.col("catalog_rows") > 1)
    ).withColumn("catalog_share", F.col("catalog_rows") / catalog_size)
