import random

import pytest
from pyspark.sql import functions as F

from reelfeed.operators import joins
from reelfeed.operators.joins import (
    JoinSide,
    composite_key,
    join_lookup,
    with_group_totals,
)
from tests.support import get_query_plan, collect_sorted_rows, settings


def create_keyed_df(spark, counts: dict, column: str):
    """Create a DataFrame with the given row count per key, where most rows are duplicates."""
    rng = random.Random(column)
    rows = [
        (key, rng.randrange(3)) for key, count in counts.items() for _ in range(count)
    ]
    return spark.createDataFrame(rows, f"key string, {column} int")


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join(spark, as_if_large, how):
    left_counts = {
        "both": 9,
        "left": 9,
        "right": 1,
        "left only": 9,
        "cold": 2,
        "lone": 1,
        None: 9,
    }
    right_counts = {
        "both": 7,
        "left": 2,
        "right": 7,
        "right only": 7,
        "cold": 1,
        None: 7,
    }
    left_counts["product"] = right_counts["product"] = 2
    left_df = create_keyed_df(spark, left_counts, "a")
    right_df = create_keyed_df(spark, right_counts, "b")
    left_side = JoinSide.profile(left_df, "key")
    right_side = JoinSide.profile(right_df, "key")

    joined = left_side.join(right_side, how)

    hot_keys = {
        "both",
        "left",
        "right",
        "product",
        *(["left only", None] if how == "left" else []),
    }
    assert {key for (key,) in collect_sorted_rows(joined.frequent, "key")} == hot_keys
    assert collect_sorted_rows(joined.rows) == collect_sorted_rows(
        left_df.join(right_df, "key", how)
    )


def test_chained_joins_with_materialized_side_match_plain_joins(spark, as_if_large):
    first_df = create_keyed_df(
        spark, {"x": 6, "y": 1, "z": 2, None: 6, "not in second": 2}, "a"
    )
    second_df = create_keyed_df(spark, {"x": 1, "y": 6, "z": 1}, "b")
    third_df = create_keyed_df(spark, {"y": 2, "z": 6, "not in second": 9}, "c")
    sides = [JoinSide.profile(df, "key") for df in (first_df, second_df, third_df)]

    with sides[0].kept(partitions=3) as materialized:
        actual = collect_sorted_rows(
            materialized.join(sides[1].join(sides[2], "left"), "left").rows
        )

    assert actual == collect_sorted_rows(
        first_df.join(second_df.join(third_df, "key", "left"), "key", "left")
    )


@pytest.mark.parametrize("hot_side", ["left", "right"])
def test_hot_key_is_split_across_partitions(spark, monkeypatch, hot_side):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 1000)
    unique_keys_df = spark.range(500).select(F.col("id").alias("key"))
    skewed_df = spark.range(30_000).select(F.least("id", F.lit(499)).alias("key"), "id")
    sides = [JoinSide.profile(df, "key") for df in (skewed_df, unique_keys_df)]
    left, right = sides if hot_side == "left" else reversed(sides)

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        partition_sizes = (
            left.join(right, "left")
            .rows.groupBy(F.spark_partition_id())
            .count()
            .collect()
        )

    assert sum(row["count"] for row in partition_sizes) == 30_000
    assert max(row["count"] for row in partition_sizes) < 30_000 / 2


def test_key_with_high_join_fanout_is_split_across_partitions(spark):
    def create_side(hot_key_rows: int) -> JoinSide:
        df = spark.range(hot_key_rows + 1000).select(
            F.least("id", F.lit(1000)).alias("key")
        )
        return JoinSide.profile(df.withColumn(f"of_{hot_key_rows}", F.rand(1)), "key")

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = create_side(60_000).join(create_side(300), "left").rows
        partition_sizes = [
            count
            for _, count in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]

    assert sum(partition_sizes) == 60_000 * 300 + 1000
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_salts_many_hot_keys_with_map_columns(spark, as_if_large):
    df = spark.range(15_000).select(
        (F.col("id") % 3000).alias("key"), F.create_map("id", "id")
    )
    joined = JoinSide.profile(df, "key").join(
        JoinSide(spark.range(3000).toDF("key"), "key")
    )
    assert (joined.ordinary.count(), joined.frequent.count()) == (0, 15_000)


def test_unsupported_join_type_raises(spark):
    side = JoinSide(spark.range(1), "id")
    with pytest.raises(ValueError, match="full"):
        side.join(side, "full")


def test_lookup_is_broadcast_only_within_size_limit(spark, as_if_large, monkeypatch):
    df = spark.range(100)
    lookup_df = spark.range(10).withColumn("text", F.lit("x" * 1000))
    for max_bytes, is_broadcast in ((20_000, True), (5_000, False)):
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", max_bytes)
        joined_df = join_lookup(df, lookup_df, "id")
        assert ("Broadcast" in get_query_plan(joined_df)) == is_broadcast
        assert joined_df.count() == 10


def test_composite_keys_do_not_collide_on_nulls_or_separators(spark):
    pairs = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("a", "null"),
        ('a","', ""),
        ("a", None),
    ]
    df = spark.createDataFrame(pairs, "x string, y string")
    df = df.withColumn("key", composite_key("x", "y"))
    counts_df = with_group_totals(df, "key", F.count("*").alias("count"))
    assert {
        (x, y): n for x, y, n in collect_sorted_rows(counts_df, "x", "y", "count")
    } == {pair: pairs.count(pair) for pair in pairs}
