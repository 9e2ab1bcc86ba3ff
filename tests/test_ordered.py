import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from reelfeed.operators import ordered
from reelfeed.operators.envelopes import pack
from tests.support import collect_sorted_rows


@pytest.fixture
def rows(spark, as_if_large):
    """Return a skewed DataFrame with one hot group key, a null key and some null values."""
    rng = random.Random(5)
    groups = ["hot"] * 6 + ["a", "b", None]
    values = [None, *range(-20, 20)]
    steps = rng.sample(range(10**15), 600)
    data = [(rng.choice(groups), step, rng.choice(values)) for step in steps]
    return spark.createDataFrame(data, "group string, step bigint, value int")


@pytest.mark.parametrize("by", [["group"], []])
def test_row_numbers_match_window_row_number(rows, by):
    window = Window.partitionBy(*by).orderBy("step")
    expected_df = rows.withColumn("position", F.row_number().over(window))
    assert collect_sorted_rows(
        ordered.number_rows(rows, by, ["step"])
    ) == collect_sorted_rows(expected_df)


def test_duplicate_rows_get_distinct_numbers_across_partitions(spark, as_if_large):
    duplicates_df = spark.range(0, 4000, numPartitions=8).select(F.lit(7).alias("step"))
    numbered_df = ordered.number_rows(duplicates_df, [], ["step"])
    assert collect_sorted_rows(numbered_df, "position") == [
        (position,) for position in range(1, 4001)
    ]
    assert numbered_df.select(F.spark_partition_id()).distinct().count() > 1


@pytest.mark.parametrize("by", [["group"], []])
def test_running_aggregates_match_window_aggregates(rows, by):
    value, order_by = F.col("value"), ["step"]
    actual_df = ordered.assign_range_blocks(rows, by, order_by)
    assert (
        max(count for _, count in actual_df.groupBy(ordered.BLOCK).count().collect())
        < 200
    )
    actual_df = ordered.with_max_before(actual_df, "greatest", value, by, order_by)
    actual_df = ordered.with_min_after(actual_df, "least", value, by, order_by)
    actual_df = ordered.with_sum_before(actual_df, "total", value, by, order_by)

    window = Window.partitionBy(*by).orderBy("step")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = rows.select(
        "*",
        F.max(value).over(preceding_window),
        F.min(value).over(window.rowsBetween(1, Window.unboundedFollowing)),
        F.coalesce(F.sum(value).over(preceding_window), F.lit(0)),
    )
    assert collect_sorted_rows(actual_df.drop(ordered.BLOCK)) == collect_sorted_rows(
        expected_df
    )


@pytest.mark.parametrize("size", [1, 7, 1000])
def test_pack_batches_consecutive_rows_with_partial_last_envelope(rows, size):
    steps_by_group = {}
    for group, step in collect_sorted_rows(rows, "group", "step"):
        steps_by_group.setdefault(group, []).append(step)

    envelopes = pack(rows, F.col("step"), ["group"], ["step"], size).collect()

    assert all(row.batch_size == len(row.records) for row in envelopes)
    assert {(row.group, row.envelope_no): row.records for row in envelopes} == {
        (group, start // size + 1): steps[start : start + size]
        for group, steps in steps_by_group.items()
        for start in range(0, len(steps), size)
    }


def test_pack_rejects_envelope_size_below_one(rows):
    with pytest.raises(ValueError, match="at least one"):
        pack(rows, F.col("step"), ["group"], ["step"], 0)
