"""Row numbers and running aggregates over groups of any size.

A window partitioned by group sorts each group in a single task. These operators split the ordered
rows into blocks instead. Each block is processed independently and gets the aggregate of the
preceding blocks from a summary with one row per group and block.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from reelfeed.operators.joins import fits_broadcast, join_null_safe
from reelfeed.scratch import materialize

BLOCK = "_block"
SERIAL = "_serial"


def _preceding_rows_window(
    group_by: Sequence[str], order_by: Sequence[Column | str]
) -> WindowSpec:
    return (
        Window.partitionBy(*group_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def number_rows(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``position``, the 1-based row number within each group. Ties are broken arbitrarily."""
    # Break ties by input partition ID so that even a large run of equal rows spans several blocks.
    partitioned_df = (
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*group_by, *order_by, "_origin")
        .sortWithinPartitions(*group_by, *order_by)
        .drop("_origin")
        .withColumns(
            {BLOCK: F.spark_partition_id(), SERIAL: F.monotonically_increasing_id()}
        )
    )
    return number_rows_in_blocks(partitioned_df, group_by)


def number_rows_in_blocks(df: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Add ``position`` to rows that are already in ordered blocks, such as file splits.

    ``BLOCK`` must order the blocks of a group, and ``SERIAL`` must increment by one within a block.
    """
    df = materialize(df)
    block_stats = df.groupBy(*group_by, BLOCK).agg(
        F.count("*").alias("size"), F.min(SERIAL).alias("first")
    )
    preceding_count = F.coalesce(
        F.sum("size").over(_preceding_rows_window(group_by, [BLOCK])), F.lit(0)
    )
    offset = (preceding_count - F.col("first") + 1).alias("_shift")
    block_offsets = materialize(block_stats.select(*group_by, BLOCK, offset))
    if fits_broadcast(block_offsets):
        block_offsets = F.broadcast(block_offsets)
    return (
        join_null_safe(df, block_offsets, [*group_by, BLOCK])
        .withColumn("position", F.col(SERIAL) + F.col("_shift"))
        .drop(BLOCK, SERIAL, "_shift")
    )


def assign_range_blocks(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``BLOCK`` by range partitioning into similarly sized blocks, regardless of group skew.

    The range boundaries are sampled, so the result is materialised to keep them stable.
    """
    partitioned_df = df.repartitionByRange(*group_by, *order_by)
    return materialize(partitioned_df.withColumn(BLOCK, F.spark_partition_id()))


def with_max_before(
    df: DataFrame,
    output_col: str,
    value: Column,
    group_by: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Add the maximum of ``value`` over the group's preceding rows, or null if there is none.

    Requires a ``BLOCK`` column that is non-decreasing in sort order. Equivalent to ``lag`` when
    ``value`` is a struct that starts with the ``order_by`` columns.
    """
    return _with_running_aggregate(
        df, output_col, value, group_by, order_by, F.max, F.asc
    )


def with_min_after(
    df: DataFrame,
    output_col: str,
    value: Column,
    group_by: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Add the minimum of ``value`` over the group's following rows, or null if there is none."""
    return _with_running_aggregate(
        df, output_col, value, group_by, order_by, F.min, F.desc
    )


def with_sum_before(
    df: DataFrame,
    output_col: str,
    value: Column,
    group_by: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Add the sum of ``value`` over the group's preceding rows, or 0 if there are none."""
    summed_df = _with_running_aggregate(
        df, output_col, value, group_by, order_by, F.sum, F.asc
    )
    return summed_df.withColumn(output_col, F.coalesce(output_col, F.lit(0)))


def _with_running_aggregate(
    df: DataFrame,
    output_col: str,
    value: Column,
    group_by: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[str], Column],
    sort_direction: Callable[[str], Column],
) -> DataFrame:
    """Add a running aggregate, seeding each block with a summary of the group's earlier blocks."""
    df = df.withColumn(output_col, value)
    carryover_df = (
        df.groupBy(*group_by, BLOCK)
        .agg(agg_func(output_col).alias(output_col))
        .withColumn(
            output_col,
            agg_func(output_col).over(
                _preceding_rows_window(group_by, [sort_direction(BLOCK)])
            ),
        )
        .filter(F.col(output_col).isNotNull())
        .withColumn("_is_carried", F.lit(True))
    )
    block_window = _preceding_rows_window(
        [*group_by, BLOCK],
        [F.desc_nulls_last("_is_carried"), *map(sort_direction, order_by)],
    )
    return (
        df.unionByName(carryover_df, allowMissingColumns=True)
        .withColumn(output_col, agg_func(output_col).over(block_window))
        .filter(F.col("_is_carried").isNull())
        .drop("_is_carried")
    )
