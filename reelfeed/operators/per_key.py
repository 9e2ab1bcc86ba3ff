"""Per-key sums, deduplication and top-N selection, all reduced map-side before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def get_last_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, ordered by ``order_by``.

    Uses an aggregate so that a hot key shuffles only one row per input partition.
    """
    value_cols = [column for column in rows.columns if column not in keys]
    last_row = F.max_by(F.struct(*value_cols), F.struct(*order_by))
    return rows.groupBy(*keys).agg(last_row.alias("_last")).select(*keys, "_last.*")


def build_ordered_struct(value: Column, *order_by: Column | str) -> Column:
    """Build a struct of the ``order_by`` columns followed by ``value``, or null for a null value.

    The ``max`` of these structs holds the last non-null value. It is order-independent and
    idempotent, so late and replayed batches can be merged safely.
    """
    return F.when(value.isNotNull(), F.struct(*order_by, value.alias("value")))


def greatest_per_key(rows: DataFrame, key: str) -> DataFrame:
    """Group by key and take the maximum of every other column independently."""
    max_exprs = [
        F.max(column).alias(column) for column in rows.columns if column != key
    ]
    return rows.groupBy(key).agg(*max_exprs)


def sum_per_key(
    rows: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Group by key and sum each measure, keeping its column name."""
    return rows.groupBy(*keys).agg(*[F.sum(name).alias(name) for name in measures])


def get_top_n_per_group(
    rows: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their 1-based rank in ``place``.

    For ``n`` up to 1000, Spark applies the limit to each input partition before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return rows.withColumn("place", row_number).filter(F.col("place") <= n)
