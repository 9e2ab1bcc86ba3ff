"""Equi-joins that handle key skew in either the input or the output."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelfeed.scratch import cached, materialize

# A key is hot if the product of its left and right row counts exceeds HOT_KEY_ROWS. It gets
# TASKS_PER_HOT_KEY tasks at the threshold, and proportionally more above it.
HOT_KEY_ROWS = 100_000
TASKS_PER_HOT_KEY = 4

# Use more salt grid cells than tasks so that hash partitioning distributes them evenly.
CELLS_PER_TASK = 8

# The broadcast size limit, and the per-row overhead of a hash table.
MAX_BROADCAST_BYTES = 32 << 20
ROW_OVERHEAD_BYTES = 48


@dataclass(frozen=True)
class JoinSide:
    """One side of a join, with at most ``largest`` rows per join key.

    Rows with known hot keys are held separately in ``frequent`` so that the ``ordinary`` rows
    retain their partitioning. ``profile`` computes ``largest`` and also sets ``row_count``.
    """

    ordinary: DataFrame
    key: str
    largest: float = 1
    frequent: DataFrame | None = None
    counting: Callable[[], DataFrame] | None = None
    row_count: int | None = None

    @classmethod
    def profile(cls, rows: DataFrame, key: str) -> JoinSide:
        """Count rows per key, reading only the key column and aggregating before the shuffle.

        Null keys never match or fan out, so they affect ``largest`` only if hot on their own.
        """
        count = F.col("count")
        relevant_count = F.when(F.col(key).isNotNull() | (count > HOT_KEY_ROWS), count)
        total, max_count = (
            rows.groupBy(key).count().agg(F.sum(count), F.max(relevant_count)).first()
        )
        return cls(rows, key, max_count or 1, row_count=total or 0)

    @property
    def rows(self) -> DataFrame:
        return (
            self.ordinary
            if self.frequent is None
            else self.ordinary.unionByName(self.frequent)
        )

    @property
    def counts(self) -> DataFrame:
        """The exact row ``count`` for each key."""
        if self.counting is not None:
            return self.counting()
        dfs = (
            [self.ordinary] if self.frequent is None else [self.ordinary, self.frequent]
        )
        return reduce(DataFrame.union, (df.groupBy(self.key).count() for df in dfs))

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> JoinSide:
        """Apply a column transformation to this side. It must preserve the rows and join keys."""
        hot_df = None if self.frequent is None else func(self.frequent)
        return replace(self, ordinary=func(self.ordinary), frequent=hot_df)

    @contextmanager
    def kept(self, partitions: int) -> Iterator[JoinSide]:
        """Cache this side, partitioned and sorted by key so repeated joins do not reshuffle it."""
        side = self
        if self.largest > HOT_KEY_ROWS:
            side = self._setting_apart(
                _stored(self.counts.filter(F.col("count") > HOT_KEY_ROWS))
            )
        sorted_df = side.ordinary.repartition(
            partitions, self.key
        ).sortWithinPartitions(self.key)
        with cached(sorted_df), (
            nullcontext() if side.frequent is None else cached(side.frequent)
        ):
            yield replace(side, ordinary=sorted_df)

    def join(self, other: JoinSide, how: str = "inner") -> JoinSide:
        """Run a skew-aware ``inner`` or ``left`` join, returning the same rows as a regular join.

        Hot keys, however many, use a salted join; the rest use a regular join. Adaptive query
        execution (AQE) is no substitute: it considers input size rather than fan-out, does not
        split the right side of a left join, and is disabled for stateful streaming queries.
        """
        if how not in ("inner", "left"):
            raise ValueError(f"unsupported join type: {how}")
        left, right = self, other
        max_key_rows = left.largest * right.largest
        salted_df = None
        if max_key_rows > HOT_KEY_ROWS:
            right = right._without_null_key()
            grid = _stored(_build_salt_grid(left, right))
            total_pairs, max_pairs = grid.agg(F.sum("_pairs"), F.max("_pairs")).first()
            max_key_rows = max_pairs or HOT_KEY_ROWS
            if total_pairs:
                left = left._setting_apart(grid)
                right = right._setting_apart(grid)
                salted_df = _salted_join(
                    left.frequent, right.frequent, grid, total_pairs, how
                )
        unsalted_df = left.ordinary.join(right.ordinary, self.key, how)
        return JoinSide(
            unsalted_df,
            self.key,
            max_key_rows,
            salted_df,
            partial(_get_output_key_counts, self, other, how),
        )

    def _without_null_key(self) -> JoinSide:
        has_key = F.col(self.key).isNotNull()
        non_null_side = self.transform(lambda rows: rows.filter(has_key))
        return replace(non_null_side, counting=lambda: self.counts.filter(has_key))

    def _setting_apart(self, hot_keys: DataFrame) -> JoinSide:
        """Move the rows matching ``hot_keys`` to ``frequent``. Hot keys stay hot in later joins."""
        ordinary_df, new_hot_df = (
            join_null_safe(self.ordinary, hot_keys.select(self.key), [self.key], how)
            for how in ("left_anti", "left_semi")
        )
        hot_df = (
            new_hot_df
            if self.frequent is None
            else self.frequent.unionByName(new_hot_df)
        )
        return replace(self, ordinary=ordinary_df, frequent=hot_df)


def estimate_partition_count(*dfs: DataFrame) -> int:
    """Return the highest partition count among the inputs, with at least one partition per core."""
    num_cores = dfs[0].sparkSession.sparkContext.defaultParallelism
    return max(num_cores, *(df.rdd.getNumPartitions() for df in dfs))


def _join_key_counts(left_counts: DataFrame, right_counts: DataFrame) -> DataFrame:
    """Full outer join the key counts as ``_left`` and ``_right``, null where a key is absent."""
    key = left_counts.columns[0]
    left = left_counts.select(key, F.col("count").cast("double").alias("_left"))
    return left.join(right_counts.toDF(key, "_right"), key, "full")


def _get_output_key_counts(left: JoinSide, right: JoinSide, how: str) -> DataFrame:
    """Return the per-key row counts of a join's output without running the join."""
    fan_out = F.col("_right") if how == "inner" else _at_least_one("_right")
    count = (F.col("_left") * fan_out).alias("count")
    return (
        _join_key_counts(left.counts, right.counts)
        .select(left.key, count)
        .filter(F.col("count") > 0)
    )


def _at_least_one(count: Column | str) -> Column:
    return F.greatest(count, F.lit(1))


def _build_salt_grid(left: JoinSide, right: JoinSide) -> DataFrame:
    """Return each hot key with its number of row pairs (``_pairs``) and shard count per side.

    Grid cells are kept as square as possible to minimise row replication.
    """
    candidate_counts = (
        side.counts.filter(F.col("count") * float(other.largest) > HOT_KEY_ROWS)
        for side, other in ((left, right), (right, left))
    )
    left_count = _at_least_one("_left")
    right_count = _at_least_one("_right")
    num_pairs = left_count * right_count
    num_tasks = F.least(
        TASKS_PER_HOT_KEY * num_pairs / HOT_KEY_ROWS,
        F.lit(_get_shuffle_partitions(left.ordinary)),
    )
    num_cells = F.ceil(F.least(CELLS_PER_TASK * num_tasks, num_pairs))
    right_shards = F.least(
        F.ceil(F.sqrt(num_cells * right_count / left_count)), num_cells, right_count
    )
    hot_keys = _join_key_counts(*candidate_counts).filter(num_pairs > HOT_KEY_ROWS)
    return hot_keys.select(
        left.key,
        num_pairs.alias("_pairs"),
        F.ceil(num_cells / right_shards).cast("int").alias("_left_shards"),
        right_shards.cast("int").alias("_right_shards"),
    )


def _stored(hot_keys: DataFrame) -> DataFrame:
    """Materialise the hot keys and add a broadcast hint if they are small enough.

    Otherwise the lookup falls back to a shuffle join with skew on only one side and no fan-out,
    which is a case that AQE can split.
    """
    hot_keys = materialize(hot_keys)
    return F.broadcast(hot_keys) if fits_broadcast(hot_keys) else hot_keys


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _salted_join(
    left: DataFrame, right: DataFrame, grid: DataFrame, total_pairs: float, how: str
) -> DataFrame:
    """Join hot keys using a two-dimensional salt grid, with one axis per side.

    Each row is hashed to one shard on its own axis and replicated to all shards on the other axis,
    so every pair of matching rows is joined in exactly one cell.
    """
    key = grid.columns[0]
    join_keys = [key, "_left_shard", "_right_shard"]
    num_tasks = min(
        _get_shuffle_partitions(left),
        1 + int(TASKS_PER_HOT_KEY * total_pairs / HOT_KEY_ROWS),
    )

    def add_salt(rows: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        hashable_cols = [
            name
            for name, dtype in rows.dtypes
            if "map<" not in dtype and "variant" not in dtype
        ]
        # The salt is deterministic across retries. The partition ID spreads out exact duplicates.
        salt = F.pmod(
            F.xxhash64(*hashable_cols, F.spark_partition_id()), f"{salt_col}s"
        ).cast("int")
        return (
            join_null_safe(rows, grid, [key])
            .withColumn(salt_col, salt)
            .withColumn(
                replica_col,
                F.explode(F.sequence(F.lit(0), F.col(f"{replica_col}s") - 1)),
            )
            # Rows with the same key compress so well that AQE would otherwise coalesce the cells.
            .repartition(num_tasks, *join_keys)
        )

    left = add_salt(left, "_left_shard", "_right_shard")
    right = add_salt(right, "_right_shard", "_left_shard").drop(*grid.columns[1:])
    joined_df = left.join(right.withColumn("_matched", F.lit(True)), join_keys, how)
    # A replica in a cell with no right rows is not really unmatched: it matches in other cells.
    is_redundant_replica = F.col("_matched").isNull() & (F.col("_right_shards") > 1)
    return joined_df.filter(~is_redundant_replica).drop(
        *join_keys[1:], *grid.columns[1:], "_matched"
    )


def is_broadcast_size(row_count: int, value_bytes: int) -> bool:
    """Return whether a table of this size is within the broadcast limit."""
    return row_count * ROW_OVERHEAD_BYTES + value_bytes <= MAX_BROADCAST_BYTES


def fits_broadcast(df: DataFrame) -> bool:
    """Scan a materialised DataFrame and check its size with ``is_broadcast_size``."""
    value_bytes = F.sum(F.octet_length(F.struct("*").cast("string")))
    return is_broadcast_size(
        *df.agg(F.count("*"), F.coalesce(value_bytes, F.lit(0))).first()
    )


def join_lookup(
    rows: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join possibly skewed rows to a derived lookup table that has few rows per key.

    The lookup table is materialised and measured first. If small enough, it is broadcast to avoid
    shuffling ``rows``; otherwise the hot keys in ``rows`` are salted.
    """
    lookup_df = materialize(lookup_df)
    if fits_broadcast(lookup_df):
        return rows.join(F.broadcast(lookup_df), key, how)
    return JoinSide.profile(rows, key).join(JoinSide(lookup_df, key), how).rows


def with_group_totals(rows: DataFrame, key: str, *agg_exprs: Column) -> DataFrame:
    """Add group aggregates to each row, avoiding the single task per group that a window needs."""
    rows = materialize(rows)
    return join_lookup(rows, rows.groupBy(key).agg(*agg_exprs), key)


def composite_key(*columns: str) -> Column:
    """Build a non-null composite key that matches exactly when all columns are null-safe equal."""
    return F.to_json(F.array(*[F.col(column).cast("string") for column in columns]))


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join using null-safe equality, keeping the left side's key columns."""
    key_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )
