"""Track the most updated titles (heavy hitters) with a fixed-size, mergeable Misra-Gries summary.

A counter never exceeds its title's true count, and underestimates it by at most
``total / (counters + 1)`` (Agarwal et al., PODS 2012).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelfeed.filesystem import Location
from reelfeed.operators.per_key import sum_per_key
from reelfeed.schemas import KEY_COLUMN
from reelfeed.sinks.tables import Table
from reelfeed.streaming.runner import MicroBatch, Schedule, for_each_batch

MAX_COUNTERS = 4000
MIN_SHARE = 0.002


class HotTitles:
    """Misra-Gries summary with one row per counter. The null key holds the total update count."""

    def __init__(
        self, spark: SparkSession, path: str | Location, counters: int = MAX_COUNTERS
    ):
        self._counters = counters
        self._summary = Table(spark, path, "tconst string, updates bigint")

    def follow(self, updates: DataFrame, schedule: Schedule) -> None:
        """Merge each micro-batch of the update log into the summary."""

        def merge_batch(batch: MicroBatch) -> None:
            counts = batch.rows.rollup(KEY_COLUMN).agg(F.count("*").alias("updates"))
            self._summary.rewrite(
                lambda existing: self._shrink(existing.unionByName(counts)), batch.tag
            )

        for_each_batch(updates.select(KEY_COLUMN).dropna(), merge_batch, schedule)

    def read(self, min_share: float = MIN_SHARE) -> DataFrame:
        """Return every title with at least ``min_share`` of all updates.

        The result may include false positives just below the threshold.
        """
        summary = self._summary.read()
        total = (
            summary.filter(F.col(KEY_COLUMN).isNull()).agg(F.max("updates")).scalar()
        )
        min_estimated_share = min_share - 1 / (self._counters + 1)
        return (
            summary.dropna(subset=[KEY_COLUMN])
            .select(
                KEY_COLUMN,
                F.col("updates").alias("estimated_updates"),
                total.alias("total_updates"),
            )
            .filter(
                F.col("estimated_updates")
                >= min_estimated_share * F.col("total_updates")
            )
        )

    def _shrink(self, counts: DataFrame) -> DataFrame:
        """Prune to at most k counters: subtract the (k+1)th largest and keep the positive ones."""
        row_limit = (
            self._counters + 2
        )  # Includes the total row and the (k+1)th counter.
        top_counts = (
            sum_per_key(counts, [KEY_COLUMN], ["updates"])
            .orderBy(F.desc("updates"))
            .limit(row_limit)
        )
        is_over_capacity = F.count("*") == row_limit
        decrement = top_counts.agg(
            F.when(is_over_capacity, F.min("updates")).otherwise(0)
        ).scalar()
        adjusted_count = F.col("updates") - F.when(
            F.col(KEY_COLUMN).isNull(), 0
        ).otherwise(decrement)
        return top_counts.withColumn("updates", adjusted_count).filter(
            F.col("updates") > 0
        )
