"""The two joins that build the catalog: updates to the baseline, then titles to that result."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelfeed.functions.numbers import cast_rating_columns
from reelfeed.operators.joins import JoinSide, fits_broadcast, estimate_partition_count
from reelfeed.schemas import CATALOG_FIELDS, KEY_COLUMN, RATING_FIELDS, RATING_VALUES
from reelfeed.scratch import cached

BASELINE_PREFIX = "baseline_"

# Broadcast joins are not salted, so cap the factor by which they can multiply a task's rows.
MAX_BROADCAST_FAN_OUT = 32


def cast_ratings(records: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the key, both rating values cast to numeric types, and any ``extra_columns``."""
    return records.select(*RATING_FIELDS, *extra_columns).withColumns(
        cast_rating_columns()
    )


def build_rating_join_side(records: DataFrame, *extra_columns: str) -> JoinSide:
    """Apply ``cast_ratings`` and return the result as a profiled ``JoinSide``."""
    return JoinSide.profile(cast_ratings(records, *extra_columns), KEY_COLUMN)


def join_baseline(updates: JoinSide, baseline: JoinSide) -> JoinSide:
    """Left join each update to every baseline row with the same key.

    The baseline's non-key columns are prefixed with ``baseline_``.
    """
    renames = {
        name: BASELINE_PREFIX + name
        for name in baseline.rows.columns
        if name != baseline.key
    }
    return updates.join(
        baseline.transform(lambda df: df.withColumnsRenamed(renames)), "left"
    )


def fill_from_baseline(
    updates: JoinSide, baseline: JoinSide, value_columns: Sequence[str] = RATING_VALUES
) -> JoinSide:
    """Fill nulls in each update from the baseline, so that an update never clears a value."""
    coalesced_columns = {
        name: F.coalesce(name, BASELINE_PREFIX + name) for name in value_columns
    }
    baseline_columns = [BASELINE_PREFIX + name for name in value_columns]
    return join_baseline(updates, baseline).transform(
        lambda df: df.withColumns(coalesced_columns).drop(*baseline_columns)
    )


@contextmanager
def overlaying(baseline: JoinSide) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that applies ``fill_from_baseline`` to successive batches of typed updates.

    The baseline is sized once. If it can be broadcast, batches are neither profiled nor shuffled.
    """
    if baseline.largest <= MAX_BROADCAST_FAN_OUT and fits_broadcast(baseline.rows):
        with cached(baseline.rows) as cached_baseline:
            broadcast_baseline = JoinSide(F.broadcast(cached_baseline), KEY_COLUMN)
            yield lambda updates: fill_from_baseline(
                JoinSide(updates, KEY_COLUMN), broadcast_baseline
            ).rows
    else:
        with baseline.kept(
            estimate_partition_count(baseline.rows)
        ) as partitioned_baseline:
            yield lambda updates: fill_from_baseline(
                JoinSide.profile(updates, KEY_COLUMN), partitioned_baseline
            ).rows


def enrich_titles(titles: JoinSide, baseline: JoinSide, updates: JoinSide) -> DataFrame:
    """Left join titles to their baseline-filled updates, producing one row per matching update.

    Ratings come only through updates: a title with no update gets one row with null ratings, even
    if it has a baseline. Updates for unknown titles are dropped. Nothing is deduplicated.
    """
    return titles.join(fill_from_baseline(updates, baseline), "left").rows


def build_catalog(titles: JoinSide, baseline: JoinSide, updates: JoinSide) -> DataFrame:
    """Enrich the titles and select the nine catalog columns."""
    return enrich_titles(titles, baseline, updates).select(*CATALOG_FIELDS)
