"""Main streaming job: rebuild the title catalog for each micro-batch of live rating updates."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from reelfeed.filesystem import Location
from reelfeed.operators.enrich import build_catalog, cast_ratings
from reelfeed.operators.envelopes import flatten
from reelfeed.operators.joins import JoinSide, estimate_partition_count
from reelfeed.reporting import log_count_and_preview
from reelfeed.schemas import CATALOG_TITLE_FIELDS, KEY_COLUMN, RATING_FIELDS
from reelfeed.scratch import cached, materialize
from reelfeed.sinks.tables import Table, Target
from reelfeed.sources.archives import read_records
from reelfeed.sources.listings import create_listing_df
from reelfeed.streaming.runner import MicroBatch, Schedule, for_each_batch

logger = logging.getLogger(__name__)

RUN_LOG_SCHEMA = (
    "batch_no int, messages bigint, updates bigint, published boolean, "
    "title_records bigint, baseline_records bigint, catalog_rows bigint"
)


def refresh_catalog(
    title_archive: str | Location,
    rating_archive: str | Location,
    messages: DataFrame,
    target: Target,
    schedule: Schedule,
    *,
    append: bool = False,
    run_log: Table | None = None,
) -> None:
    """Overwrite the target with a new catalog for each micro-batch that contains records.

    Each catalog has ratings only for the titles in its own batch; use ``CumulativeCatalog`` to
    retain ratings across batches. With ``append``, earlier catalogs are kept and each is labeled
    with its ``batch_no``. ``run_log`` gets one entry per batch, including skipped batches.

    The archives are parsed once and persisted on the executors, partitioned and sorted by join
    key, so each batch shuffles only its own updates.
    """
    spark = messages.sparkSession
    titles = materialize(read_records(spark, title_archive, CATALOG_TITLE_FIELDS))
    ratings = materialize(
        cast_ratings(read_records(spark, rating_archive, RATING_FIELDS))
    )
    num_partitions = estimate_partition_count(titles, ratings)
    with (
        JoinSide.profile(titles, KEY_COLUMN).kept(num_partitions) as title_side,
        JoinSide.profile(ratings, KEY_COLUMN).kept(num_partitions) as baseline_side,
    ):
        log_count_and_preview("title archive", titles, title_side.row_count)
        log_count_and_preview("rating archive", ratings, baseline_side.row_count)
        handler = _CatalogBatchHandler(
            title_side, baseline_side, target, append, run_log
        )
        for_each_batch(messages.select("batch_no", "payload"), handler, schedule)


def process_if_nonempty(
    records: DataFrame, handler: Callable[[JoinSide], object]
) -> int:
    """Call ``handler`` if the micro-batch has records, and return the record count.

    The records are cached so that they are decoded only once.
    """
    with cached(records):
        updates = JoinSide.profile(records, KEY_COLUMN)
        if updates.row_count:
            handler(updates)
        else:
            logger.info("the batch has no records, so the stored result stays as it is")
    return updates.row_count


@dataclass(frozen=True)
class _CatalogBatchHandler:
    """Micro-batch handler that publishes the catalog and writes the optional run log entry."""

    titles: JoinSide
    baseline: JoinSide
    target: Target
    append: bool
    run_log: Table | None

    def __call__(self, batch: MicroBatch) -> None:
        updates = cast_ratings(flatten(batch.rows, RATING_FIELDS))
        update_count = process_if_nonempty(updates, partial(self._publish, batch))
        if self.run_log is not None:
            self._log(batch, update_count)

    def _publish(self, batch: MicroBatch, updates: JoinSide) -> None:
        if self.target.has_written(batch.tag):
            return
        write_metrics = Observation()
        catalog = build_catalog(self.titles, self.baseline, updates)
        catalog = catalog.observe(write_metrics, F.count("*").alias("rows"))
        if self.append:
            batch_no, _ = _get_batch_number_and_size(batch)
            catalog_with_batch_no = catalog.select(
                F.lit(batch_no).alias("batch_no"), "*"
            )
            stored_catalog = self.target.append(catalog_with_batch_no, batch.tag)
        else:
            stored_catalog = self.target.replace(catalog, batch.tag)
        log_count_and_preview(
            f"catalog of batch {batch.number}",
            stored_catalog,
            write_metrics.get["rows"],
        )

    def _log(self, batch: MicroBatch, update_count: int) -> None:
        batch_no, message_count = _get_batch_number_and_size(batch)
        if message_count == 0:
            return
        entry = (
            batch_no,
            message_count,
            update_count,
            update_count > 0,
            self.titles.row_count,
            self.baseline.row_count,
            self.target.read().count() if self.target.exists() else None,
        )
        self.run_log.append(
            create_listing_df(self.run_log.spark, [entry], RUN_LOG_SCHEMA), batch.tag
        )


def _get_batch_number_and_size(batch: MicroBatch) -> tuple[int, int]:
    """Return the recorded batch number (falling back to Spark's batch ID) and the message count."""
    batch_no = F.coalesce(F.max("batch_no"), F.lit(batch.number))
    return tuple(batch.rows.agg(batch_no, F.count("*")).first())
