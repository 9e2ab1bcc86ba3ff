"""Interval join between live rating updates and title records published at about the same time."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelfeed.functions.numbers import cast_rating_columns
from reelfeed.functions.times import time_bucket_index
from reelfeed.operators.envelopes import flatten
from reelfeed.operators.joins import JoinSide
from reelfeed.operators.titles import is_from_title_file
from reelfeed.schemas import KEY_COLUMN, RATING_FIELDS, RATING_VALUES, SOURCE_COLUMN
from reelfeed.scratch import cached
from reelfeed.sinks.merged import MergedTable
from reelfeed.sinks.tables import Table
from reelfeed.streaming.runner import MicroBatch, Schedule, for_each_batch

MATCH_TOLERANCE = timedelta(minutes=30)
TITLE_DETAILS = ("primaryTitle", "titleType")


def match_updates_with_titles(
    update_messages: DataFrame,
    bulk_messages: DataFrame,
    target: Table,
    schedule: Schedule,
    tolerance: timedelta = MATCH_TOLERANCE,
) -> None:
    """Append one row per update-title pair with the same key and event times within ``tolerance``.

    Either topic may lag by any amount, so a stream-stream join would need unbounded state for both,
    with each hot key in a single partition. Instead, past records are stored in a table sorted by
    time bucket, and each micro-batch reads only the buckets that could contain a match.
    """
    bucket = time_bucket_index(F.col("sent_at"), tolerance)
    records = _union_updates_and_titles(update_messages, bulk_messages).withColumn(
        "slot", bucket
    )
    path = schedule.kept("records")
    history = MergedTable(
        update_messages.sparkSession, path, records.schema, lambda df: df, "slot"
    )
    candidate_buckets = F.explode(F.sequence(bucket - 1, bucket + 1)).alias("slot")

    def match_batch(batch: MicroBatch) -> None:
        with cached(batch.rows) as new_records:
            past_records = history.read(
                among=new_records.select(candidate_buckets).distinct()
            )
            candidates = past_records.withColumn("is_new", F.lit(False)).unionByName(
                new_records.withColumn("is_new", F.lit(True))
            )
            target.append(_find_new_matches(candidates, tolerance), batch.tag)
            history.merge(new_records, batch.tag)

    for_each_batch(records, match_batch, schedule)


def _union_updates_and_titles(
    update_messages: DataFrame, bulk_messages: DataFrame
) -> DataFrame:
    updates = (
        flatten(update_messages, RATING_FIELDS)
        .withColumns(cast_rating_columns())
        .select(F.lit(False).alias("is_title"), "sent_at", *RATING_FIELDS)
    )
    titles = (
        flatten(bulk_messages, [KEY_COLUMN, *TITLE_DETAILS, SOURCE_COLUMN])
        .filter(is_from_title_file())
        .select(F.lit(True).alias("is_title"), "sent_at", KEY_COLUMN, *TITLE_DETAILS)
    )
    return updates.unionByName(titles, allowMissingColumns=True).dropna(
        subset=[KEY_COLUMN]
    )


def _find_new_matches(records: DataFrame, tolerance: timedelta) -> DataFrame:
    """Return the matching pairs in which the update or the title record is flagged ``is_new``.

    The join key combines a time bucket and the title key. Buckets are twice as wide as the
    tolerance, so each title record maps to exactly two, and about half the candidate pairs match.
    """
    sent_at = F.col("sent_at")
    is_new = F.col("is_new")

    def build_join_key(timestamp: Column) -> Column:
        return F.concat_ws(" ", time_bucket_index(timestamp, 2 * tolerance), KEY_COLUMN)

    updates = records.filter(~F.col("is_title")).select(
        build_join_key(sent_at).alias("cell"),
        sent_at.alias("update_sent_at"),
        *RATING_FIELDS,
        is_new
    )
    join_keys = F.array(
        build_join_key(sent_at - F.lit(tolerance)),
        build_join_key(sent_at + F.lit(tolerance)),
    )
    titles = records.filter("is_title").select(
        F.explode(join_keys).alias("cell"),
        sent_at.alias("title_sent_at"),
        *TITLE_DETAILS,
        is_new
    )
    max_updates_per_key, max_titles_per_key = (
        JoinSide.profile(df, "cell").largest for df in (updates, titles)
    )

    def join_filtered(update_filter: Column, title_filter: Column) -> DataFrame:
        left = JoinSide(
            updates.filter(update_filter).drop("is_new"), "cell", max_updates_per_key
        )
        right = JoinSide(
            titles.filter(title_filter).drop("is_new"), "cell", max_titles_per_key
        )
        return left.join(right).rows

    new_update_pairs = join_filtered(is_new, F.lit(True))
    new_title_pairs = join_filtered(~is_new, is_new)
    return (
        new_update_pairs.unionByName(new_title_pairs)
        .filter(
            F.abs(F.col("update_sent_at") - F.col("title_sent_at")) <= F.lit(tolerance)
        )
        .select(
            KEY_COLUMN,
            "update_sent_at",
            "title_sent_at",
            *TITLE_DETAILS,
            *RATING_VALUES
        )
    )
