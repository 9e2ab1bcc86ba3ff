"""Row-level jobs that decode, validate and deduplicate live rating updates and fill missing values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelfeed.filesystem import Location
from reelfeed.functions.messages import parse_bare_record, build_envelope_json
from reelfeed.functions.numbers import cast_rating_columns, valid_rating, whole_number
from reelfeed.functions.text import is_filled, is_title_key
from reelfeed.operators.enrich import overlaying, build_rating_join_side, cast_ratings
from reelfeed.operators.envelopes import flatten
from reelfeed.operators.joins import JoinSide
from reelfeed.schemas import KEY_COLUMN, RATING_RECORD, RATING_VALUES
from reelfeed.scratch import cached
from reelfeed.sinks.tables import Table
from reelfeed.sources.topics import Topic
from reelfeed.streaming.runner import (
    MicroBatch,
    Schedule,
    append_to_parquet,
    for_each_batch,
    for_each_change,
)

ACCEPTED = "accepted"

# Update log rows that match on all of these columns are duplicates.
UPDATE_DEDUP_COLUMNS = (*RATING_RECORD, "sent_at")


def decode_updates(messages: DataFrame) -> DataFrame:
    """Return one typed row per record in the live topic, with its partition and offset."""
    records = flatten(
        messages.select("partition_no", "offset_no", "payload"), RATING_RECORD
    )
    return records.withColumns(cast_rating_columns("float", "int"))


def store_decoded_updates(
    messages: DataFrame, path: str | Location, schedule: Schedule
) -> None:
    """Append decoded live updates to a Parquet table. Malformed values do not fail the stream."""
    append_to_parquet(decode_updates(messages), path, schedule)


def fill_updates_from_baseline(
    updates: DataFrame, ratings: DataFrame, target: Table, schedule: Schedule
) -> None:
    """Fill each update's missing values from the baseline and append it to the target."""

    def append_batch(batch: MicroBatch) -> None:
        filled_updates = fill_missing(cast_ratings(batch.rows, "update_id"))
        target.append(
            filled_updates.select(
                "update_id", KEY_COLUMN, "baseline_row_no", *RATING_VALUES
            ),
            batch.tag,
        )

    with overlaying(build_rating_join_side(ratings, "row_no")) as fill_missing:
        for_each_batch(updates, append_batch, schedule)


def with_validation_verdict(updates: JoinSide, title_keys: DataFrame) -> DataFrame:
    """Add a ``verdict`` column with each update's first rejection reason, or ``accepted``.

    ``title_keys`` must be distinct.
    """
    known_titles = JoinSide(title_keys.withColumn("_known", F.lit(True)), KEY_COLUMN)
    has_rating = is_filled("averageRating")
    has_votes = is_filled("numVotes")
    verdict = (
        F.when(~is_title_key(KEY_COLUMN), "bad_key")
        .when(F.col("_known").isNull(), "unknown_title")
        .when(~has_rating & ~has_votes, "no_values")
        .when(has_rating & valid_rating().isNull(), "bad_rating")
        .when(
            has_votes & (F.coalesce(whole_number("numVotes"), F.lit(-1)) < 0),
            "bad_votes",
        )
        .otherwise(ACCEPTED)
    )
    return (
        updates.join(known_titles, "left")
        .rows.withColumn("verdict", verdict)
        .drop("_known")
    )


def validate_updates(
    updates: DataFrame,
    titles: DataFrame,
    accepted: Table,
    quarantine: Table,
    schedule: Schedule,
) -> None:
    """Append valid updates to ``accepted`` and invalid updates to ``quarantine``.

    Valid updates are cast to typed columns; invalid ones keep their raw values and verdict.
    """

    def validate_batch(batch: MicroBatch) -> None:
        is_valid = F.col("verdict") == ACCEPTED
        with cached(
            with_validation_verdict(
                JoinSide.profile(batch.rows, KEY_COLUMN), title_keys
            )
        ) as validated:
            valid_updates = (
                validated.filter(is_valid)
                .drop("verdict")
                .withColumns(cast_rating_columns())
            )
            accepted.append(valid_updates, batch.tag)
            quarantine.append(validated.filter(~is_valid), batch.tag)

    with cached(titles.select(KEY_COLUMN).distinct()) as title_keys:
        for_each_batch(updates, validate_batch, schedule)


def wrap_bare_messages(messages: DataFrame) -> DataFrame:
    """Parse bare messages, drop those without a key, and wrap each payload in an envelope."""
    return (
        messages.filter(~F.array_contains(F.json_object_keys("payload"), "records"))
        .withColumn("record", parse_bare_record("payload", RATING_RECORD))
        .filter(F.col("record")[KEY_COLUMN].isNotNull())
        .select(
            "partition_no",
            "offset_no",
            *[F.col("record")[name].alias(name) for name in RATING_RECORD],
            build_envelope_json(F.array("payload")).alias("payload"),
        )
    )


def recover_bare_messages(
    messages: DataFrame, topic: Topic, recovery_log: Table, schedule: Schedule
) -> None:
    """Republish bare updates in envelopes and record their source offsets in ``recovery_log``.

    Publishing to the source topic is safe because enveloped messages are never wrapped again.
    """

    def republish_batch(batch: MicroBatch) -> None:
        recovered = recovery_log.append(batch.rows, batch.tag)
        if not recovered.isEmpty():
            topic.publish(recovered, batch.tag)

    for_each_batch(wrap_bare_messages(messages), republish_batch, schedule)


def with_running_counts(stream: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Union each micro-batch's rows with one running-count row per group in that batch.

    The count covers the whole stream so far. Unlike ``dropDuplicates``, the aggregation combines
    duplicates before the shuffle. The result must be consumed with ``for_each_change``.
    """
    counts = stream.groupBy(*group_columns).agg(F.count("*").alias("_times_seen"))
    return stream.unionByName(counts, allowMissingColumns=True)


def is_first_seen() -> Column:
    """Return an aggregate expression that is true if a group first appears in this batch.

    Applies to the output of ``with_running_counts``.
    """
    return F.max("_times_seen") == F.count_if(F.col("_times_seen").isNull())


def deduplicate_updates(updates: DataFrame, target: Table, schedule: Schedule) -> None:
    """Append each update's first occurrence and drop all duplicates, however late they arrive."""

    def append_new_updates(batch: MicroBatch) -> None:
        distinct_updates = batch.rows.groupBy(*UPDATE_DEDUP_COLUMNS).agg(
            is_first_seen().alias("is_new")
        )
        target.append(distinct_updates.filter("is_new").drop("is_new"), batch.tag)

    updates_with_counts = with_running_counts(
        updates.select(*UPDATE_DEDUP_COLUMNS), UPDATE_DEDUP_COLUMNS
    )
    for_each_change(updates_with_counts, append_new_updates, schedule)
