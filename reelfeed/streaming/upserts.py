"""Streaming upserts into tables with one row per title.

Each value is stored with its record's ordering columns, and merges keep the latest by that order.
Late and replayed batches therefore merge correctly, and writing a batch does not read the table.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelfeed.filesystem import Location
from reelfeed.functions.numbers import cast_rating_columns
from reelfeed.operators.envelopes import flatten
from reelfeed.operators.per_key import greatest_per_key, build_ordered_struct
from reelfeed.operators.titles import get_latest_records, is_from_title_file
from reelfeed.schemas import (
    CATALOG_TITLE_FIELDS,
    KEY_COLUMN,
    RATING_FIELDS,
    RATING_VALUES,
    SOURCE_COLUMN,
    text_schema,
)
from reelfeed.sinks.merged import MergedTable
from reelfeed.streaming.runner import MicroBatch, Schedule, for_each_batch

TITLE_DETAILS = CATALOG_TITLE_FIELDS[1:]
TITLE_TYPE = f"struct<{text_schema(TITLE_DETAILS)}>"

# Ordering columns and their types for update log records and topic records, respectively.
LOG_ORDER = {"sent_at": "timestamp_ntz", "update_id": "bigint"}
TOPIC_ORDER = {
    "sent_at": "timestamp_ntz",
    "partition_no": "bigint",
    "offset_no": "bigint",
    "record_no": "int",
}
VALUE_TYPES = {"title": TITLE_TYPE, "averageRating": "double", "numVotes": "bigint"}


class _LatestValues:
    """Table that tracks the initial and latest value of each column per key."""

    def __init__(
        self, spark: SparkSession, path: str | Location, order_types: dict[str, str]
    ):
        self._order = list(order_types)
        order_schema = ", ".join(
            f"{name} {data_type}" for name, data_type in order_types.items()
        )
        self._types = {KEY_COLUMN: "string", "is_initial": "boolean"}
        for name, data_type in VALUE_TYPES.items():
            self._types[f"initial_{name}"] = data_type
            self._types[f"latest_{name}"] = f"struct<{order_schema}, value {data_type}>"
        schema = ", ".join(
            f"{name} {data_type}" for name, data_type in self._types.items()
        )
        self._stored = MergedTable(
            spark, path, schema, partial(greatest_per_key, key=KEY_COLUMN)
        )

    def start_with(self, initial_values: DataFrame) -> None:
        """Write the initial values, one row per key, unless the table is already initialized."""
        renamed = initial_values.withColumnsRenamed(
            {name: f"initial_{name}" for name in VALUE_TYPES}
        )
        flagged = renamed.withColumn("is_initial", F.lit(True))
        self._stored.start_with(self._with_all_columns(flagged))

    def follow(self, records: DataFrame, schedule: Schedule) -> None:
        """Upsert a stream containing the key, the ordering columns and any of the value columns."""
        latest_columns = [
            build_ordered_struct(F.col(name), *self._order).alias(f"latest_{name}")
            for name in VALUE_TYPES
            if name in records.columns
        ]

        def upsert_batch(batch: MicroBatch) -> None:
            self._stored.merge(
                self._with_all_columns(greatest_per_key(batch.rows, KEY_COLUMN)),
                batch.tag,
            )

        for_each_batch(
            records.dropna(subset=[KEY_COLUMN]).select(KEY_COLUMN, *latest_columns),
            upsert_batch,
            schedule,
        )

    def read(self) -> DataFrame:
        """Return each column's current value alongside its ``initial_`` value."""
        return self._stored.read().withColumns(
            {
                name: F.coalesce(f"latest_{name}.value", f"initial_{name}")
                for name in VALUE_TYPES
            }
        )

    def read_catalog(self) -> DataFrame:
        """Return the catalog columns for keys that have a title record."""
        return (
            self.read()
            .dropna(subset=["title"])
            .select(KEY_COLUMN, "title.*", *RATING_VALUES)
        )

    def _with_all_columns(self, df: DataFrame) -> DataFrame:
        missing_columns = {
            name: F.lit(None).cast(data_type)
            for name, data_type in self._types.items()
            if name not in df.columns
        }
        return df.withColumns(missing_columns).select(*self._types)


def _title_struct() -> Column:
    return F.struct(*TITLE_DETAILS).alias("title")


def _build_baseline(ratings: DataFrame) -> DataFrame:
    return get_latest_records(ratings, *RATING_VALUES).withColumns(
        cast_rating_columns()
    )


def _parse_updates(messages: DataFrame) -> DataFrame:
    return flatten(messages, RATING_FIELDS).withColumns(cast_rating_columns())


class CumulativeCatalog:
    """Catalog that retains updates across batches and uses the baseline for values never updated."""

    def __init__(self, spark: SparkSession, path: str | Location):
        self._values = _LatestValues(spark, path, LOG_ORDER)

    def follow(
        self,
        titles: DataFrame,
        ratings: DataFrame,
        updates: DataFrame,
        schedule: Schedule,
    ) -> None:
        """Initialize from the title and rating dumps, then upsert the update log stream."""
        title_details = get_latest_records(titles, *TITLE_DETAILS).select(
            KEY_COLUMN, _title_struct()
        )
        self._values.start_with(
            title_details.join(_build_baseline(ratings), KEY_COLUMN, "left")
        )
        self._values.follow(updates.withColumns(cast_rating_columns()), schedule)

    def read(self) -> DataFrame:
        """Return the nine catalog columns, one row per title, as of the last merged micro-batch."""
        return self._values.read_catalog()


class RatingsTable:
    """Current ratings for every key in the baseline or the live topic."""

    def __init__(self, spark: SparkSession, path: str | Location):
        self._values = _LatestValues(spark, path, TOPIC_ORDER)

    def follow(
        self, ratings: DataFrame, messages: DataFrame, schedule: Schedule
    ) -> None:
        """Initialize from the baseline, then upsert updates from the live topic."""
        self._values.start_with(_build_baseline(ratings))
        self._values.follow(_parse_updates(messages), schedule)

    def read(self) -> DataFrame:
        """Return each key's rating, vote count and upsert ``outcome`` relative to the baseline."""
        matches_baseline = [
            F.col(name).eqNullSafe(F.col(f"initial_{name}")) for name in RATING_VALUES
        ]
        outcome = (
            F.when(F.col("is_initial").isNull(), "inserted")
            .when(F.least(*matches_baseline), "unchanged")
            .otherwise("updated")
        )
        return self._values.read().select(*RATING_FIELDS, outcome.alias("outcome"))


class LiveCatalog:
    """Catalog that upserts rating updates as well as new and changed titles from the bulk topic.

    Updates for an unknown title are retained and become visible once its title record arrives.
    """

    def __init__(self, spark: SparkSession, path: str | Location):
        self._values = _LatestValues(spark, path, TOPIC_ORDER)

    def follow(
        self,
        archived_titles: DataFrame,
        bulk_messages: DataFrame,
        update_messages: DataFrame,
        schedule: Schedule,
    ) -> None:
        """Initialize from the archived titles (one row per key), then upsert from both topics."""
        self._values.start_with(archived_titles.select(KEY_COLUMN, _title_struct()))
        titles = (
            flatten(bulk_messages, [*CATALOG_TITLE_FIELDS, SOURCE_COLUMN])
            .filter(is_from_title_file())
            .select(KEY_COLUMN, *TOPIC_ORDER, _title_struct())
        )
        self._values.follow(
            titles.unionByName(
                _parse_updates(update_messages), allowMissingColumns=True
            ),
            schedule,
        )

    def read(self) -> DataFrame:
        """Return the nine catalog columns, one row per title, as of the last merged micro-batch."""
        return self._values.read_catalog()
