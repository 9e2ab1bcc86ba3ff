"""Topic audits: messages that consumers would drop, schema drift and offset gaps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelfeed.functions.messages import (
    parse_message_shape,
    parse_record_maps,
    get_source_file,
)
from reelfeed.functions.text import is_filled, source_name
from reelfeed.operators.ordered import assign_range_blocks, with_max_before
from reelfeed.schemas import RATING_RECORD, TITLE_RECORD
from reelfeed.scratch import materialize

DECLARED_FIELDS = sorted({*TITLE_RECORD, *RATING_RECORD})


def summarize_message_health(messages: DataFrame) -> DataFrame:
    """Count messages, records and bytes per ``topic``, ``batch_no`` and message kind."""
    shape = F.col("shape")
    record_count = shape["record_count"]
    kind = (
        F.when(F.col("bytes") == 0, "blank")
        .when(shape.isNull(), "invalid")
        .when(record_count.isNull() & shape["has_key"], "bare")
        .when(record_count.isNull() | (record_count == 0), "no_records")
        .when(~record_count.eqNullSafe(shape["stated_size"]), "wrong_size")
        .otherwise("ok")
    )
    payload_bytes = F.coalesce(F.octet_length("payload"), F.lit(0))
    return (
        messages.withColumns(
            {"shape": parse_message_shape("payload"), "bytes": payload_bytes}
        )
        .groupBy("topic", "batch_no", kind.alias("kind"))
        .agg(
            F.count("*").alias("messages"),
            F.coalesce(F.sum(record_count), F.lit(0)).alias("records"),
            F.sum("bytes").alias("payload_bytes"),
        )
    )


def profile_fields_by_source(messages: DataFrame) -> DataFrame:
    """Count how often each field is present and populated per source, and flag declared fields."""
    record = F.col("record")
    field_name = F.col("field_name")
    # Also count each record under a null field name to get per-source totals from the same parse.
    field_names = F.array_append(
        F.array_distinct(F.map_keys(record)), F.lit(None).cast("string")
    )
    counts = materialize(
        messages.select(
            "sent_at", F.explode(parse_record_maps("payload")).alias("record")
        )
        .filter(record.isNotNull())
        .withColumn("source_name", source_name(get_source_file(record)))
        .withColumn("field_name", F.explode(field_names))
        .groupBy("source_name", "field_name")
        .agg(
            F.count("*").alias("present"),
            F.count_if(is_filled(record[field_name])).alias("filled"),
            F.min("sent_at").alias("first_sent_at"),
            F.max("sent_at").alias("last_sent_at"),
        )
    )
    totals = counts.filter(field_name.isNull()).select(
        "source_name", F.col("present").alias("source_records")
    )
    return (
        counts.filter(field_name.isNotNull())
        .join(totals, "source_name")
        .select(
            "source_name",
            "field_name",
            "source_records",
            "present",
            "filled",
            field_name.isin(DECLARED_FIELDS).alias("declared"),
            "first_sent_at",
            "last_sent_at",
        )
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find missing offset ranges between consecutive messages in each ``topic`` partition."""
    partition_by = ["topic", "partition_no"]
    order_by = ["offset_no"]
    blocks = assign_range_blocks(
        messages.select(*partition_by, *order_by, "sent_at"), partition_by, order_by
    )
    previous_offset = F.col("previous.offset_no")
    offset = F.col("offset_no")
    return (
        with_max_before(
            blocks, "previous", F.struct("offset_no", "sent_at"), partition_by, order_by
        )
        .filter(offset > previous_offset + 1)
        .select(
            *partition_by,
            (previous_offset + 1).alias("first_missing"),
            (offset - 1).alias("last_missing"),
            (offset - previous_offset - 1).alias("missing"),
            F.col("previous.sent_at").alias("sent_before"),
            F.col("sent_at").alias("sent_after"),
        )
    )
