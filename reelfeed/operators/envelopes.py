"""Batch rows into message envelopes and flatten envelopes back into rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelfeed.functions.messages import parse_envelope_records
from reelfeed.operators.ordered import number_rows

# Records per envelope: the default for ``pack``, and the sizes for the bulk and live topics.
DEFAULT_ENVELOPE_SIZE = 10
BULK_ENVELOPE_SIZE = 1000
LIVE_ENVELOPE_SIZE = 1


def flatten(
    messages: DataFrame, fields: Sequence[str], payload_column: str = "payload"
) -> DataFrame:
    """Explode envelopes into one row per record.

    Returns the message's non-payload columns, a 1-based ``record_no`` and the requested ``fields``;
    the parser skips all other fields. Messages that are not valid envelopes produce no rows, and a
    null element produces a row of null fields. Also supports streaming DataFrames.
    """
    passthrough_columns = [
        column for column in messages.columns if column != payload_column
    ]
    records = F.posexplode(parse_envelope_records(payload_column, fields)).alias(
        "_index", "_record"
    )
    return messages.select(*passthrough_columns, records).select(
        *passthrough_columns, (F.col("_index") + 1).alias("record_no"), "_record.*"
    )


def pack(
    df: DataFrame,
    record: Column,
    group_by: Sequence[str],
    order_by: Sequence[str],
    envelope_size: int = DEFAULT_ENVELOPE_SIZE,
) -> DataFrame:
    """Batch each ordered group into envelopes of ``envelope_size`` records; the last may be partial.

    Returns the grouping columns, a 1-based ``envelope_no``, ``batch_size`` and ``records``.
    """
    return pack_numbered(
        number_rows(df, group_by, order_by), record, group_by, envelope_size
    )


def pack_numbered(
    df: DataFrame, record: Column, group_by: Sequence[str], envelope_size: int
) -> DataFrame:
    """Batch rows like ``pack``, using their existing ``position`` within each group."""
    if envelope_size < 1:
        raise ValueError(f"an envelope holds at least one record, not {envelope_size}")
    envelope_no = (
        F.call_function("div", F.col("position") - 1, F.lit(envelope_size)) + 1
    )
    indexed_records = df.select(
        *group_by,
        envelope_no.alias("envelope_no"),
        F.struct("position", record.alias("record")).alias("placed"),
    )
    return (
        indexed_records.groupBy(*group_by, "envelope_no")
        .agg(F.sort_array(F.collect_list("placed"))["record"].alias("records"))
        .select(
            *group_by, "envelope_no", F.size("records").alias("batch_size"), "records"
        )
    )
