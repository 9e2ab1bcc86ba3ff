"""Arithmetic on UTC timestamps stored as ``TIMESTAMP_NTZ``.

``date_trunc``, ``timestampdiff`` and ``unix_timestamp`` first convert such values to the session
time zone, which shifts them around DST transitions. These expressions avoid that conversion.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def elapsed_units(start: Column, end: Column, unit: timedelta) -> Column:
    """Return the number of units between two timestamps, rounded down even when negative."""
    micros = F.call_function("div", end - start, F.lit(MICROSECOND))
    micros_per_unit = F.lit(unit // MICROSECOND)
    return F.call_function(
        "div", micros - F.pmod(micros, micros_per_unit), micros_per_unit
    )


def time_bucket_index(timestamp: Column, bucket_width: timedelta) -> Column:
    """Return the index of the bucket containing the timestamp, counted from the Unix epoch."""
    return elapsed_units(_epoch(), timestamp, bucket_width)


def time_bucket_start(timestamp: Column, bucket_width: timedelta) -> Column:
    """Return the start of the bucket containing the timestamp."""
    return _epoch() + F.lit(bucket_width) * time_bucket_index(timestamp, bucket_width)


def utc_time(instant: Column) -> Column:
    """Convert an instant to a ``TIMESTAMP_NTZ`` in UTC."""
    return _epoch() + F.lit(MICROSECOND) * F.unix_micros(instant)
