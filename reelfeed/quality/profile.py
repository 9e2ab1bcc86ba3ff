"""Data profiling for a table's string columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelfeed.functions.text import is_filled
from reelfeed.schemas import UNKNOWN_MARKER
from reelfeed.sources.listings import create_listing_df


def profile_text_columns(df: DataFrame) -> DataFrame:
    """Return one row per string column, counting null, empty and unknown values separately.

    All columns are counted in one scan and one shuffle of their distinct values.
    """
    string_columns = [name for name, data_type in df.dtypes if data_type == "string"]
    value, count = F.col("value"), F.col("count")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, count).otherwise(0))

    # Add a zero-count row per column so that every column is reported even if the table is empty.
    placeholders = create_listing_df(
        df.sparkSession,
        [(name, None, 0) for name in string_columns],
        "column_name string, value string, count bigint",
    )
    most_frequent = F.min(
        F.when(is_filled(value), F.struct((-count).alias("minus_count"), value))
    )
    return (
        df.unpivot([], string_columns, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
        .union(placeholders)
        .groupBy("column_name")
        .agg(
            F.sum(count).alias("row_count"),
            count_rows_where(value.isNull()).alias("null_count"),
            count_rows_where(value == "").alias("empty_count"),
            count_rows_where(value == UNKNOWN_MARKER).alias("marker_count"),
            F.count_if(is_filled(value)).alias("distinct_count"),
            F.max(F.when(is_filled(value), F.length(value))).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            F.coalesce(-most_frequent["minus_count"], F.lit(0)).alias("top_count"),
        )
    )
