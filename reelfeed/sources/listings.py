"""Small lookup DataFrames built from driver-side data, such as per-file metadata."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelfeed.operators.joins import is_broadcast_size


def create_listing_df(
    spark: SparkSession, entries: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from the entries via Arrow, so reading it needs no Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, entry, strict=True)) for entry in entries]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def join_listing(df: DataFrame, entries: Sequence[tuple], schema: str) -> DataFrame:
    """Inner join ``df`` to the entries on their first column, broadcasting them if small enough."""
    lookup_df = create_listing_df(df.sparkSession, entries, schema)
    can_broadcast = is_broadcast_size(len(entries), len(repr(entries).encode()))
    return df.join(
        F.broadcast(lookup_df) if can_broadcast else lookup_df, lookup_df.columns[0]
    )
