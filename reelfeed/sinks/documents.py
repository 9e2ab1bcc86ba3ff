"""Document sinks: MongoDB collections, or JSON Lines files on the cluster's file system."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelfeed.filesystem import Location
from reelfeed.operators.ordered import BLOCK, SERIAL, number_rows_in_blocks
from reelfeed.scratch import materialize
from reelfeed.sinks.tables import Table

JSON_DOCUMENT_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def json_collection(spark: SparkSession, path: str | Location) -> Table:
    """Return a JSON Lines table suitable for importing into a document store."""
    return Table(spark, path, file_format="json", options=JSON_DOCUMENT_OPTIONS)


class MongoCollection:
    """A collection written through the MongoDB Spark connector, which must be on the classpath.

    Unlike ``Table`` writes, overwrites are not atomic: the connector truncates the collection
    first, so readers may see partial results.
    """

    def __init__(self, spark: SparkSession, uri: str, database: str, collection: str):
        self.spark = spark
        self._options = {
            "connection.uri": uri,
            "database": database,
            "collection": collection,
        }

    def exists(self) -> bool:
        return not self._documents().isEmpty()

    def has_written(self, tag: str) -> bool:
        """Return False: the collection does not track tags, so writes are never skipped."""
        return False

    def read(self) -> DataFrame:
        return self._documents().drop("_id")

    def replace(self, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Overwrite the collection. This is already idempotent, so the tag is ignored.

        The input is materialized once, before the connector truncates the collection.
        """
        materialized_df = materialize(df)
        self._write(materialized_df, "overwrite")
        return materialized_df

    def append(self, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Append the rows with IDs ``<tag>-1`` to ``<tag>-<count>``, assigned in arbitrary order.

        A retry with the same tag reuses the IDs, so it upserts instead of creating duplicates.
        """
        order_cols = {
            BLOCK: F.spark_partition_id(),
            SERIAL: F.monotonically_increasing_id(),
        }
        numbered_df = number_rows_in_blocks(df.withColumns(order_cols), [])
        document_id = F.concat_ws("-", F.lit(tag or uuid.uuid4().hex), "position")
        self._write(numbered_df.select(document_id.alias("_id"), *df.columns), "append")
        return numbered_df.select(*df.columns)

    def _documents(self) -> DataFrame:
        return self.spark.read.format("mongodb").options(**self._options).load()

    def _write(self, documents_df: DataFrame, mode: str) -> None:
        documents_df.write.format("mongodb").options(**self._options).mode(mode).save()
