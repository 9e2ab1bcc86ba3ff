"""Readers for the Parquet tables that record the catalog's raw inputs."""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from reelfeed.schemas import (
    MESSAGE_SCHEMA,
    RATING_RECORD,
    TITLE_RECORD,
    UPDATE_LOG_SCHEMA,
    text_schema,
)

TABLE_SCHEMAS = {
    "tsv_files": "file_id bigint, delivery_no int, file_path string, header_text string",
    "tsv_lines": "file_id bigint, line_no bigint, line_text string",
    "bulk_messages": MESSAGE_SCHEMA,
    "update_messages": MESSAGE_SCHEMA,
    "title_archive": "line_no bigint, line_text string",
    "rating_archive": "line_no bigint, line_text string",
    "titles": f"{text_schema(TITLE_RECORD)}, row_no bigint",
    "ratings": f"{text_schema(RATING_RECORD)}, row_no bigint",
    "rating_updates": UPDATE_LOG_SCHEMA,
}


def _read(
    reader: DataFrameReader | DataStreamReader, path: str, schema: str
) -> DataFrame:
    """Read Parquet with lowercase column names and restore the casing given in ``schema``."""
    raw_df = reader.schema(schema.lower()).parquet(path)
    return raw_df.toDF(*StructType.fromDDL(schema).names)


def load_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Load a table from the file or folder ``<table_name>.parquet``."""
    return _read(
        spark.read, f"{data_dir}/{table_name}.parquet", TABLE_SCHEMAS[table_name]
    )


def load_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Load the named tables in the order given."""
    return [load_table(spark, data_dir, table_name) for table_name in table_names]


def follow_update_log(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the update log from a folder where Parquet files are added in arrival order."""
    return _read(spark.readStream, folder, UPDATE_LOG_SCHEMA)
