"""Row count and preview logging for the tables that jobs read and write."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

logger = logging.getLogger(__name__)

PREVIEW_ROWS = 5


def build_row_count(name: str, df: DataFrame) -> DataFrame:
    """Return a single row with the ``input`` name and its number of ``records``."""
    return df.agg(F.lit(name).alias("input"), F.count("*").alias("records"))


def preview(df: DataFrame) -> DataFrame:
    """Return the first five rows, which are arbitrary unless the DataFrame is ordered."""
    return df.limit(PREVIEW_ROWS)


def log_count_and_preview(name: str, df: DataFrame, count: int | None = None) -> None:
    """Log the row count and five untruncated rows, computing ``count`` if it is not provided."""
    if count is None:
        count = build_row_count(name, df).first().records
    preview_text = "".join(f"\n  {row.asDict()}" for row in preview(df).collect())
    logger.info("%s: %d rows%s", name, count, preview_text)
