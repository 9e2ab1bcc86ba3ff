"""Audits of delivered files, based on the file listing and line contents."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelfeed.operators.joins import join_lookup


def _field_count(line_column: str) -> Column:
    return F.regexp_count(line_column, F.lit("\t")) + 1


def audit_file_structure(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Count each file's lines that are blank, duplicated, quoted or have the wrong field count.

    Lines are pre-aggregated by file and field count before being joined to the listing, so the
    cost of the join does not depend on file size.
    """
    text = F.col("line_text")
    occurrences = F.col("count")
    is_quoted = text.startswith('"') | text.contains('\t"')
    line_stats = (
        lines.groupBy("file_id", "line_text")
        .count()
        .groupBy(
            "file_id", F.when(text != "", _field_count("line_text")).alias("fields")
        )
        .agg(
            F.sum(occurrences).alias("lines"),
            F.sum(F.when(is_quoted, occurrences)).alias("quoted"),
            F.sum(occurrences - 1).alias("repeated"),
            F.max(F.length(text)).alias("longest"),
        )
    )
    field_count = F.col("fields")
    expected_count = F.col("header_fields")
    return (
        files.select(
            "file_id", "file_path", _field_count("header_text").alias("header_fields")
        )
        .join(line_stats, "file_id", "left")
        .groupBy("file_id", "file_path", "header_fields")
        .agg(
            F.sum("lines").alias("line_count"),
            F.sum(F.when(field_count.isNull(), F.col("lines"))).alias("blank_lines"),
            F.sum(F.when(field_count < expected_count, F.col("lines"))).alias(
                "short_lines"
            ),
            F.sum(F.when(field_count > expected_count, F.col("lines"))).alias(
                "long_lines"
            ),
            F.sum("quoted").alias("quoted_lines"),
            F.sum(F.when(field_count.isNotNull(), F.col("repeated"))).alias(
                "repeated_lines"
            ),
            F.max("longest").alias("longest_line"),
        )
        .fillna(0)
    )


def diff_redelivered_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Diff each redelivered file against the first delivery of its path, as multisets of lines."""
    path_window = Window.partitionBy("file_path")
    ordered_window = path_window.orderBy("delivery_no")
    versions = (
        files.withColumn("deliveries", F.count("*").over(path_window))
        .filter(F.col("deliveries") > 1)
        .select(
            "file_id",
            "file_path",
            F.first("file_id").over(ordered_window).alias("first_file_id"),
            (F.col("header_text") != F.first("header_text").over(ordered_window)).alias(
                "header_changed"
            ),
        )
    )
    is_first_delivery = F.col("file_id") == F.col("first_file_id")

    def get_first_delivery_value(metric: str, *partition_columns: str) -> Column:
        # Each window partition holds at most one row per delivery of the path.
        first_value = F.when(is_first_delivery, F.col(metric)).otherwise(0)
        return F.max(first_value).over(
            Window.partitionBy("first_file_id", *partition_columns)
        )

    totals = (
        join_lookup(lines, versions.select("file_id", "first_file_id"), "file_id")
        .groupBy("first_file_id", "line_text", "file_id")
        .count()
        .withColumn(
            "shared", F.least("count", get_first_delivery_value("count", "line_text"))
        )
        .groupBy("file_id")
        .agg(F.sum("count").alias("lines"), F.sum("shared").alias("shared"))
    )
    added = F.col("lines") - F.col("shared")
    removed = F.col("first_lines") - F.col("shared")
    return (
        versions.join(totals, "file_id", "left")
        .fillna(0, ["lines", "shared"])
        .withColumn("first_lines", get_first_delivery_value("lines"))
        .filter(~is_first_delivery)
        .select(
            *versions.columns,
            added.alias("lines_added"),
            removed.alias("lines_removed"),
            (~F.col("header_changed") & (added == 0) & (removed == 0)).alias(
                "identical"
            ),
        )
    )
