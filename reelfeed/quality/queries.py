"""Data quality audit entry points that run against a directory of recorded tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelfeed.quality import duplicates, files, keys, messages
from reelfeed.quality.profile import profile_text_columns
from reelfeed.sources.dataset import load_table, load_tables


def _load_both_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    bulk, live = (
        load_table(spark, data_dir, name).withColumn("topic", F.lit(name))
        for name in ("bulk_messages", "update_messages")
    )
    return bulk.union(live)


def tsv_shape_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each delivered file's lines that do not match its header or start a field with a quote."""
    return files.audit_file_structure(
        *load_tables(spark, data_dir, "tsv_files", "tsv_lines")
    )


def skipped_file_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff redeliveries against the original to show what the loader misses by skipping known names."""
    return files.diff_redelivered_files(
        *load_tables(spark, data_dir, "tsv_files", "tsv_lines")
    )


def message_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize both topics' messages by kind, showing what consumers would drop."""
    return messages.summarize_message_health(_load_both_topics(spark, data_dir))


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the fields that each source sends with those declared in the schemas."""
    return messages.profile_fields_by_source(
        load_table(spark, data_dir, "bulk_messages")
    )


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing offset ranges in the partitions of both topics."""
    return messages.find_offset_gaps(_load_both_topics(spark, data_dir))


def orphan_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find updates with no matching title and identify the keys that could be repaired."""
    return keys.find_orphan_keys(
        *load_tables(spark, data_dir, "rating_updates", "titles", "ratings")
    )


def catalog_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that would fan out to multiple catalog rows in a full replay."""
    return keys.find_fanout_keys(
        *load_tables(spark, data_dir, "titles", "ratings", "rating_updates")
    )


def dump_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every string column of the title and ratings dumps."""
    titles, ratings = (
        profile_text_columns(load_table(spark, data_dir, name)).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in ("titles", "ratings")
    )
    return titles.union(ratings).withColumn("column_name", F.lower("column_name"))


def duplicate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find works that appear in the catalog under multiple keys, along with the key to keep."""
    return duplicates.find_duplicate_works(
        *load_tables(spark, data_dir, "titles", "ratings")
    )


def title_typo_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of title names with the same type and year and an edit distance of 1."""
    return duplicates.find_typo_matches(load_table(spark, data_dir, "titles"))


def title_alias_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster remakes and translations that are linked by shared names."""
    return duplicates.cluster_titles_by_alias(load_table(spark, data_dir, "titles"))
