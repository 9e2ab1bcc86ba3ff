"""Append-only JSON Lines archives with one envelope per line, one archive per source file name."""

from collections.abc import Sequence
from hashlib import sha256
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelfeed.filesystem import Location, escape_glob_path
from reelfeed.functions.messages import ARCHIVE_SUFFIX
from reelfeed.functions.text import one_line
from reelfeed.operators.envelopes import flatten
from reelfeed.operators.ordered import BLOCK, SERIAL, number_rows_in_blocks
from reelfeed.sinks.tables import Table, commit_order
from reelfeed.sources.listings import join_listing

# Dead-letter archive for messages that cannot be routed.
REJECTED = "rejected"

# File systems allow 255 bytes per name; reserve some for the partition column prefix.
MAX_FOLDER_NAME_BYTES = 240

# Longer names are hashed to get the folder name, and the full name is stored in a file.
# Percent-encoding never produces this prefix, so these folders cannot collide with other archives.
DIGEST_PREFIX = "sha256@"
NAME_FILE = "_NAME"


def archive_table(spark: SparkSession, path: str | Location) -> Table:
    """Return the archive at ``path`` as a table with a single ``line_text`` column."""
    return Table(spark, path, "line_text string", "text")


def read_lines(spark: SparkSession, path: str | Location) -> DataFrame:
    """Read ``line_text`` from an archive folder or a single JSON Lines file."""
    location = Location(spark, path)
    if location.is_folder():
        return archive_table(spark, location).read()
    if not location.exists():
        raise FileNotFoundError(f"no archive at {location}")
    return spark.read.schema("line_text string").text(escape_glob_path(location))


def read_records(
    spark: SparkSession, path: str | Location, fields: Sequence[str]
) -> DataFrame:
    """Read the given fields from every record in an archive, skipping malformed lines."""
    return flatten(read_lines(spark, path), fields, "line_text").select(*fields)


def with_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Add ``line_no`` in append order. The input must be read directly from an archive."""
    split_key = F.struct(
        commit_order(), "_metadata.file_path", "_metadata.file_block_start"
    )
    keyed_df = lines_df.select(
        "line_text",
        split_key.alias(BLOCK),
        F.monotonically_increasing_id().alias(SERIAL),
    )
    return number_rows_in_blocks(keyed_df, []).select(
        F.col("position").alias("line_no"), "line_text"
    )


class ArchiveFolder:
    """A folder with one subfolder per archive. Names are percent-encoded, or hashed if too long."""

    def __init__(self, spark: SparkSession, path: str | Location):
        self.spark = spark
        self.folder = Location(spark, path)
        self._archives: dict[str, Table] = {}

    def __getitem__(self, name: str) -> Table:
        if name not in self._archives:
            self._archives[name] = archive_table(
                self.spark, self.folder / _get_subfolder_name(name)
            )
        return self._archives[name]

    def of_file(self, file_name: str) -> Table:
        """Return the archive for the given source file name."""
        return self[file_name + ARCHIVE_SUFFIX]

    def names(self) -> list[str]:
        """Return the sorted names of all existing archives."""
        entries = self.folder.names()
        decoded_names = [
            unquote(n) for n in entries if n == REJECTED or n.endswith(ARCHIVE_SUFFIX)
        ]
        name_files = [
            self.folder / n / NAME_FILE for n in entries if n.startswith(DIGEST_PREFIX)
        ]
        return sorted([*decoded_names, *map(Location.read_text, name_files)])

    def append(self, lines_df: DataFrame, tag: str | None = None) -> None:
        """Append each ``line_text`` to the archive in ``archive_name``, creating it if needed.

        There is no shuffle, so a skewed source is still written by all tasks. Retrying with the
        same tag writes the remaining archives and skips those already committed.
        """
        name = F.col("archive_name")
        digest = F.concat(F.lit(DIGEST_PREFIX), F.sha2(name, 256))
        routed_df = lines_df.withColumn(
            "archive", F.when(_fits_folder_name_limit(name), name).otherwise(digest)
        )
        with self.folder.pending_folder() as staging_dir:
            staged_path = staging_dir / "lines"
            writer = routed_df.select(
                "archive", one_line("line_text").alias("line_text")
            ).write
            writer.partitionBy("archive").text(str(staged_path))
            partitions = {
                unquote(partition.removeprefix("archive=")): staged_path / partition
                for partition in staged_path.names()
                if partition.startswith("archive=")
            }
            if any(archive.startswith(DIGEST_PREFIX) for archive in partitions):
                long_names_df = (
                    lines_df.filter(~_fits_folder_name_limit(name))
                    .select(name)
                    .distinct()
                )
                for (long_name,) in long_names_df.collect():
                    self._create_named(long_name, staging_dir)
                    partitions[long_name] = partitions.pop(
                        _get_subfolder_name(long_name)
                    )
            for archive, partition in partitions.items():
                self[archive].adopt(partition, tag)

    def read(self) -> DataFrame:
        """Read ``archive_name`` and ``line_text`` from all archives in a single scan."""
        names = self.names()
        paths = [
            escape_glob_path(path) for name in names for path in self[name].paths()
        ]
        subfolder = F.get(
            F.split("_metadata.file_path", "/"), self.folder.uri.count("/") + 1
        )
        lines_df = self.spark.read.text(paths, recursiveFileLookup=True).select(
            subfolder.alias("subfolder"), F.col("value").alias("line_text")
        )
        name_lookup = [
            (self[name].folder.uri.rpartition("/")[2], name) for name in names
        ]
        joined_df = join_listing(
            lines_df, name_lookup, "subfolder string, archive_name string"
        )
        return joined_df.select("archive_name", "line_text")

    def _create_named(self, name: str, staging_dir: Location) -> None:
        """Atomically create the hashed folder for a long name, along with its ``NAME_FILE``."""
        folder = self[name].folder
        if not folder.exists():
            (staging_dir / folder.name / NAME_FILE).write_text(name).parent.move_to(
                folder
            )


def _get_subfolder_name(name: str) -> str:
    encoded_name = quote(name, safe=" ")
    if len(encoded_name) <= MAX_FOLDER_NAME_BYTES:
        return encoded_name
    return DIGEST_PREFIX + sha256(name.encode()).hexdigest()


def _fits_folder_name_limit(name: Column) -> Column:
    encoded_bytes = F.octet_length(F.regexp_replace(name, r"[\w.~ -]", ""))
    return F.octet_length(name) + 2 * encoded_bytes <= MAX_FOLDER_NAME_BYTES
