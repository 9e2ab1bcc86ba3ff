"""Restore recorded inputs to their original format so jobs can reprocess them.

Line tables become files and archives, and message tables become streams. Executors write every
row unmodified.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import groupby
from time import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelfeed.filesystem import Location, is_hidden, escape_glob_path
from reelfeed.sinks.tables import Table
from reelfeed.sources.archives import archive_table
from reelfeed.sources.delivered import PARTS_MARKER, InputFile

# Recorded data is sorted by time, so only a few tasks write each batch. Split their output into
# enough files for all cores to read in parallel, while avoiding small files.
REPLAY_FILES_PER_CORE = 8
MIN_ROWS_PER_FILE = 10_000


@dataclass(frozen=True)
class DeliveredFile:
    """A recorded file and the drop folder it was restored to."""

    file_id: int
    delivery_no: int
    file_path: str
    drop_folder: Location

    def as_input(self) -> InputFile:
        return InputFile(self.file_path, self.drop_folder / self.file_path)


def restore_files(
    files_df: DataFrame, lines_df: DataFrame, folder: Location
) -> list[DeliveredFile]:
    """Write one drop folder per delivery and return the files in delivery order.

    Lines are range-partitioned, so a file that spans several partitions is written by several
    tasks and restored as a multipart file.
    """
    manifest = sorted(files_df.select("delivery_no", "file_id", "file_path").collect())
    for _, _, file_path in manifest:
        if {"", ".", ".."} & set(file_path.split("/")):
            raise ValueError(f"not a plain path inside the drop folder: {file_path!r}")

    headers_df = files_df.select("file_id", F.lit(None).alias("line_no"), "header_text")
    data_lines_df = lines_df.select("file_id", "line_no", "line_text")
    sorted_df = (
        data_lines_df.filter(
            F.col("file_id").isin([file_id for _, file_id, _ in manifest])
        )
        .union(headers_df)
        .repartitionByRange("file_id", "line_no")
        .sortWithinPartitions("file_id", "line_no")
    )
    restored_files = []
    with folder.pending_folder() as staging_dir:
        staged_path = staging_dir / "lines"
        sorted_df.drop("line_no").write.partitionBy("file_id").text(str(staged_path))
        for delivery_no, file_id, file_path in manifest:
            drop_folder = folder / f"delivery-{delivery_no}"
            _move_file(staged_path / f"file_id={file_id}", drop_folder / file_path)
            restored_files.append(
                DeliveredFile(file_id, delivery_no, file_path, drop_folder)
            )
    return restored_files


def _move_file(parts_folder: Location, target: Location) -> None:
    parts = [name for name in parts_folder.names() if not is_hidden(name)]
    if len(parts) == 1:
        (parts_folder / parts[0]).move_to(target)
    else:
        (parts_folder / PARTS_MARKER).touch()
        parts_folder.move_to(target)


def group_by_delivery(
    files: Iterable[DeliveredFile],
) -> list[tuple[Location, dict[str, DeliveredFile]]]:
    """Group ``restore_files`` output into (drop folder, files by path) pairs, earliest first."""
    deliveries = [
        list(group) for _, group in groupby(files, lambda file: file.delivery_no)
    ]
    return [
        (group[0].drop_folder, {f.file_path: f for f in group}) for group in deliveries
    ]


def restore_archive(lines_df: DataFrame, path: Location) -> Table:
    """Write recorded archive lines as a JSON Lines archive."""
    archive = archive_table(lines_df.sparkSession, path)
    archive.append(lines_df.select("line_text"))
    return archive


def replay_topic(messages: DataFrame, folder: Location) -> DataFrame:
    """Stream recorded messages, one micro-batch per ``batch_no``, in ascending order."""
    return replay(messages, F.col("batch_no"), folder)


def replay_update_log(updates: DataFrame, folder: Location) -> DataFrame:
    """Stream the update log in arrival order, one micro-batch per calendar week."""
    next_monday = F.next_day(F.col("received_at").cast("date"), "Monday")
    return replay(updates, F.unix_date(next_monday), folder)


def replay(df: DataFrame, batch_key: Column, folder: Location) -> DataFrame:
    """Stream the rows, one micro-batch per value of the integer ``batch_key``, in ascending order.

    The file source reads a fixed number of files per trigger, oldest first, so batches are padded
    with empty files to the same file count and given increasing modification times. An empty
    input produces one empty batch.
    """
    writer = df.withColumn("replay_batch", batch_key).write.partitionBy("replay_batch")
    target_file_count = (
        REPLAY_FILES_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    )
    rows_per_file = max(MIN_ROWS_PER_FILE, df.count() // target_file_count)
    writer.option("maxRecordsPerFile", rows_per_file).parquet(str(folder))
    partitions = [name for name in folder.names() if name.startswith("replay_batch=")]
    partitions.sort(key=lambda name: int(name.removeprefix("replay_batch=")))
    batch_files = {
        partition: [
            name for name in (folder / partition).names() if not is_hidden(name)
        ]
        for partition in partitions or ["replay_batch=0"]
    }
    files_per_batch = max(1, *map(len, batch_files.values()))

    for mtime, (partition, names) in enumerate(
        batch_files.items(), int(time()) - len(batch_files)
    ):
        files = [folder / f"{partition}/{name}" for name in names]
        for padding_index in range(len(names), files_per_batch):
            files.append((folder / f"{partition}/empty-{padding_index}").touch())
        for file in files:
            file.set_modified(mtime * 1000)

    return (
        df.sparkSession.readStream.schema(df.schema)
        .options(recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch)
        .parquet(escape_glob_path(folder))
    )
