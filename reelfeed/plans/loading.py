"""Copy new files and directories from a landing directory to cluster storage."""

import logging
import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO

from pyarrow import fs
from pyspark.sql import SparkSession

from reelfeed.filesystem import Location
from reelfeed.task_files import TASKS_PER_CORE, resolve_filesystem, estimate_task_count

logger = logging.getLogger(__name__)

LOADED = "loaded"
SKIPPED = "skipped"

# A multiple of common HDFS block sizes, so that concatenated chunks leave no partial blocks.
PIECE_BYTES = 256 << 20
BUFFER_BYTES = 8 << 20

# File systems that let multiple tasks write to the same file at different offsets.
IN_PLACE_SCHEMES = ("file:",)

# (relative path, start offset, end offset, whether the chunk covers the whole file)
FileChunk = tuple[str, int, int, bool]


def load_new_entries(
    spark: SparkSession, source: str | Location, target: str | Location
) -> dict[str, str]:
    """Copy each file or directory that is missing from the target. Returns each entry's status.

    Only names are compared: an existing entry is skipped even if its content has changed. The
    executors list, copy and verify the files, and raise an error if they cannot access both
    directories. Entries are staged next to the target and renamed into it once all are complete,
    so an interrupted run leaves no partial entries and the next run loads what is still missing.
    """
    source, target = Location(spark, source), Location(spark, target)
    if not source.is_folder():
        raise NotADirectoryError(str(source))
    # Tasks access the files through Arrow, which does not support Hadoop mount tables.
    source, target = source.resolved(), target.make_folder().resolved()
    existing_names = set(target.names())
    statuses = {
        name: SKIPPED if name in existing_names else LOADED for name in source.names()
    }

    if new_entries := [name for name, status in statuses.items() if status == LOADED]:
        with target.parent.pending_folder() as staging_dir:
            copies, work = (
                (staging_dir / name).make_folder() for name in ("entries", "pieces")
            )
            _copy_entries(new_entries, source, copies, work)
            for name in new_entries:
                (copies / name).move_to(target / name)

    for name, status in statuses.items():
        logger.info("%s %s", status, name)
    return statuses


def _copy_entries(
    names: list[str], source: Location, copies: Location, work: Location
) -> None:
    """Copy entries in chunks, splitting large files across tasks if the file system allows it."""
    in_place = str(work).startswith(IN_PLACE_SCHEMES)
    can_split = in_place or work.can_concatenate()
    copier = _Copier(str(source), str(copies), str(work), in_place, can_split)
    sc = work.spark.sparkContext
    unmerged_chunks = (
        sc.parallelize(names, estimate_task_count(work.spark, len(names)))
        .flatMap(copier.pieces_of)
        .keyBy(itemgetter(0, 1))
        .partitionBy(TASKS_PER_CORE * sc.defaultParallelism)
        .values()
        .flatMap(copier.copy)
    )
    for path, chunks in groupby(sorted(unmerged_chunks.collect()), itemgetter(0)):
        first_chunk, *remaining_chunks = (work / name for *_, name in chunks)
        first_chunk.concatenate(remaining_chunks)
        first_chunk.move_to(copies / path)


@dataclass(frozen=True)
class _Copier:
    """Executor-side logic for listing files and copying their chunks."""

    source: str
    copies: str
    work: str
    in_place: bool
    can_split: bool

    def pieces_of(self, name: str) -> Iterator[FileChunk]:
        """Create an entry's destination directories and split its files into chunks."""
        (source_fs, source_dir), (dest_fs, dest_dir) = _resolve_filesystem(
            self.source
        ), _resolve_filesystem(self.copies)
        entries = [source_fs.get_file_info(f"{source_dir}/{name}")]
        if entries[0].type == fs.FileType.Directory:
            entries += source_fs.get_file_info(
                fs.FileSelector(entries[0].path, recursive=True)
            )
        for entry in entries:
            path = entry.path.removeprefix(f"{source_dir}/")
            if entry.type == fs.FileType.Directory:
                dest_fs.create_dir(f"{dest_dir}/{path}")
            elif not entry.is_file:
                raise FileNotFoundError(
                    f"{entry.path} is gone, or is not a regular file"
                )
            elif self.can_split and entry.size > PIECE_BYTES:
                # The first chunk is empty: file systems differ on whether concat keeps its bytes.
                offsets = [0, *range(0, entry.size, PIECE_BYTES), entry.size]
                yield from (
                    (path, start, end, False)
                    for start, end in zip(offsets, offsets[1:])
                )
            else:
                yield path, 0, entry.size, True

    def copy(self, chunk: FileChunk) -> Iterator[tuple]:
        """Copy a chunk. If it still needs concatenating, yield it with its temporary file name.

        A task retry may overlap with an earlier attempt. For in-place writes, both write the same
        bytes to the same offsets; otherwise each attempt writes to its own temporary file.
        """
        path, start, end, is_whole_file = chunk
        dest_fs, dest_dir = _resolve_filesystem(self.copies)
        if self.in_place:
            with open(
                os.open(f"{dest_dir}/{path}", os.O_WRONLY | os.O_CREAT, 0o666), "wb"
            ) as writer:
                writer.seek(start)
                self._transfer(path, start, end, writer)
            return
        temp_name, (_, work_dir) = uuid.uuid4().hex, resolve_filesystem(self.work)
        with dest_fs.open_output_stream(
            f"{work_dir}/{temp_name}", compression=None
        ) as writer:
            self._transfer(path, start, end, writer)
        if is_whole_file:
            dest_fs.move(f"{work_dir}/{temp_name}", f"{dest_dir}/{path}")
        else:
            yield path, start, end, temp_name

    def _transfer(self, path: str, start: int, end: int, writer: BinaryIO) -> None:
        source_fs, source_dir = _resolve_filesystem(self.source)
        with source_fs.open_input_file(f"{source_dir}/{path}") as reader:
            for offset in range(start, end, BUFFER_BYTES):
                length = min(BUFFER_BYTES, end - offset)
                if writer.write(reader.read_at(length, offset)) != length:
                    raise OSError(f"{path} has shrunk while it was being copied")


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    filesystem, path = resolve_filesystem(folder)
    if isinstance(filesystem, fs.LocalFileSystem) and not os.path.isdir(path):
        raise OSError(
            f"an executor cannot see {folder}; it must be on a store that all share"
        )
    return filesystem, path
