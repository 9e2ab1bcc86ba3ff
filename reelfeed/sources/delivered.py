"""Discover delivered files and inspect their headers and compression on the executors.

A file too large for one writer may be delivered as a multipart file: a folder of the same name
containing consecutive chunks of its lines, ordered by name, and an empty ``_PARTS`` marker.
"""

from __future__ import annotations

import io
import logging
import posixpath
import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyarrow import fs
from pyspark.sql import SparkSession

from reelfeed.filesystem import Location, is_hidden
from reelfeed.schemas import SOURCE_COLUMN
from reelfeed.task_files import resolve_filesystem, estimate_task_count

logger = logging.getLogger(__name__)

TSV_SUFFIX = ".tsv"
PARTS_MARKER = "_PARTS"

# Detect compression from magic bytes, since file names do not indicate it.
COMPRESSION_SIGNATURES = {"gzip": rb"\x1f\x8b", "bz2": rb"BZh[1-9]1AY&SY"}


@dataclass(frozen=True)
class InputFile:
    """An input file and the source path to attach to its records.

    An entry discovered in a folder, rather than listed explicitly, may be a subfolder.
    """

    source: str
    location: Location
    is_listed: bool = True


@dataclass(frozen=True)
class FilePart:
    location: Location
    compression: str | None


@dataclass(frozen=True)
class TsvFile:
    """Metadata for a readable input file. ``file_no`` is its index in the input list.

    The record count and repeated header count are populated when the file is scanned.
    """

    file_no: int
    source: str
    parts: tuple[FilePart, ...]
    header: str
    records: int | None = None
    header_repeats: int | None = None

    @property
    def places(self) -> dict[str, int]:
        """Map each field name to its 1-based column index. Index 0 is the source column."""
        columns = enumerate(self.header.split("\t"), 1)
        return {name: index for index, name in columns if name != SOURCE_COLUMN} | {
            SOURCE_COLUMN: 0
        }


def resolve_inputs(
    spark: SparkSession,
    files: Iterable[str] = (),
    folder: str | None = None,
    base_dir: str | Location | None = None,
) -> list[InputFile]:
    """Return the explicitly listed files, followed by the folder's top-level ``.tsv`` entries.

    A file that is both listed and in the folder is read twice. If ``base_dir`` is set, paths are
    relative to it, and an empty folder name refers to ``base_dir`` itself.
    """

    def resolve_location(path: str) -> Location:
        return Location(
            spark, path if base_dir is None else f"{base_dir}/{path}"
        ).resolved()

    inputs = [InputFile(path, resolve_location(path)) for path in files]
    if folder is not None:
        input_dir = resolve_location(folder)
        if not input_dir.is_folder():
            raise NotADirectoryError(str(input_dir))
        names = (name for name in input_dir.names() if name.endswith(TSV_SUFFIX))
        inputs += [
            InputFile(posixpath.join(folder, name), input_dir / name, False)
            for name in names
        ]
    return inputs


def open_files(
    spark: SparkSession, inputs: Sequence[InputFile]
) -> tuple[list[TsvFile], list[int]]:
    """Read headers of any length. Return the readable files and the indices of logged failures."""
    paths = [str(input_file.location.resolved()) for input_file in inputs]
    results_rdd = spark.sparkContext.parallelize(
        paths, estimate_task_count(spark, len(paths))
    ).map(_try_open)
    files, failed_indices = [], []
    for file_no, (input_file, result) in enumerate(
        zip(inputs, results_rdd.collect(), strict=True)
    ):
        if not isinstance(result, Exception):
            header, part_codecs = result
            parts = [
                FilePart(input_file.location / n if n else input_file.location, codec)
                for n, codec in part_codecs
            ]
            files.append(TsvFile(file_no, input_file.source, tuple(parts), header))
        elif input_file.is_listed or not isinstance(result, IsADirectoryError):
            logger.error("cannot read %s: %s", input_file.source, result)
            failed_indices.append(file_no)
    return files, failed_indices


def _try_open(path: str) -> tuple[str, list[tuple]] | Exception:
    """Return the header and each part's name and codec, or the read error.

    A regular file has a single part with an empty name.
    """
    filesystem, fs_path = resolve_filesystem(path)
    try:
        names = _list_part_names(filesystem, fs_path)
        paths = [f"{fs_path}/{name}" if name else fs_path for name in names]
        codecs = [_detect_compression(filesystem, part) for part in paths]
        header = _read_first_line(filesystem, paths[0], codecs[0]) if paths else ""
    except (OSError, UnicodeDecodeError) as error:
        return error
    return header, list(zip(names, codecs, strict=True))


def _list_part_names(filesystem: fs.FileSystem, path: str) -> list[str]:
    file_type = filesystem.get_file_info(path).type
    if file_type == fs.FileType.NotFound:
        raise FileNotFoundError("no such file, as far as the executors can see")
    if file_type != fs.FileType.Directory:
        return [""]
    names = sorted(
        entry.base_name for entry in filesystem.get_file_info(fs.FileSelector(path))
    )
    if PARTS_MARKER not in names:
        raise IsADirectoryError("is a folder")
    return [name for name in names if not is_hidden(name)]


def _detect_compression(filesystem: fs.FileSystem, path: str) -> str | None:
    with filesystem.open_input_stream(path, compression=None) as stream:
        magic_bytes = stream.read(16)
    return next(
        (
            codec
            for codec, pattern in COMPRESSION_SIGNATURES.items()
            if re.match(pattern, magic_bytes)
        ),
        None,
    )


def _read_first_line(
    filesystem: fs.FileSystem, path: str, compression: str | None
) -> str:
    # Latin-1 preserves the raw bytes, so only the first line has to be valid UTF-8.
    with io.TextIOWrapper(
        filesystem.open_input_stream(path, compression), "latin-1"
    ) as stream:
        return (
            stream.readline().removesuffix("\n").encode("latin-1").decode("utf-8-sig")
        )
