"""Read WARC records directly from ZIP packages (WACZ) without extracting them.

``read_index`` builds one row per record from the ZIP directories and CDXJ indexes. Filter those
rows to reduce I/O. ``read_records`` then fetches only their byte ranges, using any number of tasks
per package. A corrupt package fails the job with an error naming it, to prevent silent data loss.
"""

import gzip
import io
import zlib
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from reelfeed.filesystem import Location, escape_glob_path
from reelfeed.llm.columns import column, pack, unpack
from reelfeed.llm.warc_format import (
    PAGE_ID_FIELD,
    REVISIT,
    parse_index_line,
    parse_records,
    split_block,
)
from reelfeed.llm.zip_directory import STORED, Member, open_range, read_directory
from reelfeed.operators.joins import join_lookup
from reelfeed.scratch import as_table
from reelfeed.task_files import resolve_filesystem

# Approximate number of package bytes read per task.
SPLIT_BYTES = 16 << 20

INDEX_SCHEMA = pa.schema(
    [(name, pa.string()) for name in ("package", "member", "url", "mime", "digest")]
    + [("offset", pa.int64()), ("length", pa.int64())]
)

# Maps output columns to the WARC headers they are read from.
_FIELD_COLUMNS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "page_id": PAGE_ID_FIELD.lower(),
    "url": "warc-target-uri",
    "date": "warc-date",
    "stated_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
}
RECORD_SCHEMA = pa.schema(
    [(name, pa.string()) for name in ("package", *_FIELD_COLUMNS, "http_head")]
    + [("payload", pa.binary())]
)

_ARCHIVE_SUFFIXES = (".warc", ".warc.gz")
_INDEX_SUFFIXES = (".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz")
_BATCH_ROWS, _BATCH_BYTES = 4096, 4 << 20


def read_index(spark: SparkSession, path: str | Location) -> DataFrame:
    """Read the indexes of a directory's ``.wacz`` files as ``INDEX_SCHEMA`` rows.

    Offsets are relative to the start of the package. An unindexed archive gets a single row with
    a null URL that covers all of its records.
    """

    def read_index_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for package in batch["path"].to_pylist():
                with _open_package(package) as file:
                    rows = _iter_index_rows(package, file)
                    while chunk := list(islice(rows, _BATCH_ROWS)):
                        yield _to_record_batch(chunk, INDEX_SCHEMA)

    input_dir = escape_glob_path(Location(spark, path).resolved())
    packages_df = (
        spark.read.format("binaryFile")
        .load(input_dir, pathGlobFilter="*.wacz")
        .select("path")
    )
    return as_table(
        packages_df.mapInArrow(read_index_batches, from_arrow_schema(INDEX_SCHEMA))
    )


def read_records(index_df: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Read the indexed records as ``RECORD_SCHEMA`` rows, ignoring duplicate index entries.

    Missing headers become null. Payloads are read in full and are empty for revisit records.
    """

    def fetch_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranges = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for package, package_ranges in groupby(ranges, itemgetter(0)):
            with _open_package(package) as file:
                yield from _iter_record_batches(
                    _record_row(package, headers, block)
                    for offset, length in _merge_ranges(package_ranges)
                    for headers, block in parse_records(
                        _decompress_if_gzipped(open_range(file, offset, length))
                    )
                )

    # Set the partition count explicitly: AQE would size tasks by the tiny index, not the data read.
    total_bytes = index_df.agg(F.sum("length")).first()[0] or 0
    num_partitions = max(
        index_df.sparkSession.sparkContext.defaultParallelism,
        total_bytes // split_bytes,
    )
    return (
        index_df.select("package", "offset", "length")
        .repartitionByRange(num_partitions, "package", "offset")
        .sortWithinPartitions("package", "offset")
        .mapInArrow(fetch_records, from_arrow_schema(RECORD_SCHEMA))
    )


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Add an ``original`` struct containing ``columns`` from the record each revisit refers to.

    It is null for non-revisit records and for revisits whose original is missing from the input.
    An original may have any number of revisits. The input is scanned three times, so persist it
    if it is expensive to compute.
    """
    original_id = F.when(F.col("record_type") == REVISIT, F.col("refers_to"))
    referenced_ids_df = records.select(original_id.alias("key")).distinct()
    originals_df = (
        records.select("record_id", F.struct(*map(column, columns)))
        .toDF("key", "found")
        .join(referenced_ids_df, "key", "left_semi")
        .dropDuplicates(["key"])
    )
    # Non-revisit records join on their own ID to avoid skew: null keys would all go to one task.
    packed_df = pack(
        records,
        key=F.coalesce(original_id, "record_id"),
        is_revisit=original_id.isNotNull(),
    )
    original = F.when(F.col("is_revisit"), F.col("found"))
    return unpack(
        join_lookup(packed_df, originals_df, "key", "left"), original=original
    )


@contextmanager
def _open_package(package: str) -> Iterator[pa.NativeFile]:
    filesystem, fs_path = resolve_filesystem(package)
    try:
        with filesystem.open_input_file(fs_path) as file:
            yield file
    except (ValueError, KeyError, EOFError, gzip.BadGzipFile, zlib.error) as error:
        raise ValueError(f"cannot read the package {package}: {error!r}") from error


def _iter_index_rows(package: str, file: pa.NativeFile) -> Iterator[tuple]:
    members = list(read_directory(file))
    archives = {
        _archive_name(member): member
        for member in members
        if member.name.endswith(_ARCHIVE_SUFFIXES)
    }
    data_offsets = {name: member.data_offset(file) for name, member in archives.items()}
    unindexed_archives = dict(archives)
    for index in (
        member for member in members if member.name.endswith(_INDEX_SUFFIXES)
    ):
        for entry in filter(
            None, map(parse_index_line, _decompress_if_gzipped(index.open(file)))
        ):
            name, offset, length = (
                entry["filename"],
                int(entry["offset"]),
                int(entry["length"]),
            )
            if not 0 <= offset <= offset + length <= archives[name].stored_size:
                raise ValueError(f"the index points outside of {name}")
            unindexed_archives.pop(name, None)
            metadata = map(entry.get, ("url", "mime", "digest"))
            yield package, name, *metadata, data_offsets[name] + offset, length
    for name, member in unindexed_archives.items():
        yield package, name, None, None, None, data_offsets[name], member.stored_size


def _archive_name(member: Member) -> str:
    """Return the archive's filename as it appears in index entries."""
    if member.method != STORED:
        raise ValueError(
            f"{member.name} is compressed as a whole, so its records have no ranges"
        )
    return member.name.removeprefix("archive/")


def _record_row(package: str, headers: dict[str, str], block: bytes) -> tuple:
    return (
        package,
        *map(headers.get, _FIELD_COLUMNS.values()),
        *split_block(headers, block),
    )


def _decompress_if_gzipped(stream: io.BufferedReader) -> io.BufferedIOBase:
    return (
        gzip.GzipFile(fileobj=stream)
        if stream.peek(2).startswith(b"\x1f\x8b")
        else stream
    )


def _merge_ranges(ranges: Iterable[tuple[str, int, int]]) -> Iterator[tuple[int, int]]:
    """Merge adjacent or overlapping ranges into (offset, length) pairs. Input must be sorted."""
    start = end = 0
    for _, offset, length in ranges:
        if offset > end:
            if end > start:
                yield start, end - start
            start = offset
        end = max(end, offset + length)
    yield start, end - start


def _iter_record_batches(records: Iterable[tuple]) -> Iterator[pa.RecordBatch]:
    chunk, payload_bytes = [], 0
    for record in records:
        chunk.append(record)
        payload_bytes += len(record[-1])
        if len(chunk) == _BATCH_ROWS or payload_bytes >= _BATCH_BYTES:
            yield _to_record_batch(chunk, RECORD_SCHEMA)
            chunk, payload_bytes = [], 0
    if chunk:
        yield _to_record_batch(chunk, RECORD_SCHEMA)


def _to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(list(zip(*rows)), schema)
