"""Write pages as WARC records to indexed ZIP packages in the WACZ layout."""

import hashlib
import json
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import chain, islice

import pyarrow as pa
from pyarrow.fs import FileType
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelfeed.filesystem import Location
from reelfeed.llm.columns import column, nulls_last, text_or_empty, valid_text
from reelfeed.llm.warc_format import (
    IDENTICAL_PAYLOAD,
    PAGE_ID_FIELD,
    RESPONSE,
    REVISIT,
    escape_field_value,
    format_index_line,
    format_record,
)
from reelfeed.llm.zip_directory import DEFLATED, STORED
from reelfeed.operators.joins import join_lookup
from reelfeed.scratch import as_table
from reelfeed.task_files import resolve_filesystem

# Below this size, a revisit record would take more space than the payload it replaces.
MIN_REVISIT_BYTES = 100

# Tasks roll over to a new package after this many records, bounding the in-memory index sort.
PACKAGE_RECORDS = 100_000

GZIP_LEVEL = 3

_ARCHIVE_NAME = "data.warc.gz"
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_ROWS_PER_BATCH = 64


def write_packages(
    pages: DataFrame,
    path: str | Location,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    package_records: int = PACKAGE_RECORDS,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per row to ``.wacz`` files in a new directory, published once complete.

    The payload is the full HTML in UTF-8, with null treated as empty. Identical payloads of at
    least ``min_revisit_bytes`` are deduplicated: all rows with the smallest ID (nulls last) become
    response records and the rest become revisits. A null or empty URL becomes ``about:blank``, and
    the page ID header is omitted for null IDs. Other columns are not read. Empty input produces an
    empty directory.

    Each task attempt writes to unique filenames, and only packages listed in Spark's committed
    task output are published, so retries never duplicate records.
    """
    target = Location(pages.sparkSession, path)
    if target.exists():
        raise FileExistsError(str(target))
    captured_at_utc = (captured_at or datetime.now()).astimezone(timezone.utc)
    date = captured_at_utc.strftime("%Y-%m-%dT%H:%M:%SZ")
    records_df = _plan_records(pages, id_col, url_col, html_col, min_revisit_bytes)

    with target.parent.pending_folder() as staging_dir:
        attempts_dir = str((staging_dir / "attempts").make_folder().resolved())
        complete_dir = str((staging_dir / "complete").make_folder().resolved())

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = _iter_rows(batches)
            for first_row in rows:
                name = f"{uuid.uuid4().hex}.wacz"
                package_rows = chain([first_row], islice(rows, package_records - 1))
                _write_package(f"{attempts_dir}/{name}", package_rows, date)
                yield pa.record_batch({"name": [name]})

        committed_df = as_table(records_df.mapInArrow(write_partition, "name string"))
        committed_df.foreach(
            lambda row: _rename_idempotently(
                f"{attempts_dir}/{row.name}", f"{complete_dir}/{row.name}"
            )
        )
        (staging_dir / "complete").move_to(target)


def _plan_records(
    pages: DataFrame, id_col: str, url_col: str, html_col: str, min_revisit_bytes: int
) -> DataFrame:
    """Compute each page's payload digest, record ID and, for revisits, ``original`` reference."""
    payload = text_or_empty(html_col).cast("binary")
    records_df = pages.select(
        nulls_last(column(id_col)).alias("id"),
        F.coalesce(
            F.nullif(valid_text(url_col), F.lit("")), F.lit("about:blank")
        ).alias("url"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
    ).withColumn("record_id", _record_id(F.to_json(F.struct("id", "url", "digest"))))
    originals_df = (
        records_df.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.min(F.struct("id", "record_id", "url")).alias("first"),
            F.count("*").alias("copies"),
        )
        .filter(F.col("copies") > 1)
        .drop("copies")
    )
    return join_lookup(records_df, originals_df, "digest", "left").select(
        F.col("id.value").cast("string").alias("page_id"),
        *("record_id", "url", "payload", "digest"),
        F.when(F.col("id") != F.col("first.id"), F.col("first").dropFields("id")).alias(
            "original"
        ),
    )


def _record_id(identity: Column) -> Column:
    """Build a name-based UUID so a revisit can reference its response before either is written."""
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(
        F.md5(identity), uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS_PER_BATCH):
            yield from batch.slice(start, _ROWS_PER_BATCH).to_pylist()


def _write_package(path: str, rows: Iterable[dict], date: str) -> None:
    """Write a WACZ package, gzipping each record in an uncompressed ZIP member for range reads."""
    index_lines = []
    pages = [{"format": "json-pages-1.0", "id": "pages", "title": "All Pages"}]

    def iter_compressed_records() -> Iterator[bytes]:
        offset = 0
        for row in rows:
            url = escape_field_value(row["url"])
            compressor = zlib.compressobj(GZIP_LEVEL, wbits=16 + zlib.MAX_WBITS)
            data = compressor.compress(_record(row, url, date)) + compressor.flush()
            mime = "warc/revisit" if row["original"] else "text/html"
            metadata = {
                "mime": mime,
                "status": 200,
                "digest": f"sha256:{row['digest']}",
            }
            location = {
                "filename": _ARCHIVE_NAME,
                "offset": offset,
                "length": len(data),
            }
            index_lines.append(
                format_index_line(url, date, metadata | location).encode()
            )
            pages.append({"url": url, "ts": date})
            offset += len(data)
            yield data

    filesystem, fs_path = resolve_filesystem(path)
    with (
        filesystem.open_output_stream(
            fs_path, compression=None, buffer_size=1 << 20
        ) as stream,
        zipfile.ZipFile(stream, "w") as package,
    ):
        archive_resource = _write_member(
            package, f"archive/{_ARCHIVE_NAME}", iter_compressed_records(), STORED
        )
        page_lines = (f"{json.dumps(page)}\n".encode() for page in pages)
        resources = [
            archive_resource,
            _write_member(package, "indexes/index.cdxj", sorted(index_lines), DEFLATED),
            _write_member(package, "pages/pages.jsonl", page_lines, DEFLATED),
        ]
        manifest = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        package.writestr("datapackage.json", json.dumps(manifest))


def _write_member(
    package: zipfile.ZipFile, name: str, chunks: Iterable[bytes], method: int
) -> dict:
    """Stream a ZIP member into the package and return its manifest entry."""
    entry = zipfile.ZipInfo(name)
    digest = hashlib.sha256()
    entry.compress_type = method
    with package.open(entry, "w", force_zip64=True) as member:
        for chunk in chunks:
            member.write(chunk)
            digest.update(chunk)
    checksum = f"sha256:{digest.hexdigest()}"
    return {
        "name": name.split("/")[-1],
        "path": name,
        "hash": checksum,
        "bytes": entry.file_size,
    }


def _record(row: dict, url: str, date: str) -> bytes:
    original = row["original"]
    headers = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": row["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha256:{row['digest']}",
        PAGE_ID_FIELD: row["page_id"] and escape_field_value(row["page_id"]),
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = _HTTP_HEAD.format(len(row["payload"])).encode()
    if not original:
        return format_record(headers, http_header + row["payload"])
    revisit_headers = {
        "WARC-Profile": IDENTICAL_PAYLOAD,
        "WARC-Refers-To": original["record_id"],
        "WARC-Refers-To-Target-URI": escape_field_value(original["url"]),
        "WARC-Refers-To-Date": date,
    }
    return format_record(headers | revisit_headers, http_header)


def _rename_idempotently(source: str, target: str) -> None:
    """Rename a file, succeeding if another attempt of this task has already renamed it."""
    (filesystem, source_path), (_, target_path) = resolve_filesystem(
        source
    ), resolve_filesystem(target)
    try:
        filesystem.move(source_path, target_path)
    except OSError:
        if filesystem.get_file_info(target_path).type != FileType.File:
            raise
