"""The URLs and pages in this file are synthetic, and some packages are intentionally corrupted."""

import gzip
import hashlib
import io
import json
import zipfile

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelfeed.llm import queries, warc_writer
from reelfeed.llm.warc_reader import read_index, read_records, resolve_revisits
from reelfeed.llm.warc_writer import write_packages
from reelfeed.llm.zip_directory import read_directory
from reelfeed.sources.listings import create_listing_df
from tests.llm.support import LONG_TEXT, run_reference_query, with_clashing_columns
from tests.support import assert_same_table, collect_sorted_rows

SCHEMA = "page_id bigint, url string, html string"
ZIP_MEMBERS = {"a.txt": b"stored", "é/b.bin": bytes(range(256)) * 999, "empty": b""}
WARC_LIKE_TEXT = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nPK\x05\x06"


def zipped(
    members: dict[str, bytes], deflate_suffixes=(".bin", ".cdxj"), comment: bytes = b""
) -> bytes:
    with zipfile.ZipFile(buffer := io.BytesIO(), "w") as package:
        package.comment = comment
        for name, content in members.items():
            method = (
                zipfile.ZIP_DEFLATED
                if name.endswith(deflate_suffixes)
                else zipfile.ZIP_STORED
            )
            package.writestr(name, content, method)
    return buffer.getvalue()


def read_zip_members(data: bytes) -> dict[str, bytes]:
    file = pa.BufferReader(data)
    return {member.name: member.open(file).read() for member in read_directory(file)}


def record(record_type: str, url: str, block: bytes) -> bytes:
    header = f"WARC/1.0\r\nwarc-type: {record_type}\r\nWARC-Target-URI: {url}\r\nX: a\r\n folded\r\n"
    return (
        f"{header}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


def create_pages_df(spark, count: int):
    rows = [
        (n, f"https://www.example.org/{n}", f"<p>{n % 7}</p>" * 20)
        for n in range(count)
    ]
    return create_listing_df(spark, rows, SCHEMA)


def test_finds_central_directory_when_comment_contains_eocd_signature():
    assert (
        read_zip_members(zipped(ZIP_MEMBERS, comment=b"PK\x05\x06" + b"x" * 40))
        == ZIP_MEMBERS
    )
    assert read_zip_members(zipped({})) == {}


def test_reads_zip64_sizes_offsets_and_counts(monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 3)
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    data = zipped(ZIP_MEMBERS)
    # Mimic a very large file: the standard end-of-central-directory record holds only overflow markers.
    assert read_zip_members(data[:-14] + b"\xff" * 12 + data[-2:]) == ZIP_MEMBERS


@pytest.mark.parametrize("damage", [slice(0), slice(-5), slice(9, None)])
def test_corrupt_central_directory_raises(damage):
    with pytest.raises(ValueError):
        read_zip_members(zipped(ZIP_MEMBERS)[damage])


def test_round_trip_matches_reference_query(spark, data_dir):
    pages = queries.read_table(spark, data_dir, "pages")
    expected = run_reference_query("web_archive_round_trip", pages=pages)
    assert_same_table(queries.web_archive_round_trip(spark, data_dir), expected)


@pytest.mark.parametrize("is_empty", [False, True], ids=["odd rows", "no rows"])
def test_edge_case_pages_match_reference_query(spark, as_if_large, tmp_path, is_empty):
    ids = [9, 3, 3, None, 12, 20, 21]
    payloads = ["é" * 50, "x" * 99, None, "", WARC_LIKE_TEXT * 3]
    urls = [
        None,
        "",
        "http://example.org/a b\r\nWARC-Type: revisit",
        "http://例.example/",
    ]
    rows = [(n, urls[(n or 0) % 4], html) for n in ids for html in payloads]
    rows += [(None, None, "y" * 100)] * 2 + [(-1, "x", LONG_TEXT), (1, "y", LONG_TEXT)]
    pages = create_listing_df(spark, [] if is_empty else rows, SCHEMA)
    with_clashing_columns(pages).write.parquet(f"{tmp_path}/pages.parquet")

    expected = run_reference_query("web_archive_round_trip", pages=pages)
    assert_same_table(queries.web_archive_round_trip(spark, str(tmp_path)), expected)


def test_packages_can_be_read_by_other_tools(spark, tmp_path):
    write_packages(
        create_pages_df(spark, 10).coalesce(1), str(tmp_path / "out"), package_records=4
    )

    counts = []
    for path in (tmp_path / "out").iterdir():
        with zipfile.ZipFile(path) as package:
            assert package.testzip() is None
            for resource in json.loads(package.read("datapackage.json"))["resources"]:
                digest = hashlib.sha256(package.read(resource["path"])).hexdigest()
                assert resource["hash"] == f"sha256:{digest}"
            assert package.read("indexes/index.cdxj").startswith(b"org,example)/")
            counts.append(
                gzip.decompress(package.read("archive/data.warc.gz")).count(b"WARC/1.1")
            )
    assert sorted(counts) == [2, 4, 4]
    with pytest.raises(FileExistsError):
        write_packages(create_pages_df(spark, 1), str(tmp_path / "out"))


def test_reads_single_package_in_parallel_and_resolves_revisits(spark, folder):
    pages = create_pages_df(spark, 60)
    path = folder / "odd [name] 5%"
    write_packages(pages.coalesce(1), path)

    records = read_records(read_index(spark, path), split_bytes=2000)

    html = F.coalesce("original.payload", "payload").cast("string")
    restored = resolve_revisits(records).select(
        F.col("page_id").cast("int"), "url", html
    )
    assert collect_sorted_rows(restored) == collect_sorted_rows(pages)
    assert (
        records.filter("record_type = 'revisit' AND length(payload) = 0").count() == 53
    )
    assert records.select(F.spark_partition_id()).distinct().count() > 4


def test_packages_from_abandoned_attempts_are_not_published(spark, folder, monkeypatch):
    def run_twice(df):
        df.collect()
        return original_as_table(df)

    original_as_table = warc_writer.as_table
    monkeypatch.setattr(warc_writer, "as_table", run_twice)
    write_packages(create_pages_df(spark, 9), folder / "out")
    assert read_index(spark, folder / "out").count() == 9
    assert folder.names() == ["out"]


def test_reads_only_requested_byte_ranges_from_third_party_package(spark, tmp_path):
    target_record = gzip.compress(record("resource", "http://example.org/b", b"wanted"))
    ranges = {"a": (0, 9), "b": (9, len(target_record))}
    index = "!meta 0 {}\n" + "".join(
        f'org,example)/{name} 2020 {{"url": "http://example.org/{name}", "offset": "{offset}", '
        f'"length": "{length}", "filename": "one.warc.gz"}}\n'
        for name, (offset, length) in ranges.items()
    )
    members = {
        "archive/one.warc.gz": b"not WARC!" + target_record,
        "archive/two.warc": record("warcinfo", "", b"info")
        + record("resource", "c", b"plain"),
        "indexes/index.cdx.gz": gzip.compress(index.encode()),
        "indexes/again.cdxj": index.encode(),
    }
    (tmp_path / "foreign.wacz").write_bytes(zipped(members))
    entries = read_index(spark, str(tmp_path))

    records = read_records(entries.filter("url IS NULL OR url LIKE '%/b'"))

    assert collect_sorted_rows(records, "payload") == [
        (b"info",),
        (b"plain",),
        (b"wanted",),
    ]
    with pytest.raises(Exception, match="cannot read the package .*foreign.wacz"):
        read_records(entries).collect()
