"""All pages and archives in these tests, including the corrupt ones, are synthetic."""

from __future__ import annotations

import gzip
import hashlib
import zlib
from datetime import UTC, datetime
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from signalbox.llm import queries
from signalbox.llm.warc import index_records, build_page_chunks, read_warc, write_warc
from tests.llm.brute_force import archive_index, sha256
from tests.llm.support import table, with_conflicting_columns
from tests.support import assert_same_rows, load_rows, sorted_rows

NEW_YEAR = datetime(2026, 1, 1, tzinfo=UTC)
INDEX_COLUMNS = [
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
]


def pages(spark, rows):
    return with_conflicting_columns(
        table(spark, rows, page_id=pa.int64(), html=pa.string(), url=pa.string())
    )


def make_resource_record(name: str, payload: bytes) -> bytes:
    header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:{name}>\r\ncontent-length: {len(payload)}\r\n\r\n"
    return header.encode() + payload + b"\r\n\r\n"


def test_sample_round_trips_through_warc(spark, sample):
    expected = archive_index(
        [(row["page_id"], row["html"]) for row in load_rows(sample, "pages")]
    )
    assert_same_rows(
        queries.archived_pages(spark, sample).select(INDEX_COLUMNS), expected
    )


def test_revisit_records_and_edge_case_rows(spark, tmp_path):
    large_html = "é" * 50
    small_html = "x" * 99
    multi_chunk_html = "\r\n\r\nWARC/1.1\r\n\0🚆" * 100_000
    rows = [
        (5, large_html, "http://a/b c\r\nX: y"),
        (2, large_html),
        (2, large_html),
        (None, large_html),
        (3, small_html),
        (4, small_html),
    ]
    rows += [(6, None), (7, "", ""), (8, multi_chunk_html)]
    archive_dir = str(tmp_path / "archives [1] 100%")
    written = write_warc(
        build_page_chunks(pages(spark, rows), NEW_YEAR, chunk_bytes=65_537),
        archive_dir,
        in_order=True,
    )
    assert sum(row.records for row in written.collect()) == len(rows)
    assert sorted_rows(
        index_records(read_warc(spark, archive_dir, 100_000)).select(INDEX_COLUMNS)
    ) == [
        (None, 100, sha256(large_html), "revisit", 2),
        *[(2, 100, sha256(large_html), "response", None)] * 2,
        *[(page_id, 99, sha256(small_html), "response", None) for page_id in (3, 4)],
        (5, 100, sha256(large_html), "revisit", 2),
        *[(page_id, 0, sha256(""), "response", None) for page_id in (6, 7)],
        (8, len(multi_chunk_html.encode()), sha256(multi_chunk_html), "response", None),
    ]


def test_each_record_is_a_gzip_member_in_standard_warc_format(spark, tmp_path):
    chunks = build_page_chunks(
        pages(spark, [(1, "<p>é</p>", "http://example.com/"), (2, "b")]),
        NEW_YEAR,
        chunk_bytes=4,
    )
    write_warc(chunks.coalesce(1), str(tmp_path), in_order=True)
    (archive,) = tmp_path.iterdir()
    decompressor = zlib.decompressobj(wbits=31)
    header, _, block = decompressor.decompress(archive.read_bytes()).partition(
        b"\r\n\r\n"
    )
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ") for line in lines)
    assert (version, fields["WARC-Date"], fields["WARC-Type"]) == (
        "WARC/1.1",
        "2026-01-01T00:00:00Z",
        "response",
    )
    assert block.startswith(b"HTTP/1.1 200") and block.endswith(
        "\r\n\r\n<p>é</p>\r\n\r\n".encode()
    )
    assert int(fields["Content-Length"]) == len(block) - 4
    assert gzip.decompress(decompressor.unused_data).startswith(b"WARC/1.1\r\n")


def test_oversized_payload_round_trips_as_chunks_with_running_digests(spark, tmp_path):
    payload = Random(0).randbytes(10_000)
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "one.warc").write_bytes(make_resource_record("big", payload))
    chunks = read_warc(spark, str(tmp_path / "in"), chunk_bytes=3000)
    assert sorted_rows(
        chunks.select("record_id", "chunk_number", "is_last", "data", "digest_so_far")
    ) == [
        (
            "<urn:big>",
            n,
            n == 3,
            payload[end - 3000 : end],
            hashlib.sha256(payload[:end]).hexdigest(),
        )
        for n, end in enumerate([3000, 6000, 9000, 12_000])
    ]
    write_warc(
        chunks.union(chunks).orderBy(F.desc("chunk_number")), str(tmp_path / "out")
    )
    (archive,) = (tmp_path / "out").iterdir()
    assert gzip.decompress(archive.read_bytes()) == make_resource_record("big", payload)


def test_incomplete_or_altered_record_raises_without_committing_archive(
    spark, tmp_path
):
    chunks = build_page_chunks(
        pages(spark, [(1, "abcdefghi")]), NEW_YEAR, chunk_bytes=3
    )
    error_cases = {
        "out of order": chunks.filter("chunk_number != 1"),
        "lacks chunk 2": chunks.filter("NOT is_last"),
        "declared length or digest": chunks.withColumn("data", F.lit(b"xyz")),
    }
    for message, invalid_chunks in error_cases.items():
        with pytest.raises(Exception, match=message):
            write_warc(invalid_chunks, str(tmp_path))
    assert read_warc(spark, str(tmp_path)).isEmpty()


def test_corrupt_archive_reports_error_and_keeps_preceding_records(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(
        make_resource_record("a", b"1") + make_resource_record("cut", b"12345678")[:-8]
    )
    (tmp_path / "b.warc.gz").write_bytes(
        gzip.compress(make_resource_record("b", b"2"))
        + gzip.compress(make_resource_record("c", b"3"))[:12]
    )
    (tmp_path / "c.warc").write_bytes(b"<html>")
    records = index_records(read_warc(spark, str(tmp_path))).selectExpr(
        "record_id", "error IS NOT NULL"
    )
    assert sorted_rows(records) == [
        (None, True),
        (None, True),
        ("<urn:a>", False),
        ("<urn:b>", False),
        ("<urn:cut>", True),
    ]


def test_empty_table(spark, tmp_path):
    pages(spark, []).write.parquet(str(tmp_path / "pages.parquet"))
    assert (
        sorted_rows(
            queries.archived_pages(spark, str(tmp_path), str(tmp_path / "archives"))
        )
        == []
    )
