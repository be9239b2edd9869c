"""Read and write WARC archives (ISO 28500) as a table of payload chunks.

A record is one or more rows keyed by ``record_id`` and ``chunk_number``, with ``is_last`` set on the final row.
Each row holds up to ``chunk_bytes`` of the payload in ``data``, plus the record's ``warc_head`` and ``http_head``.
The reader and writer stream chunks and update the SHA-256 digest incrementally, so neither buffers a whole
record, and a payload may be far larger than a task's memory.

Tasks open the archives through PyArrow, so they must be on a file system that it supports: HDFS, S3, GCS or a
mounted folder.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, count
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from signalbox.llm.bloom import BloomFilter
from signalbox.llm.columns import floor_div
from signalbox.llm.words import rows_in
from signalbox.operators.relational import join_lookup, union_all
from signalbox.sources.files import HadoopFolder, escape_glob_path
from signalbox.sources.scratch import materialize

CHUNK_BYTES = 1 << 20

CHUNK_COLUMNS = [
    "record_id",
    "chunk_number",
    "is_last",
    "warc_head",
    "http_head",
    "data",
]

_READ_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "chunk_number": pa.int64(),
        "is_last": pa.bool_(),
        "warc_head": pa.string(),
        "http_head": pa.binary(),
        "data": pa.binary(),
        "bytes_so_far": pa.int64(),
        "digest_so_far": pa.string(),
        "archive": pa.string(),
        "error": pa.string(),
    }
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_MAX_HEAD_BYTES = 1 << 20
_BATCH_BYTES = 4 << 20
_GZIP_MAGIC = b"\x1f\x8b"
_FIELD_PATTERN = r"(?i)\n{}:[ \t]*([^\r\n]*)"


def header(name: str) -> Column:
    """Extract a header field from a chunk's ``warc_head``, or null if the field is missing or empty."""
    return F.nullif(
        F.trim(
            F.regexp_extract("warc_head", _FIELD_PATTERN.format(re.escape(name)), 1)
        ),
        F.lit(""),
    )


def build_page_chunks(
    pages: DataFrame,
    captured_at: datetime,
    min_revisit_bytes: int = 100,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Build one WARC record per row of ``page_id``, ``url`` and ``html``, and return its chunks in order.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id becomes a response
    record, and the others become revisit records that refer to it and store no payload. Null ids sort last, null
    HTML is treated as empty, and a null URL becomes ``about:blank``. Duplicate rows produce duplicate records.
    Only pages that a Bloom filter flags as possible duplicates are shuffled.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    url = F.coalesce(
        F.nullif(F.col("url").cast("string"), F.lit("")), F.lit("about:blank")
    )
    for character in "\t\n\r ":
        url = F.replace(url, F.lit(character), F.lit(quote(character)))
    payloads = pages.select(
        F.col("page_id").cast("bigint"), url.alias("url"), payload.alias("payload")
    )
    payload_size = F.length("payload")
    payload_hash = F.xxhash64("payload")
    is_dedup_eligible = payload_size >= min_revisit_bytes
    duplicate_candidates, unique_pages = map(
        _add_digest_and_record_id,
        BloomFilter.of_repeats(payloads.where(is_dedup_eligible), payload_hash).split(
            payloads, payload_hash
        ),
    )
    duplicate_candidates = materialize(duplicate_candidates)
    first_record_id = F.min(F.struct(F.isnull("page_id"), "page_id", "record_id"))[
        "record_id"
    ]
    originals = (
        duplicate_candidates.where(is_dedup_eligible)
        .groupBy("digest")
        .agg(first_record_id.alias("original"))
    )
    records = union_all(
        [unique_pages, join_lookup(duplicate_candidates, originals, "digest")]
    )

    refers_to = F.nullif("original", "record_id")
    is_revisit = refers_to.isNotNull()
    http_head = F.concat(
        F.lit(
            "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
        ),
        payload_size,
    )
    http_head = F.concat(http_head, F.lit("\r\n\r\n"))
    stored_payload = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    header_fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": F.lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": F.col("url"),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": refers_to,
        "Page-ID": F.col("page_id"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length(http_head) + F.length(stored_payload).cast("bigint"),
    }
    header_lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in header_fields.items()
    )
    warc_head = F.concat_ws("\r\n", F.lit("WARC/1.1"), *header_lines, F.lit("\r\n"))
    header_columns = (
        warc_head.alias("warc_head"),
        http_head.cast("binary").alias("http_head"),
    )
    return _split_into_chunks(
        records.select("record_id", *header_columns, stored_payload.alias("stored")),
        chunk_bytes,
    )


def write_warc(
    chunks: DataFrame, folder: str, in_order: bool = False, compression_level: int = 3
) -> DataFrame:
    """Write chunks to new archives in ``folder``, and return each ``archive`` with its number of ``records``.

    Each record is a separate gzip member. Chunks are first deduplicated, repartitioned by record and sorted; set
    ``in_order`` to skip this for ordered input, such as the direct output of ``build_page_chunks`` or ``read_warc``.
    A record that doesn't match its declared length or SHA-256 digest fails the job. Each task writes to a hidden
    temporary file and renames it on completion, so failed or retried attempts add no extra records.
    """
    location = HadoopFolder(chunks.sparkSession, folder).location
    FileSystem.create_dir(*_resolve_file_system(location))
    run_id = uuid.uuid4().hex[:12]
    chunks = chunks.select(CHUNK_COLUMNS)
    if not in_order:
        chunk_key = ["record_id", "chunk_number"]
        chunks = (
            chunks.dropDuplicates(chunk_key)
            .repartition("record_id")
            .sortWithinPartitions(chunk_key)
        )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = rows_in(batches)
        if first_row := next(rows, None):
            task_context = TaskContext.get()
            file_name = f"{run_id}-{task_context.partitionId():06d}.warc.gz"
            file_system, path = _resolve_file_system(location)
            temp_path = f"{path}/.{file_name}.attempt-{task_context.taskAttemptId()}"
            with file_system.open_output_stream(
                temp_path, compression=None, buffer_size=_BATCH_BYTES
            ) as stream:
                record_count = _write_records(
                    chain([first_row], rows), stream, compression_level
                )
            file_system.move(temp_path, f"{path}/{file_name}")
            yield pa.record_batch(
                {"archive": [f"{location}/{file_name}"], "records": [record_count]}
            )

    return materialize(
        chunks.mapInArrow(write_partition, "archive string, records bigint")
    )


def read_warc(
    spark: SparkSession,
    folder: str,
    chunk_bytes: int = CHUNK_BYTES,
    with_data: bool = True,
) -> DataFrame:
    """Read all ``.warc`` and ``.warc.gz`` files under ``folder`` as chunks. Each file is read by a single task.

    Each row also has its source ``archive`` and the running ``bytes_so_far`` and ``digest_so_far``, which cover
    the whole payload in the last chunk. An empty payload yields one empty chunk. A corrupt file ends with a row
    that has ``error`` set. If ``with_data`` is false, payloads are hashed but not returned to Spark.
    """
    if chunk_bytes < 1:
        raise ValueError("A chunk holds at least one byte.")
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered_rows, buffered_bytes = [], 0
        for archive in (
            path for batch in batches for path in batch["path"].to_pylist()
        ):
            for row in _read_archive(archive, chunk_bytes):
                buffered_bytes += sum(
                    len(row.get(column, ""))
                    for column in ("warc_head", "http_head", "data")
                )
                buffered_rows.append(
                    row | {"archive": archive} | ({} if with_data else {"data": None})
                )
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffered_rows, _READ_SCHEMA)
                    buffered_rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffered_rows, _READ_SCHEMA)

    return (
        reader.load(escape_glob_path(folder))
        .select("path")
        .mapInArrow(read_partition, from_arrow_schema(_READ_SCHEMA))
    )


def index_records(chunks: DataFrame) -> DataFrame:
    """Return one row per record, with the payload size and digest computed while reading.

    A revisit record takes the size and digest of the record it refers to, and that record's page id as
    ``refers_to``. All three are null if the referenced record is missing.
    """
    records = chunks.where("is_last").select(
        header("Page-ID").try_cast("bigint").alias("page_id"),
        F.col("bytes_so_far").alias("payload_bytes"),
        F.col("digest_so_far").alias("payload_digest"),
        header("WARC-Type").alias("record_type"),
        header("WARC-Refers-To").alias("original_id"),
        header("WARC-Target-URI").alias("url"),
        *("record_id", "archive", "error"),
    )
    records = materialize(records)
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    non_revisits = records.where(~is_revisit)
    payload_columns = ["payload_bytes", "payload_digest"]
    originals = non_revisits.where("record_id IS NOT NULL").groupBy(
        F.col("record_id").alias("original_id")
    )
    originals = originals.agg(
        F.min(F.struct(F.col("page_id").alias("refers_to"), *payload_columns)).alias(
            "original"
        )
    )
    revisits = join_lookup(
        records.where(is_revisit).drop(*payload_columns), originals, "original_id"
    ).select("*", "original.*")
    return union_all([non_revisits, revisits]).drop("original", "original_id")


def _add_digest_and_record_id(pages: DataFrame) -> DataFrame:
    """Add the payload's ``digest`` and a deterministic, name-based UUID as ``record_id``."""
    name_hash = F.md5(F.concat_ws(" ", "page_id", "url", "digest"))
    record_id = F.regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
    return pages.withColumn("digest", F.sha2("payload", 256)).withColumn(
        "record_id", record_id
    )


def _split_into_chunks(records: DataFrame, chunk_bytes: int) -> DataFrame:
    last_chunk_number = floor_div(
        F.greatest(F.length("stored") - 1, F.lit(0)), chunk_bytes
    )
    chunk_number = F.col("chunk_number")
    chunks = records.withColumn(
        "chunk_number", F.explode(F.sequence(F.lit(0), last_chunk_number))
    )
    data = F.substring(
        "stored", (chunk_number * chunk_bytes + 1).cast("int"), chunk_bytes
    )
    return chunks.withColumns(
        {"is_last": chunk_number == last_chunk_number, "data": data}
    ).select(CHUNK_COLUMNS)


def _resolve_file_system(location: str) -> tuple[FileSystem, str]:
    """Resolve an unescaped Hadoop URI to a PyArrow file system and path."""
    return FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", location), safe=":/@"))


def _get_header_field(warc_head: str, name: str) -> str:
    match = re.search(_FIELD_PATTERN.format(name), warc_head)
    return match[1].strip() if match else ""


def _write_records(
    chunks: Iterable[tuple], stream: BinaryIO, compression_level: int
) -> int:
    record_count, expected_key = 0, None
    for record_id, chunk_number, is_last, warc_head, http_head, data in chunks:
        if (record_id, chunk_number) != (
            expected_key or (record_id, 0)
        ) or warc_head is None:
            raise ValueError(
                f"Chunk {chunk_number} of record {record_id} is damaged or out of order."
            )
        if chunk_number == 0:
            compressor = zlib.compressobj(compression_level, wbits=31)
            digest = hashlib.sha256()
            remaining_bytes = int(_get_header_field(warc_head, "Content-Length")) - len(
                http_head or b""
            )
            stream.write(compressor.compress(warc_head.encode() + (http_head or b"")))
        stream.write(compressor.compress(data or b""))
        digest.update(data or b"")
        remaining_bytes -= len(data or b"")
        expected_key = None if is_last else (record_id, chunk_number + 1)
        if is_last:
            declared_digest = re.fullmatch(
                "sha256:([0-9a-f]{64})",
                _get_header_field(warc_head, "WARC-Payload-Digest"),
            )
            should_verify_digest = (
                declared_digest
                and _get_header_field(warc_head, "WARC-Type") != "revisit"
            )
            if (
                remaining_bytes
                or should_verify_digest
                and declared_digest[1] != digest.hexdigest()
            ):
                raise ValueError(
                    f"Record {record_id} doesn't match its declared length or digest."
                )
            stream.write(compressor.compress(b"\r\n\r\n") + compressor.flush())
            record_count += 1
    if expected_key:
        raise ValueError(f"Record {expected_key[0]} lacks chunk {expected_key[1]}.")
    return record_count


def _read_archive(location: str, chunk_bytes: int) -> Iterator[dict]:
    file_system, path = _resolve_file_system(location)
    with io.BufferedReader(
        file_system.open_input_stream(path, compression=None), _BATCH_BYTES
    ) as raw:
        stream = (
            gzip.GzipFile(fileobj=raw) if raw.peek(2).startswith(_GZIP_MAGIC) else raw
        )
        record_id = None
        try:
            while first_line := stream.readline(_MAX_HEAD_BYTES):
                if first_line.isspace():
                    continue
                if not first_line.startswith(b"WARC/"):
                    raise ValueError("A record doesn't start with a WARC version.")
                warc_head = (first_line + _read_head(stream, _MAX_HEAD_BYTES)).decode(
                    errors="replace"
                )
                record_id = _get_header_field(warc_head, "WARC-Record-ID") or None
                for chunk in _read_block(stream, warc_head, chunk_bytes):
                    yield chunk | {"record_id": record_id, "warc_head": warc_head}
                record_id = None
        except (ValueError, EOFError, zlib.error, gzip.BadGzipFile) as error:
            yield {"record_id": record_id, "is_last": True, "error": str(error)}


def _read_head(stream: BinaryIO, max_bytes: int) -> bytes:
    """Read header lines up to and including the first blank line, capped at ``max_bytes``."""
    head = bytearray()
    while line := stream.readline(max_bytes - len(head)):
        head += line
        if line in (b"\r\n", b"\n"):
            break
    return bytes(head)


def _read_block(stream: BinaryIO, warc_head: str, chunk_bytes: int) -> Iterator[dict]:
    content_length = _get_header_field(warc_head, "Content-Length")
    if not content_length.isdecimal():
        raise ValueError("A record has no valid Content-Length.")
    is_http = (
        _get_header_field(warc_head, "Content-Type")
        .lower()
        .startswith("application/http")
    )
    http_head = (
        _read_head(stream, min(int(content_length), _MAX_HEAD_BYTES))
        if is_http
        else b""
    )
    payload_size = int(content_length) - len(http_head)
    bytes_read = 0
    digest = hashlib.sha256()
    for chunk_number in count():
        read_size = min(chunk_bytes, payload_size - bytes_read)
        data = stream.read(read_size)
        if len(data) < read_size:
            raise EOFError("The archive ends within a record.")
        digest.update(data)
        bytes_read += read_size
        progress = {
            "is_last": bytes_read == payload_size,
            "bytes_so_far": bytes_read,
            "digest_so_far": digest.hexdigest(),
        }
        yield {
            "chunk_number": chunk_number,
            "http_head": http_head,
            "data": data,
        } | progress
        if bytes_read == payload_size:
            return
