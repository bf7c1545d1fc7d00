"""Read and write web archives in the Zstandard WARC format.

Each task streams one archive at a time, record by record, through Arrow's file systems (local,
HDFS, S3, GCS). Revisits are detected and resolved by joining on digests and record ids.
"""

from __future__ import annotations

import io
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    md5,
    octet_length,
    regexp_replace,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.llm import warc_frames
from tillhouse.llm.corpus import run_with_cleanup, null_to_empty
from tillhouse.llm.tasks import Batches, map_batches, slice_batches
from tillhouse.llm.warc_frames import BLANK_LINE, WarcError
from tillhouse.sources.filesystem import Folder
from tillhouse.sources.scratch import materialize

_SUFFIX = ".warc.zst"
_BATCH_BYTES = 4 << 20
_BUFFER_BYTES = 1 << 20
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_PLACEHOLDER_URL = "about:blank"
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")

_RECORDS_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "url": pa.string(),
        "refers_to": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 1000,
    fetched_at: datetime | None = None,
    level: int = 3,
) -> DataFrame:
    """Write pages (`page_id`, `url`, `html`) as WARC and return each file's `path` and `records`.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest
    id is written as a response and the others as revisits of it. The id is stored in `WARC-Page-ID`.

    Each partition is written to one temporary file that is renamed on completion, so a retried task
    overwrites its earlier output. Readers ignore the `.open` files left by failed tasks.

    Null html becomes an empty payload, a null or empty url becomes `about:blank`, and spaces and
    control characters in a url are percent-encoded. Null ids sort lowest, and rows tied for the
    largest id are all written as responses. Duplicate rows produce identical records. Other columns
    are ignored, and an empty input writes no files.
    """
    payload = null_to_empty("html").cast("binary")
    hashed_pages = pages.select(
        col("page_id").cast("long"),
        "url",
        payload.alias("payload"),
        octet_length(payload).alias("size"),
        # Detect duplicate payloads with SHA-256, since SHA-1 collisions can be crafted.
        unhex(sha2(payload, 256)).alias("content"),
    ).withColumn("record_id", _record_id("page_id", "url", "content"))

    def find_originals() -> DataFrame:
        latest = F.max(struct("page_id", "record_id")).alias("original")
        large_pages = hashed_pages.where(col("size") >= min_revisit_bytes)
        return (
            large_pages.groupBy("content")
            .agg(latest, count("*").alias("n"))
            .where(col("n") > 1)
        )

    is_original = col("page_id").eqNullSafe(col("original.page_id"))
    records = hashed_pages.join(
        run_with_cleanup(pages.sparkSession, find_originals), "content", "left"
    ).select(
        "page_id",
        "url",
        "payload",
        "record_id",
        when(~is_original, col("original.record_id")).alias("refers_to"),
    )
    target = Folder(pages.sparkSession, output_dir)
    target.create()
    date = (
        (fetched_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(
        _write, prefix=f"{target.uri()}/{uuid.uuid4().hex}", date=date, level=level
    )
    return materialize(
        map_batches(records, write_partition, "path string, records long")
    )


def list_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively list the `path` of every archive under a directory."""
    reader = spark.read.format("binaryFile")
    return reader.load(
        input_dir, pathGlobFilter=f"*{_SUFFIX}", recursiveFileLookup=True
    ).select("path")


def read_archives(
    archives: DataFrame, strict: bool = True, max_record_bytes: int = 1 << 30
) -> DataFrame:
    """Read the archives listed in the `path` column and return one row per record.

    Each row has the frame's `path`, `offset` and `length`, and the record's `record_id`,
    `record_type`, `url`, `refers_to` (another record's id), `headers` (keyed by lowercase name) and
    `payload` (the content block without any HTTP headers).

    The version, header syntax, mandatory fields, length, digests and frame checksum are validated.
    In `strict` mode, a validation error fails the job. Otherwise it produces a row with `error` set,
    and reading resumes at the next record, or at the next file if the frame is unreadable. An empty
    file produces no rows.
    """
    paths = archives.select("path").where(col("path").isNotNull())
    read_partition = partial(
        _read_archive_batches, strict=strict, max_record_bytes=max_record_bytes
    )
    return map_batches(
        paths.repartition(max(paths.count(), 1)),
        read_partition,
        from_arrow_schema(_RECORDS_SCHEMA),
    )


def with_originals(records: DataFrame, *columns: str) -> DataFrame:
    """Add an `original` struct with the given columns of the response each revisit refers to.

    The struct is null for non-revisit records and missing responses. `records` is read twice.
    """
    responses = records.where(col("record_type") == "response").dropDuplicates(
        ["record_id"]
    )
    originals = materialize(
        responses.select(struct("record_id", *columns).alias("original"))
    )
    original_id = when(col("record_type") == "revisit", col("refers_to"))
    records = records.drop("original")
    revisits = records.where(original_id.isNotNull())
    resolved = revisits.join(
        originals, original_id == col("original.record_id"), "left"
    )
    return resolved.unionByName(
        records.where(original_id.isNull()), allowMissingColumns=True
    )


def _record_id(*columns: str) -> Column:
    """Build a name-based UUID, so a revisit can reference a record without reading it."""
    hex_digest = md5(to_json(struct(*columns)))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(hex_digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI, which is not percent-encoded, to an Arrow file system and path."""
    scheme, location = re.fullmatch(r"(?:(\w+):)?(.*)", uri, re.DOTALL).groups()
    if scheme in (None, "file"):
        return LocalFileSystem(), location.removeprefix("//")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(location, safe='/:@')}"
    )


def _format_page_record(page: dict, date: str) -> bytes:
    payload = page["payload"]
    is_revisit = page["refers_to"] is not None
    url = _UNSAFE_IN_HEADER.sub(
        lambda match: quote(match[0]), page["url"] or _PLACEHOLDER_URL
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Page-ID": page["page_id"],
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": page["refers_to"],
        "WARC-Payload-Digest": warc_frames.sha1_label(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    block = (
        _HTTP_HEADER_TEMPLATE % len(payload)
        + BLANK_LINE
        + (b"" if is_revisit else payload)
    )
    return warc_frames.format_record(fields, block)


def _write(batches: Batches, prefix: str, date: str, level: int) -> Batches:
    chunks = slice_batches(batches, "payload", _BATCH_BYTES)
    records = (
        _format_page_record(page, date)
        for chunk in chunks
        for page in chunk.to_pylist()
    )
    first_record = next(records, None)
    if first_record is None:
        return
    task_context = TaskContext.get()
    uri = f"{prefix}-{task_context.partitionId():05}{_SUFFIX}"
    fs, path = _resolve_uri(uri)
    temp_path = f"{path}.{task_context.taskAttemptId()}.open"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        record_count = warc_frames.write_frames(
            stream, chain([first_record], records), level
        )
    fs.move(temp_path, path)
    yield pa.record_batch({"path": [uri], "records": [record_count]})


def _record_to_row(record: bytes) -> dict:
    fields, payload = warc_frames.parse_record(record)
    is_verifiable = fields["warc-type"] != "revisit" and "warc-truncated" not in fields
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = payload.partition(BLANK_LINE)
        is_verifiable = (
            is_verifiable and b"transfer-encoding" not in http_header.lower()
        )
    if is_verifiable and "warc-segment-number" not in fields:
        warc_frames.check_digest(fields, "warc-payload-digest", payload)
    return {
        "record_id": fields["warc-record-id"],
        "record_type": fields["warc-type"],
        "url": fields.get("warc-target-uri"),
        "refers_to": fields.get("warc-refers-to"),
        "headers": fields,
        "payload": payload,
    }


def _iter_archive_rows(uri: str, max_record_bytes: int) -> Iterator[tuple[dict, int]]:
    """Yield a row and its in-memory size for each record or error in one archive."""
    fs, path = _resolve_uri(uri)
    with io.BufferedReader(fs.open_input_file(path), _BUFFER_BYTES) as stream:
        try:
            for offset, length, record in warc_frames.read_frames(
                stream, max_record_bytes
            ):
                frame_metadata = {"path": uri, "offset": offset, "length": length}
                try:
                    yield frame_metadata | _record_to_row(record), len(record)
                except WarcError as error:
                    yield frame_metadata | {
                        "error": f"record at byte {offset}: {error}"
                    }, length
        except WarcError as error:
            yield {"path": uri, "error": str(error)}, 0


def _read_archive_batches(
    batches: Batches, strict: bool, max_record_bytes: int
) -> Batches:
    rows, buffered_bytes = [], 0
    for uri in (uri for batch in batches for uri in batch["path"].to_pylist()):
        for row, size in _iter_archive_rows(uri, max_record_bytes):
            if strict and "error" in row:
                raise WarcError(f"{uri}: {row['error']}")
            rows.append(row)
            buffered_bytes += size
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)
