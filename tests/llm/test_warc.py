"""Tests for WARC I/O. All archives are synthetic, and the invalid ones are corrupted on purpose."""

from __future__ import annotations

import io
import struct
from pathlib import Path

import pytest
import zstandard
from pyspark.errors import PythonException

from tests.comparison import assert_matches_sql, connect_duckdb
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    row_counter,
    make_paragraph,
    table,
    with_clashing_columns,
)
from tillhouse.llm import warc, warc_frames
from tillhouse.llm.queries import archived_pages
from tillhouse.llm.warc_frames import WarcError
from tillhouse.sql_statements import statement

PAGE_SCHEMA = "page_id long, url string, html string"
RECORD = (
    b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:x:1>\r\n"
    b"WARC-Date: 2020-01-02T03:04:05Z\r\nWARC-Target-URI: http://example.com/\r\n"
    b"Note: folded\r\n\tline\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
)


def make_skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack("<II", magic, len(content)) + content


def read_archive_records(archive: bytes, max_bytes: int = 1 << 20) -> list[bytes]:
    return [
        record
        for _, _, record in warc_frames.read_frames(io.BytesIO(archive), max_bytes)
    ]


def test_pages_round_trip_and_frames_decompress_independently_with_dictionary(
    spark, tmp_path
):
    rows = [
        (n, f"http://example.com/{n}", f"<p>{make_paragraph(40, n)}")
        for n in range(200)
    ]
    rows += [
        (200, "http://example.com/a b\r\nX: y", "\r\n\r\nWARC/1.1\r\n"),
        (201, None, None),
    ]
    archive_dir = str(tmp_path / "my archives")
    files = warc.write_archives(table(spark, rows, PAGE_SCHEMA), archive_dir).collect()
    assert sum(file.records for file in files) == len(rows)

    records = warc.read_archives(warc.list_archives(spark, archive_dir)).collect()
    sanitized_urls = {200: "http://example.com/a%20b%0D%0AX:%20y", 201: "about:blank"}
    assert row_counter(
        (int(record.headers["warc-page-id"]), record.url, record.payload)
        for record in records
    ) == row_counter(
        (page_id, sanitized_urls.get(page_id, url), (html or "").encode())
        for page_id, url, html in rows
    )

    record = records[-1]
    content = Path(archive_dir, Path(record.path).name).read_bytes()
    magic, size = struct.unpack_from("<II", content)
    decompressor = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(content[8 : 8 + size])
    )
    decompressed = decompressor.decompress(
        content[record.offset : record.offset + record.length]
    )
    assert magic == 0x184D2A5D and decompressed.endswith(record.payload + b"\r\n\r\n")


def test_revisits_and_edge_case_pages_match_reference_sql(spark, tmp_path):
    texts = (
        EDGE_CASE_TEXTS * 2 + ["x" * 999, "é" * 500] * 2 + [make_paragraph(300)] * 40
    )
    rows = [
        (n, None, text)
        for n, text in enumerate([*texts, *[make_paragraph(700_000)] * 2])
    ]
    rows += [
        (None, "u", make_paragraph(300)),
        (5, "u", make_paragraph(300)),
        (5, "u", make_paragraph(300)),
    ]
    rows += [(99, "u", "y" * 1000), (99, "v", "y" * 1000), (99, "v", "y" * 1000)]
    rows += [(98, "u", "y" * 1000), (None, "u", "z" * 1000), (None, "v", "z" * 1000)]
    with_clashing_columns(table(spark, rows, PAGE_SCHEMA)).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    actual_df = archived_pages(spark, str(tmp_path))
    assert_matches_sql(
        actual_df, connect_duckdb(str(tmp_path)), statement("archived_pages")
    )


def test_reads_compressed_dictionary_and_skips_extension_frames():
    samples = [RECORD.replace(b"hello", b"%05d" % n) for n in range(300)]
    dictionary = zstandard.train_dictionary(1024, samples)
    frame = zstandard.ZstdCompressor(dict_data=dictionary).compress(RECORD)
    dict_frame = make_skippable_frame(
        0x184D2A5D, zstandard.compress(dictionary.as_bytes())
    )
    assert (
        read_archive_records(
            dict_frame + frame + make_skippable_frame(0x184D2A50, b"extra") + frame
        )
        == [RECORD] * 2
    )

    fields, block = warc_frames.parse_record(RECORD)
    assert (fields["warc-type"], fields["note"], block) == (
        "resource",
        "folded line",
        b"hello",
    )
    for corrupt in (
        frame,
        dict_frame + frame[:-3],
        dict_frame + frame + dict_frame,
        dict_frame[:-1],
        dict_frame + b"junk" * 4,
    ):
        with pytest.raises(WarcError, match="unreadable frame"):
            read_archive_records(corrupt)
    with pytest.raises(WarcError, match="holds over"):
        read_archive_records(zstandard.compress(RECORD), max_bytes=20)


@pytest.mark.parametrize(
    "old, new, complaint",
    [
        (b"WARC/1.0", b"WARC/9", "version"),
        (b"Note:", b"No te:", "header line"),
        (b"WARC-Date: 2020-01", b"WARC-Date: January", "warc-date"),
        (b"WARC-Record-ID", b"Other", "warc-record-id"),
        (b"WARC-Target-URI", b"Other", "warc-target-uri"),
        (b"Length: 5", b"Length: -5", "content-length"),
        (b"Length: 5", b"Length: 4", "does not end"),
        (b"Length: 5", b"Length: 6", "does not end"),
        (b"hello\r\n\r\n", b"hello\r\n\r\n" + RECORD, "does not end"),
        (b"Note:", b"WARC-Block-Digest: sha1:AAAA\r\nNote:", "does not match"),
    ],
)
def test_rejects_malformed_record(old, new, complaint):
    with pytest.raises(WarcError, match=complaint):
        warc_frames.parse_record(RECORD.replace(old, new))


def test_corrupt_records_raise_in_strict_mode_and_become_error_rows_otherwise(
    spark, tmp_path
):
    valid = zstandard.compress(RECORD)
    malformed = zstandard.compress(RECORD[:-1])
    (tmp_path / "damaged.warc.zst").write_bytes(valid + malformed + valid + valid[:-5])
    (tmp_path / "empty.warc.zst").write_bytes(b"")
    archives = warc.list_archives(spark, str(tmp_path))
    rows = warc.read_archives(archives, strict=False).collect()
    assert [(row.payload, bool(row.error)) for row in rows] == [
        (b"hello", False),
        (None, True),
    ] * 2
    with pytest.raises(PythonException, match="damaged.warc.zst"):
        warc.read_archives(archives).collect()


def test_empty_input_writes_no_files(spark, tmp_path):
    archives = warc.write_archives(table(spark, [], PAGE_SCHEMA), str(tmp_path))
    assert warc.read_archives(archives).isEmpty() and not list(tmp_path.iterdir())
