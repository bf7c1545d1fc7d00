"""Encode and decode `.warc.zst` files: an optional dictionary frame, then one frame per record."""

from __future__ import annotations

import base64
import hashlib
import io
import re
import struct
from collections.abc import Iterator, Mapping
from itertools import chain
from typing import BinaryIO

import zstandard

# Magic numbers of Zstandard skippable frames, and the one WARC reserves for the dictionary frame.
_SKIPPABLE_MAGIC_RANGE = range(0x184D2A50, 0x184D2A60)
_DICTIONARY_MAGIC = 0x184D2A5D
_SKIPPABLE_HEADER = struct.Struct("<II")

_DICTIONARY_BYTES = 32 << 10
_TRAINING_BYTES = 1 << 20
_MIN_TRAINING_RECORDS = 32
_READ_BYTES = 4 << 10

BLANK_LINE = b"\r\n\r\n"
_VERSIONS = ("WARC/1.0", "WARC/1.1")
_HEADER_FIELD = re.compile(r"([!#$%&'*+.^_`|~0-9A-Za-z-]+):([^\r\n]*)")
_LINE_FOLD = re.compile(r"\r\n[ \t]+")

# Header fields required in every record, and the patterns their values must match.
_MANDATORY_FIELDS = {
    "warc-record-id": re.compile(r"<\S+>"),
    "warc-type": re.compile(r"\S+"),
    "warc-date": re.compile(r"[0-9]{4}(-[0-9]{2}){0,2}(T[0-9:.]+Z)?"),
    "content-length": re.compile(r"[0-9]{1,18}"),
}
_TYPES_WITH_TARGET = {
    "response",
    "resource",
    "request",
    "revisit",
    "conversion",
    "continuation",
}


class WarcError(ValueError):
    """Raised when an archive or record violates the WARC format."""


def sha1_label(content: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, adding the block digest and length and omitting fields set to None."""
    fields = {
        **fields,
        "WARC-Block-Digest": sha1_label(block),
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return b"".join(
        ["\r\n".join([_VERSIONS[-1], *lines]).encode(), BLANK_LINE, block, BLANK_LINE]
    )


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Validate exactly one record and return its fields (keyed by lowercase name) and block."""
    header, _, body = record.partition(BLANK_LINE)
    version, *lines = _LINE_FOLD.sub(" ", header.decode(errors="replace")).split("\r\n")
    if version not in _VERSIONS:
        raise WarcError(f"unknown version line {version[:40]!r}")
    matches = list(map(_HEADER_FIELD.fullmatch, lines))
    if not all(matches):
        raise WarcError("malformed header line")
    fields = {match[1].lower(): match[2].strip(" \t") for match in matches}
    for name, pattern in _MANDATORY_FIELDS.items():
        if not pattern.fullmatch(fields.get(name, "")):
            raise WarcError(f"missing or malformed {name}")
    if fields["warc-type"] in _TYPES_WITH_TARGET and "warc-target-uri" not in fields:
        raise WarcError("missing warc-target-uri")

    length = int(fields["content-length"])
    if body[length:] != BLANK_LINE:
        raise WarcError(f"content-length {length} does not end the record")
    block = body[:length]
    check_digest(fields, "warc-block-digest", block)
    return fields, block


def check_digest(fields: Mapping[str, str], field_name: str, content: bytes) -> None:
    """Verify a base32 or hex digest field, if it is present and uses a supported algorithm."""
    algorithm, _, expected_digest = fields.get(field_name, "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, content).digest()
        encoded_digests = (
            base64.b32encode(digest).decode().lower().rstrip("="),
            digest.hex(),
        )
        if expected_digest.rstrip("=") not in encoded_digests:
            raise WarcError(f"{field_name} does not match")


def write_frames(stream: BinaryIO, records: Iterator[bytes], level: int) -> int:
    """Write one compressed frame per record and return the record count.

    A compression dictionary is trained on the first records if there are enough of them.
    """
    samples, sample_bytes = [], 0
    while sample_bytes < _TRAINING_BYTES and (record := next(records, None)):
        samples.append(record)
        sample_bytes += len(record)

    dictionary = None
    if len(samples) >= _MIN_TRAINING_RECORDS:
        dictionary = zstandard.train_dictionary(
            _DICTIONARY_BYTES, samples, k=256, d=8, level=level
        )
        content = dictionary.as_bytes()
        stream.write(_SKIPPABLE_HEADER.pack(_DICTIONARY_MAGIC, len(content)) + content)
    compressor = zstandard.ZstdCompressor(level, dictionary, write_checksum=True)
    count = 0
    for count, record in enumerate(chain(samples, records), start=1):
        stream.write(compressor.compress(record))
    return count


def read_frames(
    stream: BinaryIO, max_record_bytes: int
) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and content of each record frame in a seekable stream."""
    decompressor = zstandard.ZstdDecompressor()
    while header := stream.read(_SKIPPABLE_HEADER.size):
        offset = stream.tell() - len(header)
        try:
            magic, size = _SKIPPABLE_HEADER.unpack(header)
            if magic not in _SKIPPABLE_MAGIC_RANGE:
                stream.seek(offset)
                record = _decompress_frame(stream, decompressor, max_record_bytes)
                yield offset, stream.tell() - offset, record
            elif size > max_record_bytes or len(content := stream.read(size)) < size:
                raise WarcError("skippable frame is cut off or too large")
            elif magic == _DICTIONARY_MAGIC:
                if offset:
                    raise WarcError("a dictionary must come first")
                if content.startswith(zstandard.FRAME_HEADER):
                    content = _decompress_frame(
                        io.BytesIO(content), decompressor, max_record_bytes
                    )
                decompressor = zstandard.ZstdDecompressor(
                    zstandard.ZstdCompressionDict(content)
                )
        except (WarcError, zstandard.ZstdError, struct.error) as error:
            raise WarcError(f"unreadable frame at byte {offset}: {error}") from error


def _decompress_frame(
    stream: BinaryIO, decompressor: zstandard.ZstdDecompressor, max_bytes: int
) -> bytes:
    """Decompress one frame and leave the stream positioned at the end of that frame."""
    decoder = decompressor.decompressobj()
    content = bytearray()
    while not decoder.eof:
        compressed = stream.read(_READ_BYTES)
        if not compressed:
            raise WarcError("the file ends within it")
        content += decoder.decompress(compressed)
        if len(content) > max_bytes:
            raise WarcError(f"it holds over {max_bytes} bytes")
    stream.seek(-len(decoder.unused_data), io.SEEK_CUR)
    return bytes(content)
