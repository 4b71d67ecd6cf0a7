"""Read WARC records from a stream and rewrite archives with one gzip member per record."""

import gzip
import json
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

RECORD_END = b"\r\n\r\n"
CHUNK_BYTES = 2**20
MAX_HEADER_BYTES = 2**24
GZIP_LEVEL = 4


class CorruptArchiveError(ValueError):
    """Raised when the input is not a complete sequence of WARC records."""


@dataclass(frozen=True)
class WarcRecord:
    """A raw header, its fields keyed by lowercase name, and a content block to consume before the next record."""

    header: bytes
    fields: dict[str, str]
    block: Iterator[bytes]


def read_records(stream: BinaryIO) -> Iterator[WarcRecord]:
    """Yield records from an uncompressed stream, delimited by Content-Length regardless of their content."""
    while version := stream.readline(MAX_HEADER_BYTES):
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise CorruptArchiveError(f"Expected a record, found {version[:40]!r}")
        header = bytearray(version)
        while (line := stream.readline(MAX_HEADER_BYTES - len(header))) not in (
            b"\r\n",
            b"\n",
        ):
            if not line:
                raise CorruptArchiveError("A header does not end")
            header += line
        fields = _fields(header)
        if not fields.get("content-length", "").isdecimal():
            raise CorruptArchiveError("A record has no valid Content-Length")
        block = _read_chunks(stream, int(fields["content-length"]))
        yield WarcRecord(bytes(header + line), fields, block)
        for _ in block:
            pass


def split_into_members(
    source: BinaryIO, archive: BinaryIO, index: BinaryIO, archive_name: str
) -> int:
    """Rewrite each record as a separate gzip member with an index entry, and return the record count.

    Decompresses `source` in a single pass and buffers one chunk at a time, regardless of file or record size.
    """
    offset = record_count = 0
    with gzip.open(source) as decompressed:
        for record_count, record in enumerate(read_records(decompressed), start=1):
            compressor = zlib.compressobj(GZIP_LEVEL, wbits=31)
            length = archive.write(compressor.compress(record.header))
            length += sum(
                archive.write(compressor.compress(chunk)) for chunk in record.block
            )
            length += archive.write(
                compressor.compress(RECORD_END) + compressor.flush()
            )
            entry = {
                "archive": archive_name,
                "offset": offset,
                "length": length,
                "record_type": record.fields.get("warc-type"),
                "record_id": record.fields.get("warc-record-id"),
                "url": record.fields.get("warc-target-uri"),
            }
            index.write(json.dumps(entry).encode() + b"\n")
            offset += length
    return record_count


def _fields(header: bytes) -> dict[str, str]:
    lines = (
        line.partition(":") for line in header.decode(errors="replace").split("\n")[1:]
    )
    return {name.lower(): value.strip(" \t\r") for name, colon, value in lines if colon}


def _read_chunks(stream: BinaryIO, length: int) -> Iterator[bytes]:
    while length:
        chunk = stream.read(min(length, CHUNK_BYTES))
        if not chunk:
            raise CorruptArchiveError("A record is cut off")
        length -= len(chunk)
        yield chunk
