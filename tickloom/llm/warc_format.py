"""Encode and parse WARC records (ISO 28500). Headers are parsed first, and content is read only on demand."""

import gzip
import io
import struct
import zlib
from collections.abc import Iterator, Mapping
from contextlib import suppress
from typing import BinaryIO

_END_OF_RECORD = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_MAX_HEADER_LINE_BYTES = 2**24

# Guards against decompression bombs. A payload that would exceed this size is left compressed.
MAX_DECOMPRESSED_BYTES = 2**27

# A gzip header whose only extra field is the conventional "skip lengths": the compressed and uncompressed member sizes.
_MEMBER_HEADER_FORMAT = "<4s6x6sII"
_MEMBER_HEADER_BYTES = struct.calcsize(_MEMBER_HEADER_FORMAT)
_WITH_EXTRA_FIELD = b"\x1f\x8b\x08\x04"
_SKIP_LENGTHS = b"\x0c\x00sl\x08\x00"


class WarcError(ValueError):
    """Raised when a file is not a WARC archive or is truncated."""


def encode_record(headers: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialise a WARC record. Null headers are omitted, and line breaks in headers are percent-encoded."""
    fields = {
        name: value
        for name, value in headers.items()
        if value is not None and name.lower() != "content-length"
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items()),
        f"Content-Length: {len(block)}",
        "",
    ]
    head = "".join(
        line.replace("\r", "%0D").replace("\n", "%0A") + "\r\n" for line in lines
    )
    return head.encode() + block + _END_OF_RECORD


def encode_gzip_member(record: bytes, level: int) -> bytes:
    """Compress ``record`` as a standalone gzip member, storing its sizes in the header so that readers can skip it."""
    body = zlib.compress(record, level, -zlib.MAX_WBITS) + struct.pack(
        "<II", zlib.crc32(record), len(record)
    )
    size = _MEMBER_HEADER_BYTES + len(body)
    return (
        struct.pack(
            _MEMBER_HEADER_FORMAT, _WITH_EXTRA_FIELD, _SKIP_LENGTHS, size, len(record)
        )
        + body
    )


class WarcRecord:
    """A WARC record with parsed ``headers``, keyed by lowercase name, and a lazily read content block."""

    def __init__(self, stream: BinaryIO):
        self.headers = _read_headers(stream)
        if not self.headers.get("content-length", "").isdecimal():
            raise WarcError("A record has no Content-Length.")
        self.length = int(self.headers["content-length"])
        self.end = stream.tell() + self.length
        self._stream = stream

    def read(self) -> tuple[str | None, bytes]:
        """Return the HTTP status line and headers (``None`` for a non-HTTP block), and the decoded payload."""
        block = self._stream.read(self.length)
        if len(block) < self.length:
            raise WarcError("A record is cut short.")
        if (
            not self.headers.get("content-type", "")
            .lower()
            .startswith("application/http")
        ):
            return None, block
        message = io.BytesIO(block)
        message.readline()
        headers = _read_headers(message)
        head = block[: message.tell()].rstrip(b"\r\n").decode(errors="replace")
        body = message.read()
        try:
            return head, _decode_body(body, headers)
        except ValueError:
            return head, body


class _BoundedReader:
    """Limits reads to the next ``size`` bytes of a file, so that decompression stops at the end of a gzip member."""

    def __init__(self, file: BinaryIO, size: int):
        self._file, self._left = file, size

    def read(self, size: int) -> bytes:
        data = self._file.read(min(size, self._left))
        self._left -= len(data)
        return data


def read_records(file: BinaryIO, size: int) -> Iterator[WarcRecord]:
    """Yield the records of a plain or gzipped file of ``size`` bytes. Advancing the iterator skips unread content.

    Skipping is a seek in plain files and in gzipped files whose members store their sizes. Otherwise the block must be
    decompressed to find its end, but it is neither retained nor parsed.
    """
    if file.read(len(_GZIP_MAGIC)) != _GZIP_MAGIC:
        file.seek(0)
        yield from _iter_records(file, size)
        return
    offset = 0
    while offset < size:
        file.seek(offset)
        header = file.read(_MEMBER_HEADER_BYTES).ljust(_MEMBER_HEADER_BYTES)
        magic, extra_field, member_size, uncompressed_size = struct.unpack(
            _MEMBER_HEADER_FORMAT, header
        )
        file.seek(offset)
        if (magic, extra_field) != (
            _WITH_EXTRA_FIELD,
            _SKIP_LENGTHS,
        ) or not member_size:
            yield from _iter_records(gzip.GzipFile(fileobj=file, mode="rb"), None)
            return
        if offset + member_size > size:
            raise WarcError("A record is cut short.")
        yield from _iter_records(
            gzip.GzipFile(fileobj=_BoundedReader(file, member_size), mode="rb"),
            uncompressed_size,
        )
        offset += member_size


def _iter_records(stream: BinaryIO, size: int | None) -> Iterator[WarcRecord]:
    while line := stream.readline(_MAX_HEADER_LINE_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise WarcError(f"Expected a WARC record, found {line[:40]!r}.")
        record = WarcRecord(stream)
        if size is not None and record.end > size:
            raise WarcError("A record is cut short.")
        yield record
        # If the block was read, continue to the end of the stream so that the gzip member's checksum is verified.
        if (
            size is not None
            and record.end + len(_END_OF_RECORD) >= size
            and stream.tell() < record.end
        ):
            return
        if stream.seek(record.end) < record.end:
            raise WarcError("A record is cut short.")


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    """Parse headers up to the next empty line, unfolding continuation lines and joining repeated fields with commas."""
    headers: dict[str, str] = {}
    name = None
    while (
        line := stream.readline(_MAX_HEADER_LINE_BYTES)
        .decode(errors="replace")
        .rstrip("\r\n")
    ):
        if name is not None and line[0] in " \t":
            headers[name] += " " + line.strip(" \t")
            continue
        name, _, value = line.partition(":")
        name = name.strip().lower()
        value = value.strip(" \t")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    return headers


def _decode_body(body: bytes, headers: Mapping[str, str]) -> bytes:
    if "chunked" in headers.get("transfer-encoding", "").lower():
        stream, chunks = io.BytesIO(body), []
        while size := int(stream.readline().partition(b";")[0], 16):
            chunks.append(stream.read(min(size, len(body))))
            stream.readline()
        body = b"".join(chunks)
    if headers.get("content-encoding", "").lower() in ("gzip", "x-gzip", "deflate"):
        return _decompress_body(body)
    return body


def _decompress_body(body: bytes) -> bytes:
    # Adding 32 auto-detects a gzip or zlib wrapper. Some servers send raw deflate instead.
    for window_bits in (zlib.MAX_WBITS + 32, -zlib.MAX_WBITS):
        decompressor = zlib.decompressobj(window_bits)
        with suppress(zlib.error):
            payload = decompressor.decompress(body, MAX_DECOMPRESSED_BYTES)
            if decompressor.eof and (window_bits > 0 or not decompressor.unused_data):
                return payload
    raise ValueError("The payload is damaged or too large to inflate.")
