"""Serialize and parse WARC 1.1 records (ISO 28500), with recovery from corrupt archive segments."""

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO

_VERSION_LINES = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_MANDATORY_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")

_POSSIBLE_START = re.compile(b"|".join(map(re.escape, (_GZIP_MAGIC, *_VERSION_LINES))))
_GZIP_WINDOW = 16 + zlib.MAX_WBITS
_CHUNK_BYTES = 1 << 14
_MAX_HEADER_LINE_BYTES = 1 << 24


class CorruptRecordError(ValueError):
    """Raised when a record fails parsing or validation."""


@dataclass(frozen=True)
class Record:
    """A WARC record: its header fields, keyed by lowercase name, and its content block."""

    fields: Mapping[str, str]
    block: bytes

    def http_parts(self) -> tuple[bytes, bytes]:
        """Split the block into HTTP headers and payload. The headers are empty for non-HTTP blocks."""
        if not self.fields.get("content-type", "").startswith("application/http"):
            return b"", self.block
        http_headers, _, payload = self.block.partition(_BLANK_LINE)
        return http_headers, payload


@dataclass(frozen=True)
class ArchiveSegment:
    """A byte range that either contains valid ``records`` or was skipped with the error in ``problem``."""

    start: int
    end: int
    records: tuple[Record, ...] = ()
    problem: str | None = None


def format_sha1_digest(content: bytes) -> str:
    """Return the SHA-1 digest in the conventional WARC format, ``sha1:<base32>``."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def format_record(
    fields: Mapping[str, object], block: bytes, compressed: bool
) -> bytes:
    """Serialize a record, as its own gzip member if ``compressed``. Fields set to None are omitted."""
    fields = {
        **fields,
        "WARC-Block-Digest": format_sha1_digest(block),
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    record = b"".join(
        [_VERSION_LINES[-1], header.encode(), b"\r\n", block, _BLANK_LINE]
    )
    return zlib.compress(record, wbits=_GZIP_WINDOW) if compressed else record


@dataclass(frozen=True)
class Archive:
    """A seekable stream of ``size`` bytes that may mix plain records, gzip members and corrupt data."""

    stream: BinaryIO
    size: int

    def stretches(self, start: int, limit: int) -> Iterator[ArchiveSegment]:
        """Yield contiguous segments from ``start`` up to the first valid record at or after ``limit``."""
        while start < self.size:
            try:
                segment = self._read(start)
            except CorruptRecordError as error:
                next_start = self.next_sound_start(start + 1, self.size)
                segment = ArchiveSegment(
                    start,
                    self.size if next_start is None else next_start,
                    problem=str(error),
                )
            if start >= limit and not segment.problem:
                return
            yield segment
            start = segment.end

    def next_sound_start(self, start: int, limit: int) -> int | None:
        """Return the first offset in ``[start, limit)`` that begins a valid record or member, or None."""
        for chunk_start in range(start, limit, _CHUNK_BYTES):
            self.stream.seek(chunk_start)
            chunk = self.stream.read(_CHUNK_BYTES + len(_VERSION_LINES[0]))
            for match in _POSSIBLE_START.finditer(chunk):
                if match.start() < min(_CHUNK_BYTES, limit - chunk_start):
                    try:
                        return self._read(chunk_start + match.start()).start
                    except CorruptRecordError:
                        continue
        return None

    def _read(self, start: int) -> ArchiveSegment:
        self.stream.seek(start)
        is_gzip = self.stream.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
        self.stream.seek(start)
        if not is_gzip:
            record = _parse_record(self.stream, self.size)
            return ArchiveSegment(start, self.stream.tell(), (record,))

        decompressed, end = self._inflate()
        buffer = io.BytesIO(decompressed)
        records = [_parse_record(buffer, len(decompressed))]
        while buffer.tell() < len(decompressed):
            records.append(_parse_record(buffer, len(decompressed)))
        return ArchiveSegment(start, end, tuple(records))

    def _inflate(self) -> tuple[bytes, int]:
        """Decompress and CRC-check the current gzip member; return its content and end offset."""
        decompressor = zlib.decompressobj(_GZIP_WINDOW)
        parts = []
        while not decompressor.eof:
            chunk = self.stream.read(_CHUNK_BYTES)
            if not chunk:
                raise CorruptRecordError("gzip member is cut off")
            try:
                parts.append(decompressor.decompress(chunk))
            except zlib.error as error:
                raise CorruptRecordError("gzip member is corrupt") from error
        return b"".join(parts), self.stream.tell() - len(decompressor.unused_data)


def _parse_record(stream: BinaryIO, size: int) -> Record:
    if stream.read(len(_VERSION_LINES[0])) not in _VERSION_LINES:
        raise CorruptRecordError("no version line")
    fields = _parse_fields(stream)
    if not re.fullmatch("[0-9]{1,18}", fields["content-length"]):
        raise CorruptRecordError("length is not a number")

    # Check the record terminator first to avoid loading a huge block when the length is corrupt.
    block_start = stream.tell()
    length = int(fields["content-length"])
    stream.seek(min(block_start + length, size))
    if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
        raise CorruptRecordError("block does not end at its stated length")
    stream.seek(block_start)
    record = Record(fields, stream.read(length))
    stream.read(len(_BLANK_LINE))

    _check_digest("block", fields.get("warc-block-digest"), record.block)
    is_partial = "warc-truncated" in fields or "warc-segment-number" in fields
    http_headers, payload = record.http_parts()
    if (
        fields["warc-type"] == "response"
        and not is_partial
        and b"chunked" not in http_headers.lower()
    ):
        _check_digest("payload", fields.get("warc-payload-digest"), payload)
    return record


def _parse_fields(stream: BinaryIO) -> dict[str, str]:
    fields, name = {}, None
    while (line := stream.readline(_MAX_HEADER_LINE_BYTES)) != b"\r\n":
        text = line.decode(errors="replace")
        if name and text.startswith((" ", "\t")):
            fields[name] += " " + text.strip()
            continue
        field_match = re.fullmatch(r"([!-9;-~]+):(.*)\r\n", text)
        # A duplicate mandatory field indicates a truncated header that runs into the next record.
        if (
            not field_match
            or (name := field_match[1].lower()) in fields
            and name in _MANDATORY_FIELDS
        ):
            raise CorruptRecordError("malformed header line")
        fields[name] = field_match[2].strip()
    if missing := [name for name in _MANDATORY_FIELDS if name not in fields]:
        raise CorruptRecordError(f"header lacks {missing[0]}")
    return fields


def _check_digest(part_name: str, digest_header: str | None, content: bytes) -> None:
    algorithm, _, expected = (digest_header or "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, content).digest()
        if expected.rstrip("=") not in (
            digest.hex(),
            base64.b32encode(digest).decode().lower().rstrip("="),
        ):
            raise CorruptRecordError(f"{part_name} digest differs")
