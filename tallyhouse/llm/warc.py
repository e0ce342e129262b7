"""Split a WARC file, uncompressed or gzipped per record, into hashed records, tolerating corrupt data."""

import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

READ_BYTES = 2**20
MAX_HEADER_BYTES = 2**16

_VERSION_PREFIX = b"WARC/1."
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_RECORD_START_PATTERN = re.compile(
    re.escape(_VERSION_PREFIX) + b"|" + re.escape(_GZIP_MAGIC)
)
_HEADER_FIELD_PATTERN = re.compile(
    rb"\r\n(content-length|warc-record-id|warc-target-uri):[ \t]*([^\r\n]*)",
    re.IGNORECASE,
)
_INFLATE_BYTES = 2**13


class WarcRecord(NamedTuple):
    """A stored byte range and its SHA-256 digest. A missing ``record_id`` means it could not be parsed as a record."""

    offset: int
    length: int
    digest: bytes
    record_id: str | None
    target_uri: str | None


class _RandomAccessReader:
    """Random access to a seekable stream through a single bounded buffer."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self.size = stream.seek(0, 2)
        self._start, self._buffer = 0, b""

    def read(self, offset: int, count: int) -> bytes:
        count = min(count, self.size - offset)
        if count <= 0:
            return b""
        if (
            not self._start
            <= offset
            <= offset + count
            <= self._start + len(self._buffer)
        ):
            self._stream.seek(offset)
            self._start, self._buffer = offset, self._stream.read(
                max(count, READ_BYTES)
            )
        return self._buffer[offset - self._start : offset - self._start + count]

    def digest(self, start: int, end: int) -> bytes:
        hasher = hashlib.sha256()
        for offset in range(start, end, READ_BYTES):
            hasher.update(self.read(offset, min(READ_BYTES, end - offset)))
        return hasher.digest()


def hash_records(stream: BinaryIO) -> Iterator[WarcRecord]:
    """Yield hashed records covering every byte of a seekable stream, in order and using bounded memory.

    If the framing is invalid, all bytes up to the next valid record are emitted as one unparseable range, so
    a corrupt record does not affect adjacent records. An empty file yields a single zero-length range.
    """
    reader = _RandomAccessReader(stream)
    offset = 0
    while True:
        end, fields = _parse_record(reader, offset) or (
            _find_next_record(reader, offset + 1),
            {},
        )
        record_id = fields.get("warc-record-id")
        target_uri = fields.get("warc-target-uri")
        yield WarcRecord(
            offset, end - offset, reader.digest(offset, end), record_id, target_uri
        )
        if (offset := end) >= reader.size:
            return


def _find_next_record(reader: _RandomAccessReader, offset: int) -> int:
    """Return the start of the first valid record at or after ``offset``, or the stream size if there is none."""
    for start in range(offset, reader.size, MAX_HEADER_BYTES):
        for match in _RECORD_START_PATTERN.finditer(
            reader.read(start, MAX_HEADER_BYTES + len(_VERSION_PREFIX))
        ):
            if _parse_record(reader, start + match.start()):
                return start + match.start()
    return reader.size


def _parse_record(
    reader: _RandomAccessReader, offset: int
) -> tuple[int, dict[str, str]] | None:
    """Return the end offset and header fields of the record at ``offset``, or None if its framing is invalid."""
    prefix = reader.read(offset, len(_VERSION_PREFIX))
    if prefix.startswith(_GZIP_MAGIC):
        return _parse_gzip_member(reader, offset)
    if prefix != _VERSION_PREFIX:
        return None
    header_buffer = reader.read(offset, MAX_HEADER_BYTES)
    header = header_buffer[: max(header_buffer.find(_BLANK_LINE), 0)]
    fields = _parse_header_fields(header)
    if not re.fullmatch(r"[0-9]{1,18}", fields.get("content-length", "")):
        return None
    block_end = offset + len(header) + len(_BLANK_LINE) + int(fields["content-length"])
    return (
        (block_end + len(_BLANK_LINE), fields)
        if reader.read(block_end, len(_BLANK_LINE)) == _BLANK_LINE
        else None
    )


def _parse_gzip_member(
    reader: _RandomAccessReader, offset: int
) -> tuple[int, dict[str, str]] | None:
    """Like ``_parse_record``, but for a gzip member, which must pass its checksum."""
    decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
    header_buffer = b""
    while not decompressor.eof:
        compressed = reader.read(offset, _INFLATE_BYTES)
        if not compressed:
            return None
        try:
            header_buffer += decompressor.decompress(compressed)[
                : MAX_HEADER_BYTES - len(header_buffer)
            ]
        except zlib.error:
            return None
        offset += len(compressed) - len(decompressor.unused_data)
    return (
        (offset, _parse_header_fields(header_buffer.partition(_BLANK_LINE)[0]))
        if header_buffer.startswith(_VERSION_PREFIX)
        else None
    )


def _parse_header_fields(header: bytes) -> dict[str, str]:
    return {
        name.decode().lower(): value.decode(errors="replace").strip()
        for name, value in _HEADER_FIELD_PATTERN.findall(header)
    }
