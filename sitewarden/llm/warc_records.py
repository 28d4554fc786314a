"""Byte-level serialization, validation and scanning of WARC records (ISO 28500)."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from itertools import filterfalse, takewhile
from typing import NamedTuple

import pyarrow as pa

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINE = rb"WARC/1\.[01]\r\n"
_RECORD_START_PATTERN = re.compile(_GZIP_MAGIC + b"|" + _VERSION_LINE)
_MAX_MARKER_BYTES = 10
_FIELD_PATTERN = re.compile(r"([!-9;-~]++):((?:[^\r\n]++|\r\n[ \t])*+)\r\n")
_HEADER_PATTERN = re.compile(
    _VERSION_LINE + b"((?:%s)*+)\r\n" % _FIELD_PATTERN.pattern.encode()
)
_REQUIRED_FIELDS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
_BLANK_LINE = b"\r\n\r\n"
_CHUNK_BYTES = 1 << 13
_READ_AHEAD_BYTES = 1 << 22

# Number of trailing bytes read by the decompressor that may belong to data after a corrupt member.
_UNVERIFIED_BYTES = 8


class Record(NamedTuple):
    """A valid record in the byte range from ``start`` to ``stop``. Field names are lowercase."""

    start: int
    stop: int
    fields: dict[str, str]
    payload: bytes


class Gap(NamedTuple):
    """A byte range containing unrecoverable data, and the first check that failed in it."""

    start: int
    stop: int
    reason: str


class _CorruptRecordError(Exception):
    """Raised when validation fails. The argument is the reason code."""


class _ScanResult(NamedTuple):
    """The next offset to scan, the valid ``records``, and any gap among or after them."""

    following: int
    records: list[Record]
    loss: Gap | None = None


def sha1_base32(data: bytes) -> str:
    """Return the Base32 SHA-1 digest used in WARC headers, without the algorithm prefix."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def parse_digest(field: str) -> str | None:
    """Strip a digest's algorithm prefix, normalizing SHA-1 to the :func:`sha1_base32` format."""
    algorithm, _, value = field.partition(":")
    if algorithm.lower() != "sha1":
        return value or None
    if re.fullmatch("[0-9A-Fa-f]{40}", value):
        return base64.b32encode(bytes.fromhex(value)).decode()
    return value.upper() or None


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, omitting fields set to None and adding the block digest and length."""
    fields = {**fields, "WARC-Block-Digest": f"sha1:{sha1_base32(block)}"}
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return (
        f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + _BLANK_LINE
    )


def gzip_member(data: bytes, level: int = 4) -> bytes:
    """Compress ``data`` into a single gzip member."""
    return zlib.compress(data, level, _GZIP_WBITS)


class Scanner:
    """Reads records from a plain or compressed file, resuming after corrupt data.

    Holds a buffer of a few megabytes and one record or member at a time. I/O errors propagate,
    since they do not indicate corruption. Set ``inflated`` for already decompressed content, in
    which gzip members are not decoded.
    """

    def __init__(
        self, file: pa.NativeFile, max_record_bytes: int, inflated: bool = False
    ):
        self._file = file
        self._size = file.size()
        self._limit = max_record_bytes
        self._inflated = inflated
        self._buffer, self._buffered_at = b"", 0

    def scan(self, start: int, stop: int) -> Iterator[Record | Gap]:
        """Yield the records that start within a byte range, and the gaps between them."""
        offset, gap = start, None
        while offset < stop:
            try:
                next_offset, records, new_gap = self._records_at(offset)
            except _CorruptRecordError as exc:
                next_offset = self._next_candidate(offset + 1, stop)
                gap = (
                    gap._replace(stop=next_offset)
                    if gap
                    else Gap(offset, next_offset, str(exc))
                )
            else:
                yield from filter(None, [gap, *records])
                gap = new_gap
            offset = next_offset
        if gap:
            yield gap

    def _records_at(self, start: int) -> _ScanResult:
        if self._inflated or self._read(start, len(_GZIP_MAGIC)) != _GZIP_MAGIC:
            record = self._plain_record(start)
            return _ScanResult(record.stop, [record])
        stop, content = self._inflate(start)
        member_entries = Scanner(
            pa.BufferReader(content), self._limit, inflated=True
        ).scan(0, len(content))
        if stop is None:
            return self._before_the_cut(start, member_entries)
        entries = [entry._replace(start=start, stop=stop) for entry in member_entries]
        gap = next(filterfalse(_is_record, entries), None)
        return _ScanResult(stop, list(filter(_is_record, entries)), gap)

    def _before_the_cut(
        self, start: int, member_entries: Iterator[Record | Gap]
    ) -> _ScanResult:
        """Recover the leading records of a truncated member. Later bytes may not belong to it."""
        records = list(takewhile(_is_record, member_entries))
        if not records:
            raise _CorruptRecordError("cut_off")
        decompressor, stop, remaining = (
            zlib.decompressobj(_GZIP_WBITS),
            start,
            records[-1].stop - 1,
        )
        while remaining:
            data = self._read(stop, _CHUNK_BYTES)
            remaining -= len(decompressor.decompress(data, remaining))
            stop += len(data) - len(decompressor.unconsumed_tail)
        stop -= _UNVERIFIED_BYTES
        recovered_records = [
            record._replace(start=start, stop=stop) for record in records
        ]
        return _ScanResult(stop + 1, recovered_records, Gap(stop, stop + 1, "cut_off"))

    def _inflate(self, offset: int) -> tuple[int | None, bytearray]:
        """Decompress a member and return its end offset (None if truncated) and its content."""
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        content = bytearray()
        while not decompressor.eof:
            if not (data := self._read(offset, _CHUNK_BYTES)):
                return None, content
            offset += len(data)
            try:
                content += decompressor.decompress(data)
            except zlib.error:
                raise _CorruptRecordError("bad_member") from None
            if len(content) > self._limit:
                raise _CorruptRecordError("oversized")
        return offset - len(decompressor.unused_data), content

    def _plain_record(self, start: int) -> Record:
        fields, block_start = self._header(start)
        length = int(fields["content-length"])
        stop = block_start + length + len(_BLANK_LINE)
        if stop > self._size:
            raise _CorruptRecordError("cut_off")
        if self._read(block_start + length, len(_BLANK_LINE)) != _BLANK_LINE:
            raise _CorruptRecordError("bad_length")
        if stop - start > self._limit:
            raise _CorruptRecordError("oversized")
        payload = block = self._read(block_start, length)
        _check_digest(block, fields.get("warc-block-digest"))
        if fields.get("content-type", "").startswith("application/http"):
            payload = block.partition(_BLANK_LINE)[2]
        # A block digest already covers the payload, and a revisit's payload digest describes
        # another record.
        if "warc-block-digest" not in fields and fields["warc-type"] != "revisit":
            _check_digest(payload, fields.get("warc-payload-digest"))
        return Record(start, stop, fields, payload)

    def _header(self, start: int) -> tuple[dict[str, str], int]:
        data = self._read(start, _CHUNK_BYTES)
        if not re.match(_VERSION_LINE, data):
            raise _CorruptRecordError("no_record")
        while _BLANK_LINE not in data and len(data) < min(
            self._size - start, self._limit
        ):
            data = self._read(start, 4 * len(data))
        header = _HEADER_PATTERN.match(data)
        pairs = (
            _FIELD_PATTERN.findall(header[1].decode(errors="replace")) if header else []
        )
        fields = {
            name.lower(): value.replace("\r\n", "").strip(" \t")
            for name, value in pairs
        }
        # A truncated header merges with the next one, which shows up as a duplicate field.
        required_names = sorted(
            name.lower() for name, _ in pairs if name.lower() in _REQUIRED_FIELDS
        )
        if required_names != sorted(_REQUIRED_FIELDS) or not re.fullmatch(
            "[0-9]{1,18}", fields["content-length"]
        ):
            raise _CorruptRecordError("bad_header")
        return fields, start + header.end()

    def _next_candidate(self, offset: int, stop: int) -> int:
        """Return the offset of the next possible gzip member or version line, at most ``stop``."""
        for start in range(offset, stop, _CHUNK_BYTES):
            if match := _RECORD_START_PATTERN.search(
                self._read(start, _CHUNK_BYTES + _MAX_MARKER_BYTES)
            ):
                return min(start + match.start(), stop)
        return stop

    def _read(self, start: int, size: int) -> bytes:
        size = min(size, self._size - start)
        if (
            not self._buffered_at
            <= start
            <= self._buffered_at + len(self._buffer) - size
        ):
            read_size = min(max(size, _READ_AHEAD_BYTES), self._size - start)
            self._buffer, self._buffered_at = (
                self._file.read_at(read_size, start),
                start,
            )
        return self._buffer[
            start - self._buffered_at : start - self._buffered_at + size
        ]


def _is_record(entry: Record | Gap) -> bool:
    return isinstance(entry, Record)


def _check_digest(data: bytes, expected_digest: str | None) -> None:
    """Verify a Base32 or hex digest. Missing digests and unknown algorithms are skipped."""
    algorithm, _, value = (expected_digest or "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, data).digest()
        encoded_digests = digest.hex(), base64.b32encode(
            digest
        ).decode().lower().rstrip("=")
        if value.rstrip("=") not in encoded_digests:
            raise _CorruptRecordError("bad_digest")
