"""Read ZIP archives on executors, the only ingestion step that Spark does not support natively.

The first step reads only each archive's central directory, so members can be distributed across
tasks. Each task decompresses its member once, verifies it while reading and emits chunks of
complete records. Fields are then parsed, validated and cast in the JVM.
"""

import io
import lzma
import re
import struct
import sys
import zipfile
import zlib
from collections.abc import Callable, Iterator
from functools import partial
from typing import IO

import pyarrow as pa
import pyarrow.fs
from pyspark import cloudpickle

# Serialize this module with task closures so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHUNK_CHARACTERS = 2 << 20
_MAX_HEADER_CHARACTERS = 4096

# A row with a null ``member_name`` represents the archive itself.
_MEMBER_METADATA_FIELDS = [
    ("file_path", pa.string()),
    ("readable", pa.bool_()),
    ("member_name", pa.string()),
    ("size_bytes", pa.int64()),
    ("is_data", pa.bool_()),
    ("shard_digits", pa.string()),
    ("wanted", pa.bool_()),
]
MEMBERS_SCHEMA = pa.schema(
    [
        *_MEMBER_METADATA_FIELDS,
        ("file_uri", pa.string()),
        ("file_bytes", pa.binary()),
        ("data_start", pa.int64()),
        ("data_size", pa.int64()),
        ("method", pa.int32()),
        ("checksum", pa.int64()),
    ]
)
CHUNKS_SCHEMA = pa.schema(
    [
        *_MEMBER_METADATA_FIELDS,
        ("header_record", pa.string()),
        ("records_before", pa.int64()),
        ("records", pa.list_(pa.string())),
    ]
)

# A quote opens a quoted field only at the start of a field. Quoted line breaks do not end a record.
_RECORD_PATTERN = re.compile(r'(?:(?<![^,\n])"(?:[^"]++|"")*+"?|[^"\n]++|")++\n?|\n')

# The fixed part of a ZIP local file header ends with the file name and extra field lengths.
_LOCAL_HEADER_FORMAT = "<26xHH"

# Errors raised by the ZIP reader and its decoders for truncated, corrupt or encrypted archives.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
)

Batches = Iterator[pa.RecordBatch]


class StorageError(Exception):
    """A storage read failed. This does not imply a corrupt archive, so it fails the task."""


class _StorageReader(io.RawIOBase):
    """A file-like archive reader that distinguishes storage failures from archive corruption."""

    def __init__(self, row: dict):
        self._file, self._position = None, 0
        if row.get("file_uri") is None:
            self._file = pa.BufferReader(row["file_bytes"] or b"")
        else:
            filesystem, path = pyarrow.fs.FileSystem.from_uri(row["file_uri"])
            self._file = filesystem.open_input_file(path)
        self.size = self._file.size()

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = offset + (0, self._position, self.size)[whence]
        if not 0 <= position <= self.size:
            raise OSError("position outside the file")
        self._position = position
        return position

    def read(self, size: int = -1) -> bytes:
        remaining = self.size - self._position
        try:
            data = self._file.read_at(
                remaining if size < 0 else min(size, remaining), self._position
            )
        except OSError as error:
            raise StorageError(str(error)) from error
        self._position += len(data)
        return data

    def close(self) -> None:
        if self._file:
            self._file.close()


def list_batches(archives: Batches, with_content: bool) -> Batches:
    """List archive contents as ``MEMBERS_SCHEMA`` batches: one row per archive and one per member.

    With ``with_content``, each ``wanted`` member includes the location of its compressed data. If
    the archive was supplied as bytes, the row contains the member's compressed bytes.
    """
    return _flat_map(
        archives, partial(_list_members, with_content=with_content), MEMBERS_SCHEMA
    )


def inflate_batches(
    members: Batches, headers_only: bool, chunk_characters: int
) -> Batches:
    """Decompress ``MEMBERS_SCHEMA`` batches into ``CHUNKS_SCHEMA`` batches.

    Corruption may not be detected until the end of a member. Its last chunk then has ``readable``
    set to false, and all chunks from that archive must be discarded.
    """
    read = (
        _header
        if headers_only
        else partial(_iter_chunks, chunk_characters=chunk_characters)
    )
    return _flat_map(members, partial(_inflate, read=read), CHUNKS_SCHEMA)


def _flat_map(
    batches: Batches, expand: Callable[[dict], Iterator[dict]], schema: pa.Schema
):
    for batch in batches:
        rows, buffered_size = [], 0
        for index in range(batch.num_rows):
            input_row = batch.slice(index, 1).to_pylist()[0]
            for row in expand(input_row):
                rows.append({"file_path": input_row["file_path"], **row})
                buffered_size += sum(map(len, row.get("records", ()))) + len(
                    row.get("file_bytes") or b""
                )
                if buffered_size >= CHUNK_CHARACTERS:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)


def _list_members(archive: dict, with_content: bool) -> list[dict]:
    with _StorageReader(archive) as file:
        try:
            zip_file = zipfile.ZipFile(file)
            members = [
                _describe_member(entry, archive) for entry in zip_file.infolist()
            ]
            for entry, member in zip(zip_file.infolist(), members, strict=True):
                if with_content and member["wanted"]:
                    zip_file.open(
                        entry
                    ).close()  # Reject bad headers, encryption and unsupported compression.
                    member |= _locate_member_data(file, entry, archive.get("file_uri"))
        except _CORRUPT_ARCHIVE_ERRORS:
            return [{"readable": False}]
    return [{"readable": True}, *members]


def _describe_member(entry: zipfile.ZipInfo, archive: dict) -> dict:
    if max(entry.file_size, entry.compress_size) >= 2**63:
        raise zipfile.BadZipFile("impossible size")
    name_match = re.fullmatch(archive["member_pattern"], entry.filename)
    shard_digits = name_match[1] if name_match else ""
    return {
        "member_name": entry.filename,
        "size_bytes": entry.file_size,
        "is_data": bool(name_match),
        "shard_digits": shard_digits or None,
        "wanted": bool(name_match) and int(shard_digits or 0) >= archive["first_shard"],
    }


def _locate_member_data(
    file: _StorageReader, entry: zipfile.ZipInfo, uri: str | None
) -> dict:
    file.seek(entry.header_offset)
    field_lengths = struct.unpack(
        _LOCAL_HEADER_FORMAT, file.read(struct.calcsize(_LOCAL_HEADER_FORMAT))
    )
    data_start = file.seek(sum(field_lengths), io.SEEK_CUR)
    metadata = {
        "data_size": entry.compress_size,
        "method": entry.compress_type,
        "checksum": entry.CRC,
    }
    if uri is None:
        return metadata | {
            "file_bytes": file.read(entry.compress_size),
            "data_start": 0,
        }
    return metadata | {"file_uri": uri, "data_start": data_start}


def _inflate(
    member: dict, read: Callable[[IO[bytes]], Iterator[dict]]
) -> Iterator[dict]:
    metadata = {name: member[name] for name, _ in _MEMBER_METADATA_FIELDS}
    if not member["wanted"]:
        yield metadata
        return
    entry = zipfile.ZipInfo(member["member_name"])
    entry.compress_type, entry.CRC = member["method"], member["checksum"]
    entry.compress_size, entry.file_size = member["data_size"], member["size_bytes"]
    with _StorageReader(member) as file:
        try:
            file.seek(member["data_start"])
            for chunk in read(zipfile.ZipExtFile(file, "r", entry)):
                yield metadata | chunk
        except _CORRUPT_ARCHIVE_ERRORS:
            yield metadata | {"readable": False}


def _header(content: IO[bytes]) -> Iterator[dict]:
    blocks = filter(None, _iter_record_blocks(content, _MAX_HEADER_CHARACTERS))
    yield {"header_record": next(blocks, [None])[0]}


def _iter_chunks(content: IO[bytes], chunk_characters: int) -> Iterator[dict]:
    blocks = filter(None, _iter_record_blocks(content, chunk_characters))
    header, *records = next(blocks, [None])
    record_offset = 0
    while records is not None:
        yield {
            "header_record": header,
            "records_before": record_offset,
            "records": records,
        }
        record_offset += len(records)
        records = next(blocks, None)


def _iter_record_blocks(
    content: IO[bytes], chunk_characters: int
) -> Iterator[list[str]]:
    reader = io.TextIOWrapper(
        content, encoding="utf-8-sig", errors="replace", newline=""
    )
    remainder = ""
    while block := reader.read(max(chunk_characters, len(remainder))):
        *lines, remainder = _RECORD_PATTERN.findall(remainder + block)
        yield _strip_line_endings(lines)
    yield _strip_line_endings([remainder])


def _strip_line_endings(lines: list[str]) -> list[str]:
    return [
        record
        for line in lines
        if (record := line.removesuffix("\n").removesuffix("\r"))
    ]
