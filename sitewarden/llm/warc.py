"""Write pages to WARC archives and read them back, recovering valid records from corrupt files."""

import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    lag,
    last,
    least,
    length,
    lit,
    nullif,
    sequence,
    sha2,
    struct,
    unhex,
    when,
)

from sitewarden.llm.tasks import CHUNK_BYTES, Columns, map_batches, map_chunks
from sitewarden.llm.warc_records import (
    Gap,
    Record,
    Scanner,
    gzip_member,
    serialize_record,
    sha1_base32,
    parse_digest,
)
from sitewarden.operators.joins import lookup_join
from sitewarden.workspace import materialize_as_table

PAGE_ID_FIELD = "Page-ID"
PLACEHOLDER_URL = "about:invalid"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_PAYLOAD_COLUMNS = ("payload_bytes", "payload")
_ENTRY_SCHEMA = (
    "file string, range_start long, start long, stop long, reason string, record_type string,"
    " record_id string, page_id string, url string, date string, original_id string,"
    " payload_digest string, payload_bytes long, payload binary"
)


def write_archives(
    pages_df: DataFrame,
    output_dir: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    file_bytes: int = 48 << 20,
) -> None:
    """Write one record per ``page_id, url, html`` row to gzip files in a new ``output_dir``.

    The payload is the full ``html`` as UTF-8, or empty if it is null. Identical payloads of at
    least ``min_revisit_bytes`` are deduplicated: the page with the smallest ID gets a ``response``
    record and the others get a ``revisit`` that refers to it. Null IDs sort last, ties go to the
    smallest URL, and duplicate rows produce duplicate records. A null or empty URL is written as
    ``PLACEHOLDER_URL``, and spaces and control characters in URLs are percent-encoded. Other
    columns are ignored, and empty input produces a directory with no records.

    Each record is a gzip member, and each file holds about ``file_bytes`` of payload. Spark's text
    writer commits the files, so failed or retried tasks leave no partial or duplicate output. It
    names them ``part-*.txt``; WARC readers detect the format from the content.
    """
    payload = coalesce(col("html").cast("binary"), lit(b""))
    url = coalesce(nullif(col("url").cast("string"), lit("")), lit(PLACEHOLDER_URL))
    page_id = col("page_id").cast("long")
    page = struct(
        page_id.isNull().alias("unnumbered"), page_id.alias("id"), url.alias("url")
    )
    hashed_df = pages_df.select(
        payload.alias("payload"),
        page.alias("page"),
        unhex(sha2(payload, 256)).alias("content"),
    )
    originals_df = materialize_as_table(
        hashed_df.filter(length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.min("page").alias("original"), count("*").alias("pages"))
        .filter(col("pages") > 1)
    )
    joined_df = lookup_join(hashed_df, originals_df, "content").select(
        "payload", "page", "original"
    )
    date = f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    members_df = map_chunks(
        joined_df, partial(_compress_records, date), "members binary"
    )
    writer = members_df.select(col("members").cast("string")).write
    chunks_per_file = max(file_bytes // CHUNK_BYTES, 1)
    writer.option("maxRecordsPerFile", chunks_per_file).text(
        output_dir, "none", lineSep="\0"
    )


def _compress_records(date: str, *columns: pa.Array) -> Iterator[Columns]:
    rows = zip(*[column.to_pylist() for column in columns], strict=True)
    members = b"".join(gzip_member(_serialize_page_record(date, *row)) for row in rows)
    # The writer appends a NUL separator to each row, which replaces the last byte dropped here.
    # That is the high byte of the gzip size field, which is zero for members under 16 MB. If it
    # is nonzero, append an empty member so the data ends in a zero byte.
    if members[-1]:
        members += gzip_member(b"")
    yield [[members[:-1]]]


def _serialize_page_record(
    date: str, payload: bytes, page: dict, original: dict | None
) -> bytes:
    digest = sha1_base32(payload)

    def escape_url(page_info: dict) -> str:
        return re.sub(
            r"[\x00-\x20\x7f]", lambda match: quote(match[0]), page_info["url"]
        )

    def make_record_id(page_info: dict) -> str:
        name = f"{page_info['url']} {page_info['id']} {date} {digest}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": make_record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": escape_url(page),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http;msgtype=response",
        PAGE_ID_FIELD: page["id"],
    }
    if original in (None, page):
        return serialize_record(fields, _HTTP_HEADER_TEMPLATE % len(payload) + payload)
    fields |= {
        "WARC-Type": "revisit",
        "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": make_record_id(original),
        "WARC-Refers-To-Target-URI": escape_url(original),
        "WARC-Refers-To-Date": date,
    }
    return serialize_record(fields, _HTTP_HEADER_TEMPLATE % len(payload))


@dataclass(frozen=True)
class ArchiveReadResult:
    """The result of :func:`read_archives`. Every input byte belongs to a record or a gap.

    Both DataFrames have ``file`` and the byte range from ``start`` to ``stop``. ``gaps`` adds
    ``reason``: ``no_record``, ``bad_member``, ``bad_header``, ``bad_length``, ``bad_digest``,
    ``cut_off`` or ``oversized``. ``records`` adds ``record_type``, ``record_id``, ``page_id``,
    ``url``, ``date``, the ``original_id`` that a revisit refers to, ``payload_digest`` (Base32
    SHA-1), ``payload_bytes`` and ``payload``. For a revisit, the digest comes from its header and
    the last two columns are null.
    """

    records: DataFrame
    gaps: DataFrame

    def pages(self) -> DataFrame:
        """Return responses and revisits, each with its full ``payload`` and ``payload_bytes``.

        A revisit gets both from its original response, whose ``page_id`` becomes ``refers_to``. If
        that response is missing or unspecified, the fallback is the response with the same payload
        digest and the smallest page ID. All three columns are null if there is no match. Only
        revisits and the responses they need are joined.
        """
        responses_df = self.records.filter(col("record_type") == "response")
        revisits_df = self.records.filter(col("record_type") == "revisit").drop(
            *_PAYLOAD_COLUMNS
        )
        candidates_df = responses_df.select(
            col("record_id").alias("original_id"),
            "payload_digest",
            "page_id",
            *_PAYLOAD_COLUMNS,
        )
        ids_df = _find_matching_keys(revisits_df, candidates_df, "original_id")
        resolved_df = lookup_join(
            revisits_df,
            _select_original_responses(candidates_df, ids_df),
            "original_id",
            "inner",
        )
        unmatched_df = materialize_as_table(
            lookup_join(revisits_df, ids_df, "original_id", "left_anti")
        )
        if not unmatched_df.isEmpty():
            digests_df = _find_matching_keys(
                unmatched_df, candidates_df, "payload_digest"
            )
            fallback_df = lookup_join(
                unmatched_df,
                _select_original_responses(candidates_df, digests_df),
                "payload_digest",
            )
            resolved_df = resolved_df.unionByName(fallback_df)
        return responses_df.unionByName(resolved_df, allowMissingColumns=True)


def _find_matching_keys(
    revisits_df: DataFrame, responses_df: DataFrame, join_key: str
) -> DataFrame:
    """Return the distinct ``join_key`` values present in both inputs, without reading payloads."""
    revisit_keys_df = materialize_as_table(revisits_df.select(join_key).distinct())
    matched_df = lookup_join(
        responses_df.select(join_key), revisit_keys_df, join_key, "left_semi"
    )
    return materialize_as_table(matched_df.distinct())


def _select_original_responses(
    responses_df: DataFrame, keys_df: DataFrame
) -> DataFrame:
    """Return the response with the smallest page ID (nulls last) for each key in ``keys_df``."""
    [join_key] = keys_df.columns
    page_id = col("page_id")
    original = F.min(
        struct(page_id.isNull(), page_id.alias("refers_to"), *_PAYLOAD_COLUMNS)
    )
    return (
        lookup_join(responses_df, keys_df, join_key, "left_semi")
        .groupBy(join_key)
        .agg(original.alias("first"))
        .select(
            join_key, *[f"first.{name}" for name in ("refers_to", *_PAYLOAD_COLUMNS)]
        )
    )


def read_archives(
    spark: SparkSession,
    path: str,
    range_bytes: int = 64 << 20,
    max_record_bytes: int = 1 << 30,
) -> ArchiveReadResult:
    """Read a plain or gzipped WARC file, or a directory of them, skipping corrupt data.

    Each record's gzip checksum, header, length and digest are validated. After a failure, the
    reader resumes at the next valid gzip member or version line and reports the skipped bytes as a
    gap. A record or member larger than ``max_record_bytes`` uncompressed is also reported as a gap.
    Duplicate records are kept, missing fields are null, and an empty file or directory produces no
    rows.

    A member may hold many records, as when a file is compressed as a whole. If some are corrupt,
    the rest are located by their version lines, and the member is also reported as a gap. If a
    member is truncated, the records before the truncation are kept. A checksum mismatch discards
    every record in the member.

    The same recovery lets a task start at any offset. Files larger than ``range_bytes`` are split
    into ranges of that size, each read by one task through PyArrow. Results do not depend on how
    files are split.
    """
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    files_df = files_df.select(
        col("_metadata.file_path").alias("file"), "length", "content"
    )
    is_small = col("length") <= range_bytes

    def scan_entries(df: DataFrame) -> DataFrame:
        return materialize_as_table(
            map_batches(df, partial(_scan_ranges, max_record_bytes), _ENTRY_SCHEMA)
        )

    entries_df = scan_entries(
        files_df.filter(is_small).select("file", lit(0), "length", "content")
    )
    starts = sequence(lit(0), col("length") - 1, lit(range_bytes))
    ranges_df = files_df.filter(~is_small).select(
        "file", "length", explode(starts).alias("start")
    )
    if num_ranges := ranges_df.count():
        stop = least(col("start") + range_bytes, "length")
        ranges_df = ranges_df.select("file", "start", stop, lit(None).cast("binary"))
        entries_df = entries_df.union(
            _drop_overlapping_entries(scan_entries(ranges_df.repartition(num_ranges)))
        )

    records_df = entries_df.filter(col("reason").isNull()).drop("range_start", "reason")
    gaps_df = _merge_adjacent_gaps(entries_df.filter(col("reason").isNotNull()))
    return ArchiveReadResult(
        records_df.withColumn("page_id", col("page_id").try_cast("long")), gaps_df
    )


def _drop_overlapping_entries(entries_df: DataFrame) -> DataFrame:
    """Drop entries that lie inside a record from an earlier range, such as a nested archive.

    If an entry extends past the end of that record, the remainder becomes a gap.
    """
    range_window = Window.partitionBy("file").orderBy("range_start")
    max_prev_stop = F.max("stop").over(
        range_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    coverage_df = entries_df.groupBy("file", "range_start").agg(
        F.max("stop").alias("stop")
    )
    coverage_df = materialize_as_table(
        coverage_df.select("file", "range_start", max_prev_stop.alias("covered"))
    )
    clipped_start = greatest("start", "covered")
    reason = coalesce("reason", when(clipped_start > col("start"), "no_record"))
    return (
        lookup_join(entries_df, coverage_df, ["file", "range_start"])
        .filter(clipped_start < col("stop"))
        .withColumns({"start": clipped_start, "reason": reason})
        .drop("covered")
    )


def _merge_adjacent_gaps(gaps_df: DataFrame) -> DataFrame:
    file_window = Window.partitionBy("file").orderBy("start")
    starts_new_gap = col("start") > lag("stop", default=-1).over(file_window)
    return (
        gaps_df.withColumn("first", when(starts_new_gap, struct("start", "reason")))
        .withColumn("first", last("first", ignorenulls=True).over(file_window))
        .groupBy("file", "first")
        .agg(F.max("stop").alias("stop"))
        .select("file", "first.start", "stop", "first.reason")
    )


def _scan_ranges(
    max_record_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[Columns]:
    rows, buffered_bytes = [], 0
    for file_range in (
        row for batch in batches for row in zip(*batch.columns, strict=True)
    ):
        uri, start, stop, content = (value.as_py() for value in file_range)
        with _open_file(uri, content) as file:
            for entry in Scanner(file, max_record_bytes).scan(start, stop):
                rows.append(
                    (uri, start, entry.start, entry.stop, *_entry_to_row(entry))
                )
                buffered_bytes += len(rows[-1][-1] or b"") + 1024
                if buffered_bytes >= CHUNK_BYTES:
                    yield list(zip(*rows, strict=True))
                    rows, buffered_bytes = [], 0
    if rows:
        yield list(zip(*rows, strict=True))


def _open_file(uri: str, content: bytes | None) -> pa.NativeFile:
    if content is not None:
        return pa.BufferReader(content)
    filesystem, path = pyarrow.fs.FileSystem.from_uri(uri)
    return filesystem.open_input_file(path)


def _entry_to_row(entry: Record | Gap) -> tuple:
    names = (
        "warc-type",
        "warc-record-id",
        PAGE_ID_FIELD.lower(),
        "warc-target-uri",
        "warc-date",
    )
    names += ("warc-refers-to",)
    if isinstance(entry, Gap):
        return entry.reason, *[None] * (len(names) + 3)
    values = map(entry.fields.get, names)
    if entry.fields["warc-type"] == "revisit":
        return (
            None,
            *values,
            parse_digest(entry.fields.get("warc-payload-digest", "")),
            None,
            None,
        )
    return None, *values, sha1_base32(entry.payload), len(entry.payload), entry.payload
