"""Tests for writing and recovering WARC archives, using synthetic pages and corruption."""

import gzip
import hashlib
import itertools
import random
import zlib
from unittest.mock import Mock

import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit

from sitewarden.llm.queries import CAPTURED_AT
from sitewarden.llm.warc import PLACEHOLDER_URL, read_archives, write_archives
from sitewarden.llm.warc_records import (
    Gap,
    Record,
    Scanner,
    gzip_member,
    serialize_record,
    sha1_base32,
)
from tests.llm.support import EDGE_CASE_TEXTS, generate_prose
from tests.support import assert_same_rows, rows_of


def pages(spark, rows):
    df = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(
        2
    )
    return df.withColumns(
        dict.fromkeys(("payload", "content", "original"), lit("mine"))
    )


def record(number, block=None):
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<urn:{number}>",
        "WARC-Date": "2020",
    }
    return serialize_record(
        {**fields, "Page-ID": number}, block or generate_prose(30, number).encode()
    )


def scan(data, limit=1 << 20):
    return list(Scanner(pa.BufferReader(data), limit).scan(0, len(data)))


def test_edge_case_pages_round_trip(spark, tmp_path):
    htmls = [*EDGE_CASE_TEXTS[2:], record(1).decode(), "\r\n\r\n", "long " * 3_400_000]
    rows = [(n, f"http://é.example/{n}", html) for n, html in enumerate(htmls)]
    expected = [(n, url, html.encode(), "response", None) for n, url, html in rows]
    long_url = "http://a/" + "b" * 100_000
    rows += [(-1, "a b\r\nPage-ID: 9", None), (40, None, ""), (None, "", "one")]
    rows += [(50, long_url, "tie"), (50, "http://a", "tie")] * 2
    expected += [
        (-1, "a%20b%0D%0APage-ID:%209", b"", "response", None),
        (40, PLACEHOLDER_URL, b"", "revisit", -1),
        (None, PLACEHOLDER_URL, b"one", "revisit", 1),
        *[
            (50, long_url, b"tie", "revisit", 50),
            (50, "http://a", b"tie", "response", None),
        ]
        * 2,
    ]
    write_archives(pages(spark, rows), str(tmp_path / "out"), CAPTURED_AT)
    result = read_archives(spark, str(tmp_path / "out"))
    columns = ("page_id", "url", "payload", "record_type", "refers_to")
    assert_same_rows(result.pages().select(*columns), expected)
    assert result.gaps.collect() == []

    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("out/part-*")
    )
    assert decompressed.count(b"WARC/1.1\r\nWARC-Type: revisit\r\n") == 4
    with pytest.raises(AnalysisException, match="already exists"):
        write_archives(pages(spark, rows[:1]), str(tmp_path / "out"), CAPTURED_AT)


def test_small_payloads_are_not_deduplicated_and_orphaned_revisit_has_no_payload(
    spark, tmp_path
):
    rows = [(n, "u", html) for n, html in enumerate(["long", "long", "abc", "abc"])]
    write_archives(
        pages(spark, rows).coalesce(1), str(tmp_path / "out"), CAPTURED_AT, 4
    )
    [file] = tmp_path.glob("out/part-*")
    (tmp_path / "headless.warc.gz").write_bytes(file.read_bytes()[20:])
    pages_df = read_archives(spark, str(tmp_path / "headless.warc.gz")).pages()
    assert rows_of(pages_df, "page_id", "record_type", "payload_bytes") == [
        (1, "revisit", None),
        (2, "response", 3),
        (3, "response", 3),
    ]


def test_revisit_falls_back_to_response_with_matching_payload_digest(spark, tmp_path):
    def make_record(number, record_type, block=b"", refers_to=None, digest=None):
        fields = {
            "WARC-Type": record_type,
            "WARC-Record-ID": f"<urn:{number}>",
            "WARC-Date": "2020",
        }
        fields |= {
            "Page-ID": number,
            "WARC-Refers-To": refers_to,
            "WARC-Payload-Digest": digest,
        }
        return serialize_record(fields, block)

    shared_digest = f"sha1:{sha1_base32(b'same')}"
    records = [
        make_record(page_id, "response", b"same") for page_id in (1, None, 3, 2, 3)
    ]
    records[0] = records[0].replace(b"same", b"lost")
    records += [
        make_record(10, "revisit", refers_to="<urn:1>", digest=shared_digest),
        make_record(11, "revisit", refers_to="<urn:3>", digest=shared_digest),
        make_record(12, "revisit", digest=shared_digest.lower()),
        *[
            make_record(
                13, "revisit", digest=f"SHA1:{hashlib.sha1(b'same').hexdigest()}"
            )
        ]
        * 2,
        make_record(
            14, "revisit", refers_to="<urn:1>", digest=f"sha1:{sha1_base32(b'other')}"
        ),
        make_record(15, "revisit"),
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(records))
    revisits_df = (
        read_archives(spark, str(tmp_path)).pages().filter("record_type = 'revisit'")
    )
    assert rows_of(revisits_df, "page_id", "refers_to", "payload") == [
        (10, 2, b"same"),
        (11, 3, b"same"),
        (12, 2, b"same"),
        *[(13, 2, b"same")] * 2,
        (14, None, None),
        (15, None, None),
    ]


def test_empty_input_writes_empty_archive(spark, tmp_path):
    write_archives(pages(spark, []), str(tmp_path / "out"), CAPTURED_AT)
    result = read_archives(spark, str(tmp_path / "out"))
    assert result.pages().collect() == result.gaps.collect() == []


@pytest.mark.parametrize(
    ("damaged", "reason"),
    [
        (b"junk \x1f\x8b\x08 WARC/1.0\r\n" * 3, "no_record"),
        (gzip_member(record(9))[:-8] + bytes(8), "bad_member"),
        (gzip_member(record(9)[:-9]), "cut_off"),
        (gzip_member(record(9, bytes(2 << 20))), "oversized"),
        (record(9).replace(b"WARC-Date", b"WARC-Day"), "bad_header"),
        (record(9)[:55], "bad_header"),
        (record(9, b"abc").replace(b"Length: 3", b"Length: 9"), "bad_length"),
        (record(9, b"abc").replace(b"Length: 3", b"Length: 99999"), "cut_off"),
        (record(9, b"abc").replace(b"abc", b"abd"), "bad_digest"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_validation_failure_quarantines_only_invalid_bytes(damaged, reason):
    for encode in (bytes, gzip_member):
        first = encode(record(1))
        before, gap, after = scan(first + damaged + encode(record(2)))
        assert gap == Gap(len(first), len(first) + len(damaged), reason)
        assert [before.fields["page-id"], after.fields["page-id"]] == ["1", "2"]


@pytest.mark.parametrize("pack", [bytes, gzip_member])
def test_bit_flip_or_truncation_never_drops_other_records_or_alters_payloads(pack):
    first, middle, last = (pack(record(page_id)) for page_id in range(3))
    payloads = [entry.payload for entry in scan(first + middle + last)]
    for offset, byte in enumerate(middle):
        for suffix in (bytes([byte ^ 4]) + middle[offset + 1 :], b""):
            data = first + middle[:offset] + suffix + last
            entries = scan(data)
            assert [e.payload for e in entries if isinstance(e, Record)] in (
                payloads,
                payloads[::2],
            )
            assert [0, *(e.stop for e in entries)] == [
                *(e.start for e in entries),
                len(data),
            ]


def extract_page_ids(entries):
    return [
        int(entry.fields["page-id"]) for entry in entries if isinstance(entry, Record)
    ]


def test_corrupt_record_does_not_affect_others_in_same_gzip_member():
    member = gzip_member(
        record(1) + record(9, b"abc").replace(b"abc", b"abd") + record(2)
    )
    entries = scan(member + gzip_member(record(3)))
    assert extract_page_ids(entries) == [1, 2, 3]
    assert [e for e in entries if isinstance(e, Gap)] == [
        Gap(0, len(member), "bad_digest")
    ]
    double_gzipped = gzip_member(member)
    assert scan(double_gzipped) == [Gap(0, len(double_gzipped), "no_record")]


@pytest.mark.parametrize("level", [0, 6])
def test_truncated_gzip_member_yields_each_complete_record_once(level):
    records = [record(page_id) for page_id in range(4)]
    member = gzip_member(b"".join(records), level)
    end_offsets = [*itertools.accumulate(map(len, records))]
    for size in range(3, len(member)):
        *entries, gap = scan(member[:size])
        decompressed_size = len(zlib.decompressobj(31).decompress(member[:size]))
        assert extract_page_ids(entries) == [
            page_id
            for page_id, end in enumerate(end_offsets)
            if end <= decompressed_size
        ]
        assert gap == Gap(entries[-1].stop if entries else 0, size, "cut_off")


@pytest.mark.parametrize("level", [0, 6])
def test_range_reads_match_full_read_for_multi_record_members(spark, tmp_path, level):
    corrupt = gzip_member(b"junk".join(map(record, range(60))), level)
    truncated = gzip_member(b"".join(map(record, range(60, 121))), level)[:-40]
    (tmp_path / "whole.warc.gz").write_bytes(corrupt + truncated)
    full_read, range_read = (
        read_archives(spark, str(tmp_path), size) for size in (1 << 20, 7001)
    )
    assert rows_of(full_read.records, "page_id") == list(zip(range(120)))
    assert rows_of(full_read.gaps, "stop", "reason") == [
        (len(corrupt), "no_record"),
        (len(corrupt + truncated), "cut_off"),
    ]
    assert rows_of(range_read.records) == rows_of(full_read.records)
    assert rows_of(range_read.gaps) == rows_of(full_read.gaps)


def test_reads_records_from_other_warc_writers():
    folded_header_record = (
        b"WARC/1.0\r\nwarc-type:response\r\nWARC-Record-ID: <a>\r\nWARC-Date: 2020\r\n"
        b"Note: one\r\n two\r\nContent-Type: application/http\r\nContent-Length: 9\r\n"
        b"WARC-Payload-Digest: MD5:0cc175b9c0f1b6a831c399e269772661\r\n\r\nHEAD\r\n\r\na\r\n\r\n"
    )
    first, second = scan(gzip.compress(folded_header_record + record(2)))
    assert (first.fields["note"], first.payload, second.fields["page-id"]) == (
        "one two",
        b"a",
        "2",
    )


def test_storage_error_is_not_treated_as_corruption():
    failing_file = Mock(
        size=lambda: 1000, read_at=Mock(side_effect=OSError("timed out"))
    )
    with pytest.raises(OSError, match="timed out"):
        list(Scanner(failing_file, 1000).scan(0, 1000))


@pytest.mark.parametrize("range_bytes", [1 << 20, 1009])
def test_corrupt_file_recovery_is_independent_of_range_size(
    spark, tmp_path, range_bytes
):
    noise = random.Random(0).randbytes(3000)
    nested = record(
        50, b"".join(record(n) + gzip_member(record(n)) for n in range(60, 66))
    )
    chunks = [(n, (bytes, gzip_member)[n % 2](record(n))) for n in range(12)]
    chunks[3:3] = [(None, noise), (50, nested)]
    chunks += [(None, gzip_member(record(70))[:-30])]
    (tmp_path / "a 100%.warc").write_bytes(b"".join(data for _, data in chunks))
    (tmp_path / "empty.warc").touch()
    bounds = itertools.pairwise(
        itertools.accumulate((len(d) for _, d in chunks), initial=0)
    )
    expected = [
        (page_id, *span) for (page_id, _), span in zip(chunks, bounds, strict=True)
    ]

    result = read_archives(spark, str(tmp_path), range_bytes)
    valid_rows = [row for row in expected if row[0] is not None]
    assert_same_rows(result.records.select("page_id", "start", "stop"), valid_rows)
    gaps = rows_of(result.gaps, "start", "stop", "reason")
    assert gaps == [(*expected[3][1:], "no_record"), (*expected[-1][1:], "cut_off")]
