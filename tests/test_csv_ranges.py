"""Test that parallel byte-range CSV reads match a single-task read. All records are synthetic."""

import csv
import io
import itertools
import random
from datetime import datetime
from unittest.mock import Mock

import pytest

from sitewarden.schemas import INT, TEXT, build_schema
from sitewarden.sources import csv_files, csv_ranges
from sitewarden.sources.csv_files import read_csv, read_csv_by_name, write_csv
from sitewarden.sources.tables import read_validated_tables
from tests.support import assert_same_rows, rows_of

SCHEMA = build_schema(number=INT, text=TEXT, more=TEXT)
CSV_FRAGMENTS = [
    "",
    " ",
    '"',
    ",",
    "\\",
    "\n",
    "\r",
    "\r\n",
    "#",
    "é",
    '","',
    "\ufeff",
    "\0",
    "0",
]
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


def render_csv(header, rows, **dialect):
    buffer = io.StringIO(newline="")
    csv.writer(buffer, **dialect).writerows([header, *rows])
    return buffer.getvalue()


@pytest.fixture
def ranges_found(monkeypatch):
    """Capture the starting state of each byte range, in file order."""
    captured = []

    def capture_ranges(lines, original=csv_ranges._chained_ranges):
        ranges = original(lines)
        captured.extend(ranges.values())
        return ranges

    monkeypatch.setattr(csv_ranges, "_chained_ranges", capture_ranges)
    return captured


def test_large_csv_with_quoted_newlines_is_read_in_parallel(
    spark, configure, tmp_path, ranges_found
):
    configure(
        {
            MAX_PARTITION_BYTES_KEY: 4096,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 50,
        }
    )
    rng = random.Random(1)
    rows = [
        ("a" + "".join(rng.choices(CSV_FRAGMENTS, k=25)), n / 4, "007", 1.5)
        for n in range(1500)
    ]
    # This field spans several byte ranges, and each of its lines looks like a valid record.
    rows[700] = ("x,1.0,007,1.5\n" * 1000, 0.0, '"', 2.0)
    content = "\ufeff" + render_csv(
        ["address", "lon", "code.1", "lat"], rows
    ).removesuffix("\r\n")
    (tmp_path / "gazetteer.csv").write_bytes(content.encode())

    [actual_df] = read_validated_tables(spark, str(tmp_path), "gazetteer")
    assert actual_df.columns == ["address", "lon", "code.1", "lat"]
    assert_same_rows(actual_df, rows)
    assert len(ranges_found) > 20
    assert {byte_range.within_quotes for byte_range in ranges_found} == {True, False}
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None


def test_stray_quotes_and_blank_lines_match_single_task_read(
    spark, configure, tmp_path
):
    records = [
        '1,5" pipe,a',
        "",
        '2,"b\n\n3,5"" pipe,c",6" pipe',
        '4,,""',
        '5,"""",","',
    ] * 20
    (tmp_path / "a.csv").write_text("\n".join(["", "number,text,more", *records, ""]))
    (tmp_path / "b.csv").write_text('"number",TEXT,more')
    (tmp_path / "c.csv").touch()
    single_task_df = read_csv(
        spark, str(tmp_path), SCHEMA, keep_empty_text=True, in_ranges=False
    )
    expected = rows_of(single_task_df)
    assert len(expected) == 80
    configure({MAX_PARTITION_BYTES_KEY: 71})
    assert (
        rows_of(read_csv(spark, str(tmp_path), SCHEMA, keep_empty_text=True))
        == expected
    )


def test_export_round_trips_strings_when_read_in_ranges(spark, configure, tmp_path):
    texts = [None, *map("".join, itertools.product(CSV_FRAGMENTS, repeat=3))]
    rows = [(text, datetime(2020, 1, 1, 0, 0, 0, 7), 0.1 + 0.2, text) for text in texts]
    df = spark.createDataFrame(
        rows, "record string, at timestamp_ntz, c0 double, last string"
    )
    write_csv(df.coalesce(2), str(tmp_path))
    configure({MAX_PARTITION_BYTES_KEY: 20_000})
    assert_same_rows(
        read_csv(spark, str(tmp_path), df.schema, keep_empty_text=True), rows
    )


@pytest.mark.parametrize(
    ("content", "problem"),
    [
        ("number,more,text\n1,a,b\n", "expected the CSV header"),
        ("number,text,more\n1,a,b\nx,a,b\n", "MALFORMED_RECORD"),
        ('number,text,more\n1,"never closed,b\n2,a,b\n', "MALFORMED_RECORD"),
    ],
)
def test_mismatched_header_or_malformed_record_raises(
    spark, tmp_path, content, problem
):
    (tmp_path / "a.csv").write_text(content)
    with pytest.raises(Exception, match=problem):
        read_csv(spark, str(tmp_path), SCHEMA, in_ranges=True)


def test_quoted_crlf_is_preserved_in_small_file(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b'number,text,more\r\n1,"a\r\nb",c\r\n')
    assert rows_of(read_csv(spark, str(tmp_path / "a.csv"), SCHEMA)) == [
        (1, "a\r\nb", "c")
    ]


def test_small_export_files_use_native_spark_reader(
    spark, configure, tmp_path, monkeypatch
):
    df = spark.range(4, numPartitions=4)
    write_csv(df, str(tmp_path))
    configure({MAX_PARTITION_BYTES_KEY: 10})
    monkeypatch.setattr(csv_files, "read_in_ranges", Mock(side_effect=AssertionError))
    assert read_csv(spark, str(tmp_path), df.schema).count() == 4


def test_files_with_different_headers_are_aligned_by_name(spark, configure, tmp_path):
    large_file_rows = [(number, f"line\nbreak {number}") for number in range(30_000)]
    contents = {
        "0.csv": render_csv(["number", "text"], large_file_rows),
        "1 [old] 100%.csv": "\ufeff"
        + render_csv(["TEXT", "number"], [("swapped", -1)]),
        "2.csv": "\n"
        + render_csv(["a.b", "number"], [("007", -2)], lineterminator="\n"),
        "3.csv": render_csv(["number", "text"], [(-3, "again")]),
        "4.csv": "text",
        "5.csv": "",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content.encode())
    configure({MAX_PARTITION_BYTES_KEY: 100_000})
    actual_df = read_csv_by_name(spark, str(tmp_path), SCHEMA)
    assert actual_df.dtypes == [
        ("number", "int"),
        ("text", "string"),
        ("a.b", "string"),
    ]
    small_file_rows = [(-1, "swapped", None), (-2, None, "007"), (-3, "again", None)]
    assert_same_rows(
        actual_df, [(*row, None) for row in large_file_rows] + small_file_rows
    )


def test_unclosed_quote_raises_when_record_exceeds_max_size(
    spark, configure, tmp_path, monkeypatch
):
    (tmp_path / "a.csv").write_text(
        'number,text,more\n1,"never closed,b\n' + "2,a,b\n" * 500
    )
    (tmp_path / "b.csv").write_text(
        "number,text,more\n" + ('1,"' + "a\n" * 400 + '",b\n') * 5
    )
    configure({MAX_PARTITION_BYTES_KEY: 256})
    monkeypatch.setattr(csv_ranges, "LONGEST_RECORD", 1000)
    assert read_csv(spark, str(tmp_path / "b.csv"), SCHEMA).count() == 5
    with pytest.raises(ValueError, match="open at byte 256 "):
        read_csv(spark, str(tmp_path), SCHEMA)
