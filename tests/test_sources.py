"""Tests for file I/O: CSV exports, archives and commit-based tables."""

import csv
import io
import itertools
import zipfile
from datetime import date, datetime
from pathlib import Path
from unittest.mock import Mock

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    count,
    count_distinct,
    lit,
    spark_partition_id,
)

from sitewarden.sources import filesystem, unzip
from sitewarden.sources.archives import (
    count_records,
    read_chunks,
    read_headers,
    read_records,
    get_rejected_records,
    get_typed_records,
)
from sitewarden.sources.commits import AppendTable, KeyedTable
from sitewarden.sources.csv_files import publish_csv
from sitewarden.sources.editions import VersionedExport
from sitewarden.sources.snapshots import (
    ArchiveLayout,
    filter_selected_archives,
    list_landed_files,
    parse_snapshot_paths,
)
from sitewarden.sources.tables import InputError, read_validated_tables, read_table
from tests.support import assert_same_rows, rows_of, build_zip

ARCHIVE_NAME = "enf_accident_20200301.csv.zip"


def fail_on_evaluation(df):
    """Return ``df`` with a filter that fails the job when evaluated."""
    return df.filter(assert_true(lit(False), "stopped").isNull())


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    tokens = [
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
        "\t",
        "\ufeff",
        "\0",
        "0",
    ]
    texts = [None, *map("".join, itertools.product(tokens, repeat=3))]
    rows = [(text, datetime(2020, 1, 1, 0, 0, 0, 7), 0.1 + 0.2, text) for text in texts]
    df = spark.createDataFrame(
        rows, "first string, at timestamp_ntz, x double, last string"
    )
    assert_same_rows(publish_csv(df, str(tmp_path / "export")), rows)

    written_texts = []
    for file in tmp_path.glob("export/edition-*/*.csv"):
        with file.open(encoding="utf-8", newline="") as csv_file:
            written_texts += [record["first"] for record in csv.DictReader(csv_file)]
    assert sorted(written_texts) == sorted(text or "" for text in texts)


def test_empty_export_replaces_previous_version(spark, tmp_path):
    publish_csv(spark.range(5), str(tmp_path / "export"))
    assert rows_of(publish_csv(spark.range(0), str(tmp_path / "export"))) == []
    current_dir = Path(VersionedExport(spark, str(tmp_path / "export")).current())
    assert [file.read_text() for file in current_dir.glob("*.csv")] == ["id\n"]


def test_failed_export_preserves_previous_version(spark, tmp_path):
    published_df = publish_csv(spark.range(2), str(tmp_path / "export"))
    with pytest.raises(Exception, match="stopped"):
        publish_csv(fail_on_evaluation(spark.range(5)), str(tmp_path / "export"))
    assert rows_of(published_df) == [(0,), (1,)]


def test_export_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            publish_csv(spark.range(1), str(path))
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_csv_reader_matches_columns_by_name_and_preserves_extra_columns(
    spark, tmp_path
):
    (tmp_path / "gazetteer.csv").write_bytes(
        b'lat,code,address,lon\r\n1.5,007,"A, ""B""",2\r\n'
    )
    assert rows_of(read_table(spark, str(tmp_path), "gazetteer")) == [
        ('A, "B"', 2.0, 1.5)
    ]
    assert rows_of(
        read_validated_tables(spark, str(tmp_path), "gazetteer")[0], "code"
    ) == [("007",)]


def test_validation_reports_missing_tables_and_schema_mismatches(spark, tmp_path):
    spark.range(1).toDF("lon").write.parquet(str(tmp_path / "gazetteer.parquet"))
    with pytest.raises(
        InputError, match="address is missing; gazetteer.lon is bigint, not double"
    ):
        read_validated_tables(spark, str(tmp_path), "gazetteer")
    with pytest.raises(InputError, match="standards is absent"):
        read_validated_tables(spark, str(tmp_path), "standards")


@pytest.mark.parametrize("chunk_characters", [1, 23, 10_000])
def test_records_and_record_numbers_are_independent_of_chunk_size(
    table, chunk_characters
):
    content = '\ufeff\r\nsummary_nr,event_desc\r\n1,"a\r\n""b"",\n"\n\n2,5" pipe\r\nx,\n3\n4,"é"'
    archive = {
        "file_path": ARCHIVE_NAME,
        "file_bytes": build_zip({"enf_accident.csv": content}),
    }
    snapshots = parse_snapshot_paths(table("landed_archives", archive))
    records = read_records(snapshots, True, chunk_characters=chunk_characters)
    valid = rows_of(
        get_typed_records(records, "accident", "record_nr"), "record_nr", "event_desc"
    )
    assert valid == [(1, 'a\r\n"b",\n'), (2, '5" pipe'), (5, "é")]
    rejected = rows_of(get_rejected_records(records), "record_nr", "reason", "fields")
    assert rejected == [(3, "bad_value", ["x", None]), (4, "field_count", ["3"])]


def test_archive_with_checksum_mismatch_yields_no_records(table):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.writestr("enf_accident.csv", "summary_nr\n1111\n2222\n")
    # Inject synthetic corruption.
    corrupt = {
        "file_path": ARCHIVE_NAME,
        "file_bytes": buffer.getvalue().replace(b"2222", b"2223"),
    }
    counts = count_records(
        read_records(parse_snapshot_paths(table("landed_archives", corrupt)), True)
    )
    assert rows_of(counts, "status", "members_read", "rows_loaded") == [
        ("unreadable", 0, 0)
    ]


def test_bit_flips_never_fail_the_job_or_load_corrupt_records(table):
    valid_zip = build_zip({"enf_accident.csv": "summary_nr\n1111\n2222\n"})
    # Inject synthetic corruption: one office folder for each flipped bit of the archive.
    files = [{"file_path": f"sound/{ARCHIVE_NAME}", "file_bytes": valid_zip}]
    for bit in range(8 * len(valid_zip)):
        corrupt_zip = (int.from_bytes(valid_zip) ^ 1 << bit).to_bytes(len(valid_zip))
        files.append({"file_path": f"{bit}/{ARCHIVE_NAME}", "file_bytes": corrupt_zip})
    records = read_records(parse_snapshot_paths(table("landed_archives", *files)), True)
    counts = rows_of(count_records(records), "folder", "status", "rows_loaded")
    assert len(counts) == len(files)
    assert ("sound", "loaded", 2) in counts
    assert {row[1:] for row in counts} <= {
        ("loaded", 2),
        ("loaded", 0),
        ("unreadable", 0),
    }
    assert set(rows_of(get_typed_records(records, "accident"), "summary_nr")) == {
        (1111,),
        (2222,),
    }


def test_trailing_corruption_rejects_whole_archive_but_does_not_affect_header_read(
    table,
):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.writestr("enf_inspection1.csv", "activity_nr\n1\n")
        archive.writestr(
            "enf_inspection2.csv", "activity_nr\n" + "2\n" * 50_000 + "3333\n"
        )
    # Inject synthetic corruption.
    content = buffer.getvalue().replace(b"3333", b"3334")
    file = {"file_path": "enf_inspection_20200301.csv.zip", "file_bytes": content}
    snapshots = parse_snapshot_paths(table("landed_archives", file))
    counts = count_records(read_records(snapshots, True, chunk_characters=10_000))
    assert rows_of(counts, "status", "members_read", "rows_loaded") == [
        ("unreadable", 0, 0)
    ]
    assert rows_of(read_headers(snapshots), "header") == [(["activity_nr"],)] * 2


def test_archive_members_are_decompressed_by_multiple_tasks(table):
    content = build_zip(
        {f"enf_inspection{shard}.csv": "activity_nr\n1\n" for shard in range(20)}
    )
    file = {"file_path": "enf_inspection_20200301.csv.zip", "file_bytes": content}
    snapshots = parse_snapshot_paths(table("landed_archives", file))
    chunks = read_chunks(snapshots, True)
    assert len(set(rows_of(chunks.select(spark_partition_id())))) > 4
    assert read_chunks(snapshots, True, bytes_per_task=1).rdd.getNumPartitions() == 20


def test_only_chunks_of_large_members_are_repartitioned(table, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    sizes = {f"enf_inspection{shard}.csv": 90 if shard else 5000 for shard in range(9)}
    content = build_zip(
        {name: "activity_nr\n" + "1\n" * size for name, size in sizes.items()}
    )
    file = {"file_path": "enf_inspection_20200301.csv.zip", "file_bytes": content}
    chunks = read_chunks(
        parse_snapshot_paths(table("landed_archives", file)), True, chunk_characters=100
    )
    member_stats = (
        chunks.withColumn("task", spark_partition_id())
        .filter("is_data")
        .groupBy("member_name")
        .agg(F.sum(F.size("records")), count("*") > 1, count_distinct("task"))
    )
    expected = [
        (name, size, True, 1 if size == 90 else 8) for name, size in sizes.items()
    ]
    assert rows_of(member_stats) == expected


def test_storage_error_is_not_treated_as_corruption(monkeypatch):
    failing_reader = Mock(
        size=lambda: 1000, read_at=Mock(side_effect=OSError("timed out"))
    )
    monkeypatch.setattr(pa, "BufferReader", lambda _: failing_reader)
    archive = pa.RecordBatch.from_pylist(
        [{"file_path": ARCHIVE_NAME, "file_bytes": b""}]
    )
    with pytest.raises(unzip.StorageError, match="timed out"):
        list(unzip.list_batches([archive], with_content=True))


def test_reads_archives_from_landing_dir_with_custom_prefix(spark, tmp_path):
    office_dir = tmp_path / "office 1%"
    office_dir.mkdir()
    content = build_zip({"dump_accident.csv": "note,summary_nr\nhi,1\n"})
    (office_dir / "dump_accident_20200229.csv.zip").write_bytes(content)
    (office_dir / "dump_accident_injury_20200229.csv.zip").write_bytes(b"PK")
    (office_dir / "dump_violation_20200301.csv.zip").write_bytes(b"")
    layout = ArchiveLayout(prefix="dump")
    selected_df = filter_selected_archives(
        list_landed_files(spark, str(tmp_path)), date(2020, 3, 1), layout
    )
    records = read_records(selected_df, False, layout)
    assert rows_of(count_records(records), "dataset", "status") == [
        ("accident", "loaded"),
        ("accident_injury", "unreadable"),
        ("violation", "unreadable"),
    ]
    typed_df = get_typed_records(records, "accident")
    assert rows_of(typed_df, "summary_nr", "extra_fields") == [(1, [("note", "hi")])]


def test_incomplete_commit_is_invisible_and_replay_is_idempotent(spark, tmp_path):
    log = AppendTable(spark, str(tmp_path / "log"))
    log.append(spark.range(1))
    log.append(spark.range(1, 2))
    (tmp_path / "log" / "commit=2" / "_SUCCESS").unlink()
    assert rows_of(log.read()) == [(0,)]

    log.append(spark.range(1, 2))
    log.append(spark.range(1, 2), commit=2)
    assert rows_of(log.read()) == [(0,), (1,)]


def test_upserts_survive_failures_replays_and_compaction(spark, tmp_path):
    def make_df(*pairs):
        return spark.createDataFrame(list(pairs), "key int, value string")

    keyed_table = KeyedTable(spark, str(tmp_path / "table"), ["key"], compact_every=3)
    keyed_table.replace(make_df((1, "a"), (None, "a"), (2, "a")))
    keyed_table.upsert(make_df((None, "b"), (3, "b")))
    with pytest.raises(Exception, match="stopped"):
        keyed_table.upsert(fail_on_evaluation(make_df((1, "lost"))))
    keyed_table.upsert(make_df((3, None)))
    assert rows_of(keyed_table.read()) == [(None, "b"), (1, "a"), (2, "a"), (3, None)]

    for _ in range(2):
        keyed_table.upsert(make_df((2, "c")), commit=4)
        assert rows_of(keyed_table.read()) == [
            (None, "b"),
            (1, "a"),
            (2, "c"),
            (3, None),
        ]
        assert all(
            "/base/commit=4/" in file for file in keyed_table.read().inputFiles()
        )
    superseded = [
        folder.split("/table/")[1] for folder in keyed_table.superseded_folders()
    ]
    assert superseded == ["base/commit=1", *(f"changes/commit={n}" for n in (2, 3, 4))]


def test_finds_latest_commits_without_checking_full_history(
    spark, tmp_path, monkeypatch
):
    for commit in range(101):
        (tmp_path / f"commit={commit}").mkdir()
        if commit not in (98, 100):
            (tmp_path / f"commit={commit}" / "_SUCCESS").touch()
    monkeypatch.setattr(
        filesystem, "exists", exists_spy := Mock(wraps=filesystem.exists)
    )
    table = AppendTable(spark, str(tmp_path))
    assert table.next_commit() == 100
    assert table.last_commits(2) == table.commits(after=96) == [97, 99]
    assert exists_spy.call_count == 2 + 4 + 4
