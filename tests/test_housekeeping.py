"""Test read consistency and safe deletion for versioned exports, segment compaction and vacuum."""

import random
import shutil
from datetime import date
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from sitewarden.jobs.consolidation import consolidate
from sitewarden.jobs.location_store import (
    MAINTAIN_AT,
    append_new_locations,
    compact_locations,
)
from sitewarden.jobs.vacuum import SUMMARY_THRESHOLD, vacuum
from sitewarden.schemas import BIGINT, build_schema
from sitewarden.sources import filesystem
from sitewarden.sources.commits import AppendTable
from sitewarden.sources.consolidated import LOAD_LOG_SCHEMA, ConsolidatedTables
from sitewarden.sources.csv_files import publish_csv, read_csv
from sitewarden.sources.editions import VersionedExport
from sitewarden.sources.segments import SegmentedTable
from tests.support import read_files_recursively, rows_of, make_snapshot, stopping_at


def test_export_versions_are_published_atomically(spark, tmp_path):
    export = VersionedExport(spark, str(tmp_path / "export"))
    read_current = partial(read_csv, spark, export.path, spark.range(0).schema)
    first_version_df = publish_csv(spark.range(1), export.path)
    with stopping_at(filesystem, "write_bytes"):
        publish_csv(spark.range(2), export.path)
    assert rows_of(read_current()) == [(0,)]

    with export.publishing() as version_dir:
        spark.range(3).write.csv(version_dir, header=True)
        assert rows_of(read_current()) == [(0,)]
        assert export.superseded_folders() == []
    assert rows_of(read_current()) == [(0,), (1,), (2,)]
    assert rows_of(first_version_df) == [(0,)]
    assert len(export.editions()) == len(export.superseded_folders()) == 2
    assert export.current() not in export.superseded_folders()


def test_only_owned_folders_are_removed(spark, tmp_path):
    owned_dir = str(tmp_path / "own")
    external_dir = str(tmp_path / "foreign")
    spark.range(1).write.parquet(external_dir)
    filesystem.write_marked(spark.range(1), owned_dir)
    with pytest.raises(FileExistsError):
        filesystem.write_marked(spark.range(1), external_dir)
    candidates = [owned_dir, external_dir, str(tmp_path), str(tmp_path / "absent")]
    assert filesystem.remove_owned_folders(spark, candidates) == (
        [owned_dir],
        candidates[1:3],
    )
    assert [path.name for path in tmp_path.iterdir()] == ["foreign"]


@pytest.mark.parametrize("schema", [None, build_schema(id=BIGINT)])
def test_external_commit_is_superseded_but_not_modified(spark, tmp_path, schema):
    for name in ("commit=0", "commit=1", "commit=01"):
        spark.range(9, 10).write.parquet(str(tmp_path / name))
    (tmp_path / "commit=01" / "_SUCCESS").unlink()
    files_before = read_files_recursively(tmp_path)
    table = AppendTable(spark, str(tmp_path), schema)
    assert rows_of(table.read()) == [(9,), (9,)]
    for commit in (0, 1, 1):
        table.append(spark.range(1), commit)
    assert rows_of(table.read_commits(table.commits())) == [(0, 0), (0, 1)]
    assert files_before.items() < read_files_recursively(tmp_path).items()
    assert len(table.all_folders([0, 1])) == len(list(tmp_path.iterdir())) == 5


def make_segmented_table(spark, folder, **options):
    schema = build_schema(activity_nr=BIGINT)
    return SegmentedTable(spark, str(folder), schema, "activity_nr", **options)


def numbers(spark, start, stop):
    return spark.range(start, stop, numPartitions=1).toDF("activity_nr")


def test_compaction_bounds_input_file_count_over_fifty_runs(spark, tmp_path):
    store = make_segmented_table(spark, tmp_path)
    file_counts = []
    for run in range(50):
        file_counts.append(len(store.read().inputFiles()))
        append_new_locations(store, numbers(spark, run, run + 2))
        compact_locations(store, MAINTAIN_AT)
    assert max(file_counts[:10]) == max(file_counts[-10:]) == MAINTAIN_AT - 1
    assert len(list(tmp_path.iterdir())) < MAINTAIN_AT
    assert rows_of(store.read()) == list(zip(range(51)))


def test_compaction_is_crash_safe_and_replay_is_idempotent(spark, tmp_path):
    store = make_segmented_table(spark, tmp_path)
    expected = list(zip(range(3)))
    for activity_nr in range(3):
        append_new_locations(store, numbers(spark, activity_nr, activity_nr + 1))
    # Simulate a compaction and an append that crashed before writing their _SUCCESS markers.
    for name in ("appends-1-3-00000000", "appends-4-4-00000000"):
        ignore_marker = shutil.ignore_patterns("_SUCCESS")
        shutil.copytree(
            store.segments()[0].folder, tmp_path / name, ignore=ignore_marker
        )
    files_before = read_files_recursively(tmp_path)
    with stopping_at(filesystem, "write_marked"):
        compact_locations(store)
    assert (rows_of(store.read()), read_files_recursively(tmp_path)) == (
        expected,
        files_before,
    )

    with stopping_at(SegmentedTable, "superseded_folders"):
        compact_locations(store)
    assert (rows_of(store.read()), len(store.read().inputFiles())) == (expected, 1)
    removed, skipped = compact_locations(store)
    assert (len(removed), skipped) == (3, [f"{tmp_path}/appends-1-3-00000000"])
    append_new_locations(store, numbers(spark, 0, 1))
    assert rows_of(store.read()) == expected


def test_compaction_does_not_rewrite_full_segments(spark, tmp_path):
    store = make_segmented_table(spark, tmp_path, file_bytes=10_000)
    for start in range(0, 8000, 2000):
        store.append(numbers(spark, start, start + 2000))
    store.compact()
    [full_segment] = store.segments()
    assert len(store.read().inputFiles()) == 3
    for activity_nr in (8000, 8001):
        append_new_locations(
            store,
            numbers(spark, activity_nr, activity_nr + 1).union(numbers(spark, 5, 9)),
        )
    store.compact()
    assert [full_segment, (5, 6)] == [store.segments()[0], store.segments()[1][:2]]
    assert rows_of(store.read()) == list(zip(range(8002)))


def test_vacuum_removes_superseded_data_and_keeps_stale_office_rows(
    spark, table, tmp_path
):
    output_dir = tmp_path / "output"
    copy_dir = tmp_path / "copy"
    archives_df = table(
        "landed_archives",
        make_snapshot("stale", "accident", 1, "summary_nr\n1\n1\nbad\n"),
        *[
            make_snapshot("fresh", "accident", day, f"summary_nr\n{day}\nx{day}\n")
            for day in (1, 4, 7)
        ],
    )

    def read_contents(folder):
        tables = ConsolidatedTables(spark, str(folder))
        accident_rows = rows_of(tables.read("accident"), "folder", "summary_nr")
        return accident_rows, rows_of(tables.quarantine(), "bad_value")

    def crash_on_log_append():
        return stopping_at(
            AppendTable, "append", lambda target, *_: "load_log" in target.path
        )

    for day in (1, 4, 7):
        consolidate(archives_df, str(output_dir), date(2020, 3, day))
    expected = [("fresh", 7), ("stale", 1), ("stale", 1)], [("bad",), ("x7",)]
    files_before = read_files_recursively(output_dir)
    with crash_on_log_append():
        consolidate(archives_df, str(output_dir), date(2020, 3, 1))
    with crash_on_log_append():
        vacuum(spark, str(output_dir))
    assert files_before.items() <= read_files_recursively(output_dir).items()
    assert read_contents(output_dir) == expected

    shutil.copytree(output_dir, copy_dir)
    assert vacuum(spark, str(output_dir)).left == []
    assert read_contents(output_dir) == expected
    tables = ConsolidatedTables(spark, str(output_dir))
    assert rows_of(tables.stored_rows(), "folder", "rows_stored") == [
        ("fresh", 1),
        ("stale", 2),
    ]
    statuses = rows_of(
        tables.freshness().where("dataset = 'accident'"), "folder", "status"
    )
    assert statuses == [("fresh", "refreshed"), ("stale", "stale")]
    assert vacuum(spark, str(output_dir)) == ([], [])

    # The application does not own the copy, so its superseded commits are reported, not deleted.
    removed, skipped = vacuum(spark, str(copy_dir), min_live_share=0.5)
    assert removed == []
    assert [Path(folder).name for folder in skipped if "/accident/" in folder] == [
        "commit=2"
    ]


def write_load_log(folder, commits):
    """Write a synthetic load log in which higher-numbered offices load less often."""
    for commit in commits:
        rng, entries = random.Random(commit), []
        for office in range(6):
            is_loaded = rng.random() < 1 - office / 5
            status = "loaded" if is_loaded else rng.choice(["missing", "unreadable"])
            row_count = rng.randrange(3) if is_loaded else 0
            entries.append(
                [f"{office}", "accident", status, date.fromordinal(737_000 + commit)]
            )
            entries[-1] += [1, row_count, 0]
        records = [
            dict(zip(LOAD_LOG_SCHEMA.names, entry, strict=True)) for entry in entries
        ]
        path = folder / "load_log" / f"commit={commit}"
        path.mkdir(parents=True)
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(LOAD_LOG_SCHEMA)),
            path / "0.parquet",
        )
        (path / "_SUCCESS").touch()
        (folder / "tables" / "accident" / path.name).mkdir(parents=True)


def test_log_summary_matches_full_log_and_reads_fewer_files(
    spark, tmp_path, monkeypatch
):
    summarised_dir = tmp_path / "summarised"
    full_log_dir = tmp_path / "whole"
    summarise = partial(vacuum, spark, str(summarised_dir), min_live_share=0)

    def read_table_state(folder):
        tables = ConsolidatedTables(spark, str(folder))
        dfs = tables.holdings(), tables.usage(), tables.freshness()
        superseded = [
            Path(path).relative_to(folder) for path in tables.superseded_folders()
        ]
        return tables.commits, superseded, *map(rows_of, dfs)

    write_load_log(full_log_dir, range(1, 64))
    write_load_log(summarised_dir, range(1, 31))
    with stopping_at(filesystem, "write_marked"):
        summarise()
    assert summarise().removed == []
    write_load_log(summarised_dir, range(31, 61))
    assert summarise().removed == [f"{summarised_dir}/load_summary/commit=30"]
    write_load_log(summarised_dir, range(61, 64))
    assert summarise().removed == []
    assert read_table_state(summarised_dir) == read_table_state(full_log_dir)
    assert len(list((summarised_dir / "load_log").iterdir())) == 63

    exists_calls = []
    original_exists = filesystem.exists
    monkeypatch.setattr(
        filesystem,
        "exists",
        lambda *args: exists_calls.append(args) or original_exists(*args),
    )
    tables = ConsolidatedTables(spark, str(summarised_dir))
    assert len(tables.superseded_folders()) > 50
    assert len(tables.log.inputFiles()) == 4
    assert len(exists_calls) < 2 * SUMMARY_THRESHOLD


def test_log_summary_preserves_carried_forward_rows_and_freshness(
    spark, table, tmp_path
):
    archives_df = table(
        "landed_archives",
        make_snapshot("stale", "accident", 1, "summary_nr\n1\nbad\n"),
        *[
            make_snapshot("fresh", "accident", day, f"summary_nr\n{day}\n")
            for day in (1, 4)
        ],
    )
    for day in (1, 4):
        consolidate(archives_df, str(tmp_path), date(2020, 3, day))
        assert vacuum(spark, str(tmp_path), summarise_at=1).left == []
    tables = ConsolidatedTables(spark, str(tmp_path))
    assert (tables.commits, tables.recent_commits) == ([1, 2, 3], [])
    assert rows_of(tables.read("accident"), "folder", "summary_nr") == [
        ("fresh", 4),
        ("stale", 1),
    ]
    assert rows_of(tables.quarantine(), "bad_value") == [("bad",)]
    statuses = rows_of(
        tables.freshness().where("dataset = 'accident'"), "folder", "status"
    )
    assert statuses == [("fresh", "refreshed"), ("stale", "stale")]
