"""Tests for crash recovery and out-of-order data in the streaming jobs."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from functools import partial
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit, raise_error, when

from sitewarden.jobs.retention import superseded_folders
from sitewarden.plans.inspections import Scope
from sitewarden.session import CLUSTER_SETTINGS
from sitewarden.sources.commits import AppendTable
from sitewarden.sources.consolidated import dataset_table, quarantine_table
from sitewarden.sources.ranges import RangePartitionedState
from sitewarden.streaming import archives, inspections, matching, narratives, violations
from sitewarden.streaming.runner import read_landing_stream, run_streams
from tests.support import LOADED_AT, rows_of, build_zip

CITATION = {"activity_nr": 1, "citation_id": "01001"}


def day(offset):
    return LOADED_AT + timedelta(days=offset)


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def deliver(spark, table, tmp_path, output_dir):
    """Return a function that writes rows to the landing directory and runs a job.

    With ``crash``, the first attempt fails right after writing and the job is restarted.
    """

    def write_and_run(job, crash=False, **rows_by_table):
        def run_job():
            streams = [
                read_landing_stream(spark, str(tmp_path), name)
                for name in rows_by_table
            ]
            run_streams(job(*streams, output_dir=output_dir))

        def append_and_fail(*args, append=AppendTable.append, **kwargs):
            append(*args, **kwargs)
            raise RuntimeError("stopped")

        for name, rows in rows_by_table.items():
            table(name, *rows).coalesce(1).write.mode("append").parquet(
                str(tmp_path / name)
            )
        if crash:
            with patch.object(AppendTable, "append", append_and_fail):
                with pytest.raises(StreamingQueryException, match="stopped"):
                    run_job()
        run_job()

    return write_and_run


def test_replayed_batch_is_not_double_counted(spark, configure, deliver, output_dir):
    configure(CLUSTER_SETTINGS)
    row = {**CITATION, "current_penalty": Decimal(5)}
    deliver(violations.keep_violation_counts, violation=[row, row])
    deliver(
        violations.keep_violation_counts,
        crash=True,
        violation=[{**row, "load_dt": day(-900)}],
    )
    assert rows_of(violations.get_counts_table(spark, output_dir).read()) == [
        (1, 3, 15, LOADED_AT)
    ]


def test_reports_late_lower_activity_numbers_without_duplicates(
    spark, table, deliver, output_dir
):
    def make_version(activity_nr, name, offset):
        in_scope = {"site_state": "OR", "open_date": date(2019, 5, 1)}
        return {
            "activity_nr": activity_nr,
            "estab_name": name,
            "load_dt": day(offset),
            **in_scope,
        }

    violation_rows = []
    job = partial(
        inspections.report_new_inspections,
        violations=lambda: table("violation", *violation_rows),
        points=inspections.make_cached_gazetteer_loader(table("gazetteer")),
        scope=Scope("OR", date(2019, 1, 1)),
    )
    deliver(job, inspection=[make_version(5, "second", 1), make_version(5, "first", 0)])
    violation_rows.append(CITATION)
    deliver(
        job,
        crash=True,
        inspection=[make_version(5, "third", 2), make_version(1, "late", 2)],
    )
    reported_df = inspections.get_new_inspections_table(spark, output_dir, "OR").read()
    assert rows_of(reported_df, "estab_name", "violations") == [
        ("first", 0),
        ("late", 1),
    ]


def test_prunes_violations_between_late_and_recent_keys(
    spark, table, deliver, output_dir
):
    activity_nrs = [3, 9000, 9002]
    in_scope = {"site_state": "OR", "open_date": date(2019, 5, 1)}
    # Fail the job if it counts a violation that should have been pruned.
    citation = when(col("id").isin(activity_nrs), "01").otherwise(
        raise_error("was read")
    )
    df = spark.range(10_000).select(col("id").alias("activity_nr"), citation)
    df = df.toDF("activity_nr", "citation_id").withColumn("current_penalty", lit(0))
    job = partial(
        inspections.report_new_inspections,
        violations=lambda: df,
        points=inspections.make_cached_gazetteer_loader(table("gazetteer")),
        scope=Scope("OR", date(2019, 1, 1)),
    )
    deliver(job, inspection=[{"activity_nr": nr, **in_scope} for nr in activity_nrs])
    reported_df = inspections.get_new_inspections_table(spark, output_dir, "OR").read()
    assert rows_of(reported_df, "activity_nr", "violations") == [
        (nr, 1) for nr in activity_nrs
    ]


def test_each_site_state_consumes_landing_files_independently(
    spark, table, deliver, output_dir
):
    landed_rows = [
        {"activity_nr": activity_nr, "site_state": state, "open_date": date(2019, 5, 1)}
        for activity_nr, state in enumerate(["OR", "CA"])
    ]
    for activity_nr, state, rows in ((0, "OR", landed_rows), (1, "CA", [])):
        job = partial(
            inspections.report_new_inspections,
            violations=lambda: table("violation"),
            points=inspections.make_cached_gazetteer_loader(table("gazetteer")),
            scope=Scope(state, date(2019, 1, 1)),
        )
        deliver(job, inspection=rows)
        reported_df = inspections.get_new_inspections_table(
            spark, output_dir, state
        ).read()
        assert rows_of(reported_df, "activity_nr") == [(activity_nr,)]


def test_older_version_does_not_overwrite_newer_version(spark, deliver, output_dir):
    older = {"activity_nr": 1, "estab_name": "old", "load_dt": datetime(1990, 1, 1)}
    deliver(inspections.keep_latest_versions, inspection=[{"activity_nr": 1}])
    deliver(inspections.keep_latest_versions, inspection=[older])
    latest_df = inspections.get_latest_versions_table(spark, output_dir).read()
    assert rows_of(latest_df, "estab_name", "first_load_dt") == [
        (None, older["load_dt"])
    ]


def test_late_narrative_line_is_merged_in_order(spark, deliver, output_dir):
    for line_nrs in ([10, 1], [2]):
        lines = [{**CITATION, "line_nr": nr, "line_text": str(nr)} for nr in line_nrs]
        deliver(
            narratives.keep_narratives,
            crash=line_nrs == [2],
            violation_gen_duty_std=lines,
        )
    narratives_df = narratives.get_narratives_table(spark, output_dir).read()
    assert rows_of(narratives_df, "line_text", "line_count") == [("1 2 10", 3)]


def test_state_reads_per_batch_stay_bounded_as_history_grows(spark, output_dir):
    state = RangePartitionedState(
        spark, f"{output_dir} 100%", spark.range(0).schema, "id", width=10
    )
    for batch_id in range(30):
        # Each batch contains a new key range plus a late row for the first range.
        batch_df = spark.range(10 * batch_id, 10 * batch_id + 10).union(spark.range(1))
        previous_df = state.around(batch_df, batch_id)
        scanned_dirs = sorted(file.split("/")[-3] for file in previous_df.inputFiles())
        assert scanned_dirs == (["index", "rows"] if batch_id else [])
        state.replace_ranges(previous_df.union(batch_df), batch_id)
    assert rows_of(previous_df) == [(0,)] * 30 + [(key,) for key in range(1, 10)]
    state.replace_ranges(state.around(batch_df, 29).union(batch_df), 29)
    assert state.around(spark.range(300), 30).count() == 330


def test_state_is_superseded_only_when_no_longer_needed_for_replay(spark, output_dir):
    state = RangePartitionedState(
        spark, f"{output_dir}/seen", spark.range(0).schema, "id", width=1
    )
    pending_table = matching.get_pending_table(spark, output_dir)
    for batch_id, key in enumerate([7, 1, 1, 1]):
        state.replace_ranges(spark.range(key, key + 1), batch_id)
        pending_table.append(spark.range(0), batch_id)
    # Simulate an in-progress batch that has written its rows but not yet its index.
    AppendTable(spark, f"{output_dir}/seen/rows").append(spark.range(1), 4)
    assert [
        folder.split("/output/")[-1] for folder in superseded_folders(spark, output_dir)
    ] == [
        "seen/index/commit=0",
        "seen/index/commit=1",
        "seen/rows/commit=1",
        "waiting_violations/commit=0",
        "waiting_violations/commit=1",
    ]


def test_feed_quarantines_rows_with_missing_keys(spark, table, deliver, output_dir):
    job = partial(violations.feed_new_citations, catalog=table("standards"))
    deliver(job, violation=[CITATION, {"activity_nr": 2}])
    deliver(
        job, crash=True, violation=[CITATION, {**CITATION, "standard": "19100001"}, {}]
    )
    feed_df = violations.get_feed_table(spark, output_dir).read()
    assert rows_of(feed_df, "standard_paragraph") == [(None,), ("1910.1",)]
    missing_key_df = violations.get_missing_key_table(spark, output_dir).read()
    assert rows_of(missing_key_df, "activity_nr") == [(None,), (2,)]


def test_late_rows_are_routed_to_side_table(spark, deliver, output_dir):
    rows = [
        {"issuance_date": LOADED_AT.date(), "load_dt": day(offset)}
        for offset in (30.9, 31)
    ]
    deliver(violations.keep_weekly_totals, violation=rows)
    weekly_df = violations.get_weekly_totals_table(spark, output_dir).read()
    assert rows_of(weekly_df) == [(date(2019, 5, 27), None, 1, 0, 1)]
    assert rows_of(
        violations.get_late_rows_table(spark, output_dir).read(), "load_dt"
    ) == [(day(31),)]


def test_unmatched_violations_are_buffered_until_matched_or_expired(
    spark, deliver, output_dir
):
    def make_rows(*pairs):
        return [{"activity_nr": nr, "load_dt": day(offset)} for nr, offset in pairs]

    job = matching.match_violations
    deliver(
        job,
        inspection=make_rows((3, 0)),
        violation=make_rows((1, 0), (1, -0.5), (2, -1), (4, 0)),
    )
    deliver(
        job,
        crash=True,
        inspection=make_rows((1, 30), (3, 30)),
        violation=make_rows((3, 180), (3, 181)),
    )
    matches_df = matching.get_matches_table(spark, output_dir).read()
    assert rows_of(matches_df, "activity_nr", "lag_days") == [(1, -30), (3, 180)]
    pending_df = matching.get_pending_table(spark, output_dir).read_commits([1])
    assert rows_of(pending_df, "activity_nr") == [(4,)]


def test_each_archive_is_ingested_once(spark, deliver, output_dir):
    content = build_zip({"enf_accident.csv": "summary_nr\n1\nbad\n"})
    files = [{"file_path": "a/enf_accident_20200301.csv.zip", "file_bytes": content}]
    deliver(archives.ingest_archives, crash=True, landed_archives=files)
    history_dir = archives.get_history_folder(output_dir)
    accidents_df = dataset_table(spark, history_dir, "accident").read()
    assert [row[:4] for row in rows_of(accidents_df)] == [
        ("a", date(2020, 3, 1), None, 1)
    ]
    assert rows_of(quarantine_table(spark, history_dir).read(), "bad_value") == [
        ("bad",)
    ]
    assert rows_of(archives.get_ingest_log(spark, output_dir).read(), "status") == [
        ("loaded",)
    ]


def test_empty_download_is_logged_once_even_without_other_new_files(
    spark, tmp_path, output_dir
):
    landing_dir = tmp_path / "landing"
    (landing_dir / "office").mkdir(parents=True)
    for day_of_month in (1, 2):
        (landing_dir / "office" / f"enf_accident_2020030{day_of_month}.csv.zip").touch()
        files = archives.watch_landed_files(spark, str(landing_dir))
        run_streams(
            archives.ingest_archives(files, output_dir, landing_dir=str(landing_dir))
        )
    log_rows = rows_of(
        archives.get_ingest_log(spark, output_dir).read(), "snapshot_date", "status"
    )
    assert log_rows == [
        (date(2020, 3, day_of_month), "unreadable") for day_of_month in (1, 2)
    ]
