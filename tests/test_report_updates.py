"""Incremental report updates must match a full rebuild. All test records are synthetic."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import input_file_name, lit

from sitewarden.jobs.report_updates import (
    ReportFeed,
    update_inspections_report,
    update_violations_report,
)
from sitewarden.jobs.retention import superseded_folders
from sitewarden.operators.digests import compute_digests_by_key
from sitewarden.plans.catalog import combine_catalogs
from sitewarden.plans.inspections import Scope
from sitewarden.plans.reports import violations_report
from sitewarden.sources.commits import KeyedTable
from sitewarden.sources.tables import InputError
from tests.support import rows_of, stopping_at

SCOPE = Scope("OR", date(2019, 1, 1))
CHANGE_COLUMNS = ("activity_nr", "change_type")
LATER = datetime(2020, 1, 1)


def site(number, state="OR", **more):
    return {
        "activity_nr": number,
        "site_state": state,
        "open_date": date(2019, 5, 1),
        **more,
    }


def cited(number, **more):
    return {"activity_nr": number, "citation_id": "01", **more}


def numbers_of(versions_df):
    return versions_df.select("activity_nr")


def test_digest_ignores_row_order_but_detects_duplicates_and_column_position(spark):
    values = {1: ["ab", "cd"], 2: ["cd", "ab"], 3: ["ab", "cd", "cd", "cd"]}
    values |= {4: [("a", None)], 5: [(None, "a")], 6: [("a", "")], None: [(None, None)]}
    rows = [(key, *pair) for key, pairs in values.items() for pair in pairs]
    df = spark.createDataFrame(rows, "key int, `one.1` string, two string")
    digests = dict(rows_of(compute_digests_by_key("key", [df], "digest")))
    assert digests[1] == digests[2]
    assert len(set(digests.values())) == len(values) - 1


def test_captures_late_moved_recounted_and_newly_geocoded_inspections(
    spark, table, tmp_path
):
    def run_update(inspections, violations, *points):
        rows_by_table = {
            "inspection": inspections,
            "violation": violations,
            "gazetteer": points,
        }
        inputs = [table(name, *rows) for name, rows in rows_by_table.items()]
        updates_df = update_inspections_report(*inputs, str(tmp_path), SCOPE)
        return rows_of(updates_df, *CHANGE_COLUMNS, "violations", "lon")

    inspections = [
        site(5),
        site(6),
        site(7, site_address="1 Oak St"),
        site(8),
        site(9, "CA"),
    ]
    assert run_update(inspections, [cited(6)]) == [
        (n, "added", n == 6, None) for n in (5, 6, 7, 8)
    ]

    inspections += [site(1), site(5, "CA", load_dt=LATER), site(8)]
    point = {"address": "1 OAK ST,OR", "lon": 1.5, "lat": 2.5}
    assert run_update(
        inspections, [cited(6), cited(6), cited(9), cited(None)], point
    ) == [
        (1, "added", 0, None),
        (5, "removed", None, None),
        (6, "changed", 2, None),
        (7, "changed", 0, 1.5),
    ]
    feed = ReportFeed(spark, str(tmp_path), "OR", "inspections")
    assert rows_of(feed.report(), "activity_nr", "violations") == [
        (1, 0),
        (6, 2),
        (7, 0),
        (8, 0),
    ]
    assert rows_of(feed.report(1), "activity_nr", "violations") == [
        (5, 0),
        (6, 1),
        (7, 0),
        (8, 0),
    ]


def test_captures_in_place_updates_deletes_and_rule_text_changes(
    spark, table, tmp_path
):
    def make_inputs(violations, line_text, rule_text):
        rule = {"standard_paragraph": "1910.147", "paragraph_text": rule_text}
        return (
            table("inspection", *map(site, range(1, 6))),
            table(
                "violation",
                cited(1),
                cited(2, standard="19100147"),
                cited(5),
                *violations,
            ),
            table("violation_gen_duty_std", cited(1, line_nr=1, line_text=line_text)),
            combine_catalogs(table("standards", rule), table("state_standards")),
        )

    previous = make_inputs([cited(3), cited(3), cited(4)], "No gaurd", "Old")
    update_violations_report(*previous, str(tmp_path), SCOPE)
    current = make_inputs([cited(3)], "No guard", "New")
    assert rows_of(
        update_violations_report(*current, str(tmp_path), SCOPE), *CHANGE_COLUMNS
    ) == [
        (1, "changed"),
        (2, "changed"),
        (3, "changed"),
        (4, "removed"),
    ]
    feed = ReportFeed(spark, str(tmp_path), "OR", "violations")
    assert rows_of(feed.report()) == rows_of(violations_report(*current, SCOPE))


def test_duplicate_rows_with_long_narrative_are_written_by_multiple_tasks(
    spark, table, tmp_path
):
    updates_df = update_violations_report(
        table("inspection", site(1)),
        table("violation", *[cited(1)] * 4000),
        table("violation_gen_duty_std", cited(1, line_nr=1, line_text="x" * 100_000)),
        combine_catalogs(table("standards"), table("state_standards")),
        str(tmp_path),
        SCOPE,
    )
    row_counts = [
        count for _, count in updates_df.groupBy(input_file_name()).count().collect()
    ]
    assert sum(row_counts) == 4000
    assert max(row_counts) <= 500


@pytest.fixture
def feed(spark, tmp_path):
    return ReportFeed(spark, str(tmp_path), "OR", "inspections")


@pytest.fixture
def refresh(spark, table, feed):
    """Return a function that refreshes a report containing only activity numbers."""

    def run_refresh(*activity_nrs, build=numbers_of):
        inputs = [table("inspection", *map(site, activity_nrs))]
        return rows_of(
            feed.refresh(SCOPE, inputs, spark.range(0), build), *CHANGE_COLUMNS
        )

    return run_refresh


def test_rebuilds_only_inspections_with_changed_records(refresh):
    rebuilt = []

    def build_spy(versions_df):
        rebuilt.append(rows_of(numbers_of(versions_df)))
        return numbers_of(versions_df)

    assert refresh(1, 3, build=build_spy) == [(1, "added"), (3, "added")]
    assert refresh(3, 1, build=build_spy) == []
    assert refresh(1, 2, 3, build=build_spy) == [(2, "added")]
    assert rebuilt == [[(1,), (3,)], [], [(2,)]]


def test_column_rename_republishes_rows(spark, table, feed):
    for column_name in ("note", "remark"):
        inspections_df = table("inspection", site(1)).withColumn(
            column_name, lit("as is")
        )
        feed.refresh(SCOPE, [inspections_df], spark.range(0), lambda df: df)
    assert rows_of(feed.report(), "activity_nr", "remark") == [(1, "as is")]


def test_failed_run_stays_invisible_even_if_its_change_is_reverted(feed, refresh):
    with pytest.raises(InputError, match="no finished run"):
        feed.updates()
    refresh(1)
    with stopping_at(KeyedTable, "upsert"):
        refresh(2)
    assert rows_of(feed.report()) == [(1,)]
    refresh(1, 3)
    assert rows_of(feed.updates()) == [(1, "added", 1), (2, "added", 3)]


def test_inspection_can_be_removed_and_readded_across_ledger_compaction(
    spark, tmp_path, feed, refresh
):
    feed._ledger.compact_every = 2
    assert refresh() == []
    assert [refresh(1), refresh(), refresh(1)] == [
        [(1, "added")],
        [(1, "removed")],
        [(1, "added")],
    ]
    assert [feed.report(run_nr).count() for run_nr in (1, 2, 3, 4)] == [0, 1, 0, 1]
    superseded = superseded_folders(spark, str(tmp_path))
    assert len(superseded) == 5
    assert all("/state=OR/inspections_ledger/" in folder for folder in superseded)
    assert ReportFeed(spark, str(tmp_path), "CA", "inspections").last_run() == 0
