"""Test the archive queries against a brute-force oracle built on ``zipfile`` and ``csv``."""

from functools import cache

import pytest

from sitewarden.queries import discover_queries
from sitewarden.queries.statements import build_sql
from sitewarden.schemas import CATALOG_SCHEMA
from tests.brute_force.archives import (
    ArchiveQueryOracle,
    get_declared_values,
    format_extra_fields,
)
from tests.brute_force.pages import PageQueryOracle
from tests.support import assert_same_rows, create_duckdb, stored_rows


@cache
def landing_in(data_dir):
    return ArchiveQueryOracle(stored_rows(data_dir, "landed_archives"))


def loaded_rows(data_dir, dataset):
    rows = [row for _, _, row in landing_in(data_dir).good_rows(dataset)]
    if dataset == "inspection":
        return [
            row
            for row in rows
            if None not in (row.get("activity_nr"), row.get("load_dt"))
        ]
    return rows


@pytest.mark.parametrize(
    "name",
    [
        "archive_members",
        "archive_schema_drift",
        "quarantine_archive_records",
        "load_archive_inspections",
        "consolidate_snapshots",
        "consolidate_full_history",
        "consolidate_next_day",
        "consolidate_and_vacuum",
        "snapshot_changes",
        "stream_archive_ingest",
    ],
)
def test_query_matches_brute_force(data_dir, name, result):
    expected = list(getattr(landing_in(data_dir), name)())
    assert expected
    assert_same_rows(result, expected)


def test_upsert_keeps_latest_version(spark, data_dir):
    def get_latest_versions(rows):
        versions = [get_declared_values("inspection", row) for row in rows]
        versions.sort(
            key=lambda row: (row[-1], [(value is not None, value) for value in row])
        )
        return {row[0]: row for row in versions}

    existing = get_latest_versions(stored_rows(data_dir, "inspection"))
    expected = {activity_nr: (*row, "kept") for activity_nr, row in existing.items()}
    for activity_nr, row in get_latest_versions(
        loaded_rows(data_dir, "inspection")
    ).items():
        if activity_nr not in existing:
            expected[activity_nr] = (*row, "inserted")
        elif row[-1] > existing[activity_nr][-1]:
            expected[activity_nr] = (*row, "updated")
    assert_same_rows(
        discover_queries()["upsert_inspections"](spark, str(data_dir)),
        expected.values(),
    )


def test_daily_run_reports_on_consolidated_data(spark, data_dir):
    datasets = ("inspection", "violation", "violation_gen_duty_std")
    connection = create_duckdb(
        data_dir, **{name: loaded_rows(data_dir, name) for name in datasets}
    )
    expected = connection.execute(f"""
        SELECT activity_nr, open_date, violations, lon, lat,
               count(v.activity_nr), count(line_text), count(source)
        FROM ({build_sql("inspections_report")})
        LEFT JOIN ({build_sql("violations_report")}) v USING (activity_nr)
        LEFT JOIN ({build_sql("combine_catalogs")}) USING (standard_paragraph)
        GROUP BY ALL
    """).fetchall()
    assert expected
    assert_same_rows(discover_queries()["daily_run"](spark, str(data_dir)), expected)


def refreshed_rules(data_dir):
    def to_catalog_rows(rules):
        return [dict(zip(CATALOG_SCHEMA.names, rule, strict=False)) for rule in rules]

    oracle = PageQueryOracle(stored_rows(data_dir, "rule_pages"))
    federal = to_catalog_rows(oracle.federal_catalog())
    state = to_catalog_rows(oracle.state_catalog())
    connections = create_duckdb(data_dir), create_duckdb(
        data_dir, standards=federal, state_standards=state
    )
    lookups = [
        connection.execute(build_sql("combine_catalogs")).fetchall()
        for connection in connections
    ]
    return to_catalog_rows(
        {rule[1]: rule for lookup in lookups for rule in lookup}.values()
    )


@pytest.mark.parametrize("name", ["reports_from_stored_outputs"])
def test_state_reports_use_upstream_job_outputs(data_dir, name, result):
    def version_sort_key(row):
        values = (
            row["load_dt"],
            *get_declared_values("inspection", row),
            format_extra_fields("inspection", row),
        )
        return [(value is not None, value) for value in values]

    # Pass the undeclared fields through the SQL in columns that the result does not otherwise use.
    versions = sorted(loaded_rows(data_dir, "inspection"), key=version_sort_key)
    latest = {
        v["activity_nr"]: v | {"estab_name": format_extra_fields("inspection", v)}
        for v in versions
    }
    violations = [
        v | {"viol_type": format_extra_fields("violation", v)}
        for v in loaded_rows(data_dir, "violation")
    ]
    connection = create_duckdb(
        data_dir,
        inspection=list(latest.values()),
        violation=violations,
        violation_gen_duty_std=loaded_rows(data_dir, "violation_gen_duty_std"),
        standards=refreshed_rules(data_dir),
        state_standards=[],
    )
    oregon_sql = f"""
        SELECT site_state, activity_nr, violations, lon, lat, estab_name, citation_id, standard,
               nullif(standard_paragraph, ''), line_text, nullif(standard_title, ''),
               nullif(paragraph_text, ''), viol_type
        FROM ({build_sql("inspections_report")})
        LEFT JOIN ({build_sql("violations_report")}) USING (activity_nr)
    """
    california_sql = (
        oregon_sql.replace("'OR'", "'CA'")
        .replace("'OAR '", "'SR '")
        .replace("[5:]", "[4:]")
    )
    expected = [
        row
        for sql in (oregon_sql, california_sql)
        for row in connection.execute(sql).fetchall()
    ]
    assert expected
    assert_same_rows(result, expected)
