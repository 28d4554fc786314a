"""Compare page queries against a brute-force reference that uses a full HTML parser."""

from datetime import date
from functools import cache

import pytest

from sitewarden.queries import reports, rules
from sitewarden.queries.statements import build_sql
from sitewarden.schemas import CATALOG_SCHEMA
from tests.brute_force.pages import PageQueryOracle
from tests.support import assert_same_rows, create_duckdb, stored_rows


@cache
def site_in(data_dir):
    return PageQueryOracle(stored_rows(data_dir, "rule_pages"))


def create_duckdb_with_extracted_catalogs(data_dir):
    oracle = site_in(data_dir)
    federal, state = (
        [dict(zip(CATALOG_SCHEMA.names, row, strict=True)) for row in rows]
        for rows in (oracle.federal_catalog(), oracle.state_catalog())
    )
    return create_duckdb(data_dir, standards=federal, state_standards=state)


@pytest.mark.parametrize(
    "name",
    [
        "page_plain_text",
        "extract_links",
        "discover_rule_pages",
        "missing_rule_pages",
        "crawl_depths",
        "page_headers",
        "rule_blocks",
        "rule_revisions",
        "rule_wording_history",
        "catalog_page_changes",
        "federal_catalog",
        "state_catalog",
        "skipped_state_rules",
    ],
)
def test_query_matches_brute_force(data_dir, name, result):
    expected = list(getattr(site_in(data_dir), name)())
    assert expected
    assert_same_rows(result, expected)


@pytest.mark.parametrize("name", ["rule_wording_at_citation"])
def test_violations_use_rule_text_as_of_issuance_date(data_dir, name, result):
    rules_as_of = cache(site_in(data_dir).sources_on)
    columns = "activity_nr, citation_id, issuance_date, standard_paragraph"
    cursor = create_duckdb(data_dir).execute(
        f"SELECT {columns} FROM ({build_sql('coded_violation')})"
    )
    expected = []
    for *citation, issuance_date, key in cursor.fetchall():
        cited = rules_as_of(issuance_date or date.min).get(key)
        current = rules_as_of(date.max).get(key)
        status = "unknown" if not cited else "removed" if not current else "reworded"
        cited = cited or (None,) * 3
        current = current or (None,) * 3
        status = (
            "unchanged" if status == "reworded" and cited[2] == current[2] else status
        )
        expected.append((*citation, issuance_date, key, *cited, current[2], status))
    assert {"unknown", "unchanged", "reworded"} <= {row[-1] for row in expected}
    assert_same_rows(result, expected)


def test_page_rank_matches_linear_system_solution(spark, data_dir):
    actual = rules.rule_reference_rank(spark, str(data_dir))
    assert_same_rows(actual, site_in(data_dir).rule_reference_rank(), tolerance=1e-6)


def test_refresh_upserts_extracted_rules_into_stored_catalog(spark, data_dir):
    stored, updates = (
        {
            row[1]: row[:8]
            for row in conn.execute(build_sql("combine_catalogs")).fetchall()
        }
        for conn in (
            create_duckdb(data_dir),
            create_duckdb_with_extracted_catalogs(data_dir),
        )
    )
    expected = [(*row, "kept") for key, row in stored.items() if key not in updates]
    expected += [
        (*row, "updated" if key in stored else "inserted")
        for key, row in updates.items()
    ]
    assert_same_rows(rules.refresh_rule_catalog(spark, str(data_dir)), expected)


def test_report_from_pages_uses_the_extracted_catalogs(spark, data_dir):
    expected = create_duckdb_with_extracted_catalogs(data_dir).execute(
        build_sql("violations_report")
    )
    actual = reports.violations_report_from_pages(spark, str(data_dir))
    assert_same_rows(actual, expected.fetchall())
