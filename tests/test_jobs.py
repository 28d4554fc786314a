"""Tests for batch job outputs, failure recovery and idempotency."""

import csv
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit, raise_error

from sitewarden.jobs import inspections_report, state_reports
from sitewarden.jobs.catalogs import publish_federal_catalog, refresh_catalog
from sitewarden.jobs.consolidation import consolidate, quarantine_records
from sitewarden.jobs.inspections_report import (
    InspectionsRun,
    ReportState,
    publish_inspections_report,
)
from sitewarden.jobs.merges import upsert_inspections
from sitewarden.jobs.nightly import run_nightly
from sitewarden.jobs.parsed_pages import refresh_parsed_pages
from sitewarden.jobs.state_reports import publish_state_reports
from sitewarden.jobs.violations_report import (
    publish_national_report,
    publish_violations_report,
)
from sitewarden.plans import federal_rules
from sitewarden.plans.catalog import combine_catalogs
from sitewarden.plans.inspections import Scope
from sitewarden.plans.state_rules import StateSite
from sitewarden.schemas import CATALOG_SCHEMA
from sitewarden.sources.commits import AppendTable
from sitewarden.sources.consolidated import ConsolidatedTables
from sitewarden.sources.tables import InputError
from tests.support import read_files_recursively, rows_of, make_snapshot, stopping_at

SCOPE = Scope("OR", date(2019, 1, 1))
SITE_COLUMNS = (
    "activity_nr",
    "open_date",
    "site_address",
    "site_city",
    "site_state",
    "site_zip",
)
SITES = [
    (100, date(2019, 1, 1), "1 Oak St", "Salem", "OR", "97301"),
    (101, date(2019, 1, 2), "2 Elm St", "Portland", "OR", "97201"),
    (102, date(2019, 3, 5), None, "Bend", "OR", "97701"),
    (103, date(2019, 4, 1), "4 Fir St", "Tacoma", "WA", "98402"),
    (104, None, "5 Ash St", "Salem", "OR", "97301"),
    (105, date(2019, 6, 30), "6 Yew St", "Eugene", "OR", None),
]
LATER_SITES = [(activity_nr, *SITES[1][1:]) for activity_nr in (99, 106)]


def rows_to_dicts(columns, rows):
    return [dict(zip(columns, row, strict=True)) for row in rows]


def read_export(export_dir):
    """Read the latest published edition of a CSV export as a non-Spark consumer would."""
    edition = max(pointer.name for pointer in export_dir.glob("_published/edition-*"))
    records = []
    for path in (export_dir / edition).glob("*.csv"):
        with path.open(encoding="utf-8", newline="") as csv_file:
            records += csv.DictReader(csv_file)
    return records


@pytest.fixture
def inspections(table):
    return table("inspection", *rows_to_dicts(SITE_COLUMNS, SITES))


@pytest.fixture
def violations(table):
    rows = [
        (101, "01001", "19100147 C04 I"),
        (101, "01002A", "OAR 437-001-0760(1)(a)"),
        (103, "01001", "OAR 437-001-0760"),
        (104, "01001", "19100147"),
        (105, "01001", "19101200"),
        (105, None, "5A0001"),
        (999, "01001", "19100147"),
    ]
    return table(
        "violation", *rows_to_dicts(("activity_nr", "citation_id", "standard"), rows)
    )


@pytest.fixture
def lines(table):
    texts = [(10, "out."), (1, "Press was"), (3, None), (2, "not locked")]
    columns = ("activity_nr", "citation_id", "line_nr", "line_text")
    return table(
        "violation_gen_duty_std",
        *rows_to_dicts(columns, [(101, "01001", *t) for t in texts]),
    )


@pytest.fixture
def catalogs(table):
    columns = ("standard_paragraph", "paragraph_text")
    federal = [("1910.147(c)(4)(i)", "Procedures")] * 2
    federal += [("1910.1200", "Labels"), ("1910.12", "Construction")]
    state = [("437-001-0760", "All workplaces")]
    return [
        table("standards", *rows_to_dicts(columns, rules)) for rules in (federal, state)
    ]


@pytest.fixture
def gazetteer(table):
    return table(
        "gazetteer",
        {"address": "2 ELM ST,PORTLAND,OR,97201", "lon": -122.5, "lat": 45.5},
    )


def test_violations_report(inspections, violations, lines, catalogs, tmp_path):
    with_note = violations.withColumn("note", lit(' "as is"\n'))
    catalog = combine_catalogs(*catalogs)
    report = publish_violations_report(
        inspections, with_note, lines, catalog, str(tmp_path), SCOPE
    )
    assert rows_of(
        report, "activity_nr", "standard_paragraph", "line_text", "paragraph_text"
    ) == [
        (101, "1910.147(c)(4)(i)", "Press was not locked out.", "Procedures"),
        (101, "437-001-0760", None, "All workplaces"),
        (105, "1910.1200", None, "Labels"),
        (105, "5A0001", None, None),
    ]
    exported_rows = read_export(tmp_path / "state=OR/violations_report")
    assert [row["note"] for row in exported_rows] == [' "as is"\n'] * 4


def test_national_report_is_partitioned_by_state_and_year(
    inspections, violations, lines, catalogs, tmp_path
):
    for _ in range(2):
        report = publish_national_report(
            inspections,
            violations,
            lines,
            combine_catalogs(*catalogs),
            str(tmp_path),
            "OR",
        )
    state_rules = report.filter(col("standard_paragraph") == "437-001-0760")
    assert rows_of(state_rules, "site_state", "source") == [
        ("OR", "state"),
        ("WA", None),
    ]
    assert (
        len(list(tmp_path.glob("national_report/edition-00000002-*/state=*/year=*")))
        == 3
    )


def test_failed_run_preserves_previous_reports(
    inspections, violations, lines, catalogs, tmp_path
):
    catalog = combine_catalogs(*catalogs)
    failing_catalog = catalog.withColumn(
        "paragraph_text", raise_error("stopped").cast("string")
    )
    for publish, scope in (
        (publish_violations_report, SCOPE),
        (publish_national_report, "OR"),
    ):
        publish(inspections, violations, lines, catalog, str(tmp_path), scope)
        files_before = read_files_recursively(tmp_path)
        with pytest.raises(Exception, match="stopped"):
            publish(
                inspections, violations, lines, failing_catalog, str(tmp_path), scope
            )
        assert read_files_recursively(tmp_path) == files_before


def test_report_uses_state_specific_code_prefix(
    table, inspections, lines, catalogs, tmp_path
):
    citations = table(
        "violation", {"activity_nr": 103, "standard": "WAC 437-001-0760(2)"}
    )
    scope = Scope("WA", date(2019, 1, 1), code_prefix="WAC ")
    catalog = combine_catalogs(*catalogs)
    report = publish_violations_report(
        inspections, citations, lines, catalog, str(tmp_path), scope
    )
    assert rows_of(report, "paragraph_text") == [("All workplaces",)]


def test_append_mode_reports_only_inspections_after_bookmark(
    spark, table, violations, gazetteer, tmp_path, monkeypatch
):
    monkeypatch.setattr(inspections_report, "MAINTAIN_AT", 3)

    def run(sites, **options):
        inputs = (
            table("inspection", *rows_to_dicts(SITE_COLUMNS, sites)),
            violations,
            gazetteer,
        )
        report = publish_inspections_report(*inputs, str(tmp_path), SCOPE, **options)
        return rows_of(report, "activity_nr", "violations", "geometry")

    state = ReportState(spark, str(tmp_path), SCOPE)
    point = "POINT (-122.5 45.5)"
    assert (run([]), state.bookmark()) == ([], None)
    assert run(SITES) == [(101, 2, point), (102, 0, None), (105, 1, None)]
    assert state.bookmark() == 105

    for step in ("write_report", "advance_bookmark"):
        with stopping_at(InspectionsRun, step):
            run(SITES + LATER_SITES)
        assert state.bookmark() == 105
    assert (run(SITES + LATER_SITES), state.bookmark()) == ([(106, 0, point)], 106)

    assert (run(SITES + LATER_SITES), state.bookmark()) == ([], 106)
    assert read_export(tmp_path / "state=OR/inspections_report") == []
    assert [row[0] for row in run(SITES + LATER_SITES, append=False)] == [
        99,
        101,
        102,
        105,
        106,
    ]
    assert rows_of(state.locations.read(), "activity_nr", "run_nr") == [
        (99, 5),
        (101, 2),
        (106, 3),
    ]
    assert len(state.locations.segments()) < 3


@pytest.mark.parametrize("states", [("OR", "WA"), ("WA", "OR")])
def test_states_sharing_output_dir_have_isolated_run_state(
    spark, table, inspections, violations, gazetteer, tmp_path, states
):
    tacoma = table(
        "gazetteer", {"address": "4 Fir St,Tacoma,WA,98402", "lon": 1.0, "lat": 1.0}
    )
    inputs = inspections, violations, gazetteer.union(tacoma), str(tmp_path)
    scopes = {state: Scope(state, SCOPE.opened_after) for state in states}
    for scope in scopes.values():
        publish_inspections_report(*inputs, scope)
    for state, activity_nrs, geocoded_nr in (
        ("OR", [101, 102, 105], 101),
        ("WA", [103], 103),
    ):
        exported_rows = read_export(tmp_path / f"state={state}/inspections_report")
        assert sorted(int(row["activity_nr"]) for row in exported_rows) == activity_nrs
        report_state = ReportState(spark, str(tmp_path), scopes[state])
        assert report_state.bookmark() == activity_nrs[-1]
        assert rows_of(report_state.locations.read(), "activity_nr") == [(geocoded_nr,)]


def test_bookmark_is_tracked_per_cutoff_date(
    spark, inspections, violations, gazetteer, tmp_path
):
    wider_scope = Scope("OR", date(2018, 1, 1))
    for scope in (SCOPE, wider_scope, SCOPE):
        publish_inspections_report(
            inspections, violations, gazetteer, str(tmp_path), scope
        )
    runs = ReportState(spark, str(tmp_path), SCOPE).runs()
    assert rows_of(runs, "run_nr", "opened_after", "reported", "located", "top") == [
        (1, SCOPE.opened_after, 3, 1, 105),
        (2, wider_scope.opened_after, 4, 0, 105),
        (3, SCOPE.opened_after, 0, 0, 105),
    ]


def test_tied_inspection_versions_are_deduplicated_across_states(
    table, violations, lines, catalogs, gazetteer, tmp_path
):
    # Ties are broken column by column, so the greater estab_name wins regardless of site_state.
    [site] = rows_to_dicts(SITE_COLUMNS, SITES[1:2])
    tied = {**site, "estab_name": "A"}, {
        **site,
        "estab_name": "B",
        "site_state": "C/A *",
    }
    inputs = (
        table("inspection", *tied),
        violations,
        lines,
        combine_catalogs(*catalogs),
        gazetteer,
    )
    scopes = [SCOPE, Scope("C/A *", SCOPE.opened_after)]
    reports = publish_state_reports(*inputs, str(tmp_path), scopes)
    counts = [
        (report.inspections.count(), report.violations.count()) for report in reports
    ]
    assert counts == [(0, 0), (1, 2)]
    with pytest.raises(InputError, match="only once"):
        publish_state_reports(*inputs, str(tmp_path), [SCOPE, SCOPE])


def test_full_report_geocodes_corrected_address(table, violations, gazetteer, tmp_path):
    [original] = rows_to_dicts(SITE_COLUMNS, SITES[1:2])
    for version, lon in (
        (original, -122.5),
        ({**original, "site_address": "9 Other St"}, None),
    ):
        inputs = table("inspection", version), violations, gazetteer
        report = publish_inspections_report(*inputs, str(tmp_path), SCOPE, append=False)
        assert rows_of(report, "lon") == [(lon,)]


def test_only_successfully_loaded_snapshots_replace_rows(spark, table, tmp_path):
    archives = table(
        "landed_archives",
        *[make_snapshot(office, "accident", 1, "summary_nr\n1\n") for office in "abcd"],
        make_snapshot("a", "accident", 5, "summary_nr\n2\n2\nbad\n"),
        make_snapshot("b", "accident", 5, "summary_nr\n"),
        make_snapshot("c", "accident", 5, None),
    )
    consolidate(archives, str(tmp_path), date(2020, 3, 1))

    with stopping_at(
        AppendTable, "append", lambda target, *_: target.path.endswith("load_log")
    ):
        consolidate(archives, str(tmp_path), date(2020, 3, 5))
    earlier_snapshot = ConsolidatedTables(spark, str(tmp_path))
    assert rows_of(earlier_snapshot.read("accident"), "summary_nr") == [(1,)] * 4

    for _ in range(2):
        load_log = consolidate(archives, str(tmp_path), date(2020, 3, 5))
        tables = ConsolidatedTables(spark, str(tmp_path))
        current_rows = rows_of(tables.read("accident"), "folder", "summary_nr")
        assert current_rows == [("a", 2), ("a", 2), ("c", 1), ("d", 1)]
        assert rows_of(tables.quarantine(), "folder", "record_nr", "fields") == [
            ("a", 3, ["bad"])
        ]
    assert rows_of(
        load_log.filter(col("dataset") == "accident"), "folder", "status"
    ) == [
        ("a", "loaded"),
        ("b", "loaded"),
        ("c", "unreadable"),
        ("d", "missing"),
    ]
    assert rows_of(earlier_snapshot.read("accident"), "summary_nr") == [(1,)] * 4
    superseded = [
        folder for folder in tables.superseded_folders() if "/accident/" in folder
    ]
    assert superseded == [f"{tmp_path}/tables/accident/commit=2"]


def test_validation_and_consolidation_use_separate_quarantines(table, tmp_path):
    def make_archives(value):
        return table(
            "landed_archives",
            make_snapshot("a", "accident", 1, f"summary_nr\n{value}\n"),
        )

    quarantined = quarantine_records(
        make_archives("checked"), str(tmp_path), date(2020, 3, 1)
    )
    consolidate(make_archives("loaded"), str(tmp_path), date(2020, 3, 1))
    assert rows_of(quarantined, "bad_value") == [("checked",)]


def test_upsert_inspections_is_idempotent(table, tmp_path):
    def upsert(*rows):
        source = table(
            "inspection", *rows_to_dicts(("activity_nr", "load_dt", "estab_name"), rows)
        )
        merged = upsert_inspections(source, str(tmp_path))
        return rows_of(merged, "activity_nr", "estab_name", "merge_action")

    old = datetime(2019, 1, 1)
    new = datetime(2020, 1, 1)
    assert upsert((1, old, "a"), (2, new, "b")) == [
        (1, "a", "inserted"),
        (2, "b", "inserted"),
    ]
    updates = (1, new, None), (2, old, "stale"), (3, None, "undated")
    assert upsert(*updates) == [(1, None, "updated"), (2, "b", "kept")]
    assert upsert(*updates) == [(1, None, "kept"), (2, "b", "kept")]


def test_catalog_refresh_publishes_catalogs_and_rejected_pages(table, tmp_path):
    header = "".join(
        f"<li>{value}</li>" for value in (1, "P", "S", "T", "1910.3400", "Title")
    )
    pages = {
        "http://r/": "<a href=1910>",
        "http://r/1910": "<a href=1910/1910.1><a href=1910/1910.2>",
        "http://r/1910/1910.1": f'<ul class="bulleted-list-header node-header">{header}</ul>',
        "http://r/1910/1910.2": "<h1>Not found</h1>",
        "http://s/1": '<div class="anchor rule-section"><tr><td>437-1<td>Duties</table></div>',
    }
    fetches = table("rule_pages", *rows_to_dicts(("url", "html"), pages.items()))
    for action in ("inserted", "updated"):
        merged = refresh_catalog(
            fetches, str(tmp_path), "http://r/", StateSite("http://s/{}")
        )
        assert rows_of(
            merged, "standard_paragraph", "paragraph_text", "merge_action"
        ) == [
            ("1910.3400", "Title", action),
            ("437-1", "Duties", action),
        ]
    for name in ("federal_catalog", "state_catalog"):
        assert [list(row) for row in read_export(tmp_path / name)] == [
            CATALOG_SCHEMA.names
        ]
    rejected = {"url": "http://r/1910/1910.2", "reject_reason": "no_header"}
    assert read_export(tmp_path / "rejected_pages") == [rejected]


def test_incremental_refresh_parses_only_changed_pages_and_matches_full_rebuild(
    spark, table, tmp_path, monkeypatch
):
    def make_fetches(month, titles, listed):
        links = "".join(f"<a href=1910/1910.{number}>" for number in listed)
        pages = {"http://r/": "<a href=1910>", "http://r/1910": links}
        for number, title in titles.items():
            items = "".join(
                f"<li>{value}" for value in (1, "P", "S", "T", number, title)
            )
            header = f'<ul class="bulleted-list-header node-header">{items}</ul>'
            pages[f"http://r/1910/1910.{number}"] = title and header
        rows = [(*page, datetime(2020, month, 1)) for page in pages.items()]
        return rows_to_dicts(("url", "html", "fetched_at"), rows)

    def refresh_and_verify(rows):
        pages = table("rule_pages", *rows)
        output_dir = str(tmp_path / "kept")
        catalog = publish_federal_catalog(
            pages, output_dir, "http://r/", incremental=True
        )
        rebuilt = federal_rules.federal_catalog(
            federal_rules.parse_listed_pages(pages, "http://r/")
        )
        assert rows_of(catalog) == rows_of(rebuilt)
        return pages, output_dir, "http://r/"

    def get_last_parsed_pages():
        commits = AppendTable(spark, str(tmp_path / "kept/parsed_pages/changes"))
        changes = commits.read_commits(commits.last_commits())
        return [(url[-1], commit) for url, commit in rows_of(changes, "url", "commit")]

    initial_fetches = make_fetches(1, dict.fromkeys("12345", "Old"), listed="12345")
    refresh_and_verify(initial_fetches)
    # Second fetch of pages 1-6: unchanged, updated, failed, empty, no longer listed, and new.
    titles = {"1": "Old", "2": "New", "3": None, "4": "", "5": "New", "6": "New"}
    inputs = refresh_and_verify(
        initial_fetches[2:] + make_fetches(2, titles, listed="12346") * 2
    )
    assert set(rows_of(refresh_parsed_pages(*inputs), "page_status")) == {
        ("unchanged",)
    }
    assert get_last_parsed_pages() == [("2", 2), ("4", 2), ("6", 2)]

    monkeypatch.setattr(federal_rules, "PARSER_VERSION", 0)
    assert set(rows_of(refresh_parsed_pages(*inputs), "page_status")) == {("changed",)}


def test_nightly_job_validates_first_and_is_rerunnable(
    spark, table, catalogs, gazetteer, tmp_path
):
    inspection = f"{','.join(SITE_COLUMNS)},load_dt\n{','.join(map(str, SITES[1]))},2020-01-01 00:00:00"
    archives = table(
        "landed_archives",
        make_snapshot("a", "inspection", 1, inspection),
        make_snapshot(
            "b", "violation", 1, "activity_nr,citation_id,standard\n101,01001,19101200"
        ),
    )
    settings = str(tmp_path), date(2020, 3, 1), SCOPE
    with pytest.raises(InputError, match="gazetteer is absent"):
        run_nightly(archives, *catalogs, None, *settings)
    assert list(tmp_path.iterdir()) == []

    with stopping_at(state_reports, "publish_violations_report"):
        run_nightly(archives, *catalogs, gazetteer, *settings)
    assert ReportState(spark, str(tmp_path), SCOPE).bookmark() is None

    with stopping_at(InspectionsRun, "advance_bookmark"):
        run_nightly(archives, *catalogs, gazetteer, *settings)
    assert len(list(tmp_path.glob("tables/violation/*"))) == 2
    result = run_nightly(archives, *catalogs, gazetteer, *settings)
    assert [path.name for path in tmp_path.glob("tables/*/*")] == ["commit=3"] * 2
    assert rows_of(result.coverage()) == [
        (101, date(2019, 1, 2), 1, -122.5, 45.5, 1, 0, 1)
    ]
    assert ReportState(spark, str(tmp_path), SCOPE).locations.read().count() == 1
