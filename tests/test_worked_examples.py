"""Test named queries on small datasets against manually calculated results.

The cases cover ties, nulls, duplicates and boundary values. All data is synthetic.
"""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from sitewarden.queries import discover_queries
from sitewarden.schemas import TABLE_SCHEMAS
from sitewarden.workspace import materialize
from tests.support import assert_same_rows, write_table

EARLY = datetime(2019, 6, 1)
LATE = datetime(2019, 10, 1)
LATER = datetime(2020, 1, 1)
DAY = date(2019, 3, 1)
EXAMPLES = {}


def day(offset):
    return DAY + timedelta(days=offset)


def rows(columns, *values, **constant_columns):
    """Build row dicts from tuples, converting whole-dollar penalties to Decimal."""

    def cast_value(name, value):
        return (
            Decimal(value) if name.endswith("penalty") and value is not None else value
        )

    names = columns.split()
    return [
        {n: cast_value(n, v) for n, v in zip(names, row, strict=True)}
        | constant_columns
        for row in values
    ]


def register_example(name, expected, **tables):
    EXAMPLES[name] = tables, expected


register_example(
    "accidents_report",
    [
        (1, DAY, "new", True, "one two", 2, 1, 2, 2),
        (2, None, None, False, None, 0, 0, 0, 0),
    ],
    accident=rows(
        "summary_nr event_date event_desc fatality load_dt",
        (1, DAY, "old", None, EARLY),
        (1, DAY, "new", "X", LATE),
        (2, None, None, "x", EARLY),
    ),
    accident_abstract=rows(
        "summary_nr line_nr abstract_text", (1, 2, "two"), (1, 1, "one"), (2, 1, None)
    ),
    accident_injury=rows(
        "rel_insp_nr injury_line_nr degree_of_inj",
        *[(7, 1, 1), (7, 1, 2), (7, 2, 3), (8, None, 1)],
        summary_nr=1,
    ),
    violation=rows("activity_nr citation_id", (7, "a"), (7, "a"), (7, None), (9, "a")),
)
register_example(
    "accident_keywords",
    [("FALL", 2, 1, 0.5, day(1)), ("ROOF", 1, 1, 1.0, DAY)],
    accident=rows(
        "summary_nr event_keyword fatality event_date load_dt",
        (1, "fall, ROOF,,Fall", "X", DAY, EARLY),
        (2, "saw", "X", day(9), EARLY),
        (2, " fall ", None, day(1), LATE),
        (3, None, "X", DAY, EARLY),
    ),
)
register_example(
    "abatement_follow_ups",
    [(1, "A", 2, day(10), 3, 1), (4, "A", 1, day(20), None, None)],
    inspection=rows(
        "activity_nr open_date site_address",
        *[
            (1, DAY, "a"),
            (2, day(10), "a"),
            (3, day(11), "A"),
            (4, day(11), "a"),
            (5, DAY, ""),
        ],
    ),
    violation=rows(
        "activity_nr viol_type abate_date",
        *[(1, "S", day(5)), (1, "W", day(10)), (1, "O", day(99)), (1, "R", None)],
        *[(4, "R", day(20)), (5, "S", DAY)],
    ),
)
register_example(
    "bookmark_blind_spots",
    [
        (1, "never_reported", None, 0),
        (2, "left_scope", 0, None),
        (4, "count_changed", 1, 2),
    ],
    inspection=rows(
        "activity_nr site_state load_dt",
        *[(1, "OR", LATE), (2, "OR", EARLY), (2, "WA", LATE), (3, "OR", EARLY)],
        *[(4, "OR", EARLY), (5, "OR", LATE)],
        open_date=DAY,
    ),
    violation=rows(
        "activity_nr citation_id load_dt",
        (4, "a", EARLY),
        (4, "a", LATE),
        (3, None, LATE),
    ),
)
register_example(
    "citation_code_shapes",
    [
        ("federal", 2, 2, 1, 0.5, "19100001"),
        ("federal_adopted_by_state", 1, 1, 1, 1.0, "OAR 19100001"),
        ("general_duty", 1, 1, 0, 0.0, "5A0001"),
        ("malformed_federal", 1, 1, 0, 0.0, "19100001 7"),
        ("missing", 2, 1, 0, 0.0, ""),
        ("other", 1, 1, 0, 0.0, "SR 1"),
        ("state", 1, 1, 0, 0.0, "OAR 437-1(a)"),
    ],
    violation=[
        {"standard": code}
        for code in ("19100002", "19100001", "OAR 19100001", "5A0001", "19100001 7")
        + (None, "", "SR 1", "OAR 437-1(a)")
    ],
    standards=[{"standard_paragraph": "1910.1"}],
)
register_example(
    "citation_outcomes",
    [
        (1, "a", 4, "P", day(9), 9, 100, 150, -50),
        (1, "b", 1, None, DAY, 0, None, None, None),
    ],
    violation_event=rows(
        "citation_id hist_date hist_event hist_penalty",
        *[("a", DAY, "Z", 100)] * 2,
        *[("a", day(9), "P", None), ("a", day(9), "J", 150), ("a", day(9), "A", 20)],
        *[("a", None, "F", 0), ("b", DAY, None, None), (None, DAY, "Z", 5)],
        activity_nr=1,
    ),
)
register_example(
    "citation_rollup",
    [
        (0, None, None, None, None, 4, 2, 7),
        (1, "federal", None, None, None, 3, 2, 3),
        (2, "federal", "P", None, None, 3, 2, 3),
        (3, "federal", "P", None, None, 3, 2, 3),
        (4, "federal", "P", None, "A", 2, 2, 1),
        (4, "federal", "P", None, "B", 1, 1, 2),
        *[(depth, "unmatched", None, None, None, 1, 0, 4) for depth in (1, 2, 3, 4)],
    ],
    violation=rows(
        "activity_nr standard current_penalty",
        *[(1, "A", 1), (1, "B", 2), (2, "A", None), (None, "C", 4)],
    ),
    standards=rows(
        "standard_paragraph standard_number", ("A", "A"), ("B", "B"), part_number="P"
    ),
)
register_example("citation_rollup of nothing", [(0, None, None, None, None, 0, 0, 0)])
register_example(
    "employer_records",
    [("SØRCO", 3, 2, 1, 5, 1, day(3), "A"), ("X1", 1, 0, 0, 0, 0, None, None)],
    inspection=rows(
        "activity_nr estab_name site_address open_date",
        *[
            (1, "Sør Co.", "a", DAY),
            (2, "SØR-CO", "A", day(3)),
            (3, "sørco", "b", None),
        ],
        *[(4, "x 1", None, None), (5, "--", "a", DAY)],
    ),
    violation=rows(
        "activity_nr citation_id standard current_penalty",
        (1, "a", "B", 5),
        (2, None, "A(1)", 9),
    ),
    accident_injury=rows("rel_insp_nr degree_of_inj", (1, 1), (1, 1), (2, 2)),
)
register_example(
    "fill_missing_sentinel",
    [("1", "", *["-1"] * 7, "12", "2019-03-01", "-1", "2019-06-01 00:00:09")] * 2,
    inspection=rows(
        "activity_nr estab_name nr_in_estab open_date load_dt",
        *[(1, "", 12, DAY, EARLY + timedelta(seconds=9.9))] * 2,
    ),
)
register_example(
    "geocode_backlog",
    [("2 ELM,BEND", 2, "2  ELM,Bend", DAY, True), ("BEND", 1, "Bend", None, False)],
    inspection=rows(
        "activity_nr site_address site_city open_date",
        *[
            (1, "1 Oak", "Bend", DAY),
            (2, "2 elm", "Bend", DAY),
            (3, "2  ELM", "Bend", None),
        ],
        *[(4, None, "Bend", None), (5, None, None, DAY)],
    ),
    gazetteer=rows(
        "address lon lat", ("1 oak,bend", 1.0, 2.0), ("2 elm,bend", None, 2.0)
    ),
)
register_example(
    "geocode_with_postal_fallback",
    [(1, "address", 1.0, 2.0), (2, "postal", 2.0, 4.0), (3, "none", None, None)],
    inspection=rows(
        "activity_nr site_address site_zip",
        *[(1, "a", "2063"), (2, "c", "02063-1234"), (3, "a", None)],
    ),
    gazetteer=rows(
        "address lon lat",
        ("a,02063", 1.0, 2.0),
        ("A,02063", 9.0, 9.0),
        ("b,02063", 3.0, 6.0),
    ),
)
register_example(
    "industry_comparison",
    [
        ("all", None, None, 3, 2 / 3, 3, 25.0),
        ("both", "23", "A", 1, 1.0, 2, 10.0),
        ("both", "23", None, 1, 1.0, 1, 40.0),
        ("both", None, "A", 1, 0.0, 0, None),
        ("sector", "23", None, 2, 1.0, 3, 25.0),
        ("sector", None, None, 1, 0.0, 0, None),
        ("type", None, "A", 2, 0.5, 2, 10.0),
        ("type", None, None, 1, 1.0, 1, 40.0),
    ],
    inspection=rows(
        "activity_nr naics_code insp_type",
        (1, "231", "A"),
        (2, "238", None),
        (3, None, "A"),
    ),
    violation=rows(
        "activity_nr current_penalty", (1, 10), (1, None), (2, 40), citation_id="a"
    ),
)
register_example(
    "inspection_history",
    [
        (1, 1, EARLY, LATE, None, "A", *[None] * 10),
        (1, 2, LATE, LATER, "estab_name,site_address", None, "x", *[None] * 9),
        (1, 3, LATER, None, "estab_name,site_address", "A", *[None] * 10),
    ],
    inspection=rows(
        "load_dt estab_name site_address",
        *[(EARLY, "A", None), (EARLY + timedelta(1), "A", None), (LATER, "A", None)],
        *[(LATE, None, "x")] * 2,
        activity_nr=1,
    ),
)
register_example(
    "last_inspection_before_accident",
    [
        (1, 4, day(10), 2, 10, 2),
        (1, 5, day(10), None, None, None),
        (2, 4, None, None, None, None),
    ],
    accident=rows("summary_nr event_date", (1, day(10)), (2, None)),
    accident_injury=rows(
        "summary_nr rel_insp_nr", (1, 4), (1, 4), (1, 5), (1, 99), (2, 4), (9, 4)
    ),
    inspection=rows(
        "activity_nr open_date site_address",
        *[
            (1, DAY, "a"),
            (2, DAY, "a"),
            (3, day(10), "a"),
            (4, day(5), "a"),
            (5, DAY, ""),
        ],
    ),
    violation=rows("activity_nr citation_id", (2, "a"), (2, "a"), (2, None), (1, "a")),
)
register_example(
    "monthly_enforcement_trend",
    [
        ("OR", date(2018, 1, 1), 2, 3, 2, 1.5, None),
        *[("OR", date(2018, month, 1), 0, 0, 2, 1.5, None) for month in range(2, 13)],
        ("OR", date(2019, 1, 1), 0, 0, 0, None, 2),
        ("OR", date(2019, 2, 1), 1, 0, 1, 0.0, 0),
        ("or", DAY, 1, 0, 1, 0.0, None),
    ],
    inspection=rows(
        "activity_nr site_state open_date",
        *[
            (1, "OR", date(2018, 1, 1)),
            (2, "OR", date(2018, 1, 31)),
            (3, "OR", date(2019, 2, 9)),
        ],
        *[(4, "or", DAY), (5, None, DAY), (6, "OR", None)],
    ),
    violation=rows("activity_nr citation_id", *[(1, "a")] * 3),
)
register_example(
    "narrative_defects",
    [(1, "a", 2, 2, 1, 2)],
    violation_gen_duty_std=rows(
        "citation_id line_nr line_text",
        *[("a", 1, "x"), ("a", 1, "x"), ("a", 2, None), ("a", 4, "x"), ("a", 4, "x ")],
        *[("a", 0, "x"), ("a", None, "x"), ("b", 1, ""), (None, 5, "x")],
        activity_nr=1,
    ),
)
register_example(
    "orphan_audit",
    [
        ("violation", "inspection", 4, 1, 2, 1),
        ("violation_gen_duty_std", "violation", 3, 1, 1, 1),
        ("violation_event", "violation", 0, 0, 0, 0),
        ("accident_abstract", "accident", 0, 0, 0, 0),
        ("accident_injury", "accident", 1, 0, 1, 1),
        ("accident_injury", "inspection", 1, 0, 0, 0),
    ],
    inspection=[{"activity_nr": 1}] * 2,
    violation=rows(
        "activity_nr citation_id", (1, "a"), (2, "a"), (2, "b"), (None, "a")
    ),
    violation_gen_duty_std=rows(
        "activity_nr citation_id", (1, "a"), (1, "A"), (1, None)
    ),
    accident_injury=rows("summary_nr rel_insp_nr", (5, 1)),
)
register_example(
    "penalties_at_quarter_end",
    [
        (date(2019, 3, 31), 1, 60, 0),
        (date(2019, 6, 30), 1, 60, 0),
        (date(2019, 9, 30), 2, 7, 1),
    ],
    violation_event=rows(
        "citation_id hist_date hist_penalty",
        *[
            ("a", DAY, 100),
            ("a", day(30), 60),
            ("a", day(30), 50),
            ("a", date(2019, 7, 1), 0),
        ],
        *[
            ("b", date(2019, 9, 30), 7),
            ("b", date(2019, 9, 30), 7),
            ("b", date(2020, 1, 1), None),
        ],
        activity_nr=1,
    ),
)
register_example(
    "publication_lag",
    [("violation", 2019, 3, 1, 20.0, 31)],
    violation=[
        {"issuance_date": lag and EARLY.date() - timedelta(lag)}
        for lag in (30, 31, -1, None)
    ],
)
register_example(
    "repeat_violations",
    [
        (3, "S", "A", day(1826), 2, DAY),
        (4, "S", "A", day(1827), 1, day(1826)),
    ],
    inspection=rows(
        "activity_nr open_date site_address",
        *[
            (1, DAY, "a"),
            (2, DAY, "a"),
            (3, day(1826), "a"),
            (4, day(1827), "A"),
            (5, day(1), "b"),
        ],
    ),
    violation=rows(
        "activity_nr standard",
        *[(1, "S"), (1, "S"), (2, "S(a)"), (3, "S(b)"), (3, "T"), (4, "S"), (5, "S")],
    ),
)
register_example(
    "rule_lookup_all_matches",
    [
        *[(1, None, "1910.1", "federal", "x", 3)] * 2,
        (1, None, "1910.1", "state", "y", 3),
        (2, None, None, None, None, 0),
    ],
    violation=rows("activity_nr standard", (1, "19100001"), (2, None)),
    standards=rows(
        "standard_paragraph paragraph_text", *[("1910.1", "x")] * 2, (None, "z")
    ),
    state_standards=rows("standard_paragraph paragraph_text", ("1910.1", "y")),
)
register_example(
    "rule_usage",
    [("1", 1, 3, 2, day(2)), ("1(a)", 0, 2, 1, DAY), ("2", 0, 0, 0, None)],
    violation=rows(
        "activity_nr standard issuance_date",
        *[
            (1, "1", day(2)),
            (2, "1(a)(9)", DAY),
            (None, "1(a)(9)", None),
            (3, "10", day(5)),
        ],
    ),
    standards=[{"standard_paragraph": key} for key in ("1", "1", "1(a)", None)],
    state_standards=[{"standard_paragraph": "2"}],
)
register_example(
    "search_narratives",
    # Four three-word narratives: length normalization is 1 and each term has document frequency 2.
    [
        (1, 3, "a", math.log(2) * (2.2 * 2 / 3.2 + 1)),
        (2, 1, "a", math.log(2)),
        (3, 2, "a", math.log(2)),
    ],
    violation_gen_duty_std=rows(
        "activity_nr line_text",
        *[
            (2, "no SKYLIGHT cover"),
            (1, "no harness worn"),
            (3, "Harness, harness; skylight"),
        ],
        *[(4, "harnesses were worn"), (5, None)],
        citation_id="a",
    ),
)
register_example(
    "sections_cited_after_deaths",
    [("S", "Saws", 1, 2, 0.5, 10)],
    violation=rows(
        "activity_nr standard current_penalty",
        *[(1, "S(a)", 5), (1, "S(a)", 5), (1, "S", None), (2, "S", 99), (2, "T", 1)],
        *[(None, "S", 1), (1, "", 1)],
    ),
    accident_injury=rows(
        "rel_insp_nr degree_of_inj", (1, 1), (1, 1), (2, 2), (None, 1)
    ),
    standards=rows("standard_paragraph standard_title", ("S", "Saws")),
)
register_example(
    "top_cited_sections",
    [
        ("OR", 2019, 1, "K", "Kilns", 2, 2 / 12),
        *[
            ("OR", 2019, rank, s, None, 1, 1 / 12)
            for rank, s in enumerate("ABCDEFGHI", start=2)
        ],
    ],
    inspection=rows("activity_nr site_state open_date", (1, "OR", DAY), (2, None, DAY)),
    violation=rows(
        "activity_nr standard",
        *[(1, section) for section in "KJIHGFEDCBA"],
        *[(1, "K(1)"), (1, ""), (1, None), (2, "A"), (3, "A")],
    ),
    standards=rows("standard_paragraph standard_title", ("K", "Kilns")),
)
register_example(
    "unmatched_citations",
    [
        (None, 1, 1, 0, None, None, None),
        ("", 1, 0, 1, "", None, None),
        ("1910.2", 2, 1, 2, "1910.2", DAY, day(4)),
    ],
    violation=rows(
        "activity_nr standard issuance_date",
        *[(1, "19100001", DAY), (1, "19100002", DAY), (1, "1910.2", day(4))],
        *[(1, None, None), (None, "", None)],
    ),
    standards=[{"standard_paragraph": key} for key in ("1910.1", "1910.2 ", None)],
)


def metres_to_latitude_degrees(metres):
    return math.degrees(metres / 6_371_008.8)


METRES = (0, 10, 20, 30, 40, 539.9, -500.1, 25)
register_example(
    "violation_hotspots",
    [
        *[
            (0.0, metres_to_latitude_degrees(metres), "core", 0.0, 0.0, 1)
            for metres in METRES[:5]
        ],
        (0.0, metres_to_latitude_degrees(539.9), "border", 0.0, 0.0, 1),
        (0.0, metres_to_latitude_degrees(-500.1), "noise", None, None, 1),
    ],
    inspection=rows("activity_nr site_address", *enumerate(map(str, METRES))),
    violation=[
        {"activity_nr": activity_nr, "citation_id": "a"} for activity_nr in range(7)
    ],
    gazetteer=rows(
        "address lat",
        *[(str(metres), metres_to_latitude_degrees(metres)) for metres in METRES],
        lon=0.0,
    ),
)
register_example(
    "violation_map_grid",
    [
        (1, -1, 0, 3, 2, 2, 5),
        (8, -1, 4, 3, 2, 2, 5),
        (64, -8, 32, 2, 1, 2, 5),
        (64, -1, 32, 1, 1, 0, 0),
    ],
    inspection=rows("activity_nr site_address", (1, "a"), (2, "a"), (3, "b"), (4, "c")),
    violation=rows(
        "activity_nr citation_id current_penalty",
        *[(1, "a", 5), (2, "a", None), (3, None, 9), (4, "a", 9)],
    ),
    gazetteer=rows("address lon lat", ("a", -0.125, 0.5), ("b", -0.001, 0.5)),
)
register_example(
    "case_timeline",
    [
        (1, 1, day(0), "accident", 5, None, None, None, 0),
        (1, 2, day(0), "opened", None, None, None, None, 0),
        (1, 3, day(1), "history", None, "a", "Z", 7, 7),
        (1, 4, day(2), "cited", None, "B", None, 20, 27),
        (1, 5, day(2), "cited", None, "a", None, 100, 120),
        (1, 6, day(3), "history", None, "a", "P", None, 120),
        (1, 7, day(3), "history", None, "a", None, 60, 80),
        (1, 8, day(3), "history", None, "a", "F", 0, 20),
        (1, 9, day(3), "history", None, "unknown", "I", 5, 25),
        (1, 10, day(3), "due", None, "a", None, None, 25),
    ],
    inspection=rows(
        "activity_nr open_date load_dt",
        (1, day(9), EARLY),
        (1, day(0), LATE),
        (2, None, EARLY),
    ),
    violation=rows(
        "activity_nr citation_id issuance_date abate_date initial_penalty",
        *[
            (1, "a", day(2), day(1), 90),
            (1, "a", day(8), day(3), 100),
            (1, "B", day(2), None, 20),
        ],
        *[
            (1, "undated", None, None, 9),
            (1, None, day(2), day(2), 9),
            (3, "a", day(2), None, 9),
        ],
    ),
    violation_event=rows(
        "citation_id hist_event hist_date hist_penalty load_dt",
        *[("a", "Z", day(1), 7, LATER)] * 2,
        *[("a", "P", day(3), None, EARLY), ("a", None, day(3), 60, LATE)],
        *[("a", "F", day(3), 0, LATE), ("unknown", "I", day(3), 5, EARLY)],
        activity_nr=1,
    ),
    accident=rows("summary_nr event_date", (5, day(0)), (6, None)),
    accident_injury=rows(
        "summary_nr injury_line_nr", (5, 1), (5, 2), (6, 1), rel_insp_nr=1
    ),
)
register_example(
    "injury_toll",
    [
        ("OR", "23", 2019, 4, 2, 3, 1, 2, 1, 30),
        ("OR", "23", None, 1, 1, 1, 0, 1, 0, 30),
        (None, None, 2019, 2, 1, 1, 0, 0, 0, 0),
    ],
    inspection=rows(
        "activity_nr site_state naics_code load_dt",
        *[(2, "WA", "11", EARLY), (2, "OR", "238160", LATE)],
        *[(3, "OR", "23", EARLY), (4, "CA", "11", EARLY)],
    ),
    accident=rows("summary_nr event_date", (1, DAY), (2, DAY)),
    accident_injury=rows(
        "summary_nr injury_line_nr rel_insp_nr degree_of_inj",
        *[
            (1, 1, 1, 3),
            (1, 1, 2, 2),
            (1, 1, 4, 1),
            (1, 2, 2, 1),
            (1, 3, 2, 2),
            (1, None, 2, 1),
        ],
        *[
            (2, 1, 3, 1),
            (2, 2, 9, 1),
            (2, 3, None, None),
            (8, 1, 2, 1),
            (None, 1, 2, 1),
        ],
    ),
    violation=rows(
        "activity_nr citation_id current_penalty",
        (2, "a", 15),
        (2, "a", 15),
        (3, None, 99),
    ),
)


def render_rule_page(**texts):
    template = '<div class="field--item"><span id="{}"><p class="standard-paragraph-body-p">{}</div>'
    return "".join(template.format(key, text) for key, text in texts.items())


def make_timestamp(day_offset, hour=0):
    return datetime(2019, 3, 1, hour) + timedelta(days=day_offset)


register_example(
    "rule_wording_at_citation",
    [
        (1, None, day(-1), "A", None, None, None, "old", "unknown"),
        (2, None, day(0), "A", "a", make_timestamp(0), "old", "old", "unchanged"),
        (
            3,
            None,
            day(45),
            "A",
            "c",
            make_timestamp(40, 9),
            "evening",
            "old",
            "reworded",
        ),
        (4, None, day(900), "A", "a", make_timestamp(0), "old", "old", "unchanged"),
        (5, None, day(49), "B", "c", make_timestamp(40, 9), "brief", None, "removed"),
        (6, None, day(50), "B", None, None, None, None, "unknown"),
        (7, None, None, "A", None, None, None, "old", "unknown"),
    ],
    rule_pages=rows(
        "url fetched_at html",
        *[
            ("a", make_timestamp(0), render_rule_page(A="old")),
            ("b", make_timestamp(0), render_rule_page(A="tied")),
        ],
        *[
            ("a", make_timestamp(9), "<h1>Error</h1>"),
            ("c", make_timestamp(40), render_rule_page(A="morning")),
        ],
        ("c", make_timestamp(40, 9), render_rule_page(A="evening", B="brief")),
        ("c", make_timestamp(50), render_rule_page(C="other")),
    ),
    violation=rows(
        "activity_nr issuance_date standard",
        *[(1, day(-1), "A"), (2, day(0), "A"), (3, day(45), "A"), (4, day(900), "A")],
        *[(5, day(49), "B"), (6, day(50), "B"), (7, None, "A")],
    ),
)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    def run_example(case, data_dir):
        tables, _ = EXAMPLES[case]
        for name in TABLE_SCHEMAS:
            write_table(data_dir, name, tables.get(name, []))
        return materialize(discover_queries()[case.split()[0]](spark, str(data_dir)))

    data_dirs = {case: tmp_path_factory.mktemp("example") for case in EXAMPLES}
    with ThreadPoolExecutor(6) as pool:
        return {
            case: pool.submit(run_example, case, data_dir)
            for case, data_dir in data_dirs.items()
        }


@pytest.mark.parametrize("case", EXAMPLES)
def test_query_returns_expected_rows(results, case):
    assert_same_rows(results[case].result(), EXAMPLES[case][1], tolerance=1e-9)
