"""Tests for shuffle volume and edge case handling in the rule wording history."""

from datetime import date, datetime

import pytest

from sitewarden.plans.wordings import with_wording_at_citation, build_wording_history
from sitewarden.workspace import materialize_as_table
from tests.support import assert_same_rows, count_shuffled_rows

JANUARY, MARCH, MAY = (datetime(2019, month, 1) for month in (1, 3, 5))


def make_fetch_record(url, fetched_at, **texts):
    template = '<div class="field--item"><span id="{}"><p class="standard-paragraph-body-p">{}</div>'
    html = "".join(template.format(key, text) for key, text in texts.items())
    return {"url": url, "fetched_at": fetched_at, "html": html or None}


def test_source_selection_does_not_shuffle_single_source_paragraphs(table):
    texts = {f"P{number}": "text" for number in range(100)}
    pages = [
        make_fetch_record("a", JANUARY, **texts),
        make_fetch_record("a", MAY, **texts),
        make_fetch_record("b", MARCH, P0="copy"),
    ]
    history_df = build_wording_history(table("rule_pages", *pages))
    assert count_shuffled_rows(history_df) < 30
    assert history_df.count() == 201


def test_violations_older_than_all_pages_are_shuffled_once(table, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    pages = [
        make_fetch_record("a", datetime(2010, 1, 1), A="a"),
        make_fetch_record("b", MARCH, B="1"),
    ]
    history_df = build_wording_history(
        table("rule_pages", *pages, make_fetch_record("b", MAY, B="2"))
    )
    old_violations = [{"standard": "A", "issuance_date": date(2000, 1, 1)}] * 500
    result_df = with_wording_at_citation(
        table("violation", *old_violations), materialize_as_table(history_df)
    )
    assert 500 <= count_shuffled_rows(result_df) < 520


def test_history_handles_nulls_and_duplicates_with_single_or_multiple_sources(table):
    pages = [
        *[make_fetch_record("a", JANUARY, A="first", B="alone")] * 2,
        make_fetch_record("a", None, A="undated", C="undated"),
        make_fetch_record("a", MARCH),
        make_fetch_record(None, MARCH, A="unnamed"),
        make_fetch_record(None, MAY, D="moved"),
    ]
    assert_same_rows(
        build_wording_history(table("rule_pages", *pages)),
        [
            ("A", JANUARY.date(), MARCH.date(), "a", JANUARY, "first"),
            ("A", MARCH.date(), MAY.date(), None, MARCH, "unnamed"),
            ("A", MAY.date(), None, "a", JANUARY, "first"),
            ("B", JANUARY.date(), None, "a", JANUARY, "alone"),
            ("D", MAY.date(), None, None, MAY, "moved"),
        ],
    )


@pytest.mark.parametrize("fetches", [0, 1, 2])
def test_as_of_join_returns_one_row_per_violation_across_wording_change(table, fetches):
    pages = [
        make_fetch_record("a", JANUARY, A="old"),
        make_fetch_record("a", MARCH, A="new"),
    ][:fetches]
    issuance_dates = [
        None,
        date(2018, 12, 31),
        JANUARY.date(),
        date(2019, 2, 28),
        MARCH.date(),
    ]
    violations = [
        {"standard": code, "issuance_date": day}
        for code in ("A", None)
        for day in issuance_dates
    ]
    result_df = with_wording_at_citation(
        table("violation", *violations, *violations),
        build_wording_history(table("rule_pages", *pages)),
    )
    texts_at_citation = [[None] * 3, ["old"] * 3, ["old", "old", "new"]][fetches]
    date_text_pairs = zip(issuance_dates, [None, None, *texts_at_citation], strict=True)
    expected = [
        ("A", day, text, texts_at_citation[-1]) for day, text in date_text_pairs
    ]
    expected += [(None, day, None, None) for day in issuance_dates]
    columns = "standard_paragraph", "issuance_date", "text_then", "text_now"
    assert_same_rows(result_df.select(*columns), expected * 2)
