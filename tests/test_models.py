"""Tests for model accuracy on held-out data, label leakage and degenerate inputs."""

import math
import random
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, substring_index, when

from sitewarden.models import sections
from sitewarden.models.employer_names import resolve_employer_names
from sitewarden.models.hazards import RESIDUAL_TERMS, cluster_hazard_topics
from sitewarden.models.outcomes import predict_penalty, predict_violation_found
from sitewarden.models.sections import (
    predict_cited_section,
    suggest_rules,
    suggest_rules_for_general_duty,
)
from sitewarden.operators.joins import lookup_join
from sitewarden.plans.citations import with_section
from sitewarden.plans.inspections import loaded_before
from sitewarden.queries import models
from sitewarden.queries.rules import combine_catalogs
from sitewarden.schemas import CITATION_KEY
from sitewarden.sources.tables import read_tables
from tests.support import assert_same_rows, rows_of

OPENED_CUTOFF = date(2019, 1, 1)
LOADED_CUTOFF = date(2019, 7, 1)


@pytest.fixture
def sample(data_root):
    return str(data_root / "sf0.01")


def test_violation_model_meets_auc_threshold_without_label_leakage(spark, sample):
    predicted = models.predict_violation_found(spark, sample)
    scores = predicted.toPandas()
    n_pos = scores.cited.sum()
    n_neg = (~scores.cited).sum()
    u_statistic = (
        scores.probability.rank()[scores.cited].sum() - n_pos * (n_pos + 1) / 2
    )
    assert u_statistic / (n_pos * n_neg) >= 0.72
    assert scores.probability.between(0, 1).all()

    inspections, violations = read_tables(spark, sample, "inspection", "violation")
    masked = predict_violation_found(
        inspections,
        violations.join(predicted, "activity_nr", "left_anti"),
        OPENED_CUTOFF,
    )
    assert_same_rows(
        masked.drop("cited"), rows_of(predicted.drop("cited")), tolerance=1e-6
    )


def test_penalty_model_meets_log_rmse_threshold_without_label_leakage(spark, sample):
    predicted = models.predict_penalty(spark, sample)
    log_actual, log_pred = np.log(
        np.array(rows_of(predicted, *predicted.columns[2:]), float)
    ).T
    assert np.sqrt(np.mean((log_pred - log_actual) ** 2)) <= 0.5 * log_actual.std()

    violations, inspections = read_tables(spark, sample, "violation", "inspection")
    inflated = col("initial_penalty") * when(loaded_before(LOADED_CUTOFF), 1).otherwise(
        9
    )
    perturbed = predict_penalty(
        violations.withColumn("initial_penalty", inflated), inspections, LOADED_CUTOFF
    )
    baseline = rows_of(predicted.drop("initial_penalty"))
    assert_same_rows(perturbed.drop("initial_penalty"), baseline, tolerance=1e-6)


def test_section_model_meets_accuracy_threshold_without_label_leakage(spark, sample):
    predicted = models.predict_cited_section(spark, sample)
    pairs = rows_of(predicted, "section", "predicted_section")
    assert np.mean([label == prediction for label, prediction in pairs]) >= 0.4

    violations, lines = read_tables(
        spark, sample, "violation", "violation_gen_duty_std"
    )
    relabelled = violations.join(predicted, CITATION_KEY, "left").withColumn(
        "standard",
        when(col("section").isNull(), col("standard")).otherwise(pairs[0][0]),
    )
    perturbed = predict_cited_section(
        relabelled.select(violations.columns),
        lines,
        combine_catalogs(spark, sample),
        LOADED_CUTOFF,
    )
    assert rows_of(perturbed.drop("section")) == rows_of(predicted.drop("section"))


def test_models_handle_empty_training_set(table):
    citation = {"activity_nr": 1, "citation_id": "1", "load_dt": datetime(2020, 1, 1)}
    inspections = table("inspection", {"activity_nr": 1, "open_date": date(2020, 1, 1)})
    violations = table(
        "violation", {**citation, "standard": "A", "initial_penalty": Decimal(7)}
    )
    lines = table("violation_gen_duty_std", {**citation, "line_text": "words"})
    catalog = table("standards", {"standard_paragraph": "A"})

    risk = predict_violation_found(inspections, violations, OPENED_CUTOFF)
    assert rows_of(risk) == [(1, True, 0.5)]
    assert (
        predict_penalty(violations, inspections, LOADED_CUTOFF).first().expected_penalty
        > 0
    )
    section = predict_cited_section(violations, lines, catalog, LOADED_CUTOFF)
    assert rows_of(section) == [(1, "1", "A", None)]


@pytest.mark.parametrize(
    "name",
    [
        "predict_violation_found",
        "predict_penalty",
        "predict_cited_section",
        "accident_hazard_topics",
        "resolve_employer_names",
    ],
)
def test_predictions_are_never_null(name, result):
    predictions = [row[-1] for row in result.collect()]
    assert predictions
    assert all(value is not None and value == value for value in predictions)


@pytest.mark.parametrize("name", ["suggest_rules_for_general_duty"])
def test_suggestion_ranks_are_unique_per_citation(name, result):
    ranks = rows_of(result, *CITATION_KEY, "place")
    assert len(ranks) == len(set(ranks))


def test_suggestions_meet_top_3_hit_rate_threshold(spark, sample):
    violations, lines = read_tables(
        spark, sample, "violation", "violation_gen_duty_std"
    )
    suggested = suggest_rules(lines, combine_catalogs(spark, sample)).toPandas()
    with_text = (
        lines.dropna(subset=[*CITATION_KEY, "line_text"])
        .select(CITATION_KEY)
        .distinct()
    )
    assert len(suggested.groupby(CITATION_KEY)) == with_text.count()
    suggested = suggested.dropna(subset="place")
    cited = (
        with_section(violations).select(*CITATION_KEY, "section").distinct().toPandas()
    )
    joined = suggested.merge(
        cited[cited.section.isin(suggested.section)], on=CITATION_KEY
    )
    hits = (
        (joined.section_x == joined.section_y)
        .groupby([joined[key] for key in CITATION_KEY])
        .any()
    )
    assert hits.mean() >= 0.5
    assert set(suggested.place) == {1, 2, 3}
    assert suggested.similarity.between(0, 1).all()


def test_only_general_duty_citations_get_suggestions(table):
    def make_rule(paragraph, text):
        return {"standard_paragraph": paragraph, "paragraph_text": text}

    rules = (
        make_rule("1(a)", "ladder feet"),
        make_rule("1(b)", "ladder rung"),
        make_rule("2", "saw"),
    )
    narratives = {
        1: "A LADDER rung broke",
        2: "A ladder fell",
        3: "Nothing known",
        4: None,
    }
    keys = [
        {"activity_nr": activity_nr, "citation_id": "1"} for activity_nr in narratives
    ]
    suggestions = suggest_rules_for_general_duty(
        table(
            "violation",
            *[{**key, "standard": "5A0001"} for key in keys * 2 if key != keys[1]],
        ),
        table(
            "violation_gen_duty_std",
            *[{**key, "line_text": narratives[key["activity_nr"]]} for key in keys],
        ),
        table("standards", *rules),
    )
    actual = rows_of(suggestions, "activity_nr", "place", "standard_paragraph")
    assert actual == [(1, 1, "1(b)"), (3, None, None)]


@pytest.mark.parametrize("size", [40, 42, 4000])
def test_topics_separate_distinct_hazards_across_input_sizes(table, size):
    keywords = ["LADDER, rung", "trench,SHORING"]
    accidents = [
        {"summary_nr": n, "event_keyword": keywords[n % 2]} for n in range(size)
    ]
    summary_nrs = (*range(size + 1), None)
    abstracts = [
        {"summary_nr": n, "abstract_text": "A worker was hurt"} for n in summary_nrs
    ]
    clustered = cluster_hazard_topics(
        table("accident", *accidents, *accidents, {"summary_nr": size}),
        table("accident_abstract", *abstracts),
        topics=2,
    )
    groups = clustered.groupBy("topic", substring_index("topic_terms", ",", 2))
    assert rows_of(groups.agg(F.count("*"), F.min("summary_nr")).drop("topic")) == [
        (RESIDUAL_TERMS, 1, size),
        ("ladder, rung", size // 2, 0),
        ("shoring, trench", size // 2, 1),
    ]


@pytest.mark.parametrize("size", [0, 40_000])
def test_every_accident_gets_a_topic_regardless_of_vocabulary_size(spark, table, size):
    keyword = concat(lit("word"), col("id") % 20_000).alias("event_keyword")
    generated = spark.range(size).select(col("id").alias("summary_nr"), keyword)
    accidents = table("accident").unionByName(generated, allowMissingColumns=True)
    assert (
        cluster_hazard_topics(accidents, table("accident_abstract")).dropna().count()
        == size
    )


@pytest.mark.parametrize("size", [40, 42, 4000])
def test_classifies_separable_sections_across_training_sizes(table, size):
    rows = [
        {
            "activity_nr": n,
            "citation_id": "1",
            "load_dt": datetime(2019 + (n >= size), 1, 1),
        }
        for n in range(size + 10)
    ]
    texts = [
        "The employer left a ladder unsecured",
        "The employer left a trench unshored",
    ]
    predicted = predict_cited_section(
        table(
            "violation",
            *[{**row, "standard": "AB"[n % 2]} for n, row in enumerate(rows)],
        ),
        table(
            "violation_gen_duty_std",
            *[{**row, "line_text": texts[n % 2]} for n, row in enumerate(rows)],
        ),
        table("standards", {"standard_paragraph": "A"}, {"standard_paragraph": "B"}),
        LOADED_CUTOFF,
    )
    assert (
        rows_of(predicted, "section", "predicted_section")
        == [("A", "A")] * 5 + [("B", "B")] * 5
    )


def predict_sections(table, train_set, texts):
    """Train on ``(label, text)`` pairs and return predictions for ``texts`` in input order."""
    labelled = [*train_set, *[(train_set[0][0], text) for text in texts]]
    violations, lines = [], []
    for n, (label, text) in enumerate(labelled):
        load_dt = datetime(2019 + (n >= len(train_set)), 1, 1)
        citation = {"activity_nr": n, "citation_id": "1", "load_dt": load_dt}
        violations.append({**citation, "standard": label})
        lines.append({**citation, "line_text": text})
    predicted = predict_cited_section(
        table("violation", *violations),
        table("violation_gen_duty_std", *lines),
        table(
            "standards", *[{"standard_paragraph": label} for label in dict(train_set)]
        ),
        LOADED_CUTOFF,
    )
    return [row[-1] for row in rows_of(predicted)]


def predict_naive_bayes(train_set, text):
    class_sizes = Counter(label for label, _ in train_set)
    label_words = [
        (label, word) for label, doc in train_set for word in set(doc.split())
    ]
    words_per_label, doc_freq = map(Counter, zip(*label_words, strict=True))
    scores = Counter()
    for (label, word), count in Counter(label_words).items():
        if word in text.split():
            weight = math.tanh(math.log((len(train_set) + 1) / doc_freq[word]) / 4)
            lift = count / words_per_label[label] / (doc_freq[word] / len(label_words))
            scores[label] += weight * math.log1p(lift)
    candidates = sorted(scores or class_sizes)
    return max(
        candidates,
        key=lambda label: round(scores[label] + math.log(class_sizes[label]), 6),
    )


@pytest.mark.parametrize("cells", [0, 150, 10_000], ids=["joined", "mixed", "matrix"])
def test_predictions_match_reference_regardless_of_matrix_size(
    table, monkeypatch, cells
):
    monkeypatch.setattr(sections, "MATRIX_CELLS", cells)
    rng = random.Random(1)
    texts = [" ".join(f"w{rng.randrange(60)}" for _ in range(6)) for _ in range(200)]
    train_set = [(rng.choice("CDEFGHHH"), text) for text in texts[:120]]
    train_set += [("B", "tied"), ("A", "tied"), ("I", "")]
    test_texts = [*texts[120:], "tied", "unheard", ""]
    expected = [predict_naive_bayes(train_set, text) for text in test_texts]
    assert expected[-3:] == ["A", "H", "H"]
    assert predict_sections(table, train_set, test_texts) == expected


def test_empty_vocabulary_falls_back_to_majority_class(table):
    assert predict_sections(table, [("A", "?"), ("B", ""), ("B", "!")], ["ladder"]) == [
        "B"
    ]


def test_common_words_do_not_cause_join_fan_out(table, monkeypatch):
    join_row_counts = []

    def lookup_join_spy(df, lookup, on, *how):
        result = lookup_join(df, lookup, on, *how)
        if on == "word":
            join_row_counts.append(result.count())
        return result

    monkeypatch.setattr(sections, "lookup_join", lookup_join_spy)
    train_set = [(f"S{n}", f"the employer ignored hazard{n}") for n in range(50)]
    labels, texts = zip(*train_set * 4, strict=True)
    assert predict_sections(table, train_set, texts) == list(labels)
    assert max(join_row_counts) <= sum(len(text.split()) for text in texts)


def test_violation_model_handles_high_cardinality_industry_codes(table):
    n_industries = 3000
    inspections = [
        {
            "activity_nr": n,
            "naics_code": f"11{n % n_industries}",
            "open_date": date(year, 6, 1),
        }
        for n, year in enumerate(
            [2017] * n_industries + [2018] * n_industries + [2019] * n_industries
        )
    ]
    violations = [
        {"activity_nr": n, "citation_id": "1"} for n in range(0, len(inspections), 2)
    ]
    risk = predict_violation_found(
        table("inspection", *inspections),
        table("violation", *violations),
        OPENED_CUTOFF,
    )
    assert (
        risk.where(col("cited") == (col("probability") > 0.5)).count() == n_industries
    )


def test_resolves_name_variants_without_merging_distinct_employers(table):
    # These businesses are made up for the test.
    cases = [
        ("Sørven Roofing Inc", "PO Box 1", 0),
        ("Sørven Roofing Inc", "PO Box 1", 0),
        ("SORVEN ROOFING, INC.", None, 0),
        ("Sorven Roofing", "Elsewhere", 0),
        ("Sorven Rofing Inc", "po box 1", 0),
        ("Sorven Roofing Ic", "PO Box 1", 0),
        ('Sorven Roofing Inc dba "Top Hat"', "PO Box 1", 0),
        ("Top Hat", "PO Box 1", 0),
        ("Norven Roofing Inc", "PO Box 2", 8),
        ("Lamb Paving LLC", "PO Box 1", 9),
        ("Holding Number 1 LLC", "PO Box 1", 10),
        ("Holding Number 2 LLC", "PO Box 1", 11),
        ("--", None, 12),
        (None, "PO Box 1", None),
    ]
    rows = [
        {"activity_nr": activity_nr, "estab_name": name, "mail_address": address}
        for activity_nr, (name, address, _) in enumerate(cases)
    ]
    resolved = resolve_employer_names(table("inspection", *rows))
    expected = {
        (name, employer_id, cases[employer_id][0])
        for name, _, employer_id in cases
        if name
    }
    assert rows_of(resolved, "estab_name", "employer_id", "employer_name") == sorted(
        expected
    )
