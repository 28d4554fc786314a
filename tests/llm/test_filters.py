"""Tests for the URL, language and quality filters."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from sitewarden.llm.corpus import sample_texts
from sitewarden.llm.language_id import (
    fit_language_profiles,
    identify_languages,
    filter_identified_documents,
    viterbi,
)
from sitewarden.llm.quality_classifier import (
    ABSTAIN,
    BAD,
    GOOD,
    LabelModel,
    fit_quality_model,
    score_quality,
)
from sitewarden.llm.quality_rules import (
    QualityThresholds,
    fit_references,
    jensen_shannon_divergence,
    apply_quality_rules,
)
from sitewarden.llm.queries import URL_RULES
from sitewarden.llm.url_filter import Vocabulary, filter_urls
from sitewarden.workspace import materialize_as_table
from tests.llm import plain_models
from tests.llm.brute_force import compute_base_counts, split_words
from tests.llm.support import (
    make_documents_df,
    make_labelled_df,
    make_edge_case_rows,
    generate_prose,
)
from tests.support import assert_same_rows, rows_of


def generate_corrupted_prose(seed):
    """Return four low-quality variants of a synthetic text."""
    words = generate_prose(150, seed).split()
    return [
        " | ".join(words),
        " ".join(word.upper() + "!!" for word in words),
        " ".join(word + "$$$" for word in words),
        f"{words[0]} " * 150,
    ]


def test_url_rules_match_host_and_path_and_override_vocabulary(spark):
    cases = {
        "https://A.Example.ORG/es/1?x#y": (
            "a.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/10": (
            "example.org",
            "/en/10",
            "example.org/en/1",
            "block",
        ),
        "http://myexample.org/es/": ("myexample.org", "/es/", "org/", "allow"),
        "http://casino.org/": ("casino.org", "/", "org/", "allow"),
        "http://casino.org?a=/b": ("casino.org", "", None, "block"),
        "http://org/": ("org", "/", "org/", "allow"),
        "http://É.com:80/de/": ("É.com:80", "/de/", None, "allow"),
        "a?b://x.com/DE/://y": ("x.com", "/DE/://y", None, "allow"),
        "http://x.com/de/\n": ("x.com", "/de/\n", "com/de/", "block"),
        "cheap-pills.net/": ("", "", None, "block"),
        "://x.net#" + "a/" * 200_000 + "xxx": ("x.net", "", None, "block"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(url, 1, 2) for url in cases] * 2
    pages_df = spark.createDataFrame(rows, "url string, host int, RULE int")
    result_df = filter_urls(pages_df, URL_RULES).select(
        "url", "host", "path", "rule", "verdict"
    )
    assert_same_rows(
        result_df, [(url, *expected) for url, expected in cases.items()] * 2
    )
    assert filter_urls(pages_df.limit(0)).collect() == []


def test_blocks_urls_with_one_strict_term_or_multiple_distinct_soft_terms(spark):
    vocabulary = Vocabulary(
        strict=["bad"], soft={"sex": 2, "free": 1, "win": 1, "heavy": 9}
    )
    cases = {
        "http://x/BAD7/bad": (2, 0, 0, "block"),
        "http://x/%62ad": (1, 0, 0, "block"),
        "http://badminton.essex/ébad": (0, 0, 0, "allow"),
        "http://sex/sex/sex": (0, 1, 2, "allow"),
        "http://heavy/": (0, 1, 9, "allow"),
        "http://free-win/": (0, 2, 2, "allow"),
        "http://free_sex": (0, 2, 3, "block"),
    }
    result_df = filter_urls(
        spark.createDataFrame(zip(cases), "url string"), vocabulary=vocabulary
    )
    actual_df = result_df.select(
        "url", "strict_hits", "soft_hits", "soft_weight", "verdict"
    )
    assert_same_rows(actual_df, [(url, *expected) for url, expected in cases.items()])
    assert Vocabulary(strict=[], soft={}).hits("bad") == (0, 0, 0, [])


def test_url_verdicts_match_reference_implementation(spark):
    rng, vocabulary = random.Random(6), Vocabulary()
    hosts = ["http://a.example.org", "https://B.com", "//c.net", "ftp://free.org", ""]
    fragments = [
        *vocabulary.strict[:3],
        *vocabulary.soft,
        "%73ex",
        "BET",
        "es",
        "de",
        "en/1",
        "é",
    ]
    urls = [
        rng.choice(hosts)
        + "".join(
            rng.choice([*"///-_.?#7", ""]) + rng.choice(fragments) for _ in range(4)
        )
        for _ in range(2000)
    ]
    result_df = filter_urls(spark.createDataFrame(zip(urls), "url string"), URL_RULES)
    columns = (
        "host",
        "path",
        "rule",
        "verdict",
        "strict_hits",
        "soft_hits",
        "soft_weight",
    )
    expected = [plain_models.classify_url(url, URL_RULES, vocabulary) for url in urls]
    assert_same_rows(result_df.select(*columns), expected)


def test_allows_benign_urls_with_suspicious_terms(spark):
    urls = [
        "college.edu/adult-education/free-courses",
        "museum.net/farm/replica-plough",
    ]
    urls += [
        "x.com/ads",
        "example.net/free/sex-education",
        "example.net/poker/addiction/free-help",
    ]
    result_df = filter_urls(spark.createDataFrame(zip(urls), "url string"))
    assert set(rows_of(result_df, "verdict")) == {("allow",)}


def test_loads_vocabulary_from_table(spark):
    rows = [
        ("Bad", None),
        ("bad", 1),
        ("odd", 1),
        ("odd", 2),
        ("fine", -1),
        ("", 1),
        (None, 1),
    ]
    terms_df = spark.createDataFrame(rows, "term string, weight int")
    vocabulary = Vocabulary.from_table(terms_df, min_soft_terms=1)
    assert vocabulary == Vocabulary(["bad"], {"odd": 2, "fine": -1}, min_soft_terms=1)
    with pytest.raises(ValueError, match="more than 2 terms"):
        Vocabulary.from_table(terms_df, max_terms=2)


def test_sample_reaches_target_size_despite_duplicate_texts(spark):
    id_col = col("id")
    text_col = when(id_col < 1000, id_col.cast("string")).otherwise("ok")
    df = spark.range(1_001_000).select(
        text_col, when(id_col < 7, "few").otherwise("many")
    )
    df = df.toDF("text", "group")
    sample_df = sample_texts(df, 50, materialize_as_table)
    assert rows_of(sample_df.groupBy("group", "texts").count()) == [
        ("few", 7, 7),
        ("many", 994, 50),
    ]


def test_viterbi_finds_highest_scoring_path():
    rng = np.random.default_rng(1)
    counts = np.array([3, 0, 7, 1, 7, 5, 0])
    for penalty in (0.0, 1.0, 3.0):
        scores = rng.integers(-4, 1, (3, counts.sum())).astype(float)
        labels = viterbi(scores, counts, penalty)
        for indices in np.split(np.arange(counts.sum()), np.cumsum(counts)[:-1]):
            paths = np.array(
                [labels[indices], *itertools.product(range(3), repeat=len(indices))],
                int,
            )
            totals = scores[paths, indices].sum(axis=1) - penalty * (
                np.diff(paths) != 0
            ).sum(axis=1)
            assert totals[0] == totals.max()


@pytest.fixture(scope="module")
def languages(spark):
    return fit_language_profiles(make_labelled_df(spark))


def test_spans_split_on_language_switches_but_not_loanwords(spark, languages):
    parts = [
        generate_prose(40, 100),
        generate_prose(60, 100, "de"),
        generate_prose(3, 100, "ru"),
        generate_prose(15, 101),
    ]
    rows = [(1, " ".join(parts)), (2, f"{parts[0]} schungkeit {parts[3]}")]
    mixed, loanword = (
        identify_languages(make_documents_df(spark, rows), languages)
        .orderBy("doc_id")
        .collect()
    )
    assert mixed.lang_spans == [
        (0, 40, "en"),
        (40, 60, "de"),
        (100, 3, "ru"),
        (103, 15, "en"),
    ]
    assert 0.4 < mixed.score < 0.6
    assert (loanword.lang_pred, loanword.score, loanword.lang_spans) == (
        "en",
        1.0,
        [(0, 56, "en")],
    )


def test_language_identification_matches_reference_implementation(spark, languages):
    rng = random.Random(8)
    texts = [
        " ".join(
            rng.choice(
                [
                    generate_prose(rng.randint(1, 25), seed, lang),
                    "12",
                    "ωμέγα",
                    "quixotic",
                ]
            )
            for lang in rng.choices(["en", "de", "ru"], k=4)
        )
        + " Thing."
        for seed in range(200, 300)
    ]
    reference_models = plain_models.train_language_models(
        rows_of(make_labelled_df(spark), "text", "lang")
    )
    expected = [
        (n, *plain_models.identify_language(reference_models, text))
        for n, text in enumerate(texts)
    ]
    result_df = identify_languages(
        make_documents_df(spark, enumerate(texts)), languages
    ).drop("text")
    assert_same_rows(result_df, expected, tolerance=1e-4)


def test_filter_keeps_mixed_known_languages_and_drops_unknown_language(
    spark, languages
):
    mixed_text = " ".join(generate_prose(50, 100, lang) for lang in ("en", "de", "ru"))
    docs_df = make_documents_df(
        spark, [(1, mixed_text), (2, generate_prose(150, 100, "de"))]
    )
    assert rows_of(filter_identified_documents(docs_df, languages), "doc_id") == [
        (1,),
        (2,),
    ]
    without_german = [language for language in languages if language.name != "de"]
    assert (
        filter_identified_documents(
            docs_df.filter("doc_id = 2"), without_german
        ).collect()
        == []
    )


def test_duplicate_training_texts_do_not_reduce_language_recall(spark):
    duplicates_df = spark.range(1_000_000).select(
        lit("ok").alias("text"), lit("de").alias("lang")
    )
    docs_df = make_labelled_df(spark).dropna()
    model = fit_language_profiles(
        docs_df.select("text", "lang").union(duplicates_df), texts_per_language=20
    )
    assert (
        identify_languages(docs_df, model).filter("lang_pred != lang").collect() == []
    )


def test_fits_hundreds_of_labels_and_resolves_ties_to_first_label(spark):
    rows = [(generate_prose(60, 1000 + i // 2), f"x{i:03}") for i in range(300)]
    docs_df = spark.createDataFrame(rows, "text string, lang string").coalesce(2)
    model = fit_language_profiles(docs_df)
    references = fit_references(docs_df)
    assert len(model) == len(references) == 300
    result_df = apply_quality_rules(identify_languages(docs_df, model), references)
    expected = [(f"x{i:03}", *[f"x{i - i % 2:03}"] * 2) for i in range(300)]
    assert rows_of(result_df, "lang", "lang_pred", "reference_lang") == expected


def test_edge_case_rows_are_undetermined_only_without_letters(spark, languages):
    rows = [*make_edge_case_rows(), (90, "ωμέγα άλφα"), (91, "щ")]
    docs_df = make_documents_df(spark, rows, "score", "lang_pred", "document")
    predictions = identify_languages(docs_df, languages).collect()
    assert len(predictions) == len(rows)
    for row in predictions:
        has_letters = any(map(str.isalpha, row.text or ""))
        assert (row.lang_pred != "und") == has_letters
        assert 0 <= row.score <= has_letters
        assert sum(span.n_words for span in row.lang_spans) == has_letters * len(
            split_words(row.text)
        )
    by_id = {row.doc_id: (row.lang_pred, row.score) for row in predictions}
    assert (by_id[90], by_id[91], by_id[-5]) == (("en", 0), ("ru", 1), ("en", 1))

    identified = [
        row for row in predictions if row.known_share >= 0.5 and row.fit >= 0.7
    ]
    assert (
        {-5, 50, 91}
        <= {row.doc_id for row in identified}
        <= set(by_id) - {0, 1, 2, 5, 9, 90}
    )
    expected = [(row.doc_id, row.text, *["mine"] * 3) for row in identified]
    assert_same_rows(filter_identified_documents(docs_df, languages), expected)


def test_language_is_undetermined_without_training_labels(spark, languages):
    docs_df = make_labelled_df(spark)
    untrained = fit_language_profiles(docs_df.limit(0))
    assert set(
        rows_of(identify_languages(docs_df, untrained), "lang_pred", "score")
    ) == {("und", 0)}
    assert (
        filter_identified_documents(docs_df, untrained).count()
        == docs_df.dropna(subset="text").count()
    )
    assert identify_languages(docs_df.limit(0), languages).collect() == []
    digits_df = docs_df.withColumn("text", lit("12 34"))
    assert (
        identify_languages(digits_df, fit_language_profiles(digits_df))
        .first()
        .lang_pred
        == "und"
    )


def test_jensen_shannon_divergence_of_equal_disjoint_and_overlapping_distributions():
    counts = np.array([[5, 5, 0], [0, 0, 3], [4, 0, 0]])
    divergences = jensen_shannon_divergence(counts, np.array([0.5, 0.5, 0]))
    assert divergences == pytest.approx([0, 1, 1.5 - 0.75 * np.log2(3)])


@pytest.fixture(scope="module")
def references(spark):
    return fit_references(make_labelled_df(spark).repartition(7))


def test_references_contain_exactly_the_frequent_words(spark, references):
    assert [reference.language for reference in references] == ["de", "en", "ru"]
    german_texts = [
        text
        for (text,) in rows_of(make_labelled_df(spark).filter("lang = 'de'"), "text")
    ]
    counts = Counter(word.strip(".").lower() for word in " ".join(german_texts).split())
    shares = {word: count / counts.total() for word, count in counts.items()}
    actual = dict(zip(references[0].words, references[0].word_shares[:-1], strict=True))
    assert actual == pytest.approx(
        {word: share for word, share in shares.items() if share >= 0.003}
    )


def test_base_counts_match_brute_force(spark, references):
    rng = random.Random(2)
    fragments = ["a ", "b ", "a b a b ", "\n", " \n", "\r\n", "é#", "<|>"]
    random_rows = [
        (n, "".join(rng.choices(fragments, k=rng.randint(0, 60)))) for n in range(200)
    ]
    rows = make_edge_case_rows() + random_rows
    result_df = apply_quality_rules(
        make_documents_df(spark, rows, "kept", "n_words"), references
    )
    columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    expected = [(doc_id, *compute_base_counts(text)) for doc_id, text in rows]
    assert_same_rows(result_df.select("doc_id", *columns), expected)
    assert result_df.filter("kept is null or base_failed and kept").count() == 0


def test_low_quality_text_is_divergent_unless_below_minimum_length(spark, references):
    clean_texts = [
        generate_prose(size, 200, lang)
        for size in (20, 60, 900)
        for lang in ("en", "de", "ru")
    ]
    keywords = " ".join(
        word for word in generate_prose(900, 7).split() if len(word) > 6
    )
    docs_df = make_documents_df(
        spark, enumerate([*clean_texts, *generate_corrupted_prose(0), keywords])
    )
    verdicts = rows_of(apply_quality_rules(docs_df, references), "doc_id", "kept")
    assert [kept for _, kept in verdicts] == [True] * 9 + [False] * 5

    thresholds = QualityThresholds(
        min_chars_to_compare=10**6, min_words_to_compare=10**6
    )
    assert (
        apply_quality_rules(docs_df, references, thresholds).filter("divergent").count()
        == 0
    )
    no_references_df = apply_quality_rules(
        docs_df, fit_references(make_labelled_df(spark).limit(0))
    )
    assert set(rows_of(no_references_df, "divergent", "char_distance")) == {
        (False, None)
    }
    assert apply_quality_rules(docs_df.limit(0), references).collect() == []


def test_distances_and_verdicts_match_reference_implementation(spark, references):
    texts = [
        generate_prose(size, 300, lang)
        for size in (1, 19, 55, 300)
        for lang in ("en", "de", "ru")
    ]
    texts += [
        f"{generate_prose(size, 301)} {text}"
        for size in (0, 150, 400, 900)
        for text in generate_corrupted_prose(3)
    ]
    profiles = plain_models.build_language_profiles(
        rows_of(make_labelled_df(spark), "text", "lang")
    )
    expected = [
        (n, *plain_models.classify_quality(profiles, text))
        for n, text in enumerate(texts)
    ]
    result_df = apply_quality_rules(
        make_documents_df(spark, enumerate(texts)), references
    )
    columns = ("doc_id", "reference_lang", "char_distance", "word_distance", "kept")
    assert_same_rows(result_df.select(*columns), expected, tolerance=1e-6)


def test_quality_scores_match_reference_implementation(spark):
    texts = (
        [generate_prose(1 + 4 * seed, seed) for seed in range(40)]
        + generate_corrupted_prose(1)
        + generate_corrupted_prose(2) * 3
        + ["", "12"]
    )
    docs_df = make_documents_df(spark, enumerate(texts))
    scores_df = score_quality(docs_df, fit_quality_model(docs_df)).select(
        "doc_id", "quality_score"
    )
    assert_same_rows(
        scores_df, enumerate(plain_models.compute_quality_scores(texts)), tolerance=1e-4
    )


def test_expectation_maximisation_recovers_latent_accuracies():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.55])
    n_samples = 50_000
    is_good = rng.random((n_samples, 1)) < 0.7
    votes = np.where(is_good == (rng.random((n_samples, 5)) < accuracies), GOOD, BAD)
    votes[rng.random((n_samples, 5)) < 0.3] = ABSTAIN
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies() == pytest.approx(accuracies, abs=0.02)
    assert model.prior == pytest.approx(0.7, abs=0.02)
    majority_correct = (
        (votes == GOOD).sum(axis=1) >= (votes == BAD).sum(axis=1)
    ) == is_good[:, 0]
    assert (
        (model.posterior(votes) > 0.5) == is_good[:, 0]
    ).mean() > majority_correct.mean()


def test_quality_model_trains_without_labels_and_classifies_unseen_texts(spark):
    texts = [generate_prose(20 + 5 * seed, seed) for seed in range(120)]
    texts += [text for seed in range(6) for text in generate_corrupted_prose(seed)]
    corpus_df = make_documents_df(
        spark,
        [*enumerate(texts), *make_edge_case_rows()],
        "kept",
        "quality_score",
        "shard",
    )
    model = fit_quality_model(corpus_df)
    assert model.weights == pytest.approx(
        fit_quality_model(corpus_df.repartition(5)).weights
    )

    holdout_df = make_documents_df(
        spark,
        enumerate(
            [
                generate_prose(30, 500),
                generate_prose(400, 501),
                *generate_corrupted_prose(502),
            ]
        ),
    )
    verdicts = rows_of(score_quality(holdout_df, model), "doc_id", "kept")
    assert [kept for _, kept in verdicts] == [True] * 2 + [False] * 4
    scored_rows = score_quality(corpus_df, model).collect()
    assert len(scored_rows) == len(texts) + len(make_edge_case_rows())
    assert all(
        0 <= row.quality_score <= bool(split_words(row.text)) for row in scored_rows
    )


def test_empty_corpus_yields_zero_weights_and_no_scores(spark):
    empty_df = make_documents_df(spark, [])
    assert not fit_quality_model(empty_df).weights.any()
    assert (
        score_quality(
            empty_df, fit_quality_model(make_documents_df(spark, [(1, None)]))
        ).collect()
        == []
    )
