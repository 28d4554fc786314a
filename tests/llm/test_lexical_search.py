"""Tests for BM25 search, checked against brute-force scoring of every query-document pair."""

import math
import re
from collections import Counter, defaultdict
from unittest.mock import Mock

import numpy as np
import pytest

from sitewarden.llm import lexical_search
from sitewarden.llm.lexical_search import build_index, search
from sitewarden.workspace import materialize_as_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_edge_case_rows,
    generate_prose,
)
from tests.support import assert_same_rows, rows_of


def extract_terms(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def compute_expected_ranking(docs, queries, top=10, length_percent=90, saturation=8):
    doc_term_freqs = [
        (doc_id, Counter(extract_terms(text)))
        for doc_id, text in docs
        if extract_terms(text)
    ]
    total_terms = sum(tf.total() for _, tf in doc_term_freqs)
    doc_freqs = Counter(term for _, tf in doc_term_freqs for term in tf)
    query_terms = defaultdict(set)
    for item_id, text in queries:
        query_terms[item_id].update(extract_terms(text))

    def compute_score(terms, tf):
        length_norm = (
            100
            - length_percent
            + length_percent * tf.total() * len(doc_term_freqs) // total_terms
        )
        return sum(
            math.floor(
                1000
                * math.log((2 * len(doc_term_freqs) + 2) / (2 * doc_freqs[term] + 1))
            )
            * (10**9 * tf[term] // (1000 * tf[term] + saturation * length_norm))
            for term in terms & tf.keys()
        )

    for item_id, terms in query_terms.items():
        ranked = sorted(
            (-compute_score(terms, tf), doc_id is None, doc_id)
            for doc_id, tf in doc_term_freqs
        )
        for rank, (negated_score, _, doc_id) in enumerate(ranked[:top], start=1):
            if negated_score:
                yield item_id, rank, doc_id, -negated_score


def items(spark, rows):
    return make_documents_df(spark, rows, "term", "score", "rank").withColumnRenamed(
        "doc_id", "item_id"
    )


@pytest.mark.parametrize(
    ("segment_terms", "block_terms", "scoring"),
    [(10**6, 10**6, (10, 90, 8)), (300, 600, (10, 90, 8)), (3000, 10**6, (3, 100, 12))],
)
def test_edge_cases_match_brute_force_across_segment_and_block_sizes(
    spark, segment_terms, block_terms, scoring
):
    docs = make_edge_case_rows() + [
        (100 + n, generate_prose(5 + n % 60, n, ("en", "de")[n % 2]))
        for n in range(150)
    ]
    docs += [
        (doc_id, "Tied TEXT, tied_text") for doc_id in (None, *range(400, 392, -1), 395)
    ]
    queries = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "tied"),
        (20, "the"),
        (20, "sch ung"),
        (21, "unheard"),
    ]
    queries += [
        (30 + n, generate_prose(size, n)) for n, size in enumerate([1, 3, 10, 40, 3000])
    ]
    top, length_percent, saturation = scoring
    corpus_df = make_documents_df(spark, docs, "segment", "length", "normaliser")
    index_df = materialize_as_table(
        build_index(corpus_df, length_percent, segment_terms)
    )
    result_df = search(index_df, items(spark, queries), top, saturation, block_terms)
    assert_same_rows(result_df, compute_expected_ranking(docs, queries, *scoring))


def test_duplicate_texts_and_rows_do_not_skew_segments(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 20})
    docs = [(n, "one crowded stratum") for n in range(2000)] + [
        (7, "a repeated row")
    ] * 2000
    index_df = materialize_as_table(
        build_index(make_documents_df(spark, docs), segment_terms=400)
    )
    segment_sizes = [size for (size,) in rows_of(index_df.filter("term = ''"), "df")]
    assert sum(segment_sizes) == 4000
    assert max(segment_sizes) < 250
    queries = [(1, "crowded"), (2, "row")]
    assert_same_rows(
        search(index_df, items(spark, queries)), compute_expected_ranking(docs, queries)
    )


def test_multi_wave_search_prunes_candidates_and_preserves_ties(spark, monkeypatch):
    docs = [(n, generate_prose(20 + n % 30, n)) for n in range(600)]
    docs += [(1000 + n, "tied " + "filler " * 40) for n in range(60)] + [
        (2000, "lonely")
    ]
    queries = [(n, generate_prose(8, 1000 + n)) for n in range(10)] + [
        (10, "tied"),
        (None, "lonely"),
    ]
    index_df = materialize_as_table(
        build_index(make_documents_df(spark, docs), segment_terms=500)
    )
    candidate_counts = []

    def spy_map_groups(*args, original=lexical_search.map_groups):
        candidates_df = materialize_as_table(original(*args))
        candidate_counts.append(candidates_df.count())
        return candidates_df

    monkeypatch.setattr(lexical_search, "map_groups", spy_map_groups)
    for first_wave in (1000, 1):
        result_df = search(
            index_df, items(spark, queries), top=3, first_wave=first_wave
        )
        assert_same_rows(result_df, compute_expected_ranking(docs, queries, top=3))
    single_wave_count, *multi_wave_counts = candidate_counts
    assert len(multi_wave_counts) == 3
    assert sum(multi_wave_counts) < single_wave_count / 3


def test_skips_strata_with_low_score_upper_bound(spark):
    docs = [(n, "needle " + "hay " * 10 * n) for n in range(30)]
    index_table = (
        build_index(make_documents_df(spark, docs))
        .filter("term != 'hay'")
        .orderBy("term")
        .toArrow()
    )
    segment = lexical_search._Segment(index_table, saturation=8)
    segment.scores = Mock(wraps=segment.scores)
    top_hits = segment.search(np.array([1]), np.array([1000]), top=3)
    assert [doc_id for *_, doc_id in top_hits] == [0, 1, 2]
    assert [call.args[0] for call in segment.scores.call_args_list] == [0, 1, 2]


@pytest.mark.parametrize(
    ("docs", "queries"),
    [([], [(1, "a")]), ([(1, None), (2, "?")], [(1, "a")]), ([(1, "a")], [])],
)
def test_returns_empty_result_without_terms_or_queries(spark, docs, queries):
    result_df = search(
        build_index(make_documents_df(spark, docs)), items(spark, queries)
    )
    assert (result_df.columns, result_df.collect()) == (
        ["item_id", "rank", "doc_id", "score"],
        [],
    )
