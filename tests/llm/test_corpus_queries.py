"""Test the named corpus queries and the pipeline on realistic sample data and edge cases."""

import hashlib
import zlib

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import col, length, lit, when
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from sitewarden.llm import queries
from sitewarden.llm.corpus import tokenizer_file
from sitewarden.llm.url_filter import Vocabulary
from sitewarden.workspace import materialize_as_table
from tests.llm.brute_force import (
    compute_base_counts,
    find_jaccard_components,
    remove_repeated_spans,
)
from tests.llm.plain_models import classify_url
from tests.llm.support import make_documents_df, generate_prose
from tests.support import assert_same_rows, rows_of, stored_rows


@pytest.fixture(scope="module")
def sample(data_root):
    return data_root / "sf0.01"


@pytest.fixture(scope="module")
def texts(sample):
    return {row["doc_id"]: row["text"] for row in stored_rows(sample, "documents")}


def compute_retention_rate(verdicts_df, sample_dir, quality):
    kept_by_id = dict(rows_of(verdicts_df, "doc_id", "kept"))
    labels = stored_rows(sample_dir, "labels")
    return np.mean(
        [kept_by_id[row["doc_id"]] for row in labels if row["quality"] == quality]
    )


def test_url_verdicts(spark, sample):
    expected = [
        (page["page_id"], *classify_url(page["url"], queries.URL_RULES, Vocabulary()))
        for page in stored_rows(sample, "pages")
    ]
    assert {(None, "allow"), (None, "block")} <= {row[3:5] for row in expected}
    assert_same_rows(queries.url_verdicts(spark, str(sample)), expected)


def test_sentence_pieces(spark, sample, texts):
    tokenizer = SentencePieceProcessor(
        model_file=tokenizer_file(queries.SENTENCEPIECE_MODEL)
    )
    encoded = zip(texts, tokenizer.encode(list(texts.values())), strict=True)
    expected = [
        (doc_id, len(token_ids), token_ids, True) for doc_id, token_ids in encoded
    ]
    assert_same_rows(queries.sentence_pieces(spark, str(sample)), expected)


def test_language_id_is_accurate_without_label_leakage(spark, sample, tmp_path):
    predictions_df = queries.document_languages(spark, str(sample))
    rows = rows_of(predictions_df)
    labels = {row["doc_id"]: row["lang"] for row in stored_rows(sample, "documents")}
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 4 == 2)
        for doc_id, held_out, *_ in rows
    )
    assert (
        np.mean(
            [pred == labels[doc_id] for doc_id, held_out, pred, *_ in rows if held_out]
        )
        >= 0.99
    )

    docs_df = queries.read_documents(spark, str(sample)).join(predictions_df, "doc_id")
    masked_df = docs_df.withColumn(
        "lang", when(col("held_out"), "xx").otherwise(col("lang"))
    )
    masked_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert_same_rows(queries.document_languages(spark, str(tmp_path)), rows)


def test_packed_sequences(spark, sample, texts):
    encode = Tokenizer.from_file(tokenizer_file(queries.PACKING_TOKENIZER)).encode
    token_ids = {
        n: [*encode(text, add_special_tokens=False).ids, 2] for n, text in texts.items()
    }
    segments = queries.packed_sequences(spark, str(sample)).collect()
    for segment in segments:
        segment_tokens = token_ids[segment.doc_id][
            segment.start : segment.start + segment.length
        ]
        assert segment.ids_crc32 == zlib.crc32(
            np.array(segment_tokens, "<u4").tobytes()
        )
    total_tokens = sum(map(len, token_ids.values()))
    assert sum(segment.length for segment in segments) == total_tokens
    assert total_tokens > 0.98 * 4096 * len(
        {segment.sequence_id for segment in segments}
    )


def test_near_duplicate_groups(spark, sample, texts):
    expected = find_jaccard_components(list(texts.items()))
    assert_same_rows(queries.near_duplicate_groups(spark, str(sample)), expected)


def test_repeated_passages(spark, sample, texts):
    expected = []
    for doc_id, (spans, remaining) in zip(
        texts, remove_repeated_spans(texts.values(), 400), strict=True
    ):
        n_bytes = len(texts[doc_id].encode())
        digest = hashlib.sha256(remaining).hexdigest()
        expected.append(
            (doc_id, n_bytes, n_bytes - len(remaining), len(spans), digest, spans)
        )
    assert_same_rows(
        queries.repeated_passages(spark, str(sample)).drop("kept_text"), expected
    )


def test_quality_verdicts(spark, sample, texts):
    verdicts_df = queries.quality_verdicts(spark, str(sample))
    expected = [(doc_id, *compute_base_counts(text)) for doc_id, text in texts.items()]
    assert_same_rows(verdicts_df.select(verdicts_df.columns[:7]), expected)
    assert compute_retention_rate(verdicts_df, sample, quality=1) >= 0.97
    assert compute_retention_rate(verdicts_df, sample, quality=0) <= 0.05


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.exact_copies, queries.EXACT_DUPLICATES_SQL),
        (queries.best_documents, queries.TOP_DOCUMENTS_SQL),
        (queries.archived_pages, queries.ARCHIVED_PAGES_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, sample, query, sql):
    conn = duckdb.connect()
    for name in ("documents", "benchmark", "pages"):
        conn.read_parquet(str(sample / f"{name}.parquet")).create_view(name)
    expected = conn.sql(sql)
    assert_same_rows(
        query(spark, str(sample)).select(expected.columns), expected.fetchall()
    )


def test_quality_scores_agree_with_unseen_labels(spark, sample):
    scores_df = queries.quality_scores(spark, str(sample))
    assert compute_retention_rate(scores_df, sample, quality=1) >= 0.98
    assert compute_retention_rate(scores_df, sample, quality=0) <= 0.05


def make_corpus_df(spark, rows):
    docs_df = make_documents_df(spark, rows, "score", "key", "document", "kept_text")
    return docs_df.withColumns(
        {
            "lang": lit("en"),
            "source": lit(None).cast("string"),
            "n_chars": length("text"),
        }
    )


def test_each_stage_filters_expected_rows_and_preserves_clean_documents(spark):
    passage = generate_prose(51, 9)
    rows = [
        (1, generate_prose(200_000, 1)),
        (2, None),
        (3, "12 34"),
        (4, "ωμέγα άλφα"),
        *[(doc_id, generate_prose(200, 5)) for doc_id in (5, 6, 6)],
        (7, generate_prose(200, 7)),
        (8, generate_prose(200, 7) + " Thing."),
        (9, f"{generate_prose(150, 10)}<{passage}>"),
        (10, f"[{passage}]{generate_prose(150, 11)}"),
        (11, passage),
        (None, generate_prose(200, 12)),
    ]
    docs_df = source_df = make_corpus_df(spark, rows)
    ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize_as_table(stage(spark, docs_df, "unused"))
        assert docs_df.dtypes == source_df.dtypes
        ids_by_stage.append([doc_id for (doc_id,) in rows_of(docs_df, "doc_id")])
    assert ids_by_stage == [
        [None, 1, 5, 6, 6, 7, 8, 9, 10, 11],
        [None, 1, 6, 7, 8, 9, 10, 11],
        [None, 1, 6, 7, 9, 10, 11],
        [None, 1, 6, 7, 9, 10],
    ]
    expected = [
        (9, f"{generate_prose(150, 10)}<>"),
        (10, f"[]{generate_prose(150, 11)}"),
    ]
    changed_df = docs_df.exceptAll(source_df).select("doc_id", "text", "n_chars")
    assert_same_rows(
        changed_df, [(doc_id, text, len(text)) for doc_id, text in expected]
    )


def test_removes_repeated_passages_without_length_column(spark):
    docs_df = make_documents_df(
        spark, [(1, f"<{generate_prose(60)}>"), (2, f"[{generate_prose(60)}]")]
    )
    deduplicated_df = corpus_pipeline.cut_repeated_passages(spark, docs_df, "unused")
    assert rows_of(deduplicated_df) == [(1, "<>"), (2, "[]")]


@pytest.mark.parametrize(
    "rows", [[], [(1, generate_prose(50)), (2, generate_prose(50)), (3, "")]], ids=len
)
def test_full_pipeline_packs_retained_documents(spark, tmp_path, rows):
    make_corpus_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    segments_df = corpus_pipeline.run(spark, str(tmp_path))
    assert rows_of(segments_df, "doc_id", "start", "offset") == [(2, 0, 0)] * bool(rows)
