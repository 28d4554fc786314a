"""Queries that run each operator on a data directory's full ``documents`` or ``pages`` table."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
)

from sitewarden.llm.corpus import text_or_empty, tokenizer_file
from sitewarden.llm.exact_dedup import mark_exact_duplicates
from sitewarden.llm.jaccard_join import JaccardJoin
from sitewarden.llm.language_id import fit_language_profiles, identify_languages
from sitewarden.llm.lexical_search import build_index, search
from sitewarden.llm.packing import pack_documents
from sitewarden.llm.passage_dedup import remove_repeated_passages
from sitewarden.llm.quality_classifier import fit_quality_model, score_quality
from sitewarden.llm.quality_rules import fit_references, apply_quality_rules
from sitewarden.llm.sentencepiece_codec import encode_pieces
from sitewarden.llm.url_filter import UrlRule, filter_urls
from sitewarden.llm.warc import read_archives, write_archives
from sitewarden.workspace import scratch_folder, staging_area

URL_RULES = (
    UrlRule("allow", "org"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
TIKTOKEN_RANKS = "byte_bpe_50k.tiktoken"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2

# WARC records require a capture timestamp, which the pages table does not have.
CAPTURED_AT = datetime(2020, 3, 1, tzinfo=UTC)

# DuckDB SQL equivalent of `exact_copies`.
EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       row_number() OVER (copies ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""

# DuckDB SQL equivalent of `best_documents`.
TOP_DOCUMENTS_SQL = r"""
WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, text FROM documents
    UNION ALL SELECT 'item', item_id, text FROM benchmark
), uses AS (
    SELECT kind, id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
), postings AS (
    SELECT id AS doc_id, term, count(*) AS tf, count(*) OVER (PARTITION BY term) AS df,
           sum(count(*)) OVER (PARTITION BY id) AS length
    FROM uses WHERE kind = 'document' GROUP BY id, term
), corpus AS (
    SELECT count(DISTINCT doc_id) AS size, sum(tf) AS terms FROM postings
), scores AS (
    SELECT id AS item_id, doc_id,
           sum(floor(1000 * ln((2 * size + 2) / (2 * df + 1)))::BIGINT
               * (1000000000 * tf // (1000 * tf + 8 * (10 + 90 * length * size // terms)))) AS score
    FROM (SELECT DISTINCT id, term FROM uses WHERE kind = 'item') JOIN postings USING (term), corpus
    GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank,
       doc_id, score::BIGINT AS score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""

# DuckDB SQL equivalent of `archived_pages`.
ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(payload))::BIT::VARCHAR AS bits,
           min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || bits[place:place + 4])::INT + 1]
           FOR place IN range(1, 160, 5)], '') AS payload_digest,
       if(page_id = first_id, 'response', 'revisit') AS record_type,
       nullif(first_id, page_id) AS refers_to
FROM payloads
"""


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id, text, lang, source, n_chars``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's URL allow/block verdict and the rule or terms that matched."""
    verdicts = filter_urls(spark.read.parquet(f"{data_dir}/pages.parquet"), URL_RULES)
    return verdicts.select(
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
        "strict_hits",
        "soft_hits",
        "soft_weight",
    )


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    encoded = encode_pieces(
        read_documents(spark, data_dir),
        tokenizer_file(SENTENCEPIECE_MODEL),
        verify=True,
    )
    n_tokens = coalesce(array_size("ids"), lit(0)).cast("long")
    return encoded.select("doc_id", n_tokens.alias("n_tokens"), "ids", "round_trip")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_documents(spark, data_dir)
    model = fit_language_profiles(docs.filter(~_is_held_out()))
    return identify_languages(docs, model).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "lang_pred",
        "score",
        "lang_spans",
        "fit",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position and checksum of each document segment in 4,096-token sequences."""
    return build_training_sequences(read_documents(spark, data_dir)).drop("token_ids")


def build_training_sequences(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences and return each segment with its token ids and their CRC32."""
    segments = pack_documents(docs, tokenizer_file(PACKING_TOKENIZER), END_OF_DOCUMENT)
    checksum = crc32("token_ids").alias("ids_crc32")
    return segments.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 75% Jaccard similarity over 5-word shingles."""
    return JaccardJoin().components(read_documents(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 400-byte repeats and return each document's counts, removed spans and remaining text."""
    n_bytes = octet_length(text_or_empty()).cast("long")
    n_removed = aggregate(
        "removed_spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span.stop - span.start,
    )
    return remove_repeated_passages(read_documents(spark, data_dir), length=400).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        n_removed.alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
        "removed_spans",
        "kept_text",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base counts, distances to the nearest language and quality verdict."""
    docs = read_documents(spark, data_dir)
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return apply_quality_rules(docs, fit_references(docs)).select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        "reference_lang",
        "char_distance",
        "word_distance",
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id to keep and the size of each document's exact-duplicate group."""
    return mark_exact_duplicates(read_documents(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained on the corpus's own weak labels."""
    docs = read_documents(spark, data_dir)
    return score_quality(docs, fit_quality_model(docs)).select(
        "doc_id", "quality_score", "kept"
    )


def best_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the full corpus and return the top ten documents for each benchmark item."""
    with staging_area(spark, "index") as stage:
        index = stage(build_index(read_documents(spark, data_dir)))
        return search(index, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC archives with deduplicated payloads and read back each page's record."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    with scratch_folder(spark, "warc") as scratch_dir:
        write_archives(pages, f"{scratch_dir}/archives", CAPTURED_AT)
        records = read_archives(spark, f"{scratch_dir}/archives").pages()
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
