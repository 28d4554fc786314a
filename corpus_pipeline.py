"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
Results are materialized as Parquet and read back, so downstream stages never recompute them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from sitewarden.llm.exact_dedup import drop_exact_duplicates
from sitewarden.llm.jaccard_join import JaccardJoin
from sitewarden.llm.language_id import (
    fit_language_profiles,
    filter_identified_documents,
)
from sitewarden.llm.passage_dedup import remove_repeated_passages
from sitewarden.llm.queries import read_documents, build_training_sequences
from sitewarden.workspace import materialize_as_table, staging_area

# 50 words x 4 bytes (three letters and a space). In practice, any passage over 50 words is longer.
PASSAGE_BYTES = 200


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents written in one or more of the languages labeled in ``lang``.

    Texts that are null, empty or contain no letters are dropped. Rows with a null ``lang`` are
    excluded from training but still classified, and long texts are not truncated. Duplicate rows
    are kept or dropped together. Other columns pass through, and empty input yields empty output.
    """
    return filter_identified_documents(docs, fit_language_profiles(docs))


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on the full text, keeping the row with the largest id.

    Null and empty texts are treated as equal, null ids rank lowest, and only one of any tied or
    duplicate rows is kept. Other columns pass through, and empty input yields empty output.
    """
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (word 5-gram Jaccard threshold of 0.75).

    Full texts are compared; texts that are null or contain no words never match and are kept. Null
    ids have the lowest priority, and only one of any tied or duplicate rows is kept. Other columns
    pass through, and empty input yields empty output.
    """
    return JaccardJoin().drop_near_copies(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages from the full texts and update ``n_chars`` if present.

    Documents consisting only of duplicate passages are dropped, as are duplicate rows of at least
    ``PASSAGE_BYTES``. Documents with no duplicate passages, including null and empty ones, are
    unchanged regardless of id. Other columns pass through, and empty input yields empty output.
    """
    wrapped_df = docs.select("doc_id", "text", struct("*").alias("document"))
    is_unchanged = size("removed_spans") == 0
    text = col("kept_text")
    updated_doc = col("document").withField("text", text)
    if n_chars_type := dict(docs.dtypes).get("n_chars"):
        updated_doc = updated_doc.withField("n_chars", length(text).cast(n_chars_type))
    return (
        remove_repeated_passages(wrapped_df, PASSAGE_BYTES)
        .filter(is_unchanged | text.rlike(r"\S"))
        .select(
            when(is_unchanged, col("document")).otherwise(updated_doc).alias("document")
        )
        .select("document.*")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack them into 4,096-token sequences, one row per document segment.

    A null or empty text yields a single end token, and a long text spans multiple sequences. Null
    ids sort first, and duplicate rows are all packed. Other columns are ignored, and empty input
    yields empty output.
    """
    return build_training_sequences(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", keep_one_exact_copy),
    ("jaccard_join", keep_one_near_copy),
    ("suffix_array_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed segments."""
    *cleaning_stages, (_, final_stage) = STAGES
    docs = read_documents(spark, sf_dir)
    with staging_area(spark, "corpus") as materialize:
        for _, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return materialize_as_table(final_stage(spark, docs, sf_dir))
