"""Shared helpers for corpus-level operators: document keys, sampling, file paths and staging."""

import os
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    floor,
    least,
    lit,
    log1p,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from sitewarden.operators.joins import lookup_join
from sitewarden.workspace import Stage, staging_area

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], name))


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def assign_document_keys(docs: DataFrame) -> tuple[Column, DataFrame]:
    """Return a 64-bit key expression for ``docs`` and a DataFrame with one row per key.

    The columns are ``key, doc_id, text, copies``. The key is ``doc_id`` unless any id is null or
    duplicated. In that case it is a hash of id and text, and ``copies`` counts the rows that match
    on both.
    """
    df = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    row_count, distinct_id_count = df.agg(count("*"), count_distinct("doc_id")).first()
    if row_count == distinct_id_count:
        key = col("doc_id").cast("long")
        df = df.withColumn("copies", lit(1).cast("long"))
    else:
        key = xxhash64(col("doc_id").cast("long"), text_or_empty())
        df = df.groupBy("doc_id", "text").agg(count("*").alias("copies"))
    return key, df.select(key.alias("key"), "*")


def sample_texts(df: DataFrame, sample_size: int, stage: Stage) -> DataFrame:
    """Sample up to ``sample_size`` distinct ``text`` values per ``group``, by smallest hash.

    This bottom-k sample is independent of partitioning and duplicates. ``texts`` is the group's
    distinct text count. Hashes are counted in geometrically widening bands, and only the band
    containing the cutoff is sorted; it holds about ``sample_size / 20`` hashes.
    """
    text_hash = shiftrightunsigned(xxhash64("text"), 1)
    hashes = stage(df.select("group", text_hash.alias("hash")).distinct())
    hashes = hashes.withColumn("band", floor(20 * log1p("hash")))
    group_window = Window.partitionBy("group")
    cutoff_rank = least("texts", lit(sample_size))
    cutoff_bands = (
        hashes.groupBy("group", "band")
        .count()
        .withColumn(
            "below", F.sum("count").over(group_window.orderBy("band")) - col("count")
        )
        .withColumn("texts", F.sum("count").over(group_window))
        .filter((cutoff_rank - col("below")).between(1, col("count")))
    )
    cutoffs = stage(
        lookup_join(hashes, cutoff_bands, ["group", "band"], "inner")
        .withColumn(
            "place", col("below") + row_number().over(group_window.orderBy("hash"))
        )
        .filter(col("place") == cutoff_rank)
        .select("group", "texts", "hash")
    )
    sampled = lookup_join(df, cutoffs, "group", "inner").filter(
        text_hash <= col("hash")
    )
    return sampled.select("text", "group", "texts").distinct()


@contextmanager
def corpus_staging(spark: SparkSession, purpose: str) -> Iterator[Stage]:
    """Open a staging area that deletes each step's shuffle files as soon as its table is written.

    These shuffles are as large as the corpus. Their files would otherwise accumulate on executor
    disks until the next garbage collection, even though recovery only needs the staged tables.
    """
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        with staging_area(spark, purpose) as stage:
            yield stage
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_setting)
