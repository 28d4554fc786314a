"""Exact deduplication for skewed corpora, where one text may account for a large share of rows.

Misra-Gries summaries find candidate heavy-hitter digests, and an exact count verifies them and
selects a canonical row for each. These few rows are broadcast, so their duplicates are resolved
without a shuffle. Only the remaining rows are shuffled, in groups of at most
``rows / (num_counters + 1)``.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    desc_nulls_last,
    lower,
    monotonically_increasing_id,
    row_number,
    sha2,
    struct,
    unhex,
)

from sitewarden.llm.corpus import text_or_empty
from sitewarden.llm.tasks import Columns, map_batches
from sitewarden.workspace import (
    materialize_as_table,
    materialize_measuring,
    staging_area,
)

MISRA_GRIES_COUNTERS = 4096


def mark_exact_duplicates(
    docs: DataFrame, num_counters: int = MISRA_GRIES_COUNTERS
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row.

    Full texts are compared by SHA-256 without normalization, and null is treated as empty. Among
    identical texts, the row with the largest id is kept, with null ids ranked last. Exactly one row
    per group is kept, even when rows or ids are duplicated. Other columns are ignored, and empty
    input returns no rows. At most ``num_counters`` rows are broadcast.
    """
    digests, row_count = materialize_measuring(
        _compute_digests(docs), count("*"), keep=materialize_as_table
    )
    heavy_hitters = broadcast(
        materialize_as_table(find_heavy_hitters(digests, row_count, num_counters))
    )
    digest_window = Window.partitionBy("digest")
    skewed = digests.join(heavy_hitters, "digest")
    non_skewed = digests.join(heavy_hitters, "digest", "left_anti").withColumns(
        {
            "winner": F.max("row").over(digest_window),
            "group_size": count("*").over(digest_window),
        }
    )
    return skewed.unionByName(non_skewed).select(
        col("row.doc_id"),
        col("winner.doc_id").alias("keep_id"),
        "group_size",
        (col("row.serial") == col("winner.serial")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame, num_counters: int = MISRA_GRIES_COUNTERS
) -> DataFrame:
    """Return the rows that :func:`mark_exact_duplicates` keeps.

    All input columns are preserved, regardless of name. Ties on text and id are broken arbitrarily.
    Duplicates of a heavy hitter are dropped right after the scan; all other rows are shuffled once.
    """
    with staging_area(docs.sparkSession, "digests") as stage:
        digests, row_count = materialize_measuring(
            _compute_digests(docs), count("*"), keep=stage
        )
        heavy_hitters = broadcast(
            materialize_as_table(find_heavy_hitters(digests, row_count, num_counters))
        )
    dedup_window = Window.partitionBy("digest").orderBy(desc_nulls_last("doc_id"))
    return (
        docs.select(_text_digest(), "doc_id", struct("*").alias("document"))
        .join(heavy_hitters, "digest", "left")
        .filter(col("winner").isNull() | col("doc_id").eqNullSafe(col("winner.doc_id")))
        .withColumn("place", row_number().over(dedup_window))
        .filter(col("place") == 1)
        .select("document.*")
    )


def find_heavy_hitters(
    digests: DataFrame, row_count: int, num_counters: int
) -> DataFrame:
    """Return the canonical row (``winner``) and ``group_size`` of each heavy-hitter ``digest``.

    A heavy hitter is a duplicated digest with more than ``row_count / (num_counters + 1)`` rows, so
    there are at most ``num_counters`` of them.
    """
    summaries = map_batches(
        digests.select("digest"),
        partial(_summarize_partition, num_counters),
        "digest binary, count long",
    )
    # Merge the summaries by summing their counts; every heavy hitter is among the largest sums.
    candidates = (
        summaries.groupBy("digest")
        .agg(F.sum("count").alias("count"))
        .orderBy(desc("count"), "digest")
        .limit(num_counters)
    )
    return (
        digests.join(broadcast(candidates), "digest", "left_semi")
        .groupBy("digest")
        .agg(F.max("row").alias("winner"), count("*").alias("group_size"))
        .filter(col("group_size") > max(1, row_count // (num_counters + 1)))
    )


def _summarize_partition(
    num_counters: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[Columns]:
    """Build a Misra-Gries summary of one partition, one batch at a time."""
    summary = pa.table(
        {"digest": pa.array([], pa.binary()), "count": pa.array([], pa.int64())}
    )
    for batch in batches:
        batch_counts = pa.table(
            [batch["digest"], np.ones(len(batch), np.int64)], schema=summary.schema
        )
        grouped = pa.concat_tables([summary, batch_counts]).group_by(
            "digest", use_threads=False
        )
        merged = grouped.aggregate([("count", "sum")])
        counts = merged["count_sum"].to_numpy()
        if len(counts) > num_counters:
            counts = counts - np.partition(counts, -num_counters - 1)[-num_counters - 1]
        summary = pa.table([merged["digest"], counts], schema=summary.schema).filter(
            counts > 0
        )
    yield [column.combine_chunks() for column in summary.columns]


def _compute_digests(docs: DataFrame) -> DataFrame:
    """Compute each row's text digest and a tie-breaking serial number.

    The serial number is only stable once the result has been materialized.
    """
    serial = monotonically_increasing_id().alias("serial")
    return docs.select(_text_digest(), struct("doc_id", serial).alias("row"))


def _text_digest() -> Column:
    return unhex(sha2(text_or_empty(), 256)).alias("digest")
