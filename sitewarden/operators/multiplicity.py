"""Deterministic salting for skewed keys, even when their rows are identical.

A salt derived from a row cannot separate its duplicates, and a random salt may drop or duplicate
rows when a task is retried. Instead, duplicates are counted, the count is split across salt
buckets, and each share is expanded back into rows only in the task that receives it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    explode,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

SALT = "_lot"
MULTIPLICITY = "_times"

_EXPLODE_BATCH_SIZE = 1 << 16


def salt_and_count_rows(df: DataFrame, num_buckets_col: str) -> DataFrame:
    """Return each distinct row once per assigned ``SALT``, with its ``MULTIPLICITY`` in that bucket.

    ``SALT`` is less than the row's value in ``num_buckets_col``. Duplicates are assigned to buckets
    round-robin, starting at an offset determined by the row's hash.
    """
    row_counts = df.select(struct("*").alias("row")).groupBy("row").count()
    row_count = col("count")
    num_buckets = col("row")[num_buckets_col]
    offset = col("turn")
    offsets = explode(sequence(lit(0), least(row_count, num_buckets) - 1))
    return row_counts.withColumn("turn", offsets).select(
        "row.*",
        ((pmod(xxhash64("row"), num_buckets) + offset) % num_buckets).alias(SALT),
        (call_function("div", row_count - 1 - offset, num_buckets) + 1).alias(
            MULTIPLICITY
        ),
    )


def replicate_rows(df: DataFrame) -> DataFrame:
    """Repeat each row ``MULTIPLICITY`` times without a shuffle. The count must be at least 1."""

    def explode_range(stop: Column, step: int) -> Column:
        return explode(sequence(lit(0), stop - 1, lit(step)))

    batch_size = least(col(MULTIPLICITY) - col("_done"), lit(_EXPLODE_BATCH_SIZE))
    return (
        df.withColumn("_done", explode_range(col(MULTIPLICITY), _EXPLODE_BATCH_SIZE))
        .withColumn("_more", explode_range(batch_size, 1))
        .drop(MULTIPLICITY, "_done", "_more")
    )
