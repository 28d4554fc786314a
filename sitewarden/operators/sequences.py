"""Skew-tolerant window calculations that split a key's rows across tasks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    hour,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    to_date,
    unix_date,
)

from sitewarden.workspace import Stage, materialize_as_table


def in_sequence(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    block: Column | None,
    value: Column | None = None,
    weight: Column | None = None,
    block_tasks: int | None = None,
    **totals: Column,
) -> DataFrame:
    """Add lag, lead and running total columns, partitioned by ``keys`` and sorted by ``order``.

    * ``previous`` and ``following``: the lag and lead of ``value`` (by default ``order``).
    * ``position``: the running total of ``weight``; by default the row number.
    * One column per entry in ``totals``: the running total of its input, which must not be null.

    ``order`` must be unique within a key. If ``block`` is None, a standard window is used.
    Otherwise ``block`` must be a number that is non-decreasing in ``order``: each block is sorted
    independently, and a second window over one summary row per block propagates results across
    block boundaries. Spark prunes the computation of unused columns. ``block_tasks`` sets the
    number of partitions for the blocks; by default Spark chooses it.
    """
    # Wrap values in a struct to distinguish a null value from a missing adjacent row.
    value = struct((col(order) if value is None else value).alias("boxed"))
    totals = {"position": lit(1) if weight is None else weight, **totals}
    row_window = Window.partitionBy(*(keys if block is None else ["_block"])).orderBy(
        order
    )
    previous = lag(value).over(row_window)
    following = lead(value).over(row_window)
    running_totals = {
        name: F.sum(expr).over(row_window) for name, expr in totals.items()
    }

    input_cols = rows.columns
    if block is not None:
        rows = rows.withColumn("_block", struct(*keys, block.alias("_number")))
        summary_window = Window.partitionBy(*[f"_block.{key}" for key in keys]).orderBy(
            "_block._number"
        )
        block_summaries = rows.groupBy("_block").agg(
            min_by(value, order).alias("first"),
            max_by(value, order).alias("last"),
            *[F.sum(expr).alias(name) for name, expr in totals.items()],
        )
        block_boundaries = block_summaries.select(
            "_block",
            lag("last").over(summary_window).alias("_before"),
            lead("first").over(summary_window).alias("_after"),
            *[
                (F.sum(name).over(summary_window) - col(name)).alias(f"_{name}")
                for name in totals
            ],
        )
        rows = rows.join(block_boundaries, "_block")
        if block_tasks:
            rows = rows.repartition(block_tasks, "_block")
        previous = coalesce(previous, "_before")
        following = coalesce(following, "_after")
        running_totals = {
            name: total + col(f"_{name}") for name, total in running_totals.items()
        }
    return rows.select(
        *input_cols,
        previous["boxed"].alias("previous"),
        following["boxed"].alias("following"),
        *[total.alias(name) for name, total in running_totals.items()],
    )


def assign_range_blocks(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    stage: Stage = materialize_as_table,
    blocks: int | None = None,
) -> DataFrame:
    """Add a ``block`` column for :func:`in_sequence` that suits any distribution of ``order``.

    Blocks are evenly sized range partitions. Spark finds their bounds by sampling, so the result
    is materialized: every downstream reader must see the same blocks. ``blocks`` sets the number
    of partitions; by default Spark chooses it.
    """
    partitioned = rows.repartitionByRange(*([blocks] if blocks else []), *keys, order)
    return stage(partitioned.withColumn("block", spark_partition_id()))


def epoch_hour(timestamp_col: str) -> Column:
    """Return the hours since the Unix epoch, for use as a ``block`` in time-ordered sequences."""
    return unix_date(to_date(timestamp_col)) * 24 + hour(timestamp_col)
