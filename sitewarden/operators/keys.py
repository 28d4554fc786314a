"""Lightweight profiling of key distributions, used to choose a cheaper or safer query plan."""

from collections.abc import Sequence
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    col,
    desc_nulls_first,
    lag,
    lead,
    lit,
    posexplode,
    shiftright,
    stack,
    when,
)

SKEW_THRESHOLD = 10_000

_DIGIT_BITS = 16


def find_skewed_keys(
    df: DataFrame, keys: Sequence[str], crowded_above: int = SKEW_THRESHOLD
) -> DataFrame:
    """Return the keys with more than ``crowded_above`` rows, too many for a single task."""
    return df.groupBy(*keys).count().filter(col("count") > crowded_above).drop("count")


def has_crowded_key(
    df: DataFrame, keys: Sequence[str], crowded_above: int = SKEW_THRESHOLD
) -> bool:
    """Return whether :func:`find_skewed_keys` finds any keys."""
    return find_skewed_keys(df, keys, crowded_above).count() > 0


def find_key_gaps(df: DataFrame, key: str, group_cols: Sequence[str] = ()) -> DataFrame:
    """Find the gaps in each group's integer keys, with exclusive bounds ``below`` and ``above``.

    The gap before the first key has a null ``below``, the one after the last a null ``above``, and
    both have a null ``width``. Null keys are ignored. Keys are sorted one 16-bit digit at a time,
    partitioned by the higher-order digits, so no window partition exceeds 65,536 rows.
    """
    long_key = col(key).cast("long")
    shifts = range(0, 64, _DIGIT_BITS)
    prefixes = posexplode(array(*[shiftright(long_key, shift) for shift in shifts]))
    buckets = (
        df.filter(long_key.isNotNull())
        .select(
            *group_cols, long_key.alias("_key"), prefixes.alias("_level", "_prefix")
        )
        .groupBy(*group_cols, "_level", "_prefix")
        .agg(F.min("_key").alias("_first"), F.max("_key").alias("_last"))
    )
    is_top_level = col("_level") == len(shifts) - 1
    parent_prefix = when(~is_top_level, shiftright("_prefix", _DIGIT_BITS))
    window = Window.partitionBy(*group_cols, "_level", parent_prefix).orderBy("_prefix")
    with_neighbours = buckets.withColumns(
        {"_before": lag("_last").over(window), "_after": lead("_first").over(window)}
    )
    gap_before = is_top_level | col("_before").isNotNull(), "_before", "_first"
    gap_after = is_top_level & col("_after").isNull(), "_last", "_after"
    gaps = with_neighbours.select(
        *group_cols,
        stack(lit(2), *gap_before, *gap_after).alias("_counts", "below", "above"),
    )
    width = col("above").cast("decimal(20)") - col("below") - 1
    valid_gaps = gaps.filter(col("_counts") & ~width.eqNullSafe(0))
    return valid_gaps.select(*group_cols, "below", "above", width.alias("width"))


def gap_sort_order() -> list[Column]:
    """Return the pruning order for :func:`find_key_gaps`: unbounded gaps first, then the widest."""
    return [desc_nulls_first("width"), asc_nulls_first("below")]


def compute_covering_ranges(
    df: DataFrame, key: str, most: int
) -> list[tuple[int, int]]:
    """Return up to ``most`` inclusive ranges that cover all keys as tightly as possible."""
    gaps = find_key_gaps(df, key).orderBy(*gap_sort_order()).take(most + 1)
    sorted_gaps = sorted(gaps, key=lambda gap: (gap.below is not None, gap.below))
    return [(left.above, right.below) for left, right in pairwise(sorted_gaps)]


def build_key_range_filter(df: DataFrame, key: str, most: int = 32) -> Column:
    """Build a range filter covering every integer ``key`` in ``df``, for Parquet pushdown.

    Unlike with a single min/max range, an outlier key does not force a scan of everything between.
    """
    predicates = [
        col(key).between(*bounds) for bounds in compute_covering_ranges(df, key, most)
    ]
    return reduce(or_, predicates, lit(False))
