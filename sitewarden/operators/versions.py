"""Deduplicate records by keeping one version per key.

These use aggregates rather than windows, so partial aggregation runs before the shuffle and even a
heavily duplicated key shuffles only one row per task.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order: str = "load_dt"
) -> DataFrame:
    """Return the row with the maximum ``order`` for each key.

    Ties are broken by the greatest values in the remaining columns. Nulls sort lowest.
    """
    return _deduplicate_by_key(df, keys, order, F.max)


def get_earliest_records(
    df: DataFrame, keys: Sequence[str], order: str = "load_dt"
) -> DataFrame:
    """Return the row with the minimum ``order`` for each key.

    Ties are broken by the smallest values in the remaining columns.
    """
    return _deduplicate_by_key(df, keys, order, F.min)


def _deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order: str, agg_func: Callable[[Column], Column]
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in (*keys, order)]
    version = agg_func(struct(order, *value_cols)).alias("version")
    return df.groupBy(*keys).agg(version).select(*keys, "version.*").select(df.columns)
