"""Joins that tolerate skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

_ROUTE = "_route"


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join ``df``, whose join key may be skewed, to a lookup table.

    No broadcast hint is used: Spark broadcasts the lookup when its size is under the session's
    threshold, and otherwise shuffles both sides and splits skewed partitions. AQE only splits them
    when both sides come directly from a shuffle and nothing downstream relies on the partitioning,
    which does not hold for a lookup that was just aggregated by the same key. Adding the key's hash
    as a join key gives the join its own shuffle, so a hot key can always be split.
    """
    keys = [on] if isinstance(on, str) else list(on)
    schema = df.schema.toNullable()
    key_hash = xxhash64(
        lit(how), *[col(key).try_cast(schema[key].dataType) for key in keys]
    )
    joined = df.withColumn(_ROUTE, key_hash).join(
        lookup_df.withColumn(_ROUTE, key_hash), [*keys, _ROUTE], how
    )
    lookup_cols = [name for name in joined.columns if name not in (*df.columns, _ROUTE)]
    return joined.select(*df.columns, *lookup_cols)


def null_safe_anti_join(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` whose key is not in ``other_df``, using null-safe equality."""
    other_keys = other_df.select([col(key).alias(f"_other_{key}") for key in keys])
    join_condition = [col(key).eqNullSafe(col(f"_other_{key}")) for key in keys]
    return df.join(other_keys, join_condition, "left_anti")
