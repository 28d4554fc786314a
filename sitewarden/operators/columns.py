"""Operators that add or transform multiple columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    struct,
    substring_index,
)


def with_computed_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are expensive to compute, evaluating each exactly once per row.

    After ``withColumn``, Spark inlines an expression into every downstream filter and join
    condition that references the column. It does not inline through a generator, so a single-row
    generator keeps a chain of regular expressions from running three or four times.
    """
    computed = struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select("*", inline(array(computed)))


def fill_sentinel(df: DataFrame, sentinel: str = "-1") -> DataFrame:
    """Cast all columns to string, fill nulls with ``sentinel`` and truncate timestamps to seconds."""

    def cast_to_string(name: str, dtype: str) -> Column:
        text = col(name).cast("string")
        return substring_index(text, ".", 1) if dtype.startswith("timestamp") else text

    return df.select(
        [
            coalesce(cast_to_string(name, dtype), lit(sentinel)).alias(name)
            for name, dtype in df.dtypes
        ]
    )
