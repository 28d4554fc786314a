"""Shared column expression helpers."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    nullif,
    struct,
    transform,
    when,
)

from sitewarden.schemas import TOTAL_DOLLARS

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, returning an existing ``Column`` unchanged."""
    return col(value) if isinstance(value, str) else value


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if it is referenced repeatedly."""
    return transform(array(value), lambda x: body(x))[0]


def null_if_empty(text: ColumnOrName) -> Column:
    """Convert empty strings to null."""
    return nullif(as_column(text), lit(""))


def or_zero(name: str) -> Column:
    """Return the named count column as a long, filling nulls (e.g. from an outer join) with 0."""
    return coalesce(name, lit(0)).cast("long").alias(name)


def amount_or_zero(amount: ColumnOrName) -> Column:
    """Cast a monetary total to ``TOTAL_DOLLARS``, filling nulls with 0."""
    return coalesce(amount, lit(0)).cast(TOTAL_DOLLARS)


def most_frequent(value_col: str, count_col: str) -> Column:
    """Aggregate to the non-null value with the highest count, breaking ties by smallest value."""
    return F.min(when(col(value_col).isNotNull(), struct(-col(count_col), value_col)))[
        value_col
    ]
