"""Reassemble texts that were published as numbered lines."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, count, spark_partition_id

from sitewarden.functions.text import concat_ordered_lines
from sitewarden.operators.joins import lookup_join
from sitewarden.operators.keys import find_skewed_keys, has_crowded_key
from sitewarden.workspace import materialize_as_table


def reassemble_text(
    lines: DataFrame,
    keys: Sequence[str],
    order_col: str,
    text_col: str,
    separator: str = " ",
) -> DataFrame:
    """Return one row per key, with its lines concatenated into ``text_col`` and a ``line_count``.

    Rows with a null in any key column are dropped. Skewed keys use :func:`concat_lines_by_range`.
    """
    lines = lines.select(*keys, order_col, text_col).dropna(subset=list(keys))
    concat_args = keys, order_col, text_col, separator
    if not has_crowded_key(lines, keys):
        return concat_lines_by_key(lines, *concat_args)
    skewed_keys = materialize_as_table(find_skewed_keys(lines, keys))
    unskewed_texts = concat_lines_by_key(
        lookup_join(lines, skewed_keys, keys, "left_anti"), *concat_args
    )
    return unskewed_texts.union(
        concat_lines_by_range(
            lookup_join(lines, skewed_keys, keys, "left_semi"), *concat_args
        )
    )


def concat_lines_by_key(
    lines: DataFrame,
    keys: Sequence[str],
    order_col: str,
    text_col: str,
    separator: str = " ",
) -> DataFrame:
    """Concatenate each key's lines in a single aggregation, for keys known to have few lines."""
    return lines.groupBy(*keys).agg(
        *_concat_aggregates(order_col, text_col, separator, count(text_col))
    )


def concat_lines_by_range(
    lines: DataFrame,
    keys: Sequence[str],
    order_col: str,
    text_col: str,
    separator: str = " ",
) -> DataFrame:
    """Concatenate each key's lines in two stages, for keys with any number of lines.

    Lines are range-partitioned by their final order, then sorted, cleaned and concatenated in
    parallel. Only the resulting chunks of a text are merged in a single task.
    """
    partitioned = lines.repartitionByRange(*keys, asc_nulls_last(order_col), text_col)
    with_partition_id = partitioned.withColumn("piece_nr", spark_partition_id())
    chunks = concat_lines_by_key(
        with_partition_id, [*keys, "piece_nr"], order_col, text_col, separator
    )
    return chunks.groupBy(*keys).agg(
        *_concat_aggregates("piece_nr", text_col, separator, F.sum("line_count"))
    )


def _concat_aggregates(
    order_col: str, text_col: str, separator: str, line_count: Column
) -> list[Column]:
    return [
        concat_ordered_lines(order_col, text_col, separator).alias(text_col),
        line_count.alias("line_count"),
    ]
