"""Digests for change detection without storing or comparing the rows themselves.

A digest is the sum of the rows' 64-bit hashes, so it is order-independent but sensitive to
duplicates. Partial aggregation means each task shuffles only one value per key, however many rows
the key has. Column names are included in every hash.
"""

import zlib
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

DIGEST_TYPE = "decimal(38, 0)"


def compute_digests_by_key(
    key: str, tables: Sequence[DataFrame], output_col: str
) -> DataFrame:
    """Compute one digest per ``key`` value across all ``tables``, as ``output_col``."""
    return _hash_rows(tables, key).groupBy(key).agg(F.sum("_hash").alias(output_col))


def compute_digest(tables: Sequence[DataFrame]) -> int:
    """Return the digest of all rows in ``tables``, or 0 if they are empty. Triggers a scan."""
    return int(_hash_rows(tables).agg(F.sum("_hash")).first()[0] or 0)


def _hash_rows(tables: Sequence[DataFrame], *keys: str) -> DataFrame:
    hashed = [
        df.select(*keys, _row_hash(table_index, df.drop(*keys).columns))
        for table_index, df in enumerate(tables)
    ]
    return reduce(DataFrame.union, hashed)


def _row_hash(table_index: int, column_names: Sequence[str]) -> Column:
    columns = [col("`" + name.replace("`", "``") + "`") for name in column_names]
    # xxhash64 skips nulls, so without these flags it would miss a value moving to an adjacent column.
    null_flags = [column.isNull() for column in columns]
    schema_hash = zlib.crc32(repr([table_index, *column_names]).encode())
    return (
        xxhash64(lit(schema_hash), *null_flags, *columns)
        .cast(DIGEST_TYPE)
        .alias("_hash")
    )
