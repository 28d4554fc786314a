"""Interoperable CSV exports that round-trip without data loss.

Spark's defaults escape quotes with a backslash, trim values, drop NUL characters and split
records at quoted line breaks. The options here produce RFC 4180 files instead.
"""

import logging
import uuid
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from sitewarden.sources import filesystem
from sitewarden.sources.csv_ranges import (
    group_files_by_header,
    read_in_ranges,
    get_max_split_bytes,
)
from sitewarden.sources.editions import VersionedExport
from sitewarden.workspace import run_concurrently

logger = logging.getLogger(__name__)

_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_READ_OPTIONS = {
    **_DIALECT,
    "multiLine": True,
    "enforceSchema": False,
    "mode": "FAILFAST",
}

# Limit file size because most other programs cannot split a file with quoted line breaks.
RECORDS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, path: str) -> None:
    """Publish a new export version at ``path``. Nulls are blank and empty strings are ``""``."""
    with VersionedExport(df.sparkSession, path).publishing() as version_path:
        df.write.options(
            **_DIALECT,
            timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
            maxRecordsPerFile=RECORDS_PER_FILE,
        ).csv(version_path)
    logger.info("published %s", version_path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    keep_empty_text: bool = False,
    in_ranges: bool | None = None,
) -> DataFrame:
    """Read an export or plain CSV files with a schema, failing on a header mismatch or bad value.

    Quoted empty strings are read as null, like blank fields, unless ``keep_empty_text`` is set.
    With ``in_ranges``, each file is split across tasks and its lines must end in LF or CRLF. This
    is the default, except for small files written by Spark.
    """
    current_path = VersionedExport(spark, path).current()
    options = dict(_READ_OPTIONS)
    if keep_empty_text:
        # Blank fields are always null; a unique sentinel stops "" from being read as null too.
        options["nullValue"] = uuid.uuid4().hex
    if _needs_range_reads(spark, current_path) if in_ranges is None else in_ranges:
        return read_in_ranges(spark, [current_path], schema, options)
    return spark.read.schema(schema).options(**options).csv(current_path)


def read_csv_by_name(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read external CSV files whose columns and column order may differ, unioning them by name.

    Columns in ``schema`` are cast to its types, and all others remain strings. Columns missing from
    a file are null in its rows. Files with the same header are read together, and if headers
    differ, each must be a single line.
    """

    def read_file_group(files: list[str]) -> DataFrame:
        header_schema = spark.read.options(**_DIALECT).csv(files[0]).schema
        return read_in_ranges(spark, files, header_schema, _READ_OPTIONS)

    current_path = VersionedExport(spark, path).current()
    has_multiple_files = len(spark.read.text(current_path).inputFiles()) > 1
    file_groups = (
        group_files_by_header(spark, current_path) if has_multiple_files else []
    )
    if len(file_groups) > 1:
        group_dfs = run_concurrently(
            spark, [partial(read_file_group, files) for files in file_groups]
        )
        df = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), group_dfs)
    else:
        df = read_csv(
            spark,
            current_path,
            spark.read.options(**_READ_OPTIONS).csv(current_path).schema,
        )
    present_fields = [field for field in schema if field.name in df.columns]
    return df.withColumns(
        {field.name: df[field.name].cast(field.dataType) for field in present_fields}
    )


def publish_csv(df: DataFrame, path: str) -> DataFrame:
    """Write an export and return a DataFrame that lazily reads the published rows."""
    write_csv(df, path)
    return read_csv(
        df.sparkSession, path, df.schema, keep_empty_text=True, in_ranges=False
    )


def _needs_range_reads(spark: SparkSession, path: str) -> bool:
    # External files may use CRLF line endings, which Spark's reader also normalizes inside quotes.
    if not filesystem.exists(spark, f"{path}/_SUCCESS"):
        return True
    max_split_bytes = get_max_split_bytes(spark)
    if filesystem.get_total_bytes(spark, path) <= max_split_bytes:
        return False
    return (
        not spark.read.format("binaryFile")
        .load(path)
        .filter(col("length") > max_split_bytes)
        .isEmpty()
    )
