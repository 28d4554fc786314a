"""Locate, read and validate input tables.

A data folder stores each table as ``<name>.parquet`` or ``<name>.csv``. The consolidation output
can serve as a data folder for the seven record tables, and the catalog job's output for both
catalogs. Every ``data_dir`` also accepts multiple folders; the first containing the table is used.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce

from sitewarden.schemas import DATASET_SCHEMAS, TABLE_SCHEMAS
from sitewarden.sources import filesystem
from sitewarden.sources.commits import KeyedTable
from sitewarden.sources.consolidated import ConsolidatedTables
from sitewarden.sources.csv_files import read_csv_by_name
from sitewarden.sources.editions import VersionedExport
from sitewarden.workspace import run_concurrently

Folders = str | Sequence[str]


class InputError(ValueError):
    """An input table is missing or does not match its declared schema."""


def read_table(spark: SparkSession, data_dir: Folders, name: str) -> DataFrame:
    """Read the declared columns of an input table."""
    return _read_input_table(spark, data_dir, name, as_declared=True).select(
        TABLE_SCHEMAS[name].names
    )


def read_tables(spark: SparkSession, data_dir: Folders, *names: str) -> list[DataFrame]:
    """Read the declared columns of several input tables, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def read_validated_tables(
    spark: SparkSession, data_dir: Folders, *names: str
) -> list[DataFrame]:
    """Read input tables with their actual columns and validate them against the declared schemas.

    Jobs use this so that missing columns raise an error instead of being filled with nulls, and
    undeclared columns pass through to the reports.
    """
    tables = run_concurrently(
        spark, [partial(_read_input_table, spark, data_dir, name) for name in names]
    )
    validate_inputs(**dict(zip(names, tables, strict=True)))
    return tables


def validate_inputs(**tables: DataFrame | None) -> None:
    """Raise ``InputError`` unless each table, passed by name, has its declared columns and types."""
    errors = []
    for name, df in tables.items():
        if df is None:
            errors.append(f"{name} is absent")
            continue
        actual_types = dict(df.dtypes)
        for field in TABLE_SCHEMAS[name]:
            expected_type = field.dataType.simpleString()
            if field.name not in actual_types:
                errors.append(f"{name}.{field.name} is missing")
            elif actual_types[field.name] != expected_type:
                errors.append(
                    f"{name}.{field.name} is {actual_types[field.name]}, not {expected_type}"
                )
    if errors:
        raise InputError("; ".join(errors))


def publish_table(
    data: DataFrame | Sequence[DataFrame], path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Publish a new version of a Parquet table and return its rows.

    If several DataFrames are given, each is written separately to preserve its sort order.
    """
    dfs = [data] if isinstance(data, DataFrame) else data
    spark = dfs[0].sparkSession
    with VersionedExport(spark, path).publishing() as version_dir:
        for df in dfs:
            df.write.mode("append").partitionBy(*partition_by).parquet(version_dir)
    return spark.read.schema(dfs[0].schema).parquet(version_dir)


def get_lookup_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the lookup table maintained by the catalog job, with one row per rule number."""
    return KeyedTable(spark, f"{output_dir}/rule_lookup", ["standard_paragraph"])


def _read_input_table(
    spark: SparkSession, data_dir: Folders, name: str, as_declared=False
) -> DataFrame:
    folders = [data_dir] if isinstance(data_dir, str) else data_dir
    for folder in folders:
        if filesystem.exists(spark, path := f"{folder}/{name}.parquet"):
            return (
                spark.read.schema(TABLE_SCHEMAS[name]) if as_declared else spark.read
            ).parquet(path)
        if filesystem.exists(spark, path := f"{folder}/{name}.csv"):
            return read_csv_by_name(spark, path, TABLE_SCHEMAS[name])
        if (
            name in DATASET_SCHEMAS
            and (tables := ConsolidatedTables(spark, folder)).commits
        ):
            return tables.as_input(name)
        if (
            name.endswith("standards")
            and (lookup := get_lookup_table(spark, folder)).last_commit()
        ):
            is_federal = coalesce("part_number", "subpart", "subpart_title").isNotNull()
            return lookup.read().filter(is_federal == (name == "standards"))
    raise InputError(f"{name} is absent from {', '.join(folders)}")
