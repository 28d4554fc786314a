"""Upsert new rows into stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from sitewarden.plans.inspections import current_inspections
from sitewarden.schemas import DATASET_SCHEMAS
from sitewarden.sources.commits import KeyedTable
from sitewarden.workspace import materialize


def merge_into(
    target: KeyedTable, source: DataFrame, newer_by: str | None = None
) -> DataFrame:
    """Upsert ``source``, which must have unique non-null keys, and return the full merged table.

    With ``newer_by``, an existing row is replaced only by one with a greater value in that column.
    ``merge_action`` records the outcome for each row: ``inserted``, ``updated`` or ``kept``.
    """
    existing = source.limit(0) if target.last_commit() is None else target.read()
    version = col(newer_by) if newer_by else lit(True)
    joined = source.join(
        existing.select(*target.keys, version.alias("_stored")), target.keys, "left"
    )
    should_update = version > col("_stored") if newer_by else lit(True)
    action = when(col("_stored").isNull(), "inserted").when(should_update, "updated")
    changes = materialize(
        joined.withColumn("merge_action", action).filter(action.isNotNull())
    )
    target.upsert(changes.select(source.columns))
    return (
        target.read()
        .join(changes.select(*target.keys, "merge_action"), target.keys, "left")
        .select(
            *source.columns, coalesce("merge_action", lit("kept")).alias("merge_action")
        )
    )


def inspection_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the stored table of current inspections."""
    return KeyedTable(spark, f"{output_dir}/current_inspections", ["activity_nr"])


def filter_valid_inspections(inspections: DataFrame) -> DataFrame:
    """Select the inspection schema's columns and drop rows with a null key or load time."""
    return inspections.select(DATASET_SCHEMAS["inspection"].names).dropna(
        subset=["activity_nr", "load_dt"]
    )


def upsert_inspections(inspections: DataFrame, output_dir: str) -> DataFrame:
    """Upsert inspections loaded from archives, keeping the latest version of each."""
    table = inspection_table(inspections.sparkSession, output_dir)
    return merge_into(
        table,
        current_inspections(filter_valid_inspections(inspections)),
        newer_by="load_dt",
    )
