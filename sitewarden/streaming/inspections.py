"""Streaming jobs over inspection rows."""

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from sitewarden.jobs.inspections_report import state_folder
from sitewarden.operators.keys import build_key_range_filter
from sitewarden.plans.inspections import Scope
from sitewarden.plans.locations import SITE_COLUMNS, deduplicate_gazetteer, with_points
from sitewarden.plans.reports import inspections_report
from sitewarden.sources.commits import AppendTable, KeyedTable
from sitewarden.streaming.runner import (
    Writers,
    create_batch_writer,
    deduplicate_stream,
    staged,
)
from sitewarden.workspace import materialize_as_table


def get_new_inspections_table(
    spark: SparkSession, output_dir: str, state: str
) -> AppendTable:
    """Return the output table of :func:`report_new_inspections` for one state."""
    return AppendTable(spark, f"{state_folder(output_dir, state)}/new_inspections")


def make_cached_gazetteer_loader(gazetteer: DataFrame) -> Callable[[], DataFrame]:
    """Return a loader that materializes the gazetteer lookup table on first use and caches it."""
    return cache(lambda: materialize_as_table(deduplicate_gazetteer(gazetteer)))


def report_new_inspections(
    inspections: DataFrame,
    violations: Callable[[], DataFrame],
    points: Callable[[], DataFrame],
    output_dir: str,
    scope: Scope,
) -> Writers:
    """Report each inspection once, when first in scope, with its violation count and location.

    Unlike a high-water mark, this also catches late-arriving inspections with a low
    ``activity_nr``. Each batch calls the ``violations`` loader, so counts include everything landed
    so far, and the gazetteer's ``points`` loader; see :func:`make_cached_gazetteer_loader`. It
    scans only narrow ranges around its own keys, so a late record does not trigger a scan of years
    of data. Each state has its own table and checkpoint, so several can share a landing directory.
    """
    spark = inspections.sparkSession
    version = struct("load_dt", "estab_name", "open_date", *SITE_COLUMNS)
    deduplicated_df = deduplicate_stream(
        inspections.filter(scope.holds()),
        ["activity_nr"],
        F.min(version).alias("earliest"),
    ).select("activity_nr", "earliest.*")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with staged(spark, batch_df) as staged_df:
            violations_df = violations().filter(
                build_key_range_filter(staged_df, "activity_nr")
            )
            report_df = inspections_report(
                with_points(staged_df, points()), violations_df, staged_df
            )
            columns = ["estab_name", "open_date", "load_dt", "violations", "lon", "lat"]
            table = get_new_inspections_table(spark, output_dir, scope.state)
            table.append(report_df.select("activity_nr", *columns), batch_id)

    return [
        create_batch_writer(
            deduplicated_df,
            state_folder(output_dir, scope.state),
            "new_inspections",
            write_batch,
        )
    ]


def get_latest_versions_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the output table of :func:`keep_latest_versions`."""
    return KeyedTable(spark, f"{output_dir}/latest_versions", ["activity_nr"])


def keep_latest_versions(inspections: DataFrame, output_dir: str) -> Writers:
    """Upsert each inspection's latest version and first load time, regardless of arrival order."""
    value_columns = [
        name for name in inspections.columns if name not in ("activity_nr", "load_dt")
    ]
    latest_df = (
        inspections.groupBy("activity_nr")
        .agg(
            F.max(struct("load_dt", *value_columns)).alias("newest"),
            F.min("load_dt").alias("first_load_dt"),
        )
        .select("activity_nr", "newest.*", "first_load_dt")
        .select(*inspections.columns, "first_load_dt")
    )
    table = get_latest_versions_table(inspections.sparkSession, output_dir)
    return [create_batch_writer(latest_df, output_dir, "latest_versions", table.upsert)]
