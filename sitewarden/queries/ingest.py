"""Named queries on the landed archives."""

from pyspark.sql import DataFrame, SparkSession

from sitewarden.functions.common import or_zero
from sitewarden.jobs import merges
from sitewarden.jobs.consolidation import consolidate, quarantine_records
from sitewarden.jobs.vacuum import vacuum
from sitewarden.plans import ingest
from sitewarden.plans.inspections import current_inspections
from sitewarden.queries.parameters import CATCH_UP_DATES, PREVIOUS_RUN_DATE, RUN_DATE
from sitewarden.sources import snapshots
from sitewarden.sources.archives import extra_fields_as_text, list_members, read_headers
from sitewarden.sources.consolidated import SOURCE_KEY, ConsolidatedTables
from sitewarden.sources.tables import publish_table, read_table
from sitewarden.workspace import make_temp_output_path


def select_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the run's snapshot for each office and dataset: today's, yesterday's or none."""
    return snapshots.select_snapshots(_read_landed_archives(spark, data_dir), RUN_DATE)


def archive_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the members of the run's archives, flagging those read by a recent-history load."""
    return list_members(
        snapshots.filter_selected_archives(
            _read_landed_archives(spark, data_dir), RUN_DATE
        )
    )


def archive_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find archive members whose header has added, missing or reordered columns."""
    archives = snapshots.filter_selected_archives(
        _read_landed_archives(spark, data_dir), RUN_DATE
    )
    return ingest.detect_schema_drift(read_headers(archives))


def quarantine_archive_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid records from all shards of the run's archives, with a rejection reason."""
    rejected = quarantine_records(
        _read_landed_archives(spark, data_dir),
        make_temp_output_path(spark, "checks"),
        RUN_DATE,
    )
    return rejected.select(
        "folder",
        "dataset",
        "member_name",
        "record_nr",
        "reason",
        "bad_column",
        "bad_value",
    )


def load_archive_inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the recent inspection shards into one typed table, tolerating schema drift."""
    loaded = ingest.load_dataset(
        _read_landed_archives(spark, data_dir), "inspection", RUN_DATE
    )
    return loaded.withColumn("extra_fields", extra_fields_as_text())


def consolidate_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the recent shards of all seven datasets and return each snapshot's load status."""
    return consolidate(
        _read_landed_archives(spark, data_dir),
        make_temp_output_path(spark, "consolidated"),
        RUN_DATE,
    )


def consolidate_full_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every shard of all seven datasets and return the resulting violation table."""
    output_dir = make_temp_output_path(spark, "consolidated")
    consolidate(
        _read_landed_archives(spark, data_dir), output_dir, RUN_DATE, full_history=True
    )
    violations = ConsolidatedTables(spark, output_dir).read("violation")
    return violations.drop("snapshot_date", "extra_fields")


def consolidate_next_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load two consecutive days into the same tables and return data freshness per office."""
    output_dir = make_temp_output_path(spark, "consolidated")
    for run_date in (PREVIOUS_RUN_DATE, RUN_DATE):
        consolidate(_read_landed_archives(spark, data_dir), output_dir, run_date)
    return ConsolidatedTables(spark, output_dir).freshness()


def consolidate_and_vacuum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill three nightly loads, vacuum, and return live and stored row counts per office."""
    output_dir = make_temp_output_path(spark, "consolidated")
    for run_date in CATCH_UP_DATES:
        consolidate(_read_landed_archives(spark, data_dir), output_dir, run_date)
    vacuum(spark, output_dir)
    tables = ConsolidatedTables(spark, output_dir)
    row_counts = tables.freshness().join(tables.stored_rows(), SOURCE_KEY, "left")
    return row_counts.withColumn("rows_stored", or_zero("rows_stored"))


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the change feed between yesterday's and today's inspection snapshots."""
    changes = ingest.snapshot_changes(
        _read_landed_archives(spark, data_dir), PREVIOUS_RUN_DATE, RUN_DATE
    )
    return publish_table(changes, make_temp_output_path(spark, "change-feed"))


def upsert_inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the day's archived inspections into the current inspections table and return it."""
    output_dir = make_temp_output_path(spark, "inspections")
    existing = current_inspections(read_table(spark, data_dir, "inspection"))
    merges.inspection_table(spark, output_dir).replace(existing)
    updates = ingest.load_dataset(
        _read_landed_archives(spark, data_dir), "inspection", RUN_DATE
    )
    return merges.upsert_inspections(updates, output_dir)


def _read_landed_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landed_archives")
