"""Named queries on inspections, employers and the data quality of the record tables."""

from pyspark.sql import DataFrame, SparkSession

from sitewarden.operators.columns import fill_sentinel
from sitewarden.plans import employers, inspections, quality, timeline, trends
from sitewarden.queries.parameters import EARLIER_REPORT_DAY, RANGES_PER_LOAD, SCOPE
from sitewarden.schemas import DATASET_SCHEMAS
from sitewarden.sources.csv_files import read_csv, write_csv
from sitewarden.sources.tables import publish_table, read_table, read_tables
from sitewarden.workspace import make_temp_output_path


def violation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return violation, citation and penalty totals per inspection, including those with none."""
    versions, violations = _read_inspections_and_violations(spark, data_dir)
    current = inspections.current_inspections(versions, "site_state", "open_date").drop(
        "load_dt"
    )
    return inspections.with_violation_counts(
        current, violations, distinct_citations=True
    )


def inspection_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a history table of inspection versions and their validity periods."""
    history = inspections.build_version_history(
        read_table(spark, data_dir, "inspection")
    )
    return publish_table(history, make_temp_output_path(spark, "history"))


def case_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each inspection's timeline, with the penalty in effect after each event."""
    table_names = (
        "inspection",
        "violation",
        "violation_event",
        "accident",
        "accident_injury",
    )
    events = timeline.case_timeline(*read_tables(spark, data_dir, *table_names))
    return publish_table(events, make_temp_output_path(spark, "timeline"))


def arrival_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ID ranges of each nightly load's new inspections, including late arrivals."""
    versions = read_table(spark, data_dir, "inspection")
    return inspections.compute_arrival_ranges(versions, SCOPE, RANGES_PER_LOAD)


def export_inspections_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all inspection rows to CSV and read them back as a consumer would."""
    path = make_temp_output_path(spark, "export")
    write_csv(read_table(spark, data_dir, "inspection"), path)
    return read_csv(spark, path, DATASET_SCHEMAS["inspection"])


def export_narratives_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export narrative lines to CSV and read them back in byte ranges despite embedded newlines."""
    path = make_temp_output_path(spark, "export")
    table_name = "violation_gen_duty_std"
    write_csv(read_table(spark, data_dir, table_name), path)
    return read_csv(
        spark, path, DATASET_SCHEMAS[table_name], keep_empty_text=True, in_ranges=True
    )


def fill_missing_sentinel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inspections as strings with -1 for missing values, for consumers that expect it."""
    return fill_sentinel(read_table(spark, data_dir, "inspection"))


def bookmark_blind_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find what append mode misses: late-arriving inspections and updates to reported ones."""
    return inspections.bookmark_blind_spots(
        *_read_inspections_and_violations(spark, data_dir), SCOPE, EARLIER_REPORT_DAY
    )


def monthly_enforcement_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled monthly time series of inspections and violations per state."""
    return trends.compute_monthly_trend(
        *_read_inspections_and_violations(spark, data_dir)
    )


def industry_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare violation rates and penalties by industry and inspection type."""
    return trends.industry_comparison(
        *_read_inspections_and_violations(spark, data_dir)
    )


def approx_sites_reached(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct sites inspected per state from stored yearly sketches."""
    sketches = trends.site_sketches(read_table(spark, data_dir, "inspection"))
    return trends.estimate_distinct_sites(
        publish_table(sketches, make_temp_output_path(spark, "site-sketches"))
    )


def employer_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each employer's inspection, violation and injury history."""
    injuries = read_table(spark, data_dir, "accident_injury")
    return employers.employer_records(
        *_read_inspections_and_violations(spark, data_dir), injuries
    )


def employer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group related employers by linking inspections on shared names and mailing addresses."""
    return employers.group_related_employers(read_table(spark, data_dir, "inspection"))


def orphan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine orphan rows and summarize referential integrity across the record tables."""
    tables = _read_datasets(spark, data_dir)
    quarantine = publish_table(
        quality.find_orphan_rows(tables), make_temp_output_path(spark, "orphans")
    )
    return quality.summarize_referential_integrity(tables, quarantine)


def publication_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the publication lag of each record table by year."""
    return quality.publication_lag(_read_datasets(spark, data_dir))


def approx_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the record tables to detect corrupt or empty fields."""
    return quality.profile_tables(_read_datasets(spark, data_dir))


def _read_inspections_and_violations(
    spark: SparkSession, data_dir: str
) -> list[DataFrame]:
    return read_tables(spark, data_dir, "inspection", "violation")


def _read_datasets(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in DATASET_SCHEMAS}
