"""Named queries on accidents."""

from pyspark.sql import DataFrame, SparkSession

from sitewarden.plans import accidents
from sitewarden.queries.rules import combine_catalogs
from sitewarden.sources.csv_files import publish_csv
from sitewarden.sources.tables import read_table, read_tables
from sitewarden.workspace import make_temp_output_path


def accidents_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a CSV report with one human-readable record per accident."""
    table_names = ("accident", "accident_abstract", "accident_injury", "violation")
    report = accidents.accidents_report(*read_tables(spark, data_dir, *table_names))
    return publish_csv(report, make_temp_output_path(spark, "accidents"))


def injury_toll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count injuries, fatalities and fatalities without a citation by state, sector and year."""
    table_names = ("accident", "accident_injury", "inspection", "violation")
    return accidents.injury_toll(*read_tables(spark, data_dir, *table_names))


def accident_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fatality rate for each accident keyword."""
    return accidents.compute_keyword_fatality_rates(
        read_table(spark, data_dir, "accident")
    )


def sections_cited_after_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each section's citations after a worker fatality with its total citations."""
    tables = read_tables(spark, data_dir, "violation", "accident_injury")
    return accidents.sections_cited_after_deaths(
        *tables, combine_catalogs(spark, data_dir)
    )


def last_inspection_before_accident(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest prior inspection of each accident's site, with its findings."""
    table_names = ("accident", "accident_injury", "inspection", "violation")
    return accidents.last_inspection_before_accident(
        *read_tables(spark, data_dir, *table_names)
    )
