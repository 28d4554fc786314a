"""Named queries that publish the violations and inspections reports."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from sitewarden.jobs.catalogs import publish_catalogs, refresh_catalog
from sitewarden.jobs.consolidation import consolidate
from sitewarden.jobs.inspections_report import (
    InspectionsRun,
    ReportState,
    publish_inspections_report,
    state_folder,
)
from sitewarden.jobs.nightly import run_nightly
from sitewarden.jobs.report_updates import (
    update_inspections_report,
    update_violations_report,
)
from sitewarden.jobs.state_reports import RECORD_TABLES, publish_state_reports
from sitewarden.jobs.vacuum import vacuum
from sitewarden.jobs.violations_report import (
    publish_national_report,
    publish_violations_report,
)
from sitewarden.plans.catalog import combine_catalogs, select_catalog_columns
from sitewarden.plans.inspections import loaded_before
from sitewarden.plans.reports import diff_reports
from sitewarden.queries.parameters import (
    EARLIER_REPORT_DAY,
    INDEX_URL,
    RECOVERY_DRILL_DAYS,
    RUN_DATE,
    SCOPE,
    SCOPES,
    STATE_SITE,
)
from sitewarden.sources.csv_files import read_csv
from sitewarden.sources.editions import VersionedExport
from sitewarden.sources.tables import get_lookup_table, read_validated_tables
from sitewarden.workspace import make_temp_output_path, run_concurrently

CATALOGS = ("standards", "state_standards")
INSPECTION_INPUTS = ("inspection", "violation", "gazetteer")


def violations_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one state's recent violations, each with its narrative, normalized code and rule."""
    tables = read_validated_tables(spark, data_dir, *RECORD_TABLES)
    catalog = combine_catalogs(*read_validated_tables(spark, data_dir, *CATALOGS))
    return publish_violations_report(
        *tables, catalog, make_temp_output_path(spark, "reports"), SCOPE
    )


def violations_report_from_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build catalog files from the rule pages, then use them to publish the violations report."""
    output_dir = make_temp_output_path(spark, "reports")
    pages, *tables = read_validated_tables(
        spark, data_dir, "rule_pages", *RECORD_TABLES
    )
    catalog = publish_catalogs(pages, output_dir, INDEX_URL, STATE_SITE)
    return publish_violations_report(*tables, catalog, output_dir, SCOPE)


def violations_report_all_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the national violations report, partitioned by state and year."""
    tables = read_validated_tables(spark, data_dir, *RECORD_TABLES)
    catalog = combine_catalogs(*read_validated_tables(spark, data_dir, *CATALOGS))
    return publish_national_report(
        *tables, catalog, make_temp_output_path(spark, "reports"), SCOPE.state
    )


def inspections_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a state's first report of recent inspections with violation counts and locations."""
    inputs = read_validated_tables(spark, data_dir, *INSPECTION_INPUTS)
    return publish_inspections_report(
        *inputs, make_temp_output_path(spark, "reports"), SCOPE
    )


def inspections_report_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows appended by an incremental run, with the previous and new bookmarks."""
    inputs = read_validated_tables(spark, data_dir, *INSPECTION_INPUTS)
    output_dir = make_temp_output_path(spark, "reports")
    state = ReportState(spark, output_dir, SCOPE)

    publish_inspections_report(
        *_get_inputs_as_of(EARLIER_REPORT_DAY, *inputs), output_dir, SCOPE
    )
    previous_bookmark = state.bookmark()
    report = publish_inspections_report(*inputs, output_dir, SCOPE)
    return report.withColumns(
        {
            "previous_top": lit(previous_bookmark).cast("long"),
            "new_top": lit(state.bookmark()).cast("long"),
        }
    )


def inspections_report_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location store after three runs, simulating a failure and retry of the second."""
    inputs = read_validated_tables(spark, data_dir, *INSPECTION_INPUTS)
    output_dir = make_temp_output_path(spark, "reports")
    first_inputs, second_inputs = (
        _get_inputs_as_of(day, *inputs) for day in RECOVERY_DRILL_DAYS
    )

    publish_inspections_report(*first_inputs, output_dir, SCOPE)
    InspectionsRun(*second_inputs, output_dir, SCOPE).store_locations()
    publish_inspections_report(*second_inputs, output_dir, SCOPE)
    publish_inspections_report(*inputs, output_dir, SCOPE)
    return (
        ReportState(spark, output_dir, SCOPE)
        .locations.read()
        .drop("load_month", "geometry")
    )


def state_run_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run history after two runs each for two states sharing an output directory."""
    inputs = read_validated_tables(spark, data_dir, *INSPECTION_INPUTS)
    output_dir = make_temp_output_path(spark, "reports")
    for run_inputs in (_get_inputs_as_of(EARLIER_REPORT_DAY, *inputs), inputs):
        publish = partial(publish_inspections_report, *run_inputs, output_dir)
        run_concurrently(spark, [partial(publish, scope) for scope in SCOPES])
    return reduce(
        DataFrame.union,
        [ReportState(spark, output_dir, scope).runs() for scope in SCOPES],
    )


def report_edition_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the two latest versions of the full inspections report."""
    inputs = read_validated_tables(spark, data_dir, *INSPECTION_INPUTS)
    output_dir = make_temp_output_path(spark, "reports")
    for run_inputs in (_get_inputs_as_of(EARLIER_REPORT_DAY, *inputs), inputs):
        schema = publish_inspections_report(
            *run_inputs, output_dir, SCOPE, append=False
        ).schema
    export = VersionedExport(
        spark, f"{state_folder(output_dir, SCOPE.state)}/inspections_report"
    )
    return diff_reports(
        *[read_csv(spark, path, schema) for path in export.editions()[-2:]]
    )


def inspections_report_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incremental updates to the inspections report, including rows below its bookmark."""
    inputs = read_validated_tables(spark, data_dir, *INSPECTION_INPUTS)
    output_dir = make_temp_output_path(spark, "reports")
    update_inspections_report(
        *_get_inputs_as_of(EARLIER_REPORT_DAY, *inputs), output_dir, SCOPE
    )
    return update_inspections_report(*inputs, output_dir, SCOPE).drop("run_nr")


def violations_report_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incremental violations report updates, including late-arriving narrative lines."""
    tables = read_validated_tables(spark, data_dir, *RECORD_TABLES)
    catalog = combine_catalogs(*read_validated_tables(spark, data_dir, *CATALOGS))
    output_dir = make_temp_output_path(spark, "reports")
    earlier_tables = [df.filter(loaded_before(EARLIER_REPORT_DAY)) for df in tables]
    update_violations_report(*earlier_tables, catalog, output_dir, SCOPE)
    return update_violations_report(*tables, catalog, output_dir, SCOPE).drop("run_nr")


def reports_from_stored_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both reports for two states from the stored outputs of upstream jobs."""
    table_names = ("rule_pages", "landed_archives", "gazetteer", *CATALOGS)
    pages, archives, gazetteer, *stored_catalogs = read_validated_tables(
        spark, data_dir, *table_names
    )
    output_dir = make_temp_output_path(spark, "jobs")
    lookup = get_lookup_table(spark, output_dir)

    def refresh_rules() -> None:
        lookup.replace(select_catalog_columns(combine_catalogs(*stored_catalogs)))
        refresh_catalog(pages, output_dir, INDEX_URL, STATE_SITE)

    run_concurrently(
        spark, [refresh_rules, partial(consolidate, archives, output_dir, RUN_DATE)]
    )
    tables = read_validated_tables(spark, output_dir, *RECORD_TABLES)
    reports = publish_state_reports(
        *tables, lookup.read(), gazetteer, output_dir, SCOPES
    )
    vacuum(spark, output_dir)
    return reduce(
        DataFrame.union, [state_reports.side_by_side() for state_reports in reports]
    )


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full nightly job and return coverage metrics for each reported inspection."""
    inputs = read_validated_tables(
        spark, data_dir, "landed_archives", *CATALOGS, "gazetteer"
    )
    return run_nightly(
        *inputs, make_temp_output_path(spark, "nightly"), RUN_DATE, SCOPE
    ).coverage()


def _get_inputs_as_of(
    day: date, inspections: DataFrame, violations: DataFrame, gazetteer: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        inspections.filter(loaded_before(day)),
        violations.filter(loaded_before(day)),
        gazetteer,
    )
