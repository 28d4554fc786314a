"""Nightly job that consolidates landed archives into tables and publishes both reports."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from sitewarden.functions.common import or_zero
from sitewarden.jobs.consolidation import consolidate
from sitewarden.jobs.state_reports import RECORD_TABLES, publish_state_reports
from sitewarden.jobs.vacuum import vacuum
from sitewarden.plans.catalog import combine_catalogs, with_rule_text
from sitewarden.plans.inspections import Scope
from sitewarden.sources.consolidated import ConsolidatedTables
from sitewarden.sources.snapshots import DEFAULT_LAYOUT, ArchiveLayout
from sitewarden.sources.tables import validate_inputs


@dataclass(frozen=True)
class NightlyResult:
    """Outputs of one nightly run."""

    load_log: DataFrame
    violations_report: DataFrame
    inspections_report: DataFrame
    catalog: DataFrame

    def coverage(self) -> DataFrame:
        """Count violations with a narrative and with a matched rule, per reported inspection."""
        coverage_counts = (
            with_rule_text(self.violations_report, self.catalog, "source")
            .groupBy("activity_nr")
            .agg(
                count("*").alias("report_rows"),
                count("line_text").alias("with_narrative"),
                count("source").alias("with_rule"),
            )
        )
        count_columns = map(or_zero, ("report_rows", "with_narrative", "with_rule"))
        return self.inspections_report.join(
            coverage_counts, "activity_nr", "left"
        ).select("activity_nr", "open_date", "violations", "lon", "lat", *count_columns)


def run_nightly(
    files: DataFrame,
    standards: DataFrame,
    state_standards: DataFrame,
    gazetteer: DataFrame,
    output_dir: str,
    run_date: date,
    scope: Scope,
    full_history: bool = False,
    append: bool = False,
    layout: ArchiveLayout = DEFAULT_LAYOUT,
) -> NightlyResult:
    """Consolidate the snapshots for ``run_date`` and publish both reports from the result.

    Nothing is written unless all inputs are valid. The two reports are built concurrently, and the
    bookmark advances only after both are published. The job is safe to retry after an interruption
    at any point. With ``append``, the inspections report includes only inspections above the
    bookmark. A successful run ends with a :func:`vacuum` of the tables.
    """
    validate_inputs(
        standards=standards, state_standards=state_standards, gazetteer=gazetteer
    )
    load_log = consolidate(files, output_dir, run_date, full_history, layout)

    records = map(
        ConsolidatedTables(files.sparkSession, output_dir).as_input, RECORD_TABLES
    )
    catalog = combine_catalogs(standards, state_standards)
    [reports] = publish_state_reports(
        *records, catalog, gazetteer, output_dir, [scope], append
    )
    vacuum(files.sparkSession, output_dir)
    return NightlyResult(load_log, reports.violations, reports.inspections, catalog)
