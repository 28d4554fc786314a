"""Publish the state and national violations reports."""

from pyspark.sql import DataFrame

from sitewarden.functions.citations import STATE_PREFIX
from sitewarden.jobs.inspections_report import state_folder
from sitewarden.plans.inspections import Scope
from sitewarden.plans.reports import (
    NATIONAL_PARTITION_COLUMNS,
    build_national_violations_report,
    violations_report,
)
from sitewarden.sources.csv_files import publish_csv
from sitewarden.sources.tables import validate_inputs, publish_table


def publish_violations_report(
    inspections: DataFrame,
    violations: DataFrame,
    lines: DataFrame,
    catalog: DataFrame,
    output_dir: str,
    scope: Scope,
) -> DataFrame:
    """Replace the state's CSV export ``violations_report`` and return its rows."""
    _validate_inputs(inspections, violations, lines, catalog)
    report = violations_report(inspections, violations, lines, catalog, scope)
    return publish_csv(
        report, f"{state_folder(output_dir, scope.state)}/violations_report"
    )


def publish_national_report(
    inspections: DataFrame,
    violations: DataFrame,
    lines: DataFrame,
    catalog: DataFrame,
    output_dir: str,
    rules_state: str,
    code_prefix: str = STATE_PREFIX,
) -> DataFrame:
    """Replace ``national_report``, partitioned by state and year, and return its rows."""
    inputs = inspections, violations, lines, catalog
    _validate_inputs(*inputs)
    report = build_national_violations_report(*inputs, rules_state, code_prefix)
    published_report = publish_table(
        report, f"{output_dir}/national_report", NATIONAL_PARTITION_COLUMNS
    )
    return published_report.drop(*NATIONAL_PARTITION_COLUMNS)


def _validate_inputs(
    inspections: DataFrame, violations: DataFrame, lines: DataFrame, catalog: DataFrame
) -> None:
    validate_inputs(
        inspection=inspections,
        violation=violations,
        violation_gen_duty_std=lines,
        standards=catalog,
    )
