"""Publish the violations and inspections reports for any number of states, one directory each."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from sitewarden.functions.common import null_if_empty
from sitewarden.jobs.inspections_report import InspectionsRun
from sitewarden.jobs.violations_report import publish_violations_report
from sitewarden.operators.joins import lookup_join
from sitewarden.operators.keys import build_key_range_filter
from sitewarden.plans.catalog import RULE_KEY
from sitewarden.plans.inspections import Scope, filter_by_inspections
from sitewarden.sources.tables import InputError, validate_inputs
from sitewarden.workspace import Stage, run_concurrently, staging_area

RECORD_TABLES = ("inspection", "violation", "violation_gen_duty_std")


@dataclass(frozen=True)
class StateReports:
    """A state's violations and inspections reports, read back from the published files."""

    violations: DataFrame
    inspections: DataFrame

    def side_by_side(self) -> DataFrame:
        """Join violations to their inspections, adding one row per inspection without violations.

        Fields outside the consolidated tables' schemas are returned as ``inspection_extras`` and
        ``violation_extras``. Empty strings become null, as they do in most CSV readers.
        """
        inspection_extras = col("extra_fields").alias("inspection_extras")
        inspections = self.inspections.select(
            "site_state", "activity_nr", "violations", "lon", "lat", inspection_extras
        )
        text_columns = (
            "citation_id",
            "standard",
            RULE_KEY,
            "line_text",
            "standard_title",
        )
        violations = self.violations.select(
            "activity_nr",
            *[
                null_if_empty(name).alias(name)
                for name in (*text_columns, "paragraph_text")
            ],
            col("extra_fields").alias("violation_extras"),
        )
        # An outer join from the inspections could not split the violations of a skewed key.
        unmatched = inspections.join(
            violations.select("activity_nr").distinct(), "activity_nr", "left_anti"
        )
        return unmatched.select(inspections.columns).unionByName(
            lookup_join(violations, inspections, "activity_nr"),
            allowMissingColumns=True,
        )


def publish_state_reports(
    inspections: DataFrame,
    violations: DataFrame,
    lines: DataFrame,
    catalog: DataFrame,
    gazetteer: DataFrame,
    output_dir: str,
    scopes: Sequence[Scope],
    append: bool = False,
) -> list[StateReports]:
    """Publish both reports for each scope. No state's run reads or modifies another's files.

    States run concurrently, and a state's bookmark advances only after both its reports are
    published. With ``append``, an inspections report includes only inspections above its bookmark.
    The nationwide violations and narratives are scanned once, regardless of the number of states.
    """
    if len({scope.state for scope in scopes}) < len(scopes):
        raise InputError("a state can be reported only once in a run")
    records = [inspections, violations, lines]
    records_by_table = dict(zip(RECORD_TABLES, records, strict=True))
    validate_inputs(**records_by_table, standards=catalog, gazetteer=gazetteer)
    spark = inspections.sparkSession
    with staging_area(spark, "reports") as stage:
        if len(scopes) > 1:
            records, catalog = _filter_to_scopes(scopes, records, stage), stage(catalog)
        publish = partial(
            _publish_reports_for_scope, *records, catalog, gazetteer, output_dir, append
        )
        return run_concurrently(spark, [partial(publish, scope) for scope in scopes])


def _filter_to_scopes(
    scopes: Sequence[Scope], records: list[DataFrame], stage: Stage
) -> list[DataFrame]:
    """Stage and return all records of inspections that have a version in any of the scopes."""
    in_any_scope = reduce(or_, [scope.holds() for scope in scopes])
    inspection_keys = stage(
        records[0].filter(in_any_scope).select("activity_nr").distinct()
    )
    range_filter = build_key_range_filter(inspection_keys, "activity_nr")
    filtered_records = [
        filter_by_inspections(df.filter(range_filter), inspection_keys)
        for df in records
    ]
    return run_concurrently(
        inspection_keys.sparkSession, [partial(stage, df) for df in filtered_records]
    )


def _publish_reports_for_scope(
    inspections: DataFrame,
    violations: DataFrame,
    lines: DataFrame,
    catalog: DataFrame,
    gazetteer: DataFrame,
    output_dir: str,
    append: bool,
    scope: Scope,
) -> StateReports:
    def publish_violations() -> DataFrame:
        return publish_violations_report(
            inspections, violations, lines, catalog, output_dir, scope
        )

    def publish_inspections() -> tuple[InspectionsRun, DataFrame]:
        run = InspectionsRun(
            inspections, violations, gazetteer, output_dir, scope, append
        )
        run.store_locations()
        return run, run.write_report()

    spark = inspections.sparkSession
    violations_report, (run, inspections_report) = run_concurrently(
        spark, [publish_violations, publish_inspections]
    )
    run.advance_bookmark()
    return StateReports(violations_report, inspections_report)
