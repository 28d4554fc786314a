"""Queries that build the violations and inspections reports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, url_encode, when, year

from sitewarden.functions.citations import STATE_PREFIX
from sitewarden.functions.common import null_if_empty
from sitewarden.operators.joins import lookup_join
from sitewarden.plans.catalog import RULE_DETAILS, RULE_KEY, with_rule_text
from sitewarden.plans.citations import with_paragraph
from sitewarden.plans.inspections import (
    Scope,
    current_inspections,
    filter_by_inspections,
    filter_inspections_in_scope,
    with_violation_counts,
)
from sitewarden.plans.locations import LOCATION_COLUMNS
from sitewarden.plans.narratives import Narratives
from sitewarden.workspace import materialize_as_table

# Partition on copies of two columns, as a partition path cannot tell an empty string from null.
NATIONAL_PARTITION_COLUMNS = ("state", "year")


def violations_report(
    inspections: DataFrame,
    violations: DataFrame,
    lines: DataFrame,
    catalog: DataFrame,
    scope: Scope,
) -> DataFrame:
    """Return the violations in scope, each with its narrative, normalized code and rule.

    Both large inputs are filtered first, by pushing activity number ranges down to the scan and
    then by exact match, so no out-of-scope narrative is assembled and no such code is normalized.
    Narratives are joined last to avoid shuffling rows with their text attached.
    """
    in_range = scope.number_ranges(inspections)
    in_scope = materialize_as_table(
        filter_inspections_in_scope(inspections.filter(in_range), scope).select(
            "activity_nr"
        )
    )
    scoped_violations = filter_by_inspections(violations.filter(in_range), in_scope)
    with_rules = with_rule_text(
        with_paragraph(scoped_violations, state_prefix=scope.code_prefix), catalog
    )
    narratives = Narratives.cited_by(
        scoped_violations, filter_by_inspections(lines.filter(in_range), in_scope)
    )
    with_narratives = narratives.attached_to(with_rules)
    return with_narratives.select(
        *violations.columns, "line_text", RULE_KEY, *RULE_DETAILS
    )


def build_national_violations_report(
    inspections: DataFrame,
    violations: DataFrame,
    lines: DataFrame,
    catalog: DataFrame,
    rules_state: str,
    code_prefix: str = STATE_PREFIX,
) -> list[DataFrame]:
    """Build the report for all states and years. State rules apply only in ``rules_state``.

    Each returned DataFrame is sorted by ``NATIONAL_PARTITION_COLUMNS`` and can be written as is.
    The catalog has one row per rule regardless of record volume, so it is broadcast to the
    sorted rows. This avoids shuffling or sorting violations with their rule text attached.
    """
    partition_values = current_inspections(
        inspections, "site_state", "open_date"
    ).select(
        "activity_nr",
        "site_state",
        null_if_empty(url_encode("site_state")).alias("state"),
        year("open_date").alias("year"),
    )
    partition_values = materialize_as_table(partition_values)
    normalized = with_paragraph(violations, state_prefix=code_prefix)
    citations = normalized.select("activity_nr", "citation_id", RULE_KEY)
    rule_columns = ("source", "standard_title", "paragraph_text")
    joined = lookup_join(citations, partition_values, "activity_nr", "inner")
    rule_applies = (col("source") == "federal") | (col("site_state") == rules_state)
    columns = [
        "site_state",
        col("year").alias("open_year"),
        "activity_nr",
        "citation_id",
        RULE_KEY,
        "line_text",
        *[when(rule_applies, col(name)).alias(name) for name in rule_columns],
        *NATIONAL_PARTITION_COLUMNS,
    ]
    parts = Narratives.cited_by(violations, lines).sorted_into(
        joined, partition_values, NATIONAL_PARTITION_COLUMNS
    )
    return [
        with_rule_text(part, broadcast(catalog), *rule_columns).select(columns)
        for part in parts
    ]


def inspections_report(
    inspections: DataFrame,
    violations: DataFrame,
    inspection_keys: DataFrame | None = None,
) -> DataFrame:
    """Add violation counts to inspections already enriched by ``with_locations``.

    Violations are filtered to these inspections before counting. ``inspection_keys`` optionally
    supplies a cheaper DataFrame of the same inspections to filter by.
    """
    base_columns = [
        name for name in inspections.columns if name not in LOCATION_COLUMNS
    ]
    with_counts = with_violation_counts(
        inspections, filter_by_inspections(violations, inspection_keys or inspections)
    )
    return with_counts.select(*base_columns, "violations", *LOCATION_COLUMNS)


def diff_reports(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the inspections ``added``, ``removed`` or ``recounted`` between two reports."""
    before, after = (
        report.select("activity_nr", col("violations").alias(name))
        for report, name in ((old, "old_violations"), (new, "new_violations"))
    )
    change_type = (
        when(col("old_violations").isNull(), "added")
        .when(col("new_violations").isNull(), "removed")
        .when(col("old_violations") != col("new_violations"), "recounted")
    )
    changed = before.join(after, "activity_nr", "full").filter(change_type.isNotNull())
    return changed.select(
        "activity_nr",
        change_type.alias("change_type"),
        "old_violations",
        "new_violations",
    )
