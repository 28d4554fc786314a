"""Named queries on citations, their narratives and their penalties."""

from pyspark.sql import DataFrame, SparkSession

from sitewarden.plans import citations, narratives, patterns, penalties
from sitewarden.plans.catalog import union_rules
from sitewarden.queries.parameters import SEARCH_TERMS
from sitewarden.queries.rules import combine_catalogs
from sitewarden.sources.tables import read_table, read_tables


def normalize_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize raw citation codes to the format used by the rule catalogs."""
    codes = _read_violations(spark, data_dir).select(
        "activity_nr", "citation_id", "standard"
    )
    return citations.with_paragraph(codes)


def citation_code_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the catalog match rate for each citation code format."""
    return citations.summarize_code_formats(
        _read_violations(spark, data_dir), combine_catalogs(spark, data_dir)
    )


def legacy_citation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes that legacy reports mismatched or left unmatched by stripping zeros."""
    return citations.audit_legacy_codes(
        _read_violations(spark, data_dir), combine_catalogs(spark, data_dir)
    )


def rule_lookup_all_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each violation to every wording of its rule in the catalogs."""
    rules = union_rules(*read_tables(spark, data_dir, "standards", "state_standards"))
    return citations.join_all_matching_rules(_read_violations(spark, data_dir), rules)


def rule_lookup_nearest_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each violation to its paragraph text, falling back to the nearest parent paragraph."""
    return citations.match_nearest_rule(
        _read_violations(spark, data_dir), combine_catalogs(spark, data_dir)
    )


def unmatched_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find citation codes with no match in any catalog."""
    catalog = combine_catalogs(spark, data_dir)
    return citations.unmatched_citations(_read_violations(spark, data_dir), catalog)


def rule_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count citations of each catalog rule and its descendants."""
    return citations.rule_usage(
        _read_violations(spark, data_dir), combine_catalogs(spark, data_dir)
    )


def top_cited_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most cited sections in each state and year."""
    tables = read_tables(spark, data_dir, "inspection", "violation")
    return citations.top_cited_sections(*tables, combine_catalogs(spark, data_dir))


def citation_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up violations and penalties at each level of the rule hierarchy."""
    catalog = combine_catalogs(spark, data_dir)
    return citations.citation_rollup(_read_violations(spark, data_dir), catalog)


def co_cited_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of sections that are cited together, with their lift."""
    return patterns.find_co_cited_sections(_read_violations(spark, data_dir))


def frequent_section_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of any size among co-cited sections."""
    return patterns.find_frequent_section_sets(_read_violations(spark, data_dir))


def repeat_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sites that were cited again for the same section within five years."""
    return patterns.repeat_violations(
        *read_tables(spark, data_dir, "inspection", "violation")
    )


def abatement_follow_ups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and when sites were reinspected after a severe hazard's abatement deadline."""
    return patterns.abatement_follow_ups(
        *read_tables(spark, data_dir, "inspection", "violation")
    )


def reassemble_narratives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassemble each citation's narrative from its numbered lines."""
    return narratives.reassemble_narratives(_read_narrative_lines(spark, data_dir))


def narrative_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find narratives with data quality issues that make them unreliable to quote."""
    return narratives.narrative_defects(_read_narrative_lines(spark, data_dir))


def search_narratives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 narratives most relevant to the fall hazard search terms."""
    return narratives.search_narratives(
        _read_narrative_lines(spark, data_dir), SEARCH_TERMS
    )


def citation_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each citation's latest status and penalty reduction."""
    return penalties.citation_outcomes(read_table(spark, data_dir, "violation_event"))


def penalties_at_quarter_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the penalties in effect as of each quarter end."""
    return penalties.penalties_at_quarter_end(
        read_table(spark, data_dir, "violation_event")
    )


def approx_penalty_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate penalty quantiles by section and violation type."""
    return penalties.estimate_penalty_quantiles(_read_violations(spark, data_dir))


def _read_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "violation")


def _read_narrative_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "violation_gen_duty_std")
