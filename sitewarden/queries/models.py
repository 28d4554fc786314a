"""Named queries that fit a model and apply it."""

from pyspark.sql import DataFrame, SparkSession

from sitewarden.models import employer_names, hazards, outcomes, sections
from sitewarden.queries.parameters import (
    CITATIONS_TRAINED_BEFORE,
    INSPECTIONS_TRAINED_THROUGH,
)
from sitewarden.queries.rules import combine_catalogs
from sitewarden.sources.tables import read_table, read_tables


def predict_violation_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each recent inspection finds a violation."""
    tables = read_tables(spark, data_dir, "inspection", "violation")
    return outcomes.predict_violation_found(*tables, INSPECTIONS_TRAINED_THROUGH)


def predict_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the typical penalty for each recent citation to help identify outliers."""
    tables = read_tables(spark, data_dir, "violation", "inspection")
    return outcomes.predict_penalty(*tables, CITATIONS_TRAINED_BEFORE)


def predict_cited_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and actual cited section for each recent narrative."""
    tables = read_tables(spark, data_dir, "violation", "violation_gen_duty_std")
    catalog = combine_catalogs(spark, data_dir)
    return sections.predict_cited_section(*tables, catalog, CITATIONS_TRAINED_BEFORE)


def suggest_rules_for_general_duty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest three catalog paragraphs per general-duty citation by narrative similarity."""
    tables = read_tables(spark, data_dir, "violation", "violation_gen_duty_std")
    return sections.suggest_rules_for_general_duty(
        *tables, combine_catalogs(spark, data_dir)
    )


def accident_hazard_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each accident to a hazard topic cluster."""
    return hazards.cluster_hazard_topics(
        *read_tables(spark, data_dir, "accident", "accident_abstract")
    )


def resolve_employer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each employer name variant to its canonical employer."""
    return employer_names.resolve_employer_names(
        read_table(spark, data_dir, "inspection")
    )
