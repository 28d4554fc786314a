"""Summarize employer inspection history and group related employers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, count_distinct, lit

from sitewarden.functions.common import most_frequent, amount_or_zero
from sitewarden.functions.text import name_key
from sitewarden.operators.columns import with_computed_columns
from sitewarden.operators.components import connected_components
from sitewarden.operators.joins import lookup_join
from sitewarden.plans.accidents import get_fatal_inspections
from sitewarden.plans.citations import with_section
from sitewarden.plans.inspections import current_inspections, with_violation_counts
from sitewarden.plans.locations import build_site_addresses
from sitewarden.workspace import materialize


def employer_records(
    inspections: DataFrame, violations: DataFrame, injuries: DataFrame
) -> DataFrame:
    """Aggregate inspections, sites, violations, penalties and fatality inspections per employer.

    The result also has each employer's latest inspection date and most cited section.
    """
    employer_inspections = materialize(
        with_computed_columns(
            build_site_addresses(inspections, "estab_name", "open_date"),
            employer_key=name_key("estab_name"),
        )
        .filter(col("employer_key").isNotNull())
        .select("activity_nr", "employer_key", "address_key", "open_date")
    )
    employer_totals = (
        with_violation_counts(employer_inspections, violations)
        .join(get_fatal_inspections(injuries), "activity_nr", "left")
        .groupBy("employer_key")
        .agg(
            count("*").alias("inspections"),
            count_distinct("address_key").alias("sites"),
            F.sum("violations").alias("violations"),
            amount_or_zero(F.sum("penalty")).alias("penalty"),
            count("fatal").alias("fatal_inspections"),
            F.max("open_date").alias("last_opened"),
        )
    )
    top_sections = (
        lookup_join(
            with_section(violations), employer_inspections, "activity_nr", "inner"
        )
        .groupBy("employer_key", "section")
        .count()
        .groupBy("employer_key")
        .agg(most_frequent("section", "count").alias("top_section"))
    )
    return employer_totals.join(top_sections, "employer_key", "left")


def group_related_employers(inspections: DataFrame) -> DataFrame:
    """Assign each inspection to an employer group linked by shared names and mailing addresses.

    Groups are the connected components of a graph whose nodes are names and addresses rather than
    inspections, so any number of inspections with the same name and address add only one edge.
    """
    match_keys = materialize(
        current_inspections(inspections, "estab_name", "mail_address").select(
            "activity_nr",
            concat(lit("name "), name_key("estab_name")).alias("name"),
            concat(lit("mail "), name_key("mail_address")).alias("mail"),
        )
    )
    components = connected_components(match_keys.select("name", "mail").distinct())
    nodes = match_keys.select(
        "activity_nr",
        coalesce("name", "mail", col("activity_nr").cast("string")).alias("node"),
    )
    group_members = materialize(
        lookup_join(nodes, components, "node").select(
            "activity_nr", coalesce("component", "node").alias("family")
        )
    )
    groups = group_members.groupBy("family").agg(
        F.min("activity_nr").alias("group_id"), count("*").alias("group_size")
    )
    return lookup_join(group_members, groups, "family").drop("family")
