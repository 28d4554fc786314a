"""The rule catalog: a single lookup table combining federal and state rules."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from sitewarden.operators.joins import lookup_join
from sitewarden.schemas import CATALOG_SCHEMA

RULE_KEY = "standard_paragraph"
RULE_DETAILS = [name for name in CATALOG_SCHEMA.names if name != RULE_KEY]


def select_catalog_columns(rules: DataFrame) -> DataFrame:
    """Select the eight catalog columns in schema order, filling missing columns with null."""
    null_string = lit(None).cast("string")
    return rules.select(
        [
            name if name in rules.columns else null_string.alias(name)
            for name in CATALOG_SCHEMA.names
        ]
    )


def union_rules(federal_rules: DataFrame, state_rules: DataFrame) -> DataFrame:
    """Union both catalogs, adding ``source`` and dropping null keys. Duplicate keys are kept."""
    return (
        select_catalog_columns(federal_rules)
        .withColumn("source", lit("federal"))
        .unionByName(
            select_catalog_columns(state_rules).withColumn("source", lit("state"))
        )
        .filter(col(RULE_KEY).isNotNull())
    )


def combine_catalogs(federal_rules: DataFrame, state_rules: DataFrame) -> DataFrame:
    """Merge both catalogs and deduplicate by rule key, so that lookups never fan out violations.

    Federal rows take precedence, then rows with text, then the smallest by the remaining columns.
    ``candidates`` is the number of rows for the key before deduplication.
    """
    sort_key = struct(
        (col("source") != "federal").alias("not_federal"),
        col("paragraph_text").isNull().alias("no_text"),
        *RULE_DETAILS,
        "source",
    )
    return (
        union_rules(federal_rules, state_rules)
        .groupBy(RULE_KEY)
        .agg(F.min(sort_key).alias("winner"), count("*").alias("candidates"))
        .select(RULE_KEY, "winner.*", "candidates")
        .select(*CATALOG_SCHEMA.names, "source", "candidates")
    )


def with_rule_text(df: DataFrame, catalog: DataFrame, *detail_cols: str) -> DataFrame:
    """Add the catalog's ``detail_cols`` (by default all) by exact paragraph; null if unmatched."""
    return lookup_join(
        df, catalog.select(RULE_KEY, *(detail_cols or RULE_DETAILS)), RULE_KEY
    )


def with_section_title(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add the ``standard_title`` of each row's ``section``; null if unmatched."""
    titles = catalog.select(col(RULE_KEY).alias("section"), "standard_title")
    return lookup_join(df, titles, "section")
