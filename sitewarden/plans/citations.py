"""Match raw citation codes to the rule catalog and aggregate them along the rule hierarchy."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    grouping,
    lag,
    lit,
    posexplode,
    row_number,
    sequence,
    struct,
    when,
    year,
)

from sitewarden.functions.citations import (
    STATE_PREFIX,
    cited_section,
    classify_citation_format,
    enclosing_paragraphs,
    normalize_federal_citation,
    normalize_state_citation,
)
from sitewarden.functions.common import most_frequent, amount_or_zero, or_zero
from sitewarden.operators.columns import with_computed_columns
from sitewarden.operators.joins import lookup_join
from sitewarden.plans.catalog import RULE_KEY, with_rule_text, with_section_title
from sitewarden.plans.inspections import current_inspections
from sitewarden.workspace import materialize_as_table


def with_paragraph(
    violations: DataFrame,
    output_col: str = RULE_KEY,
    legacy_zeros: bool = False,
    state_prefix: str = STATE_PREFIX,
) -> DataFrame:
    """Add ``output_col`` with each row's ``standard`` normalized to the catalog format."""
    # A separate column avoids inlining the state normalization in every branch of the federal one.
    state_normalized = violations.withColumn(
        "_code", normalize_state_citation("standard", state_prefix)
    )
    paragraph = normalize_federal_citation("_code", legacy_zeros)
    return with_computed_columns(state_normalized, **{output_col: paragraph}).drop(
        "_code"
    )


def with_section(violations: DataFrame) -> DataFrame:
    """Add the cited ``section``, dropping violations that do not cite one."""
    return with_computed_columns(violations, section=cited_section("standard")).filter(
        col("section") != ""
    )


def get_cited_sections(violations: DataFrame) -> DataFrame:
    """Return the distinct pairs of inspection number and cited section."""
    linked_violations = violations.filter(col("activity_nr").isNotNull())
    return with_section(linked_violations).select("activity_nr", "section").distinct()


def summarize_code_formats(violations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute the catalog match rate per citation format, to show where cleaning helps most."""
    code_counts = with_paragraph(
        violations.groupBy("standard").agg(count("*").alias("rows"))
    )
    matched_count = F.sum(when(col("source").isNotNull(), col("rows")).otherwise(0))
    return (
        with_rule_text(code_counts, catalog, "source")
        .groupBy(classify_citation_format("standard").alias("shape"))
        .agg(
            F.sum("rows").alias("violations"),
            count("standard").alias("spellings"),
            matched_count.alias("matched_violations"),
            (matched_count / F.sum("rows")).alias("matched_share"),
            most_frequent("standard", "rows").alias("commonest_spelling"),
        )
    )


def audit_legacy_codes(violations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Report codes corrupted by stripping leading and trailing zeros, and the effect on lookups."""
    code_counts = violations.groupBy("standard").agg(count("*").alias("violations"))
    corrupted_codes = with_paragraph(
        with_paragraph(code_counts), "legacy_paragraph", legacy_zeros=True
    ).filter(col(RULE_KEY) != col("legacy_paragraph"))
    for paragraph_col, flag_col in (
        (RULE_KEY, "known"),
        ("legacy_paragraph", "legacy_known"),
    ):
        catalog_keys = catalog.select(
            col(RULE_KEY).alias(paragraph_col), lit(True).alias(flag_col)
        )
        corrupted_codes = lookup_join(corrupted_codes, catalog_keys, paragraph_col)
    effect = (
        when(col("legacy_known"), "wrong_rule")
        .when(col("known"), "lost_rule")
        .otherwise("no_rule")
    )
    return corrupted_codes.select(
        "standard", RULE_KEY, "legacy_paragraph", "violations", effect.alias("effect")
    )


def join_all_matching_rules(violations: DataFrame, rules: DataFrame) -> DataFrame:
    """Left join each violation to all ``rules`` with its paragraph, adding a ``match_count``."""
    match_counts = rules.groupBy(RULE_KEY).agg(count("*").alias("match_count"))
    rule_texts = lookup_join(
        rules.select(RULE_KEY, "source", "paragraph_text"), match_counts, RULE_KEY
    )
    citations = with_paragraph(violations).select(
        "activity_nr", "citation_id", RULE_KEY
    )
    return lookup_join(citations, rule_texts, RULE_KEY).withColumn(
        "match_count", or_zero("match_count")
    )


def match_nearest_rule(violations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Match each violation to its catalog paragraph, falling back to the nearest ancestor.

    The search runs once per distinct code rather than once per violation.
    """
    codes = with_paragraph(violations.select("standard").distinct())
    candidates = codes.select(
        "*",
        posexplode(enclosing_paragraphs(RULE_KEY)).alias(
            "levels_up", "matched_paragraph"
        ),
    )
    rules = catalog.select(
        col(RULE_KEY).alias("matched_paragraph"),
        "paragraph_text",
        lit(True).alias("known"),
    )
    match = when(
        col("known"), struct("levels_up", "matched_paragraph", "paragraph_text")
    )
    nearest_matches = materialize_as_table(
        lookup_join(candidates, rules, "matched_paragraph")
        .groupBy("standard", RULE_KEY)
        .agg(F.min(match).alias("match"))
    )
    return lookup_join(violations, nearest_matches, "standard").select(
        "activity_nr",
        "citation_id",
        RULE_KEY,
        "match.matched_paragraph",
        "match.levels_up",
        "match.paragraph_text",
    )


def unmatched_citations(violations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return cited paragraphs missing from the catalog, with counts and issuance date ranges."""
    unmatched = lookup_join(
        with_paragraph(violations), catalog.select(RULE_KEY), RULE_KEY, "left_anti"
    )
    partial_aggregates = unmatched.groupingSets(
        [(RULE_KEY, "standard"), (RULE_KEY, "activity_nr")],
        RULE_KEY,
        "standard",
        "activity_nr",
    ).agg(
        (grouping("standard") == 0).alias("by_spelling"),
        count("*").alias("rows"),
        F.min("issuance_date").alias("first_issued"),
        F.max("issuance_date").alias("last_issued"),
    )
    return partial_aggregates.groupBy(RULE_KEY).agg(
        F.sum(when(col("by_spelling"), col("rows"))).alias("violations"),
        count("activity_nr").alias("inspections"),
        count("standard").alias("spellings"),
        most_frequent("standard", "rows").alias("commonest_spelling"),
        F.min("first_issued").alias("first_issued"),
        F.max("last_issued").alias("last_issued"),
    )


def rule_usage(violations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count the citations of every catalog rule, both direct and including its descendants."""
    rules = catalog.select(RULE_KEY)
    exploded_citations = with_paragraph(violations, "cited").select(
        "activity_nr",
        "issuance_date",
        posexplode(enclosing_paragraphs("cited")).alias("levels_up", RULE_KEY),
    )
    usage = exploded_citations.groupBy(RULE_KEY).agg(
        count_if(col("levels_up") == 0).alias("direct_violations"),
        count("*").alias("total_violations"),
        count_distinct("activity_nr").alias("inspections"),
        F.max("issuance_date").alias("last_issued"),
    )
    count_cols = map(or_zero, ("direct_violations", "total_violations", "inspections"))
    return rules.join(usage, RULE_KEY, "left").select(
        RULE_KEY, *count_cols, "last_issued"
    )


def top_cited_sections(
    inspections: DataFrame, violations: DataFrame, catalog: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` most cited sections per state and year, with their violation share."""
    group_keys = ["site_state", "open_year"]
    inspection_dims = (
        current_inspections(inspections, "site_state", "open_date")
        .select("activity_nr", "site_state", year("open_date").alias("open_year"))
        .dropna()
    )
    citations = with_section(violations).select("activity_nr", "section")
    section_counts = (
        lookup_join(citations, inspection_dims, "activity_nr", "inner")
        .groupBy(*group_keys, "section")
        .agg(count("*").alias("violations"))
    )
    group_totals = section_counts.groupBy(*group_keys).agg(
        F.sum("violations").alias("total")
    )
    rank_window = Window.partitionBy(*group_keys).orderBy(desc("violations"), "section")
    top_sections = section_counts.withColumn(
        "place", row_number().over(rank_window)
    ).filter(col("place") <= top_n)
    return with_section_title(
        top_sections.join(group_totals, group_keys), catalog
    ).select(
        *group_keys,
        "place",
        "section",
        "standard_title",
        "violations",
        (col("violations") / col("total")).alias("share"),
    )


def citation_rollup(violations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Roll up totals by section, subpart, part, source and overall; ``depth`` gives the level.

    A rollup with a distinct count would shuffle every row five times. Instead, each inspection's
    sections (bounded by the catalog size) are sorted, and each row is tagged with the first level
    at which it differs from the previous row. From that depth on, the row is the inspection's first
    occurrence in its group, so distinct counts reduce to sums.
    """
    levels = ["source", "part_number", "subpart", "standard_number"]
    measures = [F.sum(name).alias(name) for name in ("violations", "penalty")]
    inspection_sections = (
        with_rule_text(with_paragraph(violations), catalog, *levels)
        .fillna({"source": "unmatched"})
        .groupBy(*levels, "activity_nr")
        .agg(count("*").alias("violations"), F.sum("current_penalty").alias("penalty"))
    )
    previous_section = lag(struct(*levels)).over(
        Window.partitionBy("activity_nr").orderBy(*levels)
    )
    new_from_depth = when(col("before").isNull(), 0)
    for depth, level in enumerate(levels, start=1):
        level_changed = ~col("before")[level].eqNullSafe(col(level))
        new_from_depth = new_from_depth.when(level_changed, depth)
    partial_aggregates = (
        inspection_sections.withColumn("before", previous_section)
        .groupBy(*levels, new_from_depth.alias("new_from_depth"))
        .agg(*measures, count("activity_nr").alias("inspections"))
        .withColumn("depth", explode(sequence(lit(0), lit(len(levels)))))
    )
    # A row of zeros guarantees a grand total even when there are no violations.
    zero_cols = [lit(0).alias(name) for name in ("depth", "violations")]
    partial_aggregates = partial_aggregates.unionByName(
        violations.sparkSession.range(1).select(zero_cols), True
    )
    depth = col("depth")
    grouping_cols = [
        when(depth > index, col(level)).alias(level)
        for index, level in enumerate(levels)
    ]
    first_occurrences = when(
        depth >= col("new_from_depth"), col("inspections")
    ).otherwise(0)
    return partial_aggregates.groupBy(depth, *grouping_cols).agg(
        F.sum("violations").alias("violations"),
        F.sum(first_occurrences).alias("inspections"),
        amount_or_zero(F.sum("penalty")).alias("penalty"),
    )
