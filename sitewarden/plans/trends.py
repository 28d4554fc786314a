"""Enforcement trends over time and across industries."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    coalesce,
    col,
    count,
    explode,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lead,
    lit,
    months_between,
    sequence,
    struct,
    substring,
    trunc,
    try_divide,
    when,
    year,
)

from sitewarden.operators.joins import lookup_join
from sitewarden.operators.keys import has_crowded_key
from sitewarden.operators.sequences import in_sequence
from sitewarden.plans.inspections import current_inspections, with_violation_counts
from sitewarden.plans.locations import get_inspected_sites
from sitewarden.workspace import materialize

# 2**14 registers give a standard error of 0.8% and use at most 16 KiB per sketch.
SKETCH_PRECISION = 14


def compute_monthly_trend(inspections: DataFrame, violations: DataFrame) -> DataFrame:
    """Compute monthly inspection and violation counts per state, with rolling 12-month metrics.

    Gaps in each state's series are filled with zeros.
    """
    dated = current_inspections(inspections, "site_state", "open_date").dropna()
    monthly_counts = (
        with_violation_counts(dated, violations)
        .groupBy("site_state", trunc("open_date", "month").alias("month_start"))
        .agg(count("*").alias("inspections"), F.sum("violations").alias("violations"))
    )
    month_window = Window.partitionBy("site_state").orderBy("month_start")
    months_to_next = months_between(
        lead("month_start").over(month_window), "month_start"
    ).cast("int")
    gap_filled = (
        monthly_counts.withColumn("span", coalesce(months_to_next, lit(1)))
        .withColumn("step", explode(sequence(lit(0), col("span") - 1)))
        .select(
            "site_state",
            add_months("month_start", col("step")).alias("month_start"),
            *[
                when(col("step") == 0, col(name)).otherwise(0).alias(name)
                for name in ("inspections", "violations")
            ],
        )
    )
    rolling_window = month_window.rowsBetween(-11, 0)
    inspections_12m = F.sum("inspections").over(rolling_window)
    return gap_filled.withColumns(
        {
            "inspections_12m": inspections_12m,
            "violations_per_inspection_12m": try_divide(
                F.sum("violations").over(rolling_window), inspections_12m
            ),
            "inspections_year_before": lag("inspections", 12).over(month_window),
        }
    )


def industry_comparison(inspections: DataFrame, violations: DataFrame) -> DataFrame:
    """Compute the citation rate and median penalty by sector and inspection type.

    The median is exact. Spark's built-in median collects all of a group's values in one task, so
    this counts each distinct value and finds the middle ranks with a distributed running total.
    """
    current = current_inspections(inspections, "naics_code", "insp_type")
    outcomes = (
        with_violation_counts(current, violations)
        .groupBy(
            substring("naics_code", 1, 2).alias("sector"),
            "insp_type",
            when(col("violations") > 0, col("penalty")).alias("penalty"),
        )
        .agg(count("*").alias("inspections"), F.sum("violations").alias("violations"))
    )
    grouping_sets = {
        "both": ("sector", "insp_type"),
        "sector": ("sector",),
        "type": ("insp_type",),
        "all": (),
    }
    group_keys = [
        struct(
            lit(breakdown).alias("breakdown"),
            *[
                when(lit(name in dimensions), col(name)).alias(name)
                for name in grouping_sets["both"]
            ],
        )
        for breakdown, dimensions in grouping_sets.items()
    ]
    penalty_counts = materialize(
        outcomes.withColumn("group", explode(array(*group_keys)))
        .groupBy("group", "penalty")
        .agg(
            F.sum("inspections").alias("inspections"),
            F.sum("violations").alias("violations"),
        )
    )
    totals = penalty_counts.groupBy("group").agg(
        F.sum("inspections").alias("total"),
        F.sum(when(col("penalty").isNull(), 0).otherwise(col("inspections"))).alias(
            "cited"
        ),
        F.sum("violations").alias("violations"),
    )
    return totals.join(
        _compute_median_penalties(penalty_counts, totals), "group", "left"
    ).select(
        "group.*",
        col("total").alias("inspections"),
        (col("cited") / col("total")).alias("cited_share"),
        "violations",
        "median_penalty",
    )


def site_sketches(inspections: DataFrame) -> DataFrame:
    """Count inspections and build a mergeable HyperLogLog site ``sketch`` per state and year."""
    return (
        get_inspected_sites(inspections, "site_state")
        .dropna()
        .groupBy("site_state", year("open_date").alias("open_year"))
        .agg(
            count("*").alias("inspections"),
            hll_sketch_agg("address_key", SKETCH_PRECISION).alias("sketch"),
        )
    )


def estimate_distinct_sites(sketches: DataFrame) -> DataFrame:
    """Estimate annual, rolling five-year and cumulative distinct sites per state from sketches."""
    year_window = Window.partitionBy("site_state").orderBy("open_year")
    merged_sketch = hll_union_agg("sketch")
    return sketches.select(
        "site_state",
        "open_year",
        "inspections",
        hll_sketch_estimate("sketch").alias("sites_year"),
        hll_sketch_estimate(merged_sketch.over(year_window.rangeBetween(-4, 0))).alias(
            "sites_5y"
        ),
        hll_sketch_estimate(merged_sketch.over(year_window)).alias("sites_ever"),
    )


def _compute_median_penalties(
    penalty_counts: DataFrame, totals: DataFrame
) -> DataFrame:
    # A $1,000 block holds at most 100,000 distinct amounts.
    is_skewed = has_crowded_key(penalty_counts, ["group"], crowded_above=100_000)
    block = floor(col("penalty") / 1000) if is_skewed else None
    penalties = penalty_counts.filter(col("penalty").isNotNull()).drop("violations")
    ranked = in_sequence(
        penalties, ["group"], "penalty", block, weight=col("inspections")
    )
    midpoint = col("cited") / 2
    spans_midpoint = (col("position") >= midpoint) & (
        col("position") - col("inspections") <= midpoint
    )
    return (
        lookup_join(ranked, totals.select("group", "cited"), "group", "inner")
        .filter(spans_midpoint)
        .groupBy("group")
        .agg(avg("penalty").cast("double").alias("median_penalty"))
    )
