"""Reports on accidents, their victims, and prior and follow-up inspections."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    asc_nulls_first,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    explode,
    last,
    lit,
    row_number,
    split,
    struct,
    substring,
    transform,
    trim,
    upper,
    when,
    year,
)

from sitewarden.functions.common import amount_or_zero, or_zero
from sitewarden.operators.joins import lookup_join
from sitewarden.operators.lines import reassemble_text
from sitewarden.operators.versions import get_latest_records
from sitewarden.plans.catalog import with_section_title
from sitewarden.plans.citations import with_section
from sitewarden.plans.inspections import (
    count_violations,
    current_inspections,
    filter_by_inspections,
)
from sitewarden.plans.locations import get_inspected_sites
from sitewarden.workspace import materialize, materialize_as_table

DIED, HOSPITALIZED = 1, 2
FATALITY_FLAG = "X"


def get_current_accidents(accidents: DataFrame, *columns: str) -> DataFrame:
    """Return ``summary_nr`` and the given columns from the latest version of each accident."""
    versions = accidents.select("summary_nr", *columns, "load_dt")
    return get_latest_records(versions, ["summary_nr"]).drop("load_dt")


def get_fatal_inspections(injuries: DataFrame) -> DataFrame:
    """Return each distinct ``activity_nr`` linked to a fatality, with ``fatal`` set to true."""
    return (
        injuries.filter((col("degree_of_inj") == DIED) & col("rel_insp_nr").isNotNull())
        .select(col("rel_insp_nr").alias("activity_nr"), lit(True).alias("fatal"))
        .distinct()
    )


def accidents_report(
    accidents: DataFrame,
    abstracts: DataFrame,
    injuries: DataFrame,
    violations: DataFrame,
) -> DataFrame:
    """Return one row per accident with its abstract and victim, inspection and violation counts."""
    abstract_texts = reassemble_text(
        abstracts, ["summary_nr"], "line_nr", "abstract_text"
    )
    victim_counts = (
        injuries.filter(col("injury_line_nr").isNotNull())
        .groupBy("summary_nr", "injury_line_nr")
        .agg(bool_or(col("degree_of_inj") == DIED).alias("died"))
        .groupBy("summary_nr")
        .agg(count("*").alias("injured"), count_if("died").alias("deaths"))
    )
    inspection_links = injuries.select(
        "summary_nr", col("rel_insp_nr").alias("activity_nr")
    )
    violation_counts = count_violations(
        filter_by_inspections(
            violations, inspection_links.select("activity_nr").distinct()
        )
    )
    inspection_totals = (
        lookup_join(
            inspection_links.dropna().distinct(), violation_counts, "activity_nr"
        )
        .groupBy("summary_nr")
        .agg(count("*").alias("inspections"), F.sum("violations").alias("violations"))
    )
    return (
        get_current_accidents(accidents, "event_date", "event_desc", "fatality")
        .join(abstract_texts, "summary_nr", "left")
        .join(victim_counts, "summary_nr", "left")
        .join(inspection_totals, "summary_nr", "left")
        .select(
            "summary_nr",
            "event_date",
            "event_desc",
            col("fatality").eqNullSafe(FATALITY_FLAG).alias("fatal"),
            "abstract_text",
            *map(or_zero, ("injured", "deaths", "inspections", "violations")),
        )
    )


def injury_toll(
    accidents: DataFrame,
    injuries: DataFrame,
    inspections: DataFrame,
    violations: DataFrame,
) -> DataFrame:
    """Aggregate victim counts and fatality inspection outcomes by state, sector and year.

    Each victim is counted once, by their most severe injury and under the known linked inspection
    with the lowest ``activity_nr``. Unknown values are null and form their own group.
    """
    inspection_dims = current_inspections(
        inspections, "site_state", "naics_code"
    ).select(
        col("activity_nr").alias("rel_insp_nr"),
        struct(
            "activity_nr", "site_state", substring("naics_code", 1, 2).alias("sector")
        ).alias("place"),
    )
    accident_years = get_current_accidents(accidents, "event_date").select(
        "summary_nr", year("event_date").alias("event_year")
    )
    victim_keys = ["summary_nr", "injury_line_nr"]
    injury_degree = col("degree_of_inj")
    most_severe_degree = F.min(
        when(injury_degree.isin(DIED, HOSPITALIZED), injury_degree)
    )
    victims = (
        lookup_join(injuries.dropna(subset=victim_keys), inspection_dims, "rel_insp_nr")
        .groupBy(*victim_keys)
        .agg(F.min("place").alias("place"), most_severe_degree.alias("degree_of_inj"))
        .select("summary_nr", "degree_of_inj", "place.*")
    )
    group_key = struct("site_state", "sector", "event_year").alias("group")
    victims = materialize_as_table(
        lookup_join(victims, accident_years, "summary_nr").select("*", group_key)
    )

    victim_counts = victims.groupBy("group").agg(
        count("*").alias("victims"),
        count_distinct("summary_nr").alias("accidents"),
        count_if(injury_degree == DIED).alias("deaths"),
        count_if(injury_degree == HOSPITALIZED).alias("hospitalized"),
    )
    fatal_inspections = (
        victims.filter(injury_degree == DIED)
        .select("group", "activity_nr")
        .dropna()
        .distinct()
    )
    inspection_outcomes = (
        lookup_join(
            fatal_inspections,
            count_violations(filter_by_inspections(violations, fatal_inspections)),
            "activity_nr",
        )
        .groupBy("group")
        .agg(
            count("*").alias("fatal_inspections"),
            count_if(col("violations").isNull()).alias("uncited_fatal_inspections"),
            F.sum("penalty").alias("penalty"),
        )
    )
    return victim_counts.join(inspection_outcomes, "group", "left").select(
        "group.*",
        *victim_counts.drop("group").columns,
        *map(or_zero, ("fatal_inspections", "uncited_fatal_inspections")),
        amount_or_zero("penalty").alias("fatal_penalty"),
    )


def compute_keyword_fatality_rates(accidents: DataFrame) -> DataFrame:
    """Return the accident count and fatal share for each trimmed, uppercased keyword."""
    keywords = transform(
        split(upper("event_keyword"), ","), lambda keyword: trim(keyword)
    )
    fatal_count = count_if(col("fatality") == FATALITY_FLAG)
    return (
        get_current_accidents(accidents, "event_date", "event_keyword", "fatality")
        .withColumn("keyword", explode(array_distinct(array_remove(keywords, ""))))
        .groupBy("keyword")
        .agg(
            count("*").alias("accidents"),
            fatal_count.alias("fatal_accidents"),
            (fatal_count / count("*")).alias("fatal_share"),
            F.max("event_date").alias("last_event_date"),
        )
    )


def sections_cited_after_deaths(
    violations: DataFrame, injuries: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return each section cited after a fatality, with the fatal share of inspections citing it."""
    section_penalties = (
        with_section(violations.filter(col("activity_nr").isNotNull()))
        .groupBy("activity_nr", "section")
        .agg(F.sum("current_penalty").alias("penalty"))
    )
    section_totals = (
        lookup_join(section_penalties, get_fatal_inspections(injuries), "activity_nr")
        .groupBy("section")
        .agg(
            count("fatal").alias("fatal_inspections"),
            count("*").alias("inspections"),
            amount_or_zero(F.sum(when(col("fatal"), col("penalty")))).alias(
                "fatal_penalty"
            ),
        )
        .filter(col("fatal_inspections") > 0)
    )
    return with_section_title(section_totals, catalog).select(
        "section",
        "standard_title",
        "fatal_inspections",
        "inspections",
        (col("fatal_inspections") / col("inspections")).alias("fatal_share"),
        "fatal_penalty",
    )


def last_inspection_before_accident(
    accidents: DataFrame,
    injuries: DataFrame,
    inspections: DataFrame,
    violations: DataFrame,
) -> DataFrame:
    """For each accident and related inspection, find the site's latest pre-accident inspection.

    The related inspection itself is excluded.
    """
    sites = materialize(get_inspected_sites(inspections))
    inspection_links = injuries.select("summary_nr", "rel_insp_nr").dropna().distinct()
    inspection_links = lookup_join(
        inspection_links,
        get_current_accidents(accidents, "event_date"),
        "summary_nr",
        "inner",
    )
    related_sites = sites.select(col("activity_nr").alias("rel_insp_nr"), "address_key")
    inspection_links = materialize(
        lookup_join(inspection_links, related_sites, "rel_insp_nr", "inner")
    )

    join_keys = ["address_key", "event_date"]
    prior_candidates = _get_two_prior_inspections(
        sites.dropna(), inspection_links.select(*join_keys).dropna().distinct()
    )
    latest_prior = when(
        col("last.activity_nr") != col("rel_insp_nr"), col("last")
    ).otherwise(col("second_last"))
    prior_inspections = (
        lookup_join(inspection_links, prior_candidates, join_keys)
        .withColumn("prior", latest_prior)
        .select("*", "prior.*")
    )
    prior_inspections = materialize_as_table(prior_inspections)
    violation_counts = count_violations(
        filter_by_inspections(
            violations, prior_inspections.select("activity_nr").distinct()
        )
    )
    return lookup_join(prior_inspections, violation_counts, "activity_nr").select(
        "summary_nr",
        "rel_insp_nr",
        "event_date",
        col("activity_nr").alias("prior_activity_nr"),
        datediff("event_date", "open_date").alias("days_before"),
        when(col("activity_nr").isNotNull(), or_zero("violations")).alias(
            "prior_violations"
        ),
    )


def _get_two_prior_inspections(sites: DataFrame, as_of_dates: DataFrame) -> DataFrame:
    """Find a site's two latest inspections opened before each date, using an as-of join.

    Two are needed because the latest may be the accident's own inspection. Only the top two per day
    can match, so the number of dates bounds the window partition size, even for skewed sites.
    """
    daily_window = Window.partitionBy("address_key", "open_date").orderBy(
        desc("activity_nr")
    )
    inspection_events = (
        sites.withColumn("place", row_number().over(daily_window))
        .filter(col("place") <= 2)
        .select(
            "address_key",
            col("open_date").alias("event_date"),
            struct("open_date", "activity_nr").alias("visit"),
        )
    )
    site_window = Window.partitionBy("address_key").orderBy(
        "event_date", asc_nulls_first("visit")
    )
    preceding_window = site_window.rowsBetween(Window.unboundedPreceding, -1)
    previous_inspection = when(col("visit").isNotNull(), col("last"))
    return (
        inspection_events.unionByName(as_of_dates, allowMissingColumns=True)
        .withColumn("last", last("visit", ignorenulls=True).over(preceding_window))
        .withColumn(
            "second_last",
            last(previous_inspection, ignorenulls=True).over(preceding_window),
        )
        .filter(col("visit").isNull())
        .drop("visit")
    )
