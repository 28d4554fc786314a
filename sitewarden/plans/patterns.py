"""Citation patterns: co-cited sections, repeat violations and follow-up inspections."""

import math
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    array_join,
    ceil,
    col,
    collect_list,
    count,
    datediff,
    desc,
    explode,
    greatest,
    lag,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    unix_date,
    xxhash64,
)

from sitewarden.operators.joins import lookup_join
from sitewarden.operators.partitions import repartition_for_parallelism
from sitewarden.plans.citations import get_cited_sections
from sitewarden.plans.locations import get_inspected_sites
from sitewarden.workspace import materialize, materialize_as_table

FIVE_YEARS_IN_DAYS = 1826

# Violation type codes for serious, repeat and willful.
SERIOUS_VIOLATION_TYPES = ("S", "R", "W")


def find_co_cited_sections(violations: DataFrame, tile_size: int = 512) -> DataFrame:
    """Find every pair of sections cited in the same inspection and compute its lift.

    Every pair appears in the output, so none can be pruned. Instead, pair generation is deferred
    and minimized: inspections with identical sections are exploded once with a weight, and pairs
    are aggregated map-side. An inspection with more than ``tile_size`` sections is split into
    tiles, and the tile pairs are distributed across the cluster.
    """
    cited = materialize(get_cited_sections(violations))
    basket_sizes = cited.groupBy("activity_nr").count()
    basket_count = basket_sizes.agg(count("*")).scalar()
    oversized = basket_sizes.filter(col("count") > tile_size).select(
        "activity_nr", ceil(col("count") / tile_size).alias("tiles")
    )
    tiles = (
        lookup_join(cited, oversized, "activity_nr")
        .groupBy("activity_nr", pmod(xxhash64("section"), "tiles").alias("tile"))
        .agg(sort_array(collect_list("section")).alias("firsts"))
    )
    untiled_baskets = (
        tiles.filter(col("tile").isNull() & (size("firsts") > 1))
        .groupBy("firsts")
        .agg(count("*").alias("weight"))
        .withColumn("seconds", col("firsts"))
    )
    left_tiles = tiles.filter(col("tile").isNotNull())
    right_tiles = left_tiles.withColumnsRenamed(
        {"tile": "other_tile", "firsts": "seconds"}
    )
    tile_pairs = repartition_for_parallelism(
        lookup_join(left_tiles, right_tiles, "activity_nr", "inner"),
        "activity_nr",
        "tile",
        "other_tile",
    ).select("firsts", "seconds", lit(1).alias("weight"))
    pairs = (
        untiled_baskets.unionByName(tile_pairs)
        .select(explode("firsts").alias("section_a"), "seconds", "weight")
        .select("section_a", explode("seconds").alias("section_b"), "weight")
        .filter(col("section_a") < col("section_b"))
        .groupBy("section_a", "section_b")
        .agg(F.sum("weight").alias("together"))
    )
    support = cited.groupBy("section").count()
    for side in "ab":
        pairs = lookup_join(
            pairs, support.toDF(f"section_{side}", f"with_{side}"), f"section_{side}"
        )
    support_product = col("with_a").cast("double") * col("with_b")
    return pairs.withColumn(
        "lift", col("together").cast("double") * basket_count / support_product
    )


def find_frequent_section_sets(
    violations: DataFrame,
    support_divisor: int = 1000,
    min_count: int = 5,
    tile_size: int = 512,
) -> DataFrame:
    """Find frequent itemsets of two or more co-cited sections, with no upper size limit.

    An itemset is frequent if it occurs in at least ``1 / support_divisor`` of the inspections
    that cite any section, and in at least ``min_count`` inspections.

    Itemsets grow by one section per pass. For each frequent prefix, a basket's suffix keeps only
    the sections that extend it to another frequent itemset, and identical suffixes merge into one
    weighted row. This prunes like FP-growth, but no task holds all baskets of a common section.
    Infrequent sections are dropped first, which caps a basket at ``support_divisor`` times the
    mean size. Baskets that still exceed ``tile_size`` sections are exploded across several tasks.
    """
    cited = materialize(get_cited_sections(violations))
    min_support = max(
        min_count,
        math.ceil(cited.select("activity_nr").distinct().count() / support_divisor),
    )
    frequent_sections = materialize_as_table(
        cited.groupBy("section").count().filter(col("count") >= min_support)
    )
    suffixes = (
        lookup_join(cited, frequent_sections, "section", "left_semi")
        .groupBy("activity_nr")
        .agg(sort_array(collect_list("section")).alias("rest"))
        .select(
            array().cast("array<string>").alias("members"),
            "rest",
            lit(1).alias("weight"),
        )
    )
    extended_set = array_append("members", col("section"))
    itemsets_by_size = []
    while True:
        suffixes = materialize(
            _explode_remaining_sections(suffixes, tile_size)
            .filter(col("place") + 1 < size("rest"))
            .groupBy(
                extended_set.alias("members"),
                F.slice("rest", col("place") + 2, size("rest")).alias("rest"),
            )
            .agg(F.sum("weight").alias("weight"))
        )
        itemsets = materialize_as_table(
            suffixes.select("members", explode("rest").alias("section"), "weight")
            .groupBy("members", "section")
            .agg(F.sum("weight").alias("baskets"))
            .filter(col("baskets") >= min_support)
        )
        itemsets_by_size.append(itemsets)
        if itemsets.isEmpty():
            break
        extensions = itemsets.groupBy("members").agg(
            collect_list("section").alias("useful")
        )
        suffixes = lookup_join(suffixes, extensions, "members", "inner").select(
            "members", array_intersect("rest", "useful").alias("rest"), "weight"
        )
    return reduce(DataFrame.union, itemsets_by_size).select(
        array_join(extended_set, "|").alias("sections"),
        size(extended_set).alias("set_size"),
        "baskets",
    )


def _explode_remaining_sections(suffixes: DataFrame, tile_size: int) -> DataFrame:
    """Explode ``rest`` into one row per ``section``, with its array index as ``place``."""
    is_oversized = size("rest") > tile_size
    tile_offsets = explode(sequence(lit(0), size("rest") - 1, lit(tile_size)))
    tiles = repartition_for_parallelism(
        suffixes.filter(is_oversized).withColumn("start", tile_offsets), "rest", "start"
    )
    sections = posexplode(F.slice("rest", col("start") + 1, tile_size))
    return (
        tiles.unionByName(suffixes.filter(~is_oversized).withColumn("start", lit(0)))
        .select("*", sections.alias("place", "section"))
        .withColumn("place", col("start") + col("place"))
    )


def repeat_violations(
    inspections: DataFrame,
    violations: DataFrame,
    lookback_days: int = FIVE_YEARS_IN_DAYS,
) -> DataFrame:
    """Find citations of a section already cited at that site in the preceding ``lookback_days``.

    Rows are aggregated by day first, so window partitions stay bounded even for the busiest site.
    """
    sites = get_inspected_sites(inspections).dropna()
    cited = materialize(
        lookup_join(get_cited_sections(violations), sites, "activity_nr", "inner")
    )
    daily_key = ["address_key", "section", "open_date"]
    date_window = Window.partitionBy("address_key", "section").orderBy(
        unix_date("open_date")
    )
    prior_counts = (
        cited.groupBy(*daily_key)
        .count()
        .select(
            *daily_key,
            F.sum("count")
            .over(date_window.rangeBetween(-lookback_days, -1))
            .alias("prior_inspections"),
            lag("open_date").over(date_window).alias("last_prior_date"),
        )
        .filter(col("prior_inspections") > 0)
    )
    return lookup_join(cited, prior_counts, daily_key, "inner")


def abatement_follow_ups(inspections: DataFrame, violations: DataFrame) -> DataFrame:
    """Match inspections with serious violations to the site's first inspection after the deadline.

    ``abate_by`` is the latest abatement deadline among those violations. ``next_activity_nr`` and
    ``days_after`` are null if the site has not been inspected since. The as-of join runs over one
    row per site and day, which bounds the size of each window partition.
    """
    sites = materialize(get_inspected_sites(inspections).dropna())
    deadlines = (
        violations.filter(
            col("viol_type").isin(*SERIOUS_VIOLATION_TYPES)
            & col("abate_date").isNotNull()
        )
        .groupBy("activity_nr")
        .agg(
            count("*").alias("grave_violations"), F.max("abate_date").alias("abate_by")
        )
        .join(sites, "activity_nr")
        .withColumn("day", greatest("abate_by", "open_date"))
    )
    daily_key = ["address_key", "day"]
    visits = sites.select(
        "address_key", "open_date", struct("open_date", "activity_nr")
    )
    desc_window = Window.partitionBy("address_key").orderBy(desc("day"))
    next_visit = F.min("visit").over(
        desc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    next_visits = (
        visits.toDF(*daily_key, "visit")
        .unionByName(deadlines.select(*daily_key), allowMissingColumns=True)
        .groupBy(*daily_key)
        .agg(F.min("visit").alias("visit"))
        .select(*daily_key, next_visit.alias("next"))
    )
    return lookup_join(deadlines, next_visits, daily_key).select(
        "activity_nr",
        "address_key",
        "grave_violations",
        "abate_by",
        col("next.activity_nr").alias("next_activity_nr"),
        datediff("next.open_date", "abate_by").alias("days_after"),
    )
