"""Geocode work sites by matching their addresses against a gazetteer of known address points."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    regexp_substr,
    struct,
    substring,
    when,
)

from sitewarden.functions.addresses import (
    address_key,
    assemble_address,
    clean_postal_code,
    house_number,
    last_address_component,
    site_key,
)
from sitewarden.functions.geometry import to_wkt_point
from sitewarden.operators.columns import with_computed_columns
from sitewarden.operators.joins import lookup_join
from sitewarden.operators.similarity import edit_distance_join
from sitewarden.plans.inspections import current_inspections
from sitewarden.workspace import materialize

SITE_COLUMNS = ["site_address", "site_city", "site_state", "site_zip"]
LOCATION_COLUMNS = ["address", "lon", "lat", "geometry"]


def build_site_addresses(inspections: DataFrame, *columns: str) -> DataFrame:
    """Add ``address`` and its join key to each inspection's latest site columns and ``columns``."""
    sites = current_inspections(inspections, *SITE_COLUMNS, *columns)
    sites_with_address = sites.withColumn("address", assemble_address())
    return with_computed_columns(sites_with_address, address_key=address_key("address"))


def get_inspected_sites(inspections: DataFrame, *site_columns: str) -> DataFrame:
    """Return each inspection's ``open_date`` and site. ``address_key`` is null without a street."""
    sites = current_inspections(inspections, *SITE_COLUMNS, "open_date")
    return with_computed_columns(sites, address_key=site_key()).select(
        "activity_nr", "address_key", "open_date", *site_columns
    )


def deduplicate_gazetteer(gazetteer: DataFrame) -> DataFrame:
    """Keep the first complete row per ``address_key``, ordered by coordinates and then address."""
    complete_rows = gazetteer.filter(
        col("address").isNotNull() & col("lon").isNotNull() & col("lat").isNotNull()
    )
    return (
        with_computed_columns(complete_rows, address_key=address_key("address"))
        .groupBy("address_key")
        .agg(F.min(struct("lon", "lat", "address")).alias("point"))
        .select("address_key", "point.address", "point.lon", "point.lat")
    )


def filter_gazetteer_by_state(gazetteer: DataFrame, state: str) -> DataFrame:
    """Filter the gazetteer to rows that have ``state`` as an address component.

    An empty or whitespace-padded state skips the filter, since addresses may omit or trim it.
    """
    if not state or state != state.strip():
        return gazetteer
    delimited_key = concat(lit(","), address_key("address"), lit(","))
    return gazetteer.filter(delimited_key.contains(address_key(lit(f",{state},"))))


def with_locations(sites: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Add ``LOCATION_COLUMNS`` from the gazetteer, with nulls for unmatched addresses."""
    return with_points(sites, deduplicate_gazetteer(gazetteer))


def with_points(sites: DataFrame, points: DataFrame) -> DataFrame:
    """Like :func:`with_locations`, but reuse precomputed :func:`deduplicate_gazetteer` output."""
    keyed_sites = with_computed_columns(
        sites, address_key=address_key(assemble_address())
    )
    geocoded_sites = lookup_join(keyed_sites, points, "address_key")
    return geocoded_sites.drop("address_key").withColumn("geometry", to_wkt_point())


def select_matched_locations(geocoded_sites: DataFrame) -> DataFrame:
    """Select the activity number and location of rows matched by :func:`with_locations`."""
    return geocoded_sites.filter(col("address").isNotNull()).select(
        "activity_nr", *LOCATION_COLUMNS
    )


def geocode_inspections(inspections: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Return the location of each inspection whose current address is in the gazetteer."""
    sites = current_inspections(inspections, *SITE_COLUMNS)
    return select_matched_locations(with_locations(sites, gazetteer))


def geocode_backlog(inspections: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Return addresses missing from the gazetteer, deduplicated to avoid repeat paid lookups."""
    addresses = (
        build_site_addresses(inspections, "open_date")
        .filter(col("address_key").isNotNull())
        .groupBy("address_key")
        .agg(
            count("*").alias("inspections"),
            F.min("address").alias("example_address"),
            F.max("open_date").alias("last_opened"),
            (count_if(col("site_address") != "") > 0).alias("has_street"),
        )
    )
    return lookup_join(
        addresses, deduplicate_gazetteer(gazetteer), "address_key", "left_anti"
    )


def geocode_misspelled(
    inspections: DataFrame, gazetteer: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Geocode unmatched addresses by fuzzy matching within ``max_distance`` edits.

    House number and postal code must match exactly, as a difference there means another location.
    """
    blocking_keys = {
        "house": house_number("address_key"),
        "area": last_address_component("address_key"),
    }
    points = materialize(deduplicate_gazetteer(gazetteer).drop("address"))
    sites = build_site_addresses(inspections).select("activity_nr", "address_key")
    unmatched_sites = materialize(
        lookup_join(sites, points, "address_key", "left_anti")
    )
    candidate_pairs = edit_distance_join(
        with_computed_columns(
            unmatched_sites.select("address_key").distinct(), **blocking_keys
        ),
        with_computed_columns(points, **blocking_keys).withColumnRenamed(
            "address_key", "matched_key"
        ),
        texts=("address_key", "matched_key"),
        block=list(blocking_keys),
        max_distance=max_distance,
    )
    best_matches = candidate_pairs.groupBy("address_key").agg(
        F.min(struct("edit_distance", "matched_key", "lon", "lat")).alias("match")
    )
    return lookup_join(unmatched_sites, best_matches, "address_key", "inner").select(
        "activity_nr",
        "match.matched_key",
        "match.edit_distance",
        "match.lon",
        "match.lat",
    )


def geocode_with_postal_fallback(
    inspections: DataFrame, gazetteer: DataFrame
) -> DataFrame:
    """Geocode each inspection by address, falling back to its postal code centroid, then null."""
    points = deduplicate_gazetteer(gazetteer).drop("address")
    centroids = points.groupBy(
        regexp_substr("address_key", lit(r"(?s)(?<=,).{5}\z")).alias("area")
    ).agg(avg("lon").alias("area_lon"), avg("lat").alias("area_lat"))
    sites = build_site_addresses(inspections).select(
        "activity_nr",
        "address_key",
        substring(clean_postal_code("site_zip"), 1, 5).alias("area"),
    )
    match_level = (
        when(col("lon").isNotNull(), "address")
        .when(col("area_lon").isNotNull(), "postal")
        .otherwise("none")
    )
    return lookup_join(
        lookup_join(sites, points, "address_key"), centroids, "area"
    ).select(
        "activity_nr",
        match_level.alias("match_level"),
        coalesce("lon", "area_lon").alias("lon"),
        coalesce("lat", "area_lat").alias("lat"),
    )
