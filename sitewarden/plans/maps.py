"""Spatial analysis of enforcement data: grid aggregation, radius search and hotspot clustering."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    struct,
    when,
)

from sitewarden.functions.common import amount_or_zero
from sitewarden.functions.geometry import chord_length
from sitewarden.operators.components import connected_components
from sitewarden.operators.joins import lookup_join
from sitewarden.operators.proximity import grid_cell, sum_within_radius
from sitewarden.plans.accidents import get_fatal_inspections
from sitewarden.plans.inspections import with_violation_counts
from sitewarden.plans.locations import geocode_inspections
from sitewarden.workspace import materialize

POINT_COLUMNS = ["lon", "lat"]


def build_map_input(
    inspections: DataFrame, violations: DataFrame, gazetteer: DataFrame
) -> DataFrame:
    """Build the input for all maps: geocoded inspections with violation counts and penalties."""
    geocoded = geocode_inspections(inspections, gazetteer).select(
        "activity_nr", *POINT_COLUMNS
    )
    return with_violation_counts(geocoded, violations)


def aggregate_map_grid(
    map_input: DataFrame, cells_per_degree: Sequence[int] = (1, 8, 64)
) -> DataFrame:
    """Aggregate totals for each non-empty grid cell at each zoom level."""
    points = map_input.groupBy(*POINT_COLUMNS).agg(
        count("*").alias("inspections"),
        F.sum("violations").alias("violations"),
        F.sum("penalty").alias("penalty"),
    )
    zoom = col("cells_per_degree")
    return (
        points.withColumn("cells_per_degree", explode(lit(list(cells_per_degree))))
        .groupBy(
            zoom,
            floor(col("lon") * zoom).try_cast("int").alias("cell_x"),
            floor(col("lat") * zoom).try_cast("int").alias("cell_y"),
        )
        .agg(
            F.sum("inspections").alias("inspections"),
            count("*").alias("points"),
            F.sum("violations").alias("violations"),
            amount_or_zero(F.sum("penalty")).alias("penalty"),
        )
    )


def inspections_near_deaths(
    map_input: DataFrame, injuries: DataFrame, radius_metres: float = 1000.0
) -> DataFrame:
    """Count the other inspections within ``radius_metres`` of each geocoded fatality inspection.

    The radius search uses distinct points, so a heavily inspected site is searched only once.
    """
    map_input = materialize(
        map_input.join(get_fatal_inspections(injuries), "activity_nr", "left")
    )
    fatal_inspections = map_input.filter("fatal")
    points = map_input.groupBy(*POINT_COLUMNS).agg(
        count("*").alias("all_inspections"),
        lit(1).cast("long").alias("all_points"),
        F.sum("violations").alias("all_violations"),
        bool_or("fatal").alias("fatal"),
    )
    points = materialize(points)
    centres = points.filter("fatal").select(
        *POINT_COLUMNS, (col("all_inspections") == 1).alias("alone")
    )
    radius_totals = sum_within_radius(
        centres,
        points,
        radius_metres,
        ["all_inspections", "all_points", "all_violations"],
    )
    self_contributions = {
        "inspections": lit(1),
        "points": col("alone").cast("int"),
        "violations": col("violations"),
    }
    return lookup_join(fatal_inspections, radius_totals, POINT_COLUMNS).select(
        "activity_nr",
        *[
            coalesce(col(f"all_{name}") - contribution, lit(0)).alias(f"nearby_{name}")
            for name, contribution in self_contributions.items()
        ],
    )


def violation_hotspots(
    map_input: DataFrame, radius_metres: float = 500.0, min_points: int = 5
) -> DataFrame:
    """Cluster the distinct points with cited violations using DBSCAN.

    A ``core`` point has at least ``min_points`` points within ``radius_metres``, including itself.
    Neighbouring core points share a cluster, labelled by its minimum core point (lon, lat). Other
    points are ``border`` if within the radius of a core point, and ``noise`` otherwise.
    """
    points = materialize(
        map_input.filter(col("violations") > 0)
        .groupBy(*POINT_COLUMNS)
        .agg(count("*").alias("inspections"), F.min("activity_nr").alias("point_id"))
    )
    points = materialize(_group_dense_cells(points, radius_metres, min_points))
    core_neighbours = materialize(
        _find_neighbouring_core_groups(points, radius_metres, min_points)
    )
    clusters = connected_components(
        core_neighbours.filter("is_core").select("group", "near_group")
    )

    cluster_labels = (
        lookup_join(points, clusters.toDF("group", "component"), "group", "inner")
        .groupBy("component")
        .agg(F.min(struct(*POINT_COLUMNS)).alias("cluster"))
    )
    labelled_groups = lookup_join(
        clusters.toDF("near_group", "component"), cluster_labels, "component"
    )
    membership = (
        core_neighbours.join(labelled_groups, "near_group")
        .groupBy("group", "is_core")
        .agg(F.min("cluster").alias("cluster"))
    )
    role = (
        when(col("is_core"), "core")
        .when(col("cluster").isNotNull(), "border")
        .otherwise("noise")
    )
    return lookup_join(points, membership, "group").select(
        *POINT_COLUMNS,
        role.alias("point_role"),
        col("cluster.lon").alias("cluster_lon"),
        col("cluster.lat").alias("cluster_lat"),
        "inspections",
    )


def _group_dense_cells(
    points: DataFrame, radius_metres: float, min_points: int
) -> DataFrame:
    """Assign one ``group`` per dense grid cell and a separate group to every other point.

    Points in a cell are all neighbours, so those in a dense cell are core points of the same
    cluster. Collapsing them into one node bounds the number of neighbours per node.
    """
    points = points.withColumn("cell", grid_cell(chord_length(radius_metres) / 2))
    dense_cells = (
        points.groupBy("cell")
        .agg(count("*").alias("size"), F.min("point_id").alias("group"))
        .filter(col("size") >= min_points)
    )
    return lookup_join(points, dense_cells, "cell").select(
        *POINT_COLUMNS, "inspections", coalesce("group", "point_id").alias("group")
    )


def _find_neighbouring_core_groups(
    points: DataFrame, radius_metres: float, min_points: int
) -> DataFrame:
    """Pair each ``group`` and its ``is_core`` flag with every neighbouring core ``near_group``."""
    neighbours = sum_within_radius(
        points.select(*POINT_COLUMNS, "group"),
        points.select(
            *POINT_COLUMNS,
            col("group").alias("near_group"),
            lit(1).alias("near_points"),
        ),
        radius_metres,
        ["near_points"],
        by=["near_group"],
    )
    # The maximum is exact for single-point groups, and dense cells already meet `min_points`.
    neighbours = materialize(
        neighbours.groupBy("group", "near_group").agg(
            F.max("near_points").alias("near_points")
        )
    )
    core_flags = neighbours.groupBy("group").agg(
        (F.sum("near_points") >= min_points).alias("is_core")
    )
    core_groups = core_flags.filter("is_core").select(col("group").alias("near_group"))
    return neighbours.join(core_groups, "near_group").join(core_flags, "group")
