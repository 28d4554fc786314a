"""Exact sums over the points within a radius, avoiding pairwise comparisons in dense areas."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    greatest,
    lit,
    sequence,
    struct,
)

from sitewarden.functions.geometry import to_cartesian, chord_length
from sitewarden.operators.joins import lookup_join
from sitewarden.operators.partitions import repartition_for_parallelism
from sitewarden.workspace import materialize

AXES = ("x", "y", "z")

_SPLIT_FACTOR = 4
_MIN_CELL_METRES = 0.001


def grid_cell(cell_size: float) -> Column:
    """Return the cubic grid cell, ``cell_size`` metres wide, containing ``lon`` and ``lat``."""
    return struct(
        *[
            floor(coord / cell_size).alias(axis)
            for axis, coord in to_cartesian().items()
        ]
    )


def sum_within_radius(
    centres: DataFrame,
    points: DataFrame,
    radius_metres: float,
    measures: Sequence[str],
    by: Sequence[str] = (),
    crowded_above: int = 32,
) -> DataFrame:
    """Sum the ``measures`` of the points within ``radius_metres`` of each centre, grouped ``by``.

    Both inputs need ``lon`` and ``lat``, and centres must be distinct. The result has the centres'
    columns, ``by`` and ``measures``. Centres with no points in range are omitted.

    Points are bucketed into grid cells. Points in a sparse cell are tested individually. A dense
    cell (more than ``crowded_above`` points) is tested by its bounding box: it contributes its
    totals if fully inside the radius, is pruned if fully outside, and is subdivided otherwise.
    """
    chord_radius = chord_length(radius_metres)
    levels = _build_bounding_box_levels(
        points, chord_radius, measures, by, crowded_above
    )

    # Cells are twice as wide as the radius, so the search sphere overlaps at most two per axis.
    candidates = centres.withColumns(to_cartesian())
    for axis in AXES:
        min_index, max_index = (
            floor((col(axis) + offset) / (2 * chord_radius))
            for offset in (-chord_radius, chord_radius)
        )
        candidates = candidates.withColumn(
            f"_{axis}", explode(sequence(min_index, max_index))
        )
    parent_cell = struct(*[col(f"_{axis}").alias(axis) for axis in AXES])

    level_matches = []
    for boxes in levels:
        probes = candidates.select(
            *centres.columns, *AXES, parent_cell.alias("_parent")
        )
        overlapping = lookup_join(probes, boxes, "_parent", "inner").filter(
            _min_squared_distance() <= chord_radius**2
        )
        if boxes is not levels[-1]:
            overlapping = materialize(overlapping)
        is_contained = _max_squared_distance() <= chord_radius**2
        level_matches.append(
            overlapping.filter(is_contained).select(*centres.columns, *by, *measures)
        )
        candidates = repartition_for_parallelism(
            overlapping.filter(~is_contained), *centres.columns
        )
        parent_cell = col("_cell")
    return (
        reduce(DataFrame.unionByName, level_matches)
        .groupBy(*centres.columns, *by)
        .agg(*[F.sum(name).alias(name) for name in measures])
    )


def _build_bounding_box_levels(
    points: DataFrame,
    chord_radius: float,
    measures: Sequence[str],
    by: Sequence[str],
    crowded_above: int,
) -> list[DataFrame]:
    """Build grid levels, coarse to fine, of the dense cells and single points per ``_parent``."""
    points = points.select("lon", "lat", *by, *measures).withColumns(
        {**to_cartesian(), "_parent": grid_cell(2 * chord_radius)}
    )
    point_bounds = {
        f"{axis}_{bound}": col(axis) for axis in AXES for bound in ("min", "max")
    }
    levels, cell_size = [], chord_radius / 2
    while cell_size > _MIN_CELL_METRES:
        points = points.withColumn(
            "_cell", struct(grid_cell(cell_size).alias("_cube"), *by)
        )
        dense_cells = materialize(
            points.groupBy("_parent", "_cell", *by)
            .agg(
                count("*").alias("_points"),
                *[F.sum(name).alias(name) for name in measures],
                *[F.min(axis).alias(f"{axis}_min") for axis in AXES],
                *[F.max(axis).alias(f"{axis}_max") for axis in AXES],
            )
            .filter(col("_points") > crowded_above)
            .drop("_points")
        )
        if dense_cells.isEmpty():
            break
        dense_cell_keys = dense_cells.select("_cell")
        sparse_points = lookup_join(
            points, dense_cell_keys, "_cell", "left_anti"
        ).withColumns(point_bounds)
        levels.append(
            dense_cells.unionByName(sparse_points.select(dense_cells.columns))
        )
        dense_points = lookup_join(points, dense_cell_keys, "_cell", "left_semi")
        points = materialize(dense_points.withColumn("_parent", col("_cell")))
        cell_size /= _SPLIT_FACTOR
    return [*levels, points.withColumns(point_bounds).drop("lon", "lat", *AXES)]


def _min_squared_distance() -> Column:
    return _squared_length(
        greatest(col(f"{axis}_min") - col(axis), col(axis) - col(f"{axis}_max"), lit(0))
        for axis in AXES
    )


def _max_squared_distance() -> Column:
    return _squared_length(
        greatest(col(axis) - col(f"{axis}_min"), col(f"{axis}_max") - col(axis))
        for axis in AXES
    )


def _squared_length(offsets: Iterable[Column]) -> Column:
    return reduce(operator.add, [offset * offset for offset in offsets])
