"""Exact geospatial k-nearest-neighbor search without comparing all pairs."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame

from marketloom.functions.expressions import aliased_exprs, aliased_columns
from marketloom.operators.joins import join_summary
from marketloom.operators.reshaping import explode_rows
from marketloom.sources.scratch import materialize

EARTH_RADIUS_M = 6_371_000

# Hierarchical 3D grid: one cell covers the globe at level 0, and cells are about 25 metres wide at the finest level.
_GRID_LEVELS = 20
_AXES = {
    "x": "cos(radians(latitude)) * cos(radians(longitude))",
    "y": "cos(radians(latitude)) * sin(radians(longitude))",
    "z": "sin(radians(latitude))",
}
_COORDINATE_COLUMNS = ["latitude", "longitude"]
_GRID_CELL_KEYS = ["level", *(f"cube_{axis}" for axis in _AXES)]


def nearest_neighbors(points: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` nearest ``neighbor`` IDs and ``distance_m`` for each ``id``, by ``latitude`` and ``longitude``.

    Great-circle distances are rounded to metres, with ties broken by smallest ID. The smallest grid cell holding a
    point and ``k`` others bounds its search radius, so only the surrounding cells of twice that size are searched.
    Grid resolution therefore adapts to point density. Points with identical coordinates share one search.
    """
    k_with_self = k + 1
    ranked_points = points.selectExpr(
        "*", "row_number() OVER (PARTITION BY latitude, longitude ORDER BY id) AS place"
    )
    eligible_points = materialize(
        ranked_points.where(f"place <= {k_with_self}").selectExpr(
            "*", *aliased_exprs(**_AXES)
        )
    )
    point_cells = eligible_points.selectExpr(
        "*", f"explode(sequence(0, {_GRID_LEVELS})) AS level"
    ).selectExpr(
        "*",
        *aliased_exprs(**{f"cube_{axis}": _grid_cell_index(axis) for axis in _AXES}),
    )
    dense_cells = (
        point_cells.groupBy(*_GRID_CELL_KEYS)
        .count()
        .where(f"count >= {k_with_self} OR level = 0")
    )
    locations = (
        join_summary(point_cells, dense_cells, _GRID_CELL_KEYS, "left_semi")
        .groupBy(*_COORDINATE_COLUMNS)
        .agg(*aliased_columns(level="greatest(max(level) - 1, 0)"))
        .selectExpr("*", *aliased_exprs(**_AXES))
    )
    search_cells = [
        {
            f"cube_{axis}": f"{_grid_cell_index(axis)} + {offset}"
            for axis, offset in zip(_AXES, offsets, strict=True)
        }
        for offsets in product((-1, 0, 1), repeat=3)
    ]
    targets = point_cells.selectExpr(
        *_GRID_CELL_KEYS,
        "id AS neighbor",
        "latitude AS to_latitude",
        "longitude AS to_longitude",
    )
    candidates = (
        explode_rows(locations, search_cells, keep=[*_COORDINATE_COLUMNS, "level"])
        .join(targets, _GRID_CELL_KEYS)
        .selectExpr(
            *_COORDINATE_COLUMNS,
            "neighbor",
            *aliased_exprs(
                distance_m=_haversine_metres(
                    *_COORDINATE_COLUMNS, "to_latitude", "to_longitude"
                )
            ),
        )
    )
    neighbors = join_summary(
        points,
        _keep_nearest(candidates, "latitude, longitude", k_with_self),
        _COORDINATE_COLUMNS,
    ).where("neighbor <> id")
    return _keep_nearest(neighbors, "id", k).select("id", "neighbor", "distance_m")


def _grid_cell_index(axis: str) -> str:
    return f"floor(({axis} + 1) * pow(2, level - 2))"


def _haversine_metres(
    latitude: str, longitude: str, to_latitude: str, to_longitude: str
) -> str:
    haversine = f"""
        pow(sin(radians({to_latitude} - {latitude}) / 2), 2)
        + cos(radians({latitude})) * cos(radians({to_latitude}))
            * pow(sin(radians({to_longitude} - {longitude}) / 2), 2)
    """
    return f"bigint(round({2 * EARTH_RADIUS_M} * asin(sqrt(least({haversine}, 1)))))"


def _keep_nearest(pairs: DataFrame, partition_keys: str, k: int) -> DataFrame:
    position = f"row_number() OVER (PARTITION BY {partition_keys} ORDER BY distance_m, neighbor) AS position"
    return pairs.selectExpr("*", position).where(f"position <= {k}").drop("position")
