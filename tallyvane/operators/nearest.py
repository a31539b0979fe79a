"""Nearest-neighbour search on a sphere, with no distance limit and tolerant of spatial skew.

Sites are aggregated into a hierarchy of grid cells, each with a 3D bounding box and one
representative site (``witness``). For each point, the search descends the grid levels and prunes
every cell whose bounding box is farther away than the closest representative. Only a few candidate
cells per point remain at each level, so a point is compared with only a small fraction of the sites.
"""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    atan2,
    col,
    collect_list,
    cos,
    count,
    explode,
    flatten,
    floor,
    forall,
    greatest,
    inline,
    lit,
    min_by,
    radians,
    sin,
    sqrt,
    struct,
    transform,
    xxhash64,
)

from tallyvane.operators.skew import summary_join
from tallyvane.scratch import materialize

EARTH_RADIUS_KM = 6371.0

# Each grid level splits its parent cells 8 by 8. Cells at the finest level are 4 cm wide.
_CUTS, _GRIDS = 8, 10

_AXES = ("x", "y", "z")


def has_valid_coordinates() -> Column:
    """Check that ``lat`` and ``lon`` are non-null and in range."""
    return col("lat").between(-90, 90) & col("lon").between(-180, 180)


def find_nearest_sites(
    points_df: DataFrame, sites_df: DataFrame, tolerance_km: float = 1e-6
) -> DataFrame:
    """Find the nearest site to each distinct point in ``points_df``.

    Returns ``lat``, ``lon``, ``site_lat``, ``site_lon`` and the great-circle distance ``km``. Sites
    within ``tolerance_km`` of the minimum distance are tied, and ties resolve to the lowest
    latitude, then longitude. Returns no rows if there are no sites.
    """
    sites_df = materialize(
        sites_df.select("lat", "lon").distinct().select(_to_unit_sphere("site")),
        "sites",
    )
    pending_df = (
        points_df.select("lat", "lon")
        .distinct()
        .select(_to_unit_sphere("point"), _cell(0, "parent"))
    )
    resolved_dfs = []
    for level in range(1, _GRIDS + 2):
        candidate_cells = _filter_candidate_cells(col("cells"), tolerance_km).alias(
            "cells"
        )
        candidates_df = (
            summary_join(
                pending_df, _group_cells_by_parent(sites_df, level), ["parent"]
            )
            .select("point", candidate_cells)
            .groupBy("point")
            .agg(flatten(collect_list("cells")).alias("cells"))
            .select("point", candidate_cells)
        )
        candidates_df = materialize(candidates_df, "reachable-cells")
        is_resolved = forall("cells", lambda cell: cell["sites"] == 1)
        resolved_dfs.append(candidates_df.filter(is_resolved))
        pending_df = candidates_df.filter(~is_resolved).select(
            "point", explode("cells.id").alias("parent")
        )
        if pending_df.isEmpty():
            break

    def add_distance(site: Column) -> Column:
        km = _great_circle_km(col("point"), site).alias("km")
        return struct(site["lat"].alias("site_lat"), site["lon"].alias("site_lon"), km)

    tied_sites = F.filter(
        "near", lambda site: site["km"] <= array_min("near.km") + tolerance_km
    )
    return (
        reduce(DataFrame.union, resolved_dfs)
        .select(
            "point.lat",
            "point.lon",
            transform("cells.witness", add_distance).alias("near"),
        )
        .select("lat", "lon", inline(array(array_min(tied_sites))))
    )


def _to_unit_sphere(output_col: str) -> Column:
    """Pair the coordinates with their unit vector, which avoids date line and pole edge cases."""
    lat, lon = radians("lat"), radians("lon")
    position = (cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat))
    return struct(
        "lat", "lon", *map(lambda c, axis: c.alias(axis), position, _AXES)
    ).alias(output_col)


def _cell(level: int, output_col: str) -> Column:
    """Return a site's cell ID. Level 0 is the globe; past the last level, a cell is one site."""

    def to_cell_index(degrees: Column) -> Column:
        if level > _GRIDS:
            return degrees
        return floor(degrees / 360 * _CUTS**level).cast("double") if level else lit(0.0)

    return struct(
        *(to_cell_index(col("site")[coord]).alias(coord) for coord in ("lat", "lon"))
    ).alias(output_col)


def _group_cells_by_parent(sites_df: DataFrame, level: int) -> DataFrame:
    def get_bbox_corner(agg_func) -> Column:
        return struct(*(agg_func(f"site.{axis}").alias(axis) for axis in _AXES))

    cells_df = sites_df.groupBy(_cell(level - 1, "parent"), _cell(level, "id")).agg(
        count("*").alias("sites"),
        min_by("site", xxhash64("site")).alias("witness"),
        get_bbox_corner(F.min).alias("low"),
        get_bbox_corner(F.max).alias("high"),
    )
    return cells_df.groupBy("parent").agg(
        collect_list(struct(*cells_df.columns[1:])).alias("cells")
    )


def _filter_candidate_cells(cells: Column, tolerance_km: float) -> Column:
    """Keep the cells that may contain the point's nearest site, or a site tied with it."""
    point = col("point")

    def distance_to_representative(cell: Column) -> Column:
        return _euclidean_norm([point[axis] - cell["witness"][axis] for axis in _AXES])

    def distance_to_bbox(cell: Column) -> Column:
        low, high = cell["low"], cell["high"]
        return _euclidean_norm(
            [greatest(low[a] - point[a], point[a] - high[a], lit(0)) for a in _AXES]
        )

    # Chord lengths differ by no more than their arcs do. Doubling the tolerance covers rounding.
    search_radius = (
        array_min(transform(cells, distance_to_representative))
        + 2 * tolerance_km / EARTH_RADIUS_KM
    )
    return transform(
        array(search_radius),
        lambda radius: F.filter(cells, lambda c: distance_to_bbox(c) <= radius),
    )[0]


def _great_circle_km(left: Column, right: Column) -> Column:
    """Compute great-circle distance, numerically stable for both nearby and antipodal points."""
    diff_norm = _euclidean_norm([left[axis] - right[axis] for axis in _AXES])
    sum_norm = _euclidean_norm([left[axis] + right[axis] for axis in _AXES])
    return 2 * EARTH_RADIUS_KM * atan2(diff_norm, sum_norm)


def _euclidean_norm(vector: list[Column]) -> Column:
    return sqrt(reduce(add, (F.pow(component, 2) for component in vector)))
