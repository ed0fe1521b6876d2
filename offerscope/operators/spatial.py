"""Geospatial distance join, implemented as an equi-join on grid cells."""

from __future__ import annotations

from itertools import product
from typing import TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    struct,
)

from offerscope.functions.geo import COORDINATE_COLUMNS, to_cartesian_km, distance_km
from offerscope.operators.joins import shuffle_join
from offerscope.operators.sizes import fits_broadcast
from offerscope.workspace import materialize

Index = TypeVar("Index", int, Column)

_AXES = ("x", "y", "z")
_MIN_CELL_KM = 0.1
# Base used to pack a cell's three indices into one long. Large enough for the minimum cell size.
_CELLS_PER_AXIS = 1 << 20
_ROUNDING_MARGIN_KM = 1e-6
_NUM_SALT_BUCKETS = 32


def join_within_distance(
    points: DataFrame, sites: DataFrame, radius_km: float
) -> DataFrame:
    """Join each point to every site at most ``radius_km`` away, adding ``distance_km``.

    Both sides must have valid ``latitude`` and ``longitude`` columns; the result keeps the point's.
    Cells are 3D Cartesian cubes, one radius wide, so the poles and the antimeridian need no special
    handling. Each site is replicated to its own cell and the 26 adjacent ones, and each point joins
    on its own cell only.
    """
    padded_radius_km = radius_km + _ROUNDING_MARGIN_KM
    cell_km = max(padded_radius_km, _MIN_CELL_KM)
    cell_offsets = [_cell_id(*offset) for offset in product((-1, 0, 1), repeat=3)]
    point_cells = _with_cell(points, "_point", cell_km)
    site_cells = (
        _with_cell(sites, "_site", cell_km)
        .withColumnsRenamed(
            {"latitude": "_site_latitude", "longitude": "_site_longitude"}
        )
        .withColumn("_step", explode(lit(cell_offsets)))
        .withColumn("_cell", col("_cell") + col("_step"))
    )
    if fits_broadcast(sites, copies=len(cell_offsets)):
        pairs = point_cells.join(broadcast(site_cells), "_cell")
    else:
        salt = pmod(F.hash(*COORDINATE_COLUMNS), lit(_NUM_SALT_BUCKETS))
        all_salts = explode(sequence(lit(0), lit(_NUM_SALT_BUCKETS - 1)))
        salted_sites = site_cells.withColumn("_salt", all_salts)
        pairs = shuffle_join(
            point_cells.withColumn("_salt", salt), salted_sites, ["_cell", "_salt"]
        )

    # Prefilter on chord length: it never exceeds the arc and drops most pairs without trigonometry.
    deltas = [col(f"_point_{axis}") - col(f"_site_{axis}") for axis in _AXES]
    arc_km = distance_km(
        *map(col, (*COORDINATE_COLUMNS, "_site_latitude", "_site_longitude"))
    )
    site_columns = sites.drop(*COORDINATE_COLUMNS).columns
    return (
        pairs.filter(sum(delta * delta for delta in deltas) <= padded_radius_km**2)
        .select(*points.columns, *site_columns, arc_km.alias("distance_km"))
        .filter(col("distance_km") <= radius_km)
    )


def find_nearest_site(
    points: DataFrame, sites: DataFrame, radius_km: float
) -> DataFrame:
    """Find the nearest site for each distinct point that has one within ``radius_km``.

    The ``site`` struct holds the distance and the site's columns, whose sort order breaks ties.
    Most points have a site well within the radius, so a narrower search with 25 times fewer pairs
    runs first, and the full radius is searched only for unmatched points.
    """
    site = struct("distance_km", *sites.drop(*COORDINATE_COLUMNS).columns)

    def search(query_points: DataFrame, search_radius_km: float) -> DataFrame:
        pairs = join_within_distance(query_points, sites, search_radius_km)
        return pairs.groupBy(*COORDINATE_COLUMNS).agg(F.min(site).alias("site"))

    distinct_points = points.select(*COORDINATE_COLUMNS).distinct()
    matched = materialize(search(distinct_points, radius_km / 5))
    return matched.union(
        search(
            distinct_points.join(matched, list(COORDINATE_COLUMNS), "left_anti"),
            radius_km,
        )
    )


def _with_cell(df: DataFrame, prefix: str, cell_km: float) -> DataFrame:
    axis_cols = [f"{prefix}_{axis}" for axis in _AXES]
    x, y, z = (floor(col(name) / cell_km) for name in axis_cols)
    cartesian_df = df.withColumns(
        dict(zip(axis_cols, to_cartesian_km(*COORDINATE_COLUMNS)))
    )
    return cartesian_df.withColumn("_cell", _cell_id(x, y, z))


def _cell_id(x: Index, y: Index, z: Index) -> Index:
    return (x * _CELLS_PER_AXIS + y) * _CELLS_PER_AXIS + z
