"""Geospatial helpers for latitude and longitude in degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    asin,
    coalesce,
    col,
    cos,
    floor,
    least,
    lit,
    radians,
    sin,
    sqrt,
)

EARTH_RADIUS_KM = 6371.0

COORDINATE_COLUMNS = ("latitude", "longitude")


def has_valid_coordinates() -> Column:
    """Check that ``latitude`` and ``longitude`` are in range and not the (0, 0) placeholder."""
    latitude = col("latitude")
    longitude = col("longitude")
    in_range = latitude.between(-90, 90) & longitude.between(-180, 180)
    return coalesce(in_range & ((latitude != 0) | (longitude != 0)), lit(False))


def distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Compute the haversine great-circle distance; identical points return exactly 0."""
    sin_half_dlat = sin(radians(lat_b - lat_a) / 2)
    sin_half_dlon = sin(radians(lon_b - lon_a) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + cos(radians(lat_a)) * cos(radians(lat_b)) * sin_half_dlon * sin_half_dlon
    )
    return 2 * EARTH_RADIUS_KM * asin(sqrt(least(haversine, lit(1.0))))


def to_cartesian_km(latitude: Column | str, longitude: Column | str) -> list[Column]:
    """Convert a point to Earth-centred Cartesian x, y and z coordinates in kilometres."""
    lat_rad = radians(latitude)
    lon_rad = radians(longitude)
    unit_vector = (
        cos(lat_rad) * cos(lon_rad),
        cos(lat_rad) * sin(lon_rad),
        sin(lat_rad),
    )
    return [EARTH_RADIUS_KM * component for component in unit_vector]


def grid_cell(cells_per_degree: int) -> list[Column]:
    """Return the ``cell_y`` and ``cell_x`` indices of the grid cell containing the point."""
    return [
        floor(col("latitude") * cells_per_degree).alias("cell_y"),
        floor(col("longitude") * cells_per_degree).alias("cell_x"),
    ]
