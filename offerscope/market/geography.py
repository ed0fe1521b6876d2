"""Geospatial analytics: geocoding, commuting-radius aggregates, map grids and hiring hotspots."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    desc_nulls_last,
    explode,
    inline,
    lit,
    lower,
    min_by,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from offerscope.functions.geo import (
    COORDINATE_COLUMNS,
    grid_cell,
    has_valid_coordinates,
)
from offerscope.operators.components import connected_components
from offerscope.operators.joins import lookup_join
from offerscope.operators.ranking import first_per_key
from offerscope.operators.spatial import find_nearest_site, join_within_distance
from offerscope.workspace import materialize

ZOOM_LEVELS = (1, 4, 16, 64)


def fill_coordinates(offers: DataFrame, communes: DataFrame) -> DataFrame:
    """Return each offer's coordinates and the geocoding ``method`` used.

    Use the offer's own coordinates if valid (``given``). Otherwise fall back to the centre of the
    commune matching its ``commune_code`` (``commune``), then of the most populous commune matching
    its city name and department (``city``). If nothing matches, the method is ``none``.
    """
    valid_communes = communes.filter(has_valid_coordinates()).withColumns(
        {
            "town": struct("commune_code", *COORDINATE_COLUMNS),
            "name": lower("commune_name"),
        }
    )
    code_lookup = valid_communes.select("commune_code", col("town").alias("commune"))
    population_order = [desc_nulls_last("population"), "commune_code"]
    name_lookup = first_per_key(
        valid_communes, ["department_code", "name"], population_order
    ).select(
        col("department_code").alias("department"), "name", col("town").alias("city")
    )

    given_location = struct(
        lit(None).cast("string").alias("commune_code"), *COORDINATE_COLUMNS
    )
    locations = offers.select(
        "id",
        "commune_code",
        "department",
        lower("city").alias("name"),
        when(has_valid_coordinates(), given_location).alias("given"),
    )
    locations = lookup_join(
        locations, code_lookup, ["commune_code"], spread_by="id", how="left"
    )
    locations = lookup_join(
        locations, name_lookup, ["department", "name"], spread_by="id", how="left"
    )

    methods = ("given", "commune", "city")
    method = coalesce(
        *(when(col(name).isNotNull(), name) for name in methods), lit("none")
    )
    return locations.withColumn("place", coalesce(*methods)).select(
        "id", method.alias("method"), "place.*"
    )


def find_nearest_commune(
    offers: DataFrame, communes: DataFrame, radius_km: float = 50.0
) -> DataFrame:
    """Find each geolocated offer's nearest commune within the radius and compare their departments.

    Many offers share a commune's centre, so the search runs once per distinct point.
    """
    valid_offers = materialize(
        offers.filter(has_valid_coordinates()).select(
            "id", "department", *COORDINATE_COLUMNS
        )
    )
    valid_communes = communes.filter(has_valid_coordinates()).select(
        "commune_code", "department_code", *COORDINATE_COLUMNS
    )
    nearest = find_nearest_site(valid_offers, valid_communes, radius_km)
    return lookup_join(
        valid_offers, nearest, COORDINATE_COLUMNS, spread_by="id", how="left"
    ).select(
        "id",
        "site.commune_code",
        "site.distance_km",
        (col("site.department_code") == col("department")).alias("same_department"),
    )


def aggregate_within_radius(
    offers: DataFrame, communes: DataFrame, radius_km: float = 30.0
) -> DataFrame:
    """Compute offer count, remote count and mean salary within each geolocated commune's radius."""
    points = (
        offers.filter(has_valid_coordinates())
        .groupBy(*COORDINATE_COLUMNS)
        .agg(
            F.count("*").alias("nb_offres"),
            count_if("is_remote").alias("remote_offers"),
            F.count("salary_median").alias("paid"),
            F.sum("salary_median").alias("payroll"),
        )
    )
    valid_communes = communes.filter(has_valid_coordinates()).select(
        "commune_code", *COORDINATE_COLUMNS
    )
    return (
        join_within_distance(points, valid_communes, radius_km)
        .unionByName(valid_communes, allowMissingColumns=True)
        .groupBy("commune_code")
        .agg(
            zeroifnull(F.sum("nb_offres")).alias("nb_offres"),
            zeroifnull(F.sum("remote_offers")).alias("remote_offers"),
            try_divide(F.sum("payroll"), F.sum("paid")).alias("avg_salary"),
        )
    )


def aggregate_by_grid_cell(
    offers: DataFrame, levels: Sequence[int] = ZOOM_LEVELS
) -> DataFrame:
    """Count offers per grid cell at each zoom level and compute their centroid."""
    points = (
        offers.filter(has_valid_coordinates())
        .groupBy(*COORDINATE_COLUMNS)
        .agg(F.count("*").alias("offers"), count_if("is_remote").alias("remote"))
    )
    cells = [
        struct(lit(zoom).alias("cells_per_degree"), *grid_cell(zoom)) for zoom in levels
    ]
    return (
        points.select("*", inline(array(*cells)))
        .groupBy("cells_per_degree", "cell_y", "cell_x")
        .agg(
            F.sum("offers").alias("nb_offres"),
            F.sum("remote").alias("remote_offers"),
            *_weighted_centroid(),
        )
    )


def find_hotspots(
    offers: DataFrame,
    cells_per_degree: int = 16,
    min_offers: int = 3,
    min_share: Fraction = Fraction(1, 2000),
) -> DataFrame:
    """Cluster dense grid cells sharing an edge or corner. A cluster's lowest cell identifies it."""
    cells = materialize(
        offers.filter(has_valid_coordinates())
        .groupBy(*grid_cell(cells_per_degree))
        .agg(
            F.count("*").alias("offers"),
            *(avg(name).alias(name) for name in COORDINATE_COLUMNS),
        )
    )
    count = col("offers")
    total = cells.agg(F.sum("offers")).scalar()
    # Number cells in row-major order, with padding between rows so that longitude does not wrap.
    row_stride = 360 * cells_per_degree + 2
    dense_cells = cells.filter(
        (count >= min_offers)
        & (count * min_share.denominator >= total * min_share.numerator)
    ).withColumn("node", col("cell_y") * row_stride + col("cell_x"))

    forward_neighbours = array(
        *(
            col("node") + offset
            for offset in (0, 1, row_stride - 1, row_stride, row_stride + 1)
        )
    )
    edges = dense_cells.select("node", explode(forward_neighbours).alias("other")).join(
        dense_cells.select(col("node").alias("other")), "other"
    )
    return (
        dense_cells.join(connected_components(edges), "node")
        .groupBy("component")
        .agg(
            *(min_by(name, "node").alias(name) for name in ("cell_y", "cell_x")),
            F.count("*").alias("cells"),
            F.sum(count).alias("nb_offres"),
            *_weighted_centroid(),
        )
        .drop("component")
    )


def _weighted_centroid() -> list[Column]:
    """Return aggregate expressions for the mean coordinates, weighted by the ``offers`` column."""
    weight = col("offers")
    return [
        (F.sum(col(name) * weight) / F.sum(weight)).alias(name)
        for name in COORDINATE_COLUMNS
    ]
