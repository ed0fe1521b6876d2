"""Tests for the generic operators against brute-force references."""

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    lit,
    repeat,
    sequence,
    spark_partition_id,
)

from offerscope.operators.components import connected_components
from offerscope.operators.joins import lookup_join, shuffle_join
from offerscope.operators.quantiles import group_quantiles
from offerscope.operators.sequences import (
    CHUNK_COLUMN,
    with_row_number,
    split_into_range_chunks,
    with_exclusive_prefix_sum,
    with_neighbours,
)
from offerscope.operators.sizes import fits_broadcast
from offerscope.operators.spatial import find_nearest_site, join_within_distance
from tests.builders import table
from tests.compare import sorted_rows


def max_partition_share(df):
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_quantiles_match_numpy(spark, either_size):
    rng = random.Random(1)
    rows = [
        (
            rng.choice(["hot", "hot", None, "b"]),
            round(rng.uniform(-50, 50), 1),
            rng.randrange(4),
        )
        for _ in range(400)
    ]
    rows += [
        ("hot", None, 9),
        ("far apart", 0.5, 1),
        ("far apart", 999.5, 1),
        ("one", 3.3, 1),
    ]
    probabilities = {"min": 0.0, "p10": 0.1, "p50": 0.5, "max": 1.0}
    result = group_quantiles(
        table(spark, "key string, value double, n long", [*rows, ("unpaid", None, 1)]),
        ["key"],
        "value",
        probabilities,
        band_width=7,
        weight=col("n"),
    )
    by_key = {key: quantiles for key, *quantiles in sorted_rows(result)}
    assert by_key.pop("unpaid") == [None] * 4
    assert set(by_key) == {key for key, _, _ in rows}
    for key, quantiles in by_key.items():
        values = [v for k, v, n in rows if k == key and v is not None for _ in range(n)]
        assert quantiles == pytest.approx(
            np.quantile(values, list(probabilities.values()))
        )


def test_left_lookup_join_preserves_all_rows(spark, either_size):
    df = table(
        spark,
        "n int, key string",
        [(1, "a"), (2, "a"), (3, "b"), (4, None), (None, "a")],
    )
    lookup = table(
        spark, "key string, value int", [("a", 10), ("a", 11), ("c", 30), (None, 0)]
    )
    joined = lookup_join(df, lookup, ["key"], spread_by="n", how="left")
    assert sorted_rows(joined.select("n", "value")) == [
        (1, 10),
        (1, 11),
        (2, 10),
        (2, 11),
        (3, None),
        (4, None),
        (None, 10),
        (None, 11),
    ]


def test_salted_join_spreads_hot_key_across_partitions(spark, as_if_large):
    df = table(spark, "n int, key string", [(n, "hot") for n in range(2000)])
    lookup = table(spark, "key string, value int", [("hot", 1)])
    assert max_partition_share(lookup_join(df, lookup, ["key"], spread_by="n")) < 0.35


def test_shuffle_join_avoids_broadcast_despite_small_size_estimate(spark, capsys):
    exploded = spark.range(1).select(explode(sequence("id", lit(999))).alias("id"))
    joined = shuffle_join(exploded, spark.range(10), ["id"])
    assert len(joined.collect()) == 10
    joined.explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_fits_broadcast_uses_byte_size_not_row_count(spark):
    wide_df = spark.range(10).select(repeat(lit("x"), 1_000_000).alias("text"))
    assert fits_broadcast(wide_df)
    assert not fits_broadcast(wide_df, copies=4)


def test_lag_and_lead_across_chunks(spark, as_if_large):
    series = {"a": [5], "hot": list(range(0, 900, 3)), "y": [1, 2], "z": [7]}
    rows = [(key, timestamp) for key, times in series.items() for timestamp in times]
    random.Random(2).shuffle(rows)
    chunks = split_into_range_chunks(
        table(spark, "key string, at int", rows), "key", ["at"]
    )
    result = with_neighbours(chunks, "key", ["at"], ["at"])

    assert result.filter("key = 'hot'").select(CHUNK_COLUMN).distinct().count() == 4
    assert sorted_rows(
        result.select("key", "position", "previous.at", "following.at")
    ) == [
        (key, position, prev_time, next_time)
        for key, times in series.items()
        for position, (prev_time, next_time) in enumerate(
            zip([None, *times], [*times[1:], None]), 1
        )
    ]


def test_exclusive_prefix_sum_across_chunks(spark, as_if_large):
    df = spark.range(500).withColumn("amount", col("id") % 7).repartition(3)
    result = sorted_rows(with_exclusive_prefix_sum(df, ["id"], "amount", "before"))
    assert result == [(n, n % 7, sum(i % 7 for i in range(n))) for n in range(500)]


def test_row_number_across_chunks(spark, as_if_large):
    df = table(spark, "value int", [(-value,) for value in range(100)])
    assert sorted_rows(with_row_number(df, ["value"], "n")) == [
        (n - 100, n) for n in range(1, 101)
    ]


def brute_force_components(edges):
    groups = {node: {node} for edge in edges for node in edge}
    for left, right in edges:
        merged = groups[left] | groups[right]
        groups.update(dict.fromkeys(merged, merged))
    return sorted(map(sorted, set(map(frozenset, groups.values()))))


def component_members(components):
    groups = sorted_rows(components.groupBy("component").agg(collect_list("node")))
    assert all(component_id in members for component_id, members in groups)
    return sorted(sorted(members) for _, members in groups)


def test_connected_components_with_long_chains_and_hubs(spark, as_if_large):
    rng = random.Random(3)
    shuffled = rng.sample(range(150), 150)
    edges = [
        *zip(shuffled, shuffled[1:]),
        *((n, n + 1) for n in range(1000, 1150)),
        *((2075, n) for n in range(2000, 2150)),
        *((rng.randrange(3000, 3200), rng.randrange(3000, 3200)) for _ in range(100)),
        (-1, -1),
    ]
    result = connected_components(
        table(spark, "a long, b long", edges), edges_per_slice=64
    )
    assert component_members(result) == brute_force_components(edges)


@pytest.mark.parametrize(
    "edges", [[], [("b", "🚀"), ("🚀", "\uffee"), ("x\0a", "y"), ("x\0b", "")]]
)
def test_connected_components_with_string_nodes(spark, edges):
    result = connected_components(table(spark, "a string, b string", edges))
    assert component_members(result) == brute_force_components(edges)


def great_circle_km(a, b):
    def to_unit_vector(latitude, longitude):
        lat_rad = math.radians(latitude)
        lon_rad = math.radians(longitude)
        return (
            math.cos(lat_rad) * math.cos(lon_rad),
            math.cos(lat_rad) * math.sin(lon_rad),
            math.sin(lat_rad),
        )

    return 2 * 6371 * math.asin(math.dist(to_unit_vector(*a), to_unit_vector(*b)) / 2)


@pytest.mark.parametrize("radius_km", [0, 40, 9000])
def test_distance_join_around_poles_and_date_line(spark, either_size, radius_km):
    rng = random.Random(4)

    def generate_points():
        return [
            (
                lat + rng.uniform(-0.5, 0.5),
                (lon + rng.uniform(-spread, spread)) % 360 - 180,
            )
            for lat, lon, spread in [
                (48, 182, 1),
                (89.5, 0, 180),
                (-17, 0, 0.5),
                (0, 180, 0.5),
            ]
            for _ in range(15)
        ]

    points = generate_points()
    sites = [*generate_points(), points[0]]
    join_inputs = (
        table(
            spark,
            f"{name} int, latitude double, longitude double",
            [(n, *location) for n, location in enumerate(locations)],
        )
        for name, locations in (("point", points), ("site", sites))
    )
    result = sorted_rows(
        join_within_distance(*join_inputs, radius_km).select(
            "point", "site", "distance_km"
        )
    )
    assert result == [
        (i, j, pytest.approx(great_circle_km(point, site)))
        for i, point in enumerate(points)
        for j, site in enumerate(sites)
        if great_circle_km(point, site) <= radius_km
    ]


def test_finds_nearest_site_at_any_distance_within_radius(spark):
    points = [(0.0, 10.0), (0.0, 10.0), (0.0, 10.375), (0.0, 11.0)]
    sites = [("b", 0.03125, 10.0), ("a", -0.03125, 10.0), ("c", 0.0, 10.0625)]
    result = find_nearest_site(
        table(spark, "latitude double, longitude double", points),
        table(spark, "name string, latitude double, longitude double", sites),
        radius_km=50,
    )
    assert sorted_rows(result.select("longitude", "site.name")) == [
        (10, "a"),
        (10.375, "c"),
    ]
