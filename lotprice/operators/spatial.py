"""Neighbour searches between lots without comparing every pair.

Positions become points in space on the Earth's sphere and are bucketed into
cubes at least as wide as the search radius. A straight line is never longer
than the way over the ground, so all neighbours lie in a point's own or an
adjacent cube, also across the 180th meridian and at the poles. Candidate pairs
come from an equi-join on cubes, so the work grows with the number of nearby
pairs, not with the square of the number of points.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lotprice.functions.geo import EARTH_RADIUS_KM, haversine_km
from lotprice.operators.ordering import reliable_checkpoint

HALF_CIRCUMFERENCE_KM = math.pi * EARTH_RADIUS_KM


def _cube(lat: str, lon: str, width_km: float) -> list[Column]:
    """Cube numbers along three axes of a position given in degrees."""
    phi, lam = F.radians(lat), F.radians(lon)
    axes = F.cos(phi) * F.cos(lam), F.cos(phi) * F.sin(lam), F.sin(phi)
    return [F.floor(axis * F.lit(EARTH_RADIUS_KM / width_km)).cast("bigint") for axis in axes]


def pairs_within(queries: DataFrame, points: DataFrame, radius_km: float, key: str = "lot_id",
                 lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Pairs (query, point) with different keys at most ``radius_km`` apart.

    Returns the query's columns plus ``neighbour`` (the point's key) and
    ``distance_km``.
    """
    x, y, z = "_x", "_y", "_z"
    # A little wider than the radius, so that rounding loses no pair at its edge.
    width = radius_km * 1.000001 + 1e-6
    steps = (-1, 0, 1)
    offsets = F.array(*[F.struct(F.lit(dx).alias(x), F.lit(dy).alias(y), F.lit(dz).alias(z))
                        for dx in steps for dy in steps for dz in steps])
    a = queries.withColumns(dict(zip((x, y, z), _cube(lat, lon, width)))).withColumn("_o", F.explode(offsets))
    a = a.withColumns({axis: F.col(axis) + F.col("_o")[axis] for axis in (x, y, z)}).drop("_o")
    b = points.select(F.col(key).alias("neighbour"), F.col(lat).alias("_blat"), F.col(lon).alias("_blon"),
                      *[cube.alias(axis) for axis, cube in zip((x, y, z), _cube(lat, lon, width))])
    return (a.join(b, [x, y, z])
            .where(F.col(key) != F.col("neighbour"))
            .withColumn("distance_km", haversine_km(F.col(lat), F.col(lon), F.col("_blat"), F.col("_blon")))
            .where(F.col("distance_km") <= radius_km)
            .drop(x, y, z, "_blat", "_blon"))


def nearest_neighbours(points: DataFrame, k: int = 3, key: str = "lot_id", lat: str = "lat",
                       lon: str = "lon", start_km: float = 0.5) -> DataFrame:
    """The ``k`` nearest other points of every point.

    Returns ``key, rank, neighbour, distance_km``. Rounds search a radius that
    doubles from ``start_km``: a point with at least ``k`` partners inside the
    radius has its exact ``k`` nearest among them, so it is settled; only the
    unsettled points go on to the next, wider round. Ties in distance are
    broken by the neighbour key.
    """
    points = reliable_checkpoint(points.select(key, lat, lon))
    need = min(k, points.count() - 1)
    empty = points.sparkSession.createDataFrame(
        [], f"{key} string, rank int, neighbour string, distance_km double")
    if need <= 0:
        return empty
    remaining, found, radius = points, [], start_km
    while True:
        final = radius >= HALF_CIRCUMFERENCE_KM
        pairs = pairs_within(remaining, points, min(radius, HALF_CIRCUMFERENCE_KM), key, lat, lon)
        w = Window.partitionBy(key).orderBy(F.col("distance_km"), F.col("neighbour"))
        ranked = pairs.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
        settled_keys = (ranked.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
                        .where(F.col("_n") >= need).select(key))
        if final:
            found.append(ranked)
            break
        found.append(ranked.join(settled_keys, key, "left_semi"))
        remaining = reliable_checkpoint(remaining.join(settled_keys, key, "left_anti"))
        if remaining.isEmpty():
            break
        radius *= 2
    out = found[0]
    for part in found[1:]:
        out = out.unionByName(part)
    return out.select(key, F.col("rank").cast("int"), "neighbour", "distance_km")
