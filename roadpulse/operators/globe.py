"""Distances on the globe and joins of places by them.

Positions are also kept as kilometres along three axes, so that near places are
near on each of them, at the poles and the date line too.
"""

from __future__ import annotations

import functools
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
FARTHEST_KM = math.pi * EARTH_RADIUS_KM
AXES = ["x", "y", "z"]
PLACE = ["latitude", "longitude"]


def position() -> list[Column]:
    """A place on the globe as kilometres along three axes."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return [
        (EARTH_RADIUS_KM * F.cos(lat) * F.cos(lon)).alias("x"),
        (EARTH_RADIUS_KM * F.cos(lat) * F.sin(lon)).alias("y"),
        (EARTH_RADIUS_KM * F.sin(lat)).alias("z"),
    ]


def distance_km(one: str, other: str) -> Column:
    """Great-circle distance of two structs with a latitude and a longitude."""
    lat = [F.radians(f"{side}.latitude") for side in (one, other)]
    lon = [F.radians(f"{side}.longitude") for side in (one, other)]
    half = F.sin((lat[0] - lat[1]) / 2) ** 2 + F.cos(lat[0]) * F.cos(lat[1]) * F.sin((lon[0] - lon[1]) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def pairs_within(places: DataFrame, others: DataFrame, km: float) -> DataFrame:
    """(place, other, distance_km) for all pairs at most so far apart, a place and itself included.

    Space is cut into cubes of twice the distance, so a place looks into two of them at most along each axis.
    """

    def cube(value: Column) -> Column:
        return F.floor(value / (2 * km))

    cubes = [f"cube_{axis}" for axis in AXES]
    near = others.select(F.struct("*").alias("other"), *position()).select("other", *[cube(F.col(a)).alias(c) for a, c in zip(AXES, cubes)])
    around = places.select(F.struct("*").alias("place"), *position())
    for axis, name in zip(AXES, cubes):
        around = around.withColumn(name, F.explode(F.sequence(cube(F.col(axis) - km), cube(F.col(axis) + km))))
    pairs = around.join(near, cubes).select("place", "other", distance_km("place", "other").alias("distance_km"))
    return pairs.where(F.col("distance_km") <= km)


def nearest(places: DataFrame, others: DataFrame, k: int, ties: list[str], start_km: float = 0.25) -> DataFrame:
    """Each place's k nearest others elsewhere: (place, rank, other, distance_km), equal distances by the columns `ties`.

    Both tables hold every position once. A place first looks around in a small
    area; while it doesn't find k others that are nearer than all beyond, it
    looks again in one four times as wide, in the end over the whole globe. So
    the search takes few steps in a city and still finds what is far away.
    """
    rank = F.row_number().over(Window.partitionBy("place").orderBy("distance_km", *[f"other.{name}" for name in ties]))
    elsewhere = ~functools.reduce(Column.__and__, [F.col(f"place.{name}") == F.col(f"other.{name}") for name in PLACE])
    parts, km, left = [], start_km, places
    while True:
        best = pairs_within(left, others, km).where(elsewhere).withColumn("rank", rank).where(F.col("rank") <= k).checkpoint()
        if km >= FARTHEST_KM:
            parts.append(best)
            break
        done = best.where(F.col("rank") == k).select("place")
        parts.append(best.join(done, "place", "left_semi"))
        left = left.join(done.select("place.*"), PLACE, "left_anti").checkpoint()
        if left.isEmpty():
            break
        km *= 4
    return functools.reduce(DataFrame.unionByName, parts).select("place", "rank", "other", "distance_km")
