"""Nearest places, accident areas and congestion paths on made-up positions that the tables may not hold."""

from __future__ import annotations

import datetime as dt
import math
import random

from roadpulse.operators.areas import accident_clusters, connected
from roadpulse.operators.globe import EARTH_RADIUS_KM, nearest, pairs_within
from roadpulse.operators.spread import spread_paths


def km(a, b):
    (lat1, lon1), (lat2, lon2) = [[math.radians(x) for x in p] for p in (a, b)]
    h = math.sin((lat1 - lat2) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon1 - lon2) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * math.asin(math.sqrt(min(1, h)))


def test_nearest_equals_all_pairs(spark):
    """A dense town, a lonely place at the antipode, one across the date line and one at a pole."""
    rng = random.Random(3)
    town = [(47 + rng.random() / 50, 6 + rng.random() / 50) for _ in range(60)]
    far = [(-47.0, -174.0), (0.0, 179.999), (0.0, -179.999), (90.0, 0.0)]
    sensors, places = town + far, town[:20] + far + [(47.5, 6.5)]
    frame = lambda rows: spark.createDataFrame(rows, "latitude double, longitude double")
    got = {}
    for r in nearest(frame(places), frame(sensors), k=3, ties=["latitude", "longitude"]).collect():
        got[(*r.place,), r["rank"]] = (*r.other,)
        assert abs(r.distance_km - km(r.place, r.other)) < 1e-6
    assert got == {(p, n): s for p in places for n, s in enumerate(sorted((s for s in sensors if s != p), key=lambda s: (km(p, s), s))[:3], 1)}
    few = nearest(frame(places[:2]), frame(sensors[:2]), k=3, ties=["latitude", "longitude"]).collect()
    assert len(few) == 2 and nearest(frame([]), frame(sensors), k=3, ties=["latitude", "longitude"]).isEmpty()


def test_pairs_reach_over_the_date_line(spark):
    places = spark.createDataFrame([(0.0, 179.999), (0.0, -179.999), (0.0, 179.9)], "latitude double, longitude double")
    assert pairs_within(places, places, 1.0).count() == 5


def test_clusters_are_joined_across_cells_in_any_order(spark):
    """Two crowds joined by a chain of dense spots, a spot at the edge of both names, and one alone."""
    step = 0.4 / 111.19
    spots = [(47 + i * step, 6.0) for i in range(9)]
    rows = [(100 * i + n, *spots[i]) for i in (8, 7, 6, 5, 4, 3, 2, 1) for n in range(5)]
    rows += [(9000, *spots[0]), (9001, 48.0, 6.0)]
    for order in (rows, rows[::-1]):
        found = {r.line_no: (r.dense, r.cluster_id) for r in accident_clusters(spark.createDataFrame(order, "line_no long, latitude double, longitude double")).collect()}
        assert found == {line: (True, 100) if line < 9000 else (False, 100 if line == 9000 else None) for line, *_ in rows}


def test_long_chains_are_one_component(spark):
    numbers = random.Random(1).sample(range(1000), 300)
    links = [(a, b) for x, y in zip(numbers, numbers[1:]) for a, b in ((x, y), (y, x))]
    assert connected(spark.createDataFrame(links, "a long, b long")).where(f"component != {min(numbers)}").isEmpty()


def test_paths_of_congestion(spark):
    """Made-up jams that run along three of four sensors on three days, and further on one day only."""
    schema = "line_no long, reading_ts timestamp, latitude double, longitude double, vehicle_count int, traffic_condition string"
    rows = []
    for day in (1, 2, 3):
        for place in range(4 if day == 1 else 3):
            rows.append((10 * day + place, dt.datetime(2024, 3, day, 12, 20 * place), 47.0 + place / 100, 6.0, 9, "High") if place < 3 else (13, dt.datetime(2024, 3, day, 13, 5), 47.03, 6.0, 9, "High"))
    found = {(r.path, r.locations, r.days) for r in spread_paths(spark.createDataFrame(rows, schema)).collect()}
    # The third sensor is also within an hour of the first.
    assert found == {("10>11", 2, 3), ("11>12", 2, 3), ("10>12", 2, 3), ("10>11>12", 3, 3)}
