"""Approximate queries against exact answers, within their stated error."""

from __future__ import annotations

import bisect

import pytest
from pyspark.sql import functions as F

from roadpulse.plans import reports
from roadpulse.plans.common import raw_lines, readings


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_distinct_locations_within_five_percent(spark, request, which):
    folder = request.getfixturevalue(which)
    exact = raw_lines(spark, folder).where("latitude IS NOT NULL AND longitude IS NOT NULL").select(
        "latitude", "longitude").distinct().count()
    est = reports.approx_distinct_locations(spark, folder).first()[0]
    assert abs(est - exact) <= 0.05 * exact


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_vehicle_quantiles_within_rank_bounds(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = readings(spark, folder).where("reading_ts IS NOT NULL AND vehicle_count IS NOT NULL")
    per_hour = {}
    for r in rows.groupBy("hour").agg(F.sort_array(F.collect_list("vehicle_count")).alias("v")).collect():
        per_hour[r["hour"]] = r["v"]
    got = reports.approx_vehicle_quantiles_by_hour(spark, folder).collect()
    assert {r["hour"] for r in got} == set(per_hour)
    for r in got:
        values = per_hour[r["hour"]]
        n = len(values)
        assert r["n"] == n
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            v = r[name]
            lo, hi = bisect.bisect_left(values, v), bisect.bisect_right(values, v)
            assert v in values
            assert hi >= (q - 0.01) * n and lo <= (q + 0.01) * n, (r["hour"], name)


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_heavy_hitters_within_bounds(spark, request, which):
    folder = request.getfixturevalue(which)
    located = raw_lines(spark, folder).where("latitude IS NOT NULL AND longitude IS NOT NULL")
    total = located.count()
    exact = {(r[0], r[1]): r[2] for r in located.groupBy("latitude", "longitude").count().collect()}
    got = {(r[0], r[1]): r[2] for r in reports.approx_top_locations(spark, folder).collect()}
    for loc, n in exact.items():
        if n >= 0.05 * total:
            assert loc in got
        if n < 0.04 * total:
            assert loc not in got
    for loc, n in got.items():
        assert abs(n - exact[loc]) <= 0.005 * total
