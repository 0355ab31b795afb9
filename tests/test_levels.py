"""Change points, daily summaries, the layout by place and time, and risk scores on planted or whole data."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from roadpulse.operators import levels, summaries
from roadpulse.plans import history, modeling, places
from roadpulse.plans.common import readings
from roadpulse.session import run_dir
from roadpulse.sources.clustered import rows_read_by_area, write_clustered

SCHEMA = "line_no long, reading_ts timestamp, latitude double, longitude double, vehicle_count int"


def test_planted_change_is_found_however_rows_are_divided(spark):
    rng, start = np.random.default_rng(5), dt.datetime(2024, 1, 1)
    counts = [*rng.poisson(40, 333), *rng.poisson(60, 200)]
    rows = [(i, start + dt.timedelta(minutes=17 * i), 47.0, 6.0, int(v)) for i, v in enumerate(counts)]
    rows += [(1000 + i, start, 48.0, 6.0, 7) for i in range(50)]  # never changes
    found = [levels.change_points(spark.createDataFrame(order, SCHEMA).repartition(n)).collect() for order, n in ((rows, 1), (rows[::-1], 7))]
    assert found[0] == found[1] and len(found[0]) == 1 and abs(found[0][0].change_line_no - 333) <= 3


def test_weekly_season_is_recovered(spark):
    start = dt.datetime(2024, 1, 1, 12)
    rows = [(d, start + dt.timedelta(days=d), 47.0, 6.0, 100 + 10 * (d % 7) + (500 if d == 40 else 0)) for d in range(90) if d not in (20, 21, 55)]
    found = levels.seasonal_levels(spark.createDataFrame(rows, SCHEMA)).orderBy("day").collect()
    assert len(found) == 90 and all(r.trend + r.season == 100 + 10 * (i % 7) for i, r in enumerate(found) if 14 <= i < 76)
    assert found[20].observed is None and found[20].level == 160 and found[40].remainder == 500


def test_a_long_silence_has_no_level(spark):
    start = dt.datetime(2024, 1, 1, 12)
    rows = [(d, start + dt.timedelta(days=d), 47.0, 6.0, 100) for d in (0, 40)]
    found = levels.seasonal_levels(spark.createDataFrame(rows, SCHEMA)).orderBy("day").collect()
    assert [r.trend for r in found] == [100.0] * 15 + [None] * 11 + [100.0] * 15
    assert [r.level for r in found] == [r.trend for r in found]


def test_summaries_answer_within_their_errors(spark, sf01):
    rows = readings(spark, sf01).where("reading_ts IS NOT NULL").withColumn("day", F.to_date("reading_ts")).select("day", "latitude", "longitude", "vehicle_count").toPandas()
    found = history.rolling_28_day_figures(spark, sf01).collect()
    assert {r.day for r in found} == set(rows.day)
    for r in found:
        window = rows[(rows.day <= r.day) & (rows.day > r.day - dt.timedelta(days=28))]
        counts = np.sort(window.vehicle_count.dropna())
        exact = len(window.dropna(subset=["latitude", "longitude"]).drop_duplicates(["latitude", "longitude"]))
        assert r.n == len(window) and abs(r.avg_vehicle_count - counts.mean()) < 1e-9 and abs(r.approx_locations - exact) <= 0.05 * exact
        low, high = np.searchsorted(counts, r.median_vehicle_count, "left") + 1, np.searchsorted(counts, r.median_vehicle_count, "right")
        assert high >= 0.48 * len(counts) - 1 and low <= 0.52 * len(counts) + 1 and r.median_vehicle_count in counts


def test_a_new_day_leaves_other_summaries_alone(spark):
    path, at = f"{run_dir(spark, 'summaries-test')}/days", lambda day: dt.datetime(2024, 1, day)
    frame = lambda *rows: spark.createDataFrame([(i, at(d), lat, 6.0, v) for i, (d, lat, v) in enumerate(rows)], SCHEMA)
    summaries.write_summaries(frame((1, 47.0, 5), (1, 47.0, 7), (2, None, None)), path)
    summaries.write_summaries(frame((3, 48.0, 9), (3, 47.0, None)), path)
    summaries.write_summaries(frame((2, None, None), (2, 47.0, None)), path)
    stored = summaries.read_summaries(spark, path)
    assert [tuple(r) for r in stored.select("day", "n").orderBy("day").collect()] == [(at(1).date(), 2), (at(2).date(), 2), (at(3).date(), 2)]
    assert tuple(summaries.figures_between(stored, "2024-01-01", "2024-01-03").first()) == (6, 7.0, 2, 7)
    assert tuple(summaries.figures_between(stored, "2024-01-02", "2024-01-02").first()) == (2, None, 1, None)
    assert tuple(summaries.figures_between(stored, "2025-01-02", "2025-01-02").first()) == (0, None, 0, None)


def test_layout_keeps_all_rows_and_reads_few(spark, sf01):
    rows, path = readings(spark, sf01), f"{run_dir(spark, 'layout-test')}/readings"
    write_clustered(rows, path, least_files=60)
    written = spark.read.parquet(path)
    assert written.exceptAll(rows).isEmpty() and written.count() == rows.count()
    cells = rows_read_by_area(written).toPandas()
    per_month = cells.groupby("month").n.transform("sum")
    assert cells.n.sum() == rows.where("reading_ts IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL").count()
    assert (cells.n <= cells.rows_read).all() and cells.rows_read.sum() < 0.6 * per_month.sum()
    job = places.cluster_readings_by_place_and_time(spark, sf01)
    assert job.agg(F.sum("n")).first()[0] == cells.n.sum()


def test_risk_is_a_chance_on_later_months(spark, sf01):
    found = modeling.calibrated_risk_score(spark, sf01).toPandas()

    def error(column):
        bins = found.groupby((found[column] * 10).astype(int).clip(upper=9))
        return sum(len(b) * abs(b[column].mean() - b.is_high.mean()) for _, b in bins) / len(found)

    ordered = found.sort_values(["raw_risk", "risk"])
    assert len(found) > 5000 and (ordered.risk.diff().dropna() > -1e-12).all() and found.risk.between(0, 1).all()
    assert error("risk") <= 0.02 and error("risk") < error("raw_risk")
    assert ((found.risk - found.is_high) ** 2).mean() < 0.6 * found.is_high.var()
