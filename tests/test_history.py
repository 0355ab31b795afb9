"""Cleaning, episodes, retraining and CSV landing on cases that the tables may not hold."""

from __future__ import annotations

import datetime as dt

from roadpulse.operators import cleaning, history
from roadpulse.plans import ingest, modeling
from roadpulse.plans.common import readings
from roadpulse.schema import PROCESSED_COLUMNS

SCHEMA = "line_no long, reading_ts timestamp, latitude double, longitude double, vehicle_count int, traffic_condition string"


def test_episodes_across_midnight_and_gaps(spark):
    at = lambda day, hour, minute=0: dt.datetime(2024, 1, day, hour, minute)
    rows = [
        (1, at(1, 22), "High", 5), (2, at(1, 23, 30), "High", None), (3, at(2, 1), "High", 9), (4, at(2, 1), None, 50),
        (5, at(2, 1, 30), "High", 1), (6, at(2, 4), "High", 2), (7, at(2, 23), "High", 3), (8, at(3, 0), "High", 4),
        (9, at(4, 0), "High", 6), (10, at(4, 1), "Low", 6), (11, at(4, 2), "High", 7), (12, at(5, 2), "High ", 7),
    ]
    found = history.congestion_episodes(spark.createDataFrame([(n, t, 1.0, 2.0, v, c) for n, t, c, v in rows], SCHEMA))
    got = sorted((r.start_line_no, r.readings, r.peak_vehicle_count) for r in found.collect())
    assert got == [(1, 3, 9), (5, 1, 1), (6, 1, 2), (7, 2, 4), (9, 1, 6), (11, 1, 7)]


def test_cleaning_twice_changes_nothing(spark, odd):
    once = cleaning.usable_readings(cleaning.repaired(readings(spark, odd))).cache()
    twice = cleaning.usable_readings(cleaning.repaired(once))
    assert once.exceptAll(twice).isEmpty() and twice.exceptAll(once).isEmpty()
    names = spark.createDataFrame([(" rAIN ",), ("Ra in",), ("",), (None,), ("FOG\n",), ("ſnow",)], "weather_condition string")
    assert [r[0] for r in names.select(cleaning.known_name("weather_condition")).collect()] == ["Rain", None, None, None, "Fog", None]


def test_csv_files_with_columns_in_any_order(spark, tmp_path):
    # Made-up lines with texts that CSV has to quote, an empty text and fields with nothing in them.
    files = tmp_path / "files"
    files.mkdir()
    (files / "a.csv").write_text('Timestamp,Latitude,Weather_Condition\n2024-01-02 03:04:05,1.5,"a ""b"", c\r\nd"\n,2.5,""\n', newline="")
    (files / "b.csv").write_text("Traffic_Condition,Timestamp\n High ,2024-01-02 03:04:05\n", newline="")
    for _ in range(2):
        landed = ingest.land_csv(spark, str(files), str(tmp_path / "target"))
    first, second, third = landed.orderBy("line_no").collect()
    assert landed.columns == PROCESSED_COLUMNS
    assert (first.latitude, first.weather_condition, first.day) == (1.5, 'a "b", c\r\nd', 2)
    assert (second.latitude, second.weather_condition, second.reading_ts) == (2.5, "", None)
    assert (third.traffic_condition, third.latitude, third.month) == (" High ", None, 1)


def test_each_month_is_scored_by_a_model_of_earlier_ones(spark, sf001):
    months = modeling.retrain_month_by_month(spark, sf001).orderBy("month").collect()
    assert [r.month.month for r in months] == [2, 3, 4, 5, 6] and months[0].first_accuracy == months[0].accuracy
    assert sum(r.accuracy * r.test_rows for r in months) / sum(r.test_rows for r in months) >= 0.7
    assert all(b.train_rows > a.train_rows for a, b in zip(months, months[1:]))
