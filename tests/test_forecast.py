"""Next-hour forecast against a plain version of its rule, and its backtest against simpler forecasts."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from roadpulse.ml import forecast
from roadpulse.plans import modeling
from roadpulse.plans.common import readings

CONDITIONS = ["High", "Medium", "Low"]
HOUR = dt.timedelta(hours=1)


def kind(hour):
    return hour.hour, hour.weekday() >= 5


def test_forecast_matches_its_rule(spark, sf001):
    seen, usual = defaultdict(lambda: defaultdict(Counter)), defaultdict(Counter)
    rows = readings(spark, sf001).where("reading_ts IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL")
    for r in rows.select("latitude", "longitude", "reading_ts", "traffic_condition").collect():
        hour = r.reading_ts.replace(minute=0, second=0, microsecond=0)
        seen[r.latitude, r.longitude][hour][r.traffic_condition] += 1
        usual[kind(hour)][r.traffic_condition] += r.traffic_condition in CONDITIONS

    def share(hour, condition):
        total = usual[kind(hour)].total()
        return usual[kind(hour)][condition] / total if total else 1 / 3

    got = {(r.latitude, r.longitude): r for r in modeling.forecast_next_hour_condition(spark, sf001).collect()}
    assert got.keys() == seen.keys()
    for place, hours in seen.items():
        last, weights = max(hours), []
        recent = {hour: 0.5 ** ((last - hour) / HOUR) for hour in hours if hour > last - 6 * HOUR}
        for c in CONDITIONS:
            own = sum(w * hours[h][c] for h, w in recent.items())
            expected = sum(w * sum(hours[h][x] for x in CONDITIONS) * share(h, c) for h, w in recent.items())
            weights.append(share(last + HOUR, c) * (own + 20) / (expected + 20))
        r = got[place]
        assert r.forecast_hour == last + HOUR
        assert [r.p_high, r.p_medium, r.p_low] == pytest.approx([w / sum(weights) for w in weights])
        assert r.forecast_condition == CONDITIONS[[r.p_high, r.p_medium, r.p_low].index(max(r.p_high, r.p_medium, r.p_low))]


def test_forecast_beats_simpler_ones_on_days_it_has_not_seen(spark, sf01):
    result = modeling.forecast_backtest(spark, sf01).first()
    assert result.forecasts > 1000
    assert result.accuracy > result.persistence_accuracy + 0.1
    assert result.accuracy > result.hour_of_day_accuracy + 0.02


def test_forecast_of_no_readings(spark, sf001):
    none = readings(spark, sf001).limit(0)
    assert forecast.forecast_next_hour(none).isEmpty() and forecast.forecast_backtest(none).first().forecasts == 0
