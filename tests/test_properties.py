"""Property checks of the column functions against plain Python, on generated values."""

from __future__ import annotations

import datetime as dt

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roadpulse.functions.calendar import calendar_columns, parse_reading_time
from roadpulse.functions.numeric import rint_round

moments = st.datetimes(min_value=dt.datetime(2000, 1, 1), max_value=dt.datetime(2099, 12, 31))
offsets = st.integers(min_value=-14 * 4, max_value=14 * 4).map(lambda q: dt.timedelta(minutes=15 * q))
shapes = st.sampled_from(["plain", "iso_z", "iso_ms_z", "iso_offset", "padded"])


def _render(moment: dt.datetime, offset: dt.timedelta, shape: str) -> tuple[str, dt.datetime]:
    """Text in one accepted shape and the UTC moment it names."""
    moment = moment.replace(microsecond=0)
    if shape == "plain":
        return moment.strftime("%Y-%m-%d %H:%M:%S"), moment
    if shape == "padded":
        return "  " + moment.strftime("%Y-%m-%d %H:%M:%S") + " ", moment
    if shape == "iso_z":
        return moment.strftime("%Y-%m-%dT%H:%M:%SZ"), moment
    if shape == "iso_ms_z":
        return moment.strftime("%Y-%m-%dT%H:%M:%S.000Z"), moment
    total = int(offset.total_seconds() // 60)
    sign = "+" if total >= 0 else "-"
    text = moment.strftime("%Y-%m-%dT%H:%M:%S.000") + f"{sign}{abs(total) // 60:02d}:{abs(total) % 60:02d}"
    return text, moment - offset


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(moments, offsets, shapes), min_size=1, max_size=40))
def test_accepted_shapes_parse_to_their_utc_moment(spark, cases):
    rendered = [_render(*c) for c in cases]
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(rendered)], "i int, t string")
    cal = calendar_columns("ts")
    out = df.withColumn("ts", parse_reading_time("t")).select("i", "ts", cal["hour"].alias("h"), cal["is_weekend"].alias("w"))
    for r in out.collect():
        want = rendered[r["i"]][1]
        assert r["ts"] == want
        assert r["h"] == want.hour
        assert r["w"] == (1 if want.weekday() >= 5 else 0)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet="0123456789-:TZ+ ./aN", max_size=30), min_size=1, max_size=40))
def test_other_text_never_parses_to_a_wrong_time(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for r in df.select("t", parse_reading_time("t").alias("ts")).collect():
        if r["ts"] is None:
            continue
        text = r["t"].strip()
        iso = text.replace("Z", "+00:00")
        parsed = dt.datetime.fromisoformat(iso if ("+" in iso[10:] or "-" in iso[10:]) else iso + "+00:00")
        assert r["ts"] == parsed.astimezone(dt.timezone.utc).replace(tzinfo=None)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), min_size=1, max_size=50),
       st.integers(min_value=0, max_value=3))
def test_rounding_matches_numpy_rint(spark, values, digits):
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    got = [r[0] for r in df.select(rint_round(F.col("x"), digits)).collect()]
    want = [float(np.rint(v * 10.0 ** digits) / 10.0 ** digits) for v in values]
    assert got == want
