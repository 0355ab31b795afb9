"""Column functions and small operators on rows built here, odd values included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from roadpulse.functions.calendar import calendar_columns, hour_timestamp, parse_reading_time
from roadpulse.functions.numeric import rint_round
from roadpulse.functions.wire import decode_messages
from roadpulse.ml.features import production_stages

CALENDAR_CASES = [
    ("2024-03-01 23:59:59", (2024, 3, 1, 23, 0)),
    ("2024-03-02 00:00:00", (2024, 3, 2, 0, 1)),
    ("2024-03-03 23:59:59", (2024, 3, 3, 23, 1)),
    ("2024-03-04 00:00:00", (2024, 3, 4, 0, 0)),
    ("2024-02-29T12:30:00.000Z", (2024, 2, 29, 12, 0)),
    ("2024-03-02T00:30:00.000+01:00", (2024, 3, 1, 23, 0)),
    ("  2024-03-01 10:00:00  ", (2024, 3, 1, 10, 0)),
    ("junk", (None, None, None, None, 0)),
    ("2024-13-01 00:00:00", (None, None, None, None, 0)),
    ("2024-02-30 10:00:00", (None, None, None, None, 0)),
    ("31/02/2024 25:61", (None, None, None, None, 0)),
    ("N/A", (None, None, None, None, 0)),
    ("", (None, None, None, None, 0)),
    (None, (None, None, None, None, 0)),
]


def test_calendar_parts(spark):
    df = spark.createDataFrame([(t,) for t, _ in CALENDAR_CASES], "t string")
    cal = calendar_columns("ts")
    out = df.withColumn("ts", parse_reading_time("t")).select(
        "t", *[cal[k].alias(k) for k in ("year", "month", "day", "hour", "is_weekend")]
    )
    got = {r["t"]: tuple(r[1:]) for r in out.collect()}
    for text, want in CALENDAR_CASES:
        assert got[text] == want, text


def test_parse_is_independent_of_session_zone(spark):
    df = spark.createDataFrame([("2024-03-01 10:00:00",)], "t string")
    before = df.select(F.unix_seconds(parse_reading_time("t"))).first()[0]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = df.select(F.unix_seconds(parse_reading_time("t"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after == int(dt.datetime(2024, 3, 1, 10, tzinfo=dt.timezone.utc).timestamp())


def test_hour_timestamp_nulls_impossible_parts(spark):
    df = spark.createDataFrame([(2024, 2, 30, 8), (2024, 3, 1, None), (2024, 3, 1, 24), (2024, 3, 1, 7)], "y int, m int, d int, h int")
    got = [r[0] for r in df.select(hour_timestamp("y", "m", "d", "h")).collect()]
    assert got == [None, None, None, dt.datetime(2024, 3, 1, 7)]


def test_rint_rounding_is_half_even_on_scaled_value(spark):
    df = spark.createDataFrame([(1.015,), (0.25,), (0.35,), (154.45,)], "x double")
    got = [r[0] for r in df.select(rint_round("x", 2).alias("a")).collect()]
    assert got[0] == 1.01
    one = [r[0] for r in df.select(rint_round("x", 1)).collect()]
    assert one[1] == 0.2


PAYLOADS = [
    (0, b"", (False, None, None, None)),
    (1, b"junk", (False, None, None, None)),
    (2, b"[]", (False, None, None, None)),
    (3, b"null", (False, None, None, None)),
    (4, b"{}", (True, None, None, None)),
    (5, b'{"Vehicle_Count":1.5,"Latitude":2,"Weather_Condition":"x"}', (True, None, 2.0, "x")),
    (6, b'{"Vehicle_Count":"3","Latitude":"2.5","Weather_Condition":7}', (True, None, None, None)),
    (7, b'{"vehicle_count":1,"Latitude":40.712345678,"q":1}', (True, None, 40.712345678, None)),
    (8, b'\xff\xfe{"Vehicle_Count":1}', (False, None, None, None)),
    (9, b'{"Timestamp": "2024-02-01T10:00:00.000Z", "Lat', (False, None, None, None)),
    (10, b'{"Vehicle_Count":12,"Weather_Condition":"caf\xc3\xa9"}', (True, 12, None, "café")),
    (11, b'{"Vehicle_Count":1} trailing', (False, None, None, None)),
    (12, b'  {"Vehicle_Count":2}\n', (True, 2, None, None)),
    (13, b'{"Vehicle_Count":1}{"Vehicle_Count":2}', (False, None, None, None)),
    (14, b'{"Vehicle_Count":1} junk}', (False, None, None, None)),
    (15, b"{'Vehicle_Count':1}", (False, None, None, None)),
    (16, b'{"Latitude":"NaN","Weather_Condition":"7"}', (True, None, None, "7")),
    (17, b'{"Latitude":"Infinity"}', (True, None, None, None)),
    (18, b'{"Vehicle_Count":1,"Vehicle_Count":2}', (False, None, None, None)),
    (19, b'{"Vehicle_Count":1},{"Vehicle_Count":2}', (False, None, None, None)),
    (20, b'1,"n":{}', (False, None, None, None)),
]


def test_decode_messages_edge_cases(spark):
    df = spark.createDataFrame([(0, i, p) for i, p, _ in PAYLOADS], "kafka_partition int, msg_offset long, payload binary")
    out = decode_messages(df, keep=["msg_offset"]).select("msg_offset", "decoded", "vehicle_count", "latitude", "weather_condition")
    got = {r[0]: tuple(r[1:]) for r in out.collect()}
    for i, _, want in PAYLOADS:
        assert got[i] == want, i


def test_decoding_looks_up_no_types_of_whole_numbers(spark):
    df = spark.createDataFrame([(0, b'{"Vehicle_Count":1}')], "msg_offset long, payload binary")
    plan = decode_messages(df, keep=["msg_offset"]).select("vehicle_count", "accident_report")._jdf.queryExecution().optimizedPlan().toString()
    assert "from_json" in plan and "schema_of_variant" not in plan


def test_integer_mean_fill_truncates_and_double_fill_keeps_fraction(spark):
    df = spark.createDataFrame(
        [(1, 1.0, "a", 1, 0), (2, 2.0, "a", 1, 0), (None, float("nan"), "a", 1, 0), (2, None, "a", 1, 0)],
        "vehicle_count int, road_occupancy_percent double, weather_condition string, hour int, is_weekend int",
    )
    imputer = production_stages()[0].fit(df)
    rows = imputer.transform(df).select("vehicle_count_filled", "road_occupancy_percent_filled").collect()
    assert rows[2][0] == 1
    assert rows[2][1] == 1.5 and rows[3][1] == 1.5


def test_index_and_one_hot_orders(spark):
    from pyspark.ml import Pipeline
    from pyspark.ml.functions import vector_to_array

    from roadpulse.ml.features import comparison_stages

    df = spark.createDataFrame(
        [(v, 1, 1.0, 0, 0) for v in ["b", "a", "c", "c"]],
        "weather_condition string, vehicle_count int, road_occupancy_percent double, hour int, is_weekend int",
    )
    last = Pipeline(stages=production_stages()).fit(df).transform(df)
    got = {r[0]: (r[1], r[2]) for r in last.select("weather_condition", "weather_index", vector_to_array("weather_onehot")).collect()}
    assert got == {"c": (0.0, [1.0, 0.0]), "a": (1.0, [0.0, 1.0]), "b": (2.0, [0.0, 0.0])}
    first = Pipeline(stages=comparison_stages()).fit(df).transform(df)
    got = {r[0]: r[1] for r in first.select("weather_condition", F.reverse(vector_to_array("weather_onehot"))).collect()}
    assert got == {"c": [0.0, 1.0], "b": [1.0, 0.0], "a": [0.0, 0.0]}


def test_date_range_defaults_to_month_to_date(spark):
    from roadpulse.operators.dashboard import default_date_range, filter_by_date_range
    from roadpulse.schema import SINK_COLUMNS

    assert default_date_range("2024-03-17") == (dt.date(2024, 3, 1), dt.date(2024, 3, 17))
    parts = spark.createDataFrame([(2024, 2, 29), (2024, 3, 1), (2024, 3, 17), (2024, 3, 18), (2024, 2, 30)],
                                  "year int, month int, day int")
    df = parts.select(*[F.col(c) if c in ("year", "month", "day") else F.lit(None).alias(c) for c in SINK_COLUMNS])
    got = sorted((r["month"], r["day"]) for r in filter_by_date_range(df, as_of="2024-03-17").collect())
    assert got == [(3, 1), (3, 17)]


def test_random_split_covers_every_row_once(spark):
    from roadpulse.ml.features import random_split

    df = spark.range(1000)
    train, test = random_split(df)
    assert train.count() + test.count() == 1000
    assert train.join(test, "id").count() == 0


def test_hot_copy_group_is_counted_whole(spark):
    from roadpulse.operators.quality import copy_groups, repeated_lines
    from roadpulse.schema import RAW_SCHEMA

    # Made-up lines: a third are one repeated line, with null and NaN fields.
    hot = (None, 47.2, 6.0, 10, float("nan"), 5.0, "Red", "Clear", 0, 0.1, 1, 2, 3.0, 4.0, "Low")
    rows = [(i,) + hot for i in range(40)]
    rows += [(100 + i, "2024-03-01 10:00:00", 47.0 + i, 6.0, i, 1.0, 2.0, "Red", "Rain", 0, 0.0, 1, 1, 1.0, 1.0, "High")
             for i in range(80)]
    df = spark.createDataFrame(rows, RAW_SCHEMA).repartition(8)
    repeats = sorted(r[0] for r in repeated_lines(df).collect())
    assert repeats == list(range(1, 40))
    groups = {r["line_no"]: r["copies"] for r in copy_groups(df).collect()}
    assert groups[0] == 40 and sum(groups.values()) == 120 and len(groups) == 81


def test_only_a_whole_object_is_decoded(spark):
    # Payloads made up for this test: whole objects, and texts that go on after one or close the bracket around it.
    whole = ['{"Vehicle_Count":7}', ' {"Vehicle_Count":7}\n', '{"Vehicle_Count":7,"x":{"y":[1]}}', '{"Vehicle_Count":7,"x":"}"}']
    broken = ['{"Vehicle_Count":7},"x":{}', '{"Vehicle_Count":7}]', '{"Vehicle_Count":7} 1', '{"Vehicle_Count":7,"x":"}', '"x}', "}", '{"Vehicle_Count":7']
    df = spark.createDataFrame([(i, bytearray(t.encode())) for i, t in enumerate(whole + broken)], "i int, payload binary")
    got = {r.i: (r.decoded, r.vehicle_count) for r in decode_messages(df, keep=["i"]).collect()}
    assert [got[i] for i in range(len(got))] == [(True, 7)] * len(whole) + [(False, None)] * len(broken)
