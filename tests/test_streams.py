"""Stream jobs against brute-force pandas versions of the same rules, plus
restart and retry checks."""

from __future__ import annotations

import datetime as dt
import json

import pandas as pd
import pytest
from pyspark.sql import functions as F

from roadpulse.ml.registry import load_pipeline
from roadpulse.plans import modeling, streams
from roadpulse.plans.common import topic_path
from roadpulse.session import run_dir
from roadpulse.sources.topic import read_topic
from roadpulse.streaming import scoring

@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


WIRE_DOUBLES = ["Latitude", "Longitude", "Traffic_Speed_kmh", "Road_Occupancy_%", "Sentiment_Score",
                "Emission_Levels_g_km", "Energy_Consumption_L_h"]


def _decode_py(payload: bytes):
    """Plain-Python decoder: a UTF-8 JSON object, else None."""
    if payload is None:
        return None
    try:
        obj = json.loads(bytes(payload).decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return None
    return obj if isinstance(obj, dict) else None


def _parse_ts(text):
    if not isinstance(text, str):
        return None
    try:
        ts = pd.Timestamp(text.strip())
    except (ValueError, TypeError):
        return None
    if ts.tzinfo is None:
        ts = ts.tz_localize("UTC")
    return ts.tz_convert("UTC").tz_localize(None)


def _messages(spark, folder) -> pd.DataFrame:
    rows = read_topic(spark, topic_path(folder)).collect()
    out = []
    for r in rows:
        obj = _decode_py(r["payload"])
        ts = _parse_ts(obj.get("Timestamp")) if obj else None
        out.append({
            "kafka_partition": r["kafka_partition"], "msg_offset": r["msg_offset"], "broker_ts": r["broker_ts"],
            "payload": None if r["payload"] is None else bytes(r["payload"]), "obj": obj, "event_ts": ts,
        })
    return pd.DataFrame(out)


def test_decode_matches_python_json(spark, folder):
    got = {(r["kafka_partition"], r["msg_offset"]): r for r in streams.decode_stream_messages(spark, folder).collect()}
    msgs = _messages(spark, folder)
    assert len(got) == len(msgs)
    for m in msgs.itertuples():
        row = got[(m.kafka_partition, m.msg_offset)]
        assert row["decoded"] == (m.obj is not None)
        if m.obj is not None:
            lat = m.obj.get("Latitude")
            want = float(lat) if isinstance(lat, (int, float)) and not isinstance(lat, bool) else None
            assert row["latitude"] == want
            assert row["timestamp_text"] == (m.obj.get("Timestamp") if isinstance(m.obj.get("Timestamp"), str) else None)


def test_stream_scores_equal_batch_and_restart_adds_nothing(spark, sf001):
    sink = streams.stream_score_to_sink(spark, sf001)
    keys = sink.select("kafka_partition", "msg_offset")
    assert keys.count() == keys.distinct().count()
    rejects = streams.quarantine_bad_messages(spark, sf001)
    total = read_topic(spark, topic_path(sf001)).count()
    assert sink.count() + rejects.count() == total
    model = load_pipeline(modeling.production_model_path(spark, sf001))
    vocab = scoring.model_vocabulary(model)
    batch = scoring.score_batch(model, scoring.prepare(read_topic(spark, topic_path(sf001)), vocab))
    joined = sink.join(batch.select("kafka_partition", "msg_offset", F.col("prediction").alias("b")), ["kafka_partition", "msg_offset"])
    assert joined.count() == sink.count()
    assert joined.where(F.col("prediction") != F.col("b")).count() == 0


def test_quarantine_reasons(spark, folder):
    got = {(r[0], r[1]): r[2] for r in streams.quarantine_bad_messages(spark, folder).select("kafka_partition", "msg_offset", "reason").collect()}
    vocab = set(scoring.model_vocabulary(load_pipeline(modeling.production_model_path(spark, folder))))
    for m in _messages(spark, folder).itertuples():
        if m.obj is None:
            want = "undecodable"
        elif m.event_ts is None or pd.isna(m.event_ts):
            want = "bad_timestamp"
        elif m.obj.get("Weather_Condition") not in vocab:
            want = "unknown_weather"
        else:
            want = None
        assert got.get((m.kafka_partition, m.msg_offset)) == want


def test_exactly_once_survives_retried_batch(spark, sf001):
    out = streams.stream_to_parquet_exactly_once(spark, sf001)
    keys = out.select("kafka_partition", "msg_offset")
    assert keys.count() == keys.distinct().count()
    model = load_pipeline(modeling.production_model_path(spark, sf001))
    target = run_dir(spark, "retry-test")
    writer = scoring._parquet_writer(target, stream="a-")
    batch = scoring.score_batch(model, scoring.prepare(read_topic(spark, topic_path(sf001)), scoring.model_vocabulary(model)))
    writer(batch, 7)
    writer(batch, 7)
    assert scoring.read_sink(spark, target).count() == batch.count() == out.count()


def test_dedupe_redelivered_matches_first_delivery(spark, folder):
    got = {None if r["payload"] is None else bytes(r["payload"]): r for r in streams.stream_dedupe_redelivered(spark, folder).collect()}
    msgs = _messages(spark, folder).sort_values(["broker_ts", "kafka_partition", "msg_offset"])
    want = msgs.groupby("payload", sort=False, dropna=False).agg(first=("msg_offset", "first"), part=("kafka_partition", "first"), copies=("msg_offset", "size"))
    assert len(got) == len(want)
    for payload, w in want.iterrows():
        r = got[None if not isinstance(payload, bytes) else payload]
        assert (r["kafka_partition"], r["msg_offset"], r["copies"]) == (w["part"], w["first"], w["copies"])


def _on_time(msgs: pd.DataFrame) -> pd.DataFrame:
    ok = msgs[msgs.obj.notna() & msgs.event_ts.notna()].copy()
    late = (pd.to_datetime(ok.broker_ts) - pd.to_datetime(ok.event_ts)) > pd.Timedelta(hours=2)
    return ok[~late]


def test_hourly_counts_match_brute_force(spark, folder):
    msgs = _on_time(_messages(spark, folder))
    msgs["window_start"] = pd.to_datetime(msgs.event_ts).dt.floor("h")
    msgs["cond"] = [o.get("Traffic_Condition") if isinstance(o.get("Traffic_Condition"), str) else None for o in msgs.obj]
    want = msgs.groupby(["window_start", "cond"], dropna=False).size()
    got = {(r[0], r[1]): r[2] for r in streams.stream_hourly_condition_counts(spark, folder).collect()}
    assert len(got) == len(want)
    for (w, c), n in want.items():
        assert got[(w.to_pydatetime(), None if pd.isna(c) else c)] == n


def test_late_messages_match_brute_force(spark, folder):
    msgs = _messages(spark, folder)
    ok = msgs[msgs.obj.notna() & msgs.event_ts.notna()]
    lag = pd.to_datetime(ok.broker_ts) - pd.to_datetime(ok.event_ts)
    want = {(r.kafka_partition, r.msg_offset): int(d.total_seconds()) for r, d in zip(ok.itertuples(), lag) if d > pd.Timedelta(hours=2)}
    got = {(r[0], r[1]): r[4] for r in streams.stream_late_messages(spark, folder).collect()}
    assert got == want


def test_running_kpis_match_batch(spark, folder):
    row = streams.stream_running_kpis(spark, folder).first()
    msgs = _messages(spark, folder)
    decoded = msgs[msgs.obj.notna()]
    counts = [o.get("Vehicle_Count") for o in decoded.obj]
    counts = [c for c in counts if isinstance(c, int) and not isinstance(c, bool)]
    assert row["total_messages"] == len(msgs)
    assert row["decoded_messages"] == len(decoded)
    assert row["avg_vehicle_count"] == round(sum(counts) / len(counts) * 10) / 10
    locations = {
        (float(o["Latitude"]), float(o["Longitude"])) for o in decoded.obj
        if isinstance(o.get("Latitude"), (int, float)) and not isinstance(o.get("Latitude"), bool)
        and isinstance(o.get("Longitude"), (int, float)) and not isinstance(o.get("Longitude"), bool)
    }
    assert row["unique_locations"] == len(locations)


def test_upsert_keeps_latest_per_identity(spark, folder):
    got = streams.upsert_readings_by_identity(spark, folder)
    rows = {(r["timestamp_text"], r["latitude"], r["longitude"]): (r["kafka_partition"], r["msg_offset"]) for r in got.collect()}
    decoded = streams.decode_stream_messages(spark, folder).join(
        read_topic(spark, topic_path(folder)).select("kafka_partition", "msg_offset", "broker_ts"), ["kafka_partition", "msg_offset"]
    ).where("decoded AND timestamp_text IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL").toPandas()
    decoded = decoded.sort_values(["broker_ts", "kafka_partition", "msg_offset"])
    last = decoded.groupby(["timestamp_text", "latitude", "longitude"]).tail(1)
    want = {(r.timestamp_text, r.latitude, r.longitude): (r.kafka_partition, r.msg_offset) for r in last.itertuples()}
    assert rows == want


def test_sliding_windows_match_brute_force(spark, folder):
    msgs = _on_time(_messages(spark, folder))
    counts: dict = {}
    for o, ts in zip(msgs.obj, msgs.event_ts):
        lat, lon = o.get("Latitude"), o.get("Longitude")
        if not all(isinstance(v, (int, float)) and not isinstance(v, bool) for v in (lat, lon)):
            continue
        vc = o.get("Vehicle_Count")
        vc = vc if isinstance(vc, int) and not isinstance(vc, bool) else None
        first = pd.Timestamp(ts).floor("10min") - pd.Timedelta(minutes=20)
        for k in range(3):
            key = ((first + pd.Timedelta(minutes=10 * k)).to_pydatetime(), float(lat), float(lon))
            n, s, c = counts.get(key, (0, 0, 0))
            counts[key] = (n + 1, s + (vc or 0), c + (vc is not None))
    got = {(r[0], r[1], r[2]): (r[3], r[4]) for r in streams.stream_sliding_location_load(spark, folder).collect()}
    assert set(got) == set(counts)
    for key, (n, s, c) in counts.items():
        assert got[key][0] == n
        assert got[key][1] == (pytest.approx(s / c) if c else None)
