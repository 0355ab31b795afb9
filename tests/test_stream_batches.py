"""Streams replayed over several micro-batches: the topic is split into files by
broker time and read one file per trigger, so watermarks advance between
batches and the sinks see many batch ids."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from roadpulse.ml.registry import load_pipeline
from roadpulse.plans import modeling, streams
from roadpulse.plans.common import readings, topic_path
from roadpulse.session import run_dir
from roadpulse.sources.topic import read_topic, read_topic_stream
from roadpulse.streaming import aggregates, last_reading, merge, scoring, silence
from roadpulse.streaming.messages import decode


def _split_topic(spark, folder, parts=5) -> str:
    """Write the topic as ``parts`` files in broker-time order."""
    out = f"{run_dir(spark, 'topic-split')}/topic"
    topic = read_topic(spark, topic_path(folder))
    bounds = topic.select(F.percentile_approx(F.unix_micros("broker_ts"), [i / parts for i in range(1, parts)], 10000)).first()[0]
    bucket = sum((F.unix_micros("broker_ts") > F.lit(b)).cast("int") for b in bounds)
    topic.withColumn("part", bucket).repartition(1, "part").write.partitionBy("part").parquet(out)
    return out


def _stream(spark, path):
    files = spark.read.parquet(path)
    rows = spark.readStream.schema(files.schema).option("maxFilesPerTrigger", 1).parquet(path)
    return rows.drop("part")


@pytest.mark.parametrize("kind", ["hourly", "sliding"])
def test_windows_over_many_batches_equal_one_batch(spark, sf001, kind):
    path = _split_topic(spark, sf001)
    out = run_dir(spark, "multi-windows")
    query = aggregates.start_windowed(_stream(spark, path), kind, f"{out}/w", f"{out}/c")
    query.awaitTermination()
    assert len(query.recentProgress) >= 5
    got = aggregates.windows(spark, kind, f"{out}/w", read_topic(spark, path))
    want = streams.stream_hourly_condition_counts(spark, sf001) if kind == "hourly" else streams.stream_sliding_location_load(spark, sf001)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_future_times_and_lagging_partitions_lose_no_message(spark):
    # Made-up messages: (partition, broker hour, event hour), one list per micro-batch.
    batches = [
        [(0, 10, 10), (1, 10, 10), (0, 10, 99)],
        [(0, 11, 10), (0, 11, 11)],
        [(0, 20, 20), (1, 11, 10)],
        [(1, 12, 11), (1, 21, 20), (0, 21, 21)],
        [(0, 22, 12)],
    ]
    start, out = dt.datetime(2024, 3, 1), run_dir(spark, "lagging-windows")
    offset = 0
    for number, batch in enumerate(batches):
        rows = []
        for partition, broker, event in batch:
            payload = json.dumps({"Timestamp": str(start + dt.timedelta(hours=event, minutes=5)), "Traffic_Condition": "High"})
            rows.append((partition, offset, "readings", start + dt.timedelta(hours=broker, minutes=10), None, payload.encode()))
            offset += 1
        schema = "kafka_partition int, msg_offset long, topic string, broker_ts timestamp, msg_key binary, payload binary"
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{out}/topic/part={number}")
    aggregates.start_windowed(_stream(spark, f"{out}/topic"), "hourly", f"{out}/w", f"{out}/c").awaitTermination()
    got = {row.window_start: row.n for row in aggregates.windows(spark, "hourly", f"{out}/w", read_topic(spark, f"{out}/topic")).collect()}
    on_time = Counter(start + dt.timedelta(hours=event) for batch in batches for _, broker, event in batch if broker - event <= 2)
    assert got == on_time
    settled = [row.window_start.hour for row in spark.read.parquet(f"{out}/w/windows").where("settled = 1").collect()]
    assert sorted(settled) == [10, 11]


def test_dedupe_over_many_batches(spark, sf001):
    path = _split_topic(spark, sf001)
    out = run_dir(spark, "multi-dedupe")
    aggregates.start_dedupe(_stream(spark, path), f"{out}/p", f"{out}/c").awaitTermination()
    got = aggregates.deduped(spark, f"{out}/p", read_topic(spark, path))
    want = streams.stream_dedupe_redelivered(spark, sf001)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_exactly_once_over_many_batches_and_a_restart(spark, sf001):
    path = _split_topic(spark, sf001)
    model = load_pipeline(modeling.production_model_path(spark, sf001))
    out = run_dir(spark, "multi-score")
    for _ in range(2):
        scoring.start_scoring(_stream(spark, path), model, f"{out}/p", f"{out}/r", f"{out}/c", mode="idempotent").awaitTermination()
    got = scoring.read_sink(spark, f"{out}/p")
    want = streams.stream_to_parquet_exactly_once(spark, sf001)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_running_kpis_over_many_batches(spark, sf001):
    path = _split_topic(spark, sf001)
    out = run_dir(spark, "multi-kpis")
    aggregates.start_running_kpis(_stream(spark, path), f"{out}/parts", f"{out}/c").awaitTermination()
    got = aggregates.running_kpis(spark, f"{out}/parts", read_topic(spark, path)).first()
    want = streams.stream_running_kpis(spark, sf001).first()
    assert got == want


def test_upsert_over_many_batches_equals_one_batch(spark, sf001):
    path = _split_topic(spark, sf001)
    out = run_dir(spark, "multi-upsert")
    decoded = decode(_stream(spark, path), extra=["broker_ts"])
    merge.start_upsert(decoded, f"{out}/t", f"{out}/c").awaitTermination()
    want = streams.upsert_readings_by_identity(spark, sf001)
    got = merge.read_table(spark, f"{out}/t", decoded.schema).select(*want.columns)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_upsert_survives_junk_and_broken_merges(spark, monkeypatch):
    table = run_dir(spark, "upsert-steps")

    def batch(*rows):  # made-up readings: (offset, time, vehicles)
        schema = "decoded boolean, kafka_partition int, msg_offset long, broker_ts timestamp, timestamp_text string, latitude double, longitude double, vehicle_count int"
        sent = dt.datetime(2024, 3, 9)
        return spark.createDataFrame([(text is not None, 0, at, sent, text, 1.0, 2.0, n) for at, text, n in rows], schema)

    def stored():
        rows = merge.read_table(spark, table, batch().schema)
        return {row.timestamp_text: row.vehicle_count for row in rows.collect()}, {f for f in rows.inputFiles()}

    merge.merge_batch(batch((0, None, None)), table, 0)
    assert stored()[0] == {}
    merge.merge_batch(batch((1, "2024-03-01 08:00:00", 5), (2, "2024-03-02 08:00:00", 6), (3, "soon", 7)), table, 1)
    before, files = stored()
    assert before == {"2024-03-01 08:00:00": 5, "2024-03-02 08:00:00": 6, "soon": 7}
    update = batch((4, "2024-03-02 08:00:00", 60), (5, "2024-03-02 09:00:00", 8))
    with monkeypatch.context() as broken:
        broken.setattr(merge, "_publish", lambda *args: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            merge.merge_batch(update, table, 2)
    assert stored() == (before, files)
    for _ in range(2):
        merge.merge_batch(update, table, 2)
        after, new_files = stored()
        assert after == before | {"2024-03-02 08:00:00": 60, "2024-03-02 09:00:00": 8}
        assert {f for f in files if "2024-03-02" not in f} == {f for f in new_files if "2024-03-02" not in f}


def test_stream_jobs_over_an_empty_topic(spark, sf001):
    folder = run_dir(spark, "empty-topic")
    read_topic(spark, topic_path(sf001)).limit(0).write.parquet(f"{folder}/stream_messages.parquet")
    for job in (streams.stream_hourly_condition_counts, streams.stream_sliding_location_load, streams.stream_late_messages,
                streams.stream_dedupe_redelivered, streams.upsert_readings_by_identity):
        assert job(spark, folder).count() == 0
    assert tuple(streams.stream_running_kpis(spark, folder).first()) == (0, 0, None, 0)


def test_silences_over_many_batches_and_restarts(spark, sf001):
    path = _split_topic(spark, sf001, parts=6)
    out = run_dir(spark, "silent-batches")
    raised = []
    for _ in range(2):
        query = silence.start_silence_alarms(_stream(spark, path), f"{out}/s", f"{out}/c")
        query.awaitTermination()
        raised.append(spark.read.parquet(f"{out}/s/alarms"))
    got = silence.alarms(spark, f"{out}/s", read_topic(spark, path))
    want = streams.silent_sensor_alarms(spark, sf001)
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty() and not want.isEmpty()
    # Each alarm stands in one batch only, and most came before the last one.
    assert raised[1].count() == want.count() and raised[1].where("batch < 5").count() > want.count() / 2


def test_a_lagging_partition_takes_an_alarm_back(spark):
    # Made-up messages: (partition, day, sensor), one list per micro-batch.
    batches = [[(0, 1, 1), (0, 1, 2), (0, 20, 3)], [(1, 5, 1), (1, 12, 1), (0, 21, 3)], [(1, 19, 1), (1, 26, 3)]]
    start, out, offset = dt.datetime(2024, 3, 1), run_dir(spark, "lagging-silence"), 0
    for number, batch in enumerate(batches):
        rows = []
        for partition, day, sensor in batch:
            payload = json.dumps({"Latitude": 47.0, "Longitude": float(sensor)}).encode()
            rows.append((partition, offset, "readings", start + dt.timedelta(days=day), None, payload))
            offset += 1
        schema = "kafka_partition int, msg_offset long, topic string, broker_ts timestamp, msg_key binary, payload binary"
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{out}/topic/part={number}")
    silence.start_silence_alarms(_stream(spark, f"{out}/topic"), f"{out}/s", f"{out}/c").awaitTermination()
    # The first sensor was heard every seven days at least, but only the second batch tells.
    got = [(r.longitude, (r.last_heard - start).days) for r in silence.alarms(spark, f"{out}/s", read_topic(spark, f"{out}/topic")).collect()]
    assert got == [(2.0, 1)]


def test_last_readings_over_many_batches(spark, sf001):
    path = _split_topic(spark, sf001, parts=3)
    out = run_dir(spark, "last-batches")
    history = readings(spark, sf001)
    hours = last_reading.hourly_last(history)
    for _ in range(2):
        last_reading.start_last_readings(_stream(spark, path), history, hours, f"{out}/m", f"{out}/c").awaitTermination()
    got, want = last_reading.found_readings(spark, f"{out}/m"), streams.last_reading_per_message(spark, sf001)
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty() and not want.isEmpty()
