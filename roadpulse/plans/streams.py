"""Stream jobs over the reading topic.

Each job starts a Structured Streaming query over the topic from the
earliest offset with a checkpoint in the shared folder, lets it consume the
available messages and returns what its sink holds. In production the same
``start_*`` functions run with a processing-time trigger until stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadpulse.ml.features import split_column, usable
from roadpulse.ml.registry import load_pipeline
from roadpulse.operators import skew
from roadpulse.plans.common import PROCESSED_READINGS_SQL, READING_TIME_SQL, readings, topic_path
from roadpulse.plans.ingest import processed_dataset
from roadpulse.plans.modeling import USABLE_SPLIT_SQL, production_model_path
from roadpulse.schema import DECODED_COLUMNS, WIRE_SCHEMA, WIRE_TO_SINK
from roadpulse.session import ensure_utc, run_dir
from roadpulse.sources.processed import read_processed
from roadpulse.sources.topic import read_topic, read_topic_stream
from roadpulse.streaming import aggregates, last_reading, merge, scoring, silence, unusual
from roadpulse.streaming.messages import KEY, decode, scoring_features, with_event_time

# Topic files read per micro-batch, so that a long backlog isn't one batch.
FILES_PER_BATCH = 64


def _stream(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return read_topic_stream(spark, topic_path(folder), max_per_trigger=FILES_PER_BATCH)


def _replay(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return read_topic(spark, topic_path(folder))


def _decode_sql(extra: str = "") -> str:
    """Decoding in SQL (DuckDB dialect): a field of the wrong JSON type is null."""
    fields = []
    for f in WIRE_SCHEMA.fields:
        path = f"'$.\"{f.name}\"'"
        kind = f.dataType.simpleString()
        if kind == "double":
            expr = f"CASE WHEN json_type(j, {path}) IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, {path}) AS DOUBLE) END"
        elif kind == "int":
            expr = f"CASE WHEN json_type(j, {path}) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, {path}) AS INT) END"
        else:
            expr = f"CASE WHEN json_type(j, {path}) = 'VARCHAR' THEN json_extract_string(j, {path}) END"
        fields.append(f"{expr} AS {WIRE_TO_SINK[f.name]}")
    return (
        f"WITH t AS (SELECT kafka_partition, msg_offset, {extra} try(decode(payload)) AS txt FROM stream_messages), "
        "d AS (SELECT *, CASE WHEN coalesce(json_valid(txt), false) THEN json_type(TRY_CAST(txt AS JSON)) = 'OBJECT' "
        "ELSE false END AS decoded FROM t), "
        "j AS (SELECT *, CASE WHEN decoded THEN TRY_CAST(txt AS JSON) END AS j FROM d) "
        f"SELECT kafka_partition, msg_offset, {extra} decoded, " + ", ".join(fields) + " FROM j"
    )


DECODE_STREAM_MESSAGES_SQL = _decode_sql()

# Decoded messages with broker time (naive UTC), payload and parsed event time.
_EVENTS_SQL = f"""
WITH e0 AS ({_decode_sql("timezone('UTC', broker_ts) AS broker_ts, payload,")}),
events AS (SELECT *, {READING_TIME_SQL} AS event_ts FROM e0),
on_time AS (
  SELECT * FROM events
  WHERE decoded AND event_ts IS NOT NULL AND epoch_us(broker_ts) - epoch_us(event_ts) <= 7200000000
)
"""

STREAM_LATE_MESSAGES_SQL = _EVENTS_SQL + """
SELECT kafka_partition, msg_offset, event_ts, broker_ts,
       CAST(floor((epoch_us(broker_ts) - epoch_us(event_ts)) / 1000000) AS BIGINT) AS lateness_seconds
FROM events WHERE decoded AND event_ts IS NOT NULL AND epoch_us(broker_ts) - epoch_us(event_ts) > 7200000000
"""

STREAM_HOURLY_CONDITION_COUNTS_SQL = _EVENTS_SQL + """
SELECT date_trunc('hour', event_ts) AS window_start, traffic_condition, count(*)::BIGINT AS n
FROM on_time GROUP BY 1, 2
"""

STREAM_SLIDING_LOCATION_LOAD_SQL = _EVENTS_SQL + """
SELECT time_bucket(INTERVAL 10 MINUTE, event_ts) - k * INTERVAL 10 MINUTE AS window_start, latitude, longitude,
       count(*)::BIGINT AS n, avg(vehicle_count) AS avg_vehicle_count
FROM on_time, (SELECT unnest([0, 1, 2]) AS k)
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
GROUP BY 1, 2, 3
"""

STREAM_RUNNING_KPIS_SQL = _EVENTS_SQL + """
SELECT count(*)::BIGINT AS total_messages, count(*) FILTER (WHERE decoded)::BIGINT AS decoded_messages,
       round_even(avg(vehicle_count) * 10, 0) / 10 AS avg_vehicle_count,
       (SELECT count(*) FROM (SELECT DISTINCT latitude, longitude FROM events
                              WHERE latitude IS NOT NULL AND longitude IS NOT NULL))::BIGINT AS unique_locations
FROM events
"""

STREAM_DEDUPE_REDELIVERED_SQL = """
SELECT kafka_partition, msg_offset, broker_ts, payload, copies FROM (
  SELECT *, row_number() OVER (PARTITION BY payload ORDER BY broker_ts, kafka_partition, msg_offset) AS k,
         count(*) OVER (PARTITION BY payload) AS copies
  FROM stream_messages
) WHERE k = 1
"""

UPSERT_READINGS_BY_IDENTITY_SQL = _EVENTS_SQL + f"""
SELECT kafka_partition, msg_offset, decoded, {", ".join(DECODED_COLUMNS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY timestamp_text, latitude, longitude
                               ORDER BY broker_ts DESC, kafka_partition DESC, msg_offset DESC) AS k
  FROM events WHERE decoded AND timestamp_text IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
) WHERE k = 1
"""

QUARANTINE_BAD_MESSAGES_SQL = _EVENTS_SQL + f"""
, vocabulary AS (SELECT DISTINCT weather_condition FROM ({USABLE_SPLIT_SQL}) WHERE split = 'train')
SELECT kafka_partition, msg_offset,
       CASE WHEN NOT decoded THEN 'undecodable'
            WHEN event_ts IS NULL THEN 'bad_timestamp'
            ELSE 'unknown_weather' END AS reason,
       payload
FROM events
WHERE NOT decoded OR event_ts IS NULL OR weather_condition IS NULL
   OR weather_condition NOT IN (SELECT weather_condition FROM vocabulary)
"""


STREAM_UNUSUAL_COUNTS_SQL = _EVENTS_SQL + f"""
, usual AS (
  SELECT CAST(latitude AS FLOAT) AS lat32, CAST(longitude AS FLOAT) AS lon32,
         avg(vehicle_count) AS usual_count, stddev_pop(vehicle_count) AS spread
  FROM ({PROCESSED_READINGS_SQL}) WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND vehicle_count IS NOT NULL
  GROUP BY 1, 2 HAVING count(*) >= 30
)
SELECT kafka_partition, msg_offset, latitude, longitude, vehicle_count, usual_count, spread
FROM events JOIN usual ON CAST(latitude AS FLOAT) = lat32 AND CAST(longitude AS FLOAT) = lon32
WHERE abs(vehicle_count - usual_count) > 2 * spread
"""


SILENT_SENSOR_ALARMS_SQL = _EVENTS_SQL + """
, heard AS (SELECT DISTINCT latitude, longitude, broker_ts FROM events WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
gaps AS (SELECT *, lead(broker_ts) OVER (PARTITION BY latitude, longitude ORDER BY broker_ts) AS heard_again FROM heard)
SELECT latitude, longitude, broker_ts AS last_heard, broker_ts + INTERVAL 7 DAY AS alarm_ts FROM gaps
WHERE (heard_again IS NULL OR heard_again > alarm_ts) AND alarm_ts < (SELECT max(broker_ts) FROM events)
"""


LAST_READING_PER_MESSAGE_SQL = _EVENTS_SQL + f"""
, asked AS (
  SELECT *, CAST(latitude AS FLOAT) AS lat32, CAST(longitude AS FLOAT) AS lon32 FROM events
  WHERE event_ts IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
),
landed AS (
  SELECT CAST(latitude AS FLOAT) AS lat32, CAST(longitude AS FLOAT) AS lon32, reading_ts, max(line_no) AS line_no,
         arg_max(struct_pack(c := traffic_condition, v := vehicle_count), line_no) AS last
  FROM ({PROCESSED_READINGS_SQL}) WHERE reading_ts IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY 1, 2, 3
)
SELECT kafka_partition, msg_offset, event_ts AS message_ts, line_no AS last_line_no, reading_ts AS last_ts,
       last.c AS last_condition, vehicle_count - last.v AS vehicle_count_change
FROM asked ASOF LEFT JOIN landed ON asked.lat32 = landed.lat32 AND asked.lon32 = landed.lon32 AND event_ts >= reading_ts
"""


TRAINING_SERVING_SKEW_SQL = _EVENTS_SQL + f"""
, live AS (
  SELECT CAST(date_trunc('week', event_ts) AS DATE) AS week_start, vehicle_count, CAST(CAST(road_occupancy_percent AS FLOAT) AS DOUBLE) AS road_occupancy_percent,
         weather_condition, hour(event_ts) AS hour, CAST(isodow(event_ts) >= 6 AS INT) AS is_weekend
  FROM events WHERE event_ts IS NOT NULL
),
trained AS (
  SELECT vehicle_count, CAST(CAST(road_occupancy_percent AS FLOAT) AS DOUBLE) AS road_occupancy_percent, weather_condition, hour, is_weekend
  FROM ({USABLE_SPLIT_SQL}) WHERE split = 'train'
),
numbers AS ({" UNION ALL ".join(f"SELECT '{c}' AS feature, week_start, CAST({c} AS DOUBLE) AS x FROM live WHERE {c} IS NOT NULL" for c in skew.NUMBERS)}),
trained_numbers AS ({" UNION ALL ".join(f"SELECT '{c}' AS feature, CAST({c} AS DOUBLE) AS x FROM trained WHERE {c} IS NOT NULL" for c in skew.NUMBERS)}),
points AS (
  SELECT feature, week_start, x, count(*) AS n, 0 AS t FROM numbers GROUP BY ALL
  UNION ALL
  SELECT feature, week_start, x, 0, count(*) FROM trained_numbers, (SELECT DISTINCT week_start FROM live) GROUP BY ALL
),
steps AS (
  SELECT feature, week_start, sum(n) OVER below / sum(n) OVER every - sum(t) OVER below / sum(t) OVER every AS apart FROM points
  WINDOW every AS (PARTITION BY feature, week_start), below AS (PARTITION BY feature, week_start ORDER BY x RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
words AS (
  SELECT week_start, weather_condition, count(*) AS n, 0 AS t FROM live WHERE weather_condition IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT week_start, weather_condition, 0, count(*) FROM trained, (SELECT DISTINCT week_start FROM live) GROUP BY ALL
),
word_shares AS (
  SELECT week_start, sum(n) / any_value(all_n) - sum(t) / any_value(all_t) AS apart
  FROM (SELECT *, sum(n) OVER w AS all_n, sum(t) OVER w AS all_t FROM words WINDOW w AS (PARTITION BY week_start)) GROUP BY week_start, weather_condition
),
distances AS (
  SELECT feature, week_start, max(abs(apart)) AS distance FROM steps GROUP BY ALL
  UNION ALL
  SELECT 'weather_condition', week_start, sum(abs(apart)) / 2 FROM word_shares GROUP BY ALL
),
missing AS ({" UNION ALL ".join(f"SELECT '{c}' AS feature, week_start, count(*) AS n, 1 - count({c}) / count(*) AS missing_share, (SELECT 1 - count({c}) / count(*) FROM trained) AS training_missing_share FROM live GROUP BY week_start" for c in (*skew.NUMBERS, *skew.TEXTS))})
SELECT feature, week_start, n, missing_share, training_missing_share, distance FROM missing LEFT JOIN distances USING (feature, week_start)
"""


def decode_stream_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The whole topic backlog decoded into typed reading rows, one per message."""
    return decode(_replay(spark, folder)).select(*KEY, "decoded", *DECODED_COLUMNS)


def _score(spark: SparkSession, folder: str, mode: str, restarts: int = 0) -> tuple[str, str]:
    model = load_pipeline(production_model_path(spark, folder))
    out = run_dir(spark, f"stream-score-{mode}")
    sink, rejected, checkpoint = f"{out}/predictions", f"{out}/rejects", f"{out}/checkpoint"
    for _ in range(restarts + 1):
        scoring.start_scoring(_stream(spark, folder), model, sink, rejected, checkpoint, mode=mode).awaitTermination()
    return sink, rejected


def stream_score_to_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Score the topic with the saved model, appending each micro-batch to the predictions table.

    The query is started a second time on the same checkpoint to show that
    a restart resumes where it stopped and adds nothing.
    """
    sink, _ = _score(spark, folder, "append", restarts=1)
    return scoring.read_sink(spark, sink)


def quarantine_bad_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages the scorer cannot handle, with the first reason, split off while the rest are scored."""
    _, rejected = _score(spark, folder, "idempotent")
    return scoring.read_sink(spark, rejected).select(*KEY, "reason", "payload")


def stream_to_parquet_exactly_once(spark: SparkSession, folder: str) -> DataFrame:
    """Score the topic into a Parquet folder, one folder per batch id, restarted on its checkpoint."""
    sink, _ = _score(spark, folder, "idempotent", restarts=1)
    return scoring.read_sink(spark, sink)


def upsert_readings_by_identity(spark: SparkSession, folder: str) -> DataFrame:
    """Merge decoded messages into a table keyed by (timestamp_text, latitude, longitude)."""
    out = run_dir(spark, "upsert")
    decoded = decode(_stream(spark, folder), extra=["broker_ts"])
    merge.start_upsert(decoded, f"{out}/readings", f"{out}/checkpoint").awaitTermination()
    return merge.read_table(spark, f"{out}/readings", decoded.schema).select(*KEY, "decoded", *DECODED_COLUMNS)


def stream_dedupe_redelivered(spark: SparkSession, folder: str) -> DataFrame:
    """First delivery and copies of every distinct payload on the topic."""
    out = run_dir(spark, "dedupe")
    aggregates.start_dedupe(_stream(spark, folder), f"{out}/payloads", f"{out}/checkpoint").awaitTermination()
    return aggregates.deduped(spark, f"{out}/payloads", _replay(spark, folder))


def _windowed(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    out = run_dir(spark, f"windows-{kind}")
    aggregates.start_windowed(_stream(spark, folder), kind, f"{out}/counts", f"{out}/checkpoint").awaitTermination()
    return aggregates.windows(spark, kind, f"{out}/counts", _replay(spark, folder))


def stream_hourly_condition_counts(spark: SparkSession, folder: str) -> DataFrame:
    """On-time messages per hourly event-time window and observed condition."""
    return _windowed(spark, folder, "hourly")


def stream_sliding_location_load(spark: SparkSession, folder: str) -> DataFrame:
    """Per location, messages and mean vehicle count in sliding 30-minute windows."""
    return _windowed(spark, folder, "sliding")


def stream_late_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Streamed readings too late for event-time windows, with how late they were."""
    out = run_dir(spark, "late")
    aggregates.start_late_messages(_stream(spark, folder), f"{out}/late", f"{out}/checkpoint").awaitTermination()
    return aggregates.found_late(spark, f"{out}/late", _replay(spark, folder))


def stream_running_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard's headline figures kept current over the stream."""
    out = run_dir(spark, "kpis")
    aggregates.start_running_kpis(_stream(spark, folder), f"{out}/figures", f"{out}/checkpoint").awaitTermination()
    return aggregates.running_kpis(spark, f"{out}/figures", _replay(spark, folder))


def stream_unusual_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Streamed readings whose vehicle count is far from what their sensor usually reports."""
    out = run_dir(spark, "unusual")
    unusual.usual_counts(readings(spark, folder)).write.parquet(f"{out}/usual")
    usual = spark.read.parquet(f"{out}/usual")
    unusual.start_unusual_counts(_stream(spark, folder), usual, f"{out}/messages", f"{out}/checkpoint").awaitTermination()
    return unusual.unusual_messages(spark, f"{out}/messages")


def silent_sensor_alarms(spark: SparkSession, folder: str) -> DataFrame:
    """One alarm for every time that a sensor on the stream sent nothing for seven days."""
    out = run_dir(spark, "silence")
    silence.start_silence_alarms(_stream(spark, folder), f"{out}/sensors", f"{out}/checkpoint").awaitTermination()
    return silence.alarms(spark, f"{out}/sensors", _replay(spark, folder))


def last_reading_per_message(spark: SparkSession, folder: str) -> DataFrame:
    """Every streamed reading with its sensor's last landed one and how the vehicle count has changed since."""
    out = run_dir(spark, "last-reading")
    history = read_processed(spark, processed_dataset(spark, folder))
    last_reading.hourly_last(history).write.parquet(f"{out}/hours")
    hours = spark.read.parquet(f"{out}/hours")
    last_reading.start_last_readings(_stream(spark, folder), history, hours, f"{out}/messages", f"{out}/checkpoint").awaitTermination()
    return last_reading.found_readings(spark, f"{out}/messages")


def training_serving_skew(spark: SparkSession, folder: str) -> DataFrame:
    """Week by week, how far the messages that the model scores have moved from its training rows."""
    training = usable(readings(spark, folder)).where(split_column() == "train")
    live = scoring_features(with_event_time(decode(_replay(spark, folder)))).where("event_ts IS NOT NULL")
    return skew.weekly_skew(training, live)
