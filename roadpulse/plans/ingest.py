"""Landing jobs: ingest, partition-pruned reads, calendar features, quality
checks and publishing readings to the topic."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession

from roadpulse.functions.calendar import calendar_columns, parse_reading_time
from roadpulse.functions.wire import encode_reading
from roadpulse.ml.registry import input_fingerprint
from roadpulse.operators import quality
from roadpulse.operators.ingest import clean_readings, ingest
from roadpulse.plans.common import PROCESSED_READINGS_SQL, READING_TIME_SQL, raw_lines
from roadpulse.schema import MEASUREMENTS, PROCESSED_COLUMNS
from roadpulse.session import ensure_utc, path_exists, run_dir, stable_dir
from roadpulse.sources.landing import read_landed_csv
from roadpulse.sources.processed import read_day_range, read_processed
from roadpulse.sources.topic import publish

log = logging.getLogger(__name__)


def ingest_csv_to_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Land the raw lines as day-partitioned Parquet and return the dataset as written.

    The target is replaced as a whole, so a rerun leaves each line once.
    """
    target = f"{stable_dir(spark, 'ingest', folder)}/processed"
    return ingest(raw_lines(spark, folder), target)


def land_csv(spark: SparkSession, path: str, target: str) -> DataFrame:
    """Land headed CSV files, whose columns may stand in any order, as the dataset at `target`, replacing it."""
    ensure_utc(spark)
    return ingest(read_landed_csv(spark, path), target)


def processed_dataset(spark: SparkSession, folder: str) -> str:
    """Path of the processed dataset for ``folder``'s landed lines, ingesting it on first use."""
    raw = raw_lines(spark, folder)
    target = stable_dir(spark, "processed", *input_fingerprint(raw))
    if not path_exists(spark, f"{target}/_SUCCESS"):
        ingest(raw, target)
    return target


READ_PROCESSED_DAY_RANGE_SQL = f"""
SELECT * FROM ({PROCESSED_READINGS_SQL})
WHERE make_date(year, month, day) BETWEEN DATE '2024-03-01' AND DATE '2024-03-14'
"""


def read_processed_day_range(
    spark: SparkSession, folder: str, start: dt.date | str = "2024-03-01", end: dt.date | str = "2024-03-14"
) -> DataFrame:
    """Processed rows dated in [start, end]; only the matching day folders are read."""
    return read_day_range(spark, processed_dataset(spark, folder), start, end).select(*PROCESSED_COLUMNS)


CALENDAR_FEATURES_SQL = f"""
SELECT line_no, reading_ts, CAST(year(reading_ts) AS INT) AS year, CAST(month(reading_ts) AS INT) AS month,
       CAST(day(reading_ts) AS INT) AS day, CAST(hour(reading_ts) AS INT) AS hour,
       CASE WHEN isodow(reading_ts) >= 6 THEN 1 ELSE 0 END AS is_weekend
FROM (SELECT line_no, {READING_TIME_SQL} AS reading_ts FROM raw_readings)
"""


def calendar_features(spark: SparkSession, folder: str) -> DataFrame:
    """Each line's parsed UTC time with its date parts, hour and weekend flag."""
    ts = parse_reading_time("timestamp_text")
    staged = raw_lines(spark, folder).select("line_no", ts.alias("reading_ts"))
    cal = calendar_columns("reading_ts")
    return staged.select("line_no", "reading_ts", *[cal[k].alias(k) for k in ("year", "month", "day", "hour", "is_weekend")])


PARTITION_ROW_COUNTS_SQL = f"""
SELECT year, month, day, count(*)::BIGINT AS n FROM ({PROCESSED_READINGS_SQL}) GROUP BY year, month, day
"""


def partition_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows the ingest writes into each day partition, the null-date one included."""
    return quality.partition_row_counts(clean_readings(raw_lines(spark, folder)))


_CONTENT = (
    "timestamp_text, latitude, longitude, vehicle_count, traffic_speed_kmh, road_occupancy_pct, traffic_light_state, "
    "weather_condition, accident_report, sentiment_score, ride_sharing_demand, parking_availability, "
    "emission_levels_g_km, energy_consumption_l_h, traffic_condition"
)

DATA_QUALITY_REPORT_SQL = f"""
WITH r AS (SELECT *, {READING_TIME_SQL} AS reading_ts FROM raw_readings),
rep AS (SELECT row_number() OVER (PARTITION BY {_CONTENT} ORDER BY line_no) AS k FROM raw_readings)
SELECT 'timestamp_missing' AS "check", count(*) FILTER (WHERE timestamp_text IS NULL)::BIGINT AS n FROM r
UNION ALL SELECT 'timestamp_unparsable', count(*) FILTER (WHERE timestamp_text IS NOT NULL AND reading_ts IS NULL) FROM r
UNION ALL SELECT 'location_missing', count(*) FILTER (WHERE latitude IS NULL OR longitude IS NULL) FROM r
UNION ALL SELECT 'occupancy_nan', count(*) FILTER (WHERE isnan(road_occupancy_pct)) FROM r
UNION ALL SELECT 'occupancy_above_100', count(*) FILTER (WHERE NOT isnan(road_occupancy_pct) AND road_occupancy_pct > 100) FROM r
UNION ALL SELECT 'speed_nan', count(*) FILTER (WHERE isnan(traffic_speed_kmh)) FROM r
UNION ALL SELECT 'weather_noncanonical', count(*) FILTER (WHERE weather_condition NOT IN ('Clear', 'Rain', 'Fog', 'Snow')) FROM r
UNION ALL SELECT 'light_noncanonical', count(*) FILTER (WHERE traffic_light_state NOT IN ('Red', 'Green', 'Yellow')) FROM r
UNION ALL SELECT 'label_noncanonical', count(*) FILTER (WHERE traffic_condition NOT IN ('High', 'Medium', 'Low')) FROM r
UNION ALL SELECT 'repeated_line', count(*) FILTER (WHERE k > 1) FROM rep
"""


def data_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Lines failing each of the ten defect checks.

    The failing line numbers are written beside the report, one folder per
    check; the counts are then read from that written table, so the checks
    run once.
    """
    out = run_dir(spark, "quality")
    failures = quality.quality_failures(raw_lines(spark, folder))
    failures.write.mode("overwrite").partitionBy("check").parquet(f"{out}/failing_lines")
    written = spark.read.schema(failures.schema).parquet(f"{out}/failing_lines")
    log.info("data quality: failing line numbers in %s/failing_lines", out)
    return quality.quality_report(written)


def publish_readings_to_topic(
    spark: SparkSession, folder: str, kafka_options: dict | None = None, topic: str = "readings"
) -> DataFrame:
    """Encode every processed reading as one JSON message and publish it to `topic`.

    Messages go to Kafka when ``kafka_options`` name the brokers, otherwise
    to a folder of JSON lines. Returns line_no beside each message for
    checking; line_no itself is not sent.
    """
    processed = read_processed(spark, processed_dataset(spark, folder))
    messages = processed.select("line_no", encode_reading(["reading_ts"] + MEASUREMENTS + ["year", "month", "day"]).alias("value"))
    target = topic if kafka_options is not None else f"{run_dir(spark, 'topic')}/{topic}"
    publish(messages, target, kafka_options)
    log.info("published readings to %s", target)
    return messages
