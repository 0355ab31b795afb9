"""Loading the project's tables by name from one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadpulse.operators.ingest import clean_readings, with_model_calendar
from roadpulse.schema import RAW_SCHEMA
from roadpulse.session import ensure_utc
from roadpulse.sources.tables import read_table, table_path


# The ingest rules in SQL (DuckDB dialect): the reading time parsed as UTC
# from the accepted shapes, NaN as null, the date parts and model calendar.
_TRIMMED = "trim(timestamp_text, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"
READING_TIME_SQL = f"""CASE WHEN regexp_full_match({_TRIMMED}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
       OR regexp_full_match({_TRIMMED}, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,9}})?(Z|[+-]\\d{{2}}:\\d{{2}})?')
  THEN timezone('UTC', try_cast(CASE WHEN regexp_matches({_TRIMMED}, '(Z|[+-]\\d{{2}}:\\d{{2}})$') THEN {_TRIMMED}
                                     ELSE {_TRIMMED} || 'Z' END AS TIMESTAMPTZ)) END"""

PROCESSED_READINGS_SQL = f"""
SELECT line_no, reading_ts, latitude, longitude, vehicle_count,
       CASE WHEN isnan(traffic_speed_kmh) THEN NULL ELSE traffic_speed_kmh END AS traffic_speed_kmh,
       CASE WHEN isnan(road_occupancy_pct) THEN NULL ELSE road_occupancy_pct END AS road_occupancy_percent,
       traffic_light_state, weather_condition, accident_report,
       CASE WHEN isnan(sentiment_score) THEN NULL ELSE sentiment_score END AS sentiment_score,
       ride_sharing_demand, parking_availability,
       CASE WHEN isnan(emission_levels_g_km) THEN NULL ELSE emission_levels_g_km END AS emission_levels_g_km,
       CASE WHEN isnan(energy_consumption_l_h) THEN NULL ELSE energy_consumption_l_h END AS energy_consumption_l_h,
       traffic_condition,
       CAST(year(reading_ts) AS INT) AS year, CAST(month(reading_ts) AS INT) AS month,
       CAST(day(reading_ts) AS INT) AS day
FROM (SELECT *, {READING_TIME_SQL} AS reading_ts FROM raw_readings)
"""

READINGS_SQL = f"""
SELECT *, CAST(hour(reading_ts) AS INT) AS hour,
       CASE WHEN isodow(reading_ts) >= 6 THEN 1 ELSE 0 END AS is_weekend
FROM ({PROCESSED_READINGS_SQL})
"""


def raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, folder, "raw_readings", schema=RAW_SCHEMA)


def readings(spark: SparkSession, folder: str) -> DataFrame:
    """Landed lines under the ingest rules, with the model's hour and weekend flag."""
    return with_model_calendar(clean_readings(raw_lines(spark, folder)))


def prediction_rows(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, folder, "prediction_rows")


def model_scores(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, folder, "model_scores")


def topic_path(folder: str) -> str:
    return table_path(folder, "stream_messages")
