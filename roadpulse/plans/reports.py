"""Dashboard and reporting jobs over the predictions table, the landed
lines and the model-comparison log.

Each ``*_SQL`` constant states the same result in plain SQL over the tables
by name (DuckDB dialect); tests compare the job with it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from roadpulse.operators import dashboard, evaluation, locations, quality, scoreboard, traffic
from roadpulse.plans.common import READING_TIME_SQL, READINGS_SQL, model_scores, prediction_rows, raw_lines, readings
from roadpulse.schema import DOUBLE_MEASUREMENTS, RAW_SCHEMA, SINK_COLUMNS, TEXT_MEASUREMENTS

# --- predictions table ---------------------------------------------------

DASHBOARD_OVERVIEW_SQL = """
SELECT count(*)::BIGINT AS total_records,
       round_even(avg(vehicle_count) * 10, 0) / 10 AS avg_vehicle_count,
       round_even(max(prediction) * 100, 0) / 100 AS max_prediction,
       (SELECT count(*) FROM (SELECT DISTINCT latitude, longitude FROM prediction_rows
                              WHERE latitude IS NOT NULL AND longitude IS NOT NULL))::BIGINT AS unique_locations
FROM prediction_rows
"""


def dashboard_overview(spark: SparkSession, folder: str) -> DataFrame:
    """The four headline figures of the dashboard over the whole predictions table."""
    return dashboard.overview(prediction_rows(spark, folder))


CONDITION_DISTRIBUTION_SQL = """
SELECT traffic_condition, count(*)::BIGINT AS n FROM prediction_rows GROUP BY traffic_condition
"""


def condition_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per observed condition, for the histogram."""
    return dashboard.condition_distribution(prediction_rows(spark, folder))


DISTINCT_CONDITIONS_SQL = "SELECT DISTINCT traffic_condition FROM prediction_rows"


def distinct_conditions(spark: SparkSession, folder: str) -> DataFrame:
    """The condition values offered as filter choices."""
    return dashboard.distinct_conditions(prediction_rows(spark, folder))


PREDICTION_RANGE_SQL = """
SELECT min(prediction) AS lo, max(prediction) AS hi, (min(prediction) + max(prediction)) / 2 AS mid
FROM prediction_rows
"""


def prediction_range(spark: SparkSession, folder: str) -> DataFrame:
    """Smallest and largest prediction and their midpoint."""
    return dashboard.prediction_range(prediction_rows(spark, folder))


FILTER_BY_CONDITION_SQL = """
SELECT latitude, longitude, prediction, vehicle_count, traffic_condition
FROM prediction_rows WHERE traffic_condition = 'High'
"""


def filter_by_condition(spark: SparkSession, folder: str, condition: str = "High") -> DataFrame:
    """Map points for the chosen observed condition."""
    return dashboard.filter_by_condition(prediction_rows(spark, folder), condition)


FILTER_BY_DATE_RANGE_SQL = """
SELECT * FROM prediction_rows
WHERE try_cast(printf('%04d-%02d-%02d', year, month, day) AS DATE) BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'
"""


def filter_by_date_range(
    spark: SparkSession, folder: str, start: dt.date | str = "2024-03-01", end: dt.date | str = "2024-03-31"
) -> DataFrame:
    """Rows dated within [start, end], both ends included."""
    return dashboard.filter_by_date_range(prediction_rows(spark, folder), start, end)


FILTER_ABOVE_THRESHOLD_SQL = """
SELECT latitude, longitude, prediction, vehicle_count, traffic_condition FROM prediction_rows
WHERE prediction > (SELECT (min(prediction) + max(prediction)) / 2 FROM prediction_rows)
"""


def filter_above_threshold(spark: SparkSession, folder: str, threshold: float | None = None) -> DataFrame:
    """Map points predicted above the threshold (default: the range midpoint)."""
    return dashboard.filter_above_threshold(prediction_rows(spark, folder), threshold)


VEHICLE_TIME_SERIES_SQL = """
SELECT CASE WHEN hour BETWEEN 0 AND 23
            THEN try_cast(printf('%04d-%02d-%02d', year, month, day) AS DATE) + hour * INTERVAL 1 HOUR
       END AS timestamp,
       vehicle_count
FROM prediction_rows
"""


def vehicle_time_series(spark: SparkSession, folder: str) -> DataFrame:
    """Hour-resolution time and vehicle count per row, for the trend chart."""
    return dashboard.vehicle_time_series(prediction_rows(spark, folder))


def _missing_sql(table: str, columns: list[tuple[str, str]]) -> str:
    """Per column: its type and missing count (null, or NaN for doubles), as one unpivoted aggregate."""
    counts = ", ".join(
        f"count(*) FILTER (WHERE {c} IS NULL{' OR isnan(' + c + ')' if t == 'double' else ''})::BIGINT AS {c}"
        for c, t in columns
    )
    types = " UNION ALL ".join(f"SELECT '{c}' AS col, '{t}' AS dtype" for c, t in columns)
    return (
        f"WITH m AS (SELECT {counts} FROM {table}), "
        f"u AS (UNPIVOT m ON COLUMNS(*) INTO NAME col VALUE n_missing), t AS ({types}) "
        'SELECT t.col AS "column", t.dtype, u.n_missing FROM t JOIN u USING (col)'
    )


MISSING_PROFILE_SQL = _missing_sql("prediction_rows", [
    (c, "double" if c in DOUBLE_MEASUREMENTS or c == "prediction" else "string" if c in TEXT_MEASUREMENTS else "int")
    for c in SINK_COLUMNS
])


def missing_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values and type of every predictions-table column."""
    return dashboard.missing_profile(prediction_rows(spark, folder))


DAILY_KPIS_SQL = """
WITH d AS (
  SELECT *, try_cast(printf('%04d-%02d-%02d', year, month, day) AS DATE) AS date FROM prediction_rows
)
SELECT date, count(*)::BIGINT AS total_records,
       round_even(avg(vehicle_count) * 10, 0) / 10 AS avg_vehicle_count,
       round_even(max(prediction) * 100, 0) / 100 AS max_prediction,
       count(DISTINCT CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL
                           THEN struct_pack(a := latitude, b := longitude) END)::BIGINT AS unique_locations
FROM d WHERE date IS NOT NULL GROUP BY date
"""


def daily_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """The headline figures for every calendar day."""
    return dashboard.daily_kpis(prediction_rows(spark, folder))


DEDUPE_SINK_REPLAYS_SQL = """
SELECT latitude, longitude, vehicle_count, traffic_speed_kmh, road_occupancy_percent, traffic_light_state,
       weather_condition, accident_report, sentiment_score, ride_sharing_demand, parking_availability,
       emission_levels_g_km, energy_consumption_l_h, traffic_condition, year, month, day, hour, is_weekend,
       prediction, count(*)::BIGINT AS copies
FROM prediction_rows
GROUP BY ALL
"""


def dedupe_sink_replays(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct stored rows with the number of times scorer restarts appended each."""
    return dashboard.dedupe_replays(prediction_rows(spark, folder))


# --- stored-prediction quality --------------------------------------------

_CODED = """
WITH coded AS (
  SELECT *, CASE traffic_condition WHEN 'Low' THEN 0.0 WHEN 'Medium' THEN 1.0 WHEN 'High' THEN 2.0 END AS label,
         try_cast(printf('%04d-%02d-%02d', year, month, day) AS DATE) AS date
  FROM prediction_rows
), used AS (SELECT * FROM coded WHERE label IS NOT NULL)
"""

CONFUSION_MATRIX_SQL = _CODED + """
SELECT label, prediction, count(*)::BIGINT AS n FROM used GROUP BY label, prediction
"""


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Observed labels against stored predictions."""
    return evaluation.confusion_matrix(prediction_rows(spark, folder))


PER_CLASS_METRICS_SQL = _CODED + """
, classes AS (SELECT unnest([0.0, 1.0, 2.0]) AS label),
counts AS (
  SELECT c.label,
         (SELECT count(*) FROM used u WHERE u.label = c.label)::BIGINT AS support,
         (SELECT count(*) FROM used u WHERE u.prediction = c.label)::BIGINT AS predicted,
         (SELECT count(*) FROM used u WHERE u.label = c.label AND u.prediction = c.label)::BIGINT AS tp
  FROM classes c
)
SELECT label, support, predicted, tp,
       CASE WHEN predicted > 0 THEN tp / predicted END AS precision,
       CASE WHEN support > 0 THEN tp / support END AS recall,
       CASE WHEN support + predicted > 0 THEN 2.0 * tp / (support + predicted) END AS f1
FROM counts
"""


def per_class_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Precision, recall and F1 of the stored predictions per class."""
    return evaluation.per_class_metrics(prediction_rows(spark, folder))


_F1_BY = """
, per AS (
  SELECT {key} c.label AS c,
         count(*) FILTER (WHERE u.label = c.label) AS support,
         count(*) FILTER (WHERE u.prediction = c.label) AS predicted,
         count(*) FILTER (WHERE u.label = c.label AND u.prediction = c.label) AS tp
  FROM used u, (SELECT unnest([0.0, 1.0, 2.0]) AS label) c GROUP BY {key} c.label
), totals AS (
  SELECT {key} count(*) AS n, count(*) FILTER (WHERE label = prediction) AS correct FROM used {group}
)
SELECT {tkey} t.n::BIGINT AS n, t.correct / t.n AS accuracy,
       (SELECT sum(CASE WHEN support + predicted > 0 THEN support * 2.0 * tp / (support + predicted) ELSE 0 END)
        FROM per p WHERE {match}) / t.n AS weighted_f1
FROM totals t
"""

EVALUATE_ACCURACY_F1_SQL = _CODED + _F1_BY.format(key="", group="", tkey="", match="TRUE")


def evaluate_accuracy_f1(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy and weighted F1 of the stored predictions."""
    return evaluation.accuracy_f1(prediction_rows(spark, folder))


ACCURACY_BY_DAY_SQL = _CODED.replace("WHERE label IS NOT NULL", "WHERE label IS NOT NULL AND date IS NOT NULL") + _F1_BY.format(
    key="date,", group="GROUP BY date", tkey="t.date,", match="p.date = t.date"
)


def accuracy_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Daily accuracy and weighted F1 of the stored predictions."""
    return evaluation.accuracy_f1_by_day(prediction_rows(spark, folder))


ACCURACY_BY_WEATHER_SQL = _CODED + """
SELECT weather_condition, count(*)::BIGINT AS n, count(*) FILTER (WHERE label = prediction) / count(*) AS accuracy
FROM used GROUP BY weather_condition
"""


def accuracy_by_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy of the stored predictions under each weather value."""
    return evaluation.accuracy_by(prediction_rows(spark, folder), "weather_condition")


PREDICTION_LABEL_SHIFT_BY_DAY_SQL = _CODED + """
, days AS (SELECT date, count(*) AS n FROM used WHERE date IS NOT NULL GROUP BY date)
SELECT d.date, c.label,
       (SELECT count(*) FROM used u WHERE u.date = d.date AND u.label = c.label) / d.n AS observed_share,
       (SELECT count(*) FROM used u WHERE u.date = d.date AND u.prediction = c.label) / d.n AS predicted_share
FROM days d, (SELECT unnest([0.0, 1.0, 2.0]) AS label) c
"""


def prediction_label_shift_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Observed against predicted class shares, day by day."""
    return evaluation.label_shift_by_day(prediction_rows(spark, folder))


# --- model-comparison log --------------------------------------------------

BEST_MODEL_PER_RUN_SQL = """
SELECT run_id, model_name, position, weighted_f1, accuracy FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY weighted_f1 DESC, position) AS k
  FROM (SELECT DISTINCT * FROM model_scores) WHERE weighted_f1 IS NOT NULL
) WHERE k = 1
"""


def best_model_per_run(spark: SparkSession, folder: str) -> DataFrame:
    """The winning model of every logged comparison run."""
    return scoreboard.best_model_per_run(model_scores(spark, folder))


MODEL_SCOREBOARD_TREND_SQL = """
WITH s AS (SELECT DISTINCT * FROM model_scores),
w AS (
  SELECT run_id, position FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY weighted_f1 DESC, position) AS k
    FROM s WHERE weighted_f1 IS NOT NULL) WHERE k = 1
)
SELECT date_trunc('month', timezone('UTC', s.finished_at))::DATE AS month, model_name,
       count(DISTINCT s.run_id)::BIGINT AS runs,
       count(*) FILTER (WHERE accuracy IS NULL)::BIGINT AS failed,
       avg(accuracy) AS avg_accuracy, avg(weighted_f1) AS avg_f1,
       count(w.run_id)::BIGINT AS wins
FROM s LEFT JOIN w ON s.run_id = w.run_id AND s.position = w.position
GROUP BY 1, 2
"""


def model_scoreboard_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Each candidate's monthly runs, failures, mean scores and wins."""
    return scoreboard.scoreboard_trend(model_scores(spark, folder))


# --- landed lines -----------------------------------------------------------

PREVIEW_ROWS_SQL = "SELECT * FROM raw_readings ORDER BY line_no LIMIT 5"


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The first five landed lines by line number."""
    return quality.preview(raw_lines(spark, folder))


def _profile_sql(table: str, columns: list[tuple[str, str]]) -> str:
    """Per column: type, rows, missing (null, or NaN for doubles) and distinct present values."""
    parts = []
    for c, t in columns:
        missing = f"{c} IS NULL" + (f" OR isnan({c})" if t == "double" else "")
        parts.append(
            f"SELECT '{c}' AS col, '{t}' AS spark_type, count(*)::BIGINT AS n_rows, "
            f"count(*) FILTER (WHERE {missing})::BIGINT AS n_missing, "
            f"count(DISTINCT CASE WHEN NOT ({missing}) THEN {c} END)::BIGINT AS n_distinct FROM {table}"
        )
    return 'SELECT col AS "column", spark_type, n_rows, n_missing, n_distinct FROM (' + " UNION ALL ".join(parts) + ")"


PROFILE_RAW_READINGS_SQL = _profile_sql("raw_readings", [
    (f.name, f.dataType.simpleString()) for f in RAW_SCHEMA.fields
])


def profile_raw_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Type, rows, missing and distinct values of every landed column."""
    return quality.profile_columns(raw_lines(spark, folder))


DEDUPE_RAW_READINGS_SQL = """
SELECT min(line_no) AS line_no, count(*)::BIGINT AS copies FROM raw_readings
GROUP BY timestamp_text, latitude, longitude, vehicle_count, traffic_speed_kmh, road_occupancy_pct,
         traffic_light_state, weather_condition, accident_report, sentiment_score, ride_sharing_demand,
         parking_availability, emission_levels_g_km, energy_consumption_l_h, traffic_condition
"""


def dedupe_raw_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of repeated landed lines: the first line number and the copies."""
    return quality.copy_groups(raw_lines(spark, folder))


# --- processed readings -----------------------------------------------------


EMISSION_ENERGY_BY_CONDITION_SQL = f"""
SELECT traffic_condition, count(*)::BIGINT AS n, avg(emission_levels_g_km) AS avg_emission,
       avg(energy_consumption_l_h) AS avg_energy, stddev_samp(emission_levels_g_km) AS sd_emission
FROM ({READINGS_SQL}) GROUP BY traffic_condition
"""


def emission_energy_by_condition(spark: SparkSession, folder: str) -> DataFrame:
    """Emissions and energy use per observed congestion level."""
    return traffic.emission_energy_by_condition(readings(spark, folder))


ACCIDENT_HOTSPOTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY accidents DESC, n DESC, latitude, longitude) AS INT) AS rank,
       latitude, longitude, accidents, n, accidents / n AS accident_rate
FROM (
  SELECT latitude, longitude, count(*) FILTER (WHERE accident_report = 1)::BIGINT AS accidents, count(*)::BIGINT AS n
  FROM ({READINGS_SQL}) WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY latitude, longitude
) WHERE accidents >= 1
ORDER BY accidents DESC, n DESC, latitude, longitude LIMIT 20
"""


def accident_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty locations with the most reported accidents."""
    return locations.accident_hotspots(readings(spark, folder))


PARKING_DEMAND_BY_HOUR_SQL = f"""
SELECT hour, count(*)::BIGINT AS n, avg(ride_sharing_demand) AS avg_ride_sharing_demand,
       avg(parking_availability) AS avg_parking_availability
FROM ({READINGS_SQL}) WHERE reading_ts IS NOT NULL GROUP BY hour
"""


def parking_demand_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Ride-sharing demand and free parking by hour of day."""
    return traffic.parking_demand_by_hour(readings(spark, folder))


HOURLY_CONGESTION_PROFILE_SQL = f"""
SELECT is_weekend, hour, count(*)::BIGINT AS n,
       count(*) FILTER (WHERE traffic_condition = 'High')::BIGINT AS n_high,
       count(*) FILTER (WHERE traffic_condition = 'Medium')::BIGINT AS n_medium,
       count(*) FILTER (WHERE traffic_condition = 'Low')::BIGINT AS n_low,
       avg(vehicle_count) AS avg_vehicle_count, avg(road_occupancy_percent) AS avg_occupancy
FROM ({READINGS_SQL}) WHERE reading_ts IS NOT NULL GROUP BY is_weekend, hour
"""


def hourly_congestion_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Congestion by hour of day, weekdays against weekends."""
    return traffic.hourly_congestion_profile(readings(spark, folder))


LOCATION_CONDITION_SUMMARY_SQL = f"""
SELECT latitude, longitude, count(*)::BIGINT AS n,
       count(*) FILTER (WHERE traffic_condition = 'High')::BIGINT AS n_high,
       count(*) FILTER (WHERE traffic_condition = 'High') / count(*) AS high_share,
       avg(traffic_speed_kmh) AS avg_speed,
       count(*) FILTER (WHERE accident_report = 1)::BIGINT AS accidents
FROM ({READINGS_SQL}) WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY latitude, longitude
"""


def location_condition_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Readings, High share, mean speed and accidents per location."""
    return locations.location_summary(readings(spark, folder))


TOP_CONGESTED_LOCATIONS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY high_share DESC, n DESC, latitude, longitude) AS INT) AS rank,
       latitude, longitude, n, n_high, high_share
FROM ({LOCATION_CONDITION_SUMMARY_SQL}) WHERE n >= 30
ORDER BY high_share DESC, n DESC, latitude, longitude LIMIT 10
"""


def top_congested_locations(spark: SparkSession, folder: str) -> DataFrame:
    """The ten locations most often labelled High (at least 30 readings)."""
    return locations.top_congested(readings(spark, folder))


WEATHER_IMPACT_SUMMARY_SQL = f"""
SELECT weather_condition, count(*)::BIGINT AS n,
       CAST(row_number() OVER (ORDER BY count(*) DESC, weather_condition ASC NULLS LAST) AS INT) AS rank,
       avg(vehicle_count) AS avg_vehicle_count, avg(traffic_speed_kmh) AS avg_speed,
       avg(road_occupancy_percent) AS avg_occupancy,
       count(*) FILTER (WHERE traffic_condition = 'High') / count(*) AS high_share
FROM ({READINGS_SQL}) GROUP BY weather_condition
"""


def weather_impact_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Traffic under each weather value."""
    return traffic.weather_impact(readings(spark, folder))


def approx_distinct_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct sensor locations."""
    return locations.approx_distinct_locations(raw_lines(spark, folder))


def approx_vehicle_quantiles_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate vehicle-count quantiles per hour of day."""
    return traffic.vehicle_quantiles_by_hour(readings(spark, folder))


def approx_top_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Locations carrying at least five percent of all readings."""
    return locations.heavy_hitter_locations(raw_lines(spark, folder))


LATE_READINGS_REPORT_SQL = f"""
SELECT line_no, reading_ts, max_before,
       CAST(floor(epoch_us(max_before - reading_ts) / 1000000) AS BIGINT) AS lateness_seconds
FROM (
  SELECT line_no, reading_ts,
         max(CASE WHEN NOT padded THEN reading_ts END)
           OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_before
  FROM (SELECT line_no, {READING_TIME_SQL} AS reading_ts, regexp_matches(timestamp_text, '^[\\s\\v]|[\\s\\v]$') AS padded
        FROM raw_readings) WHERE reading_ts IS NOT NULL
) WHERE max_before - reading_ts > INTERVAL 1 HOUR
"""


def late_readings_report(spark: SparkSession, folder: str) -> DataFrame:
    """Landed lines whose time lags the latest earlier line by over an hour."""
    return quality.late_lines(raw_lines(spark, folder))
