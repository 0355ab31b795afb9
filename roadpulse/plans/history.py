"""Jobs that clean the landed readings and follow sensor locations over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.operators import cleaning, history, levels, summaries
from roadpulse.operators.ingest import clean_readings as processed
from roadpulse.plans.common import PROCESSED_READINGS_SQL, raw_lines, readings
from roadpulse.schema import PROCESSED_COLUMNS, RAW_COLUMNS
from roadpulse.session import stable_dir

# All that a landed line says, for finding its copies.
LANDED_SQL = ", ".join(name for name in RAW_COLUMNS if name != "line_no")
_CONTENT = ", ".join(name for name in PROCESSED_COLUMNS if name != "line_no")


def _known_name_sql(column: str) -> str:
    names = " ".join(f"WHEN '{name.lower()}' THEN '{name}'" for name in cleaning.KNOWN_NAMES[column])
    white = r"[\s\x0B\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"
    return f"CASE lower(regexp_replace({column}, '^{white}|{white}$', '', 'g')) {names} END AS {column}"


CLEAN_READINGS_SQL = f"""
WITH fixed AS (
  SELECT * REPLACE ({", ".join(_known_name_sql(c) for c in cleaning.KNOWN_NAMES)},
    CASE WHEN road_occupancy_percent BETWEEN 0 AND 100 THEN road_occupancy_percent END AS road_occupancy_percent)
  FROM ({PROCESSED_READINGS_SQL})
)
SELECT min(line_no) AS line_no, {_CONTENT} FROM fixed
WHERE reading_ts IS NOT NULL AND weather_condition IS NOT NULL AND traffic_condition IS NOT NULL
GROUP BY {_CONTENT}
"""


def clean_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Write the readings that training can use, each once, and return them.

    The other lines are kept beside them as they landed, with the reason.
    """
    out = stable_dir(spark, "clean", folder)
    raw = raw_lines(spark, folder)
    landed = raw.withColumn("landed", F.struct(*raw.columns))
    fixed = cleaning.repaired(processed(landed, keep=("landed",)))
    cleaning.usable_readings(fixed).write.mode("overwrite").parquet(f"{out}/readings")
    fixed.where("reason IS NOT NULL").select("landed.*", "reason").write.mode("overwrite").parquet(f"{out}/quarantined")
    return spark.read.parquet(f"{out}/readings")


CONGESTION_EPISODES_SQL = f"""
WITH r AS (
  SELECT *, traffic_condition IS NOT DISTINCT FROM 'High' AS high FROM ({PROCESSED_READINGS_SQL})
  WHERE reading_ts IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
),
marked AS (
  SELECT *, CASE WHEN high AND lag(high) OVER w AND reading_ts <= lag(reading_ts) OVER w + INTERVAL 2 HOUR THEN 0 ELSE 1 END AS begins
  FROM r WINDOW w AS (PARTITION BY latitude, longitude ORDER BY reading_ts, line_no)
),
runs AS (SELECT *, sum(begins) OVER (PARTITION BY latitude, longitude ORDER BY reading_ts, line_no) AS run FROM marked)
SELECT first(line_no ORDER BY reading_ts, line_no) AS start_line_no, latitude, longitude,
       min(reading_ts) AS start_ts, max(reading_ts) AS end_ts, count(*) AS readings, max(vehicle_count) AS peak_vehicle_count
FROM runs WHERE high GROUP BY latitude, longitude, run
"""


def congestion_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Every unbroken stretch of High congestion at each location, with its peak traffic."""
    return history.congestion_episodes(readings(spark, folder))


LOCATION_DRIFT_BY_WEEK_SQL = f"""
WITH weeks AS (
  SELECT latitude, longitude, CAST(date_trunc('week', reading_ts) AS DATE) AS week_start, count(*) AS n,
         count(*) FILTER (WHERE traffic_condition = 'High') / count(*) AS high_share, avg(traffic_speed_kmh) AS avg_speed,
         var_samp(traffic_speed_kmh) / count(traffic_speed_kmh) AS speed_error
  FROM ({PROCESSED_READINGS_SQL}) WHERE reading_ts IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
  GROUP BY ALL
),
pairs AS (
  SELECT a.*, a.high_share - b.high_share AS share_step, a.avg_speed - b.avg_speed AS speed_step,
         (a.high_share * a.n + b.high_share * b.n) / (a.n + b.n) AS p, 1 / a.n + 1 / b.n AS parts,
         a.speed_error + b.speed_error AS both_error
  FROM weeks a LEFT JOIN weeks b ON a.latitude = b.latitude AND a.longitude = b.longitude AND b.week_start = a.week_start - 7
)
SELECT latitude, longitude, week_start, n, high_share, avg_speed,
       CASE WHEN abs(share_step) < 1e-9 THEN 0 ELSE share_step END AS high_share_change,
       CASE WHEN abs(speed_step) < 1e-9 THEN 0 ELSE speed_step END AS avg_speed_change,
       coalesce(abs(share_step) >= 1e-9 AND abs(share_step) > 3 * sqrt(greatest(p * (1 - p) * parts, 0)), false)
         OR coalesce(abs(speed_step) >= 1e-9 AND abs(speed_step) > 3 * sqrt(both_error), false) AS shifted
FROM pairs
"""


def location_drift_by_week(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly High share and mean speed of each location, their changes, and whether the pattern shifted."""
    return history.location_drift(readings(spark, folder))


ACCIDENT_SLOWDOWN_NEARBY_SQL = f"""
WITH firsts AS (SELECT min(line_no) AS line_no FROM raw_readings GROUP BY {LANDED_SQL}),
r AS (
  SELECT *, radians(latitude) AS lat, radians(longitude) AS lon FROM ({PROCESSED_READINGS_SQL}) JOIN firsts USING (line_no)
  WHERE reading_ts IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
)
SELECT a.line_no, a.reading_ts, a.latitude, a.longitude,
       count(b.line_no) FILTER (WHERE b.reading_ts < a.reading_ts) AS n_before,
       count(b.line_no) FILTER (WHERE b.reading_ts > a.reading_ts) AS n_after,
       avg(b.traffic_speed_kmh) FILTER (WHERE b.reading_ts < a.reading_ts) AS avg_speed_before,
       avg(b.traffic_speed_kmh) FILTER (WHERE b.reading_ts > a.reading_ts) AS avg_speed_after
FROM r a LEFT JOIN r b ON b.traffic_speed_kmh IS NOT NULL
  AND b.reading_ts BETWEEN a.reading_ts - INTERVAL 1 HOUR AND a.reading_ts + INTERVAL 1 HOUR
  AND 2 * 6371 * asin(sqrt(sin((a.lat - b.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ** 2)) <= 1
WHERE a.accident_report = 1
GROUP BY a.line_no, a.reading_ts, a.latitude, a.longitude
"""


def accident_slowdown_nearby(spark: SparkSession, folder: str) -> DataFrame:
    """Mean traffic speed within a kilometre of every accident, in the hour before and the hour after."""
    return history.speed_around_accidents(processed(cleaning.first_copies(raw_lines(spark, folder))))


_COUNTED_SQL = f"""
counted AS (
  SELECT * FROM ({PROCESSED_READINGS_SQL})
  WHERE reading_ts IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AND vehicle_count IS NOT NULL
)
"""

SENSOR_CHANGE_POINTS_SQL = f"""
WITH {_COUNTED_SQL},
running AS (
  SELECT latitude, longitude, line_no AS change_line_no, reading_ts AS change_ts,
         count(*) OVER past AS n_before, sum(vehicle_count) OVER past AS v_before,
         count(*) OVER place AS n, sum(vehicle_count) OVER place AS v, min(vehicle_count) OVER place < max(vehicle_count) OVER place AS varies
  FROM counted
  WINDOW place AS (PARTITION BY latitude, longitude),
         past AS (PARTITION BY latitude, longitude ORDER BY reading_ts, line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
splits AS (
  SELECT latitude, longitude, change_line_no, change_ts, n_before, n - n_before AS n_after,
         v_before / n_before AS mean_before, (v - v_before) / (n - n_before) AS mean_after,
         n_before * (n - n_before) / n * (mean_after - mean_before) ** 2 AS gain
  FROM running WHERE varies AND n >= 30 AND n_before >= 10 AND n - n_before >= 10
),
best AS (SELECT *, max(gain) OVER (PARTITION BY latitude, longitude) AS largest FROM splits)
SELECT * EXCLUDE (largest) FROM best WHERE gain >= largest * (1 - 1e-9)
QUALIFY row_number() OVER (PARTITION BY latitude, longitude ORDER BY change_ts, change_line_no) = 1
"""


def sensor_change_points(spark: SparkSession, folder: str) -> DataFrame:
    """When each sensor's usual vehicle count changed most clearly, and from what to what."""
    return levels.change_points(readings(spark, folder))


SEASONAL_TRAFFIC_LEVELS_SQL = f"""
WITH {_COUNTED_SQL},
daily AS (SELECT latitude, longitude, CAST(reading_ts AS DATE) AS day, median(vehicle_count) AS observed FROM counted GROUP BY ALL),
days AS (
  SELECT latitude, longitude, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day
  FROM daily GROUP BY latitude, longitude
),
trends AS (
  SELECT *, median(observed) OVER (PARTITION BY latitude, longitude ORDER BY day ROWS BETWEEN 14 PRECEDING AND 14 FOLLOWING) AS trend
  FROM days LEFT JOIN daily USING (latitude, longitude, day)
),
seasons AS (SELECT *, coalesce(median(observed - trend) OVER (PARTITION BY latitude, longitude, dayofweek(day)), 0) AS season FROM trends)
SELECT *, observed - trend - season AS remainder, coalesce(observed, trend + season) AS level FROM seasons
"""


def seasonal_traffic_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Each sensor's traffic by the day as trend, weekly pattern and remainder, with the days without readings filled."""
    return levels.seasonal_levels(readings(spark, folder))


def rolling_28_day_figures(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard's figures for the 28 days up to every date, from stored daily summaries alone."""
    path = f"{stable_dir(spark, 'summaries', folder)}/days"
    summaries.write_summaries(readings(spark, folder), path)
    return summaries.rolling_figures(summaries.read_summaries(spark, path), days=28)
