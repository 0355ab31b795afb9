"""Jobs over where things happen: accident areas, sensors near accidents, paths of congestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.operators.areas import accident_clusters as clusters
from roadpulse.operators.cleaning import first_copies
from roadpulse.operators.globe import PLACE, nearest
from roadpulse.operators.ingest import clean_readings
from roadpulse.operators.locations import located
from roadpulse.operators.spread import spread_paths
from roadpulse.plans.common import PROCESSED_READINGS_SQL, raw_lines, readings
from roadpulse.plans.history import CONGESTION_EPISODES_SQL, LANDED_SQL
from roadpulse.plans.ingest import processed_dataset
from roadpulse.session import stable_dir
from roadpulse.sources.clustered import rows_read_by_area, write_clustered
from roadpulse.sources.processed import read_processed


def _km(a: str, b: str) -> str:
    """Great-circle kilometres between two aliases' positions, in SQL."""
    lat, lon = (f"radians({a}.{name} - {b}.{name})" for name in PLACE)
    return f"2 * 6371 * asin(sqrt(sin({lat} / 2) ** 2 + cos(radians({a}.latitude)) * cos(radians({b}.latitude)) * sin({lon} / 2) ** 2))"


# Reported accidents with a position, repeated lines once.
_ACCIDENTS_SQL = f"""
firsts AS (SELECT min(line_no) AS line_no FROM raw_readings GROUP BY {LANDED_SQL}),
located AS (SELECT * FROM ({PROCESSED_READINGS_SQL}) WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
accidents AS (SELECT line_no, latitude, longitude FROM located JOIN firsts USING (line_no) WHERE accident_report = 1)
"""


def _accidents(spark: SparkSession, folder: str) -> DataFrame:
    lines = first_copies(raw_lines(spark, folder).where("accident_report = 1"))
    return located(clean_readings(lines)).select("line_no", *PLACE)


ACCIDENT_CLUSTERS_SQL = f"""
WITH RECURSIVE {_ACCIDENTS_SQL},
near AS (SELECT a.line_no, b.line_no AS other FROM accidents a JOIN accidents b ON {_km("a", "b")} <= 0.5),
dense AS (SELECT line_no FROM near GROUP BY line_no HAVING count(*) >= 10),
links AS (SELECT n.line_no, n.other FROM near n JOIN dense d USING (line_no) JOIN dense o ON o.line_no = n.other),
reached AS (
  SELECT line_no AS root, line_no FROM dense
  UNION
  SELECT r.root, l.other FROM reached r JOIN links l ON l.line_no = r.line_no WHERE r.root < l.other
),
clusters AS (SELECT line_no, min(root) AS cluster_id FROM reached GROUP BY line_no)
SELECT a.line_no, a.latitude, a.longitude, own.line_no IS NOT NULL AS dense,
       coalesce(own.cluster_id, (SELECT min(c.cluster_id) FROM near n JOIN clusters c ON c.line_no = n.other WHERE n.line_no = a.line_no)) AS cluster_id
FROM accidents a LEFT JOIN clusters own USING (line_no)
"""


def accident_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every accident with the crowded area that it belongs to, if any."""
    return clusters(_accidents(spark, folder))


NEAREST_SENSORS_TO_ACCIDENTS_SQL = f"""
WITH {_ACCIDENTS_SQL},
sensors AS (SELECT DISTINCT latitude, longitude FROM located),
pairs AS (
  SELECT a.line_no, s.latitude AS sensor_latitude, s.longitude AS sensor_longitude, {_km("a", "s")} AS distance_km
  FROM accidents a JOIN sensors s ON (a.latitude, a.longitude) != (s.latitude, s.longitude)
)
SELECT line_no, row_number() OVER (PARTITION BY line_no ORDER BY distance_km, sensor_latitude, sensor_longitude) AS rank,
       sensor_latitude, sensor_longitude, distance_km
FROM pairs QUALIFY rank <= 3
"""


def nearest_sensors_to_accidents(spark: SparkSession, folder: str) -> DataFrame:
    """The three sensors nearest to every accident, where its effect on traffic will show first."""
    accidents = _accidents(spark, folder)
    sensors = located(clean_readings(raw_lines(spark, folder))).select(*PLACE).distinct()
    found = nearest(accidents.select(*PLACE).distinct(), sensors, k=3, ties=PLACE).select(
        "place.*", "rank", F.col("other.latitude").alias("sensor_latitude"), F.col("other.longitude").alias("sensor_longitude"), "distance_km"
    )
    return accidents.join(found, PLACE).select("line_no", "rank", "sensor_latitude", "sensor_longitude", "distance_km")


CONGESTION_SPREAD_PATHS_SQL = f"""
WITH RECURSIVE episodes0 AS ({CONGESTION_EPISODES_SQL}),
places AS (
  SELECT latitude, longitude, min(line_no) AS location FROM ({PROCESSED_READINGS_SQL})
  WHERE reading_ts IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY ALL
),
near AS (
  SELECT a.location, b.location AS next_location FROM places a JOIN places b ON a.location != b.location
  QUALIFY row_number() OVER (PARTITION BY a.location ORDER BY {_km("a", "b")}, b.location) <= 5
),
episodes AS (SELECT location, start_line_no AS episode, start_ts FROM episodes0 JOIN places USING (latitude, longitude)),
links AS (
  SELECT a.location, a.episode, a.start_ts, b.location AS next_location, b.episode AS next_episode
  FROM episodes a JOIN near USING (location) JOIN episodes b
    ON b.location = next_location AND b.start_ts > a.start_ts AND b.start_ts <= a.start_ts + INTERVAL 1 HOUR
),
runs AS (
  SELECT [location, next_location] AS path, CAST(start_ts AS DATE) AS day, next_episode AS episode FROM links
  UNION
  SELECT list_append(r.path, l.next_location), r.day, l.next_episode
  FROM runs r JOIN links l ON l.episode = r.episode WHERE NOT list_contains(r.path, l.next_location)
)
SELECT array_to_string(path, '>') AS path, len(path) AS locations, count(DISTINCT day) AS days
FROM runs GROUP BY ALL HAVING days >= 3
"""


def congestion_spread_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Chains of neighbouring sensors along which congestion has spread on three days or more."""
    return spread_paths(readings(spark, folder))


def cluster_readings_by_place_and_time(spark: SparkSession, folder: str) -> DataFrame:
    """Lay the processed readings out by place and time, and tell how much a question about one area and month reads there."""
    dataset = read_processed(spark, processed_dataset(spark, folder))
    path = f"{stable_dir(spark, 'clustered', folder)}/readings"
    write_clustered(dataset, path)
    return rows_read_by_area(spark.read.schema(dataset.schema).parquet(path))
