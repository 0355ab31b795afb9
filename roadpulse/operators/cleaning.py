"""Readings fit for training: category spellings repaired, impossible values cleared, repeats and unusable lines out."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.schema import PROCESSED_COLUMNS

KNOWN_NAMES = {
    "weather_condition": ["Clear", "Rain", "Fog", "Snow"],
    "traffic_light_state": ["Red", "Green", "Yellow"],
    "traffic_condition": ["High", "Medium", "Low"],
}
REQUIRED = ["reading_ts", "weather_condition", "traffic_condition"]


def known_name(column: str) -> Column:
    """The known name that a text spells but for outer white space and the case of A-Z, else null."""
    bare = F.regexp_replace(column, r"(?U)^\s+|\s+\z", "")
    lowered = F.translate(bare, string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(*[F.when(lowered == name.lower(), name) for name in KNOWN_NAMES[column]])


def repaired(readings: DataFrame) -> DataFrame:
    """Processed readings with known category names and possible occupancies, and `reason` where one is unusable."""
    names = {column: known_name(column) for column in KNOWN_NAMES}
    occupancy = F.when(F.col("road_occupancy_percent").between(0, 100), F.col("road_occupancy_percent"))
    fixed = readings.withColumns({**names, "road_occupancy_percent": occupancy})
    return fixed.withColumn("reason", F.coalesce(*[F.when(F.col(name).isNull(), f"no {name}") for name in REQUIRED]))


def first_copies(rows: DataFrame) -> DataFrame:
    """Of rows equal in every column but line_no, the one with the smallest line_no."""
    content = [name for name in rows.columns if name != "line_no"]
    return rows.groupBy(*content).agg(F.min("line_no").alias("line_no")).select(rows.columns)


def usable_readings(fixed: DataFrame) -> DataFrame:
    """The repaired readings that training can use, each once."""
    return first_copies(fixed.where("reason IS NULL").select(*PROCESSED_COLUMNS))
