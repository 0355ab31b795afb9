"""Landed reading lines: headed CSV files, or the same lines already in Parquet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadpulse.schema import RAW_SCHEMA

# CSV header names of the landed files and the column each becomes.
CSV_HEADER = {
    "Timestamp": "timestamp_text",
    "Latitude": "latitude",
    "Longitude": "longitude",
    "Vehicle_Count": "vehicle_count",
    "Traffic_Speed_kmh": "traffic_speed_kmh",
    "Road_Occupancy_%": "road_occupancy_pct",
    "Traffic_Light_State": "traffic_light_state",
    "Weather_Condition": "weather_condition",
    "Accident_Report": "accident_report",
    "Sentiment_Score": "sentiment_score",
    "Ride_Sharing_Demand": "ride_sharing_demand",
    "Parking_Availability": "parking_availability",
    "Emission_Levels_g_km": "emission_levels_g_km",
    "Energy_Consumption_L_h": "energy_consumption_l_h",
    "Traffic_Condition": "traffic_condition",
}


# Lines of one file are numbered below this; the next file's numbers start there.
LINES_PER_FILE = 1 << 40

# Stands for a field with nothing in it, which is null; two quotes are an empty text.
_NOTHING = "\0nothing\0"


def read_landed_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files that hold the declared columns in any order; each file's header says which.

    A column that a file lacks and values of the wrong type become null, as do
    fields with nothing in them; a quoted empty field is an empty text. Texts may
    hold quotes, commas and line breaks. Where none holds a line break, which one
    parallel pass finds out, many tasks share a large file; else one task reads
    each file. ``line_no`` follows from the order of the file names and a
    line's place in its file, however files are cut and dealt to tasks.
    """
    places = [f"c{i}" for i in range(len(CSV_HEADER))]
    options = {"multiLine": has_broken_lines(spark, path), "escape": '"', "nullValue": _NOTHING, "emptyValue": ""}
    files = spark.read.schema(", ".join(f"{place} string" for place in places)).options(**options).csv(path)
    records = files.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("at"),
        F.array(*places).alias("cells"),
    )
    # One row for each piece of a file that a task reads as a whole.
    blocks = records.groupBy("file", "block").agg(F.min(F.struct("at", "cells")).alias("first"), F.count("*").alias("n"))
    in_file = Window.partitionBy("file").orderBy("block")
    blocks = blocks.select(
        "file",
        "block",
        (F.sum("n").over(in_file) - F.col("n") - F.col("first.at")).alias("shift"),
        F.first("first.cells").over(in_file).alias("header"),
    )
    # One row per file.
    numbers = blocks.select("file").distinct().select("file", (F.row_number().over(Window.orderBy("file")) - 1).cast("long").alias("file_no"))
    # Both are short, so that the records stay where they are read.
    known = F.broadcast(blocks.join(F.broadcast(numbers), "file"))
    lines = records.join(known, ["file", "block"]).withColumn("place", F.col("at") + F.col("shift")).where("place > 0")

    def value(name: str, column: str) -> Column:
        cell = F.get("cells", F.array_position("header", F.lit(name)).cast("int") - 1)
        return cell.try_cast(RAW_SCHEMA[column].dataType).alias(column)

    line_no = F.col("file_no") * LINES_PER_FILE + F.col("place")
    return lines.select(line_no.alias("line_no"), *[value(name, column) for name, column in CSV_HEADER.items()])


def has_broken_lines(spark: SparkSession, path: str) -> bool:
    """Whether a record may go on over several lines: then its first one has an odd number of quotes.

    Lines of blanks alone count too, as only a reader of whole files takes them for records.
    """
    line = F.col("value")
    doubtful = (F.regexp_count(line, F.lit('"')) % 2 == 1) | line.rlike(r"^[\x00-\x20]+$")
    return bool(spark.read.text(path).agg(F.max(doubtful)).first()[0])


def read_landed(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Landed lines with the declared raw schema, from CSV or Parquet."""
    if fmt == "csv":
        return read_landed_csv(spark, path)
    return spark.read.schema(RAW_SCHEMA).parquet(path)
