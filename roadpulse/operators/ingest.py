"""Ingest: landed lines to processed readings with a parsed UTC time and date parts."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from roadpulse.functions.calendar import calendar_columns, parse_reading_time
from roadpulse.functions.numeric import nan_to_null
from roadpulse.schema import DOUBLE_MEASUREMENTS, PROCESSED_COLUMNS
from roadpulse.sources.processed import read_processed, write_partitioned

log = logging.getLogger(__name__)


def clean_readings(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Processed readings from landed lines, one row per line, repeated lines kept.

    ``reading_ts`` is the parsed UTC time (null for junk); ``year``, ``month``
    and ``day`` are its UTC calendar parts. NaN becomes null in the double
    columns; every other value is copied unchanged, so category variants and
    out-of-range numbers are still visible downstream. Columns to ``keep`` come along as they are.
    """
    renamed = raw.withColumnRenamed("road_occupancy_pct", "road_occupancy_percent")
    ts = parse_reading_time("timestamp_text")
    cal = calendar_columns("reading_ts")
    out = []
    for name in PROCESSED_COLUMNS:
        if name == "reading_ts":
            out.append(ts.alias(name))
        elif name in DOUBLE_MEASUREMENTS:
            out.append(nan_to_null(name).alias(name))
        elif name in ("year", "month", "day"):
            continue
        else:
            out.append(F.col(name))
    staged = renamed.select(*out, *keep)
    return staged.select(*staged.columns, *[cal[p].alias(p) for p in ("year", "month", "day")])


def with_model_calendar(readings: DataFrame) -> DataFrame:
    """Add the model's calendar features: UTC ``hour`` and ``is_weekend``."""
    cal = calendar_columns("reading_ts")
    return readings.withColumn("hour", cal["hour"]).withColumn("is_weekend", cal["is_weekend"])


def ingest(raw: DataFrame, target: str, replace: str = "all", layout: str = "rebalance") -> DataFrame:
    """Clean ``raw``, write it as day-partitioned Parquet at ``target`` and read it back.

    ``replace="all"`` swaps the whole target; ``"touched"`` replaces only the
    days present in ``raw``. ``layout`` is passed to ``write_partitioned``. The input
    lines, counted while they are written, and the rows that the dataset then
    holds are logged.
    """
    seen = Observation("ingest")
    cleaned = clean_readings(raw).observe(seen, F.count(F.lit(1)).alias("rows"))
    write_partitioned(cleaned, target, replace=replace, layout=layout)
    written = read_processed(raw.sparkSession, target).select(*PROCESSED_COLUMNS)
    # Nothing is observed on the way of no lines.
    lines = 0 if raw.isEmpty() else seen.get["rows"]
    log.info("ingest: %d input lines, %d rows now in %s", lines, written.count(), target)
    return written
