"""The processed readings dataset: Parquet partitioned by year, month and day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions.calendar import date_from_parts
from roadpulse.schema import DATE_PARTS, PROCESSED_SCHEMA


def write_partitioned(df: DataFrame, path: str, replace: str = "all", layout: str = "as_landed") -> None:
    """Write ``df`` partitioned by year, month and day.

    ``replace="all"`` swaps the whole dataset (a rerun gives the same rows
    once); ``replace="touched"`` rewrites only the day partitions present in
    ``df`` and leaves every other day as it was.

    ``layout="as_landed"`` writes without a shuffle: landed lines arrive in
    rough time order, so each input split spans one or two days and its task
    writes one file per day it holds. When lines arrive unordered, each task
    would touch every day and write many small files; ``layout="rebalance"``
    then shuffles rows by day first, and AQE cuts each day into tasks of the
    advisory partition size, so a large day is split instead of landing in
    one straggler task and small days are combined.
    """
    mode = "dynamic" if replace == "touched" else "static"
    if layout == "rebalance":
        df = df.hint("rebalance", *DATE_PARTS)
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", mode)
        .partitionBy(*DATE_PARTS)
        .parquet(path)
    )


def read_processed(spark: SparkSession, path: str) -> DataFrame:
    """Read the dataset back; year, month and day come from the folder names. One without rows has all columns too."""
    return spark.read.schema(PROCESSED_SCHEMA).parquet(path)


def day_range_filter(start: dt.date | str, end: dt.date | str):
    """A predicate on the partition columns only, so the scan skips other days.

    Rows with a null part, kept in the null-date partition, never match.
    """
    lo = dt.date.fromisoformat(str(start))
    hi = dt.date.fromisoformat(str(end))
    day_key = F.col("year") * 10000 + F.col("month") * 100 + F.col("day")
    real_day = date_from_parts("year", "month", "day").isNotNull()
    return day_key.between(lo.year * 10000 + lo.month * 100 + lo.day, hi.year * 10000 + hi.month * 100 + hi.day) & real_day


def read_day_range(spark: SparkSession, path: str, start, end) -> DataFrame:
    """Processed rows dated in [start, end], both ends included, reading only those days."""
    return read_processed(spark, path).where(day_range_filter(start, end))
