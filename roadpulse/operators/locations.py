"""Per-location summaries and rankings over processed readings.

A location is an exact (latitude, longitude) pair with both parts present.
One junction can carry a tenth or more of all readings; every aggregate
here is decomposable (counts, sums), so Spark combines it map-side and the
hot location reaches the shuffle as one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.functions.numeric import nan_to_null

LOCATION = ["latitude", "longitude"]


def located(df: DataFrame) -> DataFrame:
    return df.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())


def location_summary(readings: DataFrame) -> DataFrame:
    """Readings, High-labelled share, mean speed and accidents per location."""
    agg = located(readings).groupBy(*LOCATION).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("traffic_condition") == "High").alias("n_high"),
        F.avg(nan_to_null("traffic_speed_kmh")).alias("avg_speed"),
        F.count_if(F.col("accident_report") == 1).alias("accidents"),
    )
    return agg.select(
        *LOCATION, "n", "n_high", (F.col("n_high") / F.col("n")).alias("high_share"), "avg_speed", "accidents"
    )


def _ranked(df: DataFrame, order: list, k: int) -> DataFrame:
    """The first ``k`` rows by ``order`` with rank 1..k.

    ``orderBy().limit(k)`` keeps a k-row heap per task and merges them, so
    ranking never sorts all locations in one task; the window then numbers
    only those k rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_congested(readings: DataFrame, k: int = 10, min_readings: int = 30) -> DataFrame:
    """The ``k`` locations most often labelled High, among those with at least ``min_readings``."""
    summary = location_summary(readings).where(F.col("n") >= min_readings)
    order = [F.desc("high_share"), F.desc("n"), F.asc("latitude"), F.asc("longitude")]
    return _ranked(summary, order, k).select("rank", *LOCATION, "n", "n_high", "high_share")


def accident_hotspots(readings: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` locations with the most reported accidents."""
    per = located(readings).groupBy(*LOCATION).agg(
        F.count_if(F.col("accident_report") == 1).alias("accidents"),
        F.count(F.lit(1)).alias("n"),
    ).where(F.col("accidents") >= 1)
    order = [F.desc("accidents"), F.desc("n"), F.asc("latitude"), F.asc("longitude")]
    ranked = _ranked(per, order, k)
    return ranked.select("rank", *LOCATION, "accidents", "n", (F.col("accidents") / F.col("n")).alias("accident_rate"))


def approx_distinct_locations(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct locations; a fixed-size sketch per task, no shuffle of keys."""
    return located(readings).agg(
        F.approx_count_distinct(F.struct(*LOCATION), rsd=rsd).alias("approx_locations")
    )


def heavy_hitter_locations(readings: DataFrame, share: float = 0.05) -> DataFrame:
    """Locations carrying at least ``share`` of all located readings, with their counts.

    Counts are exact: per-location counting is combined map-side, so the
    shuffle moves one partial row per (task, location), which is cheaper and
    simpler than a frequency sketch and has no error at all. The total is a
    scalar subquery, so the threshold needs no join.
    """
    pts = located(readings)
    counts = pts.groupBy(*LOCATION).agg(F.count(F.lit(1)).alias("approx_n"))
    total = pts.agg(F.count(F.lit(1))).scalar()
    return counts.where(F.col("approx_n") >= F.lit(share) * total).select(*LOCATION, "approx_n")
