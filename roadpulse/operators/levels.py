"""What is usual for a sensor, and when that changed: change points and weekly seasons of vehicle counts.

One junction may send a large part of all readings, so its readings are first
summed up by the hour or day. Only those sums are put in order over its whole
history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.operators.locations import LOCATION, located


def _counted(readings: DataFrame) -> DataFrame:
    return located(readings).where("reading_ts IS NOT NULL AND vehicle_count IS NOT NULL")


def change_points(readings: DataFrame, least: int = 30, least_side: int = 10, tolerance: float = 1e-9) -> DataFrame:
    """For each location the split of its readings at which the mean vehicle count changes most clearly.

    The gain of a split is what it takes off the squared differences from the
    mean. Sums are whole numbers, so any division of the input gives the same
    gains; of those within the tolerance of the largest, the earliest counts.
    """
    rows = _counted(readings).select(*LOCATION, "line_no", "reading_ts", F.col("vehicle_count").cast("long").alias("v"), F.date_trunc("hour", "reading_ts").alias("hour"))
    hours = rows.groupBy(*LOCATION, "hour").agg(F.count("*").alias("n"), F.sum("v").alias("v"), F.min("v").alias("low"), F.max("v").alias("high"))
    every = Window.partitionBy(*LOCATION)
    earlier = every.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select(
        *LOCATION,
        "hour",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n_earlier"),
        F.coalesce(F.sum("v").over(earlier), F.lit(0)).alias("v_earlier"),
        F.sum("n").over(every).alias("n_all"),
        F.sum("v").over(every).alias("v_all"),
        (F.min("low").over(every) < F.max("high").over(every)).alias("varies"),
    )
    within = Window.partitionBy(*LOCATION, "hour").orderBy("reading_ts", "line_no").rowsBetween(Window.unboundedPreceding, -1)
    before = rows.withColumn("n_before", F.count("v").over(within)).withColumn("v_before", F.coalesce(F.sum("v").over(within), F.lit(0)))
    splits = before.join(hours.where(F.col("varies") & (F.col("n_all") >= least)), [*LOCATION, "hour"]).select(
        *LOCATION,
        F.col("line_no").alias("change_line_no"),
        F.col("reading_ts").alias("change_ts"),
        (F.col("n_earlier") + F.col("n_before")).alias("n_before"),
        (F.col("v_earlier") + F.col("v_before")).alias("v_before"),
        "n_all",
        "v_all",
    )
    splits = splits.withColumn("n_after", F.col("n_all") - F.col("n_before")).where(F.least("n_before", "n_after") >= least_side)
    splits = splits.withColumns(
        {"mean_before": F.try_divide("v_before", "n_before"), "mean_after": F.try_divide(F.col("v_all") - F.col("v_before"), F.col("n_after"))}
    )
    gain = F.col("n_before") * F.col("n_after") / F.col("n_all") * (F.col("mean_after") - F.col("mean_before")) ** 2
    figures = ["change_line_no", "change_ts", "n_before", "n_after", "mean_before", "mean_after", "gain"]
    splits = splits.withColumn("gain", gain).select(*LOCATION, *figures)
    largest = splits.groupBy(*LOCATION).agg(F.max("gain").alias("largest"))
    best = splits.join(largest, LOCATION).where(F.col("gain") >= F.col("largest") * (1 - tolerance))
    first = best.groupBy(*LOCATION).agg(F.min_by(F.struct(*figures), F.struct("change_ts", "change_line_no")).alias("first"))
    return first.select(*LOCATION, "first.*")


def seasonal_levels(readings: DataFrame, days: int = 14) -> DataFrame:
    """Each location's daily vehicle counts as trend, weekday season and remainder, with `level` on days without readings too.

    All parts are medians, so single wild days move none of them.
    """
    daily = _counted(readings).groupBy(*LOCATION, F.to_date("reading_ts").alias("day")).agg(F.median("vehicle_count").alias("observed"))
    spans = daily.groupBy(*LOCATION).agg(F.explode(F.sequence(F.min("day"), F.max("day"))).alias("day"))
    grid = spans.join(daily, [*LOCATION, "day"], "left")
    around = Window.partitionBy(*LOCATION).orderBy("day").rowsBetween(-days, days)
    trend = grid.withColumn("near", F.sort_array(F.collect_list("observed").over(around))).withColumn("trend", _middle("near"))
    season = F.median(F.col("observed") - F.col("trend")).over(Window.partitionBy(*LOCATION, F.weekday("day")))
    parts = trend.withColumn("season", F.coalesce(season, F.lit(0.0)))
    return parts.select(
        *LOCATION,
        "day",
        "observed",
        "trend",
        "season",
        (F.col("observed") - F.col("trend") - F.col("season")).alias("remainder"),
        F.coalesce("observed", F.col("trend") + F.col("season")).alias("level"),
    )


def _middle(values: str) -> Column:
    """The median of a sorted array, null for an empty one."""
    n = F.size(values)
    return (F.get(values, F.floor((n - 1) / 2).cast("int")) + F.get(values, F.floor(n / 2).cast("int"))) / 2
