"""Daily summaries from which the dashboard's figures for any range of dates can be put together.

Counts and sums add up; distinct locations and medians come from sketches that
can be merged, so no question about a longer time reads the readings again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.operators.locations import LOCATION

# Sketch sizes: about 0.8 % error for distinct locations and 0.4 % of the rank for medians.
LOCATION_BITS, COUNT_ITEMS = 14, 800
SCHEMA = "n long, vehicle_sum long, vehicle_n long, locations binary, vehicle_counts binary, day date"


def daily_summaries(readings: DataFrame) -> DataFrame:
    """One row for each UTC date with readings."""
    position = F.when(F.col("latitude").isNotNull() & F.col("longitude").isNotNull(), F.xxhash64(*LOCATION))
    return readings.where("reading_ts IS NOT NULL").groupBy(F.to_date("reading_ts").alias("day")).agg(
        F.count("*").alias("n"),
        F.sum("vehicle_count").alias("vehicle_sum"),
        F.count("vehicle_count").alias("vehicle_n"),
        F.hll_sketch_agg(position, LOCATION_BITS).alias("locations"),
        F.kll_sketch_agg_bigint(F.col("vehicle_count").cast("long"), COUNT_ITEMS).alias("vehicle_counts"),
    )


def write_summaries(readings: DataFrame, path: str) -> None:
    """Add the summaries of the days that `readings` holds whole; other days stay as they are."""
    summaries = daily_summaries(readings).repartition("day")
    summaries.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SCHEMA).parquet(path)


def _figures() -> list[Column]:
    counts = F.kll_merge_agg_bigint("vehicle_counts", COUNT_ITEMS)
    return [
        F.coalesce(F.sum("n"), F.lit(0)).alias("n"),
        F.try_divide(F.sum("vehicle_sum"), F.sum("vehicle_n")).alias("avg_vehicle_count"),
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("locations")), F.lit(0)).alias("approx_locations"),
        # A sketch of no counts has no median.
        F.when(F.sum("vehicle_n") > 0, F.kll_sketch_get_quantile_bigint(counts, F.lit(0.5))).cast("int").alias("median_vehicle_count"),
    ]


def figures_between(summaries: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """The figures for one range of dates, both ends included."""
    return summaries.where(F.col("day").between(F.lit(str(start)).cast("date"), F.lit(str(end)).cast("date"))).agg(*_figures())


def rolling_figures(summaries: DataFrame, days: int = 28) -> DataFrame:
    """The figures of so many days up to each date that has a summary."""
    until = F.explode(F.sequence("day", F.date_add("day", days - 1))).alias("until")
    found = summaries.select("*", until).groupBy("until").agg(*_figures()).withColumnRenamed("until", "day")
    return found.join(summaries.select("day"), "day", "left_semi")
