"""Traffic profiles over processed readings: by condition, hour, weather and weekday."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.functions.numeric import nan_to_null


def emission_energy_by_condition(readings: DataFrame) -> DataFrame:
    """Rows, mean emissions and energy use, and emissions' sample deviation per observed condition."""
    return readings.groupBy("traffic_condition").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(nan_to_null("emission_levels_g_km")).alias("avg_emission"),
        F.avg(nan_to_null("energy_consumption_l_h")).alias("avg_energy"),
        F.stddev_samp(nan_to_null("emission_levels_g_km")).alias("sd_emission"),
    )


def parking_demand_by_hour(readings: DataFrame) -> DataFrame:
    """Ride-sharing demand and free parking by UTC hour of day."""
    return readings.where(F.col("reading_ts").isNotNull()).groupBy("hour").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("ride_sharing_demand").alias("avg_ride_sharing_demand"),
        F.avg("parking_availability").alias("avg_parking_availability"),
    )


def hourly_congestion_profile(readings: DataFrame) -> DataFrame:
    """Condition counts and mean load by hour of day, weekdays against weekends."""
    cond = F.col("traffic_condition")
    return readings.where(F.col("reading_ts").isNotNull()).groupBy("is_weekend", "hour").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(cond == "High").alias("n_high"),
        F.count_if(cond == "Medium").alias("n_medium"),
        F.count_if(cond == "Low").alias("n_low"),
        F.avg("vehicle_count").alias("avg_vehicle_count"),
        F.avg(nan_to_null("road_occupancy_percent")).alias("avg_occupancy"),
    )


def weather_impact(readings: DataFrame) -> DataFrame:
    """Volume, speed, occupancy and High share under each weather value, ranked by rows.

    The rank window runs over the grouped result (one row per weather
    value), never over readings.
    """
    per = readings.groupBy("weather_condition").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("vehicle_count").alias("avg_vehicle_count"),
        F.avg(nan_to_null("traffic_speed_kmh")).alias("avg_speed"),
        F.avg(nan_to_null("road_occupancy_percent")).alias("avg_occupancy"),
        (F.count_if(F.col("traffic_condition") == "High") / F.count(F.lit(1))).alias("high_share"),
    )
    order = Window.orderBy(F.desc("n"), F.asc_nulls_last("weather_condition"))
    return per.select(
        "weather_condition", "n", F.row_number().over(order).cast("int").alias("rank"),
        "avg_vehicle_count", "avg_speed", "avg_occupancy", "high_share",
    )


def vehicle_quantiles_by_hour(readings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile vehicle counts per hour of day.

    ``percentile_approx`` keeps a bounded quantile summary per task (rank
    error about 1 / ``accuracy``) and merges summaries, so no hour's counts
    are ever gathered in one place.
    """
    rows = readings.where(F.col("reading_ts").isNotNull() & F.col("vehicle_count").isNotNull())
    q = F.percentile_approx("vehicle_count", [0.5, 0.9, 0.99], accuracy)
    per = rows.groupBy("hour").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return per.select(
        "hour", "n",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"),
    )
