"""How far a model's live inputs have moved from the values that it was trained on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NUMBERS = ["vehicle_count", "road_occupancy_percent", "hour", "is_weekend"]
TEXTS = ["weather_condition"]


def _values(rows: DataFrame, *keys: str) -> DataFrame:
    """How many rows have each value of each feature: (feature, *keys, number, text, n), both null where it is missing."""
    # Live positions and shares arrive as 32-bit numbers, so both sides are compared at that precision.
    precise = {"road_occupancy_percent": F.col("road_occupancy_percent").cast("float")}
    numbers = [F.struct(F.lit(name).alias("feature"), precise.get(name, F.col(name)).cast("double").alias("number"), F.lit(None).cast("string").alias("text")) for name in NUMBERS]
    texts = [F.struct(F.lit(name).alias("feature"), F.lit(None).cast("double").alias("number"), F.col(name).alias("text")) for name in TEXTS]
    return rows.select(*keys, F.inline(F.array(*numbers, *texts))).groupBy("feature", *keys, "number", "text").agg(F.count("*").alias("n"))


def weekly_skew(training: DataFrame, live: DataFrame, ts: str = "event_ts") -> DataFrame:
    """One row for each feature and week with live rows: shares of missing values, and the distance of the others.

    The distance is the largest difference between the shares of values up to
    any number, and for texts half the sum of all differences in share; null if
    one side has no values. Rows are counted by value first, so what is put in
    order is never longer than the list of different values.
    """
    week = live.withColumn("week_start", F.to_date(F.date_trunc("week", ts)))
    seen = _values(week, "week_start").select("*", F.lit(0).cast("long").alias("trained")).withColumnRenamed("n", "live")
    weeks = week.select("week_start").distinct()
    # Every week is compared with all training values; weeks are few.
    trained = _values(training).withColumn("week_start", F.explode(_all(weeks, "week_start"))).withColumnRenamed("n", "trained").withColumn("live", F.lit(0).cast("long"))
    counts = seen.unionByName(trained).groupBy("feature", "week_start", "number", "text").agg(F.sum("live").alias("live"), F.sum("trained").alias("trained"))
    missing = F.col("number").isNull() & F.col("text").isNull()
    every = Window.partitionBy("feature", "week_start")
    up_to = every.orderBy("number").rangeBetween(Window.unboundedPreceding, Window.currentRow)

    def present(name: str) -> Column:
        return F.when(missing, 0).otherwise(F.col(name))

    def share(name: str, rows: Window | None = None) -> Column:
        part = F.sum(present(name)).over(rows) if rows is not None else present(name)
        return F.try_divide(part, F.sum(present(name)).over(every))

    apart = counts.select(
        "*", missing.alias("missing"), F.abs(share("live", up_to) - share("trained", up_to)).alias("below"), F.abs(share("live") - share("trained")).alias("here")
    )
    figures = apart.groupBy("feature", "week_start").agg(
        F.sum("live").alias("n"),
        F.try_divide(F.sum(F.when(F.col("missing"), F.col("live")).otherwise(0)), F.sum("live")).alias("missing_share"),
        F.try_divide(F.sum(F.when(F.col("missing"), F.col("trained")).otherwise(0)), F.sum("trained")).alias("training_missing_share"),
        F.when(F.col("feature").isin(TEXTS), F.sum("here") / 2).otherwise(F.max("below")).alias("distance"),
    )
    return figures


def _all(rows: DataFrame, column: str) -> Column:
    """All values of a short table as one array."""
    return rows.agg(F.collect_list(column)).scalar()
