"""Next-hour congestion forecast per location, and its backtest.

What is usual for the coming hour, over all locations, depends on the hour of
day and on whether it is a weekend. A location's recent hours shift this: a
condition that was seen there more often than usual for those hours becomes
likelier. An hour h hours back counts ``DECAY ** h``.

Readings are first reduced to one row per location and hour, so a busy junction
costs no more than a quiet one from there on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.functions.calendar import weekend_flag
from roadpulse.operators.locations import LOCATION, located

# Conditions in tie-break order, most severe first.
CONDITIONS = ["High", "Medium", "Low"]
RECENT_HOURS = 6
DECAY = 0.5
# How many usual readings a location's own ones are mixed with: the more, the less a few of them shift the forecast.
USUAL_READINGS = 20.0
HOUR = 3600


def hourly_conditions(readings: DataFrame) -> DataFrame:
    """Per location and hour, how many readings gave each condition."""
    rows = located(readings).where("reading_ts IS NOT NULL").groupBy(*LOCATION, F.date_trunc("hour", "reading_ts").alias("hour_ts"))
    counts = rows.agg(F.array(*[F.count_if(F.col("traffic_condition") == c) for c in CONDITIONS]).alias("counts"))
    return counts.withColumn("epoch", F.unix_seconds("hour_ts"))


def _kind_of_hour(ts: Column, weekends: bool) -> Column:
    return F.hour(ts) + (24 * weekend_flag(ts) if weekends else 0)


def usual_shares(hourly: DataFrame, weekends: bool = True) -> DataFrame:
    """The share of each condition for every hour of day, on weekends apart: 48 rows at most."""
    totals = [F.sum(F.col("counts")[i]) for i in range(len(CONDITIONS))]
    kinds = hourly.groupBy(_kind_of_hour(F.col("hour_ts"), weekends).alias("kind")).agg(F.array(*totals).alias("n"))
    total = F.col("n")[0] + F.col("n")[1] + F.col("n")[2]
    return kinds.where(total > 0).select("kind", F.transform("n", lambda n: n / total).alias("shares"))


def _with_usual(hourly: DataFrame, usual: DataFrame, ts: Column, name: str, weekends: bool = True) -> DataFrame:
    """Add what is usual at a time; hours of day never seen take all conditions as equally likely."""
    evenly = F.array(*[F.lit(1 / len(CONDITIONS))] * len(CONDITIONS))
    known = hourly.withColumn("kind", _kind_of_hour(ts, weekends)).join(F.broadcast(usual), "kind", "left")
    return known.withColumn(name, F.coalesce("shares", evenly)).drop("kind", "shares")


def most_likely(weights: Column) -> Column:
    """The condition with the largest weight, ties to the more severe; null when all are zero."""
    names = F.array(*[F.lit(c) for c in CONDITIONS])
    return F.when(F.array_max(weights) > 0, F.get(names, F.array_position(weights, F.array_max(weights)).cast("int") - 1))


def forecasts(hourly: DataFrame, usual: DataFrame) -> DataFrame:
    """For every location and hour, the `shares` forecast for the hour after it and the `recent_readings` behind them."""
    rows = _with_usual(hourly, usual, F.col("hour_ts"), "expected")
    rows = _with_usual(rows, usual, F.col("hour_ts") + F.make_dt_interval(hours=F.lit(1)), "coming")
    window = Window.partitionBy(*LOCATION).orderBy("epoch").rangeBetween(-(RECENT_HOURS - 1) * HOUR, 0)
    rows = rows.withColumn("recent", F.collect_list(F.struct("epoch", "counts", "expected")).over(window))

    def total(value) -> Column:
        def add(so_far: Column, hour: Column) -> Column:
            return so_far + value(hour) * F.pow(F.lit(DECAY), (F.col("epoch") - hour["epoch"]) / HOUR)

        return F.aggregate("recent", F.lit(0.0), add)

    def readings(hour: Column) -> Column:
        return hour["counts"][0] + hour["counts"][1] + hour["counts"][2]

    weights = []
    for i in range(len(CONDITIONS)):
        seen, expected = total(lambda h: h["counts"][i]), total(lambda h: readings(h) * h["expected"][i])
        weights.append(F.col("coming")[i] * (seen + USUAL_READINGS) / (expected + USUAL_READINGS))
    rows = rows.withColumn("weights", F.array(*weights))
    whole = F.aggregate("weights", F.lit(0.0), lambda a, b: a + b)
    recent_readings = F.aggregate("recent", F.lit(0).cast("long"), lambda a, h: a + readings(h))
    return rows.select(*hourly.columns, F.transform("weights", lambda w: w / whole).alias("shares"), recent_readings.alias("recent_readings"))


def forecast_next_hour(readings: DataFrame) -> DataFrame:
    """One row per location: its latest hour, and the condition forecast for the hour after it with all shares."""
    hourly = hourly_conditions(readings)
    latest = hourly.withColumn("latest", F.max("epoch").over(Window.partitionBy(*LOCATION)))
    recent = latest.where(F.col("epoch") > F.col("latest") - RECENT_HOURS * HOUR)
    last = forecasts(recent, usual_shares(hourly)).where("epoch = latest")
    return last.select(
        *LOCATION,
        F.col("hour_ts").alias("last_hour"),
        (F.col("hour_ts") + F.make_dt_interval(hours=F.lit(1))).alias("forecast_hour"),
        most_likely(F.col("shares")).alias("forecast_condition"),
        *[F.col("shares")[i].alias(f"p_{c.lower()}") for i, c in enumerate(CONDITIONS)],
        "recent_readings",
    )


def forecast_backtest(readings: DataFrame, held_out_days: int = 90) -> DataFrame:
    """How often the forecast is right in the last days, with what is usual learned from the time before them.

    A case is a location's hour whose next hour has labelled readings too; the
    most frequent condition then is the right answer. Beside the forecast stand
    two simple ones: the last hour's condition again, and the usual one for the hour of day.
    """
    hourly = hourly_conditions(readings)
    end = hourly.agg(F.max("epoch")).first()[0] or 0
    held_out = F.col("epoch") > end - held_out_days * 24 * HOUR
    past = hourly.where(~held_out)
    order = Window.partitionBy(*LOCATION).orderBy("epoch")
    cases = forecasts(hourly, usual_shares(past)).withColumn("observed", F.when(F.lead("epoch").over(order) == F.col("epoch") + HOUR, F.lead("counts").over(order)))
    next_hour = F.col("hour_ts") + F.make_dt_interval(hours=F.lit(1))
    cases = _with_usual(cases.where(held_out).withColumnRenamed("shares", "forecast"), usual_shares(past, weekends=False), next_hour, "by_hour", weekends=False)
    observed = most_likely(F.col("observed"))

    def accuracy(guess: str) -> Column:
        return F.avg(F.coalesce(most_likely(F.col(guess)) == observed, F.lit(False)).cast("double"))

    return cases.where(observed.isNotNull()).agg(
        F.count("*").alias("forecasts"),
        accuracy("forecast").alias("accuracy"),
        accuracy("counts").alias("persistence_accuracy"),
        accuracy("by_hour").alias("hour_of_day_accuracy"),
    )
