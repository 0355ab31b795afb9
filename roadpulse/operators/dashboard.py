"""The monitoring dashboard's figures and views over the predictions table.

Every view starts from the whole table and is independent of the others;
filter parameters, including date defaults, are passed in explicitly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.calendar import date_from_parts, hour_timestamp
from roadpulse.functions.numeric import present, rint_round
from roadpulse.schema import SINK_COLUMNS

MAP_POINT_COLUMNS = ["latitude", "longitude", "prediction", "vehicle_count", "traffic_condition"]


def headline_aggregates() -> list:
    """The four headline figures as aggregate expressions, evaluated in one pass."""
    return [
        F.count(F.lit(1)).alias("total_records"),
        rint_round(F.avg("vehicle_count"), 1).alias("avg_vehicle_count"),
        rint_round(F.max("prediction"), 2).alias("max_prediction"),
        F.count_distinct("latitude", "longitude").alias("unique_locations"),
    ]


def overview(predictions: DataFrame) -> DataFrame:
    """One row: total rows, mean vehicle count (1 decimal), top prediction (2 decimals), distinct locations.

    ``count_distinct`` over the pair skips pairs with a null part. The
    distinct pairs are combined map-side before the shuffle, so a hot
    location costs one row per task, not one per reading.
    """
    return predictions.agg(*headline_aggregates())


def daily_kpis(predictions: DataFrame) -> DataFrame:
    """The headline figures for every calendar date that has rows."""
    dated = predictions.withColumn("date", date_from_parts("year", "month", "day")).where(F.col("date").isNotNull())
    return dated.groupBy("date").agg(*headline_aggregates())


def condition_distribution(predictions: DataFrame) -> DataFrame:
    """Rows per observed condition, exact text, null as its own group."""
    return predictions.groupBy("traffic_condition").agg(F.count(F.lit(1)).alias("n"))


def distinct_conditions(predictions: DataFrame) -> DataFrame:
    """The observed condition values the dashboard offers as filter choices."""
    return predictions.select("traffic_condition").distinct()


def prediction_range(predictions: DataFrame) -> DataFrame:
    """lo, hi and their midpoint, the default threshold."""
    lo, hi = F.min("prediction"), F.max("prediction")
    return predictions.agg(lo.alias("lo"), hi.alias("hi"), ((lo + hi) / F.lit(2.0)).alias("mid"))


def filter_by_condition(predictions: DataFrame, condition: str) -> DataFrame:
    """Map points whose observed condition equals ``condition`` exactly."""
    return predictions.where(F.col("traffic_condition") == F.lit(condition)).select(*MAP_POINT_COLUMNS)


def default_date_range(as_of: dt.date | str) -> tuple[dt.date, dt.date]:
    """The dashboard's default range: the first of ``as_of``'s month through ``as_of``."""
    day = dt.date.fromisoformat(str(as_of))
    return day.replace(day=1), day


def filter_by_date_range(
    predictions: DataFrame,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
    as_of: dt.date | str | None = None,
) -> DataFrame:
    """Rows whose date from year, month, day lies in [start, end]; all columns kept.

    Missing bounds default to the first of ``as_of``'s month and ``as_of``
    itself; ``as_of`` is passed in rather than read from the clock, so a
    rerun gives the same rows. The predicate reads only the date parts, so
    on a table partitioned by them the scan prunes to the matching days.
    """
    if start is None or end is None:
        if as_of is None:
            raise ValueError("give start and end, or as_of for the default range")
        lo, hi = default_date_range(as_of)
        start, end = start or lo, end or hi
    day = date_from_parts("year", "month", "day")
    lo, hi = dt.date.fromisoformat(str(start)), dt.date.fromisoformat(str(end))
    return predictions.where(day.between(F.lit(lo), F.lit(hi))).select(*SINK_COLUMNS)


def filter_above_threshold(predictions: DataFrame, threshold: float | None = None) -> DataFrame:
    """Map points predicted strictly above ``threshold``, by default the range midpoint.

    The default is a scalar subquery: Spark computes the one-row aggregate
    first and compares each row with that value, with no join and no value
    carried through driver code.
    """
    points = predictions.select(*MAP_POINT_COLUMNS)
    if threshold is not None:
        return points.where(F.col("prediction") > F.lit(float(threshold)))
    mid = prediction_range(predictions).select("mid").scalar()
    return points.where(F.col("prediction") > mid)


def vehicle_time_series(predictions: DataFrame) -> DataFrame:
    """Each row's hour-resolution UTC time and vehicle count, unsorted."""
    return predictions.select(
        hour_timestamp("year", "month", "day", "hour").alias("timestamp"),
        F.col("vehicle_count"),
    )


def missing_profile(df: DataFrame) -> DataFrame:
    """Missing values per column (null, or NaN for doubles), with each column's type.

    All counts come from one aggregate pass and are then unpivoted.
    """
    fields = df.schema.fields
    aggs = []
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        missing = ~present(c) if f.dataType.typeName() in ("double", "float") else c.isNull()
        aggs.append(F.count_if(missing).alias(f"m{i}"))
    counts = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(f.name).alias("column"), F.lit(f.dataType.simpleString()).alias("dtype"), F.col(f"m{i}").alias("n_missing"))
        for i, f in enumerate(fields)
    ])
    return counts.select(F.inline(rows))


def dedupe_replays(predictions: DataFrame) -> DataFrame:
    """One row per distinct stored row with its number of copies.

    Grouping treats null as equal to null and NaN as equal to NaN, and counts
    combine map-side, so the shuffle carries each distinct row once per task.
    """
    cols = list(predictions.columns)
    return predictions.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
