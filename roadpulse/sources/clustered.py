"""Readings laid out by place and time, so that questions about an area and a period read few files.

Within each month, files follow a Z-order curve: the bits of a row's latitude
and longitude are shuffled into one number, and rows close in that number are
close in both.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Each axis of the map is cut into 2 ** BITS stretches with about as many rows.
BITS = 6


def write_clustered(readings: DataFrame, path: str, rows_per_file: int = 2_000_000, least_files: int = 192) -> None:
    """Write all rows once, in files that each cover one month, or less, of a small area. Rows without place or time come first."""
    axes = ["latitude", "longitude"]
    shares = [i / (1 << BITS) for i in range(1, 1 << BITS)]
    bounds = readings.approxQuantile(axes, shares, 0.002)
    parts = [functools.reduce(Column.__add__, [(F.col(axis) >= b).cast("long") for b in own], F.lit(0).cast("long")) for axis, own in zip(axes, bounds)]
    files = max(least_files, readings.count() // rows_per_file + 1)
    # A busy sensor fills several files; time tells its rows apart.
    order = [F.trunc("reading_ts", "month"), z_order(parts), F.col("reading_ts")]
    readings.repartitionByRange(files, *order).write.mode("overwrite").parquet(path)


def z_order(parts: list[Column]) -> Column:
    """The bits of several numbers in turns, highest first."""
    bits = [F.shiftleft(F.shiftright(part, bit).bitwiseAND(1), bit * len(parts) + at) for bit in range(BITS) for at, part in enumerate(reversed(parts))]
    return functools.reduce(Column.bitwiseOR, bits)


def rows_read_by_area(dataset: DataFrame, cells_per_degree: int = 8) -> DataFrame:
    """For every cell of the map and month with readings: their number, and all rows in the files that may hold some.

    A file may hold some if its ranges of latitude, longitude and time all meet the cell and month, as a reader of
    its statistics would judge.
    """
    cell = {"lat_cell": "latitude", "lon_cell": "longitude"}

    def number(value: Column) -> Column:
        return F.floor(value * cells_per_degree).cast("int")

    month = F.trunc("reading_ts", "month")
    here = dataset.where("latitude IS NOT NULL AND longitude IS NOT NULL AND reading_ts IS NOT NULL")
    counts = here.groupBy(*[number(F.col(c)).alias(name) for name, c in cell.items()], month.alias("month")).agg(F.count("*").alias("n"))
    ranges = [how(c).alias(f"{name}_{c}") for c in ("latitude", "longitude", "reading_ts") for name, how in (("low", F.min), ("high", F.max))]
    files = dataset.groupBy(F.col("_metadata.file_path").alias("file")).agg(F.count("*").alias("rows"), *ranges)
    for name, c in cell.items():
        files = files.withColumn(name, F.explode(F.sequence(number(F.col(f"low_{c}")), number(F.col(f"high_{c}")))))
    months = F.sequence(F.trunc("low_reading_ts", "month"), F.trunc("high_reading_ts", "month"), F.expr("INTERVAL 1 MONTH"))
    met = files.withColumn("month", F.explode(months)).groupBy(*cell, "month").agg(F.sum("rows").alias("rows_read"))
    return counts.join(met, [*cell, "month"]).select(*cell, "month", "n", "rows_read")
