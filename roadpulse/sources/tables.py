"""Named tables stored as Parquet beside each other in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """At least one partition per core for a frame whose scan yields fewer.

    Used before work that reads the same rows many times, such as iterative
    model fits: a small table stored as one row group would otherwise keep
    every pass in one task. A large table already has more splits than
    cores and passes through untouched, with no shuffle. Plain scans are not
    spread: dealing time-ordered lines round-robin would make every task
    write a file for every day.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def in_fixed_order(df: DataFrame, key: str = "line_no", least: int = 24, lines: int = 1_000_000) -> DataFrame:
    """The rows in the same partitions and order on every cluster, however the table is split into files.

    Model fits draw samples partition by partition, so this is what makes a fit
    depend on its rows and seed alone. There is a partition for every `lines`
    rows, and `least` of them in any case: neither the cores nor the files of a
    table have a say in it, nor do gaps between its line numbers.
    """
    return df.repartition(max(least, -(-df.count() // lines)), key).sortWithinPartitions(key)


def read_table(spark: SparkSession, folder: str, name: str, schema=None) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; later selects prune the columns the scan reads."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))
