"""Append to and read from a database table over JDBC (the predictions table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_append(df: DataFrame, url: str, table: str, properties: dict) -> None:
    """Append every row; each task opens its own connection and writes in batches."""
    df.write.jdbc(url=url, table=table, mode="append", properties=properties)


def jdbc_scan(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict,
    partition_column: str | None = None,
    bounds: tuple[int, int] | None = None,
    num_partitions: int = 1,
) -> DataFrame:
    """Read a table, split into ``num_partitions`` range queries when a numeric
    column and its bounds are given, so the read is parallel rather than one
    query into one task. Filters and projections on the result are pushed
    into the database's query."""
    if partition_column and bounds:
        return spark.read.jdbc(
            url=url,
            table=table,
            column=partition_column,
            lowerBound=bounds[0],
            upperBound=bounds[1],
            numPartitions=num_partitions,
            properties=properties,
        )
    return spark.read.jdbc(url=url, table=table, properties=properties)


def jdbc_batch_writer(url: str, table: str, properties: dict):
    """A micro-batch writer for ``start_scoring``: appends each batch to a database table.

    Appends are at-least-once: a batch retried after a failure is written
    again, so use the idempotent Parquet sink where duplicates matter.
    """

    def write(df: DataFrame, batch_id: int) -> None:
        jdbc_append(df, url, table, properties)

    return write
