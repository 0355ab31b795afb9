"""Folders that micro-batches write: one per batch id, replaced when a batch is retried."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def latest_batch(spark: SparkSession, path: str, before: int | None = None) -> int | None:
    """The highest batch id (below `before`) whose folder was written to the end, or None."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/batch=*/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    ids = [int(status.getPath().getParent().getName().split("=")[1]) for status in found or []]
    return max((i for i in ids if before is None or i < before), default=None)


def run_batches(
    stream: DataFrame, per_batch: Callable[[DataFrame, int], None], checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Call `per_batch` for every micro-batch; without a trigger, until the backlog is consumed."""
    return (
        stream.writeStream.foreachBatch(per_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
