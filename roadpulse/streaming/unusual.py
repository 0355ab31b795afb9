"""Streamed readings whose vehicle count is unusual for their sensor."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadpulse.session import path_exists
from roadpulse.streaming.batches import run_batches
from roadpulse.streaming.messages import KEY, decode

UNUSUAL_SCHEMA = (
    "kafka_partition int, msg_offset bigint, latitude double, longitude double, vehicle_count int, usual_count double, spread double"
)


def _place() -> list[Column]:
    """Messages carry 32-bit positions, so places are compared at that precision."""
    return [F.col("latitude").cast("float").alias("lat32"), F.col("longitude").cast("float").alias("lon32")]


def usual_counts(history: DataFrame, min_readings: int = 30) -> DataFrame:
    """Mean and population standard deviation of the vehicle count at every place with enough readings."""
    rows = history.where("latitude IS NOT NULL AND longitude IS NOT NULL AND vehicle_count IS NOT NULL")
    stats = rows.groupBy(*_place()).agg(
        F.avg("vehicle_count").alias("usual_count"), F.stddev_pop("vehicle_count").alias("spread"), F.count("*").alias("n")
    )
    return stats.where(F.col("n") >= min_readings).drop("n")


def start_unusual_counts(stream: DataFrame, usual: DataFrame, sink: str, checkpoint: str, spreads: float = 2.0) -> StreamingQuery:
    """Write each micro-batch's unusual messages under its batch id; a batch that runs again replaces its rows."""

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        rows = decode(batch).select("*", *_place()).join(usual, ["lat32", "lon32"])
        far = rows.where(F.abs(F.col("vehicle_count") - F.col("usual_count")) > spreads * F.col("spread"))
        far.select(*KEY, "latitude", "longitude", "vehicle_count", "usual_count", "spread").write.mode("overwrite").parquet(
            f"{sink}/batch_id={batch_id}"
        )

    return run_batches(stream, per_batch, checkpoint)


def unusual_messages(spark: SparkSession, sink: str) -> DataFrame:
    """All unusual messages found so far."""
    if not path_exists(spark, sink):
        return spark.createDataFrame([], UNUSUAL_SCHEMA)
    return spark.read.schema(UNUSUAL_SCHEMA).parquet(f"{sink}/*")
