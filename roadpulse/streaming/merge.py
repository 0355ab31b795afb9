"""Merge decoded messages into a reading table keyed by reading identity.

The table is partitioned by the day of the reading time, which the identity
fixes. A merge reduces the incoming batch to the latest message per identity,
keeps the later of the stored and incoming row, and writes the days it touches
as new files beside the old ones. A small list then names the batch that holds
each day. It is written last: until then readers see the table as it was, and a
merge that breaks off loses nothing. Days that a batch doesn't touch keep their
files, and merging the same batch again changes nothing because "later" is a
total order on (broker_ts, kafka_partition, msg_offset).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from roadpulse.functions.calendar import parse_reading_time
from roadpulse.streaming.batches import latest_batch, run_batches

IDENTITY = ["timestamp_text", "latitude", "longitude"]
ORDER = ["broker_ts", "kafka_partition", "msg_offset"]
DAY = "reading_day"


def latest_per_identity(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The last message per identity by (broker_ts, partition, offset), as a map-side-combinable max."""
    best = rows.groupBy(*IDENTITY).agg(F.max_by(F.struct(*columns), F.struct(*ORDER)).alias("r"))
    return best.select("r.*")


def merge_batch(batch: DataFrame, table: str, batch_id: int) -> None:
    """Upsert `batch` (decoded rows with identity, order and payload columns) into `table`."""
    spark, columns = batch.sparkSession, batch.columns
    keyed = batch.where(F.col("decoded")).dropna(subset=IDENTITY)
    incoming = latest_per_identity(keyed, columns).withColumn(DAY, _reading_day()).persist()
    try:
        touched = [row[0] for row in incoming.select(DAY).distinct().collect()]
        if not touched:
            return
        held = _batch_of_day(spark, table, before=batch_id)
        stored = _read_days(spark, table, {day: held[day] for day in touched if day in held}, batch.schema)
        merged = latest_per_identity(stored.unionByName(incoming.drop(DAY)), columns).withColumn(DAY, _reading_day())
        merged.hint("rebalance", DAY).write.mode("overwrite").partitionBy(DAY).parquet(f"{table}/rows/batch={batch_id}")
        _publish(spark, table, batch_id, held | dict.fromkeys(touched, batch_id))
    finally:
        incoming.unpersist()


def start_upsert(stream: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Run ``merge_batch`` for every micro-batch of decoded messages."""
    return run_batches(stream, lambda batch, batch_id: merge_batch(batch, table, batch_id), checkpoint, trigger)


def read_table(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """The table's rows with the columns of `schema`, those of the merged messages."""
    return _read_days(spark, table, _batch_of_day(spark, table), schema)


def _reading_day():
    return F.coalesce(F.to_date(parse_reading_time("timestamp_text")).cast("string"), F.lit("unknown"))


def _publish(spark: SparkSession, table: str, batch_id: int, held: dict[str, int]) -> None:
    days = spark.createDataFrame(sorted(held.items()), f"{DAY} string, held_by long")
    days.coalesce(1).write.mode("overwrite").parquet(f"{table}/days/batch={batch_id}")


def _batch_of_day(spark: SparkSession, table: str, before: int | None = None) -> dict[str, int]:
    """Which batch holds each day of the table: one entry per day."""
    latest = latest_batch(spark, f"{table}/days", before)
    return {} if latest is None else dict(map(tuple, spark.read.parquet(f"{table}/days/batch={latest}").collect()))


def _read_days(spark: SparkSession, table: str, held: dict[str, int], schema: StructType) -> DataFrame:
    if not held:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{table}/rows/batch={batch}/{DAY}={day}" for day, batch in held.items()])
