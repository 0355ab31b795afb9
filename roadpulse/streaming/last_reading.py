"""Streamed readings beside the last landed reading of their sensor.

A busy sensor has too many readings to be searched in one task. Its history is
cut into hours: the last reading of every hour is kept apart, and a message only
looks through the readings of its own hour and that of the last one before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadpulse.session import path_exists
from roadpulse.sources.processed import day_range_filter
from roadpulse.streaming.batches import run_batches
from roadpulse.streaming.messages import KEY, decode, with_event_time

# Messages carry 32-bit positions, so places are compared at that precision.
PLACE = ["lat32", "lon32"]
HOUR = [*PLACE, "hour"]
FOUND = (
    "kafka_partition int, msg_offset long, message_ts timestamp, last_line_no long, last_ts timestamp,"
    " last_condition string, vehicle_count_change int"
)


def _at(ts: str) -> list[Column]:
    return [F.col("latitude").cast("float").alias("lat32"), F.col("longitude").cast("float").alias("lon32"), F.date_trunc("hour", ts).alias("hour")]


def landed(history: DataFrame) -> DataFrame:
    """Processed readings with a place and a time, each as the struct `last`, which sorts by time and line number."""
    rows = history.where("reading_ts IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL")
    last = F.struct(F.col("reading_ts").alias("ts"), "line_no", F.col("traffic_condition").alias("condition"), "vehicle_count")
    return rows.select(*_at("reading_ts"), last.alias("last"))


def hourly_last(history: DataFrame) -> DataFrame:
    """The last landed reading of every place and hour."""
    return landed(history).groupBy(*HOUR).agg(F.max("last").alias("last"))


def with_last_reading(messages: DataFrame, history: DataFrame, hours: DataFrame) -> DataFrame:
    """Messages (KEY, message_ts, latitude, longitude, vehicle_count) with the latest reading at or before each.

    `history` has to hold the readings of the messages' own hours, `hours` the last one of all hours.
    """
    asked = messages.select(*_at("message_ts"), F.col("message_ts").alias("ts"), F.struct(*KEY, "message_ts", "vehicle_count").alias("message"))
    wanted = asked.select(*HOUR).distinct()
    timeline = hours.join(wanted.select(*PLACE).distinct(), PLACE, "left_semi").select(*HOUR, "last", F.lit(False).alias("wanted"))
    timeline = timeline.unionByName(wanted.select(*HOUR, F.lit(None).cast(hours.schema["last"].dataType).alias("last"), F.lit(True).alias("wanted")))
    timeline = timeline.groupBy(*HOUR).agg(F.max("last").alias("last"), F.bool_or("wanted").alias("wanted"))
    earlier = Window.partitionBy(*PLACE).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    before = timeline.withColumn("last", F.last("last", ignorenulls=True).over(earlier)).where(F.col("wanted") & F.col("last").isNotNull()).drop("wanted")
    known = before.unionByName(landed(history).join(wanted, HOUR, "left_semi"))
    known = known.select(*HOUR, F.col("last.ts").alias("ts"), "last", F.lit(None).cast(asked.schema["message"].dataType).alias("message"))
    rows = known.unionByName(asked.withColumn("last", F.lit(None).cast(hours.schema["last"].dataType)))
    # Of readings and messages at one time, the readings come first.
    so_far = Window.partitionBy(*HOUR).orderBy("ts", F.col("message").isNotNull(), "last.line_no").rowsBetween(Window.unboundedPreceding, 0)
    found = rows.withColumn("last", F.last("last", ignorenulls=True).over(so_far)).where("message IS NOT NULL")
    return found.select(
        *[f"message.{name}" for name in (*KEY, "message_ts")],
        F.col("last.line_no").alias("last_line_no"),
        F.col("last.ts").alias("last_ts"),
        F.col("last.condition").alias("last_condition"),
        (F.col("message.vehicle_count") - F.col("last.vehicle_count")).alias("vehicle_count_change"),
    )


def start_last_readings(stream: DataFrame, history: DataFrame, hours: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Write each micro-batch's messages with their last readings under its batch id.

    `history` is the processed dataset, of which a batch reads the days that its messages fall on.
    """

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        decoded = with_event_time(decode(batch)).select(*KEY, F.col("event_ts").alias("message_ts"), "latitude", "longitude", "vehicle_count")
        # Filtered before they are kept, messages would be decoded twice: once for the filter.
        decoded.persist()
        rows = decoded.where("message_ts IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL")
        try:
            days = rows.agg(F.min(F.to_date("message_ts")), F.max(F.to_date("message_ts"))).first()
            own = history.where(day_range_filter(*days) if days[0] else F.lit(False))
            with_last_reading(rows, own, hours).write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")
        finally:
            decoded.unpersist()

    return run_batches(stream, per_batch, checkpoint, trigger)


def found_readings(spark: SparkSession, sink: str) -> DataFrame:
    found = spark.read.schema(FOUND).parquet(sink) if path_exists(spark, sink) else spark.createDataFrame([], FOUND)
    return found.drop("batch")
