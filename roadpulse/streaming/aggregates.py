"""Event-time windows, late arrivals, running figures and redelivery dedupe on the stream.

Running results are totals per group. Each micro-batch adds its own totals to
the open ones of the batch before and writes the sum under its batch id, so a
retried batch replaces what it wrote and nothing counts twice. Groups that can
no longer change are written once more, as settled, and then left alone.

Only messages more than two hours behind the broker's clock are late. That
clock rises within a topic partition, so a window is settled once every
partition has passed its end by two hours; a reading time in the future moves
nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from roadpulse.functions.numeric import rint_round
from roadpulse.session import path_exists
from roadpulse.streaming.batches import latest_batch, run_batches
from roadpulse.streaming.messages import KEY, decode, lateness_seconds, late, on_time_events, with_event_time

MAX_DELAY_HOURS = 2


class Totals(NamedTuple):
    """Figures per group: one row per message from `rows`, rows of equal `keys` joined by `combine`."""

    rows: Callable[[DataFrame], DataFrame]
    keys: tuple[str, ...]
    combine: dict[str, Callable[[str], Column]]

    def fold(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.keys).agg(*[how(name).alias(name) for name, how in self.combine.items()])


def add_batch(totals: Totals, batch: DataFrame, batch_id: int, path: str, settled: Column | None = None) -> None:
    """Write the open totals of the batch before, with this batch's added; `settled` marks those now complete."""
    spark = batch.sparkSession
    rows = totals.fold(totals.rows(batch))
    before = latest_batch(spark, path, before=batch_id)
    if before is not None:
        stored = spark.read.schema(_with_folders(rows.schema, "settled")).parquet(f"{path}/batch={before}")
        rows = totals.fold(rows.unionByName(stored.where("settled = 0").drop("settled")))
    done = F.lit(0) if settled is None else F.coalesce(settled, F.lit(False)).cast("int")
    rows.withColumn("settled", done).write.mode("overwrite").partitionBy("settled").parquet(f"{path}/batch={batch_id}")


def current_totals(spark: SparkSession, totals: Totals, path: str, messages: DataFrame) -> DataFrame:
    """Totals of all finished batches, settled or not; `messages` is any frame of the topic, for its column types."""
    schema = totals.fold(totals.rows(messages)).schema
    latest = latest_batch(spark, path)
    if latest is None:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(_with_folders(schema, "batch", "settled")).parquet(path)
    return totals.fold(rows.where((F.col("batch") == latest) | ((F.col("batch") < latest) & (F.col("settled") == 1))))


def _with_folders(schema: StructType, *names: str) -> StructType:
    """The schema of files that lie in folders named after such numbers."""
    return StructType([*schema.fields, *[StructField(name, LongType()) for name in names]])


def _one() -> Column:
    return F.lit(1).cast("long")


# --- event-time windows -------------------------------------------------------


def _hourly_rows(messages: DataFrame) -> DataFrame:
    return on_time_events(messages, MAX_DELAY_HOURS).select(
        F.date_trunc("hour", "event_ts").alias("window_start"), "traffic_condition", _one().alias("n")
    )


def _sliding_rows(messages: DataFrame) -> DataFrame:
    rows = on_time_events(messages, MAX_DELAY_HOURS).where("latitude IS NOT NULL AND longitude IS NOT NULL")
    return rows.withColumn("window", F.window("event_ts", "30 minutes", "10 minutes")).select(
        F.col("window.start").alias("window_start"),
        "latitude",
        "longitude",
        _one().alias("n"),
        F.col("vehicle_count").cast("long").alias("vehicle_sum"),
        F.col("vehicle_count").isNotNull().cast("long").alias("vehicle_n"),
    )


# Per kind of window: its length in minutes and what is counted.
WINDOWS = {
    "hourly": (60, Totals(_hourly_rows, ("window_start", "traffic_condition"), {"n": F.sum})),
    "sliding": (
        30,
        Totals(
            _sliding_rows, ("window_start", "latitude", "longitude"), {"n": F.sum, "vehicle_sum": F.sum, "vehicle_n": F.sum}
        ),
    ),
}
BROKER_CLOCKS = Totals(lambda messages: messages.select("kafka_partition", "broker_ts"), ("kafka_partition",), {"broker_ts": F.max})


def start_windowed(stream: DataFrame, kind: str, sink: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Count on-time messages per window; windows are settled when every topic partition has passed them."""
    minutes, totals = WINDOWS[kind]

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            add_batch(BROKER_CLOCKS, batch, batch_id, f"{sink}/clocks")
            clocks = current_totals(batch.sparkSession, BROKER_CLOCKS, f"{sink}/clocks", batch)
            passed = clocks.agg(F.min(F.unix_micros("broker_ts"))).first()[0]
            closes = F.unix_micros("window_start") + (minutes + 60 * MAX_DELAY_HOURS) * 60_000_000
            add_batch(totals, batch, batch_id, f"{sink}/windows", settled=closes <= F.lit(passed))
        finally:
            batch.unpersist()

    return run_batches(stream, per_batch, checkpoint, trigger)


def windows(spark: SparkSession, kind: str, sink: str, messages: DataFrame) -> DataFrame:
    """Every window as counted so far, the open ones included."""
    found = current_totals(spark, WINDOWS[kind][1], f"{sink}/windows", messages)
    if kind == "hourly":
        return found
    return found.withColumn("avg_vehicle_count", F.try_divide("vehicle_sum", "vehicle_n")).drop("vehicle_sum", "vehicle_n")


# --- late messages ------------------------------------------------------------


def late_messages(messages: DataFrame, max_delay_hours: int = MAX_DELAY_HOURS) -> DataFrame:
    """Messages whose event time is more than ``max_delay_hours`` before broker time, and by how much."""
    rows = with_event_time(decode(messages, extra=["broker_ts"]))
    return rows.where(F.col("decoded") & F.col("event_ts").isNotNull() & late(max_delay_hours)).select(
        *KEY, "event_ts", "broker_ts", lateness_seconds().alias("lateness_seconds")
    )


def start_late_messages(stream: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")

    return run_batches(late_messages(stream), per_batch, checkpoint, trigger)


def found_late(spark: SparkSession, sink: str, messages: DataFrame) -> DataFrame:
    """The late messages of all batches; `messages` is any frame of the topic, for its column types."""
    schema = late_messages(messages).schema
    if not path_exists(spark, sink):
        return spark.createDataFrame([], schema)
    # The folders' batch numbers come along as a column.
    return spark.read.schema(schema).parquet(sink).select(schema.names)


# --- running headline figures -------------------------------------------------


def _headline_columns(messages: DataFrame) -> DataFrame:
    """What both totals below are counted from, so that a payload is decoded once for them."""
    return decode(messages).select("decoded", "vehicle_count", "latitude", "longitude")


HEADLINE = Totals(
    lambda decoded: decoded.select(
        _one().alias("total_messages"),
        F.col("decoded").cast("long").alias("decoded_messages"),
        F.col("vehicle_count").cast("long").alias("vehicle_sum"),
        F.col("vehicle_count").isNotNull().cast("long").alias("vehicle_n"),
    ),
    (),
    dict.fromkeys(["total_messages", "decoded_messages", "vehicle_sum", "vehicle_n"], F.sum),
)
LOCATIONS = Totals(
    lambda decoded: decoded.where("latitude IS NOT NULL AND longitude IS NOT NULL").select(
        "latitude", "longitude", _one().alias("n")
    ),
    ("latitude", "longitude"),
    {"n": F.sum},
)


def start_running_kpis(stream: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep counts and sums over all messages, and one row for each sensor location."""

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        decoded = _headline_columns(batch).persist()
        try:
            add_batch(HEADLINE, decoded, batch_id, f"{sink}/headline")
            add_batch(LOCATIONS, decoded, batch_id, f"{sink}/locations")
        finally:
            decoded.unpersist()

    return run_batches(stream, per_batch, checkpoint, trigger)


def running_kpis(spark: SparkSession, sink: str, messages: DataFrame) -> DataFrame:
    """The current figures: one row; `messages` is any frame of the topic, for its column types."""
    messages = _headline_columns(messages)
    # Summed once more, so that a topic without messages gives a row too.
    totals = HEADLINE.fold(current_totals(spark, HEADLINE, f"{sink}/headline", messages))
    locations = current_totals(spark, LOCATIONS, f"{sink}/locations", messages).agg(F.count("*"))
    return totals.select(
        F.coalesce("total_messages", F.lit(0)).alias("total_messages"),
        F.coalesce("decoded_messages", F.lit(0)).alias("decoded_messages"),
        rint_round(F.try_divide("vehicle_sum", "vehicle_n"), 1).alias("avg_vehicle_count"),
        locations.scalar().alias("unique_locations"),
    )


# --- redelivery dedupe --------------------------------------------------------


DELIVERIES = Totals(
    lambda messages: messages.select("payload", F.struct("broker_ts", *KEY).alias("first"), _one().alias("copies")),
    ("payload",),
    {"first": F.min, "copies": F.sum},
)


def start_dedupe(stream: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Write each batch's distinct payloads once; no payload is kept in memory or carried on to later batches."""

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        add_batch(DELIVERIES, batch, batch_id, sink, settled=F.lit(True))

    return run_batches(stream, per_batch, checkpoint, trigger)


def deduped(spark: SparkSession, sink: str, messages: DataFrame) -> DataFrame:
    """Per distinct payload: its first delivery (broker time, partition, offset) and its copies."""
    found = current_totals(spark, DELIVERIES, sink, messages)
    return found.select("first.kafka_partition", "first.msg_offset", "first.broker_ts", "payload", "copies")
