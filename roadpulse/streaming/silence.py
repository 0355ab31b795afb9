"""Alarms for sensors from which nothing arrives any more.

What counts is when messages reach the broker. Time is cut into stretches as
long as the silence that raises an alarm. Within one, no two messages of a
sensor can be that far apart, so the first and the last arrival in each stretch
tell all silences, however the topic is split into micro-batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadpulse.session import path_exists
from roadpulse.streaming.aggregates import BROKER_CLOCKS, Totals, add_batch, current_totals
from roadpulse.streaming.batches import run_batches
from roadpulse.streaming.messages import decode

DAYS = 7
DAY = 86_400_000_000
SENSOR = ["latitude", "longitude"]
ALARMS = "latitude double, longitude double, last_heard timestamp, alarm_ts timestamp, batch long"


def _arrivals(messages: DataFrame) -> DataFrame:
    rows = decode(messages, extra=["broker_ts"]).where("latitude IS NOT NULL AND longitude IS NOT NULL")
    stretch = F.floor(F.unix_micros("broker_ts") / (DAYS * DAY)).alias("stretch")
    return rows.select(*SENSOR, stretch, F.col("broker_ts").alias("first_heard"), F.col("broker_ts").alias("last_heard"))


ARRIVALS = Totals(_arrivals, (*SENSOR, "stretch"), {"first_heard": F.min, "last_heard": F.max})


def silences(arrivals: DataFrame, now: Column) -> DataFrame:
    """Every last sign of life after which a sensor was silent for longer than allowed, and when that was clear."""
    heard_again = F.lead("first_heard").over(Window.partitionBy(*SENSOR).orderBy("stretch"))
    alarm = F.col("last_heard") + F.make_dt_interval(days=F.lit(DAYS))
    rows = arrivals.select(*SENSOR, "last_heard", alarm.alias("alarm_ts"), heard_again.alias("heard_again"))
    return rows.where((F.col("alarm_ts") < now) & (F.col("heard_again").isNull() | (F.col("heard_again") > F.col("alarm_ts")))).drop("heard_again")


def start_silence_alarms(stream: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Write each alarm in the micro-batch that takes the topic's clock past it, and never again.

    A batch that runs again replaces its alarms. Arrivals are carried on until
    every topic partition is so far that no silence after them can change.
    """

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        spark, batch = batch.sparkSession, batch.persist()
        try:
            add_batch(BROKER_CLOCKS, batch, batch_id, f"{sink}/clocks")
            clocks = current_totals(spark, BROKER_CLOCKS, f"{sink}/clocks", batch)
            slowest, fastest = clocks.agg(F.min(F.unix_micros("broker_ts")), F.max(F.unix_micros("broker_ts"))).first()
            add_batch(ARRIVALS, batch, batch_id, f"{sink}/arrivals", settled=(F.col("stretch") + 2) * (DAYS * DAY) <= F.lit(slowest))
            schema = ARRIVALS.fold(ARRIVALS.rows(batch)).schema
            heard = spark.read.schema(schema).parquet(f"{sink}/arrivals/batch={batch_id}").select(schema.names)
            due = silences(heard, F.timestamp_micros(F.lit(fastest)))
            raised = _raised(spark, sink).where(F.col("batch") < batch_id)
            due.join(raised, [*SENSOR, "last_heard"], "left_anti").write.mode("overwrite").parquet(f"{sink}/alarms/batch={batch_id}")
        finally:
            batch.unpersist()

    return run_batches(stream, per_batch, checkpoint, trigger)


def _raised(spark: SparkSession, sink: str) -> DataFrame:
    path = f"{sink}/alarms"
    return spark.read.schema(ALARMS).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], ALARMS)


def alarms(spark: SparkSession, sink: str, messages: DataFrame) -> DataFrame:
    """All alarms raised so far; `messages` is any frame of the topic, for its column types.

    An alarm is taken back if a topic partition that lagged behind brings a sign of life from that time.
    """
    arrivals = current_totals(spark, ARRIVALS, f"{sink}/arrivals", messages)
    now = current_totals(spark, BROKER_CLOCKS, f"{sink}/clocks", messages).agg(F.max("broker_ts"))
    still = silences(arrivals, now.scalar())
    return _raised(spark, sink).drop("batch").join(still.drop("alarm_ts"), [*SENSOR, "last_heard"], "left_semi")
