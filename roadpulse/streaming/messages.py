"""Decoding, event time and lateness of topic messages (batch or streaming frames)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.calendar import calendar_columns, parse_reading_time
from roadpulse.functions.wire import decode_messages

KEY = ["kafka_partition", "msg_offset"]


def decode(messages: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One row per message with its key, ``decoded`` and the typed fields under sink names."""
    return decode_messages(messages, keep=KEY + (extra or []))


def with_event_time(decoded: DataFrame) -> DataFrame:
    """Add ``event_ts``, the parsed Timestamp field (null when missing or unparsable)."""
    return decoded.withColumn("event_ts", parse_reading_time("timestamp_text"))


def late(max_delay_hours: int = 2) -> Column:
    """True when the event time is more than ``max_delay_hours`` before the broker's append time."""
    return (F.unix_micros("broker_ts") - F.unix_micros("event_ts")) > F.lit(max_delay_hours * 3600 * 1_000_000)


def lateness_seconds() -> Column:
    return ((F.unix_micros("broker_ts") - F.unix_micros("event_ts")) / F.lit(1_000_000)).cast("bigint")


def on_time_events(messages: DataFrame, max_delay_hours: int = 2) -> DataFrame:
    """Decoded messages with a parsable time that are not late."""
    rows = with_event_time(decode(messages, extra=["broker_ts"]))
    return rows.where(F.col("decoded") & F.col("event_ts").isNotNull() & ~late(max_delay_hours))


def scoring_features(decoded: DataFrame) -> DataFrame:
    """Add the model's calendar features from the event time: UTC hour and weekend flag."""
    cal = calendar_columns("event_ts")
    return decoded.withColumn("hour", cal["hour"]).withColumn("is_weekend", cal["is_weekend"])


def reject_reason(vocabulary_known: Column) -> Column:
    """The first reason a message cannot be scored, or null when it can."""
    return (
        F.when(~F.col("decoded"), F.lit("undecodable"))
        .when(F.col("event_ts").isNull(), F.lit("bad_timestamp"))
        .when(F.col("weather_condition").isNull() | ~F.coalesce(vocabulary_known, F.lit(False)), F.lit("unknown_weather"))
    )
