"""The reading topic: publish messages and read them back, batch or streaming.

In production the transport is Kafka (``spark-sql-kafka`` on the classpath);
any Parquet or JSON-lines folder holding the same columns serves as a
replayable stand-in. Either way the frame exposes ``kafka_partition``,
``msg_offset``, ``topic``, ``broker_ts``, ``msg_key`` and ``payload``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.schema import TOPIC_COLUMNS

_KAFKA_TO_TOPIC = {
    "partition": "kafka_partition",
    "offset": "msg_offset",
    "topic": "topic",
    "timestamp": "broker_ts",
    "key": "msg_key",
    "value": "payload",
}


def _from_kafka(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(k).alias(v) for k, v in _KAFKA_TO_TOPIC.items()])


def _split_file(path: str) -> tuple[str, str | None]:
    """A single file is read as its folder filtered to that file name."""
    if os.path.isfile(path):
        return os.path.dirname(path), os.path.basename(path)
    return path, None


def _topic_schema(spark: SparkSession, path: str):
    return spark.read.parquet(path).select(*TOPIC_COLUMNS).schema


def read_topic(spark: SparkSession, source: str, kafka_options: dict | None = None) -> DataFrame:
    """The whole topic backlog as a batch frame."""
    if kafka_options is not None:
        opts = {"subscribe": source, "startingOffsets": "earliest", **kafka_options}
        return _from_kafka(spark.read.format("kafka").options(**opts).load())
    return spark.read.parquet(source).select(*TOPIC_COLUMNS)


def read_topic_stream(
    spark: SparkSession,
    source: str,
    kafka_options: dict | None = None,
    max_per_trigger: int | None = None,
    min_partitions: int | None = None,
) -> DataFrame:
    """The topic as a streaming frame, from the earliest offset.

    ``max_per_trigger`` caps each micro-batch (offsets for Kafka, files for a
    folder) so a long backlog is replayed in bounded batches.
    ``min_partitions`` lets Kafka split each partition's offset range over
    several tasks, so a topic with fewer partitions than cores still keeps
    every core busy without a shuffle.
    """
    if kafka_options is not None:
        opts = {"subscribe": source, "startingOffsets": "earliest", **kafka_options}
        if max_per_trigger:
            opts["maxOffsetsPerTrigger"] = str(max_per_trigger)
        if min_partitions:
            opts["minPartitions"] = str(min_partitions)
        return _from_kafka(spark.readStream.format("kafka").options(**opts).load())
    folder, name = _split_file(source)
    reader = spark.readStream.schema(_topic_schema(spark, source))
    if name:
        reader = reader.option("pathGlobFilter", name)
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_per_trigger))
    return reader.parquet(folder).select(*TOPIC_COLUMNS)


def publish(messages: DataFrame, target: str, kafka_options: dict | None = None) -> None:
    """Send one unkeyed message per row of ``messages[value]``.

    Each task sends its own partition: with Kafka through the Kafka sink,
    otherwise as a folder of JSON lines (one UTF-8 message per line). Nothing
    passes through the driver.
    """
    values = messages.select(F.col("value").cast("string").alias("value"))
    if kafka_options is not None:
        values.write.format("kafka").options(topic=target, **kafka_options).save()
    else:
        values.write.mode("overwrite").option("compression", "gzip").text(target)
