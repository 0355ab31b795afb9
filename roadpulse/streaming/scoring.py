"""Scoring the reading stream with the saved model.

The model is loaded once, before the query starts. Each micro-batch is
split into scorable messages and rejects (with the first failing reason)
before the model sees it, so one bad message never stops the stream. A
checkpoint makes a restart resume after the last committed batch.

Each batch is written to a folder of its own with overwrite, so a batch that
is retried or replayed replaces its own output and every accepted message
appears exactly once. With ``append`` several streams may share one table;
``idempotent`` expects the table to belong to one stream. A JDBC writer in
their place appends to a database table, and may repeat a retried batch.
"""

from __future__ import annotations

import hashlib
from typing import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadpulse.ml.features import weather_vocabulary
from roadpulse.schema import SINK_COLUMNS
from roadpulse.sources.tables import spread
from roadpulse.streaming.messages import KEY, decode, reject_reason, scoring_features, with_event_time


def prepare(messages: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Decoded, featurized messages with ``reason`` (null when scorable) and the original payload."""
    rows = scoring_features(with_event_time(decode(messages, extra=["payload"])))
    return rows.withColumn("reason", reject_reason(F.col("weather_condition").isin(vocabulary)))


def score_batch(model: PipelineModel, prepared: DataFrame) -> DataFrame:
    """Predictions-table rows, keyed by partition and offset, for the scorable messages."""
    return model.transform(prepared.where(F.col("reason").isNull())).select(*SINK_COLUMNS, *KEY)


def rejects(prepared: DataFrame) -> DataFrame:
    return prepared.where(F.col("reason").isNotNull()).select(*KEY, "reason", "payload")


def _parquet_writer(path: str, stream: str) -> Callable[[DataFrame, int], None]:
    """Writes each batch under its own name, so a batch that runs again replaces what it wrote before."""

    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{path}/batch_id={stream}{batch_id}")

    return write


def start_scoring(
    stream: DataFrame,
    model: PipelineModel,
    sink: str,
    rejects_path: str,
    checkpoint: str,
    mode: str = "append",
    table_writer: Callable[[DataFrame, int], None] | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start scoring ``stream`` (topic columns) into ``sink``; rejects go to ``rejects_path``.

    ``table_writer(df, batch_id)`` replaces the Parquet sink, for example
    with a JDBC append to the predictions table.
    """
    vocabulary = weather_vocabulary(model)
    # A table that several streams append to keeps their batches apart by their checkpoints.
    stream_name = "" if mode == "idempotent" else f"{hashlib.sha1(checkpoint.encode()).hexdigest()[:12]}-"
    write_rows = table_writer or _parquet_writer(sink, stream_name)
    write_rejects = _parquet_writer(rejects_path, stream_name)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        # A batch from a topic with fewer partitions than cores is spread
        # before JSON parsing and scoring; a Kafka source can instead split
        # offset ranges itself with its minPartitions option.
        prepared = prepare(spread(batch), vocabulary).persist()
        try:
            write_rejects(rejects(prepared), batch_id)
            write_rows(score_batch(model, prepared), batch_id)
        finally:
            prepared.unpersist()

    writer = stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def read_sink(spark, path: str) -> DataFrame:
    """The scored rows written so far (without the batch folder column)."""
    df = spark.read.parquet(path)
    return df.drop("batch_id") if "batch_id" in df.columns else df


def model_vocabulary(model: PipelineModel) -> list[str]:
    return weather_vocabulary(model)
