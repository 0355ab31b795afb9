"""The log of model-comparison runs: winners and monthly trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def best_model_per_run(scores: DataFrame) -> DataFrame:
    """The model with the highest weighted F1 in each run; ties to the lowest position.

    ``max`` over a (weighted_f1, -position) struct picks the winner inside a
    plain grouped aggregate, combined map-side, so no run is sorted. Rows
    logged twice are identical and cannot change a maximum; failed models
    (null F1) are left out before grouping, so they never win.
    """
    ranked = scores.where(F.col("weighted_f1").isNotNull()).groupBy("run_id").agg(
        F.max(F.struct(
            F.col("weighted_f1"), (-F.col("position")).alias("neg_position"),
            F.col("model_name"), F.col("position"), F.col("accuracy"),
        )).alias("w")
    )
    return ranked.select(
        "run_id", F.col("w.model_name").alias("model_name"), F.col("w.position").alias("position"),
        F.col("w.weighted_f1").alias("weighted_f1"), F.col("w.accuracy").alias("accuracy"),
    )


def scoreboard_trend(scores: DataFrame) -> DataFrame:
    """Per UTC month of finished_at and model: runs, failures, mean scores and wins.

    Copies are dropped first. A run's winner is marked with a window over
    that run's three rows, so wins need no join back to the log.
    """
    rows = scores.dropDuplicates()
    in_run = Window.partitionBy("run_id").orderBy(F.desc_nulls_last("weighted_f1"), F.asc("position"))
    marked = rows.withColumn(
        "win", (F.row_number().over(in_run) == 1) & F.col("weighted_f1").isNotNull()
    ).withColumn("month", F.trunc(F.to_date("finished_at"), "month"))
    return marked.groupBy("month", "model_name").agg(
        F.count_distinct("run_id").alias("runs"),
        F.count_if(F.col("accuracy").isNull()).alias("failed"),
        F.avg("accuracy").alias("avg_accuracy"),
        F.avg("weighted_f1").alias("avg_f1"),
        F.count_if("win").alias("wins"),
    )
