"""Jobs over landed lines when there are none, or none with a defect; replaced inputs; partitions for training."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from roadpulse.ml.registry import input_fingerprint
from roadpulse.plans import history, ingest, modeling, places
from roadpulse.schema import PROCESSED_COLUMNS, RAW_SCHEMA
from roadpulse.session import run_dir
from roadpulse.sources.tables import in_fixed_order


@pytest.fixture(scope="module")
def no_lines(spark):
    folder = run_dir(spark, "no-lines")
    spark.createDataFrame([], RAW_SCHEMA).write.parquet(f"{folder}/raw_readings.parquet")
    return folder


def test_ingest_of_nothing_has_all_columns(spark, no_lines):
    landed = ingest.ingest_csv_to_parquet(spark, no_lines)
    assert landed.columns == PROCESSED_COLUMNS and landed.isEmpty()
    assert ingest.read_processed_day_range(spark, no_lines).isEmpty()


def test_report_without_defects_lists_all_checks(spark, no_lines):
    rows = ingest.data_quality_report(spark, no_lines).collect()
    assert len(rows) == 10 and all(r.n == 0 for r in rows)


@pytest.mark.parametrize(
    "job",
    [
        modeling.calibrated_risk_score, places.accident_clusters, places.nearest_sensors_to_accidents, places.congestion_spread_paths,
        places.cluster_readings_by_place_and_time, history.rolling_28_day_figures, history.sensor_change_points, history.seasonal_traffic_levels,
    ],
)
def test_no_lines_give_no_rows(spark, no_lines, job):
    assert job(spark, no_lines).isEmpty()


def test_replaced_file_is_another_input(spark):
    path = f"{run_dir(spark, 'a folder')}/x.parquet"
    spark.range(10).coalesce(1).write.parquet(path)
    first = input_fingerprint(spark.read.parquet(path))
    assert first == input_fingerprint(spark.read.parquet(path)) and all(f.count(":") >= 3 for f in first)
    spark.range(20).coalesce(1).write.mode("overwrite").parquet(path)
    assert input_fingerprint(spark.read.parquet(path)) != first


def test_training_partitions_follow_the_lines_alone(spark):
    def parts(rows):
        return [r[0] for r in in_fixed_order(rows, lines=100).groupBy(F.spark_partition_id()).agg(F.collect_list("line_no").alias("l")).select("l").orderBy("l").collect()]

    few, many = spark.range(1000).withColumnRenamed("id", "line_no"), spark.range(5000).withColumnRenamed("id", "line_no")
    assert parts(few.repartition(3)) == parts(few.repartition(11)) and in_fixed_order(few, lines=100).rdd.getNumPartitions() == 24
    assert in_fixed_order(many, lines=100).rdd.getNumPartitions() == 50


def test_gaps_between_line_numbers_add_no_partitions(spark):
    rows = spark.range(1000).select((F.col("id") * 10**12).alias("line_no"))
    assert in_fixed_order(rows).rdd.getNumPartitions() == 24
