"""Round trips through the sources and sinks: CSV landing, topic publishing, partitioned writes."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from roadpulse.functions.wire import decode_messages
from roadpulse.operators.ingest import clean_readings, ingest
from roadpulse.plans import ingest as ingest_jobs
from roadpulse.plans.common import raw_lines
from roadpulse.schema import RAW_COLUMNS
from roadpulse.session import run_dir
from roadpulse.sources.landing import CSV_HEADER, has_broken_lines, read_landed_csv
from roadpulse.sources.processed import read_processed
from roadpulse.sources.topic import publish


def test_csv_landing_round_trip(spark, sf001):
    raw = raw_lines(spark, sf001).where(F.col("timestamp_text").isNull() | ~F.col("timestamp_text").contains(","))
    out = run_dir(spark, "csv-test")
    ordered = raw.orderBy("line_no").coalesce(1)
    ordered.select(*[F.col(c).alias(h) for h, c in CSV_HEADER.items()]).write.option("header", True).option(
        "ignoreLeadingWhiteSpace", False
    ).option("ignoreTrailingWhiteSpace", False).csv(out)
    back = read_landed_csv(spark, out)
    assert back.columns == RAW_COLUMNS
    assert back.count() == raw.count()
    assert back.select("line_no").distinct().count() == raw.count()
    left = back.drop("line_no").groupBy(back.columns[1:]).count()
    right = raw.drop("line_no").groupBy(raw.columns[1:]).count()
    diff = left.exceptAll(right)
    assert diff.count() == 0, diff.limit(3).collect()


def test_csv_columns_follow_each_files_header(spark):
    # Made-up files: one in the declared order, one reversed.
    out = run_dir(spark, "csv-headers")
    names = list(CSV_HEADER)
    for number, order in enumerate([names, names[::-1]]):
        rows = [{"Timestamp": f"2024-03-0{i} 08:00:00", "Latitude": "1.5", "Vehicle_Count": str(number), "Weather_Condition": 'Fog, "thick"\nRain'} for i in (1, 2)]
        lines = spark.createDataFrame([tuple(row.get(name) for name in order) for row in rows], ", ".join(f"`{name}` string" for name in order))
        lines.coalesce(1).write.option("header", True).option("escape", '"').csv(f"{out}/file={number}")
    landed = read_landed_csv(spark, f"{out}/*").orderBy("line_no").collect()
    assert [(row.timestamp_text[:10], row.latitude, row.vehicle_count) for row in landed] == [
        ("2024-03-01", 1.5, 0), ("2024-03-02", 1.5, 0), ("2024-03-01", 1.5, 1), ("2024-03-02", 1.5, 1)
    ]
    assert {row.weather_condition for row in landed} == {'Fog, "thick"\nRain'}
    assert [row.line_no % (1 << 40) for row in landed] == [1, 2, 1, 2]


@pytest.mark.parametrize("weather", ['Fog, "thick"', "Fog\nRain"])
def test_one_large_csv_file_is_shared_by_many_tasks(spark, weather):
    # Made-up lines; a text with a line break keeps its file in one task.
    out = run_dir(spark, "csv-large")
    rows = spark.range(5000).select(
        *[{"Vehicle_Count": F.col("id"), "Weather_Condition": F.lit(weather)}.get(name, F.lit("1")).cast("string").alias(name) for name in CSV_HEADER]
    )
    rows.coalesce(1).write.option("header", True).option("escape", '"').csv(out)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        found = read_landed_csv(spark, out).collect()
        splits = spark.read.csv(out, multiLine=has_broken_lines(spark, out)).rdd.getNumPartitions()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted((row.line_no, row.vehicle_count, row.weather_condition) for row in found) == [(i + 1, i, weather) for i in range(5000)]
    assert (splits > 5) == ("\n" not in weather)


def test_publishing_writes_every_message(spark):
    # Made-up messages.
    out = run_dir(spark, "published")
    publish(spark.createDataFrame([('{"a":1}',), ('{"a":1}',), ('{"b":"é"}',)], "value string"), out)
    assert sorted(row.value for row in spark.read.text(out).collect()) == ['{"a":1}', '{"a":1}', '{"b":"é"}']


def test_published_messages_decode_to_processed_values(spark, sf001):
    published = ingest_jobs.publish_readings_to_topic(spark, sf001)
    processed = clean_readings(raw_lines(spark, sf001))
    msgs = published.select("line_no", F.col("value").cast("binary").alias("payload"))
    decoded = decode_messages(msgs, keep=["line_no"])
    joined = decoded.join(processed, "line_no")
    assert joined.count() == processed.count()
    assert joined.where(~F.col("decoded")).count() == 0
    for col in ["vehicle_count", "traffic_condition"]:
        mismatch = joined.where(~decoded[col].eqNullSafe(processed[col])).count()
        assert mismatch == 0, col


def test_touched_day_overwrite_keeps_other_days(spark):
    # Made-up lines: two days landed first, then a late batch for one of them.
    cols = RAW_COLUMNS
    def line(no, ts):
        return (no, ts) + (None,) * (len(cols) - 2)
    schema = ", ".join(f"{c} {t}" for c, t in zip(cols, [
        "bigint", "string", "double", "double", "int", "double", "double", "string", "string", "int",
        "double", "int", "int", "double", "double", "string"]))
    first = spark.createDataFrame([line(1, "2024-03-01 10:00:00"), line(2, "2024-03-02 10:00:00"), line(3, "junk")], schema)
    late = spark.createDataFrame([line(4, "2024-03-02 11:00:00")], schema)
    target = f"{run_dir(spark, 'touched-test')}/processed"
    ingest(first, target)
    ingest(late, target, replace="touched")
    again = ingest(late, target, replace="touched")
    got = sorted((r["line_no"], r["day"]) for r in again.collect())
    assert got == [(1, 1), (3, None), (4, 2)]
    assert read_processed(spark, target).where(F.col("year").isNull()).count() == 1
    assert again.where(F.col("reading_ts") == F.lit(dt.datetime(2024, 3, 2, 11))).count() == 1


def test_rebalanced_layout_writes_the_same_rows(spark, sf001):
    raw = raw_lines(spark, sf001)
    plain = ingest(raw, f"{run_dir(spark, 'layout-a')}/processed")
    shuffled = ingest(raw, f"{run_dir(spark, 'layout-b')}/processed", layout="rebalance")
    assert plain.count() == shuffled.count() == raw.count()
    assert plain.exceptAll(shuffled).count() == 0


def test_whole_overwrite_replaces_every_day(spark):
    # Made-up lines: a rerun with fewer days must not keep the old days.
    cols = RAW_COLUMNS
    schema = ", ".join(f"{c} {t}" for c, t in zip(cols, [
        "bigint", "string", "double", "double", "int", "double", "double", "string", "string", "int",
        "double", "int", "int", "double", "double", "string"]))
    pad = (None,) * (len(cols) - 2)
    target = f"{run_dir(spark, 'whole-test')}/processed"
    ingest(spark.createDataFrame([(1, "2024-03-01 10:00:00") + pad, (2, "2024-03-02 10:00:00") + pad], schema), target)
    back = ingest(spark.createDataFrame([(3, "2024-03-05 10:00:00") + pad], schema), target)
    assert [(r["line_no"], r["day"]) for r in back.collect()] == [(3, 5)]


def test_csv_records_are_numbered_without_a_shuffle(spark):
    path, limit = f"{run_dir(spark, 'csv-plan-test')}/files", "spark.sql.autoBroadcastJoinThreshold"
    spark.createDataFrame([("47.5", "5")], "Latitude string, Vehicle_Count string").write.option("header", True).csv(path)
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        rows = read_landed_csv(spark, path)
        assert "SortMergeJoin" not in rows._jdf.queryExecution().executedPlan().toString()
        assert [(r.latitude, r.vehicle_count) for r in rows.collect()] == [(47.5, 5)]
    finally:
        spark.conf.set(limit, before)
