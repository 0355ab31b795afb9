"""Physical-plan checks: partition pruning, column pruning, no Python in hot paths."""

from __future__ import annotations

from roadpulse.plans import ingest, modeling, reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_range_prunes_partitions(spark, sf001):
    plan = _plan(ingest.read_processed_day_range(spark, sf001))
    scan = [line for line in plan.split("\n") if "FileScan" in line][0]
    part = scan[scan.index("PartitionFilters: ["):]
    assert "year" in part and "month" in part and "day" in part


def test_overview_reads_only_its_columns(spark, sf001):
    plan = _plan(reports.dashboard_overview(spark, sf001))
    schema = plan[plan.index("ReadSchema: "):].split("\n")[0]
    assert schema == "ReadSchema: struct<latitude:double,longitude:double,vehicle_count:int,prediction:double>"


def test_scoring_and_reports_run_without_python(spark, sf001):
    for df in [
        modeling.batch_score_readings(spark, sf001),
        reports.location_condition_summary(spark, sf001),
        reports.late_readings_report(spark, sf001),
        reports.evaluate_accuracy_f1(spark, sf001),
    ]:
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_dashboard_date_filter_prunes_a_partitioned_predictions_table(spark, sf001):
    from roadpulse.operators import dashboard

    table = modeling.backfill_predictions_table(spark, sf001)
    plan = _plan(dashboard.filter_by_date_range(table, "2024-03-01", "2024-03-31"))
    scan = [line for line in plan.split("\n") if "FileScan" in line][0]
    part = scan[scan.index("PartitionFilters: ["):]
    assert "year" in part and "month" in part and "day" in part
