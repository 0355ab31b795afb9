"""Report jobs against their reference SQL, at sf0.01 and on the table copy with odd rows."""

from __future__ import annotations

import pytest

from roadpulse.plans import common, history, ingest, modeling, places, reports, streams
from tests.compare import assert_same, duck

ORACLES = {
    "dashboard_overview": (reports.dashboard_overview, reports.DASHBOARD_OVERVIEW_SQL),
    "condition_distribution": (reports.condition_distribution, reports.CONDITION_DISTRIBUTION_SQL),
    "distinct_conditions": (reports.distinct_conditions, reports.DISTINCT_CONDITIONS_SQL),
    "prediction_range": (reports.prediction_range, reports.PREDICTION_RANGE_SQL),
    "filter_by_condition": (reports.filter_by_condition, reports.FILTER_BY_CONDITION_SQL),
    "filter_by_date_range": (reports.filter_by_date_range, reports.FILTER_BY_DATE_RANGE_SQL),
    "filter_above_threshold": (reports.filter_above_threshold, reports.FILTER_ABOVE_THRESHOLD_SQL),
    "vehicle_time_series": (reports.vehicle_time_series, reports.VEHICLE_TIME_SERIES_SQL),
    "daily_kpis": (reports.daily_kpis, reports.DAILY_KPIS_SQL),
    "confusion_matrix": (reports.confusion_matrix, reports.CONFUSION_MATRIX_SQL),
    "per_class_metrics": (reports.per_class_metrics, reports.PER_CLASS_METRICS_SQL),
    "evaluate_accuracy_f1": (reports.evaluate_accuracy_f1, reports.EVALUATE_ACCURACY_F1_SQL),
    "accuracy_by_day": (reports.accuracy_by_day, reports.ACCURACY_BY_DAY_SQL),
    "accuracy_by_weather": (reports.accuracy_by_weather, reports.ACCURACY_BY_WEATHER_SQL),
    "prediction_label_shift_by_day": (reports.prediction_label_shift_by_day, reports.PREDICTION_LABEL_SHIFT_BY_DAY_SQL),
    "best_model_per_run": (reports.best_model_per_run, reports.BEST_MODEL_PER_RUN_SQL),
    "model_scoreboard_trend": (reports.model_scoreboard_trend, reports.MODEL_SCOREBOARD_TREND_SQL),
    "preview_rows": (reports.preview_rows, reports.PREVIEW_ROWS_SQL),
    "dedupe_raw_readings": (reports.dedupe_raw_readings, reports.DEDUPE_RAW_READINGS_SQL),
    "dedupe_sink_replays": (reports.dedupe_sink_replays, reports.DEDUPE_SINK_REPLAYS_SQL),
    "missing_profile": (reports.missing_profile, reports.MISSING_PROFILE_SQL),
    "profile_raw_readings": (reports.profile_raw_readings, reports.PROFILE_RAW_READINGS_SQL),
    "calendar_features": (ingest.calendar_features, ingest.CALENDAR_FEATURES_SQL),
    "partition_row_counts": (ingest.partition_row_counts, ingest.PARTITION_ROW_COUNTS_SQL),
    "read_processed_day_range": (ingest.read_processed_day_range, ingest.READ_PROCESSED_DAY_RANGE_SQL),
    "ingest_csv_to_parquet": (ingest.ingest_csv_to_parquet, common.PROCESSED_READINGS_SQL),
    "data_quality_report": (ingest.data_quality_report, ingest.DATA_QUALITY_REPORT_SQL),
    "train_test_split_keyed": (modeling.train_test_split_keyed, modeling.TRAIN_TEST_SPLIT_KEYED_SQL),
    "imputation_means": (modeling.imputation_means, modeling.IMPUTATION_MEANS_SQL),
    "category_index": (modeling.category_index, modeling.CATEGORY_INDEX_SQL),
    "one_hot_weather_drop_last": (modeling.one_hot_weather_drop_last, modeling.ONE_HOT_WEATHER_DROP_LAST_SQL),
    "one_hot_weather_drop_first": (modeling.one_hot_weather_drop_first, modeling.ONE_HOT_WEATHER_DROP_FIRST_SQL),
    "assemble_features": (modeling.assemble_features, modeling.ASSEMBLE_FEATURES_SQL),
    "decode_stream_messages": (streams.decode_stream_messages, streams.DECODE_STREAM_MESSAGES_SQL),
    "stream_late_messages": (streams.stream_late_messages, streams.STREAM_LATE_MESSAGES_SQL),
    "stream_hourly_condition_counts": (streams.stream_hourly_condition_counts, streams.STREAM_HOURLY_CONDITION_COUNTS_SQL),
    "stream_sliding_location_load": (streams.stream_sliding_location_load, streams.STREAM_SLIDING_LOCATION_LOAD_SQL),
    "stream_running_kpis": (streams.stream_running_kpis, streams.STREAM_RUNNING_KPIS_SQL),
    "stream_dedupe_redelivered": (streams.stream_dedupe_redelivered, streams.STREAM_DEDUPE_REDELIVERED_SQL),
    "upsert_readings_by_identity": (streams.upsert_readings_by_identity, streams.UPSERT_READINGS_BY_IDENTITY_SQL),
    "stream_unusual_counts": (streams.stream_unusual_counts, streams.STREAM_UNUSUAL_COUNTS_SQL),
    "clean_readings": (history.clean_readings, history.CLEAN_READINGS_SQL),
    "congestion_episodes": (history.congestion_episodes, history.CONGESTION_EPISODES_SQL),
    "location_drift_by_week": (history.location_drift_by_week, history.LOCATION_DRIFT_BY_WEEK_SQL),
    "accident_slowdown_nearby": (history.accident_slowdown_nearby, history.ACCIDENT_SLOWDOWN_NEARBY_SQL),
    "silent_sensor_alarms": (streams.silent_sensor_alarms, streams.SILENT_SENSOR_ALARMS_SQL),
    "congestion_spread_paths": (places.congestion_spread_paths, places.CONGESTION_SPREAD_PATHS_SQL),
    "accident_clusters": (places.accident_clusters, places.ACCIDENT_CLUSTERS_SQL),
    "nearest_sensors_to_accidents": (places.nearest_sensors_to_accidents, places.NEAREST_SENSORS_TO_ACCIDENTS_SQL),
    "training_serving_skew": (streams.training_serving_skew, streams.TRAINING_SERVING_SKEW_SQL),
    "last_reading_per_message": (streams.last_reading_per_message, streams.LAST_READING_PER_MESSAGE_SQL),
    "sensor_change_points": (history.sensor_change_points, history.SENSOR_CHANGE_POINTS_SQL),
    "seasonal_traffic_levels": (history.seasonal_traffic_levels, history.SEASONAL_TRAFFIC_LEVELS_SQL),
    "quarantine_bad_messages": (streams.quarantine_bad_messages, streams.QUARANTINE_BAD_MESSAGES_SQL),
}
for _name in [
    "emission_energy_by_condition", "accident_hotspots", "parking_demand_by_hour", "hourly_congestion_profile",
    "location_condition_summary", "top_congested_locations", "weather_impact_summary", "late_readings_report",
]:
    ORACLES[_name] = (getattr(reports, _name), getattr(reports, f"{_name.upper()}_SQL"))


@pytest.mark.parametrize("name", sorted(ORACLES))
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_reference_sql(spark, request, which, name):
    folder = request.getfixturevalue(which)
    job, sql = ORACLES[name]
    assert_same(job(spark, folder), duck(folder), sql)
