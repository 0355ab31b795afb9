"""Model jobs: the keyed split, preprocessing views, training, comparison,
scoring, backfill and forecasting.

The production model is trained once per landed dataset and saved under the
shared folder; scoring jobs load that saved model rather than refitting.
"""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.ml import features as fx
from roadpulse.ml import training
from roadpulse.ml.forecast import forecast_backtest as backtest
from roadpulse.ml.forecast import forecast_next_hour
from roadpulse.ml.registry import load_pipeline, model_dir, model_exists, save_model
from roadpulse.ml.risk import fit_risk, risk_months, score_risk
from roadpulse.operators.ingest import with_model_calendar
from roadpulse.plans.common import READINGS_SQL, raw_lines, readings
from roadpulse.plans.ingest import processed_dataset
from roadpulse.schema import SINK_COLUMNS
from roadpulse.session import run_dir, stable_dir
from roadpulse.sources.processed import read_processed, write_partitioned
from roadpulse.sources.tables import in_fixed_order

log = logging.getLogger(__name__)


def _processed(spark: SparkSession, folder: str) -> DataFrame:
    """The processed dataset, as the ingest wrote it, with the model's hour and weekend flag."""
    return with_model_calendar(read_processed(spark, processed_dataset(spark, folder)))


def _split(spark: SparkSession, folder: str) -> DataFrame:
    return fx.with_split(fx.usable(_processed(spark, folder)))


def _train(spark: SparkSession, folder: str) -> DataFrame:
    return _split(spark, folder).where(F.col("split") == "train")


def _test(spark: SparkSession, folder: str) -> DataFrame:
    return _split(spark, folder).where(F.col("split") == "test")


def production_model_path(spark: SparkSession, folder: str) -> str:
    """The saved production model for ``folder``'s landed lines, trained and saved on first use."""
    path = model_dir(spark, "forest", raw_lines(spark, folder))
    if not model_exists(spark, path):
        trained = training.fit_production(_train(spark, folder))
        save_model(trained.model, path)
    return path


# Usable readings and their keyed split, in SQL (DuckDB dialect).
USABLE_SPLIT_SQL = f"""
SELECT *, CASE WHEN line_no % 10 < 7 THEN 'train' ELSE 'test' END AS split FROM ({READINGS_SQL})
WHERE traffic_condition IS NOT NULL AND weather_condition IS NOT NULL AND reading_ts IS NOT NULL
"""

TRAIN_TEST_SPLIT_KEYED_SQL = f"SELECT line_no, split FROM ({USABLE_SPLIT_SQL})"


def train_test_split_keyed(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable reading with its fixed 'train' or 'test' assignment."""
    return _split(spark, folder).select("line_no", "split")


IMPUTATION_MEANS_SQL = f"""
SELECT avg(vehicle_count) AS vehicle_count_mean, CAST(trunc(avg(vehicle_count)) AS INT) AS vehicle_count_fill,
       avg(road_occupancy_percent) AS road_occupancy_mean
FROM ({USABLE_SPLIT_SQL}) WHERE split = 'train'
"""


def imputation_means(spark: SparkSession, folder: str) -> DataFrame:
    """Fill values for missing counts and occupancy, from training rows only."""
    return fx.imputation_means(_train(spark, folder))


CATEGORY_INDEX_SQL = f"""
WITH t AS (SELECT * FROM ({USABLE_SPLIT_SQL}) WHERE split = 'train'),
c AS (
  SELECT 'traffic_condition' AS feature, traffic_condition AS value, count(*)::BIGINT AS n FROM t GROUP BY 2
  UNION ALL
  SELECT 'weather_condition' AS feature, weather_condition AS value, count(*)::BIGINT AS n FROM t GROUP BY 2
)
SELECT feature, value, n, CAST(row_number() OVER (PARTITION BY feature ORDER BY n DESC, value) - 1 AS INT) AS index
FROM c
"""


def category_index(spark: SparkSession, folder: str) -> DataFrame:
    """Label and weather codes by descending training frequency."""
    return fx.category_index(_train(spark, folder))


_WEATHER_CODES_SQL = f"""
WITH u AS ({USABLE_SPLIT_SQL}),
w AS (SELECT weather_condition AS value, count(*) AS n FROM u WHERE split = 'train' GROUP BY 1),
codes AS (
  SELECT value,
         CAST(row_number() OVER (ORDER BY n DESC, value) - 1 AS INT) AS freq_index,
         CAST(row_number() OVER (ORDER BY value) - 1 AS INT) AS alpha_index,
         count(*) OVER () AS k
  FROM w
)
"""

ONE_HOT_WEATHER_DROP_LAST_SQL = _WEATHER_CODES_SQL + """
SELECT u.line_no,
       list_transform(range(c.k - 1), lambda i: CASE WHEN i = c.freq_index THEN 1.0 ELSE 0.0 END) AS weather_onehot
FROM u JOIN codes c ON u.weather_condition = c.value
"""

ONE_HOT_WEATHER_DROP_FIRST_SQL = _WEATHER_CODES_SQL + """
SELECT u.line_no,
       list_transform(range(1, c.k), lambda i: CASE WHEN i = c.alpha_index THEN 1.0 ELSE 0.0 END) AS weather_onehot
FROM u JOIN codes c ON u.weather_condition = c.value
"""

ASSEMBLE_FEATURES_SQL = _WEATHER_CODES_SQL + f"""
, means AS ({IMPUTATION_MEANS_SQL}),
labels AS (
  SELECT value, CAST(row_number() OVER (ORDER BY n DESC, value) - 1 AS DOUBLE) AS label
  FROM (SELECT traffic_condition AS value, count(*) AS n FROM u WHERE split = 'train' GROUP BY 1)
)
SELECT u.line_no,
       list_concat(
         [CAST(coalesce(u.vehicle_count, (SELECT vehicle_count_fill FROM means)) AS DOUBLE),
          coalesce(u.road_occupancy_percent, (SELECT road_occupancy_mean FROM means))],
         list_transform(range(c.k - 1), lambda i: CASE WHEN i = c.freq_index THEN 1.0 ELSE 0.0 END),
         [CAST(u.hour AS DOUBLE), CAST(u.is_weekend AS DOUBLE)]
       ) AS features,
       l.label
FROM u JOIN codes c ON u.weather_condition = c.value LEFT JOIN labels l ON u.traffic_condition = l.value
"""


def _onehot(spark: SparkSession, folder: str, preset: str) -> DataFrame:
    prep = fx.fit_preprocessing(_train(spark, folder), preset)
    rows = fx.known_weather(_split(spark, folder), fx.weather_vocabulary(prep))
    arr = vector_to_array(F.col("weather_onehot"))
    if preset != "production":
        arr = F.reverse(arr)
    return prep.transform(rows).select("line_no", arr.alias("weather_onehot"))


def one_hot_weather_drop_last(spark: SparkSession, folder: str) -> DataFrame:
    """Weather as k-1 slots in training-frequency order; the rarest value is all zeros."""
    return _onehot(spark, folder, "production")


def one_hot_weather_drop_first(spark: SparkSession, folder: str) -> DataFrame:
    """Weather as k-1 slots in alphabetical order; the alphabetically first value is all zeros."""
    return _onehot(spark, folder, "comparison")


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """The production feature vector and label code of every usable reading."""
    train = _train(spark, folder)
    labels = list(fx.label_indexer().fit(train).labels)
    prep = fx.fit_preprocessing(train, "production")
    rows = fx.known_weather(_split(spark, folder), fx.weather_vocabulary(prep))
    codes = F.create_map(*[x for i, v in enumerate(labels) for x in (F.lit(v), F.lit(float(i)))])
    return prep.transform(rows).select(
        "line_no", vector_to_array(F.col("features")).alias("features"), codes[F.col("traffic_condition")].alias("label")
    )


def train_forest_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the production forest, evaluate it on the hold-out rows and save it for scoring.

    The saved model replaces any earlier one for the same landed data. It is
    the model that scoring jobs fit for themselves if none has been saved yet.
    """
    trained, result = training.train_and_evaluate(_train(spark, folder), _test(spark, folder))
    row = result.collect()[0]
    path = model_dir(spark, "forest", raw_lines(spark, folder))
    save_model(trained.model, path)
    log.info("forest: accuracy %.4f, weighted F1 %.4f on %d test rows; saved to %s",
             row["accuracy"], row["weighted_f1"], row["test_rows"], path)
    return spark.createDataFrame([row], result.schema)


def forest_feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Impurity-based importance of each production feature slot."""
    model = load_pipeline(production_model_path(spark, folder))
    return spark.createDataFrame(training.forest_importances(model), "feature string, importance double")


def batch_score_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable reading the saved model knows, with its class index and label text."""
    model = load_pipeline(production_model_path(spark, folder))
    scored = training.score(model, fx.usable(_processed(spark, folder)))
    return scored.select("line_no", "prediction", "predicted_condition")


def model_save_load_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Fit, save (twice over the same path), load in a fresh session and score every usable reading with both."""
    trained = training.fit_production(_train(spark, folder))
    path = f"{run_dir(spark, 'model-roundtrip')}/forest"
    save_model(trained.model, path)
    save_model(trained.model, path)
    loaded = load_pipeline(path, session=spark.newSession())
    rows = fx.known_weather(fx.usable(_processed(spark, folder)), fx.weather_vocabulary(trained.model))
    first = trained.model.transform(rows).select(*rows.columns, F.col("prediction").alias("prediction_before"))
    return loaded.transform(first).select("line_no", "prediction_before", F.col("prediction").alias("prediction_after"))


def compare_three_models(spark: SparkSession, folder: str) -> DataFrame:
    """Forest, logistic regression and one-vs-one SVM on one split with the notebook's features."""
    rows = in_fixed_order(_split(spark, folder).select(*fx.MODEL_INPUTS, "split")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        data = training.comparison_data(rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test"))
        table = training.compare_models(data)
        result = table.collect()
    finally:
        rows.unpersist()
    return spark.createDataFrame(result, table.schema)


def retrain_month_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """For every month but the first: the production model fitted on all months before it, and the first model still in use.

    There is one fit per month of history. Neither model is saved.
    """
    rows = fx.usable(_processed(spark, folder)).withColumn("period", F.make_date("year", "month", F.lit(1)))
    months = [r.period for r in rows.select("period").distinct().orderBy("period").collect()]
    first, results = None, []
    for month in months[1:]:
        trained, result = training.train_and_evaluate(rows.where(F.col("period") < month), rows.where(F.col("period") == month))
        current = result.first()
        first = first or trained
        scored = first.model.transform(training.evaluation_rows(first, rows.where(F.col("period") == month)))
        unchanged = current if first is trained else training.metrics(scored, len(first.labels)).first()
        results.append((month, current.train_rows, current.test_rows, current.accuracy, current.weighted_f1, unchanged.accuracy))
    columns = "month date, train_rows bigint, test_rows bigint, accuracy double, weighted_f1 double, first_accuracy double"
    return spark.createDataFrame(results, columns)


def calibrated_risk_score(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading of the last two months with its chance of High congestion, by a model of the months before.

    The month before those two calibrates the classifier, which learns from all
    earlier ones. Both are saved as one model, apart from the production model.
    """
    rows = fx.usable(_processed(spark, folder)).withColumn("period", F.make_date("year", "month", F.lit(1)))
    months, model = risk_months(rows), None
    if months:
        calibration, test = months
        model = fit_risk(rows.where(F.col("period") < calibration), rows.where(F.col("period") == calibration))
    if model is None:
        return spark.createDataFrame([], "line_no long, is_high int, raw_risk double, risk double")
    path = model_dir(spark, "risk", raw_lines(spark, folder))
    save_model(model, path)
    scored = score_risk(load_pipeline(path), rows.where(F.col("period") >= test))
    return scored.select("line_no", (F.col("traffic_condition") == "High").cast("int").alias("is_high"), "raw_risk", "risk")


FOREST_SIZES = [{"numTrees": trees, "maxDepth": depth} for trees in (10, 40) for depth in (5, 10)]


def tune_forest_model(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-validated scores of four forest sizes, with the winner's on the hold-out rows.

    Of equally good ones the smallest wins. It is saved apart from the production model.
    """
    train = _train(spark, folder).select(*fx.MODEL_INPUTS).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        scores = training.cross_validate(train, FOREST_SIZES)
        best = scores.index(max(scores))
        trained, result = training.train_and_evaluate(train, _test(spark, folder), **FOREST_SIZES[best])
    finally:
        train.unpersist()
    save_model(trained.model, model_dir(spark, "tuned-forest", raw_lines(spark, folder)))
    test_score = result.first().weighted_f1
    rows = [(size["numTrees"], size["maxDepth"], score, i == best, test_score if i == best else None) for i, (size, score) in enumerate(zip(FOREST_SIZES, scores))]
    return spark.createDataFrame(rows, "num_trees int, max_depth int, cv_weighted_f1 double, chosen boolean, test_weighted_f1 double")


def train_logistic_regression(spark: SparkSession, folder: str) -> DataFrame:
    """The notebook's multinomial logistic regression, predicting the test rows."""
    data = training.comparison_data(_train(spark, folder), _test(spark, folder))
    try:
        model = training.logistic_regression(data.train_rows).fit(data.counted)
    finally:
        data.release()
    return model.transform(data.test).select("line_no", "prediction")


def train_linear_svm_one_vs_one(spark: SparkSession, folder: str) -> DataFrame:
    """One-vs-one linear SVM: fitted, saved and reloaded as one model, predicting the test rows."""
    from roadpulse.ml.onevsone import OneVsOneSVCModel

    data = training.comparison_data(_train(spark, folder), _test(spark, folder))
    try:
        model = training.linear_svm().fit(data.counted)
    finally:
        data.release()
    path = f"{run_dir(spark, 'svm')}/one_vs_one"
    model.write().overwrite().save(path)
    reloaded = OneVsOneSVCModel.load(path)
    return reloaded.transform(data.test).select("line_no", "prediction")


def backfill_predictions_table(spark: SparkSession, folder: str) -> DataFrame:
    """Score the whole processed history with the saved model into the predictions-table layout.

    Unscorable lines go to a rejects folder with their reason; the table is
    written partitioned by year, month and day, replacing an earlier backfill.
    """
    model = load_pipeline(production_model_path(spark, folder))
    vocab = fx.weather_vocabulary(model)
    rows = _processed(spark, folder)
    reason = (
        F.when(F.col("reading_ts").isNull(), F.lit("bad_timestamp"))
        .when(F.col("weather_condition").isNull() | ~F.col("weather_condition").isin(vocab), F.lit("unknown_weather"))
    )
    out = stable_dir(spark, "backfill", folder)
    tagged = rows.withColumn("reason", reason)
    tagged.where(F.col("reason").isNotNull()).select("line_no", "reason").write.mode("overwrite").parquet(f"{out}/rejects")
    scored = model.transform(tagged.where(F.col("reason").isNull())).select("line_no", *SINK_COLUMNS)
    # The processed dataset is laid out by day already, so its rows needn't be shuffled again.
    write_partitioned(scored, f"{out}/predictions")
    return spark.read.schema(scored.schema).parquet(f"{out}/predictions").select("line_no", *SINK_COLUMNS)


def forecast_next_hour_condition(spark: SparkSession, folder: str) -> DataFrame:
    """Per location, the congestion condition forecast for the hour after its latest readings."""
    return forecast_next_hour(readings(spark, folder))


def forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy of the next-hour forecast on the last 90 days, beside two simpler forecasts."""
    return backtest(readings(spark, folder))
