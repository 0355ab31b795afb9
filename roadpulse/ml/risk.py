"""Risk scores that can be read as chances.

A forest's class probabilities rank readings well, but a score of 0.7 doesn't
come true seven times in ten. Isotonic regression on a later month, which the
forest has not seen, turns them into the shares observed there without changing
their order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.ml.features import known_weather, weather_vocabulary
from roadpulse.ml.training import TrainedModel, fit_production


def risk_months(readings: DataFrame, test_months: int = 2) -> tuple[dt.date, dt.date] | None:
    """First days of the month to calibrate on and of the first month to test on; None with no earlier month to train on."""
    months = [r.period for r in readings.select("period").distinct().orderBy("period").collect()]
    return (months[-test_months - 1], months[-test_months]) if len(months) >= test_months + 2 else None


def fit_risk(train: DataFrame, calibration: DataFrame, condition: str = "High") -> PipelineModel | None:
    """The production classifier and its calibration as one pipeline that adds `probability` and `risk`.

    The calibration reads one row for each different probability, with the share
    of `condition` there. Without readings to learn `condition` from, or to
    calibrate on, there is no model.
    """
    trained = fit_production(train)
    if condition not in trained.labels:
        return None
    steps = _shares(trained, calibration, condition)
    if steps.isEmpty():
        return None
    isotonic = IsotonicRegression(featuresCol="raw_risk", labelCol="share", weightCol="n", predictionCol="risk").fit(steps)
    isotonic.setFeaturesCol("probability").setFeatureIndex(trained.labels.index(condition))
    return PipelineModel([*trained.model.stages, isotonic])


def _shares(trained: TrainedModel, rows: DataFrame, condition: str) -> DataFrame:
    scored = trained.model.transform(known_weather(rows, weather_vocabulary(trained.model)))
    raw_risk = vector_to_array("probability")[trained.labels.index(condition)].alias("raw_risk")
    is_hit = (F.col("traffic_condition") == condition).cast("double")
    return scored.groupBy(raw_risk).agg(F.avg(is_hit).alias("share"), F.count("*").cast("double").alias("n"))


def score_risk(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Rows whose weather the model knows, with `raw_risk`, the classifier's probability, and `risk`, its calibration."""
    scored = model.transform(known_weather(rows, weather_vocabulary(model)))
    return scored.withColumn("raw_risk", vector_to_array("probability")[model.stages[-1].getFeatureIndex()])
