"""Usable rows, the keyed split and the two feature presets.

The production preset feeds the saved forest: counts and occupancy filled
with training means (the integer count keeps its type, so its mean is
truncated), weather one-hot in training-frequency order with the rarest
value dropped, then hour and weekend flag. The comparison preset repeats
the exploration notebook: fractional means, weather one-hot with the
alphabetically first value as baseline, and no calendar features.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    Imputer,
    OneHotEncoder,
    SQLTransformer,
    StringIndexer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LABEL_SOURCE = "traffic_condition"
NUMERIC = ["vehicle_count", "road_occupancy_percent"]
MODEL_INPUTS = ["line_no", "vehicle_count", "road_occupancy_percent", "weather_condition", "traffic_condition",
                "hour", "is_weekend"]


def usable(readings: DataFrame) -> DataFrame:
    """Rows a model can learn from: a label, a weather value and a parsed time."""
    return readings.where(
        F.col("traffic_condition").isNotNull() & F.col("weather_condition").isNotNull() & F.col("reading_ts").isNotNull()
    )


def split_column(key: str = "line_no", modulus: int = 10, train_below: int = 7):
    """'train' or 'test' from the row's own key: the same for every run and every partitioning."""
    return F.when(F.col(key) % modulus < train_below, F.lit("train")).otherwise(F.lit("test"))


def with_split(df: DataFrame) -> DataFrame:
    return df.withColumn("split", split_column())


def random_split(df: DataFrame, weights: tuple[float, float] = (0.7, 0.3), seed: int = 42) -> list[DataFrame]:
    """Seeded random split.

    Its sizes and membership depend on the input's partitioning and row
    order, so two runs over differently laid out data can differ; use the
    keyed ``split_column`` wherever models or metrics are compared.
    """
    return df.randomSplit(list(weights), seed)


def label_indexer() -> StringIndexer:
    """Label codes by descending training frequency, ties alphabetical: 0 is the commonest label."""
    return StringIndexer(inputCol=LABEL_SOURCE, outputCol="label", stringOrderType="frequencyDesc")


def production_stages() -> list:
    """Preprocessing of the production preset, ending in ``features``."""
    return [
        Imputer(inputCols=NUMERIC, outputCols=[f"{c}_filled" for c in NUMERIC], strategy="mean"),
        StringIndexer(inputCol="weather_condition", outputCol="weather_index", stringOrderType="frequencyDesc"),
        OneHotEncoder(inputCols=["weather_index"], outputCols=["weather_onehot"], dropLast=True),
        VectorAssembler(
            inputCols=[f"{c}_filled" for c in NUMERIC] + ["weather_onehot", "hour", "is_weekend"],
            outputCol="features",
        ),
    ]


def comparison_stages() -> list:
    """Preprocessing of the comparison preset, ending in ``features``.

    Indexing in descending alphabetical order and dropping the last slot
    leaves the alphabetically first value as the all-zero baseline.
    """
    return [
        SQLTransformer(statement="SELECT *, CAST(vehicle_count AS DOUBLE) AS vehicle_count_d FROM __THIS__"),
        Imputer(
            inputCols=["vehicle_count_d", "road_occupancy_percent"],
            outputCols=["vehicle_count_filled", "road_occupancy_percent_filled"],
            strategy="mean",
        ),
        StringIndexer(inputCol="weather_condition", outputCol="weather_index", stringOrderType="alphabetDesc"),
        OneHotEncoder(inputCols=["weather_index"], outputCols=["weather_onehot"], dropLast=True),
        VectorAssembler(
            inputCols=["vehicle_count_filled", "road_occupancy_percent_filled", "weather_onehot"],
            outputCol="features",
        ),
    ]


def fit_preprocessing(train: DataFrame, preset: str = "production") -> PipelineModel:
    stages = production_stages() if preset == "production" else comparison_stages()
    return Pipeline(stages=stages).fit(train)


def weather_vocabulary(model: PipelineModel) -> list[str]:
    """The weather values a fitted pipeline knows, in index order."""
    for stage in model.stages:
        if isinstance(stage, StringIndexerModel) and stage.getInputCol() == "weather_condition":
            return list(stage.labels)
    raise ValueError("no fitted weather indexer in the pipeline")


def known_weather(df: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Rows whose weather value is in the model's vocabulary (a small literal set, checked per row)."""
    return df.where(F.col("weather_condition").isin(vocabulary))


def imputation_means(train: DataFrame) -> DataFrame:
    """Fill values from training rows only: count mean (and its truncation) and occupancy mean."""
    vc = F.avg("vehicle_count")
    occ = F.avg(F.when(~F.isnan("road_occupancy_percent"), F.col("road_occupancy_percent")))
    return train.agg(
        vc.alias("vehicle_count_mean"),
        vc.cast("int").alias("vehicle_count_fill"),
        occ.alias("road_occupancy_mean"),
    )


def category_index(train: DataFrame) -> DataFrame:
    """Per feature and value: training count and its frequency rank (ties by value), from 0.

    The ranking window runs over the grouped values, not over readings.
    """
    from pyspark.sql import Window

    parts = [
        train.groupBy(F.col(c).alias("value")).agg(F.count(F.lit(1)).alias("n")).select(F.lit(c).alias("feature"), "value", "n")
        for c in (LABEL_SOURCE, "weather_condition")
    ]
    counts = parts[0].unionByName(parts[1])
    order = Window.partitionBy("feature").orderBy(F.desc("n"), F.asc("value"))
    return counts.select("feature", "value", "n", (F.row_number().over(order) - 1).cast("int").alias("index"))
