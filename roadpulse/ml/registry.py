"""Saved models: save replacing the previous one, load once, reuse across jobs."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from roadpulse.session import path_exists, stable_dir


READY = "ready"


def save_model(model, path: str, session: SparkSession | None = None) -> None:
    """Store a fitted model, replacing whatever the path held, then mark it complete.

    The overwrite removes the old marker with the old model; the marker is
    written only after every stage is saved, so a save cut short by a lost
    driver or executor is never mistaken for a usable model.
    """
    model.write().overwrite().save(path)
    spark = session or SparkSession.getActiveSession()
    spark.createDataFrame([(path,)], "value string").coalesce(1).write.mode("overwrite").text(f"{path}/{READY}")


def load_pipeline(path: str, session: SparkSession | None = None) -> PipelineModel:
    reader = PipelineModel.read()
    if session is not None:
        reader = reader.session(session)
    return reader.load(path)


def input_fingerprint(df: DataFrame) -> list[str]:
    """The files a frame reads, with size and modification time, as their file system gives them.

    A model trained on those files is reused only while they are unchanged.
    Every folder is listed once, however many of the files it holds.
    """
    context = df.sparkSession.sparkContext
    files, found = set(df.inputFiles()), []
    for folder in sorted({file.rsplit("/", 1)[0] for file in files}):
        # Input files are named as URIs, in which blanks and the like are escaped.
        path = context._jvm.org.apache.hadoop.fs.Path(context._jvm.java.net.URI(folder))
        for status in path.getFileSystem(context._jsc.hadoopConfiguration()).listStatus(path):
            name = status.getPath().toUri().toString()
            if name in files:
                files.discard(name)
                found.append(f"{name}:{status.getLen()}:{status.getModificationTime()}")
    return sorted([*found, *files])


def model_dir(spark: SparkSession, kind: str, source: DataFrame) -> str:
    return stable_dir(spark, f"models/{kind}", *input_fingerprint(source))


def model_exists(spark: SparkSession, path: str) -> bool:
    """Whether a completely saved model is at ``path``."""
    return path_exists(spark, f"{path}/{READY}/_SUCCESS")
