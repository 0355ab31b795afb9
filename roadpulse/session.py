"""Session settings and the shared work folder jobs write into."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def build_session(app_name: str = "roadpulse", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the settings every job in this library assumes.

    Calendar parts are taken in UTC, AQE re-plans shuffles at run time
    (coalescing small partitions, splitting skewed ones, switching joins to
    broadcast once a side's real size is known) and the Spark UI stays off.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": UTC,
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC: hours, weekdays and day partitions are UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it.

    Jobs write their datasets, models, rejects and stream checkpoints below
    it, never into a machine-local temporary folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running roadpulse jobs")
    return path.rstrip("/")


def stable_dir(spark: SparkSession, kind: str, *inputs: str) -> str:
    """A folder named after its inputs, so later jobs can reuse what an earlier one built."""
    digest = hashlib.sha1("\x00".join(inputs).encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/roadpulse/{kind}/{digest}"


def run_dir(spark: SparkSession, kind: str) -> str:
    """A fresh folder for one run of a job."""
    return f"{shared_dir(spark)}/roadpulse/runs/{kind}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)
