"""Checks on landed lines before they feed training and scoring."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.functions.calendar import parse_reading_time
from roadpulse.functions.numeric import present

# Canonical category values; anything else is a variant or unseen value.
CANONICAL_WEATHER = ["Clear", "Rain", "Fog", "Snow"]
CANONICAL_LIGHTS = ["Red", "Green", "Yellow"]
CANONICAL_LABELS = ["High", "Medium", "Low"]

# Defect checks in report order.
QUALITY_CHECKS = [
    "timestamp_missing",
    "timestamp_unparsable",
    "location_missing",
    "occupancy_nan",
    "occupancy_above_100",
    "speed_nan",
    "weather_noncanonical",
    "light_noncanonical",
    "label_noncanonical",
    "repeated_line",
]

# Lines are grouped into fixed runs of this many line numbers when a result
# depends on every earlier line; each run is one bounded task.
LINE_RUN = 1 << 20


def preview(raw: DataFrame, n: int = 5, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order (default: smallest line_no), as stored.

    ``orderBy().limit()`` plans as a per-task top-n merged once, so no task
    sorts the table.
    """
    return raw.orderBy(*(order_by or ["line_no"])).limit(n)


def profile_columns(raw: DataFrame) -> DataFrame:
    """Per column: type, rows, missing values (null, or NaN for doubles) and exact distinct values.

    Every line is taken apart into narrow (column, value) rows, which are
    counted by value before they are shuffled.
    """
    fields = raw.schema.fields
    cells = []
    for i, f in enumerate(fields):
        value = F.col(f"`{f.name}`")
        if f.dataType.typeName() in ("double", "float"):
            # Adding zero makes both zeros one value.
            value = F.when(present(value), value + F.lit(0.0))
        cells.append(F.struct(F.lit(i).alias("i"), value.cast("string").alias("value")))
    values = raw.select(F.inline(F.array(*cells))).groupBy("i", "value").agg(F.count("*").alias("n"))

    def total(rows: Column) -> Column:
        return F.coalesce(F.sum(F.when(rows, F.col("n"))), F.lit(0))

    aggs = [total(F.col("i") == 0).alias("n_rows")]
    for i in range(len(fields)):
        aggs.append(total((F.col("i") == i) & F.col("value").isNull()).alias(f"m{i}"))
        aggs.append(F.count_if((F.col("i") == i) & F.col("value").isNotNull()).alias(f"d{i}"))
    stats = values.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(f.name).alias("column"),
            F.lit(f.dataType.simpleString()).alias("spark_type"),
            F.col("n_rows"),
            F.col(f"m{i}").alias("n_missing"),
            F.col(f"d{i}").alias("n_distinct"),
        )
        for i, f in enumerate(fields)
    ])
    return stats.select(F.inline(rows))


def copy_groups(raw: DataFrame) -> DataFrame:
    """One row per group of lines equal in every column but line_no: the first line_no and the group size."""
    content = [c for c in raw.columns if c != "line_no"]
    groups = raw.groupBy(*content).agg(F.min("line_no").alias("line_no"), F.count(F.lit(1)).alias("copies"))
    return groups.select("line_no", "copies")


def repeated_lines(raw: DataFrame) -> DataFrame:
    """Line numbers of lines that repeat an earlier line field for field.

    Two 64-bit hashes stand for a line's content, so only these and line numbers
    are shuffled, and only contents found more than once are matched back.
    Null counts as equal to null and NaN to NaN.
    """
    content = [c for c in raw.columns if c != "line_no"]
    # Hashes pass over nulls, so where these are goes in as well.
    nulls = F.concat(*[F.when(F.col(c).isNull(), "-").otherwise("+") for c in content])
    keys = ["hash1", "hash2"]
    lines = raw.select("line_no", *[F.xxhash64(F.lit(key), nulls, *content).alias(key) for key in keys])
    copies = lines.groupBy(*keys).agg(F.min("line_no").alias("first"), F.count("*").alias("n")).where("n > 1")
    return lines.join(copies, keys).where("line_no > first").select("line_no")


def _check_conditions() -> dict:
    ts = parse_reading_time("timestamp_text")
    occ = F.col("road_occupancy_pct")
    return {
        "timestamp_missing": F.col("timestamp_text").isNull(),
        "timestamp_unparsable": F.col("timestamp_text").isNotNull() & ts.isNull(),
        "location_missing": F.col("latitude").isNull() | F.col("longitude").isNull(),
        "occupancy_nan": F.isnan(occ),
        "occupancy_above_100": present(occ) & (occ > 100),
        "speed_nan": F.isnan("traffic_speed_kmh"),
        "weather_noncanonical": F.col("weather_condition").isNotNull() & ~F.col("weather_condition").isin(CANONICAL_WEATHER),
        "light_noncanonical": F.col("traffic_light_state").isNotNull() & ~F.col("traffic_light_state").isin(CANONICAL_LIGHTS),
        "label_noncanonical": F.col("traffic_condition").isNotNull() & ~F.col("traffic_condition").isin(CANONICAL_LABELS),
    }


def _failing_names(conds: dict):
    return F.filter(
        F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(name)) for name, c in conds.items()]),
        lambda x: x.isNotNull(),
    )


def quality_failures(raw: DataFrame) -> DataFrame:
    """(check, line_no) for every line and each of the ten checks that it fails."""
    by_row = raw.select(F.explode(_failing_names(_check_conditions())).alias("check"), "line_no")
    return by_row.unionByName(repeated_lines(raw).select(F.lit("repeated_line").alias("check"), "line_no"))


def quality_report(failures: DataFrame) -> DataFrame:
    """Lines failing each check, all checks listed even when none fail."""
    counts = failures.groupBy("check").agg(F.count(F.lit(1)).alias("n"))
    spark = failures.sparkSession
    checks = spark.createDataFrame([(c,) for c in QUALITY_CHECKS], "check string")
    return checks.join(F.broadcast(counts), "check", "left").select("check", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def late_lines(raw: DataFrame, tolerance_seconds: int = 3600, run: int = LINE_RUN) -> DataFrame:
    """Lines whose reading time lags the latest earlier reading time by more than ``tolerance_seconds``.

    A time with white space around it is junk that may lie months ahead: it
    never sets ``max_before``, but its own line is still checked.
    ``max_before`` is a running maximum over all earlier line numbers. It is
    computed in two levels so no task sees the whole table: lines are cut
    into fixed runs of ``run`` line numbers; each run's maximum is folded
    into a prefix maximum over runs (one small row per run), and a window
    inside each run adds the maximum of the lines before it in that run.
    """
    padded = F.col("timestamp_text").rlike(r"^\s|\s$")
    parsed = (
        raw.select("line_no", parse_reading_time("timestamp_text").alias("reading_ts"), padded.alias("_padded"))
        .where(F.col("reading_ts").isNotNull())
        .withColumn("_sound", F.when(~F.col("_padded"), F.col("reading_ts")))
    )
    runs = F.floor(F.col("line_no") / F.lit(run))
    parsed = parsed.withColumn("_run", runs)
    per_run = parsed.groupBy("_run").agg(F.max("_sound").alias("_run_max"))
    before_run = per_run.select(
        "_run",
        F.max("_run_max").over(Window.orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)).alias("_prior"),
    )
    in_run = Window.partitionBy("_run").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    local = parsed.withColumn("_local", F.max("_sound").over(in_run))
    joined = local.join(before_run, "_run", "left")
    max_before = F.greatest(F.col("_local"), F.col("_prior"))
    lag = F.unix_micros(max_before) - F.unix_micros(F.col("reading_ts"))
    return joined.select(
        "line_no",
        "reading_ts",
        max_before.alias("max_before"),
        (lag / F.lit(1_000_000)).cast("bigint").alias("lateness_seconds"),
        lag.alias("_lag"),
    ).where(F.col("_lag") > F.lit(tolerance_seconds * 1_000_000)).drop("_lag")


def partition_row_counts(processed: DataFrame) -> DataFrame:
    """Rows per (year, month, day), the all-null group included."""
    return processed.groupBy("year", "month", "day").agg(F.count(F.lit(1)).alias("n"))
