"""What happened at each sensor location over time: congestion episodes, weekly drift, speed around accidents.

A location is an exact (latitude, longitude) pair. One junction may send a large
part of all readings, so no task has to take in the whole history of one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.operators.globe import EARTH_RADIUS_KM, position
from roadpulse.operators.locations import LOCATION, located


def congestion_episodes(readings: DataFrame, condition: str = "High", max_gap_hours: int = 2) -> DataFrame:
    """Every longest run of consecutive readings of one location with `condition`, none further apart than the gap.

    Runs are found day by day; then those that touch a day's first or last
    reading are joined with their continuation on the next day.
    """
    rows = located(readings).where("reading_ts IS NOT NULL").select(
        *LOCATION,
        F.to_date("reading_ts").alias("date"),
        F.col("traffic_condition").eqNullSafe(condition).alias("hit"),
        F.col("line_no").alias("start_line_no"),
        F.col("reading_ts").alias("start_ts"),
        F.col("reading_ts").alias("end_ts"),
        F.lit(1).cast("long").alias("readings"),
        F.col("vehicle_count").alias("peak_vehicle_count"),
    )
    day = [*LOCATION, "date"]
    runs = _join_neighbours(rows, day, max_gap_hours, F.lit(True))
    runs = runs.withColumn("at_edge", F.col("run").isin(1) | (F.col("run") == F.max("run").over(Window.partitionBy(*day))))
    # Between two runs of one day there is always something that parts them.
    next_day = F.lag("date").over(_in_order(LOCATION)) < F.col("date")
    across = _join_neighbours(runs.where("at_edge"), LOCATION, max_gap_hours, next_day)
    columns = ["start_line_no", *LOCATION, "start_ts", "end_ts", "readings", "peak_vehicle_count"]
    return runs.where("hit AND NOT at_edge").select(columns).unionByName(across.where("hit").select(columns))


def _in_order(within: list[str]) -> Window:
    return Window.partitionBy(*within).orderBy("start_ts", "start_line_no")


def _join_neighbours(runs: DataFrame, within: list[str], max_gap_hours: int, may_join: Column) -> DataFrame:
    order = _in_order(within)
    near = F.col("start_ts") <= F.lag("end_ts").over(order) + F.make_dt_interval(hours=F.lit(max_gap_hours))
    joins = F.coalesce(F.col("hit") & F.lag("hit").over(order) & near & may_join, F.lit(False))
    numbered = runs.withColumn("begins", F.when(joins, 0).otherwise(1)).withColumn("run", F.sum("begins").over(order))
    return numbered.groupBy(*within, "run").agg(
        F.bool_or("hit").alias("hit"),
        F.min_by("start_line_no", F.struct("start_ts", "start_line_no")).alias("start_line_no"),
        F.min("start_ts").alias("start_ts"),
        F.max("end_ts").alias("end_ts"),
        F.sum("readings").alias("readings"),
        F.max("peak_vehicle_count").alias("peak_vehicle_count"),
    )


def location_drift(readings: DataFrame, limit: float = 3.0) -> DataFrame:
    """Weekly High share and mean speed of each location, with their changes against the week before.

    A week is `shifted` if a change exceeds `limit` standard errors of the
    difference between two such samples, so weeks with few readings need larger ones.
    """
    weeks = located(readings).where("reading_ts IS NOT NULL").groupBy(*LOCATION, F.to_date(F.date_trunc("week", "reading_ts")).alias("week_start"))
    stats = weeks.agg(
        F.count("*").alias("n"),
        F.avg((F.coalesce("traffic_condition", F.lit("")) == "High").cast("double")).alias("high_share"),
        F.avg("traffic_speed_kmh").alias("avg_speed"),
        # The squared standard error of the mean speed; unknown for a single reading.
        F.try_divide(F.var_samp("traffic_speed_kmh"), F.count("traffic_speed_kmh")).alias("speed_error"),
    )
    order = Window.partitionBy(*LOCATION).orderBy("week_start")
    follows = F.lag("week_start").over(order) == F.date_sub("week_start", 7)

    def before(name: str) -> Column:
        return F.when(follows, F.lag(name).over(order))

    def change(name: str) -> Column:
        difference = F.col(name) - before(name)
        return F.when(F.abs(difference) < 1e-9, 0.0).otherwise(difference).alias(f"{name}_change")

    both = F.col("n") + before("n")
    share = (F.col("high_share") * F.col("n") + before("high_share") * before("n")) / both
    share_error = share * (1 - share) * (1 / F.col("n") + 1 / before("n"))
    changes = stats.select(
        "*", change("high_share"), change("avg_speed"), share_error.alias("share_error"), (F.col("speed_error") + before("speed_error")).alias("both_error")
    )

    def beyond(name: str, squared_error: str) -> Column:
        size = F.abs(name)
        return F.coalesce((size > 0) & (size > limit * F.sqrt(F.greatest(squared_error, F.lit(0.0)))) & F.col(squared_error).isNotNull(), F.lit(False))

    shifted = beyond("high_share_change", "share_error") | beyond("avg_speed_change", "both_error")
    return changes.select(
        *LOCATION, "week_start", "n", "high_share", "avg_speed", "high_share_change", "avg_speed_change", shifted.alias("shifted")
    )


def speed_around_accidents(readings: DataFrame, radius_km: float = 1.0, seconds: int = 3600) -> DataFrame:
    """Mean speed within the radius of every accident in the time before and after it.

    Space and time are cut into cells twice as wide as the reach, so an accident
    looks into two cells at most along each axis. Readings of one place and
    second are added up first: a busy junction brings a bounded number of rows.
    """
    rows = located(readings).where("reading_ts IS NOT NULL").withColumn("t", F.unix_micros("reading_ts"))
    reach = {"x": F.lit(radius_km), "y": F.lit(radius_km), "z": F.lit(radius_km), "t": F.lit(seconds * 1_000_000)}
    cells = [f"cell_{axis}" for axis in reach]

    def cell(value: Column, axis: str) -> Column:
        return F.floor(value / (2 * reach[axis]))

    speeds = rows.where("traffic_speed_kmh IS NOT NULL").groupBy(*LOCATION, "t").agg(F.sum("traffic_speed_kmh").alias("speed"), F.count("*").alias("n"))
    speeds = speeds.select("t", "speed", "n", *position())
    speeds = speeds.select(F.struct("x", "y", "z", "t", "speed", "n").alias("near"), *[cell(F.col(a), a).alias(c) for a, c in zip(reach, cells)])
    own = ["line_no", "reading_ts", *LOCATION]
    around = rows.where("accident_report = 1").select(*own, "t", *position())
    for axis, name in zip(reach, cells):
        value = F.col(axis)
        around = around.withColumn(name, F.explode(F.sequence(cell(value - reach[axis], axis), cell(value + reach[axis], axis))))

    # The straight line through the globe that belongs to the radius along its surface.
    chord = F.lit(2 * EARTH_RADIUS_KM) * F.sin(F.lit(radius_km / (2 * EARTH_RADIUS_KM)))
    close = sum((F.col(a) - F.col(f"near.{a}")) ** 2 for a in "xyz") <= chord**2
    after = F.col("near.t") - F.col("t")
    sides = {"before": close & (after < 0) & (after >= -reach["t"]), "after": close & (after > 0) & (after <= reach["t"])}
    counts = [F.coalesce(F.sum(F.when(side, F.col("near.n"))), F.lit(0)).alias(f"n_{name}") for name, side in sides.items()]
    totals = [F.sum(F.when(side, F.col("near.speed"))).alias(f"sum_{name}") for name, side in sides.items()]
    found = around.join(speeds, cells, "left").groupBy(*own).agg(*counts, *totals)
    means = [F.try_divide(f"sum_{name}", f"n_{name}").alias(f"avg_speed_{name}") for name in sides]
    return found.select(*own, "n_before", "n_after", *means)
