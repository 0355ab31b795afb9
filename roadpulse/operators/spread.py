"""Paths along which congestion spreads from sensor to sensor, found as frequent sequences."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.operators.globe import PLACE, nearest
from roadpulse.operators.history import congestion_episodes
from roadpulse.operators.locations import located

HOUR = 3_600_000_000


def spread_paths(readings: DataFrame, neighbours: int = 5, hours: int = 1, min_days: int = 3) -> DataFrame:
    """(path, locations, days) of every chain of locations that congestion ran along on at least `min_days` days.

    Congestion spreads from an episode to a later one that starts at one of the
    nearest locations within so many hours. A path names its locations by their
    smallest line numbers; its days are those on which its first episode began.

    A path can't be more frequent than its beginning. So only frequent paths are
    made longer, by one location in each round, until none is left.
    """
    rows = located(readings).where("reading_ts IS NOT NULL")
    places = rows.groupBy(*PLACE).agg(F.min("line_no").alias("location")).checkpoint()
    near = nearest(places, places, neighbours, ties=["location"]).select(F.col("place.location").alias("location"), F.col("other.location").alias("next_location"))
    episodes = congestion_episodes(readings).join(places, PLACE).select(
        "location", F.col("start_line_no").alias("episode"), F.unix_micros("start_ts").alias("t"), F.to_date("start_ts").alias("day")
    )
    episodes = episodes.checkpoint()
    reach = hours * HOUR
    # A later episode starts in the same stretch of time or in the next one.
    stretch = F.floor(F.col("t") / reach)
    sources = episodes.join(near, "location").withColumn("stretch", F.explode(F.array(stretch, stretch + 1)))
    targets = episodes.select(F.col("location").alias("next_location"), F.col("episode").alias("next_episode"), F.col("t").alias("next_t"), stretch.alias("stretch"))
    later = (F.col("next_t") > F.col("t")) & (F.col("next_t") <= F.col("t") + reach)
    links = sources.join(targets, ["next_location", "stretch"]).where(later).select("location", "episode", "day", "next_location", "next_episode").checkpoint()

    runs = links.select(F.array("location", "next_location").alias("path"), "day", F.col("next_episode").alias("episode")).distinct()
    steps = links.select("episode", "next_location", "next_episode")
    found = []
    while True:
        runs = runs.checkpoint()
        frequent = runs.groupBy("path").agg(F.count_distinct("day").alias("days")).where(F.col("days") >= min_days).checkpoint()
        found.append(frequent)
        if frequent.isEmpty():
            break
        longer = runs.join(frequent, "path", "left_semi").join(steps, "episode").where(~F.array_contains("path", F.col("next_location")))
        runs = longer.select(F.concat("path", F.array("next_location")).alias("path"), "day", F.col("next_episode").alias("episode")).distinct()
    paths = functools.reduce(DataFrame.unionByName, found)
    return paths.select(F.array_join(F.col("path").cast("array<string>"), ">").alias("path"), F.size("path").alias("locations"), "days")
