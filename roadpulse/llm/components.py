"""Connected components of a graph that only Spark holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links` (columns a and b, both long, not null).

    A component is named by its smallest node. Two steps alternate until
    nothing changes: every node hands its larger neighbours to its smallest
    one, then its smaller neighbours and itself. Each halves the distances, so
    long chains take few rounds. Minima are combined before the shuffle, and the
    joins that hand them out can be split when one node has most of the links.
    """
    star = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct().checkpoint()
    before = None
    while (now := _digest(star)) != before:
        before = now
        both = star.unionByName(star.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        star = small.unionByName(least.select("a", F.col("m").alias("b"))).distinct().checkpoint()
    centres = star.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return star.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(centres)


def _digest(links: DataFrame) -> tuple:
    """The number of links and a sum over their hashes: equal for equal sets of links."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
