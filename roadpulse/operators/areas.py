"""Areas where accidents crowd together: density clustering over positions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.operators.globe import PLACE, pairs_within


def accident_clusters(accidents: DataFrame, radius_km: float = 0.5, least: int = 10) -> DataFrame:
    """`dense` and `cluster_id` for every accident (line_no, latitude, longitude).

    An accident is dense if at least so many, itself included, lie within the
    radius. Dense ones that a chain of near dense ones joins are a cluster, named
    after its smallest line number; others belong to the first cluster with a
    dense accident near them, if any.

    Accidents at one position share everything but their line numbers, so
    positions are compared: a junction with many accidents is one of them.
    """
    spots = accidents.groupBy(*PLACE).agg(F.count("*").alias("n"), F.min("line_no").alias("first_line")).checkpoint()
    near = pairs_within(spots, spots, radius_km).select("place", "other")
    crowds = near.groupBy("place").agg((F.sum("other.n") >= least).alias("dense"))
    spots = crowds.select("place.*", "dense").checkpoint()
    dense = spots.where("dense").select(*PLACE, "first_line")
    links = pairs_within(dense, dense, radius_km).select(F.col("place.first_line").alias("a"), F.col("other.first_line").alias("b"))
    clusters = connected(links)
    named = dense.join(clusters, dense.first_line == clusters.node).select(*PLACE, "component")
    around = pairs_within(spots.where("NOT dense").select(*PLACE), named, radius_km)
    edge = around.groupBy("place").agg(F.min("other.component").alias("component")).select("place.*", "component")
    labels = spots.select(*PLACE, "dense").join(named.unionByName(edge), PLACE, "left")
    return accidents.select("line_no", *PLACE).join(labels, PLACE).select("line_no", *PLACE, "dense", F.col("component").alias("cluster_id"))


def connected(links: DataFrame) -> DataFrame:
    """(node, component) for a graph of links (a, b), each given in both directions; a component is named after its smallest node.

    In every round each node joins the smallest one that it is linked to, and
    whatever that one has joined. The joined nodes' links then go on as links of
    what they are part of, so the graph shrinks quickly, long chains too.
    """
    names = links.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()
    links = links.where("a != b").distinct().checkpoint()
    while not links.isEmpty():
        joined = links.groupBy(F.col("a").alias("part")).agg(F.least(F.min("b"), F.first("a")).alias("whole")).checkpoint()
        for _ in range(2):
            further = joined.select(F.col("part").alias("whole"), F.col("whole").alias("next"))
            joined = joined.join(further, "whole").select("part", F.col("next").alias("whole")).checkpoint()
        names = names.join(joined, names.component == joined.part, "left").select("node", F.coalesce("whole", "component").alias("component")).checkpoint()
        for end in ("a", "b"):
            links = links.join(joined.withColumnRenamed("part", end), end).drop(end).withColumnRenamed("whole", end)
        links = links.where("a != b").distinct().checkpoint()
    return names
