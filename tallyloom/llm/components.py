"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.runtime import materialize


def _large_star(links: DataFrame) -> DataFrame:
    """Hang each node's larger neighbours on its smallest one (or itself)."""
    both = links.union(links.select("b", "a")).toDF("a", "b")
    lowest = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    return both.join(lowest, "a").where("b > a").select("b", "low").toDF("a", "b").distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Hang each node's smaller neighbours, and the node, on the smallest one."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    lowest = down.groupBy("a").agg(F.min("b").alias("low"))
    moved = down.join(lowest, "a").where("b != low").select("b", "low")
    return moved.union(lowest).toDF("a", "b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node in ``links`` (a, b): the smallest node it can reach.

    Alternates two steps that pull nodes towards the smallest one they know,
    until nothing changes; the number of rounds grows with the logarithm of the
    longest chain.  No step holds a component in one place.
    """
    links = materialize(links.where("a != b").distinct())
    state = None
    while True:
        links = materialize(_small_star(_large_star(links)))
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = links.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("component"))
    return links.toDF("node", "component").union(roots)
