"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from recurra.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """links(a, b), undirected, to one row (node, component) for each node with a link;
    component is the smallest node that can be reached.

    Each round hands every node the smallest component among its neighbours, then follows that
    component's own component, which halves the remaining distance. The rounds end when no node
    changes. Every round starts from stored tables, so skewed joins can be split and a lost
    executor repeats one round at most."""
    both = stored(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).where("a <> b").distinct(), "links")
    labels = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("component")).withColumnRenamed("a", "node"), "components")
    while True:
        near = both.join(labels, both.b == labels.node).select(F.col("a").alias("node"), "component", F.lit(None).cast("long").alias("own"))
        own = labels.select("node", "component", F.col("component").alias("own"))
        lowest = stored(near.unionByName(own).groupBy("node").agg(F.min("component").alias("component"), F.max("own").alias("own")), "components")
        if lowest.where("component < own").isEmpty():
            return lowest.select("node", "component")
        onward = lowest.select(F.col("node").alias("component"), F.col("component").alias("further"))
        labels = stored(lowest.join(onward, "component").select("node", F.col("further").alias("component")), "components")
