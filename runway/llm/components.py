"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runway.session import written


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns ``a`` and ``b``).

    The component is its smallest node. Each round every node takes the smallest label among its
    neighbours and then the label of that label, so labels cross long chains in few rounds. Labels
    are combined before the shuffle, so a hub costs one row per task.
    """
    edges = written(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
                    .filter("a <> b").distinct(), "links")
    labels = written(edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near"))
                     .select("node", F.least("node", "near").alias("component")), "labels")
    while True:
        heard = (edges.join(labels, edges["b"] == labels["node"]).groupBy(F.col("a").alias("node"))
                 .agg(F.min("component").alias("heard")))
        taken = written(labels.join(heard, "node").select(
            "node", F.col("component").alias("before"), F.least("component", "heard").alias("component")), "labels")
        parents = taken.select(F.col("node").alias("parent"), F.col("component").alias("above"))
        after = written(taken.join(parents, taken["component"] == parents["parent"])
                        .select("node", "before", F.col("above").alias("component")), "labels")
        labels = after.select("node", "component")
        if after.filter("before <> component").isEmpty():
            return labels
