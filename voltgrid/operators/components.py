"""Connected components of a graph in Spark, by label propagation with shortcuts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltgrid.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); a component is named by its smallest node.

    Each pass gives a node the smallest label around it and then that label's
    own label, so the passes needed grow with the logarithm of the longest
    path.  Nodes, edges and labels stay in Spark; only a count of changes
    reaches the driver: labels are joined by merging, as they grow with the
    graph and a broadcast would collect them in every pass.  Edges with a null
    end are ignored.
    """
    spark = edges.sparkSession
    edges = edges.filter("a is not null and b is not null and a != b")
    both = materialize(edges.select("a", "b").union(edges.select("b", "a")).distinct(), spark)
    labels = materialize(both.groupBy("a").agg(F.min("b").alias("least"))
                         .select(F.col("a").alias("node"), F.least("a", "least").alias("component")), spark)
    while True:
        around = (both.hint("merge").join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("component").alias("near"))
                  .select(F.col("a").alias("node"), "near"))
        nearer = labels.hint("merge").join(around, "node").select("node", F.col("component").alias("old"), F.least("component", "near").alias("label"))
        roots = labels.select(F.col("node").alias("label"), F.col("component").alias("root"))
        moved = materialize(nearer.hint("merge").join(roots, "label", "left").select(
            "node", "old", F.least("label", F.coalesce("root", "label")).alias("component")), spark)
        labels = moved.select("node", "component")
        if not moved.filter("old != component").limit(1).count():
            return labels
