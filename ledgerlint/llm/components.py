"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlint.llm.tables import written


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b); root is its component's smallest node.

    Each round takes the smallest label among a node's neighbours and then the
    label of that label, so the rounds grow with the logarithm of the longest
    chain.  Labels stay in tables; a node with very many edges is one grouped
    minimum.
    """
    both = edges.select("a", "b").union(edges.select("b", "a")).distinct()
    both = written(both, "component-edges")
    labels = written(both.groupBy(F.col("a").alias("node")).agg(F.least("a", F.min("b")).alias("root")), "components")
    while True:
        near = both.join(labels.select(F.col("node").alias("b"), "root"), "b").groupBy(F.col("a").alias("node"))
        lower = near.agg(F.min("root").alias("near")).join(labels, "node")
        lower = lower.select("node", F.col("root").alias("old"), F.least("near", "root").alias("to"))
        jump = labels.select(F.col("node").alias("to"), F.col("root").alias("further"))
        moved = lower.join(jump, "to").select("node", "old", F.least("to", "further").alias("root"))
        moved = written(moved, "components")
        labels = moved.select("node", "root")
        if moved.where("old <> root").isEmpty():
            return labels
