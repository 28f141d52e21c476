"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskline.session import ensure_checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); a component is named for its smallest node.

    Each round gives a node the smallest label around it, and then the smallest
    that any node of that label has met, so that groups merge whole and long
    chains need few rounds.  Labels are checkpointed every round.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    both = edges.select("a", "b").union(edges.select(F.col("b"), F.col("a"))).where("a <> b").distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
    labels = labels.select("node", F.least("node", "component").alias("component")).checkpoint()
    while True:
        around = (both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("component").alias("near")))
        nearer = (labels.join(around, labels["node"] == around["a"])
                  .select("node", "component", F.least("component", "near").alias("low")))
        # A label follows the smallest one that any of its nodes has met, so whole groups move at once.
        parents = (nearer.select(F.explode(F.array("node", "component")).alias("parent"), F.col("low").alias("above"))
                   .groupBy("parent").agg(F.min("above").alias("above")))
        moved = (nearer.join(parents, nearer["low"] == parents["parent"], "left")
                 .select("node", F.least("low", F.coalesce("above", "low")).alias("next"), "component").checkpoint())
        labels = moved.select("node", F.col("next").alias("component"))
        if moved.where("next <> component").isEmpty():
            return labels
