"""Connected components of an undirected edge table.

Minimum-label propagation with pointer jumping: every node starts with the
smallest id among itself and its neighbours, then repeatedly takes the
smallest label around it and jumps to its label's label.  Each round is two
joins and a grouped minimum (combined before the shuffle); the number of
rounds grows with the logarithm of the component diameter rather than the
diameter itself.  Rounds are checkpointed to the shared folder so the plan
never grows with the number of rounds, and only one count per round comes
back to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from likeness.workspace import cut_lineage

def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, component): component is the smallest node id it is linked to.

    Nodes without edges do not appear.
    """
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where(F.col("a") != F.col("b"))
    e = cut_lineage(e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = e.groupBy("a").agg(F.least(F.first("a"), F.min("b")).alias("label")).withColumnRenamed("a", "node")
    labels = cut_lineage(labels)
    while True:
        around = (
            e.join(labels.withColumnRenamed("node", "b").withColumnRenamed("label", "nb"), "b")
            .groupBy("a")
            .agg(F.min("nb").alias("m"))
            .withColumnRenamed("a", "node")
        )
        step = labels.join(around, "node", "left").select(
            "node", F.least("label", F.coalesce("m", "label")).alias("label")
        )
        hop = step.alias("x").join(step.alias("y"), F.col("x.label") == F.col("y.node")).select(
            F.col("x.node").alias("node"), F.least(F.col("x.label"), F.col("y.label")).alias("label")
        )
        hop = cut_lineage(hop)
        changed = hop.join(labels.withColumnRenamed("label", "old"), "node").where(
            F.col("label") != F.col("old")
        ).limit(1).count()
        labels = hop
        if changed == 0:
            return labels.withColumnRenamed("label", "component")


def component_sizes(components: DataFrame) -> DataFrame:
    """Add ``size``, the number of nodes in each component."""
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return components.join(sizes, "component")
