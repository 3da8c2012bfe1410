"""Connected components of nodes that share group keys (a bipartite node-key graph).

Min-label propagation with pointer shortcuts: each round every key takes the
smallest label of its nodes, every node the smallest label of its keys, and
then every node jumps to its label's label.  Labels only decrease and end as
the smallest node of each component.  No pair of nodes is ever formed, so a
key shared by a large share of all nodes costs one partially aggregated row
per task.  The labels are written to the shared folder every round, which also
tells Spark their true size for the joins of the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartwise.session import staged


def connected_components(membership: DataFrame, node: str = "node", key: str = "key") -> DataFrame:
    """``node``, ``component`` (smallest node of its component) and ``size`` for every node.

    ``membership`` holds (node, key) rows; nodes sharing a key are linked.  Runs until no label
    changes, however long the chains are.
    """
    m = membership.select(F.col(node).alias("node"), F.col(key).alias("key")).filter(
        F.col("node").isNotNull()
    ).distinct()
    m = staged(m, "memberships")
    labels = staged(m.select("node").distinct().withColumn("label", F.col("node")), "labels")
    edges = m.filter(F.col("key").isNotNull())
    changed = True
    while changed:
        key_min = edges.join(labels, "node").groupBy("key").agg(F.min("label").alias("klabel"))
        near = edges.join(key_min, "key").groupBy("node").agg(F.min("klabel").alias("near"))
        # What a node learns also goes to the node its label names, so whole groups merge at once.
        cand = near.join(labels, "node").select(
            F.explode(F.array("node", "label")).alias("node"), "near"
        ).groupBy("node").agg(F.min("near").alias("cand"))
        step = labels.join(cand, "node", "left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("cand"), F.col("label"))).alias("label")
        )
        hop = step.select(F.col("node").alias("_via"), F.col("label").alias("_via_label"))
        jumped = staged(step.join(hop, step["label"] == hop["_via"], "left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("_via_label"), F.col("label"))).alias("label")
        ), "labels")
        changed = not jumped.join(labels.withColumnRenamed("label", "_old"), "node").filter(
            F.col("label") != F.col("_old")
        ).isEmpty()
        labels = jumped
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select("node", F.col("label").alias("component"), "size")
