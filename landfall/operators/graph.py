"""Connected components of a bipartite graph, as iterated joins.

Nodes of one kind (say admission numbers) are linked through nodes of the
other kind (service numbers) they share.  Every node starts labelled with
itself; each round lowers a node's label to the least label reachable
through one shared link, then jumps each label to its own label's label,
which halves path lengths.  Rounds repeat until no label changes.  The
label table is checkpointed each round (to the session's checkpoint
folder), so plans stay small and a lost executor recomputes one round only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def min_label_components(edges: DataFrame, node: str, via: str) -> DataFrame:
    """``node, label``: each node's label is the least node of its component.

    ``edges`` holds (``node``, ``via``) pairs; nodes without a ``via`` are
    their own component.  Labels compare as the column's natural order.
    """
    edges = edges.select(node, via).distinct()
    linked = edges.where(F.col(via).isNotNull()).checkpoint()
    labels = edges.select(node).distinct().withColumn("label", F.col(node)).checkpoint()
    while True:
        via_label = (
            linked.join(labels, node)
            .groupBy(via)
            .agg(F.min("label").alias("_via_label"))
            # Read from storage, a widely shared ``via`` can be split over tasks.
            .checkpoint()
        )
        reach = (
            linked.join(via_label, via)
            .groupBy(node)
            .agg(F.min("_via_label").alias("_reach"))
        )
        lowered = labels.join(reach, node, "left").select(
            node, F.least("label", F.coalesce("_reach", "label")).alias("label")
        )
        parents = lowered.select(F.col(node).alias("label"), F.col("label").alias("_parent"))
        jumped = lowered.join(parents, "label", "left").select(
            node, F.least("label", F.coalesce("_parent", "label")).alias("label")
        ).checkpoint()
        changed = jumped.join(labels.withColumnRenamed("label", "_old"), node).where(
            F.col("label") != F.col("_old")
        )
        labels = jumped
        if changed.isEmpty():
            return labels
