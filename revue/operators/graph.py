"""Connected components of a bipartite graph (nodes linked through shared ``via`` values).

Every node starts labelled with its own id.  In each round a ``via`` value
takes the smallest label of its nodes, every label takes the smallest one
that any of its nodes meets there, and then every node jumps to the label of
the node that its label names.  Whole groups merge at once and jumps double in length, so the
rounds grow with the logarithm of the longest chain.  A round is joins and aggregations that combine map-side: a
``via`` value shared by a large share of the nodes is one partial minimum per
task.  Labels are checkpointed to the shared folder each round to cut
lineage, and the loop ends when no label meets a smaller one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revue.session import ensure_checkpoint_dir


def connected_components(nodes: DataFrame, edges: DataFrame, node: str = "id", via: str = "via") -> DataFrame:
    """``node, component``: component is the smallest node id of the node's connected component."""
    ensure_checkpoint_dir(nodes.sparkSession)
    links = edges.select(node, via).distinct().checkpoint()
    labels = nodes.select(node).distinct().select(node, F.col(node).alias("component")).checkpoint()
    while True:
        met = links.join(labels, node)
        via_min = met.groupBy(via).agg(F.min("component").alias("least"))
        took = met.join(via_min, via).groupBy("component").agg(F.min("least").alias("least"))
        took = took.where(F.col("least") < F.col("component")).checkpoint()
        if took.isEmpty():
            return labels
        labels = labels.join(took, "component", "left").select(
            node, F.coalesce("least", "component").alias("component")
        ).checkpoint()
        further = labels.select(F.col(node).alias("component"), F.col("component").alias("jump"))
        labels = labels.join(further, "component").select(node, F.col("jump").alias("component")).checkpoint()
