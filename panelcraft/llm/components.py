"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcraft.operators.store import write_and_read


def connected_components(edges: DataFrame) -> DataFrame:
    """Each node of ``edges`` (a, b; any direction, loops allowed) with the least node it can
    reach, as columns node and component.

    Every round each node takes the least label among its neighbours and then the label of that
    label, so labels travel ever further and few rounds are needed even for long chains. A
    round's labels are written to the shared folder, which keeps plans short and lets lost work
    restart from there. A node with very many edges is only ever a key of combining aggregates
    and of joins with one row per node.
    """
    spark = edges.sparkSession
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    both = write_and_read(spark, both, "component_edges")
    labels = write_and_read(spark, both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("m")).select(
        "node", F.least("node", "m").alias("component")), "component_labels")
    while True:
        near = both.join(labels.select(F.col("node").alias("b"), "component"), "b").groupBy(
            F.col("a").alias("node")).agg(F.min("component").alias("near"))
        moved = labels.join(near, "node").select("node", F.col("component").alias("was"), F.least("component", "near").alias("to"))
        beyond = labels.select(F.col("node").alias("to"), F.col("component").alias("then"))
        moved = moved.join(beyond, "to").select("node", "was", F.least("to", "then").alias("component"))
        moved = write_and_read(spark, moved, "component_labels")
        labels = moved.select("node", "component")
        if moved.where("component < was").isEmpty():
            return labels
