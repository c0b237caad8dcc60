"""Recursive expansion over edge tables.

Each level is one equi-join of the open paths' last node with the edge
table; lineage is cut with ``checkpoint()`` every level, because each level
reads the previous one and a long recursion would otherwise build an
ever-deeper plan.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsdeck.session import shared_dir


def hierarchy(nodes: DataFrame, edges: DataFrame, *, node_col: str = "node",
              parent_col: str = "parent", child_col: str = "child") -> DataFrame:
    """Descend from every node that is nobody's child.  One row per path:
    node, its parent on the path, level (0 for roots) and the path from the
    root.  A step back onto the path is not taken, so cycles end."""
    spark = nodes.sparkSession
    shared_dir(spark)
    e = edges.select(F.col(parent_col).alias("_p"), F.col(child_col).alias("_c")).distinct()
    roots = nodes.select(F.col(node_col).alias("node")).distinct() \
        .join(e.select(F.col("_c").alias("node")), "node", "left_anti")
    frontier = roots.select("node", F.lit(None).cast(nodes.schema[node_col].dataType)
                            .alias("parent"), F.lit(0).alias("level"),
                            F.array("node").alias("path"))
    out = frontier
    for level in count(1):
        step = frontier.join(e, frontier.node == e._p).where(
            ~F.array_contains("path", F.col("_c"))).select(
            F.col("_c").alias("node"), F.col("node").alias("parent"),
            F.lit(level).alias("level"), F.concat("path", F.array("_c")).alias("path"))
        step = step.checkpoint()
        if step.isEmpty():
            break
        out = out.unionByName(step)
        frontier = step
    return out
