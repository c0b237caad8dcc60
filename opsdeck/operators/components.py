"""Connected components of an edge table, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsdeck.session import shared_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``edges`` (a, b: long) to one row per node that has an edge to another: node, root (the
    smallest node of its component; the root itself has a row too).

    Each round links every node's larger neighbours, then its smaller ones, to the
    smallest neighbour, until all nodes point at their root.  The number of
    rounds grows with the logarithm of the component size, not with its diameter.
    Nodes with very many neighbours are combined before the shuffle, and each
    round's edges are kept in the checkpoint folder.
    """
    shared_dir(edges.sparkSession)
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                         F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        larger = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"),
                                                              F.col("low").alias("b"))
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a")
        links = smaller.select(F.col("b").alias("a"), F.col("low").alias("b")) \
            .unionByName(lowest.select("a", F.col("low").alias("b"))) \
            .where("a <> b").distinct().checkpoint()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
