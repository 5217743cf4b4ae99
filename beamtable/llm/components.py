"""Connected components of a graph of links, as repeated joins and groupings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beamtable.llm.checkpoints import checkpoint


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest connected node, for every node of ``links`` (``src``, ``dst``).

    Each round first links every node's larger neighbours to its smallest one, then its smaller
    neighbours, until only stars around the smallest nodes remain; chains shrink by half or more
    each round.  Rounds keep their links in the checkpoint folder.
    """
    larger, smaller = F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("to")
    edges = checkpoint(links.where("src <> dst").select(larger, smaller).distinct())
    state = _state(edges)
    while state[0]:
        both = edges.unionByName(edges.select(F.col("to").alias("node"), F.col("node").alias("to")))
        least = both.groupBy("node").agg(F.min("to").alias("least"))
        least = least.select("node", F.least("node", "least").alias("least"))
        # Links from a node to its larger neighbours move to its smallest neighbour.
        edges = edges.join(least.withColumnRenamed("node", "to"), "to").select("node", F.col("least").alias("to"))
        edges = edges.where("node <> to").distinct()
        # All remaining smaller neighbours of a node, and the node itself, go to the smallest of them.
        least = edges.groupBy("node").agg(F.min("to").alias("least"))
        moved = edges.join(least, "node")
        edges = moved.select(F.col("to").alias("node"), F.col("least").alias("to")).unionByName(
            least.select("node", F.col("least").alias("to"))
        )
        edges = checkpoint(edges.where("node <> to").distinct())
        before, state = state, _state(edges)
        if state == before:
            break
    return edges.select("node", F.col("to").alias("component"))


def _state(edges: DataFrame) -> tuple:
    row = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
    return row[0], row[1]
