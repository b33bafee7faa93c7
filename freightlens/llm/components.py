"""Connected components of a graph of integer ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.session import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component``, its smallest id, for the ends of the edges ``a``, ``b``.

    Each round merges every vertex into the first one among itself and its neighbours and drops the
    edges that have become loops. For two rounds the smallest id is first, so any star is gone. In that order
    a chain of versions would get only one vertex shorter in a round, so from then on a hash decides, a new
    one in every round, and each about halves a chain.
    Edges with a null end are ignored.
    """
    checkpoint_root(edges.sparkSession)
    edges = edges.where("a <> b").select(F.col("a").cast("long"), F.col("b").cast("long"))
    edges = (edges.union(edges.select("b", "a")).distinct()
             .select(F.col("a").alias("id"), "a", "b").checkpoint())
    found = edges.select("id", F.col("a").alias("component")).distinct()
    edges = edges.select("a", "b")
    rounds = 0
    while not edges.isEmpty():
        rounds += 1
        # the hash of a single long is one-to-one, so it can stand for the vertex
        renamed = F.xxhash64 if rounds > 1 else F.col
        nearest = (edges.groupBy("a").agg(F.least(F.first("a"), F.min("b")).alias("first"))
                   .select("a", renamed("first").alias("to")).checkpoint())
        edges = (edges.join(nearest, "a").select(F.col("to").alias("a"), F.col("b").alias("end"))
                 .join(nearest.select(F.col("a").alias("end"), F.col("to").alias("b")), "end")
                 .where("a <> b").select("a", "b").distinct().checkpoint())
        found = (found.join(nearest, found["component"] == nearest["a"], "left")
                 .select("id", F.coalesce(F.col("to"), renamed("component")).alias("component"))).checkpoint()
    lowest = found.groupBy("component").agg(F.min("id").alias("lowest"))
    return found.join(lowest, "component").select("id", F.col("lowest").alias("component")).checkpoint()
