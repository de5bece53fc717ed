"""Connected components of a large graph, by repeated linking to the least neighbour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.stored import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) of every end of ``links`` (a, b); a component is named by its least id.

    Each round every vertex points its larger neighbours, then its smaller ones, at the least
    vertex it knows.  That turns any component into a star in about log(size) rounds.  Rounds
    are written to the session's checkpoint folder.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct())
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u > v").distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u")
        new = stored(small.select("u", F.col("m").alias("v")).union(
            small.select(F.col("v").alias("u"), F.col("m").alias("v"))).where("u > v").distinct())
        state = lambda e: e.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state(new) == state(edges):
            break
        edges = new
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).union(edges.select("v", "v").distinct())
