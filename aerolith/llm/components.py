"""Connected components of links between ids, by alternating star contractions.

Each round replaces links by links to the smallest known neighbour, so the number of links never
grows and chains shorten by a constant factor. Minima are combined before rows are
shuffled, and joins leave a hub with very many links for Spark to split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolith.llm.storage import stored


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Link every neighbour of an id to the smallest id around it: the larger neighbours, or the smaller and the id."""
    sides = edges.select("a", "b")
    if larger:
        sides = sides.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        sides = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = sides.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    joined = sides.join(least, "a")
    moved = joined.where(F.col("b") > F.col("a") if larger else F.col("b") != F.col("m")).select(F.col("b").alias("a"), "m")
    if not larger:
        moved = moved.unionAll(least.where("a != m"))
    return moved.where("a != m").select("a", F.col("m").alias("b")).distinct()


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id it is linked with) for every id in links ``a``-``b``.

    Links to oneself and repeated links do not matter; ids without links are not returned.
    """
    edges = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                   "links")
    state = None
    while True:
        edges = stored(_star(_star(edges, larger=True), larger=False), "stars")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionAll(
                edges.select("b", "b").distinct())
        state = now
