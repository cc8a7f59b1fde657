"""Connected components of undirected graphs too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparktally.operators.common import checkpointed


def connected_components(edges: DataFrame, u: str = "u", v: str = "v") -> DataFrame:
    """``(vertex, component)`` of every vertex with an edge; a component is named by its smallest vertex.

    Alternates two steps until only stars are left.  The large star links the larger
    neighbours of each vertex to the smallest vertex it knows; the small star does
    so with the smaller ones.  Both keep the connectivity, and the number of rounds
    grows with the logarithm of the longest shortest path.  Each round is one
    aggregation and one join on the vertices, so no component is ever gathered in
    one task; null ends and self-loops give no edge.
    """
    links = checkpointed(edges.where(F.col(u).isNotNull() & F.col(v).isNotNull() & (F.col(u) != F.col(v)))
                         .select(F.greatest(u, v).alias("a"), F.least(u, v).alias("b")).distinct())
    while not _all_stars(links):
        both = links.union(links.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = (both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .distinct())
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(lowest, "a")
                 .select(F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                                           F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("link"))
                 .select("link.*").where("a != b").distinct())
        links = checkpointed(small)
    roots = links.select(F.col("b").alias("vertex"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("vertex"), F.col("b").alias("component")).union(roots)


def _all_stars(links: DataFrame) -> bool:
    """True if every vertex either has one link to a smaller vertex or is linked to by larger ones only."""
    roles = links.select("a", F.lit(1).alias("down")).union(links.select("b", F.lit(0)).distinct())
    return roles.groupBy("a").agg(F.sum("down").alias("down"), F.count(F.lit(1)).alias("n")).where("down > 0 AND n > 1").isEmpty()
