"""Truss decomposition: how tightly each edge of a graph is bound by triangles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparktally.operators.common import broadcast_if_small, checkpointed
from sparktally.operators.graph import triangle_closures

SIDES = [("a", "b"), ("a", "c"), ("b", "c")]


def truss_numbers(edges: DataFrame, oriented: DataFrame) -> DataFrame:
    """``(u, v, truss)`` of every edge of a simple graph.

    ``truss`` is the largest k for which the edge lies in a set of edges that each form
    k - 2 triangles within the set.  ``oriented`` has the same edges, directed.

    Every edge starts with its number of triangles.  A triangle supports an edge as far as
    the weaker of its other two edges goes, so an edge keeps the largest h for which h
    triangles support it by h or more.  Repeated until nothing changes, this gives
    truss - 2.  Edges only ever look at their own triangles, so all of them move at once,
    instead of one edge being peeled after another.
    """
    corners = triangle_closures(oriented).select("src", "dst", F.explode("closers").alias("w"))
    triangles = checkpointed(corners.select(F.array_sort(F.array("src", "dst", "w")).alias("t"))
                             .select(*[F.col("t")[i].alias(name) for i, name in enumerate("abc")]))
    support = checkpointed(triangles.select(F.explode(F.array(*[F.struct(F.col(x).alias("u"), F.col(y).alias("v")) for x, y in SIDES])).alias("e"))
                           .groupBy("e.u", "e.v").agg(F.count(F.lit(1)).alias("h")))
    total = _total(support)
    while True:
        support = checkpointed(_weakened(triangles, support))
        before, total = total, _total(support)
        if total == before:
            break
    return (edges.select("u", "v").join(support, ["u", "v"], "left")
            .select("u", "v", (F.coalesce("h", F.lit(0)) + 2).cast("int").alias("truss")))


def _total(support: DataFrame) -> int:
    return support.agg(F.sum("h")).first()[0] or 0


def _weakened(triangles: DataFrame, support: DataFrame) -> DataFrame:
    """The support that each edge's triangles still give it, by the support of their other edges."""
    known = broadcast_if_small(support)
    for x, y in SIDES:
        triangles = triangles.join(known.toDF(x, y, f"{x}{y}"), [x, y])
    least = lambda *others: F.least(*others).alias("h")
    given = triangles.select(F.explode(F.array(
        F.struct(F.col("a").alias("u"), F.col("b").alias("v"), least("ac", "bc")),
        F.struct(F.col("a").alias("u"), F.col("c").alias("v"), least("ab", "bc")),
        F.struct(F.col("b").alias("u"), F.col("c").alias("v"), least("ab", "ac")))).alias("e"))
    # Counted by value first, so an edge of many triangles has few rows.
    counts = given.groupBy("e.u", "e.v", "e.h").agg(F.count(F.lit(1)).alias("n"))
    reached = F.sum("n").over(Window.partitionBy("u", "v").orderBy(F.desc("h")))
    return counts.withColumn("reached", reached).groupBy("u", "v").agg(F.max(F.least("h", "reached")).alias("h"))
