"""Undirected graphs as edge DataFrames, and triangle counting on them.

Edges are ``(u, v)`` rows.  Optional *key* columns split one DataFrame into
independent graphs (datasets) or subgraphs (colours, buckets, colour triples,
repetitions): every operator takes ``keys`` and never mixes rows of different
keys.

Exact triangle counting orients each edge from the endpoint of lower
``(degree, id)`` rank to the higher one.  Every vertex then has at most
sqrt(2m) forward neighbours, even a hub joined to a third of the graph, so the
forward adjacency arrays stay bounded.  A triangle x < y < z is found exactly
once, at its edge x -> y, as the element z of ``out(x) ∩ out(y)``.  Each edge
carries the forward list of its source, so the work grows with the sum of their
squared lengths, at most m * sqrt(2m).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparktally.functions.hashing import vertex_color
from sparktally.operators.common import join_one_row_results, materialize, skew_aware_join
from sparktally.operators.edge_blocks import parts_for, triangles_in_blocks

Keys = Sequence[str]


def canonical_edges(records: DataFrame, u: str = "u", v: str = "v", keys: Keys = ()) -> DataFrame:
    """Simple undirected graph of edge records: one ``(u, v)`` row per edge, u < v.

    Repeated and reversed records collapse; self-loops and records with a null
    end give no edge.
    """
    return (records
            .where(F.col(u).isNotNull() & F.col(v).isNotNull() & (F.col(u) != F.col(v)))
            .select(*keys, F.least(u, v).alias("u"), F.greatest(u, v).alias("v"))
            .distinct())


def edge_record_counts(records: DataFrame, u: str = "u", v: str = "v", keys: Keys = ()) -> DataFrame:
    """Record-level counts: all records, complete ones (both ends) and self-loops."""
    complete = F.col(u).isNotNull() & F.col(v).isNotNull()
    return records.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(complete).alias("n_complete"),
        F.count_if(complete & (F.col(u) == F.col(v))).alias("n_self_loops"))


def vertex_degrees(edges: DataFrame, keys: Keys = ()) -> DataFrame:
    """``(vertex, degree)`` of every vertex with an edge; partial aggregation absorbs hubs."""
    return (edges.select(*keys, F.explode(F.array("u", "v")).alias("vertex"))
            .groupBy(*keys, "vertex").agg(F.count(F.lit(1)).alias("degree")))


def degree_distribution(degrees: DataFrame, keys: Keys = ()) -> DataFrame:
    """Number of vertices at each degree."""
    return degrees.groupBy(*keys, "degree").agg(F.count(F.lit(1)).alias("n_vertices"))


def graph_size(edges: DataFrame, degrees: DataFrame, keys: Keys = ()) -> DataFrame:
    """n_vertices, n_edges and max_degree per graph (graphs without edges give no row)."""
    sizes = degrees.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_vertices"),
        F.expr("sum(degree) div 2").cast("long").alias("n_edges"),
        F.max("degree").alias("max_degree"))
    return sizes


def orient_edges(edges: DataFrame, degrees: DataFrame, keys: Keys = ()) -> DataFrame:
    """Direct every edge from its lower to its higher ``(degree, id)`` endpoint.

    Returns ``keys + (src, dst)`` plus any other columns of ``edges``.  The two
    lookups join on a vertex id; a hub's partition is split by adaptive
    skew-join handling while its single degree row is replicated.
    """
    extra = [c for c in edges.columns if c not in (*keys, "u", "v")]
    # A hub's degree row meets as many edge rows as its degree: hubs are spread over salts.
    # The degree table is read by both lookups and their hub checks, so it is kept.
    degrees = materialize(degrees)
    counts_u = degrees.select(*keys, F.col("vertex").alias("u"), "degree")
    counts_v = degrees.select(*keys, F.col("vertex").alias("v"), "degree")
    du = counts_u.withColumnRenamed("degree", "_du")
    dv = counts_v.withColumnRenamed("degree", "_dv")
    ranked = skew_aware_join(edges, du, [*keys, "u"], counts_u, "degree", ["u", "v"])
    ranked = skew_aware_join(ranked, dv, [*keys, "v"], counts_v, "degree", ["u", "v"])
    forward = (F.col("_du") < F.col("_dv")) | ((F.col("_du") == F.col("_dv")) & (F.col("u") < F.col("v")))
    return ranked.select(
        *keys,
        F.when(forward, F.col("u")).otherwise(F.col("v")).alias("src"),
        F.when(forward, F.col("v")).otherwise(F.col("u")).alias("dst"),
        *extra)


def prepared_graph(records: DataFrame, u: str = "u", v: str = "v", keys: Keys = ()):
    """``(edges, degrees, oriented)`` of the records, the canonical edges computed once.

    The edge table feeds the degree count and both endpoint lookups; it is
    materialized so the raw records are scanned and de-duplicated only once.
    """
    edges = materialize(canonical_edges(records, u, v, keys))
    degrees = vertex_degrees(edges, keys)
    return edges, degrees, orient_edges(edges, degrees, keys)


def oriented_graph(records: DataFrame, u: str = "u", v: str = "v", keys: Keys = ()) -> DataFrame:
    """Canonical edges of the records, oriented by degree rank: ``keys + (src, dst)``."""
    return prepared_graph(records, u, v, keys)[2]


def triangle_closures(oriented: DataFrame, keys: Keys = ()) -> DataFrame:
    """For each oriented edge src -> dst of each key's subgraph, the vertices that close a triangle.

    Returns ``keys + (src, dst, closers)`` where ``closers`` is
    ``out(src) ∩ out(dst)``; the triangle {src, dst, w} is reported only at
    this edge.  Edges that close nothing may be absent.  The subgraph of a key
    is its rows of ``oriented``; orientation must be one total vertex order.
    """
    # Read twice below (to list wedges and to close them): computed once.
    adjacency = materialize(oriented.groupBy(*keys, "src")
                            .agg(F.collect_list("dst").alias("out")))
    # A source needs two forward neighbours before any of its edges can close.
    wedges = (adjacency.where(F.size("out") >= 2)
              .select(*keys, "src", "out", F.explode("out").alias("dst")))
    target = adjacency.select(*keys, F.col("src").alias("dst"), F.col("out").alias("_out_dst"))
    # Every wedge ending at a hub meets the hub's (short) forward list: hubs are spread over salts.
    in_degrees = (adjacency.select(*keys, F.explode("out").alias("dst"))
                  .groupBy(*keys, "dst").agg(F.count(F.lit(1)).alias("_in")))
    return (skew_aware_join(wedges, target, [*keys, "dst"], in_degrees, "_in", ["src"])
            .select(*keys, "src", "dst", F.array_intersect("out", "_out_dst").alias("closers")))


def triangle_closing_values(oriented: DataFrame, value: str, keys: Keys = ()) -> DataFrame:
    """One row ``keys + (value)`` per triangle: the greatest ``value`` of its three edges."""
    found = triangle_closures(oriented, keys).select(*keys, "src", "dst", F.explode("closers").alias("_w"))
    for number, (a, b) in enumerate([("src", "dst"), ("src", "_w"), ("dst", "_w")]):
        side = oriented.select(*keys, F.col("src").alias(a), F.col("dst").alias(b), F.col(value).alias(f"_v{number}"))
        found = found.join(side, [*keys, a, b])
    return found.select(*keys, F.greatest("_v0", "_v1", "_v2").alias(value))


def triangle_counts(oriented: DataFrame, keys: Keys = (), closer_filter=None) -> DataFrame:
    """Triangles per key: ``keys + (n_triangles)``; keys without triangles may be absent.

    ``closer_filter(src, dst, w) -> Column`` optionally keeps only some triangles.
    """
    closures = triangle_closures(oriented, keys)
    closers = F.col("closers")
    if closer_filter is not None:
        closers = F.filter(closers, lambda w: closer_filter(F.col("src"), F.col("dst"), w))
    return (closures.groupBy(*keys)
            .agg(F.coalesce(F.sum(F.size(closers)), F.lit(0)).cast("long").alias("n_triangles")))


def total_triangles(oriented: DataFrame) -> DataFrame:
    """One row: the exact number of triangles of one graph (0 when empty)."""
    counts = triangle_counts(oriented)
    return counts.agg(F.coalesce(F.sum("n_triangles"), F.lit(0)).cast("long").alias("n_triangles"))


def vertex_triangle_counts(oriented: DataFrame, degrees: DataFrame, keys: Keys = ()) -> DataFrame:
    """Triangles through each vertex with an edge, zeros included."""
    closures = triangle_closures(oriented, keys)
    at_ends = closures.select(*keys, F.explode(F.array("src", "dst")).alias("vertex"),
                              F.size("closers").cast("long").alias("n"))
    at_closer = closures.select(*keys, F.explode("closers").alias("vertex"), F.lit(1).cast("long").alias("n"))
    zeros = degrees.select(*keys, "vertex", F.lit(0).cast("long").alias("n"))
    return (at_ends.unionByName(at_closer).unionByName(zeros)
            .groupBy(*keys, "vertex").agg(F.sum("n").cast("long").alias("n_triangles")))


# --- node colouring -----------------------------------------------------------------------

def vertices(records: DataFrame, u: str = "u", v: str = "v", keys: Keys = ()) -> DataFrame:
    """Every distinct non-null id of the records, self-loops and half-null rows included."""
    return (records.select(*keys, F.explode(F.array(u, v)).alias("vertex"))
            .where(F.col("vertex").isNotNull()).distinct())


def color_vertices(vertex_df: DataFrame, a, b, colors) -> DataFrame:
    """Add ``color`` = ((a*vertex + b) mod 8191) mod C to a vertex table."""
    return vertex_df.withColumn("color", vertex_color(F.col("vertex"), a, b, colors))


def monochromatic_edges(edges: DataFrame, a, b, colors, keys: Keys = (),
                        u: str = "u", v: str = "v") -> DataFrame:
    """Edges whose two ends share a colour, with that colour as ``color``."""
    hu = vertex_color(F.col(u), a, b, colors)
    hv = vertex_color(F.col(v), a, b, colors)
    return (edges.withColumn("_hu", hu).withColumn("_hv", hv)
            .where(F.col("_hu") == F.col("_hv"))
            .select(*keys, F.col("_hu").alias("color"), *[c for c in edges.columns if c not in keys])
            )


def color_range(spark, colors: int) -> DataFrame:
    """The colour dimension 0 .. C-1, used to report empty colours as zeros."""
    return spark.range(colors).select(F.col("id").cast("int").alias("color"))


def triangles_per_color(oriented: DataFrame, a, b, colors: int, keys: Keys = ()) -> DataFrame:
    """Triangles whose three vertices share colour c, per colour (absent colours have none).

    Only monochromatic edges survive, and a triangle of them is single-coloured,
    so the count runs on the sparsified graph with ``color`` as the key.
    """
    mono = monochromatic_edges(oriented, a, b, colors, keys, u="src", v="dst")
    return triangle_counts(mono, (*keys, "color"))


def estimates_per_repetition(oriented: DataFrame, reps: Column, colors, keys: Keys = ()) -> DataFrame:
    """Single-colour triangles for several colourings at once: ``keys + (rep, n_triangles)``.

    ``reps`` is an array of ``struct(rep, a, b)`` (a column, so it may differ per
    row of a runs table).  Each edge is replicated only to the repetitions under
    which it is monochromatic, so the work is about R/C times the graph.
    """
    def mono(s):
        return (vertex_color(F.col("src"), s["a"], s["b"], colors)
                == vertex_color(F.col("dst"), s["a"], s["b"], colors))
    exploded = (oriented
                .select(*keys, "src", "dst", F.explode(F.filter(reps, mono)).alias("_r"))
                .select(*keys, F.col("_r.rep").alias("rep"), "src", "dst"))
    return triangle_counts(exploded, (*keys, "rep"))


# --- colour triples ----------------------------------------------------------------------

def color_triple_edges(edges: DataFrame, a, b, colors: int, keys: Keys = (),
                       u: str = "u", v: str = "v") -> DataFrame:
    """Replicate every edge to the C sorted colour triples (h(u), h(v), i), i in [0, C).

    Returns ``keys + (c1, c2, c3) + edge columns``; an edge's C triples are distinct.
    """
    hu = vertex_color(F.col(u), a, b, colors)
    hv = vertex_color(F.col(v), a, b, colors)
    triple = F.array_sort(F.array(hu, hv, F.col("_i")))
    rest = [c for c in edges.columns if c not in keys]
    return (edges.select("*", F.explode(F.sequence(F.lit(0), F.lit(colors - 1))).alias("_i"))
            .withColumn("_t", triple)
            .select(*keys, F.col("_t")[0].alias("c1"), F.col("_t")[1].alias("c2"),
                    F.col("_t")[2].alias("c3"), *rest))


def color_triples(spark, colors: int) -> DataFrame:
    """All sorted triples c1 <= c2 <= c3 over [0, C): C(C+1)(C+2)/6 rows."""
    last = F.lit(colors - 1)
    return (spark.range(1)
            .select(F.explode(F.sequence(F.lit(0), last)).alias("c1"))
            .select("c1", F.explode(F.sequence(F.col("c1"), last)).alias("c2"))
            .select("c1", "c2", F.explode(F.sequence(F.col("c2"), last)).alias("c3"))
            .select(*[F.col(c).cast("int").alias(c) for c in ("c1", "c2", "c3")]))


def triangles_per_color_triple(oriented: DataFrame, a, b, colors: int, keys: Keys = ()) -> DataFrame:
    """Triangles per sorted colour triple, counted inside each triple's replicated subgraph.

    All three edges of a triangle reach the triple of its sorted vertex colours,
    so counting, in each triple's subgraph, only the triangles whose colours sort
    to that triple finds every triangle exactly once, for any a, b and C.
    """
    replicated = color_triple_edges(oriented, a, b, colors, keys, u="src", v="dst")

    def own_triple(src, dst, w):
        sorted_colors = F.array_sort(F.array(vertex_color(src, a, b, colors),
                                             vertex_color(dst, a, b, colors),
                                             vertex_color(w, a, b, colors)))
        return sorted_colors == F.array(F.col("c1"), F.col("c2"), F.col("c3"))
    return triangle_counts(replicated, (*keys, "c1", "c2", "c3"), closer_filter=own_triple)


# --- random edge buckets -----------------------------------------------------------------

def triangles_per_edge_bucket(oriented: DataFrame, bucket: Column, keys: Keys = ()) -> DataFrame:
    """Triangles whose three edges share a bucket, per bucket.

    ``bucket`` must be a function of the undirected edge alone (compute it on
    the canonical ``least``/``greatest`` pair) so repeated records agree.
    """
    return triangle_counts(oriented.withColumn("bucket", bucket), (*keys, "bucket"))


# --- one-row summaries of a single graph -------------------------------------------------

def summary(records: DataFrame, u: str = "u", v: str = "v") -> DataFrame:
    """One row: n_vertices (with an edge), n_edges, max_degree (0 without edges), n_triangles."""
    edges = materialize(canonical_edges(records, u, v))
    degrees = vertex_degrees(edges)
    sizes = degrees.agg(F.count(F.lit(1)).alias("n_vertices"),
                        F.coalesce(F.expr("sum(degree) div 2"), F.lit(0)).cast("long").alias("n_edges"),
                        F.coalesce(F.max("degree"), F.lit(0)).cast("long").alias("max_degree"))
    found = triangles_in_blocks(edges.withColumn("bucket", F.lit(0)), parts_for(edges.count()))
    return join_one_row_results(sizes, found.agg(F.coalesce(F.sum("n_triangles"), F.lit(0)).cast("long").alias("n_triangles")))


def node_color_estimate(oriented: DataFrame, a, b, colors: int) -> DataFrame:
    """One row: ``estimate`` = C^2 x the triangles whose vertices share one colour."""
    counts = triangles_per_color(oriented, a, b, colors)
    return counts.agg((F.lit(colors * colors) * F.coalesce(F.sum("n_triangles"), F.lit(0)))
                      .cast("long").alias("estimate"))


def edge_partition_estimate(edges: DataFrame, colors: int, seed: int) -> DataFrame:
    """One row: ``estimate`` = C^2 x the triangles whose edges share one seeded random bucket.

    ``edges`` has one row ``src, dst`` for each edge, in either direction.
    """
    from sparktally.functions.hashing import edge_bucket
    edges = materialize(edges.select(F.least("src", "dst").alias("u"), F.greatest("src", "dst").alias("v")))
    bucketed = edges.withColumn("bucket", edge_bucket(F.col("u"), F.col("v"), seed, colors))
    counts = triangles_in_blocks(bucketed, parts_for(edges.count() // colors))
    return counts.agg((F.lit(colors * colors) * F.coalesce(F.sum("n_triangles"), F.lit(0)))
                      .cast("long").alias("estimate"))


def triangles_per_group(oriented: DataFrame, keys: Keys) -> DataFrame:
    """Triangles counted separately inside each key's subgraph (see :func:`triangle_counts`)."""
    return triangle_counts(oriented, keys)
