"""Triangle statistics of the friendship graph in ``social_edges(edge_id, u, v, added_at)``.

The graph is the simple undirected graph of the records (see
:func:`sparktally.operators.graph.canonical_edges`).  Colour-based methods use
h(x) = ((a*x + b) mod 8191) mod C with the defaults below; the random edge
buckets are seeded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparktally.operators import graph as G
from sparktally.operators.common import join_one_row_results, materialize
from sparktally.operators.truss import truss_numbers
from sparktally.sources.tables import read_table

# Default colouring: coefficients a, b of the colour hash and the number of colours C.
DEFAULT_A = 1237
DEFAULT_B = 4321
DEFAULT_COLORS = 4
# Default seed of the random edge buckets.
DEFAULT_SEED = 42
# Coefficient pairs (a, b) of the five node-colouring repetitions, rep 0 to 4.
REPETITION_COEFFICIENTS = [(1237, 4321), (77, 5), (4000, 8190), (1, 0), (8190, 8190)]


def social_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "social_edges").select("u", "v")


def _oriented(spark, tables_dir) -> DataFrame:
    return G.oriented_graph(social_records(spark, tables_dir))


def canonical_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One ``(u, v)`` row per distinct undirected edge, u < v."""
    return G.canonical_edges(social_records(spark, tables_dir))


def edge_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """n_records, n_complete, n_self_loops and n_edges (distinct edges) in one aggregation."""
    r = social_records(spark, tables_dir)
    complete = F.col("u").isNotNull() & F.col("v").isNotNull()
    is_edge = complete & (F.col("u") != F.col("v"))
    return r.agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(complete).alias("n_complete"),
        F.count_if(complete & (F.col("u") == F.col("v"))).alias("n_self_loops"),
        F.count_distinct(F.when(is_edge, F.least("u", "v")),
                         F.when(is_edge, F.greatest("u", "v"))).alias("n_edges"))


def vertex_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``vertex, degree`` of every vertex with an edge."""
    return G.vertex_degrees(canonical_edges(spark, tables_dir))


def degree_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``degree, n_vertices``."""
    return G.degree_distribution(vertex_degrees(spark, tables_dir))


def triangle_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: the exact number of triangles."""
    return G.total_triangles(_oriented(spark, tables_dir))


def vertex_triangle_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``vertex, n_triangles`` for every vertex with an edge."""
    _, degrees, oriented = G.prepared_graph(social_records(spark, tables_dir))
    return G.vertex_triangle_counts(oriented, degrees)


def edge_truss_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``u, v, truss`` of every edge: how tightly knit the closest group is that it belongs to."""
    edges, _, oriented = G.prepared_graph(social_records(spark, tables_dir))
    return truss_numbers(edges, oriented)


def local_clustering(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vertex with an edge: degree, triangles through it and the share of its
    neighbour pairs that are joined (null below degree 2)."""
    _, degrees, oriented = G.prepared_graph(social_records(spark, tables_dir))
    tri = G.vertex_triangle_counts(oriented, degrees)
    pairs = F.col("degree") * (F.col("degree") - 1) / 2
    return (degrees.join(tri, "vertex")
            .select("vertex", "degree", "n_triangles",
                    F.when(F.col("degree") >= 2, F.col("n_triangles") / pairs).alias("clustering")))


def transitivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vertices, edges, wedges, triangles and 3 * triangles / wedges."""
    _, degrees, oriented = G.prepared_graph(social_records(spark, tables_dir))
    sizes = degrees.agg(
        F.count(F.lit(1)).alias("n_vertices"),
        F.coalesce(F.expr("sum(degree) div 2"), F.lit(0)).cast("long").alias("n_edges"),
        # Exact integer arithmetic: wedge counts exceed the 2^53 range of doubles on large graphs.
        F.coalesce(F.expr("sum(degree * (degree - 1) div 2)"), F.lit(0)).cast("long").alias("n_wedges"))
    out = join_one_row_results(sizes, G.total_triangles(oriented))
    return out.select("n_vertices", "n_edges", "n_wedges", "n_triangles",
                      F.try_divide(3.0 * F.col("n_triangles"), F.col("n_wedges").cast("double"))
                      .alias("transitivity"))


def social_graph_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month in which an edge first appears: new edges, triangles that close, and the totals so far."""
    records = read_table(spark, tables_dir, "social_edges")
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds(F.min("added_at")) / 86400).cast("int"))  # in UTC
    month = F.trunc(day, "month").alias("month")
    edges = materialize(records.where(F.col("u") != F.col("v"))
                        .groupBy(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).agg(month))
    closing = G.triangle_closing_values(G.orient_edges(edges, G.vertex_degrees(edges)), "month")
    closed = closing.groupBy("month").agg(F.count(F.lit(1)).alias("new_triangles"))
    months = (edges.groupBy("month").agg(F.count(F.lit(1)).alias("new_edges")).join(closed, "month", "left")
              .select("month", "new_edges", F.coalesce("new_triangles", F.lit(0)).cast("long").alias("new_triangles")))
    so_far = Window.orderBy("month")  # one row per month
    return months.select("*", F.sum("new_edges").over(so_far).alias("n_edges"), F.sum("new_triangles").over(so_far).alias("n_triangles"))


def color_vertices(spark: SparkSession, tables_dir: str, a: int = DEFAULT_A, b: int = DEFAULT_B,
                   colors: int = DEFAULT_COLORS) -> DataFrame:
    """``vertex, color`` for every id of the records."""
    return G.color_vertices(G.vertices(social_records(spark, tables_dir)), a, b, colors)


def monochromatic_edges(spark: SparkSession, tables_dir: str, a: int = DEFAULT_A, b: int = DEFAULT_B,
                        colors: int = DEFAULT_COLORS) -> DataFrame:
    """``color, u, v`` for graph edges whose ends share a colour."""
    return G.monochromatic_edges(canonical_edges(spark, tables_dir), a, b, colors).select("color", "u", "v")


def color_class_sizes(spark: SparkSession, tables_dir: str, a: int = DEFAULT_A, b: int = DEFAULT_B,
                      colors: int = DEFAULT_COLORS) -> DataFrame:
    """Per colour: vertices of that colour and single-colour edges, zeros included."""
    n_vertices = (color_vertices(spark, tables_dir, a, b, colors)
                  .groupBy("color").agg(F.count(F.lit(1)).alias("n_vertices")))
    n_edges = (monochromatic_edges(spark, tables_dir, a, b, colors)
               .groupBy("color").agg(F.count(F.lit(1)).alias("n_edges")))
    return (G.color_range(spark, colors).join(n_vertices, "color", "left").join(n_edges, "color", "left")
            .select("color", F.coalesce("n_vertices", F.lit(0)).cast("long").alias("n_vertices"),
                    F.coalesce("n_edges", F.lit(0)).cast("long").alias("n_edges")))


def triangles_per_color(spark: SparkSession, tables_dir: str, a: int = DEFAULT_A, b: int = DEFAULT_B,
                        colors: int = DEFAULT_COLORS) -> DataFrame:
    """Per colour, triangles whose three vertices have that colour (zeros included)."""
    counts = G.triangles_per_color(_oriented(spark, tables_dir), a, b, colors)
    return (G.color_range(spark, colors).join(counts, "color", "left")
            .select("color", F.coalesce("n_triangles", F.lit(0)).cast("long").alias("n_triangles")))


def approx_triangles_node_colors(spark: SparkSession, tables_dir: str, a: int = DEFAULT_A,
                                 b: int = DEFAULT_B, colors: int = DEFAULT_COLORS) -> DataFrame:
    """C^2 times the single-colour triangles under one colouring."""
    return G.node_color_estimate(_oriented(spark, tables_dir), a, b, colors)


def approx_triangles_edge_partitions(spark: SparkSession, tables_dir: str, colors: int = DEFAULT_COLORS,
                                     seed: int = DEFAULT_SEED) -> DataFrame:
    """C^2 times the triangles whose three edges fall in the same seeded random bucket."""
    return G.edge_partition_estimate(_oriented(spark, tables_dir), colors, seed)


def _repetitions(spark, coefficients):
    reps = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(coefficients)],
                                 "rep int, a bigint, b bigint")
    as_array = F.array(*[F.struct(F.lit(i).alias("rep"), F.lit(a).cast("long").alias("a"),
                                  F.lit(b).cast("long").alias("b"))
                         for i, (a, b) in enumerate(coefficients)])
    return reps, as_array


def _per_repetition(spark, oriented: DataFrame, colors: int, coefficients) -> DataFrame:
    reps, as_array = _repetitions(spark, coefficients)
    counts = G.estimates_per_repetition(oriented, as_array, colors)
    return (F.broadcast(reps).join(counts, "rep", "left")
            .select("rep", "a", "b",
                    (F.lit(colors * colors) * F.coalesce("n_triangles", F.lit(0))).cast("long").alias("estimate")))


def _median(per_rep: DataFrame, colors: int, repetitions: int) -> DataFrame:
    return per_rep.agg(F.lit(repetitions).alias("repetitions"), F.lit(colors).alias("colors"),
                       F.median("estimate").cast("long").alias("median_estimate"))


def node_color_estimates_per_repetition(spark: SparkSession, tables_dir: str,
                                        colors: int = DEFAULT_COLORS,
                                        coefficients=tuple(REPETITION_COEFFICIENTS)) -> DataFrame:
    """``rep, a, b, estimate`` for each colouring; repetitions without single-colour triangles give 0."""
    return _per_repetition(spark, _oriented(spark, tables_dir), colors, coefficients)


def median_triangle_estimate(spark: SparkSession, tables_dir: str, colors: int = DEFAULT_COLORS,
                             coefficients=tuple(REPETITION_COEFFICIENTS)) -> DataFrame:
    """The median of the repetition estimates, truncated to an integer."""
    per_rep = node_color_estimates_per_repetition(spark, tables_dir, colors, coefficients)
    return _median(per_rep, colors, len(coefficients))


def color_triple_edges(spark: SparkSession, tables_dir: str, a: int = DEFAULT_A, b: int = DEFAULT_B,
                       colors: int = DEFAULT_COLORS) -> DataFrame:
    """``c1, c2, c3, u, v``: each edge once per colour triple containing its end colours."""
    return G.color_triple_edges(canonical_edges(spark, tables_dir), a, b, colors)


def color_triple_group_sizes(spark: SparkSession, tables_dir: str, a: int = DEFAULT_A, b: int = DEFAULT_B,
                             colors: int = DEFAULT_COLORS) -> DataFrame:
    """Edges sent to each of the C(C+1)(C+2)/6 sorted triples, empty ones included."""
    sizes = (color_triple_edges(spark, tables_dir, a, b, colors)
             .groupBy("c1", "c2", "c3").agg(F.count(F.lit(1)).alias("n_edges")))
    return (G.color_triples(spark, colors).join(sizes, ["c1", "c2", "c3"], "left")
            .select("c1", "c2", "c3", F.coalesce("n_edges", F.lit(0)).cast("long").alias("n_edges")))


def triangles_per_color_triple(spark: SparkSession, tables_dir: str, a: int = DEFAULT_A, b: int = DEFAULT_B,
                               colors: int = DEFAULT_COLORS) -> DataFrame:
    """Triangles per sorted colour triple, counted in the replicated triple subgraphs."""
    counts = G.triangles_per_color_triple(_oriented(spark, tables_dir), a, b, colors)
    return (G.color_triples(spark, colors).join(counts, ["c1", "c2", "c3"], "left")
            .select("c1", "c2", "c3", F.coalesce("n_triangles", F.lit(0)).cast("long").alias("n_triangles")))


def exact_triangles_color_triples(spark: SparkSession, tables_dir: str, a: int = DEFAULT_A,
                                  b: int = DEFAULT_B, colors: int = DEFAULT_COLORS) -> DataFrame:
    """The exact triangle count as the sum over colour triples; independent of a, b and C."""
    counts = G.triangles_per_color_triple(_oriented(spark, tables_dir), a, b, colors)
    return counts.agg(F.lit(colors).alias("colors"),
                      F.coalesce(F.sum("n_triangles"), F.lit(0)).cast("long").alias("n_triangles"))


def triangle_report(spark: SparkSession, tables_dir: str, colors: int = DEFAULT_COLORS,
                    seed: int = DEFAULT_SEED, coefficients=tuple(REPETITION_COEFFICIENTS)) -> DataFrame:
    """Three rows (node_colors, edge_partitions, exact) with the record count and parameters.

    The oriented graph is computed once and shared by the three methods.
    """
    records = social_records(spark, tables_dir)
    oriented = materialize(G.oriented_graph(records))
    n_edges = records.agg(F.count_if(F.col("u").isNotNull() & F.col("v").isNotNull()).alias("n_edges"))
    node = _median(_per_repetition(spark, oriented, colors, coefficients), colors, len(coefficients)).select(
        F.lit("node_colors").alias("method"), F.col("median_estimate").alias("triangles"))
    parts = G.edge_partition_estimate(oriented, colors, seed).select(
        F.lit("edge_partitions").alias("method"), F.col("estimate").alias("triangles"))
    exact = G.total_triangles(oriented).select(
        F.lit("exact").alias("method"), F.col("n_triangles").alias("triangles"))
    methods = node.unionByName(parts).unionByName(exact)
    return (join_one_row_results(n_edges, methods)
            .select("method", "n_edges", F.lit(colors).alias("colors"),
                    F.lit(len(coefficients)).alias("repetitions"), F.col("triangles").cast("long")))


# --- SQL statements of the same results (DuckDB dialect), used to test the queries ---------

_GRAPH_SQL = """
WITH e AS (SELECT DISTINCT least(u, v) AS u, greatest(u, v) AS v FROM social_edges
           WHERE u IS NOT NULL AND v IS NOT NULL AND u <> v),
deg AS (SELECT x AS vertex, count(*)::BIGINT AS degree FROM (SELECT u AS x FROM e UNION ALL SELECT v FROM e) GROUP BY x),
tri AS (SELECT e1.u AS x, e1.v AS y, e2.v AS z FROM e e1 JOIN e e2 ON e1.v = e2.u
        JOIN e e3 ON e3.u = e1.u AND e3.v = e2.v)
"""


def color_sql(x: str, a: int = DEFAULT_A, b: int = DEFAULT_B, colors: int = DEFAULT_COLORS) -> str:
    return f"(((({a} * ((({x} % 8191) + 8191) % 8191) + {b}) % 8191) % {colors})::INTEGER)"


def bucket_sql(x: str, y: str, seed: int = DEFAULT_SEED, colors: int = DEFAULT_COLORS) -> str:
    return f"((('0x' || substr(md5('{seed}:' || {x} || ':' || {y}), 1, 8))::BIGINT) % {colors})"


CANONICAL_EDGES_SQL = _GRAPH_SQL + "SELECT u, v FROM e"

EDGE_COUNT_SQL = _GRAPH_SQL + """
SELECT count(*)::BIGINT AS n_records,
       count(CASE WHEN u IS NOT NULL AND v IS NOT NULL THEN 1 END)::BIGINT AS n_complete,
       count(CASE WHEN u = v THEN 1 END)::BIGINT AS n_self_loops,
       (SELECT count(*) FROM e)::BIGINT AS n_edges
FROM social_edges
"""

VERTEX_DEGREES_SQL = _GRAPH_SQL + "SELECT vertex, degree FROM deg"

DEGREE_DISTRIBUTION_SQL = _GRAPH_SQL + "SELECT degree, count(*)::BIGINT AS n_vertices FROM deg GROUP BY degree"

TRIANGLE_COUNT_SQL = _GRAPH_SQL + "SELECT count(*)::BIGINT AS n_triangles FROM tri"

VERTEX_TRIANGLE_COUNTS_SQL = _GRAPH_SQL + """
SELECT d.vertex, count(t.v)::BIGINT AS n_triangles
FROM deg d LEFT JOIN (SELECT x AS v FROM tri UNION ALL SELECT y FROM tri UNION ALL SELECT z FROM tri) t
  ON t.v = d.vertex
GROUP BY d.vertex
"""

LOCAL_CLUSTERING_SQL = _GRAPH_SQL + """
, per_vertex AS (SELECT v, count(*) AS n FROM (SELECT x AS v FROM tri UNION ALL SELECT y FROM tri UNION ALL
                 SELECT z FROM tri) GROUP BY v)
SELECT d.vertex, d.degree, coalesce(p.n, 0)::BIGINT AS n_triangles,
       CASE WHEN d.degree >= 2 THEN coalesce(p.n, 0) / (d.degree * (d.degree - 1) / 2) END AS clustering
FROM deg d LEFT JOIN per_vertex p ON p.v = d.vertex
"""

TRANSITIVITY_SQL = _GRAPH_SQL + """
SELECT (SELECT count(*) FROM deg)::BIGINT AS n_vertices, (SELECT count(*) FROM e)::BIGINT AS n_edges,
       (SELECT coalesce(sum(degree * (degree - 1) / 2), 0) FROM deg)::BIGINT AS n_wedges,
       (SELECT count(*) FROM tri)::BIGINT AS n_triangles,
       CASE WHEN (SELECT sum(degree * (degree - 1)) FROM deg) > 0
            THEN 3.0 * (SELECT count(*) FROM tri) / (SELECT sum(degree * (degree - 1) / 2) FROM deg) END
         AS transitivity
"""

SOCIAL_GRAPH_GROWTH_SQL = _GRAPH_SQL + """
, born AS (SELECT least(u, v) AS u, greatest(u, v) AS v, date_trunc('month', min(added_at))::DATE AS month
           FROM social_edges WHERE u <> v GROUP BY 1, 2),
closed AS (SELECT greatest(a.month, b.month, c.month) AS month, count(*) AS n
           FROM tri JOIN born a ON a.u = x AND a.v = y JOIN born b ON b.u = y AND b.v = z JOIN born c ON c.u = x AND c.v = z
           GROUP BY 1),
months AS (SELECT month, count(*)::BIGINT AS new_edges FROM born GROUP BY 1)
SELECT month, new_edges, coalesce(n, 0)::BIGINT AS new_triangles, sum(new_edges) OVER (ORDER BY month)::BIGINT AS n_edges,
       sum(coalesce(n, 0)) OVER (ORDER BY month)::BIGINT AS n_triangles
FROM months LEFT JOIN closed USING (month)
"""

COLOR_VERTICES_SQL = f"""
SELECT DISTINCT x AS vertex, {color_sql('x')} AS color
FROM (SELECT u AS x FROM social_edges UNION ALL SELECT v FROM social_edges) WHERE x IS NOT NULL
"""

MONOCHROMATIC_EDGES_SQL = _GRAPH_SQL + f"""
SELECT {color_sql('u')} AS color, u, v FROM e WHERE {color_sql('u')} = {color_sql('v')}
"""

COLOR_CLASS_SIZES_SQL = _GRAPH_SQL + f"""
, vs AS (SELECT DISTINCT x FROM (SELECT u AS x FROM social_edges UNION ALL SELECT v FROM social_edges)
         WHERE x IS NOT NULL)
SELECT c.color::INTEGER AS color,
       (SELECT count(*) FROM vs WHERE {color_sql('x')} = c.color)::BIGINT AS n_vertices,
       (SELECT count(*) FROM e WHERE {color_sql('u')} = c.color AND {color_sql('v')} = c.color)::BIGINT AS n_edges
FROM range({DEFAULT_COLORS}) c(color)
"""

TRIANGLES_PER_COLOR_SQL = _GRAPH_SQL + f"""
SELECT c.color::INTEGER AS color,
       (SELECT count(*) FROM tri WHERE {color_sql('x')} = c.color AND {color_sql('y')} = c.color
                                   AND {color_sql('z')} = c.color)::BIGINT AS n_triangles
FROM range({DEFAULT_COLORS}) c(color)
"""

APPROX_TRIANGLES_NODE_COLORS_SQL = _GRAPH_SQL + f"""
SELECT ({DEFAULT_COLORS * DEFAULT_COLORS} * count(*))::BIGINT AS estimate FROM tri
WHERE {color_sql('x')} = {color_sql('y')} AND {color_sql('y')} = {color_sql('z')}
"""

APPROX_TRIANGLES_EDGE_PARTITIONS_SQL = _GRAPH_SQL + f"""
SELECT ({DEFAULT_COLORS * DEFAULT_COLORS} * count(*))::BIGINT AS estimate FROM tri
WHERE {bucket_sql('x', 'y')} = {bucket_sql('y', 'z')} AND {bucket_sql('x', 'y')} = {bucket_sql('x', 'z')}
"""

_REPETITION_ESTIMATES_SQL = " UNION ALL ".join(
    f"""SELECT {i}::INTEGER AS rep, {a}::BIGINT AS a, {b}::BIGINT AS b,
       ({DEFAULT_COLORS * DEFAULT_COLORS} * (SELECT count(*) FROM tri
        WHERE {color_sql('x', a, b)} = {color_sql('y', a, b)}
          AND {color_sql('y', a, b)} = {color_sql('z', a, b)}))::BIGINT AS estimate"""
    for i, (a, b) in enumerate(REPETITION_COEFFICIENTS))

NODE_COLOR_ESTIMATES_PER_REPETITION_SQL = _GRAPH_SQL + _REPETITION_ESTIMATES_SQL

MEDIAN_TRIANGLE_ESTIMATE_SQL = _GRAPH_SQL + f"""
SELECT {len(REPETITION_COEFFICIENTS)}::INTEGER AS repetitions, {DEFAULT_COLORS}::INTEGER AS colors,
       trunc(median(estimate))::BIGINT AS median_estimate FROM ({_REPETITION_ESTIMATES_SQL})
"""

_TRIPLES_SQL = f"""
, triples AS (SELECT a.c::INTEGER AS c1, b.c::INTEGER AS c2, d.c::INTEGER AS c3
              FROM range({DEFAULT_COLORS}) a(c), range({DEFAULT_COLORS}) b(c), range({DEFAULT_COLORS}) d(c)
              WHERE a.c <= b.c AND b.c <= d.c),
edge_triples AS (
    SELECT list_sort([{color_sql('u')}, {color_sql('v')}, i::INTEGER]) AS t, u, v
    FROM e, range({DEFAULT_COLORS}) r(i))
"""

COLOR_TRIPLE_EDGES_SQL = _GRAPH_SQL + _TRIPLES_SQL + """
SELECT t[1] AS c1, t[2] AS c2, t[3] AS c3, u, v FROM edge_triples
"""

COLOR_TRIPLE_GROUP_SIZES_SQL = _GRAPH_SQL + _TRIPLES_SQL + """
SELECT c1, c2, c3, (SELECT count(*) FROM edge_triples WHERE t = [c1, c2, c3])::BIGINT AS n_edges FROM triples
"""

TRIANGLES_PER_COLOR_TRIPLE_SQL = _GRAPH_SQL + _TRIPLES_SQL + f"""
, tri_triples AS (SELECT list_sort([{color_sql('x')}, {color_sql('y')}, {color_sql('z')}]) AS t FROM tri)
SELECT c1, c2, c3, (SELECT count(*) FROM tri_triples WHERE t = [c1, c2, c3])::BIGINT AS n_triangles FROM triples
"""

EXACT_TRIANGLES_COLOR_TRIPLES_SQL = _GRAPH_SQL + f"""
SELECT {DEFAULT_COLORS}::INTEGER AS colors, count(*)::BIGINT AS n_triangles FROM tri
"""

TRIANGLE_REPORT_SQL = _GRAPH_SQL + f"""
SELECT method, (SELECT count(*) FROM social_edges WHERE u IS NOT NULL AND v IS NOT NULL)::BIGINT AS n_edges,
       {DEFAULT_COLORS}::INTEGER AS colors, {len(REPETITION_COEFFICIENTS)}::INTEGER AS repetitions,
       triangles::BIGINT AS triangles
FROM (
    SELECT 'node_colors' AS method, (SELECT trunc(median(estimate)) FROM ({_REPETITION_ESTIMATES_SQL})) AS triangles
    UNION ALL
    SELECT 'edge_partitions', {DEFAULT_COLORS * DEFAULT_COLORS} * (SELECT count(*) FROM tri
        WHERE {bucket_sql('x', 'y')} = {bucket_sql('y', 'z')} AND {bucket_sql('x', 'y')} = {bucket_sql('x', 'z')})
    UNION ALL
    SELECT 'exact', (SELECT count(*) FROM tri))
"""
