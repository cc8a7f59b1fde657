"""Triangle counting and colouring on small hand-checked graphs."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from sparktally.operators import graph as G


def records(spark, pairs):
    return spark.createDataFrame(pairs, "u bigint, v bigint")


def brute_force_triangles(pairs):
    edges = {(min(u, v), max(u, v)) for u, v in pairs if u is not None and v is not None and u != v}
    nodes = sorted({x for e in edges for x in e})
    adj = {n: set() for n in nodes}
    for u, v in edges:
        adj[u].add(v)
        adj[v].add(u)
    return sum(1 for a, b, c in itertools.combinations(nodes, 3) if b in adj[a] and c in adj[a] and c in adj[b])


def exact(spark, pairs):
    return G.total_triangles(G.oriented_graph(records(spark, pairs))).collect()[0]["n_triangles"]


FOUR_CLIQUE = [(a, b) for a, b in itertools.combinations([1, 2, 3, 4], 2)]
HUB = [(0, i) for i in range(1, 1001)] + [(1, 2)]

GRAPHS = {
    "empty": ([], 0),
    "path": ([(1, 2), (2, 3), (3, 4)], 0),
    "four_clique": (FOUR_CLIQUE, 4),
    "dirty": ([(1, 2), (2, 1), (2, 3), (1, 3), (3, 3), (1, 2)], 1),
    "negative_id": ([(-7, 1), (1, 2), (2, -7)], 1),
    "hub": (HUB, 1),
    "nulls": ([(1, 2), (2, None), (None, 3), (2, 3), (3, 1)], 1),
}


@pytest.mark.parametrize("name", sorted(GRAPHS))
def test_exact_triangles(spark, name):
    pairs, expected = GRAPHS[name]
    assert exact(spark, pairs) == expected


def test_random_graphs_match_brute_force(spark):
    rng = random.Random(7)
    for n, m in [(12, 40), (30, 120), (8, 28)]:
        pairs = [(rng.randrange(n), rng.randrange(n)) for _ in range(m)]
        assert exact(spark, pairs) == brute_force_triangles(pairs)


def test_canonical_edges_collapse_repeats_and_loops(spark):
    rows = G.canonical_edges(records(spark, GRAPHS["dirty"][0])).collect()
    assert sorted((r.u, r.v) for r in rows) == [(1, 2), (1, 3), (2, 3)]


def test_negative_id_colour(spark):
    df = spark.createDataFrame([(-7,)], "vertex bigint")
    assert G.color_vertices(df, 1, 0, 4).collect()[0]["color"] == 0


def test_ids_equal_modulo_prime_share_a_colour(spark):
    df = spark.createDataFrame([(5,), (5 + 8191,), (5 - 8191 * 3,)], "vertex bigint")
    assert len({r.color for r in G.color_vertices(df, 1237, 4321, 4).collect()}) == 1


def test_four_clique_colour_triples(spark):
    edges = G.canonical_edges(records(spark, FOUR_CLIQUE))
    replicated = G.color_triple_edges(edges, 1, 0, 2)
    assert replicated.count() == 12
    per_triple = {(r.c1, r.c2, r.c3): r.n_triangles
                  for r in G.triangles_per_color_triple(G.oriented_graph(records(spark, FOUR_CLIQUE)), 1, 0, 2)
                  .collect()}
    assert per_triple == {(0, 0, 1): 2, (0, 1, 1): 2}
    estimate = G.node_color_estimate(G.oriented_graph(records(spark, FOUR_CLIQUE)), 1, 0, 2)
    assert estimate.collect()[0]["estimate"] == 0


def test_no_monochromatic_edge_gives_zero(spark):
    est = G.node_color_estimate(G.oriented_graph(records(spark, [(0, 1)])), 1, 0, 2)
    assert est.collect()[0]["estimate"] == 0


@pytest.mark.parametrize("a,b,colors", [(1, 0, 1), (1237, 4321, 3), (77, 5, 5), (8190, 8190, 2)])
def test_colour_triples_sum_to_exact(spark, a, b, colors):
    rng = random.Random(a + colors)
    pairs = [(rng.randrange(25), rng.randrange(25)) for _ in range(150)] + HUB[:40]
    counts = G.triangles_per_color_triple(G.oriented_graph(records(spark, pairs)), a, b, colors)
    assert counts.agg(F.sum("n_triangles")).collect()[0][0] == brute_force_triangles(pairs)


def test_one_colour_estimators_are_exact(spark):
    rng = random.Random(3)
    pairs = [(rng.randrange(20), rng.randrange(20)) for _ in range(90)]
    oriented = G.oriented_graph(records(spark, pairs))
    truth = brute_force_triangles(pairs)
    assert G.node_color_estimate(oriented, 1237, 4321, 1).collect()[0]["estimate"] == truth
    assert G.edge_partition_estimate(oriented, 1, 42).collect()[0]["estimate"] == truth


def test_edge_bucket_estimate_is_multiple_of_c_squared(spark):
    rng = random.Random(11)
    pairs = [(rng.randrange(20), rng.randrange(20)) for _ in range(120)]
    oriented = G.oriented_graph(records(spark, pairs))
    truth = brute_force_triangles(pairs)
    for seed in (1, 2, 3):
        est = G.edge_partition_estimate(oriented, 3, seed).collect()[0]["estimate"]
        assert est % 9 == 0 and 0 <= est <= 9 * truth


def test_results_ignore_reversal_and_repartitioning(spark):
    rng = random.Random(5)
    pairs = [(rng.randrange(30), rng.randrange(30)) for _ in range(150)]
    reversed_pairs = [(v, u) for u, v in pairs] + pairs[:20]
    base = exact(spark, pairs)
    assert exact(spark, reversed_pairs) == base
    spread = records(spark, pairs).repartition(7)
    assert G.total_triangles(G.oriented_graph(spread)).collect()[0]["n_triangles"] == base


def test_vertex_triangle_counts_sum_to_three_times_total(spark):
    pairs = FOUR_CLIQUE + [(4, 5), (5, 6)]
    edges = G.canonical_edges(records(spark, pairs))
    degrees = G.vertex_degrees(edges)
    per_vertex = {r.vertex: r.n_triangles
                  for r in G.vertex_triangle_counts(G.orient_edges(edges, degrees), degrees).collect()}
    assert per_vertex == {1: 3, 2: 3, 3: 3, 4: 3, 5: 0, 6: 0}


def test_hub_out_lists_stay_small(spark):
    oriented = G.oriented_graph(records(spark, HUB))
    biggest = (oriented.groupBy("src").count().agg(F.max("count")).collect()[0][0])
    # The hub has degree 1000 but points forward to nobody.
    assert biggest <= 2


def test_salted_hub_joins_give_the_same_count(spark):
    import sparktally.operators.common as C
    rng = random.Random(17)
    # A hub joined to 600 vertices plus random edges among the first 40 of them.
    pairs = [(0, i) for i in range(1, 601)] + [(rng.randrange(1, 40), rng.randrange(1, 40)) for _ in range(200)]
    truth = brute_force_triangles(pairs)
    saved = C.HOT_KEY_MIN_ROWS, C.HOT_KEY_SALTS
    # Low thresholds so the hub of this small graph takes the salted path.
    C.HOT_KEY_MIN_ROWS, C.HOT_KEY_SALTS = 5, 7
    try:
        assert exact(spark, pairs) == truth
        oriented = G.oriented_graph(records(spark, pairs))
        assert "_salt" in oriented._jdf.queryExecution().optimizedPlan().toString()
        assert "_salt" not in oriented.columns
        assert G.vertex_triangle_counts(oriented, G.vertex_degrees(G.canonical_edges(records(spark, pairs)))) \
            .agg(F.sum("n_triangles")).collect()[0][0] == 3 * truth
        edges = G.canonical_edges(records(spark, pairs))
        degrees = G.vertex_degrees(edges)
        hot = C.hot_keys(degrees, ["vertex"], "degree", edges.count(), share=0.05, min_rows=5)
        assert {r.vertex for r in hot.collect()} >= {0}
    finally:
        C.HOT_KEY_MIN_ROWS, C.HOT_KEY_SALTS = saved
