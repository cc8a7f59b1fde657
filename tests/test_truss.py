"""Truss numbers against peeling one edge after another."""

import itertools
import random

import pytest

from sparktally.operators import graph as G
from sparktally.operators.truss import truss_numbers
from sparktally.plans import social_graph


def peeled(pairs):
    edges = {(min(p), max(p)) for p in pairs if p[0] != p[1]}
    found, k = {}, 2
    while edges:
        neighbours = {}
        for u, v in edges:
            neighbours.setdefault(u, set()).add(v)
            neighbours.setdefault(v, set()).add(u)
        weak = {(u, v) for u, v in edges if len(neighbours[u] & neighbours[v]) < k - 1}
        found |= dict.fromkeys(weak, k)
        edges -= weak
        if not weak:
            k += 1
    return found


def cliques(*groups):
    return [pair for group in groups for pair in itertools.combinations(group, 2)]


rng = random.Random(4)
GRAPHS = {
    "empty": [],
    "path": [(1, 2), (2, 3), (2, 1), (3, 3)],
    "cliques that share an edge": cliques(range(6), (4, 5, 6, 7), (7, 8, 9)) + [(9, 10)],
    "hub": [(0, i) for i in range(1, 200)] + [(i, i + 1) for i in range(1, 60)],
    "random": [(rng.randrange(40), rng.randrange(40)) for _ in range(330)] + cliques(range(-3, 6)),
}


@pytest.mark.parametrize("name", GRAPHS)
def test_equals_peeling(spark, name):
    edges, _, oriented = G.prepared_graph(spark.createDataFrame(GRAPHS[name], "u bigint, v bigint"))
    assert {(r.u, r.v): r.truss for r in truss_numbers(edges, oriented).collect()} == peeled(GRAPHS[name])


def test_social_graph(spark, small_dir):
    pairs = [(r.u, r.v) for r in social_graph.canonical_edges(spark, small_dir).collect()]
    assert {(r.u, r.v): r.truss for r in social_graph.edge_truss_numbers(spark, small_dir).collect()} == peeled(pairs)


def test_months_and_hours_do_not_follow_the_session(spark, small_dir):
    from sparktally.plans import item_streams
    read = lambda: ([tuple(r) for r in social_graph.social_graph_growth(spark, small_dir).orderBy("month").collect()],
                    sorted(map(str, (tuple(r) for r in item_streams.item_frequency_changes(spark, small_dir).selectExpr("* EXCEPT (hour)", "unix_seconds(hour)").collect()))))
    known = read()
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        assert read() == known
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
