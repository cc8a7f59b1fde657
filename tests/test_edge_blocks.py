"""Triangles counted on packed edge blocks."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from sparktally.operators import edge_blocks, graph


def closed(edges):
    near = {}
    for u, v in edges:
        near.setdefault(u, set()).add(v)
        near.setdefault(v, set()).add(u)
    return sum(len(near[u] & near[v]) for u, v in edges) // 3


@pytest.mark.parametrize("parts", [1, 2, 5])
def test_each_triangle_is_counted_once(spark, monkeypatch, parts):
    monkeypatch.setattr(edge_blocks, "PATHS", 50)
    rng = random.Random(parts)
    ids = [rng.randrange(-2**63, 2**63) for _ in range(40)] + [0, -1, 2**63 - 1]
    edges = [sorted(e) for e in itertools.combinations(ids, 2) if rng.random() < 0.4 or ids[0] in e]
    rows = spark.createDataFrame([(b, *e) for b, kept in ((0, edges), (3, edges[::2])) for e in kept], "bucket int, u bigint, v bigint")
    found = edge_blocks.triangles_in_blocks(rows, parts).groupBy("bucket").agg(F.sum("n_triangles")).collect()
    assert {tuple(r) for r in found} == {(0, closed(edges)), (3, closed(edges[::2]))}


def test_triples_do_not_grow_with_the_graph():
    for edges in (10**6, 10**8, 10**10):
        assert 6 * edges / edge_blocks.parts_for(edges) ** 2 <= edge_blocks.TRIPLE_EDGES


def test_large_graphs_send_few_bytes_for_each_edge():
    rng = edge_blocks.np.random.default_rng(1)
    ends = edge_blocks.np.sort(rng.integers(0, 2**22, (400_000, 2)), axis=1)
    packed = edge_blocks._pack(edge_blocks.pd.DataFrame({"bucket": 0, "u": ends[:, 0], "v": ends[:, 1]}), 4)
    assert packed["edges"].map(len).sum() < 5 * len(ends)


def test_summary_of_an_empty_graph(spark):
    assert tuple(graph.summary(spark.createDataFrame([], "u bigint, v bigint")).first()) == (0, 0, 0, 0)
