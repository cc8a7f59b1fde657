import random

from sparktally.operators.components import connected_components


def union_find(edges):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        if a != b:
            a, b = sorted((root(a), root(b)))
            parent[b] = a
    return {x: root(x) for x in parent}


def found(spark, edges):
    df = spark.createDataFrame(edges, "u bigint, v bigint")
    rows = connected_components(df).collect()
    assert len(rows) == len({r.vertex for r in rows})
    return {r.vertex: r.component for r in rows}


def test_matches_union_find(spark):
    rng = random.Random(5)
    path = [(i, i + 1) for i in range(100, 140)]
    star = [(500, i) for i in range(501, 560)]
    sparse = [(rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(200)]
    edges = path + star + sparse + [(7, 7), (9, 8), (8, 9)]
    rng.shuffle(edges)
    assert found(spark, edges) == union_find(edges)


def test_nulls_and_empty(spark):
    assert found(spark, []) == {}
    assert found(spark, [(1, None), (None, 2), (4, 3)]) == {3: 3, 4: 3}
