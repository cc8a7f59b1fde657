"""Property tests on small generated inputs, checked against plain Python."""

import itertools
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sparktally.operators import graph as G
from sparktally.operators import text as T

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

edges_strategy = st.lists(st.tuples(st.integers(-6, 12), st.integers(-6, 12)), max_size=60)


def brute_force(pairs):
    edges = {(min(u, v), max(u, v)) for u, v in pairs if u != v}
    adj = {}
    for u, v in edges:
        adj.setdefault(u, set()).add(v)
        adj.setdefault(v, set()).add(u)
    return sum(1 for a, b, c in itertools.combinations(sorted(adj), 3)
               if b in adj[a] and c in adj[a] and c in adj[b])


@SETTINGS
@given(pairs=edges_strategy, colors=st.integers(1, 4), a=st.integers(1, 8190), b=st.integers(0, 8190))
def test_exact_counts_agree(spark, pairs, colors, a, b):
    records = spark.createDataFrame(pairs, "u bigint, v bigint")
    oriented = G.oriented_graph(records)
    truth = brute_force(pairs)
    assert G.total_triangles(oriented).collect()[0][0] == truth
    per_triple = G.triangles_per_color_triple(oriented, a, b, colors).collect()
    assert sum(r.n_triangles for r in per_triple) == truth
    estimate = G.node_color_estimate(oriented, a, b, colors).collect()[0][0]
    assert estimate % (colors * colors) == 0 and 0 <= estimate <= colors * colors * truth


words_strategy = st.lists(st.text(alphabet=st.sampled_from(["a", "B", " ", "\t", "é", "\r", "x"]), max_size=12),
                          max_size=8)


@SETTINGS
@given(texts=words_strategy, k=st.integers(1, 5))
def test_strategies_match_python_split(spark, texts, k):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    expected = Counter(w for t in texts for w in t.split(" "))
    for strategy in T.STRATEGIES:
        got = {r.word: r.n for r in T.word_count_by_strategy(docs, strategy, k).collect()}
        assert got == dict(expected)
