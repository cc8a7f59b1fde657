import random
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import functions as F

from sparktally.llm.jaccard_join import CELLS, _sets, _settle, link_components, shingles_of
from sparktally.llm.wordarrays import slices


def brute_force(rows):
    sets = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        sets[doc_id] = ({tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) >= 5
                        else {tuple(words)} if words else set())
    parent = {d: d for d in sets}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[:i]:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and root(a) != root(b):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {d: (len(sets[d]), root(d)) for d in ids}


def test_equals_brute_force(spark):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(900)]
    passage = " ".join(rng.choices(vocabulary, k=60))
    texts = []
    for size in (6, 9, 12, 20, 40, 80, 150, 400):
        for _ in range(4):
            original = rng.choices(vocabulary, k=size)
            for _ in range(9):
                copy = list(original)
                for _ in range(rng.choice((0, 1, 1, 2, size // 30, size // 20))):
                    copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
                texts.append(" ".join(copy + rng.choices(vocabulary, k=rng.choice((0, 0, size // 20)))))
    texts += [f"{' '.join(rng.choices(vocabulary, k=50))} {passage}" for _ in range(25)]
    # Odd rows: nulls, no words, fewer words than a shingle, folded case, other white space, repeats.
    texts += [None, None, "", " \t\n", "one", "ONE", "one two", "one two three four", "one\ttwo\nthree  four",
              "É a b c d", "é a b c d", "one two three", passage, passage.upper(), "a " * 300, "a " * 40]
    rng.shuffle(texts)
    rows = list(enumerate(texts, start=10))
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in rows], "doc_id bigint, text string, label string, region string")
    for pivots in (1, 8):
        result = {r.doc_id: (r.n_shingles, r.component_id)
                  for r in link_components(docs.repartition(3), first_pivots=pivots).collect()}
        assert result == brute_force(rows)


def test_empty_table(spark):
    assert link_components(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []


def test_distances_to_different_pivots_rule_nothing_out(spark):
    # Two pivots, then two texts that link; their order makes each pivot the only one of its round.
    order = (spark.range(3000).select("id", F.xxhash64("id").alias("h"), F.pmod(F.xxhash64("id", F.lit(1)), F.lit(16)).alias("part"))
             .where("part = 0").orderBy("h").limit(4).collect())
    early, late, x, y = (r.id for r in order)
    cells = defaultdict(list)  # made-up words by the cell that their shingle is counted in
    for i in range(20_000):
        [part] = slices(pa.array([f"w{i}"]))
        cells[int(shingles_of(part, 1)[0][0]) % CELLS].append(f"w{i}")
    take = lambda *wanted: [cells[c].pop() for c in wanted]
    shared, rest = take(*range(12)), take(0, 1, 2, 3, 4, 5)
    first, second = take(12, 15), take(13, 16)
    texts = {
        x: shared + rest + first,
        y: shared + rest + second,                              # 18 of 22 words shared with x
        early: shared + take(0, 1, 2, 3, 4, 14, 12, 15),        # far from both; the cells rule out only y
        late: shared[3:] + rest + second + take(0, 1, 2),       # near y, but not linked
    }
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in texts.items()], "doc_id bigint, text string")
    sets = _sets(docs, 1)
    regions = sets.selectExpr("1L AS region", "doc", "size", "0L AS position")
    labels = {r.doc: r.label for r in _settle(regions, sets, 80, 1).collect()}
    assert labels == {x: min(x, y), y: min(x, y)}
