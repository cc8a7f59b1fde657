import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from sparktally.llm.periodic_runs import SuffixTree, find_runs, runs_of, runs_report


def brute_force(words, least):
    """All (start, length, period): every period's maximal stretches, each with its smallest period."""
    found, size = {}, len(words)
    for period in range(1, size // 2 + 1):
        start = 0
        for at in range(period, size + 1):
            if at == size or words[at] != words[at - period]:
                if at - start >= max(least, 2 * period):
                    found.setdefault((start, at - start), period)
                start = at - period + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def periodic(rng, size, letters):
    """Made-up symbols with planted repeats."""
    out = []
    while len(out) < size:
        root = rng.choices(range(letters), k=rng.randint(1, 7))
        out += (root * rng.randint(1, 6))[:rng.randint(1, 40)]
    return out[:size]


def test_runs_equal_brute_force():
    rng = random.Random(11)
    for _ in range(400):
        symbols = periodic(rng, rng.randint(0, 90), rng.choice((1, 2, 3, 30)))
        for least in (2, 12):
            assert list(map(tuple, runs_of(np.array(symbols, np.int64), least).tolist())) == brute_force(symbols, least)


def test_common_extensions():
    rng = random.Random(2)
    symbols = [*(x + 1 for x in periodic(rng, 60, 2)), 0]
    tree = SuffixTree(symbols)
    pairs = [(a, b) for a in range(61) for b in range(61) if a != b]
    for (a, b), found in zip(pairs, tree.common(*map(np.array, zip(*pairs)))):
        n = 0
        while max(a, b) + n < 61 and symbols[a + n] == symbols[b + n]:
            n += 1
        assert found == n
    assert [symbols[i:] for i in np.argsort(tree.rank)] == sorted(symbols[i:] for i in range(61))


def collapse(words, runs):
    gone = {i for s, n, p in runs for i in range(s + p, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def test_documents(spark):
    rng = random.Random(7)
    texts = [None, "", " \n\t ", "one", "a " * 11, "a " * 12, "a b " * 12, "x y\r\nx\x0by " * 3, "É é " * 6, "É é " * 6]
    texts += [" ".join(f"w{x}" for x in periodic(rng, rng.choice((5, 60, 150)), rng.choice((2, 50)))) for _ in range(60)]
    texts.append(" ".join(f"v{i}" for i in range(30_000)) + " la la" * 20_000)  # a very long text
    docs = spark.createDataFrame([(i, t, 1, "s") for i, t in enumerate(texts)], "doc_id int, text string, runs int, collapsed string").repartition(3)
    found = {r.doc_id: r for r in find_runs(docs).collect()}
    report = {r.doc_id: r for r in runs_report(docs).collect()}
    assert found.keys() == report.keys() == set(range(len(texts)))
    for i, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        runs = [(30_000, 40_000, 1)] if i == len(texts) - 1 else brute_force(words, 12)
        assert [tuple(r) for r in found[i].runs] == runs
        assert found[i].collapsed == collapse(words, runs)
        top = max(runs, key=lambda r: (r[1], -r[0], -r[2]), default=(None,) * 3)
        digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
        assert report[i][1:] == (len(runs), *top, runs and 1000 * top[1] // top[2] or None,
                                 digest("".join(f"{s},{n},{p}\n" for s, n, p in runs)), digest(collapse(words, runs)))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string").withColumn("extra", F.lit(1))
    assert runs_report(docs).collect() == []
