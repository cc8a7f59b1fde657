import random

import numpy as np

from sparktally.llm.neighbour_vote import score_quality
from sparktally.llm.rule_forest import anomaly_scores, grow_tree, judge_documents

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def plain_counts(text):
    text = text or ""
    words = text.encode().split()
    real = [line for line in text.split("\n") if line.encode().split()]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    return (len(words), sum(len(w.decode()) for w in words), sum(c in "#*$%&|<>" for c in text), len(real) - len(set(real)), len(covered))


def corpus(rng):
    vocabulary = ["and", "über", "the", "of"] + [f"{a}{b}" for a in ("lo", "mer", "sta") for b in ("ven", "dis", "tal", "ron", "é")]
    good = [" ".join(rng.choices(vocabulary, k=rng.randrange(15, 70))).replace("of ", "of\n") for _ in range(150)]
    loud = [" ".join(w.upper() + "!!" for w in rng.choices(vocabulary, k=40)) for _ in range(15)]
    marked = [" ".join(w + "###" for w in rng.choices(vocabulary, k=40)) for _ in range(15)]
    return good, loud + marked


def test_rules_and_forest(spark):
    good, bad = corpus(random.Random(3))
    odd = [None, "", " \n\t", "one two", "a b c d e " * 40, "x y z " * 12, "same line here\nsame line here\n\n\nother"]
    texts = good + bad + odd
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id bigint, text string, kept int")
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(0, 180, 2)], "doc_id bigint, quality int")
    rows = {r.doc_id: r for r in judge_documents(docs.repartition(3), labels).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        counts = plain_counts(text)
        assert tuple(rows[i][c] for c in COUNTS) == counts, repr(text)
        assert rows[i].base_failed == (counts[0] < 10 or 100 * counts[4] > 20 * counts[0])
    sound = [i for i in range(180) if not rows[i].base_failed]
    assert all(rows[i].kept == (i < 150) for i in sound)
    assert judge_documents(docs.limit(0), labels.limit(0)).collect() == []


def test_forest_sets_outliers_apart():
    rng = np.random.default_rng(1)
    rows = np.vstack([rng.normal(size=(500, 2)), [[9.0, 9.0]]])
    scores = anomaly_scores(rows, [grow_tree(rows[rng.choice(501, 128, replace=False)], rng) for _ in range(50)], 128)
    assert scores.argmax() == 500 and scores[500] > 0.65


def test_neighbours_judge_held_out_texts(spark):
    good, bad = corpus(random.Random(5))
    texts = good + bad + [None, "", "  "]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, score string")
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(180)], "doc_id bigint, quality int")
    rows = score_quality(docs, labels).collect()
    assert len(rows) == len(texts) and all(0 <= r.score <= 1 for r in rows)
    held = [r for r in rows if r.held_out and r.doc_id < 180]
    assert held and sum(r.predicted == (r.doc_id < 150) for r in held) >= 0.95 * len(held)
    assert all(r.predicted == 0 for r in rows if r.doc_id >= 180)
    assert {r.predicted for r in score_quality(docs.limit(5), labels.limit(0)).collect()} == {1}
    assert score_quality(docs.limit(0), labels).collect() == []
