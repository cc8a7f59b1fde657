import hashlib
import random
import re

from sparktally.llm.phrase_index import contamination, find_items

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall((text or "").encode().lower().decode())


def brute_force(docs, items, size=10):
    windows = {}
    for item_id, text in items:
        w = words(text)
        for i in range(max(1, len(w) - size + 1) if w else 0):
            windows.setdefault(tuple(w[i:i + size]), set()).add(item_id)
    result = {}
    for doc_id, text in docs:
        w, hit, ids = words(text), set(), set()
        for i in range(len(w)):
            for n in {len(x) for x in windows}:
                if tuple(w[i:i + n]) in windows and i + n <= len(w):
                    hit |= set(range(i, i + n))
                    ids |= windows[tuple(w[i:i + n])]
        ids = sorted(str(i) for i in ids)
        result[doc_id] = (len(w), len(hit), len(ids), hashlib.sha256(",".join(ids).encode()).hexdigest(), bool(hit))
    return result


def test_equals_brute_force(spark):
    rng = random.Random(1)
    vocabulary = ["the", "of", "Überall", "x1"] * 5 + [f"w{i}" for i in range(60)]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice((12, 25, 40))))) for i in range(30)]
    items += [(100, "two words"), (101, "ONE"), (102, ""), (103, None), (104, items[0][1]), (105, "the the the the")]
    docs = []
    for i in range(120):
        text = rng.choices(vocabulary, k=rng.randrange(0, 80))
        if i % 3 == 0:
            w = items[rng.randrange(30)][1].split()
            text[5:5] = w[rng.randrange(3):][:rng.choice((9, 10, 11, 30))]
        docs.append((i, rng.choice((" ", ", ", "--\n")).join(text)))
    docs += [(200, None), (201, ""), (202, "one"), (203, "TWO...words"), (204, "two"), (205, "the " * 500), (206, "twowords one1")]
    frame = spark.createDataFrame([(*d, "x") for d in docs], "doc_id bigint, text string, items string").repartition(3)
    queries = spark.createDataFrame(items, "item_id bigint, text string")
    expected = brute_force(docs, items)
    for limit in (1000, 20):
        rows = contamination(frame, queries, items_per_pass=limit).collect()
        assert {r.doc_id: tuple(r)[1:6] for r in rows} == expected and len(rows) == len(docs)


def test_proximity(spark):
    item = "a1 b1 c1 d1 e1 f1 g1 h1 i1 j1"
    docs = spark.createDataFrame([(1, "a1 b1 c1 d1 new e1 f1 g1 h1 i1 j1"), (2, "a1 x b1 y c1 z d1 v e1 w f1 u g1"), (3, item)],
                                 "doc_id bigint, text string")
    rows = {r.doc_id: r for r in find_items(docs, spark.createDataFrame([("q", item)], "item_id string, text string")).collect()}
    assert rows[1].near_items == ["q"] and not rows[1].hits
    assert not rows[2].near_items and not rows[2].hits
    assert rows[3].items == ["q"] and [tuple(h) for h in rows[3].hits] == [(0, 10)]


def test_proximity_without_the_rarest_word(spark):
    item, short = "a1 b1 c1 d1 e1 f1 g1 h1 i1 j1", "k1 l1 m1 n1 o1 p1"
    docs = spark.createDataFrame([(1, item.replace("d1", "new")), (2, item.replace("d1", "new").replace("h1", "old")),
                                  (3, short.replace("m1", "new")), (4, "k1 l1 m1"), (5, "n1 o1 p1")], "doc_id bigint, text string")
    items = spark.createDataFrame([("long", item), ("short", short)], "item_id string, text string")
    rows = {r.doc_id: r.near_items for r in find_items(docs.coalesce(1), items).collect()}
    assert rows == {1: ["long"], 2: ["long"], 3: ["short"], 4: [], 5: []}


def test_empty_tables(spark):
    docs, items = (spark.createDataFrame([], s) for s in ("doc_id bigint, text string", "item_id bigint, text string"))
    assert contamination(docs, items).collect() == []
    one = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string")
    assert [r.n_hit for r in contamination(one, items).collect()] == [0]
