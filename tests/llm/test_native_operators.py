import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from sparktally.llm.curriculum import mixed_documents, mixing_report
from sparktally.llm.kd_shards import assign_shards, shard_documents
from sparktally.llm.line_templates import drop_recurring_lines
from sparktally.llm.personal_data import KINDS, find_personal_data, personal_data_report


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(2)
    texts = [" ".join(rng.choices(["and", "of", "ära", "x"], k=rng.randrange(1, 60))) for _ in range(600)]
    texts += [texts[0] * 5] * 150 + [None, None, "", " \n"]
    rows = [(i, t, rng.choice(["en", "de", None]), rng.choice(["a", "a", "a", "b", "c", "ü", None]), "x", 1.5)
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, shard string, size double").cache()


def empty(spark):
    return spark.createDataFrame([], "doc_id bigint, text string, lang string, source string")


def test_shards_are_even_and_gapless(spark, documents):
    for shards in (16, 5):
        rows = shard_documents(documents, shards).collect()
        assert len(rows) == documents.count() == len({r.doc_id for r in rows})
        bytes_, slots = Counter(), defaultdict(list)
        for r in rows:
            bytes_[r.shard] += r.size
            slots[r.shard].append(r.slot)
        assert set(bytes_) == set(range(shards))
        assert max(bytes_.values()) - min(bytes_.values()) <= 3 * max(r.size for r in rows)
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert assign_shards(documents).select("row.*").columns == documents.columns
    assert shard_documents(empty(spark)).collect() == []


def expected_targets(sizes):
    names = sorted((s for s in sizes if s is not None)) + [s for s in sizes if s is None]
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    stopped = {}
    while True:
        left = sum(sizes.values()) - sum(stopped.values())
        free = sum(w for s, w in weights.items() if s not in stopped)
        over = {s: 3.0 * sizes[s] for s, w in weights.items() if s not in stopped and left * w / free > 3 * sizes[s]}
        if not over:
            return stopped | {s: left * w / free for s, w in weights.items() if s not in stopped}
        stopped |= over


def test_mix_meets_targets(spark, documents):
    source = {r.doc_id: r.source for r in documents.collect()}
    rows = mixing_report(documents).collect()
    assert sorted(r.doc_id for r in rows) == sorted(source)
    sizes, taken = Counter(), Counter()
    for r in rows:
        sizes[source[r.doc_id]] += r.size
        taken[source[r.doc_id]] += r.taken
        assert r.taken <= 3 * r.size
    targets = expected_targets(sizes)
    for r in rows:
        assert r.source_size == sizes[source[r.doc_id]] and r.target == pytest.approx(targets[source[r.doc_id]])
    assert all(abs(taken[s] - targets[s]) <= max(r.size for r in rows) for s in sizes)
    assert {r.doc_id: r.taken for r in mixing_report(documents.repartition(7)).collect()} == {r.doc_id: r.taken for r in rows}
    stream = mixed_documents(documents)
    assert stream.columns == documents.columns
    size = {r.doc_id: r.size for r in rows}
    assert sum(size[r.doc_id] for r in stream.collect()) == sum(taken.values())
    assert mixing_report(empty(spark)).collect() == []


def test_mix_reports_places_in_the_training_stream(spark, documents):
    first = {}
    for place, row in enumerate(mixed_documents(documents).collect()):
        first.setdefault(row.doc_id, place)
    assert {r.doc_id: r.first_place for r in mixing_report(documents).collect() if r.first_place is not None} == first


def test_recurring_templates_go(spark):
    rows = [(1, "Filed under case 17 by the clerk on Monday\nA line that only this document has here"),
            (2, "Filed under case 99 by the clerk on Friday\nshort one"),
            (3, "Filed under case 4 while nobody was ever looking\nshort one\nshort one"),
            (4, "Same words twice in one text\nSame words twice in one text"), (5, None), (6, ""), (7, "x\n\nx")]
    result = {r.doc_id: (r.n_lines, r.n_dropped, r.text)
              for r in drop_recurring_lines(spark.createDataFrame([(*r, 1) for r in rows], "doc_id bigint, text string, line int")).collect()}
    assert result == {1: (2, 0, rows[0][1]), 2: (2, 1, "short one"), 3: (3, 0, rows[2][1]), 4: (2, 0, rows[3][1]),
                      5: (1, 0, None), 6: (1, 0, ""), 7: (3, 0, "x\n\nx")}
    assert drop_recurring_lines(empty(spark)).collect() == []


def test_distinct_lines_stay(spark):
    names = ["Ann", "Ben", "Cat", "Dan", "Eva", "Fay", "Gus", "Hal", "Ida", "Jon", "Kim", "Lea"]
    texts = ["I went to the market.\n1 2 3 4 5\nI went to the garden.", "I went to the garden.\n6 7 8 9 10\n1 2 3 4 6", "1 2 3 4 5\n1 2 3 4 7"]
    texts += [f"This page was written by {name} for all" for name in names]
    rows = drop_recurring_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).orderBy("doc_id").collect()
    assert [r.text for r in rows[:3]] == [texts[0], "6 7 8 9 10\n1 2 3 4 6", "1 2 3 4 7"]
    assert sum(r.n_dropped for r in rows[3:]) == len(names) - 1


# The plain patterns, for Python's regular expressions.
PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def strict_spans(text):
    spans = []
    for rank, kind in enumerate(KINDS):
        for m in re.finditer(PLAIN[kind], text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]:
                spans.append((m.start(), rank, f"{kind}:{m.start()}:{m.end()}"))
    return [s for _, _, s in sorted(spans)]


def test_personal_data_equals_plain_patterns(spark):
    # All addresses, numbers and credentials here are made up for the test.
    rng = random.Random(8)
    pieces = ["a@b.c", "x_@y.org", "@", ".", "1.2.3.4", "300.1.1.1", "0001.2.3.4", "+", "+1 (499) 555-6503", "4467920212765298", "-", " ",
              "é", "\n", "%a", "4012 8888 8888 1881", "12", "7", "😀", "word", "a.b@c-d.e_f@g.h", "+49.30.1234567", "(", ")", "1..2"]
    texts = ["".join(rng.choices(pieces, k=rng.randrange(1, 14))) for _ in range(1500)]
    texts += [None, "", "1" * 30000, "a" * 30000 + "@", "1 " * 20000, "a@" * 3000]
    frame = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, base string")
    for r in personal_data_report(frame).collect():
        spans = strict_spans(texts[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest(), repr(texts[r.doc_id])[:200]
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s.startswith(k) for s in spans) for k in KINDS]
        assert set(spans) <= set(r.spans.split(","))
    assert personal_data_report(empty(spark)).collect() == []


def test_votes_add_credentials(spark):
    # Made-up credentials.
    rng = random.Random(4)
    secret = lambda: "".join(rng.choices("0123456789abcdef", k=18))
    texts = [f"said password={secret()} then" for _ in range(40)] + ["plain words only"] * 40 + [f"see IsoStandard{i}Appendix{i} there" for i in range(20)]
    rows = find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).orderBy("doc_id").collect()
    assert all([tuple(s) for s in r.spans] == [("credential", 14, 32)] for r in rows[:40])
    assert not any(r.spans for r in rows[40:])
