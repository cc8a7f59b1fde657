"""Quality rules, and an isolation forest over their statistics.

Each text is described by simple counts.  Fixed rules reject the plainly broken ones.
For the others, trees that split the statistics at random tell how few splits set a
text apart from all others; the score beyond which a text goes is calibrated on
labelled rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparktally.llm.wordarrays import WHITE_SPACE, repeated_words, separator_table, slices, words_of
from sparktally.operators.common import checkpointed

REPEAT_WINDOW = 5
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
TREES = 100
# Rows each tree is grown from; the forest is fitted on at most TREES * TREE_ROWS texts, the lowest by a hash of doc_id.
TREE_ROWS = 256
# Used where no row is labelled.
DEFAULT_THRESHOLD = 0.6
SYMBOLS = b"#*$%&|<>"

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_shouted"]


def _among(characters: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(characters)] = True
    return table


_COUNTED = {
    "word_chars": ~WHITE_SPACE & ~((np.arange(256) & 0xC0) == 0x80),  # each character's first byte
    "n_symbols": _among(SYMBOLS),
}
_CAPITAL = _among(bytes(range(ord("A"), ord("Z") + 1)))
_LINE_BREAK = separator_table((0x0A, 0x0A))


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch.column(1)):
            texts = len(part.offsets) - 1
            within = lambda flags: np.diff(np.r_[0, np.cumsum(flags)][part.offsets])
            counts = {name: within(table[part.data]) for name, table in _COUNTED.items()}
            capital = _CAPITAL[part.data]
            capital[1:] &= capital[:-1].copy()
            counts["n_shouted"] = within(capital)  # capitals that follow a capital
            words = words_of(part, WHITE_SPACE)
            counts["n_words"] = np.bincount(words.rows, minlength=texts)
            counts["n_repeat_words"] = repeated_words(words.hashes, words.rows, REPEAT_WINDOW, texts)
            lines = words_of(part, _LINE_BREAK)
            visible = np.r_[0, np.cumsum(~WHITE_SPACE[part.data])]
            real = visible[lines.ends] > visible[lines.starts]
            rows, hashes = lines.rows[real], lines.hashes[real]
            order = np.lexsort((hashes, rows))
            again = (hashes[order[1:]] == hashes[order[:-1]]) & (rows[order[1:]] == rows[order[:-1]])
            counts["n_lines"] = np.bincount(rows, minlength=texts)
            counts["n_dup_lines"] = np.bincount(rows[order[1:]][again], minlength=texts)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(part.first, texts), *(pa.array(counts[c].astype(np.int64)) for c in COUNTS)],
                names=["doc_id", *COUNTS])


def rule_statistics(documents: DataFrame) -> DataFrame:
    """The counts of every whole text, and whether it breaks a fixed rule. Null counts as empty."""
    texts = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    counted = texts.mapInArrow(_count_batches, "doc_id bigint, " + ", ".join(f"{c} bigint" for c in COUNTS))
    repeated = F.col("n_repeat_words") * 100 > F.col("n_words") * MOST_REPEATED_PERCENT
    return counted.withColumn("base_failed", (F.col("n_words") < LEAST_WORDS) | repeated)


def _measures(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Shares of symbols and of shouted capitals among a text's characters, one column each.

    Steps of a twentieth and a tenth: a license key or a code in a short text is no anomaly.
    """
    chars = np.maximum(np.asarray(counts["word_chars"], dtype=np.float64), 1)
    return np.column_stack([np.floor(counts["n_symbols"] / chars * 20), np.floor(counts["n_shouted"] / chars * 10)])


def _expected_path(rows: np.ndarray) -> np.ndarray:
    """Mean depth at which a random search tree of so many rows ends."""
    n = np.maximum(rows, 2).astype(np.float64)
    return np.where(rows > 1, 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n, 0.0)


def grow_tree(rows: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Split at random places of random columns; nodes are (column or -1, place, left, right, path length)."""
    nodes, limit = [], int(np.ceil(np.log2(max(len(rows), 2))))

    def add(members: np.ndarray, depth: int) -> int:
        at = len(nodes)
        nodes.append([-1, 0.0, 0, 0, depth + float(_expected_path(np.array(len(members))))])
        wide = np.flatnonzero(np.ptp(members, axis=0) > 0) if len(members) > 1 and depth < limit else []
        if len(wide):
            column = int(rng.choice(wide))
            place = rng.uniform(members[:, column].min(), members[:, column].max())
            left = members[:, column] <= place
            nodes[at][:2] = column, place
            nodes[at][2] = add(members[left], depth + 1)
            nodes[at][3] = add(members[~left], depth + 1)
        return at

    add(rows, 0)
    return np.array(nodes)


def anomaly_scores(measures: np.ndarray, trees: list[np.ndarray], tree_rows: int) -> np.ndarray:
    """Near 1 where few random splits set a row apart, below 0.5 where many are needed."""
    depth, every = np.zeros(len(measures)), np.arange(len(measures))
    for tree in trees:
        at = np.zeros(len(measures), dtype=np.int64)
        while True:
            column = tree[at, 0].astype(np.int64)
            inner = column >= 0
            if not inner.any():
                break
            left = measures[every, np.maximum(column, 0)] <= tree[at, 1]
            at = np.where(inner, np.where(left, tree[at, 2], tree[at, 3]).astype(np.int64), at)
        depth += tree[at, 4]
    return 2.0 ** (-depth / max(len(trees), 1) / max(float(_expected_path(np.array(tree_rows))), 1.0))


def _score_batches(batches: Iterator[pa.RecordBatch], trees: list[np.ndarray], tree_rows: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        measures = _measures({c: batch.column(c).to_numpy(zero_copy_only=False) for c in COUNTS})
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(anomaly_scores(measures, trees, tree_rows))],
                                         names=[*batch.schema.names, "anomaly"])


def calibrated_threshold(scored: DataFrame, labels: DataFrame) -> float:
    """The score that best parts labelled good rows from bad ones (largest difference of the shares beyond it)."""
    known = labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.max("quality").alias("quality"))
    steps = (scored.where(~F.col("base_failed")).select("doc_id", "anomaly").join(known, "doc_id")
             .groupBy(F.floor(F.col("anomaly") * 1000).alias("step"))
             .agg(F.count_if(F.col("quality") == 0).alias("bad"), F.count_if(F.col("quality") == 1).alias("good"))
             .orderBy(F.desc("step")).collect())
    bad, good = sum(s.bad for s in steps), sum(s.good for s in steps)
    if not bad or not good:
        return DEFAULT_THRESHOLD
    best, threshold, gone_bad, gone_good = 0.0, 1.0, 0, 0
    for s in steps:
        gone_bad, gone_good = gone_bad + s.bad, gone_good + s.good
        if gone_bad / bad - gone_good / good > best:
            best, threshold = gone_bad / bad - gone_good / good, s.step / 1000
    return threshold


def judge_documents(documents: DataFrame, labels: DataFrame, trees: int = TREES, tree_rows: int = TREE_ROWS,
                    seed: int = 7) -> DataFrame:
    """Rule counts, ``base_failed``, ``anomaly`` score and ``kept`` of every document.

    ``documents`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``quality``
    (1 good, 0 bad); other columns are ignored.  Null and empty texts break the rule on
    length.  Without labels the threshold is a fixed one.
    """
    statistics = checkpointed(rule_statistics(documents))
    sample = (statistics.where(~F.col("base_failed")).orderBy(F.xxhash64("doc_id"), "doc_id")
              .limit(trees * tree_rows).select(*COUNTS).toPandas())
    measures, rng = _measures({c: sample[c].to_numpy() for c in COUNTS}), np.random.default_rng(seed)
    size = min(tree_rows, len(measures))
    forest = [grow_tree(measures[rng.choice(len(measures), size, replace=False)], rng) for _ in range(trees)] if size else []
    schema = "doc_id bigint, " + ", ".join(f"{c} bigint" for c in COUNTS) + ", base_failed boolean, anomaly double"
    scored = statistics.mapInArrow(partial(_score_batches, trees=forest, tree_rows=size), schema)
    threshold = calibrated_threshold(scored, labels)
    return scored.withColumn("kept", ~F.col("base_failed") & (F.col("anomaly") < threshold))
