"""Finds every run of repeated words in a text, and collapses each to its first period.

A run is a stretch of words with a smallest period q and at least two periods that no
neighbouring word extends.  Every run has a root that is the longest Lyndon word at its
first word, in the order of words or in the reversed order.  So each word gives two
candidates.  The longest common extension to the right, and to the left, tells how far a
candidate's period holds.  Suffix trees of the words and of their reversal answer these
extensions in constant time: the lowest common ancestor of two leaves is the shallowest
node on the tour between them.

Words outside all repeated windows are in no long run, so trees are built of the rest only.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparktally.llm.wordarrays import WHITE_SPACE, repeated_places, slices, words_of

LEAST_WORDS = 12
LEAST_PERIODS = 2
WORD = re.compile(rb"[^\x20\x09-\x0D]+")
RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"
END = np.iinfo(np.int64).max


class SuffixTree:
    """Suffix tree of integer symbols, the last of which is unique."""

    def __init__(self, symbols: list[int]):
        self.starts, self.ends, self.parents = self._build(symbols)
        self._tour(symbols)

    @staticmethod
    def _build(symbols: list[int]) -> tuple[list[int], list[int], list[int]]:
        """Ukkonen's construction: first and last position of the label above each node, and its parent.

        Nodes are numbered as they arise; ``children`` maps (node, symbol) in one integer.
        """
        width = max(symbols) + 1
        starts, ends, parents, links = [0], [0], [0], [0]
        children: dict[int, int] = {}
        node = edge = length = waiting = 0  # the active point, and suffixes not yet in the tree
        for at, symbol in enumerate(symbols):
            waiting += 1
            fresh = 0  # inner node that awaits its suffix link
            while waiting:
                if not length:
                    edge = at
                key = node * width + symbols[edge]
                child = children.get(key)
                if child is None:
                    children[key] = len(starts)
                    starts.append(at)
                    ends.append(END)
                    parents.append(node)
                    links.append(0)
                    if fresh:
                        links[fresh] = node
                    fresh = 0
                else:
                    start = starts[child]
                    span = min(ends[child], at + 1) - start
                    if length >= span:  # walk down
                        edge += span
                        length -= span
                        node = child
                        continue
                    if symbols[start + length] == symbol:
                        length += 1
                        if fresh:
                            links[fresh] = node
                        break
                    middle = len(starts)
                    starts += (start, at)
                    ends += (start + length, END)
                    parents += (node, middle)
                    links += (0, 0)
                    children[key] = parents[child] = middle
                    children[middle * width + symbol] = middle + 1
                    starts[child] = start + length
                    children[middle * width + symbols[start + length]] = child
                    if fresh:
                        links[fresh] = middle
                    fresh = middle
                waiting -= 1
                if node:
                    node = links[node]
                elif length:
                    length -= 1
                    edge = at - waiting + 1
        return starts, ends, parents

    def _tour(self, symbols: list[int]) -> None:
        """Visit the nodes in the order of their labels.

        ``rank`` is the place of each suffix among the leaves.  Between two successive
        leaves only the depth of the shallowest node matters, so only that is kept;
        ``lowest[k]`` has the least of 2^k successive ones.
        """
        size, text = len(symbols), np.array(symbols)
        starts, parents = np.array(self.starts), np.array(self.parents)
        # Children side by side, last symbol first, as a stack takes them.
        order = np.lexsort((-text[starts[1:]], parents[1:])) + 1
        first = np.searchsorted(parents[order], np.arange(len(starts) + 1)).tolist()
        order, lengths = order.tolist(), (np.minimum(self.ends, size) - starts).tolist()
        rank, between = [0] * size, []
        stack, depths, seen, shallowest = [0], [0] * len(starts), 0, 0
        parents = self.parents
        while stack:
            node = stack.pop()
            above = depths[parents[node]]
            if above < shallowest:
                shallowest = above
            low, high = first[node], first[node + 1]
            depth = depths[node] = above + lengths[node]
            if low == high:
                rank[size - depth] = seen
                seen += 1
                between.append(shallowest)
                shallowest = depth
            else:
                stack += order[low:high]
        self.rank = np.array(rank)
        self.lowest = [np.array(between)]
        while 2 << len(self.lowest) - 1 <= size:
            last, half = self.lowest[-1], 1 << len(self.lowest) - 1
            self.lowest.append(np.minimum(last[:-half], last[half:]))

    def common(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Number of symbols that the suffixes from ``one`` and from ``other`` (never equal) share at their beginnings."""
        a, b = self.rank[one], self.rank[other]
        low, high = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.frexp(high - low)[1] - 1
        found = np.empty(len(low), np.int64)
        for k in np.unique(level):
            mine = level == k
            found[mine] = np.minimum(self.lowest[k][low[mine]], self.lowest[k][high[mine] - (1 << int(k))])
        return found


def next_smaller(values: list[int]) -> list[int]:
    """For each value the place of the next one that is smaller; the number of values if there is none."""
    found, waiting = [len(values)] * len(values), []
    for at, value in enumerate(values):
        while waiting and values[waiting[-1]] > value:
            found[waiting.pop()] = at
        waiting.append(at)
    return found


def runs_of(symbols: np.ndarray, least: int) -> np.ndarray:
    """``(start, length, period)`` of all runs of at least ``least`` symbols, ordered."""
    size = len(symbols)
    if size < LEAST_PERIODS:
        return np.zeros((0, 3), np.int64)
    symbols = np.unique(symbols, return_inverse=True)[1] + 1
    right, left = SuffixTree([*symbols.tolist(), 0]), SuffixTree([*symbols[::-1].tolist(), 0])
    ranks = right.rank[:size]
    starts = np.tile(np.arange(size), 2)
    ends = np.array(next_smaller(ranks.tolist()) + next_smaller((-ranks).tolist()))
    starts, ends = starts[ends < size], ends[ends < size]
    after = right.common(starts, ends)
    # The reversal's suffix from place p begins with the symbol before size - p.
    before = np.zeros(len(starts), np.int64)
    inner = starts > 0
    before[inner] = left.common(size - starts[inner], size - ends[inner])
    found = np.stack([starts - before, ends - starts + before + after, ends - starts], axis=1)
    return np.unique(found[found[:, 1] >= np.maximum(least, LEAST_PERIODS * found[:, 2])], axis=0)


def _find_batches(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch.column(1)):
            count = len(part.offsets) - 1
            words = words_of(part, WHITE_SPACE)
            # A run of L words and period q repeats a window of L - q >= L / 2 words, and such windows cover it.
            inside = np.flatnonzero(repeated_places(words.hashes, words.rows, -(-least // LEAST_PERIODS)))
            rows = words.rows[inside]
            first = np.searchsorted(words.rows, np.arange(count + 1))
            # One tree for all stretches of the slice; a symbol of its own ends each, so no run crosses it.
            breaks = np.flatnonzero((np.diff(inside) > 1) | (np.diff(rows) > 0)) + 1
            symbols = np.insert(np.unique(words.hashes[inside], return_inverse=True)[1], breaks, -1 - np.arange(len(breaks)))
            places = np.insert(inside, breaks, -1)
            runs = runs_of(symbols, least)
            runs[:, 0] = places[runs[:, 0]]
            owners = words.rows[runs[:, 0]]
            dropped = np.zeros(len(words.hashes) + 1, np.int64)
            np.add.at(dropped, runs[:, 0] + runs[:, 2], 1)
            np.add.at(dropped, runs[:, 0] + runs[:, 1], -1)
            kept = np.cumsum(dropped)[:-1] == 0
            data = part.data.tobytes()
            texts = []
            for row in range(count):
                text = data[part.offsets[row]:part.offsets[row + 1]].split()
                mine = kept[first[row]:first[row + 1]]
                texts.append(b" ".join(text if mine.all() else [text[i] for i in np.flatnonzero(mine)]))
            offsets = np.searchsorted(owners, np.arange(count + 1)).astype(np.int32)
            columns = [runs[:, 0] - first[owners], runs[:, 1], runs[:, 2]]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(part.first, count),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(map(pa.array, columns), ["start", "length", "period"])),
                 pa.array(texts, pa.binary()).cast(pa.string())],
                names=["doc_id", "runs", "collapsed"])


def find_runs(documents: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """``(doc_id, runs, collapsed)`` of every document.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored, and equal rows
    give equal results.  ``runs`` has all runs of at least ``least`` words (split at ASCII
    white space) and two periods, by start, then period.  ``collapsed`` joins by single
    spaces the words that no run repeats: each run keeps its first period.  A null or
    wordless text has no runs and collapses to an empty one.
    """
    texts = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return texts.mapInArrow(partial(_find_batches, least=least), f"doc_id bigint, runs {RUNS}, collapsed string")


def runs_report(documents: DataFrame) -> DataFrame:
    """Per document the number of runs, its longest run, and digests of all runs and of the collapsed text."""
    longest = F.expr("array_max(transform(runs, r -> struct(r.length, -r.start AS start, -r.period AS period)))")
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')")
    return (find_runs(documents).withColumn("top", longest)
            .select("doc_id", F.size("runs").cast("bigint").alias("n_runs"),
                    (-F.col("top.start")).alias("start"), F.col("top.length").alias("length"), (-F.col("top.period")).alias("period"),
                    F.expr("1000 * top.length div -top.period").alias("exponent_milli"),
                    F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))
