"""Find test items inside training texts with a distributed positional inverted index.

The index is cut by documents: each block holds some thousand texts and, for every
indexed word, the ascending list of places where it stands.  A phrase is looked up
from its rarest word: that word's list, moved by the word's offset in the phrase,
gives the possible beginnings, and the list of each next rarest word removes some.
A near match may lack its rarest words, so as many more lists as words may be lacking
give beginnings too.
Blocks are searched where they lie; only matches leave them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparktally.llm.wordarrays import NOT_ALPHANUMERIC, slices, words_of
from sparktally.operators.common import checkpointed

WINDOW_WORDS = 10
BLOCK_SLICES = 16
# A proximity match may lack this many words of a window (in proportion fewer of a shorter item) and hold the others
# this far from their places.
NEAR_MISSING = 2
NEAR_SLOP = 2
# Possible beginnings examined at a time.
BEGINNINGS = 1 << 20
# Test items searched at a time; more are searched in several passes over the index.
ITEMS_PER_PASS = 100_000

INDEX_SCHEMA = ("doc_ids array<bigint>, n_words array<bigint>, terms array<bigint>, counts array<bigint>, "
                "places binary")
FOUND_SCHEMA = ("doc_id bigint, n_words bigint, hits array<struct<start:bigint,end:bigint>>, items array<string>, "
                "near_items array<string>")


class Windows(NamedTuple):
    """Runs of consecutive item words; ``order`` lists the offsets of each from the rarest word to the commonest."""
    items: list[str | None]
    item: np.ndarray
    length: np.ndarray
    words: np.ndarray
    order: np.ndarray


def _words(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    hashes, rows = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for part in slices(pa.array(texts, pa.string())):
        found = words_of(part, NOT_ALPHANUMERIC, lower=True)
        hashes.append(found.hashes.view(np.int64))
        rows.append(found.rows + part.first)
    return np.concatenate(hashes), np.concatenate(rows)


def _index_batches(batches: Iterator[pa.RecordBatch], vocabulary: np.ndarray) -> Iterator[pa.RecordBatch]:
    def block(ids, parts):
        hashes = np.concatenate([w.hashes for w, _ in parts]).view(np.int64)
        counts = np.concatenate([np.bincount(w.rows, minlength=n) for w, n in parts])
        at = np.searchsorted(vocabulary, hashes)
        at[at == len(vocabulary)] = 0
        places = np.flatnonzero(vocabulary[at] == hashes) if len(vocabulary) else np.zeros(0, np.int64)
        term = at[places]
        places = places[np.argsort(term, kind="stable")]
        found = np.bincount(term, minlength=len(vocabulary))
        held = np.flatnonzero(found)
        one = lambda x: pa.array([x])
        return pa.RecordBatch.from_arrays(
            [one(ids), one(counts), one(vocabulary[held]), one(found[held]), one(places.astype(np.uint32).tobytes())],
            names=["doc_ids", "n_words", "terms", "counts", "places"])

    for batch in batches:
        ids, parts, first = batch.column(0).to_numpy(zero_copy_only=False), [], 0
        for part in slices(batch.column(1)):
            parts.append((words_of(part, NOT_ALPHANUMERIC, lower=True), len(part.offsets) - 1))
            upto = part.first + len(part.offsets) - 1
            if len(parts) == BLOCK_SLICES or upto == batch.num_rows:
                yield block(ids[first:upto], parts)
                parts, first = [], upto


def build_index(documents: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Store the places of the words of ``vocabulary`` (sorted hashes) in every whole text."""
    texts = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return checkpointed(texts.mapInArrow(partial(_index_batches, vocabulary=vocabulary), INDEX_SCHEMA))


def _windows(items: list[tuple[str | None, str | None]], size: int, frequency: dict[int, int]) -> Windows:
    hashes, rows = _words([text for _, text in items])
    counts = np.bincount(rows, minlength=len(items))
    begins = np.cumsum(counts) - counts
    number = np.where(counts > 0, np.maximum(1, counts - size + 1), 0)
    item = np.repeat(np.arange(len(items)), number)
    start = begins[item] + np.arange(len(item)) - np.repeat(np.cumsum(number) - number, number)
    length = np.minimum(size, counts[item])
    offsets = np.arange(size)
    inside = offsets < length[:, None]
    words = np.where(inside, hashes[np.minimum(start[:, None] + offsets, len(hashes) - 1)] if len(hashes) else 0, 0)
    often = np.array([frequency.get(int(w), 0) for w in hashes], dtype=np.int64)
    rank = np.where(inside, often[np.minimum(start[:, None] + offsets, len(hashes) - 1)] if len(hashes) else 0, 1 << 62)
    return Windows([i for i, _ in items], item, length, words, np.argsort(rank, axis=1, kind="stable"))


def _lists_of(windows: Windows, chosen: np.ndarray, rank: int, terms: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The list of each chosen window's word of a rank (0 is the rarest), and its length, 0 if the block lacks the word."""
    if not len(terms):
        return np.zeros(len(chosen), np.int64), np.zeros(len(chosen), np.int64)
    word = windows.words[chosen, windows.order[chosen, rank]]
    at = np.minimum(np.searchsorted(terms, word), len(terms) - 1)
    return at, np.where(terms[at] == word, counts[at], 0)


def _portions(windows: Windows, lacking: np.ndarray, rank: int, terms: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
    """The windows that have beginnings by their word of this rank, in portions of about ``BEGINNINGS``."""
    if rank >= windows.words.shape[1]:
        return []
    chosen = np.flatnonzero(lacking >= rank)
    number = _lists_of(windows, chosen, rank, terms, counts)[1]
    chosen, number = chosen[number > 0], number[number > 0]
    return np.split(chosen, np.flatnonzero(np.diff(np.cumsum(number) // BEGINNINGS)) + 1) if len(chosen) else []


def _matches(windows: Windows, lacking: np.ndarray, rank: int, chosen: np.ndarray, here: np.ndarray, terms: np.ndarray, counts: np.ndarray,
             places: np.ndarray, lists: np.ndarray, ends: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, ...]:
    """``(window, start, doc, exact)`` of the matches that begin by the places of each window's word of a rank."""
    at, number = _lists_of(windows, chosen, rank, terms, counts)
    window = np.repeat(chosen, number)
    place = places[np.repeat(lists[at], number) + np.arange(len(window)) - np.repeat(np.cumsum(number) - number, number)]
    start = place - windows.order[window, rank]
    doc = np.searchsorted(ends, place, side="right")
    missing = np.zeros(len(window), dtype=np.int64)  # words not at their places
    absent = np.zeros(len(window), dtype=np.int64)   # words not even near their places
    for k in range(windows.words.shape[1]):
        offset = windows.order[window, k]
        needed = offset < windows.length[window]
        word, first, end = windows.words[window, offset], ends[doc] - lengths[doc], ends[doc]
        holds = lambda p: (here[np.maximum(p, 0)] == word) & (p >= first) & (p < end)
        exact = holds(start + offset)
        near = exact.copy()
        for slop in range(1, NEAR_SLOP + 1):
            near |= holds(start + offset + slop) | holds(start + offset - slop)
        missing += needed & ~exact
        absent += needed & ~near
        keep = absent <= lacking[window]
        window, start, doc, missing, absent = (x[keep] for x in (window, start, doc, missing, absent))
    return window, start, doc, missing == 0


def _search_batches(batches: Iterator[pa.RecordBatch], windows: Windows) -> Iterator[pa.RecordBatch]:
    size = windows.words.shape[1]
    lacking = NEAR_MISSING * windows.length // size
    for batch in batches:
        for row in range(batch.num_rows):
            ids, lengths, terms, counts = (batch.column(c)[row].values.to_numpy(zero_copy_only=False) for c in range(4))
            places = np.frombuffer(batch.column(4)[row].as_buffer(), np.uint32).astype(np.int64)
            ends = np.cumsum(lengths)
            total = int(ends[-1]) if len(ends) else 0
            here = np.zeros(total + 2 * size + 2 * NEAR_SLOP, dtype=np.int64)  # the word at each place, 0 if not indexed
            here[places] = np.repeat(terms, counts)
            lists = np.cumsum(counts) - counts
            found = [_matches(windows, lacking, rank, chosen, here, terms, counts, places, lists, ends, lengths)
                     for rank in range(NEAR_MISSING + 1)
                     for chosen in _portions(windows, lacking, rank, terms, counts)]
            window, start, doc, exact = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 3 + (np.zeros(0, bool),)
            # Several words of a window can lead to the same beginning.
            _, once = np.unique(np.column_stack([window, start, doc]), axis=0, return_index=True)
            window, start, doc, exact = (x[once] for x in (window, start, doc, exact))
            near = ~exact
            covered = np.zeros(total + 1, dtype=np.int64)
            np.add.at(covered, start[exact], 1)
            np.add.at(covered, start[exact] + windows.length[window[exact]], -1)
            covered = np.cumsum(covered)[:total] > 0
            first, last = covered.copy(), covered.copy()
            first[1:] &= ~covered[:-1]
            last[:-1] &= ~covered[1:]
            begins = (ends - lengths)
            first[begins[lengths > 0]] |= covered[begins[lengths > 0]]
            last[ends[lengths > 0] - 1] |= covered[ends[lengths > 0] - 1]
            hits, items, nearby = ([[] for _ in ids] for _ in range(3))
            for a, b in zip(np.flatnonzero(first), np.flatnonzero(last) + 1):
                d = int(np.searchsorted(ends, a, side="right"))
                hits[d].append({"start": int(a - begins[d]), "end": int(b - begins[d])})
            for chosen, into in ((exact, items), (near, nearby)):
                for d, i in {(int(d), int(i)) for d, i in zip(doc[chosen], windows.item[window[chosen]])}:
                    if windows.items[i] is not None:
                        into[d].append(windows.items[i])
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(lengths, pa.int64()),
                 pa.array(hits, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                 pa.array(items, pa.list_(pa.string())), pa.array(nearby, pa.list_(pa.string()))],
                names=["doc_id", "n_words", "hits", "items", "near_items"])


def find_items(documents: DataFrame, items: DataFrame, window: int = WINDOW_WORDS,
               items_per_pass: int = ITEMS_PER_PASS) -> DataFrame:
    """``(doc_id, n_words, hits, items, near_items)`` of every document.

    Words are runs of digits, a-z (A-Z folded) and characters beyond ASCII.  ``hits``
    are the document's word ranges (end exclusive) covered by runs of ``window``
    consecutive words of an item, or by all words of a shorter item; ``items`` are the
    distinct ids of those items; ``near_items`` those of items of which a run occurs
    with a few words moved or missing.  Null texts have no words, and items without
    words match nothing; an item without an id hits, but is not listed.
    """
    queries = items.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text"))
    passes = max(1, -(-queries.count() // items_per_pass))
    found = None
    for k in range(passes):
        chosen = [(r.item_id, r.text) for r in
                  queries.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).collect()]
        vocabulary = np.unique(_words([text for _, text in chosen])[0])
        index = build_index(documents, vocabulary)
        pairs = index.select(F.explode(F.arrays_zip("terms", "counts")).alias("t")).groupBy("t.terms").agg(F.sum("t.counts"))
        windows = _windows(chosen, window, dict(map(tuple, pairs.collect())))
        part = index.mapInArrow(partial(_search_batches, windows=windows), FOUND_SCHEMA)
        found = part if found is None else found.union(part)
    if passes == 1:
        return found
    gather = lambda c: F.array_distinct(F.flatten(F.collect_list(c))).alias(c)
    return found.groupBy("doc_id", "n_words").agg(*map(gather, ("hits", "items", "near_items")))


def contamination(documents: DataFrame, items: DataFrame, window: int = WINDOW_WORDS,
                  items_per_pass: int = ITEMS_PER_PASS) -> DataFrame:
    """Per document the number of words inside item text, and a digest of the items found.

    ``contaminated`` is true if any word is hit.  ``items_sha256`` is of the item ids,
    sorted as strings and joined by commas; ``n_near_items`` counts items of which only
    proximity matches were found.
    """
    places = F.array_distinct(F.flatten(F.transform("hits", lambda h: F.sequence(h["start"], h["end"] - 1))))
    found = find_items(documents, items, window, items_per_pass).withColumn("items", F.array_sort(F.array_distinct("items")))
    return found.select(
        "doc_id", "n_words", F.size(places).cast("bigint").alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
        F.size(F.array_except("near_items", "items")).cast("bigint").alias("n_near_items"))
