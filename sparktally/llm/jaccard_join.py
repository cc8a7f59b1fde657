"""Exact Jaccard similarity join of documents on word shingles, by pivots in metric space.

Jaccard distance is a metric, so the distances to a pivot bound those between documents.
But unrelated texts share no shingle and are all at distance 1, which no pivot text can
tell apart.  So the first pivots are sets of shingles, and regions form in two steps:

1. The space of shingles is cut into as many groups as linked texts can differ by at
   least.  Two linked texts agree entirely on one of the groups each of them anchors on.
   Texts that share no anchor with another are alone.
2. Of the others, each belongs to the region of its rarest shared shingle.  A linked text
   may lack that one, so it is copied to the regions of its next rarest, over a border as
   wide as linked texts can differ.

Inside a region the most central text is compared with all others, and links merge texts
into components.  Texts of different components are compared further, with ever more
pivots, until each region is settled.  Windows leave out texts that cannot link: by
size, by how many rarer shingles both have, and by the triangle inequality, where the
distances to the same pivot differ by more than the join distance.  A short sketch of each
text, which counts some of the shingles that only one of two texts has, rules out most
other pairs before whole texts meet.

No region is ever gathered in one task, and no pair is given up.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparktally.llm.wordarrays import WHITE_SPACE, Slice, mix, slices, window_hashes, words_of
from sparktally.operators.common import broadcast_if_small, checkpointed
from sparktally.operators.components import connected_components

SHINGLE_WORDS = 5
LINK_PERCENT = 80
FIRST_PIVOTS = 1
PIVOT_GROWTH = 16
# Anchor groups beyond the needed number, so that groups of no or one shingle need not be used.
SPARE_GROUPS = 1.3
LEAST_GROUPS = 16
CELLS = 1024  # bits of a text's sketch


def shingles_of(part: Slice, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text of a slice, ordered by text, then hash.

    A text of fewer words, but not none, has all its words as its only shingle.
    """
    found = words_of(part, WHITE_SPACE, lower=True)
    hashes, first = window_hashes(found.hashes, found.rows, words)
    rows = found.rows[first]
    counts = np.bincount(found.rows, minlength=len(part.offsets) - 1)
    begins = np.cumsum(counts) - counts
    short = np.flatnonzero((counts > 0) & (counts < words))
    if len(short):
        whole = [mix(window_hashes(found.hashes[begins[r]:begins[r] + counts[r]], np.zeros(counts[r], int),
                                   counts[r])[0] + np.uint64(counts[r]))[0] for r in short]
        hashes, rows = np.concatenate([hashes, np.array(whole, np.uint64)]), np.concatenate([rows, short])
    order = np.argsort(hashes)
    order = order[np.argsort(rows[order], kind="stable")]
    hashes, rows = hashes[order], rows[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    return hashes[new], rows[new]


def size_class(sizes: np.ndarray) -> np.ndarray:
    """Class c holds the sizes from 4^(c+1) to 4^(c+2) - 1; smaller ones are in class 0."""
    return np.searchsorted(4 ** np.arange(2, 31), sizes, side="right")


def anchors_of(hashes: np.ndarray, rows: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Anchor hashes of each text and the text each belongs to.

    Linked texts differ in at most ``size * (100 - percent) / percent`` shingles, and
    each of those spoils one group.  So among the groups of either text, ranked by
    (most shingles, hash), the best one on which both agree is within that many plus
    one.  The rank needs no other text, so each text finds its anchors alone.
    """
    all_anchors, all_rows = [], []
    differ = sizes * (100 - percent) // percent
    own = size_class(sizes)
    for up in (0, 1):
        # Texts that can differ from a linked one at all; the second pass copies border texts one class up.
        wanted = (differ > 0) & ((up == 0) | (size_class(sizes * 100 // percent) > own))
        if not wanted.any():
            continue
        top = 4 ** (own + up + 2) - 1
        groups = np.maximum(LEAST_GROUPS, np.ceil(SPARE_GROUPS * (top * (100 - percent) // percent + 1))).astype(np.int64)
        groups[~wanted] = 0
        base = np.cumsum(groups) - groups
        mine = wanted[rows]
        text, shingle = rows[mine], mix(hashes[mine])
        slot = base[text] + ((shingle >> np.uint64(8)) % groups[text].astype(np.uint64)).astype(np.int64)
        order = np.argsort(slot, kind="stable")
        slot, text, shingle = slot[order], text[order], shingle[order]
        begins = np.flatnonzero(np.r_[True, slot[1:] != slot[:-1]])
        counts = np.diff(np.r_[begins, len(slot)])
        content, slot, text = np.add.reduceat(shingle, begins), slot[begins], text[begins]
        lacking = np.flatnonzero(wanted & (np.bincount(text, minlength=len(sizes)) <= differ))
        for row in lacking:  # too few filled groups: empty ones serve as well
            empty = np.setdiff1d(np.arange(base[row], base[row] + groups[row]), slot[text == row])
            slot, text = np.r_[slot, empty], np.r_[text, np.full(len(empty), row)]
            content, counts = np.r_[content, np.zeros(len(empty), np.uint64)], np.r_[counts, np.zeros(len(empty), int)]
        label = ((slot - base[text]) * 64 + own[text] + up).astype(np.uint64)
        anchor = mix(content + mix(label + np.uint64(1)))
        order = np.lexsort((anchor, -counts, text))
        anchor, text = anchor[order], text[order]
        begins = np.flatnonzero(np.r_[True, text[1:] != text[:-1]])
        rank = np.arange(len(text)) - np.repeat(begins, np.diff(np.r_[begins, len(text)]))
        chosen = rank <= differ[text]
        all_anchors.append(anchor[chosen])
        all_rows.append(text[chosen])
    if not all_anchors:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    anchors, rows = np.concatenate(all_anchors), np.concatenate(all_rows)
    order = np.argsort(rows, kind="stable")
    return anchors[order], rows[order]


def _describe_batches(batches: Iterator[pa.RecordBatch], words: int, percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch.column(1)):
            count = len(part.offsets) - 1
            hashes, rows = shingles_of(part, words)
            sizes = np.bincount(rows, minlength=count)
            ends = np.cumsum(sizes)
            sums = [np.r_[np.uint64(0), np.cumsum(mix(hashes ^ np.uint64(seed)))] for seed in (0x5EED, 0xFACADE)]
            digests = [(s[ends] - s[ends - sizes]).view(np.int64) for s in sums]
            anchors, owners = anchors_of(hashes, rows, sizes, percent)
            offsets = np.r_[0, np.cumsum(np.bincount(owners, minlength=count))].astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(part.first, count), pa.array(sizes), *map(pa.array, digests),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(anchors.view(np.int64)))],
                names=["doc_id", "n_shingles", "set_a", "set_b", "anchors"])


def parities(hashes: np.ndarray, rows: np.ndarray, texts: int) -> np.ndarray:
    """For each of ``texts`` texts, whether each cell holds an odd number of its shingles, 64 cells to an integer.

    A shingle that only one of two texts has changes one bit, so no more bits than that differ.
    """
    cell = (hashes % np.uint64(CELLS)).astype(np.int64)
    odd = np.bincount(rows * CELLS + cell, minlength=texts * CELLS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _set_batches(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch.column(1)):
            count = len(part.offsets) - 1
            hashes, rows = shingles_of(part, words)
            sizes = np.bincount(rows, minlength=count)
            lists = [pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values)) for offsets, values in (
                (np.arange(count + 1) * (CELLS // 64), parities(hashes, rows, count)), (np.r_[0, np.cumsum(sizes)], hashes.view(np.int64)))]
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(part.first, count), pa.array(sizes), *lists],
                                             names=["doc", "size", "parity", "shingles"])


def _sets(texts: DataFrame, words: int) -> DataFrame:
    """Shingles of each text, and the parities of their counts in cells."""
    return texts.mapInArrow(partial(_set_batches, words=words), "doc bigint, size bigint, parity array<bigint>, shingles array<bigint>")


def _compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shared, union = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.int64)
        for i, (one, other) in enumerate(zip(batch.column(2), batch.column(3))):
            a, b = (x.values.to_numpy().view(np.uint64) for x in (one, other))
            if len(a) > len(b):
                a, b = b, a
            shared[i] = np.count_nonzero(b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a)
            union[i] = len(a) + len(b) - shared[i]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(shared), pa.array(union)],
                                         names=["doc", "pivot", "n_shared", "n_union"])


def _anchored(described: DataFrame, classes: DataFrame) -> DataFrame:
    """``doc_id`` of the texts that share an anchor with a different text."""
    bounds = Window.partitionBy("anchor")
    shared = (described.select(F.explode("anchors").alias("anchor"), "set_a")
              .withColumns({"low": F.min("set_a").over(bounds), "high": F.max("set_a").over(bounds)})
              .where("low < high").select("set_a").distinct())
    return classes.join(shared, "set_a", "left_semi").select(F.col("component_id").alias("doc_id"))


def _regions(sets: DataFrame, percent: int) -> DataFrame:
    """``(region, doc, size, position)``: texts by the rarest shingles that they share with others.

    ``position`` counts the text's rarer shingles.  None of them is in a text that meets it
    here first.  Regions with equal texts count once, with the least positions.
    """
    border = F.expr(f"size - (size * {percent} + 99) div 100 + 1")
    rarest = (sets.select("doc", "size", F.explode("shingles").alias("shingle"))
              .withColumn("texts", F.count(F.lit(1)).over(Window.partitionBy("shingle"))).where("texts > 1")
              .groupBy("doc", "size").agg(F.array_sort(F.collect_list(F.struct("texts", "shingle"))).alias("shared"))
              .withColumn("alone", F.col("size") - F.size("shared")).where(F.col("alone") < border)
              .select("doc", "size", "alone", F.posexplode(F.slice("shared", 1, (border - F.col("alone")).cast("int"))).alias("place", "found"))
              .select("doc", "size", (F.col("alone") + F.col("place")).alias("position"), "found.shingle"))
    rarest = checkpointed(rarest)
    members = (rarest.groupBy("shingle").agg(F.min("doc").alias("low"), F.max("doc").alias("high"), F.bit_xor(F.xxhash64("doc")).alias("odd"),
                                             F.sum(F.shiftright(F.xxhash64("doc", F.lit(2)), 32)).alias("total"))
               .where("low < high").select("shingle", F.xxhash64("low", "high", "odd", "total").alias("region")))
    return rarest.join(members, "shingle").groupBy("region", "doc", "size").agg(F.min("position").alias("position"))


def link_components(documents: DataFrame, words: int = SHINGLE_WORDS, percent: int = LINK_PERCENT,
                    first_pivots: int = FIRST_PIVOTS) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` of every document.

    ``documents`` has a unique bigint ``doc_id`` and ``text``; other columns are
    ignored.  Texts link when they share at least ``percent`` of 100 of their
    distinct shingles of ``words`` words (A-Z folded, words split at ASCII white
    space).  ``component_id`` is the smallest doc_id reachable by links.  Null or
    wordless texts have no shingle and link with nothing; texts of fewer words are
    one shingle; equal texts always link.
    """
    texts = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    anchored = texts.mapInArrow(partial(_describe_batches, words=words, percent=percent),
                                "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, anchors array<bigint>")
    described = checkpointed(anchored.drop("anchors"))  # anchors take much room, and are read once
    classes = checkpointed(described.where("n_shingles > 0").groupBy("set_a", "set_b", "n_shingles")
                           .agg(F.min("doc_id").alias("component_id")))
    # Few enough ids are sent to the texts; else both are shuffled.
    sets = checkpointed(_sets(texts.join(broadcast_if_small(checkpointed(_anchored(anchored, classes))), "doc_id", "left_semi"), words))
    labels = _settle(checkpointed(_regions(sets, percent)), sets, percent, first_pivots)
    named = classes.join(labels.select(F.col("doc").alias("component_id"), "label"), "component_id", "left")
    named = named.select("set_a", "set_b", "n_shingles", F.coalesce("label", "component_id").alias("component_id"))
    return (described.join(named, ["set_a", "set_b", "n_shingles"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def _settle(regions: DataFrame, sets: DataFrame, percent: int, pivots: int) -> DataFrame:
    """Compare the texts of all regions until none has unlinked texts that could link: ``(doc, label)``."""
    labels = regions.sparkSession.createDataFrame([], "doc bigint, label bigint")
    sketches = broadcast_if_small(checkpointed(sets.join(regions.select("doc").distinct(), "doc", "left_semi").select("doc", "parity")))
    pivot_sketches = sketches.toDF("pivot", "pivot_parity")
    rows = regions.withColumns({"origin": F.lit(None).cast("bigint"), "distance": F.lit(None).cast("double")})
    while True:
        # Texts of a region that are all in one component need no more comparisons.
        rows = rows.join(labels, "doc", "left").withColumn("label", F.coalesce("label", "doc"))
        order = F.struct(F.col("position") / F.col("size"), F.xxhash64("doc"), "doc")
        spread = rows.groupBy("region").agg(F.min("label").alias("low"), F.max("label").alias("high"),
                                            F.min_by("label", order).alias("home"), F.min_by("doc", order).alias("first"))
        rows = checkpointed(rows.join(spread.where("low < high").drop("low", "high"), "region"))
        if rows.isEmpty():
            return labels
        chosen = (rows.where((F.col("label") != F.col("home")) | (F.col("doc") == F.col("first")))
                  .groupBy("region", F.pmod(F.xxhash64("doc", F.lit(1)), F.lit(pivots)).alias("part"))
                  .agg(F.min_by(F.struct(F.col("doc").alias("pivot"), *[F.col(c).alias(f"pivot_{c}") for c in (
                      "label", "size", "position", "origin", "distance")]), order).alias("p"))
                  .select("region", "p.*"))
        chosen = checkpointed(chosen)
        # Window of the triangle inequality: linked texts are as far from any one pivot, give or take the join distance.
        # Distances to different pivots, or missing ones, rule nothing out.
        apart = F.abs(F.col("distance") - F.col("pivot_distance")) > 1 - percent / 100 + 1e-9
        near = ~F.coalesce((F.col("origin") == F.col("pivot_origin")) & apart, F.lit(False))
        # Linked texts are of similar size, and what either has before their first common shingle the other lacks.
        # So do cells in which only one of them has an odd number of shingles.
        alike = F.least("size", "pivot_size") * 100 >= F.greatest("size", "pivot_size") * percent
        flipped = sum(F.bit_count(F.col("parity")[i].bitwiseXOR(F.col("pivot_parity")[i])) for i in range(CELLS // 64))
        for differ in (F.col("position") + F.col("pivot_position"), flipped):
            alike &= differ * (100 + percent) <= (F.col("size") + F.col("pivot_size")) * (100 - percent)
        pairs = (rows.join(sketches, "doc").join(chosen.join(pivot_sketches, "pivot"), "region").where((F.col("label") != F.col("pivot_label")) & alike & near)
                 .select(F.greatest("doc", "pivot").alias("doc"), F.least("doc", "pivot").alias("pivot")).distinct())
        compared = _compare(pairs, sets)
        links = compared.where(F.col("n_shared") * 100 >= F.col("n_union") * percent).select("doc", "pivot")
        if not links.isEmpty():
            labels = connected_components(links.union(labels), "doc", "pivot").toDF("doc", "label")
        # Pivots are done with; the others keep their distance to the first one that they were compared with.
        away = 1 - F.col("n_shared") / F.col("n_union")
        distances = (compared.select("doc", F.col("pivot").alias("first"), away.alias("measured"))
                     .union(compared.select("pivot", "doc", away)))
        rows = (rows.join(chosen.select("region", F.col("pivot").alias("doc")), ["region", "doc"], "left_anti")
                .join(distances, ["doc", "first"], "left")
                .select("region", "doc", "size", "position", F.when(F.col("distance").isNull() & F.col("measured").isNotNull(), F.col("first"))
                        .otherwise(F.col("origin")).alias("origin"), F.coalesce("distance", "measured").alias("distance")))
        pivots *= PIVOT_GROWTH


def _compare(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``(doc, pivot, n_shared, n_union)`` of the pairs."""
    pairs = checkpointed(pairs)
    ids = pairs.select(F.explode(F.array("doc", "pivot")).alias("doc")).distinct()
    needed = sets.join(broadcast_if_small(ids), "doc", "left_semi")
    for side in ("doc", "pivot"):
        pairs = pairs.join(needed.select(F.col("doc").alias(side), F.col("shingles").alias(f"{side}_shingles")), side)
    return checkpointed(pairs.select("doc", "pivot", "doc_shingles", "pivot_shingles")
                        .mapInArrow(_compare_batches, "doc bigint, pivot bigint, n_shared bigint, n_union bigint"))
