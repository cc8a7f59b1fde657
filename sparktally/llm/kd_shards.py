"""Shards of near equal size, cut by a k-d tree over document metadata.

The space of all documents is halved again and again at the weighted median of the
metadata dimension in which a part is widest, until every part holds one shard's share
of the bytes.  Medians are found digit by digit from small distributed histograms, and
the finished tree is a plain column expression, so texts are neither sorted nor joined.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparktally.operators.common import checkpointed

SHARDS = 16
# A cut may miss its share by this part of one shard; larger groups of equal texts are split by doc_id.
TOLERANCE = 0.002
DIMENSION_BITS = 14
DIGIT_BITS = 12
# Shifts of the digits of the two sort keys: (scaled dimension, text checksum), then a hash of doc_id.
DIGITS = [("near", s) for s in (36, 24, 12, 0)] + [("far", s) for s in (48, 36, 24, 12)]
# Rows of a shard are numbered in this many independent parts.
SLOT_PARTS = 256


@dataclass
class Node:
    first: int            # the shards from first to first + count - 1
    count: int
    weight: int = 0
    dimension: int = 0
    near: int = 0         # rows with a smaller (near, far) key go left
    far: int = 0
    left: Node | None = None
    right: Node | None = None


def text_size(text: Column) -> Column:
    """UTF-8 bytes of a text and one more, so that an empty or null text has a size too."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint") + 1


def _scaled(value: Column, low: float, high: float) -> Column:
    top = (1 << DIMENSION_BITS) - 1
    share = (F.coalesce(value.cast("double"), F.lit(low)) - low) / (high - low or 1.0)
    return F.floor(F.greatest(F.lit(0.0), F.least(F.lit(1.0), share)) * top).cast("bigint")


def _near(dimensions: Sequence[Column], which: int, checksum: Column) -> Column:
    return F.shiftleft(dimensions[which], 32) + checksum


def _per_node(nodes: list[Node], value) -> Column:
    """An expression of each row's node; ``value`` gives the column of one node."""
    return reduce(lambda rest, i: F.when(F.col("node") == i, value(nodes[i])).otherwise(rest),
                  range(len(nodes)), F.lit(None))


def _choose_dimensions(rows: DataFrame, nodes: list[Node], dimensions: list[str]) -> None:
    spreads = rows.groupBy("node").agg(F.sum("size").alias("weight"),
                                       *[(F.max(d) - F.min(d)).alias(d) for d in dimensions]).collect()
    for s in spreads:
        nodes[s.node].weight = s.weight
        nodes[s.node].dimension = max(range(len(dimensions)), key=lambda i: s[dimensions[i]])


def _find_medians(rows: DataFrame, nodes: list[Node], dimensions: list[str], tolerance: float) -> None:
    """Set each node's cut so that its left part holds the weight of half of its shards."""
    rows = rows.select("node", "size", "far", _per_node(
        nodes, lambda n: _near([F.col(d) for d in dimensions], n.dimension, F.col("checksum"))).alias("near"))
    wanted = {i: n.weight * (n.count // 2) / n.count for i, n in enumerate(nodes) if n.weight and n.count > 1}
    for key, shift in DIGITS:
        if not wanted:
            break
        # Rows that agree with a node's cut in all higher digits.
        agree = lambda n: ((F.col("near") == n.near) & (F.shiftright("far", shift + DIGIT_BITS) == n.far >> shift + DIGIT_BITS)
                           if key == "far" else F.shiftright("near", shift + DIGIT_BITS) == n.near >> shift + DIGIT_BITS)
        digit = F.shiftright(key, shift).bitwiseAND((1 << DIGIT_BITS) - 1)
        bins = (rows.where(F.col("node").isin(*wanted) & _per_node(nodes, agree)).groupBy("node", digit.alias("digit"))
                .agg(F.sum("size").alias("weight")).collect())
        for i in list(wanted):
            for b in sorted((b for b in bins if b.node == i), key=lambda b: b.digit):
                if b.weight > wanted[i]:
                    setattr(nodes[i], key, getattr(nodes[i], key) + (b.digit << shift))
                    if b.weight <= tolerance:  # the cut may stand on either side of so light a bin
                        if wanted[i] > b.weight / 2:
                            setattr(nodes[i], key, getattr(nodes[i], key) + (1 << shift))
                        del wanted[i]
                    break
                wanted[i] -= b.weight


def _goes_left(node: Node, dimensions: Sequence[Column], checksum: Column, far: Column) -> Column:
    near = _near(dimensions, node.dimension, checksum)
    return (near < node.near) | ((near == node.near) & (far < node.far))


def _shard(node: Node, dimensions: Sequence[Column], checksum: Column, far: Column) -> Column:
    if node.left is None:
        return F.lit(node.first)
    return F.when(_goes_left(node, dimensions, checksum, far), _shard(node.left, dimensions, checksum, far)).otherwise(
        _shard(node.right, dimensions, checksum, far))


def assign_shards(documents: DataFrame, dimensions: Sequence[Column] = (), shards: int = SHARDS) -> DataFrame:
    """All rows and columns of ``documents`` as ``row``, with ``size``, ``text_crc32``, ``shard`` and ``slot``.

    ``dimensions`` are numeric expressions of metadata; by default the text's length and
    language.  Null counts as the smallest value.  Equal texts with equal metadata share
    a shard unless together they outweigh the tolerance.  ``slot`` numbers the rows of
    each shard from 0 without gaps.
    """
    language = F.coalesce(F.ascii("lang") * 256 + F.ascii(F.substring("lang", 2, 1)), F.lit(0)) if "lang" in documents.columns else F.lit(0)
    dimensions = list(dimensions) or [F.log2(text_size(F.col("text"))), language]
    names = [f"d{i}" for i in range(len(dimensions))]
    text = F.col("text").cast("string")
    measured = documents.select(
        F.struct("*").alias("row"), text_size(text).alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("checksum"),
        F.shiftrightunsigned(F.xxhash64("doc_id"), 4).alias("far"), *[d.cast("double").alias(n) for d, n in zip(dimensions, names)])
    narrow = checkpointed(measured.drop("row"))
    ranges = narrow.agg(*[f(n).alias(f"{k}_{n}") for n in names for k, f in (("low", F.min), ("high", F.max))]).first()
    scaled = {n: _scaled(F.col(n), ranges[f"low_{n}"] or 0.0, ranges[f"high_{n}"] or 0.0) for n in names}
    columns = [F.col(n) for n in names]
    root = Node(0, shards)
    level, rows = [root], narrow.withColumns(scaled).withColumn("node", F.lit(0))
    while any(n.count > 1 for n in level):
        _choose_dimensions(rows, level, names)
        _find_medians(rows, level, names, TOLERANCE * root.weight / shards)
        below: list[Node] = []
        goes = []
        for n in level:
            at = len(below)
            if n.count == 1:
                below.append(n)
                goes.append(F.lit(at))
                continue
            n.left, n.right = Node(n.first, n.count // 2), Node(n.first + n.count // 2, n.count - n.count // 2)
            below += [n.left, n.right]
            goes.append(F.when(_goes_left(n, columns, F.col("checksum"), F.col("far")), at).otherwise(at + 1))
        place = reduce(lambda rest, i: F.when(F.col("node") == i, goes[i]).otherwise(rest), range(len(level)), F.lit(None))
        rows, level = checkpointed(rows.withColumn("node", place.cast("int"))), below
    placed = measured.withColumns(scaled).withColumn("shard", _shard(root, columns, F.col("checksum"), F.col("far")))
    return _number_slots(placed, rows.withColumn("shard", F.col("node")))  # leaves stand in the order of their shards


def _number_slots(placed: DataFrame, narrow: DataFrame) -> DataFrame:
    part = F.pmod("far", F.lit(SLOT_PARTS)).alias("part")
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    begins = (narrow.groupBy("shard", part).agg(F.count(F.lit(1)).alias("n"))
              .select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("begin")))
    inside = Window.partitionBy("shard", "part").orderBy("far", "checksum")
    return (placed.withColumn("part", part).join(F.broadcast(begins), ["shard", "part"])  # shards x SLOT_PARTS rows at most
            .select("row", "size", F.col("checksum").alias("text_crc32"), "shard",
                    (F.col("begin") + F.row_number().over(inside) - 1).alias("slot")))


def shard_documents(documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``(doc_id, size, text_crc32, law, shard, slot, grown_shard)`` of every document.

    Shards hold near equal bytes.  Another number of shards moves all cuts, so
    ``grown_shard`` is null.
    """
    narrow = [c for c in ("doc_id", "text", "lang") if c in documents.columns]
    placed = assign_shards(documents.select(*narrow), shards=shards)
    return placed.select("row.doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
