"""Triangle counts of large graphs on packed blocks of edges.

Vertices are dealt to ``parts`` colours by a hash.  The edges between two colours are packed
into small binary blocks, and each block goes to the sorted colour triples that hold both
colours.  A triangle is counted once, in the triple of its own colours.  An edge is thus sent
``parts`` times at a few bytes, instead of once with the neighbour list of its end; more edges
give more triples, not larger ones.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Edges that one colour triple gets, about, at most, and the fewest colours.
TRIPLE_EDGES = 10_000_000
LEAST_PARTS = 4
# Edges packed at once, and two-edge paths looked up at once.
PACKED_EDGES = 2_000_000
PATHS = 2_000_000
_MIX = np.uint64(0x9E3779B97F4A7C15)


def parts_for(edges: int) -> int:
    """Colours with which a triple gets at most about ``TRIPLE_EDGES`` edges."""
    return max(LEAST_PARTS, math.ceil(math.sqrt(6 * edges / TRIPLE_EDGES)))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = x.view(np.uint64) * _MIX
    return (x ^ (x >> np.uint64(32))) * _MIX


def _packed(a: np.ndarray, b: np.ndarray) -> bytes:
    """Edges sorted by ``a``: its steps and ``b``, byte by byte, so that equal high bytes take no room."""
    steps = np.diff(a, prepend=np.int64(0))
    return zlib.compress(b"".join(x.view(np.uint8).reshape(-1, 8).T.tobytes() for x in (steps, b)), 1)


def _unpacked(block: bytes) -> np.ndarray:
    planes = np.frombuffer(zlib.decompress(block), np.uint8).reshape(2, 8, -1)
    edges = planes.transpose(0, 2, 1).copy().view(np.int64)[:, :, 0]
    edges[0] = np.cumsum(edges[0])
    return edges


def _pack(frame: pd.DataFrame, parts: int) -> pd.DataFrame:
    group, u, v = (np.ascontiguousarray(frame[c].to_numpy(np.int64)) for c in ("bucket", "u", "v"))
    cu, cv = ((_mixed(x) >> np.uint64(33)).astype(np.int64) % parts for x in (u, v))
    swap = cu > cv
    a, b = np.where(swap, v, u), np.where(swap, u, v)
    block = (group * parts + np.minimum(cu, cv)) * parts + np.maximum(cu, cv)
    order = np.lexsort((a, block))
    a, b, block = a[order], b[order], block[order]
    starts = np.flatnonzero(np.diff(block, prepend=block[0] - 1))
    ends, first = np.append(starts[1:], len(block)), block[starts]
    return pd.DataFrame({"bucket": first // parts**2, "i": first // parts % parts, "j": first % parts,
                         "edges": [_packed(a[s:e], b[s:e]) for s, e in zip(starts, ends)]})


def _triangles(edges: np.ndarray) -> int:
    """Triangles of distinct edges, each found at its vertex of lowest degree."""
    if edges.shape[1] < 3:
        return 0
    ids, ends = np.unique(edges, return_inverse=True)
    n, ends = len(ids), ends.reshape(2, -1)
    rank = np.empty(n, np.int64)
    rank[np.argsort(np.bincount(ends.ravel(), minlength=n), kind="stable")] = np.arange(n)
    ends = rank[ends]
    known = np.sort(ends.min(axis=0) * n + ends.max(axis=0))
    src, dst = known // n, known % n
    later = np.cumsum(np.bincount(src, minlength=n))[src] - np.arange(len(src)) - 1
    # Most paths are open: a table of hash bits tells, and only the others are searched for.
    bits = np.uint64(64 - max(10, (4 * len(known)).bit_length()))
    table = np.zeros(1 << 64 - int(bits), bool)
    table[(known.view(np.uint64) * _MIX) >> bits] = True
    total, done, paths = 0, 0, np.cumsum(later)
    while done < len(src):
        before = paths[done - 1] if done else 0
        end = max(done + 1, int(np.searchsorted(paths, before + PATHS, "right")))
        count = later[done:end]
        first = np.repeat(np.arange(done, end), count)
        second = first + 1 + np.arange(len(first)) - np.repeat(np.cumsum(count) - count, count)
        closing = dst[first] * n + dst[second]
        closing = closing[table[(closing.view(np.uint64) * _MIX) >> bits]]
        place = np.minimum(np.searchsorted(known, closing), len(known) - 1)
        total += int(np.count_nonzero(known[place] == closing))
        done = end
    return total


def _count(rows: pd.DataFrame) -> pd.DataFrame:
    """Triangles whose sorted colours are those of this triple."""
    found = _triangles(np.concatenate([_unpacked(x) for x in rows["edges"]], axis=1))
    if rows["low"].iloc[0] != rows["high"].iloc[0]:
        # Two equal colours: triangles inside that colour belong to its own triple.
        inside = rows["edges"][rows["i"] == rows["j"]]
        found -= _triangles(np.concatenate([_unpacked(x) for x in inside], axis=1)) if len(inside) else 0
    return pd.DataFrame({"bucket": rows["bucket"].iloc[:1], "n_triangles": [found]})


def triangles_in_blocks(edges: DataFrame, parts: int) -> DataFrame:
    """``bucket, n_triangles`` of distinct undirected edges ``bucket, u, v``, in one or more rows for each bucket."""
    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for frame in frames:
            held.append(frame)
            size += len(frame)
            if size >= PACKED_EDGES:
                yield _pack(pd.concat(held), parts)
                held, size = [], 0
        if size:
            yield _pack(pd.concat(held), parts)

    blocks = edges.select("bucket", "u", "v").mapInPandas(pack, "bucket long, i long, j long, edges binary")
    third = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long")))
    triples = blocks.select("*", third.alias("k")).select(
        "bucket", "i", "j", "edges", F.least("i", "j", "k").alias("low"), F.greatest("i", "j", "k").alias("high"),
        (F.col("i") + F.col("j") + F.col("k")).alias("sum"))
    return triples.groupBy("bucket", "low", "high", "sum").applyInPandas(_count, "bucket long, n_triangles long")
