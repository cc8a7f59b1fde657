"""Each delivered seq once, however its copies arrive, with a small state.

Sequence numbers are dense within a sender's range, so the seqs already seen are kept as
compressed bitmaps, one for each block of them, instead of one row of state each.  A
micro-batch may span any number of receive seconds: of several copies in it the earliest
counts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

BLOCK_BITS = 16
SEEN = "seen binary"
# Parts of a port's distinct items, each with its own state.
ITEM_PARTS = 64


def _first_copies(rows: pd.DataFrame, state: GroupState) -> pd.DataFrame:
    """Rows of seqs that no earlier micro-batch had; marks them as seen."""
    bits = zlib.decompress(state.get[0]) if state.exists else bytes(1 << BLOCK_BITS - 3)
    seen = np.unpackbits(np.frombuffer(bits, np.uint8))
    place = rows["seq"].to_numpy() & ((1 << BLOCK_BITS) - 1)
    new = seen[place] == 0
    seen[place] = 1
    state.update((zlib.compress(np.packbits(seen).tobytes(), 1),))
    return rows[new]


def _earliest(known: pd.DataFrame | None, rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows[rows["item"].notna()]
    rows = rows if known is None else pd.concat([known, rows])
    return rows.sort_values("batch_time", kind="stable").drop_duplicates("seq")


def _deliver(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    rows = None
    for chunk in chunks:
        rows = _earliest(rows, chunk)
    new = _first_copies(rows, state)
    yield pd.DataFrame({"seq": new["seq"], "port": new["port"], "item": new["item"], "first_batch_time": new["batch_time"]})


def _measure(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    rows, received, last = None, 0, None
    for chunk in chunks:
        rows, received = _earliest(rows, chunk), received + len(chunk)
        last = chunk["batch_time"].max() if last is None else max(last, chunk["batch_time"].max())
    yield pd.DataFrame({"port": [key[0]], "n_received": [received], "n_items": [len(_first_copies(rows, state))], "last_batch_time": [last]})


def _count(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    rows = None
    for chunk in chunks:
        rows = _earliest(rows, chunk)
    added = _first_copies(rows, state).groupby("item").size()
    yield pd.DataFrame({"port": np.full(len(added), key[0], np.int32), "item": added.index.to_numpy(np.int64), "added": added.to_numpy(np.int64)})


def _by_block(stream: DataFrame):
    return stream.withColumn("block", F.shiftright("seq", BLOCK_BITS)).groupBy("port", "block")


def delivered_once(stream: DataFrame) -> DataFrame:
    """``seq, port, item, first_batch_time``, as soon as a seq arrives with an item for the first time."""
    return _by_block(stream.where(F.col("item").isNotNull())).applyInPandasWithState(
        _deliver, "seq bigint, port int, item bigint, first_batch_time timestamp", SEEN, "append", GroupStateTimeout.NoTimeout)


def delivered_counts(stream: DataFrame) -> DataFrame:
    """``port, item, added``: how often each micro-batch delivers an item for the first time, in one or more rows for each item."""
    return _by_block(stream.where(F.col("item").isNotNull())).applyInPandasWithState(
        _count, "port int, item bigint, added bigint", SEEN, "append", GroupStateTimeout.NoTimeout)


def received_lengths(stream: DataFrame) -> DataFrame:
    """``port, n_received, n_items, last_batch_time`` of what each micro-batch adds, in one or more rows for each port."""
    return _by_block(stream).applyInPandasWithState(
        _measure, "port int, n_received bigint, n_items bigint, last_batch_time timestamp", SEEN, "append", GroupStateTimeout.NoTimeout)


def _new_items(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Items that no earlier micro-batch had, each with its earliest time in this one."""
    first = pd.concat([chunk.groupby("item")["batch_time"].min() for chunk in chunks]).groupby(level=0).min()
    items = first.index.to_numpy(np.int64)
    known = np.frombuffer(zlib.decompress(state.get[0]), np.int64) if state.exists else np.empty(0, np.int64)
    new = ~np.isin(items, known)
    if new.any():
        state.update((zlib.compress(np.union1d(known, items[new]).tobytes(), 1),))
    yield pd.DataFrame({"port": np.full(new.sum(), key[0], np.int32), "item": items[new], "first_seen": first[new].array})


def first_seen_items(stream: DataFrame, parts: int = ITEM_PARTS) -> DataFrame:
    """``port, item, first_seen``, as soon as an item arrives on a port for the first time.

    The state is the distinct items themselves, in ``parts`` sorted arrays for each port.
    """
    return (stream.where(F.col("item").isNotNull() & F.col("port").isNotNull()).select("port", "item", "batch_time")
            .withColumn("part", F.pmod(F.xxhash64("item"), F.lit(parts))).groupBy("port", "part")
            .applyInPandasWithState(_new_items, "port int, item bigint, first_seen timestamp", SEEN, "append", GroupStateTimeout.NoTimeout))
