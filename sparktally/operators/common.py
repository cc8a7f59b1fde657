"""Small helpers shared by operators: size-checked broadcast, one-row joins."""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparktally.session import checkpoint_root

# A side with at most this many rows is broadcast; larger sides are shuffled.
BROADCAST_ROW_LIMIT = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only after counting it; beyond the limit the
    planner is left to choose a shuffle join.

    Meant for configuration tables (runs, parameters) whose size is not tied to
    the data volume; the count is one cheap job on a small table.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


# Rows that one task of spread_rows() gets, about, as long as the number of tasks allows it.
TASK_ROWS = 500_000


def spread_rows(df: DataFrame, *keys: str) -> DataFrame:
    """Deal the rows over tasks by ``keys``: more tasks for a larger ``df``, rather than larger ones.

    There are at most ``spark.shuffle.sort.bypassMergeThreshold`` tasks (or one per core, if that
    is more): up to that number rows are written out as they are read, beyond it each input
    split is first sorted in memory.  Raise the setting to get smaller tasks from a huge ``df``.
    """
    context = df.sparkSession.sparkContext
    most = int(context.getConf().get("spark.shuffle.sort.bypassMergeThreshold", "200"))
    return df.repartition(max(context.defaultParallelism, min(most, math.ceil(df.count() / TASK_ROWS))), *keys)


def join_one_row_results(*frames: DataFrame) -> DataFrame:
    """Put one-row aggregate results side by side in a single row.

    Every input must be a global aggregate (exactly one row), so this joins
    constants and never multiplies data.
    """
    keyed = [f.withColumn("_one", F.lit(1)) for f in frames]
    return reduce(lambda a, b: a.join(b, "_one"), keyed).drop("_one")


def checkpointed(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder once and read it from there.

    The result has no lineage: a lost executor costs only the tasks it ran.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint()


# Frames that materialize() persisted inside the current released_caches() block.
_PERSISTED: ContextVar[list[DataFrame] | None] = ContextVar("persisted", default=None)


@contextmanager
def released_caches() -> Iterator[None]:
    """Release, at the end, what :func:`materialize` persisted inside the block.

    For code that runs again and again in one session, such as a micro-batch: its
    results have to be written before the block ends.
    """
    frames: list[DataFrame] = []
    token = _PERSISTED.set(frames)
    try:
        yield
    finally:
        _PERSISTED.reset(token)
        for frame in frames:
            frame.unpersist()


def materialize(df: DataFrame, cut_lineage: bool = False) -> DataFrame:
    """Compute an intermediate that several results read only once.

    By default the rows are persisted in memory and on disk the first time a
    query reads them; a lost block is recomputed from its (deterministic)
    lineage.  With ``cut_lineage`` they are written to the checkpoint folder
    named by ``spark.checkpoint.dir`` (shared storage on a cluster) and the
    lineage is cut, for long chains that should not be replayed from the raw
    input after a failure.
    """
    from pyspark import StorageLevel
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    if not cut_lineage:
        if _PERSISTED.get() is not None:
            _PERSISTED.get().append(cached)
        return cached
    spark = df.sparkSession
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    # Writing a checkpoint runs a second job over its input; the persisted copy
    # keeps that job from recomputing the plan, and is released once written.
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()


# A key is hot when it holds at least this share of the big side's rows ...
HOT_KEY_SHARE = 1e-3
# ... and at least this many rows; so there are at most 1/HOT_KEY_SHARE hot keys.
HOT_KEY_MIN_ROWS = 10_000
# Number of tasks a hot key's rows are spread over.
HOT_KEY_SALTS = 64


def hot_keys(key_counts: DataFrame, on: list[str], count_col: str, total: int,
             share: float | None = None, min_rows: int | None = None) -> DataFrame:
    """Keys whose row count is at least ``share`` of ``total`` (and ``min_rows``).

    The counts sum to at most ``total``, so at most ``1 / share`` keys qualify:
    the result is small by construction and safe to broadcast.
    """
    share = HOT_KEY_SHARE if share is None else share
    min_rows = HOT_KEY_MIN_ROWS if min_rows is None else min_rows
    threshold = max(min_rows, int(total * share))
    return key_counts.where(F.col(count_col) >= threshold).select(*on)


def skew_aware_join(big: DataFrame, small: DataFrame, on: list[str], key_counts: DataFrame, count_col: str,
                    salt_cols: list[str], salts: int | None = None, how: str = "inner") -> DataFrame:
    """Join ``big`` to ``small`` on ``on``, spreading hot keys of ``big`` over ``salts`` tasks.

    ``key_counts`` gives, per key, how many ``big`` rows carry it.  One small
    aggregation finds the total and the largest count; when no key reaches the
    hot threshold (see :func:`hot_keys`) this is a plain join.  Otherwise rows
    of ``big`` with a hot key get a salt from a hash of ``salt_cols`` and the
    ``small`` rows of hot keys are copied once per salt, so only the (at most
    ``1 / HOT_KEY_SHARE``) hot keys are replicated.
    """
    salts = HOT_KEY_SALTS if salts is None else salts
    stats = key_counts.agg(F.sum(count_col).alias("total"), F.max(count_col).alias("top")).first()
    total, top = int(stats["total"] or 0), int(stats["top"] or 0)
    if top < max(HOT_KEY_MIN_ROWS, int(total * HOT_KEY_SHARE)):
        return big.join(small, on, how)
    hot = hot_keys(key_counts, on, count_col, total)
    marks = F.broadcast(hot.withColumn("_hot", F.lit(True)))
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in salt_cols]), F.lit(salts))
    salted_big = (big.join(marks, on, "left")
                  .withColumn("_salt", F.when(F.col("_hot"), salt).otherwise(F.lit(0).cast("bigint")))
                  .drop("_hot"))
    copies = F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    salted_small = (small.join(marks, on, "left")
                    .withColumn("_salt", F.explode(copies.cast("array<bigint>"))).drop("_hot"))
    return salted_big.join(salted_small, [*on, "_salt"], how).drop("_salt")
