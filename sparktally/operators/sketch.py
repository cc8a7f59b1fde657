"""Count Sketch, exact frequency moments and top-k, per run.

Inputs are *frequency tables*: ``keys + (item, freq)`` with one row per
distinct item.  The sketch is linear, so it is built from the frequency table
(one update per distinct item, weighted by its frequency) and equals the
sketch of the raw stream.  A sketch is sparse: ``keys + (row, bucket,
counter)`` with non-zero counters only; a missing cell is 0.

Each key carries its own parameters as columns: ``d`` rows, ``w`` buckets,
``seed`` for the hash family and ``k`` for top-k.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparktally.functions.hashing import SKETCH_COEFFICIENTS, sketch_bucket_and_sign, sketch_coefficients
from sparktally.operators.common import broadcast_if_small

# Largest sketch (in non-zero cells over all keys) that is broadcast for lookups.
SKETCH_BROADCAST_CELLS = 2_000_000

Keys = Sequence[str]


def frequency_table(items: DataFrame, keys: Keys = ()) -> DataFrame:
    """Exact frequency of each item per key: ``keys + (item, freq)``."""
    return items.groupBy(*keys, "item").agg(F.count(F.lit(1)).alias("freq"))


def sketch_rows(params: DataFrame, keys: Keys = ()) -> DataFrame:
    """One row per key and sketch row with its width and hash coefficients k0..k5.

    Small (the sum of d over keys): the coefficients are hashed here once, not
    once per item.
    """
    rows = params.select(*keys, "w", "seed", F.explode(F.sequence(F.lit(0), F.col("d") - 1)).alias("row"))
    coefficients = sketch_coefficients(F.col("seed"), F.col("row"))
    return rows.select(*keys, F.col("row").cast("int").alias("row"), "w",
                       *[c.alias(f"k{j}") for j, c in enumerate(coefficients)])


def _with_hash_rows(freqs: DataFrame, params: DataFrame, keys: Keys) -> DataFrame:
    """One row per (key, item, sketch row) with its bucket and sign."""
    rows = sketch_rows(params, keys)
    bucket, sign = sketch_bucket_and_sign(F.col("item"), [F.col(f"k{j}") for j in range(SKETCH_COEFFICIENTS)], F.col("w"))
    return (freqs.join(F.broadcast(rows), list(keys))
            .select(*keys, "item", "freq", "row", bucket.alias("bucket"), sign.alias("sign")))


def count_sketch(freqs: DataFrame, params: DataFrame, keys: Keys = ()) -> DataFrame:
    """Non-zero cells ``keys + (row, bucket, counter)``: counter = sum of sign * freq.

    ``params`` has one row per key with ``d, w, seed`` (a small configuration
    table, broadcast).  Partial aggregation folds every partition's updates
    into at most d*w cells per key before the shuffle.
    """
    hashed = _with_hash_rows(freqs, params, keys)
    return (hashed.groupBy(*keys, "row", "bucket")
            .agg(F.sum(F.col("sign").cast("long") * F.col("freq")).alias("counter"))
            .where(F.col("counter") != 0))


def estimates_from_hashes(hashed: DataFrame, sketch: DataFrame, keys: Keys = ()) -> DataFrame:
    """Per item, the median over rows of sign * counter(row, bucket).

    ``hashed`` has ``keys + (item, freq, row, bucket, sign)``; the sketch is a
    bounded table (d*w cells per key) joined on ``(keys, row, bucket)``, and a
    missing cell reads as 0.  An even d averages the two middle values.
    """
    # The sketch has at most d*w cells per key, a size set by the configuration,
    # not the data; broadcasting it avoids a join with only d*w distinct keys.
    looked_up = hashed.join(broadcast_if_small(sketch, SKETCH_BROADCAST_CELLS), [*keys, "row", "bucket"], "left")
    signed = F.col("sign") * F.coalesce(F.col("counter"), F.lit(0))
    return (looked_up.groupBy(*keys, "item", "freq")
            .agg(F.median(signed.cast("double")).alias("estimate")))


def estimate_frequencies(freqs: DataFrame, sketch: DataFrame, params: DataFrame,
                         keys: Keys = ()) -> DataFrame:
    """``keys + (item, freq, estimate)`` for every item of a frequency table."""
    return estimates_from_hashes(_with_hash_rows(freqs, params, keys), sketch, keys)


def sketch_second_moment(sketch: DataFrame, params: DataFrame, keys: Keys = ()) -> DataFrame:
    """Median over rows of the sum of squared counters: ``keys + (f2_sketch)``.

    Rows whose cells are all zero count as 0, so every one of the d rows takes
    part in the median.
    """
    rows = params.select(*keys, F.explode(F.sequence(F.lit(0), F.col("d") - 1)).alias("row"))
    per_row = (sketch.groupBy(*keys, "row")
               .agg(F.sum(F.col("counter").cast("double") * F.col("counter").cast("double")).alias("_sq")))
    return (F.broadcast(rows).join(per_row, [*keys, "row"], "left")
            .groupBy(*keys).agg(F.median(F.coalesce(F.col("_sq"), F.lit(0.0))).alias("f2_sketch")))


def exact_moments(freqs: DataFrame, keys: Keys = ()) -> DataFrame:
    """N (sum of frequencies), distinct items and F2 (sum of squared frequencies) per key.

    F2 is a decimal(38, 0): one item with some billion occurrences is beyond a long.
    """
    sq = F.col("freq").cast("decimal(38,0)") * F.col("freq").cast("decimal(38,0)")
    return freqs.groupBy(*keys).agg(
        F.sum("freq").cast("long").alias("n"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.sum(sq).cast("decimal(38,0)").alias("f2"))


def normalized(f2_col, n_col):
    """f2 / n^2 as a double, null when n is 0."""
    n = F.col(n_col).cast("double") if isinstance(n_col, str) else n_col.cast("double")
    f2 = F.col(f2_col).cast("double") if isinstance(f2_col, str) else f2_col.cast("double")
    return F.try_divide(f2, n * n)


def top_k(freqs: DataFrame, k_col: str = "k", keys: Keys = (), max_k: int | None = None) -> DataFrame:
    """The ``k`` most frequent items per key (ties to the smaller item): ``keys + (rank, item, freq)``.

    ``max_k`` bounds ``k`` over all keys (read from the small parameter table
    when not given).  The literal bound lets Spark keep only each partition's
    local top ``max_k`` before the shuffle by key, so a key with millions of
    distinct items ships at most ``max_k`` rows per task and no task sorts a
    whole key.
    """
    order = Window.partitionBy(*keys).orderBy(F.col("freq").desc(), F.col("item").asc())
    ranked = freqs.withColumn("rank", F.row_number().over(order))
    bound = F.col("rank") <= F.col(k_col)
    if max_k is not None:
        bound = (F.col("rank") <= F.lit(max_k)) & bound
    return ranked.where(bound).select(*keys, F.col("rank").cast("int").alias("rank"), "item", "freq")


def top_k_fixed(freqs: DataFrame, k: int, keys: Keys = ()) -> DataFrame:
    """:func:`top_k` with one literal k for every key."""
    return top_k(freqs.withColumn("_k", F.lit(k)), "_k", keys, max_k=k)


def top_k_errors(top: DataFrame, estimates: DataFrame, keys: Keys = ()) -> DataFrame:
    """Relative error |freq - estimate| / freq of each top item and the key's mean error."""
    joined = top.join(estimates.select(*keys, "item", "estimate"), [*keys, "item"], "left")
    rel = F.abs(F.col("freq") - F.col("estimate")) / F.col("freq")
    # Added up in order, so that the mean is the same to the last bit in every run.
    per_key = Window.partitionBy(*keys).orderBy("relative_error").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (joined.withColumn("relative_error", rel)
            .withColumn("mean_error", F.avg("relative_error").over(per_key)))
