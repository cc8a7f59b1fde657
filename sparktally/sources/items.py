"""Item streams: raw deliveries to delivered items, and per-run prefixes.

The raw table has one row per received line: ``seq, port, batch_time, item``.
Delivery is at least once, so a ``seq`` may arrive several times, in the same
one-second batch or a later one; every copy carries the same port and item.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparktally.operators.common import broadcast_if_small, materialize, spread_rows


def delivered_items(stream: DataFrame) -> DataFrame:
    """One row per delivered item: ``port, seq, first_batch_time, item``.

    Rows with a null item are rejects and are ignored; of the remaining copies
    of a seq the earliest one is kept (its batch time and item).  The shuffle
    is by seq, so a hot item or port does not concentrate work.
    """
    # Fixed-width aggregation buffers keep this a hash aggregate (no sort of the stream).  The rows
    # are dealt out first: copies are rare, so sums over a large input split would only fill memory.
    return (spread_rows(stream.where(F.col("item").isNotNull()).select("port", "seq", "batch_time", "item"), "port", "seq")
            .groupBy("port", "seq")
            .agg(F.min("batch_time").alias("first_batch_time"), F.min_by("item", "batch_time").alias("item")))


def valid_sketch_runs(runs: DataFrame) -> DataFrame:
    """Runs whose configuration can be evaluated: d, w, k >= 1, left <= right, max_items null or >= 1."""
    return runs.where((F.col("d") >= 1) & (F.col("w") >= 1) & (F.col("k") >= 1)
                      & (F.col("left_item") <= F.col("right_item"))
                      & (F.col("max_items").isNull() | (F.col("max_items") >= 1)))


def invalid_sketch_runs(runs: DataFrame) -> DataFrame:
    """Runs rejected by :func:`valid_sketch_runs`, with a reason."""
    reason = (F.when(F.col("d") < 1, "d below 1").when(F.col("w") < 1, "w below 1")
              .when(F.col("k") < 1, "k below 1")
              .when(F.col("left_item") > F.col("right_item"), "left after right")
              .when(F.col("max_items") < 1, "max_items below 1"))
    return runs.select("run_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def stream_prefixes(items: DataFrame, runs: DataFrame, runs_checked: bool = False) -> DataFrame:
    """The items each run reads: its port's delivered items in (first_batch_time, seq)
    order, cut after exactly ``max_items`` (no cut when null).

    ``items`` comes from :func:`delivered_items`; ``runs`` has ``run_id, port,
    max_items`` plus any other columns, which are carried along.  Returns the
    run's columns plus ``seq, first_batch_time, item``.

    The cut is found without ordering a whole port in one task: per-second
    batch counts (one row per port and second) give, through a running sum,
    the single batch where each run's limit falls and how many of its items
    still fit; only that batch is ranked by seq.
    """
    # ``runs_checked``: the caller already sized the runs table (and marked it for broadcast).
    runs = runs if runs_checked else broadcast_if_small(runs)
    batches = items.groupBy("port", "first_batch_time").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("port").orderBy("first_batch_time").rowsBetween(Window.unboundedPreceding, -1)
    batches = batches.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    cuts = (runs.select("run_id", "port", "max_items")
            .join(batches, "port")
            .where((F.col("_before") < F.col("max_items"))
                   & (F.col("max_items") <= F.col("_before") + F.col("_n")))
            .select("run_id", F.col("first_batch_time").alias("_cut_time"),
                    (F.col("max_items") - F.col("_before")).alias("_fits")))
    # One row per run, read by three branches below: computed once.
    runs_cut = broadcast_if_small(materialize(runs.join(cuts, "run_id", "left")))
    whole = (items.join(runs_cut, "port")
             .where(F.col("_cut_time").isNull() | (F.col("first_batch_time") < F.col("_cut_time"))))
    cut_batches = runs_cut.where(F.col("_cut_time").isNotNull())
    at_cut = (items.join(cut_batches.select("port", F.col("_cut_time").alias("first_batch_time")).distinct(),
                         ["port", "first_batch_time"], "left_semi")
              .withColumn("_pos", F.row_number().over(
                  Window.partitionBy("port", "first_batch_time").orderBy("seq"))))
    partial = (at_cut.withColumnRenamed("first_batch_time", "_cut_time")
               .join(cut_batches, ["port", "_cut_time"])
               .where(F.col("_pos") <= F.col("_fits"))
               .withColumn("first_batch_time", F.col("_cut_time"))
               .drop("_pos"))
    return whole.unionByName(partial).drop("_cut_time", "_fits")
