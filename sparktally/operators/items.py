"""Statistics of item streams per port, over raw deliveries or delivered items."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparktally.operators.common import broadcast_if_small, materialize, spread_rows


def stream_length(stream: DataFrame) -> DataFrame:
    """``port, n_received, n_items``: all rows, and distinct seq with a non-null item."""
    return stream.groupBy("port").agg(
        F.count(F.lit(1)).alias("n_received"),
        F.count_distinct(F.when(F.col("item").isNotNull(), F.col("seq"))).alias("n_items"))


def batch_sizes(stream: DataFrame) -> DataFrame:
    """``port, batch_time, n_rows`` for every non-empty one-second batch."""
    return stream.groupBy("port", "batch_time").agg(F.count(F.lit(1)).alias("n_rows"))


def item_frequencies(items: DataFrame) -> DataFrame:
    """``port, item, freq`` over delivered items (each seq once)."""
    return items.groupBy("port", "item").agg(F.count(F.lit(1)).alias("freq"))


def distinct_items(stream: DataFrame, items: DataFrame) -> DataFrame:
    """``port, n_distinct`` for every port present, 0 when all its items are null."""
    ports = stream.select("port").distinct()
    counts = items.groupBy("port").agg(F.count_distinct("item").alias("n_distinct"))
    return (ports.join(counts, "port", "left")
            .select("port", F.coalesce("n_distinct", F.lit(0)).cast("long").alias("n_distinct")))


def largest_item(stream: DataFrame) -> DataFrame:
    """``port, largest_item``: the maximum non-null item, null when a port has none."""
    return stream.groupBy("port").agg(F.max("item").alias("largest_item"))


def heavy_hitters(items: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Items that are at least ``min_share`` of their port's delivered items.

    At most 1/min_share items per port qualify, so the per-port totals table and
    the result are both small.
    """
    freqs = item_frequencies(items)
    totals = items.groupBy("port").agg(F.count(F.lit(1)).alias("_n"))
    return (freqs.join(broadcast_if_small(totals), "port")
            .where(F.col("freq") >= F.lit(min_share) * F.col("_n"))
            .select("port", "item", "freq", (F.col("freq") / F.col("_n")).alias("share")))


def delivery_anomalies(stream: DataFrame) -> DataFrame:
    """Per port: rows, copies, copies in batches after the first arrival, and null-item seqs.

    One shuffle by (port, seq) serves both aggregation levels.
    """
    per_batch = (spread_rows(stream, "port", "seq")
                 .groupBy("port", "seq", "batch_time")
                 .agg(F.count(F.lit(1)).alias("_rows"),
                      F.max(F.col("item").isNull().cast("int")).alias("_null")))
    per_seq = per_batch.groupBy("port", "seq").agg(
        F.sum("_rows").alias("_rows"),
        (F.sum("_rows") - F.min_by("_rows", "batch_time")).alias("_late"),
        F.max("_null").alias("_null"))
    return per_seq.groupBy("port").agg(
        F.sum("_rows").cast("long").alias("n_rows"),
        (F.sum("_rows") - F.count(F.lit(1))).cast("long").alias("n_copies"),
        F.sum("_late").cast("long").alias("n_late_copies"),
        F.sum("_null").cast("long").alias("n_null_items"))


def item_moments(items: DataFrame) -> DataFrame:
    """One row over an ``item`` column: n_items, n_distinct, largest_item and F2 = sum of freq^2."""
    freqs = items.groupBy("item").agg(F.count(F.lit(1)).alias("freq"))
    sq = F.col("freq").cast("decimal(38,0)") * F.col("freq").cast("decimal(38,0)")
    return freqs.agg(F.coalesce(F.sum("freq"), F.lit(0)).cast("long").alias("n_items"),
                     F.count(F.lit(1)).alias("n_distinct"),
                     F.max("item").alias("largest_item"),
                     F.coalesce(F.sum(sq), F.lit(0)).cast("long").alias("f2"))


def frequency_changes(stream: DataFrame, most: int) -> DataFrame:
    """``port, hour, rank, item, freq, previous_freq, change`` of received items.

    Each seq counts once, in the hour of its earliest row with an item.  For every hour
    in which a port has items, except its first, the ``most`` items with the largest
    absolute change since the clock hour before; ties go to the smaller item.
    """
    firsts = (stream.where(F.col("item").isNotNull()).groupBy("seq")
              .agg(F.min_by("port", "batch_time").alias("port"), F.min_by("item", "batch_time").alias("item"),
                   F.min("batch_time").alias("time")))
    counts = materialize(firsts.groupBy("port", F.timestamp_seconds(F.floor(F.unix_seconds("time") / 3600) * 3600).alias("hour"), "item")
                         .agg(F.count(F.lit(1)).alias("n")))
    none = F.lit(0).cast("bigint")
    beside = (counts.select("port", "hour", "item", F.col("n").alias("freq"), none.alias("previous_freq"))
              .union(counts.select("port", F.col("hour") + F.expr("INTERVAL 1 HOUR"), "item", none, "n"))
              .groupBy("port", "hour", "item").agg(F.sum("freq").alias("freq"), F.sum("previous_freq").alias("previous_freq"))
              .withColumn("change", F.col("freq") - F.col("previous_freq")).where("change != 0"))
    hours = counts.select("port", "hour").distinct().select("port", "hour", F.row_number().over(Window.partitionBy("port").orderBy("hour")).alias("_at"))
    order = Window.partitionBy("port", "hour").orderBy(F.abs("change").desc(), "item")
    return (beside.join(broadcast_if_small(hours.where("_at > 1").select("port", "hour")), ["port", "hour"])
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
            .select("port", "hour", "rank", "item", "freq", "previous_freq", "change"))
