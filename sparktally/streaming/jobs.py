"""Streaming jobs over received items.

Redeliveries are dropped by ``seq`` against every seq delivered before, so rows
and copies count right however late they arrive.  Jobs that must cut each run's stream at exactly
``max_items`` items keep per-run counters in snapshot folders (see
:mod:`sparktally.streaming.state`) and compute the cut of each micro-batch with
the same distributed prefix logic as the batch queries.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sparktally.operators import sketch as K
from sparktally.operators.common import broadcast_if_small, materialize, released_caches
from sparktally.plans.item_streams import RUN_COLUMNS, SketchRuns
from sparktally.sources.items import stream_prefixes, valid_sketch_runs
from sparktally.streaming import state
from sparktally.streaming.deliveries import delivered_counts, delivered_once, first_seen_items, received_lengths

# Item threshold of the per-port distinct-items job.
DISTINCT_ITEMS_THRESHOLD = 10_000_000
# Batches of frequency changes between two snapshots of the table.
MERGED_BATCHES = 50


def _start(writer, checkpoint: str, trigger_seconds: float, available_now: bool, path: str | None = None):
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=f"{trigger_seconds} seconds")
    return writer.start(path) if path else writer.start()


def deduplicated(stream: DataFrame) -> DataFrame:
    """Non-null items, each seq once, however late it or a copy of it arrives.

    The state holds every seq ever delivered, as the items table does; keep it in
    the RocksDB state store for long streams.
    """
    return stream.where(F.col("item").isNotNull()).dropDuplicates(["seq"])


# --- append every delivered item once ------------------------------------------------------

def start_item_ingest(stream: DataFrame, items_path: str, rejects_path: str, checkpoint_dir: str,
                      trigger_seconds: float = 1, available_now: bool = False) -> tuple[StreamingQuery, StreamingQuery]:
    """Append ``seq, port, item, first_batch_time`` once per delivered item; count null-item rejects.

    Of several copies in one micro-batch the earliest counts, so a micro-batch may span many seconds.
    The items go to an exactly-once Parquet file sink; rejects are counted per
    port and batch in ``rejects_path``.  Returns both running queries.
    """
    items_query = _start(delivered_once(stream).writeStream.format("parquet").outputMode("append"),
                         os.path.join(checkpoint_dir, "items"), trigger_seconds, available_now, items_path)

    def write_rejects(batch: DataFrame, batch_id: int) -> None:
        counts = batch.where(F.col("item").isNull()).groupBy("port").agg(F.count(F.lit(1)).alias("n_rejected"))
        state.write_part(counts, rejects_path, "rejects", batch_id)

    rejects_query = _start(stream.writeStream.foreachBatch(write_rejects),
                           os.path.join(checkpoint_dir, "rejects"), trigger_seconds, available_now)
    return items_query, rejects_query


def read_reject_counts(spark: SparkSession, rejects_path: str) -> DataFrame:
    """``port, n_rejected`` summed over all committed batches."""
    parts = state.read_all(spark, rejects_path, "rejects")
    if parts is None:
        return spark.createDataFrame([], "port int, n_rejected bigint")
    return parts.groupBy("port").agg(F.sum("n_rejected").cast("long").alias("n_rejected"))


# --- running exact frequencies and distinct items ------------------------------------------

def start_running_frequencies(stream: DataFrame, table_path: str, checkpoint_dir: str,
                              trigger_seconds: float = 1, available_now: bool = False) -> StreamingQuery:
    """Keep ``port, item, freq`` in ``table_path``; each batch upserts the rows that it changes.

    The checkpoint holds the seqs already counted, as bitmaps.  The frequencies before a
    batch are the table as the batches before it left it, so a repeated batch writes the
    same rows again and nothing has to fit in memory; :func:`read_frequencies` gives the
    current table.  Changes are merged into a snapshot at fixed intervals, so the number
    of files does not grow with the number of batches.
    """
    def upsert(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        changed = batch.groupBy("port", "item").agg(F.sum("added").alias("freq"))
        if state.latest_before(spark, table_path, "changes", batch_id) is not None:
            last = state.latest_before(spark, table_path, "snapshots", batch_id)
            before = _frequencies_since(spark, table_path, last, batch_id).withColumnRenamed("freq", "before")
            changed = changed.join(before, ["port", "item"], "left").select(
                "port", "item", (F.col("freq") + F.coalesce("before", F.lit(0))).alias("freq"))
        state.write_part(changed, table_path, "changes", batch_id)
        if (batch_id + 1) % MERGED_BATCHES == 0:
            _merge_changes(spark, table_path, batch_id)

    return _start(delivered_counts(stream).writeStream.foreachBatch(upsert),
                  checkpoint_dir, trigger_seconds, available_now)


def _merge_changes(spark: SparkSession, table_path: str, batch_id: int) -> None:
    """Write the table as of ``batch_id``; drop what only the snapshots before the last one needed.

    The last snapshot and the changes since stay, so the batch can be repeated.
    """
    last = state.latest_before(spark, table_path, "snapshots", batch_id)
    state.write_part(_frequencies_since(spark, table_path, last), table_path, "snapshots", batch_id)
    if last is not None:
        for part, kept in (("snapshots", last), ("changes", last + 1)):
            for old in state.batch_ids(spark, table_path, part):
                if old < kept:
                    state.delete_part(spark, table_path, part, old)


def _frequencies_since(spark: SparkSession, table_path: str, snapshot: int | None, before: int | None = None) -> DataFrame:
    rows = state.read_all(spark, table_path, "changes", before)
    if snapshot is not None:
        rows = rows.where(F.col("batch_id") > snapshot)
        rows = rows.unionByName(state.read_part(spark, table_path, "snapshots", snapshot).withColumn("batch_id", F.lit(snapshot)))
    return rows.groupBy("port", "item").agg(F.max_by("freq", "batch_id").alias("freq"))


def read_frequencies(spark: SparkSession, table_path: str) -> DataFrame:
    """The latest ``port, item, freq`` of every item: the last snapshot and the changes since."""
    if not state.batch_ids(spark, table_path, "changes"):
        return spark.createDataFrame([], "port int, item bigint, freq bigint")
    return _frequencies_since(spark, table_path, max(state.batch_ids(spark, table_path, "snapshots"), default=None))


def start_running_distinct_items(stream: DataFrame, table_path: str, checkpoint_dir: str,
                                 trigger_seconds: float = 1, available_now: bool = False) -> StreamingQuery:
    """Append ``port, item, first_seen`` the first time an item appears on a port.

    The distinct set is checkpointed state; only newly seen items reach the
    exactly-once Parquet sink, with the earliest time that their micro-batch has.
    """
    return _start(first_seen_items(stream).writeStream.format("parquet").outputMode("append"),
                  checkpoint_dir, trigger_seconds, available_now, table_path)


# --- per-run streams cut at max_items --------------------------------------------------------

class RunStreamUpdater:
    """``foreachBatch`` body that extends every run's stream by one micro-batch.

    Per batch it reads the run counters of the previous batch, cuts the batch
    so that no run passes ``max_items``, and writes (in this order): the
    per-run item counts of the batch (``items``), the updated sketch cells
    (``cells``, at most d*w per run) and the new counters (``counts``, the
    commit marker).  ``runs`` is a runs table; with ``per_port_threshold`` the
    runs are instead the ports themselves, each cut at that many items.
    """

    def __init__(self, root: str, runs: DataFrame | None = None, per_port_threshold: int | None = None,
                 keep_items: bool = True, keep_sketch: bool = False):
        if (runs is None) == (per_port_threshold is None):
            raise ValueError("give either runs or per_port_threshold")
        self.root = root
        self.runs = None if runs is None else valid_sketch_runs(runs.select(*RUN_COLUMNS))
        self.per_port_threshold = per_port_threshold
        self.keep_items = keep_items
        self.keep_sketch = keep_sketch
        # Snapshot batches written by this updater in this run; older ones are
        # removed once a newer snapshot is committed, so the state folders stay
        # small however long the stream runs.
        self._written: list[int] = []

    def _runs(self, batch: DataFrame, previous: DataFrame | None) -> DataFrame:
        if self.runs is not None:
            return self.runs
        ports = batch.select("port")
        if previous is not None:
            ports = ports.unionByName(previous.select(F.col("run_id").cast("int").alias("port")))
        return ports.distinct().select(
            F.col("port").cast("long").alias("run_id"), "port", F.lit(None).cast("long").alias("left_item"),
            F.lit(None).cast("long").alias("right_item"), F.lit(self.per_port_threshold).cast("long").alias("max_items"))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        with released_caches():
            self._extend(batch, batch_id)

    def _extend(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prev_id = state.latest_before(spark, self.root, "counts", batch_id)
        previous = None if prev_id is None else state.read_part(spark, self.root, "counts", prev_id)
        runs = self._runs(batch, previous)
        seen = (runs.select("run_id") if previous is None
                else runs.select("run_id").join(previous.select("run_id", "n_items"), "run_id", "left"))
        seen = seen.select("run_id", F.coalesce(F.col("n_items") if previous is not None else F.lit(0), F.lit(0))
                           .cast("long").alias("seen"))
        remaining = (runs.join(seen, "run_id")
                     .withColumn("max_items", F.col("max_items") - F.col("seen"))
                     .where(F.col("max_items").isNull() | (F.col("max_items") > 0))
                     .drop("seen"))
        seq = F.coalesce(F.col("seq"), F.lit(batch_id).cast("long") * F.lit(1 << 40) + F.monotonically_increasing_id())
        # The micro-batch is read three times by the prefix cut; keep it for this batch only.
        items = batch.select("port", seq.alias("seq"), F.col("batch_time").alias("first_batch_time"),
                             "item").persist()
        # Runs that read the same port up to the same item share one count of it.
        remaining = broadcast_if_small(materialize(
            remaining.withColumn("stream", F.min("run_id").over(Window.partitionBy("port", "max_items")))))
        prefix = stream_prefixes(items, remaining.where("run_id = stream").select("run_id", "port", "max_items"))
        if self.per_port_threshold is None:
            in_range = F.col("item").between(F.col("left_item"), F.col("right_item"))
        else:
            in_range = F.lit(True)
        counted = prefix.groupBy(F.col("run_id").alias("stream"), "item").agg(F.count(F.lit(1)).alias("n")).persist()
        counts = counted.join(remaining, "stream").select("run_id", "item", "n", in_range.alias("in_range"))
        try:
            if self.keep_items:
                state.write_part(counts, self.root, "items", batch_id)
            if self.keep_sketch:
                self._update_sketch(spark, counts, batch_id, prev_id)
            added = counts.groupBy("run_id").agg(F.sum("n").alias("added"),
                                                 F.max("item").alias("batch_max"))
            new_counts = (seen.join(added, "run_id", "left")
                          .select("run_id", (F.col("seen") + F.coalesce("added", F.lit(0))).cast("long")
                                  .alias("n_items")))
            state.write_part(new_counts, self.root, "counts", batch_id)
        finally:
            counted.unpersist()
            items.unpersist()
        self._written.append(batch_id)
        for old_id in [i for i in self._written if i < batch_id - 1]:
            for part in ("counts", "cells"):
                state.delete_part(spark, self.root, part, old_id)
            self._written.remove(old_id)

    def _update_sketch(self, spark, counts: DataFrame, batch_id: int, prev_id: int | None) -> None:
        freqs = counts.where("in_range").select("run_id", "item", F.col("n").alias("freq"))
        params = self.runs.select("run_id", "d", "w", "seed")
        delta = K.count_sketch(freqs, params, ["run_id"])
        if prev_id is not None:
            old = state.read_part(spark, self.root, "cells", prev_id)
            delta = (old.unionByName(delta).groupBy("run_id", "row", "bucket")
                     .agg(F.sum("counter").alias("counter")).where(F.col("counter") != 0))
        state.write_part(delta, self.root, "cells", batch_id)


def start_run_streams(stream: DataFrame, updater: RunStreamUpdater, checkpoint_dir: str,
                      trigger_seconds: float = 1, available_now: bool = False, drop_redeliveries: bool = True) -> StreamingQuery:
    """Run ``updater`` on each micro-batch of delivered items.

    Redeliveries are dropped by seq unless ``drop_redeliveries`` is off (for
    sources without sequence numbers, such as a socket, where rejects are the
    null items and every other line is one item).
    """
    items = deduplicated(stream) if drop_redeliveries else stream.where(F.col("item").isNotNull())
    return _start(items.writeStream.foreachBatch(updater), checkpoint_dir, trigger_seconds, available_now)


def run_live_socket_report(spark: SparkSession, host: str, port: int, d: int, w: int, left: int, right: int,
                           k: int, seed: int, threshold: int, root: str, checkpoint_dir: str,
                           poll_seconds: float = 1.0) -> DataFrame:
    """Read integer lines from a live socket in one-second batches until ``threshold`` items
    arrived, then return the Count Sketch report (one row, run_id 0).

    The socket cannot replay: a failure loses the lines in flight, and a restart
    starts a fresh stream (use a new ``root`` and ``checkpoint_dir``).
    """
    from sparktally.streaming.sources import read_socket_items
    for name, value in (("d", d), ("w", w), ("k", k), ("threshold", threshold)):
        if value < 1:
            raise ValueError(f"{name} must be at least 1, got {value}")
    if left > right:
        raise ValueError("left must not exceed right")
    runs = spark.createDataFrame([(0, port, d, w, left, right, k, seed, threshold)],
                                 "run_id bigint, port int, d int, w int, left_item bigint, right_item bigint, "
                                 "k int, seed bigint, max_items bigint")
    updater = RunStreamUpdater(root, runs=runs, keep_items=True)
    query = start_run_streams(read_socket_items(spark, host, port), updater, checkpoint_dir,
                              drop_redeliveries=False)
    try:
        while query.isActive and not runs_finished(spark, root, runs):
            query.awaitTermination(poll_seconds)
    finally:
        query.stop()
    return read_count_sketch_report(spark, root, runs)


def runs_finished(spark: SparkSession, root: str, runs: DataFrame) -> bool:
    """True when every valid run with a limit has read ``max_items`` items."""
    ids = state.batch_ids(spark, root, "counts")
    if not ids:
        return False
    counts = state.read_part(spark, root, "counts", ids[-1])
    open_runs = (valid_sketch_runs(runs).join(counts, "run_id", "left")
                 .where(F.col("max_items").isNull() | (F.coalesce("n_items", F.lit(0)) < F.col("max_items"))))
    return open_runs.limit(1).count() == 0


def _last_committed(spark: SparkSession, root: str) -> int | None:
    """Id of the newest batch whose counters were committed (batches commit in order)."""
    ids = state.batch_ids(spark, root, "counts")
    return ids[-1] if ids else None


def accumulated_counts(spark: SparkSession, root: str) -> DataFrame:
    """``run_id, item, n, in_range`` summed over the committed batches."""
    last = _last_committed(spark, root)
    parts = state.read_all(spark, root, "items")
    if parts is None or last is None:
        return spark.createDataFrame([], "run_id bigint, item bigint, n bigint, in_range boolean")
    return (parts.where(F.col("batch_id") <= last).groupBy("run_id", "item")
            .agg(F.sum("n").cast("long").alias("n"), F.first("in_range").alias("in_range")))


def read_count_sketch_report(spark: SparkSession, root: str, runs: DataFrame) -> DataFrame:
    """The per-run report (totals, distinct, F2 exact and sketched, top-k error) of the stream so far."""
    return SketchRuns(runs, counts=accumulated_counts(spark, root)).report()


def read_sketch_cells(spark: SparkSession, root: str) -> DataFrame:
    """``run_id, row, bucket, counter`` of the newest committed batch."""
    committed = set(state.batch_ids(spark, root, "counts"))
    ids = [i for i in state.batch_ids(spark, root, "cells") if i in committed]
    if not ids:
        return spark.createDataFrame([], "run_id bigint, row int, bucket int, counter bigint")
    return state.read_part(spark, root, "cells", ids[-1]).select("run_id", "row", "bucket", "counter")


def read_distinct_items_report(spark: SparkSession, root: str) -> DataFrame:
    """``port, n_items, n_distinct, largest_item`` of each port's stream so far."""
    counts = accumulated_counts(spark, root)
    return counts.groupBy(F.col("run_id").cast("int").alias("port")).agg(
        F.sum("n").cast("long").alias("n_items"), F.count(F.lit(1)).alias("n_distinct"),
        F.max("item").alias("largest_item"))


def read_batch_item_counts(spark: SparkSession, root: str) -> DataFrame:
    """Log of the items each micro-batch added per port or run: ``batch_id, run_id, n``."""
    last = _last_committed(spark, root)
    parts = state.read_all(spark, root, "items")
    if parts is None or last is None:
        return spark.createDataFrame([], "batch_id bigint, run_id bigint, n bigint")
    return (parts.where(F.col("batch_id") <= last).groupBy("batch_id", "run_id")
            .agg(F.sum("n").cast("long").alias("n")))


# --- batch sizes -------------------------------------------------------------------------------

def start_batch_size_log(stream: DataFrame, log_path: str, checkpoint_dir: str,
                         trigger_seconds: float = 1, available_now: bool = False) -> StreamingQuery:
    """Write ``port, batch_time, n_rows`` of every micro-batch (all received rows)."""
    def write_sizes(batch: DataFrame, batch_id: int) -> None:
        state.write_part(batch.groupBy("port", "batch_time").agg(F.count(F.lit(1)).alias("n_rows")),
                         log_path, "sizes", batch_id)
    return _start(stream.writeStream.foreachBatch(write_sizes), checkpoint_dir, trigger_seconds, available_now)


def read_batch_sizes(spark: SparkSession, log_path: str) -> DataFrame:
    parts = state.read_all(spark, log_path, "sizes")
    if parts is None:
        return spark.createDataFrame([], "port int, batch_time timestamp, n_rows bigint")
    return parts.groupBy("port", "batch_time").agg(F.sum("n_rows").cast("long").alias("n_rows"))


# --- running per-port totals -------------------------------------------------------------------

def start_stream_totals(stream: DataFrame, table_path: str, checkpoint_dir: str, trigger_seconds: float = 1,
                        available_now: bool = False) -> tuple[StreamingQuery, StreamingQuery]:
    """Running per-port totals: rows received, and delivered items with the largest item.

    Two aggregations with one row of state per port: all received rows, and the
    de-duplicated non-null items.  Each upserts its changed ports per batch;
    :func:`read_stream_totals` joins the latest values.
    """
    received = stream.groupBy("port").agg(F.count(F.lit(1)).alias("n_received"))
    delivered = deduplicated(stream).groupBy("port").agg(
        F.count(F.lit(1)).alias("n_items"), F.max("item").alias("largest_item"))

    def writer(part):
        def write(batch: DataFrame, batch_id: int) -> None:
            state.write_part(batch, table_path, part, batch_id)
        return write

    q1 = _start(received.writeStream.outputMode("update").foreachBatch(writer("received")),
                os.path.join(checkpoint_dir, "received"), trigger_seconds, available_now)
    q2 = _start(delivered.writeStream.outputMode("update").foreachBatch(writer("delivered")),
                os.path.join(checkpoint_dir, "delivered"), trigger_seconds, available_now)
    return q1, q2


def read_stream_totals(spark: SparkSession, table_path: str) -> DataFrame:
    """``port, n_received, n_items, largest_item`` as of the latest committed batches."""
    received = state.read_all(spark, table_path, "received")
    delivered = state.read_all(spark, table_path, "delivered")
    if received is None:
        return spark.createDataFrame([], "port int, n_received bigint, n_items bigint, largest_item bigint")
    latest_received = received.groupBy("port").agg(F.max_by("n_received", "batch_id").alias("n_received"))
    if delivered is None:
        latest_delivered = spark.createDataFrame([], "port int, n_items bigint, largest_item bigint")
    else:
        latest_delivered = delivered.groupBy("port").agg(F.max_by("n_items", "batch_id").alias("n_items"),
                                                         F.max_by("largest_item", "batch_id").alias("largest_item"))
    return (latest_received.join(latest_delivered, "port", "left")
            .select("port", "n_received", F.coalesce("n_items", F.lit(0)).cast("long").alias("n_items"),
                    "largest_item"))


# --- current length of each port's stream --------------------------------------------------------

def start_stream_length(stream: DataFrame, folder: str, trigger_seconds: float = 1, available_now: bool = False) -> StreamingQuery:
    """Keep ``port, n_received, n_items, last_batch_time`` of the whole stream so far in ``folder/totals``.

    ``folder/checkpoint`` has all that a restart needs: Spark's own checkpoint, and the
    totals after the last two micro-batches.  Those before a micro-batch plus what it adds
    are its totals, so a repeated micro-batch writes the same table again.  Start again
    with the same folder to go on.
    """
    spark, checkpoint = stream.sparkSession, os.path.join(folder, "checkpoint")

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        before = state.latest_before(spark, checkpoint, "totals", batch_id)
        rows = batch if before is None else batch.unionByName(state.read_part(spark, checkpoint, "totals", before))
        totals = rows.groupBy("port").agg(F.sum("n_received").alias("n_received"), F.sum("n_items").alias("n_items"),
                                          F.max("last_batch_time").alias("last_batch_time"))
        # repartition, not coalesce: that would add up every shuffle partition in one task.
        state.write_part(totals.repartition(1), checkpoint, "totals", batch_id)
        state.replace_folder(state.read_part(spark, checkpoint, "totals", batch_id), os.path.join(folder, "totals"), os.path.join(checkpoint, "next"))
        for old in state.batch_ids(spark, checkpoint, "totals"):
            if before is not None and old < before:
                state.delete_part(spark, checkpoint, "totals", old)

    return _start(received_lengths(stream).writeStream.foreachBatch(add_batch), os.path.join(checkpoint, "stream"), trigger_seconds, available_now)


def read_stream_length(spark: SparkSession, folder: str) -> DataFrame:
    """The totals after the last micro-batch; no rows before the first."""
    schema = "port int, n_received bigint, n_items bigint, last_batch_time timestamp"
    if not state.batch_ids(spark, os.path.join(folder, "checkpoint"), "totals"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(os.path.join(folder, "totals"))
