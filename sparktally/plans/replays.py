"""Queries that read the received items as a stream, in the order of their receive seconds.

The table is first laid out as the files that would have landed while it was received.
"""

from __future__ import annotations

import math
import os

from pyspark.sql import DataFrame, SparkSession

from sparktally.plans.item_streams import COUNT_SKETCH_SQL, DELIVERED_ITEMS, ITEM_FREQUENCIES_SQL
from sparktally.session import scratch_path
from sparktally.sources.tables import read_table
from sparktally.streaming import jobs
from sparktally.streaming.deliveries import delivered_once
from sparktally.streaming.sources import read_item_files, write_replay

# Micro-batches of a replay, at least; each spans many receive seconds.
REPLAY_BATCHES = 6
# Rows of a micro-batch and of one of its files, about, at most.
BATCH_ROWS = 32_000_000
FILE_ROWS = 250_000


def replay_layout(rows: int) -> tuple[int, int]:
    """Micro-batches, and files in each, so that no task gets more rows when the table grows."""
    batches = max(REPLAY_BATCHES, math.ceil(rows / BATCH_ROWS))
    return batches, max(1, math.ceil(rows / batches / FILE_ROWS))


def _replay(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, str]:
    """The stream of received items, and a new folder for what a job leaves."""
    folder, table = scratch_path(spark, "replay"), read_table(spark, tables_dir, "item_stream")
    batches, files = replay_layout(table.count())
    write_replay(table, os.path.join(folder, "landed"), batches * files)
    return read_item_files(spark, os.path.join(folder, "landed"), files), folder


def item_stream_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``seq, port, item, first_batch_time``: the items table that the streaming ingest appends to."""
    stream, folder = _replay(spark, tables_dir)
    items, rejects, checkpoint = (os.path.join(folder, name) for name in ("items", "rejects", "checkpoint"))
    for query in jobs.start_item_ingest(stream, items, rejects, checkpoint, available_now=True):
        query.awaitTermination()
    return spark.read.schema("seq bigint, port int, item bigint, first_batch_time timestamp").parquet(items)


def stream_length_streaming(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``port, n_received, n_items, last_batch_time``: the totals that the streaming job keeps current."""
    stream, folder = _replay(spark, tables_dir)
    jobs.start_stream_length(stream, folder, available_now=True).awaitTermination()
    return jobs.read_stream_length(spark, folder)


def running_item_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``port, item, freq``: the frequency table that the streaming job keeps current."""
    stream, folder = _replay(spark, tables_dir)
    table = os.path.join(folder, "frequencies")
    jobs.start_running_frequencies(stream, table, os.path.join(folder, "checkpoint"), available_now=True).awaitTermination()
    return jobs.read_frequencies(spark, table)


def running_distinct_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``port, item, first_seen``: the distinct items that the streaming job appends, with the time each was first seen."""
    stream, folder = _replay(spark, tables_dir)
    table = os.path.join(folder, "distinct")
    jobs.start_running_distinct_items(stream, table, os.path.join(folder, "checkpoint"), available_now=True).awaitTermination()
    return spark.read.schema("port int, item bigint, first_seen timestamp").parquet(table)


def running_count_sketch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``run_id, row, bucket, counter``: each run's Count Sketch as the streaming job keeps it."""
    stream, folder = _replay(spark, tables_dir)
    root = os.path.join(folder, "sketches")
    updater = jobs.RunStreamUpdater(root, runs=read_table(spark, tables_dir, "sketch_runs"), keep_items=False, keep_sketch=True)
    # A micro-batch spans many seconds here, so the earliest copy of each item has to be found first.
    items = delivered_once(stream).withColumnRenamed("first_batch_time", "batch_time")
    jobs.start_run_streams(items, updater, os.path.join(folder, "checkpoint"), available_now=True, drop_redeliveries=False).awaitTermination()
    return jobs.read_sketch_cells(spark, root)


ITEM_STREAM_INGEST_JOB_SQL = DELIVERED_ITEMS + """
SELECT seq, port, item, t AS first_batch_time FROM delivered
"""

STREAM_LENGTH_STREAMING_SQL = """
SELECT port, count(*)::BIGINT AS n_received, count(DISTINCT CASE WHEN item IS NOT NULL THEN seq END)::BIGINT AS n_items,
       max(batch_time) AS last_batch_time
FROM item_stream GROUP BY port
"""

RUNNING_ITEM_FREQUENCIES_SQL = ITEM_FREQUENCIES_SQL

RUNNING_DISTINCT_ITEMS_SQL = """
SELECT port, item, min(batch_time) AS first_seen FROM item_stream WHERE item IS NOT NULL GROUP BY port, item
"""

RUNNING_COUNT_SKETCH_SQL = COUNT_SKETCH_SQL
