"""Delivered items and per-run stream prefixes on a hand-built stream."""

import datetime as dt

from pyspark.sql import functions as F

from sparktally.operators import common
from sparktally.operators import items as I
from sparktally.plans.item_streams import distinct_items_stream_report
from sparktally.sources.items import delivered_items, stream_prefixes

T0 = dt.datetime(2026, 10, 5, 8, 0, 0)


def t(sec):
    return T0 + dt.timedelta(seconds=sec)


ROWS = [
    # seq, port, second, item
    (10, 1, 0, 5), (11, 1, 0, 3), (10, 1, 0, 5),     # exact copy in the same batch
    (12, 1, 1, 9), (13, 1, 1, None),                 # null item is a reject
    (11, 1, 2, 3),                                   # redelivery in a later batch
    (14, 1, 2, 5), (15, 1, 2, -2), (16, 1, 3, 100),
    (20, 2, 0, 7), (21, 2, 5, 7),
    (30, 3, 1, None),                                # a port with only null items
]


def stream(spark):
    return spark.createDataFrame([(s, p, t(sec), i) for s, p, sec, i in ROWS],
                                 "seq bigint, port int, batch_time timestamp, item bigint")


def test_delivered_items_keep_first_arrival(spark):
    got = {r.seq: (r.first_batch_time, r.item) for r in delivered_items(stream(spark)).collect()}
    assert got[11] == (t(0), 3)
    assert 13 not in got and 30 not in got
    assert len(got) == 8


def test_port_statistics(spark):
    raw = stream(spark)
    lengths = {r.port: (r.n_received, r.n_items) for r in I.stream_length(raw).collect()}
    assert lengths == {1: (9, 6), 2: (2, 2), 3: (1, 0)}
    distinct = {r.port: r.n_distinct for r in I.distinct_items(raw, raw.where("item is not null")).collect()}
    assert distinct == {1: 5, 2: 1, 3: 0}
    anomalies = {r.port: (r.n_rows, r.n_copies, r.n_late_copies, r.n_null_items)
                 for r in I.delivery_anomalies(raw).collect()}
    assert anomalies[1] == (9, 2, 1, 1)


def test_prefix_cuts_exactly(spark):
    items = delivered_items(stream(spark))
    runs = spark.createDataFrame([(1, 1, n) for n in [1]] + [(2, 1, 3), (3, 1, 4), (4, 1, None), (5, 1, 100)],
                                 "run_id bigint, port int, max_items bigint")
    got = {}
    for r in stream_prefixes(items, runs).collect():
        got.setdefault(r.run_id, set()).add(r.seq)
    assert got == {1: {10}, 2: {10, 11, 12}, 3: {10, 11, 12, 14}, 4: {10, 11, 12, 14, 15, 16},
                   5: {10, 11, 12, 14, 15, 16}}


def test_prefix_cut_inside_a_batch_orders_by_seq(spark):
    rows = [(s, 1, t(0), s) for s in (7, 3, 9, 1)] + [(2, 1, t(1), 2)]
    items = delivered_items(spark.createDataFrame(rows, "seq bigint, port int, batch_time timestamp, item bigint"))
    runs = spark.createDataFrame([(1, 1, 2)], "run_id bigint, port int, max_items bigint")
    assert sorted(r.seq for r in stream_prefixes(items, runs).collect()) == [1, 3]


def test_heavy_hitters_threshold(spark):
    items = delivered_items(stream(spark))
    hh = I.heavy_hitters(items, 0.3).where(F.col("port") == 1).collect()
    assert {(r.item, r.freq) for r in hh} == {(5, 2)}


def test_more_rows_go_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(common, "TASK_ROWS", 10)
    assert common.spread_rows(spark.range(1000), "id").rdd.getNumPartitions() == 100
    got = {r.port: r[1:] for r in I.delivery_anomalies(stream(spark)).collect()}
    assert got == {1: (9, 2, 1, 1), 2: (2, 0, 0, 0), 3: (1, 0, 0, 1)}


def test_rows_are_dealt_out_without_sorting_them_first(spark, monkeypatch):
    monkeypatch.setattr(common, "TASK_ROWS", 1)
    dealt = common.spread_rows(spark.range(1000), "id")
    assert dealt.rdd.getNumPartitions() == 200
    assert dealt.distinct().count() == 1000


def test_delivered_items_are_dealt_out_before_they_are_summed(spark, monkeypatch):
    monkeypatch.setattr(common, "TASK_ROWS", 1)
    items = delivered_items(stream(spark))
    assert items.rdd.getNumPartitions() == 10
    assert items.count() == 8


def test_distinct_items_report_reads_streams_in_small_tasks(spark, monkeypatch):
    monkeypatch.setattr(common, "TASK_ROWS", 2)
    items = delivered_items(stream(spark))
    assert items.rdd.getNumPartitions() == 5
    got = {r.port: r[1:] for r in distinct_items_stream_report(items, 3).collect()}
    assert got == {1: (3, 3, 9), 2: (2, 1, 7)}
