"""Count Sketch, moments and top-k on a hand-checked stream."""

import pytest
from pyspark.sql import functions as F

from sparktally.operators import sketch as K
from sparktally.operators.items import item_moments
from sparktally.plans.item_streams import SketchRuns

BATCHES = [[5, 3, 5], [9, 3], [5, 100, -2]]
LEFT, RIGHT = 3, 9


@pytest.fixture()
def items(spark):
    rows = [(b, i, x) for b, batch in enumerate(BATCHES) for i, x in enumerate(batch)]
    return spark.createDataFrame(rows, "batch int, pos int, item bigint")


def test_stream_counts(items):
    row = item_moments(items).collect()[0]
    assert (row.n_items, row.n_distinct, row.largest_item) == (8, 5, 100)
    assert [r["count"] for r in items.groupBy("batch").count().orderBy("batch").collect()] == [3, 2, 3]


def test_in_range_frequencies_top_k_and_f2(items):
    in_range = items.where(F.col("item").between(LEFT, RIGHT)).withColumn("run_id", F.lit(1))
    freqs = K.frequency_table(in_range, ["run_id"])
    assert {r.item: r.freq for r in freqs.collect()} == {5: 3, 3: 2, 9: 1}
    top = K.top_k_fixed(freqs, 2, ["run_id"]).orderBy("rank").collect()
    assert [(r.rank, r.item) for r in top] == [(1, 5), (2, 3)]
    m = K.exact_moments(freqs, ["run_id"]).collect()[0]
    assert (m.n, m.n_distinct, m.f2) == (6, 3, 14)


def test_estimates_use_sign_times_counter(spark):
    # One sketch row of width 4 with counters [0, 1, -1, 0], buckets and signs fixed by hand.
    hashed = spark.createDataFrame(
        [(1, 5, 3, 0, 1, 1), (1, 3, 2, 0, 1, -1), (1, 9, 1, 0, 2, -1)],
        "run_id long, item long, freq long, row int, bucket int, sign int")
    sketch = spark.createDataFrame([(1, 0, 1, 1), (1, 0, 2, -1)], "run_id long, row int, bucket int, counter long")
    est = {r.item: r.estimate for r in K.estimates_from_hashes(hashed, sketch, ["run_id"]).collect()}
    assert est == {5: 1.0, 3: -1.0, 9: 1.0}
    top = spark.createDataFrame([(1, 1, 5, 3), (1, 2, 3, 2)], "run_id long, rank int, item long, freq long")
    errors = K.top_k_errors(top, K.estimates_from_hashes(hashed, sketch, ["run_id"]), ["run_id"]).collect()
    assert errors[0].mean_error == pytest.approx((2 / 3 + 3 / 2) / 2)


def test_even_rows_average_the_middle_values(spark):
    hashed = spark.createDataFrame([(1, 7, 4, 0, 0, 1), (1, 7, 4, 1, 0, 1)],
                                   "run_id long, item long, freq long, row int, bucket int, sign int")
    sketch = spark.createDataFrame([(1, 0, 0, 3), (1, 1, 0, 6)], "run_id long, row int, bucket int, counter long")
    assert K.estimates_from_hashes(hashed, sketch, ["run_id"]).collect()[0].estimate == 4.5


def _params(spark, d=5, w=64, seed=42):
    return spark.createDataFrame([(1, d, w, seed, 2)], "run_id long, d int, w int, seed long, k int")


def test_sketch_laws(spark):
    rows = [(1, x % 37, 1 + x % 5) for x in range(200)]
    freqs = (spark.createDataFrame(rows, "run_id long, item long, freq long")
             .groupBy("run_id", "item").agg(F.sum("freq").alias("freq")))
    sketch = K.count_sketch(freqs, _params(spark), ["run_id"])
    n = freqs.agg(F.sum("freq")).collect()[0][0]
    per_row = sketch.groupBy("row").agg(F.sum(F.abs("counter")).alias("a"), F.sum("counter").alias("s")).collect()
    for r in per_row:
        assert r.a <= n and (r.s - n) % 2 == 0
    cells = sketch.collect()
    assert all(0 <= c.row < 5 and 0 <= c.bucket < 64 and c.counter != 0 for c in cells)


def test_sketch_is_linear(spark):
    a = spark.createDataFrame([(1, x, 1 + x % 3) for x in range(50)], "run_id long, item long, freq long")
    b = spark.createDataFrame([(1, x, 2) for x in range(30, 90)], "run_id long, item long, freq long")
    both = a.unionByName(b).groupBy("run_id", "item").agg(F.sum("freq").alias("freq"))
    p = _params(spark, d=3, w=16, seed=7)
    def cells(f):
        return {(c.row, c.bucket): c.counter for c in K.count_sketch(f, p, ["run_id"]).collect()}
    ca, cb, cab = cells(a), cells(b), cells(both)
    keys = set(ca) | set(cb) | set(cab)
    assert all(ca.get(k, 0) + cb.get(k, 0) == cab.get(k, 0) for k in keys)


def test_report_handles_empty_range(spark):
    runs = spark.createDataFrame(
        [(1, 0, 3, 16, 1000, 2000, 2, 9, None)],
        "run_id bigint, port int, d int, w int, left_item bigint, right_item bigint, k int, seed bigint, "
        "max_items bigint")
    prefix = spark.createDataFrame([(1, 5), (1, 6)], "run_id long, item long")
    row = SketchRuns(runs, prefix=prefix).report().collect()[0]
    assert (row.total_items, row.items_in_range, row.distinct_in_range) == (2, 0, 0)
    assert row.f2 is None and row.f2_estimate is None and row.top_k_error is None
