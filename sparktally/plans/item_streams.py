"""Statistics and Count Sketch runs over the received item stream ``item_stream``.

Per-port statistics count each delivered item (``seq``) once and ignore null
items.  Sketch runs come from ``sketch_runs``: each valid run reads its port's
delivered items in arrival order, cut after ``max_items``, and evaluates the
items inside ``[left_item, right_item]``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparktally.operators import items as I
from sparktally.operators import sketch as K
from sparktally.operators.common import broadcast_if_small, materialize
from sparktally.sources.items import (delivered_items, invalid_sketch_runs, stream_prefixes,
                                      valid_sketch_runs)
from sparktally.sources.tables import read_table

# Item threshold of the per-port distinct-items report.
DISTINCT_ITEMS_THRESHOLD = 10_000_000
# Share of a port's items that makes an item a heavy hitter.
HEAVY_HITTER_SHARE = 0.01
# Length of the hourly list of changed items.
MOST_CHANGED = 10

RUN_COLUMNS = ["run_id", "port", "d", "w", "left_item", "right_item", "k", "seed", "max_items"]


def raw_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "item_stream").select("seq", "port", "batch_time", "item")


def stream_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``port, n_received, n_items``."""
    return I.stream_length(raw_stream(spark, tables_dir))


def batch_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``port, batch_time, n_rows`` per non-empty batch."""
    return I.batch_sizes(raw_stream(spark, tables_dir))


def delivery_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per port: rows, copies, late copies and null-item seqs."""
    return I.delivery_anomalies(raw_stream(spark, tables_dir))


def item_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``port, item, freq`` with each seq once."""
    return I.item_frequencies(delivered_items(raw_stream(spark, tables_dir)))


def distinct_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``port, n_distinct``."""
    raw = raw_stream(spark, tables_dir)
    return I.distinct_items(raw, raw.where(F.col("item").isNotNull()))


def largest_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``port, largest_item``."""
    return I.largest_item(raw_stream(spark, tables_dir))


def heavy_hitters(spark: SparkSession, tables_dir: str, min_share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """``port, item, freq, share`` for items of at least ``min_share`` of their port."""
    return I.heavy_hitters(delivered_items(raw_stream(spark, tables_dir)), min_share)


def distinct_items_stream_report(items: DataFrame, threshold: int = DISTINCT_ITEMS_THRESHOLD) -> DataFrame:
    """Per port, over its first ``threshold`` delivered items: n_items, n_distinct, largest_item."""
    ports = items.select("port").distinct().select(
        F.col("port").cast("long").alias("run_id"), "port", F.lit(threshold).cast("long").alias("max_items"))
    prefix = stream_prefixes(items, ports)
    return prefix.groupBy("port").agg(F.count(F.lit(1)).alias("n_items"),
                                      F.count_distinct("item").alias("n_distinct"),
                                      F.max("item").alias("largest_item"))


def distinct_items_stream_job(spark: SparkSession, tables_dir: str,
                              threshold: int = DISTINCT_ITEMS_THRESHOLD) -> DataFrame:
    """Batch form of the streaming distinct-items report, with a row for ports that delivered no item too."""
    ports = raw_stream(spark, tables_dir).select("port").distinct()
    report = distinct_items_stream_report(delivered(spark, tables_dir), threshold)
    return ports.join(report, "port", "left").fillna(0, ["n_items", "n_distinct"])


def item_frequency_changes(spark: SparkSession, tables_dir: str, most: int = MOST_CHANGED) -> DataFrame:
    """Per port and hour but the first, the ``most`` items whose frequency changed most since the hour before."""
    return I.frequency_changes(raw_stream(spark, tables_dir), most)


# --- sketch runs ---------------------------------------------------------------------------

class SketchRuns:
    """The valid runs of a runs table and the item streams they read, built once."""

    def __init__(self, runs: DataFrame, items: DataFrame | None = None, prefix: DataFrame | None = None,
                 counts: DataFrame | None = None):
        """``runs`` is a runs table; give either the delivered ``items`` of all
        ports (each run then reads its port's prefix) or a ready ``prefix`` with
        ``run_id, item`` rows (a run stream built elsewhere), or ready ``counts``
        (``run_id, item, n, in_range``).

        Every result derives from one small table, the count of each item in
        each run's stream (``run_id, item, n, in_range``), computed once.
        """
        self.runs = broadcast_if_small(valid_sketch_runs(runs.select(*RUN_COLUMNS)))
        if counts is not None:
            # Per-run item counts accumulated elsewhere (e.g. by a streaming job).
            self.counts = counts.select("run_id", "item", "n", "in_range").join(self.runs.select("run_id"), "run_id")
        else:
            runs = self.runs.withColumn("stream", F.col("run_id"))
            if prefix is None:
                # Runs that read the same port up to the same item share one count of it.
                runs = broadcast_if_small(runs.withColumn("stream", F.min("run_id").over(Window.partitionBy("port", "max_items"))))
                prefix = stream_prefixes(items, runs.where("run_id = stream").select("run_id", "port", "max_items"), runs_checked=True)
            counted = materialize(prefix.groupBy(F.col("run_id").alias("stream"), "item").agg(F.count(F.lit(1)).alias("n")))
            self.counts = counted.join(runs, "stream").select(
                "run_id", "item", "n", F.col("item").between(F.col("left_item"), F.col("right_item")).alias("in_range"))
        self.freqs = self.counts.where("in_range").select("run_id", "item", F.col("n").alias("freq"))
        self.params = self.runs.select("run_id", "d", "w", "seed", "k")
        self._sketch = None
        self._max_k = None

    def lengths(self) -> DataFrame:
        counts = self.counts.groupBy("run_id").agg(
            F.sum("n").alias("total_items"), F.sum(F.when(F.col("in_range"), F.col("n"))).alias("n_in_range"))
        return (self.runs.select("run_id").join(counts, "run_id", "left")
                .select("run_id", F.coalesce("total_items", F.lit(0)).cast("long").alias("total_items"),
                        F.coalesce("n_in_range", F.lit(0)).cast("long").alias("n_in_range")))

    def moments(self) -> DataFrame:
        m = K.exact_moments(self.freqs, ["run_id"])
        return (self.runs.select("run_id").join(m, "run_id", "left")
                .select("run_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_in_range"),
                        F.coalesce("n_distinct", F.lit(0)).cast("long").alias("n_distinct_in_range"),
                        F.coalesce("f2", F.lit(0)).cast("decimal(38,0)").alias("f2")))

    def sketch(self) -> DataFrame:
        # At most d*w cells per run; kept because the estimates and F2 both read it.
        if self._sketch is None:
            self._sketch = materialize(K.count_sketch(self.freqs, self.params, ["run_id"]))
        return self._sketch

    def estimates(self) -> DataFrame:
        return K.estimate_frequencies(self.freqs, self.sketch(), self.params, ["run_id"])

    def top_k(self) -> DataFrame:
        with_k = self.freqs.join(self.params.select("run_id", "k"), "run_id")
        # The largest k of the (small, checked) runs table bounds every run's list.
        if self._max_k is None:
            self._max_k = self.runs.agg(F.max("k")).collect()[0][0] or 1
        max_k = self._max_k
        return K.top_k(with_k, "k", ["run_id"], max_k=max_k)

    def top_k_errors(self) -> DataFrame:
        # Only the top items need estimates: at most k rows per run reach the sketch lookup.
        top = self.top_k()
        estimates = K.estimate_frequencies(top.select("run_id", "item", "freq"), self.sketch(), self.params,
                                           ["run_id"])
        return K.top_k_errors(top, estimates, ["run_id"])

    def f2_estimates(self) -> DataFrame:
        sk = K.sketch_second_moment(self.sketch(), self.params, ["run_id"])
        m = self.moments()
        return (m.join(sk, "run_id", "left")
                .select("run_id", "n_in_range",
                        K.normalized(F.coalesce("f2_sketch", F.lit(0.0)), F.col("n_in_range")).alias("f2_estimate")))

    def report(self) -> DataFrame:
        """run_id, total_items, items_in_range, distinct_in_range, f2, f2_estimate, top_k_error."""
        errors = self.top_k_errors().groupBy("run_id").agg(F.first("mean_error").alias("top_k_error"))
        return (self.lengths().drop("n_in_range").join(self.moments(), "run_id").join(self.f2_estimates(), ["run_id", "n_in_range"])
                .join(errors, "run_id", "left")
                .select("run_id", "total_items", F.col("n_in_range").alias("items_in_range"),
                        F.col("n_distinct_in_range").alias("distinct_in_range"),
                        K.normalized("f2", "n_in_range").alias("f2"), "f2_estimate",
                        F.when(F.col("n_in_range") > 0, F.col("top_k_error")).alias("top_k_error")))


def delivered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered items of the stream, computed once: the run prefixes read them three times."""
    return materialize(delivered_items(raw_stream(spark, tables_dir)))


def sketch_runs(spark: SparkSession, tables_dir: str) -> SketchRuns:
    return SketchRuns(read_table(spark, tables_dir, "sketch_runs"), delivered(spark, tables_dir))


def items_in_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``run_id, total_items, n_in_range``."""
    return sketch_runs(spark, tables_dir).lengths()


def distinct_items_in_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``run_id, n_distinct_in_range``."""
    return sketch_runs(spark, tables_dir).moments().select("run_id", "n_distinct_in_range")


def second_moment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``run_id, n_in_range, f2, normalized_f2``."""
    m = sketch_runs(spark, tables_dir).moments().withColumn("f2", F.col("f2").cast("long"))
    return m.select("run_id", "n_in_range", "f2", K.normalized("f2", "n_in_range").alias("normalized_f2"))


def top_k_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``run_id, rank, item, freq``."""
    return sketch_runs(spark, tables_dir).top_k()


def count_sketch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``run_id, row, bucket, counter`` for non-zero cells."""
    return sketch_runs(spark, tables_dir).sketch()


def estimate_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``run_id, item, freq, estimate``."""
    return sketch_runs(spark, tables_dir).estimates()


def estimate_second_moment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``run_id, n_in_range, f2_estimate``."""
    return sketch_runs(spark, tables_dir).f2_estimates()


def top_k_relative_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``run_id, rank, item, freq, estimate, relative_error, mean_error``."""
    return sketch_runs(spark, tables_dir).top_k_errors().select(
        "run_id", "rank", "item", "freq", "estimate", "relative_error", "mean_error")


def sketch_heavy_hitters(spark: SparkSession, tables_dir: str, min_share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Per valid run, the in-range items whose sketch estimate is at least ``min_share`` of N.

    ``run_id, item, freq, estimate, share``: the frequent items a Count Sketch
    reports, with the exact frequency beside each so misses and false hits can
    be read off.
    """
    runs = sketch_runs(spark, tables_dir)
    n = runs.moments().select("run_id", "n_in_range")
    return (runs.estimates().join(F.broadcast(n), "run_id")
            .where(F.col("estimate") >= F.lit(min_share) * F.col("n_in_range"))
            .select("run_id", "item", "freq", "estimate",
                    (F.col("estimate") / F.col("n_in_range")).alias("share")))


def count_sketch_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch form of the per-run stream report."""
    return sketch_runs(spark, tables_dir).report()


def sketch_accuracy_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Space against accuracy per valid run: cells = d*w, relative F2 error, top-k error."""
    runs = sketch_runs(spark, tables_dir)
    report = runs.report()
    rel = F.try_divide(F.abs(F.col("f2_estimate") - F.col("f2")), F.col("f2"))
    valid_f2 = (F.col("items_in_range") > 0) & (F.col("f2") > 0)
    return (runs.runs.select("run_id", "port", "d", "w").join(report, "run_id")
            .select("run_id", "port", "d", "w", (F.col("d").cast("long") * F.col("w")).alias("cells"),
                    F.when(valid_f2, rel).alias("f2_relative_error"), "top_k_error"))


def rejected_sketch_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs that are not evaluated, with the reason."""
    return invalid_sketch_runs(read_table(spark, tables_dir, "sketch_runs"))


# --- SQL statements of the same results (DuckDB dialect), used to test the queries ---------

ITEM_FREQUENCY_CHANGES_SQL = f"""
WITH firsts AS (SELECT seq, arg_min(port, batch_time) AS port, arg_min(item, batch_time) AS item,
                       date_trunc('hour', min(batch_time)) AS hour FROM item_stream WHERE item IS NOT NULL GROUP BY seq),
counts AS (SELECT port, hour, item, count(*)::BIGINT AS n FROM firsts GROUP BY ALL),
hours AS (SELECT port, hour FROM (SELECT DISTINCT port, hour FROM counts) QUALIFY row_number() OVER (PARTITION BY port ORDER BY hour) > 1),
changes AS (SELECT port, hour, item, sum(freq)::BIGINT AS freq, sum(previous)::BIGINT AS previous_freq, sum(freq - previous)::BIGINT AS change
            FROM (SELECT port, hour, item, n AS freq, 0 AS previous FROM counts
                  UNION ALL SELECT port, hour + INTERVAL 1 HOUR, item, 0, n FROM counts)
            JOIN hours USING (port, hour) GROUP BY ALL)
SELECT port, hour, row_number() OVER (PARTITION BY port, hour ORDER BY abs(change) DESC, item)::INTEGER AS rank,
       item, freq, previous_freq, change FROM changes WHERE change <> 0 QUALIFY rank <= {MOST_CHANGED}
"""

# Delivered items, valid runs, each run's stream prefix and its in-range frequencies.
_RUN_STREAMS_SQL = """
WITH delivered AS (
    SELECT port, seq, min(batch_time) AS t, arg_min(item, batch_time) AS item
    FROM item_stream WHERE item IS NOT NULL GROUP BY port, seq),
runs AS (
    SELECT * FROM sketch_runs
    WHERE d >= 1 AND w >= 1 AND k >= 1 AND left_item <= right_item
      AND (max_items IS NULL OR max_items >= 1)),
numbered AS (
    SELECT r.run_id, r.left_item, r.right_item, r.max_items, x.item,
           row_number() OVER (PARTITION BY r.run_id ORDER BY x.t, x.seq) AS pos
    FROM runs r JOIN delivered x ON x.port = r.port),
prefix AS (SELECT * FROM numbered WHERE max_items IS NULL OR pos <= max_items),
freqs AS (
    SELECT run_id, item, count(*) AS freq FROM prefix
    WHERE item BETWEEN left_item AND right_item GROUP BY run_id, item),
moments AS (
    SELECT r.run_id, coalesce(sum(f.freq), 0)::BIGINT AS n_in_range,
           count(f.item)::BIGINT AS n_distinct_in_range,
           coalesce(sum(f.freq::HUGEINT * f.freq), 0)::BIGINT AS f2
    FROM runs r LEFT JOIN freqs f ON f.run_id = r.run_id GROUP BY r.run_id),
coefs AS (
    SELECT run_id, w, row::INTEGER AS row,
           [1 + (('0x' || substr(md5(seed || ':' || row || ':' || j), 1, 8))::BIGINT % 2147483646)
            FOR j IN range(9)] AS k
    FROM (SELECT run_id, w, seed, unnest(range(d)) AS row FROM runs)),
hashed AS (
    SELECT run_id, item, freq, row,
           ((k[1] * x + k[2]) % 2147483647) % w AS bucket,
           2 * ((((((k[3] * x + k[4]) % 2147483647) * x + k[5]) % 2147483647) * x + k[6])
                % 2147483647 % 2) - 1 AS sign
    FROM (SELECT f.*, c.row, c.w, c.k,
                 ((item & 4194303) * k[7] + ((item >> 22) & 4194303) * k[8] + ((item >> 44) & 1048575) * k[9])
                 % 2147483647 AS x
          FROM freqs f JOIN coefs c ON c.run_id = f.run_id)),
sketch AS (
    SELECT run_id, row, bucket::INTEGER AS bucket, sum(sign * freq)::BIGINT AS counter
    FROM hashed GROUP BY run_id, row, bucket HAVING sum(sign * freq) <> 0),
estimates AS (
    SELECT h.run_id, h.item, h.freq, median(h.sign * coalesce(s.counter, 0))::DOUBLE AS estimate
    FROM hashed h LEFT JOIN sketch s ON s.run_id = h.run_id AND s.row = h.row AND s.bucket = h.bucket
    GROUP BY h.run_id, h.item, h.freq),
top AS (
    SELECT * FROM (
        SELECT f.run_id, f.item, f.freq,
               row_number() OVER (PARTITION BY f.run_id ORDER BY f.freq DESC, f.item) AS rank, r.k
        FROM freqs f JOIN runs r ON r.run_id = f.run_id) WHERE rank <= k),
top_errors AS (
    SELECT t.run_id, t.rank::INTEGER AS rank, t.item, t.freq, e.estimate,
           abs(t.freq - e.estimate) / t.freq AS relative_error
    FROM top t JOIN estimates e ON e.run_id = t.run_id AND e.item = t.item),
sketch_f2 AS (
    SELECT c.run_id, median(coalesce(q.sq, 0)) AS f2_sketch
    FROM coefs c LEFT JOIN (SELECT run_id, row, sum(counter::DOUBLE * counter) AS sq FROM sketch GROUP BY 1, 2) q
      ON q.run_id = c.run_id AND q.row = c.row
    GROUP BY c.run_id)
"""

ITEMS_IN_RANGE_SQL = _RUN_STREAMS_SQL + """
SELECT r.run_id, count(p.item)::BIGINT AS total_items,
       count(CASE WHEN p.item BETWEEN p.left_item AND p.right_item THEN 1 END)::BIGINT AS n_in_range
FROM runs r LEFT JOIN prefix p ON p.run_id = r.run_id GROUP BY r.run_id
"""

DISTINCT_ITEMS_IN_RANGE_SQL = _RUN_STREAMS_SQL + """
SELECT run_id, n_distinct_in_range FROM moments
"""

SECOND_MOMENT_SQL = _RUN_STREAMS_SQL + """
SELECT run_id, n_in_range, f2,
       CASE WHEN n_in_range > 0 THEN f2::DOUBLE / (n_in_range::DOUBLE * n_in_range) END AS normalized_f2
FROM moments
"""

TOP_K_ITEMS_SQL = _RUN_STREAMS_SQL + """
SELECT run_id, rank::INTEGER AS rank, item, freq FROM top
"""

COUNT_SKETCH_SQL = _RUN_STREAMS_SQL + """
SELECT run_id, row, bucket, counter FROM sketch
"""

ESTIMATE_FREQUENCIES_SQL = _RUN_STREAMS_SQL + """
SELECT run_id, item, freq, estimate FROM estimates
"""

ESTIMATE_SECOND_MOMENT_SQL = _RUN_STREAMS_SQL + """
SELECT m.run_id, m.n_in_range,
       CASE WHEN m.n_in_range > 0 THEN s.f2_sketch / (m.n_in_range::DOUBLE * m.n_in_range) END AS f2_estimate
FROM moments m JOIN sketch_f2 s ON s.run_id = m.run_id
"""

TOP_K_RELATIVE_ERROR_SQL = _RUN_STREAMS_SQL + """
SELECT run_id, rank, item, freq, estimate, relative_error,
       avg(relative_error) OVER (PARTITION BY run_id) AS mean_error
FROM top_errors
"""

COUNT_SKETCH_REPORT_SQL = _RUN_STREAMS_SQL + """
SELECT m.run_id,
       (SELECT count(*) FROM prefix p WHERE p.run_id = m.run_id)::BIGINT AS total_items,
       m.n_in_range AS items_in_range, m.n_distinct_in_range AS distinct_in_range,
       CASE WHEN m.n_in_range > 0 THEN m.f2::DOUBLE / (m.n_in_range::DOUBLE * m.n_in_range) END AS f2,
       CASE WHEN m.n_in_range > 0 THEN s.f2_sketch / (m.n_in_range::DOUBLE * m.n_in_range) END AS f2_estimate,
       (SELECT avg(relative_error) FROM top_errors e WHERE e.run_id = m.run_id) AS top_k_error
FROM moments m JOIN sketch_f2 s ON s.run_id = m.run_id
"""

SKETCH_ACCURACY_SWEEP_SQL = _RUN_STREAMS_SQL + """
SELECT m.run_id, r.port, r.d, r.w, (r.d::BIGINT * r.w) AS cells,
       CASE WHEN m.n_in_range > 0 AND m.f2 > 0
            THEN abs(s.f2_sketch / (m.n_in_range::DOUBLE * m.n_in_range)
                     - m.f2::DOUBLE / (m.n_in_range::DOUBLE * m.n_in_range))
                 / (m.f2::DOUBLE / (m.n_in_range::DOUBLE * m.n_in_range)) END AS f2_relative_error,
       (SELECT avg(relative_error) FROM top_errors e WHERE e.run_id = m.run_id) AS top_k_error
FROM moments m JOIN sketch_f2 s ON s.run_id = m.run_id JOIN runs r ON r.run_id = m.run_id
"""

# Per-port statistics of the raw stream.
DELIVERED_ITEMS = """
WITH delivered AS (
    SELECT port, seq, min(batch_time) AS t, arg_min(item, batch_time) AS item
    FROM item_stream WHERE item IS NOT NULL GROUP BY port, seq)
"""

STREAM_LENGTH_SQL = """
SELECT port, count(*)::BIGINT AS n_received,
       count(DISTINCT CASE WHEN item IS NOT NULL THEN seq END)::BIGINT AS n_items
FROM item_stream GROUP BY port
"""

BATCH_SIZES_SQL = """
SELECT port, batch_time, count(*)::BIGINT AS n_rows FROM item_stream GROUP BY port, batch_time
"""

DELIVERY_ANOMALIES_SQL = """
WITH per_seq AS (
    SELECT port, seq, count(*) AS n, min(batch_time) AS first_t,
           max(CASE WHEN item IS NULL THEN 1 ELSE 0 END) AS has_null
    FROM item_stream GROUP BY port, seq)
SELECT p.port, sum(p.n)::BIGINT AS n_rows, (sum(p.n) - count(*))::BIGINT AS n_copies,
       (SELECT count(*) FROM item_stream s JOIN per_seq q ON q.port = s.port AND q.seq = s.seq
        WHERE s.port = p.port AND s.batch_time > q.first_t)::BIGINT AS n_late_copies,
       sum(p.has_null)::BIGINT AS n_null_items
FROM per_seq p GROUP BY p.port
"""

ITEM_FREQUENCIES_SQL = DELIVERED_ITEMS + """
SELECT port, item, count(*)::BIGINT AS freq FROM delivered GROUP BY port, item
"""

DISTINCT_ITEMS_SQL = """
SELECT port, count(DISTINCT item)::BIGINT AS n_distinct FROM item_stream GROUP BY port
"""

LARGEST_ITEM_SQL = """
SELECT port, max(item) AS largest_item FROM item_stream GROUP BY port
"""

HEAVY_HITTERS_SQL = DELIVERED_ITEMS + """
, totals AS (SELECT port, count(*) AS n FROM delivered GROUP BY port)
SELECT d.port, d.item, count(*)::BIGINT AS freq, count(*) / t.n AS share
FROM delivered d JOIN totals t ON t.port = d.port
GROUP BY d.port, d.item, t.n HAVING count(*) >= 0.01 * t.n
"""

DISTINCT_ITEMS_STREAM_REPORT_SQL = DELIVERED_ITEMS + """
, numbered AS (SELECT *, row_number() OVER (PARTITION BY port ORDER BY t, seq) AS pos FROM delivered)
SELECT p.port, count(n.item)::BIGINT AS n_items, count(DISTINCT n.item)::BIGINT AS n_distinct, max(n.item) AS largest_item
FROM (SELECT DISTINCT port FROM item_stream) p
LEFT JOIN numbered n ON n.port = p.port AND n.pos <= 10000000 GROUP BY p.port
"""


# --- final tables of the streaming jobs, computed in one batch pass --------------------------

SKETCH_HEAVY_HITTERS_SQL = _RUN_STREAMS_SQL + """
SELECT e.run_id, e.item, e.freq, e.estimate, e.estimate / m.n_in_range AS share
FROM estimates e JOIN moments m ON m.run_id = e.run_id
WHERE e.estimate >= 0.01 * m.n_in_range
"""
