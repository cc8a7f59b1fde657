"""Streaming jobs: the final tables equal the batch queries, also across a restart."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from sparktally import cli
from sparktally.operators import items as I
from sparktally.plans import replays
from sparktally.plans.item_streams import SketchRuns
from sparktally.sources.items import delivered_items
from sparktally.streaming import jobs, state
from sparktally.streaming.sources import ITEM_STREAM_SCHEMA, read_item_files, write_replay

T0 = dt.datetime(2026, 10, 5, 8, 0, 0)

# seq, port, second, item: copies in the same and in later batches, null items, signed values.
ROWS = [
    (1, 6011, 0, 5), (2, 6011, 0, 3), (1, 6011, 0, 5), (3, 6017, 0, 7),
    (4, 6011, 1, 9), (5, 6011, 1, None), (6, 6017, 1, 7),
    (2, 6011, 2, 3), (7, 6011, 2, 5), (8, 6011, 2, -2), (9, 6017, 2, 8),
    (10, 6011, 3, 100), (11, 6011, 3, 5), (6, 6017, 3, 7), (12, 6017, 3, None),
    (13, 6011, 4, 3), (14, 6011, 4, -9223372036854775808), (15, 6017, 4, 7),
]
RUNS = [
    (1, 6011, 3, 16, 3, 9, 2, 11, 4),       # cut inside the third batch
    (2, 6017, 2, 8, 0, 10, 1, 12, None),    # whole stream
    (3, 6011, 1, 4, 0, 200, 3, 13, 100),    # limit beyond the stream
    (4, 6011, 0, 4, 0, 1, 1, 1, 5),         # invalid: d = 0
]
RUN_SCHEMA = ("run_id bigint, port int, d int, w int, left_item bigint, right_item bigint, k int, seed bigint, "
              "max_items bigint")


def write_batches(spark, folder, seconds):
    """One Parquet file per receive second, modification times in arrival order."""
    os.makedirs(folder, exist_ok=True)
    for sec in seconds:
        rows = [(s, p, T0 + dt.timedelta(seconds=sec), i) for s, p, x, i in ROWS if x == sec]
        out = os.path.join(folder + "-staging", f"batch-{sec}")
        spark.createDataFrame(rows, ITEM_STREAM_SCHEMA).coalesce(1).write.parquet(out)
        part = [f for f in os.listdir(out) if f.endswith(".parquet")][0]
        target = os.path.join(folder, f"batch-{sec:05d}.parquet")
        os.rename(os.path.join(out, part), target)
        os.utime(target, (1_000_000 + sec, 1_000_000 + sec))


def raw(spark):
    return spark.createDataFrame([(s, p, T0 + dt.timedelta(seconds=x), i) for s, p, x, i in ROWS],
                                 ITEM_STREAM_SCHEMA)


def run_in_two_phases(spark, folder, start):
    """Process the first three seconds, stop, add the rest and resume from the checkpoint."""
    write_batches(spark, folder, [0, 1, 2])
    for q in start():
        q.awaitTermination()
    write_batches(spark, folder, [3, 4])
    for q in start():
        q.awaitTermination()


def rows_of(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


@pytest.fixture()
def folders(scratch, request):
    base = os.path.join(scratch, "streams", request.node.name)
    paths = {k: os.path.join(base, k) for k in ("input", "out", "side", "ckpt")}
    os.makedirs(paths["input"], exist_ok=True)
    return paths


def test_ingest_appends_each_item_once(spark, folders):
    stream = read_item_files(spark, folders["input"])
    run_in_two_phases(spark, folders["input"], lambda: jobs.start_item_ingest(
        stream, folders["out"], folders["side"], folders["ckpt"], available_now=True))
    got = spark.read.parquet(folders["out"])
    want = delivered_items(raw(spark))
    assert rows_of(got, "seq", "port", "item", "first_batch_time") == rows_of(
        want, "seq", "port", "item", "first_batch_time")
    rejects = {r.port: r.n_rejected for r in jobs.read_reject_counts(spark, folders["side"]).collect()}
    assert rejects == {6011: 1, 6017: 1}


def test_running_frequencies_equal_batch(spark, folders):
    stream = read_item_files(spark, folders["input"])
    run_in_two_phases(spark, folders["input"], lambda: [jobs.start_running_frequencies(
        stream, folders["out"], folders["ckpt"], available_now=True)])
    want = I.item_frequencies(delivered_items(raw(spark)))
    assert rows_of(jobs.read_frequencies(spark, folders["out"]), "port", "item", "freq") == rows_of(
        want, "port", "item", "freq")


def test_running_distinct_items_keep_first_seen(spark, folders):
    stream = read_item_files(spark, folders["input"])
    run_in_two_phases(spark, folders["input"], lambda: [jobs.start_running_distinct_items(
        stream, folders["out"], folders["ckpt"], available_now=True)])
    want = (raw(spark).where("item is not null").groupBy("port", "item")
            .agg(F.min("batch_time").alias("first_seen")))
    assert rows_of(spark.read.parquet(folders["out"]), "port", "item", "first_seen") == rows_of(
        want, "port", "item", "first_seen")


def test_run_streams_cut_and_sketch_equal_batch(spark, folders):
    runs = spark.createDataFrame(RUNS, RUN_SCHEMA)
    stream = read_item_files(spark, folders["input"])
    updater = jobs.RunStreamUpdater(folders["out"], runs=runs, keep_items=True, keep_sketch=True)
    run_in_two_phases(spark, folders["input"], lambda: [jobs.start_run_streams(
        stream, updater, folders["ckpt"], available_now=True)])
    batch = SketchRuns(runs, items=delivered_items(raw(spark)))
    cols = ["run_id", "total_items", "items_in_range", "distinct_in_range", "f2", "f2_estimate", "top_k_error"]
    assert rows_of(jobs.read_count_sketch_report(spark, folders["out"], runs), *cols) == rows_of(
        batch.report(), *cols)
    assert rows_of(jobs.read_sketch_cells(spark, folders["out"]), "run_id", "row", "bucket", "counter") == rows_of(
        batch.sketch(), "run_id", "row", "bucket", "counter")
    lengths = {r.run_id: r.total_items for r in batch.lengths().collect()}
    assert lengths == {1: 4, 2: 4, 3: 9}
    assert jobs.runs_finished(spark, folders["out"], runs) is False


def test_distinct_items_job_stops_each_port_at_threshold(spark, folders):
    stream = read_item_files(spark, folders["input"])
    updater = jobs.RunStreamUpdater(folders["out"], per_port_threshold=4)
    run_in_two_phases(spark, folders["input"], lambda: [jobs.start_run_streams(
        stream, updater, folders["ckpt"], available_now=True)])
    got = {r.port: (r.n_items, r.n_distinct, r.largest_item)
           for r in jobs.read_distinct_items_report(spark, folders["out"]).collect()}
    # 6011 in arrival order: 5, 3 | 9 | 5, -2 | ... -> first four items; 6017: 7 | 7 | 8 | 7.
    assert got == {6011: (4, 3, 9), 6017: (4, 2, 8)}


def test_batch_size_log(spark, folders):
    stream = read_item_files(spark, folders["input"])
    run_in_two_phases(spark, folders["input"], lambda: [jobs.start_batch_size_log(
        stream, folders["out"], folders["ckpt"], available_now=True)])
    want = I.batch_sizes(raw(spark))
    assert rows_of(jobs.read_batch_sizes(spark, folders["out"]), "port", "batch_time", "n_rows") == rows_of(
        want, "port", "batch_time", "n_rows")


def test_text_item_stream_without_sequence_numbers(spark, folders):
    from sparktally.streaming.sources import read_item_text_stream
    runs = spark.createDataFrame([(0, 7, 3, 16, 3, 9, 2, 5, 6)], RUN_SCHEMA)
    for i, lines in enumerate([["5", "3", "5"], ["9", "x", "3"], ["5", "100", "-2"]]):
        path = os.path.join(folders["input"], f"lines-{i}.txt")
        with open(path, "w") as h:
            h.write("\n".join(lines) + "\n")
        os.utime(path, (2_000_000 + i, 2_000_000 + i))
    stream = read_item_text_stream(spark, folders["input"], port=7)
    updater = jobs.RunStreamUpdater(folders["out"], runs=runs)
    jobs.start_run_streams(stream, updater, folders["ckpt"], available_now=True,
                           drop_redeliveries=False).awaitTermination()
    row = jobs.read_count_sketch_report(spark, folders["out"], runs).collect()[0]
    # Cut after six items: 5 3 5 | 9 3 | 5, the non-integer line is a reject.
    assert (row.total_items, row.items_in_range, row.distinct_in_range) == (6, 6, 3)
    assert row.f2 == pytest.approx((9 + 4 + 1) / 36)


def test_stream_totals_equal_batch(spark, folders):
    stream = read_item_files(spark, folders["input"])
    run_in_two_phases(spark, folders["input"], lambda: jobs.start_stream_totals(
        stream, folders["out"], folders["ckpt"], available_now=True))
    got = {r.port: (r.n_received, r.n_items, r.largest_item)
           for r in jobs.read_stream_totals(spark, folders["out"]).collect()}
    lengths = {r.port: (r.n_received, r.n_items) for r in I.stream_length(raw(spark)).collect()}
    largest = {r.port: r.largest_item for r in I.largest_item(raw(spark)).collect()}
    assert got == {p: (n, m, largest[p]) for p, (n, m) in lengths.items()}


def test_late_rows_and_late_copies(spark, folders):
    """Items two hours late count, and copies two hours late do not count again."""
    late = dt.timedelta(hours=2)
    batches = [[(1, 6011, T0 + late, 5), (1, 6011, T0 + late, 5), (2, 6011, T0 + late, 6)],
               [(3, 6011, T0, 7)], [(2, 6011, T0 + 2 * late, 6), (4, 6017, T0, 8)]]
    os.makedirs(folders["input"], exist_ok=True)
    for number, rows in enumerate(batches):
        spark.createDataFrame(rows, ITEM_STREAM_SCHEMA).coalesce(1).write.mode("append").parquet(folders["input"])
        for query in jobs.start_item_ingest(read_item_files(spark, folders["input"]), folders["out"], folders["side"],
                                            folders["ckpt"], available_now=True):
            query.awaitTermination()
    assert rows_of(spark.read.parquet(folders["out"]), "seq", "item") == [(1, 5), (2, 6), (3, 7), (4, 8)]


def expected_lengths(rows):
    found = {}
    for seq, port, second, item in rows:
        n, items, last = found.get(port, (0, set(), -1))
        found[port] = (n + 1, items | ({seq} if item is not None else set()), max(last, second))
    return sorted((port, n, len(items), T0 + dt.timedelta(seconds=last)) for port, (n, items, last) in found.items())


@pytest.mark.parametrize("groups", [[[0], [1], [2], [3], [4]], [[0, 1, 2], [3, 4]], [[4, 0], [3], [1, 2]]])
def test_stream_length_for_any_grouping_and_restarts(spark, tmp_path, groups):
    landed, folder = str(tmp_path / "landed"), str(tmp_path / "job")
    done = []
    os.makedirs(landed)
    assert jobs.read_stream_length(spark, folder).collect() == []
    for number, seconds in enumerate(groups):  # each group is one micro-batch of a new start
        rows = [r for r in ROWS if r[2] in seconds]
        spark.createDataFrame([(s, p, T0 + dt.timedelta(seconds=x), i) for s, p, x, i in rows], ITEM_STREAM_SCHEMA).coalesce(1) \
            .write.parquet(str(tmp_path / f"part-{number}"))
        [file] = (tmp_path / f"part-{number}").glob("*.parquet")
        file.rename(f"{landed}/{number}.parquet")
        done += rows
        cli.main(["stream-length", "--items", landed, "--folder", folder, "--once"])
        assert rows_of(jobs.read_stream_length(spark, folder), "port", "n_received", "n_items", "last_batch_time") == expected_lengths(done)
    assert sorted(os.listdir(folder)) == ["checkpoint", "totals"]
    assert len(state.batch_ids(spark, f"{folder}/checkpoint", "totals")) <= 2


def test_a_repeated_micro_batch_counts_once(spark, tmp_path):
    write_batches(spark, str(tmp_path / "landed"), range(5))
    start = lambda: jobs.start_stream_length(read_item_files(spark, str(tmp_path / "landed")), str(tmp_path / "job"), available_now=True)
    start().awaitTermination()
    commits = tmp_path / "job/checkpoint/stream/commits"
    for name in (max((p.name for p in commits.iterdir() if p.name.isdigit()), key=int),):  # as if it had stopped before the last commit
        (commits / name).unlink()
        (commits / f".{name}.crc").unlink(missing_ok=True)
    start().awaitTermination()
    assert rows_of(jobs.read_stream_length(spark, str(tmp_path / "job")), "port", "n_received", "n_items", "last_batch_time") == expected_lengths(ROWS)


def test_ingest_keeps_the_earliest_copy_of_a_micro_batch(spark, tmp_path):
    rows = [(1, 6011, T0 + dt.timedelta(seconds=s), i) for s, i in ((9, 5), (3, None), (4, 5), (7, 5))] + [(-1, 6011, T0, -2 ** 63), (2 ** 40, 6011, T0, 1)]
    write_replay(spark.createDataFrame(rows, ITEM_STREAM_SCHEMA), str(tmp_path / "landed"), 1)
    items = str(tmp_path / "items")
    for query in jobs.start_item_ingest(read_item_files(spark, str(tmp_path / "landed")), items, str(tmp_path / "rejects"), str(tmp_path / "c"), available_now=True):
        query.awaitTermination()
    assert rows_of(spark.read.parquet(items), "seq", "item", "first_batch_time") == [
        (-1, -2 ** 63, T0), (1, 5, T0 + dt.timedelta(seconds=4)), (2 ** 40, 1, T0)]


def test_replay_keeps_the_order_of_seconds(spark, tmp_path):
    write_replay(raw(spark).repartition(4), str(tmp_path / "landed"), 3)
    files = sorted((tmp_path / "landed").glob("part-*"), key=lambda p: p.stat().st_mtime)
    times = [[r.batch_time for r in spark.read.parquet(str(f)).collect()] for f in files]
    assert sum(map(len, times)) == len(ROWS) and all(max(a) < min(b) for a, b in zip(times, times[1:]))


def test_frequency_changes_are_merged(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "MERGED_BATCHES", 2)
    landed, table, seconds = str(tmp_path / "landed"), str(tmp_path / "table"), [0, 1, 2, 3, 4]
    start = lambda: jobs.start_running_frequencies(read_item_files(spark, landed), table, str(tmp_path / "checkpoint"), available_now=True)
    for some in (seconds[:3], seconds[3:]):
        write_batches(spark, landed, some)
        start().awaitTermination()
    for name in ("4", ".4.crc"):  # as if it had stopped before the last commit
        (tmp_path / "checkpoint/commits" / name).unlink()
    start().awaitTermination()
    assert state.batch_ids(spark, table, "snapshots") == [1, 3] and state.batch_ids(spark, table, "changes") == [2, 3, 4]
    want = I.item_frequencies(delivered_items(raw(spark)))
    assert rows_of(jobs.read_frequencies(spark, table), "port", "item", "freq") == rows_of(want, "port", "item", "freq")


def test_larger_replays_have_more_files_not_larger_ones():
    for rows in (0, 5, 10 ** 6, 10 ** 8, 10 ** 9):
        batches, files = replays.replay_layout(rows)
        assert batches >= 6 and files >= 1 and rows <= batches * files * replays.FILE_ROWS and rows <= batches * replays.BATCH_ROWS


def test_frequencies_keep_no_row_of_state_for_each_seq(spark, tmp_path):
    rows = [(seq, 6011, T0, seq % 3) for seq in range(5000)]
    write_replay(spark.createDataFrame(rows, ITEM_STREAM_SCHEMA), str(tmp_path / "landed"), 1)
    query = jobs.start_running_frequencies(read_item_files(spark, str(tmp_path / "landed")), str(tmp_path / "table"), str(tmp_path / "checkpoint"),
                                           available_now=True)
    query.awaitTermination()
    assert max(operator["numRowsTotal"] for batch in query.recentProgress for operator in batch["stateOperators"]) == 1
    assert rows_of(jobs.read_frequencies(spark, str(tmp_path / "table")), "item", "freq") == [(0, 1667), (1, 1667), (2, 1666)]


def test_first_seen_is_the_earliest_time_of_a_micro_batch(spark, tmp_path):
    rows = [(1, 6011, T0 + dt.timedelta(seconds=5), 7), (2, 6011, T0 + dt.timedelta(seconds=1), 7), (3, 6011, T0, None), (4, 6017, T0, 7)]
    write_replay(spark.createDataFrame(rows, ITEM_STREAM_SCHEMA), str(tmp_path / "landed"), 1)
    jobs.start_running_distinct_items(read_item_files(spark, str(tmp_path / "landed")), str(tmp_path / "out"), str(tmp_path / "checkpoint"),
                                      available_now=True).awaitTermination()
    assert rows_of(spark.read.parquet(str(tmp_path / "out")), "port", "item", "first_seen") == [
        (6011, 7, T0 + dt.timedelta(seconds=1)), (6017, 7, T0)]


def test_micro_batches_leave_no_cached_frames(spark, tmp_path):
    updater = jobs.RunStreamUpdater(str(tmp_path / "runs"), runs=spark.createDataFrame(RUNS, RUN_SCHEMA), keep_sketch=True)
    cached = lambda: spark.sparkContext._jsc.getPersistentRDDs().size()
    before = cached()
    for batch_id in range(2):
        updater(raw(spark).where("item IS NOT NULL").dropDuplicates(["seq"]), batch_id)
    assert cached() == before


def test_runs_with_the_same_stream_share_one_count(spark, tmp_path, monkeypatch):
    asked = []
    cut = jobs.stream_prefixes
    monkeypatch.setattr(jobs, "stream_prefixes", lambda items, runs: asked.append(runs.count()) or cut(items, runs))
    runs = spark.createDataFrame([(n, 6011, 2, 8, n, 9, 2, n, 4) for n in range(3)] + [(3, 6011, 2, 8, 0, 9, 2, 3, None)], RUN_SCHEMA)
    root = str(tmp_path / "runs")
    items = raw(spark).where("item IS NOT NULL").dropDuplicates(["seq"])
    jobs.RunStreamUpdater(root, runs=runs, keep_sketch=True)(items, 0)
    assert asked == [2]
    want = SketchRuns(runs, delivered_items(raw(spark))).sketch()
    cells = ("run_id", "row", "bucket", "counter")
    assert rows_of(jobs.read_sketch_cells(spark, root), *cells) == rows_of(want, *cells)


def test_replay_files_stay_small():
    for rows in (10 ** 7, 10 ** 8, 10 ** 9):
        batches, files = replays.replay_layout(rows)
        assert rows <= batches * files * 250_000


def test_totals_are_not_summed_in_one_task(spark, tmp_path, monkeypatch):
    plans, write = [], state.write_part
    monkeypatch.setattr(state, "write_part", lambda df, *where: plans.append(df._jdf.queryExecution().toString()) or write(df, *where))
    write_replay(raw(spark), str(tmp_path / "landed"), 2)
    jobs.start_stream_length(read_item_files(spark, str(tmp_path / "landed")), str(tmp_path / "length"), available_now=True).awaitTermination()
    assert len(plans) == 2 and not any("Coalesce 1" in plan for plan in plans)
