"""Reading text files with line numbers, split over several scan partitions."""

import os

from pyspark.sql import functions as F

from sparktally.plans.corpus import corpus_ingest
from sparktally.sources.text_files import read_text_lines


def test_line_numbers_across_splits(spark, scratch):
    folder = os.path.join(scratch, "text-files")
    os.makedirs(os.path.join(folder, "corpus", "letters"), exist_ok=True)
    expected = {}
    for f in range(3):
        lines = [f"file {f} line {i} " + "x" * (i % 50) for i in range(1, 2001)]
        lines[10] = ""
        lines[11] = "  "
        path = os.path.join(folder, "corpus", "letters", f"{f:03d}.txt")
        with open(path, "w", newline="") as h:
            h.write("\r\n".join(lines) + "\r\n")
        expected[f"{f:03d}.txt"] = lines
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        rows = read_text_lines(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    got = {}
    for r in rows:
        got.setdefault(os.path.basename(r.path), {})[r.line_no] = r.text
    for name, lines in expected.items():
        assert got[name] == {i + 1: line + "\r" for i, line in enumerate(lines)}
    assert len({r.line_id for r in rows}) == len(rows)


def test_ingest_collapses_copies_and_counts_nulls(spark):
    rows = [(1, "p", 1, "a"), (1, "p", 1, "a"), (2, "p", 2, ""), (3, "p", 3, None), (3, "p", 3, None)]
    lines = spark.createDataFrame(rows, "line_id bigint, path string, line_no int, text string")
    docs, nulls = corpus_ingest(lines)
    assert sorted((r.doc_id, r.text) for r in docs.collect()) == [(1, "a"), (2, "")]
    assert nulls.collect()[0]["n_null_lines"] == 1
    assert docs.where(F.col("doc_id") == 2).count() == 1
