"""Batch jobs that read raw files and write tables."""

import os

import pytest

from sparktally.plans import corpus, edge_files
from sparktally.sources.text_files import read_text_lines


def write_corpus(folder):
    # Made-up corpus files: CRLF endings, a blank line and a double space.
    os.makedirs(os.path.join(folder, "corpus", "letters"), exist_ok=True)
    with open(os.path.join(folder, "corpus", "letters", "a.txt"), "w", newline="") as h:
        h.write("a b a\r\nB  a\r\n\r\n")
    with open(os.path.join(folder, "corpus", "letters", "b.txt"), "w", newline="") as h:
        h.write("c\n")


@pytest.mark.parametrize("k", [1, 3])
def test_word_stats_job_on_files(spark, scratch, k):
    src = os.path.join(scratch, f"jobs-corpus-{k}")
    write_corpus(src)
    out = os.path.join(scratch, f"jobs-out-{k}")
    report = corpus.run_corpus_word_stats_job(spark, read_text_lines(spark, src), k,
                                              os.path.join(out, "counts"), os.path.join(out, "report"))
    row = report.collect()[0]
    # Words: "a","b","a\r" | "B","","a\r" | "\r" | "c"
    assert (row.n_documents, row.n_words, row.n_distinct_words) == (4, 8, 7)
    counts = {r.word: r.n for r in spark.read.parquet(os.path.join(out, "counts")).collect()}
    assert counts == {"a": 1, "b": 1, "a\r": 2, "B": 1, "": 1, "\r": 1, "c": 1}


def test_word_stats_job_rejects_k_below_one(spark):
    with pytest.raises(ValueError):
        corpus.corpus_word_stats_job(spark, "/nonexistent", 0)


def test_corpus_ingest_from_files(spark, scratch):
    src = os.path.join(scratch, "ingest-corpus")
    write_corpus(src)
    result = corpus.run_corpus_ingest_job(spark, src, os.path.join(scratch, "ingest-docs"))
    assert result == {"n_documents": 4, "n_null_lines": 0}


def test_edge_ingest_writes_partitions_and_quarantine(spark, scratch, small_dir):
    from sparktally.sources.tables import read_table
    out = os.path.join(scratch, "edge-ingest")
    counts = edge_files.run_edge_file_ingest(spark, read_table(spark, small_dir, "edge_lines"),
                                             os.path.join(out, "edges"), os.path.join(out, "quarantine"))
    totals = {r.dataset: (r.n_valid, r.n_invalid) for r in counts.collect()}
    edges = spark.read.parquet(os.path.join(out, "edges"))
    quarantine = spark.read.parquet(os.path.join(out, "quarantine"))
    assert edges.count() == sum(v for v, _ in totals.values())
    assert quarantine.count() == sum(i for _, i in totals.values())
    assert set(os.listdir(os.path.join(out, "edges"))) >= {f"dataset={d}" for d in totals}
    with pytest.raises(ValueError, match="invalid edge line"):
        edge_files.run_edge_file_ingest(spark, read_table(spark, small_dir, "edge_lines"),
                                        os.path.join(out, "strict-edges"), os.path.join(out, "strict-q"),
                                        strict=True)


def test_triangle_job_rejects_invalid_run(spark, scratch, small_dir):
    with pytest.raises(ValueError, match="not a valid configuration"):
        edge_files.run_triangle_job(spark, small_dir, "estimate", os.path.join(scratch, "tri-bad"), run_id=226)
    out = edge_files.run_triangle_job(spark, small_dir, "mode", os.path.join(scratch, "tri-ok"), run_id=205)
    row = out.collect()[0]
    assert (row.run_id, row.method) == (205, "exact")


def test_triangles_of_edge_files(spark, scratch):
    src = os.path.join(scratch, "triangle-files")
    os.makedirs(src)
    with open(os.path.join(src, "full.txt"), "w") as h:  # four vertices, all joined, one edge twice
        h.write("1,2\n1,3\n1,4\n2,3\n2,4\n3,4\n2,1\n")
    with open(os.path.join(src, "path.txt"), "w") as h:
        h.write("1,2\n2,3\n# no edge\n")
    def report(colors, mode):
        rows = edge_files.run_file_triangles(spark, src, colors, 2, os.path.join(scratch, f"file-triangles-{colors}-{mode}"), mode=mode)
        return sorted(r[1:] for r in rows.collect())
    assert report(1, None) == [(2, 1, 2, 0, 0, 0), (7, 1, 2, 4, 4, 4)]
    assert report(3, 1) == [(2, 3, 2, None, None, 0), (7, 3, 2, None, None, 4)]
    assert [r[5] for r in report(1, 0)] == [None, None]
    with pytest.raises(ValueError):
        report(0, None)
