"""Command-line entry points for spark-submit (ship the package with --py-files).

    spark-submit --py-files sparktally.zip sparktally/cli.py word-stats --lines <text files or folder> --k 8 --out <folder>
    spark-submit ... sparktally/cli.py ingest-corpus --source <text files> --out <documents folder>
    spark-submit ... sparktally/cli.py ingest-edges --tables <tables folder> --out <folder> [--strict]
    spark-submit ... sparktally/cli.py triangles --tables <tables folder> --job estimate|mode|accuracy --out <folder> [--run-id N]
    spark-submit ... sparktally/cli.py file-triangles --edges <text file or folder> --colors C --repetitions R --out <folder> [--mode 0|1] [--seed S]
    spark-submit ... sparktally/cli.py sketch-report --tables <tables folder> --out <folder>
    spark-submit ... sparktally/cli.py socket-report --host H --port P --d D --w W --left L --right R --k K --seed S
"""

from __future__ import annotations

import argparse
import json
import os

from sparktally.session import build_session, scratch_path


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="sparktally")
    sub = parser.add_subparsers(dest="command", required=True)

    p = sub.add_parser("word-stats", help="word count table and one-row report of text files")
    p.add_argument("--lines", required=True)
    p.add_argument("--k", type=int, default=8)
    p.add_argument("--out", required=True)

    p = sub.add_parser("ingest-corpus", help="load text files into a documents table")
    p.add_argument("--source", required=True)
    p.add_argument("--out", required=True)

    p = sub.add_parser("ingest-edges", help="validate edge lines into typed edges and a quarantine")
    p.add_argument("--tables", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--strict", action="store_true")

    p = sub.add_parser("triangles", help="triangle run jobs over edge_lines and triangle_runs")
    p.add_argument("--tables", required=True)
    p.add_argument("--job", choices=["estimate", "mode", "accuracy"], required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--run-id", type=int)

    p = sub.add_parser("file-triangles", help="triangles of each edge file, estimated (mode 0), exact (mode 1) or both")
    p.add_argument("--edges", required=True)
    p.add_argument("--colors", type=int, required=True)
    p.add_argument("--repetitions", type=int, required=True)
    p.add_argument("--mode", type=int)
    p.add_argument("--seed", type=int, default=42)
    p.add_argument("--out", required=True)

    p = sub.add_parser("sketch-report", help="Count Sketch report of every valid sketch run")
    p.add_argument("--tables", required=True)
    p.add_argument("--out", required=True)

    p = sub.add_parser("socket-report", help="Count Sketch report over a live socket stream")
    for name in ("port", "d", "w", "left", "right", "k", "seed"):
        p.add_argument(f"--{name}", type=int, required=True)
    p.add_argument("--host", required=True)
    p.add_argument("--threshold", type=int, default=10_000_000)

    p = sub.add_parser("stream-length", help="keep the length of each port's stream current; the same --folder goes on where it stopped")
    p.add_argument("--items", required=True, help="folder in which Parquet files of received items land")
    p.add_argument("--folder", required=True, help="holds the checkpoint and the totals table")
    p.add_argument("--files-per-trigger", type=int, default=1)
    p.add_argument("--once", action="store_true", help="stop when all files that have landed are counted")

    args = parser.parse_args(argv)
    if getattr(args, "k", 1) < 1 or getattr(args, "d", 1) < 1 or getattr(args, "w", 1) < 1:
        parser.error("K, D and W must be at least 1")
    if getattr(args, "colors", 1) < 1 or getattr(args, "repetitions", 1) < 1:
        parser.error("colors and repetitions must be at least 1")
    spark = build_session()

    if args.command == "word-stats":
        from sparktally.plans.corpus import run_corpus_word_stats_job
        from sparktally.sources.text_files import read_text_lines
        report = run_corpus_word_stats_job(spark, read_text_lines(spark, args.lines), args.k,
                                           os.path.join(args.out, "word_counts"), os.path.join(args.out, "report"))
        print(json.dumps(report.collect()[0].asDict()))
    elif args.command == "ingest-corpus":
        from sparktally.plans.corpus import run_corpus_ingest_job
        print(json.dumps(run_corpus_ingest_job(spark, args.source, args.out)))
    elif args.command == "ingest-edges":
        from sparktally.plans.edge_files import run_edge_file_ingest
        from sparktally.sources.tables import read_table
        counts = run_edge_file_ingest(spark, read_table(spark, args.tables, "edge_lines"),
                                      os.path.join(args.out, "edges"), os.path.join(args.out, "quarantine"),
                                      strict=args.strict)
        for row in counts.collect():
            print(json.dumps(row.asDict()))
    elif args.command == "triangles":
        from sparktally.plans.edge_files import run_triangle_job
        run_triangle_job(spark, args.tables, args.job, args.out, args.run_id).show(truncate=False)
    elif args.command == "file-triangles":
        from sparktally.plans.edge_files import run_file_triangles
        run_file_triangles(spark, args.edges, args.colors, args.repetitions, args.out, args.seed, args.mode).show(truncate=False)
    elif args.command == "sketch-report":
        from sparktally.plans.item_streams import count_sketch_stream_job
        count_sketch_stream_job(spark, args.tables).write.mode("overwrite").parquet(args.out)
    elif args.command == "stream-length":
        from sparktally.streaming.jobs import start_stream_length
        from sparktally.streaming.sources import read_item_files
        stream = read_item_files(spark, args.items, args.files_per_trigger)
        start_stream_length(stream, args.folder, available_now=args.once).awaitTermination()
    elif args.command == "socket-report":
        from sparktally.streaming.jobs import run_live_socket_report
        root = scratch_path(spark, "socket-report")
        report = run_live_socket_report(spark, args.host, args.port, args.d, args.w, args.left, args.right,
                                        args.k, args.seed, args.threshold, os.path.join(root, "state"),
                                        os.path.join(root, "checkpoint"))
        print(json.dumps(report.collect()[0].asDict()))


if __name__ == "__main__":
    main()
