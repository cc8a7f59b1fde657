"""Plain text files as ``(path, line_no, text)`` rows, read in parallel.

Lines end at LF only, so a CR of CRLF files stays at the end of the text, as
in the stored line tables.  Line numbers are derived without reading a file
in one task: each scan split counts its lines, a prefix sum over the splits
of a file (a table with one row per split) gives each split's first line
number, and a row's position inside its split gives the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of every text file under ``path`` (a file, folder or glob).

    Returns ``line_id, path, line_no, text``; ``line_no`` is 1-based within its
    file and ``line_id`` is a 64-bit hash of ``(path, line_no)``.
    """
    raw = (spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path)
           .select(F.col("_metadata.file_path").alias("path"),
                   F.col("_metadata.file_block_start").alias("_block"),
                   F.monotonically_increasing_id().alias("_pos"),
                   F.col("value").alias("text")))
    splits = raw.groupBy("path", "_block").agg(F.min("_pos").alias("_first_pos"),
                                               F.count(F.lit(1)).alias("_n"))
    per_file = Window.partitionBy("path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_n").over(per_file), F.lit(0)))
    lines = (raw.join(splits.select("path", "_block", "_first_pos", "_before"), ["path", "_block"])
             .select("path",
                     (F.col("_before") + F.col("_pos") - F.col("_first_pos") + 1).cast("int").alias("line_no"),
                     "text"))
    return lines.select(F.xxhash64("path", "line_no").alias("line_id"), "path", "line_no", "text")
