"""Text corpora: raw line tables to documents ``(doc_id, path, line_no, text)``.

One document is one line.  Lines may be delivered more than once (exact copies
with the same ``line_id``) and some could not be decoded (null text).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def documents_from_lines(lines: DataFrame) -> DataFrame:
    """One document per distinct ``line_id`` with non-null text, text untouched.

    Copies of a line are exact copies, so they collapse with a hash
    ``distinct`` (map-side first, then one shuffle) instead of a sort; empty and
    whitespace-only lines stay documents.
    """
    return (lines.where(F.col("text").isNotNull())
            .select(F.col("line_id").alias("doc_id"), "path", "line_no", "text")
            .distinct())


def null_text_lines(lines: DataFrame) -> DataFrame:
    """One row: ``n_null_lines``, the distinct line ids whose text is null."""
    return lines.agg(F.count_distinct(F.when(F.col("text").isNull(), F.col("line_id")))
                     .alias("n_null_lines"))


def collection_of(path_col) -> F.Column:
    """The collection of ``corpus/<collection>/<file>``: the path's second '/'-separated segment."""
    col = F.col(path_col) if isinstance(path_col, str) else path_col
    return F.split(col, "/", -1).getItem(1)


def read_documents(spark, path: str, partitions: int | None = None):
    """Documents of text files or folders: one document per line, blank lines kept.

    Returns ``doc_id, path, line_no, text``; ``partitions`` optionally spreads
    the documents over that many partitions by id.
    """
    from sparktally.sources.text_files import read_text_lines
    docs = documents_from_lines(read_text_lines(spark, path))
    return docs.repartition(partitions, "doc_id") if partitions else docs
