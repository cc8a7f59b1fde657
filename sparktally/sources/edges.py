"""Edge-list lines ``u,v`` to typed edges, with validation and quarantine.

A line is valid when, after removing one trailing CR, it has exactly one
comma and each side, trimmed of spaces and tabs, is an optional sign and one
or more ASCII digits whose value fits a signed 64-bit integer.  Validation is
a handful of column expressions, so it runs inside the scan's generated code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Two signed decimal integers separated by one comma, each padded by spaces or tabs.
# \z anchors at the very end (Java's $ would also match before a final CR).
EDGE_LINE_PATTERN = r"^[ \t]*([+-]?[0-9]+)[ \t]*,[ \t]*([+-]?[0-9]+)[ \t]*\z"

# Failure labels, in the order they are tested.
REASONS = ("empty", "comment", "field_count", "not_integer", "out_of_range")


def parse_edge_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``u``, ``v`` (null when invalid) and ``reason`` (null when valid) to edge lines."""
    raw = F.col(line_col)
    body = F.when(raw.endswith("\r"), F.expr(f"substring({line_col}, 1, char_length({line_col}) - 1)")).otherwise(raw)
    trimmed = F.regexp_replace(body, r"^[ \t]+|[ \t]+\z", "")
    n_commas = F.size(F.split(body, ",", -1)) - 1
    shaped = body.rlike(EDGE_LINE_PATTERN)
    u = F.regexp_extract(body, EDGE_LINE_PATTERN, 1).try_cast("bigint")
    v = F.regexp_extract(body, EDGE_LINE_PATTERN, 2).try_cast("bigint")
    reason = (F.when(trimmed == "", "empty")
              .when(trimmed.startswith("#"), "comment")
              .when(n_commas != 1, "field_count")
              .when(~shaped, "not_integer")
              .when(u.isNull() | v.isNull(), "out_of_range"))
    return (lines.withColumn("reason", reason)
            .withColumn("u", F.when(F.col("reason").isNull(), u))
            .withColumn("v", F.when(F.col("reason").isNull(), v)))


def valid_edges(parsed: DataFrame) -> DataFrame:
    """Typed edges ``line_id, dataset, u, v`` of the valid lines, loops and repeats kept."""
    return parsed.where(F.col("reason").isNull()).select("line_id", "dataset", "u", "v")


def invalid_lines(parsed: DataFrame) -> DataFrame:
    """Quarantine rows ``line_id, dataset, path, line_no, line, reason``."""
    return (parsed.where(F.col("reason").isNotNull())
            .select("line_id", "dataset", "path", "line_no", "line", "reason"))


def first_invalid_line(parsed: DataFrame):
    """The (path, line_no, reason) of the first invalid line in path order, or None."""
    first = (parsed.where(F.col("reason").isNotNull())
             .agg(F.min(F.struct("path", "line_no", "reason")).alias("f"))
             .collect()[0]["f"])
    return None if first is None else (first["path"], first["line_no"], first["reason"])


def ensure_all_valid(parsed: DataFrame) -> None:
    """Strict mode: raise ``ValueError`` naming the first invalid line."""
    first = first_invalid_line(parsed)
    if first is not None:
        path, line_no, reason = first
        raise ValueError(f"invalid edge line {path}:{line_no} ({reason})")


def line_hygiene(parsed: DataFrame) -> DataFrame:
    """Per dataset: n_lines, n_valid, n_invalid and n_self_loops (valid lines with u = v)."""
    valid = F.col("reason").isNull()
    return parsed.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(valid).alias("n_valid"),
        F.count_if(~valid).alias("n_invalid"),
        F.count_if(valid & (F.col("u") == F.col("v"))).alias("n_self_loops"))


def read_edges(spark, path: str, dataset: str | None = None, strict: bool = True) -> DataFrame:
    """Typed edges ``line_id, dataset, u, v`` of ``u,v`` text files or folders.

    In strict mode an invalid line raises ``ValueError`` naming its file and
    line number; otherwise invalid lines are left out (see
    :func:`invalid_lines` for the quarantine).
    """
    from sparktally.sources.text_files import read_text_lines
    lines = read_text_lines(spark, path).select(
        "line_id", F.lit(dataset).cast("string").alias("dataset"), "path", "line_no", F.col("text").alias("line"))
    parsed = parse_edge_lines(lines)
    if strict:
        ensure_all_valid(parsed)
    return valid_edges(parsed)
