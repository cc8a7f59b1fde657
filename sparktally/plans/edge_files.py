"""Raw edge-list files (``edge_lines``) and the triangle runs configured in ``triangle_runs``.

Lines are validated (see :mod:`sparktally.sources.edges`); each dataset's graph
is the set of distinct unordered pairs u != v of its valid lines.  Every
dataset is its own graph, so all graph operators run with ``dataset`` as key.
"""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktally.functions.hashing import COLOR_PRIME, edge_bucket, vertex_color
from sparktally.operators import graph as G
from sparktally.operators.common import broadcast_if_small, materialize, skew_aware_join
from sparktally.operators.components import connected_components
from sparktally.plans.social_graph import DEFAULT_COLORS, DEFAULT_SEED, REPETITION_COEFFICIENTS, bucket_sql, color_sql
from sparktally.sources.edges import (ensure_all_valid, invalid_lines, line_hygiene, parse_edge_lines,
                                      valid_edges)
from sparktally.sources.tables import read_table
from sparktally.sources.text_files import read_text_lines

DATASET = ["dataset"]


def parsed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_edge_lines(read_table(spark, tables_dir, "edge_lines"))


def edge_file_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed edges ``line_id, dataset, u, v`` of every valid line."""
    return valid_edges(parsed_lines(spark, tables_dir))


def edge_line_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid lines with ``reason``."""
    return invalid_lines(parsed_lines(spark, tables_dir))


def run_edge_file_ingest(spark: SparkSession, lines: DataFrame, edges_path: str, quarantine_path: str,
                         strict: bool = False) -> DataFrame:
    """Validate edge lines, write typed edges partitioned by dataset and the quarantine.

    ``lines`` has ``line_id, dataset, path, line_no, line`` (a stored table, or
    text files read with :func:`sparktally.sources.text_files.read_text_lines`
    plus a dataset column).  In strict mode nothing is written when a line is
    invalid: a ``ValueError`` names the first one.  Returns the per-dataset
    counts of valid and invalid lines.
    """
    parsed = parse_edge_lines(lines)
    if strict:
        ensure_all_valid(parsed)
    valid_edges(parsed).write.mode("overwrite").partitionBy("dataset").parquet(edges_path)
    invalid_lines(parsed).write.mode("overwrite").parquet(quarantine_path)
    return line_hygiene(parsed).select("dataset", "n_valid", "n_invalid")


def dataset_graphs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Per-dataset (parsed lines, canonical edges, degrees)."""
    parsed = parsed_lines(spark, tables_dir)
    edges = materialize(G.canonical_edges(valid_edges(parsed), keys=DATASET))
    return parsed, edges, G.vertex_degrees(edges, DATASET)


def dataset_graph_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dataset: line hygiene, graph size, largest degree and exact triangles."""
    parsed, edges, degrees = dataset_graphs(spark, tables_dir)
    hygiene = line_hygiene(parsed)
    sizes = G.graph_size(edges, degrees, DATASET)
    triangles = G.triangle_counts(G.orient_edges(edges, degrees, DATASET), DATASET)
    zero = F.lit(0).cast("long")
    return (hygiene.join(sizes, "dataset", "left").join(triangles, "dataset", "left")
            .select("dataset", "n_lines", "n_valid", "n_invalid", "n_self_loops",
                    F.coalesce("n_edges", zero).alias("n_edges"),
                    F.coalesce("n_vertices", zero).alias("n_vertices"),
                    F.coalesce("max_degree", zero).alias("max_degree"),
                    F.coalesce("n_triangles", zero).alias("n_triangles")))


def dataset_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``dataset, vertex, component, n_vertices``: which vertices of each dataset can reach each other."""
    edges = G.canonical_edges(valid_edges(parsed_lines(spark, tables_dir)), keys=DATASET)
    # The dataset is part of each vertex, so datasets never meet.
    ends = edges.select(F.struct("dataset", F.col("u").alias("id")).alias("u"), F.struct("dataset", F.col("v").alias("id")).alias("v"))
    members = materialize(connected_components(ends).select(
        "vertex.dataset", F.col("vertex.id").alias("vertex"), F.col("component.id").alias("component")))
    sizes = members.groupBy("dataset", "component").agg(F.count(F.lit(1)).alias("n_vertices"))
    return (skew_aware_join(members, sizes, ["dataset", "component"], sizes, "n_vertices", ["vertex"])
            .select("dataset", "vertex", "component", "n_vertices"))


# --- triangles of each edge file ---

def file_triangles(parsed: DataFrame, colors: int = DEFAULT_COLORS, coefficients=tuple(REPETITION_COEFFICIENTS),
                   seed: int = DEFAULT_SEED, mode: int | None = None) -> DataFrame:
    """Triangle counts of each file of ``parsed`` edge lines, every ``path`` a graph of its own.

    ``path, n_edges, colors, repetitions, node_color_triangles, edge_partition_triangles,
    exact_triangles``.  ``mode`` 0 estimates only, any other value counts exactly only, None
    does both; what is left out is null.  ``coefficients`` has one pair for each repetition.
    """
    if colors < 1 or not coefficients:
        raise ValueError("colors and repetitions must be at least 1")
    path = ["path"]
    valid = F.col("reason").isNull()
    report = parsed.groupBy("path").agg(F.count_if(valid).alias("n_edges"))
    edges = materialize(G.canonical_edges(parsed.where(valid), keys=path))
    oriented = materialize(G.orient_edges(edges, G.vertex_degrees(edges, path), path))
    scaled = lambda n: (F.lit(colors * colors) * F.coalesce(n, F.lit(0))).cast("long")
    missing = F.lit(None).cast("long")
    node, parts, exact = missing, missing, missing
    if not mode:
        reps = F.array(*[F.struct(F.lit(i).alias("rep"), F.lit(a).cast("long").alias("a"), F.lit(b).cast("long").alias("b"))
                         for i, (a, b) in enumerate(coefficients)])
        counts = G.estimates_per_repetition(oriented, reps, colors, path)
        # Repetitions without a single-colour triangle have no row and count as 0.
        filled = F.concat(F.collect_list("n_triangles"), F.array_repeat(F.lit(0).cast("long"), (F.lit(len(coefficients)) - F.count(F.lit(1))).cast("int")))
        report = report.join(counts.groupBy("path").agg(F.array_sort(filled).alias("_reps")), "path", "left")
        middle = [F.element_at("_reps", i) for i in ((len(coefficients) + 1) // 2, len(coefficients) // 2 + 1)]
        node = F.coalesce(F.floor(colors * colors * (middle[0] + middle[1]) / 2), F.lit(0)).cast("long")
        bucketed = G.triangles_per_edge_bucket(oriented, edge_bucket(F.least("src", "dst"), F.greatest("src", "dst"), seed, colors), path)
        report = report.join(bucketed.groupBy("path").agg(F.sum("n_triangles").alias("_parts")), "path", "left")
        parts = scaled(F.col("_parts"))
    if mode is None or mode:
        report = report.join(G.triangle_counts(oriented, path).withColumnRenamed("n_triangles", "_exact"), "path", "left")
        exact = F.coalesce("_exact", F.lit(0)).cast("long")
    return report.select("path", "n_edges", F.lit(colors).alias("colors"), F.lit(len(coefficients)).alias("repetitions"),
                         node.alias("node_color_triangles"), parts.alias("edge_partition_triangles"), exact.alias("exact_triangles"))


def edge_file_triangle_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The triangle report of every edge file of the stored lines."""
    return file_triangles(parsed_lines(spark, tables_dir))


def run_file_triangles(spark: SparkSession, source: str, colors: int, repetitions: int, output_path: str,
                       seed: int = DEFAULT_SEED, mode: int | None = None) -> DataFrame:
    """Read ``u,v`` text files or folders, count their triangles and write the report.

    The colour coefficients of the repetitions are drawn from ``seed``.
    """
    draw = random.Random(seed)
    pairs = [(draw.randrange(1, COLOR_PRIME), draw.randrange(COLOR_PRIME)) for _ in range(repetitions)]
    lines = read_text_lines(spark, source).withColumnRenamed("text", "line")
    file_triangles(parse_edge_lines(lines), colors, pairs, seed, mode).write.mode("overwrite").parquet(output_path)
    return spark.read.parquet(output_path)


# --- triangle runs -------------------------------------------------------------------------

def valid_triangle_runs(runs: DataFrame, datasets: DataFrame) -> DataFrame:
    """Runs with C >= 1, R >= 1, R coefficient pairs with a in [1, 8190] and b in [0, 8190],
    and a dataset that exists."""
    r = F.col("repetitions")
    ok = ((F.col("colors") >= 1) & (r >= 1)
          & (F.size("coef_a") == r) & (F.size("coef_b") == r)
          & F.forall("coef_a", lambda a: a.isNotNull() & (a >= 1) & (a <= COLOR_PRIME - 1))
          & F.forall("coef_b", lambda b: b.isNotNull() & (b >= 0) & (b <= COLOR_PRIME - 1)))
    return runs.where(ok).join(datasets, "dataset", "left_semi")


class TriangleRuns:
    """Valid runs of a runs table and the dataset graphs they read, built once."""

    def __init__(self, spark: SparkSession, tables_dir: str, run_id: int | None = None):
        self.parsed, self.edges, self.degrees = dataset_graphs(spark, tables_dir)
        runs = read_table(spark, tables_dir, "triangle_runs")
        if run_id is not None:
            runs = runs.where(F.col("run_id") == run_id)
        datasets = self.parsed.select("dataset").distinct()
        self.runs = broadcast_if_small(valid_triangle_runs(runs, datasets))
        self.oriented = materialize(G.orient_edges(self.edges, self.degrees, DATASET))
        self.n_edges = materialize(line_hygiene(self.parsed).select("dataset", F.col("n_valid").alias("n_edges")))

    def _run_edges(self) -> DataFrame:
        """Each dataset edge once per run of that dataset: ``run_id, src, dst`` plus run columns."""
        return self.oriented.join(self.runs, "dataset")

    def node_color_medians(self) -> DataFrame:
        """``run_id, node_color_triangles``: median over repetitions of C^2 x single-colour triangles."""
        reps = F.transform(F.arrays_zip("coef_a", "coef_b"),
                           lambda p, i: F.struct(i.alias("rep"), p["coef_a"].alias("a"), p["coef_b"].alias("b")))
        run_edges = self._run_edges().select("run_id", "src", "dst", "colors", reps.alias("_reps"))
        mono = (run_edges.select("run_id", "src", "dst", F.explode(F.filter(
            "_reps", lambda s: vertex_color(F.col("src"), s["a"], s["b"], F.col("colors"))
            == vertex_color(F.col("dst"), s["a"], s["b"], F.col("colors")))).alias("_r"))
            .select("run_id", F.col("_r.rep").alias("rep"), "src", "dst"))
        counts = G.triangle_counts(mono, ["run_id", "rep"])
        all_reps = self.runs.select("run_id", "colors",
                                    F.explode(F.sequence(F.lit(0), F.col("repetitions") - 1)).alias("rep"))
        estimates = (all_reps.join(counts, ["run_id", "rep"], "left")
                     .select("run_id", (F.col("colors").cast("long") * F.col("colors")
                                        * F.coalesce("n_triangles", F.lit(0))).alias("estimate")))
        return estimates.groupBy("run_id").agg(
            F.median("estimate").cast("long").alias("node_color_triangles"))

    def edge_partition_estimates(self) -> DataFrame:
        """``run_id, edge_partition_triangles``: C^2 x triangles inside one seeded edge bucket."""
        run_edges = self._run_edges()
        bucket = edge_bucket(F.least("src", "dst"), F.greatest("src", "dst"), F.col("seed"), F.col("colors"))
        counts = G.triangle_counts(run_edges.select("run_id", "src", "dst", bucket.alias("bucket")),
                                   ["run_id", "bucket"])
        per_run = counts.groupBy("run_id").agg(F.sum("n_triangles").alias("_t"))
        return (self.runs.select("run_id", "colors").join(per_run, "run_id", "left")
                .select("run_id", (F.col("colors").cast("long") * F.col("colors")
                                   * F.coalesce("_t", F.lit(0))).alias("edge_partition_triangles")))

    def exact_per_dataset(self) -> DataFrame:
        """``dataset, exact_triangles`` for every dataset with a valid line."""
        counts = G.triangle_counts(self.oriented, DATASET)
        return (self.n_edges.select("dataset").join(counts, "dataset", "left")
                .select("dataset", F.coalesce("n_triangles", F.lit(0)).cast("long").alias("exact_triangles")))

    def base(self) -> DataFrame:
        return self.runs.join(self.n_edges, "dataset", "left").select(
            "run_id", "dataset", F.coalesce("n_edges", F.lit(0)).cast("long").alias("n_edges"),
            "colors", "repetitions", "mode")


def triangle_estimate_job(spark: SparkSession, tables_dir: str, run_id: int | None = None) -> DataFrame:
    """Per valid run: node-colouring median and random edge-bucket estimate."""
    t = TriangleRuns(spark, tables_dir, run_id)
    return (t.base().join(t.node_color_medians(), "run_id").join(t.edge_partition_estimates(), "run_id")
            .select("run_id", "dataset", "n_edges", "colors", "repetitions", "node_color_triangles",
                    "edge_partition_triangles"))


def triangle_mode_job(spark: SparkSession, tables_dir: str, run_id: int | None = None) -> DataFrame:
    """Per valid run: node-colouring median (mode 0) or the exact count (other modes)."""
    t = TriangleRuns(spark, tables_dir, run_id)
    approx = t.base().where(F.col("mode") == 0).join(t.node_color_medians(), "run_id").select(
        "run_id", "dataset", "n_edges", "colors", "repetitions", "mode", F.lit("node_colors").alias("method"),
        F.col("node_color_triangles").alias("triangles"))
    exact = t.base().where(F.col("mode") != 0).join(t.exact_per_dataset(), "dataset").select(
        "run_id", "dataset", "n_edges", "colors", "repetitions", "mode", F.lit("exact").alias("method"),
        F.col("exact_triangles").alias("triangles"))
    return approx.unionByName(exact)


def triangle_accuracy_report(spark: SparkSession, tables_dir: str, run_id: int | None = None) -> DataFrame:
    """Per valid run: median node-colour estimate, exact count and signed relative error."""
    t = TriangleRuns(spark, tables_dir, run_id)
    return (t.base().join(t.node_color_medians(), "run_id").join(t.exact_per_dataset(), "dataset")
            .select("run_id", "dataset", "colors", "repetitions",
                    F.col("node_color_triangles").alias("estimate"), "exact_triangles",
                    F.try_divide((F.col("node_color_triangles") - F.col("exact_triangles")).cast("double"),
                                 F.col("exact_triangles").cast("double")).alias("relative_error")))


def run_triangle_job(spark: SparkSession, tables_dir: str, job: str, output_path: str,
                     run_id: int | None = None) -> DataFrame:
    """Entry point of the triangle run jobs: one run_id or all runs, report written to ``output_path``.

    ``job`` is ``estimate``, ``mode`` or ``accuracy``.  Raises ``ValueError`` when
    the requested run is not a valid configuration.
    """
    builders = {"estimate": triangle_estimate_job, "mode": triangle_mode_job,
                "accuracy": triangle_accuracy_report}
    if job not in builders:
        raise ValueError(f"unknown job {job!r}; expected one of {sorted(builders)}")
    if run_id is not None:
        runs = read_table(spark, tables_dir, "triangle_runs").where(F.col("run_id") == run_id)
        datasets = parsed_lines(spark, tables_dir).select("dataset").distinct()
        if valid_triangle_runs(runs, datasets).limit(1).count() == 0:
            raise ValueError(f"run {run_id} is missing or not a valid configuration")
    report = builders[job](spark, tables_dir, run_id)
    report.write.mode("overwrite").parquet(output_path)
    return spark.read.parquet(output_path)


# --- SQL statements of the same results (DuckDB dialect), used to test the queries ---------

_PARSED_SQL = r"""
WITH body AS (
    SELECT *, CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS b
    FROM edge_lines),
shaped AS (
    SELECT *, regexp_matches(b, '^[ \t]*[+-]?[0-9]+[ \t]*,[ \t]*[+-]?[0-9]+[ \t]*$') AND NOT suffix(b, chr(10)) AS ok,
           TRY_CAST(trim(split_part(b, ',', 1), E' \t') AS BIGINT) AS pu,
           TRY_CAST(trim(split_part(b, ',', 2), E' \t') AS BIGINT) AS pv,
           trim(b, E' \t') AS tb
    FROM body),
parsed AS (
    SELECT line_id, dataset, path, line_no, line,
           CASE WHEN tb = '' THEN 'empty' WHEN starts_with(tb, '#') THEN 'comment'
                WHEN length(b) - length(replace(b, ',', '')) <> 1 THEN 'field_count'
                WHEN NOT ok THEN 'not_integer'
                WHEN pu IS NULL OR pv IS NULL THEN 'out_of_range' END AS reason,
           pu AS u, pv AS v
    FROM shaped),
valid AS (SELECT line_id, dataset, u, v FROM parsed WHERE reason IS NULL),
e AS (SELECT DISTINCT dataset, least(u, v) AS u, greatest(u, v) AS v FROM valid WHERE u <> v),
deg AS (SELECT dataset, x, count(*) AS d FROM (SELECT dataset, u AS x FROM e UNION ALL SELECT dataset, v FROM e)
        GROUP BY 1, 2),
tri AS (SELECT e1.dataset, e1.u AS x, e1.v AS y, e2.v AS z FROM e e1
        JOIN e e2 ON e2.dataset = e1.dataset AND e1.v = e2.u
        JOIN e e3 ON e3.dataset = e1.dataset AND e3.u = e1.u AND e3.v = e2.v)
"""

EDGE_FILE_INGEST_JOB_SQL = _PARSED_SQL + "SELECT line_id, dataset, u, v FROM valid"

EDGE_LINE_VALIDATION_SQL = _PARSED_SQL + """
SELECT line_id, dataset, path, line_no, line, reason FROM parsed WHERE reason IS NOT NULL
"""

DATASET_GRAPH_STATS_SQL = _PARSED_SQL + """
SELECT p.dataset, count(*)::BIGINT AS n_lines, count(CASE WHEN reason IS NULL THEN 1 END)::BIGINT AS n_valid,
       count(reason)::BIGINT AS n_invalid, count(CASE WHEN reason IS NULL AND u = v THEN 1 END)::BIGINT AS n_self_loops,
       (SELECT count(*) FROM e WHERE e.dataset = p.dataset)::BIGINT AS n_edges,
       (SELECT count(*) FROM deg WHERE deg.dataset = p.dataset)::BIGINT AS n_vertices,
       coalesce((SELECT max(d) FROM deg WHERE deg.dataset = p.dataset), 0)::BIGINT AS max_degree,
       (SELECT count(*) FROM tri WHERE tri.dataset = p.dataset)::BIGINT AS n_triangles
FROM parsed p GROUP BY p.dataset
"""

DATASET_COMPONENTS_SQL = _PARSED_SQL.replace("WITH body", "WITH RECURSIVE body", 1) + """
, both_ways AS (SELECT dataset, u, v FROM e UNION ALL SELECT dataset, v, u FROM e),
reached AS (SELECT DISTINCT dataset, u AS vertex, u AS origin FROM both_ways
            UNION SELECT r.dataset, b.v, r.origin FROM reached r JOIN both_ways b
                  ON b.dataset = r.dataset AND b.u = r.vertex AND r.origin < b.v),
named AS (SELECT dataset, vertex, min(origin) AS component FROM reached GROUP BY 1, 2)
SELECT dataset, vertex, component, count(*) OVER (PARTITION BY dataset, component)::BIGINT AS n_vertices FROM named
"""

_FILE_REPETITIONS_SQL = " UNION ALL ".join(
    f"""SELECT p.path, (SELECT count(*) FROM file_tri t WHERE t.path = p.path AND {color_sql('x', a, b)} = {color_sql('y', a, b)}
        AND {color_sql('y', a, b)} = {color_sql('z', a, b)}) * {DEFAULT_COLORS * DEFAULT_COLORS} AS estimate FROM files p"""
    for a, b in REPETITION_COEFFICIENTS)

EDGE_FILE_TRIANGLE_JOB_SQL = _PARSED_SQL + f"""
, files AS (SELECT path, count(CASE WHEN reason IS NULL THEN 1 END)::BIGINT AS n_edges FROM parsed GROUP BY path),
fe AS (SELECT DISTINCT path, least(u, v) AS u, greatest(u, v) AS v FROM parsed WHERE reason IS NULL AND u <> v),
file_tri AS (SELECT a.path, a.u AS x, a.v AS y, b.v AS z FROM fe a JOIN fe b ON b.path = a.path AND a.v = b.u
             JOIN fe c ON c.path = a.path AND c.u = a.u AND c.v = b.v),
medians AS (SELECT path, trunc(median(estimate))::BIGINT AS node_color_triangles FROM ({_FILE_REPETITIONS_SQL}) GROUP BY path)
SELECT path, n_edges, {DEFAULT_COLORS}::INTEGER AS colors, {len(REPETITION_COEFFICIENTS)}::INTEGER AS repetitions, node_color_triangles,
       ({DEFAULT_COLORS * DEFAULT_COLORS} * (SELECT count(*) FROM file_tri t WHERE t.path = f.path
            AND {bucket_sql('x', 'y')} = {bucket_sql('y', 'z')} AND {bucket_sql('x', 'y')} = {bucket_sql('x', 'z')}))::BIGINT AS edge_partition_triangles,
       (SELECT count(*) FROM file_tri t WHERE t.path = f.path)::BIGINT AS exact_triangles
FROM files f JOIN medians USING (path)
"""

_RUN_ESTIMATES_SQL = _PARSED_SQL + """
, runs AS (
    SELECT * FROM triangle_runs
    WHERE colors >= 1 AND repetitions >= 1 AND len(coef_a) = repetitions AND len(coef_b) = repetitions
      AND list_bool_and(list_transform(coef_a, lambda a: a BETWEEN 1 AND 8190))
      AND list_bool_and(list_transform(coef_b, lambda b: b BETWEEN 0 AND 8190))
      AND dataset IN (SELECT dataset FROM edge_lines)),
reps AS (SELECT run_id, dataset, colors, unnest(range(repetitions)) AS rep, coef_a, coef_b FROM runs),
rep_estimates AS (
    SELECT r.run_id, r.rep, r.colors::BIGINT * r.colors * (
        SELECT count(*) FROM tri t WHERE t.dataset = r.dataset
          AND ((r.coef_a[r.rep + 1] * (((t.x % 8191) + 8191) % 8191) + r.coef_b[r.rep + 1]) % 8191) % r.colors
            = ((r.coef_a[r.rep + 1] * (((t.y % 8191) + 8191) % 8191) + r.coef_b[r.rep + 1]) % 8191) % r.colors
          AND ((r.coef_a[r.rep + 1] * (((t.y % 8191) + 8191) % 8191) + r.coef_b[r.rep + 1]) % 8191) % r.colors
            = ((r.coef_a[r.rep + 1] * (((t.z % 8191) + 8191) % 8191) + r.coef_b[r.rep + 1]) % 8191) % r.colors
    ) AS estimate FROM reps r),
medians AS (SELECT run_id, trunc(median(estimate))::BIGINT AS node_color_triangles FROM rep_estimates GROUP BY 1),
exact AS (SELECT dataset, count(*)::BIGINT AS t FROM tri GROUP BY 1),
n_valid AS (SELECT dataset, count(*)::BIGINT AS n_edges FROM valid GROUP BY 1)
"""

TRIANGLE_MODE_JOB_SQL = _RUN_ESTIMATES_SQL + """
SELECT r.run_id, r.dataset, coalesce(n.n_edges, 0)::BIGINT AS n_edges, r.colors, r.repetitions, r.mode,
       CASE WHEN r.mode = 0 THEN 'node_colors' ELSE 'exact' END AS method,
       CASE WHEN r.mode = 0 THEN m.node_color_triangles ELSE coalesce(x.t, 0) END AS triangles
FROM runs r LEFT JOIN n_valid n ON n.dataset = r.dataset JOIN medians m ON m.run_id = r.run_id
LEFT JOIN exact x ON x.dataset = r.dataset
"""

TRIANGLE_ACCURACY_REPORT_SQL = _RUN_ESTIMATES_SQL + """
SELECT r.run_id, r.dataset, r.colors, r.repetitions, m.node_color_triangles AS estimate,
       coalesce(x.t, 0)::BIGINT AS exact_triangles,
       CASE WHEN coalesce(x.t, 0) > 0 THEN (m.node_color_triangles - x.t)::DOUBLE / x.t END AS relative_error
FROM runs r JOIN medians m ON m.run_id = r.run_id LEFT JOIN exact x ON x.dataset = r.dataset
"""


def _run_bucket_sql(x: str, y: str) -> str:
    return f"((('0x' || substr(md5(r.seed || ':' || {x} || ':' || {y}), 1, 8))::BIGINT) % r.colors)"


TRIANGLE_ESTIMATE_JOB_SQL = _RUN_ESTIMATES_SQL + f"""
, bucket_estimates AS (
    SELECT r.run_id, r.colors::BIGINT * r.colors * (
        SELECT count(*) FROM tri t WHERE t.dataset = r.dataset
          AND {_run_bucket_sql('t.x', 't.y')} = {_run_bucket_sql('t.y', 't.z')}
          AND {_run_bucket_sql('t.x', 't.y')} = {_run_bucket_sql('t.x', 't.z')}) AS edge_partition_triangles
    FROM runs r)
SELECT r.run_id, r.dataset, coalesce(n.n_edges, 0)::BIGINT AS n_edges, r.colors, r.repetitions,
       m.node_color_triangles, b.edge_partition_triangles::BIGINT AS edge_partition_triangles
FROM runs r LEFT JOIN n_valid n ON n.dataset = r.dataset JOIN medians m ON m.run_id = r.run_id
JOIN bucket_estimates b ON b.run_id = r.run_id
"""
