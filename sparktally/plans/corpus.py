"""Word statistics of the text corpus in ``corpus_lines`` (and of ``documents``).

One document is one distinct ``line_id`` with non-null text; words are the
pieces between single spaces, compared as exact code-point strings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktally.operators import text as T
from sparktally.operators.common import join_one_row_results
from sparktally.sources.corpus import collection_of, documents_from_lines, null_text_lines
from sparktally.sources.tables import read_table

# Number of parts / random keys of the multi-round word counts.
DEFAULT_K = 8
# Length of the most-frequent-words report.
TOP_WORDS = 100


def corpus_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return documents_from_lines(read_table(spark, tables_dir, "corpus_lines"))


def corpus_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.word_count(corpus_documents(spark, tables_dir))


def document_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``n_documents, n_null_lines``."""
    lines = read_table(spark, tables_dir, "corpus_lines")
    return lines.agg(
        F.count_distinct(F.when(F.col("text").isNotNull(), F.col("line_id"))).alias("n_documents"),
        F.count_distinct(F.when(F.col("text").isNull(), F.col("line_id"))).alias("n_null_lines"))


def term_counts_per_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id, word, n``."""
    return T.term_counts_per_document(corpus_documents(spark, tables_dir))


def document_term_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id, word, n, n_documents, weight``: how much each word tells about its document."""
    return T.term_weights(corpus_documents(spark, tables_dir))


def word_pair_associations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``first_word, second_word, n, n_first, n_second, lift``: the fixed phrases of the corpus, against chance."""
    return T.word_pair_associations(corpus_documents(spark, tables_dir))


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``word, n`` over the corpus."""
    return corpus_word_counts(spark, tables_dir)


def word_count_strategy_agreement(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """The four word-count strategies compared with the one-round count."""
    if k < 1:
        raise ValueError(f"K must be at least 1, got {k}")
    return T.strategy_agreement(corpus_documents(spark, tables_dir), k)


def distinct_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``n_distinct_words``."""
    return corpus_word_counts(spark, tables_dir).agg(F.count(F.lit(1)).alias("n_distinct_words"))


def average_word_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean code-point length over distinct words."""
    return corpus_word_counts(spark, tables_dir).agg(
        F.avg(F.char_length("word")).alias("average_word_length"))


def top_words(spark: SparkSession, tables_dir: str, limit: int = TOP_WORDS) -> DataFrame:
    """``rank, word, n`` of the most frequent words."""
    return T.top_words(corpus_word_counts(spark, tables_dir), limit)


def collection_word_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per collection (second path segment): documents, occurrences, vocabulary, mean length."""
    docs = corpus_documents(spark, tables_dir).withColumn("collection", collection_of("path"))
    return T.grouped_word_stats(docs, "collection")


def file_word_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file path: documents, occurrences, vocabulary, mean length."""
    return T.grouped_word_stats(corpus_documents(spark, tables_dir), "path")


def word_length_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``length, n_distinct_words, n_words``."""
    return T.word_length_distribution(corpus_word_counts(spark, tables_dir))


def word_second_moment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``n_words, n_distinct_words, f2, normalized_f2`` of the word stream."""
    return T.word_second_moment(corpus_word_counts(spark, tables_dir))


def corpus_word_stats(docs: DataFrame, k: int = DEFAULT_K, strategy: str = "partition_sums") -> tuple[DataFrame, DataFrame]:
    """Word count table and one-row report of a document set, counting with ``strategy``.

    Returns ``(counts, report)``; the report has n_documents, n_words,
    n_distinct_words and average_word_length and does not depend on k.
    """
    if k < 1:
        raise ValueError(f"K must be at least 1, got {k}")
    counts = T.word_count_by_strategy(docs, strategy, k)
    n_docs = docs.agg(F.count(F.lit(1)).alias("n_documents"))
    vocab = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_words"),
                       F.count(F.lit(1)).alias("n_distinct_words"),
                       F.avg(F.char_length("word")).alias("average_word_length"))
    return counts, join_one_row_results(n_docs, vocab)


def corpus_word_stats_job(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """The one-row word statistics report of the corpus."""
    if k < 1:
        raise ValueError(f"K must be at least 1, got {k}")
    return corpus_word_stats(corpus_documents(spark, tables_dir), k)[1]


def run_corpus_word_stats_job(spark: SparkSession, lines: DataFrame, k: int, counts_path: str,
                              report_path: str) -> DataFrame:
    """Write the word count table ``(word, n)`` and the one-row report; return the report.

    ``lines`` is a raw line table (``line_id, path, line_no, text``), e.g. from
    :func:`sparktally.sources.text_files.read_text_lines` or a stored table.
    """
    if k < 1:
        raise ValueError(f"K must be at least 1, got {k}")
    counts, report = corpus_word_stats(documents_from_lines(lines), k)
    counts.write.mode("overwrite").parquet(counts_path)
    written = spark.read.parquet(counts_path)
    docs = documents_from_lines(lines).agg(F.count(F.lit(1)).alias("n_documents"))
    report = join_one_row_results(docs, written.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_words"),
        F.count(F.lit(1)).alias("n_distinct_words"),
        F.avg(F.char_length("word")).alias("average_word_length")))
    report.write.mode("overwrite").parquet(report_path)
    return spark.read.parquet(report_path)


def corpus_ingest(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Documents table ``doc_id, path, line_no, text`` and the one-row count of null-text lines left out."""
    return (documents_from_lines(lines).select("doc_id", "path", "line_no", "text"),
            null_text_lines(lines))


def corpus_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents table of the stored corpus lines."""
    return corpus_ingest(read_table(spark, tables_dir, "corpus_lines"))[0]


def run_corpus_ingest_job(spark: SparkSession, source: str, documents_path: str,
                          stored_table: bool = False) -> dict:
    """Load text files (or a stored line table when ``stored_table``) into a documents table.

    Writes ``documents_path`` and returns ``{"n_documents", "n_null_lines"}``.
    """
    from sparktally.sources.text_files import read_text_lines
    lines = spark.read.parquet(source) if stored_table else read_text_lines(spark, source)
    docs, nulls = corpus_ingest(lines)
    docs.write.mode("overwrite").parquet(documents_path)
    n_docs = spark.read.parquet(documents_path).count()
    return {"n_documents": n_docs, "n_null_lines": nulls.collect()[0]["n_null_lines"]}


def documents_word_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word statistics of the shared ``documents`` table (one document per row with text)."""
    docs = (read_table(spark, tables_dir, "documents")
            .where(F.col("text").isNotNull()).select("doc_id", "text"))
    return T.document_word_stats(docs)


# --- SQL statements of the same results (DuckDB dialect), used to test the queries ---------

_CORPUS_SQL = """
WITH docs AS (SELECT DISTINCT ON (line_id) line_id AS doc_id, path, line_no, text FROM corpus_lines
              WHERE text IS NOT NULL),
occ AS (SELECT doc_id, path, unnest(string_split(text, ' ')) AS word FROM docs),
counts AS (SELECT word, count(*)::BIGINT AS n FROM occ GROUP BY word)
"""

DOCUMENT_COUNT_SQL = """
SELECT count(DISTINCT CASE WHEN text IS NOT NULL THEN line_id END)::BIGINT AS n_documents,
       count(DISTINCT CASE WHEN text IS NULL THEN line_id END)::BIGINT AS n_null_lines
FROM corpus_lines
"""

TERM_COUNTS_PER_DOCUMENT_SQL = _CORPUS_SQL + "SELECT doc_id, word, count(*)::BIGINT AS n FROM occ GROUP BY doc_id, word"

DOCUMENT_TERM_WEIGHTS_SQL = _CORPUS_SQL + """
, terms AS (SELECT doc_id, word, count(*)::BIGINT AS n FROM occ GROUP BY doc_id, word)
SELECT doc_id, word, n, n_documents, n * ln((SELECT count(*) FROM docs)::DOUBLE / n_documents) AS weight
FROM terms JOIN (SELECT word, count(*)::BIGINT AS n_documents FROM terms GROUP BY word) USING (word)
"""

WORD_PAIR_ASSOCIATIONS_SQL = _CORPUS_SQL + """
, words AS (SELECT string_split(text, ' ') AS w FROM docs)
, pairs AS (SELECT unnest(w[1:len(w) - 1]) AS first_word, unnest(w[2:]) AS second_word FROM words WHERE len(w) > 1)
, pair_counts AS (SELECT first_word, second_word, count(*)::BIGINT AS n FROM pairs GROUP BY ALL)
, sums AS (SELECT *, sum(n) OVER (PARTITION BY first_word)::BIGINT AS n_first, sum(n) OVER (PARTITION BY second_word)::BIGINT AS n_second,
                  sum(n) OVER ()::DOUBLE AS total FROM pair_counts)
SELECT first_word, second_word, n, n_first, n_second, n * total / (n_first::DOUBLE * n_second) AS lift FROM sums
"""

WORD_COUNT_SQL = _CORPUS_SQL + "SELECT word, n FROM counts"

DISTINCT_WORD_COUNT_SQL = _CORPUS_SQL + "SELECT count(*)::BIGINT AS n_distinct_words FROM counts"

AVERAGE_WORD_LENGTH_SQL = _CORPUS_SQL + "SELECT avg(length(word))::DOUBLE AS average_word_length FROM counts"

TOP_WORDS_SQL = _CORPUS_SQL + """
SELECT rank, word, n FROM (
    SELECT row_number() OVER (ORDER BY n DESC, word) ::INTEGER AS rank, word, n FROM counts) WHERE rank <= 100
"""

WORD_LENGTH_DISTRIBUTION_SQL = _CORPUS_SQL + """
SELECT length(word)::INTEGER AS length, count(*)::BIGINT AS n_distinct_words, sum(n)::BIGINT AS n_words
FROM counts GROUP BY 1
"""

WORD_SECOND_MOMENT_SQL = _CORPUS_SQL + """
SELECT coalesce(sum(n), 0)::BIGINT AS n_words, count(*)::BIGINT AS n_distinct_words,
       coalesce(sum(n::HUGEINT * n), 0)::BIGINT AS f2,
       CASE WHEN sum(n) > 0 THEN sum(n::HUGEINT * n)::DOUBLE / (sum(n)::DOUBLE * sum(n)) END AS normalized_f2
FROM counts
"""

CORPUS_WORD_STATS_JOB_SQL = _CORPUS_SQL + """
SELECT (SELECT count(*) FROM docs)::BIGINT AS n_documents, coalesce(sum(n), 0)::BIGINT AS n_words,
       count(*)::BIGINT AS n_distinct_words, avg(length(word))::DOUBLE AS average_word_length FROM counts
"""

COLLECTION_WORD_STATS_SQL = _CORPUS_SQL + """
, keyed AS (SELECT split_part(path, '/', 2) AS collection, word FROM occ),
per_word AS (SELECT collection, word, count(*) AS n FROM keyed GROUP BY 1, 2)
SELECT d.collection, d.n_documents, coalesce(w.n_words, 0)::BIGINT AS n_words,
       coalesce(w.n_distinct_words, 0)::BIGINT AS n_distinct_words, w.average_word_length
FROM (SELECT split_part(path, '/', 2) AS collection, count(*)::BIGINT AS n_documents FROM docs GROUP BY 1) d
LEFT JOIN (SELECT collection, sum(n) AS n_words, count(*) AS n_distinct_words,
                  avg(length(word))::DOUBLE AS average_word_length FROM per_word GROUP BY 1) w
  ON w.collection = d.collection
"""

FILE_WORD_STATS_SQL = _CORPUS_SQL + """
, per_word AS (SELECT path, word, count(*) AS n FROM occ GROUP BY 1, 2)
SELECT d.path, d.n_documents, coalesce(w.n_words, 0)::BIGINT AS n_words,
       coalesce(w.n_distinct_words, 0)::BIGINT AS n_distinct_words, w.average_word_length
FROM (SELECT path, count(*)::BIGINT AS n_documents FROM docs GROUP BY 1) d
LEFT JOIN (SELECT path, sum(n) AS n_words, count(*) AS n_distinct_words,
                  avg(length(word))::DOUBLE AS average_word_length FROM per_word GROUP BY 1) w
  ON w.path = d.path
"""

CORPUS_INGEST_JOB_SQL = _CORPUS_SQL + "SELECT doc_id, path, line_no, text FROM docs"

DOCUMENTS_WORD_STATS_SQL = """
WITH counts AS (SELECT word, count(*) AS n
                FROM (SELECT unnest(string_split(text, ' ')) AS word FROM documents WHERE text IS NOT NULL)
                GROUP BY word)
SELECT (SELECT count(*) FROM documents WHERE text IS NOT NULL)::BIGINT AS n_documents,
       coalesce(sum(n), 0)::BIGINT AS n_words, count(*)::BIGINT AS n_distinct_words,
       avg(length(word))::DOUBLE AS average_word_length FROM counts
"""

WORD_COUNT_STRATEGY_AGREEMENT_SQL = _CORPUS_SQL + """
SELECT s.strategy, (SELECT count(*) FROM counts)::BIGINT AS n_distinct_words,
       (SELECT coalesce(sum(n), 0) FROM counts)::BIGINT AS n_words, 0::BIGINT AS n_mismatched_words
FROM (VALUES ('one_round'), ('map_keys'), ('group_keys'), ('partition_sums')) s(strategy)
"""
