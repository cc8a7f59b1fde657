"""The corpus operators over a folder of tables: ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparktally.llm.curriculum import mixing_report
from sparktally.llm.html_text import extract_main_text
from sparktally.llm.jaccard_join import link_components
from sparktally.llm.kd_shards import shard_documents
from sparktally.llm.line_templates import drop_recurring_lines
from sparktally.llm.neighbour_vote import score_quality
from sparktally.llm.personal_data import personal_data_report
from sparktally.llm.phrase_index import contamination
from sparktally.llm.rule_forest import judge_documents
from sparktally.llm.token_packing import packing_report
from sparktally.llm.whitening import whitening_report
from sparktally.sources.tables import read_table


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule counts and the isolation forest's verdict on every document."""
    return judge_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def recurring_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines whose template recurs across documents."""
    return drop_recurring_lines(read_table(spark, tables_dir, "documents"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document by the vote of its nearest labelled ones."""
    return score_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-equal documents that each document belongs to."""
    return link_components(read_table(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return extract_main_text(read_table(spark, tables_dir, "pages"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document, in shards of near equal bytes."""
    return shard_documents(read_table(spark, tables_dir, "documents"))


def benchmark_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much benchmark text each document holds."""
    return contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a weighted mix of the sources takes, and when."""
    return mixing_report(read_table(spark, tables_dir, "documents"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data found in every document."""
    return personal_data_report(read_table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of one length."""
    return packing_report(read_table(spark, tables_dir, "documents"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding along the main components of all, each with variance 1."""
    return whitening_report(read_table(spark, tables_dir, "embeddings"))
