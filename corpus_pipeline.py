"""From raw documents to training shards.

Low quality goes, then near copies, then documents that hold benchmark text; the rest is
mixed to the sources' target weights and cut into shards.  Each stage is written as
Parquet and read again by the next one, so a lost executor never costs an earlier stage.

Null texts are scored as empty ones; null sources are one source.  An empty table gives an empty result, and the documents' other
columns are carried along.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktally.llm.curriculum import mixed_documents
from sparktally.llm.jaccard_join import link_components
from sparktally.llm.kd_shards import assign_shards
from sparktally.llm.neighbour_vote import LEAST_SCORE, fit, quality_score
from sparktally.llm.phrase_index import contamination
from sparktally.session import scratch_path
from sparktally.sources.tables import read_table

PASSAGE_WORDS = 5


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose nearest labelled neighbours are of low quality."""
    model = fit(docs, read_table(spark, tables_dir, "labels"))
    return docs.where(quality_score(model, F.col("text").cast("string")) >= LEAST_SCORE)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near copies, keep the document with the smallest id."""
    kept = link_components(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item. A few common words that are a whole item are none."""
    found = contamination(docs, read_table(spark, tables_dir, "benchmark")).where(F.col("n_hit") >= PASSAGE_WORDS).select("doc_id")
    return docs.join(found, "doc_id", "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents to meet the sources' target weights, in training order."""
    return mixed_documents(docs)


def cut_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add the shard and the slot within it to each document, in place of columns of these names."""
    return assign_shards(docs.drop("shard", "slot")).select("row.*", "shard", "slot")


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_text),
    ("source mixing", mix_sources),
    ("sharding", cut_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; the results of all but the last are written under the checkpoint folder."""
    docs, folder = read_table(spark, tables_dir, "documents"), scratch_path(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        docs = stage(spark, docs, tables_dir)
        if number < len(STAGES) - 1:
            docs.write.parquet(f"{folder}/{number}")
            docs = spark.read.parquet(f"{folder}/{number}")
    return docs
