"""Drop lines that follow a template recurring across documents.

Lines are sorted into a tree of fixed depth, as log parsers do: by their number of
tokens, then by their leading tokens, with tokens that contain digits generalised.
Each leaf has one template, its commonest line; a line that agrees with it in most
tokens follows it if the others are fields: the line carries a number, as records do,
or these places hold many words over many documents.  Other lines stand for themselves,
so sentences that differ in a word stay, as do rows of different numbers.  The first
line of each recurring template stays, the others go.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparktally.operators.common import checkpointed, skew_aware_join

LEADING_TOKENS = 3
LEAST_TOKENS = 5
# Share of tokens in which a line must agree with its leaf's template.
LEAST_AGREEMENT = 0.7
# Words without digits that a line needs for its numbers to count as fields.
LEAST_FIXED = 3
# A place in lines without numbers is a field if it holds so many words, first seen in so many documents.
LEAST_VALUES = 10
VARIABLE = "<*>"
# Matches lines of single spaces with enough fixed words.
FIXED = r"^(?:(?:(?:[^ 0-9]*[0-9][^ ]*|<\*>) )*+(?!<\*>(?: |$))[^ 0-9]++(?: |$)){%d}" % LEAST_FIXED


def _general(words: Column) -> Column:
    """The words with digits generalised, unless hardly any others would be left."""
    return F.when(words.rlike(FIXED), F.regexp_replace(words, r"[^ ]*[0-9][^ ]*", VARIABLE)).otherwise(words)


def _lines(documents: DataFrame, leading: int, *carried: str) -> DataFrame:
    """One row for each line: its place, tokens, leaf and the hash of all its tokens."""
    return (documents.select("doc_id", *carried, F.posexplode(F.split(F.coalesce("text", F.lit("")), "\n")).alias("line_no", "line"))
            .select("doc_id", *carried, "line_no", F.trim(F.regexp_replace("line", r"[\x09-\x0D\x20]+", " ")).alias("words"))
            .select("doc_id", *carried, "line_no", F.split(_general(F.col("words")), " ").alias("tokens"))
            .select("doc_id", *carried, "line_no", "tokens", F.size("tokens").alias("n_tokens"),
                    F.xxhash64(F.size("tokens"), F.slice("tokens", 1, leading)).alias("leaf"), F.xxhash64("tokens").alias("line")))


def _followers(texts: DataFrame, kinds: DataFrame, leading: int, least_agreement: float) -> DataFrame:
    """``(leaf, line)`` of the different lines that follow the template of their leaf, the template included.

    Only leaves where lines can differ in fields are looked at, and of each different line
    only the copy in its first document is read.
    """
    leaves = (kinds.groupBy("leaf").agg(F.max_by("line", F.struct("n", "line")).alias("commonest"), F.count(F.lit(1)).alias("kinds"),
                                        F.count_if("numbered").alias("records"), F.min("low").alias("low"), F.max("high").alias("high"))
              .where((F.col("low") < F.col("high")) & ((F.col("records") > 1) | (F.col("kinds") > LEAST_VALUES)))
              .select("leaf", "commonest", "kinds"))
    wanted = (kinds.join(leaves, "leaf").where(F.col("numbered") | (F.col("kinds") > LEAST_VALUES) | (F.col("line") == F.col("commonest")))
              .groupBy(F.col("low").alias("doc_id"))
              .agg(F.map_from_entries(F.collect_set(F.struct("line", "commonest"))).alias("wanted")))
    worded = checkpointed(_lines(texts.join(wanted, "doc_id"), leading, "wanted")
                          .select("doc_id", "leaf", "line", "tokens", F.try_element_at("wanted", F.col("line")).alias("commonest"))
                          .where("commonest IS NOT NULL").dropDuplicates(["leaf", "line"]))
    templates = worded.where("line = commonest").select("leaf", F.col("tokens").alias("template"))
    differing = F.filter(F.sequence(F.lit(0), F.size("tokens") - 1), lambda i: F.get("tokens", i) != F.get("template", i))
    numbered = F.exists(F.zip_with("tokens", "template", lambda a, b: (a == VARIABLE) & (b == VARIABLE)), lambda x: x)
    alike = checkpointed(
        worded.where("line != commonest").join(templates, "leaf").withColumn("differing", differing)
        .where((F.size("tokens") - F.size("differing") >= F.size("tokens") * least_agreement) & F.array_join("tokens", " ").rlike(FIXED))
        .select("doc_id", "leaf", "line", "tokens", "differing", numbered.alias("numbered")))
    fields = (alike.where("NOT numbered").select("leaf", "doc_id", "tokens", F.explode("differing").alias("place"))
              .groupBy("leaf", "place", F.get("tokens", F.col("place")).alias("word")).agg(F.min("doc_id").alias("low"))
              .groupBy("leaf", "place").agg(F.count(F.lit(1)).alias("words"), F.count_distinct("low").alias("documents"))
              .where((F.col("words") >= LEAST_VALUES) & (F.col("documents") >= LEAST_VALUES))
              .groupBy("leaf").agg(F.collect_set("place").alias("fields")))
    known = F.size(F.array_except("differing", F.coalesce("fields", F.array().cast("array<int>")))) == 0
    return (alike.join(fields, "leaf", "left").where(F.col("numbered") | known).select("leaf", "line")
            .unionByName(worded.where("line = commonest").select("leaf", "line")))


def drop_recurring_lines(documents: DataFrame, leading: int = LEADING_TOKENS, least_tokens: int = LEAST_TOKENS,
                         least_agreement: float = LEAST_AGREEMENT) -> DataFrame:
    """``(doc_id, n_lines, n_dropped, text)`` of every document, without its recurring lines.

    A template recurs if lines of two documents follow it; only the first line that does,
    by doc_id and line number, stays.  Lines of fewer than ``least_tokens`` tokens always
    stay, as do lines repeated inside one document only.  A null text stays null.
    ``doc_id`` is unique; other columns are ignored.
    """
    texts = documents.select("doc_id", F.col("text").cast("string"))
    lines = checkpointed(_lines(texts, leading).where(F.col("n_tokens") >= least_tokens)
                         .select("doc_id", "line_no", "leaf", "line", F.array_contains("tokens", VARIABLE).alias("numbered")))
    kinds = checkpointed(lines.groupBy("leaf", "line").agg(
        F.count(F.lit(1)).alias("n"), F.bool_or("numbered").alias("numbered"), F.min("doc_id").alias("low"), F.max("doc_id").alias("high")))
    followers = _followers(texts, kinds, leading, least_agreement).withColumn("follows", F.lit(True))
    followed = (kinds.join(followers, ["leaf", "line"], "left")
                .withColumn("template", F.when(F.col("follows"), F.col("leaf")).otherwise(F.xxhash64("leaf", "line"))))
    recurring = followed.groupBy("template").agg(F.min("low").alias("first"), F.max("high").alias("last")).where("first < last")
    copied = checkpointed(followed.join(recurring, "template").select("leaf", "line", "template", "first"))
    # Of a template's lines in its first document, the first one stays.
    others = F.when(F.col("doc_id") == F.col("first"), F.slice("places", 2, F.size("places"))).otherwise(F.col("places"))
    dropped = (skew_aware_join(lines.select("doc_id", "line_no", "leaf", "line"), copied, ["leaf", "line"], kinds, "n", ["doc_id"])
               .repartition("doc_id").groupBy("doc_id", "template", "first").agg(F.sort_array(F.collect_list("line_no")).alias("places"))
               .groupBy("doc_id").agg(F.flatten(F.collect_list(others)).alias("dropped")))
    split = F.split("text", "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(split) - 1), "dropped")
    marks = F.sort_array(F.concat(F.transform(kept, lambda i: F.struct(i.alias("line_no"), F.lit(True).alias("kept"))),
                                  F.transform("dropped", lambda i: F.struct(i.alias("line_no"), F.lit(False).alias("kept")))))
    rest = F.filter(F.zip_with(split, marks, lambda line, mark: F.struct(line.alias("line"), mark["kept"].alias("kept"))), lambda x: x["kept"])
    return texts.join(dropped, "doc_id", "left").select(
        "doc_id", F.size(F.split(F.coalesce("text", F.lit("")), "\n")).cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.size("dropped") > 0, F.array_join(rest["line"], "\n")).otherwise(F.col("text")).alias("text"))
