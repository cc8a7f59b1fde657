"""Word counting over documents ``(doc_id, text)`` and vocabulary statistics.

A word is a piece of the text between single spaces (see
:func:`sparktally.functions.text.split_words`); words compare as exact
code-point strings.  Every aggregate below relies on Spark's partial
aggregation, so a Zipf-heavy word such as "the" is pre-summed in each task
before the shuffle and never lands whole on one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparktally.functions.text import code_point_length, split_words
from sparktally.operators.common import join_one_row_results, materialize, skew_aware_join

Keys = Sequence[str]

STRATEGIES = ("one_round", "map_keys", "group_keys", "partition_sums")


def word_occurrences(docs: DataFrame, keys: Keys = ()) -> DataFrame:
    """One row per word occurrence: ``keys + (doc_id, word)``."""
    return docs.select(*keys, "doc_id", F.explode(split_words(F.col("text"))).alias("word"))


def term_counts_per_document(docs: DataFrame, keys: Keys = ()) -> DataFrame:
    """``keys + (doc_id, word, n)``: occurrences of each word in each document."""
    return (word_occurrences(docs, keys)
            .groupBy(*keys, "doc_id", "word").agg(F.count(F.lit(1)).alias("n")))


def word_count(docs: DataFrame, keys: Keys = ()) -> DataFrame:
    """``keys + (word, n)`` in one round: map-side partial sums, then a shuffle by word."""
    return (docs.select(*keys, F.explode(split_words(F.col("text"))).alias("word"))
            .groupBy(*keys, "word").agg(F.count(F.lit(1)).alias("n")))


def _salt(k: int, seed: int):
    return F.pmod(F.xxhash64(F.col("doc_id"), F.col("word"), F.lit(seed)), F.lit(k))


def word_count_by_strategy(docs: DataFrame, strategy: str, k: int, seed: int = 0) -> DataFrame:
    """Word counts ``(word, n)`` by one of the four strategies; all give the same table.

    * ``one_round``      - group occurrences by word.
    * ``map_keys``       - count words per document, give each (document, word)
                           pair a seeded random key in [0, k) while mapping,
                           sum per (key, word), then per word.
    * ``group_keys``     - as ``map_keys`` but the random key is drawn inside the
                           grouping expression of the first round.
    * ``partition_sums`` - divide documents into k parts by a hash of their id,
                           sum per (part, word), then per word; k does not limit
                           the number of tasks.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    if strategy == "one_round":
        return word_count(docs)
    pairs = term_counts_per_document(docs)
    if strategy == "map_keys":
        salted = pairs.withColumn("salt", _salt(k, seed))
        first = salted.groupBy("salt", "word").agg(F.sum("n").alias("n"))
    elif strategy == "group_keys":
        first = pairs.groupBy(_salt(k, seed + 1).alias("salt"), "word").agg(F.sum("n").alias("n"))
    elif strategy == "partition_sums":
        part = F.pmod(F.xxhash64("doc_id"), F.lit(k)).alias("part")
        first = (docs.select(part, F.explode(split_words(F.col("text"))).alias("word"))
                 .groupBy("part", "word").agg(F.count(F.lit(1)).alias("n")))
    else:
        raise ValueError(f"unknown strategy {strategy!r}; expected one of {STRATEGIES}")
    return first.groupBy("word").agg(F.sum("n").cast("long").alias("n"))


def strategy_agreement(docs: DataFrame, k: int, seed: int = 0) -> DataFrame:
    """Per strategy: distinct words, total occurrences and words disagreeing with one round."""
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    docs = materialize(docs)  # read once per strategy
    base = word_count(docs).select("word", F.col("n").alias("_base"))
    rows = []
    for strategy in STRATEGIES:
        counts = word_count_by_strategy(docs, strategy, k, seed)
        compared = counts.join(base, "word", "full_outer")
        mismatch = F.col("n").isNull() | F.col("_base").isNull() | (F.col("n") != F.col("_base"))
        rows.append(compared.agg(
            F.count("n").alias("n_distinct_words"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_words"),
            F.count_if(mismatch).alias("n_mismatched_words"))
            .select(F.lit(strategy).alias("strategy"), "*"))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def term_weights(docs: DataFrame) -> DataFrame:
    """``(doc_id, word, n, n_documents, weight)``: weight = n * ln(documents / documents with the word).

    A word in most documents meets as many rows as there are documents, so the
    join with the document counts spreads frequent words over several tasks.
    """
    terms = materialize(term_counts_per_document(docs))  # counted per word, then weighted
    spread = terms.groupBy("word").agg(F.count(F.lit(1)).alias("n_documents"))
    total = docs.count()
    return (skew_aware_join(terms, spread, ["word"], spread, "n_documents", ["doc_id"])
            .select("doc_id", "word", "n", "n_documents", (F.col("n") * F.ln(F.lit(total) / F.col("n_documents"))).alias("weight")))


def vocabulary_stats(counts: DataFrame, keys: Keys = ()) -> DataFrame:
    """``keys + (n_words, n_distinct_words, average_word_length)`` from word counts.

    The mean length is over distinct words, in code points; null without words.
    """
    return counts.groupBy(*keys).agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_words"),
        F.count(F.lit(1)).alias("n_distinct_words"),
        F.avg(code_point_length("word")).alias("average_word_length"))


def document_word_stats(docs: DataFrame) -> DataFrame:
    """One row: n_documents, n_words, n_distinct_words, average_word_length."""
    docs = materialize(docs)  # counted and tokenised
    n_docs = docs.agg(F.count(F.lit(1)).alias("n_documents"))
    vocab = word_count(docs).agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_words"),
        F.count(F.lit(1)).alias("n_distinct_words"),
        F.avg(code_point_length("word")).alias("average_word_length"))
    return join_one_row_results(n_docs, vocab)


def grouped_word_stats(docs: DataFrame, key: str) -> DataFrame:
    """Per value of ``key``: n_documents, n_words, n_distinct_words, average_word_length."""
    docs = materialize(docs)  # counted and tokenised
    n_docs = docs.groupBy(key).agg(F.count(F.lit(1)).alias("n_documents"))
    vocab = vocabulary_stats(word_count(docs, [key]), [key])
    return (n_docs.join(vocab, key, "left")
            .select(key, "n_documents",
                    F.coalesce("n_words", F.lit(0)).cast("long").alias("n_words"),
                    F.coalesce("n_distinct_words", F.lit(0)).cast("long").alias("n_distinct_words"),
                    "average_word_length"))


def top_words(counts: DataFrame, limit: int = 100) -> DataFrame:
    """The ``limit`` most frequent words, ties by code-point order: ``rank, word, n``.

    ``orderBy(...).limit`` runs as a distributed top-k (each task keeps its
    best ``limit`` rows); the final ranking touches only ``limit`` rows.
    """
    best = counts.orderBy(F.col("n").desc(), F.col("word").asc()).limit(limit)
    # The input of this window is the ``limit`` rows kept above.
    order = Window.orderBy(F.col("n").desc(), F.col("word").asc())
    return best.select(F.row_number().over(order).cast("int").alias("rank"), "word", "n")


def word_length_distribution(counts: DataFrame) -> DataFrame:
    """``length, n_distinct_words, n_words`` per code-point length of distinct words."""
    return (counts.groupBy(code_point_length("word").cast("int").alias("length"))
            .agg(F.count(F.lit(1)).alias("n_distinct_words"),
                 F.sum("n").cast("long").alias("n_words")))


def word_second_moment(counts: DataFrame) -> DataFrame:
    """``n_words, n_distinct_words, f2, normalized_f2`` of the word stream."""
    sq = F.col("n").cast("decimal(38,0)") * F.col("n").cast("decimal(38,0)")
    agg = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_words"),
                     F.count(F.lit(1)).alias("n_distinct_words"),
                     F.coalesce(F.sum(sq), F.lit(0)).cast("long").alias("f2"))
    n = F.col("n_words").cast("double")
    return agg.withColumn("normalized_f2", F.try_divide(F.col("f2").cast("double"), n * n))


def word_count_salted(docs: DataFrame, k: int, seed: int = 0) -> DataFrame:
    """Two-round word count with a seeded random key per (document, word) drawn while mapping."""
    return word_count_by_strategy(docs, "map_keys", k, seed)


def word_count_bucketed(docs: DataFrame, k: int, seed: int = 0) -> DataFrame:
    """Two-round word count with the random key drawn inside the first grouping."""
    return word_count_by_strategy(docs, "group_keys", k, seed)


def word_count_partitioned(docs: DataFrame, k: int) -> DataFrame:
    """Two-round word count: sums per partition of k, then across partitions."""
    return word_count_by_strategy(docs, "partition_sums", k)


def word_pair_associations(docs: DataFrame) -> DataFrame:
    """``first_word, second_word, n, n_first, n_second, lift`` of each two words that follow one another in a document.

    ``n_first`` and ``n_second`` count the pairs that start with the first and end with the
    second word; ``lift`` is how many times as often the two meet as by chance.  A word
    such as "the" starts a large share of all pairs, so its rows are spread over many tasks.
    """
    words = docs.select(split_words("text").alias("words")).where(F.size("words") > 1)
    followed = F.zip_with(F.slice("words", 1, F.size("words") - 1), F.slice("words", 2, F.size("words") - 1),
                          lambda first, second: F.struct(first.alias("first_word"), second.alias("second_word")))
    counts = materialize(words.select(F.explode(followed).alias("pair")).groupBy("pair.first_word", "pair.second_word")
                         .agg(F.count(F.lit(1)).alias("n")))
    total = counts.agg(F.sum("n").cast("double")).first()[0]
    pairs = counts
    for word, other, name in (("first_word", "second_word", "n_first"), ("second_word", "first_word", "n_second")):
        sums = materialize(counts.groupBy(word).agg(F.sum("n").alias(name), F.count(F.lit(1)).alias("rows")))
        pairs = skew_aware_join(pairs, sums.select(word, name), [word], sums, "rows", [other])
    chance = F.col("n_first").cast("double") * F.col("n_second")
    return pairs.select("first_word", "second_word", "n", "n_first", "n_second", (F.col("n") * F.lit(total or 0.0) / chance).alias("lift"))
