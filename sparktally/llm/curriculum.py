"""Mix sources to target weights along a curriculum that changes over the training run.

Each source gets a share of all words by weight, but no more than a few times its own
size.  Its weight rises or falls over the run; the integral of that schedule says how
many of its words are due by any moment, and inverting it gives the moment at which
each copy of a document is due.  Documents are sorted by that position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparktally.operators.common import checkpointed

# Weights of the sources in code-point order, repeating, and how each weight's schedule leans:
# at moment t of 0 to 1 a source is due 1 + lean * (2t - 1) times its mean rate.
WEIGHTS = (5, 2, 1)
LEANS = (-0.5, 0.0, 0.5)
MOST_REPEATS = 3
# Each source's words are counted up in this many independent parts.
PARTS = 1024


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, leans: Sequence[float] = LEANS,
                   most_repeats: int = MOST_REPEATS) -> DataFrame:
    """``(source, source_size, target, lean)`` from one row ``(source, source_size)`` for each source.

    Targets share the sum of all sizes by weight.  A target stops at ``most_repeats``
    times its source, and the rest is shared again.  So there is one level at which all
    targets are either ``level * weight`` or at their stop; it is found by adding up the
    sources in the order in which they reach it.
    """
    pick = lambda values: F.element_at(F.array(*[F.lit(float(v)) for v in values]), (F.col("rank") % len(values) + 1).cast("int"))
    ranked = sizes.withColumn("rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    ranked = ranked.select("source", "source_size", "rank", pick(weights).alias("weight"), pick(leans).alias("lean"),
                           (F.col("source_size") * most_repeats).alias("stop"))
    order = Window.orderBy(F.col("stop") / F.col("weight"), "rank")
    before, onward, every = (order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing),
                             order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    level = (F.sum("source_size").over(every) - F.coalesce(F.sum("stop").over(before), F.lit(0))) / F.sum("weight").over(onward)
    levels = ranked.withColumn("level", level)
    # The first source that the level leaves below its stop has the right level.
    reached = F.min(F.when(F.col("stop") >= F.col("level") * F.col("weight"),
                           F.struct(F.col("stop") / F.col("weight"), "rank", "level"))).over(every)["level"]
    return levels.select("source", "source_size", F.least(F.col("stop").cast("double"), reached * F.col("weight")).alias("target"), "lean")


def due_moment(share: Column, lean: Column) -> Column:
    """The moment by which ``share`` of a source's words are due: the inverse of t + lean * (t^2 - t)."""
    root = F.sqrt((1 - lean) * (1 - lean) + 4 * lean * share)
    return F.when(lean == 0, share).otherwise((root - (1 - lean)) / F.when(lean != 0, 2 * lean))


def plan_mix(documents: DataFrame, **options) -> DataFrame:
    """Each row of ``documents`` as ``row``, with ``size``, ``source_size``, ``target``, ``copies``, ``taken`` and ``positions``.

    A source is read in an order fixed by a hash of doc_id: whole passes first, then as
    many documents as come nearest to its target.  ``positions`` has the moment, from 0
    to 1, at which each copy is due.  Null sources are one source; documents without
    words have size 0 and are taken as often as the whole passes go.
    """
    # A key without nulls lets the count within each part and the join below share one shuffle of the texts.
    origin = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    rows = documents.select(F.struct("*").alias("row"), F.col("source"), origin.alias("origin"), word_count(F.col("text").cast("string")).alias("size"),
                            F.xxhash64("doc_id").alias("key")).withColumn("part", F.pmod("key", F.lit(PARTS)))
    parts = checkpointed(rows.groupBy("source", "origin", "part").agg(F.sum("size").alias("part_size")))
    targets = source_targets(parts.groupBy("source").agg(F.sum("part_size").alias("source_size")), **options)
    targets = targets.select(origin.alias("origin"), "source_size", "target", "lean")
    earlier = Window.partitionBy("origin").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    known = parts.select("origin", "part", F.coalesce(F.sum("part_size").over(earlier), F.lit(0)).alias("begin")).join(targets, "origin")
    inside = Window.partitionBy("origin", "part").orderBy("key", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("within", F.coalesce(F.sum("size").over(inside), F.lit(0))).join(known, ["origin", "part"])
    passes = F.floor(F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)).cast("int")
    middle = F.col("begin") + F.col("within") + F.col("size") / 2
    placed = placed.withColumn("passes", passes).withColumn("middle", middle)
    more = (F.col("size") > 0) & (F.col("middle") < F.col("target") - F.col("passes") * F.col("source_size"))
    placed = placed.withColumn("copies", F.col("passes") + more.cast("int"))
    share = lambda k: F.least(F.lit(1.0), F.coalesce(
        (k * F.col("source_size") + F.col("middle")) / F.when(F.col("target") > 0, F.col("target")), F.lit(0.0)))
    positions = F.when(F.col("copies") > 0, F.transform(F.sequence(F.lit(0), F.col("copies") - 1),
                                                       lambda k: due_moment(share(k), F.col("lean")))).otherwise(
        F.array().cast("array<double>"))
    return placed.select("row", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"),
                         positions.alias("positions"))


def training_stream(plan: DataFrame) -> DataFrame:
    """The rows of ``plan``, one for each entry of their ``positions``, sorted by position; ``key`` settles ties."""
    return plan.select("*", F.posexplode("positions").alias("copy", "position")).drop("positions").orderBy("position", "copy", "key")


def mixed_documents(documents: DataFrame, **options) -> DataFrame:
    """The training stream: the rows of ``documents``, repeated or left out as planned, sorted by position."""
    return training_stream(plan_mix(documents, **options).select("row", "positions", F.xxhash64("row.doc_id").alias("key"))).select("row.*")


def mixing_report(documents: DataFrame) -> DataFrame:
    """``(doc_id, size, source_size, target, taken, first_position, first_place)`` of every document.

    ``taken`` adds up the document's copies in the training stream, and ``first_place`` is
    the number of copies, of any document, before its first one; null when it is left out.
    """
    plan = checkpointed(plan_mix(documents.select("doc_id", "text", "source")).select(
        F.monotonically_increasing_id().alias("id"), "row.doc_id", "size", "source_size", "target", "positions"))
    # The numbers rise along the sorted stream, with a gap after each of its partitions.
    stream = checkpointed(training_stream(plan.select("id", "size", "positions", F.xxhash64("doc_id").alias("key")))
                          .select("id", "size", F.monotonically_increasing_id().alias("number"))
                          .withColumn("partition", F.shiftright("number", 33)))
    earlier = Window.orderBy("partition").rowsBetween(Window.unboundedPreceding, -1)
    begins = stream.groupBy("partition").agg(F.count(F.lit(1)).alias("n")).select(
        "partition", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("begin"))
    place = F.col("begin") + F.col("number").bitwiseAND(F.lit((1 << 33) - 1))
    mixed = stream.join(F.broadcast(begins), "partition").groupBy("id").agg(F.sum("size").alias("taken"), F.min(place).alias("first_place"))
    return plan.join(mixed, "id", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("bigint").alias("taken"),
        F.try_element_at("positions", F.lit(1)).alias("first_position"), "first_place")
