"""Quality classifier: the labelled texts most like a document vote on its quality.

Texts are described by their character trigrams and their repetitions, and a singular
value decomposition over labelled texts keeps the directions that tell them apart
(latent semantic analysis).  Every document is compared with every labelled text in
blocks of exact cosine products.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparktally.llm.wordarrays import WHITE_SPACE, Slice, repeated_words, slices, words_of

TRIGRAM_BITS = 10
DIRECTIONS = 64
NEIGHBOURS = 15
# The model keeps at most this many labelled texts of each quality, the lowest by a hash of doc_id.
LABELLED_PER_CLASS = 1500
# Documents that score less are rejected.
LEAST_SCORE = 0.3


class Model(NamedTuple):
    weights: np.ndarray     # of each trigram
    directions: np.ndarray  # trigrams x directions
    vectors: np.ndarray     # directions x labelled texts, each of length 1
    labels: np.ndarray


def held_out(doc_id: Column) -> Column:
    """True for the fifth of all documents whose labels no model learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def trigram_shares(part: Slice) -> np.ndarray:
    """Root shares of hashed byte trigrams in each text of a slice, and of words in repeated runs."""
    texts, size = len(part.offsets) - 1, (1 << TRIGRAM_BITS) + 1
    data = part.data.astype(np.uint32)
    counts = np.zeros(texts * size, dtype=np.int64)
    if len(data) > 2:
        grams = ((data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(2654435761)) >> np.uint32(32 - TRIGRAM_BITS)
        rows = np.repeat(np.arange(texts), np.diff(part.offsets))
        inside = rows[:-2] == rows[2:]
        counts = np.bincount(rows[:-2][inside] * size + grams[inside], minlength=texts * size)
    counts = counts.reshape(texts, size).astype(np.float32)
    words = words_of(part, WHITE_SPACE)
    counts[:, -1] = repeated_words(words.hashes, words.rows, 5, texts)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def _share_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch.column(1)):
            shares = [row.tobytes() for row in trigram_shares(part)]
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(part.first, len(shares)), pa.array(shares, pa.binary())],
                                             names=["quality", "shares"])


def fit(documents: DataFrame, labels: DataFrame, per_class: int = LABELLED_PER_CLASS) -> Model | None:
    """Fit on a bounded sample of labelled texts that are not held out; None if there is none."""
    known = (labels.where(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id")))
             .groupBy("doc_id").agg(F.max("quality").cast("int").alias("quality")))
    chosen = None
    for quality in (0, 1):
        some = known.where(F.col("quality") == quality).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        chosen = some if chosen is None else chosen.union(some)
    texts = documents.select("doc_id", F.col("text").cast("string")).join(F.broadcast(chosen), "doc_id")
    rows = (texts.where(F.trim("text") != "").select("quality", "text")
            .mapInArrow(_share_batches, "quality int, shares binary").collect())
    if not rows:
        return None
    rows.sort(key=lambda r: (r.quality, bytes(r.shares)))  # the same model whatever order the rows arrive in
    shares = np.array([np.frombuffer(r.shares, np.float32) for r in rows])
    weights = np.log((1 + len(shares)) / (1 + (shares > 0).sum(axis=0))) + 1
    weighted = _unit(shares * weights)
    _, directions = np.linalg.eigh(weighted.T @ weighted)
    directions = directions[:, ::-1][:, :DIRECTIONS].astype(np.float32)
    return Model(weights.astype(np.float32), directions, np.ascontiguousarray(_unit(weighted @ directions).T, np.float32),
                 np.array([r.quality for r in rows], np.float32))


def vote(shares: np.ndarray, model: Model) -> np.ndarray:
    """Mean label of the nearest labelled texts, weighted by cosine; 0 for texts without trigrams."""
    cosines = _unit(_unit(shares * model.weights) @ model.directions) @ model.vectors
    count = min(NEIGHBOURS, cosines.shape[1])
    nearest = np.argpartition(-cosines, count - 1, axis=1)[:, :count]
    weight = np.maximum(np.take_along_axis(cosines, nearest, axis=1), 0)
    return (weight * model.labels[nearest]).sum(axis=1) / np.maximum(weight.sum(axis=1), 1e-12)


def quality_score(model: Model | None, text: Column) -> Column:
    """Score of a text column; without a model, 1 for every text that is not blank."""
    if model is None:
        return F.when(F.trim(text) != "", 1.0).otherwise(0.0)

    def score(texts: pa.Array) -> pa.Array:
        parts = [vote(trigram_shares(part), model) for part in slices(texts)]
        return pa.array(np.clip(np.concatenate([np.zeros(0), *parts]), 0, 1).astype(np.float64))

    return F.arrow_udf(score, "double")(text)


def score_quality(documents: DataFrame, labels: DataFrame, per_class: int = LABELLED_PER_CLASS) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` of every document, by its whole text alone.

    ``score`` is from 0 to 1, higher where good quality is likelier; ``predicted`` is 1
    from LEAST_SCORE on.  Null and empty texts score 0.  Without any labelled text all
    others score 1, so nothing is rejected unjudged.
    """
    scored = documents.select(F.col("doc_id").cast("bigint"), quality_score(
        fit(documents, labels, per_class), F.col("text").cast("string")).alias("score"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= LEAST_SCORE).cast("int").alias("predicted"))
