"""Whitens embeddings by the eigenvectors of their covariance, found incrementally.

Each task keeps the mean and the spectrum of the vectors that it has seen.  A vector
changes the scatter by one rank-one term, whose new eigenvalues are the roots of a secular
equation; directions that the term does not touch, or equal eigenvalues, are deflated.
Spectra of tasks are combined the same way: the terms of one are added to the other.
That gives a basis close to the eigenvectors.  Two passes of Rayleigh-Ritz over all vectors
then take it to double precision, and measure how white the result is.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparktally.operators.common import checkpointed

SCALE = 64  # entries count in 64ths
LARGEST_ENTRY = 1 << 40
COMPONENTS = 32
FAN_IN = 16  # spectra merged by one task
SPECTRUM = "task bigint, rows bigint, total array<bigint>, mean array<double>, values array<double>, basis array<double>"
# Relative to the largest eigenvalue: smaller ones are rounding errors, not variance.
NO_VARIANCE = 1e-13


class Spectrum(NamedTuple):
    """Scatter (sum of squares about the mean) of some vectors: ``basis * values @ basis.T``."""
    rows: int
    mean: np.ndarray
    values: np.ndarray
    basis: np.ndarray

    @classmethod
    def empty(cls, size: int) -> Spectrum:
        return cls(0, np.zeros(size), np.zeros(size), np.eye(size))


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Roots of ``1 + sum(weights / (poles - x)) = 0`` for rising poles and positive weights.

    Root i lies between pole i and the next.  Each is given as the nearer pole's index and
    the distance from it, so that differences to poles lose no digits.
    """
    size = len(poles)
    gaps = np.append(np.diff(poles), weights.sum())
    apart = poles[None, :] - poles[:, None]                    # pole j as seen from pole i
    halfway = 1 + (weights / (apart - gaps[:, None] / 2)).sum(axis=1)
    upper = (halfway < 0) & (np.arange(size) < size - 1)       # the root is nearer to the next pole
    near = np.arange(size) + upper
    apart = poles[None, :] - poles[near][:, None]
    low, high = np.where(upper, -gaps / 2, 0.0), np.where(upper, 0.0, np.where(halfway < 0, gaps, gaps / 2))
    # The sum rises from pole to pole: halve the bracket, geometrically while its ends differ in size.
    for _ in range(110):
        ends = np.abs(low), np.abs(high)
        small, large = np.minimum(*ends), np.maximum(*ends)
        floor = np.maximum(small, large * 1e-12)
        middle = np.where(floor * 4 < large, np.sqrt(floor * large), (small + large) / 2) * np.where(upper, -1, 1)
        below = 1 + (weights / (apart - middle[:, None])).sum(axis=1) < 0
        low, high = np.where(below, middle, low), np.where(below, high, middle)
        if np.all(np.abs(high - low) <= 4e-16 * np.maximum(np.abs(low), np.abs(high))):
            break
    return near, (low + high) / 2


def add_term(values: np.ndarray, basis: np.ndarray, term: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (rising) and eigenvectors of ``basis * values @ basis.T + outer(term, term)``."""
    parts = basis.T @ term
    order = np.argsort(values, kind="stable")
    values, basis, parts = values[order], basis[:, order].copy(), parts[order]
    tiny = 1e-15 * max(abs(values[-1]), parts @ parts)
    # Of (nearly) equal eigenvalues, a rotation leaves one with the whole part of the term.
    last = -1
    for i in np.flatnonzero(parts * parts > tiny):
        if last >= 0 and values[i] - values[last] <= tiny:
            length = np.hypot(parts[last], parts[i])
            c, s = parts[i] / length, parts[last] / length
            basis[:, [last, i]] = np.stack([c * basis[:, last] - s * basis[:, i], s * basis[:, last] + c * basis[:, i]], axis=1)
            parts[last], parts[i] = 0.0, length
        last = i
    active = np.flatnonzero(parts * parts > tiny)
    if len(active):
        poles, weights = values[active], parts[active] ** 2
        near, shift = secular_roots(poles, weights)
        between = (poles[:, None] - poles[near][None, :]) - shift[None, :]   # pole i minus root j
        # Weights for which the computed roots are exact keep the vectors orthogonal.
        ratio = -between.copy()
        apart = poles[None, :] - poles[:, None]
        np.fill_diagonal(apart, 1.0)
        exact = np.prod(ratio / np.where(np.eye(len(active), dtype=bool), 1.0, apart), axis=1)
        vectors = np.sqrt(np.abs(exact))[:, None] * np.sign(parts[active])[:, None] / between
        basis[:, active] = basis[:, active] @ (vectors / np.linalg.norm(vectors, axis=0))
        values = values.copy()
        values[active] = poles[near] + shift
    return values, basis


def add_rows(known: Spectrum, rows: np.ndarray) -> Spectrum:
    """Add vectors: the scatter about their own mean, then the distance of the two means.

    More vectors than dimensions are first turned into as many rows with the same scatter.
    """
    mean = rows.mean(axis=0)
    centred = rows - mean
    if len(centred) > centred.shape[1]:
        centred = np.linalg.qr(centred, mode="r")
    return _combine(known, len(rows), mean, centred)


def merge(one: Spectrum, other: Spectrum) -> Spectrum:
    """Spectrum of the vectors of both."""
    return _combine(one, other.rows, other.mean, (other.basis * np.sqrt(np.maximum(other.values, 0))).T)


def _combine(known: Spectrum, rows: int, mean: np.ndarray, terms: np.ndarray) -> Spectrum:
    if not rows:
        return known
    total = known.rows + rows
    away = mean - known.mean
    values, basis = known.values, known.basis
    for term in [*terms, away * np.sqrt(known.rows * rows / total)]:
        if term.any():
            values, basis = add_term(values, basis, term)
    return Spectrum(total, known.mean + away * (rows / total), values, basis)


class Whitening(NamedTuple):
    """A fitted transformation, components by falling variance."""
    rows: int              # vectors that it is fitted to
    total: np.ndarray      # exact sum of their entries in 64ths
    basis: np.ndarray      # one column for each component
    variances: np.ndarray
    explained: np.ndarray  # share of the whole variance
    identity_error: float  # largest entry of the whitened vectors' covariance minus the identity


def _matrix(vectors: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The usable vectors of a column in 64ths, rounded down, and their places in it."""
    fitting = np.flatnonzero(vectors.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False) == size)
    entries = vectors.take(pa.array(fitting)).flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
    usable = (np.abs(entries) < LARGEST_ENTRY).all(axis=1)  # false for NaN, which also stands for null
    return np.floor(entries[usable] * SCALE).astype(np.int64), fitting[usable]


def _spectrum_batches(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    known, total = Spectrum.empty(size), np.zeros(size, np.int64)
    for batch in batches:
        entries, _ = _matrix(batch.column(1), size)
        if len(entries):
            total += entries.sum(axis=0)
            known = add_rows(known, entries.astype(np.float64))
    if known.rows:
        yield _spectrum_row(TaskContext.get().partitionId(), total, known)


def _spectrum_row(task: int, total: np.ndarray, known: Spectrum) -> pa.RecordBatch:
    columns = [task, known.rows, total.tolist(), known.mean.tolist(), known.values.tolist(), known.basis.ravel().tolist()]
    types = [pa.int64(), pa.int64(), pa.list_(pa.int64()), *[pa.list_(pa.float64())] * 3]
    return pa.RecordBatch.from_arrays([pa.array([c], t) for c, t in zip(columns, types)],
                                      names=["task", "rows", "total", "mean", "values", "basis"])


def _read_spectra(spectra: pa.Table) -> Iterator[tuple[np.ndarray, Spectrum]]:
    for row in spectra.to_pylist():
        size = len(row["total"])
        yield np.array(row["total"]), Spectrum(row["rows"], np.array(row["mean"]), np.array(row["values"]), np.array(row["basis"]).reshape(size, size))


def _merge_spectra(spectra: pa.Table) -> pa.Table:
    (total, known), *others = _read_spectra(spectra.sort_by("task"))
    for more, other in others:
        total, known = total + more, merge(known, other)
    return pa.Table.from_batches([_spectrum_row(spectra["task"][0].as_py(), total, known)])


def _product_batches(batches: Iterator[pa.RecordBatch], rows: int, total: np.ndarray, basis: np.ndarray) -> Iterator[pa.RecordBatch]:
    products = np.zeros((len(total), len(total)))
    for batch in batches:
        entries, _ = _matrix(batch.column(1), len(total))
        projected = (entries * rows - total) / rows @ basis
        products += projected.T @ projected
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(products.size)), pa.array(products.ravel())], names=["place", "product"])


def _covariance(vectors: DataFrame, rows: int, total: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Covariance of all vectors in the coordinates of ``basis``."""
    products = vectors.mapInArrow(partial(_product_batches, rows=rows, total=total, basis=basis), "place bigint, product double")
    summed = products.groupBy("place").agg(F.sum("product").alias("product")).toPandas()
    flat = np.zeros(len(total) ** 2)
    flat[summed["place"]] = summed["product"] / rows
    return flat.reshape(len(total), -1)


def _vectors(embeddings: DataFrame) -> DataFrame:
    return embeddings.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>"))


def fit_whitening(embeddings: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit to all usable rows of ``embeddings``; None if there are none.

    Usable vectors have the commonest length (the greatest of several) and only finite entries
    below 2^40.  Only one spectrum and two covariances, whose sizes depend on that length
    alone, come to the driver.
    """
    vectors = _vectors(embeddings)
    lengths = (vectors.where("size(embedding) > 0").groupBy(F.size("embedding").alias("size")).count()
               .orderBy(F.desc("count"), F.desc("size")).first())
    if lengths is None:
        return None
    spectra = checkpointed(vectors.mapInArrow(partial(_spectrum_batches, size=lengths["size"]), SPECTRUM))
    tasks = (spectra.agg(F.max("task")).first()[0] or 0) + 1
    while tasks > 1:
        spectra = (spectra.withColumn("task", F.expr(f"task div {FAN_IN}")).groupBy("task").applyInArrow(_merge_spectra, SPECTRUM))
        tasks = -(-tasks // FAN_IN)
    merged = spectra.toArrow()
    if not merged.num_rows:
        return None
    [(total, known)] = _read_spectra(merged)
    # Rayleigh-Ritz: solve the problem that all vectors pose within the basis, then look at it again.
    _, turn = np.linalg.eigh(_covariance(vectors, known.rows, total, known.basis))
    basis = known.basis @ turn[:, ::-1]
    covariance = _covariance(vectors, known.rows, total, basis)
    variances = np.diag(covariance)
    kept = np.flatnonzero(variances > NO_VARIANCE * variances.max())[:components]
    deviations = np.sqrt(variances[kept])
    white = covariance[np.ix_(kept, kept)] / np.outer(deviations, deviations)
    error = np.abs(white - np.eye(len(kept))).max(initial=0.0)
    return Whitening(known.rows, total, basis[:, kept], variances[kept], variances[kept] / variances.sum(), float(error))


def _whiten_batches(batches: Iterator[pa.RecordBatch], model: Whitening) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        entries, places = _matrix(batch.column(1), len(model.total))
        away = entries * model.rows - model.total
        white = away / model.rows @ (model.basis / np.sqrt(model.variances))
        squares = (away * away).sum(axis=1)
        too_large = (away.astype(np.float64) ** 2).sum(axis=1) >= 2.0 ** 63
        offsets = np.arange(len(white) + 1, dtype=np.int32) * white.shape[1]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(places)), pa.array(squares, mask=too_large),
             pa.ListArray.from_arrays(pa.array(offsets), pa.array(white.ravel()))],
            names=["vec_id", "deviation", "whitened"])


def whiten(embeddings: DataFrame, model: Whitening) -> DataFrame:
    """``(vec_id, deviation, whitened)`` of every usable row.

    ``whitened`` has one value for each component, with mean 0 and variance 1 over the rows
    that the model was fitted to.  ``deviation`` is the exact squared distance from their
    mean, in 64ths, times the square of their number; null if no long can hold it.
    """
    return _vectors(embeddings).mapInArrow(partial(_whiten_batches, model=model), "vec_id bigint, deviation bigint, whitened array<double>")


def whitening_report(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row for each usable vector and component, numbered from 1 by falling variance.

    Rows whose vector is null, empty, of an unusual length or not finite are left out; equal
    rows are whitened alike.  Components without variance are left out too, so a table of
    equal vectors gives no rows.
    """
    model = fit_whitening(embeddings, components)
    if model is None:
        return embeddings.sparkSession.createDataFrame(
            [], "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double")
    explained = F.array(*map(F.lit, model.explained.tolist()))
    return (whiten(embeddings, model).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "value"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.rows).cast("bigint").alias("n"), "deviation",
                    F.col("value").alias("whitened"), F.element_at(explained, F.col("place") + 1).alias("explained"),
                    F.lit(model.identity_error).alias("identity_error")))
