import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparktally.llm import whitening
from sparktally.llm.whitening import Spectrum, add_rows, merge, whitening_report

SCHEMA = "vec_id bigint, embedding array<float>, component int, n string"


def scatter(rows):
    centred = rows - rows.mean(axis=0)
    return centred.T @ centred


@pytest.mark.parametrize("size", [1, 2, 9, 40])
@pytest.mark.parametrize("kind", ["plain", "whole numbers", "equal columns", "few rows", "equal rows", "far from zero"])
def test_spectra_equal_the_scatter(size, kind):
    rng = np.random.default_rng(size)
    rows = rng.normal(size=(200, size)) * np.linspace(1, 30, size)
    if kind == "whole numbers":
        rows = np.round(rows / 8)
    elif kind == "equal columns":
        rows[:, -1] = rows[:, 0]
    elif kind == "few rows":
        rows = rows[:12]
    elif kind == "equal rows":
        rows = np.repeat(np.round(rows[:1]), 12, axis=0)
    elif kind == "far from zero":
        rows = np.round(rows) + 1e6
    one, other = Spectrum.empty(size), Spectrum.empty(size)
    for at in range(0, len(rows) - 6, 30):
        one = add_rows(one, rows[at:min(at + 30, len(rows) - 6)])
    both = merge(one, add_rows(other, rows[-6:]))
    wanted = scatter(rows)
    scale = max(np.abs(wanted).max(), 1e-9)
    assert both.rows == len(rows) and np.allclose(both.mean, rows.mean(axis=0), rtol=1e-13, atol=1e-12)
    assert np.abs((both.basis * both.values) @ both.basis.T - wanted).max() < 1e-11 * scale
    assert np.abs(both.basis.T @ both.basis - np.eye(size)).max() < 1e-12


def vectors(count, size):
    rng = np.random.default_rng(8)
    mixed = rng.normal(size=(count, size)) @ rng.normal(size=(size, size)) / 3
    return {i: row for i, row in enumerate(mixed.astype(np.float32).tolist())}


@pytest.mark.parametrize("tasks", [1, 20])
def test_equals_a_direct_decomposition(spark, tasks):
    good = vectors(300, 40)
    odd = [None, [], [1.0], [math.nan] * 40, [0.5] * 39 + [math.inf], [0.5] * 39 + [None], [0.5] * 39 + [3e38]]
    rows = [(i, v, 1, "x") for i, v in good.items()] + [(1000 + i, v, 1, "x") for i, v in enumerate(odd)]
    found = whitening_report(spark.createDataFrame(rows, SCHEMA).repartition(tasks)).toPandas()
    x = np.floor(64 * np.array(list(good.values()), np.float64)).astype(np.int64) + 1_000_000
    total = x.sum(axis=0)
    centred = (300 * x - total) / 300
    values, basis = np.linalg.eigh(centred.T @ centred / 300)
    values, basis = values[::-1], basis[:, ::-1]
    assert len(found) == 300 * 32 and set(found["n"]) == {300}
    assert found["identity_error"].nunique() == 1 and found["identity_error"][0] < 1e-9
    wide = found.pivot(index="vec_id", columns="component", values="whitened")
    assert list(wide.index) == list(good) and list(wide.columns) == list(range(1, 33))
    wanted = centred @ basis[:, :32] / np.sqrt(values[:32])
    signs = np.sign((wide.to_numpy() * wanted).sum(axis=0))
    assert np.abs(wide.to_numpy() * signs - wanted).max() < 1e-9
    assert found.groupby("vec_id")["deviation"].first().tolist() == ((300 * x - total) ** 2).sum(axis=1).tolist()
    assert np.allclose(found.groupby("component")["explained"].first(), values[:32] / values.sum(), rtol=1e-10)


def test_tables_without_variance(spark):
    empty = spark.createDataFrame([], SCHEMA)
    unusable = spark.createDataFrame([(1, None, 1, ""), (2, [math.nan, 1.0], 1, "")], SCHEMA)
    equal = spark.createDataFrame([(i, [1.0, 2.0], 1, "") for i in range(5)], SCHEMA)
    for table in (empty, unusable, equal):
        assert whitening_report(table).collect() == []


def test_fewer_directions_than_entries(spark):
    found = whitening_report(spark.createDataFrame([(i, [float(i), 2.0 * i, 5.0], 1, "") for i in range(4)], SCHEMA)).toPandas()
    assert set(found["component"]) == {1} and np.isclose((found["whitened"] ** 2).mean(), 1) and np.isclose(found["explained"][0], 1)


def test_deviation_beyond_a_long_is_null(spark):
    rows = [(i, [1e9 * i, 1.0], 1, "") for i in range(3)]
    assert whitening_report(spark.createDataFrame(rows, SCHEMA)).where(F.col("deviation").isNull()).count() == 2
