"""Whitening and its solver, against eigenvalues from LAPACK and exact sums."""

from __future__ import annotations

import random

import numpy as np
import pytest

from layerline.llm.whitening import (
    bidiagonalise,
    principal_directions,
    squared_singular_values,
    triangular_factor,
    whiten_vectors,
    whole_vectors,
)


def _matrices():
    draw = np.random.default_rng(14)
    yield "random", draw.normal(size=(40, 12))
    yield "graded", draw.normal(size=(40, 12)) * 10.0 ** -np.arange(12)
    yield "equal values", np.linalg.qr(draw.normal(size=(12, 12)))[0] * 3
    yield "two clusters", np.linalg.qr(draw.normal(size=(12, 12)))[0] * np.repeat([5, 1 + 1e-13], 6)
    yield "few directions", draw.normal(size=(40, 3)) @ draw.normal(size=(3, 12))
    yield "diagonal", np.diag([3.0, 0, 2, 2, 1, 0])
    yield "zero", np.zeros((5, 5))
    yield "one column", draw.normal(size=(9, 1))
    yield "wide", draw.normal(size=(300, 128))


@pytest.mark.parametrize("name, matrix", list(_matrices()))
def test_directions_are_eigenvectors(name, matrix):
    factor = np.linalg.qr(matrix, mode="r")
    expected = np.linalg.svd(matrix, compute_uv=False) ** 2
    scale = expected.max(initial=0)
    diagonal, upper, right = bidiagonalise(factor)
    assert np.allclose(right @ right.T, np.eye(len(right)), atol=1e-13)
    assert np.allclose(squared_singular_values(diagonal, upper), expected, rtol=1e-10, atol=1e-13 * scale)
    values, vectors = principal_directions(factor, 8)
    assert len(values) == min(8, (np.sqrt(expected) > 1e-12 * np.sqrt(scale)).sum())
    assert np.allclose(vectors @ vectors.T, np.eye(len(values)), atol=1e-12)
    assert np.abs(vectors @ (matrix.T @ matrix) - values[:, None] * vectors).max(initial=0) <= 1e-12 * scale


def test_singular_values_of_very_different_sizes():
    diagonal, upper = 10.0 ** -np.arange(0, 60, 6), 10.0 ** -np.arange(1, 55, 6)
    exact = squared_singular_values(diagonal, upper)
    assert np.isclose(np.prod(np.sqrt(exact) * 10.0 ** np.arange(0, 60, 6)), 1, rtol=1e-12)


@pytest.fixture(scope="module")
def vectors():
    """Vectors made up for the test, with odd rows."""
    draw = np.random.default_rng(15)
    rows = [(n, [float(x) for x in row]) for n, row in enumerate(draw.normal(size=(400, 10)) @ draw.normal(size=(10, 10)))]
    odd = [(400, None), (401, [1.0, None] * 5), (402, [float("nan")] * 10), (403, [float("inf")] * 10), (3, rows[3][1]), (None, rows[7][1])]
    return rows + odd, rows + odd[4:]


def test_whitened_components(spark, vectors):
    given, used = vectors
    frame = spark.createDataFrame([(*row, 1) for row in given], "vec_id long, embedding array<float>, n int").repartition(40)
    got = whiten_vectors(whole_vectors(frame)).collect()
    x = np.floor(1024 * np.array([row for _, row in used], dtype=np.float32).astype(float)).astype(np.int64) + 100_000
    centred = x - x.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(x))
    values, directions = values[::-1][:8], directions[:, ::-1][:, :8]
    expected = centred @ directions / np.sqrt(values)
    deviations = [sum(int(v) ** 2 for v in row) for row in x * len(x) - x.sum(axis=0)]
    places = {}
    for place, (vec_id, _) in enumerate(used):
        places[vec_id] = place
    assert len(got) == 8 * len(used)
    signs = {r["component"]: np.sign(r["whitened"] * expected[0, r["component"] - 1]) for r in got if r["vec_id"] == 0}
    for row in got:
        place, number = places[row["vec_id"]], row["component"] - 1
        assert row["n"] == len(used) and row["deviation"] == deviations[place] and row["identity_error"] < 1e-10
        assert row["whitened"] * signs[row["component"]] == pytest.approx(expected[place, number], abs=1e-9)
        assert row["explained"] == pytest.approx(values[number] / np.trace(centred.T @ centred / len(x)), rel=1e-10)


def test_factors_of_many_parts_meet(spark):
    random.seed(16)
    rows = [(n, [random.randrange(1000) for _ in range(4)]) for n in range(300)]
    x = np.array([row for _, row in rows])
    frame = spark.createDataFrame(rows, "vec_id long, vector array<long>").repartition(290)
    factor = triangular_factor(frame, x.sum(axis=0).tolist(), 300, 0)
    centred = x - x.mean(axis=0)
    assert factor.shape == (4, 4) and np.allclose(factor.T @ factor, centred.T @ centred)


@pytest.mark.parametrize("rows, kept", [([], 0), ([(1, [1, 2])], 0), ([(1, [1, 2]), (2, [1, 2])], 0), ([(1, []), (2, [])], 0),
                                        ([(1, [1, 2]), (2, [1, 3])], 2), ([(1, [5]), (2, [5, 9, 1 << 40])], 2)])
def test_vectors_without_spread_and_of_unequal_length(spark, rows, kept):
    out = whiten_vectors(spark.createDataFrame(rows, "vec_id long, vector array<long>"), fill=0).collect()
    assert len(out) == kept and all(abs(r["whitened"]) == pytest.approx(1) and r["component"] == 1 for r in out)
