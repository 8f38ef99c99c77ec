"""Whitening against numpy's eigendecomposition, on small made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from polarity.llm.whitening import Spectrum, fit_whitening, whiten

VECTORS = "vec_id long, x array<double>, whitened string, other string"


def scatter(rows: np.ndarray) -> np.ndarray:
    apart = rows - rows.mean(0)
    return apart.T @ apart


def spectrum(rows: np.ndarray) -> Spectrum:
    state = Spectrum(0.0, rows[0].copy())
    for row in rows:
        state.add(row)
    return state


@pytest.mark.parametrize("kind", ["plain", "copies", "flat", "few", "shifted", "axes"])
def test_updates_equal_a_full_decomposition(kind):
    rows = np.random.default_rng(1).normal(size=(300, 12)) * np.linspace(0.1, 3, 12)
    if kind == "copies":
        rows[50:250] = rows[0]
    if kind == "flat":
        rows[:, [2, 7]] = 5
    if kind == "few":
        rows = rows[:4]
    if kind == "shifted":
        rows += 1e6
    if kind == "axes":
        rows = np.concatenate([np.eye(12), -np.eye(12)])
    half = len(rows) // 2
    merged = spectrum(rows[:half])
    merged.merge(spectrum(rows[half:]))
    largest = np.linalg.eigvalsh(scatter(rows)).max()
    for state in (spectrum(rows), merged):
        assert np.allclose(state.basis.T @ state.basis, np.eye(12), atol=1e-12)
        rebuilt = state.basis * state.values @ state.basis.T
        assert np.abs(rebuilt - scatter(rows)).max() < 1e-9 * largest
        assert np.allclose(state.mean, rows.mean(0))


def test_whitened_vectors_are_uncorrelated(spark):
    rows = np.random.default_rng(2).normal(size=(500, 10)) @ np.random.default_rng(3).normal(size=(10, 10)) + 1e5
    rows[:, 4] = 1
    rows[100:300] = rows[100]
    table = [(at, row.tolist(), "x", "y") for at, row in enumerate(rows)]
    vectors = spark.createDataFrame([*table, table[0]], VECTORS).repartition(20)
    model = fit_whitening(vectors, "x", components=6)
    assert model.rows == 501 and len(model.values) == 6 and model.error < 1e-9
    result = whiten(vectors, "x", model)
    assert sorted(result.columns) == sorted(["vec_id", "x", "other", "whitened"])
    found = np.array([row.whitened for row in result.collect()])
    assert np.abs(np.cov(found.T, bias=True) - np.eye(6)).max() < 1e-8
    everything = np.linalg.eigvalsh(scatter(np.concatenate([rows, rows[:1]])))[::-1]
    assert np.allclose(model.explained, everything[:6] / everything.sum())


def test_directions_without_variance_are_left_out(spark):
    flat = spark.createDataFrame([(1, [2.0, 3.0], "x", "y")] * 3, VECTORS)
    model = fit_whitening(flat, "x")
    assert model.rows == 3 and not len(model.values)
    assert [row.whitened for row in whiten(flat, "x", model).collect()] == [[]] * 3
    line = spark.createDataFrame([(at, [float(at), 5.0], "x", "y") for at in range(4)], VECTORS)
    assert fit_whitening(line, "x").components.shape == (2, 1)
    assert fit_whitening(flat.limit(0), "x") is None
