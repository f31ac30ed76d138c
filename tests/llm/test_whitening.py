"""Whitening against a full eigendecomposition."""

from __future__ import annotations

import math

import numpy as np
import pytest

from aerotrace.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, x string, n long"


def check(rows: list, got: list, count: int) -> None:
    good = [(i, v) for i, v, _, _ in rows if v and len(v) == len(rows[0][1])
            and all(c is not None and math.isfinite(c) for c in v)]
    x = np.array([[math.floor(1024 * float(np.float32(c))) + 100_000 for c in v] for _, v in good])
    z = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(z.T @ z / len(z))
    values, axes = values[::-1][:count], axes[:, ::-1][:, :count]
    assert len(got) == len(good) * len(values)
    sums = [int(s) for s in x.sum(axis=0)]
    far = {i: sum((len(x) * int(c) - s) ** 2 for c, s in zip(row, sums)) for (i, _), row in zip(good, x)}
    expected = {i: row for (i, _), row in zip(good, z @ axes / np.sqrt(values))}
    found = {}
    for r in got:
        assert (r.n, r.deviation) == (len(x), far[r.vec_id])
        assert r.explained == pytest.approx(values[r.component - 1] / (z ** 2).sum() * len(z), rel=1e-9)
        assert r.identity_error < 1e-9
        found.setdefault(r.component, []).append((r.whitened, expected[r.vec_id][r.component - 1]))
    for pairs in found.values():
        a, b = np.array(pairs).T
        assert np.allclose(a, b * np.sign(a @ b), atol=1e-8)


@pytest.mark.parametrize("width, count", [(2, 8), (9, 2), (64, 8)])
def test_equals_the_full_decomposition(spark, width, count):
    rng = np.random.default_rng(width)
    rows = [(i, [float(c) for c in v], None, 1) for i, v in enumerate(rng.normal(size=(900, width)) @ rng.normal(size=(width, width)))]
    rows += [(2000, None, "", None), (2001, [], "", None), (2002, [None] * width, "", None),
             (2003, [float("nan")] * width, "", None), (2004, [float("inf")] * width, "", None),
             (2005, [1.0] * (width + 1), "", None), (5, rows[5][1], "", None)]
    got = whitening.whitened(spark.createDataFrame(rows, SCHEMA), count).collect()
    check(rows, got, min(count, width))


def test_near_ties_are_certified():
    rng = np.random.default_rng(4)
    axes, _ = np.linalg.qr(rng.normal(size=(200, 200)))
    values = np.concatenate((np.linspace(10.1, 10, 20), np.linspace(9, 1, 180)))
    passes = []

    def product(block):
        passes.append(1)
        return axes @ (values[:, None] * (axes.T @ block))
    found, vectors, residuals = whitening.main_axes(product, 200, 8)
    assert np.allclose(found, values[:8], rtol=1e-12)
    assert residuals.max() < 1e-10 and np.allclose(np.abs(np.diag(vectors.T @ axes[:, :8])), 1)
    assert len(passes) < 200


def test_axes_without_variance_and_empty_table(spark):
    line = spark.createDataFrame([(i, [float(i), 2.0 * i, 5.0], "", 1) for i in range(50)], SCHEMA)
    got = whitening.whitened(line).collect()
    assert {r.component for r in got} == {1} and len(got) == 50
    assert whitening.whitened(line.where("vec_id = 3")).count() == 0
    assert whitening.whitened(line.limit(0)).count() == 0


def test_deviations_beyond_64_bits():
    fitted = whitening.Whitening(10 ** 9, np.array([10 ** 14, 0]), np.zeros((2, 0)), np.zeros(0), 0.0)
    got = whitening._deviations(np.array([[0, 5], [100_000, 0]]), fitted).to_pylist()
    assert [int(v) for v in got] == [10 ** 28 + 25 * 10 ** 18, 0]
