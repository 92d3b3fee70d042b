"""Principal components against NumPy's singular values on small made-up samples."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from rnalake.operators import components
from rnalake.operators.components import principal_components


def found(spark, x, k):
    rows = [(f"s{i:03}", row.tolist()) for i, row in enumerate(x)]
    scores, weights = principal_components(spark.createDataFrame(rows, "id string, features array<double>"), k)
    columns, shares = defaultdict(dict), {}
    for r in scores.collect():
        columns[r.component][r.id] = r.score
        shares[r.component] = r.share
    table = np.array([[columns[c][i] for c in sorted(columns)] for i, _ in rows])
    return table, np.array([shares[c] for c in sorted(shares)]), weights.orderBy("position").collect()


@pytest.mark.parametrize("samples, positions, k", [(300, 60, 5), (12, 80, 20), (40, 3, 10)])
def test_components_equal_singular_values(spark, samples, positions, k):
    rng = np.random.default_rng(samples)
    x = rng.normal(size=(samples, positions)) * 0.8 ** np.arange(positions) + rng.normal(size=positions)
    table, shares, weights = found(spark, x, k)
    centred = x - x.mean(axis=0)
    _, s, vt = np.linalg.svd(centred, full_matrices=False)
    expected = s ** 2 / (s ** 2).sum()
    count = min(k, int((expected >= 1e-9).sum()))
    assert shares == pytest.approx(expected[:count], rel=1e-6)
    for c in range(count):
        true = centred @ vt[c]
        assert table[:, c] * np.sign(table[:, c] @ true) == pytest.approx(true, abs=1e-3 * np.abs(true).max())
    assert np.array([w.mean for w in weights]) == pytest.approx(x.mean(axis=0))
    assert centred @ np.array([w.weights for w in weights]) == pytest.approx(table, abs=1e-9)


def test_search_goes_on_from_its_best_directions(spark, monkeypatch):
    monkeypatch.setattr(components, "WIDEST", 0)
    x = np.random.default_rng(1).normal(size=(200, 90)) * 0.95 ** np.arange(90)
    s = np.linalg.svd(x - x.mean(axis=0), compute_uv=False)
    assert found(spark, x, 4)[1] == pytest.approx((s ** 2 / (s ** 2).sum())[:4], rel=1e-6)


def test_samples_that_do_not_vary_have_no_components(spark):
    for n in (0, 1, 4):
        frame = spark.createDataFrame([(f"s{i}", [1.5, 2.5]) for i in range(n)], "id string, features array<double>")
        assert principal_components(frame)[0].count() == 0
