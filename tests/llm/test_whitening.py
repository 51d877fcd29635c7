"""Whitened embeddings against a covariance computed in one piece."""

from __future__ import annotations

import numpy as np
import pytest

from voltgrid.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<double>, n int"


def vectors_of(spark, vectors):
    """Vectors with a column whose name clashes with a result's."""
    return spark.createDataFrame([(i, None if v is None else list(map(lambda c: None if c is None else float(c), v)), 5) for i, v in enumerate(vectors)], SCHEMA)


@pytest.mark.parametrize("weighted", [True, False])
def test_whitening_matches_one_covariance(spark, weighted):
    rng = np.random.default_rng(3)
    some = rng.normal(size=(90, 6)) @ rng.normal(size=(6, 6))
    vectors = [*some, *([some[0]] * 40), None, [], [1, None, 0, 0, 0, 0], [float("nan")] * 6, [float("inf")] * 6, [1e300] * 6, [1, 2]]
    found = {r["vec_id"]: r for r in whiten(vectors_of(spark, vectors), offset=1_000_000, components=4, weighted=weighted).collect()}
    assert sorted(found) == list(range(130))
    x = np.floor(64 * np.array(vectors[:130])).astype(int) + 1_000_000
    fit = x if weighted else np.unique(x, axis=0)
    values, axes = np.linalg.eigh(np.cov((fit - fit.mean(axis=0)).T, bias=True))
    want = (x - fit.mean(axis=0)) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    got = np.array([found[i]["whitened"] for i in range(130)])
    assert np.allclose(got * np.sign((got * want).sum(axis=0)), want, atol=1e-9)
    sums = [int(s) for s in fit.sum(axis=0)]
    for i in range(130):
        assert found[i]["deviation"] == sum((len(fit) * int(c) - s) ** 2 for c, s in zip(x[i], sums))
    assert np.allclose(found[0]["explained"], values[::-1][:4] / values.sum())
    assert found[0]["n"] == len(fit) and found[0]["identity_error"] < 1e-9


def test_vectors_without_variance(spark):
    assert whiten(vectors_of(spark, [])).count() == 0
    same = whiten(vectors_of(spark, [[1, 2]] * 3)).collect()
    assert [(r["n"], r["deviation"], r["whitened"], r["explained"]) for r in same] == [(3, 0, [], [])] * 3
    line = whiten(vectors_of(spark, [[1, 2], [2, 4], [3, 6]])).collect()
    assert all(len(r["whitened"]) == 1 and abs(r["explained"][0] - 1) < 1e-9 for r in line)
