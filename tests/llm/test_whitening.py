"""Whitening against a covariance computed at once from all vectors."""

from __future__ import annotations

import numpy as np
import pytest

from svcwatch.llm.whitening import covariance, squares, whiten, whiten_embeddings_job

ROW = "vec_id long, embedding array<float>, components string, x int"


def test_whole_table_matches_numpy(spark, odd):
    rows = whiten_embeddings_job(spark, odd).collect()
    table = spark.read.parquet(f"{odd}/embeddings.parquet").collect()
    good = {r.vec_id: np.floor(np.array(r.embedding, np.float64) * 256) for r in table if r.embedding is not None and all(c is not None and np.isfinite(c) for c in r.embedding)}
    fit = np.array(sorted({tuple(v) for v in good.values()}))
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert len(rows) == 4 * len(good) and {r.n for r in rows} == {len(fit)}
    for r in rows:
        v = vectors[:, -r.component]
        want = (good[r.vec_id] - fit.mean(axis=0)) @ v / np.sqrt(values[-r.component])
        assert abs(r.whitened) == pytest.approx(abs(want), abs=1e-6)
        assert r.explained == pytest.approx(values[-r.component] / values.sum(), rel=1e-9)
        assert r.deviation == sum((len(fit) * int(a) - int(b)) ** 2 for a, b in zip(good[r.vec_id], fit.sum(axis=0)))
        assert r.identity_error < 1e-9


def test_large_entries_stay_exact():
    x = np.array([[10**12, -(10**12)], [10**12 + 3, 5], [7, 10**12]], np.int64)
    centre = [int(c) for c in x.astype(object).sum(axis=0) // 3]
    got = covariance(3, [int(c) for c in x.astype(object).sum(axis=0)], dict(enumerate(squares(x, np.array(centre)))), centre)
    np.testing.assert_allclose(got, np.cov(x.astype(float).T, bias=True), rtol=1e-12)


def test_odd_rows(spark):
    nan = float("nan")
    rows = [(1, [0.5, 1.0], "a", 1), (1, [0.5, 1.0], "a", 1), (2, [0.0, 1.0], None, None), (3, None, "", 0), (4, [nan, 1.0], "", 0), (5, [None, 1.0], "", 0), (6, [1.0], "", 0), (7, [], "", 0)]
    found, model, error = whiten(spark.createDataFrame(rows, ROW))
    assert sorted(r.vec_id for r in found.collect()) == [1, 1, 2] and model.n == 2 and error < 1e-9
    first = found.where("vec_id = 2").first()
    # One direction holds all variance, the other none.
    assert abs(first.components[0].whitened) == pytest.approx(1.0) and first.components[1].whitened is None
    nothing, model, _ = whiten(spark.createDataFrame([], ROW))
    assert nothing.count() == 0 and model.n == 0
    same, model, error = whiten(spark.createDataFrame(rows[:2], ROW))
    assert [c.whitened for r in same.collect() for c in r.components] == [None] * 4 and error == 0.0
