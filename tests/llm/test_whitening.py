"""Whitened vectors against numpy on the same rows."""

import numpy as np
import pytest

from dealloom.llm import whitening
from dealloom.llm.whitening import whitened_vectors


def vectors(rows, width, seed=0):
    rng = np.random.default_rng(seed)
    return rng.normal(size=(rows, width)) @ rng.normal(size=(width, width))


@pytest.mark.parametrize("block", [12, 1 << 20])
def test_same_as_numpy(spark, monkeypatch, block):
    monkeypatch.setattr(whitening, "BLOCK_ENTRIES", block)
    own = np.floor(vectors(40, 6) * 64).astype(int) + 1_000_000
    own[7] = own[3]
    df = spark.createDataFrame([(i, [int(x) for x in v], "kept") for i, v in enumerate(own)], "id long, v array<long>, index string")
    got, fit = whitened_vectors(df, "id", "v", components=4)
    distinct = np.unique(own, axis=0)
    assert (fit.fitted, fit.sums) == (39, distinct.sum(axis=0).tolist()) and fit.identity_error < 1e-9
    centred = distinct - distinct.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / 39)
    want = (own - distinct.mean(axis=0)) @ directions[:, :1:-1] / np.sqrt(values[:1:-1])
    rows = sorted(got.collect())
    assert [r.id for r in rows] == list(range(40)) and {r["index"] for r in rows} == {"kept"}
    assert np.allclose(np.abs([r.whitened for r in rows]), np.abs(want), atol=1e-7)
    assert np.allclose(fit.explained, values[:1:-1] / values.sum())


def test_odd_vectors(spark):
    good = [[float(x) for x in v] for v in vectors(5, 3)]
    odd = [None, [1.0, None, 2.0], [1.0, float("nan"), 2.0], [float("inf"), 0.0, 0.0], [1.0], []]
    df = spark.createDataFrame(list(enumerate(good + odd + good)) + [(None, good[0])], "id long, v array<double>")
    got, fit = whitened_vectors(df, "id", "v")
    rows = got.collect()
    assert fit.fitted == 5 and fit.identity_error < 1e-9
    assert sorted(-1 if r.id is None else r.id for r in rows) == [-1, *range(5), *range(11, 16)]
    assert all(len(r.whitened) == 3 for r in rows)


def test_vectors_that_vary_in_few_directions(spark):
    line = spark.createDataFrame([(i, [float(i), 2.0 * i, 5.0]) for i in range(4)], "id long, v array<double>")
    got, fit = whitened_vectors(line, "id", "v")
    assert fit.explained == pytest.approx([1.0])
    assert np.std([r.whitened[0] for r in got.collect()]) == pytest.approx(1.0)
    same, fit = whitened_vectors(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "id long, v array<double>"), "id", "v")
    assert [r.whitened for r in same.collect()] == [[], []] and fit.fitted == 1
    none, fit = whitened_vectors(line.limit(0), "id", "v")
    assert none.count() == 0 and none.columns == ["id", "v", "whitened"] and fit.fitted == 0
