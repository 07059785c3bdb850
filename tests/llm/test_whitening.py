"""Whitening against a dense eigensolver; all vectors are made up for the test."""

import numpy as np
import pytest

from vitrine.llm import whitening

RNG = np.random.default_rng(3)


@pytest.mark.parametrize("size, n", [(1, 4), (3, 50), (8, 200), (24, 400)])
def test_updates_keep_the_spectrum(size, n):
    vectors = np.floor(RNG.normal(size=(n, size)) * RNG.uniform(0.1, 30, size)) + 1e6
    vectors[n // 2 : n // 2 + n // 5] = vectors[0]
    if size > 3:  # equal and constant entries leave directions without variance
        vectors[:, 2], vectors[:, 3] = vectors[:, 1], 1e6
    halves = [whitening.Spectrum(size) for _ in range(2)]
    for spectrum, part in zip(halves, np.array_split(vectors, 2)):
        for vector in part:
            spectrum.add(vector)
    halves[0].merge(halves[1])
    centred = vectors - vectors.mean(axis=0)
    scatter, found = centred.T @ centred, halves[0]
    rebuilt = found.directions * found.variances @ found.directions.T
    assert found.n == n and np.abs(rebuilt - scatter).max() <= 1e-9 * np.abs(scatter).max()
    assert np.abs(found.directions.T @ found.directions - np.eye(size)).max() < 1e-12


def test_whitened_vectors(spark, monkeypatch):
    monkeypatch.setattr(whitening, "FAN_IN", 2)
    good = RNG.normal(size=(120, 6)) @ np.diag([3, 2, 1, 0.5, 0.3, 0]) + 1
    rows = [(i, vector.tolist(), "clash") for i, vector in enumerate(good)]
    odd = [None, [], [1.0], [None] * 6, [float("nan")] * 6, [float("inf"), *[0.0] * 5]]
    rows += [(200 + i, vector, None) for i, vector in enumerate(odd)] + [(None, rows[0][1], None), rows[1]]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, component string").repartition(5)
    got = whitening.whiten(table).toPandas()
    x = np.floor(64 * np.array([*good, good[0], good[1]])) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    expected = (centred @ directions[:, :0:-1] / np.sqrt(values[:0:-1]))[:120]
    assert len(got) == 5 * n and set(got.n) == {n} and got.identity_error.max() < 1e-9
    by_row = got[got.vec_id.notna()].groupby(["vec_id", "component"]).first()
    whitened = by_row.whitened.to_numpy().reshape(120, 5)
    assert np.abs(whitened * np.sign((whitened * expected).sum(axis=0)) - expected).max() < 1e-9
    assert np.allclose(by_row.explained.to_numpy()[:5], values[:0:-1] / values.sum())
    exact = [sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, sums)) for row in x[:120]]
    assert by_row.deviation.to_numpy().reshape(120, 5)[:, 0].tolist() == exact


def test_nothing_varies(spark):
    schema = "vec_id bigint, embedding array<float>"
    for rows in ([], [(1, None)], [(1, [])], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])], [(1, [3e38])]):
        assert whitening.whiten(spark.createDataFrame(rows, schema)).count() == 0
