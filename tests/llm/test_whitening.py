"""Whitened embeddings against plain numpy, and eigenvectors of matrices with close eigenvalues."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlake.llm import whitening


@pytest.mark.parametrize("values", [np.linspace(1, 2, 40), np.r_[1 + 1e-9 * np.arange(5), 2, 3],
                                    np.r_[1 + 1e-12 * np.arange(6), 3, 4], np.r_[np.zeros(4), np.full(4, 5.0)], np.zeros(3)])
def test_eigenvectors_of_close_eigenvalues(values):
    turn = np.linalg.qr(np.random.default_rng(1).normal(size=(len(values), len(values))))[0]
    matrix = (turn * values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = whitening.eigenvectors(matrix)
    assert np.allclose(found, np.sort(values)[::-1], atol=1e-14)
    assert np.abs(matrix.astype(np.longdouble) @ vectors - vectors * found).max() < 3e-15
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 3e-15


def test_whitened_values_equal_numpy(spark):
    chance = np.random.default_rng(3)
    good = (chance.normal(size=(300, 5)) @ chance.normal(size=(5, 5)) * 50 + 1e6).astype(int).tolist()
    good += good[:7]
    odd = [None, [], [1, 2], [1, 2, 3, 4, None], [2 ** 50, 1, 1, 1, 1]]
    rows = [(i % 250, v, "kept out") for i, v in enumerate(good + odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<long>, whitened string").repartition(5)
    found = whitening.whiten(table, components=3).collect()

    x, n = np.array(good, object), len(good)
    apart = n * x - x.sum(axis=0)
    centred = apart.astype(float) / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    expected = centred @ vectors[:, :-4:-1] / np.sqrt(values[:-4:-1])
    order = np.argsort((apart ** 2).sum(axis=1), kind="stable")
    found.sort(key=lambda r: r.deviation)
    assert [int(r.deviation) for r in found] == (apart ** 2).sum(axis=1)[order].tolist()
    assert np.allclose(np.abs([r.whitened for r in found]), np.abs(expected[order]), atol=1e-9)
    assert found[0].explained == pytest.approx((values / values.sum())[:-4:-1]) and found[0].identity_error < 1e-12


def test_sums_beyond_64_bits_are_exact(spark):
    x = [[2 ** 39, 0], [-2 ** 39, 5], [2 ** 39 - 1, 7]]
    found = whitening.whiten(spark.createDataFrame(list(enumerate(x)), "vec_id long, embedding array<long>")).collect()
    sums = [sum(c) for c in zip(*x)]
    assert {r.id: int(r.deviation) for r in found} == {
        i: sum((3 * c - s) ** 2 for c, s in zip(v, sums)) for i, v in enumerate(x)}


def test_vectors_without_variance_and_empty_tables(spark):
    schema = "vec_id long, embedding array<long>"
    same = whitening.whiten(spark.createDataFrame([(1, [4, 4]), (1, [4, 4])], schema)).collect()
    assert [(r.id, r.whitened, int(r.deviation), r.identity_error) for r in same] == [(1, [None, None], 0, None)] * 2
    assert whitening.whiten(spark.createDataFrame([], schema)).collect() == []
    assert whitening.whiten(spark.createDataFrame([(1, None)], schema)).collect() == []


def test_fixed_point(spark):
    row = spark.sql("select array(0.5D, -0.0001D, null, double('nan'), double('inf')) v")
    assert row.select(whitening.fixed_point(F.col("v"))).first()[0] == [512, -1, None, None, None]
