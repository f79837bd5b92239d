"""Whitening against a direct computation with numpy."""

from __future__ import annotations

import numpy as np
import pytest

from ledgerline.llm import whitening


def _vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>")


@pytest.fixture(scope="module")
def many():
    rng = np.random.default_rng(3)
    mixed = rng.standard_normal((2500, 6)) @ rng.standard_normal((6, 6)) + 500.0
    return [(i, list(map(float, row))) for i, row in enumerate(mixed)]


def test_whitening_matches_direct_computation(spark, many):
    vectors = _vectors(spark, many).repartition(3)
    got = whitening.whiten(whitening.quantised(vectors), components=4).toPandas().sort_values(["vec_id", "component"])
    x = np.floor(64 * np.array([row for _, row in many])).astype(int)
    centred = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    want = (centred @ axes / np.sqrt(values))[:, ::-1][:, :4]
    white = got["whitened"].to_numpy().reshape(-1, 4)
    assert np.allclose(white * np.sign((white * want).sum(axis=0)), want, atol=1e-8)
    assert np.allclose(got["explained"][:4], values[::-1][:4] / values.sum())
    assert got["identity_error"].max() < 1e-9 and set(got["n"]) == {2500}
    exact = [sum((2500 * int(a) - int(s)) ** 2 for a, s in zip(row, x.sum(axis=0), strict=True)) for row in x]
    assert got["deviation"].tolist()[::4] == exact


def test_unusable_vectors_and_constant_directions(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [0.0, 1.0]), (1, [0.0, 1.0]), (2, [2.0, 1.0]), (None, [4.0, 1.0]), (3, None), (4, []), (5, [nan, 1.0]), (6, [inf, 1.0]), (7, [None, 1.0]), (8, [1.0])]
    got = whitening.whiten(whitening.quantised(_vectors(spark, rows))).collect()
    # The second component is the same everywhere, so only one direction is left.
    assert sorted((r.vec_id or 0, r.component) for r in got) == [(0, 1), (1, 1), (1, 1), (2, 1)]
    assert got[0].explained == pytest.approx(1) and got[0].identity_error < 1e-9


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [1.0, 2.0])], [(1, [1.0]), (2, [1.0])]])
def test_nothing_to_whiten(spark, rows):
    assert whitening.whiten(whitening.quantised(_vectors(spark, rows))).count() == 0
