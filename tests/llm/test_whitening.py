"""Whitened embeddings against numpy over the same vectors."""

from __future__ import annotations

import numpy as np

from cabgrid.llm.whitening import whiten

VECTORS = "vec_id long, embedding array<float>, x string"


def test_agrees_with_a_direct_solution(spark):
    """A third of the rows are copies; null, non-finite, short and empty vectors take no part."""
    draw = np.random.default_rng(3)
    vectors = (draw.standard_normal((300, 10)) * np.arange(1, 11)).astype(np.float32)
    vectors[200:] = vectors[7]
    rows = [(i, v.tolist(), "y") for i, v in enumerate(vectors)] + [(5, vectors[5].tolist(), "y")]
    odd = [(900, None, "y"), (901, [1.0, None] * 5, "y"), (902, [float("inf")] * 10, "y"), (903, [1.0], "y"), (904, [], "y")]
    got = whiten(spark.createDataFrame(rows + odd, VECTORS).repartition(4)).collect()
    x = np.floor(1024 * np.array([v for _, v, _ in rows], np.float64)).astype(np.int64) + 100_000
    n, sums = len(x), x.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(x.T.astype(float), bias=True))
    order = np.argsort(-values)[:8]
    want = (x - sums / n) @ directions[:, order] / np.sqrt(values[order])
    found = {(r.vec_id, r.component): r for r in got}
    assert len(got) == 8 * n and set(found) == {(i, c) for i, _, _ in rows for c in range(1, 9)}
    signs = [np.sign(found[0, c].whitened * want[0, c - 1]) for c in range(1, 9)]
    for i in range(300):
        assert np.allclose([found[i, c].whitened for c in range(1, 9)], want[i] * signs, atol=1e-9)
        assert found[i, 1].deviation == int(((n * x[i] - sums) ** 2).sum())
    assert np.allclose([found[0, c].explained for c in range(1, 9)], values[order] / values.sum())
    assert {r.n for r in got} == {n} and max(r.identity_error for r in got) < 1e-9


def test_fewer_directions_and_empty_tables(spark):
    line = spark.createDataFrame([(i, [float(i), 2.0 * i, 1.0], "") for i in range(20)], VECTORS)
    assert {r.component for r in whiten(line).collect()} == {1}
    same = spark.createDataFrame([(i, [1.0, 2.0], "") for i in range(5)], VECTORS)
    assert whiten(same).count() == whiten(same.limit(0)).count() == 0


def test_deviations_beyond_a_long_are_null(spark):
    far = spark.createDataFrame([(i, [i * 1e9, float(i % 7)], "") for i in range(100)], VECTORS)
    assert {r.deviation for r in whiten(far).where("vec_id IN (0, 99)").collect()} == {None}
