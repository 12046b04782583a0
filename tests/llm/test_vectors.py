"""Whitening and nearest neighbours of vectors against direct computations."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tunecast.llm import nearest, queries, spectrum, whitening


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return str(data_dir / request.param)


def finite(vector):
    return vector is not None and all(c is not None and np.isfinite(c) for c in vector)


def test_counts_match_the_eigenvalues():
    rng = np.random.default_rng(5)
    for size in (1, 2, 3, 17, 40):
        matrix = rng.standard_normal((size, size))
        matrix = matrix + matrix.T
        values = np.linalg.eigvalsh(matrix)
        for shift in [*rng.uniform(-5, 5, 8), 0.0]:
            assert spectrum.count_above(matrix, shift) == (values > shift).sum()
    assert spectrum.count_above(np.array([[0.0, 1.0], [1.0, 0.0]]), 0.0) == 1


@pytest.mark.parametrize("values", [[3.0] * 6, [5.0, 5, 5, 2, 2, 1, 0, 0], [1.0, 1 - 1e-15, 1 - 1e-12, 0.5], [0.0, 0.0], [1e9, 1.0, 1e-3]])
def test_equal_and_close_eigenvalues(values):
    rng = np.random.default_rng(3)
    turn = np.linalg.qr(rng.standard_normal((len(values), len(values))))[0]
    matrix = turn @ np.diag(values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = spectrum.leading_eigenpairs(matrix, 5)
    wanted = [v for v in values if v > 0][:5]
    assert np.allclose(found, wanted, rtol=1e-12, atol=1e-13 * max(values))
    assert np.allclose(vectors @ vectors.T, np.eye(len(found)), atol=1e-12)
    assert np.allclose(matrix @ vectors.T, vectors.T * found, atol=1e-13 * max(1.0, max(values)))


def test_whitening_matches_a_full_decomposition(spark, folder):
    stored = spark.read.parquet(f"{folder}/embeddings.parquet").collect()
    rows = [(r.vec_id, np.floor(64 * np.array(r.embedding, float)).astype(np.int64) + 1_000_000) for r in stored if finite(r.embedding)]
    different = np.unique(np.array([x for _, x in rows]), axis=0)
    n, sums = len(different), different.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov((different - sums / n).T, bias=True))
    values, axes = values[::-1][:16], axes[:, ::-1][:, :16]
    got = queries.embedding_whitening(spark, folder).collect()
    assert len(got) == 16 * len(rows)
    table = {}
    for r in got:
        table.setdefault((r.vec_id, r.deviation), {})[r.component] = r
    signs = None
    for vec_id, x in rows:
        found = table[vec_id, int(((n * x - sums) ** 2).sum())]
        want = (x - sums / n) @ axes / np.sqrt(values)
        have = np.array([found[k].whitened for k in range(1, 17)])
        signs = np.sign(want * have) if signs is None else signs
        assert np.allclose(have * signs, want, atol=1e-8)
    assert {r.n for r in got} == {n} and max(r.identity_error for r in got) < 1e-9
    assert np.allclose([found[k].explained for k in range(1, 17)], values / np.cov(different.T, bias=True).trace())


def test_whitening_of_odd_vectors(spark):
    rows = [(1, [1.0, 0.0], "x"), (1, [1.0, 0.0], "x"), (2, [0.0, 1.0], None), (3, None, "x"), (4, [None, 1.0], "x"), (5, [float("nan"), 1.0], "x"),
            (6, [float("inf"), 1.0], "x"), (7, [1.0], "x"), (8, [], "x"), (9, [1e300, 0.0], "x"), (10, [1.0, 1.0], "x")]
    df = whitening.on_grid(spark.createDataFrame(rows, "id long, v array<double>, whitened string"), "v", 64, 1_000_000)
    model = whitening.fit(df, "v", 16)
    assert model.rows == 3 and len(model.axes) == 2
    found = whitening.whiten(df, "v", model)
    assert found.columns == ["id", "whitened", "deviation"]
    assert sorted(r.id for r in found.collect()) == [1, 1, 2, 10]
    one = df.where("id = 1")
    assert [r.whitened for r in whitening.whiten(one, "v", whitening.fit(one, "v", 16)).collect()] == [[], []]
    none = df.where("id = 0")
    assert whitening.fit(none, "v", 16) is None and whitening.whiten(none, "v", None).count() == 0


def test_deviations_beyond_64_bits_are_null():
    model = whitening.Whitening(2, (0,), np.eye(1), np.ones(1), 1.0, 0.0)
    assert model.deviations(np.array([[3], [2**31], [2**32]])) == [36, None, None]
    assert model.deviations(np.array([[10**9]])) == [4 * 10**18]


def brute_force(rows, asks, count):
    usable = [(i, np.array(v, float)) for i, v in rows if i is not None and finite(v) and any(v)]
    out = []
    for q, x in usable:
        if asks(q):
            scores = sorted((-float((x * y).sum()), i) for i, y in usable if i != q)
            out += [(q, place, i, -s) for place, (s, i) in enumerate(scores[:count], 1)]
    return sorted(out)


def same_neighbours(got, want):
    assert [g[:3] for g in got] == [w[:3] for w in want]
    assert np.allclose([g[3] for g in got], [w[3] for w in want], rtol=1e-12, atol=1e-12)


def test_nearest_embeddings_equal_brute_force(spark, folder):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
    got = sorted((r.query_id, r.rank, r.vec_id, r.score) for r in queries.nearest_embeddings(spark, folder).collect())
    same_neighbours(got, brute_force(rows, lambda i: i % 20 == 0, 20))


def test_nearest_in_many_small_tiles(spark, monkeypatch):
    """Common vectors, close ones, very different sizes and ties, with several groups of queries and candidates."""
    for name, value in {"QUERY_BYTES": 2000, "FEWEST": 50, "SLICE": 16}.items():
        monkeypatch.setattr(nearest, name, value)
    rng = np.random.default_rng(2)
    base = rng.standard_normal((6, 5))
    vectors = [*base[rng.integers(0, 6, 200)] + rng.standard_normal((200, 5)) * 1e-4, *([base[0]] * 150), *(rng.standard_normal((50, 5)) * 1e6)]
    rows = [(i, [float(c) for c in v]) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 5), (902, [None] * 5), (903, [1.0])]
    df = spark.createDataFrame(rows, "key long, v array<double>").repartition(5)
    got = sorted(tuple(r) for r in nearest.nearest(df, "key", "v", F.col("key") % 3 == 0, 7).collect())
    same_neighbours(got, brute_force(rows[:-1], lambda i: i % 3 == 0, 7))


def test_nearest_of_few_rows(spark):
    df = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.5, 0.0]), (2, [0.5, 0.0])], "id long, vector array<float>")
    got = sorted(tuple(r) for r in nearest.nearest(df, "id", "vector", F.lit(True), 5).collect())
    assert got == [(1, 1, 2, 0.5), (1, 2, 2, 0.5), (2, 1, 1, 0.5)]
    assert nearest.nearest(df.where("id = 1"), "id", "vector", F.lit(True), 5).count() == 0
    assert nearest.nearest(df.where("id = 0"), "id", "vector", F.lit(True), 5).count() == 0
