import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import vector_search
from strata.llm.eigen import leading_eigenpairs
from strata.llm.vector_search import search
from strata.llm.whitening import whiten

NAN = float("nan")


@pytest.fixture
def embeddings(spark):
    """Builds a table of vectors; its further columns clash with names used inside."""
    def build(rows):
        return spark.createDataFrame([(i, v, 0, "x") for i, v in rows],
                                     "vec_id bigint, embedding array<double>, row int, shard string").repartition(3)
    return build


def plain_search(rows, k, every, scale=256):
    held = [(i, [int(np.floor(scale * x)) for x in v]) for i, v in rows
            if v is not None and all(x is not None and np.isfinite(x) for x in v)]
    out = []
    for at, (query, asked) in enumerate(held):
        if query % every == 0:
            scores = sorted((-sum(a * b for a, b in zip(asked, v)), i) for n, (i, v) in enumerate(held) if n != at)
            out += [(query, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return sorted(out)


def random_rows(count, width, size=1.0, copies=0):
    values = np.random.default_rng(3).normal(size=(count, width)) * size
    values[:copies] = values[0]
    return [(i, v.tolist()) for i, v in enumerate(values)]


@pytest.mark.parametrize("size", [1.0, 1e4, 1e6])
def test_search_equals_comparing_all(embeddings, monkeypatch, size):
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 9)
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 20)
    monkeypatch.setattr(vector_search, "FAN_IN", 3)
    rows = random_rows(300, 8, size, copies=100)
    rows += [(301, None), (305, [1.0, None] + [0.0] * 6), (310, [NAN] * 8), (315, [float("inf")] * 8), (320, [2.0, -1.0]), (325, [])]
    found = search(embeddings(rows), F.col("vec_id") % 5 == 0, k=4)
    assert sorted(map(tuple, found.collect())) == plain_search(rows, 4, 5)


def test_scores_beyond_fast_numbers():
    asked, held = np.array([[1 << 30, 3]]), np.array([[1 << 30, 1], [1 << 30, 2], [-5, 1]])
    places, scores = vector_search.best_of_tile(asked, held, 2)
    assert sorted(zip(scores[0].tolist(), places[0].tolist())) == [((1 << 60) + 3, 0), ((1 << 60) + 6, 1)]


def test_search_small_tables(embeddings):
    repeated = [(0, [1.0]), (0, [1.0]), (3, [2.0])]
    assert sorted(map(tuple, search(embeddings(repeated), F.col("vec_id") == 0, k=5, scale=1).collect())) == [
        (0, 1, 3, 2), (0, 1, 3, 2), (0, 2, 0, 1), (0, 2, 0, 1)]
    assert search(embeddings([(0, [1.0])]), F.lit(True)).count() == 0
    assert search(embeddings([(0, [1.0])]).limit(0), F.lit(True)).count() == 0


def test_eigenpairs_of_clusters():
    rng = np.random.default_rng(1)
    turned = np.linalg.qr(rng.normal(size=(30, 30)))[0]
    for values in (np.r_[5, 5, 5, 4.9999999, np.linspace(3, 1, 26)], np.r_[np.ones(30)], np.r_[2.0, np.zeros(29)]):
        matrix = (turned * values) @ turned.T
        found, vectors = leading_eigenpairs(matrix, 6)
        assert np.allclose(found, values[:6], atol=1e-13)
        assert np.allclose(vectors.T @ vectors, np.eye(6), atol=1e-13)
        assert np.allclose(matrix @ vectors, vectors * found, atol=1e-12)
    assert leading_eigenpairs(np.array([[4.0]]), 3)[0].tolist() == [4.0]


def test_whitening_equals_plain_decomposition(embeddings):
    rows = random_rows(400, 12, copies=130) + [(500, None), (501, [NAN] * 12), (502, [0.5] * 3)]
    found = whiten(embeddings(rows), components=5).toPandas()
    steps = {i: np.floor(64 * np.r_[v, np.zeros(12 - len(v))]).astype(int) + 1_000_000 for i, v in rows if v and v[0] == v[0]}
    fit = np.unique(list(steps.values()), axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert len(found) == 5 * len(steps) and set(found.n) == {len(fit)} and found.identity_error.max() < 1e-10
    for component, part in found.groupby("component"):
        x = np.array([steps[i] for i in part.vec_id])
        expected = (x - fit.sum(axis=0) / len(fit)) @ vectors[:, -component] / np.sqrt(values[-component])
        sign = np.sign(expected[0] * part.whitened.iloc[0])
        assert np.allclose(part.whitened, sign * expected, atol=1e-9)
        assert np.allclose(part.explained, values[-component] / values.sum())
        assert [int(d) for d in part.deviation] == ((len(fit) * x - fit.sum(axis=0)) ** 2).sum(axis=1).tolist()


def test_whitening_without_variance(embeddings):
    assert whiten(embeddings([(0, [1.0, 2.0]), (1, [1.0, 2.0])])).count() == 0
    assert whiten(embeddings([(0, [1.0])]).limit(0)).count() == 0
    flat = whiten(embeddings([(0, [1.0, 2.0]), (1, [3.0, 2.0]), (1, [3.0, 2.0])]))
    assert sorted((r.vec_id, r.component, abs(r.whitened), r.n) for r in flat.collect()) == [(0, 1, 1, 2), (1, 1, 1, 2), (1, 1, 1, 2)]


def test_large_deviations_stay_exact(embeddings):
    rows = whiten(embeddings([(0, [1e12]), (1, [-1e12]), (2, [0.0])]), components=1).collect()
    assert {r.vec_id: int(r.deviation) for r in rows} == {0: (3 * 64 * 10**12) ** 2, 1: (3 * 64 * 10**12) ** 2, 2: 0}
