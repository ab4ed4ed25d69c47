"""Tag vectors, scaling, normalisation and PCA against NumPy."""

from __future__ import annotations

import numpy as np
import pytest

from marquee.operators import genome as G
from marquee.plans import genome as plans
from tests.oracle import duck


def _numpy_vectors(folder):
    pdf = duck(folder, "SELECT movie_id, tag_id, max(relevance)::DOUBLE AS r FROM genome_scores "
                       "GROUP BY ALL")
    movies = sorted(pdf.movie_id.unique())
    tags = sorted(pdf.tag_id.unique())
    x = np.zeros((len(movies), len(tags)))
    mi = {m: i for i, m in enumerate(movies)}
    ti = {t: j for j, t in enumerate(tags)}
    for m, t, r in pdf.itertuples(index=False):
        if r == r and r is not None:
            x[mi[m], ti[t]] = r
    return movies, x


def _as_matrix(df, col):
    rows = sorted(df.collect(), key=lambda r: r["movie_id"])
    return [r["movie_id"] for r in rows], np.array([r[col] for r in rows])


@pytest.fixture(scope="module")
def expected(sf001):
    return _numpy_vectors(sf001)


def test_assemble_vectors(spark, sf001, expected):
    movies, x = expected
    got_movies, got = _as_matrix(plans.assemble_vectors(spark, sf001), "features")
    assert got_movies == movies
    assert np.allclose(got, x)


def test_scaling_and_norms(spark, sf001, expected):
    _, x = expected
    mean = x.mean(axis=0)
    std = x.std(axis=0, ddof=1)
    _, centered = _as_matrix(plans.center_vectors(spark, sf001), "centered")
    assert np.allclose(centered, x - mean)
    assert np.allclose(centered.sum(axis=0), 0, atol=1e-9)
    _, scaled = _as_matrix(plans.standardize_vectors(spark, sf001), "scaled")
    want = np.where(std > 0, (x - mean) / np.where(std > 0, std, 1), 0)
    assert np.allclose(scaled, want)
    _, l2 = _as_matrix(plans.normalize_l2(spark, sf001), "normed")
    n2 = np.linalg.norm(x, axis=1, keepdims=True)
    assert np.allclose(l2, np.where(n2 > 0, x / np.where(n2 > 0, n2, 1), 0))
    _, l1 = _as_matrix(plans.normalize_l1(spark, sf001), "normed")
    n1 = np.abs(x).sum(axis=1, keepdims=True)
    assert np.allclose(l1, np.where(n1 > 0, x / np.where(n1 > 0, n1, 1), 0))


def _numpy_pca(z, k):
    cov = np.cov(z, rowvar=False)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    vals, vecs = np.clip(vals[order], 0, None), vecs[:, order]
    for j in range(vecs.shape[1]):
        i = int(np.argmax(np.abs(vecs[:, j])))
        if vecs[i, j] < 0:
            vecs[:, j] *= -1
    return vals / vals.sum(), vecs[:, :k]


def test_pca_variance_and_choice(spark, sf001, expected):
    _, x = expected
    shares, _ = _numpy_pca(x - x.mean(axis=0), 45)
    got = sorted(plans.pca_variance(spark, sf001).collect(), key=lambda r: r["component"])
    assert len(got) == x.shape[1]
    assert np.allclose([r["share"] for r in got], shares, atol=1e-9)
    assert abs(got[-1]["cumulative"] - 1.0) < 1e-9
    ks = {r["threshold"]: r["k"] for r in plans.pca_choose_k(spark, sf001).collect()}
    cum = np.cumsum(shares)
    for t in (0.7, 0.9):
        assert ks[t] == int(np.argmax(cum >= t)) + 1


def test_item_embeddings_match_numpy(spark, sf001, expected):
    movies, x = expected
    z = x - x.mean(axis=0)
    shares, comps = _numpy_pca(z, 45)
    got_movies, emb = _as_matrix(plans.item_embeddings(spark, sf001), "embedding")
    assert got_movies == movies
    want = z @ comps
    # Components with (near) equal eigenvalues may mix; compare the well-separated ones.
    gaps = np.abs(np.diff(shares[:46]))
    for j in range(min(45, len(movies) - 1)):
        if shares[j] > 1e-9 and gaps[j] > 1e-6 and (j == 0 or gaps[j - 1] > 1e-6):
            assert np.allclose(emb[:, j], want[:, j], atol=1e-6), j


def test_golden_centring_and_pca(spark):
    rows = [(1, [1.0, 0.5, 0.5]), (2, [0.0, 0.5, 0.5]), (3, [0.5, 0.75, 0.5]), (4, [0.5, 0.25, 0.5])]
    df = spark.createDataFrame(rows, "movie_id bigint, features array<double>")
    centered, means = G.centering(df)
    assert np.allclose(means, [0.5, 0.5, 0.5])
    comps = G.fit_components(centered, "centered", 2)
    assert np.allclose(comps.shares, [0.8, 0.2, 0.0], atol=1e-12)
    proj = {r["movie_id"]: r["p"] for r in G.project(centered, "centered", comps, "p").collect()}
    assert np.allclose(proj[1], [0.5, 0.0]) and np.allclose(proj[3], [0.0, 0.25])
    scaled = {r["movie_id"]: r["scaled"] for r in G.standardize_vectors(df).collect()}
    assert np.allclose(scaled[1], [0.5 / 0.408248, 0.0, 0.0], atol=1e-5)
    var = G.variance_table(spark, comps)
    ks = {r["threshold"]: r["k"] for r in G.choose_k(var, (0.7, 0.9)).collect()}
    assert ks == {0.7: 1, 0.9: 2}


def test_pca_project_matches_numpy(spark, sf001, expected):
    movies, x = expected
    std = x.std(axis=0, ddof=1)
    z = np.where(std > 0, (x - x.mean(axis=0)) / np.where(std > 0, std, 1), 0)
    shares, comps = _numpy_pca(z, 45)
    got_movies, proj = _as_matrix(plans.pca_project(spark, sf001), "pca")
    assert got_movies == movies and proj.shape[1] == 45
    want = z @ comps
    gaps = np.abs(np.diff(shares[:46]))
    checked = 0
    for j in range(min(45, len(movies) - 1)):
        if shares[j] > 1e-9 and gaps[j] > 1e-6 and (j == 0 or gaps[j - 1] > 1e-6):
            assert np.allclose(proj[:, j], want[:, j], atol=1e-6), j
            checked += 1
    assert checked > 10
    # Components beyond the number of movies carry no variance: coordinates 0.
    assert np.allclose(proj[:, len(movies):], 0.0)
