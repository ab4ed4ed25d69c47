"""ALS retrieval laws: index density, candidate bounds, backfill, round trip."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marquee.operators import als as A
from marquee.plans import retrieval
from marquee.sources import tables

SMALL = {"rank": 8, "maxIter": 5}


@pytest.fixture(scope="module")
def fitted(spark, sf001):
    return retrieval.fit_retrieval(tables.ratings(spark, sf001), SMALL)


def test_dense_index_is_dense(spark, sf001):
    idx = retrieval.dense_id_index(spark, sf001)
    stats = {r["kind"]: r for r in idx.groupBy("kind").agg(
        F.count("*").alias("n"), F.count_distinct("id").alias("ids"),
        F.count_distinct("idx").alias("idxs"), F.min("idx").alias("lo"), F.max("idx").alias("hi")
    ).collect()}
    for kind in ("user", "movie"):
        s = stats[kind]
        assert s["n"] == s["ids"] == s["idxs"] == s["hi"] + 1 and s["lo"] == 0


def test_index_extends_without_renumbering(spark, tmp_path):
    a = spark.createDataFrame([(5, 50, 1.0), (3, 30, 2.0)], "user_id long, movie_id long, rating float")
    b = spark.createDataFrame([(4, 50, 1.0), (3, 10, 2.0)], "user_id long, movie_id long, rating float")
    path = str(tmp_path / "index")
    first = {(r["kind"], r["id"]): r["idx"] for r in A.id_index(a, path).collect()}
    second = {(r["kind"], r["id"]): r["idx"] for r in A.id_index(b, path).collect()}
    assert all(second[key] == v for key, v in first.items())
    assert second[("user", 4)] == 2 and second[("movie", 10)] == 2


def test_candidates_unseen_and_bounded(fitted):
    cands = A.als_candidates(fitted.model, fitted.index, fitted.train, 100)
    per_user = cands.groupBy("user_id").agg(F.count("*").alias("n"), F.max("rank").alias("r"))
    assert per_user.where((F.col("n") > 100) | (F.col("n") != F.col("r"))).count() == 0
    seen = fitted.train.where(F.col("movie_id").isNotNull()).select("user_id", "movie_id")
    assert cands.join(seen, ["user_id", "movie_id"]).count() == 0


def test_backfill_fills_lists(fitted):
    cands = A.als_candidates_backfill(fitted.model, fitted.index, fitted.train, 100)
    n_items = fitted.model.itemFactors.count()
    seen = fitted.train.where(F.col("movie_id").isNotNull()).select("user_id", "movie_id").distinct()
    known = fitted.index.where(F.col("kind") == "movie").select(F.col("id").alias("movie_id"))
    seen_known = seen.join(known, "movie_id").groupBy("user_id").agg(F.count("*").alias("s"))
    got = cands.groupBy("user_id").agg(F.count("*").alias("n"))
    check = got.join(seen_known, "user_id", "left").fillna(0, ["s"])
    bad = check.where(F.col("n") != F.least(F.lit(100), F.lit(n_items) - F.col("s")))
    assert bad.count() == 0
    assert cands.join(seen, ["user_id", "movie_id"]).count() == 0


def test_model_round_trip_scores_identically(spark, fitted, tmp_path):
    path = str(tmp_path / "model")
    fitted.model.write().overwrite().save(path)
    loaded = A.ALSModel.load(path)
    a = A.recommend(fitted.model, fitted.index, 20).withColumnRenamed("score", "a")
    b = A.recommend(loaded, fitted.index, 20).withColumnRenamed("score", "b")
    joined = a.join(b, ["user_id", "movie_id"], "full")
    assert joined.where(F.col("a").isNull() | F.col("b").isNull() | (F.col("a") != F.col("b"))).count() == 0


def test_implicit_user_factors_solve_normal_equations(fitted):
    """Each user's factors x solve (Y'Y + sum c1 y y' + reg * n * I) x = sum (1 + c1) y,
    with c1 = alpha * r over the user's train rows (repeats included)."""
    import numpy as np

    items = {r["id"]: np.array(r["features"], dtype=float)
             for r in fitted.model.itemFactors.collect()}
    users = {r["id"]: np.array(r["features"], dtype=float)
             for r in fitted.model.userFactors.collect()}
    ids = sorted(items)
    y = np.array([items[i] for i in ids])
    yty = y.T @ y
    rows = A.to_indexed(fitted.train, fitted.index).toPandas()
    alpha, reg = A.IMPLICIT_SETTINGS["alpha"], A.IMPLICIT_SETTINGS["regParam"]
    worst = 0.0
    for u, grp in rows.groupby("user_idx"):
        lhs = yty.copy()
        rhs = np.zeros(y.shape[1])
        for i, r in zip(grp["item_idx"], grp["rating"]):
            v = items[i]
            c1 = alpha * r
            lhs += c1 * np.outer(v, v)
            rhs += (1 + c1) * v
        lhs += reg * len(grp) * np.eye(y.shape[1])
        x = users[u]
        worst = max(worst, np.linalg.norm(lhs @ x - rhs) / np.linalg.norm(rhs))
    assert worst < 1e-4, worst


def test_fit_on_latest_uses_fewer_rows(spark, sf0001):
    rows = {r["input"]: r for r in retrieval.als_fit_on_latest(spark, sf0001).collect()}
    assert set(rows) == {"all_rows", "latest_per_pair"}
    assert rows["latest_per_pair"]["fitted_rows"] <= rows["all_rows"]["fitted_rows"]
    assert rows["all_rows"]["users"] == rows["latest_per_pair"]["users"] > 0


def test_coverage_counts_catalog(spark, sf0001):
    row = retrieval.candidate_coverage(spark, sf0001).first()
    assert 0 < row["movies_recommended"] <= row["catalog_movies"]
    assert 0 < row["coverage"] <= 1
