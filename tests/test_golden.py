"""Small golden cases: split boundaries, feature values and metric edge cases."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from marquee.functions.binning import equal_width_histogram
from marquee.operators import features as Fe
from marquee.operators import split as S

# Made-up ratings for the test; each entry is (user, movie, rating, day of month).
RATINGS = [
    (1, 10, 5.0, 1), (1, 20, 3.0, 2), (1, 30, 4.0, 3), (1, 40, 2.0, 4), (1, 50, 1.0, 5),
    (1, 60, 4.5, 6),
    (2, 10, 4.0, 1), (2, 20, 2.0, 8), (2, 30, 5.0, 8),
    (3, 10, 0.5, 2),
    (4, 20, 3.0, 3), (4, 30, 3.0, 4), (4, 10, 3.5, 9),
]


@pytest.fixture(scope="module")
def golden(spark):
    rows = [(u, m, r, dt.datetime(2020, 1, d, 12)) for u, m, r, d in RATINGS]
    return spark.createDataFrame(rows, "user_id long, movie_id long, rating float, rated_at timestamp")


def close(a, b):
    return a is not None and math.isclose(a, b, abs_tol=1e-6)


def test_split_boundaries(golden):
    train, test = S.chronological_split(golden, 0.8)
    assert sorted((r["user_id"], r["movie_id"]) for r in test.collect()) == [(1, 60), (4, 10)]
    assert train.count() == 11


def test_feature_values(golden):
    train, _ = S.chronological_split(golden, 0.8)
    tables = Fe.bias_tables(train, k_shrinkage=5, c_prior=50, reg=10, tau=1, epsilon=1e-6)
    g = tables["global_stats"].first()
    assert close(g["mu"], 2.954545) and close(g["sigma"], 1.490881)
    items = {r["movie_id"]: r for r in tables["item_features"].collect()}
    bias = {r["movie_id"]: r["item_bias"] for r in tables["item_bias"].collect()}
    want_items = {10: (3, 3.166667, 2.966552, 1.386294, 0.048951),
                  20: (3, 2.666667, 2.938250, 1.386294, -0.066434),
                  30: (3, 4.0, 3.013722, 1.386294, 0.241259),
                  40: (1, 2.0, 2.935829, 0.693147, -0.086777),
                  50: (1, 1.0, 2.916221, 0.693147, -0.177686)}
    for m, (n, mean, bayes, logn, b) in want_items.items():
        r = items[m]
        assert r["item_rating_count"] == n and close(r["item_avg_rating"], mean)
        assert close(r["item_bayesian_avg"], bayes) and close(r["item_log_count"], logn)
        assert close(bias[m], b)
    users = {r["user_id"]: r for r in tables["user_features"].collect()}
    ubias = {r["user_id"]: r["user_bias"] for r in tables["user_bias"].collect()}
    want_users = {1: (5, 3.0, 1.581139, 1.791759, 3, 1.536010, 0.017864),
                  2: (3, 3.666667, 1.527525, 1.386294, 0, 1.504623, 0.147122),
                  3: (1, 0.5, 0.0, 0.693147, 6, 1.242401, -0.227591),
                  4: (2, 3.0, 0.0, 1.098612, 4, 1.064915, -0.006993)}
    for u, (n, mean, std, logn, idle, shrunk, b) in want_users.items():
        r = users[u]
        assert r["user_rating_count"] == n and close(r["user_avg_rating"], mean)
        assert close(r["user_rating_std"], std) and close(r["user_log_count"], logn)
        assert r["days_since_last_activity"] == idle and close(r["user_bayes_std"], shrunk)
        assert close(ubias[u], b)
    expected = {(r["user_id"], r["movie_id"]): r["expected_rating"]
                for r in tables["expected_rating"].collect()}
    weights = {(r["user_id"], r["movie_id"]): r["weight"]
               for r in tables["residual_weights"].collect()}
    want = {(1, 10): (3.021360, 0.858646), (1, 20): (2.905976, 0.061137),
            (1, 30): (3.213668, 0.471448), (1, 40): (2.885633, -0.520175),
            (1, 50): (2.794723, -0.823769), (2, 10): (3.150619, 0.511319),
            (2, 20): (3.035234, -0.596718), (2, 30): (3.342926, 0.800973),
            (3, 10): (2.775906, -0.950008), (4, 20): (2.881119, 0.111173),
            (4, 30): (3.188811, -0.175467)}
    assert set(expected) == set(want) == set(weights)
    for key, (e, w) in want.items():
        assert close(expected[key], e) and close(weights[key], w), key


CASES = [
    # (predicted, relevant, precision, recall, ndcg, average precision) at k = 3
    ([1, 2, 3, 4, 5], [1, 3, 5, 9], 0.666667, 0.5, 0.703918, 0.566667),
    ([1], [1, 2, 3], 0.333333, 0.333333, 0.469279, 0.333333),
    ([1, 2, 3], [1, 1, 2], 0.666667, 1.0, 1.0, 1.0),
    ([1, 1, 2], [1], 0.666667, 2.0, 1.630930, 2.0),
]


def test_split_with_null_times_and_ties(spark):
    t = [dt.datetime(2020, 2, d) for d in (1, 2, 3)]
    rows = [(5, 1, 3.0, None), (5, 2, 3.0, None), (5, 3, 3.0, t[0]), (5, 4, 3.0, t[1]),
            (5, 5, 3.0, t[2]), (6, 1, 2.0, t[0]), (6, 2, 2.0, t[0]), (6, 2, 2.0, t[0])]
    df = spark.createDataFrame(rows, "user_id long, movie_id long, rating float, rated_at timestamp")
    train, test = S.chronological_split(df, 0.8)
    assert sorted(r["movie_id"] for r in test.collect()) == [5]
    assert train.count() == 7
    assert train.unionAll(test).exceptAll(df).count() == 0 and df.exceptAll(train.unionAll(test)).count() == 0


def test_histogram_edges(spark):
    values = spark.createDataFrame([("a", float(v)) for v in (1, 1, 2, 3, 5, 8, 9)]
                                   + [("b", 3.0), ("b", 3.0)], "g string, v double")
    got = {(r["g"], r["bin"]): (r["lo"], r["hi"], r["count"])
           for r in equal_width_histogram(values, "g", "v", 4).collect()}
    assert [got[("a", b)] for b in (1, 2, 3, 4)] == [(1, 3, 3), (3, 5, 1), (5, 7, 1), (7, 9, 2)]
    assert [got[("b", b)][2] for b in (1, 2, 3, 4)] == [0, 0, 2, 0]
    assert got[("b", 1)][0] == 2.5 and got[("b", 4)][1] == 3.5
