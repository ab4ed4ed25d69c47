"""Distributed positions, quantiles and the dense index against brute force."""

from __future__ import annotations

import numpy as np

from marquee.functions.ordering import dense_index, exact_quantiles


def test_dense_index_counts_distinct_ids(spark):
    # Repeated ids, a null id and two groups.
    rows = [("a", i % 7) for i in range(40)] + [("b", i * 3) for i in range(15)] + [("a", None)]
    df = spark.createDataFrame(rows, "kind string, id long")
    got = {(r["kind"], r["id"]): r["idx"] for r in dense_index(df, "id", ["kind"]).collect()}
    assert got == {**{("a", i): i for i in range(7)}, **{("b", i * 3): i for i in range(15)}}


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(7)
    vals = list(rng.integers(0, 50, 301).astype(float)) + [1, 1, 2, 3, 5, 8, 9]
    rows = [("x", float(v)) for v in vals[:301]] + [("y", float(v)) for v in vals[301:]]
    df = spark.createDataFrame(rows + [("y", None)], "g string, v double")
    got = {r["g"]: (r["q0"], r["q1"], r["q2"]) for r in
           exact_quantiles(df, "v", (0.25, 0.5, 0.75), ["g"]).collect()}
    for g, data in (("x", vals[:301]), ("y", vals[301:])):
        want = np.quantile(np.array(data), [0.25, 0.5, 0.75], method="linear")
        assert np.allclose(got[g], want), (g, got[g], want)
    assert np.allclose(got["y"], (1.5, 3.0, 6.5))
