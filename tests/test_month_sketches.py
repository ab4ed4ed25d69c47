"""Density over ranges of months against exact counts."""

from __future__ import annotations

from marquee import workspace
from marquee.operators.month_sketches import add_months, density_by_range
from marquee.plans import profiles
from tests.oracle import duck

EXACT = """
with dated as (select date_trunc('month', rated_at)::date as month, user_id, movie_id from ratings where rated_at is not null),
months as (select distinct month from dated)
select a.month::varchar as from_month, b.month::varchar as to_month, count(*) as n,
  count(distinct user_id) as users, count(distinct movie_id) as movies
from months a join months b on a.month <= b.month join dated d on d.month between a.month and b.month group by all
"""


def test_every_range_is_close_to_exact(spark, sf0001):
    exact = {(r.from_month[:10], r.to_month[:10]): (r.n, r.users, r.movies) for r in duck(sf0001, EXACT).itertuples()}
    found = profiles.density_by_range(spark, sf0001).collect()
    assert len(found) == len(exact)
    for r in found:
        n, users, movies = exact[str(r.from_month), str(r.to_month)]
        assert r.rows == n and abs(r.users - users) <= 0.05 * users and abs(r.movies - movies) <= 0.05 * movies
        assert r.density_pct is None if not r.movies else abs(r.density_pct - 100 * n / (r.users * r.movies)) < 1e-9


def test_new_months_leave_old_summaries_alone(spark):
    rows = [(1, 5, "2020-01-31 23:59:59"), (1, None, "2020-01-02 00:00:00"), (2, 6, None), (3, None, "2020-03-01 00:00:00")]
    ratings = spark.createDataFrame(rows, "user_id long, movie_id long, t string").selectExpr("user_id", "movie_id", "cast(t as timestamp) as rated_at")
    path = workspace.new_folder(spark, "months")
    first = {r.month: r for r in add_months(ratings.where("rated_at < '2020-02-01'"), path).collect()}
    both = {r.month: r for r in add_months(ratings.where("user_id <> 1 or movie_id is null"), path).collect()}
    assert len(first) == 1 and len(both) == 2 and all(both[m] == r for m, r in first.items())
    found = {(str(r[0]), str(r[1])): tuple(r)[2:] for r in density_by_range(spark.read.parquet(path)).collect()}
    assert found == {
        ("2020-01-01", "2020-01-01"): (2, 1, 1, 200.0), ("2020-01-01", "2020-03-01"): (3, 2, 1, 150.0), ("2020-03-01", "2020-03-01"): (1, 1, 0, None),
    }
