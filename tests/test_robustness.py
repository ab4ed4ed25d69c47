"""Lost files raise errors, late times are kept, and every user gets a full list."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from marquee.columns import ITEM, USER
from marquee.operators import als
from marquee.plans import genome, retrieval
from marquee.sources import tables
from marquee.streaming.sinks import read_batches


def test_state_without_files_is_an_error(spark, tmp_path):
    assert read_batches(spark, str(tmp_path / "none"), "a int").count() == 0
    (tmp_path / "lost").mkdir()
    with pytest.raises(AnalysisException):
        read_batches(spark, str(tmp_path / "lost"), "a int").count()


def test_id_index_is_not_renumbered_after_a_loss(spark, tmp_path):
    ratings = spark.createDataFrame([(1, 2)], f"{USER} long, {ITEM} long")
    with pytest.raises(AnalysisException):
        als.id_index(ratings, str(tmp_path))


def test_every_user_with_ten_unseen_movies_gets_ten(spark, sf0001):
    fit = retrieval.fit_retrieval(tables.ratings(spark, sf0001), {"rank": 5, "maxIter": 2})
    offered = als.als_candidates_backfill(fit.model, fit.index, fit.train, 10).groupBy(USER).count()
    movies = fit.model.itemFactors.count()
    seen = fit.train.where(F.col(ITEM).isNotNull()).groupBy(USER).agg(F.countDistinct(ITEM).alias("seen"))
    rows = seen.join(offered, USER, "left").collect()
    assert rows and all((r["count"] or 0) == min(10, movies - r.seen) for r in rows)


def test_norms_have_unit_length(spark, sf0001):
    row = genome.normalize_p(spark, sf0001).first()
    assert sum(abs(x) ** 3 for x in row.normed_3) == pytest.approx(1)
    assert max(map(abs, row.normed_max)) == 1
