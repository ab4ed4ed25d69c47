"""Tables handed from one stage to the next, merged versions, categories and months."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marquee.operators import split as S
from marquee.plans import evaluation, profiles, retrieval
from marquee.reference_sql import reference_sql
from marquee.sources import tables
from tests.oracle import assert_same


def test_stage_tables_equal_their_input(spark, sf0001, tmp_path):
    ratings = tables.ratings(spark, sf0001)
    for _ in range(2):  # writing again leaves one copy
        stage = evaluation.write_stage_tables(ratings, str(tmp_path / "stage"))
    flagged = S.flag_split(ratings, 0.8)
    train = S.train_part(flagged)
    wanted = {
        "train": train,
        "relevant_test": S.relevant_holdout(S.test_part(flagged)),
        "candidates": evaluation.ranked_popular(train),
    }
    for name, rows in wanted.items():
        assert rows.count() > 0
        assert stage[name].exceptAll(rows).isEmpty() and rows.exceptAll(stage[name]).isEmpty(), name


def test_the_check_runs_no_plan_twice(spark, tmp_path):
    changing = spark.range(50).select(F.expr("uuid()").alias("id"))  # other values in every run
    assert evaluation.write_stage(changing, str(tmp_path / "ids")).count() == 50


def test_fits_share_one_id_index(spark, sf0001):
    first = retrieval.dense_id_index(spark, sf0001)
    again = retrieval.dense_id_index(spark, sf0001 + "/")
    assert sorted(first.inputFiles()) == sorted(again.inputFiles())


def test_monthly_activity(spark, sf001):
    assert_same(profiles.monthly_activity(spark, sf001), sf001, reference_sql("monthly_activity"))


def test_categories_add_up_to_the_whole(spark, sf001):
    parts = evaluation.segmented_eval(spark, sf001).collect()
    whole = evaluation.ranking_metrics(spark, sf001).first()
    assert len(parts) > 1 and sum(p.users for p in parts) == whole.users
    for name in ("precision_at_100", "recall_at_100", "ndcg_at_100", "map"):
        assert sum(p[name] * p.users for p in parts) / whole.users == pytest.approx(whole[name])
