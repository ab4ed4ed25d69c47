"""Physical-plan checks: no Python evaluation nodes, no window without a
partition key, scans read only the columns they need, and no cross joins."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from marquee.plans import evaluation, features, profiles

QUERIES = {
    "split_train": evaluation.split_train,
    "rank_candidates": evaluation.rank_candidates,
    "ranking_metrics": evaluation.ranking_metrics,
    "user_features": features.user_features,
    "residual_weights": features.residual_weights,
    "column_summary": profiles.column_summary,
    "activity_histogram": profiles.activity_histogram,
    "popular_candidates": evaluation.popular_candidates,
    "exclude_seen": evaluation.exclude_seen,
    "evaluated_users": evaluation.evaluated_users,
    "user_bias": features.user_bias,
    "expected_rating": features.expected_rating,
    "profile_report": profiles.profile_report,
    "genome_completeness": profiles.genome_completeness,
    "null_counts": profiles.null_counts,
    "user_concentration": profiles.user_concentration,
}

# Without partition keys, a window's definition begins with its order.
UNPARTITIONED_WINDOW = re.compile(r"windowspecdefinition\([^,()]* (ASC|DESC) NULLS|windowspecdefinition\(specified")
SMALL_WINDOWS = {"user_concentration"}  # its window runs over one row per partition of the users



def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_plan_shape(spark, sf001, name):
    text = plan_text(QUERIES[name](spark, sf001))
    assert "EvalPython" not in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    assert name in SMALL_WINDOWS or not UNPARTITIONED_WINDOW.search(text), name


def test_unpartitioned_windows_are_recognised(spark):
    for over, found in ((Window.orderBy("id"), True), (Window.partitionBy("id").orderBy("id"), False)):
        text = plan_text(spark.range(3).withColumn("n", F.row_number().over(over)))
        assert bool(UNPARTITIONED_WINDOW.search(text)) == found


def test_activity_scan_prunes_columns(spark, sf001):
    text = plan_text(profiles.item_activity(spark, sf001))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", text)
    assert schemas and all("rated_at" not in s and "user_id" not in s for s in schemas)


def test_relevant_filter_keeps_split_whole(spark, sf001):
    # The rating filter must stay above the split: pushing it below would change ranks.
    text = plan_text(evaluation.relevant_holdout(spark, sf001))
    assert "PushedFilters: [IsNotNull(user_id)]" in text
