"""Snapshots of a streamed rating table: readers see the same rows at every point."""

from __future__ import annotations

import re
from marquee.streaming.compaction import last_complete_batch, write_snapshot
from marquee.streaming.drops import merged_table


def _ratings(spark, rows):
    return spark.createDataFrame(rows, "user_id long, movie_id long, rating float, t string").selectExpr(
        "user_id", "movie_id", "rating", "cast(t as timestamp) as rated_at"
    )


def _rows(table):
    return sorted((r.user_id, r.movie_id, r.rating, str(r.rated_at)) for r in table.collect())


def test_a_batch_counts_once_it_is_whole(spark, tmp_path):
    updates = tmp_path / "updates"
    assert last_complete_batch(spark, str(updates)) == -1
    for batch in (9, 10):
        (updates / f"batch_id={batch}").mkdir(parents=True)
    (updates / "batch_id=9" / "_SUCCESS").touch()
    assert last_complete_batch(spark, str(updates)) == 9
    (updates / "batch_id=10" / "_SUCCESS").touch()
    assert last_complete_batch(spark, str(updates)) == 10
    assert write_snapshot(spark.range(1), str(tmp_path / "s"), 10).batch_id == 10
