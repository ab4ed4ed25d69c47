"""Written intermediate tables and their cleanup."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from marquee import workspace


def test_materialize_and_cleanup_own_folders(spark):
    before = set(workspace._MADE)
    back = workspace.materialize(spark.range(10), "check")
    assert sorted(r["id"] for r in back.collect()) == list(range(10))
    mine = [p for p in workspace._MADE if p not in before]
    assert len(mine) == 1 and mine[0].startswith(workspace.shared_dir(spark))
    local = mine[0].removeprefix("file:")
    assert os.path.exists(local)
    assert workspace.cleanup(spark, mine) == 1
    assert not os.path.exists(local)
    assert set(workspace._MADE) == before
    assert workspace.cleanup(spark, ["/not/made/here"]) == 0


def test_discards_only_own_tables(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/kept")
    kept, other = spark.read.parquet(f"{tmp_path}/kept"), workspace.materialize(spark.range(4), "check")
    gone = workspace.materialize(spark.range(5), "check")
    for table in (kept, gone):
        workspace.discard(table)
    assert (kept.count(), other.count()) == (3, 4)
    assert not os.path.exists(gone.inputFiles()[0].removeprefix("file://"))


def test_few_large_rows_are_held_at_once(spark):
    rows = spark.range(0, 20, 1, 1).select("id", F.expr("transform(sequence(1, 250000), x -> xxhash64(x, id))").alias("numbers"))
    back = workspace.materialize(rows, "large-rows", large_rows=True)
    (path,) = back.inputFiles()
    written = pq.ParquetFile(path.removeprefix("file://")).metadata
    assert max(written.row_group(i).total_byte_size for i in range(written.num_row_groups)) < 24 << 20
    assert back.count() == 20
