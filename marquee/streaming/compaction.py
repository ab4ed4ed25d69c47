"""Snapshots of a table that a stream keeps up to date, so that reading it stays cheap.

A streamed table is a starting table and one folder of changed rows per micro-batch.
A snapshot holds both up to some batch; readers take the newest snapshot in use and
only the batches after it. A snapshot is written beside them and comes into use with
one small file, so readers see either the old way or the new one. Nothing is deleted:
who reads the older files can finish, and a stopped compaction is simply run again.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import workspace

#: The batch before the first one.
NO_BATCH = -1


@dataclass(frozen=True)
class Snapshot:
    """A written snapshot: its folder and the last batch that it holds."""

    folder: str
    batch_id: int


def last_complete_batch(spark: SparkSession, updates: str) -> int:
    """The last micro-batch under ``updates`` that is written whole, :data:`NO_BATCH` without any.

    Batches are written one after the other, so only the last can be incomplete; it
    counts once Spark has marked its folder as successful.
    """
    if not workspace.path_exists(spark, updates):
        return NO_BATCH
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(updates)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
    names = [f.getPath().getName() for f in found]
    batches = sorted(int(n.partition("=")[2]) for n in names if n.startswith("batch_id="))
    if batches and not workspace.path_exists(spark, f"{updates}/batch_id={batches[-1]}/_SUCCESS"):
        batches.pop()
    return batches[-1] if batches else NO_BATCH


def snapshot_in_use(spark: SparkSession, root: str) -> Snapshot | None:
    """The snapshot under ``root`` that readers take: of those put in use, the one that holds most batches."""
    if not workspace.path_exists(spark, f"{root}/in-use"):
        return None
    row = spark.read.schema("folder string, batch_id int").parquet(f"{root}/in-use").orderBy(F.desc("batch_id"), "folder").first()
    return Snapshot(*row) if row else None


def write_snapshot(table: DataFrame, root: str, batch_id: int) -> Snapshot:
    """Write ``table``, which holds all batches up to ``batch_id``, beside the snapshot in use."""
    folder = f"{root}/batch-{batch_id}-{uuid.uuid4().hex[:12]}"
    table.write.parquet(folder)
    return Snapshot(folder, batch_id)


def use_snapshot(spark: SparkSession, root: str, snapshot: Snapshot) -> None:
    """Switch readers to a written snapshot; one that holds fewer batches than the present one changes nothing."""
    line = spark.range(0, 1, 1, 1).select(F.lit(snapshot.folder).alias("folder"), F.lit(snapshot.batch_id).alias("batch_id"))
    line.write.mode("append").parquet(f"{root}/in-use")
