"""Streaming ingestion of rating drops as deliveries land.

Two queries read the same landing folder of delivered lines: one appends
rejected lines to the quarantine (stateless), the other keeps valid ratings
unique with a state-store ``dropDuplicates`` and appends the new ones to the
clean table, so a repeated line or delivery adds nothing, also after a
restart. Late lines are never dropped: there is no watermark.

The upsert variant keeps, per (user, movie), the latest drop row in the state
store and merges it with the starting rating table when read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.columns import ITEM, RATING, RATING_FILES_SCHEMA, RATINGS_SCHEMA, TIME, USER
from marquee.operators import latest as L
from marquee.sources import drops as D
from marquee.streaming.compaction import Snapshot, last_complete_batch, snapshot_in_use, use_snapshot, write_snapshot
from marquee.streaming.sinks import batch_limit, read_batches, read_current, run_to_end, start


def _parsed_stream(spark: SparkSession, landing: str, files_per_batch: int | None) -> DataFrame:
    lines = (
        spark.readStream.schema(RATING_FILES_SCHEMA)
        .options(**batch_limit(files_per_batch))
        .parquet(landing)
    )
    return D.parse_lines(lines)


def run_quarantine(spark: SparkSession, landing: str, out: str, checkpoint: str,
                   files_per_batch: int | None = None) -> None:
    """Append the rejected lines of newly landed deliveries to the quarantine."""
    rejected = D.quarantine(_parsed_stream(spark, landing, files_per_batch))
    run_to_end(start(rejected, "append", out, checkpoint))


def run_clean(spark: SparkSession, landing: str, out: str, checkpoint: str,
              files_per_batch: int | None = None) -> None:
    """Append valid ratings never seen before; uniqueness is kept in the state store."""
    parsed = _parsed_stream(spark, landing, files_per_batch)
    valid = parsed.where(~F.col("skipped") & F.col("reason").isNull()).select(USER, ITEM, RATING, TIME)
    run_to_end(start(valid.dropDuplicates([USER, ITEM, RATING, TIME]), "append", out, checkpoint))


def run_ingest(spark: SparkSession, landing: str, out: str, files_per_batch: int | None = None) -> None:
    """Quarantine and clean-table streams over ``landing``; progress under ``out/_progress``."""
    run_quarantine(spark, landing, f"{out}/quarantine", f"{out}/_progress/quarantine", files_per_batch)
    run_clean(spark, landing, f"{out}/clean", f"{out}/_progress/clean", files_per_batch)


def clean_table(spark: SparkSession, out: str) -> DataFrame:
    """Every clean rating appended so far."""
    rows = read_batches(spark, f"{out}/clean",
                        f"{USER} bigint, {ITEM} bigint, {RATING} float, {TIME} timestamp")
    return rows.select(USER, ITEM, RATING, TIME).to(RATINGS_SCHEMA)


def quarantine_table(spark: SparkSession, out: str) -> DataFrame:
    """Every rejected line appended so far."""
    return read_batches(
        spark, f"{out}/quarantine",
        "file_name string, received_at timestamp, line_no int, line string, reason string",
    ).drop("batch_id")


def run_upsert(spark: SparkSession, landing: str, out: str, files_per_batch: int | None = None) -> None:
    """Quarantine stream plus per-pair latest drop row kept in the state store."""
    run_quarantine(spark, landing, f"{out}/quarantine", f"{out}/_progress/quarantine", files_per_batch)
    parsed = _parsed_stream(spark, landing, files_per_batch)
    valid = parsed.where(~F.col("skipped") & F.col("reason").isNull())
    latest = valid.groupBy(USER, ITEM).agg(F.max(L.order_key(F.lit(True))).alias("_best"))
    run_to_end(start(latest, "update", f"{out}/latest_drops", f"{out}/_progress/latest_drops"))


def merged_table(spark: SparkSession, base: DataFrame, out: str, up_to: int | None = None) -> DataFrame:
    """The starting table merged with every drop row kept so far, or up to a micro-batch.

    Once :func:`use_snapshot` has put a snapshot in use, that takes the starting table's
    place, and only later batches are read.
    """
    snapshot = snapshot_in_use(spark, f"{out}/snapshots")
    state = read_current(
        spark, f"{out}/latest_drops",
        f"{USER} bigint, {ITEM} bigint, _best struct<_has_time:boolean,_time:timestamp,"
        "_drop:boolean,_rating:float,_orig_time:timestamp>",
        [USER, ITEM], after=snapshot and snapshot.batch_id, up_to=up_to,
    )
    drops = state.select(USER, ITEM, F.col("_best._rating").alias(RATING),
                         F.col("_best._orig_time").alias(TIME))
    return L.merge_latest(spark.read.parquet(snapshot.folder) if snapshot else base, drops)


def snapshot_table(spark: SparkSession, base: DataFrame, out: str) -> Snapshot:
    """Write the merged table up to its last complete batch as a snapshot that is not yet in use.

    Without new batches it is the snapshot in use, and nothing is written.
    """
    present, last = snapshot_in_use(spark, f"{out}/snapshots"), last_complete_batch(spark, f"{out}/latest_drops")
    if present and present.batch_id >= last:
        return present
    return write_snapshot(merged_table(spark, base, out, last), f"{out}/snapshots", last)


def compact(spark: SparkSession, base: DataFrame, out: str) -> None:
    """Fold the starting table and all complete batches into one snapshot and let readers use it."""
    use_snapshot(spark, f"{out}/snapshots", snapshot_table(spark, base, out))
