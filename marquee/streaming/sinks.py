"""Replay-safe micro-batch sink and readers of its current state."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marquee.workspace import path_exists

_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
#: Keeps the state on the executors' disks, in bounded memory.
_STATE_ON_DISK = {
    _PROVIDER: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def batch_limit(files: int | None) -> dict[str, int]:
    """Source options for micro-batches of at most ``files`` files; None takes all that have landed."""
    return {} if files is None else {"maxFilesPerTrigger": files}


def batch_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each micro-batch to ``path/batch_id=N``.

    Overwriting the batch's own folder makes a replayed batch idempotent.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def start(df: DataFrame, mode: str, out: str, checkpoint: str) -> StreamingQuery:
    """Start an available-now query that writes each micro-batch of ``df`` under ``out``.

    Spark's default store holds all state in the executors' heaps, which a rating log's
    pairs of user and movie outgrow; it is kept on disk instead. A store that the session
    names is left as it is, and a restarted query goes on with the one it began with.
    """
    conf = df.sparkSession.conf
    before = {name: conf.get(name, None) for name in _STATE_ON_DISK}
    settings = {} if before[_PROVIDER] else _STATE_ON_DISK
    try:
        for name, value in settings.items():
            conf.set(name, value)
        # The query takes a copy of the session's settings here.
        return (
            df.writeStream.outputMode(mode)
            .foreachBatch(batch_writer(out))
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
    finally:
        for name in settings:
            conf.unset(name) if before[name] is None else conf.set(name, before[name])


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Every row written by :func:`batch_writer` with its ``batch_id``; empty if none yet.

    Only a missing folder counts as none: one that has lost its files raises an error.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], f"{schema}, batch_id int")
    return spark.read.parquet(path)


def read_current(spark: SparkSession, path: str, schema: str, keys: Sequence[str],
                 after: int | None = None, up_to: int | None = None) -> DataFrame:
    """Per key, the row from the latest batch that emitted it (update-mode output).

    Only the folders of batches later than ``after`` and not later than ``up_to`` are read.
    """
    rows = read_batches(spark, path, schema)
    if after is not None:
        rows = rows.where(F.col("batch_id") > after)
    if up_to is not None:
        rows = rows.where(F.col("batch_id") <= up_to)
    values = [c for c in rows.columns if c not in (*keys, "batch_id")]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def run_to_end(query) -> None:
    """Wait for an available-now query to finish and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
