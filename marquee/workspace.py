"""Shared folders for written intermediate tables.

Jobs that reuse an intermediate result, or must survive the loss of executors,
write it as Parquet into the folder the cluster names in ``spark.checkpoint.dir``
and read it back. The session owns that setting; this module only reads it.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

# Folders handed out by new_folder in this process, so cleanup removes only
# what this run made.
_MADE: list[str] = []


def shared_dir(spark: SparkSession) -> str:
    """The shared folder from ``spark.checkpoint.dir`` (or the context's checkpoint dir)."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return path.rstrip("/")


def new_folder(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder name under the shared folder (not created yet)."""
    path = f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"
    _MADE.append(path)
    return path


def lasting_folder(spark: SparkSession, label: str, source: str) -> str:
    """The folder under the shared folder for what follows from ``source`` alone.

    Every run over the same source path gets the same folder; cleanup leaves it.
    """
    return f"{shared_dir(spark)}/{label}-{hashlib.sha256(source.rstrip('/').encode()).hexdigest()[:16]}"


def cleanup(spark: SparkSession, paths: list[str] | None = None) -> int:
    """Delete folders this process made with :func:`new_folder` (all of them, or
    those of ``paths`` among them); returns how many existed.

    Call it once the results that read those folders have been consumed. Only
    folders recorded in this run are touched, through the cluster's file system.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    chosen = [p for p in _MADE if paths is None or p in paths]
    removed = 0
    for name in chosen:
        _MADE.remove(name)
        path = jvm.org.apache.hadoop.fs.Path(name)
        fs = path.getFileSystem(conf)
        if fs.exists(path):
            fs.delete(path, True)
            removed += 1
    return removed


def discard(table: DataFrame) -> None:
    """Delete the folder that :func:`materialize` wrote ``table`` to; nothing may read it any more."""
    files = table.inputFiles()
    if files:
        folder = files[0].rsplit("/", 1)[0]
        cleanup(table.sparkSession, [path for path in _MADE if folder.endswith("/" + path.rsplit("/", 1)[1])])


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in whichever file system the path names."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def write_whole(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new folder that appears under its name only once it is complete."""
    spark = df.sparkSession
    part = f"{path}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(part)
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(target) or not fs.rename(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(part), target):
        raise RuntimeError(f"{path} could not be created; the table is in {part}")


def materialize(df: DataFrame, label: str, large_rows: bool = False) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and return the table read back.

    This cuts the lineage: later stages read the written files instead of
    recomputing the plan, and a lost executor costs only a re-read.

    With ``large_rows``, for rows of megabytes each, a task holds few of them at once:
    by default Parquet first looks at the size of what it holds after 100 rows.
    """
    spark = df.sparkSession
    path = new_folder(spark, label)
    few = {"parquet.block.size": 16 << 20, "parquet.page.size.row.check.min": 1, "parquet.page.size.row.check.max": 1}
    df.write.mode("overwrite").options(**(few if large_rows else {})).parquet(path)
    return spark.read.parquet(path)
