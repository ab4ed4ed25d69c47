"""Exact top lists by dot product, from products of matrix blocks.

Both sides are dealt into blocks of a few thousand vectors. Every pair of blocks is
one task's matrix product, of which only the best k per vector leave the task, so
the scores of all pairs are never written or shuffled. :func:`top_lists` also keeps
its lists from block to block, for queries too many to write k rows for each pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marquee.workspace import materialize

BLOCK_ROWS = 2048
TARGET_BLOCKS = 32
#: Scores that differ by less, relative to 1, are equal: sums of the same products may differ in their last digits.
DIGITS = 12


def _matrix(column: pa.ChunkedArray, rows: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(float).reshape(rows, -1)


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of each row's k highest scores that aren't minus infinity; ties go to the smaller id."""
    if scores.shape[1] > k:
        scores = np.where(scores >= np.partition(scores, -k, axis=1)[:, -k, None], scores, -np.inf)
    row, column = np.nonzero(scores > -np.inf)
    order = np.lexsort((ids[column], -scores[row, column], row))
    row, column = row[order], column[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    return row[place < k], column[place < k]


def top_products(queries: DataFrame, targets: DataFrame, k: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(id, rank, target, score): for each query the k targets with the highest dot product.

    ``queries`` has id, vector and without (ids that it may not get, at most as many
    as there are targets; null for none); ``targets`` has id and vector. Ids are
    distinct longs. Equal scores go to the smaller target id; fewer than k rows only
    for want of targets.
    """
    n_queries, n_targets = (max(1, -(-side.count() // block_rows)) for side in (queries, targets))

    def blocks(n: int) -> F.Column:
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    # Each block is sent once for every block of the other side.
    left = queries.select("id", "vector", "without", blocks(n_queries).alias("q"), F.explode(F.sequence(F.lit(0), F.lit(n_targets - 1))).alias("t"))
    right = targets.select("id", "vector", blocks(n_targets).alias("t"), F.explode(F.sequence(F.lit(0), F.lit(n_queries - 1))).alias("q"))

    def multiply(mine: pa.Table, others: pa.Table) -> pa.Table:
        if not (mine.num_rows and others.num_rows):
            return pa.table({"id": pa.array([], pa.int64()), "target": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        id_, target = mine.column("id").to_numpy(), others.column("id").to_numpy()
        scores = np.round(_matrix(mine.column("vector"), len(id_)) @ _matrix(others.column("vector"), len(target)).T, DIGITS) + 0.0
        order = np.argsort(target)
        for row, barred in enumerate(mine.column("without")):
            if barred.is_valid and len(barred):
                gone = barred.values.to_numpy(zero_copy_only=False)
                at = np.minimum(np.searchsorted(target, gone, sorter=order), len(target) - 1)
                scores[row, order[at][target[order[at]] == gone]] = -np.inf
        row, column = _best(scores, target, k)
        return pa.table({"id": id_[row], "target": target[column], "score": scores[row, column]})

    found = left.groupBy("q", "t").cogroup(right.groupBy("q", "t")).applyInArrow(multiply, "id long, target long, score double")
    place = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("score"), "target"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("id", "rank", "target", "score")


class _Lists:
    """The best k targets so far of each query of a block."""

    def __init__(self, ids: pa.Array, k: int):
        self.ids, self.k = ids, k
        #: No lower score can enter a query's list any more.
        self.floor = np.full(len(ids), np.finfo(np.float32).min, np.float32)
        self.row, self.target, self.score = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.float32)
        self.waiting: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def add(self, scores: np.ndarray, targets: np.ndarray) -> None:
        if not len(self.row) and scores.shape[1] > self.k:
            self.floor = np.maximum(self.floor, np.partition(scores, -self.k, axis=1)[:, -self.k])
        row, column = np.nonzero(scores >= self.floor[:, None])
        self.waiting.append((row, targets[column], scores[row, column]))
        if not len(self.row) or sum(len(w[0]) for w in self.waiting) > len(self.ids) * self.k:
            self.settle()

    def settle(self) -> None:
        row, target, score = (np.concatenate(x) for x in zip((self.row, self.target, self.score), *self.waiting, strict=True))
        order = np.lexsort((target, -score, row))
        row = row[order]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        order, row = order[place < self.k], row[place < self.k]
        self.row, self.target, self.score, self.waiting = row, target[order], score[order], []
        last = place[place < self.k] == self.k - 1
        self.floor[row[last]] = self.score[last]

    def rows(self) -> pa.RecordBatch:
        self.settle()
        ends = np.searchsorted(self.row, np.arange(len(self.ids) + 1)).astype(np.int32)
        found = pa.StructArray.from_arrays([pa.array(0 - self.score), pa.array(self.target)], ["below", "target"])
        return pa.RecordBatch.from_arrays([self.ids, pa.ListArray.from_arrays(pa.array(ends), found)], names=["id", "found"])


def _packed(vectors: DataFrame, block_rows: int, blocks: int, label: str) -> DataFrame:
    """Rows of many vectors each, by id, so that equal tables give equal blocks; written, as they are read many times.

    About so many blocks share a file.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, block_rows):
                some = batch.slice(start, block_rows)
                whole = pa.array([0, some.num_rows], pa.int32())
                yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(whole, c) for c in some.columns], names=some.schema.names)

    parts = max(1, -(-vectors.count() // (blocks * block_rows)))
    dealt = vectors.repartition(parts, "id").sortWithinPartitions("id")
    return materialize(dealt.mapInArrow(pack, ", ".join(f"{n} array<{t}>" for n, t in vectors.dtypes)), label)


def top_lists(queries: DataFrame, targets: DataFrame, k: int, block_rows: int = 2 * BLOCK_ROWS) -> DataFrame:
    """(id, target, score): for each query the k targets with the highest dot product, in single precision.

    The tables are those of :func:`top_products`, with vectors of floats. A task meets
    one block of queries with one block of targets after the other and keeps k targets
    per query, so what it writes doesn't grow with the number of blocks.
    """
    mine = _packed(queries.select("id", "vector", "without"), block_rows, 1, "query-blocks")
    others = _packed(targets.select(F.col("id").alias("id"), "vector"), block_rows, TARGET_BLOCKS, "target-blocks")
    # A query has a list for each partition of the targets, so these are few.
    others = others.coalesce(max(1, len(others.inputFiles()))).select(F.col("id").alias("target"), F.col("vector").alias("other"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = None
        for batch in batches:
            for i in range(batch.num_rows):
                id_, vector, without, target, other = (batch.column(c)[i].values for c in ("id", "vector", "without", "target", "other"))
                if lists is None or not lists.ids.equals(id_):
                    if lists:
                        yield lists.rows()
                    lists = _Lists(pa.concat_arrays([id_]), k)
                    left = vector.flatten().to_numpy().reshape(len(id_), -1).copy()
                    barred = without.flatten().to_numpy(zero_copy_only=False).copy()
                    barred_row = np.repeat(np.arange(len(id_)), without.value_lengths().fill_null(0).to_numpy())
                ids = target.to_numpy()
                scores = left @ other.flatten().to_numpy().reshape(len(ids), -1).T
                at = np.minimum(np.searchsorted(ids, barred), len(ids) - 1)
                gone = ids[at] == barred
                scores[barred_row[gone], at[gone]] = -np.inf
                lists.add(scores, ids)
        if lists:
            yield lists.rows()

    # The targets are few beside the queries: each task reads the files of its own blocks again, nothing is sent.
    met = mine.crossJoin(others.hint("shuffle_replicate_nl"))
    found = met.mapInArrow(search, "id long, found array<struct<below float, target long>>")
    best = F.slice(F.array_sort(F.flatten(F.collect_list("found"))), 1, k)
    return found.groupBy("id").agg(best.alias("found")).select("id", F.inline("found")).select(
        "id", "target", (F.lit(0).cast("float") - F.col("below")).alias("score")
    )


def gram_matrix(vectors: DataFrame, column: str) -> np.ndarray:
    """Sum of the outer products of all vectors with themselves; each task sends one matrix."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                x = _matrix(pa.chunked_array([batch.column(column)]), batch.num_rows)
                total = total + x.T @ x
        if not isinstance(total, int):
            flat = total.ravel()
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat)], names=["at", "value"])

    cells = vectors.select(column).mapInArrow(partial, "at long, value double").groupBy("at").agg(F.sum("value")).orderBy("at").collect()
    k = round(len(cells) ** 0.5)
    return np.array([c[1] for c in cells]).reshape(k, k)
