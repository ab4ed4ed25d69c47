"""Near-duplicate documents by a multi-index Hamming join of MinHash signatures.

A document is the set of its distinct word shingles. Its signature holds 48
MinHash values of 16 bits, cut into chunks. Each chunk is indexed once for every
value left out, so a pair meets under a common key if one chunk differs in at most
one value. The lower the similarity threshold, the shorter the chunks: they are as
long as a pair at the threshold shares no key with a probability below one in a
thousand (8 chunks of 6 values at 80 %: 0.02 %; at 85 %: 0.0006 %).

Keys only propose pairs. Links are confirmed on the full shingle sets:

1. equal sets are merged into one representative;
2. the members of a key are compared with its smallest member, in blocks;
3. where the members of a key still fall into several components, all pairs
   that share it are compared, block by block.

Nothing is capped: a key of any size is split into blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee import workspace
from marquee.llm.batches import pieces
from marquee.llm.components import components
from marquee.llm.wordhash import hash_words, mix, shingle_sets

VALUES, MISSED = 48, 0.001
BLOCK_ROWS, KEY_BLOCK_ROWS, BLOCK_SHINGLES = 256, 2048, 2_000_000

_MULTIPLIERS = mix(np.arange(1, VALUES + 1, dtype=np.uint64)) | np.uint64(1)


def chunk_width(percent: int) -> int:
    """The longest chunk with which pairs at the threshold share a key but for a share below MISSED."""
    same = percent / 100
    for width in (6, 4, 3, 2):
        met = same**width + width * same ** (width - 1) * (1 - same)
        if (1 - met) ** (VALUES // width) < MISSED:
            return width
    return 1  # every pair shares a key


def _signatures(values: np.ndarray, begins: np.ndarray) -> np.ndarray:
    out = np.empty((len(begins), VALUES), np.uint16)
    for k, factor in enumerate(_MULTIPLIERS):
        x = values * factor
        x ^= x >> np.uint64(32)
        out[:, k] = np.minimum.reduceat(x, begins).astype(np.uint16)
    return out


def _index_keys(signatures: np.ndarray, width: int) -> np.ndarray:
    """One key per chunk and left-out value, in that order."""
    keys = np.empty((len(signatures), VALUES), np.uint64)
    for k in range(VALUES):
        first = k // width * width
        key = np.full(len(signatures), k + 1, np.uint64)
        for column in range(first, first + width):
            if column != k:
                key = mix(key * np.uint64(31) + signatures[:, column])
        keys[:, k] = key
    return keys


def _lists(rows: np.ndarray, present: np.ndarray, total: int, kind: pa.DataType) -> pa.Array:
    """Rows of a matrix as lists, null where a document has none."""
    offsets = np.zeros(total + 1, np.int32)
    offsets[1:][present] = rows.shape[1]
    missing = np.ones(total, bool)
    missing[present] = False
    return pa.ListArray.from_arrays(
        pa.array(np.cumsum(offsets), pa.int32()), pa.array(rows.reshape(-1), kind), mask=pa.array(missing)
    )


def sign_documents(docs: DataFrame, shingle: int, width: int) -> DataFrame:
    """Per document: set size, a 128-bit hash of the set, the signature and its index keys."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            values, bounds = shingle_sets(*hash_words(batch.column("text")), shingle)
            sizes = np.diff(bounds)
            some = np.flatnonzero(sizes)
            hashes = np.zeros((2, len(sizes)), np.int64)
            signed = np.empty((0, VALUES), np.uint16)
            if len(some):
                begins = bounds[:-1][some]
                for row, salt in zip(hashes, (np.uint64(0x51ED27), np.uint64(0xA3B195)), strict=True):
                    row[some] = np.add.reduceat(mix(values + salt), begins).view(np.int64)
                signed = _signatures(values, begins)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").cast(pa.int64()),
                    pa.array(sizes.astype(np.int64)),
                    pa.array(hashes[0]),
                    pa.array(hashes[1]),
                    _lists(signed.view(np.int16), some, len(sizes), pa.int16()),
                    _lists(_index_keys(signed, width).view(np.int64), some, len(sizes), pa.int64()),
                ],
                names=["doc_id", "n_shingles", "set_a", "set_b", "signature", "keys"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        sign,
        "doc_id long, n_shingles long, set_a long, set_b long, signature array<short>, keys array<long>",
    )


def _sets(docs: DataFrame, shingle: int) -> DataFrame:
    """The shingle set of each document as sorted 64-bit hashes in one binary value."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            values, bounds = shingle_sets(*hash_words(batch.column("text")), shingle)
            blobs = [values[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(blobs, pa.binary())], names=["rep", "shingles"]
            )

    return docs.select("doc_id", "text").mapInArrow(write, "rep long, shingles binary")


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all intersections of a block's sets."""
    sizes = [len(x) for x in sets]
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, token, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = np.cumsum(count > 1) - 1
    keep = count[token] > 1
    owner, token = owner[keep], shared[token[keep]]
    out = np.diag(np.asarray(sizes, np.float32))
    order = np.argsort(token, kind="stable")
    owner, token = owner[order], token[order]
    np.fill_diagonal(out, 0)
    width = 4096
    for start in range(0, int(token[-1]) + 1 if len(token) else 0, width):
        a, b = np.searchsorted(token, (start, start + width))
        held = np.zeros((len(sets), width), np.float32)
        held[owner[a:b], token[a:b] - start] = 1
        out += held @ held.T
    return out


def _forest(n: int, links: np.ndarray) -> list[tuple[int, int]]:
    """Of the links between n members, enough to connect what they connect."""
    root, kept = list(range(n)), []
    for a, b in links.tolist():
        x, y = a, b
        while root[x] != x:
            root[x] = x = root[root[x]]
        while root[y] != y:
            root[y] = y = root[root[y]]
        if x != y:
            root[max(x, y)] = min(x, y)
            kept.append((a, b))
    return kept


def _exact_links(groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Compare all members (rep) of each group on their full sets; (a, b) links that connect them."""

    def compare(table: pa.Table) -> pa.Table:
        reps = table.column("rep").to_numpy()
        found = [np.frombuffer(x, np.uint64) for x in table.column("shingles").to_pylist()]
        sizes = np.array([len(x) for x in found], np.float64)
        both = _overlaps(found)
        linked = 100 * both >= percent * (sizes[:, None] + sizes[None, :] - both)
        links = _forest(len(reps), np.argwhere(np.triu(linked, 1)))
        a, b = (np.array([reps[x[k]] for x in links], np.int64) for k in (0, 1))
        return pa.table({"a": a, "b": b})

    return groups.join(sets, "rep").groupBy("block").applyInArrow(compare, "a long, b long")


def _blocks_needed(most: int) -> Column:
    """Parts of a group, by its rows and the total of its shingles."""
    return F.ceil(F.greatest(F.col("rows") / most, F.col("total") / BLOCK_SHINGLES)).cast("int")


def _star_groups(members: DataFrame) -> DataFrame:
    """Blocks of the documents that share a key with the same smallest member, which joins each block."""
    pairs = members.where("rep <> center").groupBy("center", "rep").agg(F.first("n_shingles").alias("n"))
    sizes = pairs.groupBy("center").agg(F.count("*").alias("rows"), F.sum("n").alias("total"))
    dealt = pairs.join(sizes, "center").select(
        "center", "rep", F.pmod(F.xxhash64("rep"), _blocks_needed(BLOCK_ROWS)).alias("part")
    )
    block = F.xxhash64("center", "part").alias("block")
    return dealt.select(block, "rep").unionByName(
        dealt.select("center", "part").distinct().select(block, F.col("center").alias("rep"))
    )


def _open_groups(members: DataFrame, found: DataFrame, reps: DataFrame, width: int) -> DataFrame:
    """Of keys whose members lie in several components, the members with a possible link left.

    Two members are compared under the first key that they share, if their
    components differ.
    """
    placed = (
        members.where("size > 2")
        .join(found.withColumnRenamed("node", "rep"), "rep", "left")
        .withColumn("component", F.coalesce("component", "rep"))
    )
    mixed = (
        placed.groupBy("key")
        .agg(
            F.min("component").alias("low"),
            F.max("component").alias("high"),
            F.count("*").alias("rows"),
            F.sum("n_shingles").alias("total"),
        )
        .where("low <> high")
        .select("key", _blocks_needed(KEY_BLOCK_ROWS).alias("parts"))
    )
    part = F.pmod(F.xxhash64("rep"), F.col("parts")).cast("int")
    paired = (
        placed.join(mixed, "key")
        .withColumn("part", part)
        .withColumn("other", F.explode(F.expr("sequence(0, parts - 1)")))
        .where("parts = 1 or other <> part")
        .withColumn("block", F.xxhash64("key", F.least("part", "other"), F.greatest("part", "other")))
        .join(reps.select("rep", "signature"), "rep")
        .select("block", "slot", "rep", "component", "signature")
    )

    def select(table: pa.Table) -> pa.Table:
        n = table.num_rows
        slot = table.column("slot")[0].as_py()
        signed = np.array(table.column("signature").to_pylist(), np.int16).reshape(n, VALUES // width, width)
        component = table.column("component").to_numpy()
        chunk, variant = divmod(slot, width)
        possible = component[:, None] != component[None, :]
        for c in range(chunk + 1):
            errors = (signed[:, None, c] != signed[None, :, c]).sum(2, dtype=np.int16)
            if c < chunk:
                possible &= errors > 1
            elif c == chunk and variant:
                possible &= errors > 0
        return table.select(["block", "rep"]).filter(pa.array(possible.any(1)))

    return paired.groupBy("block").applyInArrow(select, "block long, rep long")


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets overlap by ``percent`` of their union or more.

    Returns doc_id, n_shingles, component_id (the smallest doc_id reachable over
    links) and kept (doc_id = component_id). Letters A to Z count as lower case. A
    text with fewer words than a shingle is one shingle; a null or wordless text
    has none and is linked with nothing. Repeated rows of one doc_id share their
    component. A row without doc_id is never linked: its component_id is null and
    it is kept. Columns other than doc_id and text are ignored.
    """
    width = chunk_width(percent)
    signed = workspace.materialize(sign_documents(docs, shingle, width), "signatures")
    usable = signed.where("n_shingles > 0 and doc_id is not null")
    same = ["n_shingles", "set_a", "set_b"]
    reps = workspace.materialize(
        usable.groupBy(*same).agg(
            F.min("doc_id").alias("rep"), F.first("signature").alias("signature"), F.first("keys").alias("keys")
        ),
        "shingle-sets",
    )
    keys = reps.select("rep", "n_shingles", F.posexplode("keys").alias("slot", "key"))
    shared = (
        keys.groupBy("key").agg(F.count("*").alias("size"), F.min("rep").alias("center")).where("size > 1")
    )
    members = workspace.materialize(keys.join(shared, "key"), "shared-keys")
    proposed = members.select(F.col("rep").alias("doc_id")).distinct()
    sets = workspace.materialize(
        _sets(docs.select("doc_id", "text").join(proposed, "doc_id", "left_semi").dropDuplicates(["doc_id"]), shingle),
        "full-sets",
    )
    near = workspace.materialize(_exact_links(_star_groups(members), sets, percent), "near-links")
    rest = _exact_links(_open_groups(members, components(near), reps, width), sets, percent)
    found = components(near.unionByName(rest)).withColumnRenamed("node", "rep")
    classes = reps.select(*same, "rep").join(found, "rep", "left")
    classes = classes.select(*same, F.coalesce("component", "rep").alias("component"))
    placed = signed.select("doc_id", *same).join(classes, same, "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return placed.select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")
    )
