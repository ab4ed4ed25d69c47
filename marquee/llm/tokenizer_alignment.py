"""Which tokens of two tokenizers stand for the same stretches of text.

Both tokenizers say where their tokens lie: one in characters, the other as spans in
which the bytes of a rare character share one place. These are coarse cuts; where
several tokens share a character, the bytes that the tokens decode to give the exact
ends. Places where tokens of both end cut a text into groups, and within a group every
token of one is linked with every token of the other.

Neither tokenizer joins text across a space that follows a word, so a text is cut
there and each different piece is aligned once per block of documents. What the corpus says about a pair of ids comes back once per block, so
frequent pairs make no hot keys, and texts are tokenized only once.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType
from tokenizers import Tokenizer

from marquee import workspace
from marquee.llm.batches import pieces
from marquee.llm.bpe import byte_letters

BLOCK_BYTES, TOGETHER = 4_000_000, 10_000
#: All that either tokenizer may take for white space or write in its place.
_SPACE = r"\s\u180e\u2581"
_ODD_SPACE = re.compile(f"^ |[{_SPACE}] | $")
_CUT = re.compile(rf"[^{_SPACE}] (?!\Z)")
_ENDS_ODD = re.compile(rf"[{_SPACE}]\Z")
_BYTE = re.compile("<0x[0-9A-F]{2}>")


class Tokens(NamedTuple):
    """Tokens of one tokenizer: ids, where each ends, in bytes, and the bytes of all."""

    ids: np.ndarray
    ends: np.ndarray
    data: bytes


class Groups(NamedTuple):
    """Groups of many pieces of text, one piece after the other.

    ``figures`` has a row for each piece: tokens of a, of b, groups and links.
    ``sizes`` says how many of ``pairs`` each piece has. A pair is an id of a and one of
    b in one number; ``times`` is how often it is linked.
    """

    figures: np.ndarray
    names: list[str]
    sizes: np.ndarray
    pairs: np.ndarray
    times: np.ndarray


def text_pieces(text: str) -> list[str]:
    """A space and the text, cut before each space that follows a word."""
    if not _ODD_SPACE.search(text):
        return [" " + w for w in text.split(" ")]
    text = " " + text
    cuts = [0, *(m.start() + 1 for m in _CUT.finditer(text)), len(text)]
    return [text[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


def _expand(sizes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size says, one run after the other."""
    return np.arange(int(sizes.sum())) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def _places(spans: list[tuple[int, int]]) -> np.ndarray:
    return np.fromiter(chain.from_iterable(spans), np.int64, 2 * len(spans)).reshape(-1, 2)


class Aligner:
    """Aligns a byte-level BPE file (a) with a sentencepiece model that adds a space (b)."""

    def __init__(self, definition: str, model: bytes):
        self.a = Tokenizer.from_str(definition)
        self.a.encode_special_tokens = True
        self.a.no_truncation()
        self.a.no_padding()
        byte = {letter: k for k, letter in enumerate(byte_letters())}
        self.a_bytes = [b""] * self.a.get_vocab_size()
        for token, i in json.loads(definition)["model"]["vocab"].items():
            if byte.keys() >= set(token):
                self.a_bytes[i] = bytes(map(byte.__getitem__, token))
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_is_byte = np.array([bool(_BYTE.fullmatch(p)) for p in names])
        self.b_bytes = [bytes.fromhex(p[3:5]) if x else p.replace("\u2581", " ").encode() for p, x in zip(names, self.b_is_byte, strict=True)]
        #: Each id as text, followed by what can follow it.
        self.written = [f"{i}{after}" for i in range(max(len(self.a_bytes), len(names))) for after in ",|;\n"]

    def tokens_a(self, text: str) -> Tokens:
        """Tokens of a. Their places are in characters; inside a character that several share, their own bytes tell."""
        found = self.a.encode(text, add_special_tokens=False)
        ids, places = np.array(found.ids, np.int64), _places(found.offsets)
        parts = [self.a_bytes[i] for i in found.ids]
        whole = np.frombuffer(text.encode(), np.uint8)
        ends = np.append(np.flatnonzero(whole & 0xC0 != 0x80), len(whole))[places[:, 1]]
        shares = np.append(places[1:, 0] < places[:-1, 1], False)
        return Tokens(ids, np.where(shares, np.cumsum([len(p) for p in parts]), ends), b"".join(parts))

    def tokens_b(self, text: str) -> Tokens:
        """Tokens of b, which adds the first space itself. Its spans don't part the bytes of a rare character."""
        found = self.b.encode(text[1:], return_type="offset_mapping", return_bytes=True, num_threads=1)
        ids, ends = np.array(found["ids"], np.int64), _places(found["offsets"])[:, 1] + 1
        parts = [self.b_bytes[i] for i in found["ids"]]
        return Tokens(ids, np.where(self.b_is_byte[ids], np.cumsum([len(p) for p in parts]), ends), b"".join(parts))

    def encoded(self, parts: list[str]) -> Iterator[tuple[list[str], Tokens, Tokens]]:
        """Tokens of pieces joined to one text, without those that either tokenizer doesn't give back byte for byte."""
        text = "".join(parts)
        a, b = self.tokens_a(text), self.tokens_b(text)
        if a.data == b.data == text.encode():
            yield parts, a, b
        elif len(parts) > 1:
            yield from self.encoded(parts[: len(parts) // 2])
            yield from self.encoded(parts[len(parts) // 2 :])

    def align(self, parts: list[str]) -> Iterator[tuple[list[str], Groups]]:
        """Groups of different pieces; those without tokens are left out.

        Most pieces are encoded together, as they don't affect each other. One that
        ends in white space might, so it stands alone.
        """
        alone = [p for p in parts if _ENDS_ODD.search(p)]
        joined = [p for p in parts if not _ENDS_ODD.search(p)] if alone else parts
        for some in [joined[k : k + TOGETHER] for k in range(0, len(joined), TOGETHER)] + [[p] for p in alone]:
            for usable, a, b in self.encoded(some):
                yield usable, self._groups(usable, a, b)

    def _groups(self, parts: list[str], a: Tokens, b: Tokens) -> Groups:
        cuts = np.intersect1d(a.ends, b.ends, assume_unique=True)
        group_a, group_b = np.searchsorted(cuts, a.ends), np.searchsorted(cuts, b.ends)
        count_a, count_b = np.bincount(group_a), np.bincount(group_b)
        piece = np.searchsorted(np.cumsum([len(p.encode()) for p in parts]), cuts)
        of_group = np.column_stack((count_a, count_b, np.ones_like(count_a), count_a * count_b))
        first = np.searchsorted(piece, np.arange(len(parts)))
        # What follows each token: one of its group, the other tokenizer's, the next group, or the next piece.
        after_a, after_b = np.zeros_like(group_a), np.zeros_like(group_b)
        after_a[np.cumsum(count_a) - 1] = 1
        after_b[np.cumsum(count_b) - 1] = np.where(np.append(piece[1:] != piece[:-1], True), 3, 2)
        order = np.argsort(np.concatenate((2 * group_a, 2 * group_b + 1)), kind="stable")
        written = np.concatenate((4 * a.ids + after_a, 4 * b.ids + after_b))[order]
        names = "".join([self.written[k] for k in written.tolist()]).split("\n")[:-1]
        # Different ids of each group with their numbers, so that a long group of equal tokens stays small.
        seen_a, n_a = np.unique(group_a << 32 | a.ids, return_counts=True)
        seen_b, n_b = np.unique(group_b << 32 | b.ids, return_counts=True)
        kinds_b = np.bincount(seen_b >> 32)
        partners = kinds_b[seen_a >> 32]
        at_b = _expand(partners, (np.cumsum(kinds_b) - kinds_b)[seen_a >> 32])
        pairs = np.repeat((seen_a & 0xFFFFFFFF) << 32, partners) | seen_b[at_b] & 0xFFFFFFFF
        sizes = np.bincount(piece, np.bincount(seen_a >> 32) * kinds_b, len(parts)).astype(np.int64)
        return Groups(np.add.reduceat(of_group, first), names, sizes, pairs, np.repeat(n_a, partners) * n_b[at_b])


@lru_cache(maxsize=1)
def _load(definition: str, model: bytes) -> Aligner:
    return Aligner(definition, model)


def align_block(aligner: Aligner, texts: list[str]) -> dict[str, object]:
    """Align a block of texts: figures and pieces of each text, pairs of each piece, and how many texts hold each pair.

    Pairs linked more than once in a piece are listed with how often.
    """
    number: dict[str, int] = {}
    cut = [text_pieces(text) if text else [] for text in texts]
    found = []
    for parts, groups in aligner.align(list(dict.fromkeys(p for parts in cut for p in parts))):
        number.update(zip(parts, range(len(number), len(number) + len(parts)), strict=True))
        found.append(groups)
    names = [name for groups in found for name in groups.names]
    figures, sizes, flat, times = (
        np.concatenate([np.empty(shape, np.int64), *(getattr(g, field) for g in found)])
        for field, shape in (("figures", (0, 4)), ("sizes", 0), ("pairs", 0), ("times", 0))
    )
    starts = np.cumsum(sizes) - sizes
    pairs, place = np.unique(flat, return_inverse=True)
    holders, held, sums, digests = np.zeros(len(pairs), np.int64), [], [], []
    for parts in cut:
        rows = [number.get(p, -1) for p in parts]
        if not rows or -1 in rows:
            rows = []
        held.append(rows)
        sums.append(figures[rows].sum(0).tolist() if rows else [0] * 4)
        digests.append(hashlib.sha256(";".join([names[k] for k in rows]).encode()).hexdigest() if rows else "")
        if rows:
            used = np.unique(rows)
            holders[np.unique(place[_expand(sizes[used], starts[used])])] += 1
    often = np.flatnonzero(times > 1)
    return {
        "figures": sums, "digests": digests, "held": held, "pairs": pairs, "holders": holders,
        "sizes": sizes, "places": place, "often": often, "times": times[often],
    }


_BLOCK = (
    "block long, figures array<array<long>>, digests array<string>, held array<array<int>>, pairs array<long>,"
    " holders array<long>, sizes array<int>, places array<int>, often array<int>, times array<long>"
)


def _aligned_blocks(docs: DataFrame, definition: str, model: bytes) -> DataFrame:
    """A row for each block of documents, with their ids and what :func:`align_block` finds."""
    shared = docs.sparkSession.sparkContext.broadcast((definition, model))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, first = _load(*shared.value), TaskContext.get().partitionId() << 32
        for batch in pieces(batches, size=BLOCK_BYTES):
            made = align_block(aligner, batch.column("text").fill_null("").to_pylist())
            ids = pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch.column("doc_id"))
            kinds = {"figures": pa.list_(pa.int64()), "digests": pa.string(), "held": pa.list_(pa.int32()), "pairs": pa.int64(), "holders": pa.int64(), "times": pa.int64()}
            rest = [pa.array([x], pa.list_(kinds.get(name, pa.int32()))) for name, x in made.items()]
            yield pa.RecordBatch.from_arrays([pa.array([first], pa.int64()), *rest, ids], names=["block", *made, "ids"])
            first += 1

    schema = StructType.fromDDL(_BLOCK).add("ids", ArrayType(docs.schema["doc_id"].dataType))
    return docs.select("doc_id", "text").mapInArrow(align, schema)


def _sum_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document of each block, with what its links add up to."""
    for batch in batches:
        for k in range(batch.num_rows):
            row = {name: batch.column(name)[k].values for name in batch.schema.names if name != "block" and batch.column(name)[k].is_valid}
            worth = np.zeros((len(row["pairs"]), 2), np.int64)
            if "known" in row:
                known = row["known"]
                at = known.field("place").to_numpy()
                worth[at, 0] = known.field("documents").to_numpy()
                worth[at, 1] = known.field("best").cast(pa.int8()).to_numpy()
            links = worth[row["places"].to_numpy()]
            links[row["often"].to_numpy()] *= row["times"].to_numpy()[:, None]
            upto = np.vstack((np.zeros((1, 2), np.int64), np.cumsum(links, 0)))
            ends = np.concatenate(([0], np.cumsum(row["sizes"].to_numpy())))
            of_piece = upto[ends[1:]] - upto[ends[:-1]]
            held = row["held"]
            bounds = held.offsets.to_numpy()
            upto = np.vstack((np.zeros((1, 2), np.int64), np.cumsum(of_piece[held.values.to_numpy()[bounds[0] : bounds[-1]]], 0)))
            sums = upto[bounds[1:] - bounds[0]] - upto[bounds[:-1] - bounds[0]]
            figures = row["figures"].flatten().to_numpy().reshape(-1, 4)
            yield pa.RecordBatch.from_arrays(
                [row["ids"], *map(pa.array, figures.T), pa.array(sums[:, 1]), pa.array(sums[:, 0]), row["digests"]],
                names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"],
            )


def align_tokenizers(docs: DataFrame, definition: str, model: bytes) -> DataFrame:
    """Links between the tokens of two tokenizers in every row's whole text.

    ``definition`` is the text of a byte-level BPE file (a), which reads a space and
    then the text; ``model`` a sentencepiece model (b), which adds that space itself.
    Strings of special tokens are plain text. A pair of ids counts as many documents
    as hold it linked. Returns doc_id, n_a, n_b (tokens), n_groups, n_links, n_best
    (links whose pair counts most among those of its a id, ties included), count_sum
    (of all links' pairs) and groups_sha256, the digest of the groups, written as
    a1,a2|b1;a3|b2,b3.

    A text that is null or empty, or that either tokenizer doesn't give back byte for
    byte, has no tokens: all figures are 0 and the digest is ''. Repeated rows count
    as documents of their own. Other columns are ignored.
    """
    blocks = workspace.materialize(_aligned_blocks(docs, definition, model), "aligned-blocks", large_rows=True)
    held = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "holders")).alias("place", "x"))
    held = held.select("block", "place", "x.pairs", "x.holders")
    counts = held.groupBy("pairs").agg(F.sum("holders").alias("documents"))
    # An id of a is linked with at most as many ids as b has.
    most = F.max("documents").over(Window.partitionBy(F.shiftright("pairs", 32)))
    counts = counts.select("pairs", "documents", (F.col("documents") == most).alias("best"))
    known = held.join(counts, "pairs").groupBy("block").agg(F.collect_list(F.struct("place", "documents", "best")).alias("known"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return blocks.drop("holders").join(known, "block", "left").mapInArrow(
        _sum_links,
        f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string",
    )


def read_tokenizers(a: str = "byte_bpe_50k.json", b: str = "piece_bpe_32k.model", folder: str | None = None) -> tuple[str, bytes]:
    """The contents of both files in a folder, by default the one that TOKENIZER_DIR names."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, a), encoding="utf-8") as one, open(os.path.join(folder, b), "rb") as other:
        return one.read(), other.read()
