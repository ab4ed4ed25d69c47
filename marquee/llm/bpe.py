"""Byte-pair encoding and decoding with word-end vocabularies.

Merges run by a priority queue of merge ranks over a doubly linked list of
symbols: each merge relinks two neighbours and queues the two new pairs;
entries whose symbols have changed since are skipped. Words are encoded once
per worker and then looked up.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from struct import pack

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from marquee.llm.batches import pieces
from marquee.llm.subwords import WordCache

WHITE = b" \t\n\r\x0b\x0c"
PART_BYTES = 1 << 20


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte: itself if visible, else the next one from 256 up."""
    letters, spare = [], 256
    for byte in range(256):
        visible = 33 <= byte <= 126 or 161 <= byte <= 172 or byte >= 174
        letters.append(chr(byte if visible else spare))
        spare += not visible
    return letters


# First and last code points of the letters that Unicode got after version 16. The
# vocabularies' own rules don't take them for letters.
LATER_LETTERS = """
558 558, 58B 58C, 88F 88F, C5C C5C, CDC CDC, 208F 208F, 209D 209F, A7CE A7CF, A7D2 A7D2, A7D4 A7D4, A7DD A7DD,
A7E2 A7E2, A7F1 A7F1, AB6C AB6D, 107BB 107BF, 10940 10959, 10EC5 10EC7, 10ED9 10EEE, 11B0A 11B0A, 11DB0 11DDB,
11DF1 11DF1, 16EA0 16EB8, 16EBB 16ED3, 16FF2 16FF3, 187F8 187FF, 18CD6 18CDA, 18D09 18D20, 18D80 18DF2,
18E00 19191, 191A0 191D2, 1B123 1B128, 1B168 1B168, 1D6A6 1D6A6, 1DF1F 1DF24, 1DF2B 1DF81, 1DF90 1DF96,
1DFCD 1DFFF, 1E6C0 1E6DE, 1E6E0 1E6E2, 1E6E4 1E6E5, 1E6E7 1E6ED, 1E6F0 1E6F4, 1E6FE 1E6FF, 2B73A 2B73F,
2B81E 2B81E, 2CEA2 2CEAD, 323B0 33479, 3D000 3FC3F
"""
# First and last capitals that Unicode got after version 15, and the first one's small letter.
LATER_CAPITALS = """
1C89 1C89 1C8A, A7CB A7CB 264, A7CC A7CC A7CD, A7CE A7CE A7CF, A7D2 A7D2 A7D3, A7D4 A7D4 A7D5, A7DA A7DA A7DB,
A7DC A7DC 19B, 10D50 10D65 10D70, 16EA0 16EB8 16EBB
"""


def _ranges(table: str) -> Iterator[list[int]]:
    return ([int(x, 16) for x in entry.split()] for entry in table.split(","))


class WordEndBpe:
    """A vocabulary file whose words end in a suffix and whose text is lower-cased and split by a pattern.

    Raises ValueError for files that normalise or split text in another way.
    """

    def __init__(self, definition: str):
        file = json.loads(definition)
        model = file["model"]
        steps = [n["type"] for n in (file["normalizer"] or {}).get("normalizers", [])]
        splits = (file["pre_tokenizer"] or {}).get("pretokenizers", [{}])
        if steps != ["NFC", "Replace", "Lowercase"] or splits[0].get("type") != "Split" or not model.get("end_of_word_suffix"):
            raise ValueError("not a lower-casing BPE file with word ends")
        self.suffix: str = model["end_of_word_suffix"]
        self.ids: dict[str, int] = model["vocab"]
        special = {t["content"]: t["id"] for t in file["added_tokens"]}
        self.names = {i: t for t, i in (self.ids | special).items()}
        self.special = special
        self.special_at = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        self.split = regex.compile(splits[0]["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}"))
        # Later letters are split like symbols.
        self.symbols = {c: 1 for first, last in _ranges(LATER_LETTERS) for c in range(first, last + 1)}
        self.small = {c: small + c - first for first, last, small in _ranges(LATER_CAPITALS) for c in range(first, last + 1)}
        self.merges = {}
        for rank, pair in enumerate(model["merges"]):
            a, b = pair if isinstance(pair, list) else pair.split(" ")
            self.merges[self.ids[a], self.ids[b]] = (rank, self.ids[a + b])
        self.letters = byte_letters()
        self.pieces = WordCache(self._piece, 700_000)
        self.words = WordCache(self._word, 250_000)

    def merge(self, symbols: list[int]) -> list[int]:
        """Apply all merges to a word's symbols, lowest rank first and leftmost among equals."""
        n, merges = len(symbols), self.merges
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        queue = []
        for i in range(n - 1):
            if found := merges.get((symbols[i], symbols[i + 1])):
                queue.append((found[0], i, found[1], symbols[i], symbols[i + 1]))
        heapify(queue)
        while queue:
            _, i, joined, left, right = heappop(queue)
            j = after[i]
            if symbols[i] != left or j >= n or symbols[j] != right:
                continue
            symbols[i], symbols[j] = joined, -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if found := merges.get((joined, symbols[k])):
                    heappush(queue, (found[0], i, found[1], joined, symbols[k]))
            h = before[i]
            if h >= 0 and (found := merges.get((symbols[h], joined))):
                heappush(queue, (found[0], h, found[1], symbols[h], joined))
        return [s for s in symbols if s >= 0]

    def _piece(self, piece: str) -> tuple[int, ...]:
        letters = [self.letters[b] for b in piece.encode()]
        letters[-1] += self.suffix
        return tuple(self.merge([self.ids[x] for x in letters if x in self.ids]))

    def encode_word(self, word: bytes) -> list[int]:
        """Token ids of a run of bytes without ASCII white space; special tokens in it keep their own ids."""
        text, out = word.decode("utf-8", "replace"), []
        for part in self.special_at.split(text) if self.special_at else [text]:
            if part in self.special:
                out.append(self.special[part])
                continue
            if part.isascii():
                found = self.split.findall(part.lower())
            else:
                plain = "".join([c.lower() for c in unicodedata.normalize("NFC", part)]).translate(self.small)
                found = [plain[slice(*m.span())] for m in self.split.finditer(plain.translate(self.symbols))]
            for piece in found:
                out += self.pieces[piece]
        return out

    def _word(self, word: bytes) -> tuple[bytes, bytes]:
        ids = self.encode_word(word)
        return pack(f"<{len(ids)}I", *ids), "".join([self.names[i] + " " for i in ids]).encode()

    def encode(self, text: bytes) -> tuple[bytes, bytes]:
        """Packed ids of a text, and the text that they decode to."""
        ids, decoded = [], []
        for part in text_parts(text):
            found = [self.words[w] for w in part.split()]
            ids.append(b"".join([x for x, _ in found]))
            decoded.append(b"".join([x for _, x in found]))
        return b"".join(ids), b"".join(decoded)[:-1]

    def decode(self, ids: bytes) -> str:
        """The vocabulary strings of packed ids, with a space between two."""
        return " ".join([self.names[i] for i in np.frombuffer(ids, "<u4").tolist()])


def text_parts(text: bytes) -> Iterator[bytes]:
    """A text in parts of about a megabyte that end at white space."""
    at = 0
    while at < len(text):
        end = at + PART_BYTES
        while end < len(text) and text[end] not in WHITE:
            end += 1
        yield text[at:end]
        at = end


@lru_cache(maxsize=2)
def load_bpe(definition: str) -> WordEndBpe:
    """The tokenizer of a definition, kept with its words for as long as the worker lives."""
    return WordEndBpe(definition)


def read_definition(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """The text of a vocabulary file in a folder, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def bpe_encode(docs: DataFrame, definition: str) -> DataFrame:
    """All columns of docs with token_ids (packed little-endian 32-bit ids) and decoded_text.

    Special tokens' strings inside a text become their ids. A null text counts as
    empty: no ids and an empty decoded text. Columns of docs with these two names
    are replaced.
    """
    kept = docs.drop("token_ids", "decoded_text")
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_bpe(shared.value)
        for batch in pieces(batches):
            found = [bpe.encode(t) for t in batch.column("text").fill_null("").cast(pa.binary()).to_pylist()]
            ids, texts = pa.array([x for x, _ in found], pa.binary()), pa.array([x for _, x in found], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, ids, texts.cast(pa.string())], names=[*batch.schema.names, "token_ids", "decoded_text"]
            )

    schema = StructType([*kept.schema.fields]).add("token_ids", "binary").add("decoded_text", "string")
    return kept.mapInArrow(encode, schema)
