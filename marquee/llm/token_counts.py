"""Token counts of whole texts, however long, by overlapping chunks.

A text longer than a chunk is encoded in chunks that overlap, with the offset
at which each encoded word begins. Words are encoded independently of each
other, so a place where both chunks begin a word is a stable boundary: what
the earlier chunk has before it and the later one from it on is what encoding
the whole text gives. If an overlap holds no such place, it is doubled.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from marquee.llm.batches import pieces
from marquee.llm.subwords import WordCache

CHUNK, OVERLAP = 1 << 16, 256
_WORD = re.compile(rb"[^ \t-\r]+")


def encode_chunk(data: bytes, start: int, size: int, count: Callable[[bytes], int]) -> tuple[np.ndarray, np.ndarray]:
    """Offsets in the text at which the chunk's words begin, and the tokens of each word."""
    found = [(m.start() + start, count(m.group())) for m in _WORD.finditer(data[start : start + size])]
    both = np.array(found, np.int64).reshape(-1, 2)
    return both[:, 0], both[:, 1]


def count_long(data: bytes, count: Callable[[bytes], int], chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """Tokens of a text from overlapping chunks, spliced where both begin a word."""
    begins, tokens = encode_chunk(data, 0, chunk, count)
    end, total = chunk, 0
    while end < len(data):
        shared = overlap
        while True:
            start = max(end - shared, 0)
            later, later_tokens = encode_chunk(data, start, shared + chunk, count)
            # A chunk's first word may be cut, so it counts only if the other chunk begins it there too.
            common = np.intersect1d(begins, later)
            if len(common) or not len(begins) or start == 0:
                break
            shared *= 2
        place = int(common[-1]) if len(common) else start
        total += int(tokens[begins < place].sum())
        begins, tokens = later[later >= place], later_tokens[later >= place]
        end = start + shared + chunk
    return total + int(tokens.sum())


@lru_cache(maxsize=2)
def _word_counts(definition: str) -> WordCache:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return WordCache(lambda word: len(tokenizer.encode(word.decode("utf-8", "replace"), add_special_tokens=False)), 1_200_000)


def count_tokens(docs: DataFrame, definition: str) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) of every row, as the library counts the whole text.

    ``definition`` is the text of a vocabulary file whose words do not depend on
    the white space around them. A null text counts as empty; other columns of
    docs are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        look_up = _word_counts(shared.value).__getitem__
        for batch in pieces(batches):
            texts = batch.column("text").fill_null("").cast(pa.binary()).to_pylist()
            tokens = [sum(map(look_up, t.split())) if len(t) <= CHUNK else count_long(t, look_up) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(map(len, texts), pa.int64()), pa.array(tokens, pa.int64())],
                names=["doc_id", "n_bytes", "n_tokens"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long")
