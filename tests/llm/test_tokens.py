"""Own byte-pair encoding and chunked counts against the tokenizers library."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from marquee.llm.bpe import bpe_encode, load_bpe, read_definition
from marquee.llm.token_counts import count_long, count_tokens

# Made-up texts with odd letters, spaces and special tokens.
TEXTS = [
    None, "", " \n ", "Hello  World's 123 <|endoftext|>x<|startoftext|> naïve 🙂\x00 a", "ΣΑΣ İstanbul ǅ ﬁ Å é à́",
    "a\x0bb\x1cd\x85f\xa0g", "don't I'LL we'Ve '", "x" * 3000, "日本語 ١٢٣ ½²", "﻿a a­b", "a\U0003d000b \u0558x \U000323b0", "word " * 40_000 + "end",
]
SCHEMA = "doc_id long, text string, token_ids int, n_tokens string"


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_str(read_definition())


@given(st.text(st.characters(exclude_categories=["Cs"]), max_size=60))
@settings(max_examples=150, deadline=None)
def test_any_text_encodes_and_decodes_as_in_the_library(text):
    definition = read_definition()
    library = _library(definition)
    ids, decoded = load_bpe(definition).encode(text.encode("utf-8", "replace"))
    expected = library.encode(text.encode("utf-8", "replace").decode(), add_special_tokens=False).ids
    assert np.frombuffer(ids, "<u4").tolist() == expected
    assert decoded.decode() == load_bpe(definition).decode(ids) == library.decode(expected, skip_special_tokens=False)


def _library(definition, kept={}):
    return kept.setdefault(definition, Tokenizer.from_str(definition))


def test_tables_match_the_library(spark, library):
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(TEXTS)], SCHEMA)
    expected = [library.encode(t or "", add_special_tokens=False).ids for t in TEXTS]
    encoded = {r.doc_id: r for r in bpe_encode(docs, read_definition()).collect()}
    counted = {r.doc_id: r for r in count_tokens(docs, read_definition()).collect()}
    for i, (text, ids) in enumerate(zip(TEXTS, expected, strict=True)):
        assert np.frombuffer(encoded[i].token_ids, "<u4").tolist() == ids
        assert encoded[i].decoded_text == library.decode(ids, skip_special_tokens=False)
        assert (counted[i].n_bytes, counted[i].n_tokens) == (len((text or "").encode()), len(ids))
    assert bpe_encode(docs.limit(0), read_definition()).count() == count_tokens(docs.limit(0), read_definition()).count() == 0


@given(st.lists(st.binary(max_size=30), max_size=40), st.integers(1, 40), st.integers(1, 12))
@settings(max_examples=150, deadline=None)
def test_chunks_splice_to_the_whole(words, chunk, overlap):
    text = b" ".join(words)
    assert count_long(text, len, chunk, overlap) == sum(map(len, text.split()))
