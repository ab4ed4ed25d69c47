"""Aligned tokens against whole texts encoded at once and every pair of tokens compared."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from marquee.llm.bpe import byte_letters
from marquee.llm.tokenizer_alignment import Aligner, align_tokenizers, read_tokenizers, text_pieces

# Made-up texts with odd letters, spaces and strings of special tokens.
TEXTS = [
    None, "", " ", "  two  spaces ", "end ", "a\n b\n  c\t d \n", "héllo 日本語 \U0001d518x", "plain words and plain words",
    "mark \u2581 here", "<|endoftext|> <s> </s> <unk> <0x41>", "x" * 400, "a\u00a0 b\u3000 c\x85 d\x1c e\u2028 f", "\x00 nul", "ab " * 30_000,
    "plain words and plain words", "\ufeffbom é \u180e q", "don't I'LL 12 345,6",
]


@pytest.fixture(scope="module")
def aligner():
    return Aligner(*read_tokenizers())


def tokens(aligner, text):
    """(id, end in bytes) of both tokenizers over the whole text, from decoded bytes alone; None if these differ from it."""
    letters = {x: k for k, x in enumerate(byte_letters())}
    a = aligner.a.encode(" " + text, add_special_tokens=False)
    b = aligner.b.encode(text)
    out = []
    for ids, parts in ((a.ids, [bytes(map(letters.get, t)) for t in a.tokens]), (b, [aligner.b_bytes[i] for i in b])):
        if b"".join(parts) != (" " + text).encode() or not text:
            return None
        ends, at = [], 0
        for part in parts:
            at += len(part)
            ends.append(at)
        out.append(list(zip(ids, ends, strict=True)))
    return out


def brute_force(aligner, text):
    """Groups of a text as lists of ids."""
    both = tokens(aligner, text or "")
    if both is None:
        return []
    a, b = both
    cuts = sorted({e for _, e in a} & {e for _, e in b})
    return [([i for i, e in a if lo < e <= hi], [i for i, e in b if lo < e <= hi]) for lo, hi in zip([0, *cuts], cuts)]


def write(groups):
    return ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)


@given(st.text(st.sampled_from("ab .\n\t\u00a0\u3000\u180eé日\U0001f642'1\u2581\x85\x1f"), max_size=30) | st.text(max_size=30))
@settings(max_examples=300, deadline=None)
def test_pieces_align_like_the_whole_text(text):
    aligner = _aligner()
    parts = text_pieces(text) if text else []
    assert not text or "".join(parts) == " " + text
    names = {p: n for some, groups in aligner.align(list(dict.fromkeys(parts))) for p, n in zip(some, groups.names, strict=True)}
    found = ";".join(names[p] for p in parts) if names.keys() >= set(parts) else ""
    assert found == write(brute_force(aligner, text))


def _aligner(kept=[]):
    return kept[0] if kept else kept.append(Aligner(*read_tokenizers())) or kept[0]


def test_links_are_counted_over_all_documents(spark, aligner):
    texts = [t for t in TEXTS if t is None or len(t) < 1000]
    groups = [brute_force(aligner, t) for t in texts]
    documents = Counter(pair for g in groups for pair in {(x, y) for a, b in g for x in a for y in b})
    most = defaultdict(int)
    for (x, _), n in documents.items():
        most[x] = max(most[x], n)
    rows = [(k, t, 5, "x") for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, pairs int, block string").repartition(3)
    out = {r.doc_id: tuple(r)[1:] for r in align_tokenizers(docs, *read_tokenizers()).collect()}
    assert len(out) == len(texts)
    for k, g in enumerate(groups):
        links = [(x, y) for a, b in g for x in a for y in b]
        assert out[k] == (
            sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), len(links),
            sum(documents[p] == most[p[0]] for p in links), sum(documents[p] for p in links),
            hashlib.sha256(write(g).encode()).hexdigest() if g else "",
        ), texts[k]


def test_long_texts_and_empty_tables(spark, aligner):
    docs = spark.createDataFrame([(None, TEXTS[13]), (1, None)], "doc_id long, text string")
    long, none = sorted(align_tokenizers(docs, *read_tokenizers()).collect(), key=lambda r: -r.n_a)
    assert (long.doc_id, long.n_a, long.count_sum) == (None, len(tokens(aligner, TEXTS[13])[0]), long.n_links)
    assert tuple(none) == (1, 0, 0, 0, 0, 0, 0, "")
    assert align_tokenizers(docs.limit(0), *read_tokenizers()).count() == 0
