"""Benchmark passages in made-up documents: exact, edited, and absent."""

from __future__ import annotations

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from marquee.llm.decontamination import GAP, MATCH, MISMATCH, align, find_contamination

DOCS, ITEMS = "doc_id long, text string, item_id string, score string", "item_id long, text string, doc_id long"


@given(st.lists(st.integers(0, 3), max_size=9), st.lists(st.integers(0, 3), max_size=12))
@settings(max_examples=300, deadline=None)
def test_alignment_scores_every_cell(item, passage):
    table = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, a in enumerate(item, 1):
        for j, b in enumerate(passage, 1):
            pair = table[i - 1, j - 1] + (MATCH if a == b else MISMATCH)
            table[i, j] = max(0, pair, table[i - 1, j] + GAP, table[i, j - 1] + GAP)
    assert align(np.array(item, np.uint64), np.array(passage, np.uint64))[0] == table.max()


def test_finds_copies_and_edited_copies_only(spark):
    rng = random.Random(8)
    words = [f"v{i}" for i in range(800)]
    items = [(i, " ".join(rng.choices(words, k=30)), 1) for i in range(20)] + [(90, None, 1), (91, "", 1), (None, "v1 v2", 1), (92, "lone", 1)]
    docs, expected = [], set()
    for d in range(120):
        text = rng.choices(words, k=rng.choice((5, 80, 3000)))
        if d % 3 == 0:
            item = items[d % 20]
            copy = item[1].upper().split()
            for _ in range(d % 4):  # an edit: a word changed, lost or added
                k = rng.randrange(len(copy))
                copy[k : k + rng.choice((0, 1))] = rng.choice(([], ["new"]))
            place = rng.randrange(len(text))
            text[place:place] = copy
            expected.add((d, item[0]))
        docs.append((d, " ".join(text), "a", "b"))
    docs += [(500, None, "a", "b"), (501, " ", "a", "b"), (502, "Lone", "a", "b")]
    found = find_contamination(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == expected | {(502, 92)}


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b c d", "", "")], DOCS), spark.createDataFrame([(1, "a b c d", 1)], ITEMS)
    assert find_contamination(docs.limit(0), items).count() == 0
    assert find_contamination(docs, items.limit(0)).count() == 0
    assert find_contamination(docs, items).first().end_word == 4


def test_texts_without_any_seed(spark):
    docs = spark.createDataFrame([(1, "none of these words is wanted", "", "")], DOCS)
    assert find_contamination(docs, spark.createDataFrame([(1, "a b c d", 1)], ITEMS)).count() == 0
