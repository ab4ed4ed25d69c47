"""Near-duplicate groups against all pairs compared one by one."""

from __future__ import annotations

import random
import re

from marquee.llm.near_duplicates import near_duplicates

SCHEMA = "doc_id long, text string, keys string, component int"


def brute_force(rows, shingle, percent):
    sets = {}
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = {tuple(words[i : i + shingle]) for i in range(len(words) - shingle + 1)}
        sets[doc_id] = runs or ({tuple(words)} if words else set())
    group = {d: d for d in sets}
    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                low, high = sorted((group[a], group[b]))
                group = {d: low if g == high else g for d, g in group.items()}
    return {d: (len(sets[d]), group[d], group[d] == d) for d in ids}


def made_up_texts():
    """Invented word soup: groups of copies with a few words changed, and odd texts."""
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(500)]
    texts = []
    for _ in range(12):
        base = rng.choices(vocabulary, k=rng.choice((30, 60, 200)))
        for _ in range(25):
            copy = list(base)
            for _ in range(rng.randrange(0, 6)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
    texts += [None, "", " \n\t ", "one", "One", "one two", "one\ttwo", "ÄÖ x", "äö x", " ", "same " * 3000, "same " * 9]
    rng.shuffle(texts)
    return [(7 * i + 3, text, "x", 1) for i, text in enumerate(texts)]


def test_groups_equal_all_pairs(spark):
    rows = made_up_texts()
    docs = spark.createDataFrame(rows, SCHEMA)
    for shingle, percent in ((3, 85), (5, 80)):
        found = {r[0]: tuple(r)[1:] for r in near_duplicates(docs, shingle, percent).collect()}
        assert found == brute_force(rows, shingle, percent)


def test_groups_of_loosely_similar_texts(spark):
    # Word soup made up for this test: triples with a quarter of the shingles changed.
    rng = random.Random(6)
    texts = []
    for _ in range(100):
        base = [f"w{rng.randrange(10**5)}" for _ in range(90)]
        for _ in range(3):
            start = rng.randrange(60)
            texts.append(" ".join(base[:start] + [f"v{rng.randrange(10**5)}" for _ in range(22)] + base[start + 22 :]))
    rows = [(i, text, "x", 1) for i, text in enumerate(texts)]
    found = {r[0]: tuple(r)[1:] for r in near_duplicates(spark.createDataFrame(rows, SCHEMA), 3, 50).collect()}
    assert found == brute_force(rows, 3, 50)


def test_rows_without_id_and_repeated_rows(spark):
    rows = [(None, "a b c d e f", None, None), (4, "a b c d e f", None, None), (4, "a b c d e f", None, None)]
    out = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.component_id, r.kept) for r in out) == [(0, None, True), (4, 4, True), (4, 4, True)]


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
