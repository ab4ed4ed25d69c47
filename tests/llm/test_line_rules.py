"""Repeated lines and quality counts against plain Python over made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

from marquee import workspace
from marquee.llm.line_dedup import remove_repeated_lines, repeated_parts
from marquee.llm.quality_rules import judge_quality

SCHEMA = "doc_id long, text string, words string, removed_lines int, lines int"
ODD = [None, "", " \n\n ", "a", "a b\na b", "x\ty\x0bz  w", "#a $b\n\n#a $b"]


def made_up(rng, n):
    lines = [" ".join(rng.choices("abcdefgh", k=rng.choice((1, 3, 6)))) for _ in range(12)]
    return ODD + ["\n".join(rng.choices(lines, k=rng.randrange(1, 12))) for _ in range(n)]


def test_removes_every_run_that_occurred_earlier(spark):
    texts, least = made_up(random.Random(2), 60), 8
    split = [[x.strip(" ") for x in (t or "").split("\n") if x.strip(" ")] for t in texts]
    runs = {}
    for d, lines in enumerate(split):
        for i in range(len(lines)):
            for j in range(i, len(lines)):
                if sum(x.count(" ") + 1 for x in lines[i : j + 1]) >= least:
                    runs.setdefault(tuple(lines[i : j + 1]), []).append((d, i, j))
    gone = {(d, k) for found in runs.values() for d, i, j in found[1:] for k in range(i, j + 1)}
    docs = spark.createDataFrame([(d, t, "", 5, 1) for d, t in enumerate(texts)], SCHEMA)
    for r in remove_repeated_lines(docs, least).collect():
        left = [x for k, x in enumerate(split[r.doc_id]) if (r.doc_id, k) not in gone]
        assert r.removed_lines == len(split[r.doc_id]) - len(left)
        assert r.text == ("\n".join(left) if r.removed_lines else texts[r.doc_id])
    assert remove_repeated_lines(docs.limit(0)).count() == 0


def test_long_repeated_passages_take_one_row_per_run(spark):
    # Lines made up for this test.
    lines = [f"made up line {i} of a long text" for i in range(400)]
    texts = ["\n".join(lines), "\n".join(lines), "\n".join(lines[100:])]
    before = set(workspace._MADE)
    found = repeated_parts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert "Generate" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(sorted(r.places) for r in found.collect()) == [list(range(300)), list(range(400))]
    # Only what the result reads is still there.
    assert [p.rsplit("/", 1)[1][:12] for p in workspace._MADE if p not in before] == ["line-windows"]


def test_removes_passages_inside_lines(spark):
    # Word soup made up for this test.
    rng = random.Random(4)
    words = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    passage = " ".join(words(9) + "." for _ in range(7))
    plain, table = words(120), words(60).replace(" ", "\t")
    ends = [[words(8) + "." for _ in range(2)] for _ in range(2)]
    texts = [f"{a} {passage} {b}" for a, b in ends] + [f"{words(30)} {plain} {words(30)}" for _ in range(2)] + [table, f"{words(3)}\n{table}"]
    out = remove_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    found = {r.doc_id: (r.text, r.removed_lines) for r in out}
    assert all(found[d] == (texts[d], 0) for d in (0, 2, 4))
    assert found[1] == (" ".join(ends[1]), 1)
    left = set(found[3][0].split())
    assert found[3][1] == 1 and len(left & set(plain.split())) < 50 and set(texts[3].split()) - set(plain.split()) <= left
    assert found[5] == (texts[5].split("\n")[0], 1)


def test_returns_texts_without_failing_lines(spark):
    # Page texts made up for this test.
    good = "This line tells a whole story."
    texts = [f"Home\n{good}\n\n# $ | x\n{good}\nAll rights reserved by us.", good, "Menu", "", None]
    out = judge_quality(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in out} == {0: f"{good}\n\n{good}", 1: good, 2: "", 3: "", 4: None}


def test_counts_equal_plain_python(spark):
    texts = made_up(random.Random(3), 60) + ["one two three " * 4000, " ".join(map(str, range(300))) + " ü🙂"]
    docs = spark.createDataFrame([(d, t, "", 5, 1) for d, t in enumerate(texts)], SCHEMA)
    for r in judge_quality(docs).collect():
        text = texts[r.doc_id] or ""
        words = re.findall(r"[^ \t-\r]+", text)
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in (i, i + 1, i + 2)}
        lines = [x for x in text.split("\n") if re.search(r"[^ \t-\r]", x)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected, text[:80]
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (r.kept and r.base_failed)
    assert judge_quality(docs.limit(0)).count() == 0
