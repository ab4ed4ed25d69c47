"""Effects of filters in every order against running the filters one after the other."""

from __future__ import annotations

import random
import re
from itertools import permutations

import numpy as np

from marquee.llm.filter_audit import audit_filters, positional_counts


def failing(rows):
    """The filters that each row fails."""
    out = []
    for doc_id, text, *_ in rows:
        text = text or ""
        words = re.findall(r"[^ \t-\r]+", text)
        fails = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": doc_id is not None and any(o is not None and o < doc_id and (t or "") == text for o, t, *_ in rows),
        }
        out.append({f for f, x in fails.items() if x})
    return out


def run_orders(rows, labels):
    """Every order run filter by filter."""
    fails, out = failing(rows), {}
    good, toxic = ({d for d, *y in labels if y[k] == 1} for k in (0, 1))
    for part in {r[2] or "" for r in rows}:
        docs = [k for k, r in enumerate(rows) if (r[2] or "") == part]
        whole = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = docs
            for step, f in enumerate(order, 1):
                gone = [k for k in left if f in fails[k]]
                earlier = [k for k in docs if f in fails[k] and k not in left]
                left = [k for k in left if k not in gone]
                whole[f] += len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), len(earlier), sum(fails[k] == {f} for k in docs),
                    sum(rows[k][0] in good for k in gone), sum(rows[k][0] in toxic for k in gone),
                ]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(whole[order[step - 1]])
    return {k: tuple(v) for k, v in out.items()}


def test_every_order_equals_running_the_filters(spark):
    # Word soup made up for this test.
    rng, rows = random.Random(3), []
    for d in range(70):
        words = [f"w{rng.randrange(rng.choice((30, 4000)))}" for _ in range(rng.choice((3, 199, 200, 260)))]
        words += rng.choice(([], ["LOUD" * 20], ["50%"], ["#", "CAPITAL" * 9]))
        rows.append((d, rng.choice((" ", "\n ", " ")).join(words), rng.choice(("en", "de", None)), "x", 1))
    rows += [(100 + d, rows[d % 5][1], rng.choice(("en", "de")), "x", 1) for d in range(30)]
    rows += [(200, None, "fr", None, None), (201, "", None, None, None), (None, rows[0][1], "en", None, None), (7, rows[7][1], "de", None, None)]
    rng.shuffle(rows)
    labels = [(d, rng.choice((0, 1, None)), rng.choice((0, 1))) for d in range(0, 120, 2)] + [(None, 1, 1), (999, 1, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, part string, toxic int").repartition(4)
    found = audit_filters(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    expected = run_orders(rows, [y for y in labels if y[0] is not None])
    assert len(found) == len(expected) == 4 * 600
    assert {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in found} == expected


def test_no_documents_and_no_labels(spark):
    docs = spark.createDataFrame([(1, "a b", "en")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_filters(docs.limit(0), labels).count() == 0
    assert {(r.good_lost, r.toxic_lost) for r in audit_filters(docs, labels).collect()} == {(0, 0)}


def test_carry_save_counts_equal_plain_sums():
    rng = np.random.default_rng(1)
    for n in (0, 1, 2, 3, 4, 5, 7, 100, 4321):
        words = rng.integers(0, 1 << 32, n)
        assert positional_counts(words, 32).tolist() == [int((words >> s & 1).sum()) for s in range(32)]
