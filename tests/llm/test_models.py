"""Both text classifiers on made-up documents: held-out accuracy and odd rows."""

from __future__ import annotations

import random

from marquee.llm.quality import classify_quality
from marquee.llm.toxicity import classify_toxicity


def test_classifiers_find_the_marked_words(spark):
    rng, docs, labels = random.Random(4), [], []
    for d in range(600):
        words = ["".join(rng.choices("abcdeilnorst", k=rng.randrange(2, 8))) for _ in range(rng.choice((8, 40, 150)))]
        bad = d % 3 == 0
        if bad:
            for _ in range(1 + len(words) // 20):
                words[rng.randrange(len(words))] = rng.choice(("zorkish", "quagful", "vexxed"))
        docs.append((d, " ".join(words), "x"))
        labels.append((d, int(not bad), int(bad)))
    docs += [(None, "plain words", "x"), (900, None, "x"), (901, "", "x"), (902, "w" * 100_000, "x"), (903, "a b " * 50_000, None)]
    table = spark.createDataFrame(docs, "doc_id long, text string, toxic_score string")
    known = spark.createDataFrame([*labels, (None, 1, 1), (902, None, None)], "doc_id long, quality int, toxic int")
    for classify, column in ((classify_toxicity, 2), (classify_quality, 1)):
        rows = classify(table, known).collect()
        assert len(rows) == len(docs) and all(0 <= r.score <= 1 for r in rows)
        held = [r for r in rows if r.held_out and r.doc_id is not None and r.doc_id < 600]
        right = sum(r.predicted == labels[r.doc_id][column] for r in held)
        assert held and right >= 0.9 * len(held), (classify.__name__, right, len(held))
        assert classify(table, known.limit(0)).count() == len(docs)
        assert classify(table.limit(0), known).count() == 0
