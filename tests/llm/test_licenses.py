"""Licence phrases against plain Python, and template wordings with their freedoms."""

from __future__ import annotations

import random
import re

import pytest

from marquee.llm.license_templates import PHRASES, TEMPLATES
from marquee.llm.licenses import compile_template, find_licenses


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def filled(template, rng):
    """A text that a template allows: with and without what may be absent, and names in place of {n}."""
    text = re.sub(r"\[([^\]]*)\]", lambda m: rng.choice(("", m[1])), template)
    return re.sub(r"\{(\d+)\}", lambda m: " ".join(rng.choices(("Jane", "Doe,", "Inc."), k=rng.randrange(int(m[1]) + 1))), text)


def test_places_of_phrases_equal_plain_python(spark):
    # Word soup made up for this test.
    rng = random.Random(8)
    vocabulary = ["MIT", "mit", "License", "license", "licenses", "apache", "general", "public", "gnu", "summit", "émit", "x", "2"]
    texts = [rng.choice((" ", ", ", "\n", "_")).join(rng.choices(vocabulary, k=rng.choice((2, 9, 60)))) for _ in range(150)]
    texts += [None, "", " ", "mit", "license", "mit\x00license", "MİT license", "mit license " * 20_000, "mit license"]
    docs = spark.createDataFrame([(d, t, 5, "x") for d, t in enumerate(texts)], "doc_id long, text string, n_words int, labels string")
    for r in find_licenses(docs).collect():
        words = words_of(texts[r.doc_id])
        places = {
            label: [i for i in range(len(words)) if words[i : i + len(p.split())] == p.split()] for label, p in PHRASES.items()
        }
        every = sorted(i for at in places.values() for i in at)
        labels = ",".join(sorted(label for label, at in places.items() if at))
        expected = (len(words), len(every), every[0] if every else None, every[-1] if every else None, labels)
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == expected, texts[r.doc_id][:80]
        assert set(labels.split(",")) - {""} <= set(r.labels.split(",")) and 0 <= r.score <= 1
    assert find_licenses(docs.limit(0)).count() == 0


def test_templates_accept_what_they_allow_and_nothing_else(spark):
    rng, texts, expected = random.Random(9), [], []
    for label, template in TEMPLATES.items():
        for _ in range(6):
            text = filled(template, rng)
            texts.append(f"Some words first. {text}. Some words after.")
            expected.append((label, True))
            words = text.split()
            fixed = [k for k, w in enumerate(words) if k > 2 and words_of(w) and w not in ("Jane", "Doe,", "Inc.") and w in template.split()]
            words[rng.choice(fixed)] = "zorkish"
            texts.append(" ".join(words))
            expected.append((label, False))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in find_licenses(docs, {}).collect():
        label, there = expected[r.doc_id]
        if there:
            assert label in r.labels.split(",") and r.score > 0.3, (label, texts[r.doc_id])
        elif label not in ("bsd-2-clause", "bsd-3-clause", "gpl-2.0", "gpl-3.0"):
            assert label not in r.labels.split(","), (label, texts[r.doc_id])


def test_longest_wording_and_wrong_templates():
    automaton = compile_template("one two [three [four]] {2} end [tail]")
    for text, taken in (
        ("one two end", 3), ("one two three end tail", 5), ("one two three four end", 5), ("one two a b end more", 5), ("one two a b c end", 0),
        ("one two four end end", 5), ("one two", 0), ("one end", 0),
    ):
        assert automaton.longest(text.encode().split()) == taken, text
    for wrong in ("one", "one [two] three", "{3} one two", "one two [three", "one two] three", ""):
        with pytest.raises(ValueError):
            compile_template(wrong)
