"""Licences in documents, found by templates with optional and replaceable text.

Every template becomes an automaton over words. Its states are the template's
words; text that may be absent adds ways around it, and replaceable text adds
states that take any word. An automaton starts only where the first two words of
its template stand, and accepts if all mandatory words follow as written.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marquee.llm.batches import pieces
from marquee.llm.license_templates import PHRASES, TEMPLATES

#: Bytes of words, A to Z in lower case; all others become spaces.
_LETTERS = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()
_WORD = re.compile(rb"[^ ]+")
_MARKUP = re.compile(rb"\[|\]|\{\d+\}|[^ \[\]{}]+")


def _plain(text: bytes) -> bytes:
    return text.translate(_LETTERS)


@dataclass
class Automaton:
    """A template's words as states; sets of states are bits of one number."""

    first: tuple[bytes, bytes]
    takes: dict[bytes, int] = field(default_factory=lambda: defaultdict(int))
    takes_any: int = 0
    after: list[int] = field(default_factory=list)

    @property
    def end(self) -> int:
        return 1 << len(self.after)

    def longest(self, words: Iterable[bytes]) -> int:
        """How many of the words, from the first on, the longest accepted wording takes; 0 for none."""
        active, accepted = 1, 0
        for n, word in enumerate(words, 1):
            left = active & (self.takes.get(word, 0) | self.takes_any)
            active = 0
            while left:
                lowest = left & -left
                active |= self.after[lowest.bit_length() - 1]
                left ^= lowest
            if active & self.end:
                accepted = n
            if not active & ~self.end:
                break
        return accepted


def compile_template(template: str) -> Automaton:
    """The automaton of a template: [text] may be absent, {n} is up to n words of any kind.

    Raises ValueError if brackets don't match, or if the template doesn't begin
    with two mandatory words.
    """
    states: list[bytes | None] = []  # None takes any word
    ways: dict[int, set[int]] = defaultdict(set)  # from the start of what may be absent to its end
    open_at: list[int] = []
    for mark in _MARKUP.findall(re.sub(rb"[^\[\]{}]+", lambda m: _plain(m[0]), template.encode())):
        if mark == b"[":
            open_at.append(len(states))
        elif mark == b"]":
            if not open_at:
                raise ValueError(f"']' without '[' in {template[:60]!r}")
            ways[open_at.pop()].add(len(states))
        elif mark[:1] == b"{":
            for _ in range(int(mark[1:-1])):
                ways[len(states)].add(len(states) + 1)
                states.append(None)
        else:
            states.append(mark)
    if open_at or len(states) < 2 or None in states[:2] or ways.keys() & {0, 1}:
        raise ValueError(f"a template needs matching brackets and two mandatory words at its start: {template[:60]!r}")
    reach = [0] * (len(states) + 1)
    for k in range(len(states), -1, -1):
        reach[k] = 1 << k
        for to in ways[k]:
            reach[k] |= reach[to]
    made = Automaton((states[0], states[1]), after=reach[1:])
    for k, word in enumerate(states):
        if word is None:
            made.takes_any |= 1 << k
        else:
            made.takes[word] |= 1 << k
    return made


class Finder:
    """Finds the places of phrases and template wordings in many texts at once."""

    def __init__(self, phrases: Mapping[str, str], templates: Mapping[str, str]):
        self.by_first: dict[tuple[bytes, bytes], list[tuple[str, bool, Automaton]]] = defaultdict(list)
        for named, base in ((phrases, True), (templates, False)):
            for label, wording in named.items():
                automaton = compile_template(wording)
                self.by_first[automaton.first].append((label, base, automaton))
        starts = defaultdict(list)
        for a, b in self.by_first:
            starts[a].append(re.escape(b))
        self.starts = re.compile(b"|".join(re.escape(a) + b"(?= +(" + b"|".join(b) + rb")(?![^ \n]))" for a, b in starts.items()))

    def __call__(self, texts: list[bytes]) -> tuple[np.ndarray, list[list[tuple[int, int, str, bool]]]]:
        """The number of words of each text, and its finds as (first word, number of words, label, whether a phrase)."""
        joined = b"\n".join(map(_plain, texts))
        data = np.frombuffer(b"\n" + joined, np.uint8) > 32
        begins = np.flatnonzero(data[1:] & ~data[:-1])
        bounds = np.cumsum([0, *(len(t) + 1 for t in texts)])
        firsts = np.searchsorted(begins, bounds)
        found: list[list[tuple[int, int, str, bool]]] = [[] for _ in texts]
        for hit in self.starts.finditer(joined):
            at = hit.start()
            word = int(np.searchsorted(begins, at))
            if begins[word] != at:  # inside a longer word
                continue
            text = int(np.searchsorted(bounds, at, "right")) - 1
            for label, base, automaton in self.by_first.get((hit.group(), hit.group(hit.lastindex)), ()):
                words = (m.group() for m in _WORD.finditer(joined, at, int(bounds[text + 1]) - 1))
                if taken := automaton.longest(words):
                    found[text].append((word - int(firsts[text]), taken, label, base))
        return np.diff(firsts), found


def _covered(found: list[tuple[int, int, str, bool]]) -> int:
    """Words in at least one find; finds come by first word."""
    total = end = 0
    for at, taken, *_ in found:
        total += max(at + taken - max(at, end), 0)
        end = max(end, at + taken)
    return total


def find_licenses(docs: DataFrame, phrases: Mapping[str, str] = PHRASES, templates: Mapping[str, str] = TEMPLATES) -> DataFrame:
    """Licence phrases and wordings in every row's whole text.

    Words are runs of ASCII letters, digits and characters beyond ASCII, A to Z
    in lower case. Returns doc_id, n_words, n_base (places of phrases), first_word
    and last_word (the smallest and largest word number at which a phrase starts,
    null without any), base_labels (of the phrases) and labels (of templates
    too), both distinct, sorted and joined by commas, and score, the share of the
    words that lie in found wordings. A null or empty text has no words, no labels
    and score 0. Other columns are ignored, repeated rows are kept.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    named = dict(phrases), dict(templates)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = Finder(*named)
        for batch in pieces(batches):
            counts, found = finder(batch.column("text").fill_null("").cast(pa.binary()).to_pylist())
            base = [[at for at, _, _, is_base in f if is_base] for f in found]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(counts, pa.int64()),
                    pa.array(map(len, base), pa.int64()),
                    pa.array([min(b, default=None) for b in base], pa.int64()),
                    pa.array([max(b, default=None) for b in base], pa.int64()),
                    pa.array([",".join(sorted({label for _, _, label, is_base in f if is_base})) for f in found], pa.string()),
                    pa.array([",".join(sorted({label for _, _, label, _ in f})) for f in found], pa.string()),
                    pa.array([_covered(f) / n if n else 0.0 for f, n in zip(found, counts.tolist(), strict=True)], pa.float64()),
                ],
                names=["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"],
            )

    schema = (
        f"doc_id {kind}, n_words long, n_base long, first_word long, last_word long,"
        " base_labels string, labels string, score double"
    )
    return docs.select("doc_id", "text").mapInArrow(find, schema)
