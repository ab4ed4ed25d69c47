"""How the filters of a cleaning pipeline interact, in every order they could run.

A document survives a set of filters if it fails none of them. Each document becomes
one word of 2**n bits for n filters: bit s is 1 if the document survives set s, where
the bits of s name the set's filters. Counting the ones at every bit position over
many documents gives the survivors of every set at once; carry-save adders do that
for whole columns of words. What a filter removes in any order is a difference of two
such counts, so one pass over the documents answers all orders.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee import workspace

#: When a document fails, by filter: conditions on its text t and its words.
TEXT_FILTERS = {
    "A": "size(words) < 200",
    "B": "100 * size(array_distinct(words)) < 50 * size(words)",
    "C": "100 * length(regexp_replace(t, '[^A-Z]+', '')) > 3 * length(t)",
    "D": "t rlike '[#$%&*|]'",
}
#: The filter that removes copies; it comes after those on the text.
COPIES = "E"


def judge_texts(docs: DataFrame, filters: Mapping[str, str] = TEXT_FILTERS) -> DataFrame:
    """(doc_id, part, digest, failed): a digest of each text, and a bit for each filter that it fails."""
    split = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("t"))
    split = split.withColumn("words", F.expr(r"array_remove(split(t, '[ \\t-\\r]+'), '')"))
    bits = [F.expr(f"if({fails}, {1 << k}, 0)") for k, fails in enumerate(filters.values())]
    return split.select("doc_id", "part", F.unhex(F.sha2("t", 256)).alias("digest"), sum(bits, F.lit(0)).alias("failed"))


def mark_copies(judged: DataFrame, bit: int) -> DataFrame:
    """(doc_id, part, failed): set the bit of rows whose text a row with a smaller doc_id has too.

    The smallest doc_id of each text is found by digest, and meets its row by doc_id:
    the rows of a text with very many copies stay spread over all tasks. Rows without
    doc_id neither are copies nor have any.
    """
    first = judged.where("doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    first = first.groupBy("doc_id").agg(F.collect_set("digest").alias("first_of"))
    copy = F.expr("doc_id is not null and not coalesce(array_contains(first_of, digest), false)")
    return judged.join(first, "doc_id", "left").select(
        "doc_id", "part", F.when(copy, F.col("failed") + (1 << bit)).otherwise(F.col("failed")).alias("failed")
    )


def survival_word(failed: Column, filters: int) -> Column:
    """The word of a document, from a bit for each filter that it fails."""
    sets = range(1 << filters)
    words = [sum(1 << s for s in sets if not s & mask) for mask in sets]
    return F.element_at(F.array(*[F.lit(w).cast("long") for w in words]), failed + 1)


def positional_counts(words: np.ndarray, positions: int) -> np.ndarray:
    """How many of the words have a 1 at each bit position.

    A carry-save adder turns three words into a sum and a carry of twice the weight,
    at all positions at once. It runs over thirds of the array until at most two
    words are left of each weight.
    """
    counts, weight = np.zeros(positions, np.int64), 0
    while len(words):
        carries = [words[:0]]
        while len(words) > 2:
            third = len(words) // 3
            a, b, c = words[: 3 * third].reshape(3, third)
            carries.append(a & b | (a ^ b) & c)
            words = np.concatenate((a ^ b ^ c, words[3 * third :]))
        for word in words.tolist():
            counts += np.array([(word >> s & 1) << weight for s in range(positions)])
        words, weight = np.concatenate(carries), weight + 1
    return counts


def count_survivors(words: DataFrame, filters: int) -> DataFrame:
    """Per part, how many documents survive each set: all, those of good quality, and toxic ones.

    ``words`` has part, quality and toxic (booleans) and word. Words are counted in
    the tasks that read them; only one row per task, part and label is shuffled.
    """
    positions = 1 << filters

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[str, int], np.ndarray] = {}
        for batch in batches:
            part = batch.column("part").dictionary_encode()
            label = 2 * batch.column("quality").cast(pa.int8()).to_numpy() + batch.column("toxic").cast(pa.int8()).to_numpy()
            group = 4 * part.indices.to_numpy() + label
            word, names = batch.column("word").to_numpy(), part.dictionary.to_pylist()
            for g in np.unique(group).tolist():
                key = names[g // 4], g % 4
                sums[key] = sums.get(key, 0) + positional_counts(word[group == g], positions)
        yield pa.RecordBatch.from_pylist(
            [{"part": p, "quality": g > 1, "toxic": g % 2 == 1, "counts": n.tolist()} for (p, g), n in sums.items()],
            pa.schema({"part": pa.string(), "quality": pa.bool_(), "toxic": pa.bool_(), "counts": pa.list_(pa.int64())}),
        )

    counted = words.select("part", "quality", "toxic", "word").mapInArrow(
        count, "part string, quality boolean, toxic boolean, counts array<long>"
    )

    def total(of: Column) -> Column:
        return F.array(*[F.sum(F.when(of, F.col("counts")[s]).otherwise(0)) for s in range(positions)])

    return counted.groupBy("part").agg(
        total(F.lit(True)).alias("n"), total(F.col("quality")).alias("good"), total(F.col("toxic")).alias("bad")
    )


def _steps(filters: str) -> str:
    """Every order of the filters as JSON: for each step, the bits of the filters before it (b) and its own (f)."""
    out = []
    for order in permutations(filters):
        before = 0
        for step, name in enumerate(order, 1):
            own = 1 << filters.index(name)
            out.append({"o": "".join(order), "i": step, "b": before, "f": own})
            before |= own
    return json.dumps(out)


def audit_filters(docs: DataFrame, labels: DataFrame, text_filters: Mapping[str, str] = TEXT_FILTERS) -> DataFrame:
    """What each filter does at each step of every order, per part (language) of the documents.

    Returns part, filter_order, step (from 1) and, as counts of documents of the
    part: kept after the step; removed by it; redundant, which fail its filter but
    were removed before; unique_fails, which fail its filter alone; good_lost and
    toxic_lost, removed here and labelled as good or toxic; and shapley, what the
    filter removes summed over all orders. Every order and step has a row.

    A null text counts as empty, a null lang as the part ''. Of several labels for
    one document, any 1 counts; without a label it is neither good nor toxic. No
    documents give no rows. Other columns are ignored.
    """
    names = "".join(text_filters) + COPIES
    judged = workspace.materialize(judge_texts(docs, text_filters), "judged-texts")
    marks = labels.groupBy("doc_id").agg(*[F.max(F.col(c) == 1).alias(c) for c in ("quality", "toxic")])
    words = mark_copies(judged, len(text_filters)).join(marks, "doc_id", "left").select(
        "part", *[F.coalesce(c, F.lit(False)).alias(c) for c in ("quality", "toxic")],
        survival_word(F.col("failed"), len(names)).alias("word"),
    )
    sets = 1 << len(names)
    # In how many orders exactly the filters of a set run before a given other one.
    orders = [factorial(s.bit_count()) * factorial(max(len(names) - 1 - s.bit_count(), 0)) for s in range(sets)]
    steps = F.from_json(F.lit(_steps(names)), "array<struct<o: string, i: int, b: int, f: int>>")
    at_step = count_survivors(words, len(names)).select("*", F.inline(steps))
    return at_step.select(
        "part", F.col("o").alias("filter_order"), F.col("i").alias("step"),
        F.expr("n[b | f]").alias("kept"),
        F.expr("n[b] - n[b | f]").alias("removed"),
        F.expr("n[0] - n[f] - (n[b] - n[b | f])").alias("redundant"),
        F.expr(f"n[{sets - 1} - f] - n[{sets - 1}]").alias("unique_fails"),
        F.expr("good[b] - good[b | f]").alias("good_lost"),
        F.expr("bad[b] - bad[b | f]").alias("toxic_lost"),
        F.expr(
            f"aggregate(sequence(0, {sets - 1}), 0L, (sum, s) -> sum + if(s & f = 0,"
            f" element_at(array({', '.join(map(str, orders))}), s + 1) * (n[s] - n[s | f]), 0L))"
        ).alias("shapley"),
    )
