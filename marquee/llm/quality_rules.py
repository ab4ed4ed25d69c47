"""Line-first quality rules: clean a text line by line, then judge what is left.

Lines that fail a rule for symbols, shouting, navigation or boilerplate are
removed. A document that loses too much of its text that way is rejected, as is
one that is very short or mostly repeats itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SYMBOLS = "#*$%&|<>"
#: Phrases of lines that belong to a page and not to its text.
BOILERPLATE = (
    "all rights reserved", "licensed under", "terms of use", "privacy policy", "cookie policy", "accept cookies",
    "public license", "subscribe to our newsletter", "share on facebook", "powered by", "javascript is disabled",
)
MIN_WORDS, MAX_REPEATED_PERCENT, MAX_LOST_PERCENT = 50, 50, 30

_WHITE = r"[ \\t-\\r]+"
_SYMBOLS_IN = "regexp_count({0}, '[" + SYMBOLS + "]')"
_LINE_FAILS = (
    # symbols or column bars on more than every fifth word
    f"5 * {_SYMBOLS_IN.format('x')} > length(x) - length(replace(x, ' ', '')) + 1"
    # several doubled exclamation marks
    " or length(x) - length(replace(x, '!!', '')) >= 6"
    # a menu entry: two words at most and no end of a sentence
    """ or not (trim(x) like '% % %' or right(trim(x), 1) in ('.', '!', '?', ':', ';', ',', '"'))"""
    + "".join(f" or contains(lower(x), '{phrase}')" for phrase in BOILERPLATE)
)
#: Positions of three-word windows found more than once, by sorting their hashes with their places.
_REPEATED = (
    "array_sort(transform(filter(sorted, (e, i) -> (i > 0 and sorted[i - 1].h = e.h)"
    " or (i < size(sorted) - 1 and sorted[i + 1].h = e.h)), e -> e.i))"
)


def judge_quality(docs: DataFrame) -> DataFrame:
    """Counts and verdict of every row's whole text, and the text without the lines that fail a rule.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines (lines with a word
    that equal an earlier one), n_repeat_words (words in three-word windows that
    occur more than once), base_failed (under 50 words, or over half of them
    repeated), lost_percent (of the characters, in lines that fail a rule),
    kept and the cleaned text, in which empty lines stay. Null texts count as empty,
    are not kept and stay null. Other columns are ignored.
    """
    split = docs.select("doc_id", "text", F.coalesce("text", F.lit("")).alias("t")).select(
        "doc_id", "t", F.expr(f"filter(split(t, '{_WHITE}'), x -> x <> '')").alias("words"),
        F.expr(r"filter(split(t, '\n'), x -> x rlike '^[ \\t-\\r]*[^ \\t-\\r]')").alias("lines"),
        F.expr(rf"filter(split(t, '\n'), x -> not (({_LINE_FAILS}) and x rlike '[^ \\t-\\r]'))").alias("passed"),
        F.col("text").isNull().alias("missing"),
    )
    counted = split.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.expr(_SYMBOLS_IN.format("t")).cast("long").alias("n_symbols"),
        F.expr("size(lines) - size(array_distinct(lines))").cast("long").alias("n_dup_lines"),
        F.expr(r"length(replace(t, '\n', '')) - length(array_join(passed, ''))").cast("long").alias("lost"),
        F.expr(r"if(missing, null, array_join(passed, '\n'))").alias("text"),
        F.expr("aggregate(lines, 0L, (n, x) -> n + length(x))").alias("whole"),
        F.expr(
            "if(size(words) < 3, array(), transform(sequence(0, greatest(size(words) - 3, 0)),"
            " i -> xxhash64(words[i], get(words, i + 1), get(words, i + 2))))"
        ).alias("hashes"),
    )
    sorted_hashes = counted.withColumn(
        "sorted",
        F.expr(
            "if(size(array_distinct(hashes)) = size(hashes), cast(array() as array<struct<h: bigint, i: int>>),"
            " array_sort(transform(hashes, (h, i) -> struct(h, i))))"
        ),
    ).drop("hashes")
    repeated = sorted_hashes.withColumn("places", F.expr(_REPEATED)).drop("sorted")
    covered = F.expr(
        "aggregate(places, struct(0L as n, -3 as last),"
        " (a, i) -> struct(a.n + least(3, i - a.last) as n, i as last), a -> a.n)"
    )
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    judged = repeated.withColumn("n_repeat_words", covered).withColumn("base_failed", failed)
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        F.expr("if(whole = 0, 0.0D, 100D * lost / whole)").alias("lost_percent"),
        (~F.col("base_failed") & (100 * F.col("lost") <= MAX_LOST_PERCENT * F.col("whole"))).alias("kept"),
        "text",
    )
