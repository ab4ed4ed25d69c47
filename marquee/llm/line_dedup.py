"""Remove passages that occurred earlier in the corpus, found by winnowing.

Lines are cut into sentences, and long sentences after words that their hash picks,
so that equal passages are cut alike wherever they stand. Of every three parts in a
row the one with the least hash is a fingerprint, as is every part that holds half of
``min_words``. A repeated run with ``min_words`` words thus has fingerprints, and all of them occur twice. Only
between fingerprints that occur once are runs compared: from each part there one
grows to the right and one to the left until it holds ``min_words`` words. The
earliest place of each run stays; all parts of later ones are removed. As runs grow
both ways, together they reach both ends of a repeated passage.

Only hashes are compared; each text moves once, to meet its removed parts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee import workspace

#: Sentences with more words are cut, after about every eighth word.
LONGEST_PART = 24
#: Fingerprints are the least of so many neighbouring parts.
WINDOW = 3

_WHITE = r"' \t\n\u000b\u000c\r\u0001'"
#: The cuts of a long sentence u with the words w.
_CUT = r"""transform(array({words}), w -> transform(
    array(filter(sequence(1, size(w)), i -> i = size(w) or pmod(xxhash64({word}), 8) = 0)),
    e -> transform(e, (to, k) -> array_join(slice(w, if(k = 0, 1, e[k - 1] + 1), to - if(k = 0, 0, e[k - 1])), '{gap}'))))[0][0]"""

# The same parts are cut twice: plainly, for every text, and with all white space kept, for texts that lose some.
_EXACT_CUT = _CUT.format(words=r"split(u, '(?<=\\S)(?=\\s)')", word=f"trim(both {_WHITE} from w[i - 1])", gap="")
_EXACT = rf"""filter(flatten(transform(split(text, '\n'), (l, line) -> transform(
    flatten(transform(split(l, '(?<=[.!?])(?=\\s)|(?<=[。！？\u0001])'), u ->
        if(length(u) > 2 * {LONGEST_PART} and regexp_count(u, '[^\\s\u0001]+') > {LONGEST_PART}, {_EXACT_CUT}, array(u)))),
    x -> struct(line, x as text)))), x -> x.text rlike '[^\\s\u0001]')"""


def _plain_parts() -> str:
    """The parts of a text with single spaces; replacing and splitting at one character is far cheaper than patterns are."""
    text = "text"
    for white in (r"\t", r"\u000b", r"\u000c", r"\r"):
        text = f"replace({text}, '{white}', ' ')"
    text = f"transform(array({text}), t -> if(contains(t, '  '), regexp_replace(t, ' +', ' '), t))[0]"
    for end in (". ", "! ", "? ", "。", "！", "？"):
        text = f"replace({text}, '{end}', '{end.strip()}\\u0001')"
    text = rf"replace({text}, '\n', '\u0001')"
    cut = _CUT.format(words="split(u, ' ')", word="w[i - 1]", gap=" ")
    parts = f"filter(transform(split({text}, '\\u0001'), x -> trim(x)), x -> x <> '')"
    return f"flatten(transform({parts}, u -> if(length(u) > 2 * {LONGEST_PART} and {_words('u')} > {LONGEST_PART}, {cut}, array(u))))"


def _words(part: str) -> str:
    return f"(length({part}) - length(replace({part}, ' ', '')) + 1)"


def _grown(to_left: bool) -> str:
    """Runs from each part of ``open``, all of them open, each as one number of first and last part: Spark finds distinct numbers by hash, structs pair by pair."""
    step, sign = ("-", "-") if to_left else ("+", "")
    # How many parts it takes, summed with their words above bit 20. Single places are read: a slice copies the whole array first.
    taken = (
        f"aggregate(sequence(i, i {step} ({{most}} - 1), {sign}1), 0L,"
        " (a, q) -> if(a >= {n} * 1048576L, a, a + 1 + coalesce(get(sizes, q), 0) * 1048576L),"
        " a -> if(a >= {n} * 1048576L, cast(a & 1048575 as int), null))"
    )
    # Ten parts mostly do; only where they don't, as many as there are words wanted. 0 where the text ends before.
    taken = f"coalesce({taken.replace('{most}', '10')}, {taken.replace('{most}', '{n}')}, 0)"
    # Most parts stand alone; a look at the second next open one spares them the sum.
    short = f"sizes[i] + coalesce(get(sizes, i {step} 1), 0) < {{n}} and not coalesce(get(open, j {step} 2) = i {step} 2, false)"
    first, last = ("x.i - x.k + 1", "x.i") if to_left else ("x.i", "x.i + x.k - 1")
    return (
        f"transform(filter(transform(open, (i, j) -> struct(if({short}, 0, {taken}) as k, i as i, j as j)),"
        f" x -> x.k > 0 and coalesce(get(open, x.j {step} (x.k - 1)) = x.i {step} (x.k - 1), false)),"
        f" x -> shiftleft(cast({first} as bigint), 31) | ({last}))"
    )


def _fingerprints(min_words: int) -> str:
    """Places of the parts that are fingerprints. A number of leading hash bits and place finds the first of the least."""
    least = ", ".join(f"get(b.p, i + {k})" for k in range(1, WINDOW))
    # Both arrays are bound first: Spark would build them anew for each element.
    return (
        "transform(array(struct(transform(parts.hash, (h, i) -> shiftleft(shiftright(h, 28), 28) | i) as p, parts.size as sizes)), b ->"
        f" transform(array_distinct(concat(transform(b.p, (v, i) -> least(v, {least})),"
        f" filter(b.p, (v, i) -> b.sizes[i] >= {-(-min_words // (WINDOW - 1))}))), v -> cast(v & 268435455 as int)))[0]"
    )


def repeated_parts(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """(row_key, places): the parts, counted from 0, that repeat an earlier run.

    Earlier means a smaller doc_id, or a smaller place in the same text. row_key
    is a hash of doc_id and text.
    """
    cut = docs.select(F.xxhash64("doc_id", "text").alias("row_key"), "doc_id", F.expr(_plain_parts()).alias("parts"))
    texts = workspace.materialize(
        cut.select("row_key", "doc_id", F.expr(f"transform(parts, x -> struct(xxhash64(x) as hash, {_words('x')} as size))").alias("parts"))
        .select("row_key", "doc_id", F.col("parts.hash").alias("hashes"), F.col("parts.size").alias("sizes"),
                F.expr(_fingerprints(min_words)).alias("marks")),
        "line-parts",
    )
    marks = texts.select(
        "row_key", F.explode(F.expr("transform(marks, i -> struct(i as at, hashes[i] as fingerprint))")).alias("mark")
    ).select("row_key", "mark.*")
    # Written, so that Spark knows its size and can split the rows of a very common fingerprint over tasks.
    twice = workspace.materialize(
        marks.groupBy("fingerprint").agg(F.count("*").alias("n")).where("n > 1").select("fingerprint"), "repeated-fingerprints"
    )
    spots = marks.join(twice, "fingerprint").groupBy("row_key").agg(F.collect_set("at").alias("at"))
    # A fingerprint that occurs once lies in no repeated run; what lies between those is open.
    unmarked = "array_except(sequence(0, size(sizes) - 1), array_except(marks, at))"
    grown = F.array_distinct(F.concat(*(F.expr(_grown(left).format(n=min_words)) for left in (False, True))))
    run = "transform(sequence(w.first, w.last), q -> hashes[q])"
    windows = workspace.materialize(
        texts.join(spots, "row_key")
        .select("row_key", "doc_id", "hashes", "sizes", F.expr(unmarked).alias("open"))
        .select("row_key", "doc_id", F.transform(grown, lambda w: F.struct(
            F.shiftright(w, 31).cast("int").alias("first"), w.bitwiseAND(F.lit(2**31 - 1)).cast("int").alias("last")
        )).alias("grown"), "hashes")
        .select("row_key", "doc_id", F.explode(F.expr(
            f"transform(grown, w -> struct(w.first, w.last, array_min({run}) as fingerprint, xxhash64({run}) as content))"
        )).alias("w"))
        .select("row_key", F.struct("doc_id", "row_key", "w.first").alias("place"), "w.*"),
        "line-windows",
    )
    workspace.discard(texts)
    workspace.discard(twice)
    same = ["fingerprint", "content"]
    # All windows but the earliest of their kind are later ones. Each is met by its own place, so a passage with very many copies is no hot key.
    earliest = windows.groupBy(*same).agg(F.min("place").alias("place")).select(*same, "place.row_key", "place.first")
    later = windows.join(earliest, ["row_key", "first", *same], "left_anti")
    # Runs are gathered as one number each; their parts are only listed once a text has all of its runs.
    runs = later.groupBy("row_key").agg(F.collect_list(F.shiftleft(F.col("first").cast("long"), 31).bitwiseOR(F.col("last"))).alias("runs"))
    # In order, each run adds the parts after the end of the one before it.
    new = "sequence(greatest(cast(shiftright(r, 31) as int), {end} + 1), cast(r & 2147483647 as int))"
    end = "coalesce(cast(get(s, i - 1) & 2147483647 as int), -1)"
    parts = f"transform(array(array_sort(runs)), s -> flatten(transform(s, (r, i) -> if({end} < (r & 2147483647), {new.format(end=end)}, array()))))[0]"
    return runs.select("row_key", F.expr(f"array_distinct({parts})").alias("places"))


def remove_repeated_lines(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """All rows and columns of docs, the text without repeated runs, and removed_lines.

    A line or sentence goes if it lies in a run of whole ones with ``min_words``
    words or more that occurred earlier; of longer sentences, parts go too. Words are
    what stands between white space; white space around lines and sentences and empty
    lines don't matter for a match. removed_lines counts the lines that lost text, in
    whole or in part. Untouched texts stay as they are, null and empty ones too; in
    others, empty lines go as well. Repeated rows with equal doc_id and text are
    treated alike: they don't count as each other's copies. A column named
    removed_lines is replaced.
    """
    found = repeated_parts(docs, min_words)
    joined = docs.drop("removed_lines").withColumn("__row", F.xxhash64("doc_id", "text")).join(
        found.select(F.col("row_key").alias("__row"), F.col("places").alias("__places")), "__row", "left"
    )
    # A line that lost its beginning starts with the next word.
    starts = "(k = 0 or p[l[greatest(k - 1, 0)]].line <> p[i].line)"
    inside = "(i > 0 and p[greatest(i - 1, 0)].line = p[i].line)"
    text = (
        f"array_join(transform(l, (i, k) -> concat(if(k > 0 and {starts}, '\n', ''),"
        f" if({starts} and {inside}, trim(leading {_WHITE} from p[i].text), p[i].text))), '')"
    )
    # The parts are bound within one expression: a filter on the result that Spark moves down must not cut the text anew for each part.
    cleaned = F.expr(
        f"if(__places is null, null, transform(array({_EXACT}), p ->"
        " transform(array(array_except(sequence(0, size(p) - 1), __places)), l ->"
        f" struct({text} as text, size(array_distinct(transform(__places, i -> p[i].line))) as lines))[0])[0])"
    )
    out = joined.withColumn("__cleaned", cleaned)
    out = out.withColumn("text", F.when(F.col("__places").isNull(), F.col("text")).otherwise(F.col("__cleaned.text")))
    return out.withColumn("removed_lines", F.coalesce("__cleaned.lines", F.lit(0))).drop("__row", "__places", "__cleaned")
