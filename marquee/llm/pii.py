"""Personal data in texts: exact patterns, and secrets found by weak supervision.

Emails, IP addresses, card and phone numbers follow fixed patterns. Passwords,
tokens and keys have none, so every long mix of letters and digits is a
candidate, and four labelers vote on it: its form (regex), a word for a secret
nearby (gazetteer), an assignment or quotes around it (context), and how mixed
it is. Expectation-maximisation estimates from the counts of vote patterns how
far each labeler can be trusted; the resulting chances train a naive Bayes
classifier on the candidates' own features, which decides.

Everything runs as Spark SQL. The patterns use possessive repetition, so a text
of any length is read in linear time and without deep recursion.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee import workspace

KINDS = ("email", "ip", "card", "phone")
_LOCAL = "[A-Za-z0-9._%+-]"
_DIGITS = "regexp_replace(x.m, '[^0-9]', '')"
#: Each pattern, the character that a text with a match must hold, and the test that a match x.m must pass.
PATTERNS = {
    "email": (rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@", "true"),
    "ip": (
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        "",
        "forall(split(x.m, '[.]'), p -> length(trim(LEADING '0' FROM p)) <= 3 and int(right(p, 3)) <= 255)",
    ),
    "card": (r"[0-9](?:[ -]?[0-9])++", "", f"length({_DIGITS}) between 13 and 19 and luhn_check({_DIGITS})"),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", "+", f"length({_DIGITS}) between 9 and 15"),
}
_SECRET = r"(?<![A-Za-z0-9])(?=[0-9]*+[A-Za-z])(?=[A-Za-z]*+[0-9])[A-Za-z0-9]{12,}+"
_BLOCK = 256
_EM_ROUNDS = 40
#: Words that announce a secret.
NAMES = ("password", "passwd", "pwd", "token", "secret", "apikey", "api_key", "api key", "credential", "akia")
_NAMED = f"rlike '{'|'.join(NAMES)}'"
#: Votes on a candidate c, with its text m and the characters before it.
VOTES = (
    "c.m rlike '^(AKIA[A-Z0-9]{16}|[0-9a-f]{16,}|[A-Za-z0-9]{32,})$'",
    f"lower(concat(c.before, left(c.m, 4))) {_NAMED}",
    "c.before rlike '[=:\"]$'",
    "regexp_count(c.m, '[0-9]') between 0.1 * length(c.m) and 0.8 * length(c.m)",
)
FEATURES = {
    "length": "least(length(c.m) div 4, 12)",
    "form": VOTES[0],
    "digits": "3 * regexp_count(c.m, '[0-9]') div length(c.m)",
    "case": "concat(c.m rlike '[a-z]', c.m rlike '[A-Z]')",
    "before": "regexp_extract(c.before, '[ =:\"\\\\n]$', 0)",
    "name": f"lower(c.before) {_NAMED}",
}
_FEATURES = "array(" + ", ".join(f"concat('{name}:', string({sql}))" for name, sql in FEATURES.items()) + ")"


def _running_totals(name: str) -> str:
    """SQL for the sums of an integer array before each element, built in blocks to stay fast for long arrays."""
    blocks = f"transform(sequence(0, (size({name}) - 1) div {_BLOCK}), b -> slice({name}, b * {_BLOCK} + 1, {_BLOCK}))"
    totals = "aggregate({0}, array({1}), (a, v) -> concat(a, array(element_at(a, -1) + v)), a -> slice(a, 1, size(a) - 1))"
    sums = totals.format(f"transform({blocks}, x -> aggregate(x, 0, (a, v) -> a + v))", "0")
    return f"flatten(zip_with({blocks}, {sums}, (x, s) -> {totals.format('x', 's')}))"


def _find(rows: DataFrame, pattern: str, must: str) -> DataFrame:
    """Add found: matches of a pattern in t with start, end and the 24 characters before, in code points."""
    quoted = pattern.replace("\\", "\\\\").replace("'", "\\'")
    holds = f"contains(t, '{must}')" if must else "t rlike '[0-9]'"
    return (
        rows.withColumn("_hits", F.expr(f"if({holds}, regexp_extract_all(t, '{quoted}', 0), array())"))
        .withColumn("_gaps", F.expr(f"if(size(_hits) = 0, array(), transform(split(t, '{quoted}'), x -> length(x)))"))
        .withColumn("_steps", F.expr("zip_with(slice(_gaps, 1, size(_hits)), _hits, (g, m) -> g + length(m))"))
        .withColumn("_ends", F.expr(f"if(size(_hits) = 0, array(), {_running_totals('_steps')})"))
        .withColumn(
            "_found",
            F.expr(
                "transform(arrays_zip(_hits, _ends, _steps), x -> struct(x._hits as m,"
                " int(x._ends + x._steps - length(x._hits)) as start, int(x._ends + x._steps) as end))"
            ),
        )
        .drop("_hits", "_gaps", "_steps", "_ends")
    )


def base_spans(docs: DataFrame) -> DataFrame:
    """doc_id, t (the text, empty for null) and an array of (start, end) for each kind of KINDS."""
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("t"))
    for kind, (pattern, must, test) in PATTERNS.items():
        spans = f"transform(filter(_found, x -> {test}), x -> struct(x.start, x.end))"
        rows = _find(rows, pattern, must).withColumn(kind, F.expr(spans)).drop("_found")
    return rows


def _candidates(rows: DataFrame) -> DataFrame:
    """Add secrets: candidates as structs of m, start, end and before."""
    return (
        _find(rows, _SECRET, "")
        .withColumn(
            "secrets",
            F.expr("transform(_found, x -> struct(x.m, x.start, x.end, substring(t, greatest(x.start - 23, 1), least(x.start, 24)) as before))"),
        )
        .drop("_found")
    )


def estimate_votes(patterns: DataFrame) -> DataFrame:
    """Expectation-maximisation over (votes array<int>, n) rows, one row per pattern of votes.

    Returns one row: the share of secrets, then each labeler's chance to vote for a
    secret, then for anything else. Sums carry a weight of one case each way.
    """
    n = len(VOTES)
    chance = (
        "(aggregate(sequence(0, {n} - 1), p[0], (a, j) -> a * if(x.votes[j] = 1, p[j + 1], 1 - p[j + 1])))",
        "(aggregate(sequence(0, {n} - 1), 1 - p[0], (a, j) -> a * if(x.votes[j] = 1, p[j + 1 + {n}], 1 - p[j + 1 + {n}])))",
    )
    good, bad = (c.format(n=n) for c in chance)
    weighed = f"transform(cases, x -> struct(x.votes, x.n * {good} / ({good} + {bad}) as y, double(x.n) as n))"
    total = "aggregate(w, 0D, (a, x) -> a + {0})"
    yes, all_ = total.format("x.y"), total.format("x.n")
    voted = "aggregate(w, 0D, (a, x) -> a + x.votes[j] * {0})"
    update = (
        f"concat(array(({yes} + 1) / ({all_} + 2)),"
        f" transform(sequence(0, {n - 1}), j -> ({voted.format('x.y')} + 1) / ({yes} + 2)),"
        f" transform(sequence(0, {n - 1}), j -> ({voted.format('(x.n - x.y)')} + 1) / ({all_} - {yes} + 2)))"
    )
    start = ", ".join(["0.5D"] + ["0.8D"] * n + ["0.2D"] * n)
    step = f"element_at(transform(array({weighed}), w -> {update}), 1)"
    return patterns.agg(F.collect_list(F.struct("votes", "n")).alias("cases")).select(
        F.expr(f"aggregate(sequence(1, {_EM_ROUNDS}), array({start}), (p, r) -> {step})").alias("p")
    )


def train_classifier(rows: DataFrame) -> tuple[float, dict[str, float]]:
    """Prior log-odds and the log-odds of every feature value, from all candidates in t.

    What reaches the driver is bounded by design, whatever the corpus: one row of
    vote chances and under 50 feature values.
    """
    votes = F.array(*[F.expr(v).cast("int") for v in VOTES]).alias("votes")
    candidates = _candidates(rows).select(F.explode("secrets").alias("c")).select(votes, F.expr(_FEATURES).alias("features"))
    table = workspace.materialize(candidates.groupBy("votes", "features").agg(F.count("*").alias("n")), "secret-votes")
    p = estimate_votes(table.groupBy("votes").agg(F.sum("n").alias("n"))).first().p
    good, bad = F.lit(p[0]), F.lit(1 - p[0])
    for j in range(len(VOTES)):
        vote, yes, no = F.col("votes")[j] == 1, p[j + 1], p[j + 1 + len(VOTES)]
        good, bad = good * F.when(vote, yes).otherwise(1 - yes), bad * F.when(vote, no).otherwise(1 - no)
    soft = table.withColumn("y", F.col("n") * good / (good + bad))
    total = soft.agg(F.coalesce(F.sum("y"), F.lit(0.0)).alias("y"), F.coalesce(F.sum("n"), F.lit(0)).alias("n")).first()
    yes, no = F.sum("y"), F.sum(F.col("n") - F.col("y"))
    odds = F.log((yes + 0.5) / (total.y + 1)) - F.log((no + 0.5) / (total.n - total.y + 1))
    learned = soft.withColumn("f", F.explode("features")).groupBy("f").agg(odds.alias("odds")).collect()
    return log((total.y + 0.5) / (total.n - total.y + 0.5)), {r.f: r.odds for r in learned}


def find_personal_data(docs: DataFrame) -> DataFrame:
    """All personal data in every row's whole text.

    Returns doc_id and an array of (start, end) spans for email, ip, card, phone and
    secret: code points from 0, the end exclusive, in order. Null texts count as
    empty. Other columns are ignored.
    """
    prior, odds = train_classifier(docs.select(F.coalesce("text", F.lit("")).alias("t")))
    known = F.create_map(*[F.lit(x) for pair in odds.items() for x in pair]) if odds else F.expr("map('', 0D)")
    score = f"aggregate({_FEATURES}, {prior!r}D, (a, f) -> a + coalesce(known[f], 0D))"
    return (
        _candidates(base_spans(docs))
        .withColumn("known", known)
        .withColumn("secret", F.expr(f"transform(filter(secrets, c -> {score} > 0), c -> struct(c.start, c.end))"))
        .drop("t", "known", "secrets")
    )


def spans_text(*kinds: str) -> Column:
    """Spans as comma-joined kind:start:end, kind by kind."""
    listed = [F.expr(f"transform({kind}, x -> concat_ws(':', '{kind}', x.start, x.end))") for kind in kinds]
    return F.array_join(F.concat(*listed), ",")
