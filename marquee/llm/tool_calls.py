"""Link the tool calls of chat conversations with their results.

Calls and results meet by conversation and call id; where an id is used again, a
result belongs to the latest call before it. Arguments may refer to other calls'
results ({"$result": "call id"}); calls are numbered so that each comes after those
it refers to. Arguments are checked against the tools' schemas, and every call is
written as canonical JSON: sorted keys, no spaces, so equal records are equal strings.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee import workspace

_TYPES = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "array": list, "object": dict}
_PARSED = "conv_id long, turn long, call_id string, name string, arguments string, needs array<string>, problem string"


def canonical(value: object) -> str:
    """A value as JSON; half a surrogate pair, which no stored text can hold, stays an escape."""
    text = json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)
    return text.encode("utf-8", "backslashreplace").decode()


def _plain(text: object) -> str | None:
    """A string as Spark reads it from JSON, half a surrogate pair as "?"; None for other values."""
    return text.encode("utf-8", "replace").decode() if isinstance(text, str) else None


def _references(value: object) -> set[str]:
    """Ids of the calls whose results a value refers to."""
    found, stack = set(), [value]
    while stack:
        one = stack.pop()
        if isinstance(one, dict):
            if set(one) == {"$result"} and isinstance(one["$result"], str):
                found.add(_plain(one["$result"]))
            stack.extend(one.values())
        elif isinstance(one, list):
            stack.extend(one)
    return found


def check_arguments(arguments: object, schema: dict | None) -> str | None:
    """What is wrong with a call's arguments: the first fault by field name, or None.

    Knows ``required`` and the ``type`` and ``enum`` of ``properties``; a reference
    to another call's result fits every type.
    """
    if schema is None:
        return "unknown tool"
    if not isinstance(arguments, dict):
        return "arguments are not an object"
    for field in sorted(set(schema.get("required", [])) - set(arguments)):
        return f"missing {field}"
    for field, value in sorted(arguments.items()):
        rule = schema.get("properties", {}).get(field)
        if rule is None:
            return f"unexpected {field}"
        if isinstance(value, dict) and set(value) == {"$result"}:
            continue
        kind = _TYPES.get(rule.get("type"), object)
        if not isinstance(value, kind) or (isinstance(value, bool) and rule.get("type") in ("integer", "number")):
            return f"{field} is not of type {rule['type']}"
        if "enum" in rule and value not in rule["enum"]:
            return f"{field} is not an allowed value"
    return None


def _load(text: str | None) -> object:
    try:
        return json.loads(text or "null")
    except (ValueError, RecursionError):
        return None


def read_call(call: dict, schemas: dict[str, dict]) -> tuple[str | None, str | None, str, list[str], str | None]:
    """Id, name, canonical arguments, needed ids and first fault of a call.

    Name and arguments may stand in a ``function`` of the call, and arguments may be
    an object or its JSON text. Without a usable id the fault is "no id".
    """
    inner = call["function"] if isinstance(call.get("function"), dict) else call
    name, arguments = inner.get("name"), inner.get("arguments")
    if isinstance(arguments, str) and isinstance(parsed := _load(arguments), dict):
        arguments = parsed
    try:
        written = canonical(arguments)
    except (ValueError, RecursionError):
        # Numbers such as NaN, or nesting too deep to write.
        arguments, written = None, "null"
    fault = check_arguments(arguments, schemas.get(name) if isinstance(name, str) else None)
    call_id = _plain(call.get("id"))
    return call_id, _plain(name), written, sorted(_references(arguments)), "no id" if call_id is None else _plain(fault)


def parse_calls(messages: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One row per call in the assistants' messages ({"tool_calls": [{"id", "name", "arguments"}]})."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for conv, turn, text in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                message = _load(text)
                calls = message.get("tool_calls") if isinstance(message, dict) else None
                for call in calls if isinstance(calls, list) else []:
                    out.append((conv, turn, *read_call(call if isinstance(call, dict) else {"arguments": call}, schemas)))
            columns = zip(*out, strict=True) if out else ((),) * 7
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.list_(pa.string()), pa.string())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=[c.split()[0] for c in _PARSED.split(", ")]
            )

    asked = messages.where("role = 'assistant' and text like '%tool_calls%'")
    return asked.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "text").mapInArrow(parse, _PARSED)


_CALL = ["conv_id", "call_id", "turn"]


def meet_calls(rows: DataFrame, calls: DataFrame) -> DataFrame:
    """``rows`` with ``called``: the turn of the call that their conv_id, call_id and turn mean.

    That is the latest call with the id up to their turn, else the first one after it,
    and null without any.
    """
    known = calls.select(*_CALL, F.lit(True).alias("is_call")).distinct()
    both = rows.withColumn("is_call", F.lit(False)).unionByName(known, allowMissingColumns=True)
    same = Window.partitionBy("conv_id", "call_id")
    so_far = same.orderBy("turn", F.desc("is_call")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at = F.when(F.col("is_call"), F.col("turn"))
    met = both.withColumn("called", F.coalesce(F.last(at, ignorenulls=True).over(so_far), F.min(at).over(same)))
    return met.where(~F.col("is_call")).drop("is_call")


def order_calls(calls: DataFrame) -> DataFrame:
    """(conv_id, call_id, turn, step): 1 for calls that need no other, else one more than the latest they need.

    Each round settles the calls whose needs are all settled; it takes as many
    rounds as the longest chain has calls. Calls in or behind a circle, or with a
    need that no call meets, have no row.
    """
    wanted = calls.select("conv_id", "turn", F.col("call_id").alias("by"), F.explode("needs").alias("call_id")).distinct()
    needs = workspace.materialize(
        meet_calls(wanted, calls).select("conv_id", F.col("by").alias("call_id"), "turn", F.col("call_id").alias("need"), "called"),
        "call-needs",
    )
    total = needs.groupBy(*_CALL).agg(F.count("*").alias("total"))
    done = workspace.materialize(
        calls.where(F.size("needs") == 0).select(*_CALL, F.lit(1).alias("step")).distinct(), "call-steps"
    )
    fresh, step = done, 1
    while not fresh.isEmpty():
        step += 1
        settled = done.select("conv_id", F.col("call_id").alias("need"), F.col("turn").alias("called"))
        ready = needs.join(settled, ["conv_id", "need", "called"]).groupBy(*_CALL).agg(F.count("*").alias("total")).join(total, [*_CALL, "total"])
        fresh = workspace.materialize(
            ready.join(done, _CALL, "left_anti").select(*_CALL, F.lit(step).alias("step")), "call-steps"
        )
        done = done.unionByName(fresh)
    return done


def _record(arguments: F.Column, name: F.Column, result: F.Column) -> F.Column:
    """Canonical JSON of a call. Keys stand in order, each as to_json writes it within its braces; absent values are left out."""
    plain = [F.to_json(F.struct(c)) for c in ("call_id", name.alias("name"), result.alias("result"))]
    inner = [F.when(F.length(x) > 2, x.substr(F.lit(2), F.length(x) - 2)) for x in plain]
    return F.concat(F.lit("{"), F.concat_ws(",", F.concat(F.lit('"arguments":'), arguments), *inner), F.lit("}"))


def link_tool_calls(messages: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One row per distinct call, and per result that no call takes: conv_id, turn, call_id, step, status and record (canonical JSON).

    ``messages`` has conv_id, turn, role and text; results are messages of role tool,
    {"tool_call_id", "content"}. A call takes its first result, of those in one turn the
    one with the least text. A call's status is ok, or the first of: "no id", a fault in
    the arguments, "repeated id" (all but the least of the calls with one id in a turn),
    "unordered" (circular or unmet needs), "no result", "result before call". A result
    has a row of its own if it has no id ("no id"), meets no call ("no call") or
    comes after the call's first one ("further result"). Equal rows count once. Messages
    without conv_id, turn or text, assistants' texts that are no such JSON, and other
    columns are ignored.
    """
    known = messages.where("conv_id is not null and turn is not null and text is not null")
    every = workspace.materialize(parse_calls(known, schemas).distinct(), "tool-calls")
    least = F.min(F.struct("arguments", "name", "needs", "problem"))
    calls = every.where("call_id is not null").groupBy(*_CALL).agg(least.alias("c"), F.count("*").alias("n")).select(*_CALL, "c.*", "n")
    answers = known.where("role = 'tool'").select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.get_json_object("text", "$.tool_call_id").alias("call_id"),
        F.coalesce(F.get_json_object("text", "$.content"), F.when(F.get_json_object("text", "$.tool_call_id").isNull(), F.col("text"))).alias("content"),
    ).distinct()
    met = workspace.materialize(meet_calls(answers.where("call_id is not null"), calls), "tool-results")
    # Results after the call come first, then those before it.
    order = F.struct((F.col("turn") < F.col("called")).alias("early"), F.col("turn").alias("at"), "content")
    taken = met.where("called is not null").groupBy("conv_id", "call_id", F.col("called").alias("turn")).agg(F.min(order).alias("r"))
    status = (
        F.when(F.col("problem").isNotNull(), F.col("problem"))
        .when(F.col("step").isNull(), "unordered")
        .when(F.col("r").isNull(), "no result")
        .when(F.col("r.early"), "result before call")
        .otherwise("ok")
    )
    out = ["conv_id", "turn", "call_id"]
    linked = calls.join(taken, _CALL, "left").join(order_calls(calls), _CALL, "left").select(
        *out, "step", status.alias("status"), _record(F.col("arguments"), F.col("name"), F.col("r.content")).alias("record")
    )
    # Calls that share their id with another one of the turn, and those without an id.
    same = ["arguments", "name", "needs", "problem"]
    matches = [F.col(f"e.{c}").eqNullSafe(F.col(f"c.{c}")) for c in (*_CALL, *same)]
    shared = every.where("call_id is not null").alias("e").join(calls.where("n > 1").select(*_CALL).alias("k"), _CALL, "left_semi")
    others = shared.alias("e").join(calls.where("n > 1").alias("c"), matches, "left_anti").unionByName(every.where("call_id is null"))
    spare = others.select(
        *out, F.lit(None).cast("int").alias("step"), F.coalesce("problem", F.lit("repeated id")).alias("status"),
        _record(F.col("arguments"), F.col("name"), F.lit(None).cast("string")).alias("record"),
    )
    further = met.join(
        taken.select("conv_id", "call_id", F.col("turn").alias("called"), "r"), ["conv_id", "call_id", "called"], "left"
    ).where(~F.struct("turn", "content").eqNullSafe(F.struct(F.col("r.at").alias("turn"), F.col("r.content").alias("content"))))
    left_over = further.select(*out, "content", F.when(F.col("called").isNull(), "no call").otherwise("further result").alias("status")).unionByName(
        answers.where("call_id is null").select(*out, "content", F.lit("no id").alias("status"))
    )
    results = left_over.select(
        *out, F.lit(None).cast("int").alias("step"), "status",
        F.to_json(F.struct("call_id", F.col("content").alias("result"))).alias("record"),
    )
    return linked.unionByName(spare).unionByName(results)
