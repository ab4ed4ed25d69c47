"""Linking of tool calls in made-up conversations."""

from __future__ import annotations

import json

from marquee.llm.tool_calls import link_tool_calls

SCHEMAS = {
    "search": {"required": ["q"], "properties": {"q": {"type": "string"}, "n": {"type": "integer"}}},
    "sum": {"required": ["of"], "properties": {"of": {"type": "array"}}},
}
SCHEMA = "conv_id long, turn long, role string, text string, call_id int, step string"


def call(i, name, **arguments):
    return {"id": i, "name": name, "arguments": arguments}


def test_links_orders_and_validates(spark):
    needs = lambda i: {"$result": i}
    rows = [
        (1, 0, "assistant", {"tool_calls": [call("c", "sum", of=[needs("a"), needs("b")]), call("b", "search", n=2, q=needs("a")), call("a", "search", q="é")]}),
        (1, 1, "tool", {"tool_call_id": "a", "content": "found \"it\""}),
        (1, 1, "tool", {"tool_call_id": "b", "content": "x"}),
        (1, 2, "tool", {"tool_call_id": "b", "content": "later"}),
        (1, 2, "tool", {"tool_call_id": "c", "content": "3"}),
        (2, 1, "assistant", {"tool_calls": [call("a", "search", q=1), call("b", "nothing"), call("x", "sum", of=[needs("y")]), call("y", "sum", of=[needs("x")]), call("z", "search", q="s"), call("w", "search", q="s")]}),
        (2, 0, "tool", {"tool_call_id": "w", "content": "early"}),
        (2, 3, "assistant", {"tool_calls": [call("z", "search", q="again"), "odd", {"id": 5}]}),
        (None, 3, "assistant", {"tool_calls": [call("a", "search", q="s")]}),
        (3, None, None, None), (3, 1, "assistant", None), (3, 2, "tool", "text"), (3, 3, "assistant", "tool_calls {"),
    ]
    table = [(c, t, r, m if isinstance(m, str | None) else json.dumps(m), 1, "") for c, t, r, m in rows]
    found = {(r.conv_id, r.call_id, r.turn): r for r in link_tool_calls(spark.createDataFrame(table * 2, SCHEMA), SCHEMAS).collect()}
    assert {k: (r.step, r.status) for k, r in found.items()} == {
        (1, "a", 0): (1, "ok"), (1, "b", 0): (2, "ok"), (1, "c", 0): (3, "ok"), (1, "b", 2): (None, "further result"),
        (2, "a", 1): (1, "q is not of type string"), (2, "b", 1): (1, "unknown tool"),
        (2, "x", 1): (None, "unordered"), (2, "y", 1): (None, "unordered"),
        (2, "z", 1): (1, "no result"), (2, "w", 1): (1, "result before call"),
        (2, "z", 3): (1, "no result"), (2, None, 3): (None, "no id"), (3, None, 2): (None, "no id"),
    }
    assert found[1, "b", 0].record == '{"arguments":{"n":2,"q":{"$result":"a"}},"call_id":"b","name":"search","result":"x"}'
    assert json.loads(found[1, "a", 0].record)["result"] == 'found "it"'
    assert found[2, "z", 1].record == '{"arguments":{"q":"s"},"call_id":"z","name":"search"}'
    assert found[3, None, 2].record == '{"result":"text"}'


def test_ids_used_again_and_odd_json(spark):
    """Made-up chats that number their calls anew, and arguments that are valid but unusual JSON."""
    say = lambda *calls: json.dumps({"tool_calls": calls})
    reply = lambda i, text: json.dumps({"tool_call_id": i, "content": text})
    rows = [
        (1, 0, "assistant", say(call("1", "search", q="first"))), (1, 1, "tool", reply("1", "one")),
        (1, 2, "assistant", say(call("1", "search", q="second"), call("2", "search", q={"$result": "1"}))),
        (1, 3, "tool", reply("1", "two")), (1, 3, "tool", reply("2", "three")), (1, 4, "tool", reply("9", "nobody asked")),
        (2, 0, "assistant", say(call("a", "search", q="x"), call("a", "search", q="y"))), (2, 1, "tool", reply("a", "r")),
        (3, 0, "assistant", say({"id": "s", "function": {"name": "search", "arguments": '{"q": "as text"}'}})), (3, 1, "tool", reply("s", "r")),
        (4, 0, "assistant", '{"tool_calls":[{"id":"h","name":"search","arguments":{"q":"\\ud800"}},{"id":"\\ud800","name":"\\ud800"}]}'),
        (4, 1, "tool", reply("h", "half")), (4, 2, "assistant", '{"tool_calls":[{"id":"n","name":"search","arguments":{"q":NaN}}]}'),
        (4, 3, "assistant", '{"tool_calls":' + "[" * 100_000),
    ]
    found = link_tool_calls(spark.createDataFrame([(*r, 1, "") for r in rows], SCHEMA), SCHEMAS).collect()
    assert sorted([(r.conv_id, r.turn, r.call_id, r.status, json.loads(r.record).get("result")) for r in found], key=str) == sorted([
        (1, 0, "1", "ok", "one"), (1, 2, "1", "ok", "two"), (1, 2, "2", "ok", "three"), (1, 4, "9", "no call", "nobody asked"),
        (2, 0, "a", "ok", "r"), (2, 0, "a", "repeated id", None), (3, 0, "s", "ok", "r"),
        (4, 0, "h", "ok", "half"), (4, 0, "?", "unknown tool", None), (4, 2, "n", "arguments are not an object", None),
    ], key=str)
    by_id = {(r.conv_id, r.turn, r.call_id): r for r in found}
    assert '"q":"\\ud800"' in by_id[4, 0, "h"].record and by_id[1, 2, "2"].step == 2


def test_empty_table(spark):
    assert link_tool_calls(spark.createDataFrame([], SCHEMA), SCHEMAS).count() == 0
