"""Tool calls: links, order, checks and canonical JSON.  All turns are made up for the tests."""

import json

from flowscope.llm.tool_calls import link_tool_calls

TOOL = json.dumps({"type": "object", "properties": {"n": {"type": "integer"}, "tags": {"type": "array", "items": {"type": "string"}}},
                   "required": ["n"], "additionalProperties": False})


def call(i, arguments, after=None, name="add"):
    return json.dumps({"id": i, "name": name, "arguments": arguments, "after": after})


def link(spark, rows):
    messages = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    tools = spark.createDataFrame([("add", TOOL), ("add", TOOL)], "name string, schema string")
    return sorted(link_tool_calls(messages, tools).collect(), key=lambda r: (r.conv_id or -1, r["at"] or 0, r.depth or 0, r.turn or 0, r.json))


def test_order_links_and_errors(spark):
    got = link(spark, [
        (1, 0, "user", "Zwei plus zwei?"),
        (1, 1, "tool_call", call("b", {"n": 2, "tags": ["é", 1]}, after="a")),
        (1, 2, "tool_call", call("a", {"n": 2.0})),
        (1, 3, "tool_result", '{"id": "a", "content": {"z": 1, "a": 2}}'),
        (1, 4, "tool_result", '{"id": "b", "content": 4}'),
        (1, 5, "tool_result", '{"id": "x", "content": 4}'),
        (1, 6, "tool_call", call("a", {"n": 3})),
        (1, 7, "tool_call", call("u", {}, after="gone")),
        (1, 8, "tool_call", "no json"),
        (1, 9, "tool_call", call("w", {"m": True}, name="other")),
    ])
    assert [(r.call_id, r.depth, r.errors) for r in got] == [
        (None, 0, []), ("a", 0, []), ("b", 1, ["arguments.tags[1]: not string"]), ("x", 0, ["result without a call"]),
        ("a", 0, ["id used before"]), ("u", 0, ["arguments.n: missing", "no result", "builds on an unknown call"]),
        (None, 0, ["not a call"]), ("w", 0, ["unknown tool", "no result"])]
    assert got[0].json == '{"content":"Zwei plus zwei?","role":"user"}'
    assert got[1].json.endswith('"result":{"a":2,"z":1},"role":"tool_call"}')


def test_chains_circles_and_repeats(spark):
    n = 70
    rows = [(1, n - i, "tool_call", call(f"c{i}", {"n": i}, after=f"c{i - 1}" if i else None)) for i in range(n)]
    rows += [(2, 0, "tool_call", call("p", {"n": 1}, "q")), (2, 1, "tool_call", call("q", {"n": 1}, "p"))]
    rows += [(3, 0, "user", "again")] * 5 + [(None, None, None, None), (3, 1, "tool_call", None)]
    got = link(spark, rows)
    assert [r.call_id for r in got if r.conv_id == 1] == [f"c{i}" for i in range(n)]
    assert all("builds on itself" in r.errors for r in got if r.conv_id == 2)
    assert {(r.conv_id, r.copies) for r in got if r.conv_id in (None, 3)} == {(3, 5), (3, 1), (None, 1)}
    assert link(spark, []) == []


def test_output_is_json_whatever_the_input(spark):
    # Made-up arguments that JSON readers let through but no text or number can hold.
    odd = ['{"id":"a","name":"add","arguments":{"n":1,"\\ud800":"x\\udfff"}}', '{"id":"b","name":"add","arguments":{"n":1e999}}',
           '{"id":"c","name":"add","arguments":{"n":NaN}}', '{"id":"d","name":"add","arguments":{"n":-Infinity}}']
    got = link(spark, [(1, i, "tool_call", t) for i, t in enumerate(odd)])

    def refuse(name):
        raise AssertionError(name)

    made = [json.loads(r.json, parse_constant=refuse) for r in got]
    assert len(made) == 4 and made[0]["call"]["arguments"] == {"n": 1, "\ud800": "x\udfff"}
    assert "arguments.\\ud800: unknown" in got[0].errors
