"""Linking tool calls of conversations with their results, in a sound order.

Calls and results are messages whose text is JSON and that share a call id.  A
call may name an earlier one that it builds on.  Calls come out after what they
build on, with their result, their arguments checked against the tool's schema
and everything in canonical JSON (sorted names, no spaces).
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowscope.llm import texts
from flowscope.session import materialize

_TYPES = {"string": str, "boolean": bool, "object": dict, "array": list, "null": type(None)}


def _escaped(text: str) -> str:
    """Half a surrogate pair, which no text can hold, as JSON writes it."""
    return re.sub("[\ud800-\udfff]", lambda m: f"\\u{ord(m[0]):04x}", text)


def canonical(value: object) -> str:
    return _escaped(json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False))


def _is(value: object, kind: str) -> bool:
    if kind in ("integer", "number"):
        whole = isinstance(value, int) or isinstance(value, float) and value.is_integer()
        return not isinstance(value, bool) and (whole or kind == "number" and isinstance(value, float))
    return isinstance(value, _TYPES.get(kind, object))


def schema_errors(value: object, schema: dict, at: str = "arguments") -> list[str]:
    """Where ``value`` departs from a JSON schema (type, enum, properties,
    required, additionalProperties and items are understood)."""
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(_is(value, k) for k in kinds):
        return [f"{at}: not {' or '.join(kinds)}"]
    out = [f"{at}: not an allowed value"] if "enum" in schema and value not in schema["enum"] else []
    if isinstance(value, dict):
        known = schema.get("properties", {})
        out += [f"{at}.{n}: missing" for n in schema.get("required", []) if n not in value]
        for name, x in sorted(value.items()):
            if name in known:
                out += schema_errors(x, known[name], f"{at}.{name}")
            elif schema.get("additionalProperties") is False:
                out.append(f"{at}.{name}: unknown")
    if isinstance(value, list) and isinstance(schema.get("items"), dict):
        out += [e for i, x in enumerate(value) for e in schema_errors(x, schema["items"], f"{at}[{i}]")]
    return out


def _finite(text: str) -> float:
    """Numbers too large to hold and names such as NaN are not read as JSON."""
    if not math.isfinite(value := float(text)):
        raise ValueError(text)
    return value


def _parsed(text: str | None) -> object:
    try:
        return json.loads(text, parse_float=_finite, parse_constant=_finite) if text is not None else None
    except (ValueError, RecursionError):
        return text


def _line(row: dict) -> tuple[str, list[str]]:
    """A message's canonical JSON and what is wrong with it."""
    if row["kind"] == "message":
        return canonical({"role": row["role"], "content": row["text"]}), []
    if row["kind"] == "result":
        return canonical({"role": row["role"], "content": _parsed(row["text"])}), ["result without a call"]
    call, errors = _parsed(row["text"]), []
    if row["kind"] == "repeated":
        return canonical({"role": row["role"], "call": call}), ["id used before"]
    if not isinstance(call, dict) or row["id"] is None:
        return canonical({"role": row["role"], "content": call}), ["not a call"]
    if row["schema"] is None:
        errors.append("unknown tool")
    else:
        schema = _parsed(row["schema"])
        errors += schema_errors(call.get("arguments"), schema if isinstance(schema, dict) else {})
    if row["result"] is None:
        errors.append("no result")
    if row["depth"] is None:
        errors.append("builds on itself")
    elif row["after"] is not None and not row["linked"]:
        errors.append("builds on an unknown call")
    result = _parsed(row["result"])
    return canonical({"role": row["role"], "call": call,
                      "result": result.get("content") if isinstance(result, dict) else None}), errors


def _write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        made = [_line(r) for r in b.to_pylist()]
        yield texts.batch(["conv_id", "at", "depth", "turn", "copies", "call_id", "json", "errors"],
                          *(b.column(n) for n in ("conv_id", "at", "depth", "turn", "copies", "id")),
                          pa.array([m[0] for m in made], pa.string()),
                          pa.array([[_escaped(e) for e in m[1]] for m in made], pa.list_(pa.string())))


def _depths(calls: DataFrame) -> DataFrame:
    """``depth`` of each call (how many calls it builds on, one through the
    other; null for circles) and ``at``, the latest turn among them and itself.

    Each round doubles the distance that a call looks back.
    """
    known = calls.select("conv_id", F.col("id").alias("after"), F.col("id").alias("up"), F.lit(True).alias("linked"))
    ways = calls.join(known, ["conv_id", "after"], "left").select(
        "conv_id", "id", "up", F.when(F.col("linked"), 1).otherwise(0).cast("bigint").alias("depth"),
        F.col("turn").alias("at"), F.coalesce("linked", F.lit(False)).alias("linked"))
    ways = materialize(ways, "call-ways")
    reach, size = 1, calls.count()
    while reach <= 2 * size and not ways.where("up is not null").isEmpty():
        back = ways.select("conv_id", F.col("id").alias("up"), F.col("up").alias("up2"),
                           F.col("depth").alias("depth2"), F.col("at").alias("at2"))
        ways = materialize(
            ways.join(back, ["conv_id", "up"], "left").select(
                "conv_id", "id", F.col("up2").alias("up"),
                (F.col("depth") + F.coalesce("depth2", F.lit(0))).alias("depth"),
                F.greatest("at", "at2").alias("at"), "linked"), "call-ways")
        reach *= 2
    circle = F.col("up").isNotNull()
    return ways.select("conv_id", "id", F.when(~circle, F.col("depth")).alias("depth"), "at", "linked")


def link_tool_calls(messages: DataFrame, tools: DataFrame, call_role: str = "tool_call",
                    result_role: str = "tool_result") -> DataFrame:
    """One row for each message, results joined into their calls.

    ``messages``: ``conv_id, turn, role, text``.  A call's text is an object
    with ``id``, ``name``, ``arguments`` and optionally ``after``, the id of a
    call it builds on; a result's has ``id`` and ``content``.  ``tools``:
    ``name, schema``, the JSON schema of the arguments.

    Returns ``conv_id``, the order within it (``at, depth, turn``), ``copies``
    (how many equal messages the row stands for), ``call_id``, the canonical
    ``json`` and ``errors``.  Of several calls or results with one id the first
    by turn and text is linked, the others are kept with an error.  A null
    conversation is one of its own; a null text is written as null.
    """
    rows = (messages.groupBy(F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), "role", "text")
            .agg(F.count(F.lit(1)).alias("copies"))
            .withColumn("conv", F.coalesce("conv_id", F.lit(-(1 << 63)))))
    kind = F.when(F.col("role") == call_role, "call").when(F.col("role") == result_role, "result").otherwise("message")
    rows = materialize(rows.withColumn("kind", kind).withColumn(
        "id", F.when(F.col("kind") != "message", F.get_json_object("text", "$.id"))), "messages")

    def first(which: str) -> DataFrame:
        return (rows.where((F.col("kind") == which) & F.col("id").isNotNull()).groupBy("conv", "id")
                .agg(F.min(F.struct("turn", "text")).alias("first")).select("conv", "id", "first.*"))

    calls = materialize(first("call").select(F.col("conv").alias("conv_id"), "id", "turn", "text",
                                             F.get_json_object("text", "$.after").alias("after"),
                                             F.get_json_object("text", "$.name").alias("name")), "calls")
    results = first("result").select(F.col("conv").alias("conv_id"), "id", F.col("text").alias("result"))
    schemas = tools.groupBy("name").agg(F.min("schema").alias("schema"))
    linked = (calls.join(results, ["conv_id", "id"], "left").join(_depths(calls), ["conv_id", "id"])
              .join(schemas, "name", "left")
              .select(F.col("conv_id").alias("conv"), "id", "turn", "text", "after", "result", "schema", "depth",
                      "at", "linked", F.lit(True).alias("is_call")))
    placed = rows.where("kind = 'call'").join(linked, ["conv", "id", "turn", "text"], "left")
    used = rows.where("kind = 'result'").join(
        calls.join(results, ["conv_id", "id"]).select(F.col("conv_id").alias("conv"), "id", F.col("result").alias("text")),
        ["conv", "id", "text"], "left_anti")
    columns = ["conv_id", "turn", "role", "text", "copies", "kind", "id"]
    extra = {"after": "string", "result": "string", "schema": "string", "depth": "bigint", "at": "bigint",
             "linked": "boolean"}
    rest = rows.where("kind = 'message'").select(columns).union(used.select(columns)).select(
        *columns, *(F.lit(None).cast(t).alias(n) for n, t in extra.items()))
    repeated = F.col("is_call").isNull() & F.col("id").isNotNull()
    out = placed.withColumn("kind", F.when(repeated, "repeated").otherwise("call")).select(*columns, *extra).union(rest)
    out = out.withColumns({"at": F.coalesce("at", "turn"),
                           "depth": F.when((F.col("kind") != "call") | F.col("id").isNull(), 0)
                           .otherwise(F.col("depth"))})
    return out.mapInArrow(_write, "conv_id bigint, at bigint, depth bigint, turn bigint, copies bigint, "
                                  "call_id string, json string, errors array<string>")
