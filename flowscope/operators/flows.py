"""Parsing raw NetFlow lines into typed flow records.

The steps can be used one by one (``extract_fields`` -> ``convert_types`` ->
``with_record_time`` -> ``with_record_id``) or together as ``parse_flows``.
A row that fails any step is never dropped: it keeps its raw line and gets
an error code in ``record_errors``, so ``clean_flows`` plus ``dead_letters``
always add up to the input.  Every step is a narrow projection, so batch and
streaming inputs are handled alike.
"""

from __future__ import annotations

from functools import reduce
from typing import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowscope.functions.flowline import (
    FIELD_COUNT, FLOW_FIELDS, FLOW_RECORD_TYPE, FLOW_TYPES, LABEL_PREFIX, TIMESTAMP_PATTERN,
    LOCAL_TIME_STAGING, blank_to_null, local_time_columns, local_time_to_epoch_ms,
    strip_padding, to_number,
)

#: Error codes, in the order they are reported.
NO_MATCH = "no_match"
BAD_NUMBER = "bad_number"
BAD_DATE = "bad_date"

#: Columns of a parsed flow record, in output order.
FLOW_RECORD_COLUMNS = FLOW_FIELDS + (
    "record_type", "record_time", "record_id", "record_raw_value", "record_errors",
)


def _passthrough(df: DataFrame, drop: Iterable[str]) -> list[str]:
    drop = set(drop)
    return [c for c in df.columns if c not in drop]


def line_matches(parts: Column) -> Column:
    """True when split line parts form a flow line: exactly 15 fields, a
    ``yyyy/MM/dd H:m:s.f`` time first and ``flow=<label>`` last."""
    label = F.get(parts, FIELD_COUNT - 1)
    return F.coalesce(
        (F.size(parts) == FIELD_COUNT)
        & F.get(parts, 0).rlike(TIMESTAMP_PATTERN)
        & label.startswith(LABEL_PREFIX) & (F.length(label) > len(LABEL_PREFIX)),
        F.lit(False))


def extract_fields(lines: DataFrame, value_col: str = "value",
                   fields: Sequence[str] = FLOW_FIELDS,
                   record_type: str = FLOW_RECORD_TYPE) -> DataFrame:
    """Split each line into named text fields.

    The line, stripped of surrounding spaces, tabs and CR, must be a flow
    line (see ``line_matches``); then field *i* is the *i*-th
    comma-separated part, with an empty part as null and the label's
    ``flow=`` prefix removed.  Unmatched lines get ``matched = false`` and
    null fields.  Other input columns are kept; ``raw`` holds the unchanged
    line.
    """
    keep = _passthrough(lines, list(fields) + ["matched", "raw", "record_type", "_parts",
                                               "_split"])
    split = F.col("_split")
    matched = line_matches(split)
    # The match flag and the parts come out of a one-element ``inline``.
    # Predicates on parsed fields (e.g. "no errors") cannot be pushed below a
    # generator, so the line pattern and the split run once per line instead
    # of being inlined into every pushed-down condition.
    parsed = F.struct(matched.alias("matched"), F.when(matched, split).alias("_parts"))
    staged = (lines.select(*keep, F.split(strip_padding(F.col(value_col)), ",", -1).alias("_split"))
              .select(*keep, F.inline(F.array(parsed)), F.col(value_col).alias("raw")))
    out = []
    for i, name in enumerate(fields):
        text = F.get(F.col("_parts"), i)
        if name == "label":
            text = F.substr(text, F.lit(len(LABEL_PREFIX) + 1))
        out.append(blank_to_null(text).alias(name))
    return staged.select(*[c for c in keep], "matched", *out, "raw",
                         F.lit(record_type).alias("record_type"))


def convert_types(fields: DataFrame, types: dict[str, str] | None = None) -> DataFrame:
    """Cast number text to its type.

    A field converts only when it is an optional sign and digits (plus a
    fraction for floating types); anything else, or an overflow, becomes
    null and sets ``bad_number``.  Null stays null without a flag.
    """
    types = FLOW_TYPES if types is None else types
    # Casts first, as their own columns, so that the flag below refers to
    # them instead of repeating every conversion.
    staged = fields.withColumns({f"_num_{n}": to_number(F.col(n), t) for n, t in types.items()})
    failed = [F.col(n).isNotNull() & F.col(f"_num_{n}").isNull() for n in types]
    bad = reduce(lambda a, b: a | b, failed) if failed else F.lit(False)
    out = staged.withColumns({**{n: F.col(f"_num_{n}") for n in types}, "bad_number": bad})
    return out.drop(*[f"_num_{n}" for n in types])


def with_record_time(df: DataFrame, time_col: str = "timestamp",
                     zone: str = "+02:00") -> DataFrame:
    """Add ``record_time`` (epoch ms of the local time at ``zone``) and
    ``bad_date`` (text present but not a real time)."""
    staged = df.withColumns(local_time_columns(F.col(time_col)))
    record_time = local_time_to_epoch_ms(F.col(time_col), zone, staged=True)
    return (staged.withColumn("record_time", record_time)
                  .withColumn("bad_date",
                              F.col(time_col).isNotNull() & F.col("record_time").isNull())
                  .drop(*LOCAL_TIME_STAGING))


def with_record_id(df: DataFrame,
                   parts: Sequence[str] = ("record_time", "src_ip", "dest_ip"),
                   sep: str = "-") -> DataFrame:
    """Add a repeatable ``record_id``: the parts as text joined by ``sep``.

    Nothing is hashed.  A null part gives a null id (never the word null).
    """
    pieces: list[Column] = []
    for i, p in enumerate(parts):
        if i:
            pieces.append(F.lit(sep))
        pieces.append(F.col(p).cast("string"))
    return df.withColumn("record_id", F.concat(*pieces))


def record_errors(*flags: tuple[str, Column]) -> Column:
    """An array of the codes whose flag is true, in the given order.

    Built with ``concat`` of one-element arrays rather than a lambda filter,
    so it stays inside whole-stage code generation.
    """
    empty = F.array().cast("array<string>")
    return F.concat(*[F.when(flag, F.array(F.lit(code))).otherwise(empty)
                      for code, flag in flags])


def parse_flows(lines: DataFrame, value_col: str = "value", zone: str = "+02:00",
                id_parts: Sequence[str] = ("record_time", "src_ip", "dest_ip")) -> DataFrame:
    """Raw flow lines in, typed flow records out (one row per line).

    Adds the 15 flow fields, ``record_type``, ``record_time``,
    ``record_id``, ``record_raw_value`` (the unchanged line) and
    ``record_errors`` (``no_match``, ``bad_number``, ``bad_date``; empty
    when clean).  Other input columns such as offsets are carried along.

    This is ``extract_fields``, ``convert_types``, ``with_record_time`` and
    ``with_record_id`` fused into one plan: the line is split once, and the
    match flag, the numbers and the event time all come out of one
    ``inline`` generator.  Filters on ``record_errors`` (clean rows, dead
    letters) are therefore evaluated on those results instead of being
    pushed down and re-deriving them.
    """
    names = list(FLOW_RECORD_COLUMNS) + [value_col]
    keep = _passthrough(lines, names + ["_split", "_lt_date", "_lt_clock"])
    split = F.split(strip_padding(F.col(value_col)), ",", -1)
    staged = lines.select(*keep, F.col(value_col).alias("record_raw_value"), split.alias("_split"))
    staged = staged.withColumns(local_time_columns(F.get(F.col("_split"), 0)))
    text = {name: blank_to_null(F.get(F.col("_split"), i)) for i, name in enumerate(FLOW_FIELDS)}
    matched = line_matches(F.col("_split"))
    nums = {n: to_number(text[n], t) for n, t in FLOW_TYPES.items()}
    record_time = local_time_to_epoch_ms(text["timestamp"], zone, staged=True)
    # Everything is computed in this projection (shared subexpressions are
    # evaluated once); the generator above only passes the results on.
    computed = staged.select(
        *keep, "record_raw_value", "_split", matched.alias("_m"),
        *[c.alias(f"_num_{n}") for n, c in nums.items()], record_time.alias("_time"))
    bad_number = reduce(lambda a, b: a | b, [
        text[n].isNotNull() & F.col(f"_num_{n}").isNull() for n in FLOW_TYPES])
    flags = computed.select(
        *keep, "record_raw_value", "_split", "_m", *[f"_num_{n}" for n in FLOW_TYPES], "_time",
        (F.col("_m") & bad_number).alias("_bn"),
        (F.col("_m") & text["timestamp"].isNotNull() & F.col("_time").isNull()).alias("_bd"))
    passed = ["_m", "_bn", "_bd", "_time", *[f"_num_{n}" for n in FLOW_TYPES]]
    fenced = flags.select(*keep, "record_raw_value", "_split",
                          F.inline(F.array(F.struct(*passed))))
    m = F.col("_m")
    cols = {}
    for i, name in enumerate(FLOW_FIELDS):
        if name in FLOW_TYPES:
            cols[name] = F.when(m, F.col(f"_num_{name}"))
        elif name == "label":
            cols[name] = F.when(m, blank_to_null(
                F.substr(F.get(F.col("_split"), i), F.lit(len(LABEL_PREFIX) + 1))))
        else:
            cols[name] = F.when(m, text[name])
    typed = fenced.select(
        *keep, *[c.alias(n) for n, c in cols.items()],
        F.lit(FLOW_RECORD_TYPE).alias("record_type"),
        F.when(m, F.col("_time")).alias("record_time"),
        "record_raw_value", "_m", "_bn", "_bd")
    typed = with_record_id(typed, id_parts)
    errors = record_errors((NO_MATCH, ~F.col("_m")),
                           (BAD_NUMBER, F.col("_bn")),
                           (BAD_DATE, F.col("_bd")))
    return typed.select(*keep, *FLOW_FIELDS, "record_type", "record_time", "record_id",
                        "record_raw_value", errors.alias("record_errors"))


def clean_flows(parsed: DataFrame) -> DataFrame:
    """Parsed rows without errors."""
    return parsed.where(F.size("record_errors") == 0)


def error_json(parsed: DataFrame, extra: Sequence[str] = ("msg_offset", "source_file")) -> Column:
    """The error document of parsed rows: the raw line, the error codes and
    those of the given metadata columns that there are."""
    return F.to_json(F.struct(*[c for c in extra if c in parsed.columns], "record_raw_value", "record_errors"))


def dead_letters(parsed: DataFrame, extra: Sequence[str] = ("msg_offset", "source_file")) -> DataFrame:
    """Parsed rows with errors, each with an ``error_json`` document that
    holds the raw line, the error codes and the given metadata columns."""
    extra = [c for c in extra if c in parsed.columns]
    return (parsed.where(F.size("record_errors") > 0)
            .select(*extra, "record_raw_value", "record_errors", error_json(parsed, extra).alias("error_json")))


def dead_letter_counts(dead: DataFrame, by: str = "source_file") -> DataFrame:
    """Dead letters per ``by`` value and error code (a row with two codes
    counts under both)."""
    return (dead.select(by, F.explode("record_errors").alias("error_code"))
            .groupBy(by, "error_code").agg(F.count(F.lit(1)).alias("n")))


def first_arrivals(lines: DataFrame, value_col: str = "value",
                   order_col: str = "msg_offset") -> DataFrame:
    """Keep one row per distinct line text: the earliest by ``order_col``.

    Replayed lines carry the same text under a new offset.  The group key is
    the text itself, so nothing is lost to hash collisions, and the
    aggregation is partial: replays are dropped map-side before the shuffle.
    Without further columns it needs no sort.
    """
    others = [c for c in lines.columns if c not in (value_col, order_col)]
    if not others:
        return lines.groupBy(value_col).agg(F.min(order_col).alias(order_col)).select(order_col, value_col)
    first = F.min(F.struct(order_col, *others)).alias("_first")
    return lines.groupBy(value_col).agg(first).select("_first.*", value_col)


def apply_steps(df: DataFrame, *steps: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Run record transforms in order.  Steps are functions from DataFrame to
    DataFrame, so the same list serves batch and streaming inputs."""
    return reduce(lambda acc, step: acc.transform(step), steps, df)
