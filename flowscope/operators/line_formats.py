"""Parsing text lines of any format that a regular expression describes.

A format is configuration: what its lines look like, what their parts are called
and which parts name a record.  One job can take lines of several formats.
"""

from __future__ import annotations

from typing import NamedTuple, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowscope.functions.flowline import FLOW_FIELDS, FLOW_RECORD_TYPE, strip_padding


_MARK = "\x01"


class LineFormat(NamedTuple):
    """Group *i* of ``pattern``, which has to match a whole line, is field *i*."""

    record_type: str
    pattern: str
    fields: tuple[str, ...]
    id_fields: tuple[str, ...] = ()


FLOW_FORMAT = LineFormat(
    FLOW_RECORD_TYPE,
    r"([0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\.[0-9]{0,6})" + ",([^,]*)" * 13 + ",flow=([^,]+)",
    FLOW_FIELDS, ("timestamp", "src_ip", "dest_ip"))
PAGEVIEW_FORMAT = LineFormat(
    "page_view", r"([0-9]{8}-[0-9]{6}) ([^ ]+) ([^ ]+) ([0-9]+) ([0-9]+)",
    ("stamp", "project", "title", "requests", "bytes"), ("stamp", "project", "title"))


def _whole(pattern: str) -> str:
    return rf"^(?:{pattern})\z"


def _groups(line: Column, f: LineFormat) -> Column:
    """The texts of all groups, from one match: the line is rewritten with a
    control character between them.  Lines that hold it are matched group by group."""
    numbers = range(1, len(f.fields) + 1)
    rewritten = F.regexp_replace(line, _whole(f.pattern), _MARK.join(f"${i}" for i in numbers))
    return (F.when(line.contains(_MARK), F.array(*[F.regexp_extract(line, _whole(f.pattern), i) for i in numbers]))
            .otherwise(F.split(rewritten, _MARK, -1)))


def parse_lines(lines: DataFrame, formats: Sequence[LineFormat], value_col: str = "value") -> DataFrame:
    """Add ``record_type``, ``record_id`` and ``fields`` to each line.

    Spaces, tabs and CR around a line do not count.  The first format that matches
    the whole rest is taken.  ``fields`` lists names and exact texts in order, an
    empty text as null; ``record_id`` joins the format's id fields with ``-`` and is
    null if one is null or there are none.  A line that matches no format, or is
    null, has null, null and an empty list.
    """
    line, groups = F.col("__line"), F.col("__groups")
    kind = F.coalesce(*[F.when(line.rlike(_whole(f.pattern)), f.record_type) for f in formats])
    found, record_id = F.lit(None).cast("array<string>"), F.lit(None).cast("string")
    fields = F.array().cast("array<struct<name:string,value:string>>")
    for f in formats:
        here = F.col("record_type") == f.record_type
        value = [F.when(groups[i] != "", groups[i]) for i in range(len(f.fields))]
        found = F.when(here, _groups(line, f)).otherwise(found)
        fields = F.when(here, F.array(*[F.struct(F.lit(n).alias("name"), v.alias("value"))
                                        for n, v in zip(f.fields, value)])).otherwise(fields)
        if f.id_fields:
            parts = [p for n in f.id_fields for p in (F.lit("-"), value[f.fields.index(n)])]
            record_id = F.when(here, F.concat(*parts[1:])).otherwise(record_id)
    return (lines.withColumn("__line", strip_padding(F.col(value_col))).withColumn("record_type", kind)
            .withColumn("__groups", found).withColumns({"fields": fields, "record_id": record_id})
            .drop("__line", "__groups"))
