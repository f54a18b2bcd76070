"""Expressions for bidirectional NetFlow text lines.

A flow line holds 15 comma-separated fields.  The first is a local
wall-clock time ``yyyy/MM/dd H:m:s.ffffff``; the last is ``flow=<label>``.
Everything here is a built-in Spark expression, so parsing stays inside
whole-stage code generation: one ``rlike`` guard, one ``split`` and a
projection, instead of a regular-expression extraction per field.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Field names of a flow line, in line order.
FLOW_FIELDS = (
    "timestamp", "duration", "protocol", "src_ip", "src_port", "direction",
    "dest_ip", "dest_port", "state", "src_tos", "dest_tos", "packets_out",
    "bytes_out", "bytes_in", "label",
)

#: Numeric fields and the Spark type each is converted to.
FLOW_TYPES = {
    "duration": "double",
    "src_tos": "int",
    "dest_tos": "int",
    "packets_out": "bigint",
    "bytes_out": "bigint",
    "bytes_in": "bigint",
}

#: The first field: ``yyyy/MM/dd H:m:s.f`` with 1-2 digit time parts and
#: 0-6 fraction digits.
TIMESTAMP_PATTERN = r"^[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\.[0-9]{0,6}\z"

#: Number of comma-separated fields of a flow line.
FIELD_COUNT = 15

#: Prefix that marks the label field.
LABEL_PREFIX = "flow="

#: Characters removed from both ends of a line before matching.
LINE_PADDING = " \t\r"

#: Record type given to parsed flows.
FLOW_RECORD_TYPE = "bi_netflow"

INTEGER_TEXT = r"^[+-]?[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def strip_padding(col: Column, chars: str = LINE_PADDING) -> Column:
    """Remove the given characters from both ends of a string."""
    return F.btrim(col, F.lit(chars))


def blank_to_null(col: Column) -> Column:
    return F.nullif(col, F.lit(""))


def number_text_ok(col: Column, spark_type: str) -> Column:
    """True when text is a plain number for ``spark_type`` (null stays null)."""
    pattern = DECIMAL_TEXT if spark_type in ("double", "float") else INTEGER_TEXT
    return col.rlike(pattern)


def to_number(col: Column, spark_type: str) -> Column:
    """Cast number text to ``spark_type``; text that is not a number, or that
    overflows the type, gives null."""
    cast = col.try_cast(spark_type)
    if spark_type in ("double", "float"):
        cast = F.when(F.abs(cast) < F.lit(float("inf")), cast)
    return F.when(number_text_ok(col, spark_type), cast)


def utc_date(epoch_ms: Column) -> Column:
    """The UTC calendar date of an epoch time, whatever the session's zone."""
    return F.date_from_unix_date(F.floor(epoch_ms / 86_400_000).cast("int"))


def utc_second_text(epoch_ms: Column) -> Column:
    """The UTC time as ``yyyy-MM-ddTHH:mm:ssZ``, whatever the session's zone."""
    second = F.pmod(F.floor(epoch_ms / 1000), F.lit(86_400))
    clock = F.format_string("%02d:%02d:%02d", F.floor(second / 3600), F.floor(second / 60) % 60, second % 60)
    return F.when(epoch_ms.isNotNull(), F.concat(utc_date(epoch_ms).cast("string"), F.lit("T"), clock, F.lit("Z")))


def zone_offset_ms(zone: str) -> int:
    """Milliseconds east of UTC for a fixed offset such as ``+02:00``."""
    m = re.fullmatch(r"([+-])(\d{2}):?(\d{2})", zone.strip())
    if zone.strip().upper() in ("Z", "UTC", "GMT"):
        return 0
    if not m:
        raise ValueError(f"expected a fixed offset like +02:00, got {zone!r}")
    sign = 1 if m.group(1) == "+" else -1
    return sign * (int(m.group(2)) * 3600 + int(m.group(3)) * 60) * 1000


#: Helper columns used while converting local time text.
LOCAL_TIME_STAGING = ("_lt_date", "_lt_clock")


def local_time_columns(ts: Column) -> dict[str, Column]:
    """The calendar date and the clock parts of ``yyyy/MM/dd H:m:s.f`` text,
    to be added as columns once and shared by the conversion below."""
    return {"_lt_date": F.try_to_date(F.substring(ts, 1, 10), "yyyy/MM/dd"),
            "_lt_clock": F.split(F.substring(ts, 12, 64), r"[:.]", -1)}


def local_time_parts(ts: Column, staged: bool = False):
    """Split ``yyyy/MM/dd H:m:s.f`` into (date, hour, minute, second, fraction).

    With ``staged`` the parts are read from the columns made by
    ``local_time_columns``.
    """
    if staged:
        date, clock = F.col("_lt_date"), F.col("_lt_clock")
    else:
        cols = local_time_columns(ts)
        date, clock = cols["_lt_date"], cols["_lt_clock"]
    hour = F.get(clock, 0).try_cast("int")
    minute = F.get(clock, 1).try_cast("int")
    second = F.get(clock, 2).try_cast("int")
    fraction = F.get(clock, 3)
    return date, hour, minute, second, fraction


def local_time_valid(ts: Column, staged: bool = False) -> Column:
    """True when the time names a real instant: valid date, hour 0-23,
    minute and second 0-59 and at least one fraction digit."""
    date, hour, minute, second, fraction = local_time_parts(ts, staged)
    return (date.isNotNull() & (hour <= 23) & (minute <= 59) & (second <= 59)
            & (F.length(fraction) > 0))


def local_time_to_epoch_ms(ts: Column, zone: str = "+02:00", staged: bool = False) -> Column:
    """Epoch milliseconds of a local wall-clock time at a fixed offset.

    The fraction is read as a decimal and truncated (never rounded) to
    milliseconds.  Invalid text gives null.  The arithmetic is done on the
    calendar day number, so the session time zone plays no part.
    """
    date, hour, minute, second, fraction = local_time_parts(ts, staged)
    millis = F.rpad(F.substring(fraction, 1, 3), 3, "0").try_cast("int")
    epoch = (F.unix_date(date).cast("bigint") * F.lit(86_400_000)
             + hour.cast("bigint") * 3_600_000 + minute * 60_000 + second * 1000
             + millis - F.lit(zone_offset_ms(zone)))
    return F.when(local_time_valid(ts, staged), epoch).cast("bigint")
