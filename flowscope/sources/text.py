"""Reading text lines, with where and when they arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Declared schema of a text source: one string per line.
LINE_SCHEMA = "value STRING"


def read_lines(spark: SparkSession, path: str, streaming: bool = False, line_end: str = "\n", **options) -> DataFrame:
    """One row per text line (local, HDFS or object-store paths), in batch or as a
    stream, with the declared one-column schema.

    Only ``line_end`` parts lines, so a CR stays with its line and blank lines are
    rows.  ``file_name`` and ``file_time`` say which file a line came from and when
    that was last changed; folders named ``<column>=<value>`` add their columns.
    """
    reader = spark.readStream if streaming else spark.read
    lines = reader.schema(LINE_SCHEMA).option("lineSep", line_end).options(**options).text(path)
    return lines.withColumns({"file_name": F.col("_metadata.file_name"),
                              "file_time": F.col("_metadata.file_modification_time")})


def split_arrival(lines: DataFrame) -> DataFrame:
    """Lines as a collector stores them, ``<offset> TAB <arrival in µs> TAB <line>``,
    with ``msg_offset``, ``ingest_ts`` and the bare line as ``value``.  A line of
    another form stays as it is, with nulls."""
    parts = F.when(F.col("value").rlike("^[0-9]{1,18}\t[0-9]{1,18}\t"), F.split("value", "\t", 3))
    return lines.withColumns({"msg_offset": F.get(parts, 0).cast("bigint"),
                              "ingest_ts": F.timestamp_micros(F.get(parts, 1).cast("bigint")),
                              "value": F.coalesce(F.get(parts, 2), "value")})


def line_lengths(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``line_chars``, the number of Unicode characters of each line."""
    return lines.withColumn("line_chars", F.char_length(value_col).cast("int"))
