"""Topics: partitioned logs of key/value messages.

With ``format="kafka"`` the functions use Spark's Kafka source and sink
(``options`` carry ``kafka.bootstrap.servers`` and friends).  Any other
format stores a topic as files under ``<root>/<topic>``, partitioned by
``partition``, with the same ``key``, ``value``, ``topic`` and ``partition``
columns - convenient for archives, replays and tests.
"""

from __future__ import annotations

import json
from datetime import datetime, timezone
from typing import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegralType, StringType, StructField, StructType

from flowscope.sources.json import STRICT, is_json_object, with_json_object

#: Columns of a topic message.
MESSAGE_COLUMNS = ("key", "value", "topic", "partition")
#: Files that a task writing a topic keeps open at most; with more partitions it sorts.
MAX_OPEN_FILES = 32
OPEN_FILES_KEY = "spark.sql.maxConcurrentOutputFileWriters"
#: What each open file buffers.
TOPIC_BLOCK_BYTES = 16 << 20


def utc_millis(when: str) -> int:
    """Epoch ms of ``yyyy-MM-dd HH:mm:ss`` text read as UTC."""
    dt = datetime.fromisoformat(when).replace(tzinfo=timezone.utc)
    return int(dt.timestamp() * 1000)


def _utf8(col: Column) -> Column:
    return F.when(col.isNotNull(), F.encode(col.cast("string"), "UTF-8")).cast("binary")


def key_partition(key: Column, n_partitions: int) -> Column:
    """A partition in ``0 .. n_partitions-1`` chosen from the key alone, so
    equal keys always share a partition."""
    return F.pmod(F.xxhash64(key), F.lit(n_partitions)).cast("int")


def publish(messages: DataFrame, topic: str, root: str | None = None,
            format: str = "parquet", extra: Sequence[str] = (), batch_id: int | None = None,
            **options) -> None:
    """Append messages (``key``, ``value`` and optionally ``partition``) to a
    topic.  ``extra`` columns are kept in file topics (not sent to Kafka).

    With ``batch_id`` (streaming micro-batches) a file topic writes the batch
    to its own folder and overwrites it, so a micro-batch that is run again
    after a failure replaces its first attempt instead of adding to it.
    """
    cols = ["key", "value"] + (["partition"] if "partition" in messages.columns else [])
    out = messages.withColumn("topic", F.lit(topic))
    if format == "kafka":
        out.select(*cols, "topic").write.format("kafka").options(**options).save()
        return
    if root is None:
        raise ValueError("a file topic needs a root folder")
    if "partition" not in out.columns:
        out = out.withColumn("partition", F.lit(0))
    if format == "parquet":
        options = {"compression": "zstd", "parquet.block.size": TOPIC_BLOCK_BYTES} | options
    target = f"{root.rstrip('/')}/{topic}"
    mode = "append"
    if batch_id is not None:
        target, mode = f"{target}/batch_id={int(batch_id)}", "overwrite"
    conf = messages.sparkSession.conf
    before = conf.get(OPEN_FILES_KEY)
    # With a file open for each partition, messages need not be sorted by partition first.
    conf.set(OPEN_FILES_KEY, str(MAX_OPEN_FILES))
    try:
        (out.select(*extra, "key", "value", "topic", "partition")
         .write.mode(mode).partitionBy("partition").format(format).options(**options)
         .save(target))
    finally:
        conf.set(OPEN_FILES_KEY, before)


def read_topic(spark: SparkSession, topic: str, root: str | None = None,
               format: str = "parquet", partitions: Iterable[int] | None = None,
               starting_offsets: dict[int, int] | None = None, streaming: bool = False,
               schema: StructType | str | None = None, **options) -> DataFrame:
    """Read a topic's messages, optionally only chosen partitions and from
    chosen offsets.

    For Kafka, ``partitions`` become an ``assign`` spec and
    ``starting_offsets`` a ``startingOffsets`` JSON; otherwise the whole
    topic is subscribed from the earliest offset.
    """
    reader = spark.readStream if streaming else spark.read
    if format == "kafka":
        opts = dict(options)
        if partitions is not None:
            opts["assign"] = json.dumps({topic: sorted(partitions)})
        else:
            opts.setdefault("subscribe", topic)
        if starting_offsets:
            opts["startingOffsets"] = json.dumps(
                {topic: {str(p): int(o) for p, o in starting_offsets.items()}})
        elif not streaming:
            opts.setdefault("startingOffsets", "earliest")
        return reader.format("kafka").options(**opts).load()
    if root is None:
        raise ValueError("a file topic needs a root folder")
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.format(format).options(**options).load(f"{root.rstrip('/')}/{topic}")
    if partitions is not None:
        df = df.where(F.col("partition").isin(list(partitions)))
    return df


def raw_line_messages(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Unkeyed messages whose value is the line's UTF-8 bytes, unchanged."""
    return lines.withColumns({"key": F.lit(None).cast("binary"),
                              "value": _utf8(F.col(value_col))})


def record_messages(records: DataFrame, key_col: str = "record_id",
                    n_partitions: int = 8, drop: Sequence[str] = ("record_errors",),
                    partition: Column | None = None) -> DataFrame:
    """Serialise records as JSON messages keyed by ``key_col``.

    The value holds every column but ``drop``; the partition comes from the
    key (or from an explicit ``partition`` column expression).
    """
    body = [c for c in records.columns if c not in set(drop)]
    key = F.col(key_col)
    return records.select(
        *[c for c in records.columns if c in ("msg_offset",)],
        key.cast("string").alias("key"),
        F.to_json(F.struct(*body)).alias("value"),
        (partition if partition is not None else key_partition(key, n_partitions))
        .alias("partition"))


def as_binary_messages(messages: DataFrame) -> DataFrame:
    """Encode text ``key`` and ``value`` columns as UTF-8 bytes."""
    return messages.withColumns({"key": _utf8(F.col("key")), "value": _utf8(F.col("value"))})


def _field_value(field: StructField, value_col: str) -> Column:
    """A field of the text record ``_r`` as its type; null where it does not fit."""
    text = F.col("_r")[field.name]
    if isinstance(field.dataType, IntegralType):
        return F.when(text.rlike(r"^[+-]?[0-9]+\z"), text.try_cast(field.dataType))
    if isinstance(field.dataType, DoubleType):
        plain = F.when(text.rlike(r"^[+-]?[0-9]+(\.[0-9]+)?\z"), text.try_cast("double"))
        # Other notations, such as 1e3, count as numbers only where JSON has them unquoted.
        number = F.from_json(value_col, StructType([field]), STRICT)[field.name]
        return F.coalesce(plain, F.when(F.abs(number) < float("inf"), number))
    return text


def with_message_type(messages: DataFrame, known: Iterable[str], default_type: str,
                      value_col: str = "value") -> DataFrame:
    """Add ``message_type``, the record's own type or else ``default_type``, and
    ``message_error``: ``not_a_record`` (not a JSON object), ``no_id`` (without a
    ``record_id``), ``unknown_type`` (not among ``known``) or null."""
    text = F.col(value_col).cast("string")
    record = F.from_json(text, "record_type STRING, record_id STRING", STRICT)
    kind = F.when(is_json_object(text), F.coalesce(record["record_type"], F.lit(default_type)))
    return (messages.withColumns({"message_type": kind, "_id": record["record_id"]})
            .withColumn("message_error", F.when(F.col("message_type").isNull(), "not_a_record")
                        .when(F.col("_id").isNull(), "no_id")
                        .when(~F.col("message_type").isin(list(known)), "unknown_type")).drop("_id"))


def decode_records(messages: DataFrame, record_type: str, schema: StructType | str,
                   value_col: str = "value", keep: Sequence[str] = ("msg_offset",),
                   default_type: str | None = None) -> DataFrame:
    """Typed rows of one record type from a topic that mixes several.

    Messages whose value is not a JSON object of that ``record_type`` are
    dropped.  The ``keep`` columns are the message's own; the rest of
    ``schema`` (text, whole numbers and doubles) is read from the object.
    Numbers may be quoted; one that does not fit its column gives null.
    Records without a type count as ``default_type``.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    fields = [f for f in schema.fields if f.name not in keep]
    texts = StructType([StructField(f.name, StringType()) for f in fields])
    objects = with_json_object(messages.select(*keep, F.col(value_col).cast("string").alias(value_col)),
                               texts, "_r", value_col)
    return (objects.where(F.coalesce(F.col("_r.record_type"), F.lit(default_type)) == record_type)
            .select(*keep, *[_field_value(f, value_col).alias(f.name) for f in fields]))


def consume_partitions(messages: DataFrame, partitions: Iterable[int], since: str,
                       partition_col: str = "topic_partition", offset_col: str = "msg_offset",
                       time_col: str = "ingest_ts") -> DataFrame:
    """Messages of the chosen partitions from each one's first offset whose
    arrival time is at or after ``since`` (UTC).

    The start offsets form one row per partition, so they are always small
    enough to broadcast.
    """
    parts = list(partitions)
    chosen = messages.where(F.col(partition_col).isin(parts))
    start = F.timestamp_millis(F.lit(utc_millis(since)))
    starts = (chosen.where(F.col(time_col) >= start)
              .groupBy(partition_col).agg(F.min(offset_col).alias("_start")))
    return (chosen.join(F.broadcast(starts), partition_col, "inner")
            .where(F.col(offset_col) >= F.col("_start"))
            .select(offset_col, partition_col, time_col, "value"))


def topic_lines(messages: DataFrame, source_col: str | None = None) -> DataFrame:
    """Kafka-style message rows as flow-line rows: ``msg_offset``,
    ``topic_partition``, ``ingest_ts`` and the text ``value`` (plus
    ``source_file`` from a header or column when given)."""
    cols = [F.col("offset").alias("msg_offset"), F.col("partition").alias("topic_partition"),
            F.col("timestamp").alias("ingest_ts"), F.col("value").cast("string").alias("value")]
    if source_col:
        cols.append(F.col(source_col).cast("string").alias("source_file"))
    return messages.select(*cols)
