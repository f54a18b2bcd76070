"""Routing messages to topic partitions by a key prefix.

A table of pins sends some prefixes (e.g. countries) to fixed partitions of a
topic; any other prefix is hashed over the partitions that are left, so equal
prefixes always share a partition.  Messages are joined with the pins on topic
and prefix, so there may be any number of pins; only the unpinned partitions of
each topic, never more than the topic has, are read while planning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowscope.functions.hashing import md5_int


def free_partitions(pins: DataFrame) -> dict[str, list[int]]:
    """The unpinned partitions of each topic of a pin table (topic,
    n_partitions, prefix, partition_id); repeated rows count once.

    Raises ``ValueError`` for a topic that is pinned completely or has two
    partition counts, and for a prefix pinned twice or out of range.
    """
    topics = (pins.groupBy("topic", "prefix")
              .agg(F.min("n_partitions").alias("n"), F.max("n_partitions").alias("n_max"),
                   F.min("partition_id").alias("p"), F.max("partition_id").alias("p_max"))
              .groupBy("topic")
              .agg(F.min("n").alias("n"), F.max("n_max").alias("n_max"),
                   F.min("p").alias("lowest"), F.max("p_max").alias("highest"),
                   F.max(F.when(F.col("p") != F.col("p_max"), F.col("prefix"))).alias("twice"),
                   F.collect_set("p").alias("pinned")))
    free = {}
    for t in topics.collect():
        if t.n != t.n_max:
            raise ValueError(f"topic {t.topic!r} has two partition counts")
        if t.twice is not None:
            raise ValueError(f"topic {t.topic!r} pins {t.twice!r} twice")
        if t.lowest is not None and not 0 <= t.lowest <= t.highest < t.n:
            raise ValueError(f"topic {t.topic!r} has pins out of range")
        free[t.topic] = sorted(set(range(t.n)) - set(t.pinned))
        if not free[t.topic]:
            raise ValueError(f"topic {t.topic!r}: every partition is pinned, "
                             "none is left for other prefixes")
    return free


def message_prefix(value: Column, sep: str = ":") -> Column:
    """Text before the first ``sep`` (all of it when there is none), exactly."""
    return F.substring_index(value, sep, 1)


def route_by_prefix(messages: DataFrame, pins: DataFrame, value_col: str = "value",
                    sep: str = ":") -> DataFrame:
    """One row per message and topic of ``pins`` with ``prefix``, ``topic`` and
    ``partition``: the prefix's pin, else one of the topic's unpinned
    partitions chosen by an MD5 bucket of the prefix."""
    free = free_partitions(pins)
    if not free:
        raise ValueError("the pin table names no topic")
    topics = F.array(*[F.struct(F.lit(topic).alias("topic"), F.array(*map(F.lit, left)).alias("_free"))
                       for topic, left in sorted(free.items())])
    pinned = pins.select(F.col("topic").alias("_topic"), F.col("prefix").alias("_prefix"),
                         F.col("partition_id").alias("_pin")).distinct()
    hashed = F.element_at("_free", (F.pmod(md5_int(F.col("prefix")), F.size("_free")) + 1).cast("int"))
    return (messages.withColumn("prefix", message_prefix(F.col(value_col), sep))
            .select("*", F.inline(topics))
            .join(pinned, (F.col("topic") == F.col("_topic")) & (F.col("prefix") == F.col("_prefix")), "left")
            .withColumn("partition", F.coalesce("_pin", hashed).cast("int"))
            .drop("_free", "_topic", "_prefix", "_pin"))
