"""Routing and publishing messages to topic partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowscope import tables
from flowscope.operators.routing import route_by_prefix
from flowscope.session import work_path
from flowscope.sources.topics import as_binary_messages, publish, read_topic


#: Each message's partition on every configured topic.
ROUTE_BY_PREFIX_SQL = """
WITH p AS (SELECT DISTINCT topic, n_partitions, prefix, partition_id FROM partition_pins),
t AS (SELECT DISTINCT topic, n_partitions FROM p),
g AS (SELECT t.topic, r.range AS part FROM t, range(t.n_partitions) AS r),
free AS (SELECT topic, list(part ORDER BY part) AS free FROM g
         WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.topic = g.topic AND p.partition_id = g.part)
         GROUP BY topic),
m AS (SELECT msg_id, msg_key, value, split_part(value, ':', 1) AS prefix FROM country_messages)
SELECT m.msg_id, f.topic, m.prefix,
  CAST(coalesce(p.partition_id,
       f.free[1 + (('0x' || substr(md5(m.prefix), 1, 13))::BIGINT % len(f.free))]) AS INTEGER)
    AS partition
FROM m CROSS JOIN free f LEFT JOIN p ON p.topic = f.topic AND p.prefix = m.prefix
"""

#: Messages of topic 'orders' as published: key and value bytes and partition.
PUBLISH_ROUTED_MESSAGES_SQL = f"""
SELECT r.msg_id, r.topic, encode(c.msg_key) AS key, encode(c.value) AS value, r.partition
FROM ({ROUTE_BY_PREFIX_SQL}) r JOIN country_messages c USING (msg_id)
WHERE r.topic = 'orders'
"""

#: Messages routed on topic 'orders_wide'.
ROUTE_MESSAGE_STREAM_SQL = f"""
SELECT msg_id, prefix, partition FROM ({ROUTE_BY_PREFIX_SQL}) WHERE topic = 'orders_wide'
"""


def routed_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Each message's partition on every configured topic."""
    msgs = tables.load(spark, folder, tables.COUNTRY_MESSAGES)
    return route_by_prefix(msgs, tables.load(spark, folder, tables.PARTITION_PINS)).select(
        "msg_id", "topic", "prefix", "partition")


def published_messages(spark: SparkSession, folder: str, topic: str = "orders",
                       root: str | None = None) -> DataFrame:
    """Messages published with their optional keys to their routed partition
    of one topic, read back from the topic."""
    pins = tables.load(spark, folder, tables.PARTITION_PINS).where(F.col("topic") == topic)
    msgs = tables.load(spark, folder, tables.COUNTRY_MESSAGES)
    routed = route_by_prefix(msgs, pins).select(
        "msg_id", F.col("msg_key").alias("key"), "value", "partition")
    root = root or work_path(spark, "topics")
    publish(as_binary_messages(routed), topic, root, extra=["msg_id"])
    return read_topic(spark, topic, root).select("msg_id", "topic", "key", "value", "partition")
