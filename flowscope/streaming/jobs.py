"""Streaming jobs: parsing flows, indexing records, scoring traces and
routing messages."""

from __future__ import annotations

from typing import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowscope.operators.clustering import ClusterModel
from flowscope.operators.flows import error_json, parse_flows
from flowscope.operators.investigate import infected_hosts
from flowscope.operators.records import merge_records
from flowscope.operators.routing import route_by_prefix
from flowscope.sources import index as D
from flowscope.sources.topics import (
    as_binary_messages, decode_records, key_partition, publish, read_topic, with_message_type,
)

#: Micro-batch interval of the production streams.
TRIGGER_INTERVAL = "10 seconds"
#: Records per second and topic partition a batch may take.
MAX_RATE_PER_PARTITION = 3000


def rows_per_batch(interval_s: int = 10, rate: int = MAX_RATE_PER_PARTITION) -> int:
    """The most records that a micro-batch takes of one topic partition."""
    return rate * interval_s


def capped_topic(spark: SparkSession, topic: str, root: str | None = None, format: str = "parquet",
                 n_partitions: int = 8, interval_s: int = 10, rate: int = MAX_RATE_PER_PARTITION, **options) -> DataFrame:
    """A topic as a stream whose micro-batches take at most ``rate`` records per
    second and partition, whatever has piled up.

    Kafka counts records itself.  A file topic hands out one file per partition,
    so its files must hold at most ``rows_per_batch`` records (the writer option
    ``maxRecordsPerFile``).
    """
    return read_topic(spark, topic, root, format, streaming=True,
                      **admission_options(format, n_partitions, interval_s, rate), **options)


def admission_options(format: str, n_partitions: int, interval_s: int = 10,
                      rate: int = MAX_RATE_PER_PARTITION) -> dict[str, str]:
    """Source options that cap the size of a micro-batch."""
    if format == "kafka":
        return {"maxOffsetsPerTrigger": str(rows_per_batch(interval_s, rate) * n_partitions)}
    return {"maxFilesPerTrigger": str(n_partitions)}


def _start(df: DataFrame, handler, checkpoint: str, trigger: dict | None,
           name: str | None = None) -> StreamingQuery:
    writer = (df.writeStream.foreachBatch(handler)
              .option("checkpointLocation", checkpoint)
              .trigger(**(trigger or {"processingTime": TRIGGER_INTERVAL})))
    if name:
        writer = writer.queryName(name)
    return writer.start()


def parse_stream(lines: DataFrame, events_root: str | None, errors_root: str | None, checkpoint: str,
                 trigger: dict | None = None, events_topic: str = "binetflow_events",
                 errors_topic: str = "binetflow_errors", n_partitions: int = 8,
                 sink: str = "parquet", **sink_options) -> StreamingQuery:
    """Parse raw flow lines continuously: clean records go to the events
    topic as JSON keyed by record id, failed lines to the error topic.

    ``sink`` is the format of both topics: ``kafka`` with the broker's options, or a
    file format with the topics' root folders.  File topics replace a micro-batch
    that runs again; Kafka may get its records twice, under the same keys.
    """
    parsed = parse_flows(lines)

    def handle(batch: DataFrame, batch_id: int) -> None:
        body = [c for c in batch.columns if c not in ("record_errors", "source_file",
                                                       "topic_partition", "ingest_ts")]
        clean = F.size("record_errors") == 0
        key = F.when(clean, F.col("record_id"))
        # Both topics are written from the finished messages, so each line is parsed
        # once and no more than the messages is held in memory.
        messages = as_binary_messages(batch.select(
            "msg_offset", clean.alias("clean"), key.alias("key"),
            F.when(clean, F.to_json(F.struct(*body))).otherwise(error_json(batch)).alias("value"),
            key_partition(key, n_partitions).alias("partition"))).persist()
        events, errors = messages.where("clean"), messages.where("not clean").drop("partition")
        for some, topic, root in ((events, events_topic, events_root), (errors, errors_topic, errors_root)):
            publish(some, topic, root, sink, ["msg_offset"], batch_id, **sink_options)
        messages.unpersist()

    return _start(parsed, handle, checkpoint, trigger, "parse_flows")


def index_stream(messages: DataFrame, schemas: Mapping[str, str], index_root: str, errors_root: str,
                 checkpoint: str, trigger: dict | None = None, errors_topic: str = "index_errors",
                 mapping: Mapping[str, str] = D.FLOW_MAPPING) -> StreamingQuery:
    """Continuously index a topic that mixes several types of records.

    ``messages`` has ``msg_offset`` and ``value``; ``schemas`` gives each record
    type its columns.  Records are decoded by type, conformed to ``mapping``,
    routed and upserted within their micro-batch.  Messages that hold no record of
    these types go to the error topic with the reason.  Each micro-batch has its own
    folders and replaces them when it runs again; ``read_index`` resolves the newest
    document of each key across batches.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = with_message_type(batch, schemas, D.DEFAULT_TYPE).persist()
        good = batch.where("message_error is null")
        records = merge_records(*[decode_records(good.where(F.col("message_type") == t), t, schema,
                                                 default_type=D.DEFAULT_TYPE) for t, schema in schemas.items()])
        docs = D.route_documents(D.conform_documents(records, mapping))
        (D.upsert_records(None, docs, version=["msg_offset"]).write.mode("overwrite")
         .parquet(f"{index_root.rstrip('/')}/batch_id={int(batch_id)}"))
        bad = batch.where("message_error is not null").select(
            "msg_offset", F.lit(None).cast("string").alias("key"),
            F.to_json(F.struct(F.col("message_error").alias("error"), F.col("value").cast("string").alias("value")))
            .alias("value"))
        publish(as_binary_messages(bad), errors_topic, errors_root, extra=["msg_offset"], batch_id=batch_id)
        batch.unpersist()

    return _start(messages, handle, checkpoint, trigger, "index_documents")


def read_index(spark: SparkSession, index_root: str) -> DataFrame:
    """The streamed index: one document per (index, type, id), that of the
    newest message."""
    return D.upsert_records(None, spark.read.parquet(index_root), version=["msg_offset"]).drop("batch_id")


def score_stream(traces: DataFrame, model: ClusterModel | str, hosts: DataFrame, out_root: str,
                 checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Assign arriving trace records to the model's nearest centre and flag
    active traces from listed infected hosts as alerts.

    ``model`` is a model or the path under which models are saved; then every
    micro-batch uses the newest one, so a model trained meanwhile takes effect
    without a restart.
    """
    bad = infected_hosts(hosts).select(
        F.col("host_ip").alias("src_ip"), F.lit(True).alias("_bad"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        newest = ClusterModel.newest(batch.sparkSession, model) if isinstance(model, str) else model
        scored = (newest.assign(batch).join(bad, "src_ip", "left")
                  .withColumn("is_alert", (F.col("flows_count") > 0) & F.coalesce(F.col("_bad"), F.lit(False))))
        (scored.select("record_id", "centroid_id", "is_alert").write.mode("overwrite")
         .parquet(f"{out_root.rstrip('/')}/batch_id={int(batch_id)}"))

    return _start(traces, handle, checkpoint, trigger, "score_traces")


def route_stream(messages: DataFrame, pins: DataFrame, topic: str, topics_root: str, checkpoint: str,
                 trigger: dict | None = None, extra: Sequence[str] = ("msg_id", "prefix")
                 ) -> StreamingQuery:
    """Continuously route messages by prefix and publish each to its
    partition of ``topic``, as its rows of ``pins`` say."""
    routed = route_by_prefix(messages, pins.where(F.col("topic") == topic))

    def handle(batch: DataFrame, batch_id: int) -> None:
        msgs = batch.select(*extra, F.col("msg_key").alias("key"), "value", "partition")
        publish(as_binary_messages(msgs), topic, topics_root, extra=list(extra),
                batch_id=batch_id)

    return _start(routed, handle, checkpoint, trigger, "route_messages")
