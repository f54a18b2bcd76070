"""Streaming jobs run to completion over a folder of tables.

Each job reads its table as a file stream, processes everything available
(``availableNow``) and returns what the stream wrote, read back.  The same
functions run continuously with the default 10 s trigger when given a
Kafka or file source that keeps growing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowscope import tables
from flowscope.operators.flows import FLOW_RECORD_COLUMNS
from flowscope.plans.cluster_jobs import EXAMPLE_RUN_TIME, fixed_center_model
from flowscope.plans.record_jobs import (
    CLEAN_FLOW_RECORDS_SQL, EVENTS_TOPIC, FLOW_MESSAGE_SCHEMA, MESSAGE_SCHEMAS, RAW_TOPIC,
)
from flowscope.operators import clustering as C
from flowscope.session import work_path
from flowscope.sources.topics import decode_records, publish, raw_line_messages, read_topic
from flowscope.streaming import jobs as S

FLOW_COLUMNS = ["msg_offset", *[c for c in FLOW_RECORD_COLUMNS if c != "record_errors"]]
RUN_TO_END = {"availableNow": True}
#: Bytes of files that a micro-batch takes, or one file if that is larger.
BATCH_BYTES = 256 << 20

#: The events output of the parse stream: every clean flow record, once per arrival.
PARSE_FLOW_STREAM_SQL = CLEAN_FLOW_RECORDS_SQL


def _stream_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table as a stream, whether it is stored as one file or as a folder of files."""
    schema = tables.load(spark, folder, name).schema
    # File streams take a plain path for a folder; a pattern may also match a file.
    return (spark.readStream.schema(schema).option("maxBytesPerTrigger", BATCH_BYTES)
            .parquet(tables.table_path(folder, name)[:-1] + "[t]"))


def streamed_flow_events(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Flow lines loaded into the raw topic and parsed from there by the streaming
    job, at most 3,000 a second and partition; the events topic decoded."""
    root = root or work_path(spark, "parse-stream")
    lines = tables.load(spark, folder, tables.FLOW_LINES)
    raw = raw_line_messages(lines.withColumnRenamed("topic_partition", "partition"))
    publish(raw.repartition("partition").sortWithinPartitions("partition", "msg_offset"), RAW_TOPIC, f"{root}/topics",
            extra=["msg_offset"], maxRecordsPerFile=S.rows_per_batch())
    schema = "msg_offset BIGINT, key BINARY, value BINARY, topic STRING, partition INT"
    messages = S.capped_topic(spark, RAW_TOPIC, f"{root}/topics", schema=schema)
    q = S.parse_stream(messages.select("msg_offset", F.col("value").cast("string").alias("value")), f"{root}/topics",
                       f"{root}/topics", f"{root}/checkpoint", RUN_TO_END)
    q.awaitTermination()
    events = read_topic(spark, EVENTS_TOPIC, f"{root}/topics")
    return decode_records(events, "bi_netflow", FLOW_MESSAGE_SCHEMA).select(*FLOW_COLUMNS)


def streamed_index(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Flow and trace records of the events topic, indexed by the streaming job."""
    root = root or work_path(spark, "index-stream")
    q = S.index_stream(_stream_table(spark, folder, tables.RECORD_MESSAGES), MESSAGE_SCHEMAS, f"{root}/index",
                       f"{root}/topics", f"{root}/checkpoint", RUN_TO_END)
    q.awaitTermination()
    return S.read_index(spark, f"{root}/index")


def scored_trace_stream(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Trace records scored as a stream against the fixed-centre model."""
    root = root or work_path(spark, "score-stream")
    feats, scaled, model = fixed_center_model(spark, folder)
    model.save(spark, f"{root}/model")
    records = C.trace_records(C.attach_clusters(feats, model.assign(scaled, scaled=True)),
                              C.TRACE_INDEX, EXAMPLE_RUN_TIME).drop("centroid_id")
    records.write.option("compression", "zstd").parquet(f"{root}/traces")
    source = spark.readStream.schema(records.schema).parquet(f"{root}/traces")
    q = S.score_stream(source, f"{root}/model", tables.load(spark, folder, tables.KNOWN_HOSTS),
                       f"{root}/scores", f"{root}/checkpoint", RUN_TO_END)
    q.awaitTermination()
    return spark.read.parquet(f"{root}/scores").select("record_id", "centroid_id", "is_alert")


def streamed_routes(spark: SparkSession, folder: str, topic: str = "orders_wide",
                    root: str | None = None) -> DataFrame:
    """Messages routed by a stream to their partition of one topic."""
    root = root or work_path(spark, "route-stream")
    q = S.route_stream(_stream_table(spark, folder, tables.COUNTRY_MESSAGES),
                       tables.load(spark, folder, tables.PARTITION_PINS), topic,
                       f"{root}/topics", f"{root}/checkpoint", RUN_TO_END)
    q.awaitTermination()
    return read_topic(spark, topic, f"{root}/topics").select("msg_id", "prefix", "partition")
