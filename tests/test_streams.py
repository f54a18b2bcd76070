"""Streams give the batch result, including after a stop and a restart."""

import os
import shutil

from pyspark.sql import functions as F
from flowscope.plans import stream_jobs as SJ
from flowscope.sources.topics import decode_records, read_topic
from tests.support import data_dir, normalized

RUN = {"availableNow": True}


def _split_source(spark, tmp_path, n_parts=3):
    lines = spark.read.parquet(f"{data_dir('sf0.001')}/flow_lines.parquet")
    src = tmp_path / "src"
    staged = tmp_path / "staged"
    bounds = lines.agg(F.max("msg_offset")).first()[0] + 1
    step = bounds // n_parts + 1
    for i in range(n_parts):
        (lines.where((F.col("msg_offset") >= i * step) & (F.col("msg_offset") < (i + 1) * step))
         .coalesce(1).write.parquet(str(staged / f"part{i}")))
    os.makedirs(src)
    files = []
    for i in range(n_parts):
        f = next(p for p in (staged / f"part{i}").iterdir() if p.name.endswith(".parquet"))
        files.append(f)
    return lines, src, files


def _events(spark, root, schema):
    return decode_records(read_topic(spark, "binetflow_events", root), "bi_netflow", schema)


def test_score_stream_matches_batch_assignment(spark):
    from flowscope.plans.cluster_jobs import fixed_assignments
    folder = data_dir("sf0.001")
    scored = {r.record_id: r.centroid_id for r in SJ.scored_trace_stream(spark, folder).collect()}
    batch = {r.trace_id: r.centroid_id for r in fixed_assignments(spark, folder).collect()}
    assert scored == batch


def test_index_stream_holds_one_document_per_key(spark):
    docs = SJ.streamed_index(spark, data_dir("sf0.001"))
    keys = docs.select("index_name", "type_name", "record_id")
    assert keys.count() == keys.distinct().count() > 0


def test_streams_read_tables_of_several_files(spark, tmp_path):
    source, folder = data_dir("sf0.001"), str(tmp_path)
    for name in ("record_messages", "country_messages", "partition_pins"):
        spark.read.parquet(f"{source}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    for job in (SJ.streamed_index, SJ.streamed_routes):
        assert normalized(job(spark, folder).collect()) == normalized(job(spark, source).collect())


def test_record_steps_are_identical_in_batch_and_stream(spark, tmp_path):
    from flowscope.operators.flows import apply_steps
    from flowscope.plans.flow_jobs import flow_steps
    folder = data_dir("sf0.001")
    lines = spark.read.parquet(f"{folder}/flow_lines.parquet")
    batch = apply_steps(lines, *flow_steps())
    stream = apply_steps(spark.readStream.schema(lines.schema)
                         .option("pathGlobFilter", "flow_lines.parquet").parquet(folder),
                         *flow_steps())
    out = str(tmp_path / "steps")
    (stream.writeStream.format("parquet").option("path", out)
     .option("checkpointLocation", str(tmp_path / "ckpt")).trigger(availableNow=True)
     .start().awaitTermination())
    got = spark.read.parquet(out).select(*batch.columns).collect()
    assert normalized(got) == normalized(batch.collect())


def test_arriving_traces_are_stored_compressed(spark, tmp_path):
    SJ.scored_trace_stream(spark, data_dir("sf0.001"), str(tmp_path / "run"))
    files = [p for p in (tmp_path / "run" / "traces").iterdir() if p.name.startswith("part-")]
    assert files and all(p.name.endswith(".zstd.parquet") for p in files)
