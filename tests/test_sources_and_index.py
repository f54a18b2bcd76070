"""Text files, line formats, mappings, the stored index and its stream."""

import json

import pytest
from pyspark.sql import functions as F

from flowscope.operators.clustering import ClusterModel, Scaler
from flowscope.operators.line_formats import FLOW_FORMAT, LineFormat, parse_lines
from flowscope.sources.text import read_lines, split_arrival
from flowscope.sources.topics import read_topic
from flowscope.streaming import jobs as S

RUN = {"availableNow": True}


def test_text_lines_keep_blanks_and_line_ends(spark, tmp_path):
    folder = tmp_path / "lines" / "source_file=a.log"
    folder.mkdir(parents=True)
    (folder / "part.txt").write_bytes("7\t1000001\tx\ty\r\n\n8\t5\t\n9\t6\té \rz".encode())
    lines = read_lines(spark, str(tmp_path / "lines"))
    assert {(r.value, r.source_file, r.file_name) for r in lines.collect()} == {
        (v, "a.log", "part.txt") for v in ("7\t1000001\tx\ty\r", "", "8\t5\t", "9\t6\té \rz")}
    got = split_arrival(lines).where("msg_offset is not null").select("msg_offset", F.unix_micros("ingest_ts"), "value")
    assert sorted(map(tuple, got.collect())) == [(7, 1000001, "x\ty\r"), (8, 5, ""), (9, 6, "é \rz")]
    out = str(tmp_path / "out")
    (read_lines(spark, str(tmp_path / "lines"), streaming=True).writeStream.format("parquet").option("path", out)
     .option("checkpointLocation", str(tmp_path / "ckpt")).trigger(availableNow=True).start().awaitTermination())
    assert sorted(r.value for r in spark.read.parquet(out).collect()) == sorted(r.value for r in lines.collect())


def test_a_new_line_format_needs_no_code(spark):
    # Made-up lines of a web server's log.
    web = LineFormat("web", r'(\S+) "([A-Z]+) ([^"]*)" ([0-9]*)', ("host", "method", "path", "status"), ("host", "path"))
    rows = [' h1 "GET /a b" 200\r', 'h1 "GET " 404', 'h1 "GET /a" 200 more', "", None,
            "2024/03/04 1:2:3.5,,tcp,1.1.1.1,,->,2.2.2.2,,,,,,,,flow=x",
            'h "PUT \x01/" 5']
    got = parse_lines(spark.createDataFrame(list(enumerate(rows)), "id INT, value STRING"), [web, FLOW_FORMAT])
    found = {r.id: (r.record_type, r.record_id, {f.name: f.value for f in r.fields}) for r in got.collect()}
    assert found[0] == ("web", "h1-/a b", {"host": "h1", "method": "GET", "path": "/a b", "status": "200"})
    assert found[1] == ("web", None, {"host": "h1", "method": "GET", "path": None, "status": "404"})
    assert found[2] == found[3] == found[4] == (None, None, {})
    assert found[6][2] == {"host": "h", "method": "PUT", "path": "\x01/", "status": "5"}
    assert found[5][:2] == ("bi_netflow", "2024/03/04 1:2:3.5-1.1.1.1-2.2.2.2") and len(found[5][2]) == 15


def _docs(spark, rows):
    return spark.createDataFrame([("i", "t", *r) for r in rows],
                                 "index_name STRING, type_name STRING, record_id STRING, msg_offset BIGINT, v STRING")


def test_stream_sizes_are_capped(spark, tmp_path):
    assert S.admission_options("kafka", 8) == {"maxOffsetsPerTrigger": "240000"}
    assert S.admission_options("kafka", 2, interval_s=5, rate=10) == {"maxOffsetsPerTrigger": "100"}
    from flowscope.sources.topics import publish
    rows = spark.range(40).select(F.col("id").alias("msg_offset"), F.lit(None).cast("binary").alias("key"),
                                  F.lit("x").cast("binary").alias("value"), (F.col("id") % 2).cast("int").alias("partition"))
    publish(rows.repartition("partition"), "raw", str(tmp_path), extra=["msg_offset"],
            maxRecordsPerFile=S.rows_per_batch(interval_s=1, rate=5))
    sizes = []
    (S.capped_topic(spark, "raw", str(tmp_path), n_partitions=2, interval_s=1, rate=5,
                    schema="msg_offset BIGINT, key BINARY, value BINARY, topic STRING, partition INT")
     .writeStream.foreachBatch(lambda batch, _: sizes.append(batch.count())).option("checkpointLocation", str(tmp_path / "c"))
     .trigger(**RUN).start().awaitTermination())
    assert sum(sizes) == 40 and max(sizes) == 10


def test_scores_follow_the_newest_model(spark, tmp_path):
    names = ("avg_uploaded_bytes", "avg_downloaded_bytes", "avg_time_between_two_flows", "most_significant_frequency")
    scaler = Scaler(names, [0.0] * 4, [1.0] * 4)
    near, far = [0.0] * 4, [100.0] * 4
    # Made-up trace records: one of a listed host, one without flows, one of another host.
    rows = [("a", "9.9.9.9", *near, 7), ("b", "9.9.9.9", *near, 0), ("c", "1.1.1.1", *near, 7)]
    traces = spark.createDataFrame(rows, "record_id STRING, src_ip STRING, " + ", ".join(f"{n} DOUBLE" for n in names)
                                   + ", flows_count BIGINT")
    hosts = spark.createDataFrame([(" 9.9.9.9", 1, "infected", "", "")],
                                  "host_ip STRING, capture_id INT, role STRING, host_label STRING, note STRING")
    source, model, out = (str(tmp_path / n) for n in ("in", "model", "out"))
    for stamp, centers, expected in ((5, [near, far], 0), (40, [far, near], 1)):
        ClusterModel(scaler, centers).save(spark, model, stamp)
        traces.coalesce(1).write.mode("append").parquet(source)
        S.score_stream(spark.readStream.schema(traces.schema).option("maxFilesPerTrigger", 1).parquet(source), model, hosts,
                       out, str(tmp_path / "ckpt"), RUN).awaitTermination()
        newest = spark.read.parquet(out).orderBy(F.desc("batch_id")).limit(3).collect()
        assert {r.record_id: (r.centroid_id, r.is_alert) for r in newest} == {
            "a": (expected, True), "b": (expected, False), "c": (expected, False)}
