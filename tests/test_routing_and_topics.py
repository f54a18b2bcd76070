"""Routing by prefix, topic round trips and record decoding."""

import pytest
from pyspark.sql import functions as F

from flowscope.sources import topics
from flowscope.operators.routing import free_partitions, route_by_prefix
from flowscope.plans import routing_jobs as RT
from tests.support import data_dir


PINS = "topic STRING, n_partitions INT, prefix STRING, partition_id INT"


def test_tutorial_messages_route_as_documented(spark):
    pins = spark.createDataFrame([("orders", 3, "India", 1), ("orders", 3, "USA", 0), ("orders", 3, "USA", 0)], PINS)
    msgs = spark.createDataFrame([(1, "USA: a"), (2, "India: b"), (3, "USA: c"),
                                  (4, "France: d"), (5, "no colon"), (6, " USA: e")],
                                 "msg_id BIGINT, value STRING")
    got = {r.msg_id: (r.prefix, r.partition) for r in route_by_prefix(msgs, pins).collect()}
    assert got[1] == ("USA", 0) and got[2] == ("India", 1) and got[3] == ("USA", 0)
    assert got[4] == ("France", 2) and got[5] == ("no colon", 2) and got[6] == (" USA", 2)


def test_unpinned_prefixes_stay_on_one_free_partition(spark):
    pins = spark.createDataFrame([("orders_wide", 8, "India", 1), ("orders_wide", 8, "USA", 0)], PINS)
    msgs = spark.createDataFrame([(i, f"C{i % 13}: x") for i in range(200)], "msg_id BIGINT, value STRING")
    seen = {}
    for r in route_by_prefix(msgs, pins).collect():
        assert 2 <= r.partition <= 7
        assert seen.setdefault(r.prefix, r.partition) == r.partition


def test_layout_without_free_partition_is_rejected(spark):
    pins = spark.createDataFrame([("t", 2, "A", 0), ("t", 2, "B", 1)], PINS)
    with pytest.raises(ValueError):
        free_partitions(pins)


@pytest.mark.parametrize("rows", [
    [("t", 3, "A", 0), ("t", 3, "A", 1)], [("t", 3, "A", 0), ("t", 4, "B", 1)], [("t", 3, "A", 3)]])
def test_contradictory_pins_are_rejected(spark, rows):
    with pytest.raises(ValueError):
        free_partitions(spark.createDataFrame(rows, PINS))


def test_many_pins(spark):
    pins = spark.range(150_000).selectExpr("'t' AS topic", "9 AS n_partitions", "concat('P', id) AS prefix",
                                           "int(id % 8) AS partition_id")
    msgs = spark.range(0, 160_000, 7).selectExpr("id AS msg_id", "concat('P', id, ':x') AS value")
    routed = route_by_prefix(msgs, pins)
    assert routed.count() == msgs.count()
    assert routed.where("partition <> if(msg_id < 150000, msg_id % 8, 8)").count() == 0


def test_routed_messages_cover_each_topic(spark):
    folder = data_dir("odd")
    df = RT.routed_messages(spark, folder)
    n = spark.read.parquet(f"{folder}/country_messages.parquet").count()
    assert df.count() == 2 * n
    assert df.where((F.col("prefix") == "USA") & (F.col("partition") != 0)).count() == 0


def test_published_messages_keep_bytes_and_keys(spark):
    folder = data_dir("sf0.001")
    got = RT.published_messages(spark, folder).collect()
    src = {r.msg_id: r for r in spark.read.parquet(f"{folder}/country_messages.parquet").collect()}
    assert len(got) == len(src)
    for r in got:
        assert r.value == src[r.msg_id].value.encode("utf-8")
        assert r.key == (None if src[r.msg_id].msg_key is None else src[r.msg_id].msg_key.encode())


def test_topic_rows_become_flow_lines(spark):
    import datetime
    from flowscope.operators.flows import parse_flows
    from flowscope.sources.topics import topic_lines
    from tests.test_flows import GOLDEN
    rows = [(GOLDEN.encode(), "binetflow_raw", 3, 17, datetime.datetime(2024, 3, 4))]
    msgs = spark.createDataFrame(rows, "value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP")
    r = parse_flows(topic_lines(msgs)).first()
    assert (r.msg_offset, r.topic_partition, r.record_time) == (17, 3, 1614957611482)


def test_topics_are_written_compressed_and_without_a_sort(spark, tmp_path):
    before = spark.conf.get(topics.OPEN_FILES_KEY)
    messages = spark.range(0, 100, 1, 1).select(F.lit(None).cast("binary").alias("key"), F.encode(F.col("id").cast("string"), "UTF-8")
                                                .alias("value"), (F.col("id") % 3).cast("int").alias("partition"))
    topics.publish(messages, "t", str(tmp_path))
    assert spark.conf.get(topics.OPEN_FILES_KEY) == before
    files = list((tmp_path / "t").glob("partition=*/part-*"))
    assert len(files) == 3 and all(p.name.endswith(".zstd.parquet") for p in files)
    assert topics.read_topic(spark, "t", str(tmp_path)).count() == 100
