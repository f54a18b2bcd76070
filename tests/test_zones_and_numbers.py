"""Results that must not depend on the session's zone, and strict value checks."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from flowscope.functions.flowline import to_number
from flowscope.operators.investigate import tag_known_hosts
from flowscope.operators.pageviews import parse_pageviews
from flowscope.plans.common import with_capture
from flowscope.plans.flow_jobs import archived_flows, stepped_flows


@pytest.fixture
def new_york(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_numbers_end_with_the_text(spark):
    values = spark.createDataFrame([("460",), ("460\n",), ("460\r",), ("1.5\n",)], "v string")
    got = values.select(to_number(F.col("v"), "bigint").alias("i"), to_number(F.col("v"), "double").alias("d"))
    assert [tuple(r) for r in got.collect()] == [(460, 460.0)] + [(None, None)] * 3
    lines = spark.createDataFrame([("20240304-000000 en A 1 2",), ("20240304-000000 en A 1\r 2",),
                                   ("20240304-000000 en A 1 2\n",)], "value string")
    assert [r.valid for r in parse_pageviews(lines).collect()] == [True, False, False]


def test_flows_of_unlisted_files_stay(spark):
    flows = spark.createDataFrame([("a", "10.0.0.1"), ("b", "10.0.0.1")], "source_file string, src_ip string")
    captures = spark.createDataFrame([("a", 1, "fam")], "file_name string, capture_id int, malware_family string")
    hosts = spark.createDataFrame([("10.0.0.1", 1, "infected")], "host_ip string, capture_id int, role string")
    got = tag_known_hosts(with_capture(flows, captures), hosts).select("source_file", "is_known").collect()
    assert sorted(map(tuple, got)) == [("a", True), ("b", False)]
