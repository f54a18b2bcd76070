"""Documents, upserts, bulk batches, samples, ranking and families."""

import gzip
import json
import math

from pyspark.sql import functions as F
from flowscope.operators.families import train_family_models
from flowscope.plans import family_jobs as FJ
from flowscope.sources.json import infer_json_schema
from tests.support import data_dir


def test_family_clusters_merge_adjacent_bins(spark):
    vals = [("F", 100.0), ("F", 105.0), ("F", 300.0), ("F", 0.0), ("F", 0.0)]
    df = spark.createDataFrame([(f, v, v, v, v, v) for f, v in vals],
                               "family STRING, avg_time_between_two_flows DOUBLE, avg_duration DOUBLE, "
                               "avg_uploaded_bytes DOUBLE, avg_downloaded_bytes DOUBLE, most_significant_frequency DOUBLE")
    rows = [r for r in train_family_models(df).collect() if r.feature == "avg_duration"]
    got = sorted((r.cluster, r.low, r.high, r.n) for r in rows)
    assert got == [(0, 0.0, 0.0, 2), (1, 100.0, 105.0, 2), (2, 300.0, 300.0, 1)]


def test_detected_families_have_enough_matches(spark):
    det = FJ.family_detections(spark, data_dir("sf0.1")).collect()
    assert all(r.matches >= 3 for r in det)
    keys = [(r.src_ip, r.dest_ip, r.dest_port) for r in det]
    assert len(keys) == len(set(keys))


def test_json_fields_may_be_named_like_types(spark):
    docs = spark.createDataFrame([('{"INT": 1, "a": {"FLOAT": "x", "b": [1, 2], "c": [{"VOID": 1.5}]}, "x: INT": null}',)],
                                 "value STRING")
    schema = infer_json_schema(docs)
    assert schema.simpleString() == ("struct<INT:bigint,a:struct<FLOAT:string,b:array<bigint>,"
                                     "c:array<struct<VOID:double>>>,x: INT:string>")
