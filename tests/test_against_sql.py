"""Jobs compared with the SQL that states their result, on two table sets:
a regular scale and a small one full of nulls, repeats and odd rows."""

import pytest

from flowscope.plans import explore_jobs as X
from flowscope.plans import trace_jobs as T
from tests.support import assert_same, data_dir


def test_bad_lines_are_set_aside(spark, tmp_path):
    import json
    folder = data_dir("sf0.1")
    X.parsed_pageviews(spark, folder, bad_path=str(tmp_path / "pv"))
    X.episode_documents(spark, folder, bad_path=str(tmp_path / "ep"))
    pv = spark.read.json(str(tmp_path / "pv"))
    total_pv = spark.read.parquet(f"{folder}/pageview_lines.parquet").count()
    assert pv.count() + X.parsed_pageviews(spark, folder).count() == total_pv

    def is_object(text):
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False
    raw = spark.read.parquet(f"{folder}/episode_json.parquet").collect()
    bad = sorted(r.line_no for r in raw if not is_object(r.value))
    ep = spark.read.json(str(tmp_path / "ep"))
    assert sorted(r.line_no for r in ep.collect()) == bad and bad


def test_episode_sql_at_larger_scale(spark):
    folder = data_dir("sf0.1")
    assert_same(X.episode_count(spark, folder), X.COUNT_EPISODES_SQL, folder)
