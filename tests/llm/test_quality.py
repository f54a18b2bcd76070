"""Quality scores on held-out labels."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowscope.llm import quality
from flowscope.llm.quality import score_texts, scored_documents, train
from tests.support import data_dir


def test_held_out_accuracy(spark):
    folder = data_dir("sf0.1")
    got = {r.doc_id: r for r in scored_documents(spark, folder).collect()}
    labels = spark.read.parquet(f"{folder}/labels.parquet").collect()
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 5 == 0) for i, r in got.items())
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in got.values())
    held = [(r.quality, got[r.doc_id].predicted) for r in labels if got[r.doc_id].held_out]
    good, bad = (np.mean([p for q, p in held if q == want]) for want in (1, 0))
    assert good > 0.98 and bad < 0.2


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "x" * 2_000_000), (3, "é"), (None, "text")],
                                 "doc_id bigint, text string").withColumns({"score": F.lit("x"), "quality": F.lit(1)})
    labels = spark.createDataFrame([(1, 1), (2, None), (None, 0)], "doc_id bigint, quality int")
    for judged in (labels, labels.limit(0)):
        rows = score_texts(docs, train(docs, judged)).collect()
        assert len(rows) == 5 and all(0 <= r.score <= 1 for r in rows)
    assert score_texts(docs.limit(0), train(docs.limit(0), labels)).collect() == []


@pytest.mark.parametrize("prior", [0.3, 0.7])
def test_risk_separates_without_bad_examples(prior):
    rng = np.random.default_rng(1)
    good, bad = rng.normal(1, 1, (6000, 5)), rng.normal(-1, 1, (6000, 5))
    n = int(3000 * prior)
    model = quality.fit(good[:3000], np.concatenate([good[3000:3000 + n], bad[:3000 - n]]), prior)
    assert (quality.scores(model, good[3000:]) > 0.5).mean() > 0.95
    assert (quality.scores(model, bad[3000:]) < 0.5).mean() > 0.95
