"""Passage removal against a plain comparison of all windows."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from flowscope.llm.substring_dedup import deduplicated_passages, drop_repeated_passages
from tests.support import data_dir


def brute(rows, window=50):
    first = {}
    split = [(doc, (text or "").encode().split()) for doc, text in rows]
    for doc, w in split:
        for i in range(len(w) - window + 1):
            k = tuple(w[i:i + window])
            first[k] = min(doc, first.get(k, doc))
    out = []
    for doc, w in split:
        gone = set()
        for i in range(len(w) - window + 1):
            if first[tuple(w[i:i + window])] < doc:
                gone.update(range(i, i + window))
        kept = b" ".join(x for i, x in enumerate(w) if i not in gone)
        out.append((doc, len(w), len(gone), kept.decode()))
    return sorted(out)


def test_random_overlaps(spark):
    rng = random.Random(5)
    pool = [[rng.choice("abcdefgh") + str(rng.randrange(40)) for _ in range(rng.randrange(5, 60))]
            for _ in range(30)]
    rows = [(i, "\n".join(" ".join(rng.choice(pool)) for _ in range(rng.randrange(1, 12))))
            for i in range(120)]
    rows += [(120, None), (121, ""), (122, " \t\n"), (5, rows[5][1]), (7, rows[8][1]),
             (123, "same " * 400), (124, "same " * 60), (125, "é\x0b ü " * 70), (126, "é\x0b ü " * 55)]
    for window in (8, 50):
        docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumns(
            {"start": F.lit(1), "body": F.lit("x"), "n_words": F.lit("y")})
        got = drop_repeated_passages(docs, window).select("doc_id", "n_words", "n_removed", "text")
        assert sorted(map(tuple, got.collect())) == brute(rows, window)


def test_empty_table_and_null_id(spark):
    text = " ".join(map(str, range(60)))
    docs = spark.createDataFrame([(None, text), (9, text)], "doc_id bigint, text string")
    assert {r.doc_id: r.n_removed for r in drop_repeated_passages(docs).collect()} == {None: 60, 9: 0}
    assert drop_repeated_passages(docs.limit(0)).collect() == []


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_whole_table(spark, scale):
    rows = spark.read.parquet(f"{data_dir(scale)}/documents.parquet").select("doc_id", "text").collect()
    rows = [(2**63 - 1 if r[0] is None else r[0], r[1]) for r in rows]
    got = deduplicated_passages(spark, data_dir(scale)).collect()
    want = [(a, b, c, hashlib.sha256(t.encode()).hexdigest()) for a, b, c, t in brute(rows)]
    assert sorted((2**63 - 1 if r[0] is None else r[0], *r[1:]) for r in got) == sorted(want)
