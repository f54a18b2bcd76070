"""Line removal against a plain loop over all lines."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowscope.llm import hash_index
from flowscope.llm.line_dedup import deduplicated_lines, drop_repeated_lines
from tests.support import data_dir

WS = " \t\n\x0b\x0c\r"


def key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(WS))


def brute(rows, min_chars=10):
    first, docs = {}, {}
    for doc, text in rows:
        for k in map(key, (text or "").split("\n")):
            docs.setdefault(k, set()).add(doc)
            first[k] = min(doc, first.get(k, doc))
    out = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(k := key(x)) < min_chars or len(docs[k]) < 2
                or first[k] == doc]
        out.append((doc, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out)


ODD = [(3, None), (4, ""), (5, "\n\n"), (6, "A shared line here\nown line of six"),
       (7, "  a SHARED line here\t\n\nüber ähnlich\x0b"), (8, "über ähnlich\nüber Ähnlich\nshort"),
       (9, "short\nshort"), (10, "a shared line here\na shared line here"), (11, "\x0c \r\n a shared line here"),
       (12, "x" * 3_000_000 + "\na shared line here\n"), (12, "x" * 3_000_000 + "\na shared line here\n")]


@pytest.mark.parametrize("frequent", [1, 10_000])
def test_odd_rows(spark, frequent):
    docs = spark.createDataFrame(ODD, "doc_id bigint, text string").withColumns(
        {"lines": F.lit(1), "doc": F.lit("x"), "n_lines": F.lit(5)})
    got = drop_repeated_lines(docs, frequent=frequent)
    assert {"lines", "doc", "n_lines", "n_dropped"} <= set(got.columns)
    assert sorted(map(tuple, got.select("doc_id", "n_lines", "n_dropped", "text").collect())) == brute(ODD)


def test_null_id_is_last_and_empty_table(spark):
    rows = [(None, "the very same line"), (9, "the very same line")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {r.doc_id: r.text for r in drop_repeated_lines(docs).collect()}
    assert got == {None: "", 9: "the very same line"}
    assert drop_repeated_lines(docs.limit(0)).collect() == []


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_whole_table(spark, scale):
    rows = spark.read.parquet(f"{data_dir(scale)}/documents.parquet").select("doc_id", "text").collect()
    rows = [(2**63 - 1 if r[0] is None else r[0], r[1]) for r in rows]
    got = deduplicated_lines(spark, data_dir(scale)).collect()
    want = [(a, b, c, hashlib.sha256(t.encode()).hexdigest()) for a, b, c, t in brute(rows)]
    assert sorted((2**63 - 1 if r[0] is None else r[0], *r[1:4]) for r in got) == sorted(want)


def test_every_key_has_its_own_slot():
    keys = np.unique(np.random.default_rng(1).integers(0, 2**63, 20_000).astype(np.uint64))
    index = hash_index.build(keys)
    assert sorted(hash_index.slots(index, keys)) == list(range(len(keys)))
    assert len(hash_index.slots(hash_index.build(keys[:0]), keys)) == len(keys)
