"""Removed bytes against a plain comparison of all windows, and merged
transforms against a plain index of all strings."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from flowscope.llm import bwt, byte_dedup
from flowscope.llm.byte_dedup import Limits, deduplicated_bytes, drop_repeated_bytes
from tests.support import data_dir


def brute(rows, window=50):
    first = {}
    split = [(doc, (text or "").encode()) for doc, text in rows]
    for doc, t in split:
        for i in range(len(t) - window + 1):
            first[t[i:i + window]] = min(doc, first.get(t[i:i + window], doc))
    out = []
    for doc, t in split:
        gone = bytearray(len(t))
        for i in range(len(t) - window + 1):
            if first[t[i:i + window]] < doc:
                gone[i:i + window] = b"\1" * window
        kept = bytes(b for b, g in zip(t, gone) if not g)
        out.append((doc, len(t), sum(gone), len(bytes(gone).replace(b"\0", b" ").split()), hashlib.sha256(kept).hexdigest()))
    return sorted(out)


def result(df):
    return sorted(map(tuple, df.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256)).collect()))


def test_merged_transforms():
    rng = random.Random(1)
    for depth in (1, 2, 3, 5, 9) * 20:
        strings = [bytes(rng.choice(b"\x00ab\xff") for _ in range(rng.randrange(30))) for _ in range(rng.randrange(1, 20))]
        strings += strings[:3] + [b"ab" * 20, b"a" * 50]
        parts = [strings[i::3] for i in range(3) if strings[i::3]]
        found = bwt.repeated([bwt.transform(np.frombuffer(b"".join(p), np.uint8), np.array([len(s) for s in p]))
                              for p in parts], depth)
        got, expected = {}, {}
        for string, offset, interval in zip(*found):
            got.setdefault(int(interval), []).append((int(string), int(offset)))
        for number, s in enumerate(sum(parts, [])):
            for i in range(len(s) - depth + 1):
                expected.setdefault(s[i:i + depth], []).append((number, i))
        assert sorted(map(sorted, got.values())) == sorted(sorted(v) for v in expected.values() if len(v) > 1)


def test_small_transforms_are_sorted_together(monkeypatch):
    rng = random.Random(3)
    pool = ["".join(rng.choice("abcdefgh ") for _ in range(40)) for _ in range(60)]
    chunks = [pa.table({"__doc": pa.array(range(c * 50, c * 50 + 50), pa.int64()), "__body": [""] * 50, "__chunk": [c] * 50,
                        "text": ["".join(rng.choices(pool, k=9)) for _ in range(50)]}) for c in range(2)]
    n_shards, limits = 200, Limits()
    offers = pa.concat_tables([byte_dedup._offer(50, n_shards, limits)(c) for c in chunks])
    answers = pa.concat_tables([byte_dedup._answer(limits)(offers.filter(pc.equal(offers["shard"], s)))
                                for s in offers["shard"].unique().to_pylist()])
    sorts, ranks = [], bwt._suffix_ranks
    monkeypatch.setattr(bwt, "_suffix_ranks", lambda *a: sorts.append(len(a[0])) or ranks(*a))
    sent = byte_dedup._send(50, n_shards, limits)(chunks[1], answers.filter(pc.equal(answers["chunk"], 1)))
    n_sent = len(sent) - sent["before"].null_count
    assert n_sent > 50 and len(sorts) <= sum(sorts) // limits.part + 1


def test_merging_follows_only_strings_of_the_length_sought(monkeypatch):
    rng = random.Random(4)
    strings = [bytes(rng.choice(b"abcd") for _ in range(52)) for _ in range(40)] * 2
    led, earlier = [], bwt._byte_earlier
    monkeypatch.setattr(bwt, "_byte_earlier", lambda *a: led.append(len(a[0])) or earlier(*a))
    found = bwt.repeated([bwt.transform(np.frombuffer(b"".join(strings), np.uint8), np.full(80, 52))], 50)
    assert len(found.string) == 80 * 3 and sum(led) == 50 * 80 * 3


def test_stretches_around_a_common_phrase_are_sent_whole():
    rng = random.Random(6)

    def words(n):
        return "".join(rng.choice("abcdefgh ") for _ in range(n))

    phrase, n_chunks, limits = words(45), 8, Limits()
    chunks = [pa.table({"__doc": pa.array(range(c * 200, c * 200 + 200), pa.int64()), "__body": [""] * 200, "__chunk": [c] * 200,
                        "text": [words(60) + phrase + words(60) for _ in range(200)]}) for c in range(n_chunks)]
    offers = pa.concat_tables([byte_dedup._offer(50, n_chunks, limits)(c) for c in chunks])
    answers = pa.concat_tables([byte_dedup._answer(limits)(offers.filter(pc.equal(offers["shard"], s)))
                                for s in offers["shard"].unique().to_pylist()])
    for c, docs in enumerate(chunks):
        sent = byte_dedup._send(50, n_chunks, limits)(docs, answers.filter(pc.equal(answers["chunk"], c)))
        assert 0 < sum(len(b or b"") for b in sent["before"].to_pylist()) < 200 * 165


def test_overlaps_and_odd_rows(spark):
    rng = random.Random(5)
    pool = ["".join(rng.choice("ab é漢\n\x00") for _ in range(rng.randrange(3, 90))) for _ in range(40)]
    rows = [(i, "".join(rng.choice(pool) for _ in range(rng.randrange(1, 9)))) for i in range(150)]
    rows += [(150, None), (151, ""), (152, "short"), (5, rows[5][1]), (7, rows[8][1]), (-3, rows[20][1]),
             (153, "same " * 400), (154, "same " * 60), (155, "x" * 3000), (156, "x" * 55), (157, "ab" * 2000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumns(
        {"start": F.lit(1), "body": F.lit("x"), "shard": F.lit(2), "n_bytes": F.lit("y")})
    for window, limits in ((8, Limits(1 << 12)), (50, Limits(1 << 11)), (50, Limits()),
                           (50, Limits(1 << 12, 2, 3, 40)), (8, Limits(1 << 13, 5, 2, 300))):
        assert result(drop_repeated_bytes(docs, window, limits)) == brute(rows, window)


def test_empty_table_and_null_id(spark):
    text = "".join(map(str, range(60)))
    docs = spark.createDataFrame([(None, text), (9, text)], "doc_id bigint, text string")
    assert {r.doc_id: r.n_removed for r in drop_repeated_bytes(docs).collect()} == {None: len(text), 9: 0}
    assert drop_repeated_bytes(docs.limit(0)).collect() == []


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_whole_table(spark, scale):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{data_dir(scale)}/documents.parquet").collect()
            if r.doc_id is not None]
    got = deduplicated_bytes(spark, data_dir(scale)).where("doc_id is not null")
    assert sorted(map(tuple, got.collect())) == brute(rows)
