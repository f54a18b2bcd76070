"""Sampled segmentations: exact round trip, repeatability and the right odds."""

import itertools
import math
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from flowscope.llm import pieces
from flowscope.llm.pieces import decode_pieces, default_model, encode_texts, sampled_pieces
from tests.support import data_dir

ODD = ["", None, " ", "a", "  two  blanks ", "line\n\nline\r\n", "▁ own ▁▁ sign", "日本語 äöü 😀 \u0000 ", "x" * 1_000_000,
       "é" * 1000 + " " * 700, "the same text", "the same text"]


def test_round_trip(spark):
    docs = spark.createDataFrame(list(enumerate(ODD)), "doc_id bigint, text string").withColumns(
        {"pieces": F.lit("x"), "decoded": F.lit(1), "key": F.lit(2)})
    model = default_model()
    one = encode_texts(docs, model)
    assert {r.doc_id: r.decoded for r in decode_pieces(one, model).collect()} == {
        i: t or "" for i, t in enumerate(ODD)}
    again = encode_texts(docs.repartition(7).where("doc_id > 3"), model).select("doc_id", "pieces")
    full = dict(map(tuple, one.select("doc_id", "pieces").collect()))
    assert all(full[r.doc_id] == r.pieces for r in again.collect())
    assert encode_texts(docs.limit(0), model).collect() == []


def test_odds_follow_the_weights():
    voc = pieces.load_vocabulary(default_model())
    word = b" there"
    ways = {}
    named = {bytes(voc.data[voc.bounds[i]:voc.bounds[i + 1]]): i for i in range(259, len(voc.weight))}
    for n in range(len(word)):
        for cuts in itertools.combinations(range(1, len(word)), n):
            parts = [word[a:b] for a, b in zip((0, *cuts), (*cuts, len(word)))]
            if all(p in named for p in parts):
                ids = tuple(named[p] for p in parts)
                ways[ids] = math.exp(voc.weight[list(ids)].sum())
    n = 60_000
    data = np.frombuffer(word * n, np.uint8)
    ids, counts = pieces.sample(voc, pieces._edge_table(voc), data, np.arange(n + 1) * len(word), np.arange(n), 1)
    seen = Counter(tuple(x.tolist()) for x in np.split(ids, np.cumsum(counts)[:-1]))
    whole = sum(ways.values())
    assert set(seen) <= set(ways) and len(seen) > 5
    for ids, weight in ways.items():
        p = weight / whole
        assert abs(seen[ids] / n - p) < 5 * math.sqrt(p / n) + 1e-4


def test_a_long_word_is_one_lattice(monkeypatch):
    voc = pieces.load_vocabulary(default_model())
    table = pieces._edge_table(voc)
    words = [("there" * n).encode() for n in (90, 41, 200, 3, 60, 77, 90)]
    bounds, keys = np.concatenate([[0], np.cumsum([len(w) for w in words])]), np.arange(len(words))
    data = np.frombuffer(b"".join(words), np.uint8)
    assert len(pieces._stretches(data, bounds)) == len(words)
    ids, counts = pieces.sample(voc, table, data, bounds, keys, 1)
    # Alone or together, and whichever steps are taken one by one, a word gets the same pieces.
    for i, part in enumerate(np.split(ids, np.cumsum(counts)[:-1])):
        alone, _ = pieces.sample(voc, table, np.frombuffer(words[i], np.uint8), np.array([0, len(words[i])]), keys[i:i + 1], 1)
        assert alone.tolist() == part.tolist()
    for far, few in ((10_000, 0), (0, 100)):
        monkeypatch.setattr(pieces, "FAR", far)
        monkeypatch.setattr(pieces, "FEW", few)
        assert pieces.sample(voc, table, data, bounds, keys, 1)[0].tolist() == ids.tolist()


def test_random_texts():
    voc = pieces.load_vocabulary(default_model())
    rng = random.Random(2)
    made = ["".join(rng.choice("ab \n▁é日😀th") for _ in range(rng.randrange(400))) for _ in range(300)]
    data = [(" " + t).encode() for t in made]
    bounds = np.concatenate([[0], np.cumsum([len(d) for d in data])])
    ids, counts = pieces.sample(voc, pieces._edge_table(voc), np.frombuffer(b"".join(data), np.uint8), bounds, np.arange(300), 3)
    out, size = pieces.decode(voc, ids, counts)
    assert out.tobytes() == b"".join(data) and size.tolist() == [len(d) for d in data]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_whole_table(spark, scale):
    got = sampled_pieces(spark, data_dir(scale))
    assert got.where("not lossless or lossless is null").count() == 0
    assert got.count() == spark.read.parquet(f"{data_dir(scale)}/documents.parquet").count()


def test_memory_does_not_grow_with_the_batch():
    letters = np.frombuffer(b"etaoinshrdlu     ", np.uint8)
    drawn = letters[np.random.default_rng(1).integers(0, len(letters), (512, 4096))]
    batch = pa.record_batch([pa.array([d.tobytes().decode() for d in drawn]), pa.array(np.arange(512))], ["text", "__key"])
    encode = pieces._encode(pieces.load_vocabulary(default_model()), 0, "pieces")
    tracemalloc.start()
    try:
        assert sum(len(b) for b in encode(iter([batch]))) == 512
        assert tracemalloc.get_traced_memory()[1] < 200 << 20
    finally:
        tracemalloc.stop()
