"""Rearranged texts against regular expressions on whole texts."""

import hashlib
import random
import re

import pytest
import zstandard
from pyspark.sql import functions as F

from flowscope.llm import frames
from flowscope.llm.fill_middle import fill_in_middle, rearranged_documents
from tests.support import data_dir

SPACE = r"[\x20\x09-\x0D]"
UNIT = re.compile(rf"{SPACE}*[^\x20\x09-\x0D]+|{SPACE}+")


def brute(doc_id, text):
    text = text or ""
    units = UNIT.findall(text)
    h = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(h[i:i + 8], 16) for i in (0, 8, 16, 24))
    a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    form, out, sizes = "plain", text, (None, None)
    if text and not re.search("<[PSM]>", text) and h3 % 100 < 50:
        sizes = len(prefix), len(middle)
        form, out = (("spm", f"<S>{suffix}<P>{prefix}<M>{middle}") if h4 % 100 < 80
                     else ("psm", f"<P>{prefix}<S>{suffix}<M>{middle}"))
    return (doc_id, len(units), form, *sizes, out, hashlib.sha256(text.encode()).hexdigest())


def test_frames_of_any_size():
    rng = random.Random(2)
    for _ in range(300):
        text = "".join(rng.choice(["a", "bc", " ", "\n", "\t ", "é", "漢字", " ", "🙂", "\x00"])
                       for _ in range(rng.randrange(40)))
        units = UNIT.findall(text)
        for size in (4, 7, 1000):
            cut = frames.compress(text.encode(), size)
            assert b"".join(frames.unpack(f.data) for f in cut).decode() == text
            assert (cut[-1][:2] if cut else (0, 0)) == (len(units), len(text))
            places = [frames.find(cut, i) for i in range(len(units) + 1)]
            assert [p.chars for p in places] == [len("".join(units[:i])) for i in range(len(units) + 1)]
            for i, unit in enumerate(units):
                part = b"".join(map(frames.unpack, frames.between(cut, places[i], places[i + 1])))
                assert part.decode() == unit


def test_odd_rows(spark):
    rng = random.Random(6)
    rows = [(i, "".join(rng.choice(["word", " ", "\n", "漢", "x\t", "<", "P>", "S"]) for _ in range(rng.randrange(60))))
            for i in range(300)]
    rows += [(300 + i, "long text " * 40_000 + str(i)) for i in range(4)] + [(304 + i, "x" * 200_000) for i in range(4)]
    rows += [(400, None), (401, ""), (402, " \n"), (3, rows[3][1]), (4, rows[5][1])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumns({"n": F.lit("x"), "data": F.lit(5)})
    got = fill_in_middle(frames.stored(docs)).collect()
    unpack = zstandard.ZstdDecompressor()
    found = []
    for r in got:
        out = b"".join(unpack.decompress(x) for x in r.output).decode()
        assert r.output_sha256 == hashlib.sha256(out.encode()).hexdigest() and r.data == 5
        found.append((r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, out, r.restored_sha256))
    assert sorted(found, key=str) == sorted((brute(*r) for r in rows), key=str)
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    assert fill_in_middle(frames.stored(docs.limit(0))).collect() == []
    missing = spark.createDataFrame([(None, "a b c")], "doc_id bigint, text string")
    assert fill_in_middle(frames.stored(missing)).first().n == 3


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_whole_table(spark, scale):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{data_dir(scale)}/documents.parquet").collect()]
    expected = sorted((*x[:5], hashlib.sha256(x[5].encode()).hexdigest(), x[6]) for x in (brute(*r) for r in rows)
                      if x[0] is not None)
    got = rearranged_documents(spark, data_dir(scale)).where("doc_id is not null").collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, expected))
