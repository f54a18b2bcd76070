"""Near-copy groups against a comparison of all pairs."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from flowscope.llm import near_dedup
from flowscope.llm.components import connected
from flowscope.llm.near_dedup import near_duplicate_classes, with_near_group
from tests.support import data_dir


def sets_of(text, size=5):
    w = (text or "").encode().split()
    return {tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()


def brute(rows):
    """Class of each row by comparing all pairs of texts that share a shingle."""
    sets = [sets_of(t) for _, t in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    by = {}
    for i, s in enumerate(sets):
        for x in s:
            by.setdefault(x, []).append(i)
    for i, s in enumerate(sets):
        for j in {j for x in s for j in by[x] if j < i}:
            both = len(s & sets[j])
            if both >= 0.8 * (len(s) + len(sets[j]) - both):
                root[find(i)] = find(j)
    first = {}
    for i, (doc, _) in enumerate(rows):
        first[find(i)] = min(doc, first.get(find(i), doc))
    return sorted((doc, first[find(i)]) for i, (doc, _) in enumerate(rows))


@pytest.mark.parametrize("hubs", [1, 4])
def test_odd_rows(spark, hubs):
    base = [f"w{i}" for i in range(200)]
    near = [" ".join(base[:i * 9] + ["x"] + base[i * 9 + 1:]) for i in range(1, 20)]
    rows = [(i + 10, t) for i, t in enumerate(near)] + [
        (1, None), (2, ""), (3, " \n"), (4, "two words"), (5, "two words"), (6, "two  words\n"),
        (7, "other words"), (8, near[0]), (8, near[0]), (9, "same " * 5000), (40, "same " * 4000),
        (41, " ".join(base[:100]))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumns(
        {"node": F.lit(1), "class_id": F.lit("x"), "bands": F.lit(2)})
    got = with_near_group(docs, hubs=hubs)
    assert sorted(map(tuple, got.select("doc_id", "class_id").collect())) == brute(rows)
    assert {r.doc_id for r in got.where("is_first").collect()} == {1, 2, 3, 4, 7, 8, 9, 41}
    assert with_near_group(docs.limit(0)).collect() == []


def test_pairs_among_loosely_alike_texts(spark):
    # Made-up texts of one template; every second one has a near-copy.
    rng = np.random.default_rng(5)
    rows = []
    for i in range(400):
        text = [f"w{k}" for k in range(200)]
        places = rng.permutation(40) * 5
        for k in places[:4]:
            text[k] = f"own{i}-{k}"
        rows.append((2 * i, " ".join(text)))
        if i % 2:
            for k in places[4:8]:
                text[k] = "changed"
            rows.append((2 * i + 1, " ".join(text)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    want = brute(rows)
    assert len({c for _, c in want}) > 100
    assert sorted(map(tuple, with_near_group(docs).select("doc_id", "class_id").collect())) == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_whole_table(spark, scale):
    rows = spark.read.parquet(f"{data_dir(scale)}/documents.parquet").select("doc_id", "text").collect()
    rows = [(2**63 - 1 if r[0] is None else r[0], r[1]) for r in rows]
    got = near_duplicate_classes(spark, data_dir(scale)).select("doc_id", "class_id").collect()
    assert sorted((2**63 - 1 if r[0] is None else r[0], r[1]) for r in got) == brute(rows)


def test_signature_estimates_weighted_similarity():
    rng = np.random.default_rng(3)
    h = rng.integers(0, 2**63, 60).astype(np.uint64)
    a, b = rng.integers(1, 6, 60).astype(float), rng.integers(1, 6, 60).astype(float)
    want = sum(1 / np.maximum(a / x, b / y).sum() for x, y in zip(a, b))
    sign = near_dedup.signatures(np.repeat([0, 1], 60), np.tile(h, 2), np.concatenate([a, b]), 2, 20_000)
    assert abs((sign[0] == sign[1]).mean() - want) < 0.02


def test_repeated_words_keep_bands_in_common():
    # Made-up texts, each with a copy that repeats one word 900 times more.
    rows = []
    for i in range(20):
        text = " ".join(f"t{i}-{k}" for k in range(304))
        rows += [text, text + " again" * 900]
    batch = pa.RecordBatch.from_pydict({"doc": range(40), "body": range(40), "text": rows})
    scan = near_dedup._sign(near_dedup.SHINGLE, near_dedup.BANDS, near_dedup.ROWS)
    bands = [set(x) for b in scan(iter([batch])) for x in b.column("bands").to_pylist()]
    assert all(bands[i] & bands[i + 1] for i in range(0, 40, 2))


def test_weighted_bands_follow_the_counts():
    # Made-up texts: a refrain of ten words many times, and few words of their own.
    refrain = " ".join(f"r{k}" for k in range(10))
    rows = [" ".join([f"{refrain} " * 200, *(f"t{i}-{k}" for k in range(12))]) for i in range(200)]
    batch = pa.RecordBatch.from_pydict({"doc": range(200), "body": range(200), "text": rows})

    def shared(plain, weighted):
        bands = [x for b in near_dedup._sign(5, plain, 5, weighted)(iter([batch])) for x in b.column("bands").to_pylist()]
        assert all(len(x) == plain + weighted for x in bands)
        return sum(len(set(a) & set(b)) for a, b in zip(bands, bands[1:]))

    assert shared(0, 20) > 3 * shared(20, 0)


def test_connected_chain(spark):
    rng = np.random.default_rng(1)
    names = [int(x) for x in rng.permutation(300)]
    links = list(zip(names[:200], names[1:200])) + [(names[200], names[i]) for i in range(201, 300)] + [(5, 5)]
    got = dict(map(tuple, connected(spark.createDataFrame(links, "a bigint, b bigint")).collect()))
    for group in (names[:200], names[200:]):
        assert {got.get(x, x) for x in group} == {min(group)}
