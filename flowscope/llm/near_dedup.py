"""Groups of near-copies by ProbMinHash signatures.

A document is its word shingles.  In most bands all weigh the same, so that these
estimate the similarity of sets that pairs are held to; in the others a shingle
weighs more the more often it occurs, which brings together texts whose frequent
parts agree.  Every shingle is a Poisson process whose rate is its weight; arrivals fall on
random slots of the signature, each slot keeps its earliest shingle, and a
process ends once it is later than every slot.  Two documents agree on a slot
with the probability Jaccard similarity of their weighted shingles.  Slots are
banded, and texts that share a band bucket with another are candidates.

Members of a bucket are first compared with a few of them, its hubs, which links
most of each group.  Candidates still in different groups are then compared if
they share one of their rarest shingles: similar sets always do.  Pairs count
only after their full shingle sets were compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowscope import tables
from flowscope.llm import texts
from flowscope.llm.components import connected
from flowscope.llm.keys import attach, keyed
from flowscope.session import materialize

#: Words in a shingle; a shorter text is one shingle.
SHINGLE = 5
#: Least Jaccard similarity of two near-copies' shingle sets.
SIMILARITY = 0.8
#: Signature slots: BANDS x ROWS.  A pair at similarity 0.8 shares a band with
#: probability 1 - (1 - 0.8^5)^20 = 0.9996.
BANDS, ROWS = 20, 5
#: Further bands in which a shingle that occurs n times weighs 1 + ln(n).
WEIGHTED_BANDS = 4
#: Members of a bucket that all others are compared with first.
HUBS = 4
#: Counters of how often shingles occur; shingles that share one look more frequent.
COUNTERS = 1 << 20
#: 64-bit words of a set's parity bits.
PARITY = 4

_U = np.uint64


def shingles(run: texts.Run, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text of a run: row, hash and count."""
    w = texts.words(run)
    count = np.diff(w.bounds)
    length = np.minimum(count, size)
    n = np.where(count > 0, count - length + 1, 0)
    row = np.repeat(np.arange(len(n)), n)
    start = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + w.bounds[row]
    h = texts.range_hashes(w.hashes, start, start + length[row])
    _, at, weight = np.unique(h ^ texts.mix(row.astype(_U) + _U(1)), return_index=True,
                              return_counts=True)
    return row[at], h[at], weight


def signatures(row: np.ndarray, h: np.ndarray, weight: np.ndarray, rows: int,
               slots: int) -> np.ndarray:
    """One signature (a row of ``slots`` shingle hashes) for each text."""
    best = np.full(rows * slots, np.inf)
    kept = np.zeros(rows * slots, _U)
    time, turn = np.zeros(len(h)), 0
    while len(h):
        turn += 1
        draw = texts.mix(h + _U(turn * 0x9E3779B97F4A7C15 % (1 << 64)))
        time = time - np.log(((draw >> _U(11)).astype(float) + 0.5) / 2.0 ** 53) / weight
        slot = row * slots + (texts.mix(draw) % _U(slots)).astype(np.int64)
        np.minimum.at(best, slot, time)
        first = best[slot] == time
        kept[slot[first]] = h[first]
        going = time < best.reshape(rows, slots).max(1)[row]
        row, h, weight, time = row[going], h[going], weight[going], time[going]
    return kept.reshape(rows, slots)


def _sign(size: int, bands: int, band_rows: int, weighted: int = WEIGHTED_BANDS) -> Callable:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            doc, body = (b.column(i).to_numpy() for i in (0, 1))
            for run in texts.runs(b.column(2)):
                row, h, often = shingles(run, size)
                rows, total = len(run.bounds) - 1, bands + weighted
                sign = np.hstack([
                    signatures(row, h, weight, rows, n * band_rows) for weight, n in
                    ((np.ones(len(h)), bands), (1 + np.log(often), weighted)) if n]).reshape(-1)
                cut = np.arange(rows * total) * band_rows
                keys = texts.mix(texts.range_hashes(sign, cut, cut + band_rows)
                                 + np.tile(np.arange(total, dtype=_U), rows))
                w = texts.words(run)
                node = texts.range_hashes(texts.second_hash(w.hashes), w.bounds[:-1], w.bounds[1:])
                yield texts.batch(
                    ["doc", "body", "node", "n", "bands"], doc[run.rows], body[run.rows],
                    texts.as_long(node), np.bincount(row, minlength=rows),
                    pa.ListArray.from_arrays(np.arange(rows + 1, dtype=np.int32) * total,
                                             texts.as_long(keys)))
    return scan


def _sets(size: int) -> Callable:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            node = b.column("node").to_numpy()
            for run in texts.runs(b.column("text")):
                row, h, _ = shingles(run, size)
                order = np.argsort(row, kind="stable")
                ends = np.searchsorted(row[order], np.arange(len(run.bounds))).astype(np.int32)
                short = (h[order] >> _U(32)).astype(np.uint32).view(np.int32)
                yield texts.batch(["node", "items"], node[run.rows],
                                  pa.ListArray.from_arrays(ends, short))
    return scan


def _verified(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b) whose shingle sets are similar enough."""
    one = sets.select(F.col("node").alias("a"), F.col("items").alias("items_a"))
    two = sets.select(F.col("node").alias("b"), F.col("items").alias("items_b"))
    both = F.size(F.array_intersect("items_a", "items_b"))
    return (pairs.join(one, "a").join(two, "b")
            .where(both >= similarity * (F.size("items_a") + F.size("items_b") - both))
            .select(*pairs.columns))


def _frequencies(sets: DataFrame) -> np.ndarray:
    """How often the shingles of each counter occur in ``sets``."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for b in batches:
            total += np.bincount(b.column("items").flatten().to_numpy() % COUNTERS, minlength=COUNTERS)
        at = np.flatnonzero(total)
        yield texts.batch(["counter", "n"], at, total[at])

    found = (sets.select("items").mapInArrow(scan, "counter bigint, n bigint")
             .groupBy("counter").agg(F.sum("n").alias("n")).toArrow())
    out = np.zeros(COUNTERS, np.int64)
    out[found["counter"].to_numpy()] = found["n"].to_numpy()
    return out


def _rarest(similarity: float, often: np.ndarray) -> Callable:
    """Each set's rarest shingles, so many that two similar sets share one."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            items = b.column("items").flatten().to_numpy()
            n = b.column("items").value_lengths().to_numpy().astype(np.int64)
            row = np.repeat(np.arange(len(n)), n)
            odd = np.bincount(row * (64 * PARITY) + items % (64 * PARITY), minlength=len(n) * 64 * PARITY) & 1
            parity = np.packbits(odd.astype(bool)).view(np.int64).reshape(len(n), PARITY)
            order = np.lexsort((items, often[items % COUNTERS], row))
            place = np.arange(len(items)) - np.repeat(np.cumsum(n) - n, n)
            kept = place <= (n - np.ceil(similarity * n - 1e-6))[row]
            of = row[kept]
            yield texts.batch(
                ["item", "node", "root", "n", "rest", *(f"p{i}" for i in range(PARITY))],
                items[order][kept], b.column("node").to_numpy()[of], b.column("root").to_numpy()[of],
                n[of], n[of] - place[kept], *(parity[of, i] for i in range(PARITY)))
    return scan


def _rare_pairs(sets: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b) of texts with different ``root`` that may be similar, with
    their roots, from ``sets`` (node, root, items).

    Two similar sets share at least one of their rarest shingles.  At the first
    one they share, enough must be left of both, and their parity bits differ in
    no more places than the sets may; pairs that fail are not similar.
    """
    rare = materialize(sets.mapInArrow(
        _rarest(similarity, _frequencies(sets)), "item int, node bigint, root bigint, n bigint, rest bigint, "
        + ", ".join(f"p{i} bigint" for i in range(PARITY))), "rare-shingles")
    mixed = materialize(rare.groupBy("item").agg(F.min("root").alias("low"), F.max("root").alias("high"))
                        .where("low < high").select("item"), "mixed-shingles")
    rare = materialize(rare.join(mixed, "item"), "rare-shingles")
    a, b = rare.alias("a"), rare.alias("b")
    both = F.col("a.n") + F.col("b.n")
    differ = sum((F.bit_count(F.col(f"a.p{i}").bitwiseXOR(F.col(f"b.p{i}"))) for i in range(PARITY)), F.lit(0))
    return (a.join(b, (F.col("a.item") == F.col("b.item")) & (F.col("a.root") < F.col("b.root"))
                   & (F.least("a.rest", "b.rest") >= both * (similarity / (1 + similarity)) - 1e-6)
                   & (differ <= both * ((1 - similarity) / (1 + similarity)) + 1e-6))
            .select(F.col("a.node").alias("a"), F.col("b.node").alias("b"),
                    F.col("a.root").alias("root_a"), F.col("b.root").alias("root_b")).distinct())


def _hub_pairs(members: DataFrame, hubs: int) -> DataFrame:
    """Pairs (a, b) of a bucket's member and one of its hubs, from ``members``
    (node, n, weight, bands).

    The first hub is the member with the most company in all its buckets: the
    text that the others were most likely made from.  It is mostly the same
    one in all buckets of a group, so pairs grow with the members, not with
    their square.  Further hubs, the first in orders that all buckets share,
    reach members that are only like some of the others.
    """
    member = members.select("node", "n", "weight", F.explode("bands").alias("band"))
    firsts = [F.max(F.struct("weight", "node", "n"))] + [
        F.min(F.struct(F.xxhash64("node", F.lit(i)), "node", "n")) for i in range(1, hubs)]
    hub = (member.groupBy("band").agg(F.count(F.lit(1)).alias("members"), F.array(
        *(F.struct(f["node"].alias("hub"), f["n"].alias("hub_n")) for f in firsts)).alias("hubs"))
        .where("members > 1").select("band", F.array_distinct("hubs").alias("hubs")))
    return (member.join(hub, "band").select("node", "n", F.inline("hubs")).where("node <> hub")
            .select(F.greatest("node", "hub").alias("a"), F.least("node", "hub").alias("b"),
                    F.least("n", "hub_n").alias("small"), F.greatest("n", "hub_n").alias("large")).distinct())


def near_groups(docs: DataFrame, similarity: float = SIMILARITY, size: int = SHINGLE,
                bands: int = BANDS, band_rows: int = ROWS, weighted: int = WEIGHTED_BANDS,
                hubs: int = HUBS) -> DataFrame:
    """``doc, body`` (see ``keys.keyed``) of each row and ``first``, the same
    pair of the group's first document."""
    text = keyed(docs)
    signed = materialize(text.mapInArrow(
        _sign(size, bands, band_rows, weighted),
        "doc bigint, body bigint, node bigint, n bigint, bands array<bigint>"), "signatures")
    # Texts with the same words are one node; a text without words stays alone.
    nodes = materialize(signed.where("n > 0").groupBy("node").agg(
        F.min(F.struct("doc", "body")).alias("first"), F.any_value("n").alias("n"),
        F.any_value("bands").alias("bands")), "distinct-texts")
    busy = (nodes.select(F.explode("bands").alias("band")).groupBy("band")
            .agg(F.count(F.lit(1)).alias("members")).where("members > 1"))
    members = materialize(
        nodes.select("node", F.explode("bands").alias("band")).join(busy, "band")
        .groupBy("node").agg(F.sum("members").alias("weight")).join(nodes, "node"), "near-candidates")
    sets = materialize(
        text.join(members.select("node", "first.doc", "first.body"), ["doc", "body"])
        .select("node", "text").mapInArrow(_sets(size), "node bigint, items array<int>")
        .groupBy("node").agg(F.any_value("items").alias("items")), "shingle-sets")
    pairs = _hub_pairs(members, hubs).where(F.col("small") >= similarity * F.col("large")).select("a", "b")
    group = connected(_verified(pairs, sets, similarity))
    grouped = materialize(sets.join(group, "node", "left")
                          .select("node", "items", F.coalesce("root", "node").alias("root")), "grouped-sets")
    links = _verified(_rare_pairs(grouped, similarity), sets, similarity)
    merged = connected(links.select(F.col("root_a").alias("a"), F.col("root_b").alias("b")))
    group = (grouped.select("node", "root").join(merged.toDF("root", "top"), "root", "left")
             .select("node", F.coalesce("top", "root").alias("root")))
    rooted = materialize(nodes.join(group, "node", "left")
                         .select("node", "first", F.coalesce("root", "node").alias("root")), "rooted")
    firsts = rooted.groupBy("root").agg(F.min("first").alias("first"))
    of_node = rooted.select("node", "root").join(firsts, "root").select("node", "first")
    return (signed.join(of_node, "node", "left")
            .select("doc", "body", F.coalesce("first", F.struct("doc", "body")).alias("first"))
            .groupBy("doc", "body").agg(F.any_value("first").alias("first")))


def with_near_group(docs: DataFrame, **options) -> DataFrame:
    """The input rows with ``class_id``, the smallest document id among all
    near-copies of the row, and ``is_first``, true for the text that stands
    for its group.

    Near-copies have word-shingle sets with a Jaccard similarity of
    ``similarity`` or more; groups are connected through such pairs.  Null and
    empty texts are nobody's copy, a text shorter than a shingle counts as one,
    rows without an id have no smaller id than any other.  Exact repeats of a
    row share ``is_first``.  Input columns of these two names are replaced.
    """
    docs = docs.drop("class_id", "is_first")
    found = near_groups(docs, **options).select(
        "doc", "body", F.struct("first", ((F.col("first.doc") == F.col("doc"))
                                          & F.col("first.body").eqNullSafe(F.col("body"))).alias("same")).alias("group"))
    out = attach(docs, found, "group", "__group")
    return out.withColumns({"class_id": F.col("__group.first.doc"),
                            "is_first": F.col("__group.same")}).drop("__group")


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the id of its group of near-copies."""
    docs = tables.load(spark, folder, "documents").select("doc_id", "text")
    return with_near_group(docs).select("doc_id", "class_id", "is_first")
