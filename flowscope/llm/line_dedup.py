"""Dropping lines that an earlier document already has.

Distinct line hashes that occur in several documents are dealt to shards.
Each shard holds a minimal perfect hash and plain arrays: fingerprint, number
of documents and first document of each line.  Lines of documents are streamed
past the arrays of their shard.  Very frequent lines would crowd one shard;
there are few of them by definition, so they get an index of their own that
travels with the code.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowscope import tables
from flowscope.llm import hash_index, texts
from flowscope.llm.keys import attach, keyed
from flowscope.session import materialize

#: Shortest line key, in characters, that can be dropped.
MIN_CHARS = 10
#: Lines found in more than one of this many (document, line) pairs are
#: frequent, so there are never more frequent lines than this.
FREQUENT = 10_000
#: Lines of one shard, about.
SHARD_LINES = 4096

_LINE = "doc bigint, body bigint, line int, hash1 bigint, hash2 bigint, fresh int"
_LINE_NAMES = ["doc", "body", "line", "hash1", "hash2", "fresh"]


def _document_lines(min_chars: int) -> Callable:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            doc, body = (b.column(i).to_numpy() for i in (0, 1))
            for run in texts.runs(b.column(2)):
                found = texts.lines(run)
                keep = np.flatnonzero(found.length >= min_chars)
                row, h = found.row[keep], found.hash1[keep]
                fresh = np.zeros(len(keep), np.int32)
                order = np.lexsort((h, row))
                new = np.ones(len(keep), bool)
                new[1:] = (h[order][1:] != h[order][:-1]) | (row[order][1:] != row[order][:-1])
                fresh[order[new]] = 1
                yield texts.batch(_LINE_NAMES, doc[run.rows][row], body[run.rows][row],
                                  found.number[keep].astype(np.int32), texts.as_long(h),
                                  texts.as_long(found.hash2[keep]), fresh)
    return scan


def _arrays(hash1: np.ndarray, hash2: np.ndarray, count: np.ndarray, first: np.ndarray) -> tuple:
    """Index and, by slot, fingerprints, document counts and first documents."""
    keys = hash1.view(np.uint64)
    index = hash_index.build(keys)
    order = np.argsort(hash_index.slots(index, keys))
    return index, hash2[order], count[order], first[order]


def _first_document(arrays: tuple, hash1: np.ndarray, hash2: np.ndarray) -> np.ndarray:
    """First document of each line, or -2^63 for lines that are not indexed."""
    index, prints, _, first = arrays
    slot = hash_index.slots(index, hash1.view(np.uint64))
    known = slot >= 0
    known[known] = prints[slot[known]] == hash2[known]
    out = np.full(len(slot), np.iinfo(np.int64).min)
    out[known] = first[slot[known]]
    return out


def _columns(b: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    return [b.column(n).to_numpy(zero_copy_only=False) for n in names]


def _split_frequent(arrays: tuple, frequent: bool) -> Callable:
    """Lines found in the index of frequent lines and to be dropped
    (``frequent``), or the lines that are not in it."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            doc, h1, h2 = _columns(b, "doc", "hash1", "hash2")
            first = _first_document(arrays, h1, h2)
            known = first != np.iinfo(np.int64).min
            yield b.filter(pa.array(known & (first < doc) if frequent else ~known))
    return scan


def _build_shard(group: pa.Table) -> pa.Table:
    columns = [group.column(n).to_numpy() for n in ("hash1", "hash2", "documents", "first_doc")]
    return pa.table({"shard": group.column("shard").slice(0, 1),
                     "arrays": pa.array([pickle.dumps(_arrays(*columns))], pa.binary())})


def _probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come by shard, a shard's arrays before the lines that probe them."""
    shard, arrays = None, None
    for b in batches:
        shards = b.column("shard").to_numpy()
        cuts = np.flatnonzero(np.diff(shards)) + 1
        for a, z in zip([0, *cuts], [*cuts, len(shards)]):
            part = b.slice(a, z - a)
            if part.column("arrays").null_count < len(part):
                shard, arrays = shards[a], pickle.loads(part.column("arrays")[0].as_py())
                part = part.slice(1)
            if shard != shards[a] or not len(part):
                continue
            doc, h1, h2 = _columns(part, "doc", "hash1", "hash2")
            first = _first_document(arrays, h1, h2)
            drop = pa.array((first != np.iinfo(np.int64).min) & (first < doc))
            yield part.select(["doc", "body", "line"]).filter(drop)


def repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, frequent: int = FREQUENT,
                   shard_lines: int = SHARD_LINES) -> DataFrame:
    """Lines to drop: ``doc, body`` (see ``keys.keyed``) and ``lines``, their
    numbers in the text from 0."""
    spark = docs.sparkSession
    found = materialize(keyed(docs).mapInArrow(_document_lines(min_chars), _LINE), "lines")
    shared = materialize(
        found.groupBy("hash1", "hash2")
        .agg(F.min("doc").alias("first_doc"), F.max("doc").alias("last_doc"),
             F.sum("fresh").alias("documents"))
        .where("first_doc < last_doc").drop("last_doc"), "shared-lines")
    limit = max(2, found.count() // frequent)
    top = shared.where(F.col("documents") > limit).toPandas()
    often = _arrays(*(top[c].to_numpy(np.int64)
                      for c in ("hash1", "hash2", "documents", "first_doc")))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n = max(4 * parts, shared.count() // shard_lines + 1)
    shard = F.pmod(F.xxhash64("hash1"), F.lit(n)).alias("shard")
    arrays = (shared.where(F.col("documents") <= limit).select(shard, "*")
              .groupBy("shard").applyInArrow(_build_shard, "shard bigint, arrays binary"))
    probes = found.mapInArrow(_split_frequent(often, False), _LINE).select(
        shard, F.lit(None).cast("binary").alias("arrays"), "doc", "body", "line", "hash1", "hash2")
    rare = (probes.unionByName(arrays, allowMissingColumns=True)
            .repartition(parts, "shard")
            .sortWithinPartitions("shard", F.col("arrays").isNull())
            .mapInArrow(_probe, "doc bigint, body bigint, line int"))
    common = found.mapInArrow(_split_frequent(often, True), _LINE).select("doc", "body", "line")
    return rare.union(common).groupBy("doc", "body").agg(F.collect_set("line").alias("lines"))


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, **sizes: int) -> DataFrame:
    """Keep a repeated line only in the document with the smallest id.

    Lines are cut at newlines and compared without ASCII white space at their
    ends and with A-Z in lower case.  A line of at least ``min_chars``
    characters that two or more documents hold goes from all but the first of
    them; other lines stay, joined by newlines.

    Returns the input rows with ``text`` cleaned and two more columns,
    ``n_lines`` (before) and ``n_dropped``.  A null or empty text is one empty
    line.  Rows without an id count as the last document.  Further columns are
    kept as they are; ``n_lines`` and ``n_dropped`` of the input are replaced.
    """
    docs = docs.drop("n_lines", "n_dropped")
    out = attach(docs, repeated_lines(docs, min_chars, **sizes), "lines", "__drop")
    cut = F.split(F.coalesce("text", F.lit("")), "\n", -1)
    kept = F.array_join(F.filter(cut, lambda x, i: ~F.array_contains("__drop", i)), "\n")
    return out.withColumns({
        "n_lines": F.size(cut).cast("bigint"),
        "n_dropped": F.greatest(F.coalesce(F.size("__drop"), F.lit(0)), F.lit(0)).cast("bigint"),
        "text": F.when(F.col("__drop").isNull(), F.coalesce("text", F.lit(""))).otherwise(kept),
    }).drop("__drop")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document after line removal: line counts and the kept text's hash."""
    docs = tables.load(spark, folder, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"), "text")
