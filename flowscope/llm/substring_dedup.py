"""Removing long passages that an earlier document already has.

Windows of words are compared level by level.  The first level takes short
stretches of words; what several documents share is extended to twice the length
and compared again, until no candidate is left or the final length is reached.

Below the final length, stretches are not taken everywhere but at anchors that
the text itself chooses: every window of the final length holds the same anchor
wherever it occurs.  Neighbouring windows with one anchor form a stretch; where
whole stretches are equal they are settled together, and single windows are
compared only where stretches of one anchor differ.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowscope import tables
from flowscope.llm import texts
from flowscope.llm.keys import attach, keyed
from flowscope.session import materialize

#: Words of a passage that counts as repeated.
WINDOW = 50
#: The first level compares this part of the final length.
FIRST_PART = 4

_STRETCH = "doc bigint, body bigint, start int, n int, anchor bigint, content bigint"
_WINDOWS = "doc bigint, body bigint, start int, hash1 bigint, hash2 bigint"


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values, by doubling."""
    have = 1
    while have < width:
        step = min(have, width - have)
        x = np.minimum(x[:len(x) - step], x[step:])
        have += step
    return x


def _alive(ranges: pa.RecordBatch, rows: slice, bounds: np.ndarray, size: int) -> np.ndarray:
    """Which windows of a run are listed in the columns ``starts`` and ``counts``."""
    starts, counts = (ranges.column(c).slice(rows.start, rows.stop - rows.start) for c in ("starts", "counts"))
    first = starts.flatten().to_numpy() + np.repeat(bounds[:-1], starts.value_lengths().to_numpy())
    edge = np.zeros(size + 1, np.int64)
    np.add.at(edge, first, 1)
    np.add.at(edge, first + counts.flatten().to_numpy(), -1)
    return np.cumsum(edge[:-1]) > 0


def _stretches(window: int, length: int) -> Callable:
    """Stretches of windows around anchors of ``length`` words.  With columns
    ``starts`` and ``counts``, only windows listed there."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            doc, body = (b.column(i).to_numpy() for i in (0, 1))
            for run in texts.runs(b.column(2)):
                w = texts.words(run)
                n = len(w.starts) - window + 1
                if n <= 0:
                    continue
                parts = texts.window_hashes(w.hashes, length)
                # High bits order the parts, low bits say where they start.
                ranked = (parts & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(parts), dtype=np.uint64)
                at = (_sliding_min(ranked, window - length + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
                row = np.searchsorted(w.bounds, np.arange(n), "right") - 1
                inside = np.arange(n) + window <= w.bounds[row + 1]
                if "starts" in b.schema.names:
                    inside &= _alive(b, run.rows, w.bounds, len(w.starts))[:n]
                valid = np.flatnonzero(inside)
                if not len(valid):
                    continue
                new = np.ones(len(valid), bool)
                new[1:] = (np.diff(at[valid]) != 0) | (np.diff(row[valid]) != 0) | (np.diff(valid) != 1)
                heads = np.flatnonzero(new)
                count = np.diff(np.append(heads, len(valid)))
                start = valid[heads]
                content = texts.range_hashes(texts.second_hash(w.hashes), start,
                                             start + count - 1 + window)
                r = row[start]
                yield texts.batch(["doc", "body", "start", "n", "anchor", "content"],
                                  doc[run.rows][r], body[run.rows][r],
                                  (start - w.bounds[r]).astype(np.int32), count.astype(np.int32),
                                  texts.as_long(parts[at[start]]), texts.as_long(content))
    return scan


def _windows(window: int) -> Callable:
    """All windows of the given stretches (columns ``starts`` and ``counts``)."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            doc, body = (b.column(i).to_numpy() for i in (0, 1))
            starts, counts = b.column("starts"), b.column("counts")
            for run in texts.runs(b.column(2)):
                w = texts.words(run)
                part = slice(run.rows.start, run.rows.stop)
                s, c = (x.slice(part.start, part.stop - part.start) for x in (starts, counts))
                row = np.repeat(np.arange(len(s)), s.value_lengths().to_numpy())
                first = s.flatten().to_numpy() + w.bounds[row]
                c = c.flatten().to_numpy()
                within = np.arange(c.sum()) - np.repeat(np.cumsum(c) - c, c)
                at, row = np.repeat(first, c) + within, np.repeat(row, c)
                yield texts.batch(["doc", "body", "start", "hash1", "hash2"],
                                  doc[run.rows][row], body[run.rows][row],
                                  (at - w.bounds[row]).astype(np.int32),
                                  texts.as_long(texts.range_hashes(w.hashes, at, at + window)),
                                  texts.as_long(texts.range_hashes(
                                      texts.second_hash(w.hashes), at, at + window)))
    return scan


def _with_ranges(text: DataFrame, stretches: DataFrame) -> DataFrame:
    """The texts that have ``stretches``, with their ``starts`` and ``counts``."""
    ranges = stretches.groupBy("doc", "body").agg(F.collect_list(F.struct("start", "n")).alias("ranges"))
    return text.join(ranges.select("doc", "body", F.col("ranges.start").alias("starts"),
                                   F.col("ranges.n").alias("counts")), ["doc", "body"])


def _candidates(text: DataFrame, window: int) -> DataFrame:
    """Stretches whose anchors several documents share at every level."""
    length, shared = -(-window // FIRST_PART), None
    while shared is None or length < window and not shared.isEmpty():
        source = text if shared is None else _with_ranges(text, shared)
        level = materialize(source.mapInArrow(_stretches(window, length), _STRETCH), "window-level")
        # Written tables on both sides let Spark split the join at frequent anchors.
        repeated = materialize(level.groupBy("anchor").agg(F.min("doc").alias("lo"), F.max("doc").alias("hi"))
                               .where("lo < hi").select("anchor"), "repeated-anchors")
        shared = materialize(level.join(repeated, "anchor"), "repeated-level")
        length *= 2
    return shared


def repeated_stretches(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Windows that start in an earlier document too: ``doc, body`` (see
    ``keys.keyed``), ``start`` (word number of the first) and ``n`` windows."""
    text = keyed(docs)
    shared = _candidates(text, window)
    contents = materialize(shared.groupBy("anchor", "content").agg(F.min("doc").alias("first_doc")),
                           "stretch-contents")
    placed = shared.join(contents, ["anchor", "content"])
    settled = placed.where("doc > first_doc").select("doc", "body", "start", "n")
    # Stretches of one anchor that differ may still share some windows.
    mixed = materialize(contents.groupBy("anchor")
                        .agg(F.min("first_doc").alias("lo"), F.max("first_doc").alias("hi"))
                        .where("lo < hi").select("anchor"), "mixed-anchors")
    unsettled = placed.where("doc = first_doc").join(mixed, "anchor")
    windows = materialize(_with_ranges(text, unsettled).mapInArrow(_windows(window), _WINDOWS), "windows")
    firsts = materialize(windows.groupBy("hash1", "hash2")
                         .agg(F.min("doc").alias("first_doc"), F.max("doc").alias("last_doc"))
                         .where("first_doc < last_doc").drop("last_doc"), "repeated-windows")
    single = (windows.join(firsts, ["hash1", "hash2"]).where("doc > first_doc")
              .select("doc", "body", "start", F.lit(1).alias("n")))
    return settled.union(single)


def _keep_words(window: int) -> Callable:
    def kept(text: str, starts: list | None, counts: list | None) -> tuple[str, int, int]:
        words = text.encode().split()
        if not starts:
            return b" ".join(words).decode(), len(words), 0
        edge = np.zeros(len(words) + 1, np.int64)
        at = np.array(starts, np.int64)
        np.add.at(edge, at, 1)
        np.add.at(edge, at + np.array(counts) - 1 + window, -1)
        keep = np.flatnonzero(np.cumsum(edge[:-1]) == 0)
        return b" ".join([words[i] for i in keep]).decode(), len(words), len(words) - len(keep)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            cut = b.column("__cut")
            rows = [kept(t or "", *((c["starts"], c["counts"]) if c else (None, None)))
                    for t, c in zip(b.column("text").to_pylist(), cut.to_pylist())]
            names = [n for n in b.schema.names if n != "__cut"]
            columns = [pa.array([r[0] for r in rows], b.schema.field("text").type) if n == "text"
                       else b.column(n) for n in names]
            yield texts.batch([*names, "n_words", "n_removed"], *columns,
                              pa.array([r[1] for r in rows], pa.int64()),
                              pa.array([r[2] for r in rows], pa.int64()))
    return scan


def drop_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove words of passages that a document with a smaller id also has.

    Words are stretches without ASCII white space, compared as they are.  Each
    word covered by ``window`` consecutive words that also start in a document
    with a smaller id goes; windows are judged on the texts as given.

    Returns the input rows with ``text`` cleaned (kept words joined by one
    space) and ``n_words`` (before) and ``n_removed``, which replace columns of
    these names.  A null text has no words and becomes empty.  Rows without an
    id count as the last document; repeated rows are treated alike.
    """
    docs = docs.drop("n_words", "n_removed")
    found = (repeated_stretches(docs, window).groupBy("doc", "body")
             .agg(F.struct(F.collect_list("start").alias("starts"),
                           F.collect_list("n").alias("counts")).alias("cut")))
    out = attach(docs, found, "cut", "__cut")
    schema = T.StructType([*docs.schema.fields, T.StructField("n_words", T.LongType()),
                           T.StructField("n_removed", T.LongType())])
    return out.mapInArrow(_keep_words(window), schema)


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document after passage removal: word counts and the kept text's hash."""
    docs = tables.load(spark, folder, "documents").select("doc_id", "text")
    return drop_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
