"""Removing byte strings that an earlier document already has.

Every string of the window's length holds an anchor, the half-length string in it
with the smallest hash, wherever it occurs.  Windows with one anchor form a
stretch.  Documents are dealt into chunks of neighbouring ids.  Each chunk reports
its distinct stretches as a pair of hashes to the shard of their anchor, which
answers whether an earlier chunk has the very same stretch and whether others
share its anchor.  Stretches that share an anchor are sent as Burrows-Wheeler
transforms, one of each chunk; merging these (see ``bwt``) finds the windows that
repeat.  An anchor that very many stretches share is left aside: its windows are
sent one by one, to shards of their own hashes, so no shard grows with it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowscope import tables
from flowscope.llm import bwt, texts
from flowscope.llm.keys import row_key

#: Length of a repeated string that is removed, in bytes.
WINDOW = 50
#: Text of a chunk in bytes; there are as many shards as chunks.
CHUNK_BYTES = 4 << 20

class Limits(NamedTuple):
    """What is handled together; results do not depend on it."""

    chunk_bytes: int = CHUNK_BYTES
    #: Stretches of one anchor that a chunk reports, and that a shard compares.
    of_chunk: int = 256
    of_shard: int = 1 << 14
    #: Windows that are hashed at once.
    part: int = 1 << 16


# What a shard says about a stretch.
ALONE, KNOWN, SHARED, CROWDED = range(4)

_OFFERS = "chunk int, shard int, anchors binary, contents binary"
_ANSWERS = "chunk int, shard int, answers binary"
#: Windows to remove: row of the chunk, first byte and number of windows.
_SPANS = "chunk int, row binary, start binary, n binary"
#: The same, or a transform with the places of its strings.
_SENT = _SPANS + ", shard int, before binary, heads binary, docs binary, string binary"
_ADDED = ("kept", "n_bytes", "n_removed", "n_spans")
_U = np.uint64
_VALUES = texts.byte_values(np.arange(256))
_OTHER_VALUES = texts.second_hash(_VALUES)


class Stretches(NamedTuple):
    """``n`` windows from byte ``start`` of the chunk on, all with one anchor."""

    start: np.ndarray
    n: np.ndarray
    anchor: np.ndarray
    content: np.ndarray


def _smallest(x: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values."""
    have = 1
    while have < width:
        step = min(have, width - have)
        x = np.minimum(x[:len(x) - step], x[step:])
        have += step
    return x


def stretches(data: np.ndarray, bounds: np.ndarray, window: int, size: int) -> Stretches:
    """The stretches of texts ``data[bounds[i]:bounds[i + 1]]``.  Long texts are
    hashed in parts of ``size``; a stretch cut there only leads to one more comparison."""
    half = (window + 1) // 2
    found = []
    crossing = np.zeros(len(data) + 1, np.int32)
    inner = bounds[1:-1]
    np.add.at(crossing, np.maximum(inner - window + 1, 0), 1)
    np.add.at(crossing, inner, -1)
    whole = np.cumsum(crossing) == 0
    for at in range(0, len(data) - window + 1, size):
        part = data[at:at + size + window - 1]
        hashes = texts.window_hashes(_VALUES[part], half)
        # High bits order the anchors, low bits say where they start.
        ranked = (hashes & _U(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=_U)
        anchor = (_smallest(ranked, window - half + 1) & _U(0xFFFFFFFF)).astype(np.int64)
        inside = np.flatnonzero(whole[at:at + len(anchor)])
        if not len(inside):
            continue
        heads = np.flatnonzero(np.diff(anchor[inside], prepend=-1))
        start, n = inside[heads], np.diff(np.append(heads, len(inside)))
        content = texts.range_hashes(_OTHER_VALUES[part], start, start + n - 1 + window)
        found.append((start + at, n, texts.mix(hashes[anchor[start]]), content))
    if not found:
        return Stretches(*(np.zeros(0, t) for t in (np.int64, np.int64, _U, _U)))
    return Stretches(*map(np.concatenate, zip(*found)))


class Offers(NamedTuple):
    """Distinct stretches of a chunk by shard, and each stretch's place there."""

    shard: np.ndarray
    anchor: np.ndarray
    content: np.ndarray
    place: np.ndarray


def _shards(hashes: np.ndarray, n: int) -> np.ndarray:
    return ((hashes >> _U(32)) * _U(n) >> _U(32)).astype(np.int64)


def _offers(s: Stretches, n_shards: int, limits: Limits) -> Offers:
    content, one, place = np.unique(s.content, return_index=True, return_inverse=True)
    anchor, of_anchor, count = np.unique(s.anchor[one], return_inverse=True, return_counts=True)
    # An anchor with too many stretches in this chunk is named once, without contents.
    many = count > limits.of_chunk
    merged = many[of_anchor]
    content = np.concatenate([content[~merged], np.zeros(many.sum(), _U)])
    moved = np.cumsum(~merged) - 1
    moved[merged] = (np.cumsum(many) - 1)[of_anchor[merged]] + (~merged).sum()
    anchor = np.concatenate([s.anchor[one][~merged], anchor[many]])
    shard = _shards(anchor, n_shards)
    order = np.argsort(shard, kind="stable")
    back = np.empty(len(order), np.int64)
    back[order] = np.arange(len(order))
    return Offers(shard[order], anchor[order].astype(np.uint32), content[order], back[moved[place]])


def _text(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a table as bytes, and where each begins."""
    runs = [r for c in table.column("text").chunks for r in texts.runs(c, 1 << 62)]
    sizes = np.concatenate([np.diff(r.bounds) for r in runs] or [np.zeros(0, np.int64)])
    data = np.concatenate([r.data for r in runs] or [np.zeros(0, np.uint8)])
    return data, np.append(0, np.cumsum(sizes))


def _in_order(docs: pa.Table) -> pa.Table:
    """The same rows always come in the same order, however they were shuffled."""
    return docs.sort_by([("__doc", "ascending"), ("__body", "ascending")])


def _offer(window: int, n_shards: int, limits: Limits) -> Callable:
    def offer(docs: pa.Table) -> pa.Table:
        docs = _in_order(docs)
        o = _offers(stretches(*_text(docs), window, limits.part), n_shards, limits)
        heads = np.flatnonzero(np.diff(o.shard, prepend=-1))
        ends = np.append(heads[1:], len(o.shard))
        return pa.table({
            "chunk": pa.array([docs.column("__chunk")[0].as_py()] * len(heads), pa.int32()),
            "shard": pa.array(o.shard[heads].astype(np.int32)),
            "anchors": pa.array([o.anchor[a:b].tobytes() for a, b in zip(heads, ends)], pa.binary()),
            "contents": pa.array([o.content[a:b].tobytes() for a, b in zip(heads, ends)], pa.binary())})
    return offer


def _joined(column: pa.ChunkedArray, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """Binary values as one array, and how long each is."""
    parts = [np.frombuffer(x.as_buffer(), kind) for c in column.chunks for x in c]
    return np.concatenate(parts or [np.zeros(0, kind)]), np.array([len(p) for p in parts], np.int64)


def _answer(limits: Limits) -> Callable:
    """Compare the stretches of one shard: which chunk is the first to have each,
    and do different ones share an anchor?"""
    def answer(offers: pa.Table) -> pa.Table:
        offers = offers.sort_by("chunk")
        anchor, sizes = _joined(offers.column("anchors"), np.uint32)
        content, _ = _joined(offers.column("contents"), _U)
        order = np.argsort((anchor.astype(_U) << _U(32)) | (content >> _U(32)), kind="stable")
        a, c = anchor[order], content[order]
        new_anchor = np.append(True, a[1:] != a[:-1])[:len(a)]
        new = new_anchor | np.append(True, c[1:] != c[:-1])[:len(c)]
        group = np.cumsum(new_anchor) - 1
        count = np.bincount(group, new)
        # Contents may only be told apart by bits that were not sorted by.
        mixed_up = ~new_anchor & new & (np.append(0, c[:-1])[:len(c)].astype(_U) >> _U(32) == c >> _U(32))
        crowded = (count > limits.of_shard) | (np.bincount(group, (c == 0) | mixed_up) > 0)
        told = np.empty(len(a), np.uint8)
        told[order] = np.where(crowded[group], CROWDED,
                                 np.where(~new, KNOWN, np.where(count[group] > 1, SHARED, ALONE)))
        ends = np.cumsum(sizes)
        return pa.table({"chunk": offers.column("chunk"), "shard": offers.column("shard"),
                         "answers": pa.array([told[e - n:e].tobytes() for e, n in zip(ends, sizes)], pa.binary())})
    return answer


def _joint(row: np.ndarray, start: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, ...]:
    """Stretches of windows with neighbours joined."""
    order = np.lexsort((start, row))
    row, start, n = row[order], start[order], n[order]
    heads = np.ones(len(row), bool)
    heads[1:] = (row[1:] != row[:-1]) | (start[1:] != start[:-1] + n[:-1])
    heads = np.flatnonzero(heads)
    return row[heads], start[heads], np.add.reduceat(n, heads) if len(heads) else n


def _packed(*arrays: np.ndarray) -> list[bytes]:
    return [a.astype(np.int32).tobytes() for a in arrays]


def _gather(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    base = np.cumsum(length) - length
    return data[np.repeat(start - base, length) + np.arange(length.sum())]


def _parts(shard: np.ndarray, size: np.ndarray, least: int) -> list[slice]:
    """Slices of sorted strings that hold whole shards, each of about ``least`` bytes
    or of one larger shard."""
    if not len(shard):
        return []
    heads = np.flatnonzero(np.diff(shard, prepend=-1))
    before = (np.cumsum(size) - size)[heads]
    cuts = [*heads[np.diff(before // least, prepend=-1) > 0], len(shard)]
    return [slice(a, b) for a, b in zip(cuts, cuts[1:])]


def _send(window: int, n_shards: int, limits: Limits) -> Callable:
    """Settle what one chunk can with the shards' answers; send the rest."""
    schema = pa.schema([("chunk", pa.int32()), *((c, pa.binary()) for c in ("row", "start", "n")), ("shard", pa.int32()),
                        *((c, pa.binary()) for c in ("before", "heads", "docs", "string"))])

    def send(docs: pa.Table, answers: pa.Table) -> pa.Table:
        docs = _in_order(docs)
        chunk = docs.column("__chunk")[0].as_py()
        data, bounds = _text(docs)
        doc = docs.column("__doc").to_numpy()
        s = stretches(data, bounds, window, limits.part)
        told, _ = _joined(answers.sort_by("shard").column("answers"), np.uint8)
        told = told[_offers(s, n_shards, limits).place]

        # The windows of crowded anchors go one by one.
        n = np.where(told == CROWDED, s.n, 1)
        start = np.repeat(s.start, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        single = np.repeat(told == CROWDED, n)
        content, anchor = np.repeat(s.content, n), np.repeat(s.anchor, n)
        if single.any():
            content[single] = texts.range_hashes(_OTHER_VALUES[data], start[single], start[single] + window)
            anchor[single] = texts.second_hash(content[single])
        n, told = np.where(single, 1, np.repeat(s.n, n)), np.repeat(told, n)

        row = np.searchsorted(bounds, start, "right") - 1
        place = start - bounds[row]
        _, same = np.unique(content, return_inverse=True)
        first = np.full(len(content), np.iinfo(np.int64).max)
        np.minimum.at(first, same, doc[row])
        gone = (told == KNOWN) | (doc[row] > first[same])
        sent = [(chunk, *_packed(*_joint(row[gone], place[gone], n[gone])), chunk % n_shards, *[None] * 4)]

        # Of each string that others may share, one copy and all its places in the first document.
        left = np.flatnonzero(~gone & (told >= SHARED))
        string, one, number = np.unique(same[left], return_index=True, return_inverse=True)
        one = left[one]
        by_string = np.argsort(number, kind="stable")
        places = np.searchsorted(number[by_string], np.arange(len(string) + 1))
        shard = _shards(anchor[one], n_shards)
        order = np.argsort(shard, kind="stable")
        for part in _parts(shard[order], (n[one] + window - 1)[order], limits.part):
            part = order[part]
            heads = np.flatnonzero(np.diff(shard[part], prepend=-1))
            strings = np.diff(np.append(heads, len(part)))
            size = n[one[part]] + window - 1
            made = bwt.transforms(_gather(data, start[one[part]], size), size, strings)
            count = np.diff(places)[part]
            at = left[by_string[_gather(np.arange(len(number)), places[part], count)]]
            of = np.repeat(np.arange(len(part)) - np.repeat(heads, strings), count)
            ends = np.append(0, np.cumsum(count))
            rows, begins, of = (x.astype(np.int32) for x in (row[at], place[at], of))
            docs_of = first[string[part]]
            for t, a, b in zip(made, heads, heads + strings):
                i, j = ends[a], ends[b]
                sent.append((chunk, rows[i:j].tobytes(), begins[i:j].tobytes(), None, int(shard[part[a]]), t.before.tobytes(),
                             *_packed(t.heads), docs_of[a:b].tobytes(), of[i:j].tobytes()))
        return pa.table([pa.array(c, f.type) for c, f in zip(zip(*sent), schema)], schema=schema)
    return send


def _merge(window: int) -> Callable:
    """Merge the transforms of one shard; windows whose interval holds a smaller
    document are to be removed at all places of their string."""
    def merge(sent: pa.Table) -> pa.Table:
        is_settled = pc.is_null(sent.column("before"))
        settled = sent.filter(is_settled).select(["chunk", "row", "start", "n"])
        sent = sent.filter(pc.invert(is_settled))
        if not len(sent):
            return settled
        before, heads = (np.split(v, np.cumsum(n)[:-1]) for v, n in (
            _joined(sent.column("before"), np.uint8), _joined(sent.column("heads"), np.int32)))
        found = bwt.repeated([bwt.Transform(b, h) for b, h in zip(before, heads)], window)
        doc, strings = _joined(sent.column("docs"), np.int64)
        first = np.full(found.interval.max(initial=-1) + 1, np.iinfo(np.int64).max)
        np.minimum.at(first, found.interval, doc[found.string])
        gone = doc[found.string] > first[found.interval]
        string, offset = found.string[gone].astype(np.int64), found.offset[gone]

        of, sizes = _joined(sent.column("string"), np.int32)
        places = np.searchsorted(of + np.repeat(np.cumsum(strings) - strings, sizes), np.arange(len(doc) + 1))
        count = np.diff(places)[string]
        at = _gather(np.arange(len(of)), places[string], count)
        source = np.repeat(np.arange(len(sent)), sizes)[at]
        row = _joined(sent.column("row"), np.int32)[0][at]
        start = _joined(sent.column("start"), np.int32)[0][at] + np.repeat(offset, count)
        chunks = sent.column("chunk").to_pylist()
        order = np.argsort(source, kind="stable")
        spans = [(chunks[source[part[0]]], *_packed(*_joint(row[part], start[part], np.ones(len(part), np.int64))))
                 for part in (np.split(order, np.flatnonzero(np.diff(source[order])) + 1) if len(order) else ())]
        merged = [pa.array(c, f.type) for c, f in zip(zip(*spans), settled.schema)]
        return pa.concat_tables([settled, pa.table(merged, schema=settled.schema)]) if spans else settled
    return merge


def _cut(window: int, names: list[str]) -> Callable:
    """Remove the bytes that the windows cover from the texts of one chunk."""
    def cut(docs: pa.Table, spans: pa.Table) -> pa.Table:
        docs = _in_order(docs)
        data, bounds = _text(docs)
        row, start, n = (_joined(spans.column(c), np.int32)[0] for c in ("row", "start", "n"))
        start = bounds[row] + start
        edge = np.zeros(len(data) + 1, np.int32)
        np.add.at(edge, start, 1)
        np.add.at(edge, start + n - 1 + window, -1)
        gone = np.cumsum(edge[:-1]) > 0
        begins = gone.copy()
        begins[1:] &= ~gone[:-1]
        heads = bounds[:-1][np.diff(bounds) > 0]
        begins[heads] = gone[heads]
        removed, begun = (np.append(0, np.cumsum(x))[bounds] for x in (gone, begins))
        kept = pa.Array.from_buffers(pa.large_binary(), len(docs), [
            None, pa.py_buffer((bounds - removed).astype(np.int64)), pa.py_buffer(data[~gone])])
        return pa.table([*(docs.column(c) for c in names), kept.cast(pa.binary()),
                         *(pa.array(np.diff(x)) for x in (bounds, removed, begun))], names=[*names, *_ADDED])
    return cut


def _deal(bounds: np.ndarray) -> Callable:
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            chunk = np.searchsorted(bounds, b.column("__doc").to_numpy().astype(float), "right").astype(np.int32)
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(chunk)], names=[*b.schema.names, "__chunk"])
    return deal


def drop_repeated_bytes(docs: DataFrame, window: int = WINDOW, limits: Limits = Limits()) -> DataFrame:
    """Remove bytes of strings that a document with a smaller id also has.

    Texts are taken as UTF-8.  Each byte covered by ``window`` bytes that also start
    in a document with a smaller id goes; windows are judged on the texts as given
    and never cross documents.

    Returns the input rows with ``kept`` (the remaining bytes; a cut may part a
    character), ``n_bytes`` (before), ``n_removed`` and ``n_spans`` (unbroken removed
    stretches), which replace columns of these names.  A null text is empty.  Rows
    without an id count as the last document; repeated rows are treated alike.
    """
    docs = docs.drop(*_ADDED)
    doc, body = row_key(docs)
    keyed = docs.withColumns({"__doc": doc, "__body": body})
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = size // limits.chunk_bytes + 1
    bounds = np.unique(keyed.approxQuantile("__doc", [i / n for i in range(1, n)], 0.1 / n)) if n > 1 else np.zeros(0)
    # One shuffle of the texts serves all three steps that read them.
    chunks = keyed.mapInArrow(_deal(bounds), T.StructType([*keyed.schema.fields, T.StructField("__chunk", T.IntegerType())])
                              ).groupBy("__chunk")
    answers = chunks.applyInArrow(_offer(window, n, limits), _OFFERS).groupBy("shard").applyInArrow(_answer(limits), _ANSWERS)
    sent = chunks.cogroup(answers.groupBy("chunk")).applyInArrow(_send(window, n, limits), _SENT)
    spans = sent.groupBy("shard").applyInArrow(_merge(window), _SPANS)
    schema = T.StructType([*docs.schema.fields, T.StructField("kept", T.BinaryType()),
                           *(T.StructField(c, T.LongType()) for c in _ADDED[1:])])
    return chunks.cogroup(spans.groupBy("chunk")).applyInArrow(_cut(window, docs.columns), schema)


def deduplicated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document after removal: byte counts, spans and the kept bytes' hash."""
    docs = tables.load(spark, folder, "documents").select("doc_id", "text")
    return drop_repeated_bytes(docs).select("doc_id", "n_bytes", "n_removed", "n_spans",
                                            F.sha2("kept", 256).alias("kept_sha256"))
