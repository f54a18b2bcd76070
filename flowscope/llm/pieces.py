"""Sampled segmentation of texts into SentencePiece pieces, and back.

For each word, all ways to write it as pieces form a lattice.  Forward
filtering adds up the weight of all ways to reach each position; backward
sampling then draws the last piece in proportion, the one before it, and so on.
Draws depend only on the row's key, the word's place in the text and the seed,
so a row gets the same pieces on any cluster and in any batch.  Equal words of
a batch share one lattice, and all words advance together in NumPy.
"""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowscope import tables
from flowscope.llm import texts

#: Beyond this many bytes of one word, positions are taken one by one: the few words
#: that reach so far would leave arrays almost empty.
FAR = 192
#: Words left that are drawn one by one.
FEW = 4
#: Bytes of text handled at once; its lattices take some hundred times as much memory.
PIECE_RUN = 1 << 18

_U = np.uint64
_BLANK = "▁"  # how the model writes a blank


class Vocabulary(NamedTuple):
    """Pieces as a tree of bytes.  A blank is the byte 0x20, so that the model's
    own sign for it is an ordinary character in a text."""

    edges: np.ndarray  # node * 256 + byte
    child: np.ndarray  # node that the edge leads to, or -1 if nothing follows
    piece: np.ndarray  # piece that ends after the edge, or -1
    weight: np.ndarray  # log weight of each piece
    byte_piece: np.ndarray  # piece of each single byte
    data: np.ndarray  # all pieces' bytes
    bounds: np.ndarray  # piece i is data[bounds[i]:bounds[i + 1]]


def load_vocabulary(model_file: str, sharpness: float = 1.0) -> Vocabulary:
    """Read a model with byte pieces.

    A unigram model's scores are log probabilities.  Other models number their
    pieces by merge order, most frequent first; there the weight falls with the
    inverse of that rank.  ``sharpness`` multiplies the log weights.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    n = model.get_piece_size()
    scores = np.array([model.get_score(i) for i in range(n)])
    ranked = np.all(scores == np.round(scores))
    weight = sharpness * (-np.log(10.0 - scores) if ranked else scores)
    spelled, byte_piece, tree, ends = [], np.full(256, -1, np.int64), {}, {}
    for i in range(n):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            value = bytes([int(piece[3:5], 16)])
            byte_piece[value[0]] = i
        elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            value = b""
        else:
            value = piece.replace(_BLANK, " ").encode()
            node = 0
            for b in value:
                edge = node * 256 + b
                node = tree.setdefault(edge, len(tree) + 1)
            ends[edge] = i
        spelled.append(value)
    if (byte_piece < 0).any():
        raise ValueError(f"{model_file} has no pieces for single bytes")
    # Only nodes that something follows need a number.
    number = {node: i for i, node in enumerate(sorted({e >> 8 for e in tree} | {0}))}
    edges = np.array([number[e >> 8] * 256 + (e & 255) for e in tree], np.int64)
    child = np.array([number.get(node, -1) for node in tree.values()], np.int64)
    piece = np.array([ends.get(e, -1) for e in tree], np.int64)
    return Vocabulary(edges, child, piece, weight, byte_piece,
                      np.frombuffer(b"".join(spelled), np.uint8),
                      np.concatenate([[0], np.cumsum([len(s) for s in spelled])]))


def _edge_table(voc: Vocabulary) -> np.ndarray:
    """The edge for each node and byte, or -1."""
    table = np.full((int(voc.edges.max(initial=0)) >> 8) * 256 + 256, -1, np.int32)
    table[voc.edges] = np.arange(len(voc.edges))
    return table


def _spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For groups of the given sizes: each member's group and place in it."""
    group = np.repeat(np.arange(len(counts)), counts)
    return group, np.arange(len(group)) - np.repeat(np.cumsum(counts) - counts, counts)


def _gather(data: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``data[start:start + count]`` of all ranges, one after another."""
    group, at = _spread(counts)
    return data[starts[group] + at]


def _stretches(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where lattices begin: at each text, at blanks after other characters and
    around newlines."""
    blank, newline = data == 32, data == 10
    cut = np.zeros(len(data), bool)
    cut[1:] = (blank[1:] & ~blank[:-1]) | newline[1:] | newline[:-1]
    cut[bounds[:-1]] = True
    return np.flatnonzero(cut)


class Lattice(NamedTuple):
    """Ways into each position, position by position: the ways into ``p`` are
    ``first[p]`` to ``first[p + 1]``, ``share`` sums up their chances."""

    first: np.ndarray
    start: np.ndarray
    piece: np.ndarray
    share: np.ndarray


def _far_chances(start: np.ndarray, end: np.ndarray, weight: np.ndarray, reached: np.ndarray) -> list[float]:
    """The chance of each way into the ends of very long words."""
    known, chances = reached.tolist(), []
    ways, stop = list(zip(start.tolist(), weight.tolist())), np.flatnonzero(np.diff(end, append=-1)) + 1
    a = 0
    for b, place in zip(stop.tolist(), end[stop - 1].tolist()):
        way = [known[s] + w for s, w in ways[a:b]]
        top = max(way)
        part = [math.exp(w - top) for w in way]
        whole = sum(part)
        known[place] = top + math.log(whole)
        chances += [p / whole for p in part]
        a = b
    return chances


def _lattice(voc: Vocabulary, table: np.ndarray, data: np.ndarray, heads: np.ndarray) -> Lattice:
    """The lattices of all stretches of ``data`` that begin at ``heads``."""
    size = len(data)
    lead = np.flatnonzero((data & 0xC0) != 0x80)
    stop = np.append(heads, size)[np.searchsorted(heads, lead, "right")]
    char_end = np.append(lead[1:], size)
    begin, at, node, known = lead, lead, np.zeros(len(lead), np.int64), np.zeros(size + 1, bool)
    starts, ends, pieces = [], [], []
    while len(begin):
        edge = table[node * 256 + data[at]]
        on = np.flatnonzero(edge >= 0)
        begin, at, stop, char_end, edge = begin[on], at[on] + 1, stop[on], char_end[on], edge[on]
        done = voc.piece[edge] >= 0
        starts.append(begin[done])
        ends.append(at[done])
        pieces.append(voc.piece[edge[done]])
        known[begin[done & (at == char_end)]] = True
        node = voc.child[edge]
        more = np.flatnonzero((at < stop) & (node >= 0))
        begin, at, stop, char_end, node = begin[more], at[more], stop[more], char_end[more], node[more]
    # A character that is no piece itself is written as its bytes.
    spelled = np.flatnonzero(~known[lead][np.searchsorted(lead, np.arange(size), "right") - 1])
    start = np.concatenate([*starts, spelled])
    end = np.concatenate([*ends, spelled + 1])
    piece = np.concatenate([*pieces, voc.byte_piece[data[spelled]]])

    head = heads[np.searchsorted(heads, start, "right") - 1]
    # By distance from the head, then end, then piece; two keys that fit into 64 bits each.
    order = np.argsort(end << 32 | piece)
    order = order[np.argsort((end - head)[order] << 32 | np.arange(len(order)))]
    start, end, piece, depth = start[order], end[order], piece[order], (end - head)[order]
    reached = np.full(size + 1, -np.inf)  # log weight of all ways to here from the head
    chance = np.zeros(len(start))
    near = int(np.searchsorted(depth, max(FAR, int(np.diff(voc.bounds).max())), "right"))
    levels = np.flatnonzero(np.diff(depth[:near], prepend=0))
    for a, b in zip(levels, np.append(levels[1:], near)):
        inner = start[a:b] != end[a:b] - depth[a:b]
        way = np.where(inner, reached[start[a:b]], 0.0) + voc.weight[piece[a:b]]
        new = np.flatnonzero(np.diff(end[a:b], prepend=-1))
        top = np.maximum.reduceat(way, new)
        count = np.diff(np.append(new, b - a))
        part = np.exp(way - np.repeat(top, count))
        whole = np.add.reduceat(part, new)
        reached[end[a:b][new]] = top + np.log(whole)
        chance[a:b] = part / np.repeat(whole, count)
    if near < len(depth):
        chance[near:] = _far_chances(start[near:], end[near:], voc.weight[piece[near:]], reached)
    by_end = np.argsort(end, kind="stable")
    # Whole numbers add up the same in any batch.
    share = np.concatenate([[0], np.cumsum((chance[by_end] * 2.0 ** 31).astype(np.int64) + 1)])
    return Lattice(np.searchsorted(end[by_end], np.arange(size + 2)), start[by_end],
                   piece[by_end], share)


def _draw_rest(ways: Lattice, at: int, floor: int, draw: int) -> list[int]:
    """The pieces from ``at`` back to ``floor``, drawn as ``sample`` draws them."""
    found = []
    while at > floor:
        draw = texts.mix_one(draw + 1)
        way = int(ways.first[at])
        low = int(ways.share[way])
        aim = low + ((draw >> 32) * (int(ways.share[ways.first[at + 1]]) - low) >> 32)
        while ways.share[way + 1] <= aim:
            way += 1
        found.append(int(ways.piece[way]))
        at = int(ways.start[way])
    return found


def sample(voc: Vocabulary, table: np.ndarray, data: np.ndarray, bounds: np.ndarray, keys: np.ndarray,
           seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Pieces of all texts one after another, and how many each text has.

    ``keys`` are the rows' keys; each text begins with the blank that the model
    puts before a first word.
    """
    heads = _stretches(data, bounds)
    tails = np.append(heads[1:], len(data))
    values = texts.range_hashes(texts.byte_values(data), heads, tails)
    _, one, same = np.unique(values, return_index=True, return_inverse=True)
    length = tails[one] - heads[one]
    base = np.cumsum(length) - length
    ways = _lattice(voc, table, _gather(data, heads[one], length), base)

    text = np.searchsorted(bounds, heads, "right") - 1
    place = np.arange(len(heads)) - np.searchsorted(text, np.arange(len(bounds)))[text]
    draw = texts.mix(texts.mix(keys.astype(_U) ^ _U(seed))[text] + place.astype(_U))
    word, at, floor = np.arange(len(heads)), (base + length)[same], base[same]
    words, found = [], []
    while len(word) > FEW:
        draw = texts.mix(draw + _U(1))
        low, high = ways.share[ways.first[at]], ways.share[ways.first[at + 1]]
        aim = low + ((draw >> _U(32)) * (high - low).astype(_U) >> _U(32)).astype(np.int64)
        # The last way whose share begins at or before the aim; there are few into one place.
        way, open_ = ways.first[at], np.arange(len(at))
        while len(open_):
            open_ = open_[ways.share[way[open_] + 1] <= aim[open_]]
            way[open_] += 1
        words.append(word)
        found.append(ways.piece[way])
        at = ways.start[way]
        left = at > floor
        word, at, floor, draw = word[left], at[left], floor[left], draw[left]
    rest = [_draw_rest(ways, *(int(v) for v in w)) for w in zip(at, floor, draw)]
    count = np.bincount(np.concatenate(words), minlength=len(heads)) if words else np.zeros(len(heads), int)
    count[word] += np.array([len(r) for r in rest], np.int64)
    ends = np.cumsum(count)
    out = np.empty(int(ends[-1]) if len(ends) else 0, np.int32)
    for step, (w, piece) in enumerate(zip(words, found)):
        out[ends[w] - 1 - step] = piece
    for w, r in zip(word, rest):
        out[ends[w] - count[w]:ends[w] - count[w] + len(r)] = r[::-1]
    return out, np.bincount(text, weights=count, minlength=len(bounds) - 1).astype(np.int64)


def decode(voc: Vocabulary, pieces: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts one after another, and how many each text has."""
    length = (voc.bounds[1:] - voc.bounds[:-1])[pieces]
    size = np.concatenate([[0], np.cumsum(length)])
    ends = np.cumsum(counts)
    return _gather(voc.data, voc.bounds[pieces], length), size[ends] - size[ends - counts]


def _with_blank(run: texts.Run) -> tuple[np.ndarray, np.ndarray]:
    rows = np.arange(len(run.bounds) - 1)
    data = np.full(len(run.data) + len(rows), 32, np.uint8)
    data[np.arange(len(run.data)) + np.repeat(rows, np.diff(run.bounds)) + 1] = run.data
    return data, run.bounds + np.arange(len(run.bounds))


def _encode(voc: Vocabulary, seed: int, output: str) -> Callable:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _edge_table(voc)
        for b in batches:
            names = [n for n in b.schema.names if n != "__key"]
            keys = b.column("__key").to_numpy().view(np.uint64)
            for run in texts.runs(b.column("text"), PIECE_RUN):
                data, bounds = _with_blank(run)
                pieces, counts = sample(voc, table, data, bounds, keys[run.rows], seed)
                part = b.slice(run.first, len(counts))
                yield texts.batch([*names, output], *(part.column(n) for n in names),
                                  pa.ListArray.from_arrays(
                                      np.concatenate([[0], np.cumsum(counts)]).astype(np.int32), pieces))
    return scan


def encode_texts(docs: DataFrame, model_file: str, key: str = "doc_id", seed: int = 0,
                 sharpness: float = 1.0, output: str = "pieces") -> DataFrame:
    """The input rows with a sampled segmentation of ``text`` as piece numbers.

    ``decode_pieces`` gives back the exact text, whatever characters it holds.
    The sample depends on ``key``, ``seed``, the text and the model only; rows
    that share a key and a text share their pieces.  Null and empty texts
    become the one piece for a blank.  A column named like ``output`` is
    replaced.
    """
    voc = load_vocabulary(model_file, sharpness)
    docs = docs.drop(output)
    schema = T.StructType([*docs.schema.fields, T.StructField(output, T.ArrayType(T.IntegerType()))])
    return docs.withColumn("__key", F.xxhash64(key)).mapInArrow(_encode(voc, seed, output), schema)


def _decode(voc: Vocabulary, pieces: str, output: str) -> Callable:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            column = b.column(pieces)
            total = np.cumsum(column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            at = 0
            while at < len(b):
                before = total[at - 1] if at else 0
                to = max(at + 1, int(np.searchsorted(total, before + PIECE_RUN, "right")))
                part = b.slice(at, to - at)
                ids = part.column(pieces)
                counts = ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                data, size = decode(voc, ids.flatten().to_numpy(), counts)
                # The blank before the first word is not part of the text.
                keep = np.ones(len(data), bool)
                ends = np.cumsum(size)
                keep[(ends - size)[size > 0]] = False
                offsets = np.concatenate([[0], np.cumsum(np.maximum(size - 1, 0))]).astype(np.int64)
                text = pa.LargeStringArray.from_buffers(
                    len(part), pa.py_buffer(offsets), pa.py_buffer(data[keep])).cast(pa.string())
                yield texts.batch([*b.schema.names, output], *part.columns, text)
                at = to
    return scan


def decode_pieces(encoded: DataFrame, model_file: str, pieces: str = "pieces",
                  output: str = "decoded") -> DataFrame:
    """The input rows with the text that ``pieces`` stand for, as ``output``."""
    voc = load_vocabulary(model_file)
    encoded = encoded.drop(output)
    schema = T.StructType([*encoded.schema.fields, T.StructField(output, T.StringType())])
    return encoded.mapInArrow(_decode(voc, pieces, output), schema)


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def sampled_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as sampled pieces, with a check that they give back its text."""
    docs = tables.load(spark, folder, "documents").select("doc_id", "text")
    model = default_model()
    return decode_pieces(encode_texts(docs, model), model).select(
        "doc_id", F.size("pieces").alias("n_pieces"), "pieces",
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("lossless"))
