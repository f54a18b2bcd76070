"""A quality classifier learned from trusted good texts and unjudged ones.

Few texts are known to be good and the rest of the web is a mixture, so the
classifier minimises the non-negative unbiased risk: the cost of calling
unjudged texts bad, less what the good ones among them would add, never below
zero.  It needs the share of good texts, which is estimated from the judged
rows that may be learned from.  Texts are described by how often each pair of
neighbouring character kinds occurs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowscope import tables
from flowscope.llm import texts

#: Most texts of either sort (trusted, unjudged) that a model is fitted on.
SAMPLE = 10_000
#: Texts that score at least this are kept.
KEEP_FROM = 0.3

_KINDS = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\n\r",
          ".,;:", "!?", "'\"()[]{}-/", "|<>=_\\", "#$%&*+@^~`"]
_KIND = np.zeros(256, np.int64)
for _i, _chars in enumerate(_KINDS):
    _KIND[list(_chars.encode())] = _i + 1
_KIND[128:192], _KIND[192:] = len(_KINDS) + 1, len(_KINDS) + 2
_N = len(_KINDS) + 3
_FEATURES = _N * _N + 2


def features(run: texts.Run) -> np.ndarray:
    """For each text the roots of its pair frequencies and the share of words
    that repeat the one before, and its length's log."""
    rows = len(run.bounds) - 1
    size = np.diff(run.bounds)
    kind = _KIND[run.data]
    row = np.repeat(np.arange(rows), size)
    inner = row[1:] == row[:-1]
    code = (row[1:] * _N + kind[:-1]) * _N + kind[1:]
    pairs = np.bincount(code[inner], minlength=rows * _N * _N).reshape(rows, -1)
    w = texts.words(run)
    word_row = np.repeat(np.arange(rows), np.diff(w.bounds))
    again = word_row[1:][(w.hashes[1:] == w.hashes[:-1]) & (word_row[1:] == word_row[:-1])]
    repeats = np.bincount(again, minlength=rows) / np.maximum(np.diff(w.bounds), 1)
    return np.column_stack([np.sqrt(pairs / np.maximum(size - 1, 1)[:, None]), repeats,
                            np.log1p(size) / 10])


class Model(NamedTuple):
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float


def scores(model: Model, x: np.ndarray) -> np.ndarray:
    """Estimated probability that each text is good."""
    g = ((x - model.mean) / model.scale) @ model.weights + model.bias
    return 1 / (1 + np.exp(-np.clip(g, -30, 30)))


def fit(good: np.ndarray, unjudged: np.ndarray, prior: float, steps: int = 400,
        rate: float = 0.2, decay: float = 1e-5) -> Model:
    """Fit a logistic model by the non-negative unbiased risk.

    While the risk's part for bad texts is below zero, the model fits noise in
    the unjudged texts; that part is then pushed back up.
    """
    both = np.concatenate([good, unjudged])
    mean, scale = both.mean(0), both.std(0) + 1e-3
    p, u = (good - mean) / scale, (unjudged - mean) / scale
    w, first, second = np.zeros(p.shape[1] + 1), 0.0, 0.0
    p, u = (np.column_stack([x, np.ones(len(x))]) for x in (p, u))
    for step in range(1, steps + 1):
        gp, gu = np.clip(p @ w, -30, 30), np.clip(u @ w, -30, 30)
        sp, su = 1 / (1 + np.exp(-gp)), 1 / (1 + np.exp(-gu))
        bad = np.log1p(np.exp(gu)).mean() - prior * np.log1p(np.exp(gp)).mean()
        slope_bad = su @ u / len(u) - prior * (sp @ p) / len(p)
        slope = prior * ((sp - 1) @ p) / len(p) + slope_bad if bad >= 0 else -slope_bad
        slope = slope + decay * w
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope ** 2
        w = w - rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    # Set the bias so that the unjudged texts are good as often as the prior says.
    low, high = -60.0, 60.0
    for _ in range(60):
        shift = (low + high) / 2
        share = (1 / (1 + np.exp(-np.clip(u @ w + shift, -30, 30)))).mean()
        low, high = (shift, high) if share < prior else (low, shift)
    return Model(mean, scale, w[:-1], float(w[-1] + shift))


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        for run in texts.runs(b.column("text")):
            x = features(run).astype(np.float32)
            ends = np.arange(len(x) + 1, dtype=np.int32) * x.shape[1]
            yield texts.batch(["x"], pa.ListArray.from_arrays(ends, x.reshape(-1)))


def _sample(docs: DataFrame, ids: DataFrame, size: int) -> np.ndarray:
    """Features of at most ``size`` texts with the given ids, chosen by hash."""
    chosen = ids.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)
    found = docs.join(F.broadcast(chosen), "doc_id", "left_semi").select("text").mapInArrow(_describe, "x array<float>")
    rows = found.limit(2 * size).toArrow().column("x")
    return np.concatenate([x.flatten().to_numpy() for x in rows.chunks] or [np.zeros(0)]).reshape(-1, _FEATURES)


def train(docs: DataFrame, judged: DataFrame, sample: int = SAMPLE, prior: float | None = None) -> Model:
    """Learn from ``judged`` (doc_id, quality) and the texts without a judgement.

    Only texts judged 1 teach the model directly.  ``prior``, the share of good
    texts, defaults to that among the judged rows.  At most ``sample`` texts of
    either sort are used; if there are no trusted texts, every text scores the
    prior (a half, if nothing is judged).
    """
    judged = judged.where("doc_id is not null and quality is not null")
    if prior is None:
        prior = judged.agg(F.avg(F.col("quality").cast("double"))).first()[0]
    prior = 0.5 if prior is None else min(max(prior, 0.01), 0.99)
    good = _sample(docs, judged.where("quality = 1"), sample)
    rest = _sample(docs, docs.select("doc_id").where("doc_id is not null")
                   .join(judged, "doc_id", "left_anti"), sample)
    if not len(good) or not len(rest):
        return Model(np.zeros(_FEATURES), np.ones(_FEATURES), np.zeros(_FEATURES),
                     float(np.log(prior / (1 - prior))))
    return fit(good, rest, prior)


def _score(model: Model, output: str) -> Callable:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [scores(model, features(run)) for run in texts.runs(b.column("text"))]
            yield texts.batch([*b.schema.names, output], *b.columns,
                              pa.array(np.concatenate([*found, np.zeros(0)])))
    return scan


def score_texts(docs: DataFrame, model: Model, output: str = "score") -> DataFrame:
    """The input rows with the probability, from 0 to 1, that ``text`` is good.

    Every whole text gets a score; a null text counts as empty.  A column named
    like ``output`` is replaced.
    """
    docs = docs.drop(output)
    schema = T.StructType([*docs.schema.fields, T.StructField(output, T.DoubleType())])
    return docs.mapInArrow(_score(model, output), schema)


def _remainder(folds: int):
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % folds


def trained_on_folder(spark: SparkSession, folder: str) -> Model:
    """A model from four fifths of a folder's ``labels``; one fifth is held out."""
    docs = tables.load(spark, folder, "documents").select("doc_id", "text")
    labels = tables.load(spark, folder, "labels").select("doc_id", "quality")
    return train(docs, labels.where(_remainder(5) != 0))


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, and whether its label was held out."""
    docs = tables.load(spark, folder, "documents").select("doc_id", "text")
    return score_texts(docs, trained_on_folder(spark, folder)).select(
        "doc_id", (_remainder(5) == 0).alias("held_out"), "score",
        (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"))
