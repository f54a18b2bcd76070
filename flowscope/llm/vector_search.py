"""Exact best matches by inner product from an impact-ordered index.

Components are whole numbers.  A block of vectors is kept as postings (vector,
component, value) in segments of equal quantised size, largest first.  Scores
of all queries grow segment by segment.  After each segment, what is missing
from a score is at most the query's length times the length of the vector's
remaining components.  Once this proves that only few vectors can still be
among the best, of this block and of those searched before, these alone are
scored exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowscope import tables
from flowscope.session import materialize

#: Queries sent to all executors at once; more go in several parts, one after another.
QUERY_PART = 16_384
#: Vectors of one index block and queries scored together.
BLOCK, QUERY_BLOCK = 2048, 512
#: Segments, by the share of the largest component that their values reach.
IMPACTS = (0.5, 0.35, 0.25, 0.15, 0.08, 0.0)
#: Share of a block that may be left for exact scoring.
FEW = 0.02

_NONE = np.iinfo(np.int64).min


def segments(block: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Segments by falling impact: the block with only this segment's postings,
    and the length of what later segments hold of each vector."""
    size = np.abs(block)
    top, out, upper = size.max(initial=0), [], np.inf
    for share in IMPACTS:
        lower = share * top
        part = np.where((size >= lower) & (size < upper), block, 0.0)
        rest = np.where(size < lower, block, 0.0)
        out.append((part, np.sqrt((rest * rest).sum(1))))
        upper = lower
    return out


def best_of_block(queries: np.ndarray, query_ids: np.ndarray, block: np.ndarray, ids: np.ndarray,
                  k: int, reached: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query number, vector id and score of all that may be among the best k.
    ``reached``: the k-th best score of each query in earlier blocks."""
    own = query_ids[:, None] == ids[None, :]
    length = np.sqrt((queries * queries).sum(1))[:, None]
    score = np.zeros(own.shape)
    possible = ~own
    for part, rest in segments(block):
        score += queries @ part.T
        slack = length * rest[None, :]
        bar = reached
        if len(ids) > k:
            low = np.where(own, -np.inf, score - slack)
            bar = np.maximum(bar, np.partition(low, len(ids) - k, axis=1)[:, len(ids) - k])
        # A little room for rounding of the lengths.
        possible = (score + slack * (1 + 1e-9) + 1e-6 >= bar[:, None]) & ~own
        if possible.mean() <= FEW:
            break
    q, v = np.nonzero(possible)
    exact = np.einsum("ij,ij->i", queries[q].astype(np.int64), block[v].astype(np.int64))
    return q, ids[v], exact


def _first_k(q: np.ndarray, ids: np.ndarray, score: np.ndarray, k: int) -> tuple:
    order = np.lexsort((ids, -score, q))
    q, ids, score = q[order], ids[order], score[order]
    keep = np.arange(len(q)) - np.searchsorted(q, q) < k
    return q[keep], ids[keep], score[keep]


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def _search(query_ids: np.ndarray, queries: dict[int, tuple], k: int) -> Callable:
    """Best matches of one task's vectors.  ``queries``: by vector length the
    numbers of the queries and their components."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = tuple(np.zeros(0, np.int64) for _ in range(3))
        reached = np.full(len(query_ids), -np.inf)
        for b in batches:
            ids, vectors = b.column(0).to_numpy(), b.column(1)
            sizes = vectors.value_lengths().to_numpy()
            for size in np.intersect1d(np.unique(sizes), list(queries)):
                rows = np.flatnonzero(sizes == size)
                numbers, q = queries[int(size)]
                for at in range(0, len(rows), BLOCK):
                    part = rows[at:at + BLOCK]
                    block = _matrix(vectors.take(pa.array(part)))
                    found = [best]
                    for a in range(0, len(q), QUERY_BLOCK):
                        n = numbers[a:a + QUERY_BLOCK]
                        i, v, s = best_of_block(q[a:a + QUERY_BLOCK], query_ids[n], block, ids[part], k, reached[n])
                        found.append((n[i], v, s))
                    best = _first_k(*map(np.concatenate, zip(*found)), k)
                    last = np.arange(len(best[0])) - np.searchsorted(best[0], best[0]) == k - 1
                    reached[best[0][last]] = best[2][last]
        yield pa.RecordBatch.from_arrays([pa.array(query_ids[best[0]]), *map(pa.array, best[1:])],
                                         names=["query_id", "vec_id", "score"])
    return scan


def best_matches(vectors: DataFrame, queries: DataFrame, k: int = 5, query_part: int = QUERY_PART) -> DataFrame:
    """For each query the ``k`` vectors with the highest inner product.

    Both tables have ``vec_id`` and ``vector``, an array of whole numbers whose
    products sum up below 2^53.  Vectors with the query's own id, with another
    number of components, without an id or with null components take no part;
    a query given twice counts once.  Equal scores go to the smaller id.

    Returns ``query_id, rank`` (from 1), ``vec_id, score``; fewer rows if there
    are fewer vectors.
    """
    def usable(df: DataFrame) -> DataFrame:
        return df.select(F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>")).where(
            "vec_id is not null and size(vector) > 0 and not exists(vector, x -> x is null)")

    vectors, queries = usable(vectors), usable(queries).dropDuplicates(["vec_id"])
    parts = queries.count() // query_part + 1
    found = None
    for part in range(parts):
        some = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(parts)) == part).toArrow()
        query_ids, rows = some.column(0).to_numpy(), some.column(1).combine_chunks()
        sizes = rows.value_lengths().to_numpy() if len(rows) else np.zeros(0, int)
        by_size = {int(n): (np.flatnonzero(sizes == n), _matrix(rows.take(pa.array(np.flatnonzero(sizes == n)))))
                   for n in np.unique(sizes)}
        # Written at once, so that the driver holds the queries of one part only.
        more = materialize(vectors.mapInArrow(
            _search(query_ids, by_size, k), "query_id bigint, vec_id bigint, score bigint"), "best-matches")
        found = more if found is None else found.union(more)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth embedding, components in 1/256."""
    finite = "forall(embedding, x -> x is not null and abs(x) < double('inf') and not isnan(x))"
    vectors = (tables.load(spark, folder, "embeddings").where(finite)
               .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector")))
    return best_matches(vectors, vectors.where("vec_id % 50 = 0"), 5)
