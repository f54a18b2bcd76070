"""Grouping vectors around centroids, the nearest one found by walking sorted lists.

For every dimension the centroids' values are kept in sorted order.  A search
starts at the vector's own value in each list and walks outwards, nearest value
first.  Each centroid met is measured exactly.  What has not been met in any
list is at least as far away as the current list ends, so once the sum of their
squared distances is strictly above the best exact distance, the best is proven.
The vectors of a batch walk together in NumPy; Spark adds up the sums of each
cluster, so the driver only ever sees the centroids.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowscope import tables
from flowscope.session import materialize

#: Vectors that walk together.
BLOCK = 4096
#: Distances are whole numbers up to this size.
_FAR = np.iinfo(np.int64).max


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each vector's nearest centroid (the smaller one of equals) and
    its squared distance.  Both arrays hold whole numbers."""
    n, size = vectors.shape
    k = len(centroids)
    order = np.argsort(centroids, axis=0, kind="stable").T  # by dimension: centroids by value
    lists = np.full((size, k + 2), 0, np.int64)
    lists[:, 1:-1] = np.take_along_axis(centroids.T, order, 1)
    dims = np.arange(size)
    # Next entry below and above the vector's value, by vector and dimension.
    below = np.stack([np.searchsorted(lists[d, 1:-1], vectors[:, d], "right") for d in dims], 1)
    above = below + 1
    best, cluster = np.full(n, _FAR), np.zeros(n, np.int64)
    met = np.zeros((n, k), bool)
    rows = np.arange(n)
    while len(rows):
        x = vectors[rows]
        low, high = below[rows], above[rows]
        down = np.where(low > 0, x - lists[dims, low], _FAR)
        up = np.where(high <= k, lists[dims, high] - x, _FAR)
        # Nothing unmet is nearer than these in any dimension.
        edge = np.minimum(down, up)
        done = edge[:, 0] == _FAR  # every list is at its end
        frontier = (np.where(done[:, None], 0, edge) ** 2).sum(1)
        on = ~done & (frontier <= best[rows])
        rows, low, high, step_down = rows[on], low[on], high[on], (down <= up)[on]
        found = order[dims, np.where(step_down, low, high) - 1]
        below[rows] = low - step_down
        above[rows] = high + ~step_down
        new = np.zeros((len(rows), k), bool)
        new[np.arange(len(rows))[:, None], found] = True
        new &= ~met[rows]
        met[rows] |= new
        r, c = np.nonzero(new)
        gap = vectors[rows[r]] - centroids[c]
        distance = np.full((len(rows), k), _FAR)
        distance[r, c] = np.einsum("ij,ij->i", gap, gap)
        number = distance.argmin(1)
        near = distance[np.arange(len(rows)), number]
        better = (near < best[rows]) | ((near == best[rows]) & (number < cluster[rows]))
        best[rows[better]], cluster[rows[better]] = near[better], number[better]
    return cluster, best


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _blocks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for at in range(0, len(batch), BLOCK):
        yield batch.slice(at, BLOCK)


def _sums(centroids: np.ndarray) -> Callable:
    """What a task adds to each centroid: number of vectors, sums by component."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for b in batches:
            for block in _blocks(b):
                x = _matrix(block.column(0))
                cluster, _ = nearest(x, centroids)
                np.add.at(total, cluster, x)
                count += np.bincount(cluster, minlength=len(centroids))
        c, d = np.nonzero(np.repeat(count[:, None] > 0, centroids.shape[1], 1))
        yield pa.RecordBatch.from_arrays([pa.array(v) for v in (c, d, total[c, d], count[c])],
                                         names=["cluster", "dim", "total", "n"])
    return scan


def _assign(centroids: np.ndarray, hashes: list[str]) -> Callable:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for block in _blocks(b):
                cluster, distance = nearest(_matrix(block.column("vector")), centroids)
                yield pa.RecordBatch.from_arrays(
                    [*block.columns, pa.array(cluster.astype(np.int32)), pa.array(distance),
                     pa.array(hashes).take(pa.array(cluster))],
                    names=[*block.schema.names, "cluster", "distance", "centroid_sha256"])
    return scan


def cluster_vectors(vectors: DataFrame, k: int = 40, rounds: int = 5, seed: int = 2, size: int = 64) -> DataFrame:
    """Put each vector into one of ``k`` clusters by squared Euclidean distance.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers whose
    squared distances fit into 64 bits.  Vectors without exactly ``size``
    components or with a null one take no part.  The first centroids are the
    vectors with the smallest SHA-256 of ``<seed>:<vec_id>``.  Each round assigns
    all vectors (equal distances: the smaller number) and moves every centroid to
    the rounded-down mean of its vectors; one without vectors stays.

    Returns the input rows that take part, with ``cluster``, ``distance``,
    ``centroid_sha256`` (of the final centroid's components, joined by commas),
    ``cluster_inertia`` and ``inertia`` (distances summed over the cluster and
    over all), which replace columns of these names.  Fewer than ``k`` vectors
    give fewer clusters; repeated rows count as often as they occur; an empty
    table gives an empty result.
    """
    spark = vectors.sparkSession
    vectors = vectors.drop("cluster", "distance", "centroid_sha256", "cluster_inertia", "inertia")
    vectors = materialize(
        vectors.withColumn("vector", F.col("vector").cast("array<bigint>"))
        .where(F.expr(f"size(vector) = {size} and forall(vector, x -> x is not null)")), "vectors")
    key = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("vec_id").cast("string")), 256)
    first = vectors.orderBy(key, "vector").select("vector").limit(k).collect()
    centroids = np.array([r.vector for r in first], np.int64).reshape(len(first), size)
    for _ in range(rounds if len(first) else 0):
        moved = (vectors.select("vector").mapInArrow(_sums(centroids), "cluster bigint, dim bigint, total bigint, n bigint")
                 .groupBy("cluster", "dim").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).toArrow())
        cluster, dim, total, n = (c.to_numpy() for c in moved.columns)
        centroids = centroids.copy()
        centroids[cluster, dim] = total // n
    hashes = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    schema = T.StructType([*vectors.schema.fields, T.StructField("cluster", T.IntegerType()),
                           T.StructField("distance", T.LongType()), T.StructField("centroid_sha256", T.StringType())])
    assigned = materialize(vectors.mapInArrow(_assign(centroids, hashes), schema), "assigned-vectors")
    sums = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).collect()
    # One row for each centroid at most.
    by_cluster = spark.createDataFrame([(r.cluster, r.cluster_inertia, sum(s.cluster_inertia for s in sums))
                                        for r in sums], "cluster int, cluster_inertia bigint, inertia bigint")
    return assigned.join(F.broadcast(by_cluster), "cluster").select(
        *vectors.columns, "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def clustered_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding (components in 1/256) with its cluster of 40 after 5 rounds."""
    finite = "forall(embedding, x -> x is not null and abs(x) < double('inf') and not isnan(x))"
    vectors = (tables.load(spark, folder, "embeddings").where(finite)
               .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector")))
    return cluster_vectors(vectors).drop("vector")
