"""Standardising trace features and clustering them with k-means.

The model is small by construction - one mean and one deviation per
feature and ``k`` centres - so it is fitted with one aggregate (or Spark
ML's distributed k-means) and then applied as plain column expressions:
assigning a trace to its nearest centre is a projection, not a join.
"""

from __future__ import annotations

import json
import logging
import time
from dataclasses import dataclass, field
from functools import reduce
from operator import add
from typing import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowscope.operators.traces import TRACE_FEATURES

log = logging.getLogger(__name__)

#: Names of the standardised features, in vector order.
SCALED_NAMES = ("z_uploaded", "z_downloaded", "z_gap", "z_frequency")
#: Record type and index of published trace records.
TRACE_RECORD_TYPE = "botsearch_trace"
TRACE_INDEX = "ctu-13"


def vectorize(traces: DataFrame, features: Sequence[str] = TRACE_FEATURES,
              out: str = "features") -> DataFrame:
    """Add the feature vector as ``array<double>`` (a null feature is 0)."""
    return traces.withColumn(
        out, F.array(*[F.coalesce(F.col(f).cast("double"), F.lit(0.0)) for f in features]))


@dataclass
class Scaler:
    """Per-feature mean and sample standard deviation."""
    features: tuple[str, ...]
    means: list[float]
    stds: list[float]

    def scaled(self, i: int, value: Column) -> Column:
        """``(x - mean) / std``; a feature with no spread gives 0."""
        std = self.stds[i]
        if not std or std != std:
            return F.lit(0.0)
        return (value - F.lit(self.means[i])) / F.lit(std)

    def original(self, i: int, value: Column) -> Column:
        return value * F.lit(self.stds[i] or 0.0) + F.lit(self.means[i])


def fit_scaler(traces: DataFrame, features: Sequence[str] = TRACE_FEATURES) -> Scaler:
    """Fit means and sample deviations in one distributed aggregate."""
    vals = [F.coalesce(F.col(f).cast("double"), F.lit(0.0)) for f in features]
    aggs = [F.avg(v).alias(f"m{i}") for i, v in enumerate(vals)] + \
           [F.stddev_samp(v).alias(f"s{i}") for i, v in enumerate(vals)]
    row = traces.agg(*aggs).first()
    n = len(features)
    return Scaler(tuple(features), [row[f"m{i}"] for i in range(n)],
                  [row[f"s{i}"] for i in range(n)])


def standardize(traces: DataFrame, scaler: Scaler,
                names: Sequence[str] = SCALED_NAMES) -> DataFrame:
    """Add one standardised column per feature."""
    cols = {name: scaler.scaled(i, F.coalesce(F.col(f).cast("double"), F.lit(0.0)))
            for i, (f, name) in enumerate(zip(scaler.features, names))}
    return traces.withColumns(cols)


def nearest_center(centers: Sequence[Sequence[float]],
                   names: Sequence[str] = SCALED_NAMES) -> Column:
    """A struct (distance, id) of the nearest centre in squared Euclidean
    distance, ties going to the lower centre number."""
    cands = []
    for j, center in enumerate(centers):
        dist = None
        for name, c in zip(names, center):
            term = (F.col(name) - F.lit(float(c))) * (F.col(name) - F.lit(float(c)))
            dist = term if dist is None else dist + term
        cands.append(F.struct(dist.alias("distance"), F.lit(j).alias("centroid_id")))
    return F.array_min(F.array(*cands))


@dataclass
class ClusterModel:
    """A scaler and cluster centres (in scaled units)."""
    scaler: Scaler
    centers: list[list[float]]
    names: tuple[str, ...] = field(default=SCALED_NAMES)

    def assign(self, traces: DataFrame, scaled: bool = False) -> DataFrame:
        """Add ``centroid_id`` and ``distance`` (squared, scaled units)."""
        df = traces if scaled else standardize(traces, self.scaler, self.names)
        best = nearest_center(self.centers, self.names)
        return (df.withColumn("_best", best)
                .withColumn("centroid_id", F.col("_best.centroid_id").cast("int"))
                .withColumn("distance", F.col("_best.distance"))
                .drop("_best"))

    def to_rows(self) -> list[dict]:
        rows = [{"kind": "scaler", "index": i, "feature": f, "mean": m, "std": s,
                 "values": None}
                for i, (f, m, s) in enumerate(zip(self.scaler.features, self.scaler.means,
                                                  self.scaler.stds))]
        rows += [{"kind": "center", "index": j, "feature": None, "mean": None, "std": None,
                  "values": [float(v) for v in c]} for j, c in enumerate(self.centers)]
        return rows

    def save(self, spark: SparkSession, path: str, stamp_ms: int | None = None) -> str:
        """Save scaler and centres together under ``<path>_<epoch ms>``.

        Any write failure raises; the saved copy is read back and compared.
        """
        stamp_ms = int(time.time() * 1000) if stamp_ms is None else stamp_ms
        target = f"{path}_{stamp_ms}"
        rows = [json.dumps(r) for r in self.to_rows()]
        (spark.createDataFrame([(r,) for r in rows], "value STRING")
         .coalesce(1).write.mode("errorifexists").text(target))
        if ClusterModel.load(spark, target) != self:
            raise IOError(f"model saved at {target} does not read back unchanged")
        return target

    @staticmethod
    def load(spark: SparkSession, path: str) -> "ClusterModel":
        """Load a model saved with ``save``."""
        rows = [json.loads(r.value) for r in spark.read.text(path).collect()]
        sc = sorted((r for r in rows if r["kind"] == "scaler"), key=lambda r: r["index"])
        ce = sorted((r for r in rows if r["kind"] == "center"), key=lambda r: r["index"])
        if not sc or not ce:
            raise IOError(f"no model found at {path}")
        scaler = Scaler(tuple(r["feature"] for r in sc), [r["mean"] for r in sc],
                        [r["std"] for r in sc])
        return ClusterModel(scaler, [list(r["values"]) for r in ce])

    @staticmethod
    def newest(spark: SparkSession, path: str) -> "ClusterModel":
        """Load the model last saved under ``path``."""
        stamp = F.regexp_extract("_metadata.file_path", r"_([0-9]+)/[^/]*$", 1).try_cast("bigint")
        newest = spark.read.text(f"{path}_*").agg(F.max(stamp)).first()[0]
        if newest is None:
            raise IOError(f"no model saved under {path}")
        return ClusterModel.load(spark, f"{path}_{newest}")


def smallest_id_centers(scaled: DataFrame, k: int = 8, id_col: str = "trace_id",
                        names: Sequence[str] = SCALED_NAMES) -> DataFrame:
    """The scaled vectors of the ``k`` active traces with the smallest ids,
    numbered 0..k-1 in id order (a repeatable set of starting centres)."""
    top = scaled.where(F.col("flows_count") > 0).orderBy(id_col).limit(k)
    return top.select(
        (F.row_number().over(Window.orderBy(id_col)) - 1).cast("int").alias("center_id"),
        *names)


def centers_of(centers: DataFrame, names: Sequence[str] = SCALED_NAMES) -> list[list[float]]:
    """Collect a (small) centre table into lists, in centre order."""
    rows = centers.orderBy("center_id").collect()
    return [[float(r[n]) for n in names] for r in rows]


def weighted_points(scaled: DataFrame, names: Sequence[str] = SCALED_NAMES) -> DataFrame:
    """Traces with equal features as one point, whose ``weight`` is their number.

    All traces without features are equal, and they are usually the most.  Points
    are sorted, so that a seed gives the same clusters again.
    """
    return (scaled.groupBy(*names).agg(F.count(F.lit(1)).cast("double").alias("weight"))
            .sortWithinPartitions(*names))


def train_kmeans(scaled: DataFrame, k: int = 8, max_iter: int = 20, seed: int | None = 1,
                 names: Sequence[str] = SCALED_NAMES):
    """Fit k-means on the scaled columns, or on ``weighted_points`` of them, with
    Spark ML; returns the centres and the fitted Spark model."""
    points = scaled if "weight" in scaled.columns else weighted_points(scaled, names)
    vec = VectorAssembler(inputCols=list(names), outputCol="_vec").transform(points)
    km = KMeans(k=k, maxIter=max_iter, featuresCol="_vec", predictionCol="_pred", weightCol="weight")
    if seed is not None:
        km = km.setSeed(seed)
    model = km.fit(vec)
    return [[float(v) for v in c] for c in model.clusterCenters()], model


def center_table(centers: DataFrame, scaler: Scaler,
                 names: Sequence[str] = SCALED_NAMES) -> DataFrame:
    """One row per centre and feature, in scaled and original units."""
    long = centers.select(
        "center_id",
        F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.lit(i).alias("_i"),
                                     F.col(n).alias("scaled"))
                            for i, (f, n) in enumerate(zip(scaler.features, names))]))
        .alias("_f")).select("center_id", "_f.*")
    original = None
    for i in range(len(names)):
        expr = scaler.original(i, F.col("scaled"))
        original = (F.when(F.col("_i") == i, expr) if original is None
                    else original.when(F.col("_i") == i, expr))
    return long.withColumn("original", original).drop("_i")


def centers_frame(spark: SparkSession, centers: Sequence[Sequence[float]],
                  names: Sequence[str] = SCALED_NAMES) -> DataFrame:
    """A centre table from a fitted model's (k) centres."""
    rows = [(j, *[float(v) for v in c]) for j, c in enumerate(centers)]
    return spark.createDataFrame(rows, ["center_id", *names])


def clustering_cost(assigned: DataFrame) -> DataFrame:
    """Within-set sum of squared distances, and the number of rows summed."""
    return assigned.agg(F.sum("distance").alias("cost"),
                        F.count(F.lit(1)).alias("n_traces"))


def clustering_fit(assigned: DataFrame, names: Sequence[str] = SCALED_NAMES) -> tuple[float, float | None]:
    """Cost and mean silhouette (squared Euclidean) of assigned traces or weighted
    points; the silhouette is None if all traces are in one cluster.

    A point's mean distance to a cluster follows from the cluster's size and sums,
    so points are never compared with each other.
    """
    weight = F.col("weight") if "weight" in assigned.columns else F.lit(1.0)
    square = reduce(add, [F.col(n) * F.col(n) for n in names])
    clusters = assigned.groupBy("centroid_id").agg(
        F.sum(weight).alias("n"), F.sum(weight * F.col("distance")).alias("cost"), F.sum(weight * square).alias("square"),
        *[F.sum(weight * F.col(name)).alias(f"sum_{name}") for name in names]).collect()
    cost = sum(c.cost for c in clusters) if clusters else None
    if len(clusters) < 2:
        return cost, None
    far = {c.centroid_id: F.greatest(F.lit(0.0), reduce(add, [
        F.col(name) * F.lit(-2 * c[f"sum_{name}"] / c.n) for name in names], square + F.lit(c.square / c.n)))
        for c in clusters}
    own, other = F.lit(None).cast("double"), F.lit(None).cast("double")
    for c in clusters:
        here = F.col("centroid_id") == c.centroid_id
        # A trace does not count among its own neighbours; one alone has none.
        own = F.when(here, far[c.centroid_id] * F.lit(c.n / (c.n - 1) if c.n > 1 else None).cast("double")).otherwise(own)
        other = F.when(here, F.array_min(F.array(*[d for i, d in far.items() if i != c.centroid_id]))).otherwise(other)
    fit = (F.when(F.col("_own") < F.col("_other"), 1 - F.col("_own") / F.col("_other"))
           .when(F.col("_own") > F.col("_other"), F.col("_other") / F.col("_own") - 1).otherwise(0.0))
    row = (assigned.select(weight.alias("_weight"), own.alias("_own"), other.alias("_other"))
           .agg((F.sum(F.col("_weight") * fit) / F.sum("_weight")).alias("fit")).first())
    return cost, row.fit


def attach_clusters(traces: DataFrame, assignments: DataFrame, key: str = "trace_id") -> DataFrame:
    """One-to-one inner join of cluster numbers onto traces."""
    return traces.join(assignments.select(key, "centroid_id"), key, "inner")


def compare_runs(assignments: DataFrame) -> DataFrame:
    """How traces move between clusters from each run to the next.

    ``assignments`` has one row per ``run_time`` and ``record_id`` with its
    ``centroid_id``.  Per run but the first, the traces are counted by the cluster
    they were in before and the one they are in now, null where they are missing.
    ``share`` is relative to all that were in the same cluster before.
    """
    # One row per run; there are few.
    times = assignments.select("run_time").distinct()
    runs = times.withColumn("next_run", F.lead("run_time").over(Window.orderBy("run_time")))
    first = times.agg(F.min("run_time").alias("first_run"))
    none = F.lit(None).cast("int")
    now = assignments.select("run_time", "record_id", none.alias("from_centroid"), F.col("centroid_id").alias("to_centroid"))
    later = (assignments.join(runs, "run_time").where("next_run is not null")
             .select("next_run", "record_id", "centroid_id", none))
    moves = (now.join(F.broadcast(first), F.col("run_time") > F.col("first_run")).drop("first_run").union(later)
             .groupBy("run_time", "record_id").agg(F.max("from_centroid").alias("from_centroid"),
                                                   F.max("to_centroid").alias("to_centroid"))
             .groupBy("run_time", "from_centroid", "to_centroid").agg(F.count(F.lit(1)).alias("n")))
    side = Window.partitionBy("run_time", "from_centroid")
    return moves.withColumn("share", F.col("n") / F.sum("n").over(side))


def trace_records(clustered: DataFrame, index: str = TRACE_INDEX,
                  run_time: int | None = None) -> DataFrame:
    """Shape clustered traces as trace records for publishing and indexing."""
    run_time = int(time.time() * 1000) if run_time is None else run_time
    return clustered.select(
        F.col("trace_id").alias("record_id"),
        F.lit(TRACE_RECORD_TYPE).alias("record_type"),
        F.lit(run_time).cast("bigint").alias("record_time"),
        F.lit(index).alias("search_index"),
        F.col("centroid_id").cast("int").alias("centroid_id"),
        "src_ip", "dest_ip", *TRACE_FEATURES, "flows_count")
