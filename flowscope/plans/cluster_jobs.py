"""Clustering jobs: standardised trace features, k-means and trace records.

The feature table is written once per job under the shared checkpoint
folder and reused by every later step (fitting, centres, assignment), so
the spectrum is computed once.  Jobs described as using *fixed centres*
take the scaled vectors of the 8 active traces with the smallest trace ids
as centres 0-7: a repeatable stand-in for trained centres.
"""

from __future__ import annotations

import logging
import time
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowscope.operators import clustering as C
from flowscope.operators.flows import clean_flows, dead_letters, first_arrivals, parse_flows
from flowscope.operators.traces import TRACE_FEATURES, pair_flows, trace_features, trace_id
from flowscope.plans.common import flow_lines, trace_input
from flowscope.session import materialize, work_path
from flowscope.sources.topics import as_binary_messages, publish, record_messages

log = logging.getLogger(__name__)

FEATURE_COLUMNS = ["trace_id", "src_ip", "dest_ip", *TRACE_FEATURES, "flows_count"]
#: Run time used for the trace-record example job (2024-03-15 00:00 UTC).
EXAMPLE_RUN_TIME = 1710460800000


def feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Trace features of every pair, written once and read back."""
    feats = trace_features(trace_input(spark, folder)).withColumn("trace_id", trace_id())
    return materialize(feats.select(*FEATURE_COLUMNS), "trace-features")


def fixed_center_model(spark: SparkSession, folder: str):
    """Features, their scaled form and the fixed-centre model."""
    feats = feature_table(spark, folder)
    scaler = C.fit_scaler(feats)
    scaled = C.standardize(feats, scaler)
    centers = C.centers_of(C.smallest_id_centers(scaled))
    return feats, scaled, C.ClusterModel(scaler, centers)


def vectorized_traces(spark: SparkSession, folder: str) -> DataFrame:
    """Each trace's feature vector: upload, download, mean gap, frequency."""
    feats = trace_features(trace_input(spark, folder)).withColumn("trace_id", trace_id())
    return C.vectorize(feats).select("trace_id", "features")


def standardized_traces(spark: SparkSession, folder: str) -> DataFrame:
    """Each trace's features scaled to mean 0 and deviation 1 over all traces."""
    feats = feature_table(spark, folder)
    return C.standardize(feats, C.fit_scaler(feats)).select("trace_id", *C.SCALED_NAMES)


def trained_centers(spark: SparkSession, folder: str, k: int = 8, max_iter: int = 20,
                    seed: int = 1) -> DataFrame:
    """Centres of k-means fitted on the standardised features, by feature
    name in scaled and original units."""
    feats = feature_table(spark, folder)
    scaler = C.fit_scaler(feats)
    centers, _ = C.train_kmeans(C.standardize(feats, scaler), k, max_iter, seed)
    return C.center_table(C.centers_frame(spark, centers), scaler)


def compared_cluster_counts(spark: SparkSession, folder: str, counts: Sequence[int] = range(2, 13),
                            max_iter: int = 20, seed: int | None = 1, path: str | None = None) -> DataFrame:
    """Clusterings of all traces for a range of cluster counts, with how well
    each fits.  The one with the greatest silhouette (ties to fewer clusters)
    is marked, and its centres are saved together with the scaler."""
    feats = feature_table(spark, folder)
    scaler = C.fit_scaler(feats)
    points = C.weighted_points(C.standardize(feats, scaler)).persist()
    fits = []
    for k in counts:
        centers, _ = C.train_kmeans(points, k, max_iter, seed)
        model = C.ClusterModel(scaler, centers)
        fits.append((k, *C.clustering_fit(model.assign(points, scaled=True)), model))
    points.unpersist()
    best = max(fits, key=lambda fit: (float("-inf") if fit[2] is None else fit[2], -fit[0]))
    log.info("best model, with %s clusters, saved at %s", best[0],
             best[3].save(spark, path or work_path(spark, "best-trace-model")))
    return spark.createDataFrame([(k, cost, fit, k == best[0]) for k, cost, fit, _ in fits],
                                 "k INT, cost DOUBLE, silhouette DOUBLE, is_best BOOLEAN")


def fixed_center_table(spark: SparkSession, folder: str) -> DataFrame:
    """The fixed centres by feature name, in scaled and original units."""
    feats = feature_table(spark, folder)
    scaler = C.fit_scaler(feats)
    return C.center_table(C.smallest_id_centers(C.standardize(feats, scaler)), scaler)


def fixed_assignments(spark: SparkSession, folder: str) -> DataFrame:
    """Each trace's nearest fixed centre and squared distance to it."""
    _, scaled, model = fixed_center_model(spark, folder)
    return model.assign(scaled, scaled=True).select("trace_id", "centroid_id", "distance")


def fixed_clustering_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of squared distances of all traces to their nearest fixed centre."""
    _, scaled, model = fixed_center_model(spark, folder)
    return C.clustering_cost(model.assign(scaled, scaled=True))


def reloaded_assignments(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Save the fixed-centre model, load it back and assign every trace."""
    feats, _, model = fixed_center_model(spark, folder)
    saved = model.save(spark, path or work_path(spark, "trace-model"))
    loaded = C.ClusterModel.load(spark, saved)
    return (loaded.assign(feats).select("trace_id", "centroid_id")
            .withColumn("path", F.lit(saved)))


def clustered_traces(spark: SparkSession, folder: str) -> DataFrame:
    """Trace features with their fixed-centre cluster number."""
    feats, scaled, model = fixed_center_model(spark, folder)
    assigned = model.assign(scaled, scaled=True)
    return C.attach_clusters(feats, assigned).select(*FEATURE_COLUMNS, "centroid_id")


def trace_record_rows(spark: SparkSession, folder: str,
                      run_time: int = EXAMPLE_RUN_TIME) -> DataFrame:
    """Clustered traces shaped as trace records."""
    return C.trace_records(clustered_traces(spark, folder), C.TRACE_INDEX, run_time)


def cluster_traces(lines: DataFrame, model_path: str, events_root: str, k: int = 8,
                   max_iter: int = 20, seed: int | None = None,
                   errors_root: str | None = None, run_time: int | None = None) -> DataFrame:
    """The flagship job: raw flow lines to clustered trace records.

    Bad lines are set aside on the error topic; the feature table is
    written once; the scaler and k-means centres are saved together under
    ``<model_path>_<epoch ms>``; centres and the clustering cost are logged;
    trace records are published keyed by record id to the events topic and
    returned.
    """
    spark = lines.sparkSession
    run_time = int(time.time() * 1000) if run_time is None else run_time
    if errors_root:
        rejects = dead_letters(parse_flows(lines)).select(
            F.lit(None).cast("string").alias("key"), F.col("error_json").alias("value"))
        publish(as_binary_messages(rejects), "binetflow_errors", errors_root)
    flows = pair_flows(clean_flows(parse_flows(first_arrivals(
        lines.select("msg_offset", "value")))))
    feats = materialize(trace_features(flows).withColumn("trace_id", trace_id())
                        .select(*FEATURE_COLUMNS), "trace-features")
    scaler = C.fit_scaler(feats)
    scaled = C.standardize(feats, scaler)
    centers, _ = C.train_kmeans(scaled, k, max_iter, seed)
    model = C.ClusterModel(scaler, centers)
    saved = model.save(spark, model_path)
    for row in C.center_table(C.centers_frame(spark, centers), scaler).collect():
        log.info("centre %s %s scaled=%s original=%s", row.center_id, row.feature,
                 row.scaled, row.original)
    assigned = model.assign(scaled, scaled=True)
    cost = C.clustering_cost(assigned).first()
    log.info("model %s: clustering cost %s over %s traces", saved, cost.cost, cost.n_traces)
    records = C.trace_records(assigned.select(*FEATURE_COLUMNS, "centroid_id"),
                              C.TRACE_INDEX, run_time)
    publish(as_binary_messages(record_messages(records, drop=())), "binetflow_events",
            events_root)
    return records


def clustered_trace_records(spark: SparkSession, folder: str, k: int = 8,
                            max_iter: int = 20) -> DataFrame:
    """Flow lines of a folder through the flagship clustering job."""
    root = work_path(spark, "cluster-run")
    return cluster_traces(flow_lines(spark, folder), f"{root}/model", f"{root}/topics",
                          k=k, max_iter=max_iter, seed=1, errors_root=f"{root}/topics")
