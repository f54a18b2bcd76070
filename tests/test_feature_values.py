"""Values of trace records, clusters and models on small hand-made traces, so
that two swapped columns or features are noticed."""

import pytest
from pyspark.sql import functions as F

from flowscope.operators import clustering as C
from flowscope.operators import traces as T
from flowscope.operators.investigate import cluster_distribution, suspect_host_traces
from flowscope.plans import family_jobs as FJ

FEATURES = "avg_uploaded_bytes DOUBLE, avg_downloaded_bytes DOUBLE, avg_time_between_two_flows DOUBLE, " \
           "most_significant_frequency DOUBLE, flows_count BIGINT"
HOSTS = "host_ip STRING, capture_id INT, role STRING, host_label STRING, note STRING"


@pytest.fixture(scope="module")
def traces(spark):
    rows = [("a_x", "a", "x", 1.0, 20.0, 300.0, 0.4, 7), ("b_x", "b", "x", 5.0, 60.0, 700.0, 0.8, 9),
            ("c_x", "c", "x", 0.0, 0.0, 0.0, 0.0, 0)]
    return spark.createDataFrame(rows, f"trace_id STRING, src_ip STRING, dest_ip STRING, {FEATURES}")


def test_vectors_keep_the_feature_order(traces):
    assert {r.trace_id: r.features for r in C.vectorize(traces).collect()} == {
        "a_x": [1.0, 20.0, 300.0, 0.4], "b_x": [5.0, 60.0, 700.0, 0.8], "c_x": [0.0] * 4}


def test_trace_records_take_cluster_and_features_of_their_trace(spark, traces):
    clusters = spark.createDataFrame([("b_x", 4), ("a_x", 2), ("none", 1)], "trace_id STRING, centroid_id INT")
    joined = C.attach_clusters(traces, clusters)
    assert {r.trace_id: (r.centroid_id, r.flows_count) for r in joined.collect()} == {"a_x": (2, 7), "b_x": (4, 9)}
    records = {r.record_id: r.asDict() for r in C.trace_records(joined, "lab", 99).collect()}
    assert records["a_x"] == {
        "record_id": "a_x", "record_type": "botsearch_trace", "record_time": 99, "search_index": "lab", "centroid_id": 2,
        "src_ip": "a", "dest_ip": "x", "avg_uploaded_bytes": 1.0, "avg_downloaded_bytes": 20.0,
        "avg_time_between_two_flows": 300.0, "most_significant_frequency": 0.4, "flows_count": 7}
    assert records["b_x"]["avg_uploaded_bytes"] == 5.0


def test_active_traces_drop_placeholders(traces):
    assert {r.trace_id for r in T.active_traces(traces).collect()} == {"a_x", "b_x"}


def test_centres_in_original_units(spark):
    scaler = C.Scaler(T.TRACE_FEATURES, [10.0, 20.0, 30.0, 40.0], [1.0, 2.0, 3.0, 0.0])
    table = C.center_table(C.centers_frame(spark, [[1.0, 1.0, 1.0, 1.0], [0.0, -2.0, 0.5, 0.0]]), scaler)
    assert {(r.center_id, r.feature): (r.scaled, r.original) for r in table.collect()} == {
        (0, "avg_uploaded_bytes"): (1.0, 11.0), (0, "avg_downloaded_bytes"): (1.0, 22.0),
        (0, "avg_time_between_two_flows"): (1.0, 33.0), (0, "most_significant_frequency"): (1.0, 40.0),
        (1, "avg_uploaded_bytes"): (0.0, 10.0), (1, "avg_downloaded_bytes"): (-2.0, 16.0),
        (1, "avg_time_between_two_flows"): (0.5, 31.5), (1, "most_significant_frequency"): (0.0, 40.0)}


def test_suspects_are_compared_with_all_others(spark, traces):
    hosts = spark.createDataFrame([(" a ", 1, "infected", "", ""), ("a", 2, "infected", "", ""), ("b", 1, "normal", "", "")], HOSTS)
    rows = [("a", 1), ("a", 1), ("a", 1), ("a", 3), ("b", 1), ("c", 3)]
    shares = cluster_distribution(spark.createDataFrame(rows, "src_ip STRING, centroid_id INT"), hosts)
    assert {(r.is_suspect, r.centroid_id): (r.n, r.share) for r in shares.collect()} == {
        (True, 1): (3, 0.75), (True, 3): (1, 0.25), (False, 1): (1, 0.5), (False, 3): (1, 0.5)}
    assert [(r.trace_id, r.n_captures) for r in suspect_host_traces(traces, hosts).collect()] == [("a_x", 2)]


def test_service_traces_have_their_own_sizes_and_durations(spark):
    flows = [("a", "x", port, 1_000 * i, 10 * i, 100 * i, float(i + add)) for port, add in ((None, 0), ("80", 5))
             for i in range(6)] + [("a", "x", "81", 5, 1, 1, 1.0)]
    df = spark.createDataFrame(flows, "src_ip STRING, dest_ip STRING, dest_port STRING, record_time BIGINT, "
                                      "bytes_in BIGINT, bytes_out BIGINT, duration DOUBLE")
    got = {r.dest_port: (r.avg_uploaded_bytes, r.avg_downloaded_bytes, r.avg_time_between_two_flows, r.avg_duration, r.flows_count)
           for r in T.trace_features(df, T.SERVICE_KEYS, with_duration=True).collect()}
    assert got == {None: (25.0, 250.0, 1000.0, 2.5, 6), "80": (25.0, 250.0, 1000.0, 7.5, 6), "81": (0.0, 0.0, 0.0, 0.0, 0)}


def test_only_pure_botnet_traces_of_training_captures_train_a_family(spark):
    # Made-up labels: each port is one trace with its flows' label, capture and family.
    cases = {"1": [("From-Botnet-V1-A", 1, "Zed")] * 2, "2": [("From-Botnet-V1-A", 1, "Zed"), ("Background", 1, "Zed")],
             "3": [("From-Botnet-V5-A", 5, "Zed")], "4": [("From-Botnet-V1-A", 1, "Zed"), ("From-Botnet-V2-A", 2, "Yak")],
             "5": [("From-Botnet-V1-A", 1, None)], "6": [("To-Botnet-V1-A", 1, "Zed")],
             "7": [("Background", 5, "Yak"), ("From-Botnet-V1-A", 1, "Zed")]}
    flows = [("a", "x", port, t, t, *f) for port, group in cases.items() for t, f in enumerate(group)]
    facts = FJ._group_facts(spark.createDataFrame(flows, "src_ip STRING, dest_ip STRING, dest_port STRING, record_time BIGINT, "
                                                  "msg_offset BIGINT, label STRING, capture_id INT, malware_family STRING"))
    assert {(r.dest_port, r.family) for r in FJ._training(facts).collect()} == {("1", "Zed")}
    assert {r.dest_port for r in FJ._candidates(facts).select(F.col("dest_port")).collect()} == {"3", "7"}
