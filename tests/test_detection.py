"""Family detection reports and the choice of a cluster count, on small
hand-made tables."""

import pytest

from flowscope.operators.clustering import ClusterModel, Scaler, clustering_fit
from flowscope.operators.families import detect_families
from flowscope.plans import cluster_jobs, family_jobs
from flowscope.session import materialize
from tests.support import data_dir


def test_best_family_has_most_matches_then_first_name(spark):
    model = spark.createDataFrame(
        [(fam, f, 0, lo, hi, lo, 1) for fam, n in (("b", 2), ("a", 2), ("c", 3)) for f, lo, hi in
         [("x", 1.0, 2.0), ("y", 10.0, 20.0), ("z", 5.0, 5.0)][:n]],
        "family STRING, feature STRING, cluster INT, low DOUBLE, high DOUBLE, mean DOUBLE, n BIGINT")
    traces = spark.createDataFrame([("p", 1.5, 12.0, 5.0), ("q", 1.5, 12.0, 6.0), ("r", 1.5, 99.0, 5.5)],
                                   "id STRING, x DOUBLE, y DOUBLE, z DOUBLE")
    found = detect_families(traces, model, ["id"], 2, ["x", "y", "z"]).collect()
    assert {tuple(r) for r in found} == {("p", "c", 3), ("q", "a", 2)}


def test_host_summary(spark):
    flagged = spark.createDataFrame(
        [("h1", "d1", "80", "b", 5, 9), ("h1", "d1", None, "a", 3, 4), ("h1", "d2", "80", "b", 6, 7),
         ("h2", "d1", "80", "b", 1, 1), ("h2", "d3", "80", "a", 2, 2), ("h3", "d1", "1", "a", 1, 1)],
        "src_ip STRING, dest_ip STRING, dest_port STRING, family STRING, first_time BIGINT, last_time BIGINT")
    hosts = spark.createDataFrame([(" h1 ", "normal"), ("h1", "infected"), ("h2", "normal"), ("h9", "infected")],
                                  "host_ip STRING, role STRING")
    rows = {tuple(r) for r in family_jobs.summarize_hosts(flagged, hosts).collect()}
    assert rows == {("h1", "b", 3, 2, 3, 9, "infected"), ("h2", "a", 2, 2, 1, 2, "normal"), ("h3", "a", 1, 1, 1, 1, None)}


def test_detections_are_compared_with_labels(spark):
    candidates = spark.createDataFrame(
        [("a", "x", None, True, "f1"), ("b", "x", "1", True, "f1"), ("c", "x", "1", False, "f1"), ("d", "x", "1", True, None)],
        "src_ip STRING, dest_ip STRING, dest_port STRING, is_malicious BOOLEAN, first_family STRING")
    detected = spark.createDataFrame([("a", "x", None, "f1"), ("c", "x", "1", "f2")],
                                     "src_ip STRING, dest_ip STRING, dest_port STRING, family STRING")
    rows = {tuple(r) for r in family_jobs.compare_detections(candidates, detected).collect()}
    assert rows == {(True, "f1", "f1", 1, 0.5), (True, "f1", None, 1, 0.5), (False, None, "f2", 1, 1.0),
                    (True, None, None, 1, 1.0)}


def test_silhouette_equals_brute_force(spark):
    points = [(0.0, 0.0), (1.0, 0.0), (9.0, 1.0), (8.0, 0.0), (30.0, 5.0)]
    model = ClusterModel(Scaler(("x", "y"), [0, 0], [1, 1]), [[0.5, 0.0], [8.5, 0.5], [30.0, 5.0]], ("x", "y"))
    assigned = model.assign(spark.createDataFrame(points, "x DOUBLE, y DOUBLE"), scaled=True)
    cost, fit = clustering_fit(assigned, ["x", "y"])

    groups = [points[:2], points[2:4], points[4:]]

    def mean_distance(p, group, n):
        return sum((p[0] - q[0]) ** 2 + (p[1] - q[1]) ** 2 for q in group) / n

    each = []
    for g in groups:
        for p in g:
            near = min(mean_distance(p, o, len(o)) for o in groups if o is not g)
            own = mean_distance(p, g, max(len(g) - 1, 1))
            each.append((near - own) / max(near, own) if len(g) > 1 else 0.0)
    assert fit == pytest.approx(sum(each) / len(each)) and cost == pytest.approx(0.5 + 1.0)
    assert clustering_fit(assigned.where("centroid_id = 0"), ["x", "y"])[1] is None


def test_best_cluster_count_is_saved(spark, tmp_path):
    out = cluster_jobs.compared_cluster_counts(spark, data_dir("sf0.001"), range(2, 5), path=str(tmp_path / "model"))
    rows = out.collect()
    best = [r for r in rows if r.is_best]
    assert len(best) == 1 and best[0].silhouette == max(r.silhouette for r in rows)
    saved, = tmp_path.glob("model_*")
    assert len(ClusterModel.load(spark, str(saved)).centers) == best[0].k


def test_service_table_parses_the_flows_once(spark, monkeypatch):
    read = {}

    def recorded(df, label):
        read[label] = [f for f in df.inputFiles() if "flow_lines" in f]
        return materialize(df, label)
    monkeypatch.setattr(family_jobs, "materialize", recorded)
    family_jobs.service_table(spark, data_dir("sf0.001"))
    assert read["service-traces"] == [] and read["service-flows"]


def test_facts_of_service_traces_take_one_shuffle(spark):
    # Made-up flows: one trace of a single family, one of two and one of none.
    rows = [("a", "x", "80", 1, 10, "From-Botnet-V1", 1, "neris"), ("a", "x", "80", 2, 20, "From-Botnet-V1", 2, "neris"),
            ("b", "x", None, 3, 30, "From-Botnet-V1", 1, "neris"), ("b", "x", None, 4, 40, "From-Botnet-V1", 2, "rbot"),
            ("c", "x", "80", 5, 50, "From-Botnet-V1", None, None)]
    flows = spark.createDataFrame(rows, "src_ip STRING, dest_ip STRING, dest_port STRING, msg_offset BIGINT, "
                                        "record_time BIGINT, label STRING, capture_id INT, malware_family STRING")
    facts = family_jobs._group_facts(flows)
    assert facts._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert [(r.src_ip, r.family) for r in family_jobs._training(facts).collect()] == [("a", "neris")]
