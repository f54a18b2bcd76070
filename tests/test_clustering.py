"""Standardising and clustering: invariants checked by direct computation."""

import numpy as np
import pytest

from flowscope.operators import clustering as C
from flowscope.plans import cluster_jobs as CJ
from tests.support import data_dir


@pytest.fixture(scope="module")
def model_parts(spark):
    return CJ.fixed_center_model(spark, data_dir("sf0.001"))


def test_standardized_columns_have_mean_zero_and_unit_deviation(model_parts):
    _, scaled, _ = model_parts
    z = np.array([[r[n] for n in C.SCALED_NAMES] for r in scaled.collect()])
    for col in z.T:
        assert abs(col.mean()) < 1e-9
        assert col.std(ddof=1) == pytest.approx(1.0) or np.allclose(col, 0)


def test_each_trace_gets_its_nearest_centre(model_parts):
    _, scaled, model = model_parts
    rows = model.assign(scaled, scaled=True).collect()
    centers = np.array(model.centers)
    for r in rows:
        z = np.array([r[n] for n in C.SCALED_NAMES])
        d = ((centers - z) ** 2).sum(axis=1)
        assert r.centroid_id == int(np.argmin(d))
        assert r.distance == pytest.approx(d.min())
    cost = C.clustering_cost(model.assign(scaled, scaled=True)).first()
    assert cost.cost == pytest.approx(sum(r.distance for r in rows))
    assert cost.n_traces == len(rows)


def test_fixed_centres_are_smallest_active_ids(model_parts, spark):
    feats, scaled, model = model_parts
    ids = sorted(r.trace_id for r in feats.where("flows_count > 0").collect())[:8]
    by_id = {r.trace_id: [r[n] for n in C.SCALED_NAMES] for r in scaled.collect()}
    assert model.centers == [by_id[i] for i in ids]


def test_saved_model_loads_unchanged(model_parts, spark, tmp_path):
    feats, _, model = model_parts
    path = model.save(spark, str(tmp_path / "model"), stamp_ms=123)
    assert path.endswith("_123")
    loaded = C.ClusterModel.load(spark, path)
    assert loaded == model
    a = sorted(map(tuple, model.assign(feats).select("trace_id", "centroid_id").collect()))
    b = sorted(map(tuple, loaded.assign(feats).select("trace_id", "centroid_id").collect()))
    assert a == b
    with pytest.raises(Exception):
        model.save(spark, str(tmp_path / "model"), stamp_ms=123)


def test_kmeans_recovers_planted_groups(spark):
    rng = np.random.default_rng(7)
    pts = np.vstack([rng.normal(c, 0.05, size=(30, 4)) for c in ([0, 0, 0, 0], [5, 5, 0, 0], [0, 5, 5, 5])])
    df = spark.createDataFrame([tuple(map(float, p)) for p in pts], list(C.SCALED_NAMES))
    centers, _ = C.train_kmeans(df, k=3, max_iter=20, seed=3)
    found = sorted(tuple(round(v) for v in c) for c in centers)
    assert found == [(0, 0, 0, 0), (0, 5, 5, 5), (5, 5, 0, 0)]


def test_flagship_job_publishes_every_trace(spark, tmp_path):
    from flowscope.plans.common import flow_lines
    from flowscope.sources.topics import read_topic
    lines = flow_lines(spark, data_dir("sf0.001"))
    out = CJ.cluster_traces(lines, str(tmp_path / "model"), str(tmp_path / "topics"), k=4,
                            max_iter=5, seed=1, run_time=42)
    rows = out.collect()
    assert len({r.record_id for r in rows}) == len(rows) > 0
    assert {r.record_time for r in rows} == {42}
    assert all(0 <= r.centroid_id < 4 for r in rows)
    published = read_topic(spark, "binetflow_events", str(tmp_path / "topics"))
    assert published.count() == len(rows)
    saved = [p for p in tmp_path.iterdir() if p.name.startswith("model_")]
    assert len(saved) == 1


def test_equal_traces_count_as_one_weighted_point(spark):
    rows = [(0.0, 0.0, 0.0, 0.0)] * 50 + [(3.0, 1.0, 0.0, 0.0), (3.0, 2.0, 0.0, 0.0), (9.0, 9.0, 9.0, 9.0)]
    traces = spark.createDataFrame(rows, list(C.SCALED_NAMES))
    points = C.weighted_points(traces)
    assert sorted(r.weight for r in points.collect()) == [1, 1, 1, 50]
    model = C.ClusterModel(None, [[0.0] * 4, [3.0, 1.5, 0.0, 0.0], [9.0] * 4])
    fits = [C.clustering_fit(model.assign(df, scaled=True)) for df in (traces, points)]
    assert fits[0] == pytest.approx(fits[1])
    assert fits[0][0] == pytest.approx(0.5)
    # By hand: 50 traces at one spot, two a distance of 1 apart, and one alone.
    expected = (50 * 1 + (1 - 1 / 10) + (1 - 1 / 13) + 0) / 53
    assert fits[0][1] == pytest.approx(expected)
