"""Trace features on hand-built traces with known answers, checked against
direct computations."""

import numpy as np
import pytest

from flowscope.operators import traces as T
from flowscope.operators.spectrum import peak_frequency

SCHEMA = "src_ip STRING, dest_ip STRING, record_time BIGINT, bytes_in BIGINT, bytes_out BIGINT, msg_offset BIGINT, duration DOUBLE, dest_port STRING"

BEACON = [60000 * i for i in range(64)]
CASES = {
    "short": ([60000 * i for i in range(5)], 0, 0.0),
    "just_enough": ([60000 * i for i in range(6)], 6, 0.0166667),
    "one_instant": ([1000] * 6, 6, 0.0),
    "exact": (BEACON, 64, 0.0166667),
    "paused": ([t + (3_600_000 if i >= 32 else 0) for i, t in enumerate(BEACON)], 64, 0.0166667),
    "jittered": ([t + (7919 * i % 6001) - 3000 for i, t in enumerate(BEACON)], 64, 0.0166262),
    "harmonic": (BEACON + [100, 3_805_000], 66, 0.1999969),
}


def _flows(spark, cases):
    rows, off = [], 0
    for name, (times, _, _) in cases.items():
        for t in times:
            rows.append(("10.0.0.1", name, t + 1_700_000_000_000, 100 + off % 3, None if off % 5 == 0 else 500, off, 0.5, "80"))
            off += 1
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def features(spark):
    return {r.dest_ip: r for r in T.trace_features(_flows(spark, CASES)).collect()}


@pytest.mark.parametrize("case", list(CASES))
def test_feature_cases(features, case):
    times, count, freq = CASES[case]
    r = features[case]
    assert r.flows_count == count
    assert r.most_significant_frequency == pytest.approx(freq, abs=5e-7)
    if count:
        assert r.avg_time_between_two_flows == pytest.approx((max(times) - min(times)) / (len(times) - 1))
    else:
        assert (r.avg_uploaded_bytes, r.avg_downloaded_bytes, r.avg_time_between_two_flows) == (0.0, 0.0, 0.0)


def _signal(times, max_points=65536):
    """Positions, length and step of the start signal, by the definition."""
    d = sorted(set(times))
    u = [t - d[0] for t in d]
    span = u[-1]
    g = min(b - a for a, b in zip(u, u[1:]))
    m1 = max_points - 1
    if 4 * span <= g * m1:
        return sorted({4 * x // g for x in u}), None, g / 4
    return sorted({x * m1 // span for x in u}), None, span / m1


def _direct_peak(pos, length, dt):
    """Strongest bin by an explicit DFT sum over the occupied positions.

    The mean-removed signal is 1 - m/L at occupied points and -m/L at the
    other first L points, so its transform is the sum over occupied points
    minus m/L times a geometric sum.
    """
    n = 1 << (length - 1).bit_length()
    k = np.arange(1, n // 2 + 1)
    w = 2 * np.pi * k / n
    occupied = np.exp(-1j * np.outer(w, np.asarray(pos))).sum(axis=1)
    ramp = (1 - np.exp(-1j * w * length)) / (1 - np.exp(-1j * w))
    power = np.abs(occupied - len(pos) / length * ramp) ** 2
    best = int(np.argmax(power >= power.max() * (1 - 1e-9))) + 1
    return 1000 * best / (n * dt)


@pytest.mark.parametrize("case", ["just_enough", "exact", "jittered", "paused", "harmonic"])
def test_spectrum_matches_direct_dft(case):
    pos, _, dt = _signal(CASES[case][0])
    length = pos[-1] + 1
    assert peak_frequency(pos, length, dt) == pytest.approx(_direct_peak(pos, length, dt), rel=1e-12)


def test_bucket_width_does_not_change_results(spark):
    flows = _flows(spark, CASES)
    a = sorted(map(tuple, T.trace_features(flows, bucket_ms=60_000).collect()))
    b = sorted(map(tuple, T.trace_features(flows.repartition(7), bucket_ms=997).collect()))
    c = sorted(map(tuple, T.trace_features(flows.coalesce(1), bucket_ms=10**12).collect()))
    assert a == b == c


def test_sequence_and_gaps(spark):
    flows = _flows(spark, {"seq": ([5, 1, 1, 9, 200_000, 70_000], 0, 0)})
    got = sorted((r.seq, r.record_time - 1_700_000_000_000, r.gap_ms)
                 for r in T.sequence_flows(flows, bucket_ms=1000).collect())
    assert got == [(1, 1, None), (2, 1, 0), (3, 5, 4), (4, 9, 4), (5, 70_000, 69_991),
                   (6, 200_000, 130_000)]


def test_null_port_is_its_own_group(spark):
    rows = [("a", "b", 1000 * i, 1, 1, i, 1.0, None if i % 2 else "53") for i in range(14)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.dest_port: r.flows_count
           for r in T.trace_features(df, keys=T.SERVICE_KEYS, with_duration=True).collect()}
    assert got == {None: 7, "53": 7}


def test_assemble_traces_keeps_every_flow(spark):
    flows = _flows(spark, {"x": ([3, 1, 2, 2], 0, 0)})
    r = T.assemble_traces(flows).first()
    assert r.n_flows == 4
    assert [f.record_time - 1_700_000_000_000 for f in r.flows] == [1, 2, 2, 3]


def test_hot_pair_holding_most_rows(spark):
    """One pair holds ~97% of 310,000 flows (made-up timings with repeats)."""
    from pyspark.sql import functions as F
    hot = (spark.range(300_000)
           .select(F.lit("10.9.9.9").alias("src_ip"), F.lit("10.0.0.53").alias("dest_ip"),
                   (F.lit(1_700_000_000_000) + (F.col("id") * 7919) % 86_400_000).alias("record_time"),
                   (F.col("id") % 1000).alias("bytes_in"), F.lit(60).cast("bigint").alias("bytes_out"),
                   F.col("id").alias("msg_offset"), F.lit(0.1).alias("duration"),
                   F.lit("53").alias("dest_port")))
    cold = (spark.range(10_000)
            .select(F.concat(F.lit("10.1."), (F.col("id") % 100).cast("string")).alias("src_ip"),
                    F.lit("10.0.0.80").alias("dest_ip"),
                    (F.lit(1_700_000_000_000) + F.col("id") * 60_000).alias("record_time"),
                    F.lit(1).cast("bigint").alias("bytes_in"), F.lit(2).cast("bigint").alias("bytes_out"),
                    (F.col("id") + 1_000_000).alias("msg_offset"), F.lit(0.1).alias("duration"),
                    F.lit("80").alias("dest_port")))
    flows = hot.unionByName(cold)
    stats = {r.src_ip: r for r in T.trace_stats(flows).collect()}
    times = np.sort((1_700_000_000_000 + (np.arange(300_000) * 7919) % 86_400_000))
    gaps = np.diff(times)
    r = stats["10.9.9.9"]
    assert r.n == 300_000
    assert (r.first_time, r.last_time) == (times[0], times[-1])
    assert (r.min_gap, r.max_gap) == (gaps.min(), gaps.max())
    assert r.min_step == gaps[gaps > 0].min()
    assert r.avg_uploaded_bytes == pytest.approx((np.arange(300_000) % 1000).mean())
    feats = {x.src_ip: x for x in T.trace_features(flows).collect()}
    assert feats["10.9.9.9"].flows_count == 300_000
    assert len(feats) == 101
    seq = T.sequence_flows(flows.where("src_ip = '10.9.9.9'"))
    assert seq.agg(F.max("seq"), F.count_distinct("seq")).first() == (300_000, 300_000)


def test_chunked_traces_concatenate_to_the_whole_trace(spark):
    flows = _flows(spark, {k: CASES[k] for k in ("exact", "harmonic", "short")})
    whole = {r.dest_ip: [tuple(f) for f in r.flows] for r in T.assemble_traces(flows).collect()}
    parts = {}
    for r in T.assemble_traces(flows, chunk_size=7).collect():
        assert 0 < r.n_flows <= 7
        parts.setdefault(r.dest_ip, {})[r.chunk] = [tuple(f) for f in r.flows]
    for ip, chunks in parts.items():
        assert sorted(chunks) == list(range(len(chunks)))
        assert [f for c in sorted(chunks) for f in chunks[c]] == whole[ip]
