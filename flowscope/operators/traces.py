"""Traces: the flows of one directed host pair, and their features.

A trace is keyed by ``(src_ip, dest_ip)`` (A to B and B to A differ), or by
any other key columns, e.g. ``(src_ip, dest_ip, dest_port)`` for service
traces, where a null key value forms a group of its own.

Scale design.  A single pair can hold a large share of all flows, and Spark
neither splits a window partition nor an aggregation group.  So ordered work
(gaps between consecutive flows, sequence numbers) runs in two levels: within
``(key, minute)`` - a hot pair is spread over many minutes - and over the
summaries of each key's minutes, which stitches them together.  For features,
one aggregation turns the flows into a row per trace and minute, with sums and
the distinct start times (a minute has 60,000 at most).  Everything else,
periodicity included, is computed from these rows; the flows are shuffled once.
A signal has at most ``max_points`` positions, so no array grows with the data.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowscope.operators.spectrum import strongest_frequency
from flowscope.session import materialize

#: A directed host pair.
PAIR_KEYS = ("src_ip", "dest_ip")
#: A directed host pair and service port.
SERVICE_KEYS = ("src_ip", "dest_ip", "dest_port")
#: Pairs with at least this many flows get features.
MIN_FLOWS = 6
#: Longest periodicity signal, in samples.
MAX_POINTS = 65536
#: Width of the time buckets that split long traces, in ms.
BUCKET_MS = 60_000

#: Feature columns of a trace summary, in vector order.
TRACE_FEATURES = ("avg_uploaded_bytes", "avg_downloaded_bytes",
                  "avg_time_between_two_flows", "most_significant_frequency")


def trace_id(src: str = "src_ip", dest: str = "dest_ip") -> Column:
    """``<src>_<dest>``, the id of a directed pair."""
    return F.concat(F.col(src), F.lit("_"), F.col(dest))


def pair_flows(flows: DataFrame) -> DataFrame:
    """Flows that belong to a pair (both addresses present), with ``trace_id``."""
    return (flows.where(F.col("src_ip").isNotNull() & F.col("dest_ip").isNotNull())
            .withColumn("trace_id", trace_id()))


def key_flows(flows: DataFrame) -> DataFrame:
    """One row per flow with its pair, time, request and response size.

    The request size is ``bytes_in`` and the response size ``bytes_out``.
    """
    return pair_flows(flows).select(
        "msg_offset", "trace_id", "src_ip", "dest_ip", "record_time",
        F.col("bytes_in").alias("request_bytes"),
        F.col("bytes_out").alias("response_bytes"))


# -- keys that may hold nulls ----------------------------------------------

def _key_columns(keys: Sequence[str]) -> dict[str, Column]:
    """Null-free stand-ins for the key columns: a value and a null flag each.

    Grouping and joining on these keeps null keys as one group and keeps
    every join a plain equi-join, so existing partitioning is reused.
    """
    cols = {}
    for i, k in enumerate(keys):
        cols[f"_k{i}"] = F.coalesce(F.col(k).cast("string"), F.lit(""))
        cols[f"_n{i}"] = F.col(k).isNull()
    return cols


def _internal(keys: Sequence[str]) -> list[str]:
    return [c for i in range(len(keys)) for c in (f"_k{i}", f"_n{i}")]


def _restore(keys: Sequence[str]) -> list[Column]:
    return [F.when(~F.col(f"_n{i}"), F.col(f"_k{i}")).alias(k) for i, k in enumerate(keys)]


# -- ordered work in two levels ----------------------------------------------

def _bucketed(flows: DataFrame, keys: Sequence[str], bucket_ms: int,
              extra: Sequence[str] = ()) -> DataFrame:
    keep = [c for c in extra if c not in keys]
    return (flows.where(F.col("record_time").isNotNull())
            .select(*keys, "record_time", *keep)
            .withColumns(_key_columns(keys))
            .withColumn("_bucket", F.expr(f"record_time div {int(bucket_ms)}")))


def _bucket_window(keys: Sequence[str], *order: str):
    return Window.partitionBy(*_internal(keys), "_bucket").orderBy(*order)


def _key_window(keys: Sequence[str]):
    return Window.partitionBy(*_internal(keys)).orderBy("_bucket")


def trace_minutes(flows: DataFrame, keys: Sequence[str] = PAIR_KEYS, bucket_ms: int = BUCKET_MS) -> DataFrame:
    """One row per trace and time bucket: number of flows, sums and counts of
    their sizes and durations, and the distinct start ``times`` in order."""
    sums = {"in": "bytes_in", "out": "bytes_out", "dur": "duration"}
    present = {k: c for k, c in sums.items() if c in flows.columns}
    return (_bucketed(flows, keys, bucket_ms, list(present.values())).groupBy(*_internal(keys), "_bucket")
            .agg(F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_set("record_time")).alias("times"),
                 *[f(c).alias(f"{name}_{k}") for k, c in present.items() for f, name in ((F.sum, "sum"), (F.count, "cnt"))]))


def trace_stats(flows: DataFrame, keys: Sequence[str] = PAIR_KEYS,
                bucket_ms: int = BUCKET_MS, with_duration: bool = False) -> DataFrame:
    """Per-trace statistics from one shuffle of the flows.

    Columns: the keys, ``n`` (flows), ``first_time``, ``last_time``,
    ``min_gap``/``max_gap`` (between consecutive times, equal times kept),
    ``min_step`` (smallest gap between distinct times), the means of
    ``bytes_in`` (uploaded) and ``bytes_out`` (downloaded) over non-null
    values and, with ``with_duration``, the mean duration.
    """
    return _stats(trace_minutes(flows, keys, bucket_ms), keys, with_duration)


def _stats(minutes: DataFrame, keys: Sequence[str], with_duration: bool) -> DataFrame:
    # A list's last element has no successor; its null gap does not count.
    gaps = F.expr("zip_with(times, slice(times, 2, size(times)), (a, b) -> b - a)")
    repeated = F.col("n") > F.size("times")
    sums = [c for c in minutes.columns if c[:4] in ("sum_", "cnt_")]
    b = minutes.select(*_internal(keys), "_bucket", "n", *sums, F.col("times")[0].alias("lo"),
                       F.element_at("times", -1).alias("hi"), gaps.alias("_gaps"), repeated.alias("_repeated"))
    b = b.select(*_internal(keys), "_bucket", "n", *sums, "lo", "hi", "_repeated", F.array_min("_gaps").alias("_step"),
                 F.array_max("_gaps").alias("_most"))
    b = b.withColumn("_cross", F.col("lo") - F.lag("hi").over(_key_window(keys)))
    zero = F.when(F.col("_repeated"), F.lit(0))
    aggs = [F.sum("n").alias("n"),
            F.min("lo").alias("first_time"), F.max("hi").alias("last_time"),
            F.min(F.least(zero, "_step", "_cross")).alias("min_gap"),
            F.max(F.greatest(zero, "_most", "_cross")).alias("max_gap"),
            F.min(F.least("_step", "_cross")).alias("min_step"),
            F.try_divide(F.sum("sum_in"), F.sum("cnt_in")).alias("avg_uploaded_bytes"),
            F.try_divide(F.sum("sum_out"), F.sum("cnt_out")).alias("avg_downloaded_bytes")]
    if with_duration:
        aggs.append(F.try_divide(F.sum("sum_dur"), F.sum("cnt_dur")).alias("avg_duration"))
    stats = b.groupBy(*_internal(keys)).agg(*aggs)
    return stats.select(*_restore(keys), *_internal(keys), *[c for c in stats.columns
                                                            if not c.startswith("_")])


def sequence_flows(flows: DataFrame, keys: Sequence[str] = PAIR_KEYS,
                   tie: str | Sequence[str] = "msg_offset",
                   bucket_ms: int = BUCKET_MS) -> DataFrame:
    """Number each trace's flows 1..n by time (ties by ``tie``) and give the
    gap to the previous flow (null for the first).

    Positions are the count of the trace's flows in earlier buckets plus the
    row number inside the bucket, so no window ever spans a whole trace.
    """
    ties = [tie] if isinstance(tie, str) else list(tie)
    rows = _bucketed(flows, keys, bucket_ms, ties)
    w = _bucket_window(keys, "record_time", *ties)
    rows = rows.withColumns({"_rn": F.row_number().over(w),
                             "_prev": F.lag("record_time").over(w)})
    summ = rows.groupBy(*_internal(keys), "_bucket").agg(
        F.count(F.lit(1)).alias("_cnt"), F.max("record_time").alias("_hi"))
    kw = _key_window(keys)
    summ = summ.select(
        *_internal(keys), "_bucket",
        F.coalesce(F.sum("_cnt").over(kw.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_before"),
        F.lag("_hi").over(kw).alias("_prev_hi"))
    out = rows.join(summ, [*_internal(keys), "_bucket"], "inner")
    prev = F.coalesce(F.col("_prev"), F.col("_prev_hi"))
    return out.select(*keys, *ties, "record_time",
                      (F.col("_before") + F.col("_rn")).cast("int").alias("seq"),
                      (F.col("record_time") - prev).alias("gap_ms"))


def assemble_traces(flows: DataFrame, keys: Sequence[str] = PAIR_KEYS,
                    chunk_size: int | None = None) -> DataFrame:
    """Each pair's flows as time-ordered arrays of (record_time, bytes_in,
    bytes_out), ordered by time, then bytes_in, then bytes_out, nulls first.

    By default one row holds all of a pair's flows, so its size grows with
    the pair.  With ``chunk_size`` the flows are numbered in that order
    (skew-safe, see ``sequence_flows``) and cut into rows of at most
    ``chunk_size`` flows, numbered by ``chunk`` from 0.
    """
    item = F.struct("record_time", "bytes_in", "bytes_out")
    if chunk_size is None:
        return (flows.groupBy(*keys)
                .agg(F.sort_array(F.collect_list(item)).alias("flows"),
                     F.count(F.lit(1)).alias("n_flows")))
    seq = sequence_flows(flows, keys, tie=("bytes_in", "bytes_out", "msg_offset"))
    chunk = F.expr(f"CAST((seq - 1) div {int(chunk_size)} AS INT)")
    return (seq.withColumn("chunk", chunk).groupBy(*keys, "chunk")
            .agg(F.sort_array(F.collect_list(item)).alias("flows"),
                 F.count(F.lit(1)).alias("n_flows")))


def gate_traces(counts: DataFrame, min_flows: int = MIN_FLOWS,
                keep_short: bool = True, n_col: str = "n") -> DataFrame:
    """Mark pairs with at least ``min_flows`` flows as eligible.

    Eligible pairs keep their count in ``flows_count``; the others get 0, or
    are left out when ``keep_short`` is false.
    """
    eligible = F.col(n_col) >= min_flows
    out = counts.withColumns({
        "eligible": eligible,
        "flows_count": F.when(eligible, F.col(n_col)).otherwise(F.lit(0)).cast("bigint")})
    return out if keep_short else out.where("eligible")


def trace_volume(stats: DataFrame) -> DataFrame:
    """Mean uploaded and downloaded bytes and flow count, from ``trace_stats``."""
    return stats.select(*[c for c in stats.columns if c in PAIR_KEYS or c == "trace_id"],
                        "avg_uploaded_bytes", "avg_downloaded_bytes",
                        F.col("n").alias("flows_count"))


def trace_intervals(stats: DataFrame) -> DataFrame:
    """Mean, smallest and largest gap between consecutive flow starts for
    traces with two or more flows.  The mean is ``(last - first)/(n - 1)``."""
    return (stats.where(F.col("n") >= 2)
            .withColumn("mean_gap_ms",
                        (F.col("last_time") - F.col("first_time")) / (F.col("n") - 1))
            .withColumnRenamed("min_gap", "min_gap_ms")
            .withColumnRenamed("max_gap", "max_gap_ms"))


def _signal_params(stats: DataFrame, keys: Sequence[str], min_flows: int,
                   max_points: int) -> DataFrame:
    """Sampling step and length for traces that can have a spectrum."""
    m1 = max_points - 1
    fine = F.expr(f"4 * (last_time - first_time) <= min_step * {m1}")
    span = F.col("last_time") - F.col("first_time")
    return (stats.where((F.col("n") >= min_flows) & (F.col("last_time") > F.col("first_time")))
            .select(*_internal(keys), "first_time", "last_time", "min_step",
                    F.when(fine, F.col("min_step") / 4.0).otherwise(span / float(m1))
                    .alias("step_ms"),
                    fine.alias("_fine")))


def _position(max_points: int) -> Column:
    m1 = max_points - 1
    return F.expr(
        f"CASE WHEN _fine THEN (4 * (record_time - first_time)) div min_step "
        f"ELSE ((record_time - first_time) * {m1}) div (last_time - first_time) END")


def trace_signals(flows: DataFrame, keys: Sequence[str] = PAIR_KEYS,
                  min_flows: int = MIN_FLOWS, max_points: int = MAX_POINTS,
                  bucket_ms: int = BUCKET_MS) -> DataFrame:
    """Each eligible trace's connection starts as a sparse 0/1 signal.

    Times are offsets ``u`` from the first; with ``span`` the last offset and
    ``g`` the smallest gap between distinct times, the step is ``g/4`` when
    ``4 span <= g (M-1)`` and position ``4u div g``, else the step is
    ``span/(M-1)`` and position ``u (M-1) div span``.  ``positions`` lists
    the distinct occupied positions; ``n_points`` is the last one plus 1.
    """
    minutes = materialize(trace_minutes(flows, keys, bucket_ms), "trace-minutes")
    return _signals(minutes, _stats(minutes, keys, False), keys, min_flows, max_points)


def _signals(minutes: DataFrame, stats: DataFrame, keys: Sequence[str], min_flows: int, max_points: int) -> DataFrame:
    params = _signal_params(stats, keys, min_flows, max_points)
    starts = (minutes.select(*_internal(keys), "times").join(params, _internal(keys))
              .withColumn("record_time", F.explode("times")))
    # A set per trace, built up before and after the shuffle, of at most max_points positions.
    return (starts.groupBy(*_internal(keys), "step_ms")
            .agg(F.sort_array(F.collect_set(_position(max_points).cast("int"))).alias("positions"))
            .select(*_restore(keys), *_internal(keys), "step_ms",
                    (F.element_at("positions", -1) + 1).cast("int").alias("n_points"), "positions"))


def _with_frequency(flows: DataFrame, keys: Sequence[str], min_flows: int, max_points: int, bucket_ms: int,
                    with_duration: bool) -> DataFrame:
    """``trace_stats`` with ``most_significant_frequency``, 0 for traces without a signal."""
    minutes = materialize(trace_minutes(flows, keys, bucket_ms), "trace-minutes")
    stats = _stats(minutes, keys, with_duration)
    freq = _signals(minutes, stats, keys, min_flows, max_points).select(
        *_internal(keys), strongest_frequency("positions", "n_points", "step_ms").alias("_freq"))
    return (stats.join(freq, _internal(keys), "left")
            .withColumn("most_significant_frequency", F.coalesce(F.col("_freq"), F.lit(0.0))).drop("_freq"))


def trace_periodicity(flows: DataFrame, keys: Sequence[str] = PAIR_KEYS,
                      min_flows: int = MIN_FLOWS, max_points: int = MAX_POINTS,
                      bucket_ms: int = BUCKET_MS) -> DataFrame:
    """Strongest frequency (Hz) of each eligible trace's start signal.

    Traces with at least ``min_flows`` flows get a row; a trace whose flows
    all start at one instant gets 0.
    """
    return (_with_frequency(flows, keys, min_flows, max_points, bucket_ms, False)
            .where(F.col("n") >= min_flows).select(*keys, "most_significant_frequency"))


def trace_features(flows: DataFrame, keys: Sequence[str] = PAIR_KEYS,
                   min_flows: int = MIN_FLOWS, max_points: int = MAX_POINTS,
                   bucket_ms: int = BUCKET_MS, with_duration: bool = False) -> DataFrame:
    """Feature summary per trace, gated at ``min_flows`` flows.

    Eligible traces get ``flows_count = n``, mean uploaded bytes
    (``bytes_in``), mean downloaded bytes (``bytes_out``), the mean gap
    ``(last - first)/(n - 1)`` in ms and the strongest frequency; with
    ``with_duration`` also the mean duration.  Shorter traces stay, with a
    count of 0 and every feature 0.
    """
    joined = _with_frequency(flows, keys, min_flows, max_points, bucket_ms, with_duration)
    ok = F.col("n") >= min_flows
    gap = (F.col("last_time") - F.col("first_time")) / (F.col("n") - 1)
    feats = {
        "avg_uploaded_bytes": F.col("avg_uploaded_bytes"),
        "avg_downloaded_bytes": F.col("avg_downloaded_bytes"),
        "avg_time_between_two_flows": gap,
    }
    if with_duration:
        feats["avg_duration"] = F.col("avg_duration")
    feats["most_significant_frequency"] = F.col("most_significant_frequency")
    cols = [F.when(ok, c).otherwise(F.lit(0.0)).cast("double").alias(name)
            for name, c in feats.items()]
    return joined.select(*keys, *cols,
                         F.when(ok, F.col("n")).otherwise(F.lit(0)).cast("bigint")
                         .alias("flows_count"))


def active_traces(features: DataFrame) -> DataFrame:
    """Traces that received features (drops the zero-count placeholders)."""
    return features.where(F.col("flows_count") > 0)
