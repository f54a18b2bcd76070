"""Jobs over traces: the flows of each directed host pair and their features.

Flows here are clean parsed flows with both addresses, a replayed line
counting once.  ``*_SQL`` constants state in DuckDB SQL what the job beside
them returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowscope.operators import traces as T
from flowscope.plans.common import trace_input
from flowscope.plans.flow_jobs import PARSED_FLOWS_SQL

#: Unique clean flows of pairs, with their trace id.
TRACE_FLOWS_SQL = f"""
SELECT * , src_ip || '_' || dest_ip AS trace_id
FROM (SELECT *, row_number() OVER (PARTITION BY record_raw_value ORDER BY msg_offset) AS rn
      FROM ({PARSED_FLOWS_SQL}) WHERE len(record_errors) = 0)
WHERE rn = 1 AND src_ip IS NOT NULL AND dest_ip IS NOT NULL
"""

#: Each flow keyed by its pair, with request and response size.
KEY_FLOWS_SQL = f"""
SELECT msg_offset, trace_id, src_ip, dest_ip, record_time,
       bytes_in AS request_bytes, bytes_out AS response_bytes
FROM ({TRACE_FLOWS_SQL})
"""

#: Each pair's flows as one ordered list.
ASSEMBLE_TRACES_SQL = f"""
SELECT trace_id, src_ip, dest_ip,
  list({{'record_time': record_time, 'bytes_in': bytes_in, 'bytes_out': bytes_out}}
       ORDER BY record_time NULLS FIRST, bytes_in NULLS FIRST, bytes_out NULLS FIRST) AS flows,
  count(*) AS n_flows
FROM ({TRACE_FLOWS_SQL}) GROUP BY src_ip, dest_ip, trace_id
"""

#: Flow position and gap within its pair, oldest first.
SEQUENCE_FLOWS_SQL = f"""
SELECT msg_offset, trace_id, record_time,
  CAST(row_number() OVER w AS INTEGER) AS seq,
  record_time - lag(record_time) OVER w AS gap_ms
FROM ({TRACE_FLOWS_SQL})
WINDOW w AS (PARTITION BY src_ip, dest_ip ORDER BY record_time, msg_offset)
"""

#: Pairs marked eligible from six flows on.
GATE_TRACES_SQL = f"""
SELECT trace_id, count(*) AS n_flows, count(*) >= 6 AS eligible,
       CASE WHEN count(*) >= 6 THEN count(*) ELSE 0 END AS flows_count
FROM ({TRACE_FLOWS_SQL}) GROUP BY src_ip, dest_ip, trace_id
"""

#: Mean uploaded and downloaded bytes and flow count per pair.
TRACE_VOLUME_SQL = f"""
SELECT trace_id, avg(bytes_in) AS avg_uploaded_bytes, avg(bytes_out) AS avg_downloaded_bytes,
       count(*) AS flows_count
FROM ({TRACE_FLOWS_SQL}) GROUP BY src_ip, dest_ip, trace_id
"""

#: Mean, smallest and largest gap between consecutive flow starts per pair.
TRACE_INTERVALS_SQL = f"""
SELECT trace_id, (max(record_time) - min(record_time)) / (count(*) - 1) AS mean_gap_ms,
       min(gap) AS min_gap_ms, max(gap) AS max_gap_ms
FROM (SELECT *, record_time - lag(record_time) OVER
        (PARTITION BY src_ip, dest_ip ORDER BY record_time) AS gap
      FROM ({TRACE_FLOWS_SQL}))
GROUP BY src_ip, dest_ip, trace_id HAVING count(*) >= 2
"""

#: Sparse start signal of each pair with six or more flows and two distinct times.
TRACE_SIGNAL_SQL = f"""
WITH f AS ({TRACE_FLOWS_SQL}),
n AS (SELECT src_ip, dest_ip, count(*) AS n FROM f GROUP BY ALL),
d AS (SELECT DISTINCT f.src_ip, f.dest_ip, f.trace_id, f.record_time AS t
      FROM f JOIN n USING (src_ip, dest_ip) WHERE n.n >= 6),
g AS (SELECT src_ip, dest_ip, trace_id, min(t) AS t0, max(t) - min(t) AS span,
             min(gap) AS g
      FROM (SELECT *, t - lag(t) OVER (PARTITION BY src_ip, dest_ip ORDER BY t) AS gap FROM d)
      GROUP BY ALL HAVING max(t) > min(t)),
p AS (SELECT g.trace_id, g.span, g.g, 4 * g.span <= g.g * 65535 AS fine,
        CAST(CASE WHEN 4 * g.span <= g.g * 65535 THEN (4 * (d.t - g.t0)) // g.g
                  ELSE ((d.t - g.t0) * 65535) // g.span END AS INTEGER) AS pos
      FROM d JOIN g USING (src_ip, dest_ip))
SELECT trace_id,
  CASE WHEN any_value(fine) THEN any_value(g) / 4.0 ELSE any_value(span) / 65535.0 END AS step_ms,
  CAST(max(pos) + 1 AS INTEGER) AS n_points,
  list_sort(list(DISTINCT pos)) AS positions
FROM p GROUP BY trace_id
"""


def keyed_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Each flow keyed by its directed pair, with time and sizes."""
    return T.key_flows(trace_input(spark, folder))


def assembled_traces(spark: SparkSession, folder: str) -> DataFrame:
    """Each pair's flows as one time-ordered array."""
    return (T.assemble_traces(trace_input(spark, folder))
            .withColumn("trace_id", T.trace_id())
            .select("trace_id", "src_ip", "dest_ip", "flows", "n_flows"))


def sequenced_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Flows numbered within their pair, oldest first, with the gap before."""
    return (T.sequence_flows(trace_input(spark, folder))
            .withColumn("trace_id", T.trace_id())
            .select("msg_offset", "trace_id", "record_time", "seq", "gap_ms"))


def _stats(spark: SparkSession, folder: str) -> DataFrame:
    return T.trace_stats(trace_input(spark, folder)).withColumn("trace_id", T.trace_id())


def gated_traces(spark: SparkSession, folder: str, min_flows: int = T.MIN_FLOWS,
                 keep_short: bool = True) -> DataFrame:
    """Pairs marked eligible for features from ``min_flows`` flows on."""
    counts = (trace_input(spark, folder).groupBy("src_ip", "dest_ip")
              .agg(F.count(F.lit(1)).alias("n_flows")).withColumn("trace_id", T.trace_id()))
    return (T.gate_traces(counts, min_flows, keep_short, n_col="n_flows")
            .select("trace_id", "n_flows", "eligible", "flows_count"))


def trace_volumes(spark: SparkSession, folder: str) -> DataFrame:
    """Mean uploaded and downloaded bytes and flow count per pair."""
    return T.trace_volume(_stats(spark, folder)).select(
        "trace_id", "avg_uploaded_bytes", "avg_downloaded_bytes", "flows_count")


def trace_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Mean, smallest and largest gap between consecutive flow starts."""
    return T.trace_intervals(_stats(spark, folder)).select(
        "trace_id", "mean_gap_ms", "min_gap_ms", "max_gap_ms")


def trace_start_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Each eligible pair's connection starts as a sparse 0/1 signal."""
    return (T.trace_signals(trace_input(spark, folder)).withColumn("trace_id", T.trace_id())
            .select("trace_id", "step_ms", "n_points", "positions"))


def trace_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Strongest frequency of each eligible pair's start signal."""
    return (T.trace_periodicity(trace_input(spark, folder)).withColumn("trace_id", T.trace_id())
            .select("trace_id", "most_significant_frequency"))


def pair_trace_features(spark: SparkSession, folder: str) -> DataFrame:
    """The four-feature summary of every pair (zeros below six flows)."""
    return (T.trace_features(trace_input(spark, folder)).withColumn("trace_id", T.trace_id())
            .select("trace_id", "src_ip", "dest_ip", *T.TRACE_FEATURES, "flows_count"))


def service_features(spark: SparkSession, folder: str) -> DataFrame:
    """Five-feature traces keyed by source, destination and destination port."""
    return T.trace_features(trace_input(spark, folder), keys=T.SERVICE_KEYS,
                            with_duration=True).select(
        "src_ip", "dest_ip", "dest_port", "avg_uploaded_bytes", "avg_downloaded_bytes",
        "avg_time_between_two_flows", "avg_duration", "most_significant_frequency",
        "flows_count")


def featured_traces(spark: SparkSession, folder: str) -> DataFrame:
    """Only the traces that received features."""
    return T.active_traces(pair_trace_features(spark, folder))
