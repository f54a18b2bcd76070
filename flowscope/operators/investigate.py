"""Investigation: label classes, search, time ranges, dashboards' quick
counts, per-capture summaries, samples and known-host lookups."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowscope.functions.hashing import md5_bucket, sample_threshold
from flowscope.functions.ranking import top_k_per_group
from flowscope.sources.topics import utc_millis

#: Label prefixes and the classes they give (first match wins).
CATEGORY_PREFIXES = (
    ("From-Botnet", "botnet"), ("To-Botnet", "botnet"),
    ("From-Normal", "normal"), ("To-Normal", "normal"),
    ("Background", "background"),
)
#: Direction prefixes of a label.
DIRECTION_PREFIXES = (("From-", "from"), ("To-", "to"))
#: Only flows from a bot are malicious; flows to a bot are not.
MALICIOUS_PREFIX = "From-Botnet"
#: A command-and-control part of a label: CC followed by digits.
CC_PART = r"(^|-)CC[0-9]+(-|$)"

#: Role of an infected host in the known-host list.
INFECTED = "infected"


def _first_prefix(col, table, default=None):
    expr = None
    for prefix, value in table:
        cond = col.startswith(prefix)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr.otherwise(F.lit(default)) if default is not None else expr


def classify_labels(flows: DataFrame, label_col: str = "label", keep_all: bool = False,
                    direction_col: str = "direction") -> DataFrame:
    """Add the label's direction (``direction_col``), ``category``,
    ``malicious`` and ``is_cc`` (case-sensitive prefixes).

    With ``keep_all`` every input column is kept; name the direction
    column so that it does not replace a flow's own ``direction`` field.
    """
    label = F.col(label_col)
    malicious = F.coalesce(label.startswith(MALICIOUS_PREFIX), F.lit(False))
    cols = {
        direction_col: _first_prefix(label, DIRECTION_PREFIXES),
        "category": _first_prefix(label, CATEGORY_PREFIXES, "other"),
        "malicious": malicious,
        "is_cc": malicious & F.coalesce(label.rlike(CC_PART), F.lit(False)),
    }
    out = flows.withColumns(cols)
    if keep_all:
        return out
    keys = [c for c in ("msg_offset",) if c in flows.columns]
    return out.select(*keys, label_col, *cols)


def search_text(raw_col: str = "record_raw_value") -> F.Column:
    """The 15 field texts of a flow line, joined by commas (the label
    without its ``flow=`` marker)."""
    line = F.btrim(F.col(raw_col), F.lit(" \t\r"))
    return F.regexp_replace(line, r",flow=([^,]*)$", ",$1")


def search_records(flows: DataFrame, term: str, raw_col: str = "record_raw_value") -> DataFrame:
    """Flows that contain ``term`` as a whole token, ignoring case.

    Tokens are maximal runs of Unicode letters and digits in the field
    texts.  A term that is not itself one such run matches nothing.
    """
    if not term or not all(ch.isalnum() for ch in term):
        return flows.where(F.lit(False))
    pattern = rf"(?<![\p{{L}}\p{{Nd}}]){term.lower()}(?![\p{{L}}\p{{Nd}}])"
    return flows.where(F.lower(search_text(raw_col)).rlike(pattern))


def filter_time_range(df: DataFrame, start: str, end: str, time_col: str = "record_time",
                      date_col: str | None = None) -> DataFrame:
    """Rows with ``start <= time < end`` (UTC text, event time in epoch ms).

    With ``date_col`` (a date partition column of an archive) the range is
    also stated on dates, so whole partitions are pruned.
    """
    lo, hi = utc_millis(start), utc_millis(end)
    cond = (F.col(time_col) >= lo) & (F.col(time_col) < hi)
    if date_col:
        cond = cond & (F.col(date_col) >= F.to_date(F.lit(start[:10]))) \
                    & (F.col(date_col) <= F.to_date(F.lit(end[:10])))
    return df.where(cond)


def top_field_values(df: DataFrame, fields: Sequence[str], k: int = 5) -> DataFrame:
    """The ``k`` most common non-null values of each field, ranked by count
    (ties by value)."""
    long = (df.select(*[F.col(f).cast("string").alias(f) for f in fields])
            .unpivot([], list(fields), "field", "value")
            .where(F.col("value").isNotNull()))
    counts = long.groupBy("field", "value").agg(F.count(F.lit(1)).alias("n"))
    ranked = top_k_per_group(counts, ["field"], [F.desc("n"), F.asc("value")], k,
                             salt_on=["value"])
    return ranked.select("field", "rank", "value", "n")


def _share(counts: DataFrame, side: Sequence[str]) -> DataFrame:
    # The window runs over already aggregated counts: a few rows per side.
    total = F.sum("n").over(Window.partitionBy(*side))
    return counts.withColumn("share", F.col("n") / total)


def label_distribution(flows: DataFrame, by: Sequence[str] = ("capture_id",)) -> DataFrame:
    """Flows per label category and ``by`` group, with each category's share."""
    counts = (classify_labels(flows, keep_all=True)
              .groupBy(*by, "category").agg(F.count(F.lit(1)).alias("n")))
    return _share(counts, by)


def host_flow_counts(flows: DataFrame, prefix: str = "From-") -> DataFrame:
    """Flows per source host and label, for labels starting with ``prefix``."""
    return (flows.where(F.col("label").startswith(prefix))
            .groupBy("src_ip", "label").agg(F.count(F.lit(1)).alias("n")))


def capture_summary(flows: DataFrame) -> DataFrame:
    """Per capture: first and last event time, duration, packets, flows and
    the number of distinct infected sources (``From-Botnet`` labels)."""
    infected = F.when(F.col("label").startswith(MALICIOUS_PREFIX), F.col("src_ip"))
    return (flows.groupBy("capture_id", "malware_family").agg(
        F.min("record_time").alias("first_time"),
        F.max("record_time").alias("last_time"),
        F.sum("packets_out").alias("packets"),
        F.count(F.lit(1)).alias("flows"),
        F.count_distinct(infected).alias("infected_hosts"))
        .withColumn("duration_ms", F.col("last_time") - F.col("first_time")))


def sample_rows(df: DataFrame, fraction: float = 0.01, seed: int = 12345,
                key_col: str = "record_raw_value") -> DataFrame:
    """A repeatable sample without replacement: a row is kept when the MD5
    bucket of its key and the seed falls below ``fraction`` of the range.
    The choice depends only on the key's value, never on row order or
    partitioning."""
    return df.where(md5_bucket(F.col(key_col), seed) < sample_threshold(fraction))


def known_host_roles(hosts: DataFrame) -> DataFrame:
    """One row per (host, capture) of the hand-kept list: addresses trimmed,
    repeated rows merged, ``infected`` winning over any other role."""
    clean = hosts.select(F.trim("host_ip").alias("host_ip"), "capture_id", "role").distinct()
    return clean.groupBy("host_ip", "capture_id").agg(
        F.when(F.max((F.col("role") == INFECTED).cast("int")) == 1, F.lit(INFECTED))
        .otherwise(F.max("role")).alias("role"))


def host_roles(hosts: DataFrame) -> DataFrame:
    """``listed_role`` of each listed address over all captures: infected if
    any capture says so, else normal.  Spaces around addresses are ignored."""
    return hosts.groupBy(F.trim("host_ip").alias("src_ip")).agg(
        F.when(F.bool_or(F.col("role") == INFECTED), INFECTED)
        .when(F.bool_or(F.col("role") == "normal"), "normal").alias("listed_role")).where("src_ip is not null")


def infected_hosts(hosts: DataFrame) -> DataFrame:
    """Hosts listed as infected in any capture, with how many captures."""
    return (known_host_roles(hosts).where(F.col("role") == INFECTED)
            .groupBy("host_ip").agg(F.count_distinct("capture_id").alias("n_captures")))


def tag_known_hosts(flows: DataFrame, hosts: DataFrame) -> DataFrame:
    """Mark flows whose source is a listed host of the flow's own capture."""
    roles = known_host_roles(hosts).select(
        F.col("host_ip").alias("src_ip"), F.col("capture_id"), F.col("role"))
    return (flows.join(roles, ["src_ip", "capture_id"], "left")
            .withColumn("is_known", F.col("role").isNotNull()))


def with_suspect_flag(traces: DataFrame, hosts: DataFrame) -> DataFrame:
    """Add ``is_suspect``: the source is listed as infected in any capture."""
    bad = infected_hosts(hosts).select(
        F.col("host_ip").alias("src_ip"), F.lit(True).alias("_bad"))
    return (traces.join(bad, "src_ip", "left")
            .withColumn("is_suspect", F.coalesce(F.col("_bad"), F.lit(False))).drop("_bad"))


def cluster_distribution(assigned: DataFrame, hosts: DataFrame) -> DataFrame:
    """Traces per (is_suspect, cluster) with the share of that side."""
    counts = (with_suspect_flag(assigned, hosts)
              .groupBy("is_suspect", "centroid_id").agg(F.count(F.lit(1)).alias("n")))
    return _share(counts, ["is_suspect"])


def suspect_host_traces(traces: DataFrame, hosts: DataFrame) -> DataFrame:
    """Traces sent by hosts listed as infected, with the number of captures
    listing each host."""
    bad = infected_hosts(hosts).select(
        F.col("host_ip").alias("src_ip"), "n_captures")
    return traces.join(bad, "src_ip", "inner")

