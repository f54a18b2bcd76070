"""Malware-family jobs over service traces (source, destination, port).

Training traces are service traces with features whose flows all carry
``From-Botnet`` labels and all come from training captures (1-4) of a
single malware family.  Candidates are service traces whose earliest flow
comes from the other captures (5-8).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowscope import tables
from flowscope.operators.investigate import host_roles, MALICIOUS_PREFIX
from flowscope.operators.botnets import botnets
from flowscope.operators.families import detect_families, train_family_models
from flowscope.operators.traces import SERVICE_KEYS, trace_features
from flowscope.plans.common import trace_input, with_capture
from flowscope.session import materialize

TRAIN_CAPTURES = (1, 2, 3, 4)
TEST_CAPTURES = (5, 6, 7, 8)
#: What features and facts of service traces are made from.
FLOW_COLUMNS = (*SERVICE_KEYS, "msg_offset", "record_time", "bytes_in", "bytes_out", "duration", "label",
                "capture_id", "malware_family")


def _service_flows(spark: SparkSession, folder: str) -> DataFrame:
    return with_capture(trace_input(spark, folder, with_source=True), tables.load(spark, folder, tables.CAPTURES))


def _service_traces(flows: DataFrame) -> DataFrame:
    return trace_features(flows, keys=SERVICE_KEYS, with_duration=True).where("flows_count > 0")


def _group_facts(flows: DataFrame) -> DataFrame:
    """Per service group: is every flow a botnet flow of one training family,
    is any flow malicious, the time span, and the capture and family of the
    earliest flow."""
    keys = list(SERVICE_KEYS)
    malicious = F.coalesce(F.col("label").startswith(MALICIOUS_PREFIX), F.lit(False))
    earliest = F.struct("record_time", "msg_offset")
    return flows.groupBy(*keys).agg(
        F.bool_and(malicious).alias("all_botnet"), F.bool_or(malicious).alias("is_malicious"),
        F.min("record_time").alias("first_time"), F.max("record_time").alias("last_time"),
        F.min_by("malware_family", earliest).alias("first_family"),
        F.bool_and(F.coalesce(F.col("capture_id").isin(list(TRAIN_CAPTURES))
                              & F.col("malware_family").isNotNull(), F.lit(False))).alias("all_train"),
        # Counting distinct families would shuffle the flows once more.
        (F.min("malware_family") == F.max("malware_family")).alias("one_family"),
        F.max("malware_family").alias("family"),
        F.min_by("capture_id", earliest).alias("first_capture"))


def _null_safe_join(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in SERVICE_KEYS],
                     *[c for c in right.columns if c not in SERVICE_KEYS])
    cond = [left[k].eqNullSafe(r[f"_r_{k}"]) for k in SERVICE_KEYS]
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in SERVICE_KEYS])


def service_table(spark: SparkSession, folder: str) -> DataFrame:
    """Service traces with features, each with its group facts, written once."""
    # Both halves of the table read the same flows: parse and deduplicate them once.
    flows = materialize(_service_flows(spark, folder).select(*FLOW_COLUMNS), "service-flows")
    table = _null_safe_join(_service_traces(flows), _group_facts(flows))
    return materialize(table, "service-traces")


def _training(table: DataFrame) -> DataFrame:
    return table.where("all_botnet AND all_train AND one_family")


def _candidates(table: DataFrame) -> DataFrame:
    return table.where(F.col("first_capture").isin(list(TEST_CAPTURES)))


def family_models(spark: SparkSession, folder: str) -> DataFrame:
    """Per family and feature, the value ranges that form the family's model."""
    return train_family_models(_training(service_table(spark, folder)))


def detected_traces(table: DataFrame, min_features: int = 3, keep: tuple[str, ...] = ()) -> DataFrame:
    """Candidates of a service table that resemble a trained family, with the
    best family, its matches and the ``keep`` columns of the trace."""
    model = train_family_models(_training(table))
    return detect_families(_candidates(table), model, [*SERVICE_KEYS, *keep], min_features)


def family_detections(spark: SparkSession, folder: str, min_features: int = 3) -> DataFrame:
    """Test-capture traces that resemble a trained family, with the best one."""
    return detected_traces(service_table(spark, folder), min_features).select(*SERVICE_KEYS, "family", "matches")


def infected_host_report(spark: SparkSession, folder: str) -> DataFrame:
    """Hosts that probably run known malware, for an analyst to act on."""
    flagged = detected_traces(service_table(spark, folder), keep=("first_time", "last_time"))
    return summarize_hosts(flagged, tables.load(spark, folder, tables.KNOWN_HOSTS))


def flagged_botnets(spark: SparkSession, folder: str) -> DataFrame:
    """Hosts of flagged traces grouped into whole botnets, to be blocked at once."""
    return botnets(materialize(family_detections(spark, folder), "flagged-traces"))


def summarize_hosts(flagged: DataFrame, known_hosts: DataFrame) -> DataFrame:
    """One row per source of flagged traces: the family of most of them (ties
    by name), their number, destinations and time span, and the role that the
    host list gives the address."""
    hosts = flagged.groupBy("src_ip").agg(
        F.mode("family", deterministic=True).alias("family"), F.count(F.lit(1)).alias("n_traces"),
        F.count_distinct("dest_ip").alias("n_destinations"),
        F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time"))
    return hosts.join(host_roles(known_hosts), "src_ip", "left").select(
        "src_ip", "family", "n_traces", "n_destinations", "first_time", "last_time", "listed_role")


def detection_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Detected families against the labels of the flows: how many candidate
    traces were found, missed, confused or flagged wrongly."""
    table = service_table(spark, folder)
    return compare_detections(_candidates(table), detected_traces(table))


def compare_detections(candidates: DataFrame, detected: DataFrame) -> DataFrame:
    """Candidates counted by truth and detected family.  ``share`` is relative
    to all candidates with the same truth; a null family is a value of its own."""
    found = _null_safe_join(candidates, detected.select(*SERVICE_KEYS, F.col("family").alias("detected_family")), "left")
    truth = ["is_malicious", "actual_family"]
    counts = (found.withColumn("actual_family", F.when(F.col("is_malicious"), F.col("first_family")))
              .groupBy(*truth, "detected_family").agg(F.count(F.lit(1)).alias("n_traces")))
    return counts.withColumn("share", F.col("n_traces") / F.sum("n_traces").over(Window.partitionBy(*truth)))
