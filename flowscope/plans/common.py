"""Inputs shared by the jobs: raw lines, parsed flows and their variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowscope import tables
from flowscope.operators.flows import clean_flows, first_arrivals, parse_flows
from flowscope.operators.traces import pair_flows


def flow_lines(spark: SparkSession, folder: str) -> DataFrame:
    return tables.load(spark, folder, tables.FLOW_LINES)


def parsed_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Every flow line parsed (one row per line, errors included)."""
    return parse_flows(flow_lines(spark, folder))


def unique_clean_flows(spark: SparkSession, folder: str, with_source: bool = True) -> DataFrame:
    """Clean flows, a replayed line counting once (its first arrival)."""
    lines = flow_lines(spark, folder).select("msg_offset", "value", *(["source_file"] if with_source else []))
    return clean_flows(parse_flows(first_arrivals(lines)))


def trace_input(spark: SparkSession, folder: str, with_source: bool = False) -> DataFrame:
    """Unique clean flows that belong to a directed pair."""
    return pair_flows(unique_clean_flows(spark, folder, with_source))


def with_capture(flows: DataFrame, captures: DataFrame) -> DataFrame:
    """Attach ``capture_id`` and ``malware_family`` through the source file.

    The capture list holds one row per capture file.  Flows of files that it
    lacks stay, with nulls.
    """
    cap = captures.select(F.col("file_name").alias("source_file"), "capture_id",
                          "malware_family")
    return flows.join(cap, "source_file", "left")
