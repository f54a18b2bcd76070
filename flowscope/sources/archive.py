"""Columnar archive of parsed flows, partitioned by event date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowscope.functions.flowline import utc_date


def archive_flows(flows: DataFrame, path: str, time_col: str = "record_time") -> None:
    """Write flows as Parquet partitioned by ``event_date`` (UTC date of the
    event time).

    Partitions present in the input are overwritten, not appended to, so a
    rerun over the same input leaves the same archive; other dates stay.  Rows
    are gathered by date, and adaptive execution splits a busy date into as
    many tasks as its size asks for.
    """
    dated = flows.withColumn("event_date", utc_date(F.col(time_col)))
    (dated.hint("rebalance", "event_date")
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("event_date")
     .parquet(path))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the archive; filters on ``event_date`` prune whole partitions."""
    return spark.read.parquet(path)
