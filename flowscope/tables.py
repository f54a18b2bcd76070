"""Reading the standard input tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Tables of raw inputs this package works on, one Parquet file each.
FLOW_LINES = "flow_lines"
PAGEVIEW_LINES = "pageview_lines"
EPISODE_JSON = "episode_json"
COUNTRY_MESSAGES = "country_messages"
KNOWN_HOSTS = "known_hosts"
CAPTURES = "captures"
PARTITION_PINS = "partition_pins"
RECORD_MESSAGES = "record_messages"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))
