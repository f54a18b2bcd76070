"""Episode listings: counts, ordering, previews and ad-hoc SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowscope.functions.ranking import global_rank, top_k

def episode_order():
    """Order of episodes: season, number (nulls first), then id and line."""
    return [F.asc_nulls_first("season"), F.asc_nulls_first("number"),
            F.asc_nulls_first("id"), F.asc("line_no")]

EPISODE_COLUMNS = ("line_no", "pos", "season", "number", "id", "name")


def count_rows(df: DataFrame) -> DataFrame:
    """Total number of rows."""
    return df.agg(F.count(F.lit(1)).alias("n"))


def count_by(df: DataFrame, keys, col: str, alias: str) -> DataFrame:
    """Non-null values of ``col`` per group."""
    return df.groupBy(*keys).agg(F.count(col).alias(alias))


def sorted_episodes(episodes: DataFrame) -> DataFrame:
    """All episodes numbered 1..N in season and episode order."""
    return global_rank(episodes, episode_order(), "pos").select(*EPISODE_COLUMNS)


def first_episodes(episodes: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` episodes in season and episode order."""
    return top_k(episodes, episode_order(), n, "pos").withColumn(
        "pos", F.col("pos").cast("bigint")).select(*EPISODE_COLUMNS)


def run_sql(spark: SparkSession, query: str, **views: DataFrame) -> DataFrame:
    """Register DataFrames as temporary views and run SQL over them."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)
