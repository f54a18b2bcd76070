"""Whole botnets: flagged hosts and the servers they share."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowscope.session import materialize


def _lowest_neighbour(links: DataFrame) -> DataFrame:
    """Every link ``a, b`` with ``low``, the smallest of ``a`` and all it is linked to."""
    low = links.groupBy("a").agg(F.least(F.first("a"), F.min("b")).alias("low"))
    return links.join(low, "a")


def host_groups(links: DataFrame) -> DataFrame:
    """``host`` and ``group``, the smallest address that it is linked to over any
    chain of ``links`` (text columns ``a`` and ``b``).

    In turns, the larger and then the smaller neighbours of each host are linked
    to its smallest neighbour instead, until nothing changes.  The number of turns
    grows with the logarithm of the longest chain, and no group is ever gathered
    in one place.
    """
    hosts = links.select(F.col("a").alias("host")).union(links.select("b")).distinct()
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    before = None
    while True:
        links = materialize(links, "host-links")
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            break
        before = now
        both = _lowest_neighbour(links.union(links.select("b", "a")))
        upper = both.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lower = _lowest_neighbour(upper)
        links = (lower.select(F.col("b").alias("a"), F.col("low").alias("b")).union(lower.select("a", "low"))
                 .where("a <> b").distinct())
    return hosts.join(links.select(F.col("a").alias("host"), F.col("b").alias("group")), "host", "left").select(
        "host", F.coalesce("group", "host").alias("group"))


def botnets(flagged: DataFrame) -> DataFrame:
    """One row per address of the flagged traces (``src_ip``, ``dest_ip``,
    ``family``) with its botnet: the hosts linked by traces, over any chain.

    ``botnet_id`` is the botnet's smallest address and ``family`` that of most of
    its traces, ties by name.
    """
    groups = materialize(host_groups(flagged.select(F.col("src_ip").alias("a"), F.col("dest_ip").alias("b"))), "host-groups")
    roles = (flagged.select(F.col("src_ip").alias("host"), F.lit(True).alias("is_bot"), F.lit(False).alias("is_server"))
             .union(flagged.select("dest_ip", F.lit(False), F.lit(True)))
             .groupBy("host").agg(F.bool_or("is_bot").alias("is_bot"), F.bool_or("is_server").alias("is_server")))
    hosts = roles.join(groups, "host")
    sizes = hosts.groupBy("group").agg(F.count_if("is_bot").alias("n_bots"), F.count_if("is_server").alias("n_servers"))
    counts = (flagged.join(groups, flagged["src_ip"] == groups["host"]).groupBy("group", "family")
              .agg(F.count(F.lit(1)).alias("n")))
    first = F.row_number().over(Window.partitionBy("group").orderBy(F.desc("n"), "family"))
    families = counts.withColumn("_r", first).where("_r = 1").select("group", "family")
    return hosts.join(sizes, "group").join(families, "group").select(
        F.col("host").alias("host_ip"), F.col("group").alias("botnet_id"), "is_bot", "is_server", "n_bots", "n_servers",
        "family")
