"""Connected groups of a graph that no single task or driver could hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowscope.session import materialize


def _nearest(pairs: DataFrame) -> DataFrame:
    """``a``, its neighbour ``b`` and ``low``, the smallest of a and its neighbours."""
    low = materialize(pairs.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low")),
                      "group-lows")
    return pairs.join(low, "a")


def _print(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of ``links`` (bigint ``a`` and ``b``)
    that is not itself the smallest of its group.

    Links are rewired to ever smaller neighbours, in turns over larger and
    smaller ones, until every node hangs on the smallest node of its group.
    The number of turns grows with the logarithm of the longest chain.
    """
    links = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                                     F.least("a", "b").alias("b")).distinct(), "group-links")
    seen = None
    while (now := _print(links)) != seen:
        seen = now
        both = links.union(links.select("b", "a"))
        large = materialize(_nearest(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")),
                            "group-links")
        small = _nearest(large)
        links = materialize(
            small.select(F.col("b").alias("a"), F.col("low").alias("b"))
            .union(small.select("a", F.col("low").alias("b"))).where("a <> b").distinct(), "group-links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
