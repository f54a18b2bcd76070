"""Repeatable hashing for sampling and routing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Bits of the MD5 digest used for sampling (13 hex digits).
SAMPLE_BITS = 52


def md5_int(text: Column) -> Column:
    """An integer in [0, 2^52): the first 13 hex digits of the text's MD5.

    MD5 is available in most engines, so choices made with it (samples,
    partitions) can be reproduced outside Spark.
    """
    return F.conv(F.substring(F.md5(text), 1, SAMPLE_BITS // 4), 16, 10).cast("bigint")


def md5_bucket(key: Column, seed: int) -> Column:
    """``md5_int`` of the key text and the seed."""
    return md5_int(F.concat(key.cast("string"), F.lit(f"|{seed}")))


def sample_threshold(fraction: float) -> int:
    """The bucket bound below which a row is kept for ``fraction``."""
    return int(fraction * (1 << SAMPLE_BITS))
