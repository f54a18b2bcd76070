"""Malware-family models from per-feature value ranges.

For each family and feature, values are put in logarithmic bins 10% wide
(``floor(ln v / ln 1.1)``; zero has a bin of its own) and runs of adjacent
occupied bins are merged into one cluster with its low, high, mean and
count.  A trace matches a family on a feature when its value lies inside
one of that family's clusters for the feature.

Every table here is small after the first aggregation: the number of bins
of a feature is bounded by the logarithm of its range (a few hundred), so
bin-level windows and the model itself stay tiny whatever the data size.
Matching is an equi-join on (feature, bin) followed by the range check, so
no trace is ever compared with every cluster.
"""

from __future__ import annotations

import math
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


#: Feature columns of service traces used for family models.
FAMILY_FEATURES = ("avg_time_between_two_flows", "avg_duration", "avg_uploaded_bytes",
                   "avg_downloaded_bytes", "most_significant_frequency")
#: Relative width of a value bin.
BIN_GROWTH = 1.1
#: Marker bin of the value zero.
ZERO_BIN = -(1 << 40)


def value_bin(v: Column, growth: float = BIN_GROWTH) -> Column:
    """The logarithmic bin of a non-negative value (zero has its own bin)."""
    return (F.when(v == 0, F.lit(ZERO_BIN))
            .when(v > 0, F.floor(F.log(v) / F.lit(math.log(growth)))).cast("bigint"))


def feature_values(traces: DataFrame, ids: Sequence[str],
                   features: Sequence[str] = FAMILY_FEATURES) -> DataFrame:
    """One row per trace and non-null feature value."""
    return (traces.select(*ids, *[F.col(f).cast("double").alias(f) for f in features])
            .unpivot(list(ids), list(features), "feature", "v")
            .where(F.col("v").isNotNull()))


def train_family_models(traces: DataFrame, family_col: str = "family",
                        features: Sequence[str] = FAMILY_FEATURES,
                        growth: float = BIN_GROWTH) -> DataFrame:
    """Per family and feature, the value clusters: ``cluster`` (0.. by low),
    ``low``, ``high``, ``mean`` and ``n``."""
    vals = feature_values(traces, [family_col], features).withColumn("bin", value_bin(F.col("v"), growth))
    bins = vals.groupBy(family_col, "feature", "bin").agg(
        F.min("v").alias("low"), F.max("v").alias("high"),
        F.sum("v").alias("total"), F.count(F.lit(1)).alias("n"))
    # Gaps-and-islands over the (few) occupied bins of each family/feature.
    order = Window.partitionBy(family_col, "feature").orderBy("bin")
    prev = F.lag("bin").over(order)
    starts = F.when(prev.isNull() | (F.col("bin") == ZERO_BIN) | (prev == ZERO_BIN)
                    | (F.col("bin") != prev + 1), 1).otherwise(0)
    islands = (bins.withColumn("_start", starts)
               .withColumn("_island", F.sum("_start").over(order.rowsBetween(
                   Window.unboundedPreceding, 0))))
    clusters = islands.groupBy(family_col, "feature", "_island").agg(
        F.min("low").alias("low"), F.max("high").alias("high"),
        (F.sum("total") / F.sum("n")).alias("mean"), F.sum("n").alias("n"))
    number = Window.partitionBy(family_col, "feature").orderBy("low")
    return clusters.select(
        F.col(family_col).alias("family"), "feature",
        (F.row_number().over(number) - 1).cast("int").alias("cluster"),
        "low", "high", "mean", F.col("n").cast("bigint").alias("n"))


def _model_bins(model: DataFrame, growth: float) -> DataFrame:
    """Each cluster once per bin it covers, for an equi-join on the bin."""
    lo, hi = value_bin(F.col("low"), growth), value_bin(F.col("high"), growth)
    return model.withColumn("bin", F.explode(
        F.when(lo == ZERO_BIN, F.array(F.lit(ZERO_BIN))).otherwise(F.sequence(lo, hi))))


def detect_families(candidates: DataFrame, model: DataFrame, ids: Sequence[str],
                    min_features: int = 3, features: Sequence[str] = FAMILY_FEATURES,
                    growth: float = BIN_GROWTH) -> DataFrame:
    """The best-matching family of each candidate with at least
    ``min_features`` matching features (most matches, ties by name)."""
    vals = feature_values(candidates, ids, features).withColumn("bin", value_bin(F.col("v"), growth))
    mb = _model_bins(model, growth).select("family", "feature", "bin", "low", "high")
    hits = (vals.join(mb, ["feature", "bin"], "inner")
            .where((F.col("v") >= F.col("low")) & (F.col("v") <= F.col("high")))
            .select(*ids, "family", "feature").distinct())
    per_family = hits.groupBy(*ids, "family").agg(F.count(F.lit(1)).cast("int").alias("matches"))
    best = (per_family.where(F.col("matches") >= min_features)
            .groupBy(*ids).agg(F.min_by(F.struct("family", "matches"),
                                        F.struct(-F.col("matches"), F.col("family")))
                               .alias("_b")))
    return best.select(*ids, "_b.family", "_b.matches")
