"""From raw documents to training pieces: five stages, each a Spark job.

``run(spark, folder)`` applies the stages to the table ``documents`` of a
folder.  Each stage works on what the one before it kept; its result is written
to the shared working folder and read back, so a lost executor repeats one
stage at most.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowscope import tables
from flowscope.llm import decontaminate, line_dedup, near_dedup, pieces, quality
from flowscope.llm.keys import NO_ID
from flowscope.session import materialize


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = quality.trained_on_folder(spark, folder)
    return quality.score_texts(docs, model, "__score").where(F.col("__score") >= quality.KEEP_FROM).select(docs.columns)


def drop_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep repeated lines in their first document only; documents that held
    nothing else go."""
    cleaned = line_dedup.drop_repeated_lines(docs)
    return (cleaned.where("n_dropped = 0 or trim(text) <> ''")
            .withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-copies."""
    first = near_dedup.with_near_group(docs).where("is_first")
    # Exact repeats of a row are all first; one of them stays.
    return (first.withColumns({"__id": F.coalesce("doc_id", F.lit(NO_ID)), "__body": F.xxhash64("text")})
            .dropDuplicates(["__id", "__body"]).select(docs.columns))


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    items = tables.load(spark, folder, "benchmark")
    return decontaminate.with_contamination(docs, items, "__items").where("__items is null").select(docs.columns)


def to_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sampled pieces of each remaining document."""
    return pieces.encode_texts(docs.select("doc_id", "text"), pieces.default_model()).select(
        "doc_id", F.size("pieces").alias("n_pieces"), "pieces")


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_lines),
    ("near dedup", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_copies),
    ("sentencepiece encoding", to_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages on the documents of ``folder``; returns the pieces."""
    docs = tables.load(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
