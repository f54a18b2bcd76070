"""Telling rows of a document table apart, and matching results back to them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Stands in for a missing document id: such rows count as the last document.
NO_ID = (1 << 63) - 1


def keyed(docs: DataFrame) -> DataFrame:
    """``doc`` (the id) and ``body`` (a hash of the text) with the text.

    Together the two name a row: rows that share an id but not a text stay
    apart, and exact repeats of a row get the same treatment.
    """
    return docs.select(*row_key(docs), F.col("text"))


def row_key(docs: DataFrame) -> tuple[Column, Column]:
    return (F.coalesce(docs["doc_id"].cast("bigint"), F.lit(NO_ID)).alias("doc"),
            F.xxhash64(docs["text"]).alias("body"))


def attach(docs: DataFrame, found: DataFrame, value: str, name: str) -> DataFrame:
    """``docs`` with column ``value`` of ``found`` (one row per doc and body),
    as column ``name``; null where there is none.  No row is lost or doubled."""
    doc, body = row_key(docs)
    side = found.select(F.col("doc").alias("__doc"), F.col("body").alias("__body"),
                        F.col(value).alias(name))
    return (docs.join(side, (doc == side["__doc"]) & (body == side["__body"]), "left")
            .drop("__doc", "__body"))
