"""Finding benchmark items in training documents, substituted words included.

Words are hashed, and fixed masks pick some of the words at each position.  A
copy whose changed words fall on places that a mask ignores still has the same
hash.  Equal hashes only suggest where an item may begin; there the whole item
is laid over the document and equal words are counted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowscope import tables
from flowscope.llm.keys import attach, keyed
from flowscope.session import materialize

#: A 1 is a word that counts, a 0 a word that may differ.
MASKS = ("1110111", "11011011")
#: Least share of an item's words that a document has at their places.
OVERLAP = 0.8
#: Benchmark words whose hashes are sent to all executors at once (about 40
#: bytes for each word and mask); a larger benchmark goes in several parts.
PART_WORDS = 500_000


def word_hashes(text: Column) -> Column:
    """Hashes of the lower-case words of a text; none for null."""
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), "[ \\t-\\r]+"), "")
    return F.transform(words, lambda w: F.xxhash64(w))


def _masked(words: str, mask: str) -> Column:
    """At each word, the hash of the words that the mask picks from there on."""
    picks = [i for i, bit in enumerate(mask) if bit == "1" and i]
    return F.transform(words, lambda w, at: F.xxhash64(
        F.lit(mask), w, *(F.get(F.col(words), at + i) for i in picks)))


def _seeds(df: DataFrame, mask: str) -> DataFrame:
    """The rows once for each word, with its place ``at``, the masked ``seed`` and
    all ``seeds`` of the row."""
    # The outer form keeps Spark from hashing all words a second time to find empty rows.
    return (df.withColumn("seeds", _masked("words", mask))
            .select(*df.columns, "seeds", F.posexplode_outer("seeds").alias("at", "seed")))


def find_items(docs: DataFrame, items: DataFrame, masks: tuple[str, ...] = MASKS,
               overlap: float = OVERLAP, part_words: int = PART_WORDS) -> DataFrame:
    """Benchmark items (``item_id``, ``text``) found in documents.

    Returns ``doc, body`` (see ``keys.keyed``), ``item_id``, ``start`` (word
    number in the document) and ``overlap``, one row for each place where at
    least that share of the item's words stand at their places.  Items without
    words are never found; one shorter than a mask is only sure to be found where
    all its words stand.
    """
    text = keyed(docs)
    items = materialize(items.select("item_id", word_hashes(F.col("text")).alias("words"))
                        .where(F.size("words") > 0).distinct(), "benchmark-words")
    # Items shorter than a mask are found by all their words.  There are as many masks
    # for them as there are such lengths, so usually none.
    short = items.where(F.size("words") < max(map(len, masks))).select(F.size("words")).distinct().collect()
    whole = tuple("1" * r[0] for r in short)
    total = items.agg(F.sum(F.size("words"))).first()[0] or 0
    parts = total // part_words + 1
    texts = text.select("doc", "body", word_hashes(F.col("text")).alias("words"))
    found = []
    for part in range(parts):
        some = items.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part)
        sized = some.withColumn("n", F.max(F.size("words")).over(Window.partitionBy("item_id")))
        for mask in masks + whole:
            wanted = _seeds(sized, mask) if mask in masks else (
                _seeds(sized.where(F.size("words") == len(mask)), mask).where("at = 0"))
            wanted = F.broadcast(wanted.where("seed is not null").select(
                "item_id", "n", "seed", F.col("at").alias("item_at"), F.get("seeds", F.col("at") - 1).alias("item_before")))
            # Of equal seeds in a row only the first counts: the others suggest the same place.
            before = F.get("seeds", F.col("at") - 1)
            hits = (_seeds(texts, mask).join(wanted, "seed")
                    .where(before.isNull() | F.col("item_before").isNull() | (before != F.col("item_before")))
                    .withColumn("start", F.col("at") - F.col("item_at")))
            # Only the words under the item go on, so no text is needed again.
            here = F.slice("words", F.greatest("start", F.lit(0)) + 1, F.col("n"))
            found.append(hits.select("doc", "body", "item_id", "start", here.alias("here")).join(F.broadcast(some), "item_id"))
    at = F.least("start", F.lit(0))
    same = F.size(F.filter(
        F.transform("words", lambda w, i: F.when(at + i >= 0, F.get("here", at + i)) == w),
        lambda equal: equal))
    return (reduce(DataFrame.union, found)
            .select("doc", "body", "item_id", "start", (same / F.size("words")).alias("overlap"))
            .where(F.col("overlap") >= overlap).distinct())


def with_contamination(docs: DataFrame, items: DataFrame, output: str = "items", **options) -> DataFrame:
    """The input rows with the sorted ids of the benchmark items they hold.

    The array is null where there is none; null and empty texts hold none.  A
    column named like ``output`` is replaced.
    """
    found = (find_items(docs, items, **options).groupBy("doc", "body")
             .agg(F.array_sort(F.collect_set("item_id")).alias("found")))
    return attach(docs.drop(output), found, "found", output)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents, with the best overlap of each pair."""
    docs = tables.load(spark, folder, "documents").select("doc_id", "text")
    found = find_items(docs, tables.load(spark, folder, "benchmark"))
    return (found.groupBy(F.col("doc").alias("doc_id"), "item_id")
            .agg(F.max("overlap").alias("overlap"), F.min("start").alias("start")))
