"""Words of free text: tokens, stop words, counts and top words."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowscope.functions.ranking import top_k

#: Stop words removed from cleaned word counts.
STOP_WORDS = ("a", "an", "to", "and", "the", "of", "in", "for", "by", "at")
#: Lone punctuation marks removed from cleaned word counts.
PUNCTUATION = ("-", ",", ";", ":", ".", "?", "!")
#: White space that separates tokens: space, tab, CR, LF, form feed, vertical tab.
WHITESPACE = r"[ \t\r\n\f\x0B]+"


def tokenize(df: DataFrame, text_col: str, keep: Sequence[str] = ()) -> DataFrame:
    """One row per token: lower-cased text split on runs of white space,
    empty tokens dropped; ``pos`` is the 1-based position in its text.
    Punctuation stays attached to words."""
    text = F.regexp_replace(F.lower(F.col(text_col)), rf"^{WHITESPACE}|{WHITESPACE}$", "")
    return (df.where(F.col(text_col).isNotNull())
            .select(*keep, F.posexplode(F.split(text, WHITESPACE, -1)).alias("pos", "word"))
            .where(F.length("word") > 0)
            .withColumn("pos", (F.col("pos") + 1).cast("int")))


def remove_stop_words(words: DataFrame, stop_words: Sequence[str] = STOP_WORDS,
                      punctuation: Sequence[str] = PUNCTUATION) -> DataFrame:
    """Drop tokens equal to a stop word or a lone punctuation mark."""
    return words.where(~F.col("word").isin(list(stop_words) + list(punctuation)))


def word_counts(words: DataFrame) -> DataFrame:
    """Occurrences of each token (partial counts are combined map-side)."""
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def top_words(counts: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent words, ties by word, ranked 1..k."""
    return top_k(counts, [F.desc("n"), F.asc("word")], k).select("rank", "word", "n")
