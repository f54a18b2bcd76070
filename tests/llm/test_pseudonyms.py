"""Pseudonyms keep the format, stay linked, and never coincide.

All personal values here are made up for the tests.
"""

import re

import pytest
from pyspark.sql import functions as F

from flowscope.llm.pseudonyms import pseudonymize, pseudonymized_documents
from tests.support import data_dir


def luhn(number):
    digits = [int(c) for c in number if c.isdigit()][::-1]
    return sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(digits)) % 10 == 0


def rewrite(spark, values, key="k"):
    docs = spark.createDataFrame(list(enumerate(values)), "i int, text string")
    return [(r.text, r.n_replaced) for r in pseudonymize(docs, key).orderBy("i").collect()]


def test_formats(spark):
    text = ("Mail ann.lee42@mail.example.org, +1 (212) 555-0147 or 4111-1111 1111 1111 before 2024-02-29 "
            "from 192.0.2.17.")
    (new, n), (again, _), (other, _) = rewrite(spark, [text, text, "192.0.2.17"])
    assert n == 5 and new == again and new != text and other == re.search(r"from (.*)\.$", new)[1]
    shape = r"Mail [a-z]{3}\.[a-z]{3}\d\d@mail\.example\.org, \+1 \(\d{3}\) \d{3}-\d{4} or (\d{4}-\d{4} \d{4} \d{4}) " \
            r"before (?:19|20)\d\d-\d\d-\d\d from \d+\.\d+\.\d+\.\d+\."
    assert luhn(re.fullmatch(shape, new)[1])
    assert rewrite(spark, [text], "other key")[0][0] != new


def test_invalid_and_odd(spark):
    same = ["4111111111111112", "2023-02-30", "300.1.2.3", "", "no number", "version 1.2.3", "x" * 500_000 + "@", "1" * 40]
    assert rewrite(spark, same) == [(x, 0) for x in same]
    assert rewrite(spark, [None]) == [(None, 0)]
    docs = spark.createDataFrame([(1, "on 2024-01-01")], "n_replaced int, text string")
    assert pseudonymize(docs, "k").first().n_replaced == 1
    assert pseudonymize(docs.limit(0), "k").collect() == []


def test_cards_beside_other_numbers(spark):
    card, spaced = "4111111111111111", "4111 1111 1111 1111"
    around = ["{} 123", "{} 12/27", "2 {}", "1227 {} 123", "{}-123", "{} 2024x"]
    new = {c: rewrite(spark, [c])[0][0] for c in (card, spaced)}
    assert card != new[card] and spaced != new[spaced]
    want = [(a.format(new[c]), 1) for c in new for a in around] + [(f"{new[card]} {new[spaced]}", 2)]
    assert rewrite(spark, [a.format(c) for c in new for a in around] + [f"{card} {spaced}"]) == want


def test_phone_groupings(spark):
    phones = ["+33 1 23 45 67 89", "+49 30 1234567", "+44 20 7946 0958", "+442079460958", "+44 (0) 20 7946 0958",
              "+33.1.23.45.67.89", "+49 30/1234567"]
    new = [t for t, _ in rewrite(spark, phones)]
    for old, now in zip(phones, new):
        assert now != old and re.sub(r"\d", "0", now) == re.sub(r"\d", "0", old) and now[:3] == old[:3]
    around = ["{} 2024-02-29", "{} 4111 1111 1111 1111", "{} 192.0.2.17", "({})"]
    got = rewrite(spark, [a.format(p) for p in phones for a in around])
    assert all(n == 2 - (i % 4 == 3) and new[i // 4] in t for i, (t, n) in enumerate(got))
    assert rewrite(spark, ["+1234567", "+1 2 3", "x+33 1 23 45 67 89"]) == [
        ("+1234567", 0), ("+1 2 3", 0), ("x+33 1 23 45 67 89", 0)]


def test_key_comes_from_the_session(spark):
    folder = data_dir("sf0.001")

    def result(**options):
        return sorted((r.doc_id, r.text or "") for r in pseudonymized_documents(spark, folder, **options).collect())

    assert result() != result()
    spark.conf.set("flowscope.pseudonym.key", "made up for the test")
    try:
        assert result() == result(key="made up for the test")
    finally:
        spark.conf.unset("flowscope.pseudonym.key")


def test_permutations(spark):
    days = spark.range(73049).select(F.date_add(F.lit("1900-01-01").cast("date"), F.col("id").cast("int")).cast("string").alias("text"))
    new = pseudonymize(days, "k")
    assert new.where("n_replaced = 1 and try_to_timestamp(text, 'yyyy-MM-dd') is not null").distinct().count() == 73049
    phones = spark.range(3000).select(F.format_string("+1 (212) 555-%04d", "id").alias("text"))
    assert pseudonymize(phones, "k").select("text").distinct().count() == 3000


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_whole_table(spark, scale):
    before = spark.read.parquet(f"{data_dir(scale)}/documents.parquet").select("doc_id", "text").collect()
    after = pseudonymized_documents(spark, data_dir(scale), "k").collect()
    assert len(before) == len(after)
    old = {m for r in before for m in re.findall(r"[a-z.]+\d\d@\S+\.com|\+1 \(\d+\) [\d-]+|\b\d{16}\b", r.text or "")}
    new = "\n".join(r.text or "" for r in after)
    assert old and sum(x in new for x in old if len(re.sub(r"\D", "", x)) != 16 or luhn(x)) == 0
    assert sorted(len(r.text or "") for r in before if not re.search(r"\d+\.\d+\.\d+\.\d+", r.text or "")) == sorted(
        len(r.text or "") for r, b in zip(after, before) if not re.search(r"\d+\.\d+\.\d+\.\d+", b.text or ""))
