"""Replacing personal numbers, dates and addresses by keyed pseudonyms.

A value is permuted within its own format by a Feistel network: its characters
form two halves, and each round shifts one half by amounts that a keyed hash
derives from the other.  The result has the same length and separators and
passes the same checks.  Equal values get equal pseudonyms in all documents,
different values different ones, and without the key there is no way back.
"""

from __future__ import annotations

from functools import reduce
from secrets import token_hex

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowscope import tables

#: Rounds of the network; four are enough for a strong permutation.
ROUNDS = 4
#: The session setting that holds the secret key.
KEY_SETTING = "flowscope.pseudonym.key"

EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
#: What may follow a phone number after a blank without being a part of it: a date, card number or address.
_OTHER = r"(?! (?:\d{4}-\d\d-|\d{4}(?:[ -]?\d{4}){3}(?![ -]?\d{4})|\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)))"
#: Groups of three, three and four digits, or any grouping of 8 to 15 digits.
PHONE = (r"(?<![\w+])\+(?:\d{1,3}[ .-]?\(?\d{3}\)?[ .-]?\d{3}[ .-]?\d{4}(?!\w)"
         rf"|\d(?:{_OTHER}[ .()/-]{{0,2}}\d){{7,14}}(?!\w))")
ADDRESS = r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?![\w]|\.\d)"
DATE = r"(?<![\w-])(?:19|20)\d\d-\d\d-\d\d(?![\w-])"
CARD = r"(?<![\w-])\d(?:[ -]?\d){12,18}(?!\w|-\d)"
ANY = "|".join((EMAIL, PHONE, ADDRESS, DATE, CARD))

#: Usual groupings of a card number; other numbers may stand right before or after it.
GROUPINGS = (r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}", r"\d{4}(?:[ -]\d{4}){3}[ -]\d{3}")
_BEFORE, _AFTER = r"(?<!\w)(?<!(?:^|\D)-)", r"(?!\w|-\d+[A-Za-z_])"

#: Days from 1900-01-01 to 2099-12-31: 17 x 4297, so a date is a pair of numbers.
FIRST_DAY, DAYS = "1900-01-01", (17, 4297)

_UPPER, _LOWER, _DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"


def _draw(key: str, kind: str, turn: int, *other: Column) -> Column:
    """A keyed pseudo-random number from 0 to 2^48 - 1."""
    said = F.concat_ws("|", F.lit(key), F.lit(kind), F.lit(turn), *other)
    return F.conv(F.substring(F.sha2(said, 256), 1, 12), 16, 10).cast("bigint")


def _shift(c: Column, by: Column) -> Column:
    """A letter or digit moved within its alphabet; other characters stay."""
    def within(alphabet: str) -> Column:
        at = F.instr(F.lit(alphabet), c)
        return F.substring(F.lit(alphabet), F.pmod(at - 1 + by, F.lit(len(alphabet))).cast("int") + 1, F.lit(1))
    return (F.when(c.between("0", "9"), within(_DIGITS)).when(c.between("a", "z"), within(_LOWER))
            .when(c.between("A", "Z"), within(_UPPER)).otherwise(c))


def permute_characters(value: Column, key: str, kind: str) -> Column:
    """Permute letters and digits; characters at odd and even places are the halves."""
    def one_round(chars: Column, turn: int) -> Column:
        def half(c: Column) -> Column:
            other = F.array_join(F.filter(c, lambda _, i: i % 2 != turn % 2), "")
            return F.transform(c, lambda x, i: F.when(
                i % 2 == turn % 2, _shift(x, _draw(key, kind, turn, other, i.cast("string")))).otherwise(x))
        # A one-element array names the characters, so that each round is computed once.
        return F.transform(F.array(chars), half)[0]
    return F.array_join(reduce(one_round, range(ROUNDS), F.split(value, "")), "")


def permute_pair(left: Column, right: Column, sizes: tuple[int, int], key: str, kind: str) -> tuple[Column, Column]:
    """Permute a pair of numbers below ``sizes``."""
    for turn in range(0, ROUNDS, 2):
        left = F.pmod(left + _draw(key, kind, turn, right.cast("string")), F.lit(sizes[0]))
        right = F.pmod(right + _draw(key, kind, turn + 1, left.cast("string")), F.lit(sizes[1]))
    return left, right


def _luhn(digits: Column) -> Column:
    """Luhn sum of a number's digits, the last one counted once."""
    def worth(d: Column, i: Column) -> Column:
        twice = d.cast("int") * 2
        return F.when(i % 2 == 1, F.when(twice > 9, twice - 9).otherwise(twice)).otherwise(d.cast("int"))
    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), worth), F.lit(0), lambda a, b: a + b)


def _card(value: Column, key: str) -> Column:
    body = F.substring(value, F.lit(1), F.length(value) - 1)
    new = permute_characters(body, key, "card")
    digits = F.regexp_replace(new, "[ -]", "")
    check = F.pmod(-_luhn(F.concat(digits, F.lit("0"))), F.lit(10))
    return F.when(_luhn(F.regexp_replace(value, "[ -]", "")) % 10 == 0, F.concat(new, check.cast("string")))


def _pattern(text: Column) -> Column:
    """``ANY``, or with card numbers of a usual grouping in ``text``, a pattern
    that takes each of them apart from the numbers beside it."""
    written = F.concat(*(F.regexp_extract_all(text, F.lit(f"{_BEFORE}(?=({g}){_AFTER})"), F.lit(1)) for g in GROUPINGS))
    # A one-element array names the cards, so that they are found once.
    cards = F.array(F.array_join(F.array_distinct(F.filter(
        written, lambda v: _luhn(F.regexp_replace(v, "[ -]", "")) % 10 == 0)), "|"))
    start, end = CARD.split("(?:", 1)
    return F.transform(cards, lambda c: F.when(c == "", F.lit(ANY)).otherwise(F.concat(
        F.lit("|".join((EMAIL, PHONE, ADDRESS, DATE)) + f"|{_BEFORE}(?:"), c, F.lit(f"){_AFTER}|{start}(?:(?![ -](?:"), c,
        F.lit(f"){_AFTER}){end}"))))[0]


def _date(value: Column, key: str) -> Column:
    day = F.datediff(F.try_to_timestamp(value, F.lit("yyyy-MM-dd")).cast("date"), F.lit(FIRST_DAY).cast("date"))
    left, right = permute_pair(F.floor(day / DAYS[1]), day % DAYS[1], DAYS, key, "date")
    return F.date_format(F.date_add(F.lit(FIRST_DAY).cast("date"), (left * DAYS[1] + right).cast("int")), "yyyy-MM-dd")


def _address(value: Column, key: str) -> Column:
    part = F.transform(F.split(value, r"\."), lambda p: p.cast("int"))
    left, right = permute_pair(part[0] * 256 + part[1], part[2] * 256 + part[3], (65536, 65536), key, "address")
    new = F.concat_ws(".", F.floor(left / 256), left % 256, F.floor(right / 256), right % 256)
    return F.when(~F.exists(part, lambda p: p > 255), new)


def _email(value: Column, key: str) -> Column:
    name = F.substring_index(value, "@", 1)
    return F.concat(permute_characters(name, key, "email"), F.substring(value, F.length(name) + 1, F.length(value)))


def _phone(value: Column, key: str) -> Column:
    code = F.regexp_extract(value, r"^\+(?:\d{1,3}?(?=[ .(/-]|\d{10}$)|\d\d)", 0)
    rest = F.substring(value, F.length(code) + 1, F.length(value))
    return F.concat(code, permute_characters(rest, key, "phone"))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one match of ``ANY``; null if the value is not valid."""
    return (F.when(value.contains("@"), _email(value, key)).when(value.startswith("+"), _phone(value, key))
            .when(value.rlike(f"^{ADDRESS}$"), _address(value, key)).when(value.rlike(f"^{DATE}$"), _date(value, key))
            .otherwise(_card(value, key)))


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """The input rows with personal values in ``text`` replaced.

    Covered: e-mail names, phone numbers with a country code, IPv4 addresses,
    dates from 1900 to 2099 (yyyy-MM-dd) and card numbers.  What fails its
    check (no such day, wrong check digit, a part over 255) stays as it is.
    Adds ``n_replaced``; an input column of that name is replaced.  A null text
    stays null with 0.
    """
    pattern = F.when(F.col("text").rlike(r"\d{4}[ -]?\d{4}"), _pattern(F.col("text"))).otherwise(F.lit(ANY))
    found = F.when(F.col("text").rlike("[0-9@]"), F.regexp_extract_all("text", F.col("__any"), F.lit(0)))
    out = docs.drop("n_replaced").withColumn("__any", pattern).withColumn("__found", found)
    out = out.withColumn("__new", F.when(F.size("__found") > 0, F.transform("__found", lambda v: pseudonym(v, key))))
    pieces = F.split("text", F.col("__any"), -1)
    joined = F.array_join(F.transform(pieces, lambda p, i: F.concat(
        p, F.coalesce(F.get("__new", i), F.get("__found", i), F.lit("")))), "")
    return out.withColumns({
        "text": F.when(F.col("__new").isNotNull(), joined).otherwise(F.col("text")),
        "n_replaced": F.coalesce(F.size(F.filter("__new", lambda v: v.isNotNull())), F.lit(0)).cast("bigint"),
    }).drop("__any", "__found", "__new").withColumn("n_replaced", F.greatest("n_replaced", F.lit(0)))


def pseudonymized_documents(spark: SparkSession, folder: str, key: str | None = None) -> DataFrame:
    """Every document with personal values replaced, and how many there were.

    The key is ``key`` or the session's setting ``flowscope.pseudonym.key``.
    Without either, a random key is drawn: values stay linked within this result
    only, and nobody can reverse them.
    """
    key = key or spark.conf.get(KEY_SETTING, None) or token_hex(32)
    return pseudonymize(tables.load(spark, folder, "documents").select("doc_id", "text"), key)
