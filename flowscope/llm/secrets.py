"""Finding credentials in texts, confirmed by their structure.

Simple patterns find what is written like a secret.  Long base64 and hex
stretches are decoded besides, and reported only if the bytes parse as a key:
nested lengths of a DER key that fill it exactly, length-prefixed fields of an
SSH key, or a signed token whose header names its algorithm.  A key ends where
its own lengths say, so lines after it do not matter.  Public keys and
certificates are no secrets and are not reported.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Callable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowscope import tables
from flowscope.llm import texts

#: Kinds in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "der", "ssh", "jwt")

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                     r"([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_TOKEN = re.compile(r"(?<![A-Za-z0-9_.-])eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+(?![A-Za-z0-9_-])")
# Base64 may be wrapped over lines; hex may be in upper case.
_ENCODED = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{32,}(?:\r?\n[A-Za-z0-9+/_-]+)*={0,2}(?![A-Za-z0-9+/_=-])")
_HEX_WORD = re.compile(r"(?:[0-9a-fA-F]{2})+")
_SSH = b"openssh-key-v1\0"
#: How encoded keys begin: DER sequences and SSH private keys.
_BEGINS = re.compile(r"M|30|b3Blbn|6[fF]70")


def _length(data: bytes, at: int) -> tuple[int, int]:
    """A DER length at ``at`` and where the content begins; -1 if invalid."""
    if at >= len(data):
        return -1, at
    first = data[at]
    if first < 128:
        return first, at + 1
    size = first & 127
    if not 1 <= size <= 4 or at + 1 + size > len(data):
        return -1, at
    return int.from_bytes(data[at + 1:at + 1 + size]), at + 1 + size


def is_der_key(data: bytes) -> bool:
    """One DER sequence that fills ``data`` and whose members fill it exactly,
    built like a private key: a version number and more, or the cipher and the
    bytes of an encrypted key."""
    if len(data) < 24 or data[0] != 0x30:
        return False
    size, at = _length(data, 1)
    if size < 0 or at + size != len(data):
        return False
    has_version = data[at] == 0x02 and data[at + 1] == 1 and data[at + 2] <= 3
    members = []
    while at < len(data):
        members.append(data[at])
        if data[at] not in (0x02, 0x03, 0x04, 0x05, 0x06, 0x30, 0x31, 0xA0, 0xA1):
            return False
        size, at = _length(data, at + 1)
        if size < 0 or at + size > len(data):
            return False
        at += size
    return has_version and len(members) >= 2 or members == [0x30, 0x04]


def ssh_key_size(read: Callable[[int, int], bytes], size: int) -> int:
    """Bytes of the SSH private key at the start of ``size`` bytes, 0 if there
    is none.  ``read`` returns the bytes from one place to another; only the
    lengths of the key's fields are read."""
    def after_fields(at: int, count: int) -> int:
        for _ in range(count):
            if at + 4 > size:
                return size + 1
            at += 4 + int.from_bytes(read(at, at + 4))
        return at

    if read(0, len(_SSH)) != _SSH:
        return 0
    at = after_fields(len(_SSH), 3)
    keys = int.from_bytes(read(at, at + 4)) if at + 4 <= size else 0
    end = after_fields(at + 4, keys + 1) if 0 < keys < 100 else 0
    return end if end <= size else 0


def _base64(value: str) -> bytes:
    value = value.rstrip("=").replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(value + "=" * (-len(value) % 4), validate=True)
    except binascii.Error:
        return b""


def _hex(value: str) -> bytes:
    found = _HEX_WORD.match(value)
    return bytes.fromhex(found[0]) if found else b""


def _key_at(value: str, at: int) -> tuple[int, int]:
    """Characters and kind of the key that begins at ``at``; 0 characters if none does."""
    if not _BEGINS.match(value, at):
        return 0, 0
    size = len(value) - at
    for decode, bits in ((_hex, 4), (_base64, 6)):
        head = decode(value[at:at + 24])
        if head[:1] == b"0":
            length, begin = _length(head, 1)
            chars = -(-(begin + length) * 8 // bits)
            if 0 < length and chars <= size and is_der_key(decode(value[at:at + chars])[:begin + length]):
                return chars, 3
        elif head.startswith(_SSH[:12]):
            def read(start: int, end: int) -> bytes:
                # Three bytes take a whole number of characters.
                chars = slice(at + start // 3 * 24 // bits, at + -(-end // 3) * 24 // bits)
                return decode(value[chars])[start % 3:start % 3 + end - start]
            if length := ssh_key_size(read, size * bits // 8):
                return -(-length * 8 // bits), 4
    return 0, 0


def _encoded_keys(text: str) -> Iterator[tuple[int, int, int]]:
    """Start, end and kind of the keys in base64 or hex.  They begin and end with a line."""
    for m in _ENCODED.finditer(text):
        lines = [(x.start() + m.start(), x.end() + m.start()) for x in re.finditer(r"[^\r\n=]+", m[0])]
        value = "".join(text[a:b] for a, b in lines)
        begins = list(accumulate((b - a for a, b in lines), initial=0))
        ends = dict(zip(begins[1:], (b for _, b in lines[:-1]))) | {len(value): m.end()}
        done = 0
        for (start, _), at in zip(lines, begins):
            if at >= done:
                size, kind = _key_at(value, at)
                if size and at + size in ends:
                    done = at + size
                    yield start, ends[done], kind


def _is_token(value: str) -> bool:
    try:
        header = json.loads(_base64(value.split(".", 1)[0]))
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def find_secrets(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of all secrets, in code points, by start and kind."""
    found = []
    if ":" in text or "=" in text:
        found += [(*m.span(), 0) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(*m.span(), 1) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(*m.span(), 2) for m in _HEX.finditer(text)]
    if "eyJ" in text:
        found += [(*m.span(), 5) for m in _TOKEN.finditer(text) if _is_token(m[0])]
    found += _encoded_keys(text)
    return [(a, b, KINDS[k]) for a, b, k in sorted(found, key=lambda x: (x[0], x[2]))]


_SPANS = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType()),
                                   T.StructField("kind", T.StringType())]))


def _scan(output: str) -> Callable:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))
        for b in batches:
            spans = [[dict(zip(("start", "end", "kind"), s)) for s in find_secrets(t.as_py() or "")]
                     for t in b.column("text")]
            yield texts.batch([*b.schema.names, output], *b.columns, pa.array(spans, kind))
    return scan


def with_secrets(docs: DataFrame, output: str = "secrets") -> DataFrame:
    """The input rows with all secrets of ``text``: an array of start, end
    (exclusive, in code points) and kind, by start and then kind.

    Kinds: ``assign`` (a value given to a name like password), ``access`` (a
    cloud access key id), ``hex`` (a long hex value), and, confirmed by
    decoding, ``der`` and ``ssh`` (private keys) and ``jwt`` (signed tokens).  A null
    text has none.  A column named like ``output`` is replaced.
    """
    docs = docs.drop(output)
    schema = T.StructType([*docs.schema.fields, T.StructField(output, _SPANS)])
    return docs.mapInArrow(_scan(output), schema)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by kind and their spans."""
    found = with_secrets(tables.load(spark, folder, "documents").select("doc_id", "text"))

    def count(kind: str):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    basic = ("assign", "access", "hex")
    base = F.filter("secrets", lambda s: s["kind"].isin(*basic))
    return found.select("doc_id", *map(count, basic), F.sha2(joined(base), 256).alias("base_sha256"),
                        joined(F.col("secrets")).alias("spans"), *[count(k) for k in KINDS if k not in basic])
