"""Secrets and their structural confirmation.  All credentials here are made up for the tests."""

import base64
import hashlib
import re
from time import perf_counter

import pytest

from flowscope.llm.secrets import document_secrets, find_secrets, with_secrets
from tests.support import data_dir


def der(tag, *parts):
    body = b"".join(parts)
    size = bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2)
    return bytes([tag]) + size + body


def field(data):
    return len(data).to_bytes(4) + data


KEY = der(0x30, der(2, b"\0"), *(der(2, hashlib.shake_128(b"made up").digest(n)) for n in (90, 3, 100)))
PUBLIC = field(b"ssh-ed25519") + field(bytes(range(32)))
SSH = (b"openssh-key-v1\0" + field(b"none") * 2 + field(b"") + (1).to_bytes(4) + field(PUBLIC)
       + field(hashlib.shake_128(b"made up").digest(136)))
SPKI = der(0x30, der(0x30, der(6, b"+ep")), der(3, bytes(33)))
CERTIFICATE = der(0x30, der(0x30, der(2, b"\5"), bytes([5, 0]) * 20), der(0x30, der(6, b"+ep")), der(3, bytes(65)))
ENCRYPTED = der(0x30, der(0x30, der(6, b"+ep")), der(4, hashlib.shake_128(b"made up").digest(64)))
TOKEN = ".".join(base64.urlsafe_b64encode(x).decode().rstrip("=") for x in (b'{"alg":"HS256"}', b'{"sub":"x"}', b"signature"))


@pytest.mark.parametrize("text, kinds", [
    (base64.b64encode(KEY).decode(), ["der"]), (KEY.hex().upper(), ["der"]), (KEY.hex(), ["hex", "der"]),
    (base64.encodebytes(KEY).decode(), ["der"]), (base64.b64encode(KEY[:-1]).decode(), []),
    (base64.b64encode(SSH).decode(), ["ssh"]), (SSH.hex().upper(), ["ssh", "hex", "hex"]), (base64.b64encode(SSH[:-9]).decode(), []),
    ("ssh-ed25519 " + base64.b64encode(PUBLIC).decode(), []), (base64.b64encode(SPKI).decode(), []),
    (base64.encodebytes(CERTIFICATE).decode(), []), (base64.b64encode(ENCRYPTED).decode(), ["der"]), (TOKEN, ["jwt"]), ("eyJub25lIjoxfQ.abcdef.abcdef", []),
    ("é Password = 'abc123' ", ["assign"]), ("token: short api_key=longer", ["assign"]), ("to\u212aen=abcdef", []),
    ("AKIA" + "A1" * 8, ["access"]), ("AKIA" + "A1" * 7, []), ("a" * 23 + " " + "b" * 24, ["hex"]), ("", []),
])
def test_kinds(text, kinds):
    assert [k for _, _, k in find_secrets(text)] == kinds


ED25519 = der(0x30, der(2, b"\0"), der(0x30, der(6, b"+ep")), der(4, der(4, hashlib.shake_128(b"made up").digest(32))))
P256 = b"0\x81\x87" + b"".join((der(2, b"\0"), der(0x30, der(6, bytes(7)), der(6, bytes(8))), der(4, hashlib.shake_128(b"made up").digest(109))))


@pytest.mark.parametrize("key, kind", [(ED25519, "der"), (P256, "der"), (KEY, "der"), (SSH, "ssh")])
@pytest.mark.parametrize("before, after", [
    ("PRIVATE_KEY=", ""), ("-----BEGIN PRIVATE KEY-----\n", "\n-----END PRIVATE KEY-----\n"),
    ("", "\nordinary text"), ("", "\r\nword\r\n"), ("k" * 43 + "\n", "\nword")])
def test_keys_among_other_text(key, kind, before, after):
    value = base64.b64encode(key).decode()
    wrapped = "\n".join(value[i:i + 64] for i in range(0, len(value), 64))
    for body in (value, wrapped):
        assert find_secrets(before + body + after) == [(len(before), len(before + body), kind)]


def test_many_lines_that_begin_like_keys():
    line = base64.b64encode(b"openssh-key-v1\0" + bytes(33)).decode()
    start = perf_counter()
    assert find_secrets("\n".join([line] * 20_000)) == []
    assert perf_counter() - start < 10


def test_columns_and_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "ü token=abcdefg " + "z" * 1_000_000, "x")],
                                 "doc_id bigint, text string, secrets string")
    got = {r.doc_id: [tuple(s) for s in r.secrets] for r in with_secrets(docs).collect()}
    assert got == {1: [], 2: [], 3: [(2, 15, "assign")]}
    assert with_secrets(docs.limit(0)).collect() == []


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_base_patterns_on_whole_table(spark, scale):
    assign = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")

    def base(text):
        spans = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 6]
        spans += [(m.start(), 1, m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        spans += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 24]
        return ",".join(f"{('assign', 'access', 'hex')[k]}:{a}:{b}" for a, k, b in sorted(spans))

    rows = spark.read.parquet(f"{data_dir(scale)}/documents.parquet").select("doc_id", "text").collect()
    want = sorted((str(r.doc_id), hashlib.sha256(base(r.text or "").encode()).hexdigest()) for r in rows)
    assert sorted((str(r.doc_id), r.base_sha256) for r in document_secrets(spark, data_dir(scale)).collect()) == want
