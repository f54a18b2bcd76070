"""Rearranging texts so that a model learns to fill in their middle.

A text is cut at two places drawn from its id.  The parts are written as prefix,
suffix, middle or as suffix, prefix, middle, each after its mark.  Texts are read
and written as compressed frames: only frames that are cut are decompressed to
find the places, and digests take one frame at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from flowscope import tables
from flowscope.llm.frames import Frame, Place, between, find, pack, stored, unpack
from flowscope.session import materialize

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MARKS = (PREFIX, SUFFIX, MIDDLE)
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"

_ADDED = {"n": (T.LongType(), pa.int64()), "form": (T.StringType(), pa.string()),
          "prefix_chars": (T.LongType(), pa.int64()), "middle_chars": (T.LongType(), pa.int64()),
          "output": (T.ArrayType(T.BinaryType()), pa.list_(pa.binary())),
          "output_sha256": (T.StringType(), pa.string()), "restored_sha256": (T.StringType(), pa.string())}


def digest(frames: Iterable[bytes]) -> str:
    """SHA-256 of what the frames hold, one after another."""
    h = hashlib.sha256()
    for f in frames:
        h.update(unpack(f))
    return h.hexdigest()


def _has_mark(frames: list[Frame]) -> bool:
    tail = b""
    for f in frames:
        part = tail + unpack(f.data)
        if any(m in part for m in MARKS):
            return True
        tail = part[-2:]
    return False


def restore(output: list[bytes], form: str) -> Iterator[bytes]:
    """The frames of the original text from those of a rearranged one."""
    if form == PLAIN:
        return iter(output)
    parts: dict[bytes, list[bytes]] = {}
    for f in output:
        # Only a mark's own frame is this small and holds one.
        mark = unpack(f) if len(f) < 32 else b""
        if mark in MARKS:
            part = parts.setdefault(mark, [])
        else:
            part.append(f)
    return chain(parts[PREFIX], parts[MIDDLE], parts[SUFFIX])


def rearrange(frames: list[Frame], doc_id: int | None, seed: int, rate: int,
              suffix_first: int) -> tuple[int, str, int | None, int | None, list[bytes]]:
    """Number of units, form, characters of prefix and middle, and output frames."""
    key = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(key[i:i + 8], 16) for i in (0, 8, 16, 24))
    n = frames[-1].units if frames else 0
    if not n or h3 % 100 >= rate or _has_mark(frames):
        return n, PLAIN, None, None, [f.data for f in frames]
    a, b = (find(frames, unit) for unit in sorted((h1 % (n + 1), h2 % (n + 1))))
    prefix = [pack(PREFIX), *between(frames, Place(0, 0, 0), a)]
    middle = [pack(MIDDLE), *between(frames, a, b)]
    suffix = [pack(SUFFIX), *between(frames, b, Place(len(frames), 0, 0))]
    first = h4 % 100 < suffix_first
    output = suffix + prefix + middle if first else prefix + suffix + middle
    return n, SUFFIX_FIRST if first else PREFIX_FIRST, a.chars, b.chars - a.chars, output


def _scan(names: list[str], *settings: int) -> Callable:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = []
            for doc_id, frames in zip(b.column("doc_id").to_pylist(), b.column("frames")):
                row = rearrange([Frame(**f) for f in frames.as_py() or ()], doc_id, *settings)
                rows.append((*row, digest(row[-1]), digest(restore(row[-1], row[1]))))
            added = zip(*rows) if rows else [()] * len(_ADDED)
            yield pa.RecordBatch.from_arrays(
                [*(b.column(c) for c in names), *(pa.array(v, t) for v, (_, t) in zip(added, _ADDED.values()))],
                names=[*names, *_ADDED])
    return scan


def fill_in_middle(docs: DataFrame, seed: int = 42, rate: int = 50, suffix_first: int = 80) -> DataFrame:
    """Rearrange about ``rate`` per cent of the texts, of these ``suffix_first``
    per cent with the suffix in front.

    ``docs`` has ``doc_id`` and ``frames`` (see ``frames.stored``).  Texts that are
    empty or hold a mark stay plain.  Draws depend on the seed and the id alone, so
    repeated rows get the same result; rows without an id share one draw.

    Returns the input rows without ``frames`` and with ``n`` (units), ``form``
    (plain, psm or spm), ``prefix_chars`` and ``middle_chars`` (null if plain),
    ``output`` (compressed frames that together are one zstandard stream of the
    result), ``output_sha256`` and ``restored_sha256`` (of the original text,
    rebuilt from the output).  They replace columns of these names.
    """
    fields = [f for f in docs.schema.fields if f.name not in {"frames", *_ADDED}]
    schema = T.StructType([*fields, *(T.StructField(c, kind) for c, (kind, _) in _ADDED.items())])
    return docs.mapInArrow(_scan([f.name for f in fields], seed, rate, suffix_first), schema)


def rearranged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's form, cut places and digests after rearranging."""
    docs = tables.load(spark, folder, "documents").select("doc_id", "text")
    return fill_in_middle(materialize(stored(docs), "framed-texts")).drop("output")
