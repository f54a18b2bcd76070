"""Texts stored as independent compressed frames that can be entered anywhere.

A text's UTF-8 bytes are cut into frames of at most ``FRAME_BYTES``, each
compressed on its own, with the number of units and characters up to its end.
A position given in units is found by decompressing one frame; whole frames can
be put into another order without touching their contents.

A unit is a word with the white space before it, or white space that ends the
text.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Most bytes of text in a frame.
FRAME_BYTES = 1 << 16
FRAMES = T.ArrayType(T.StructType([T.StructField("units", T.LongType()), T.StructField("chars", T.LongType()),
                                   T.StructField("data", T.BinaryType())]))
_ARROW = pa.list_(pa.struct([("units", pa.int64()), ("chars", pa.int64()), ("data", pa.binary())]))
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_pack = zstandard.ZstdCompressor(level=3)
_unpack = zstandard.ZstdDecompressor()


class Frame(NamedTuple):
    units: int  # units that begin up to the end of this frame
    chars: int  # characters up to there
    data: bytes


def pack(part: bytes) -> bytes:
    return _pack.compress(part)


def unpack(frame: bytes) -> bytes:
    return _unpack.decompress(frame)


def _breaks(data: np.ndarray) -> np.ndarray:
    """Where white space follows a word."""
    space = _SPACE[data]
    return np.flatnonzero(space[1:] & ~space[:-1]) + 1


def _chars(data: np.ndarray) -> int:
    return int(np.count_nonzero((data & 0xC0) != 0x80))


def compress(text: bytes, size: int = FRAME_BYTES) -> list[Frame]:
    """The frames of one text; an empty text has none."""
    frames, at, units, chars = [], 0, 1, 0
    while at < len(text):
        to = min(at + size, len(text))
        while to < len(text) and text[to] & 0xC0 == 0x80:
            to -= 1
        data = np.frombuffer(text, np.uint8, to - at, at)
        units += len(_breaks(data))
        if at and _SPACE[data[0]] and not _SPACE[text[at - 1]]:
            units += 1
        chars += _chars(data)
        frames.append(Frame(units, chars, pack(text[at:to])))
        at = to
    return frames


class Place(NamedTuple):
    """A position in a text: the frame, the byte in it, the characters before."""

    frame: int
    byte: int
    chars: int


def find(frames: list[Frame], unit: int) -> Place:
    """Where unit number ``unit`` begins (or the text ends).  Only the frame that
    holds the place is decompressed."""
    number = bisect_right(frames, unit, key=lambda f: f.units)
    if number == len(frames):
        return Place(number, 0, frames[-1].chars if frames else 0)
    units, chars = frames[number - 1][:2] if number else (0, 0)
    data = np.frombuffer(unpack(frames[number].data), np.uint8)
    starts = _breaks(data)
    if len(starts) < frames[number].units - units:  # the frame itself begins with a unit
        starts = np.append(0, starts)
    byte = int(starts[unit - units])
    return Place(number, byte, chars + _chars(data[:byte]))


def between(frames: list[Frame], start: Place, end: Place) -> Iterator[bytes]:
    """Compressed frames of the text from ``start`` to ``end``.  Frames that lie
    inside are passed on as they are; those cut are compressed anew."""
    for number in range(start.frame, min(end.frame + 1, len(frames))):
        a = start.byte if number == start.frame else 0
        if number == end.frame:
            part = unpack(frames[number].data)[a:end.byte]
        elif a:
            part = unpack(frames[number].data)[a:]
        else:
            yield frames[number].data
            continue
        if part:
            yield pack(part)


def stored(texts: DataFrame, name: str = "frames") -> DataFrame:
    """The rows with ``text`` replaced by its frames; a null text counts as empty."""
    fields = [f for f in texts.schema.fields if f.name not in ("text", name)]

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = [[f._asdict() for f in compress(t)] if t else []
                    for t in (x.as_buffer().to_pybytes() if x.is_valid else b"" for x in b.column("text").cast(pa.binary()))]
            yield pa.RecordBatch.from_arrays([*(b.column(f.name) for f in fields), pa.array(rows, _ARROW)],
                                             names=[*(f.name for f in fields), name])
    return texts.mapInArrow(scan, T.StructType([*fields, T.StructField(name, FRAMES)]))
