"""Scanning and hashing whole Arrow string columns with NumPy.

Texts are never turned into Python strings here: a column's UTF-8 bytes are
cut into runs of rows of about one megabyte, and words, lines and windows of
words are found and hashed for a whole run at once.

The hashes are polynomial range hashes modulo 2^64 over random-looking values,
finished with a mixing step.  They are repeatable everywhere but are not meant
to withstand texts built to collide.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Rows are taken together up to this many bytes; a longer text goes alone.
RUN_BYTES = 1 << 20

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x.astype(_U, copy=True)
    x ^= x >> _U(32)
    x *= _U(0xD6E8FEB86659FD93)
    x ^= x >> _U(32)
    x *= _U(0xD6E8FEB86659FD93)
    x ^= x >> _U(32)
    return x


def mix_one(x: int) -> int:
    """``mix`` for a single number."""
    x &= 0xFFFFFFFFFFFFFFFF
    x ^= x >> 32
    x = x * 0xD6E8FEB86659FD93 & 0xFFFFFFFFFFFFFFFF
    x ^= x >> 32
    x = x * 0xD6E8FEB86659FD93 & 0xFFFFFFFFFFFFFFFF
    return x ^ x >> 32


_BYTE_VALUES = mix(np.arange(1, 257, dtype=_U) * _U(_BASE))


def byte_values(data: np.ndarray) -> np.ndarray:
    """What ``range_hashes`` takes for bytes."""
    return _BYTE_VALUES[data]


_powers = {"up": np.ones(1, _U), "down": np.ones(1, _U)}


def _power(kind: str, n: int) -> np.ndarray:
    if len(_powers[kind]) < n:
        base = _BASE if kind == "up" else pow(_BASE, -1, 1 << 64)
        steps = np.full(max(n, 2 * RUN_BYTES), base, _U)
        steps[0] = 1
        _powers[kind] = np.multiply.accumulate(steps)
    return _powers[kind][:n]


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of ``values[start:end]`` for each range, in linear time."""
    total = np.zeros(len(values) + 1, _U)
    np.cumsum(values * _power("up", len(values)), out=total[1:])
    sums = (total[ends] - total[starts]) * _power("down", len(values) + 1)[starts]
    return mix(sums + (ends - starts).astype(_U))


def second_hash(h: np.ndarray) -> np.ndarray:
    """Values for an independent hash of the same sequence."""
    return mix(h ^ _U(0x5851F42D4C957F2D))


class Run(NamedTuple):
    """Some consecutive rows: text i is ``data[bounds[i]:bounds[i + 1]]``."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    @property
    def rows(self) -> slice:
        return slice(self.first, self.first + len(self.bounds) - 1)


def runs(column: pa.Array, size: int = RUN_BYTES) -> Iterator[Run]:
    """Cut a string column into runs of rows of about ``size`` bytes; a null
    counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    n = len(column)
    if not n:
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + n + 1]
    whole = column.buffers()[2]
    data = np.frombuffer(whole, np.uint8) if whole is not None else np.zeros(0, np.uint8)
    at = 0
    while at < n:
        to = int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1
        to = min(max(to, at + 1), n)
        yield Run(at, data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at])
        at = to


class Words(NamedTuple):
    """The words of a run: text i has words ``bounds[i]`` to ``bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray


def words(run: Run) -> Words:
    """Maximal stretches without ASCII white space, and their hashes."""
    solid = ~_SPACE[run.data]
    before, after = np.zeros_like(solid), np.zeros_like(solid)
    before[1:], after[:-1] = solid[:-1], solid[1:]
    inner = run.bounds[(run.bounds > 0) & (run.bounds < len(solid))]
    before[inner] = False
    after[inner - 1] = False
    starts = np.flatnonzero(solid & ~before)
    ends = np.flatnonzero(solid & ~after) + 1
    return Words(starts, ends, np.searchsorted(starts, run.bounds),
                 range_hashes(_BYTE_VALUES[run.data], starts, ends))


def window_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """The hash of each window of ``length`` consecutive values."""
    starts = np.arange(max(0, len(values) - length + 1))
    return range_hashes(values, starts, starts + length)


class Lines(NamedTuple):
    """The lines of a run: row in the run, number in the text, key hashes and
    the key's length in characters."""

    row: np.ndarray
    number: np.ndarray
    hash1: np.ndarray
    hash2: np.ndarray
    length: np.ndarray


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def lines(run: Run) -> Lines:
    """Lines cut at newlines; the key is the line without white space at its
    ends and with A-Z in lower case."""
    rows = len(run.bounds) - 1
    cut = np.flatnonzero(run.data == 10)
    row_of_cut = np.searchsorted(run.bounds, cut, "right") - 1
    row = np.concatenate([np.arange(rows), row_of_cut])
    order = np.argsort(row, kind="stable")
    starts = np.concatenate([run.bounds[:-1], cut + 1])[order]
    row = row[order]
    last = np.concatenate([row_of_cut, np.arange(rows)])
    ends = np.concatenate([cut, run.bounds[1:]])[np.argsort(last, kind="stable")]
    number = np.arange(len(row)) - np.searchsorted(row, row)
    solid = np.flatnonzero(~_SPACE[run.data])
    a, b = np.searchsorted(solid, starts), np.searchsorted(solid, ends)
    full = b > a
    if len(solid):
        starts = np.where(full, solid[np.minimum(a, len(solid) - 1)], starts)
        ends = np.where(full, solid[np.maximum(b, 1) - 1] + 1, starts)
    else:
        ends = starts
    values = _BYTE_VALUES[_LOWER[run.data]]
    chars = np.zeros(len(run.data) + 1, np.int64)
    np.cumsum((run.data & 0xC0) != 0x80, out=chars[1:])
    return Lines(row, number, range_hashes(values, starts, ends),
                 range_hashes(second_hash(values), starts, ends), chars[ends] - chars[starts])


def as_long(x: np.ndarray) -> np.ndarray:
    """Unsigned hashes as the signed integers that Spark stores."""
    return np.ascontiguousarray(x).view(np.int64)


def batch(names: list[str], *columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names=names)
