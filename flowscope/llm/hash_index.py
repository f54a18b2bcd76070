"""A minimal perfect hash over 64-bit keys, built and probed with NumPy.

Each level is a bit array.  A key sets its bit at the first level where no
other key wants the same one; the number of set bits before it is the key's
slot.  Every key gets its own slot in ``0..n-1``, so values lie in plain
arrays without gaps, at about 3 bits a key for the index itself.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from flowscope.llm.texts import mix

#: Bits of a level for each key that reaches it.
ROOM = 2


class Index(NamedTuple):
    sizes: np.ndarray  # bits of each level
    bits: np.ndarray  # all levels' bits, packed
    ranks: np.ndarray  # set bits before each byte


def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(keys + np.uint64(level)) % np.uint64(size)).astype(np.int64)


def build(keys: np.ndarray) -> Index:
    """Index distinct ``keys``."""
    sizes, levels = [], []
    while len(keys):
        size = ROOM * len(keys) + 8
        place = _place(keys, len(sizes), size)
        alone = np.bincount(place, minlength=size) == 1
        sizes.append(size)
        levels.append(alone)
        keys = keys[~alone[place]]
    bits = np.packbits(np.concatenate(levels) if levels else np.zeros(0, bool))
    ranks = np.concatenate([[0], np.cumsum(np.bitwise_count(bits), dtype=np.int64)])
    return Index(np.array(sizes, np.int64), bits, ranks)


def slots(index: Index, keys: np.ndarray) -> np.ndarray:
    """The slot of each key; any slot or -1 for a key that was not indexed."""
    found = np.full(len(keys), -1, np.int64)
    left, base = np.arange(len(keys)), 0
    for level, size in enumerate(index.sizes):
        at = base + _place(keys[left], level, int(size))
        byte = index.bits[at >> 3]
        hit = (byte >> (7 - (at & 7)).astype(np.uint8)) & 1 == 1
        inside = np.bitwise_count(byte[hit] >> (8 - (at[hit] & 7)).astype(np.uint16))
        found[left[hit]] = index.ranks[at[hit] >> 3] + inside
        left, base = left[~hit], base + int(size)
    return found
