"""Burrows-Wheeler transforms of many strings, and repeated strings found by
merging them.

The transform of a shard lists, in the order of all its suffixes, the byte before
each suffix.  It is as long as the strings themselves and leads from each suffix
to the one that begins a byte earlier.  Shards are merged without sorting their
suffixes again: suffixes interleaved by their first n bytes become, after one
stable distribution by the byte before them, suffixes interleaved by n + 1 bytes.
Suffixes that share these bytes form an interval; those left alone can drop out,
because whatever is longer is alone too.  To find strings of one length, only the
suffixes that follow such a string are led back through it.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Transform(NamedTuple):
    """One shard.  ``heads`` has the row of each string's first suffix, where
    ``before`` means nothing."""

    before: np.ndarray
    heads: np.ndarray


def _suffix_ranks(symbols: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Order numbers of all suffixes (equal ones share theirs).  ``symbols`` are
    under 512, 0 ends a string; ``left`` is what remains of the string."""
    key = symbols.astype(np.int64)
    depth = 7
    for j in range(1, depth):
        rest = np.append(key[1:], 0)
        rest[symbols == 0] = 0
        key = (symbols.astype(np.int64) << (9 * j)) | rest
    order = np.argsort(key)
    part, rank = np.arange(len(key)), np.zeros(len(key), np.int64)
    old = np.zeros(len(key), np.int64)
    while len(part):
        key, old = key[order], old[order]
        place = np.arange(len(key))
        new = np.diff(key, prepend=-1) != 0
        first = np.maximum.accumulate(np.where(new, place, 0))
        group = np.maximum.accumulate(np.where(np.diff(old, prepend=-1) != 0, place, 0))
        part = part[order]
        rank[part] = old + first - group
        several = ~(new & np.append(new[1:], True))
        part = part[several & (left[part] >= depth)]
        old = rank[part]
        key = (old << 32) | rank[part + depth]
        order = np.argsort(key)
        depth *= 2
    return rank


def transforms(data: np.ndarray, lengths: np.ndarray, sizes: np.ndarray) -> list[Transform]:
    """Transforms of strings that lie one after another in ``data``: one of the first
    ``sizes[0]`` strings, one of the next ``sizes[1]`` and so on.  All are sorted at
    once, so many small transforms cost no more than a large one."""
    ends = np.cumsum(lengths + 1) - 1
    symbols = np.zeros(len(data) + len(lengths), np.uint16)
    inside = np.ones(len(symbols), bool)
    inside[ends] = False
    symbols[inside] = data.astype(np.uint16) + 1
    left = np.repeat(ends, lengths + 1) - np.arange(len(symbols))
    rank = _suffix_ranks(symbols, left)
    # Equal suffixes stay in the order of their strings.
    order = np.argsort((rank << 32) | np.arange(len(symbols)))
    lasts = np.cumsum(sizes)
    cuts = np.append(0, (ends + 1)[lasts - 1])
    if len(sizes) > 1:
        owner = np.repeat(np.arange(len(sizes)), np.diff(cuts))
        order = order[np.argsort(owner[order], kind="stable")]
    before = (np.append(0, symbols[:-1]) - 1).astype(np.uint8)[order]
    row = np.empty(len(order), np.int64)
    row[order] = np.arange(len(order))
    heads = row[ends - lengths] - np.repeat(cuts[:-1], sizes)
    return [Transform(before[a:b], heads[i:j])
            for a, b, i, j in zip(cuts, cuts[1:], np.append(0, lasts), lasts)]


def transform(data: np.ndarray, lengths: np.ndarray) -> Transform:
    """The transform of strings that lie one after another in ``data``."""
    return transforms(data, lengths, np.array([len(lengths)]))[0]


def _next_rows(t: Transform) -> np.ndarray:
    """For each suffix the row of the one that begins a byte later."""
    symbols = t.before.astype(np.uint16) + 1
    symbols[t.heads] = 0  # nothing stands before a string
    return np.argsort(symbols, kind="stable").astype(np.int32)


class Merged(NamedTuple):
    """Suffixes that share their first bytes with others: the string's number over
    all shards, the byte in it and the interval."""

    string: np.ndarray
    offset: np.ndarray
    interval: np.ndarray


def _byte_earlier(byte: np.ndarray, earlier: np.ndarray, interval: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Interleave suffixes by one byte more: those that begin at ``byte``, just before
    the given ones.  Suffixes alone in their interval are left out."""
    order = np.argsort(byte, kind="stable")
    byte, interval = byte[order], interval[order]
    new = np.ones(len(order) + 1, bool)
    new[1:-1] = (byte[1:] != byte[:-1]) | (interval[1:] != interval[:-1])
    several = ~(new[:-1] & new[1:])
    return earlier[order[several]], np.cumsum(new[:-1], dtype=np.int32)[several]


def repeated(shards: list[Transform], depth: int) -> Merged:
    """All places where ``depth`` bytes begin that also begin elsewhere."""
    base = np.cumsum([0] + [len(t.before) for t in shards]).astype(np.int32)
    before = np.concatenate([t.before for t in shards])
    heads = np.concatenate([t.heads + b for t, b in zip(shards, base)])
    later = np.concatenate([_next_rows(t) + b for t, b in zip(shards, base)])
    earlier = np.empty_like(later)
    earlier[later] = np.arange(len(later), dtype=np.int32)

    string, offset = np.zeros(len(before), np.int32), np.zeros(len(before), np.int32)
    is_head = np.zeros(len(before), bool)
    is_head[heads] = True
    at, number, step = heads, np.arange(len(heads), dtype=np.int32), 0
    while len(at):
        string[at], offset[at] = number, step
        at, step = later[at], step + 1
        on = ~is_head[at]
        at, number = at[on], number[on]

    # Only suffixes with ``depth`` bytes before them lead to a place sought.
    rows = np.flatnonzero(offset >= depth).astype(np.int32)
    interval = np.zeros(len(rows), np.int32)
    for _ in range(depth):
        rows, interval = _byte_earlier(before[rows], earlier[rows], interval)
    return Merged(string[rows], offset[rows], interval)
