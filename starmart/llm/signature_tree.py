"""Join of similar token sets by a tree of signatures."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_CHILDREN = 8
_AT_ONCE = 1 << 16  # pairs of nodes looked at together


class _Level(NamedTuple):
    bits: np.ndarray  # OR of the token bitmaps below each node
    least: np.ndarray  # sizes of the smallest and largest set below
    most: np.ndarray
    slack: np.ndarray  # least of bits set less tokens held, below; 0 where every token has a bit of its own


def _needed(a: np.ndarray, b: np.ndarray, similarity: float) -> np.ndarray:
    """Common tokens that sets of these sizes need, a little less for rounding."""
    return (a + b) * (similarity / (1 + similarity)) - 1e-6


def _merge(first: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the components of each pair; ``first`` holds the first set of every set's component."""
    while (apart := first[a] != first[b]).any():
        a, b = a[apart], b[apart]
        x, y = first[a], first[b]
        np.minimum.at(first, np.maximum(x, y), np.minimum(x, y))
        while (first[first] != first).any():
            first[:] = first[first]


def _join(first: np.ndarray, sets: np.ndarray, bits: np.ndarray, sizes: np.ndarray, slack: np.ndarray, similarity: float) -> None:
    """Merge the components of all ``sets`` that may be similar by their bitmaps.

    Leaves are the sets by size; a node above holds the OR of its children's
    bitmaps and their range of sizes. The join descends from the root and itself
    to pairs of leaves. It leaves a pair of nodes where sizes are too far apart,
    or where the bits in common are too few for any two sets below, and a pair of
    leaves that are joined already.
    """
    order = np.argsort(sizes, kind="stable")
    sets, sizes = sets[order], sizes[order].astype(np.int64)
    levels = [_Level(bits[order], sizes, sizes, slack[order])]
    while len(levels[-1].bits) > 1:
        below, at = levels[-1], np.arange(0, len(levels[-1].bits), _CHILDREN)
        levels.append(
            _Level(
                np.bitwise_or.reduceat(below.bits, at),
                np.minimum.reduceat(below.least, at),
                np.maximum.reduceat(below.most, at),
                np.minimum.reduceat(below.slack, at),
            )
        )

    waiting = [(len(levels) - 1, np.zeros(1, int), np.zeros(1, int))]
    at_once = max(256, _AT_ONCE * 8 // bits.shape[1])
    while waiting:
        depth, a, b = waiting.pop()
        if len(a) > at_once:
            waiting.append((depth, a[at_once:], b[at_once:]))
            a, b = a[:at_once], b[:at_once]
        level = levels[depth]
        near = similarity * level.least[b] <= level.most[a] + 1e-6  # a never holds the larger sets
        if not depth:
            near &= first[sets[a]] != first[sets[b]]
        a, b = a[near], b[near]
        common = np.bitwise_count(level.bits[a] & level.bits[b]).sum(1, dtype=np.int64)
        near = common >= _needed(level.least[a], level.least[b], similarity) + np.maximum(level.slack[a], level.slack[b])
        a, b = a[near], b[near]
        if depth:
            last = len(levels[depth - 1].bits)
            step = np.arange(_CHILDREN)
            a = (a[:, None, None] * _CHILDREN + step[:, None] + 0 * step).reshape(-1)
            b = (b[:, None, None] * _CHILDREN + step + 0 * step[:, None]).reshape(-1)
            keep = (a < last) & (b < last) & ((a < b) | ((a == b) & (depth > 1)))
            if keep.any():
                waiting.append((depth - 1, a[keep], b[keep]))
        else:
            _merge(first, sets[a], sets[b])


def similar_sets(tokens: np.ndarray, sizes: np.ndarray, similarity: float) -> np.ndarray:
    """For each set, the first set that a chain of links joins it to.

    ``tokens`` are the distinct tokens of all sets, one set after the other, of
    ``sizes``. Two sets are linked if their Jaccard similarity reaches
    ``similarity``. Each token that two or more sets hold has a bit of its own, so
    the bits that two sets have in common are their exact overlap.
    """
    n = len(sizes)
    owner = np.repeat(np.arange(n), sizes)
    _, which, uses = np.unique(tokens, return_inverse=True, return_counts=True)
    number = np.cumsum(uses > 1) - 1
    shared = uses[which] > 1
    width = max(1, -(-(int(number[-1]) + 1 if len(number) else 0) // 64))
    bits = np.zeros((n, width), np.uint64)
    bit = number[which[shared]]
    np.bitwise_or.at(bits, (owner[shared], bit // 64), np.uint64(1) << (bit % 64).astype(np.uint64))
    first = np.arange(n)
    _join(first, first.copy(), bits, sizes, np.zeros(n, int), similarity)
    return first


def sketch(tokens: np.ndarray) -> bytes:
    """A bitmap of the low bits of a set's hashed tokens, of two to four bits a token."""
    width = max(64, 1 << int(2 * len(tokens) - 1).bit_length())
    bits = np.zeros(width, np.uint8)
    bits[(tokens & np.uint64(width - 1)).astype(np.int64)] = 1
    return np.packbits(bits, bitorder="little").tobytes()


def maybe_similar_sets(sketches: list[np.ndarray], sizes: np.ndarray, similarity: float) -> np.ndarray:
    """For each set, the first set that a chain of possible links joins it to.

    ``sketches`` are the sets' bitmaps as 64-bit words. A bit that only one of two
    sets has stands for at least one token that the other lacks, so no link is
    missed. Bitmaps of twice the width are folded to be compared with narrower ones.
    """
    first = np.arange(len(sizes))
    widths = np.array([len(x) for x in sketches])
    for width in np.unique(widths).tolist():
        same = np.flatnonzero(widths == width)
        wider = np.flatnonzero((widths == 2 * width) & (similarity * sizes <= sizes[same].max() + 1e-6))
        for sets in (same, np.concatenate((same, wider))) if len(wider) else (same,):
            bits = np.stack([np.bitwise_or.reduce(sketches[i].reshape(-1, width)) for i in sets.tolist()])
            _join(first, sets, bits, sizes[sets], np.bitwise_count(bits).sum(1, dtype=np.int64) - sizes[sets], similarity)
    return first
