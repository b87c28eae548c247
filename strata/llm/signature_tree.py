"""Signature trees over groups of shingle sets.

A leaf is a set: its size, a bitmap of its hashed shingles, and how many
shingles share a bit with another.  A node holds the OR of its children's
bitmaps and the range of their sizes.  Two nodes can only hold a linked pair if
their size ranges are close enough and if the bits they share, with the
shingles that share bits, could make up the overlap that the smallest sizes
need.  Walking pairs of nodes from the roots down leaves few pairs of leaves.
All groups of a batch are walked together, as arrays.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

#: Children of a node, and node pairs compared at once.
FAN, PAIRS = 4, 1 << 15


@dataclass
class Level:
    """Nodes of one height; ``first`` and ``count`` say where a node's children lie below."""

    group: np.ndarray
    low: np.ndarray
    high: np.ndarray
    excess: np.ndarray
    bits: np.ndarray
    #: Lowest and highest component among the leaves; equal if all are linked already.
    joined: np.ndarray
    joined_high: np.ndarray
    first: np.ndarray | None = None
    count: np.ndarray | None = None


def grow(leaves: Level) -> list[Level]:
    """All levels from the leaves up to one root per group.  Leaves of a group lie together."""
    levels = [leaves]
    place = np.arange(len(leaves.group)) - np.searchsorted(leaves.group, leaves.group)
    while place.any():
        below, place = levels[-1], place // FAN
        new = np.flatnonzero(np.r_[True, (np.diff(below.group) != 0) | (np.diff(place) != 0)])
        levels.append(Level(
            below.group[new], np.minimum.reduceat(below.low, new), np.maximum.reduceat(below.high, new),
            np.maximum.reduceat(below.excess, new), np.bitwise_or.reduceat(below.bits, new, axis=0),
            np.minimum.reduceat(below.joined, new), np.maximum.reduceat(below.joined_high, new),
            new, np.diff(np.r_[new, len(below.group)])))
        place = place[new]
    return levels


def possible(nodes: Level, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether leaves below ``a`` and ``b`` may link at a similarity of 3/4 and are not joined yet."""
    open_ = (nodes.joined[a] != nodes.joined_high[b]) | (nodes.joined_high[a] != nodes.joined[b])
    near = (4 * nodes.high[b] >= 3 * nodes.low[a]) & (4 * nodes.high[a] >= 3 * nodes.low[b])
    shared = np.bitwise_count(nodes.bits[a] & nodes.bits[b]).sum(axis=1, dtype=np.int64)
    overlap = shared + np.minimum(nodes.excess[a], nodes.excess[b])
    return open_ & near & (7 * overlap >= 3 * (nodes.low[a] + nodes.low[b]))


def walk(levels: list[Level], height: int, a: np.ndarray, b: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of leaves below the node pairs ``a``, ``b`` that could not be ruled out."""
    nodes = levels[height]
    for at in range(0, len(a), PAIRS):
        x, y = a[at:at + PAIRS], b[at:at + PAIRS]
        kept = possible(nodes, x, y)
        x, y = x[kept], y[kept]
        if not len(x):
            continue
        if height == 0:
            yield x, y
            continue
        wide = nodes.count[y]
        n = nodes.count[x] * wide
        pair = np.repeat(np.arange(len(x)), n)
        child = np.arange(len(pair)) - np.repeat(np.cumsum(n) - n, n)
        left, right = nodes.first[x][pair] + child // wide[pair], nodes.first[y][pair] + child % wide[pair]
        once = (left < right) if height == 1 else (left <= right)  # a node against itself meets each pair twice
        once |= (x != y)[pair]
        yield from walk(levels, height - 1, left[once], right[once])


def candidate_pairs(leaves: Level) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of leaves of one group that may be linked and are not joined yet."""
    levels = grow(leaves)
    if len(levels) > 1:
        roots = np.arange(len(levels[-1].group))
        yield from walk(levels, len(levels) - 1, roots, roots)
