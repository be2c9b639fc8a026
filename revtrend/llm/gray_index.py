"""A hierarchical index over 64-bit codes for finding those that differ in few bits.

Codes are sorted by Gray rank, so neighbours share long bit patterns. Four neighbours form a
node, four nodes the next, and so on; each node keeps the bits on which all its codes agree,
as a mask and a pattern. Two nodes whose shared patterns already differ in more bits than
allowed hold no close codes between them and are dropped together.
"""

from __future__ import annotations

import numpy as np

FANOUT = 4
PAIRS_AT_ONCE = 250_000


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each code in the reflected Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the classes of ``a[i]`` and ``b[i]``; a class is labelled by its smallest position."""
    while True:
        x, y = labels[a], labels[b]
        apart = x != y
        if not apart.any():
            return labels
        a, b = a[apart], b[apart]
        x, y = x[apart], y[apart]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(nxt := labels[labels], labels):
            labels = nxt


class _Level:
    """Nodes of one height: the first child of each, and the bits its codes share."""

    def __init__(self, group: np.ndarray, place: np.ndarray, first: np.ndarray, ones: np.ndarray, some: np.ndarray):
        self.group, self.place, self.first, self.ones = group, place, first, ones
        self.some, self.shared = some, ~(ones ^ some)

    def parent(self) -> "_Level":
        place = self.place // FANOUT
        new = np.ones(len(place), dtype=bool)
        new[1:] = (place[1:] != place[:-1]) | (self.group[1:] != self.group[:-1])
        at = np.flatnonzero(new)
        return _Level(self.group[at], place[at], np.append(at, len(place)), np.bitwise_and.reduceat(self.ones, at), np.bitwise_or.reduceat(self.some, at))


def _class_bounds(levels: list[_Level], labels: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Smallest and largest class label below each node."""
    bounds = [(labels, labels)]
    for level in levels[1:]:
        low, high = bounds[-1]
        bounds.append((np.minimum.reduceat(low, level.first[:-1]), np.maximum.reduceat(high, level.first[:-1])))
    return bounds


def close_classes(groups: np.ndarray, codes: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Connect codes of the same group that differ in at most ``max_bits`` bits.

    Returns two equally long code arrays: every code that is not the first of its class,
    and the first code of that class. Pairs already known to be connected are skipped,
    so a dense cluster does not cost the square of its size.
    """
    order = np.lexsort((gray_rank(codes), groups))
    groups, codes = groups[order], codes[order]
    n = len(codes)
    if n < 2:
        return codes[:0], codes[:0]
    start = np.flatnonzero(np.append(True, groups[1:] != groups[:-1]))
    size = np.diff(np.append(start, n))
    place = np.arange(n) - np.repeat(start, size)
    labels = np.arange(n)
    for step in (1, 2, 3):
        near = np.flatnonzero((groups[step:] == groups[:-step]) & (np.bitwise_count(codes[step:] ^ codes[:-step]) <= max_bits))
        labels = merge(labels, near, near + step)
    levels = [_Level(groups, place, np.arange(n + 1), codes, codes)]
    while len(levels[-1].group) > len(start):
        levels.append(levels[-1].parent())
    bounds = _class_bounds(levels, labels)
    top = np.flatnonzero(size > 1)
    todo = [(len(levels) - 1, top, top)]
    steps = np.arange(FANOUT)
    while todo:
        height, a, b = todo.pop()
        if len(a) > PAIRS_AT_ONCE:
            half = len(a) // 2
            todo += [(height, a[half:], b[half:]), (height, a[:half], b[:half])]
            continue
        level = levels[height]
        low, high = bounds[height]
        known = (low[a] == high[a]) & (low[b] == high[b]) & (low[a] == low[b])
        apart = np.bitwise_count((level.ones[a] ^ level.ones[b]) & level.shared[a] & level.shared[b])
        keep = ~known & (apart <= max_bits)
        a, b = a[keep], b[keep]
        if not len(a):
            continue
        if height == 0:
            labels = merge(labels, a, b)
            bounds = _class_bounds(levels, labels)
            continue
        below_a, below_b = level.first[a][:, None] + steps, level.first[b][:, None] + steps
        x, y = np.broadcast_arrays(below_a[:, :, None], below_b[:, None, :])
        real = (x < level.first[a + 1][:, None, None]) & (y < level.first[b + 1][:, None, None])
        real &= (x < y) | ((a != b)[:, None, None]) | ((x == y) & (height > 1))
        todo.append((height - 1, x[real], y[real]))
    other = np.flatnonzero(labels != np.arange(n))
    return codes[other], codes[labels[other]]
