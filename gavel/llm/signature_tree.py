"""Exact Jaccard self-join of token sets through a tree of bitmaps.

Sets are sorted so that likely partners are neighbours and packed into leaves.
A node holds the OR of the bitmaps below it and the range of set sizes. Walking
the tree against itself, a pair of nodes is dropped as soon as no two sets
below it can overlap enough to reach the threshold; surviving pairs of sets are
counted exactly.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

BITS = 2048
FANOUT = 16
PAIRS_AT_ONCE = 1 << 15


class _Level:
    """Nodes of one height: bitmaps, least and largest set size, most tokens that share a bit."""

    def __init__(self, bits: np.ndarray, low: np.ndarray, high: np.ndarray, slack: np.ndarray):
        self.bits, self.low, self.high, self.slack = bits, low, high, slack

    def __len__(self) -> int:
        return len(self.low)

    def above(self) -> _Level:
        starts = np.arange(0, len(self), FANOUT)
        return _Level(
            np.bitwise_or.reduceat(self.bits, starts),
            np.minimum.reduceat(self.low, starts),
            np.maximum.reduceat(self.high, starts),
            np.maximum.reduceat(self.slack, starts),
        )

    def may_link(self, p: np.ndarray, q: np.ndarray, percent: int) -> np.ndarray:
        """Whether some set below ``p`` can reach the threshold with some set below ``q``."""
        low, other = self.low[p], self.low[q]
        fits = (100 * self.high[p] >= percent * other) & (100 * self.high[q] >= percent * low)
        shared = np.bitwise_count(self.bits[p] & self.bits[q]).sum(axis=1, dtype=np.int64)
        most = shared + np.minimum(self.slack[p], self.slack[q])
        return fits & ((100 + percent) * most >= percent * (low + other))


def _children(p: np.ndarray, q: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of children of the node pairs, each unordered pair once."""
    step = np.arange(FANOUT)
    a = np.repeat(p * FANOUT, FANOUT * FANOUT) + np.tile(np.repeat(step, FANOUT), len(p))
    b = np.repeat(q * FANOUT, FANOUT * FANOUT) + np.tile(np.tile(step, FANOUT), len(p))
    real = (a <= b) & (b < count) & (a < count)
    return a[real], b[real]


def _candidates(levels: list[_Level], percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of sets that no node could rule out, in blocks; depth first, so few pairs wait at a time."""
    top = np.arange(len(levels[-1]))
    waiting = [(len(levels) - 1, *(x.ravel() for x in np.meshgrid(top, top, indexing="ij")))]
    while waiting:
        height, p, q = waiting.pop()
        if len(p) > PAIRS_AT_ONCE:
            waiting.append((height, p[PAIRS_AT_ONCE:], q[PAIRS_AT_ONCE:]))
            p, q = p[:PAIRS_AT_ONCE], q[:PAIRS_AT_ONCE]
        kept = (p <= q) & levels[height].may_link(p, q, percent)
        p, q = p[kept], q[kept]
        if height == 0:
            yield p[p < q], q[p < q]
        elif len(p):
            most = max(1, PAIRS_AT_ONCE // FANOUT**2)
            for start in range(0, len(p), most):
                part = slice(start, start + most)
                waiting.append((height - 1, *_children(p[part], q[part], len(levels[height - 1]))))


def spanning_links(sets: Sequence[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect the same sets as all pairs with ``100 * overlap >= percent * union`` do.

    ``sets`` are arrays of distinct hashes, none empty; put likely partners next
    to each other. A pair whose sets are already connected is not counted, so a
    large group of near copies yields one link for each set rather than all pairs.
    """
    if len(sets) < 2:
        return []
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    tokens = np.unique(np.concatenate(sets), return_inverse=True)[1]
    owners = np.repeat(np.arange(len(sets)), sizes)
    marked = np.zeros((len(sets), BITS), bool)
    marked[owners, tokens % BITS] = True
    bits = np.packbits(marked, axis=1).view(np.uint64)
    levels = [_Level(bits, sizes, sizes, sizes - marked.sum(axis=1))]
    while len(levels[-1]) > FANOUT:
        levels.append(levels[-1].above())

    group = np.arange(len(sets))
    present = np.zeros(int(tokens.max()) + 1, bool)
    links = []
    for left, right in _candidates(levels, percent):
        order = np.argsort(left, kind="stable")
        left, right = left[order], right[order]
        for first, last in zip(*_runs(left), strict=True):
            x, partners = int(left[first]), right[first:last]
            partners = partners[group[partners] != group[x]]
            if not len(partners):
                continue
            own = tokens[starts[x] : starts[x] + sizes[x]]
            present[own] = True
            ends = np.cumsum(sizes[partners])
            at = np.arange(ends[-1]) + np.repeat(starts[partners] - ends + sizes[partners], sizes[partners])
            overlap = np.add.reduceat(present[tokens[at]], ends - sizes[partners], dtype=np.int64)
            present[own] = False
            for y in partners[(100 + percent) * overlap >= percent * (sizes[x] + sizes[partners])].tolist():
                if group[x] != group[y]:
                    links.append((x, y))
                    group[group == group[y]] = group[x]
    return links


def _runs(values: np.ndarray) -> tuple[list[int], list[int]]:
    """First and end position of each run of equal values."""
    if not len(values):
        return [], []
    starts = np.flatnonzero(np.diff(values, prepend=values[0] - 1))
    return starts.tolist(), [*starts[1:].tolist(), len(values)]
