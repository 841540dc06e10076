"""Repeated strings from merged Burrows-Wheeler transforms, in numpy.

The transform of a shard lists the letter before each of its suffixes, in the
order of their first eight letters (a transform of limited order). Several transforms are merged without comparing or
sorting suffixes again: the merged order starts as one shard after the other and
is refined turn by turn. A turn reads the letters in the order so far and deals
the suffixes that begin with them, one place further left in their texts, out by
these letters. After k letters the order is right for prefixes of k letters, and the
places where two neighbours came to differ bound the intervals of suffixes with a
common prefix. Each turn takes two letters at once.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

SHARD_LETTERS = 1 << 16


class _Strings:
    """Strings in a row, each read as a ring, so that every suffix has a letter before it."""

    def __init__(self, strings: Sequence[bytes]):
        self.letters = np.frombuffer(b"".join(strings), np.uint8)
        self.ends = np.cumsum([len(s) for s in strings])
        starts = np.append(0, self.ends[:-1])
        self.after = np.arange(1, len(self.letters) + 1, dtype=np.int32)
        self.after[self.ends - 1] = starts
        self.before = np.arange(-1, len(self.letters) - 1, dtype=np.int32)
        self.before[starts] = self.ends - 1

    def shards(self) -> list[tuple[int, int]]:
        """First and end place of runs of whole strings with about ``SHARD_LETTERS`` letters."""
        cuts = np.searchsorted(self.ends, np.arange(SHARD_LETTERS, len(self.letters), SHARD_LETTERS))
        ends = self.ends[np.unique(np.append(cuts, len(self.ends) - 1))].tolist()
        return list(zip([0, *ends[:-1]], ends, strict=True))


def _ordered_suffixes(strings: _Strings, first: int, end: int) -> np.ndarray:
    """The places of one shard, ordered by the eight letters from each on."""
    keys, at = np.zeros(end - first, np.uint64), np.arange(first, end, dtype=np.int32)
    for _ in range(8):
        keys = (keys << np.uint64(8)) | strings.letters[at]
        at = strings.after[at]
    return (np.argsort(keys) + first).astype(np.int32)


def common_prefixes(strings: Sequence[bytes], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes of ``strings`` that share a prefix of ``depth`` letters, an even number, in merged order.

    Returns their places, counted over all strings in a row, and for each the
    number of its interval, ascending. A suffix that is too short goes on at the
    start of its string. A suffix whose prefix no other shares leaves the merge at
    once: nothing that begins further left can share a longer one through it.
    """
    texts = _Strings(strings)
    places = np.concatenate([_ordered_suffixes(texts, *shard) for shard in texts.shards()])
    rows = np.empty(len(places), np.int32)
    rows[places] = np.arange(len(places), dtype=np.int32)
    two_before = texts.before[texts.before]
    before = texts.letters[texts.before].astype(np.uint16) | (texts.letters[two_before].astype(np.uint16) << np.uint16(8))
    transform = before[places]  # the last letters of every row of the shards' transforms
    further_left = rows[two_before[places]]
    merged, interval = np.arange(len(places), dtype=np.int32), np.zeros(len(places), np.int32)
    for _ in range(depth // 2):
        letters = transform[merged]
        dealt = np.argsort(letters, kind="stable")
        letters, came_from = letters[dealt], interval[dealt]
        new = np.append(True, (letters[1:] != letters[:-1]) | (came_from[1:] != came_from[:-1]))[: len(letters)]
        shared = ~(new & np.append(new[1:], True)[: len(new)])
        merged = further_left[merged[dealt[shared]]]
        interval = np.cumsum(new, dtype=np.int32)[shared]
    return places[merged], interval


def first_occurrences(strings: Sequence[bytes], length: int) -> np.ndarray:
    """Places, counted over all ``strings`` in a row, where a substring of ``length`` letters occurs for the first time.

    ``length`` is even and no string is empty.
    """
    places, interval = common_prefixes(strings, length)
    sizes = np.array([len(s) for s in strings])
    first = np.arange(sizes.sum()) + length <= np.repeat(np.cumsum(sizes), sizes)
    places, interval = places[first[places]], interval[first[places]]
    if len(places):
        least = np.minimum.reduceat(places, np.flatnonzero(np.diff(interval, prepend=-1)))
        first[places] = False
        first[least] = True
    return np.flatnonzero(first)
