"""Word shingles of whole texts as 64-bit hashes, computed with numpy over many texts at once.

Words are the runs of bytes other than space and the control characters tab to
carriage return, with A-Z lower-cased. A text's shingles are its runs of five
words; a text of one to four words has one shingle, its whole word sequence; a
text without words has none.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np

SHINGLE_WORDS = 5
SLICE_BYTES = 1 << 18

_MULTIPLIER = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)
_SHIFT = np.uint64(32)
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit ``values`` over the whole word (a bijection)."""
    values = (values ^ (values >> _SHIFT)) * _MIX
    values = (values ^ (values >> _SHIFT)) * _MIX
    return values ^ (values >> _SHIFT)


_BYTE_CODES = mixed(np.arange(1, 257, dtype=np.uint64))


def _position_powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash multiplier and of its inverse modulo 2**64, for positions below ``length``."""
    global _powers, _inverses
    if len(_powers) < length:
        size = max(length, SLICE_BYTES + (SLICE_BYTES >> 2))
        for_each = np.full(size, _MULTIPLIER, np.uint64)
        for_each[0] = 1
        powers = np.cumprod(for_each)
        for_each[1:] = pow(_MULTIPLIER, -1, 1 << 64)
        inverses = np.cumprod(for_each)
        if length > 8 * SLICE_BYTES:
            return powers, inverses
        _powers, _inverses = powers, inverses
    return _powers, _inverses


def text_slices(texts: Sequence[str | None], size: int = SLICE_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Texts as UTF-8 in runs of about ``size`` bytes, each with the position of its first text."""
    first, held, total = 0, [], 0
    for position, text in enumerate(texts):
        data = text.encode("utf-8", "replace") if isinstance(text, str) else b""
        if held and total + len(data) > size:
            yield first, held
            first, held, total = position, [], 0
        held.append(data)
        total += len(data)
    if held:
        yield first, held


def word_hashes(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A hash for every word of all ``texts`` in order, and the number of words in each text."""
    data = np.frombuffer(b"\n".join(texts).lower() + b"\n", np.uint8)
    space = (data == 32) | ((data >= 9) & (data <= 13))
    edges = np.flatnonzero(np.diff(space, prepend=True))
    starts, ends = edges[::2], edges[1::2]
    powers, inverses = _position_powers(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * powers[: len(data)], out=sums[1:])
    hashes = mixed((sums[ends] - sums[starts]) * inverses[starts])
    bounds = np.cumsum([0] + [len(text) + 1 for text in texts])
    return hashes, np.diff(np.searchsorted(starts, bounds))


def stretch_hasher(data: np.ndarray) -> Callable[[np.ndarray | slice, np.ndarray | slice], np.ndarray]:
    """A function that hashes the bytes of ``data`` from each of its starts up to each of its ends, given as arrays or slices."""
    powers, inverses = _position_powers(len(data) + 1)
    inverses = inverses[: len(data) + 1]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * powers[: len(data)], out=sums[1:])
    return lambda starts, ends: mixed((sums[ends] - sums[starts]) * inverses[starts])


def shingle_hashes(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All shingles of ``texts`` in order of position, and offsets: text i has ``[offsets[i], offsets[i + 1])``."""
    words, counts = word_hashes(texts)
    firsts = np.cumsum(counts) - counts
    padded = np.concatenate([words, np.zeros(SHINGLE_WORDS - 1, np.uint64)])
    hashes = np.zeros(len(words), np.uint64)
    for k in range(SHINGLE_WORDS):
        hashes = hashes * np.uint64(_MULTIPLIER) + padded[k : k + len(words)]
    for i in np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS)):
        value = int(counts[i])
        for word in words[firsts[i] : firsts[i] + counts[i]].tolist():
            value = (value * _MULTIPLIER + word) % (1 << 64)
        hashes[firsts[i]] = value
    sizes = np.where(counts >= SHINGLE_WORDS, counts - SHINGLE_WORDS + 1, np.minimum(counts, 1))
    kept = np.arange(len(words)) - np.repeat(firsts, counts) < np.repeat(sizes, counts)
    return mixed(hashes[kept]), np.concatenate([[0], np.cumsum(sizes)])


def shingle_sets(texts: Sequence[str | None]) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text, sorted."""
    for _, part in text_slices(texts):
        hashes, offsets = shingle_hashes(part)
        for i in range(len(part)):
            yield np.unique(hashes[offsets[i] : offsets[i + 1]])
