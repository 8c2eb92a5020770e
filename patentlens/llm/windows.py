"""Hashes of byte and word windows over whole Arrow text columns.

All functions work on numpy arrays that hold the texts of many rows one after
the other.  A window hash is a polynomial over 64-bit values modulo 2**64,
read off a running sum, so every window of every width costs O(1).  Two
different windows share a hash with odds of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

NONE = np.uint64(2**64 - 1)
BASE = 6364136223846793005
BYTE_VALUES = np.random.default_rng(20240229).integers(0, 2**63, 256).astype(np.uint64)
#: Words end at these ASCII blanks: tab to carriage return, and space.
IS_BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_POWERS: list[np.ndarray] = []


def _powers(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse, for at least ``n`` places."""
    if not _POWERS or len(_POWERS[0]) < n:
        _POWERS.clear()
        for base in (BASE, pow(BASE, -1, 2**64)):
            p = np.full(max(n, 1 << 16), base, np.uint64)
            p[0] = 1
            _POWERS.append(np.multiply.accumulate(p))
    return _POWERS


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


class Hasher:
    """Hashes of any window ``[start, end)`` of a sequence of 64-bit values."""

    def __init__(self, values: np.ndarray) -> None:
        up, self.down = _powers(len(values) + 1)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * up[:len(values)], out=self.sums[1:])

    def ranges(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        lengths = (end - start).astype(np.uint64)
        return mixed((self.sums[end] - self.sums[start]) * self.down[start] + lengths)

    def windows(self, width: int) -> np.ndarray:
        """Hash of the window at every place; ``NONE`` where fewer values follow."""
        n = len(self.sums) - 1
        out = np.full(n, NONE, np.uint64)
        if n >= width:
            k = n - width + 1
            out[:k] = mixed((self.sums[width:] - self.sums[:k]) * self.down[:k] + np.uint64(width))
        return out


def _bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and where each row begins and the last one ends."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8), bounds


def single_texts(column: pa.Array) -> Iterator[np.ndarray]:
    """The bytes of each row in turn."""
    data, bounds = _bytes(column)
    for start, end in zip(bounds[:-1], bounds[1:]):
        yield data[start:end]


def text_blocks(column: pa.Array, size: int = 1 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Split a text column into runs of rows of about ``size`` bytes.

    Yields the first row, the bytes of the run, and where each row begins and
    the last one ends.  A row longer than ``size`` is a run of its own; a null
    counts as an empty text.
    """
    data, bounds = _bytes(column)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + size, "right")) - 1)
        last = min(last, len(column))
        yield first, data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first]
        first = last


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of every word, and the first word of each row."""
    inside = ~IS_BLANK[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    before, after = np.roll(inside, 1), np.roll(inside, -1)
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    hashes = Hasher(BYTE_VALUES[data]).ranges(starts, ends)
    return starts, ends, hashes, np.searchsorted(starts, bounds)


def fits(bounds: np.ndarray, width: int) -> np.ndarray:
    """Whether the window at each place ends inside the row that it begins in."""
    row_end = np.repeat(bounds[1:], np.diff(bounds))
    return np.arange(bounds[-1]) + width <= row_end


def _slide(pick, x: np.ndarray, span: int) -> np.ndarray:
    have = 1
    while have * 2 <= span:
        x, have = pick(x[:-have], x[have:]), have * 2
    return pick(x[:len(x) - span + have], x[span - have:]) if have < span else x


def lowest(h: np.ndarray, span: int) -> np.ndarray:
    """The smallest of the ``span`` hashes that begin at each place."""
    return _slide(np.minimum, np.concatenate([h, np.full(span - 1, NONE)]), span)


def anchors(h: np.ndarray, whole: np.ndarray, span: int) -> np.ndarray:
    """Places whose hash is the smallest of some run of ``span`` hashes.

    ``whole`` tells where a run may begin.  Equal runs choose equal places, so
    two equal passages share every anchor that their runs choose.
    """
    low = np.where(whole, lowest(h, span), np.uint64(0))
    high = _slide(np.maximum, np.concatenate([np.zeros(span - 1, np.uint64), low]), span)
    return np.flatnonzero((high == h) & (h != NONE))
