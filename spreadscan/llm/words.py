"""Word and n-gram hashes of UTF-8 texts, computed with numpy for whole Arrow columns."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
_powers = {BASE: np.ones(1, np.uint64), INVERSE: np.ones(1, np.uint64)}

#: Bytes as they are, with A-Z as a-z.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Space, tab, line feed, vertical tab, form feed and carriage return.
SPACES = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
#: Every ASCII byte that is no letter.
NOT_LETTERS = (np.arange(256) < 128) & ~((LOWER >= 97) & (LOWER <= 122))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the n + 1 offsets of its rows; null counts as empty."""
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data or b"", np.uint8), offsets


def pieces(offsets: np.ndarray, size: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Runs of rows with at most ``size`` bytes together; a longer text forms a run of its own."""
    lo, n = 0, len(offsets) - 1
    while lo < n:
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + size, "right")) - 1)
        yield lo, min(hi, n)
        lo = hi


def _power(base: int, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        steps = np.full(max(n, 1 << 20), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the information of every bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class Words:
    """The words of consecutive documents: byte ranges, and hashes of any ranges.

    ``first`` has one entry more than there are documents: document ``i`` owns the words
    ``first[i]`` to ``first[i + 1]``.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = SPACES):
        self.data = data[offsets[0]:offsets[-1]]
        bounds = offsets - offsets[0]
        inside = ~separators[self.data]
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        edges = bounds[(bounds > 0) & (bounds < len(self.data))]
        opens[edges] = inside[edges]
        closes[edges - 1] = inside[edges - 1]
        self.starts = np.flatnonzero(opens)
        self.ends = np.flatnonzero(closes) + 1
        self.first = np.searchsorted(self.starts, bounds)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self, starts: np.ndarray, *ends: np.ndarray, fold: np.ndarray = LOWER) -> list[np.ndarray]:
        """64-bit hashes of the byte ranges from ``starts`` to each of ``ends``, bytes mapped by ``fold``."""
        n = len(self.data)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum((fold[self.data].astype(np.uint64) + np.uint64(1)) * _power(BASE, n)[:n], out=sums[1:])
        back = _power(INVERSE, n + 1)[starts]
        return [mix((sums[e] - sums[starts]) * back) for e in ends]


def blocks(data: np.ndarray, offsets: np.ndarray, size: int = 1 << 20, separators: np.ndarray = SPACES) -> Iterator[np.ndarray]:
    """The same offsets clipped to runs of about ``size`` bytes, so that a long text is read in steps.

    No word is cut: a run ends behind a separator or with a text. A longer word stretches its run.
    """
    lo, end = int(offsets[0]), int(offsets[-1])
    while lo < end:
        hi = min(lo + size, end)
        if hi < end and hi not in offsets[np.searchsorted(offsets, hi):][:1]:
            back = np.flatnonzero(separators[data[lo:hi]])
            edge = int(offsets[np.searchsorted(offsets, hi, "right") - 1])
            cut = max(edge, lo + int(back[-1]) + 1 if len(back) else lo)
            if cut <= lo:
                text_end, cut = int(offsets[np.searchsorted(offsets, hi, "right")]), hi
                while cut < text_end and not separators[data[cut]]:
                    ahead = np.flatnonzero(separators[data[cut:min(cut + size, text_end)]])
                    cut = cut + int(ahead[0]) if len(ahead) else min(cut + size, text_end)
            hi = cut
        yield np.clip(offsets, lo, hi)
        lo = hi
