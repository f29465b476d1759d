"""Vectorised views of texts as bytes: joined batches, rolling hashes, words."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
MIXER = np.uint64(0xD6E8FEB86659FD93)
HALF = np.uint64(32)


def joined(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of an Arrow array of texts, and where each text begins and the last ends."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def mixed(values: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit values spread evenly over their range."""
    values = values ^ (values >> HALF)
    values *= MIXER
    values ^= values >> HALF
    values *= MIXER
    return values ^ (values >> HALF)


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    return mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.empty(size, np.uint64), np.empty(size, np.uint64)
    up[0] = down[0] = 1
    up[1:], down[1:] = BASE, pow(BASE, -1, 1 << 64)
    np.multiply.accumulate(up, out=up)
    np.multiply.accumulate(down, out=down)
    return up, down


class RollingHash:
    """64-bit hashes of any substrings of a run of bytes, equal for equal substrings."""

    def __init__(self, data: np.ndarray):
        up, self.down = _powers(1 << max(20, int(len(data) + 1).bit_length()))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_byte_values()[data] * up[:len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the substrings from ``start`` up to ``end``."""
        return mixed((self.sums[end] - self.sums[start]) * self.down[start])

    def every(self, length: int) -> np.ndarray:
        """Hashes of all substrings of one length."""
        sums = self.sums
        return mixed((sums[length:] - sums[:-length]) * self.down[:len(sums) - length])


@lru_cache(maxsize=1)
def lower_case() -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


def word_hashes(data: np.ndarray, bounds: np.ndarray, also: np.ndarray | None = None
                ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts of all words, their hashes when lower-cased in A-Z, and their texts' row numbers.

    A word is a run of bytes other than space, tab, line feed, vertical tab,
    form feed and carriage return; it never crosses from one text to the next,
    nor the places given in ``also``.
    """
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = (data != 32) & ((data < 9) | (data > 13))
    cuts = bounds[1:-1] if also is None else np.concatenate([bounds[1:-1], also])
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    edge = inside[1:] != inside[:-1]
    starts = edge & inside[1:]
    ends = edge & inside[:-1]
    both = cuts[inside[cuts] & inside[cuts + 1]]
    starts[both] = ends[both] = True
    start, end = np.nonzero(starts)[0], np.nonzero(ends)[0]
    hashes = RollingHash(lower_case()[data]).of(start, end)
    return start, hashes, np.searchsorted(bounds, start, "right") - 1


SHINGLE_WORDS = 5


def shingle_hashes(data: np.ndarray, bounds: np.ndarray,
                   size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and where each text's hashes begin and the last end.

    A text with fewer words has one hash, of all its words; one without words has none.
    """
    _, hashes, text = word_hashes(data, bounds)
    counts = np.bincount(text, minlength=len(bounds) - 1)
    sums = np.zeros(len(hashes), np.uint64)
    factors = mixed(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    for step, factor in enumerate(factors):
        end = len(hashes) - step
        if end > 0:
            own = text[step:] == text[:end]
            sums[:end] += np.where(own, hashes[step:] * factor, np.uint64(0))
    firsts = np.cumsum(counts) - counts
    place = np.arange(len(hashes)) - firsts[text]
    whole = place < np.maximum(counts[text] - size + 1, 1)
    each = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    return mixed(sums[whole]), np.concatenate([[0], np.cumsum(each)])
