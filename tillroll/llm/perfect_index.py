"""Compact read-only tables of digests behind a minimal perfect hash.

Each level of the hash is a bit array twice as long as the digests still to be
placed: those that have a bit to themselves are settled there, the others go on
to the next level. The number of ones before a digest's bit is its slot, so the
slots have no gaps and the arrays beside the hash hold nothing but values.
"""

from __future__ import annotations

import numpy as np

from tillroll.llm.text_bytes import mixed

STEP = 0x9E3779B97F4A7C15
DIGEST_BYTES = 16


def as_words(digests: list[bytes]) -> np.ndarray:
    """16-byte digests as rows of two unsigned 64-bit numbers."""
    return np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 2)


def _level_size(left: int) -> int:
    """Bits of a level for that many digests, in whole bytes."""
    return -(-left // 4) * 8


def _spots(words: np.ndarray, level: int, size: int) -> np.ndarray:
    turn = np.uint64(STEP * (2 * level + 1) & 0xFFFFFFFFFFFFFFFF)
    return (mixed(words[:, 0] ^ mixed(words[:, 1] + turn)) % np.uint64(size)).astype(np.int64)


class PerfectIndex:
    """Counts and owners of digests, found through a minimal perfect hash.

    A digest that is not in the index is told from the others by its
    fingerprint, half of its bits.
    """

    FIELDS = ("hash_bits", "fingerprints", "counts", "owners")

    def __init__(self, hash_bits: bytes, fingerprints: bytes, counts: bytes, owners: bytes):
        self.fingerprints = np.frombuffer(fingerprints, np.uint64)
        self.counts, self.owners = np.frombuffer(counts, np.int64), np.frombuffer(owners, np.int64)
        rest, placed = np.unpackbits(np.frombuffer(hash_bits, np.uint8)), 0
        self.levels = []
        while placed < len(self.counts):
            bits, rest = np.split(rest, [_level_size(len(self.counts) - placed)])
            self.levels.append((bits, np.cumsum(bits, dtype=np.int64) - bits + placed))
            placed += int(bits.sum())

    @classmethod
    def compiled(cls, words: np.ndarray, counts: np.ndarray, owners: np.ndarray) -> dict:
        """The arrays of an index over distinct digests, by the names in ``FIELDS``."""
        levels, order, left = [], [], np.arange(len(words))
        while len(left):
            size = _level_size(len(left))
            spots = _spots(words[left], len(levels), size)
            alone = np.bincount(spots, minlength=size) == 1
            levels.append(np.packbits(alone).tobytes())
            settled = alone[spots]
            order.append(left[settled][np.argsort(spots[settled])])
            left = left[~settled]
        order = np.concatenate(order) if order else left
        return {"hash_bits": b"".join(levels), "fingerprints": words[order, 1].tobytes(),
                "counts": counts[order].astype(np.int64).tobytes(),
                "owners": owners[order].astype(np.int64).tobytes()}

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Counts and owners of digests; a count of 0 where one is not in the index."""
        slots, left = np.full(len(words), -1), np.arange(len(words))
        for level, (bits, before) in enumerate(self.levels):
            spots = _spots(words[left], level, len(bits))
            here = bits[spots] == 1
            slots[left[here]] = before[spots[here]]
            left = left[~here]
        known = slots >= 0
        known[known] = self.fingerprints[slots[known]] == words[known, 1]
        counts, owners = np.zeros((2, len(words)), np.int64)
        counts[known], owners[known] = self.counts[slots[known]], self.owners[slots[known]]
        return counts, owners
