"""Hashes of the words of whole texts, without a Python loop over them."""

from __future__ import annotations

import numpy as np

BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def _powers(n: int, base: int) -> np.ndarray:
    factors = np.full(n, base & 0xFFFFFFFFFFFFFFFF, dtype=np.uint64)
    factors[:1] = 1
    return np.multiply.accumulate(factors)


class WordHashes:
    """Hashes of a text's words. ``table`` maps each byte of its UTF-8 form to the byte to compare, a space between words."""

    def __init__(self, table: bytes):
        self.table = table
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def __call__(self, text: str | None) -> np.ndarray:
        data = np.frombuffer((text or "").encode("utf-8", "replace").translate(self.table), dtype=np.uint8)
        if len(data) >= len(self.up):
            self.up = _powers(2 * len(data) + 1, int(BASE))
            self.down = _powers(2 * len(data) + 1, pow(int(BASE), -1, 1 << 64))
        inside = np.zeros(len(data) + 2, dtype=np.int8)
        inside[1:-1] = data != 32
        edges = np.flatnonzero(np.diff(inside))
        starts, ends = edges[::2], edges[1::2]
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self.up[:len(data)], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * self.down[starts])
