"""64-bit fingerprints of parts of texts."""

from __future__ import annotations

import numpy as np

_random = np.random.default_rng(7)
BYTE_VALUES = _random.integers(1 << 63, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)
#: Fingerprints worked out at once; more would only take memory.
AT_ONCE = 1 << 17
_powers = {BASE: np.ones(1, np.uint64), BASE_INVERSE: np.ones(1, np.uint64)}


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def powers(base: int, n: int) -> np.ndarray:
    """1, base, base^2, ... modulo 2^64, for one of the two bases."""
    while len(_powers[base]) < n:
        known = _powers[base]
        _powers[base] = np.concatenate([known, known * np.uint64(pow(base, len(known), 1 << 64))])
    return _powers[base][:n]


class Fingerprints:
    """Fingerprints of any part of a text of bytes, from running sums of byte values times powers."""

    def __init__(self, text: np.ndarray, values: np.ndarray = BYTE_VALUES):
        self.sums = np.zeros(len(text) + 1, np.uint64)
        each = values[text]
        each *= powers(BASE, len(text))
        np.cumsum(each, out=self.sums[1:])
        self.back = powers(BASE_INVERSE, len(text) + 1)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        found = np.empty(len(start), np.uint64)
        for i in range(0, len(start), AT_ONCE):
            a, b = start[i:i + AT_ONCE], end[i:i + AT_ONCE]
            found[i:i + AT_ONCE] = mixed((self.sums[b] - self.sums[a]) * self.back[a] + (b - a).astype(np.uint64))
        return found
