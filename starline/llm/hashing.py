"""64-bit word and word n-gram hashes that are deterministic across processes."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

# An odd multiplier: 2^64 divided by the golden ratio.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def hash_windows(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window. Non-empty input shorter than ``window_size`` yields one hash."""
    window_size = min(window_size, len(hashes))
    n_windows = len(hashes) - window_size + 1
    window_hashes = hashes[:n_windows].copy()
    for offset in range(1, window_size):
        window_hashes *= _MULTIPLIER
        window_hashes += hashes[offset : offset + n_windows]
    return window_hashes
