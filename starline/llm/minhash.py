"""Word n-gram sets, MinHash LSH banding, and exact Jaccard similarity for small groups of sets."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from math import ceil, log, log1p

import numpy as np
from xxhash import xxh3_64_intdigest

from starline.llm.hashing import hash_windows, hash_words

_CHUNK = 2048


def ngram_set(text: bytes, width: int) -> np.ndarray:
    """Return the distinct hashed n-grams of ``width`` words. A shorter text is a single n-gram."""
    sorted_hashes = np.sort(hash_windows(hash_words(text.split()), width))
    return sorted_hashes[_run_start_mask(sorted_hashes)]


@dataclass(frozen=True)
class Banding:
    """LSH parameters: ``bands`` bands of ``rows`` MinHash values each.

    Two sets are a candidate pair if all values match in at least one band.
    """

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> Banding:
        """Return the most selective banding that reaches ``recall`` at similarity ``threshold``."""
        if not (0 < threshold < 1 and 0 < recall < 1):
            raise ValueError("threshold and recall must lie strictly between 0 and 1")
        best = None
        for rows in range(1, max_hashes + 1):
            bands = ceil(log(1 - recall) / log1p(-(threshold**rows)))
            if bands * rows > max_hashes:
                break
            best = cls(bands, rows)
        if best is None:
            raise ValueError(
                f"recall {recall} at {threshold} needs over {max_hashes} hashes"
            )
        return best

    def recall(self, similarity: float) -> float:
        return 1 - (1 - similarity**self.rows) ** self.bands

    def band_hashes(self, ngrams: np.ndarray) -> np.ndarray:
        """Return one signed 64-bit hash per band, or an empty array for an empty set."""
        if not len(ngrams):
            return np.empty(0, np.int64)
        scale, shift = self._permutations
        keys = (ngrams >> 32).astype(np.uint32)
        signature = np.full(len(scale), 2**32 - 1, np.uint32)
        for start in range(0, len(keys), _CHUNK):
            permuted = scale * keys[start : start + _CHUNK]
            permuted += shift
            np.minimum(signature, permuted.min(axis=1), out=signature)
        hashes = map(xxh3_64_intdigest, signature.reshape(self.bands, self.rows))
        return np.fromiter(hashes, np.uint64, self.bands).view(np.int64)

    @cached_property
    def _permutations(self) -> tuple[np.ndarray, np.ndarray]:
        seeds = hash_words([b"%d" % i for i in range(self.bands * self.rows)])[:, None]
        return (seeds >> 32).astype(np.uint32) | 1, seeds.astype(np.uint32)


def jaccard_matrix(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Compute the exact pairwise Jaccard similarities of non-empty sets.

    Intersection sizes are the product of the membership matrix and its transpose, restricted to
    n-grams that occur in more than one set and computed in chunks of bounded size.
    """
    sizes = np.array([len(ngrams) for ngrams in sets])
    ngrams = np.concatenate(sets)
    order = np.argsort(ngrams)
    is_run_start = _run_start_mask(ngrams[order])
    is_shared = ~(is_run_start & np.append(is_run_start[1:], True))
    set_indices = np.repeat(np.arange(len(sets)), sizes)[order[is_shared]]
    columns = np.cumsum(is_run_start[is_shared]) - 1

    intersections = np.zeros((len(sets), len(sets)))
    for start in range(0, columns.max(initial=-1) + 1, _CHUNK):
        low, high = np.searchsorted(columns, [start, start + _CHUNK])
        membership = np.zeros((len(sets), columns[high - 1] - start + 1), np.float32)
        membership[set_indices[low:high], columns[low:high] - start] = 1
        intersections += membership @ membership.T
    np.fill_diagonal(intersections, sizes)
    return intersections / (sizes[:, None] + sizes - intersections)


def _run_start_mask(sorted_values: np.ndarray) -> np.ndarray:
    mask = np.ones(len(sorted_values), bool)
    mask[1:] = sorted_values[1:] != sorted_values[:-1]
    return mask
