"""b-bit MinHash sketches of word shingles (Li and König, 2010)."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pantrylens.llm.words import (
    HASH_MULTIPLIER,
    WordSpans,
    lengths_to_offsets,
    mix64,
    sorted_distinct,
    window_hashes,
)

# Number of standard errors an estimate may fall below the threshold before the pair is pruned.
STANDARD_ERRORS = 5.5


@dataclass(frozen=True)
class MinHash:
    """Computes `bands * rows` MinHash values per text and keeps the lowest `bits` of each.

    With the defaults, two sets with similarity 0.75 share no band with probability 2.5e-7.
    """

    shingle_words: int = 5
    bands: int = 40
    rows: int = 4
    bits: int = 4
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.bits not in (1, 2, 4, 8)
            or min(self.shingle_words, self.bands, self.rows) < 1
        ):
            raise ValueError(
                "bits must be 1, 2, 4 or 8, and the other sizes at least 1"
            )

    @property
    def size(self) -> int:
        """The number of MinHash values per text."""
        return self.bands * self.rows

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return sorted 64-bit hashes of each text's distinct shingles, after ASCII lowercasing.

        A text shorter than `shingle_words` produces one shingle, or none if it has no words.
        """
        words = WordSpans.of(pc.ascii_lower(texts))
        padding = self.shingle_words - 1
        word_hashes = np.zeros(len(words.starts) + padding * len(texts), np.uint64)
        word_hashes[np.arange(len(words.starts)) + padding * words.owners] = (
            words.hashes()
        )
        shingle_hashes = mix64(window_hashes(word_hashes, self.shingle_words))
        starts = words.bounds[:-1] + padding * np.arange(len(texts))
        ends = starts + np.maximum(words.counts - padding, words.counts > 0)
        return [
            sorted_distinct(shingle_hashes[a:b])
            for a, b in zip(starts, ends, strict=True)
        ]

    def minima(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return one row per set with its minimum under each permutation, or zeros if empty."""
        offsets = lengths_to_offsets([len(shingles) for shingles in shingle_sets])
        non_empty = np.flatnonzero(np.diff(offsets))
        starts = offsets[non_empty]
        shingles = np.concatenate(shingle_sets).astype(np.uint32) | np.uint32(1)
        seeds = np.arange(1, self.size + 1, dtype=np.uint64) + np.uint64(
            self.seed * self.size
        )
        raw_minima = np.empty((self.size, len(non_empty)), np.uint32)
        permuted = np.empty_like(shingles)
        for row, factor in zip(
            raw_minima, mix64(seeds).astype(np.uint32) | 1, strict=True
        ):
            np.minimum.reduceat(
                np.multiply(shingles, factor, out=permuted), starts, out=row
            )
        minima = np.zeros((len(shingle_sets), self.size), np.uint64)
        # A product's low bits do not depend on its factors' high bits, so rehash the minima.
        minima[non_empty] = mix64(raw_minima.T.astype(np.uint64))
        return minima

    def band_keys(self, minima: np.ndarray) -> np.ndarray:
        """Hash each LSH band's index and untruncated minima into a 64-bit key."""
        keys = np.arange(self.bands, dtype=np.uint64)
        for row in range(self.rows):
            keys = keys * HASH_MULTIPLIER + minima[:, row :: self.rows]
        return mix64(keys).view(np.int64)

    def pack(self, minima: np.ndarray) -> np.ndarray:
        """Build signatures by packing the lowest `bits` of each minimum into 64-bit words."""
        per_word = 64 // self.bits
        low = np.pad(
            minima & np.uint64(2**self.bits - 1), [(0, 0), (0, -self.size % per_word)]
        )
        shifts = np.arange(0, 64, self.bits, dtype=np.uint64)
        return np.bitwise_or.reduce(
            low.reshape(len(low), -1, per_word) << shifts, axis=2
        )

    def similarity(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarities from two arrays of signatures, row by row.

        The estimate corrects for random collisions in the low bits of different minima.
        """
        mismatches = left ^ right
        for step in range(1, self.bits.bit_length()):
            mismatches |= mismatches >> np.uint64(self.bits >> step)
        mismatches &= np.uint64((2**64 - 1) // (2**self.bits - 1))
        match_rate = 1 - np.bitwise_count(mismatches).sum(axis=1) / self.size
        collision_prob = 2.0**-self.bits
        return (match_rate - collision_prob) / (1 - collision_prob)

    def least_estimate(self, threshold: float) -> float:
        """Return an estimate cutoff that a pair at `threshold` misses with probability < 1e-6."""
        collision_prob = 2.0**-self.bits
        match_rate = collision_prob + (1 - collision_prob) * threshold
        std_error = math.sqrt(match_rate * (1 - match_rate) / self.size)
        return threshold - (STANDARD_ERRORS * std_error + 2 / self.size) / (
            1 - collision_prob
        )
