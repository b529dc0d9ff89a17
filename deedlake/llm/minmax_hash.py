"""Min-max hash signatures of word shingles (Ji, Li, Yan, Tian and Zhang, 2013).

Each permutation yields two values: its minimum and its maximum over a set. Each value matches
between two sets with probability equal to their Jaccard similarity, so an unbiased signature needs
half as many permutations as MinHash. The two are negatively correlated, which reduces variance.
"""

import itertools
import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from deedlake.llm.batches import split_words

SIGNATURE_SCHEMA = "struct<n_shingles: long, digest: binary, buckets: array<long>, sketch: array<long>>"

_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_SHINGLES_PER_BLOCK = 1024
_SKETCH_FALSE_NEGATIVE_RATE = 1e-7


@dataclass(frozen=True)
class MinMaxHash:
    """Compares texts as sets of lowercase word shingles, with a Jaccard threshold of ``percent``.

    With the defaults, the probability that a pair exactly at the threshold matches in none of the
    48 LSH bands is less than one in two million.
    """

    shingle_words: int = 5
    percent: int = 80
    permutations: int = 144
    band_rows: int = 6
    seed: int = 0

    def __post_init__(self):
        if self.permutations % self.band_rows:
            raise ValueError("permutations must be a multiple of band_rows")

    @property
    def sketch_longs(self) -> int:
        return math.ceil(2 * self.permutations / 64)

    @property
    def max_differing_bits(self) -> int:
        """The Hamming distance between sketches that a pair at the threshold almost never exceeds."""
        n = 2 * self.permutations
        flip_prob = (100 - self.percent) / 200
        pmf = (
            math.comb(n, k) * flip_prob**k * (1 - flip_prob) ** (n - k)
            for k in range(n + 1)
        )
        cdf = itertools.accumulate(pmf)
        return next(
            k for k, prob in enumerate(cdf) if prob > 1 - _SKETCH_FALSE_NEGATIVE_RATE
        )

    def sign(self, texts: pa.Array) -> pa.StructArray:
        """Compute each text's shingle count, set digest, LSH buckets and one-bit-per-value sketch."""
        shingle_sets = self.hashed_sets(texts)
        signatures = np.array(
            [self.extremes(shingles) for shingles in shingle_sets], dtype=np.uint64
        )
        # Each band contains only minima or only maxima, so that its values match independently.
        bands = (signatures * self._band_factors).reshape(
            len(shingle_sets), -1, self.band_rows
        )
        bits = np.zeros((len(shingle_sets), 64 * self.sketch_longs), dtype=bool)
        bits[:, : signatures.shape[1]] = (signatures * _GOLDEN_RATIO_64) >> 63
        columns = {
            "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
            "digest": pa.array(map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()),
            "buckets": _rows_as_lists(bands.sum(axis=2)),
            "sketch": _rows_as_lists(np.packbits(bits, axis=1)),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    def hashed_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted 64-bit hashes of each text's distinct shingles."""
        words, offsets = split_words(pc.ascii_lower(texts))
        vocabulary = words.dictionary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )
        hashes = hashes[words.indices.to_numpy()]
        shingle_hashes = _window_hashes(hashes, self.shingle_words)
        return [
            (
                _sorted_distinct(shingle_hashes[start : end - self.shingle_words + 1])
                if end - start >= self.shingle_words
                else _window_hashes(hashes[start:end], max(end - start, 1))
            )
            for start, end in itertools.pairwise(offsets.tolist())
        ]

    def shingle_lists(self, texts: pa.Array) -> pa.Array:
        shingle_sets = [shingles.view(np.int64) for shingles in self.hashed_sets(texts)]
        return pa.array(shingle_sets, pa.list_(pa.int64()))

    def extremes(self, shingles: np.ndarray) -> np.ndarray:
        """Return the minima of all permutations followed by the maxima, computed in a single pass."""
        minima = np.full(self.permutations, np.iinfo(np.uint32).max, dtype=np.uint32)
        maxima = np.zeros(self.permutations, dtype=np.uint32)
        hashes32 = (shingles >> 32).astype(np.uint32)
        for start in range(0, len(hashes32), _SHINGLES_PER_BLOCK):
            permuted = (
                hashes32[start : start + _SHINGLES_PER_BLOCK, None] * self._multipliers
            )
            np.minimum(minima, permuted.min(axis=0), out=minima)
            np.maximum(maxima, permuted.max(axis=0), out=maxima)
        return np.concatenate([minima, maxima])

    def confirm(self, pairs: pa.StructArray) -> pa.Array:
        """Return whether the exact Jaccard similarity of each text pair meets the threshold."""
        left, right = (
            side.cast(pa.large_binary()).to_pylist() for side in pairs.flatten()
        )
        set_pairs = zip(
            map(self._shingles, left), map(self._shingles, right), strict=True
        )
        threshold = self.percent
        is_match = [
            (100 + threshold) * len(a & b) >= threshold * (len(a) + len(b))
            for a, b in set_pairs
        ]
        return pa.array(is_match, pa.bool_())

    def _shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        shifted = (
            words[offset:] for offset in range(min(self.shingle_words, len(words)))
        )
        return set(zip(*shifted, strict=False))

    @cached_property
    def _multipliers(self) -> np.ndarray:
        """Random multipliers, forced to be odd so that each permutes the 32-bit integers."""
        rng = np.random.default_rng([self.seed, 0])
        return rng.integers(2**32, size=self.permutations, dtype=np.uint32) | 1

    @cached_property
    def _band_factors(self) -> np.ndarray:
        rng = np.random.default_rng([self.seed, 1])
        return rng.integers(2**64, size=2 * self.permutations, dtype=np.uint64) | 1


def _window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    mixed = np.zeros(max(len(hashes) - width + 1, 0), dtype=np.uint64)
    for offset in range(width):
        mixed = (
            mixed ^ (mixed >> 29) ^ hashes[offset : offset + len(mixed)]
        ) * _GOLDEN_RATIO_64
    return mixed


def _sorted_distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[
        np.concatenate([[True], sorted_values[1:] != sorted_values[:-1]])
    ]


def _rows_as_lists(matrix: np.ndarray) -> pa.Array:
    longs = matrix.view(np.int64)
    rows = pa.FixedSizeListArray.from_arrays(longs.ravel(), longs.shape[1])
    return rows.cast(pa.list_(pa.int64()))
