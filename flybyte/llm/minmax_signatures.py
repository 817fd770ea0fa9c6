"""Min-max hash signatures (Ji, Li, Yan, Tian and Zhang, 2013) with LSH banding and b-bit sketches.

Under a random permutation, the probability that two sets share their minimum equals their Jaccard
similarity, and the same holds for their maximum. Each permutation therefore yields two signature values.
They are sampled from the union without replacement, which keeps the estimate unbiased and lowers its variance.
"""

import math
from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import bit_count, shiftright

_BAND_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_VALUES_PER_WORD = 16
_LOW_BIT_MASK = 0x1111111111111111


@dataclass(frozen=True)
class MinMaxScheme:
    """Signature scheme for finding sets with a Jaccard similarity of at least `min_percent`.

    The combined false negative rate of banding and sketch filtering is at most `miss_chance` for a pair
    exactly at the threshold, and much lower for more similar pairs.
    """

    min_percent: int
    n_permutations: int = 96
    miss_chance: float = 1e-6
    seed: int = 42

    def __post_init__(self) -> None:
        if not 0 < self.min_percent <= 100:
            raise ValueError("the similarity is a percentage above 0")
        if not self.band_values:
            raise ValueError(
                f"a similarity of {self.min_percent}% needs more permutations"
            )

    @property
    def n_values(self) -> int:
        """The length of a signature."""
        return 2 * self.n_permutations

    @property
    def band_values(self) -> int:
        """The largest band width (fewest false positives) with a false negative rate <= `miss_chance / 2`."""
        threshold = self.min_percent / 100
        widths = range(1, self.n_values + 1)
        miss_rates = {
            width: (1 - threshold**width) ** (self.n_values // width)
            for width in widths
        }
        return max(
            (width for width in widths if miss_rates[width] <= self.miss_chance / 2),
            default=0,
        )

    @property
    def max_differences(self) -> int:
        """The Hamming distance cutoff between signatures for a false negative rate <= `miss_chance / 2`."""
        threshold = self.min_percent / 100
        pmf = np.ones(1)
        for _ in range(self.n_values):
            pmf = np.convolve(pmf, [threshold, 1 - threshold])
        return int(np.count_nonzero(pmf[::-1].cumsum() > self.miss_chance / 2)) - 1

    def signatures(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute one signature row per set of 64-bit hashes: minima, then maxima. Empty sets get zeros."""
        rng = np.random.default_rng(self.seed)
        factors, shifts = rng.integers(0, 2**32, (2, self.n_permutations), np.uint32)
        elements = (hashes >> 32).astype(np.uint32)
        non_empty = np.flatnonzero(np.diff(offsets))
        extrema = np.zeros((2, self.n_permutations, len(offsets) - 1), np.uint32)
        permuted = np.empty_like(elements)
        for i, (factor, shift) in enumerate(zip(factors | 1, shifts, strict=True)):
            np.add(np.multiply(elements, factor, out=permuted), shift, out=permuted)
            extrema[0, i, non_empty] = np.minimum.reduceat(permuted, offsets[non_empty])
            extrema[1, i, non_empty] = np.maximum.reduceat(permuted, offsets[non_empty])
        return extrema.reshape(self.n_values, -1).T

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Hash each band's index and values into an LSH bucket id."""
        width = self.band_values
        n_bands = self.n_values // width
        hashes = np.arange(n_bands, dtype=np.uint64) << 32
        for column in range(width):
            hashes = (
                hashes + signatures[:, column : n_bands * width : width]
            ) * _BAND_MULTIPLIER
            hashes ^= hashes >> 32
        return hashes.view(np.int64)

    def sketches(self, signatures: np.ndarray) -> np.ndarray:
        """Pack the low four bits of each value into longs, which is enough to detect most mismatches."""
        nibbles = np.pad(
            signatures & 0xF, [(0, 0), (0, -self.n_values % _VALUES_PER_WORD)]
        ).astype(np.uint8)
        return np.ascontiguousarray(nibbles[:, ::2] << 4 | nibbles[:, 1::2]).view(
            np.int64
        )

    def may_be_similar(self, left: Column, right: Column) -> Column:
        """Check whether two sketches are close enough for their sets to be a candidate pair."""

        def count_mismatches(word_idx: int) -> Column:
            diff_bits = left[word_idx].bitwiseXOR(right[word_idx])
            flags = reduce(
                lambda acc, n: acc.bitwiseOR(shiftright(diff_bits, n)),
                (1, 2, 3),
                diff_bits,
            )
            return bit_count(flags.bitwiseAND(_LOW_BIT_MASK))

        n_words = math.ceil(self.n_values / _VALUES_PER_WORD)
        return (
            reduce(add, map(count_mismatches, range(n_words))) <= self.max_differences
        )
