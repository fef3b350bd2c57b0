"""MinHash signatures of word shingles, and a Bayesian test that uses them to prune candidate pairs.

The test follows Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast
Similarity Search" (2012). Under a uniform prior, a pair that matches on m of n values has a similarity
distributed as Beta(m + 1, n - m + 1). Values are compared in small batches, and a pair is pruned as
soon as the probability that it meets the threshold falls below the tolerance.
"""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from meadowgrid.llm.ragged import RaggedArray
from meadowgrid.llm.words import combine_hashes, hash_strings, ngram_hashes, split_words
from meadowgrid.settings import require_int_in_range

_VALUES_PER_STEP = 32


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters that define similarity and control candidate generation.

    With the defaults, a pair exactly at the threshold shares no band with probability 0.00006 and is
    pruned with probability 0.0006. Both false negative rates drop quickly above the threshold.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_size: int = 6
    tolerance: float = 1e-4
    seed: int = 0

    def __post_init__(self) -> None:
        require_int_in_range("shingle_words", self.shingle_words, 1)
        require_int_in_range("band_size", self.band_size, 1)
        require_int_in_range("bands", self.bands, 1, 1000 // self.band_size)
        if not (0 < self.threshold <= 1 and 0 <= self.tolerance < 1):
            raise ValueError(
                "the threshold must be in (0, 1] and the tolerance in [0, 1)"
            )

    @property
    def size(self) -> int:
        """The number of values in a signature."""
        return self.bands * self.band_size

    def shingles(self, texts: pa.Array) -> RaggedArray:
        """Return the 64-bit hashes of each text's shingles, in order and including duplicates."""
        vocab, word_ids = split_words(pc.utf8_lower(texts))
        return ngram_hashes(
            word_ids.with_values(hash_strings(vocab)[word_ids.values]),
            self.shingle_words,
        )

    def signatures(self, shingles: RaggedArray) -> np.ndarray:
        """Return 16 bits of each row's minimum hash under each permutation. Rows must be non-empty."""
        multipliers = (
            np.random.default_rng(self.seed).integers(
                2**32, size=self.size, dtype=np.uint32
            )
            | 1
        )
        hashes = (shingles.values >> 32).astype(np.uint32) | 1
        min_hashes = [
            np.minimum.reduceat(hashes * multiplier, shingles.bounds[:-1])
            for multiplier in multipliers
        ]
        return (np.column_stack(min_hashes) >> 1).astype(np.uint16)

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Return a 64-bit LSH bucket key for each band of each signature."""
        values = signatures.reshape(-1, self.band_size)
        bands = np.tile(np.arange(self.bands, dtype=np.uint64), len(signatures))
        return combine_hashes(bands, *values.T).view(np.int64).reshape(-1, self.bands)

    def probability_of_match(self, n_matches: int, n_compared: int) -> float:
        """Return the posterior probability that the similarity meets the threshold."""
        return self._probabilities(n_compared)[n_matches]

    def prune(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row pairs that pass the Bayesian test at every step."""
        n_matches = np.zeros(len(left), np.int64)
        start = 0
        for stop, min_matches in self._needed.items():
            values = np.ascontiguousarray(signatures[:, start:stop])
            n_matches += (values.take(left, axis=0) == values.take(right, axis=0)).sum(
                axis=1, dtype=np.uint8
            )
            candidates = np.flatnonzero(n_matches >= min_matches)
            left = left[candidates]
            right = right[candidates]
            n_matches = n_matches[candidates]
            start = stop
        return left, right

    def _probabilities(self, n_compared: int) -> list[float]:
        """Return the posterior per match count. With integer parameters, the beta upper tail is a binomial CDF."""
        trials, p = n_compared + 1, self.threshold
        return list(
            accumulate(
                math.comb(trials, k) * p**k * (1 - p) ** (trials - k)
                for k in range(trials)
            )
        )

    @cached_property
    def _needed(self) -> dict[int, int]:
        """The minimum match count, keyed by values compared. A pair that matches on all values is never pruned."""
        stops = [*range(_VALUES_PER_STEP, self.size, _VALUES_PER_STEP), self.size]
        return {
            stop: min(
                sum(prob < self.tolerance for prob in self._probabilities(stop)), stop
            )
            for stop in stops
        }
