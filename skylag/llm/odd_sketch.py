"""LSH band keys and odd sketches, built from MinHash signatures of word shingles.

An odd sketch flips one bit per MinHash sample. Samples shared by two texts cancel in the XOR of
their sketches, so the remaining bits estimate how many samples differ. This makes it most precise
for very similar texts (Mitzenmacher et al., "Efficient Estimation for High Similarities using Odd
Sketches", 2014).
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import xxhash

from skylag.llm.tasks import distinct

SKETCH_BITS = 1024
SKETCH_SAMPLES = 512

# Standard deviations allowed above the expected Hamming distance of a pair at the threshold.
_TOLERANCE = 5.0

_SHINGLES_PER_BATCH = 256


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit integers with full avalanche."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two texts are near-duplicates if their sets of `shingle_words`-word shingles have a Jaccard
    similarity of at least `threshold`. The number of bands, each of `band_rows` samples, is chosen
    so that a pair exactly at the threshold is missed with probability at most `miss_rate`. More
    rows per band give fewer false positives.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    band_rows: int = 6
    miss_rate: float = 3e-6

    def __post_init__(self) -> None:
        if not 0 < self.threshold < 1 or min(self.shingle_words, self.band_rows) < 1:
            raise ValueError(
                "the threshold must lie between 0 and 1, and sizes must be positive"
            )

    @cached_property
    def bands(self) -> int:
        return math.ceil(
            math.log(self.miss_rate) / math.log1p(-(self.threshold**self.band_rows))
        )

    @cached_property
    def max_differing_bits(self) -> float:
        """The sketch Hamming distance above which a pair is almost certainly below threshold."""
        expected_flips = 2 * SKETCH_SAMPLES * (1 - self.threshold)
        parity_bias = math.exp(-2 * expected_flips / SKETCH_BITS)
        sampling_var = 2 * expected_flips * self.threshold * parity_bias**2
        collision_var = (
            SKETCH_BITS / 4 * (1 - parity_bias**2) - expected_flips * parity_bias**2
        )
        std_dev = math.sqrt(sampling_var + collision_var)
        return SKETCH_BITS / 2 * (1 - parity_bias) + _TOLERANCE * std_dev

    @cached_property
    def _ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator(1_000_000).as_integer_ratio()

    @cached_property
    def _seeds(self) -> np.ndarray:
        num_seeds = max(SKETCH_SAMPLES, self.bands * self.band_rows)
        return mix64(np.arange(1, num_seeds + 1, dtype=np.uint64) * 0x9E3779B97F4A7C15)

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted 64-bit hashes of a text's distinct shingles.

        Words are split on ASCII whitespace, and only ASCII letters are lowercased. If there are
        fewer than `shingle_words` words, they form a single shingle.
        """
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        hashes = word_hashes
        for shift in range(1, min(self.shingle_words, len(word_hashes))):
            hashes = mix64(hashes[:-1]) + word_hashes[shift:]
        return distinct(hashes)

    def _samples(self, shingles: np.ndarray, num_permutations: int) -> np.ndarray:
        """Compute the MinHash signature, rehashing each minimum with its permutation's seed."""
        seeds = self._seeds[:num_permutations]
        multipliers = seeds.astype(np.uint32) | 1
        hashes = mix64(shingles).astype(np.uint32) | 1
        min_hashes = np.full(num_permutations, np.iinfo(np.uint32).max, np.uint32)
        for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
            permuted = hashes[start : start + _SHINGLES_PER_BATCH, None] * multipliers
            np.minimum(min_hashes, permuted.min(axis=0), out=min_hashes)
        return mix64(seeds + min_hashes)

    def band_keys(self, shingles: np.ndarray) -> np.ndarray:
        """Return one key per LSH band. Near-duplicates share at least one with high probability."""
        signature = self._samples(shingles, self.bands * self.band_rows)
        return signature.reshape(self.bands, self.band_rows).sum(axis=1).view(np.int64)

    def sketch(self, shingles: np.ndarray) -> bytes:
        """Build the odd sketch: each bit is the parity of the number of samples hashed to it."""
        bit_indices = (self._samples(shingles, SKETCH_SAMPLES) % SKETCH_BITS).view(
            np.int64
        )
        return np.packbits(
            np.bincount(bit_indices, minlength=SKETCH_BITS) & 1
        ).tobytes()

    def may_link(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check which pairs of sketches, as rows of 64-bit words, could be near-duplicates."""
        return np.bitwise_count(left ^ right).sum(axis=-1) <= self.max_differing_bits

    def reaches(self, intersection: np.ndarray, union: np.ndarray) -> np.ndarray:
        """Check whether `intersection` / `union` meets the threshold, using integer arithmetic."""
        numerator, denominator = self._ratio
        return intersection * denominator >= union * numerator
