"""Shingling, MinHash signatures, Bayesian pruning of candidate pairs, and exact Jaccard verification."""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cardpulse.llm import ragged
from cardpulse.llm.words import Words

#: Each LSH band packs the low bits of several MinHash values into one 64-bit integer.
BAND_VALUES, VALUE_BITS = 5, 12

_TOP_BITS_MASK = np.uint64(
    sum(1 << VALUE_BITS * (value + 1) - 1 for value in range(BAND_VALUES))
)
_LOW_BITS_MASK = np.uint64((1 << VALUE_BITS * BAND_VALUES) - 1) ^ _TOP_BITS_MASK
_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and recall settings for near-duplicate detection.

    Texts are near-duplicates if their sets of ``shingle_words`` consecutive lowercase words have a Jaccard similarity
    of at least ``threshold``. A pair is a candidate if it collides in any of the ``bands``, and is pruned once its
    posterior probability of reaching the threshold falls below ``tolerance``. With the defaults, the false negative
    rate is about 1 in 100,000 at the threshold and about 1 in 100 million at a similarity of 0.85.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    tolerance: float = 1e-6

    def __post_init__(self):
        if not (
            self.shingle_words > 0 and 0 < self.threshold < 1 and 0 < self.tolerance < 1
        ):
            raise ValueError(
                "shingle_words must be positive, and threshold and tolerance between 0 and 1"
            )

    @property
    def bands(self) -> int:
        """Number of bands needed for a pair at the threshold to have at most a 4e-6 probability of no collision."""
        return math.ceil(math.log(4e-6) / math.log1p(-(self.threshold**BAND_VALUES)))

    @cached_property
    def matches_needed(self) -> list[int]:
        """Minimum cumulative number of matching MinHash values needed to keep a pair after each band.

        Under a uniform prior, m matches out of n values give a Beta(m + 1, n - m + 1) posterior for the similarity.
        Its mass above the threshold t equals the CDF of Binomial(n + 1, t) at m.
        """

        def binomial_pmf(successes: int, trials: int) -> float:
            log_prob = successes * math.log(self.threshold) + (
                trials - successes
            ) * math.log1p(-self.threshold)
            return math.exp(math.log(math.comb(trials, successes)) + log_prob)

        def find_min_matches(n_compared: int) -> int:
            posterior = accumulate(
                binomial_pmf(matches, n_compared + 1)
                for matches in range(n_compared + 1)
            )
            return next(
                (
                    matches
                    for matches, mass in enumerate(posterior)
                    if mass >= self.tolerance
                ),
                n_compared,
            )

        return [
            find_min_matches(BAND_VALUES * (band + 1)) for band in range(self.bands)
        ]

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct 64-bit shingle hashes as a flat array with per-text offsets."""
        windows, offsets = Words(pc.utf8_lower(texts)).windows(self.shingle_words)
        shingles = ragged.mix64(windows)
        for start, stop in pairwise(offsets.tolist()):
            shingles[start:stop].sort()
        is_new = np.ones(len(shingles) + 1, bool)
        is_new[1:-1] = shingles[1:] != shingles[:-1]
        is_new[offsets] = True
        return shingles[is_new[:-1]], ragged.lengths_to_offsets(
            ragged.segment_sums(is_new[:-1], offsets)
        )

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one row of bands per set. Shingles are already hashed, so odd multipliers suffice as permutations."""
        non_empty = np.flatnonzero(np.diff(offsets))
        values = (shingles >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
        starts = offsets[non_empty]
        seeds = (
            np.arange(1, self.bands * BAND_VALUES + 1, dtype=np.uint64)
            * ragged.GOLDEN_GAMMA
        )
        permuted = np.empty_like(values)
        min_hashes = np.zeros((len(seeds), len(offsets) - 1), np.int64)
        for row, multiplier in zip(
            min_hashes,
            ragged.mix64(seeds).astype(np.uint32) | np.uint32(1),
            strict=True,
        ):
            row[non_empty] = np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts
            )
        low_bits = (min_hashes >> 1 & (1 << VALUE_BITS) - 1).T.reshape(
            -1, self.bands, BAND_VALUES
        )
        return (low_bits << VALUE_BITS * np.arange(BAND_VALUES)).sum(axis=2)

    def plausible_pairs(
        self,
        bands: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
        source_band: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compare pairs band by band and return those that may still reach the threshold.

        ``bands`` has one row per band and one column per text. A pair that collides in a band before ``source_band``
        is handled by that earlier band, so each pair is fully compared only once.
        """
        mismatches = np.zeros(len(left), np.int16)
        for band, (values, min_matches) in enumerate(
            zip(bands.view(np.uint64), self.matches_needed, strict=True)
        ):
            diff_bits = values[left] ^ values[right]
            # Adding ones to the lower bits of each value carries into its top bit unless all of them are zero.
            mismatches += np.bitwise_count(
                ((diff_bits & _LOW_BITS_MASK) + _LOW_BITS_MASK | diff_bits)
                & _TOP_BITS_MASK
            )
            keep = (mismatches <= BAND_VALUES * (band + 1) - min_matches) & (
                (diff_bits != 0) | (source_band <= band)
            )
            if not keep.all():
                keep = np.flatnonzero(keep)
                left = left[keep]
                right = right[keep]
                source_band = source_band[keep]
                mismatches = mismatches[keep]
        return left, right

    def links(
        self, shingles: np.ndarray, offsets: np.ndarray, left: slice, right: slice
    ) -> np.ndarray:
        """Return a ``left`` by ``right`` boolean matrix of pairs whose exact Jaccard similarity meets the threshold.

        Intersection sizes are a product of incidence matrices over the shingles that occur in more than one set.
        Near-duplicates have few distinct shared shingles, regardless of the number of copies.
        """
        sizes = np.diff(offsets)
        columns = pa.array(shingles).dictionary_encode().indices.to_numpy()
        is_shared = np.bincount(columns) > 1
        entries = np.flatnonzero(is_shared[columns])
        rows = ragged.segment_ids(offsets)[entries]
        columns = np.cumsum(is_shared)[columns[entries]] - 1
        overlap = np.zeros((len(sizes[left]), len(sizes[right])))
        n_shared = int(is_shared.sum())
        width = max(1, min(n_shared, _MATRIX_CELLS // len(sizes)))
        for start in range(0, n_shared, width):
            in_chunk = (columns >= start) & (columns < start + width)
            incidence = np.zeros((len(sizes), width), np.float32)
            incidence[rows[in_chunk], columns[in_chunk] - start] = 1
            overlap += incidence[left] @ incidence[right].T
        return overlap / (sizes[left, None] + sizes[right] - overlap) >= self.threshold


def fingerprints(shingles: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a 128-bit fingerprint for each shingle set."""
    halves = [
        ragged.segment_sums(values, offsets, np.uint64)
        for values in (shingles, ragged.mix64(shingles))
    ]
    return ragged.to_binary_array(
        np.column_stack(halves).ravel(), np.arange(len(offsets)) * 2
    )
