"""Order MinHash sketches of word sequences (Marçais et al., 2019).

A k-mer is ``words`` consecutive words, labelled with its occurrence number so that repeats are
counted. Each of several random permutations selects the ``picks`` smallest labelled k-mers, and the
resulting sample lists them in text order. Two texts agree on a sample only if they share these
k-mers in the same order, so agreement reflects edit similarity rather than just shared content.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from understory.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    occurrence_numbers,
    iter_text_blocks,
)

# Approximate maximum number of values per batch of permutations, to bound memory on long texts.
ORDER_CELLS = 1 << 18
BITS_PER_KMER = 4
# Use the longest k-mers for which the allowed edits affect at most this fraction of them.
MAX_AFFECTED_KMER_FRACTION = 0.6


def word_hashes(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield an array of 64-bit hashes of the lowercased words in each text."""
    for block in iter_text_blocks(pc.utf8_lower(texts)):
        words = block.words()
        hashes = block.hashes(words.starts, words.ends)
        yield from (
            hashes[start:end]
            for start, end in itertools.pairwise(words.bounds.tolist())
        )


def kmer_difference_lower_bound(
    parities: list[bytes], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a lower bound on the number of unshared k-mers for each index pair into ``parities``.

    Shared k-mers flip the same bits, even after the larger bitmap is XOR-folded to the smaller size.
    """
    bitmaps = [np.frombuffer(parity, np.uint64) for parity in parities]
    sizes = np.array(list(map(len, bitmaps)))
    bounds = np.zeros(len(left), np.int64)
    min_sizes = np.minimum(sizes[left], sizes[right])
    for size in np.unique(min_sizes):
        pair_idx, foldable_idx = np.flatnonzero(min_sizes == size), np.flatnonzero(
            sizes >= size
        )
        folded = np.array(
            [np.bitwise_xor.reduce(bitmaps[i].reshape(-1, size)) for i in foldable_idx]
        )
        for chunk in np.array_split(pair_idx, 1 + len(pair_idx) * size // ORDER_CELLS):
            left_bits, right_bits = (
                folded[foldable_idx.searchsorted(side[chunk])] for side in (left, right)
            )
            bounds[chunk] = np.bitwise_count(left_bits ^ right_bits).sum(axis=1)
    return bounds


@dataclass(frozen=True)
class OrderMinHash:
    """A sketcher that takes ``samples`` ordered samples of ``picks`` k-mers, with k = ``words``."""

    words: int = 5
    picks: int = 2
    samples: int = 48

    def __post_init__(self) -> None:
        if min(self.words, self.picks, self.samples) < 1:
            raise ValueError(f"every setting must be at least 1, got {self}")

    def kmers(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the plain and labelled k-mer hashes. A text shorter than k yields one k-mer."""
        kmers = np.zeros(max(len(words) - self.words + 1, 1), np.uint64)
        for offset in range(min(self.words, len(words))):
            kmers = kmers * GOLDEN_GAMMA + words[offset : offset + len(kmers)]
        sorted_kmers = np.sort(kmers)
        has_repeats = (sorted_kmers[1:] == sorted_kmers[:-1]).any()
        labelled = (
            kmers + occurrence_numbers(kmers).view(np.uint64) if has_repeats else kmers
        )
        return kmers, mix64(labelled).astype(np.uint32)

    def parities(self, words: np.ndarray) -> bytes:
        """Return a bitmap in which each labelled k-mer flips one bit. Its size is a power of two."""
        _, labelled = self.kmers(words)
        num_bits = max(1 << (BITS_PER_KMER * len(labelled)).bit_length(), 64)
        return np.packbits(
            np.bincount(labelled % num_bits, minlength=num_bits) & 1
        ).tobytes()

    def sketch(self, words: np.ndarray) -> np.ndarray:
        """Compute the sketch, with one hash per sample."""
        kmers, labelled = self.kmers(words)
        sketch = mix64(np.arange(1, self.samples + 1, dtype=np.uint64))
        multipliers = sketch.astype(np.uint32) | 1
        batch_size = ORDER_CELLS // len(labelled) + 1
        batches = (
            multipliers[start : start + batch_size]
            for start in range(0, self.samples, batch_size)
        )
        positions = np.concatenate(
            [self._least(labelled, batch) for batch in batches], axis=1
        )
        for selected_kmers in kmers[np.sort(positions, axis=0)]:
            sketch = mix64(sketch + selected_kmers)
        return sketch.view(np.int64)

    def _least(self, hashes: np.ndarray, multipliers: np.ndarray) -> list[np.ndarray]:
        """Return the positions of the ``picks`` smallest hashes under each permutation.

        Each odd multiplier defines a permutation of the 32-bit integers.
        """
        permuted = multipliers[:, None] * hashes
        permutation_idx = np.arange(len(multipliers))
        positions = []
        for _ in range(min(self.picks, len(hashes))):
            positions.append(permuted.argmin(axis=1))
            permuted[permutation_idx, positions[-1]] = 0xFFFFFFFF
        return positions


@dataclass(frozen=True)
class NearDuplicateCriteria:
    """Thresholds that define a near duplicate.

    The sketch parameters are derived from the edit ``similarity``. An edit affects at most k
    k-mers, which bounds the probability that a near-duplicate pair agrees on a sample. The number
    of samples is chosen so that at most a fraction ``miss_rate`` of worst-case pairs agree on fewer
    than ``min_agreement`` samples. The bound assumes that shared k-mers keep their order, which
    repeats within a text can violate. The defaults give 108 samples of two three-word k-mers.
    """

    similarity: float = 0.8
    min_agreement: int = 1
    miss_rate: float = 0.001

    def __post_init__(self) -> None:
        if not (
            0 < self.similarity <= 1
            and self.min_agreement >= 1
            and 0 < self.miss_rate < 1
        ):
            raise ValueError(
                f"needs 0 < similarity <= 1, min_agreement >= 1 and 0 < miss_rate < 1: {self}"
            )

    @cached_property
    def sketcher(self) -> OrderMinHash:
        """The smallest sketcher that meets ``miss_rate``. Capturing order takes at least two picks."""
        max_edit_rate, picks = 1 - self.similarity, 2
        kmer_sizes = range(1, OrderMinHash.words + 1)
        kmer_size = max(
            (
                k
                for k in kmer_sizes
                if k * max_edit_rate <= MAX_AFFECTED_KMER_FRACTION + 1e-9
            ),
            default=1,
        )
        p_agree = (
            (1 - kmer_size * max_edit_rate) / (1 + kmer_size * max_edit_rate)
        ) ** picks

        def miss_probability(samples: int) -> float:
            return sum(
                math.comb(samples, hits)
                * p_agree**hits
                * (1 - p_agree) ** (samples - hits)
                for hits in range(self.min_agreement)
            )

        valid_sample_counts = (
            n
            for n in itertools.count(self.min_agreement)
            if miss_probability(n) <= self.miss_rate
        )
        return OrderMinHash(kmer_size, picks, next(valid_sample_counts))

    def sketch(self, words: np.ndarray) -> np.ndarray:
        """Compute a text's sketch, padding both ends so that the bound also holds for short texts."""
        padding = np.zeros(self.sketcher.words - 1, words.dtype)
        return self.sketcher.sketch(np.concatenate([padding, words, padding]))

    def edits_allowed(self, max_length: int | np.ndarray) -> np.integer | np.ndarray:
        """Return the maximum edit distance for a pair whose longer text has ``max_length`` words."""
        return np.floor((1 - self.similarity) * max_length + 1e-9).astype(np.int64)
