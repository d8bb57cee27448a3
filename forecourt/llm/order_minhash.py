"""Order MinHash text sketches (Marçais et al., 2019), a locality-sensitive hash for edit distance.

Each text is represented as a sequence of word k-mers. Each k-mer is labelled with its occurrence
index so that repeats count. For each permutation, the sketch selects the labelled k-mers with the
smallest hashes and keeps them in text order; that list forms one LSH bucket key.
"""

from dataclasses import dataclass
from itertools import pairwise
from math import ceil, log

import numpy as np
import pyarrow as pa

from forecourt.llm.arrays import odd_multipliers, splitmix64
from forecourt.llm.words import Words, hash_strings

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

# Maximum number of permuted hashes held in memory at once.
_MATRIX_CELLS = 1 << 20


@dataclass(frozen=True)
class OrderMinHash:
    """Order MinHash LSH with a similarity threshold and a target false negative rate.

    Two texts are near duplicates if their k-mer edit distance is at most `1 - similarity` times
    the number of k-mers in the longer text.
    """

    kmer_words: int = 5
    similarity: float = 0.8
    samples: int = 3
    miss_chance: float = 1e-3

    def __post_init__(self) -> None:
        if not (0 < self.similarity <= 1 and 0 < self.miss_chance < 1):
            raise ValueError("similarity and miss_chance must lie between 0 and 1")
        if min(self.kmer_words, self.samples) < 1:
            raise ValueError("kmer_words and samples must be positive")

    @property
    def permutations(self) -> int:
        """Number of permutations needed to meet `miss_chance` at the similarity threshold.

        At similarity `s`, aligned k-mers make up at least `s / (2 - s)` of the union of both
        texts' k-mers, and keys collide when all samples are aligned. More similar pairs are missed
        far less often; repetitive texts may be missed somewhat more often.
        """
        collision_prob = (self.similarity / (2 - self.similarity)) ** self.samples
        return (
            1
            if collision_prob == 1
            else ceil(log(self.miss_chance) / log(1 - collision_prob))
        )

    def allowed_edits(self, length: int) -> int:
        """Return the maximum near-duplicate edit distance for a longer text of `length` k-mers."""
        return int(length * (1 - self.similarity) + 1e-6)

    def kmers(self, words: np.ndarray) -> np.ndarray:
        """Hash each k-mer. A text with fewer than k words, even an empty one, yields one k-mer."""
        num_kmers = max(len(words) - self.kmer_words + 1, 1)
        hashes = np.ones(num_kmers, np.uint64)
        for offset in range(min(self.kmer_words, len(words))):
            hashes = hashes * _GOLDEN_GAMMA + words[offset : offset + num_kmers]
        return splitmix64(hashes)

    def bucket_keys(self, texts: pa.Array) -> pa.Array:
        """Return each text's LSH bucket keys, one per permutation."""
        multipliers = odd_multipliers(self.permutations)
        sketches = np.array(
            [self._sketch(words, multipliers) for words in word_hashes(texts)]
        )
        keys = np.broadcast_to(multipliers, sketches.shape[:2])
        for sample in range(self.samples):
            keys = splitmix64(keys + sketches[:, :, sample])
        offsets = np.arange(len(texts) + 1) * len(multipliers)
        return pa.ListArray.from_arrays(offsets, keys.ravel().view(np.int64))

    def _sketch(self, words: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
        kmers = self.kmers(words)
        labelled = label_occurrences(kmers)
        positions = np.empty((len(multipliers), self.samples), np.int64)
        batch_size = max(_MATRIX_CELLS // len(kmers), 1)
        for start in range(0, len(multipliers), batch_size):
            permuted = multipliers[start : start + batch_size, None] * labelled
            rows = np.arange(len(permuted))
            for sample in range(self.samples):
                min_idx = positions[start : start + batch_size, sample] = (
                    permuted.argmin(axis=1)
                )
                permuted[rows, min_idx] = ~np.uint64(0)
        positions.sort(axis=1)
        return kmers[positions]


def word_hashes(texts: pa.Array) -> list[np.ndarray]:
    """Return each text's 32-bit word hashes, ignoring case and surrounding punctuation."""
    words = Words.of(texts)
    hashes = hash_strings(words.plain_spellings()).astype(np.uint32)[words.codes]
    return [hashes[start:end] for start, end in pairwise(words.bounds)]


def label_occurrences(kmers: np.ndarray) -> np.ndarray:
    """Hash each k-mer with its occurrence index so that repeats get distinct hashes."""
    sorted_kmers = np.sort(kmers)
    if (sorted_kmers[1:] != sorted_kmers[:-1]).all():
        return kmers
    occurrence_idx = np.empty(len(kmers), np.uint64)
    occurrence_idx[kmers.argsort(kind="stable")] = np.arange(
        len(kmers)
    ) - sorted_kmers.searchsorted(sorted_kmers)
    return kmers ^ splitmix64(occurrence_idx * (kmers | np.uint64(1)))
