"""Split batches of texts into dictionary-encoded words, so each distinct word is processed once."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from forecourt.llm.arrays import lengths_to_offsets

# Punctuation stripped from both ends of a word during normalization.
_PUNCTUATION = string.punctuation + "¡¿«»‘’‚“”„–—…"


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words: text `i` consists of `spellings[codes[bounds[i]:bounds[i + 1]]]`."""

    spellings: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split non-null texts into words on whitespace."""
        parts = pc.utf8_split_whitespace(texts)
        is_non_empty = pc.binary_length(parts.values).to_numpy() > 0
        encoded = parts.values.dictionary_encode()
        codes = encoded.indices.to_numpy()[is_non_empty]
        return cls(
            encoded.dictionary,
            codes,
            lengths_to_offsets(is_non_empty)[parts.offsets.to_numpy()],
        )

    def rows(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def plain_spellings(self) -> pa.Array:
        """Lowercase each spelling and strip outer punctuation, unless that would leave it empty."""
        lowered = pc.utf8_lower(self.spellings)
        trimmed = pc.utf8_trim(lowered, _PUNCTUATION)
        return pc.if_else(pc.equal(trimmed, ""), lowered, trimmed)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is deterministic across processes."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64, len(encoded))
