"""Extract terms (words and word stems) from texts and mine a lexicon of toxic terms."""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.arrays import (
    strings_to_buffers,
    buffers_to_strings,
    splitmix64,
    translate,
)
from forecourt.llm.tasks import sanitize_utf8, text_slices
from forecourt.llm.words import Words, hash_strings
from forecourt.session import ship_library

# A stem is a fixed-length prefix of a longer word, marked with a trailing hyphen.
_STEM_LENGTHS = (5, 7)

_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)

# Each pair is (minimum toxic fraction of the texts containing a term, minimum distinct contexts).
_HIGH_CONFIDENCE_THRESHOLDS = (0.9, 5)
_LOW_CONFIDENCE_THRESHOLDS = (0.5, 8)
_MIN_DOC_FREQUENCY = 2


class Lexicon(NamedTuple):
    """High-confidence (`sure`) and low-confidence (`suspect`) toxic terms, most frequent first."""

    sure: tuple[str, ...]
    suspect: tuple[str, ...]


@dataclass(frozen=True)
class Terms:
    """The words of a batch of texts, with the term forms of each distinct spelling.

    `forms` holds the normalized words, then one array per stem length (null for short words).
    """

    words: Words
    forms: list[pa.Array]

    @classmethod
    def of(cls, texts: pa.Array) -> "Terms":
        """Split non-null texts into terms on whitespace and punctuation."""
        data, offsets = strings_to_buffers(texts)
        unpunctuated = buffers_to_strings(
            translate(data, _PUNCTUATION_TO_SPACE), offsets
        )
        words = Words.of(unpunctuated.view(pa.large_string()))
        normalized = words.plain_spellings()
        stems = [
            pc.if_else(
                pc.greater(pc.utf8_length(normalized), stem_length),
                pc.utf8_rpad(
                    pc.utf8_slice_codeunits(normalized, 0, stem_length),
                    stem_length + 1,
                    "-",
                ),
                None,
            )
            for stem_length in _STEM_LENGTHS
        ]
        return cls(words, [normalized, *stems])

    def find(self, vocabulary: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the text indices and `vocabulary` indices of all distinct (text, term) matches."""
        vocab_array = pa.array(vocabulary, pa.large_string())
        vocab_size = max(len(vocabulary), 1)
        pair_keys = []
        for form in self.forms:
            term_indices = (
                pc.index_in(form, vocab_array)
                .fill_null(-1)
                .to_numpy()[self.words.codes]
            )
            (match_positions,) = np.nonzero(term_indices >= 0)
            rows = self.words.bounds.searchsorted(match_positions, "right") - 1
            pair_keys.append(rows * vocab_size + term_indices[match_positions])
        return np.divmod(np.unique(np.concatenate(pair_keys)), vocab_size)


def mine_lexicon(examples: DataFrame, max_terms: int) -> Lexicon:
    """Mine up to `max_terms` terms that indicate toxicity from examples (`text`, `toxic` in 0-1).

    A term must also occur in several distinct contexts (pairs of neighbouring words). Otherwise
    every rare word in a duplicated or repetitive toxic text would be mistaken for a toxic term.
    """
    ship_library(examples.sparkSession)
    sanitized_df = examples.select(
        sanitize_utf8().alias("text"), F.col("toxic").cast("double")
    )
    partial_counts_df = sanitized_df.mapInArrow(
        _count_terms, "term string, texts long, toxic double, contexts long"
    )
    counts_df = partial_counts_df.groupBy("term").agg(
        F.sum("texts").alias("texts"),
        F.sum("toxic").alias("toxic"),
        F.bit_count(F.bit_or("contexts")).alias("contexts"),
    )

    def meets_thresholds(min_toxic_fraction: float, min_contexts: int) -> Column:
        return (F.col("toxic") >= min_toxic_fraction * F.col("texts")) & (
            F.col("contexts") >= min_contexts
        )

    is_high_confidence = meets_thresholds(*_HIGH_CONFIDENCE_THRESHOLDS)
    candidates_df = counts_df.filter(
        (F.col("texts") >= _MIN_DOC_FREQUENCY)
        & (is_high_confidence | meets_thresholds(*_LOW_CONFIDENCE_THRESHOLDS))
    )
    sorted_df = candidates_df.orderBy(~is_high_confidence, F.desc("texts"), "term")
    top_terms = sorted_df.select("term", is_high_confidence).take(max_terms)
    return Lexicon(
        sure=tuple(term for term, high_confidence in top_terms if high_confidence),
        suspect=tuple(
            term for term, high_confidence in top_terms if not high_confidence
        ),
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in text_slices(batch["text"]):
            yield from _count_terms_in_slice(
                Terms.of(batch["text"][row_slice]), batch["toxic"][row_slice].to_numpy()
            )


def _count_terms_in_slice(terms: Terms, labels: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Yield each term's document frequency, sum of toxicity labels and context bitmap.

    Each context is hashed to one of 64 bits, so partial results can be merged with a bitwise OR.
    """
    rows = terms.words.rows()
    hashes = hash_strings(terms.forms[0])[terms.words.codes]
    prev_hashes = np.roll(hashes, 1) * (np.diff(rows, prepend=-1) == 0)
    next_hashes = np.roll(hashes, -1) * (np.diff(rows, append=-1) == 0)
    context_bits = 1 << (
        (splitmix64(prev_hashes) + next_hashes) % np.uint64(64)
    ).astype(np.int64)
    for form in terms.forms:
        encoded = form.dictionary_encode(null_encoding="encode")
        codes = encoded.indices.to_numpy()[terms.words.codes]
        vocab_size = len(encoded.dictionary)
        context_bitmaps = np.zeros(vocab_size, np.int64)
        np.bitwise_or.at(context_bitmaps, codes, context_bits)
        pair_keys = np.sort(rows * vocab_size + codes)
        text_indices, term_indices = np.divmod(
            pair_keys[np.diff(pair_keys, prepend=-1) > 0], max(vocab_size, 1)
        )
        columns = {
            "term": encoded.dictionary.cast(pa.string()),
            "texts": np.bincount(term_indices, minlength=vocab_size),
            "toxic": np.bincount(term_indices, labels[text_indices], vocab_size).astype(
                float
            ),
            "contexts": context_bitmaps,
        }
        yield pa.record_batch(columns).drop_null()
