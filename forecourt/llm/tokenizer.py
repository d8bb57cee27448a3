"""Byte-level BPE tokenizer support for executors, processing each distinct chunk of text once.

A chunk is a word with its leading whitespace, or the punctuation after a word. The pre-tokenizer
never joins a visible character to the whitespace after it, or a letter to the punctuation after
it, so a text's tokens are the concatenation of its chunks' tokens.
"""

import json
import os
import string
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from hashlib import sha256
from pathlib import Path
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession

from forecourt.llm.arrays import strings_to_buffers, buffers_to_strings, translate

T = TypeVar("T")

DEFAULT_FILE = "byte_bpe_50k.json"

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_WIDE_SPACE_BYTES = b"\x80\x81\x9a\xc2"
_VISIBLE_BYTES = bytes(range(ord("!"), 256))

# Trailing punctuation that is split off, so a word is not cached separately for each mark.
_MARKS = ".,;:!?#$%&*)"

# Limits for the per-worker cache, which persists across tasks and uses at most about 50 MB.
_MEMO_CHUNKS = 300_000
_MEMO_CHUNK_BYTES = 32


@dataclass(frozen=True)
class TokenizerFile:
    """The content of a `tokenizers` JSON file, broadcast to the executors."""

    digest: str
    content: Broadcast = field(compare=False)

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> "TokenizerFile":
        """Validate and broadcast the file at `path`, by default `DEFAULT_FILE` in `$TOKENIZER_DIR`."""
        file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        content = file.read_text(encoding="utf-8")
        if not _is_plain_byte_bpe(json.loads(content)):
            raise ValueError(
                f"{file} is not a byte-level BPE that takes texts as they are"
            )
        return cls(
            sha256(content.encode()).hexdigest(), spark.sparkContext.broadcast(content)
        )


def _is_plain_byte_bpe(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            config.get(step) for step in ("normalizer", "truncation", "padding")
        )
        and not any(model.get(option) for option in unsupported_options)
        and all(
            set(token["content"]).isdisjoint(_MARKS + " \n")
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in config["added_tokens"]
        )
    )


@dataclass(frozen=True)
class Chunks:
    """The dictionary-encoded chunks of a batch of texts.

    Text `i` is the concatenation of the UTF-8 strings `distinct[codes[bounds[i]:bounds[i + 1]]]`.
    """

    distinct: list[bytes]
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Chunks":
        """Split non-null texts into chunks."""
        data, offsets = strings_to_buffers(texts)
        after_visible = _byte_mask(data[1:-1], _VISIBLE_BYTES) & ~_byte_mask(
            data[:-2], _WIDE_SPACE_BYTES
        )
        after_letter = _byte_mask(data[1:-1], string.ascii_letters.encode())
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[2:-1] = after_visible & _byte_mask(data[2:], b" \n")
        is_boundary[2:-1] |= after_letter & _byte_mask(data[2:], _MARKS.encode())
        is_boundary[offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = buffers_to_strings(data, chunk_offsets).dictionary_encode()
        distinct = chunks.dictionary.to_numpy(zero_copy_only=False).tolist()
        return cls(
            distinct, chunks.indices.to_numpy(), np.searchsorted(chunk_offsets, offsets)
        )


def _byte_mask(data: np.ndarray, byte_values: bytes) -> np.ndarray:
    return translate(data, bytes(byte in byte_values for byte in range(256))).view(bool)


class ChunkCache(Generic[T]):
    """A bounded cache of the per-chunk results of `compute`."""

    def __init__(self, compute: Callable[[list[str]], Iterable[T]]) -> None:
        self._compute = compute
        self._known: dict[bytes, T] = {}

    def look_up(self, chunks: list[bytes]) -> list[T]:
        """Return the result for each chunk, computing all cache misses in one batch."""
        results = list(map(self._known.get, chunks))
        miss_indices = [i for i, result in enumerate(results) if result is None]
        for i, result in zip(
            miss_indices, self._compute([chunks[i].decode() for i in miss_indices])
        ):
            results[i] = result
            if len(chunks[i]) <= _MEMO_CHUNK_BYTES:
                self._known[chunks[i]] = result
        if len(self._known) > _MEMO_CHUNKS:
            # Frequent chunks tend to appear early, so evict the newest entries first.
            while len(self._known) > _MEMO_CHUNKS * 3 // 4:
                self._known.popitem()
        return results
